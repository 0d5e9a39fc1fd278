"""Ready-made geographic jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.functions import addresses
from terrane.operators import geo
from terrane.plans.sqltext import lit
from terrane.session import run_dir
from terrane.sources.tables import read_table

# Largest gap between two sightings of one actor that still counts as travel.
MAX_TRAVEL_GAP_SECONDS = 3600.0


def distinct_log(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """The query log, one row per id (repeated rows are retried copies)."""
    return read_table(spark, root, "query_log").select("id", *cols).dropDuplicates(["id"])


def lookup_asn(spark: SparkSession, root: str) -> DataFrame:
    """Autonomous system and operator of each request's first forwarded address."""
    log = distinct_log(spark, root, "client_ip").withColumn("client", addresses.first_forwarded(F.col("client_ip")))
    found = geo.lookup_asn(log, "client", read_table(spark, root, "asn_ranges"))
    return found.select("id", "client", "asn", "org", "matched")


def classify_region(spark: SparkSession, root: str) -> DataFrame:
    """Each network operator classified as EU, US or GLOBAL."""
    return geo.classify_region(read_table(spark, root, "asn_ranges"))


def _logins(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "query_log").where(F.col("event_type") == "AUTH")
    return log.select("id", "tenant_id", "occurred_at", "client_ip").dropDuplicates(["id"])


def assign_home_region(spark: SparkSession, root: str) -> DataFrame:
    """Home region and residency pin of each login, from its address's time zone."""
    placed = geo.assign_home_region(_logins(spark, root), read_table(spark, root, "asn_ranges"))
    return placed.select("id", "client", "region_code", "region_pin")


def geofence_violations(spark: SparkSession, root: str) -> DataFrame:
    """Tenant logins from a region other than the tenant's home region."""
    return geo.geofence_violations(
        _logins(spark, root), read_table(spark, root, "projects"), read_table(spark, root, "asn_ranges")
    )


def impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """Actors seen in the EU and the US within an hour of each other."""
    events = distinct_log(spark, root, "actor_id", "occurred_at", "client_ip").where(F.col("actor_id").isNotNull())
    return geo.impossible_travel(events, read_table(spark, root, "asn_ranges"), MAX_TRAVEL_GAP_SECONDS)


def route_traffic_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Requests classified by operator region and stored under their storage region."""
    log = read_table(spark, root, "query_log").dropDuplicates(["id"])
    routed = geo.request_regions(log.drop("region_code"), read_table(spark, root, "asn_ranges"))
    path = f"{run_dir(spark, 'route_traffic_by_region')}/query_log"
    routed.hint("rebalance", "storage_region").write.partitionBy("storage_region").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("id", "client", "asn", "org", "region_code", "storage_region")


def traffic_region_share(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's requests split across operator regions."""
    log = distinct_log(spark, root, "tenant_id", "client_ip")
    placed = geo.request_regions(log, read_table(spark, root, "asn_ranges"))
    return geo.traffic_region_share(placed)


def cross_border_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The register of stored user rows that left their region's storage for a client in another region."""
    tables = [read_table(spark, root, name) for name in ("query_log", "touched_rows", "asn_ranges")]
    return geo.cross_border_transfers(*tables)


def _contains_any_sql(text: str, patterns) -> str:
    return "(" + " OR ".join(f"contains({text}, {lit(p.lower())})" for p in patterns) + ")"


def operator_region_sql(org: str) -> str:
    o = f"lower(coalesce({org}, 'unknown'))"
    return (
        f"CASE WHEN {_contains_any_sql(o, geo.EU_PATTERNS)} THEN 'EU' "
        f"WHEN {_contains_any_sql(o, geo.US_PATTERNS)} THEN 'US' ELSE 'GLOBAL' END"
    )


_V4 = addresses.IPV4_PATTERN.removeprefix("^").removesuffix("\\z")


def _v4_number_sql(c: str) -> str:
    parts = " + ".join(f"CAST(split_part({c}, '.', {i + 1}) AS BIGINT) * {256 ** (3 - i)}" for i in range(4))
    return f"CASE WHEN regexp_full_match({c}, '{_V4}') THEN {parts} END"


def _lookup_sql(base: str, client: str) -> str:
    """Per row of ``base`` (with id and ``client``): the narrowest matching range."""
    return f"""
    SELECT b.*, arg_min(struct_pack(asn := r.asn, org := r.org, tz := r.timezone),
                        (r.ip_end - r.ip_start, -r.ip_start)) AS best, count(r.ip_start) AS k
    FROM (SELECT *, {_v4_number_sql(client)} AS a FROM {base}) b
    LEFT JOIN asn_ranges r ON b.a BETWEEN r.ip_start AND r.ip_end
    GROUP BY ALL
    """


_CLIENT = r"regexp_replace(split_part(client_ip, ',', 1), '^\s+|\s+$', '', 'g')"
_ASN = "CASE WHEN k > 0 THEN coalesce(best.asn, 0) ELSE 0 END"
_ORG = "CASE WHEN k > 0 THEN coalesce(best.org, 'Unknown') ELSE 'Unknown' END"

LOOKUP_ASN_SQL = f"""
WITH c AS (SELECT id, {_CLIENT} AS client FROM (SELECT DISTINCT id, client_ip FROM query_log)),
m AS ({_lookup_sql('c', 'client')})
SELECT id, client, {_ASN} AS asn, {_ORG} AS org, k > 0 AS matched FROM m
"""

CLASSIFY_REGION_SQL = f"""
SELECT ip_start, ip_end, org, {operator_region_sql('org')} AS region_code,
       CASE WHEN {operator_region_sql('org')} = 'EU' THEN 'EU' ELSE 'US' END AS storage_region
FROM asn_ranges
"""

_UNROUTABLE = "(client IN ('127.0.0.1', '::1') OR starts_with(client, '10.') OR starts_with(client, '192.168.'))"
_LOGINS = "(SELECT DISTINCT id, tenant_id, occurred_at, client_ip FROM query_log WHERE event_type = 'AUTH')"
_HOME = (
    "CASE WHEN k > 0 AND starts_with(best.tz, 'Africa/') THEN 'AF' "
    "WHEN k > 0 AND starts_with(best.tz, 'Europe/') THEN 'EU' ELSE 'US' END"
)
_PIN = (
    "CASE WHEN k > 0 AND starts_with(best.tz, 'Africa/') THEN 'AF-South' "
    "WHEN k > 0 AND starts_with(best.tz, 'Europe/') THEN 'EU-Central' ELSE 'US-East' END"
)

ASSIGN_HOME_REGION_SQL = f"""
WITH c AS (SELECT id, tenant_id, occurred_at, {_CLIENT} AS client FROM {_LOGINS}),
r AS (SELECT *, CASE WHEN NOT coalesce({_UNROUTABLE}, false) THEN client END AS lookup FROM c),
m AS ({_lookup_sql('r', 'lookup')})
SELECT id, client, {_HOME} AS region_code, {_PIN} AS region_pin FROM m
"""

GEOFENCE_SQL = f"""
WITH c AS (SELECT l.id, l.tenant_id, l.occurred_at, {_CLIENT.replace('client_ip', 'l.client_ip')} AS client,
                  p.region_code AS home_region
           FROM {_LOGINS} l JOIN projects p ON p.tenant_id = l.tenant_id),
r AS (SELECT *, CASE WHEN NOT coalesce({_UNROUTABLE}, false) THEN client END AS lookup FROM c),
m AS ({_lookup_sql('r', 'lookup')})
SELECT id, tenant_id, occurred_at, access_region, home_region
FROM (SELECT *, {_HOME} AS access_region FROM m) WHERE access_region <> home_region
"""

_PLACED = f"""
WITH c AS (SELECT *, {_CLIENT} AS client FROM (SELECT DISTINCT * FROM query_log)),
m AS ({_lookup_sql('c', 'client')}),
p AS (SELECT *, {_ASN} AS asn_, {_ORG} AS org_ FROM m),
placed AS (SELECT *, {operator_region_sql('org_')} AS region_ FROM p)
"""

IMPOSSIBLE_TRAVEL_SQL = _PLACED + f"""
, pairs AS (
    SELECT actor_id,
           lag(id) OVER w AS first_id, id AS second_id,
           lag(region_) OVER w AS first_region, region_ AS second_region,
           (epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER w)) / 1e6 AS gap_seconds
    FROM placed WHERE actor_id IS NOT NULL
    WINDOW w AS (PARTITION BY actor_id ORDER BY occurred_at, id)
)
SELECT * FROM pairs
WHERE first_id IS NOT NULL AND first_region IN ('EU', 'US') AND second_region IN ('EU', 'US')
  AND first_region <> second_region AND gap_seconds <= {MAX_TRAVEL_GAP_SECONDS}
"""

ROUTE_TRAFFIC_SQL = _PLACED + """
SELECT id, client, asn_ AS asn, org_ AS org, region_ AS region_code,
       CASE WHEN region_ = 'EU' THEN 'EU' ELSE 'US' END AS storage_region
FROM placed
"""

TRAFFIC_REGION_SHARE_SQL = _PLACED + """
, counts AS (SELECT tenant_id, region_ AS region, count(*) AS requests FROM placed GROUP BY ALL),
totals AS (SELECT tenant_id, sum(requests) AS total FROM counts GROUP BY ALL)
SELECT c.tenant_id, c.region, c.requests,
       CAST(floor((c.requests * 20000 + t.total) / (t.total * 2)) / 100.0 AS DOUBLE) AS share_pct
FROM counts c JOIN totals t ON c.tenant_id IS NOT DISTINCT FROM t.tenant_id
"""

CROSS_BORDER_SQL = f"""
WITH c AS (SELECT id, tenant_id, occurred_at, {_CLIENT} AS client FROM (SELECT DISTINCT id, tenant_id, occurred_at, client_ip FROM query_log)),
r AS (SELECT *, CASE WHEN NOT coalesce({_UNROUTABLE}, false) THEN client END AS lookup FROM c),
m AS ({_lookup_sql('r', 'lookup')}),
reads AS (
    SELECT m.tenant_id, m.occurred_at, t.region_code, t.user_id, {_HOME} AS client_region,
           CASE WHEN t.region_code IN ('EU', 'AF') THEN t.region_code ELSE 'US' END AS storage_region
    FROM m JOIN (SELECT DISTINCT * FROM touched_rows) t ON t.event_id = m.id
)
SELECT tenant_id, storage_region, client_region, count(*) AS transfers, count(DISTINCT (region_code, user_id)) AS user_rows,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM reads WHERE storage_region <> client_region GROUP BY ALL
"""
