"""Geographic classification: IP range lookup, operator regions, home regions.

The range lookup is an equi-join on an address bucket instead of a nested
loop.  Ranges may nest, so they are first cut into disjoint pieces, each
standing for the narrowest range over it.  An address then lies in at most one
piece and rows never multiply.  Adaptive execution decides, by the measured
size of the pieces, whether to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrane.functions import addresses
from terrane.operators import sequences
from terrane.sources.regions import storage_home

BUCKET_BITS = 16

# Network-operator name fragments that place an operator in the EU (checked first).
EU_PATTERNS = [
    "Deutsche Telekom", "Telekom Deutschland", "Vodafone GmbH", "1&1", "Versatel", "Orange S.A.", "SFR",
    "Bouygues Telecom", "Free SAS", "Iliad", "KPN", "T-Mobile Netherlands", "VodafoneZiggo", "Hetzner Online GmbH",
    "OVH SAS", "IONOS", "Leaseweb", "Scaleway", "Interxion", "Equinix Amsterdam", "Equinix Frankfurt",
    "Equinix Dublin", "GmbH", "S.A.S", "SARL", "S.r.l.", "B.V.", "N.V.", "GmbH & Co.",
]
# Network-operator name fragments that place an operator in the US.
US_PATTERNS = [
    "Comcast", "AT&T", "Verizon", "T-Mobile USA", "Charter Communications", "Cox Communications", "CenturyLink",
    "Lumen", "Amazon", "Google LLC", "Microsoft Corporation", "Cloudflare", "Akamai", "Fastly", "DigitalOcean",
    "Linode", "Vultr",
]
UNKNOWN_ORG = "Unknown"
GLOBAL = "GLOBAL"
# Home region and residency pin chosen from a time zone prefix; anything else is US.
TIMEZONE_REGIONS = [("Africa/", "AF", "AF-South"), ("Europe/", "EU", "EU-Central")]
DEFAULT_HOME = ("US", "US-East")


def _contains_any(text: Column, patterns) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | text.contains(p.lower())
    return cond


def operator_region(org: Column) -> Column:
    """'EU' if the lower-cased name holds an EU fragment, else 'US' for a US one, else 'GLOBAL'.

    Fragments are literal substrings compared in lower case; a NULL name reads 'unknown'.
    """
    o = F.lower(F.coalesce(org, F.lit("unknown")))
    return F.when(_contains_any(o, EU_PATTERNS), F.lit("EU")).when(_contains_any(o, US_PATTERNS), F.lit("US")).otherwise(
        F.lit(GLOBAL)
    )


def storage_of(region_code: Column) -> Column:
    """Where rows of a classified region are stored: EU in the EU, everything else in the US."""
    return F.when(region_code == "EU", F.lit("EU")).otherwise(F.lit("US"))


def classify_region(ranges: DataFrame) -> DataFrame:
    """Each range's operator classified into region_code and storage_region."""
    rc = operator_region(F.col("org"))
    return ranges.select("ip_start", "ip_end", "org", rc.alias("region_code"), storage_of(rc).alias("storage_region"))


def disjoint_ranges(ranges: DataFrame, bits: int = BUCKET_BITS) -> DataFrame:
    """The ranges cut into pieces of which an address matches at most one.

    Each range is split at the address buckets it spans, each bucket at the
    starts and ends of its ranges, and every piece goes to the narrowest range
    over it (the larger start on a tie).  Columns: bucket, first, last, range.
    """
    r = ranges.where(F.col("ip_start").isNotNull() & F.col("ip_end").isNotNull() & (F.col("ip_start") <= F.col("ip_end")))
    spanned = F.sequence(F.shiftright("ip_start", bits), F.shiftright("ip_end", bits))
    parts = r.select(F.explode(spanned).alias("bucket"), F.struct("ip_start", "ip_end", "asn", "org", "timezone").alias("range"))
    start, end = F.shiftleft("bucket", bits), F.shiftleft(F.col("bucket") + 1, bits)
    points = parts.select("bucket", F.explode(F.array(
        F.greatest(F.col("range.ip_start"), start), F.least(F.col("range.ip_end") + 1, end))).alias("first")).distinct()
    pieces = points.withColumn("last", F.lead("first").over(Window.partitionBy("bucket").orderBy("first")) - 1)
    over = pieces.where("last is not null").join(parts, "bucket").where("first between range.ip_start and range.ip_end")
    narrow = F.struct(F.col("range.ip_end") - F.col("range.ip_start"), -F.col("range.ip_start"), F.to_json("range"))
    return over.groupBy("bucket", "first", "last").agg(F.min_by("range", narrow).alias("range"))


def lookup_ranges(df: DataFrame, number_col: str, pieces: DataFrame, bits: int = BUCKET_BITS) -> DataFrame:
    """Adds ``range``: the narrowest range containing ``number_col`` (NULL when none)."""
    a = F.col(number_col)
    found = pieces.select(*(F.col(c).alias(f"_{c}") for c in ("bucket", "first", "last")), "range")
    inside = (F.shiftright(a, bits) == F.col("_bucket")) & a.between(F.col("_first"), F.col("_last"))
    return df.join(found, inside, "left").drop("_bucket", "_first", "_last")


def lookup_asn(df: DataFrame, client_col: str, ranges: DataFrame) -> DataFrame:
    """Adds asn, org and matched for the IPv4 address in ``client_col``.

    A missing asn reads 0 and a missing org 'Unknown'; no match, IPv6 and
    unparsable text give 0, 'Unknown' and matched false.
    """
    with_num = df.withColumn("_ip", addresses.ipv4_number(F.col(client_col)))
    found = lookup_ranges(with_num, "_ip", disjoint_ranges(ranges))
    matched = F.col("range").isNotNull()
    return found.withColumns({
        "asn": F.when(matched, F.coalesce(F.col("range.asn"), F.lit(0))).otherwise(F.lit(0)).cast("bigint"),
        "org": F.when(matched, F.coalesce(F.col("range.org"), F.lit(UNKNOWN_ORG))).otherwise(F.lit(UNKNOWN_ORG)),
        "matched": matched,
        "timezone": F.col("range.timezone"),
    }).drop("_ip", "range")


def home_from_timezone(timezone: Column) -> tuple[Column, Column]:
    """(region_code, region_pin) for a time zone; unknown zones give US / US-East."""
    code, pin = F.lit(DEFAULT_HOME[0]), F.lit(DEFAULT_HOME[1])
    for prefix, c, p in reversed(TIMEZONE_REGIONS):
        hit = F.coalesce(timezone.startswith(prefix), F.lit(False))
        code, pin = F.when(hit, F.lit(c)).otherwise(code), F.when(hit, F.lit(p)).otherwise(pin)
    return code, pin


def assign_home_region(logins: DataFrame, ranges: DataFrame, client_ip_col: str = "client_ip") -> DataFrame:
    """Adds client, region_code and region_pin from the time zone of the first forwarded address.

    Loopback, '10.' and '192.168.' addresses, IPv6 and unparsable text count
    as unmatched and give US / US-East.
    """
    with_client = logins.withColumn("client", addresses.first_forwarded(F.col(client_ip_col)))
    routable = with_client.withColumn(
        "_lookup", F.when(~addresses.is_unroutable(F.col("client")), F.col("client"))
    )
    found = lookup_asn(routable, "_lookup", ranges)
    code, pin = home_from_timezone(F.when(F.col("matched"), F.col("timezone")))
    return found.withColumns({"region_code": code, "region_pin": pin}).drop("_lookup", "asn", "org", "matched", "timezone")


def geofence_violations(logins: DataFrame, projects: DataFrame, ranges: DataFrame) -> DataFrame:
    """Logins whose access region differs from the tenant's home region."""
    homes = projects.select("tenant_id", F.col("region_code").alias("home_region"))
    known = logins.drop("region_code").join(homes, "tenant_id")
    placed = assign_home_region(known, ranges).withColumnRenamed("region_code", "access_region")
    return placed.where(F.col("access_region") != F.col("home_region")).select(
        "id", "tenant_id", "occurred_at", "access_region", "home_region"
    )


def request_regions(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Adds client, asn, org, region_code and storage_region for each request."""
    with_client = log.withColumn("client", addresses.first_forwarded(F.col("client_ip")))
    found = lookup_asn(with_client, "client", ranges).drop("matched", "timezone")
    rc = operator_region(F.col("org"))
    return found.withColumns({"region_code": rc, "storage_region": storage_of(rc)})


def impossible_travel(events: DataFrame, ranges: DataFrame, max_gap_seconds: float) -> DataFrame:
    """Consecutive events of one actor in two different regions (EU or US) within ``max_gap_seconds``."""
    placed = request_regions(events.drop("region_code"), ranges).select("id", "actor_id", "occurred_at", "region_code")
    linked = sequences.neighbors(placed, "actor_id", ["occurred_at", "id"], ["id", "region_code", "occurred_at"])
    pairs = linked.select(
        "actor_id",
        F.col("_prev.id").alias("first_id"), F.col("id").alias("second_id"),
        F.col("_prev.region_code").alias("first_region"), F.col("region_code").alias("second_region"),
        ((F.unix_micros(F.col("occurred_at")) - F.unix_micros(F.col("_prev.occurred_at"))) / 1e6).alias("gap_seconds"),
    )
    both = F.col("first_region").isin("EU", "US") & F.col("second_region").isin("EU", "US")
    return pairs.where(
        F.col("first_id").isNotNull() & both & (F.col("first_region") != F.col("second_region"))
        & (F.col("gap_seconds") <= max_gap_seconds)
    )


def cross_border_transfers(log: DataFrame, touched: DataFrame, ranges: DataFrame) -> DataFrame:
    """User rows that went from one region's storage to a client in another, per tenant and pair of regions.

    ``touched`` names the stored rows that each event of ``log`` returned.
    Reads are first counted per user, so a busy tenant's users are never
    gathered in one place.
    """
    events = log.select("id", "tenant_id", "occurred_at", "client_ip").dropDuplicates(["id"])
    placed = assign_home_region(events, ranges).select(
        F.col("id").alias("event_id"), "tenant_id", "occurred_at", F.col("region_code").alias("client_region"))
    reads = touched.select("event_id", "region_code", "user_id").distinct().join(placed, "event_id")
    crossed = reads.withColumn("storage_region", storage_home(F.col("region_code"))).where("storage_region != client_region")
    pair = ["tenant_id", "storage_region", "client_region"]
    per_user = crossed.groupBy(*pair, "region_code", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"))
    return per_user.groupBy(*pair).agg(
        F.sum("n").alias("transfers"), F.count(F.lit(1)).alias("user_rows"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def traffic_region_share(requests: DataFrame) -> DataFrame:
    """Per tenant and region: requests and their share of the tenant's requests (2 decimals)."""
    counts = requests.groupBy("tenant_id", F.col("region_code").alias("region")).agg(F.count(F.lit(1)).alias("requests"))
    totals = counts.groupBy(F.col("tenant_id").alias("_tenant")).agg(F.sum("requests").alias("_total"))
    j = counts.join(totals, F.col("tenant_id").eqNullSafe(F.col("_tenant"))).drop("_tenant")
    share = F.floor((F.col("requests") * 20000 + F.col("_total")) / (F.col("_total") * 2)) / 100.0
    return j.select("tenant_id", "region", F.col("requests").cast("bigint"), share.cast("double").alias("share_pct"))
