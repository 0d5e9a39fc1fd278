"""Ready-made reports and dashboards over a folder of tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.context import Context
from terrane.operators import access, masking, reports
from terrane.plans import sqltext as q
from terrane.plans.masking import STAGING_SEED, write_staging
from terrane.session import shared_dir
from terrane.sources.tables import read_table, schema

UTC = dt.timezone.utc
# Head position of the change log that sync consumers are measured against.
LOG_HEAD = 281474976710656
# "Now" of the dashboards: the end of the data's activity year.
DASHBOARD_NOW = dt.datetime(2026, 1, 1, tzinfo=UTC)
# Total storage split across tenants by the storage estimate (10 GiB).
TOTAL_STORAGE_BYTES = 10737418240


def tenant_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every tenant with residency settings and user count, newest first."""
    return reports.tenant_overview(read_table(spark, root, "projects"), read_table(spark, root, "app_users"))


def traffic_feed(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest logged requests with tenant names and metadata fields."""
    return reports.traffic_feed(read_table(spark, root, "query_log"), read_table(spark, root, "projects"), 20)


def replication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Each sync consumer's lag behind the change-log head."""
    return reports.replication_lag(
        read_table(spark, root, "replication_slots"), read_table(spark, root, "sync_sessions"), LOG_HEAD
    )


def resolve_tenant(spark: SparkSession, root: str) -> DataFrame:
    """The tenant each logged request's namespace names."""
    log = read_table(spark, root, "query_log").select("id", "namespace").dropDuplicates(["id"])
    return reports.resolve_tenant(log, read_table(spark, root, "projects")).select(
        "id", "namespace", "tenant_id", "match_kind"
    )


def recent_event_count(spark: SparkSession, root: str) -> DataFrame:
    """Events per tenant in the 30 days before the dashboard's now."""
    return reports.recent_event_count(read_table(spark, root, "query_log"), F.lit(DASHBOARD_NOW), 30)


def platform_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-row platform summary."""
    t = {n: read_table(spark, root, n) for n in ("projects", "app_users", "user_history", "user_changes")}
    return reports.platform_metrics(t["projects"], t["app_users"], t["user_history"], t["user_changes"])


def tenant_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant user rows and writes, zero when none."""
    return reports.tenant_metrics(
        read_table(spark, root, "projects"), read_table(spark, root, "app_users"), read_table(spark, root, "user_changes")
    )


def region_share(spark: SparkSession, root: str) -> DataFrame:
    """Each storage region's share of all user rows."""
    return reports.region_share(read_table(spark, root, "app_users"))


def active_sessions_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Active edge sync sessions per region."""
    return reports.active_sessions_by_region(read_table(spark, root, "sync_sessions"))


def latest_sync_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's latest sync, furthest flushed position and age label."""
    return reports.latest_sync_by_tenant(read_table(spark, root, "sync_sessions"), F.lit(DASHBOARD_NOW))


def tenant_sync_lag(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's sync lag behind the change-log head, with an alert level."""
    return reports.tenant_sync_lag(read_table(spark, root, "sync_sessions"), LOG_HEAD)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of live, history and their freshly written staging snapshots."""
    paths = write_staging(spark, root, STAGING_SEED, "reconcile_counts")
    return reports.reconcile_counts(
        {
            "app_users": read_table(spark, root, "app_users"),
            "user_history": read_table(spark, root, "user_history"),
            "app_users_staging": spark.read.parquet(paths["app_users"]),
            "user_history_staging": spark.read.parquet(paths["user_history"]),
        }
    )


def traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total logged requests and failed (ERROR) requests over the whole log."""
    from terrane.streaming.traffic import traffic_totals

    return traffic_totals(read_table(spark, root, "query_log")).select(
        F.col("total_requests").cast("bigint"), F.col("failed_requests").cast("bigint")
    )


def tenant_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's requests, failures, acting users and 95th percentile latency per day, the basis for billing."""
    return reports.daily_usage(read_table(spark, root, "query_log"))


def storage_estimate(spark: SparkSession, root: str) -> DataFrame:
    """The total storage split evenly across tenants, in human-readable units."""
    return reports.storage_estimate(read_table(spark, root, "projects"), TOTAL_STORAGE_BYTES)


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest logged events."""
    log = read_table(spark, root, "query_log").select("id", "event_type", "title", "tenant_id", "occurred_at")
    return reports.top_distinct(log, [F.col("occurred_at").desc(), F.col("id").desc()], ["id"], 10)


# Page of the stable paging job.
PAGE_OFFSET = 200
PAGE_SIZE = 100


def page_rows(spark: SparkSession, root: str) -> DataFrame:
    """One page of users in (id, region_code) order."""
    users = read_table(spark, root, "app_users")
    return reports.top_distinct(users, [F.col("id").asc(), F.col("region_code").asc()], ["id", "region_code"],
                                PAGE_SIZE, PAGE_OFFSET)


# Namespace and page served by the console read job.
CONSOLE_NAMESPACE = "nordwellelogistik"


def audit_event(spark: SparkSession, namespace: str, tenant_id: str | None, region_code: str | None) -> DataFrame:
    """One READ audit event for a console read of ``namespace``."""
    row = (str(uuid.uuid4()), "READ", "Table read", f"console read of {namespace}", tenant_id,
           region_code or "US", namespace, None, None, None, dt.datetime.now(UTC))
    return spark.createDataFrame([row], schema("query_log"))


def console_log(spark: SparkSession) -> str:
    """Where all console reads are logged, in the columns of the query log."""
    return f"{shared_dir(spark)}/terrane/console_query_log"


def governed_table_read(spark: SparkSession, root: str) -> DataFrame:
    """One masked page of a tenant's users, resolved from its namespace, with an audit event."""
    projects = read_table(spark, root, "projects")
    req = spark.createDataFrame([(CONSOLE_NAMESPACE,)], "namespace string")
    hit = reports.resolve_tenant(req, projects).join(
        projects.select("tenant_id", "region_code"), "tenant_id", "left"
    ).first()
    tenant = hit["tenant_id"] if hit else None
    event = audit_event(spark, CONSOLE_NAMESPACE, tenant, hit["region_code"] if hit else None)
    event.write.mode("append").parquet(console_log(spark))
    ctx = Context(role="support", tenant_id=tenant)
    users = access.tenant_filter(read_table(spark, root, "app_users"), ctx)
    masked = masking.mask_table(users, masking.USERS_RULES, ctx)
    return reports.top_distinct(masked, [F.col("id").asc(), F.col("region_code").asc()], ["id", "region_code"], 100, 0)


TENANT_OVERVIEW_SQL = """
SELECT p.tenant_id, p.company_name, p.region_pin, p.fpe_enabled, p.region_code, p.created_at,
       coalesce(c.n, 0) AS user_count
FROM projects p LEFT JOIN (SELECT tenant_id, count(*) AS n FROM app_users GROUP BY tenant_id) c USING (tenant_id)
ORDER BY p.created_at DESC, p.tenant_id
"""

TRAFFIC_FEED_SQL = """
WITH newest AS (SELECT DISTINCT * FROM query_log ORDER BY occurred_at DESC, id DESC LIMIT 20),
obj AS (SELECT *, coalesce(json_valid(metadata) AND json_type(metadata) = 'OBJECT', false) AS is_obj FROM newest)
SELECT o.id, o.event_type, o.title, o.description, o.tenant_id, o.region_code, o.occurred_at,
       coalesce(p.company_name, 'public') AS company_name,
       CASE WHEN is_obj AND coalesce(json_extract_string(metadata, '$.gateway_node'), '') <> ''
            THEN json_extract_string(metadata, '$.gateway_node') ELSE 'L7-Edge-Unknown' END AS gateway_node,
       CASE WHEN is_obj AND coalesce(json_extract_string(metadata, '$.asn'), '') <> ''
            THEN json_extract_string(metadata, '$.asn') ELSE 'Unknown ASN' END AS asn,
       CASE WHEN is_obj AND coalesce(json_extract_string(metadata, '$.ip'), '') <> ''
            THEN json_extract_string(metadata, '$.ip') ELSE '0.0.0.0' END AS ip,
       CASE WHEN is_obj THEN coalesce(TRY_CAST(json_extract_string(metadata, '$.latency_ms') AS BIGINT), 0) ELSE 0 END
           AS latency_ms
FROM obj o LEFT JOIN projects p ON o.tenant_id = p.tenant_id
ORDER BY o.occurred_at DESC, o.id DESC
"""

REPLICATION_LAG_SQL = f"""
SELECT s.slot_name, s.plugin, s.slot_type, s.active,
       coalesce({LOG_HEAD} - s.confirmed_flush_lsn, 0) AS lag_bytes,
       CASE WHEN s.confirmed_flush_lsn IS NULL THEN 'CRITICAL'
            WHEN {LOG_HEAD} - s.confirmed_flush_lsn < 104857600 THEN 'OK'
            WHEN {LOG_HEAD} - s.confirmed_flush_lsn < 524288000 THEN 'WARNING' ELSE 'CRITICAL' END AS alert_level,
       coalesce(c.client, 'not connected') AS client, s.confirmed_flush_lsn
FROM replication_slots s
LEFT JOIN (SELECT backend_pid, min(id) AS client FROM sync_sessions WHERE is_active GROUP BY backend_pid) c
       ON c.backend_pid = s.active_pid
"""

RESOLVE_TENANT_SQL = """
WITH log AS (SELECT DISTINCT id, namespace FROM query_log),
exact AS (SELECT company_name AS k, arg_min(tenant_id, (created_at, id)) AS t FROM projects GROUP BY 1),
loose AS (SELECT replace(lower(company_name), ' ', '') AS k, arg_min(tenant_id, (created_at, id)) AS t
          FROM projects GROUP BY 1)
SELECT l.id, l.namespace, coalesce(e.t, s.t) AS tenant_id,
       CASE WHEN e.t IS NOT NULL THEN 'exact' WHEN s.t IS NOT NULL THEN 'sanitized' END AS match_kind
FROM log l LEFT JOIN exact e ON l.namespace = e.k LEFT JOIN loose s ON l.namespace = s.k
"""

RECENT_EVENT_COUNT_SQL = """
SELECT tenant_id, count(*) AS event_count FROM query_log
WHERE occurred_at >= TIMESTAMPTZ '2025-12-02 00:00:00+00' AND occurred_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY tenant_id
"""

PLATFORM_METRICS_SQL = """
SELECT (SELECT count(*) FROM projects) AS tenant_count,
       (SELECT count(*) FROM app_users) AS total_users,
       (SELECT count(*) FROM app_users WHERE region_code = 'US') AS us_users,
       (SELECT count(*) FROM app_users WHERE region_code = 'EU') AS eu_users,
       (SELECT count(*) FROM app_users WHERE region_code = 'AF') AS af_users,
       (SELECT count(*) FROM user_history) AS history_rows,
       (SELECT count(DISTINCT seq) FROM user_changes WHERE op IN ('I', 'U', 'D')) AS total_writes
"""

TENANT_METRICS_SQL = """
WITH c AS (SELECT DISTINCT seq, op, id, tenant_id, commit_ts FROM user_changes WHERE op IN ('I', 'U', 'D')),
w AS (
    SELECT seq, CASE WHEN op = 'D' THEN
        (SELECT arg_max_null(p.tenant_id, (p.commit_ts, p.seq)) FROM c p
         WHERE p.id = c.id AND p.op IN ('I', 'U') AND (p.commit_ts < c.commit_ts OR (p.commit_ts = c.commit_ts AND p.seq < c.seq)))
        ELSE tenant_id END AS t
    FROM c
),
writes AS (SELECT t AS tenant_id, count(*) AS n FROM w WHERE t IS NOT NULL GROUP BY t),
rows_ AS (SELECT tenant_id, count(*) AS n FROM app_users GROUP BY tenant_id)
SELECT p.tenant_id, coalesce(r.n, 0) AS total_user_rows, coalesce(wr.n, 0) AS total_writes,
       CASE WHEN p.region_code = 'US' THEN coalesce(r.n, 0) ELSE 0 END AS us_user_rows,
       CASE WHEN p.region_code = 'EU' THEN coalesce(r.n, 0) ELSE 0 END AS eu_user_rows,
       CASE WHEN p.region_code = 'AF' THEN coalesce(r.n, 0) ELSE 0 END AS af_user_rows
FROM projects p LEFT JOIN rows_ r USING (tenant_id) LEFT JOIN writes wr USING (tenant_id)
"""

REGION_SHARE_SQL = """
WITH t AS (SELECT count(*) AS total FROM app_users),
r AS (SELECT code, (SELECT count(*) FROM app_users WHERE region_code = code) AS n FROM (VALUES ('US'), ('EU'), ('AF')) v(code))
SELECT code AS region_code, n AS user_rows,
       CAST(CASE WHEN total = 0 THEN 0 ELSE floor((n * 200 + total) / (total * 2)) END AS INTEGER) AS share_pct
FROM r, t
"""

ACTIVE_SESSIONS_SQL = "SELECT region_code, count(*) AS active_sessions FROM sync_sessions WHERE is_active GROUP BY region_code"

LATEST_SYNC_SQL = """
WITH a AS (SELECT tenant_id, max(connected_at) AS last_connected_at, max(last_flush_lsn) AS last_flush_lsn
           FROM sync_sessions GROUP BY tenant_id),
b AS (SELECT *, floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(last_connected_at)) / 1000000) AS age FROM a)
SELECT tenant_id, last_connected_at, last_flush_lsn,
       CASE WHEN age < 60 THEN 'just now'
            WHEN age < 3600 THEN CAST(CAST(floor(age / 60) AS BIGINT) AS VARCHAR) || 'm ago'
            WHEN age < 86400 THEN CAST(CAST(floor(age / 3600) AS BIGINT) AS VARCHAR) || 'h ago'
            ELSE CAST(CAST(floor(age / 86400) AS BIGINT) AS VARCHAR) || 'd ago' END AS age_label
FROM b
"""

TENANT_SYNC_LAG_SQL = f"""
SELECT tenant_id, count(*) FILTER (WHERE is_active) AS active_sessions, max(last_flush_lsn) AS max_flush_lsn,
       {LOG_HEAD} - max(last_flush_lsn) AS lag_bytes,
       CASE WHEN max(last_flush_lsn) IS NULL THEN 'CRITICAL'
            WHEN {LOG_HEAD} - max(last_flush_lsn) < 104857600 THEN 'OK'
            WHEN {LOG_HEAD} - max(last_flush_lsn) < 524288000 THEN 'WARNING' ELSE 'CRITICAL' END AS alert_level
FROM sync_sessions GROUP BY tenant_id
"""

RECONCILE_COUNTS_SQL = """
SELECT table_name, row_count, 'app_users, app_users_staging, user_history, user_history_staging' AS table_list FROM (
    SELECT 'app_users' AS table_name, count(*) AS row_count FROM app_users
    UNION ALL SELECT 'user_history', count(*) FROM user_history
    UNION ALL SELECT 'app_users_staging', count(*) FROM app_users
    UNION ALL SELECT 'user_history_staging', count(*) FROM user_history
)
"""

STORAGE_ESTIMATE_SQL = f"""
WITH n AS (SELECT greatest(count(*), 1) AS n FROM projects),
s AS (SELECT tenant_id, CAST(floor({TOTAL_STORAGE_BYTES} / n) AS BIGINT) AS b FROM projects, n)
SELECT tenant_id, b AS storage_est_bytes,
       CASE WHEN round(b) < 10240 THEN CAST(CAST(round(b) AS BIGINT) AS VARCHAR) || ' bytes'
            WHEN round(b / 1024.0) < 10240 THEN CAST(CAST(round(b / 1024.0) AS BIGINT) AS VARCHAR) || ' kB'
            WHEN round(b / 1048576.0) < 10240 THEN CAST(CAST(round(b / 1048576.0) AS BIGINT) AS VARCHAR) || ' MB'
            WHEN round(b / 1073741824.0) < 10240 THEN CAST(CAST(round(b / 1073741824.0) AS BIGINT) AS VARCHAR) || ' GB'
            ELSE CAST(CAST(round(b / 1099511627776.0) AS BIGINT) AS VARCHAR) || ' TB' END AS storage_est
FROM s
"""

RECENT_EVENTS_SQL = """
SELECT DISTINCT id, event_type, title, tenant_id, occurred_at FROM query_log
ORDER BY occurred_at DESC, id DESC LIMIT 10
"""

PAGE_ROWS_SQL = f"SELECT DISTINCT * FROM app_users ORDER BY id, region_code LIMIT {PAGE_SIZE} OFFSET {PAGE_OFFSET}"

GOVERNED_TABLE_READ_SQL = f"""
WITH t AS (
    SELECT coalesce(
        (SELECT arg_min(tenant_id, (created_at, id)) FROM projects WHERE company_name = '{CONSOLE_NAMESPACE}'),
        (SELECT arg_min(tenant_id, (created_at, id)) FROM projects
         WHERE replace(lower(company_name), ' ', '') = '{CONSOLE_NAMESPACE}')) AS tenant_id
)
SELECT DISTINCT * FROM ({q.masked_users('app_users', masking.READ_MASK_SEED, None, 'tenant_id = (SELECT tenant_id FROM t)')})
ORDER BY id, region_code LIMIT 100
"""

TRAFFIC_SUMMARY_SQL = """
SELECT count(*) AS total_requests, count(*) FILTER (WHERE event_type = 'ERROR') AS failed_requests FROM query_log
"""

TENANT_DAILY_USAGE_SQL = """
WITH events AS (
    SELECT DISTINCT id, tenant_id, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS usage_day, event_type, actor_id,
           CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT'
                     AND json_type(metadata, '$.latency_ms') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(metadata, '$.latency_ms') AS BIGINT) END AS latency
    FROM query_log
)
SELECT tenant_id, usage_day, count(*) AS requests, count(*) FILTER (WHERE event_type = 'ERROR') AS failed_requests,
       count(DISTINCT actor_id) AS actors,
       list_sort(list(latency) FILTER (WHERE latency IS NOT NULL))[CAST((count(latency) * 95 + 99) // 100 AS BIGINT)] AS latency_p95_ms
FROM events GROUP BY tenant_id, usage_day
"""
