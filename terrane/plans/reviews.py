"""Ready-made reports for access, key and account reviews, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrane.operators import reviews
from terrane.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def key_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """How many stored tokens each key version of a tenant still protects, and when its old keys expire."""
    return reviews.key_usage(*_tables(spark, root, "projects", "key_rotations", "stored_tokens"))


def developer_overview(spark: SparkSession, root: str) -> DataFrame:
    """Projects, keys and stored users that each developer account is responsible for."""
    return reviews.developer_overview(*_tables(spark, root, "projects", "api_keys", "app_users"))


def tenant_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's console reads and SQL runs with every user row they touched."""
    return reviews.tenant_audit_trail(*_tables(spark, root, "query_log", "projects", "touched_rows", "app_users"))


KEY_USAGE_SQL = f"""
WITH v AS (SELECT id AS project_id, fpe_key_version AS key_version FROM projects
           UNION SELECT project_id, key_version_from FROM key_rotations UNION SELECT project_id, key_version FROM stored_tokens),
r AS (
    SELECT v.project_id, p.tenant_id, v.key_version, v.key_version = p.fpe_key_version AS is_current,
           (SELECT count(*) FROM stored_tokens t WHERE t.project_id = v.project_id AND t.key_version = v.key_version) AS token_count,
           CASE WHEN v.key_version <> p.fpe_key_version THEN
               (SELECT max(rotated_at + to_days(coalesce(retention_days, {reviews.RETENTION_DAYS}))) FROM key_rotations k
                WHERE k.project_id = v.project_id AND k.key_version_from = v.key_version) END AS expires_at
    FROM v JOIN projects p ON p.id = v.project_id
)
SELECT *, max(expires_at) OVER (PARTITION BY project_id) AS last_old_key_expires_at FROM r
"""

DEVELOPER_OVERVIEW_SQL = """
SELECT developer_id, count(*) AS projects, count(*) FILTER (fpe_enabled) AS tokenizing_projects,
       (SELECT count(*) FROM api_keys k JOIN projects q ON q.id = k.project_id
        WHERE q.developer_id = p.developer_id AND k.status = 'Active') AS active_keys,
       (SELECT max(last_used_at) FROM api_keys k JOIN projects q ON q.id = k.project_id
        WHERE q.developer_id = p.developer_id) AS last_key_use,
       (SELECT count(*) FROM app_users u WHERE u.tenant_id IN
        (SELECT q.tenant_id FROM projects q WHERE q.developer_id = p.developer_id)) AS user_rows
FROM projects p GROUP BY developer_id
"""

TENANT_AUDIT_TRAIL_SQL = """
WITH e AS (SELECT DISTINCT id, tenant_id, event_type, occurred_at, actor_id FROM query_log WHERE event_type IN ('READ', 'QUERY')),
p AS (SELECT tenant_id, arg_min(region_pin, (created_at, id)) AS pin FROM projects GROUP BY tenant_id),
u AS (SELECT DISTINCT region_code, id, tenant_id FROM app_users)
SELECT e.id AS event_id, e.tenant_id, e.event_type, e.occurred_at, e.actor_id, t.region_code, t.user_id,
       u.tenant_id AS owner_tenant_id, u.tenant_id = e.tenant_id AS own_data,
       CASE WHEN t.event_id IS NOT NULL THEN p.pin = 'Multi-Region' OR contains(p.pin, t.region_code) END AS region_allowed
FROM e JOIN p ON p.tenant_id = e.tenant_id LEFT JOIN (SELECT DISTINCT * FROM touched_rows) t ON t.event_id = e.id
LEFT JOIN u ON u.region_code = t.region_code AND u.id = t.user_id
"""
