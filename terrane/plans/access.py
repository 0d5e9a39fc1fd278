"""Ready-made access jobs over a folder of tables: tenant isolation and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.context import Context
from terrane.operators import access, masking
from terrane.session import run_dir
from terrane.sources.tables import read_table

# Tenants named by the governance jobs below.
HOT_US_TENANT = "Harbor Lumen Retail"
EU_TENANT = "Nordwelle Logistik"


def with_source(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("source", F.lit(source))


def live_and_history(spark: SparkSession, root: str) -> DataFrame:
    """Live users (source 'live') and archived versions (source 'history') together."""
    live = with_source(read_table(spark, root, "app_users"), "live")
    hist = with_source(read_table(spark, root, "user_history"), "history")
    return live.unionByName(hist)


def tenant_context(spark: SparkSession, root: str, company: str, role: str = "developer") -> Context:
    projects = read_table(spark, root, "projects")
    return Context(role=role, tenant_id=access.tenant_of_company(projects, company))


def tenant_filter(spark: SparkSession, root: str) -> DataFrame:
    """The Harbor Lumen Retail tenant's live and historical user rows."""
    ctx = tenant_context(spark, root, HOT_US_TENANT)
    return access.tenant_filter(live_and_history(spark, root), ctx)


def tenant_write_check(spark: SparkSession, root: str) -> DataFrame:
    """Incoming inserts and updates, accepted only for the session's own tenant.

    Accepted and rejected writes are stored in folders of their own, so what
    applies the writes reads the accepted folder only.
    """
    ctx = tenant_context(spark, root, HOT_US_TENANT)
    writes = (
        read_table(spark, root, "user_changes")
        .where(F.col("op").isin("I", "U"))
        .select("seq", "id", "tenant_id")
        .dropDuplicates(["seq"])
    )
    return access.store_checked(access.tenant_write_check(writes, ctx), run_dir(spark, "tenant_write_check"))


# Console conditions of the explorer job.
EXPLORER_CONDITIONS = [("region_code", "=", "EU"), ("national_id_number", ">=", "500000000"), ("email", "ILIKE", "MAILBOX")]


def explorer_filter(spark: SparkSession, root: str) -> DataFrame:
    """Users meeting every console condition, over the whole table."""
    return access.explorer_filter(read_table(spark, root, "app_users"), EXPLORER_CONDITIONS)


def sync_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Contents of every subscribed sync bucket, allowlisted columns only."""
    return access.sync_buckets(
        read_table(spark, root, "app_users"),
        read_table(spark, root, "user_history"),
        read_table(spark, root, "sync_sessions"),
    )


# Ad-hoc query of the governed SQL job.
GOVERNED_QUERY = "SELECT region_code, count(*) AS n, count(ssn) AS with_ssn FROM app_users GROUP BY region_code"


def governed_sql(spark: SparkSession, root: str) -> DataFrame:
    """A tenant's ad-hoc SQL over its own filtered, masked views."""
    ctx = tenant_context(spark, root, EU_TENANT)
    loaders = {
        "app_users": lambda s: read_table(s, root, "app_users"),
        "user_history": lambda s: read_table(s, root, "user_history"),
    }
    rules = {"app_users": masking.USERS_RULES, "user_history": masking.USERS_RULES}
    return access.governed_sql(spark, GOVERNED_QUERY, loaders, ctx, rules)


def residency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored user rows in a region the tenant's pin does not allow."""
    return access.residency_violations(read_table(spark, root, "app_users"), read_table(spark, root, "projects"))


def residency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: stored user rows, and how many sit where its residency pin allows."""
    return access.residency_summary(read_table(spark, root, "app_users"), read_table(spark, root, "projects"))


def tenants_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Every tenant under each region its code or pin names."""
    return access.tenants_by_region(read_table(spark, root, "projects"))


def api_key_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every project's active API keys with company and owner, for key reviews."""
    return access.active_keys(read_table(spark, root, "api_keys"), read_table(spark, root, "projects"))


def registry_listing(spark: SparkSession, root: str) -> DataFrame:
    """Tokenizing tenants, newest first."""
    return access.registry_listing(read_table(spark, root, "projects"))


def _tenant_sql(company: str) -> str:
    return (
        f"(SELECT tenant_id FROM projects WHERE company_name = '{company}' "
        "ORDER BY created_at, id LIMIT 1)"
    )


TENANT_ROWS_SQL = f"""
SELECT *, 'live' AS source FROM app_users WHERE tenant_id = {_tenant_sql(HOT_US_TENANT)}
UNION ALL
SELECT *, 'history' AS source FROM user_history WHERE tenant_id = {_tenant_sql(HOT_US_TENANT)}
"""

WRITE_CHECK_SQL = f"""
SELECT DISTINCT seq, id, tenant_id, coalesce(tenant_id = {_tenant_sql(HOT_US_TENANT)}, false) AS accepted
FROM user_changes WHERE op IN ('I', 'U')
"""

EXPLORER_SQL = """
SELECT * FROM app_users
WHERE coalesce(region_code, '') = 'EU'
  AND coalesce(CASE WHEN coalesce(CAST(national_id_number AS VARCHAR), '') = '' THEN 0.0
                    ELSE TRY_CAST(CAST(national_id_number AS VARCHAR) AS DOUBLE) END >= 500000000, false)
  AND contains(lower(coalesce(email, '')), 'mailbox')
"""

SYNC_BUCKETS_SQL = """
WITH active AS (SELECT DISTINCT tenant_id, region_code FROM sync_sessions WHERE is_active),
     tenants AS (SELECT DISTINCT tenant_id FROM active),
     live AS (SELECT DISTINCT * FROM app_users),
     hist AS (SELECT DISTINCT * FROM user_history)
SELECT 'user_data' AS bucket, t.tenant_id AS bucket_tenant_id, CAST(NULL AS VARCHAR) AS bucket_region_code,
       l.id, l.tenant_id, l.region_code, l.created_at, l.valid_from, l.valid_to
FROM live l JOIN tenants t ON l.tenant_id = t.tenant_id
UNION ALL
SELECT 'user_history', t.tenant_id, NULL, h.id, h.tenant_id, h.region_code, h.created_at, h.valid_from, h.valid_to
FROM hist h JOIN tenants t ON h.tenant_id = t.tenant_id
UNION ALL
SELECT 'region_scoped_data', a.tenant_id, a.region_code, l.id, l.tenant_id, l.region_code, l.created_at,
       l.valid_from, l.valid_to
FROM live l JOIN active a ON l.tenant_id = a.tenant_id AND l.region_code = a.region_code
"""

GOVERNED_SQL_SQL = f"""
SELECT region_code, count(*) AS n, count(ssn) AS with_ssn
FROM app_users WHERE tenant_id = {_tenant_sql(EU_TENANT)} GROUP BY region_code
"""

RESIDENCY_SQL = """
SELECT DISTINCT u.id, u.region_code, u.tenant_id, p.region_pin
FROM app_users u JOIN projects p ON u.tenant_id = p.tenant_id
WHERE NOT (p.region_pin = 'Multi-Region' OR contains(p.region_pin, u.region_code))
"""

TENANTS_BY_REGION_SQL = """
SELECT DISTINCT tenant_id, region FROM (
    SELECT tenant_id, region_code AS region FROM projects
    UNION ALL
    SELECT tenant_id, CASE region_pin WHEN 'US-East' THEN 'US' WHEN 'EU-Central' THEN 'EU'
                                      WHEN 'AF-South' THEN 'AF' WHEN 'Multi-Region' THEN 'US' END
    FROM projects
) WHERE region IS NOT NULL
"""

REGISTRY_SQL = """
SELECT id, tenant_id, company_name, region_pin, fpe_enabled, fpe_key_version, fpe_enabled_at, created_at
FROM projects WHERE fpe_enabled ORDER BY created_at DESC, id
"""

RESIDENCY_SUMMARY_SQL = """
SELECT u.tenant_id, p.region_pin, count(*) AS stored_rows,
       count(*) FILTER (WHERE p.region_pin = 'Multi-Region' OR contains(p.region_pin, u.region_code)) AS allowed_rows,
       count(*) FILTER (WHERE NOT (p.region_pin = 'Multi-Region' OR contains(p.region_pin, u.region_code)))
           AS violating_rows
FROM app_users u JOIN projects p ON u.tenant_id = p.tenant_id
GROUP BY u.tenant_id, p.region_pin
"""

API_KEY_LISTING_SQL = """
SELECT k.id, k.project_id, p.company_name, p.developer_id, k.name, k.key_type, k.created_at, k.last_used_at
FROM api_keys k LEFT JOIN projects p ON p.id = k.project_id WHERE k.status = 'Active'
ORDER BY p.company_name NULLS LAST, k.created_at DESC, k.id
"""
