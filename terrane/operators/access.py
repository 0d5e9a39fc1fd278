"""Row access: tenant isolation, console filters, environments and sync buckets.

The tenant predicate is a literal, so it reaches the Parquet scan as a
pushed filter.  Governed SQL registers filtered, masked views in a session of
its own, so user text can only ever see those views.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.context import Context
from terrane.operators import masking


def first_project(projects: DataFrame, match: Column) -> DataFrame:
    """Among the projects meeting ``match``, the earliest created, then smallest id."""
    return projects.where(match).orderBy(F.col("created_at").asc(), F.col("id").asc()).limit(1)


def tenant_of_company(projects: DataFrame, company_name: str) -> str | None:
    """The tenant id of the project named ``company_name`` (one-row lookup), or None."""
    row = first_project(projects, F.col("company_name") == company_name).select("tenant_id").first()
    return row[0] if row else None


def tenant_filter(df: DataFrame, ctx: Context, column: str = "tenant_id") -> DataFrame:
    """The context tenant's rows; no tenant gives no rows; the admin sees all."""
    if ctx.is_admin:
        return df
    if ctx.tenant_id is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(ctx.tenant_id))


def tenant_write_check(rows: DataFrame, ctx: Context, column: str = "tenant_id") -> DataFrame:
    """Adds ``accepted``: true only when the row's tenant equals the context tenant."""
    if ctx.tenant_id is None:
        ok = F.lit(False)
    else:
        ok = F.coalesce(F.col(column) == F.lit(ctx.tenant_id), F.lit(False))
    return rows.withColumn("accepted", ok)


def split_writes(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a ``tenant_write_check`` result."""
    return checked.where(F.col("accepted")), checked.where(~F.col("accepted"))


def store_checked(checked: DataFrame, path: str) -> DataFrame:
    """A ``tenant_write_check`` result written to ``path`` and read back.

    Accepted and rejected writes lie in separate folders; ``split_writes`` of
    the result reads one of them each.
    """
    checked.write.partitionBy("accepted").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path)


# Operators of the console's column filter.
TEXT_OPS = ("=", "!=")
NUMBER_OPS = (">", "<", ">=", "<=")
MATCH_OPS = ("LIKE", "ILIKE")


def condition(column: str, op: str, value: str) -> Column:
    """One console condition; every value is compared as text or as a number.

    NULL reads as ''.  '=' and '!=' compare text exactly; '>', '<', '>=', '<='
    compare numbers ('' is 0, non-numeric text makes the test false); 'LIKE'
    and 'ILIKE' are substring tests, with '%' and '_' taken literally.
    """
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    value = "" if value is None else str(value)
    if op == "=":
        return text == F.lit(value)
    if op == "!=":
        return text != F.lit(value)
    if op in NUMBER_OPS:
        left = F.when(text == "", F.lit(0.0)).otherwise(text.try_cast("double"))
        right = 0.0 if value == "" else F.lit(value).try_cast("double")
        cmp = {
            ">": left > right, "<": left < right, ">=": left >= right, "<=": left <= right,
        }[op]
        return F.coalesce(cmp, F.lit(False))
    if op == "LIKE":
        return text.contains(F.lit(value))
    if op == "ILIKE":
        return F.lower(text).contains(F.lit(value.lower()))
    raise ValueError(f"unknown filter operator: {op!r}")


def explorer_filter(df: DataFrame, conditions: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rows meeting every (column, operator, value) condition, over the whole table."""
    pred = F.lit(True)
    for column, op, value in conditions:
        pred = pred & condition(column, op, value)
    return df.where(pred)


def environment_view(live: DataFrame, staging: DataFrame, ctx: Context) -> DataFrame:
    """The anonymized snapshot in the 'staging' environment, live rows otherwise."""
    return staging if ctx.environment == "staging" else live


# Columns a sync client may receive.
SYNC_ALLOWLIST = ("id", "tenant_id", "region_code", "created_at", "valid_from", "valid_to")


def bucket_instances(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tenants, tenant-regions) with at least one active sync session."""
    active = sessions.where(F.col("is_active"))
    tenants = active.select(F.col("tenant_id").alias("bucket_tenant_id")).distinct()
    regions = active.select(
        F.col("tenant_id").alias("bucket_tenant_id"), F.col("region_code").alias("bucket_region_code")
    ).distinct()
    return tenants, regions


def sync_buckets(live: DataFrame, history: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows of the three sync buckets per subscribed instance, allowlisted columns only.

    'user_data' and 'user_history' are keyed by tenant, 'region_scoped_data'
    by tenant and region.  Each full row appears once per instance.
    """
    tenants, regions = bucket_instances(sessions)
    live_rows = live.distinct().select(*SYNC_ALLOWLIST)
    hist_rows = history.distinct().select(*SYNC_ALLOWLIST)
    cols = ["bucket", "bucket_tenant_id", "bucket_region_code", *SYNC_ALLOWLIST]
    by_tenant = live_rows.join(tenants, live_rows.tenant_id == tenants.bucket_tenant_id)
    user_data = by_tenant.select(
        F.lit("user_data").alias("bucket"), "bucket_tenant_id",
        F.lit(None).cast("string").alias("bucket_region_code"), *SYNC_ALLOWLIST,
    )
    hist = hist_rows.join(tenants, hist_rows.tenant_id == tenants.bucket_tenant_id).select(
        F.lit("user_history").alias("bucket"), "bucket_tenant_id",
        F.lit(None).cast("string").alias("bucket_region_code"), *SYNC_ALLOWLIST,
    )
    scoped = live_rows.join(
        regions,
        (live_rows.tenant_id == regions.bucket_tenant_id) & (live_rows.region_code == regions.bucket_region_code),
    ).select(F.lit("region_scoped_data").alias("bucket"), "bucket_tenant_id", "bucket_region_code", *SYNC_ALLOWLIST)
    return user_data.select(*cols).unionByName(hist.select(*cols)).unionByName(scoped.select(*cols))


# Masking helpers offered to ad-hoc SQL in governed sessions, as SQL functions.
SQL_FUNCTIONS = (
    "CREATE TEMPORARY FUNCTION mask_last4(s STRING) RETURNS STRING "
    "RETURN CASE WHEN s IS NULL THEN NULL ELSE concat('***-**-', right(s, 4)) END",
    "CREATE TEMPORARY FUNCTION mask_email(s STRING) RETURNS STRING "
    "RETURN CASE WHEN s IS NULL THEN NULL WHEN instr(s, '@') = 0 THEN '******' "
    "ELSE concat(left(substring_index(s, '@', 1), 2), '******@', substr(s, instr(s, '@') + 1)) END",
    "CREATE TEMPORARY FUNCTION mask_partial(s STRING, head INT, pad STRING, tail INT) RETURNS STRING "
    "RETURN CASE WHEN s IS NULL THEN NULL ELSE concat(left(s, head), pad, right(s, tail)) END",
)


def governed_views(
    tables: Mapping[str, DataFrame], ctx: Context, rules: Mapping[str, Mapping[str, masking.Rule]]
) -> dict[str, DataFrame]:
    """Each table filtered to the context tenant, then masked for the context role."""
    return {
        name: masking.mask_table(tenant_filter(df, ctx), rules.get(name, {}), ctx)
        for name, df in tables.items()
    }


def governed_session(
    spark: SparkSession,
    loaders: Mapping[str, Callable[[SparkSession], DataFrame]],
    ctx: Context,
    rules: Mapping[str, Mapping[str, masking.Rule]],
) -> SparkSession:
    """A new session whose only temporary views are the governed tables.

    ``loaders`` build each table in the given session.  The new session shares
    the cluster but not the caller's temporary views, the views shadow the
    shared table names, and SQL directly on files is switched off, so user
    text cannot reach the raw rows.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    for statement in SQL_FUNCTIONS:
        session.sql(statement)
    tables = {name: load(session) for name, load in loaders.items()}
    for name, view in governed_views(tables, ctx, rules).items():
        view.createOrReplaceTempView(name)
    return session


def governed_sql(
    spark: SparkSession,
    text: str,
    loaders: Mapping[str, Callable[[SparkSession], DataFrame]],
    ctx: Context,
    rules: Mapping[str, Mapping[str, masking.Rule]],
) -> DataFrame:
    """Run one ad-hoc query over the tenant's filtered, masked views only.

    As a subquery the text can be nothing but a query.  Catalog tables and
    global temporary views, which all sessions share, appear in its analyzed
    plan under a qualified name and are refused, in nested queries too.
    """
    query = governed_session(spark, loaders, ctx, rules).sql(f"SELECT * FROM (\n{text.strip().rstrip(';')}\n)")
    shared = re.findall(r"SubqueryAlias (\S+\.\S+)", query._jdf.queryExecution().analyzed().toString())
    if shared:
        raise PermissionError(f"the query reads tables outside the governed views: {', '.join(sorted(set(shared)))}")
    return query


def residency_violations(users: DataFrame, projects: DataFrame) -> DataFrame:
    """Stored rows whose region the tenant's residency pin does not allow.

    Allowed: pin 'Multi-Region', or a pin containing the region code
    (case-sensitive).  Rows whose tenant has no project are skipped.
    """
    p = projects.select("tenant_id", "region_pin")
    joined = users.select("id", "region_code", "tenant_id").join(p, "tenant_id")
    allowed = (F.col("region_pin") == "Multi-Region") | F.col("region_pin").contains(F.col("region_code"))
    return joined.where(~allowed).select("id", "region_code", "tenant_id", "region_pin").distinct()


def residency_summary(users: DataFrame, projects: DataFrame) -> DataFrame:
    """Per tenant with a project: stored rows, rows its pin allows, and rows it does not.

    The same rule as ``residency_violations``; counts are partial aggregates
    combined after the shuffle, so a large tenant costs no more than others.
    """

    pins = projects.select("tenant_id", "region_pin")
    joined = users.select("tenant_id", "region_code").join(pins, "tenant_id")
    allowed = (F.col("region_pin") == "Multi-Region") | F.col("region_pin").contains(F.col("region_code"))
    return joined.groupBy("tenant_id", "region_pin").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_if(allowed).alias("allowed_rows"),
        F.count_if(~allowed).alias("violating_rows"),
    )


# Home region named by each residency pin; 'Multi-Region' lists the tenant under US only.
PIN_REGIONS = {"US-East": "US", "EU-Central": "EU", "AF-South": "AF", "Multi-Region": "US"}


def tenants_by_region(projects: DataFrame) -> DataFrame:
    """Each tenant under its region code and under the region its pin names."""
    pin = F.col("region_pin")
    pin_region = F.lit(None).cast("string")
    for name, region in reversed(list(PIN_REGIONS.items())):
        pin_region = F.when(pin == name, F.lit(region)).otherwise(pin_region)
    regions = F.filter(F.array(F.col("region_code"), pin_region), lambda r: r.isNotNull())
    return projects.select("tenant_id", F.explode(regions).alias("region")).distinct()


def active_keys(keys: DataFrame, projects: DataFrame) -> DataFrame:
    """Every active API key with its project's company and owner, newest first within a company."""
    owners = projects.select(F.col("id").alias("project_id"), "company_name", "developer_id")
    return keys.where(F.col("status") == "Active").join(owners, "project_id", "left").select(
        "id", "project_id", "company_name", "developer_id", "name", "key_type", "created_at", "last_used_at"
    ).orderBy(F.col("company_name").asc_nulls_last(), F.col("created_at").desc(), F.col("id").asc())


def registry_listing(projects: DataFrame) -> DataFrame:
    """Tenants with tokenization on, newest first."""
    return (
        projects.where(F.col("fpe_enabled"))
        .select(
            "id", "tenant_id", "company_name", "region_pin", "fpe_enabled", "fpe_key_version",
            "fpe_enabled_at", "created_at",
        )
        .orderBy(F.col("created_at").desc(), F.col("id").asc())
    )


def project_policy(policies: DataFrame, project_id: str) -> DataFrame:
    """One project's tokenization policy: its column rules, by table and column."""
    return (
        policies.where(F.col("project_id") == F.lit(project_id))
        .select("table_name", "column_name", "fpe_type", "created_at", "created_by")
        .orderBy("table_name", "column_name", "created_at")
    )
