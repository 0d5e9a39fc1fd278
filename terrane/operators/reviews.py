"""Reports for access, key and account reviews.

Each source is reduced to its report's key before it is joined, so that keys,
users and tokens never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days that a rotated key stays readable where the rotation names none.
RETENTION_DAYS = 30
CONSOLE_READS = ("READ", "QUERY")


def key_usage(projects: DataFrame, rotations: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per project and key version, the tokens that it protects and when it expires.

    A version counts if it is current, was rotated away or still has tokens.
    """
    expiry = F.col("rotated_at") + F.make_dt_interval(F.coalesce("retention_days", F.lit(RETENTION_DAYS)))
    retired = rotations.groupBy("project_id", F.col("key_version_from").alias("key_version")).agg(F.max(expiry).alias("expires_at"))
    used = tokens.groupBy("project_id", "key_version").agg(F.count(F.lit(1)).alias("token_count"))
    current = projects.select(F.col("id").alias("project_id"), F.col("fpe_key_version").alias("key_version"))
    versions = current.unionByName(retired, allowMissingColumns=True).unionByName(used, allowMissingColumns=True)
    versions = versions.groupBy("project_id", "key_version").agg(
        F.coalesce(F.max("token_count"), F.lit(0)).alias("token_count"), F.max("expires_at").alias("expires_at"))
    known = projects.select(F.col("id").alias("project_id"), "tenant_id", F.col("fpe_key_version").alias("_current"))
    judged = versions.join(known, "project_id").withColumn("is_current", F.col("key_version") == F.col("_current"))
    judged = judged.withColumn("expires_at", F.when(~F.col("is_current"), F.col("expires_at")))
    last = F.max("expires_at").over(Window.partitionBy("project_id"))
    return judged.select(
        "project_id", "tenant_id", "key_version", "is_current", "token_count", "expires_at", last.alias("last_old_key_expires_at"))


def developer_overview(projects: DataFrame, keys: DataFrame, users: DataFrame) -> DataFrame:
    """Per developer account: projects, tokenizing projects, active keys, last key use and stored user rows."""
    used = keys.groupBy(F.col("project_id").alias("id")).agg(
        F.count_if(F.col("status") == "Active").alias("active"), F.max("last_used_at").alias("used_at"))
    own = projects.join(used, "id", "left").groupBy("developer_id").agg(
        F.count(F.lit(1)).alias("projects"), F.count_if("fpe_enabled").alias("tokenizing_projects"),
        F.coalesce(F.sum("active"), F.lit(0)).alias("active_keys"), F.max("used_at").alias("last_key_use"))
    # Projects may share a tenant, whose users count once.
    stored = users.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"))
    rows = projects.select("developer_id", "tenant_id").distinct().join(stored, "tenant_id").groupBy("developer_id").agg(
        F.sum("n").alias("user_rows"))
    return own.join(rows, "developer_id", "left").fillna(0, ["user_rows"])


def tenant_audit_trail(log: DataFrame, projects: DataFrame, touched: DataFrame, users: DataFrame) -> DataFrame:
    """Each tenant's console reads with every user row they returned, its owner, and whether its region is allowed.

    An event that returned nothing keeps one row; a row whose user is gone has
    no owner.  Where projects share a tenant, the first one made decides.
    """
    pins = projects.groupBy("tenant_id").agg(F.min_by("region_pin", F.struct("created_at", "id")).alias("_pin"))
    events = log.where(F.col("event_type").isin(*CONSOLE_READS)).select(
        F.col("id").alias("event_id"), "tenant_id", "event_type", "occurred_at", "actor_id").dropDuplicates(["event_id"])
    owners = users.select("region_code", F.col("id").alias("user_id"), F.col("tenant_id").alias("owner_tenant_id")).dropDuplicates(
        ["region_code", "user_id"])
    # Owners are looked up by user first, so that a busy event doesn't decide how rows are dealt to tasks.
    rows = touched.select("event_id", "region_code", "user_id").distinct().join(owners, ["region_code", "user_id"], "left")
    allowed = (F.col("_pin") == "Multi-Region") | F.col("_pin").contains(F.col("region_code"))
    return events.join(pins, "tenant_id").join(rows, "event_id", "left").select(
        "event_id", "tenant_id", "event_type", "occurred_at", "actor_id", "region_code", "user_id", "owner_tenant_id",
        (F.col("owner_tenant_id") == F.col("tenant_id")).alias("own_data"),
        F.when(F.col("region_code").isNotNull(), allowed).alias("region_allowed"),
    )
