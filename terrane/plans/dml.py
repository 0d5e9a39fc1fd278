"""Ready-made write-path jobs: inserts, updates, deletes, constraints and cascades.

Each job that changes a table writes the new version into a fresh folder
under the shared checkpoint folder and returns what the job reports: the
new rows, the new table or a list of removed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.operators import access, dml
from terrane.plans import sqltext as q
from terrane.session import run_dir, written
from terrane.sources import regions
from terrane.sources.tables import read_table, schema

UTC = dt.timezone.utc
PATCHED_COLUMNS = ["email", "full_name", "ssn", "national_id_number"]
# Creation time and author of policies seeded by the platform.
SEEDED_POLICY_TS = dt.datetime(2026, 1, 1, tzinfo=UTC)
OFFBOARDED_COMPANY = "Sable Crest Health"


def _write_version(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    path = f"{run_dir(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def insert_rows(spark: SparkSession, root: str) -> DataFrame:
    """Users inserted through the change feed, appended to a new version of the live table."""
    rows = dml.inserted_rows(read_table(spark, root, "user_changes"))
    path = f"{run_dir(spark, 'insert_rows')}/app_users"
    read_table(spark, root, "app_users").write.parquet(path)
    rows.write.mode("append").parquet(path)
    return rows


def update_rows(spark: SparkSession, root: str) -> DataFrame:
    """The live users table after the feed's latest update per id."""
    patches = dml.latest_patches(read_table(spark, root, "user_changes"), PATCHED_COLUMNS)
    updated = dml.update_rows(read_table(spark, root, "app_users"), patches, PATCHED_COLUMNS)
    return _write_version(spark, updated, "update_rows", "app_users")


def delete_rows(spark: SparkSession, root: str) -> DataFrame:
    """The live users table without the rows the feed deletes."""
    keys = read_table(spark, root, "user_changes").where(F.col("op") == "D")
    kept = dml.delete_rows(read_table(spark, root, "app_users"), keys, ["region_code", "id"])
    return _write_version(spark, kept, "delete_rows", "app_users")


def seeded_ssn_policies(projects: DataFrame) -> DataFrame:
    """The default SSN policy row for every tokenizing tenant."""
    ts = F.lit(SEEDED_POLICY_TS)
    return projects.where(F.col("fpe_enabled")).select(
        dml.uuid7(ts, F.concat(F.lit("ssn-policy:"), F.col("id"))).alias("id"),
        F.col("id").alias("project_id"),
        F.lit("app_users").alias("table_name"), F.lit("ssn").alias("column_name"),
        F.lit("FF1_NUMERIC").alias("fpe_type"), ts.alias("created_at"), F.lit("system").alias("created_by"),
    )


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Default SSN policies for tokenizing tenants that lack one, appended to the policies."""
    policies = read_table(spark, root, "column_policies")
    existing = policies.where((F.col("table_name") == "app_users") & (F.col("column_name") == "ssn"))
    new = dml.insert_if_absent(existing, seeded_ssn_policies(read_table(spark, root, "projects")), ["project_id"])
    path = f"{run_dir(spark, 'insert_if_absent')}/column_policies"
    new = _write_version(spark, new, "insert_if_absent", "inserted")
    policies.write.parquet(path)
    new.write.mode("append").parquet(path)
    return new


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every constraint violation in users, likes and column policies."""
    t = {n: read_table(spark, root, n) for n in ("app_users", "likes", "posts", "column_policies")}
    return dml.check_constraints(t["app_users"], t["likes"], t["posts"], t["column_policies"])


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Users of tenants without a project, with their posts and likes, removed."""
    t = {n: read_table(spark, root, n) for n in ("projects", "app_users", "posts", "likes")}
    report, users, _, _ = dml.cascade_delete(t["projects"], t["app_users"], t["posts"], t["likes"])
    out = run_dir(spark, "cascade_delete")
    # The removed keys are found once; the other tables are written without them.
    report = written(report, f"{out}/removed")
    users.write.parquet(f"{out}/app_users")
    for name in ("posts", "likes"):
        gone = report.where(F.col("table_name") == name).select(F.col("row_id").alias("id"))
        dml.delete_rows(t[name], gone, ["id"]).write.parquet(f"{out}/{name}")
    return report


def developer_offboarding(spark: SparkSession, root: str) -> DataFrame:
    """A developer's projects, policies and key rotations removed."""
    projects = read_table(spark, root, "projects")
    owner = access.first_project(projects, F.col("company_name") == OFFBOARDED_COMPANY).select("developer_id").first()
    report, kept_projects, kept_policies, kept_rotations = dml.offboard_developer(
        projects, read_table(spark, root, "column_policies"), read_table(spark, root, "key_rotations"),
        owner[0] if owner else None,
    )
    out = run_dir(spark, "developer_offboarding")
    report.write.parquet(f"{out}/removed")
    for name, df in (("projects", kept_projects), ("column_policies", kept_policies), ("key_rotations", kept_rotations)):
        df.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/removed")


def new_user_columns() -> dict[str, F.Column]:
    """Columns added by the schema evolution job, with their defaults."""
    return {"key_version": F.lit(1).cast("int"), "consent": F.lit("unknown")}


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """The users table with the new columns backfilled; written so older readers still work."""
    evolved = dml.with_defaults(read_table(spark, root, "app_users"), new_user_columns())
    return _write_version(spark, evolved, "evolve_schema", "app_users")


def write_pinned(spark: SparkSession, root: str) -> DataFrame:
    """Posts stored under their tenant's home region."""
    pinned = dml.pin_posts(
        read_table(spark, root, "posts"), read_table(spark, root, "app_users"), read_table(spark, root, "projects")
    )
    path = f"{run_dir(spark, 'write_pinned')}/posts"
    pinned.hint("rebalance", "storage_region").write.partitionBy("storage_region").parquet(path)
    return spark.read.parquet(path).select(*pinned.columns)


# Regions read by the regional scan.
SCANNED_REGIONS = ["EU", "AF"]


def scan_regions(spark: SparkSession, root: str) -> DataFrame:
    """Users stored in the EU and AF regions, read from their partitions only."""
    users = read_table(spark, root, "app_users")
    path = f"{run_dir(spark, 'scan_regions')}/app_users"
    regions.write_by_region(users, path)
    return regions.read_partitions(spark, path, SCANNED_REGIONS).select(*users.columns)


def ingest_reasons(df: DataFrame) -> F.Column:
    """Why a raw user row is rejected: an array of reasons, empty for a valid row."""
    checks = [(f"null_{c}", F.col(c).isNull()) for c in ("id", "tenant_id", "region_code", "full_name", "created_at")]
    checks += [
        ("long_region_code", F.length("region_code") > 2),
        ("long_email", F.length("email") > 255),
        ("long_full_name", F.length("full_name") > 255),
    ]
    return F.filter(F.array(*[F.when(p, F.lit(n)) for n, p in checks]), lambda x: x.isNotNull())


def ingest_users_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Validated users stored by region; bad rows quarantined with their reasons."""
    raw = spark.read.schema(schema("app_users")).parquet(f"{root.rstrip('/')}/app_users.parquet")
    checked = raw.distinct().withColumn("_reasons", ingest_reasons(raw))
    out = run_dir(spark, "ingest_users_by_region")
    checked.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons").write.parquet(f"{out}/quarantine")
    valid = checked.where(F.size("_reasons") == 0).drop("_reasons")
    regions.write_by_region(valid, f"{out}/app_users")
    return spark.read.parquet(f"{out}/app_users").select(*raw.columns, "storage_region")


_DEDUP_CHANGES = "(SELECT DISTINCT * FROM user_changes)"

INSERT_ROWS_SQL = f"""
SELECT coalesce(id, {q.uuid7('commit_ts', "'insert:' || CAST(seq AS VARCHAR)")}) AS id, tenant_id, region_code, email,
       full_name, coalesce(created_at, commit_ts) AS created_at, CAST(NULL AS BLOB) AS national_id_encrypted,
       commit_ts AS valid_from, CAST(NULL AS TIMESTAMPTZ) AS valid_to, ssn, national_id_number
FROM {_DEDUP_CHANGES} WHERE op = 'I'
"""

UPDATE_ROWS_SQL = f"""
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_ts DESC, seq DESC) AS rn
                   FROM {_DEDUP_CHANGES} WHERE op = 'U' AND id IS NOT NULL) WHERE rn = 1
)
SELECT u.id, u.tenant_id, u.region_code,
       CASE WHEN p.id IS NOT NULL THEN p.email ELSE u.email END AS email,
       CASE WHEN p.id IS NOT NULL THEN p.full_name ELSE u.full_name END AS full_name,
       u.created_at, u.national_id_encrypted,
       CASE WHEN p.id IS NOT NULL THEN p.commit_ts ELSE u.valid_from END AS valid_from,
       u.valid_to,
       CASE WHEN p.id IS NOT NULL THEN p.ssn ELSE u.ssn END AS ssn,
       CASE WHEN p.id IS NOT NULL THEN p.national_id_number ELSE u.national_id_number END AS national_id_number
FROM app_users u LEFT JOIN p ON u.id = p.id
"""

DELETE_ROWS_SQL = """
SELECT * FROM app_users u
WHERE NOT EXISTS (SELECT 1 FROM user_changes d WHERE d.op = 'D' AND d.region_code = u.region_code AND d.id = u.id)
"""

INSERT_IF_ABSENT_SQL = f"""
SELECT {q.uuid7("TIMESTAMPTZ '2026-01-01 00:00:00+00'", "'ssn-policy:' || p.id")} AS id, p.id AS project_id,
       'app_users' AS table_name, 'ssn' AS column_name, 'FF1_NUMERIC' AS fpe_type,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at, 'system' AS created_by
FROM projects p
WHERE p.fpe_enabled AND NOT EXISTS (
    SELECT 1 FROM column_policies c WHERE c.project_id = p.id AND c.table_name = 'app_users' AND c.column_name = 'ssn')
"""

_UKEY = "coalesce(region_code, '') || '|' || coalesce(id, '')"

CHECK_CONSTRAINTS_SQL = f"""
SELECT DISTINCT * FROM (
    SELECT 'app_users' AS table_name, 'not_null_id' AS check_name, {_UKEY} AS row_key FROM app_users WHERE id IS NULL
    UNION ALL SELECT 'app_users', 'not_null_tenant_id', {_UKEY} FROM app_users WHERE tenant_id IS NULL
    UNION ALL SELECT 'app_users', 'not_null_region_code', {_UKEY} FROM app_users WHERE region_code IS NULL
    UNION ALL SELECT 'app_users', 'not_null_full_name', {_UKEY} FROM app_users WHERE full_name IS NULL
    UNION ALL SELECT 'app_users', 'not_null_created_at', {_UKEY} FROM app_users WHERE created_at IS NULL
    UNION ALL SELECT 'app_users', 'length_region_code', {_UKEY} FROM app_users WHERE length(region_code) > 2
    UNION ALL SELECT 'app_users', 'length_email', {_UKEY} FROM app_users WHERE length(email) > 255
    UNION ALL SELECT 'app_users', 'length_full_name', {_UKEY} FROM app_users WHERE length(full_name) > 255
    UNION ALL SELECT 'app_users', 'primary_key', {_UKEY} FROM app_users
              WHERE (region_code, id) IN (SELECT (region_code, id) FROM app_users GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'likes', 'unique_post_user', id FROM likes
              WHERE (post_id, user_id) IN (SELECT (post_id, user_id) FROM likes GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'likes', 'fk_post', id FROM likes l WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = l.post_id)
    UNION ALL SELECT 'likes', 'fk_user', id FROM likes l
              WHERE NOT EXISTS (SELECT 1 FROM app_users u WHERE u.region_code = l.user_region_code AND u.id = l.user_id)
    UNION ALL SELECT 'column_policies', 'pattern_table_name', id FROM column_policies
              WHERE NOT regexp_full_match(table_name, '[a-z][a-z0-9_]*')
    UNION ALL SELECT 'column_policies', 'pattern_column_name', id FROM column_policies
              WHERE NOT regexp_full_match(column_name, '[a-z][a-z0-9_]*')
    UNION ALL SELECT 'column_policies', 'enum_fpe_type', id FROM column_policies
              WHERE fpe_type NOT IN ('FF1_NUMERIC', 'FF1_ALPHA', 'IP_PSEUDONYM')
    UNION ALL SELECT 'column_policies', 'unique_policy', id FROM column_policies
              WHERE (project_id, table_name, column_name) IN
                    (SELECT (project_id, table_name, column_name) FROM column_policies GROUP BY ALL HAVING count(*) > 1)
)
"""

CASCADE_DELETE_SQL = """
WITH gu AS (SELECT * FROM app_users u WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.tenant_id = u.tenant_id)),
gp AS (SELECT * FROM posts p WHERE EXISTS (SELECT 1 FROM gu WHERE gu.region_code = p.user_region_code AND gu.id = p.user_id)),
gl AS (SELECT * FROM likes l WHERE l.post_id IN (SELECT id FROM gp)
       OR EXISTS (SELECT 1 FROM gu WHERE gu.region_code = l.user_region_code AND gu.id = l.user_id))
SELECT DISTINCT * FROM (
    SELECT 'app_users' AS table_name, id AS row_id FROM gu
    UNION ALL SELECT 'posts', id FROM gp
    UNION ALL SELECT 'likes', id FROM gl
)
"""

DEVELOPER_OFFBOARDING_SQL = f"""
WITH dev AS (SELECT arg_min(developer_id, (created_at, id)) AS d FROM projects WHERE company_name = '{OFFBOARDED_COMPANY}'),
gp AS (SELECT id FROM projects WHERE developer_id = (SELECT d FROM dev))
SELECT 'projects' AS table_name, id AS row_id FROM gp
UNION ALL SELECT 'column_policies', id FROM column_policies WHERE project_id IN (SELECT id FROM gp)
UNION ALL SELECT 'key_rotations', id FROM key_rotations WHERE project_id IN (SELECT id FROM gp)
"""

EVOLVE_SCHEMA_SQL = "SELECT *, CAST(1 AS INTEGER) AS key_version, 'unknown' AS consent FROM app_users"

WRITE_PINNED_SQL = """
SELECT p.*, coalesce(pr.region_code, 'US') AS storage_region
FROM posts p
LEFT JOIN (SELECT DISTINCT region_code, id, tenant_id FROM app_users) a
       ON a.region_code = p.user_region_code AND a.id = p.user_id
LEFT JOIN projects pr ON pr.tenant_id = a.tenant_id
"""

SCAN_REGIONS_SQL = "SELECT * FROM app_users WHERE region_code IN ('EU', 'AF')"

INGEST_USERS_SQL = """
SELECT DISTINCT *, CASE WHEN region_code IN ('US', 'EU', 'AF') THEN region_code ELSE 'DEFAULT' END AS storage_region
FROM app_users
WHERE id IS NOT NULL AND tenant_id IS NOT NULL AND region_code IS NOT NULL AND full_name IS NOT NULL
  AND created_at IS NOT NULL AND length(region_code) <= 2 AND coalesce(length(email) <= 255, true)
  AND length(full_name) <= 255
"""
