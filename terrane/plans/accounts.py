"""Ready-made jobs that change, move, erase or hand over the accounts of tenants.

Each job writes its tables into a fresh folder under the shared checkpoint
folder.  What several of its results depend on is written first and read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.operators import access, erasure, exports, masking, relocation, tenant_writes
from terrane.plans.access import HOT_US_TENANT
from terrane.plans.masking import MASKED_ROLE
from terrane.session import run_dir, shared_dir, written
from terrane.sources.tables import read_table

REJECTED = "rejected"


def apply_tenant_writes(spark: SparkSession, root: str) -> DataFrame:
    """The Harbor Lumen Retail tenant's users after its session's writes; rejected writes are kept with their reasons."""
    users = read_table(spark, root, "app_users")
    tenant = access.tenant_of_company(read_table(spark, root, "projects"), HOT_US_TENANT)
    out = run_dir(spark, "apply_tenant_writes")
    decided = tenant_writes.decide_writes(read_table(spark, root, "user_changes"), users, tenant)
    # One pass decides all writes; each outcome gets a folder of its own.
    decided = written(decided.withColumn(REJECTED, F.col(tenant_writes.REASON).isNotNull()), f"{out}/writes", REJECTED)
    after = written(tenant_writes.apply_writes(users, decided.where(~F.col(REJECTED))), f"{out}/app_users")
    return after.where(F.col("tenant_id") == F.lit(tenant)).select(
        "id", "tenant_id", "region_code", "email", "full_name", "created_at", "ssn", "national_id_number", "valid_from"
    ).distinct()


def erase_accounts(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Store every table without its deleted accounts under ``out``; returns the certificate, stored there too."""
    subjects = written(erasure.deleted_subjects(tables["user_changes"]), f"{out}/subjects")
    posts = written(erasure.removed_posts(tables["posts"], subjects), f"{out}/removed_posts")
    report = written(erasure.certificate(tables, subjects, posts), f"{out}/certificate")
    for name, table in tables.items():
        erasure.without_subjects(name, table, subjects, posts).write.parquet(f"{out}/{name}.parquet")
    return report


def erase_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """Deleted accounts erased from eight tables; returns how many rows of each table that touched."""
    tables = {name: read_table(spark, root, name) for name in erasure.ERASURES}
    return erase_accounts(tables, run_dir(spark, "erase_deleted_users"))


def move_users(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Store users, posts and likes after all moves under ``out``; returns the moves, stored there too."""
    users = tables["app_users"]
    moves = written(relocation.user_moves(users, tables["projects"]), f"{out}/user_moves")
    relocation.relocated_users(users, moves).write.parquet(f"{out}/app_users.parquet")
    report = moves.select(
        F.lit("app_users").alias("table_name"), F.col("id").alias("row_id"), F.col("region_code").alias("old_region_code"),
        F.col("new_region").alias("new_region_code"),
    )
    for name in ("posts", "likes"):
        followed = relocation.follow_users(tables[name], moves)
        region = F.coalesce("new_region", "user_region_code").alias("user_region_code")
        followed.select(*[region if c == "user_region_code" else F.col(c) for c in tables[name].columns]).write.parquet(
            f"{out}/{name}.parquet"
        )
        report = report.unionByName(relocation.moved_rows(name, followed, "user_region_code"))
    return written(report, f"{out}/moves")


def relocate_users(spark: SparkSession, root: str) -> DataFrame:
    """Users outside the regions their tenant's pin allows, moved home with their posts and likes."""
    tables = {name: read_table(spark, root, name) for name in ("projects", "app_users", "posts", "likes")}
    return move_users(tables, run_dir(spark, "relocate_users"))


def export_log(spark: SparkSession) -> str:
    """Where the exports of all runs are logged."""
    return f"{shared_dir(spark)}/terrane/export_log"


def export_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Every tenant's masked users stored in its home region; returns this run's entries of the export log."""
    projects, out, run = read_table(spark, root, "projects"), run_dir(spark, "export_tenants"), uuid.uuid4().hex
    users = masking.mask_table(read_table(spark, root, "app_users").distinct(), masking.USERS_RULES, MASKED_ROLE)
    counts = exports.write_exports(users, projects, f"{out}/exports")
    events = written(exports.export_events(projects, counts, run, dt.datetime.now(dt.timezone.utc)), f"{out}/events")
    # Only a finished run is logged, and always by adding files: an interrupted one leaves the log as it was.
    events.write.mode("append").parquet(export_log(spark))
    return events


APPLY_TENANT_WRITES_SQL = f"""
WITH t AS (SELECT arg_min(tenant_id, (created_at, id)) AS id FROM projects WHERE company_name = '{HOT_US_TENANT}'),
accepted AS (
    SELECT DISTINCT c.* FROM user_changes c, t
    WHERE op IN ('I', 'U', 'D') AND c.id IS NOT NULL AND t.id IS NOT NULL AND (op = 'D' OR coalesce(c.tenant_id = t.id, false))
      AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = c.id AND u.tenant_id <> t.id)
),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_ts DESC, seq DESC) AS rn FROM accepted) WHERE rn = 1)
SELECT DISTINCT u.id, tenant_id, region_code, email, full_name, created_at, ssn, national_id_number, valid_from
FROM app_users u, t WHERE u.tenant_id = t.id AND NOT EXISTS (SELECT 1 FROM last WHERE last.id = u.id)
UNION ALL
SELECT id, tenant_id, region_code, email, full_name, created_at, ssn, national_id_number, commit_ts
FROM last WHERE op <> 'D'
"""

ERASE_DELETED_USERS_SQL = """
WITH s AS (
    SELECT id FROM (SELECT id, op, row_number() OVER (PARTITION BY id ORDER BY commit_ts DESC, seq DESC) AS rn
                    FROM user_changes WHERE op <> 'T' AND id IS NOT NULL) WHERE rn = 1 AND op = 'D'
),
gone AS (SELECT DISTINCT id AS post_id, user_id FROM posts WHERE user_id IN (SELECT id FROM s)),
hits AS (
    SELECT id AS subject_id, 'app_users' AS table_name FROM app_users
    UNION ALL SELECT id, 'user_history' FROM user_history
    UNION ALL SELECT user_id, 'posts' FROM posts
    UNION ALL SELECT user_id, 'likes' FROM likes
    UNION ALL SELECT gone.user_id, 'likes' FROM likes l JOIN gone ON gone.post_id = l.post_id
              WHERE l.user_id IS DISTINCT FROM gone.user_id
    UNION ALL SELECT sub, 'sync_sessions' FROM sync_sessions
    UNION ALL SELECT id, 'user_changes' FROM user_changes
              WHERE op IN ('I', 'U') AND coalesce(email, full_name, ssn, CAST(national_id_number AS VARCHAR)) IS NOT NULL
    UNION ALL SELECT user_id, 'payments' FROM payments
    UNION ALL SELECT actor_id, 'query_log' FROM query_log
)
SELECT subject_id, table_name, count(*) AS affected_rows FROM hits WHERE subject_id IN (SELECT id FROM s) GROUP BY ALL
"""

RELOCATE_USERS_SQL = """
WITH moved AS (
    SELECT DISTINCT u.id, u.region_code AS old_region, p.region_code AS new_region
    FROM app_users u JOIN projects p USING (tenant_id)
    WHERE p.region_pin <> 'Multi-Region' AND NOT contains(p.region_pin, u.region_code) AND u.region_code <> p.region_code
)
SELECT 'app_users' AS table_name, id AS row_id, old_region AS old_region_code, new_region AS new_region_code FROM moved
UNION ALL SELECT DISTINCT 'posts', p.id, old_region, new_region FROM posts p JOIN moved m
          ON p.user_region_code = m.old_region AND p.user_id = m.id
UNION ALL SELECT DISTINCT 'likes', l.id, old_region, new_region FROM likes l JOIN moved m
          ON l.user_region_code = m.old_region AND l.user_id = m.id
"""
