"""Ready-made history jobs: versioning, time travel, branches, diffs and rollbacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.context import Context
from terrane.functions import masks
from terrane.operators import access, branches, catch_up, history, masking
from terrane.plans import sqltext as q
from terrane.plans.access import live_and_history
from terrane.plans.masking import MASKED_ROLE
from terrane.session import run_dir, written
from terrane.sources.tables import read_table

UTC = dt.timezone.utc
# Instants of the time-travel jobs.
AS_OF_TS = dt.datetime(2025, 7, 1, tzinfo=UTC)
DIFF_FROM_TS = dt.datetime(2025, 4, 1, tzinfo=UTC)
DIFF_TO_TS = dt.datetime(2025, 10, 1, tzinfo=UTC)
ROLLBACK_TS = dt.datetime(2025, 10, 1, tzinfo=UTC)
BRANCH_SEED = "branch-1"
ROLLBACK_TENANT = "Sable Crest Health"
MUTATION_LOG_SIZE = 50


def version_rows(spark: SparkSession, root: str) -> DataFrame:
    """Versioned user history built from the change feed."""
    return history.version_rows(read_table(spark, root, "user_changes"))


def as_of(spark: SparkSession, root: str) -> DataFrame:
    """Users as they stood at the as-of instant, live and archived versions."""
    return history.as_of(live_and_history(spark, root), F.lit(AS_OF_TS))


def actor_at_event(spark: SparkSession, root: str) -> DataFrame:
    """Each audit event with the tenant and region its acting user belonged to at that moment."""
    log = read_table(spark, root, "query_log").select("id", "actor_id", "occurred_at", "tenant_id")
    versions = read_table(spark, root, "app_users").unionByName(read_table(spark, root, "user_history"))
    return history.version_at_event(log, versions)


def masked_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The as-of read as a masked role sees it."""
    return masking.mask_table(as_of(spark, root), masking.USERS_RULES, MASKED_ROLE)


def mutation_log(spark: SparkSession, root: str) -> DataFrame:
    """The newest archived versions as a commit timeline."""
    from terrane.operators.reports import top_distinct

    hist = read_table(spark, root, "user_history")
    order = [F.col("valid_from").desc(), F.col("id").asc(), F.col("region_code").asc()]
    newest = top_distinct(hist, order, hist.columns, MUTATION_LOG_SIZE)
    return newest.select(
        F.col("valid_from").alias("mutation_timestamp"), F.col("id").alias("affected_record_id"),
        "region_code", "tenant_id",
    )


def branch_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """A sanitized branch of the users data at the as-of instant, written as its own tables."""
    branch = masking.anonymize(as_of(spark, root), BRANCH_SEED)
    out = run_dir(spark, "branch_snapshot")
    for source, name in (("live", "app_users"), ("history", "user_history")):
        branch.where(F.col("source") == source).drop("source").write.parquet(f"{out}/{name}")
    live = spark.read.parquet(f"{out}/app_users").withColumn("source", F.lit("live"))
    hist = spark.read.parquet(f"{out}/user_history").withColumn("source", F.lit("history"))
    return live.unionByName(hist)


def diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Users added, removed and changed between two instants."""
    versions = live_and_history(spark, root)
    a = history.snapshot(versions, F.lit(DIFF_FROM_TS))
    b = history.snapshot(versions, F.lit(DIFF_TO_TS))
    return history.diff_snapshots(a, b)


def rollback_plan(spark: SparkSession, root: str) -> DataFrame:
    """The changes that restore the rollback tenant's users to the rollback instant."""
    ctx = Context(tenant_id=access.tenant_of_company(read_table(spark, root, "projects"), ROLLBACK_TENANT))
    current = access.tenant_filter(read_table(spark, root, "app_users"), ctx).dropDuplicates(["id", "region_code"])
    target = history.snapshot(access.tenant_filter(live_and_history(spark, root), ctx), F.lit(ROLLBACK_TS))
    return history.rollback_changes(current, target)


def rollback_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Changes restoring one tenant's users to a past instant; their versions are written too."""
    ops = rollback_plan(spark, root)
    out = run_dir(spark, "rollback_tenant")
    ops.write.parquet(f"{out}/changes")
    ops = spark.read.parquet(f"{out}/changes")
    feed = history.as_change_feed(ops, F.current_timestamp(), 1)
    history.version_rows(feed, ("id", "region_code")).write.parquet(f"{out}/versions")
    return ops


def merge_replicas(spark: SparkSession, root: str) -> DataFrame:
    """One current state from the per-region change feeds, last change winning."""
    return history.merge_replicas(read_table(spark, root, "user_changes"))


def masked_history_diff(spark: SparkSession, root: str) -> DataFrame:
    """Users that differ between two instants to a role that sees masked emails and SSNs only."""
    versions = live_and_history(spark, root)
    before, after = (
        history.snapshot(versions, F.lit(ts)).withColumns({"email": masks.email("email"), "ssn": masks.last4("ssn")})
        for ts in (DIFF_FROM_TS, DIFF_TO_TS)
    )
    return history.changed_values(before, after, ("tenant_id", "email", "ssn"))


def merge_into_main(users: DataFrame, versions: DataFrame, changes: DataFrame, out: str) -> DataFrame:
    """Merge the branch that ``changes`` made of the users at the as-of instant; tables go under ``out``.

    Stores the users after the merge and, apart from them, the base, main and
    branch rows of all conflicts.  Returns the outcome per changed id.
    """
    edits = written(branches.branch_edits(changes, F.lit(AS_OF_TS)), f"{out}/edits")
    base = history.snapshot(versions, F.lit(AS_OF_TS))
    sides = written(branches.edited_sides(base, users, edits), f"{out}/sides")
    outcomes = written(branches.merge_outcomes(sides), f"{out}/outcomes")
    branches.merged_users(users, edits, outcomes).write.parquet(f"{out}/app_users")
    branches.conflicting_rows(sides, outcomes).write.parquet(f"{out}/conflicts")
    return outcomes


def merge_branch(spark: SparkSession, root: str) -> DataFrame:
    """The users' development branch merged back: what it alone changed is taken over, conflicts are set apart."""
    users, changes = read_table(spark, root, "app_users"), read_table(spark, root, "user_changes")
    return merge_into_main(users, live_and_history(spark, root), changes, run_dir(spark, "merge_branch"))


def client_deliveries(changes: DataFrame, sessions: DataFrame, out: str) -> DataFrame:
    """Store what each tenant's clients still need under ``out``; returns the numbers per client."""
    top = changes.agg(F.max("lsn")).first()[0] or 0
    step = top // catch_up.SEGMENTS + 1
    clients = catch_up.clients(sessions)
    line = written(catch_up.catch_up_line(catch_up.membership_steps(changes, step), clients, step), f"{out}/line")
    # Rows and removals get a folder each.
    written(catch_up.deliveries(line), f"{out}/deliveries", "removed")
    return catch_up.client_needs(line, clients)


def client_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """How many users every reconnecting edge client must receive and drop; the deliveries are stored per tenant."""
    return client_deliveries(
        read_table(spark, root, "user_changes"), read_table(spark, root, "sync_sessions"), run_dir(spark, "client_catch_up"))


def _ts(t: dt.datetime) -> str:
    return f"TIMESTAMPTZ '{t.strftime('%Y-%m-%d %H:%M:%S')}+00'"


CHANGES = "(SELECT DISTINCT * FROM user_changes WHERE op IN ('I', 'U', 'D') AND id IS NOT NULL)"

VERSION_ROWS_SQL = f"""
WITH n AS (SELECT *, lead(commit_ts) OVER (PARTITION BY id ORDER BY commit_ts, seq) AS nxt FROM {CHANGES})
SELECT id, tenant_id, region_code, email, full_name, created_at, ssn, national_id_number,
       commit_ts AS valid_from, nxt AS valid_to, seq
FROM n WHERE op IN ('I', 'U') AND (nxt IS NULL OR nxt <> commit_ts)
"""

AS_OF_SQL = f"SELECT DISTINCT * FROM {q.VERSIONS} WHERE {q.current_at(_ts(AS_OF_TS))}"

MASKED_AS_OF_SQL = q.masked_users(f"({AS_OF_SQL}) t", masking.READ_MASK_SEED, keep_source=True)

MUTATION_LOG_SQL = f"""
SELECT valid_from AS mutation_timestamp, id AS affected_record_id, region_code, tenant_id
FROM (SELECT DISTINCT * FROM user_history) ORDER BY valid_from DESC, id, region_code LIMIT {MUTATION_LOG_SIZE}
"""

BRANCH_SNAPSHOT_SQL = q.anonymized_users(f"({AS_OF_SQL}) t", BRANCH_SEED, keep_source=True)


def _snapshot_sql(ts: str, where: str = "TRUE") -> str:
    return (
        "SELECT id, region_code, arg_max_null(struct_pack(tenant_id, email, full_name, ssn, national_id_number), "
        f"(valid_from, source = 'live')) AS s FROM {q.VERSIONS} v WHERE {q.current_at(ts)} AND {where} GROUP BY id, region_code"
    )


def _differs(cols, a="a", b="b") -> str:
    return " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in cols)


DIFF_SNAPSHOTS_SQL = f"""
WITH a0 AS ({_snapshot_sql(_ts(DIFF_FROM_TS))}), b0 AS ({_snapshot_sql(_ts(DIFF_TO_TS))}),
a AS (SELECT id, region_code, s.tenant_id, s.email, s.full_name, s.ssn, s.national_id_number FROM a0),
b AS (SELECT id, region_code, s.tenant_id, s.email, s.full_name, s.ssn, s.national_id_number FROM b0),
j AS (
    SELECT coalesce(b.id, a.id) AS id, coalesce(b.region_code, a.region_code) AS region_code,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
                WHEN {_differs(history.COMPARED_COLUMNS)} THEN 'changed' END AS change,
           CASE WHEN b.id IS NULL THEN a.tenant_id ELSE b.tenant_id END AS tenant_id,
           CASE WHEN b.id IS NULL THEN a.email ELSE b.email END AS email,
           CASE WHEN b.id IS NULL THEN a.full_name ELSE b.full_name END AS full_name,
           CASE WHEN b.id IS NULL THEN a.ssn ELSE b.ssn END AS ssn,
           CASE WHEN b.id IS NULL THEN a.national_id_number ELSE b.national_id_number END AS national_id_number
    FROM a FULL OUTER JOIN b ON a.id = b.id AND a.region_code = b.region_code
)
SELECT * FROM j WHERE change IS NOT NULL
"""

_ROLLBACK_TENANT_ID = f"(SELECT arg_min(tenant_id, (created_at, id)) FROM projects WHERE company_name = '{ROLLBACK_TENANT}')"

ROLLBACK_TENANT_SQL = f"""
WITH cur AS (SELECT DISTINCT id, region_code, tenant_id, email, full_name, ssn, national_id_number
             FROM app_users WHERE tenant_id = {_ROLLBACK_TENANT_ID}),
t0 AS ({_snapshot_sql(_ts(ROLLBACK_TS), f"tenant_id = {_ROLLBACK_TENANT_ID}")}),
tgt AS (SELECT id, region_code, s.tenant_id, s.email, s.full_name, s.ssn, s.national_id_number FROM t0),
j AS (
    SELECT CASE WHEN a.id IS NULL THEN 'I' WHEN b.id IS NULL THEN 'D'
                WHEN {_differs(('email', 'full_name', 'ssn', 'national_id_number'))} THEN 'U' END AS op,
           coalesce(b.id, a.id) AS id, coalesce(b.region_code, a.region_code) AS region_code,
           CASE WHEN b.id IS NULL THEN a.tenant_id ELSE b.tenant_id END AS tenant_id,
           CASE WHEN b.id IS NULL THEN a.email ELSE b.email END AS email,
           CASE WHEN b.id IS NULL THEN a.full_name ELSE b.full_name END AS full_name,
           CASE WHEN b.id IS NULL THEN a.ssn ELSE b.ssn END AS ssn,
           CASE WHEN b.id IS NULL THEN a.national_id_number ELSE b.national_id_number END AS national_id_number
    FROM cur a FULL OUTER JOIN tgt b ON a.id = b.id AND a.region_code = b.region_code
)
SELECT * FROM j WHERE op IS NOT NULL
"""

MERGE_REPLICAS_SQL = f"""
SELECT id, tenant_id, region_code, email, full_name, created_at, ssn, national_id_number, commit_ts, origin, seq
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_ts DESC, origin DESC, seq DESC) AS rn
      FROM {CHANGES} WHERE region_code = origin)
WHERE rn = 1 AND op <> 'D'
"""

ACTOR_AT_EVENT_SQL = """
WITH versions AS (SELECT * FROM app_users UNION ALL SELECT * FROM user_history),
matched AS (
    SELECT e.id, e.actor_id, e.occurred_at, e.tenant_id, v.tenant_id AS actor_tenant_id, v.region_code AS actor_region_code,
           v.valid_from AS actor_valid_from,
           row_number() OVER (PARTITION BY e.id ORDER BY v.valid_from DESC NULLS LAST, v.region_code, v.tenant_id) AS rn
    FROM query_log e LEFT JOIN versions v
      ON v.id = e.actor_id AND v.valid_from <= e.occurred_at AND (v.valid_to IS NULL OR v.valid_to > e.occurred_at)
    WHERE e.actor_id IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM matched WHERE rn = 1
"""

_MASKED = f"id, region_code, struct_pack(t := s.tenant_id, e := {q.mask_email('s.email')}, n := {q.mask_last4('s.ssn')}) AS v"

MASKED_HISTORY_DIFF_SQL = f"""
WITH a AS (SELECT {_MASKED} FROM ({_snapshot_sql(_ts(DIFF_FROM_TS))})), b AS (SELECT {_MASKED} FROM ({_snapshot_sql(_ts(DIFF_TO_TS))}))
SELECT id, region_code, CASE WHEN a.v IS NULL THEN 'added' WHEN b.v IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.v.t AS tenant_id_before, b.v.t AS tenant_id_after, a.v.e AS email_before, b.v.e AS email_after,
       a.v.n AS ssn_before, b.v.n AS ssn_after
FROM a FULL OUTER JOIN b USING (id, region_code) WHERE a.v IS DISTINCT FROM b.v
"""

_ROW = "row(region_code, tenant_id, email, full_name, ssn, national_id_number)"

MERGE_BRANCH_SQL = f"""
WITH base AS (
    SELECT id, row(region_code, s.tenant_id, s.email, s.full_name, s.ssn, s.national_id_number) AS r
    FROM ({_snapshot_sql(_ts(AS_OF_TS))})
),
edits AS (SELECT id, op, {_ROW} AS r FROM {CHANGES} WHERE commit_ts > {_ts(AS_OF_TS)}
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_ts DESC, seq DESC) = 1),
branch AS (SELECT id, r FROM base WHERE id NOT IN (SELECT id FROM edits) UNION ALL SELECT id, r FROM edits WHERE op <> 'D'),
sets AS (
    SELECT id, list_sort(list(DISTINCT CAST(r AS VARCHAR)) FILTER (side = 'base')) AS b,
           list_sort(list(DISTINCT CAST(r AS VARCHAR)) FILTER (side = 'main')) AS m,
           list_sort(list(DISTINCT CAST(r AS VARCHAR)) FILTER (side = 'branch')) AS d
    FROM (SELECT id, r, 'base' AS side FROM base UNION ALL SELECT id, {_ROW}, 'main' FROM app_users
          UNION ALL SELECT id, r, 'branch' FROM branch)
    GROUP BY id
)
SELECT id, CASE WHEN b IS NULL THEN 'added' WHEN d IS NULL THEN 'removed' ELSE 'changed' END AS branch_change,
       CASE WHEN m IS NOT DISTINCT FROM b THEN 'merged' WHEN m IS NOT DISTINCT FROM d THEN 'same' ELSE 'conflict' END AS outcome
FROM sets WHERE b IS DISTINCT FROM d
"""

CLIENT_CATCH_UP_SQL = f"""
WITH clients AS (SELECT tenant_id, sub, max(last_flush_lsn) AS position_lsn FROM sync_sessions GROUP BY ALL),
c AS (SELECT id, lsn, seq, CASE WHEN op <> 'D' THEN tenant_id END AS tenant FROM {CHANGES}),
now AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, seq DESC) = 1),
spans AS (SELECT *, lead(lsn) OVER (PARTITION BY id ORDER BY lsn, seq) AS until FROM c),
sends AS (SELECT k.tenant_id, k.sub, count(*) AS n FROM clients k JOIN now ON now.tenant = k.tenant_id
          AND (k.position_lsn IS NULL OR now.lsn > k.position_lsn) GROUP BY ALL),
drops AS (SELECT k.tenant_id, k.sub, count(*) AS n FROM clients k
          JOIN spans s ON s.tenant = k.tenant_id AND s.lsn <= k.position_lsn AND s.until > k.position_lsn
          JOIN now ON now.id = s.id AND now.tenant IS DISTINCT FROM k.tenant_id GROUP BY ALL)
SELECT k.*, coalesce(s.n, 0) AS users_to_send, coalesce(d.n, 0) AS users_to_remove
FROM clients k LEFT JOIN sends s USING (tenant_id, sub) LEFT JOIN drops d USING (tenant_id, sub)
"""
