import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from terrane.operators import dml, history
from terrane.plans import dml as djobs
from terrane.plans import history as hjobs
from terrane.sources.tables import schema
from oracle import assert_matches_sql

CASES = [
    (hjobs.version_rows, hjobs.VERSION_ROWS_SQL),
    (hjobs.as_of, hjobs.AS_OF_SQL),
    (hjobs.masked_as_of, hjobs.MASKED_AS_OF_SQL),
    (hjobs.mutation_log, hjobs.MUTATION_LOG_SQL),
    (hjobs.branch_snapshot, hjobs.BRANCH_SNAPSHOT_SQL),
    (hjobs.diff_snapshots, hjobs.DIFF_SNAPSHOTS_SQL),
    (hjobs.rollback_tenant, hjobs.ROLLBACK_TENANT_SQL),
    (hjobs.merge_replicas, hjobs.MERGE_REPLICAS_SQL),
    (djobs.insert_rows, djobs.INSERT_ROWS_SQL),
    (djobs.update_rows, djobs.UPDATE_ROWS_SQL),
    (djobs.delete_rows, djobs.DELETE_ROWS_SQL),
    (djobs.insert_if_absent, djobs.INSERT_IF_ABSENT_SQL),
    (djobs.check_constraints, djobs.CHECK_CONSTRAINTS_SQL),
    (djobs.cascade_delete, djobs.CASCADE_DELETE_SQL),
    (djobs.developer_offboarding, djobs.DEVELOPER_OFFBOARDING_SQL),
    (djobs.evolve_schema, djobs.EVOLVE_SCHEMA_SQL),
    (djobs.write_pinned, djobs.WRITE_PINNED_SQL),
    (djobs.scan_regions, djobs.SCAN_REGIONS_SQL),
    (djobs.ingest_users_by_region, djobs.INGEST_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, root, odd_root):
    folder = root if scale == "sf0.01" else odd_root
    assert_matches_sql(job(spark, folder), folder, sql)


def _ts(minute):
    return dt.datetime(2025, 1, 1, 0, minute, tzinfo=dt.timezone.utc)


def _local(minute):
    """The same instant as collected back from Spark (naive, UTC)."""
    return dt.datetime(2025, 1, 1, 0, minute)


CHANGE_COLS = "seq long, commit_ts timestamp, op string, id string, tenant_id string, region_code string, email string"


def _changes(spark, rows):
    df = spark.createDataFrame(rows, CHANGE_COLS)
    for c in ("full_name", "ssn"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df.withColumn("created_at", F.lit(None).cast("timestamp")).withColumn(
        "national_id_number", F.lit(None).cast("bigint"))


def test_versions_edge_cases(spark):
    rows = [
        (1, _ts(0), "I", "a", "t", "US", "a1"),
        (2, _ts(5), "U", "a", "t", "US", "a2"),
        (2, _ts(5), "U", "a", "t", "US", "a2"),   # replayed copy
        (3, _ts(5), "U", "a", "t", "EU", "a3"),   # same instant: a2 has zero length
        (4, _ts(9), "D", "a", None, "EU", None),
        (5, _ts(12), "U", "a", "t", "EU", "a4"),  # update after delete
        (6, _ts(1), "D", "ghost", None, "US", None),
        (7, _ts(3), "T", None, None, None, None),
    ]
    v = {r.seq: r for r in history.version_rows(_changes(spark, rows)).collect()}
    assert sorted(v) == [1, 3, 5]
    assert v[1].valid_to == _local(5) and v[3].valid_from == _local(5) and v[3].valid_to == _local(9)
    assert v[5].valid_to is None and v[5].email == "a4"


def test_periods_never_overlap_and_replay_matches_replica(spark, odd_root):
    changes = spark.read.parquet(f"{odd_root}/user_changes.parquet")
    v = history.version_rows(changes)
    w = Window.partitionBy("id").orderBy("valid_from", "seq")
    overlaps = v.withColumn("next_from", F.lead("valid_from").over(w)).where(
        F.col("next_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("next_from")))
    )
    assert overlaps.count() == 0
    open_versions = v.where(F.col("valid_to").isNull()).select("id", "tenant_id", "region_code", "created_at",
                                                             F.col("valid_from"), "seq")
    state = history.replica_state(changes)
    assert sorted(map(tuple, open_versions.collect())) == sorted(map(tuple, state.collect()))


def test_update_sets_nulls_and_delete_keeps_other_region(spark):
    users = spark.createDataFrame(
        [("a", "US", "x@y", "n1"), ("a", "EU", "x@y", "n2"), ("b", "US", "b@y", "n3")],
        "id string, region_code string, email string, full_name string",
    ).withColumn("valid_from", F.lit(_ts(0)))
    changes = _changes(spark, [(1, _ts(3), "U", "a", "t", "US", None), (2, _ts(2), "U", "a", "t", "US", "old")])
    patched = dml.update_rows(users, dml.latest_patches(changes, ["email"]), ["email"])
    got = {(r.id, r.region_code): (r.email, r.valid_from) for r in patched.collect()}
    assert got[("a", "US")] == (None, _local(3)) and got[("a", "EU")] == (None, _local(3))
    assert got[("b", "US")] == ("b@y", _local(0))
    keys = spark.createDataFrame([("a", "US"), ("zz", "US")], "id string, region_code string")
    kept = dml.delete_rows(users, keys, ["region_code", "id"])
    assert sorted((r.id, r.region_code) for r in kept.collect()) == [("a", "EU"), ("b", "US")]


def test_inserted_ids_are_time_ordered_when_missing(spark):
    changes = _changes(spark, [(1, _ts(0), "I", None, "t", "US", "e"), (2, _ts(7), "I", None, "t", "US", "f")])
    ids = [r.id for r in dml.inserted_rows(changes).orderBy("valid_from").collect()]
    assert len(set(ids)) == 2 and ids == sorted(ids)
    assert all(len(i) == 36 and i[14] == "7" and i[19] in "89ab" for i in ids)


def test_evolve_schema_is_idempotent(spark, root):
    users = spark.read.parquet(f"{root}/app_users.parquet")
    once = dml.with_defaults(users, djobs.new_user_columns())
    twice = dml.with_defaults(once, djobs.new_user_columns())
    assert once.columns == twice.columns and once.exceptAll(twice).count() == 0


def test_cascade_leaves_no_dangling_rows(spark, odd_root):
    t = {n: spark.read.parquet(f"{odd_root}/{n}.parquet") for n in ("projects", "app_users", "posts", "likes")}
    report, users, posts, likes = dml.cascade_delete(t["projects"], t["app_users"], t["posts"], t["likes"])
    gone_users = dml.orphan_users(t["app_users"], t["projects"])
    assert posts.join(gone_users.select(F.col("region_code").alias("user_region_code"), F.col("id").alias("user_id")),
                      ["user_region_code", "user_id"], "left_semi").count() == 0
    gone_posts = report.where("table_name = 'posts'").select(F.col("row_id").alias("post_id"))
    assert likes.join(gone_posts, "post_id", "left_semi").count() == 0


def test_insert_if_absent_twice_inserts_nothing(spark, root):
    projects = spark.read.parquet(f"{root}/projects.parquet")
    policies = spark.read.parquet(f"{root}/column_policies.parquet")
    first = dml.insert_if_absent(policies.where("table_name = 'app_users' AND column_name = 'ssn'"),
                                 djobs.seeded_ssn_policies(projects), ["project_id"])
    assert first.count() > 0
    again = dml.insert_if_absent(policies.unionByName(first).where("table_name = 'app_users' AND column_name = 'ssn'"),
                                 djobs.seeded_ssn_policies(projects), ["project_id"])
    assert again.count() == 0


def test_scan_reads_only_named_partitions(spark, root):
    plan = djobs.scan_regions(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "storage_region" in plan


def test_versions_by_id_and_region_keep_rows_restored_in_two_regions(spark):
    ops = spark.createDataFrame(
        [("I", "u1", "US", "t", "a@x"), ("I", "u1", "EU", "t", "b@x"), ("D", "u2", "US", "t", None)],
        "op string, id string, region_code string, tenant_id string, email string",
    )
    for name, kind in (("full_name", "string"), ("ssn", "string"), ("national_id_number", "bigint")):
        ops = ops.withColumn(name, F.lit(None).cast(kind))
    feed = history.as_change_feed(ops, F.lit("2025-06-01").cast("timestamp"), 1)
    got = history.version_rows(feed, ("id", "region_code")).collect()
    assert sorted((r.id, r.region_code, r.valid_to) for r in got) == [("u1", "EU", None), ("u1", "US", None)]


def test_a_name_ending_in_a_line_break_is_a_violation(spark):
    policies = spark.createDataFrame(
        [("1", "p", "app_users", "ssn\n", "FF1_NUMERIC"), ("2", "p", "app_users", "ssn", "FF1_NUMERIC")],
        "id string, project_id string, table_name string, column_name string, fpe_type string")
    none = {n: spark.createDataFrame([], schema(n)) for n in ("app_users", "likes", "posts")}
    found = dml.check_constraints(none["app_users"], none["likes"], none["posts"], policies).collect()
    assert [(r.check_name, r.row_key) for r in found] == [("pattern_column_name", "1")]
