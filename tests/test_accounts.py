import datetime as dt
import glob
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from terrane.functions import ciphers
from terrane.operators import erasure, exports, history, relocation, reports, tenant_writes
from terrane.plans import access, accounts, federation
from terrane.plans import history as hjobs
from terrane.plans import reports as rjobs
from terrane.plans import tokens as tjobs
from terrane.session import shared_dir
from terrane.sources.tables import read_table, schema
from oracle import assert_matches_sql, normalize

CASES = [
    (accounts.apply_tenant_writes, accounts.APPLY_TENANT_WRITES_SQL),
    (accounts.erase_deleted_users, accounts.ERASE_DELETED_USERS_SQL),
    (accounts.relocate_users, accounts.RELOCATE_USERS_SQL),
    (federation.federated_engagement, federation.ENGAGEMENT_SQL),
    (hjobs.actor_at_event, hjobs.ACTOR_AT_EVENT_SQL),
    (rjobs.tenant_daily_usage, rjobs.TENANT_DAILY_USAGE_SQL),
    (access.api_key_listing, access.API_KEY_LISTING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, root, odd_root):
    folder = root if scale == "sf0.01" else odd_root
    assert_matches_sql(job(spark, folder), folder, sql, ordered=job is access.api_key_listing)


def at(minute):
    return dt.datetime(2025, 1, 1, 0, minute, tzinfo=dt.timezone.utc)


def rows(spark, name, *items):
    """Rows of table ``name`` from dictionaries; absent columns are NULL."""
    columns = schema(name)
    return spark.createDataFrame([tuple(i.get(c) for c in columns.names) for i in items], columns)


def newest_folder(spark, job):
    """The tables that the latest run of ``job`` wrote."""
    return max(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/terrane/{job}/*"), key=os.path.getmtime)


# ---- the version of an actor at an event


def test_an_older_open_version_counts_when_the_newest_is_closed(spark):
    versions = rows(
        spark, "app_users",
        {"id": "a", "tenant_id": "old", "region_code": "US", "valid_from": at(0)},
        {"id": "a", "tenant_id": "new", "region_code": "EU", "valid_from": at(5), "valid_to": at(10)},
        {"id": "a", "tenant_id": "tie", "region_code": "AF", "valid_from": at(5), "valid_to": at(10)},
        {"id": "b", "tenant_id": "t", "region_code": "US", "valid_from": at(30)},
    )
    events = spark.createDataFrame(
        [("1", "a", at(3)), ("2", "a", at(5)), ("3", "a", at(10)), ("4", "b", at(29)), ("5", "nobody", at(1)), ("2", "a", at(5)), ("6", None, at(1))],
        "id string, actor_id string, occurred_at timestamp",
    )
    got = {r.id: r.actor_tenant_id for r in history.version_at_event(events, versions).collect()}
    assert got == {"1": "old", "2": "tie", "3": "old", "4": None, "5": None}


def test_a_busy_actor_is_spread_over_tasks(spark):
    """One actor has half of all events; the join splits them instead of giving them to one task."""
    events = spark.range(200_000).select(
        F.col("id").cast("string").alias("id"), F.when(F.col("id") % 2 == 0, F.lit("busy")).otherwise(F.col("id").cast("string")).alias("actor_id"),
        F.lit(at(5)).alias("occurred_at"),
    )
    versions = spark.range(200_000).select(
        F.when(F.col("id") == 0, F.lit("busy")).otherwise(F.col("id").cast("string")).alias("id"), F.lit("t").alias("tenant_id"),
        F.lit("US").alias("region_code"), F.lit(at(0)).alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = history.version_at_event(events, versions)
        assert found.where("actor_tenant_id = 't'").count() == 200_000
        counted = found.groupBy("actor_tenant_id").count()
        counted.collect()
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


# ---- one tenant session's writes


def test_every_write_is_applied_or_rejected_with_a_reason(spark):
    users = rows(
        spark, "app_users",
        {"id": "mine", "tenant_id": "t", "region_code": "US", "valid_from": at(0), "full_name": "A"},
        {"id": "mine", "tenant_id": "t", "region_code": "EU", "valid_from": at(0), "full_name": "A"},
        {"id": "theirs", "tenant_id": "u", "region_code": "EU", "valid_from": at(0), "full_name": "B"},
    )
    def write(seq, op, id, tenant, minute=1):
        return {"seq": seq, "op": op, "id": id, "tenant_id": tenant, "commit_ts": at(minute), "region_code": "US", "full_name": f"w{seq}"}
    writes = rows(
        spark, "user_changes", write(1, "U", "mine", "t", 9), write(2, "U", "mine", "t", 5), write(2, "U", "mine", "t", 5),
        write(3, "I", None, "t"), write(4, "I", "x", "u"), write(5, "I", "x", None), write(6, "D", "theirs", None),
        write(7, "U", "theirs", "t"), write(8, "I", "new", "t"), write(9, "D", "ghost", None), write(10, "T", None, None),
    )
    decided = tenant_writes.decide_writes(writes, users, "t")
    assert {r.seq: r.reason for r in decided.collect()} == {
        1: None, 2: None, 3: "no_id", 4: "foreign_tenant", 5: "foreign_tenant", 6: "foreign_row", 7: "foreign_row", 8: None, 9: None}
    after = tenant_writes.apply_writes(users, decided.where("reason IS NULL")).collect()
    assert sorted((r.id, r.full_name) for r in after) == [("mine", "w1"), ("new", "w8"), ("theirs", "B")]
    assert {r.reason for r in tenant_writes.decide_writes(writes, users, None).collect()} == {"no_tenant"}


def test_other_tenants_rows_are_unchanged(spark, odd_root):
    accounts.apply_tenant_writes(spark, odd_root)
    users = read_table(spark, odd_root, "app_users")
    tenant = accounts.access.tenant_of_company(read_table(spark, odd_root, "projects"), accounts.HOT_US_TENANT)
    others = ~F.col("tenant_id").eqNullSafe(F.lit(tenant))
    after = spark.read.parquet(f"{newest_folder(spark, 'apply_tenant_writes')}/app_users")
    assert normalize(after.where(others).collect()) == normalize(users.where(others).collect())


# ---- erasure


def test_a_second_erasure_finds_nothing(spark, odd_root, scratch):
    tables = {name: read_table(spark, odd_root, name) for name in erasure.ERASURES}
    assert accounts.erase_accounts(tables, f"{scratch}/first").count() > 0
    left = {name: read_table(spark, f"{scratch}/first", name) for name in erasure.ERASURES}
    assert accounts.erase_accounts(left, f"{scratch}/second").count() == 0
    for name in ("user_changes", "payments", "query_log"):
        assert left[name].count() == tables[name].count()
    subjects = erasure.deleted_subjects(tables["user_changes"])
    others = tables["likes"].join(subjects, F.col("user_id") == F.col("subject_id"), "left_anti")
    on_kept_posts = others.join(erasure.removed_posts(tables["posts"], subjects), "post_id", "left_anti")
    assert left["likes"].count() == on_kept_posts.count()


def test_a_like_counts_for_each_subject_that_removes_it(spark):
    changes = rows(spark, "user_changes", *[{"seq": i, "op": "D", "id": s, "commit_ts": at(i)} for i, s in enumerate(["a", "b"])])
    subjects = erasure.deleted_subjects(changes)
    posts = erasure.removed_posts(rows(spark, "posts", {"id": "p", "user_id": "a"}, {"id": "q", "user_id": "z"}), subjects)
    likes = rows(
        spark, "likes", {"id": "1", "post_id": "p", "user_id": "b"}, {"id": "2", "post_id": "p", "user_id": "a"},
        {"id": "3", "post_id": "p", "user_id": "z"}, {"id": "4", "post_id": "q", "user_id": "z"}, {"id": "5", "post_id": "p"},
    )
    got = {r.subject_id: r.affected_rows for r in erasure.affected_rows("likes", likes, subjects, posts).collect()}
    assert got == {"a": 4, "b": 1}
    assert [r.id for r in erasure.without_subjects("likes", likes, subjects, posts).collect()] == ["4"]


# ---- relocation


def test_moved_users_keep_their_posts_and_a_second_run_moves_nothing(spark, odd_root, scratch):
    tables = {name: read_table(spark, odd_root, name) for name in ("projects", "app_users", "posts", "likes")}
    moves = accounts.move_users(tables, f"{scratch}/first")
    assert moves.count() > 0
    after = {name: read_table(spark, f"{scratch}/first", name) for name in ("app_users", "posts", "likes")}
    assert accounts.move_users(after | {"projects": tables["projects"]}, f"{scratch}/second").count() == 0

    def named(t, name):
        return t[name].join(t["app_users"], (F.col("user_region_code") == F.col("region_code")) & (F.col("user_id") == t["app_users"]["id"]), "left_semi").count()

    for name in ("posts", "likes"):
        assert after[name].count() == tables[name].count() and named(after, name) >= named(tables, name)


def test_users_who_meet_keep_the_latest_version(spark):
    users = rows(
        spark, "app_users",
        {"id": "a", "region_code": "US", "valid_from": at(1), "email": "there"}, {"id": "a", "region_code": "EU", "valid_from": at(1), "email": "tie"},
        {"id": "b", "region_code": "US", "valid_from": at(1), "email": "there"}, {"id": "b", "region_code": "EU", "valid_from": at(2), "email": "later"},
        {"id": "c", "region_code": "EU", "valid_from": at(1), "email": "copy"}, {"id": "c", "region_code": "EU", "valid_from": at(1), "email": "copy"},
        {"id": "d", "region_code": "EU", "valid_from": at(1), "email": "stays"}, {"id": "d", "region_code": "EU", "valid_from": at(1), "email": "stays"},
    )
    moves = spark.createDataFrame([("EU", i, "US") for i in "abc"], "region_code string, id string, new_region string")
    got = sorted((r.id, r.region_code, r.email) for r in relocation.relocated_users(users, moves).collect())
    assert got == [("a", "US", "there"), ("b", "US", "later"), ("c", "US", "copy"), ("d", "EU", "stays"), ("d", "EU", "stays")]


# ---- usage


def test_percentile_equals_a_sorted_list_for_a_busy_tenant(spark):
    log = spark.range(3000).select(
        F.col("id").cast("string").alias("id"), F.when(F.col("id") % 10 > 0, F.lit("busy")).alias("tenant_id"), F.lit("QUERY").alias("event_type"),
        F.lit(at(0)).alias("occurred_at"), F.lit("u").alias("actor_id"),
        F.when(F.col("id") % 7 == 0, F.lit('{"latency_ms": 5} junk')).otherwise(
            F.concat(F.lit('{"latency_ms": '), (F.col("id") * 7919 % 997).cast("string"), F.lit("}"))).alias("metadata"),
    )
    got = {r.tenant_id: r for r in reports.daily_usage(log.union(log.limit(100))).collect()}
    for tenant, mine in (("busy", lambda i: i % 10 > 0), (None, lambda i: i % 10 == 0)):
        ids = [i for i in range(3000) if mine(i)]
        latencies = sorted(i * 7919 % 997 for i in ids if i % 7)
        assert (got[tenant].requests, got[tenant].latency_p95_ms) == (len(ids), latencies[math.ceil(0.95 * len(latencies)) - 1])


# ---- federation, exports, payments


def test_a_missing_regional_table_fails_the_job(spark, odd_root, scratch):
    roots = federation.store_by_region(spark, odd_root, scratch)
    assert federation.engagement_over_roots(spark, roots).count() > 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        federation.engagement_over_roots(spark, roots | {"AF": f"{scratch}/gone"})
    with pytest.raises(ValueError, match="AF"):
        federation.engagement_over_roots(spark, {r: p for r, p in roots.items() if r != "AF"})


def test_every_run_adds_one_event_per_tenant(spark, odd_root):
    before = set()
    if glob.glob(f"{accounts.export_log(spark).removeprefix('file:')}/*"):
        before = {r.id for r in spark.read.parquet(accounts.export_log(spark)).collect()}
    runs = [accounts.export_tenants(spark, odd_root).collect() for _ in range(2)]
    tenants = read_table(spark, odd_root, "projects").count()
    assert [len(r) for r in runs] == [tenants] * 2
    log = {r.id for r in spark.read.parquet(accounts.export_log(spark)).collect()}
    assert log == before | {r.id for run in runs for r in run} and len(log) == len(before) + 2 * tenants
    users = {r.tenant_id: r["count"] for r in read_table(spark, odd_root, "app_users").distinct().groupBy("tenant_id").count().collect()}
    assert all(r.exported_rows == users.get(r.tenant_id, 0) for r in runs[0])
    stored = spark.read.parquet(f"{newest_folder(spark, 'export_tenants')}/exports")
    assert stored.where("national_id_number IS NOT NULL OR email NOT LIKE '%******%'").count() == 0


def test_a_tenant_without_users_has_an_empty_export(spark, scratch):
    projects = rows(spark, "projects", {"id": "1", "tenant_id": "t", "region_code": "AP"}, {"id": "2", "tenant_id": "none", "region_code": "EU"})
    users = rows(spark, "app_users", {"id": "a", "tenant_id": "t"}, {"id": "b", "tenant_id": "t"}, {"id": "c", "tenant_id": "gone"})
    counts = exports.write_exports(users, projects, f"{scratch}/exports")
    events = exports.export_events(projects, counts, "run", at(0)).collect()
    assert {r.tenant_id: r.exported_rows for r in events} == {"t": 2, "none": 0}
    assert glob.glob(f"{scratch}/exports/home_region=US/exported_tenant=t/*.parquet")


def test_each_payment_is_stored_once_or_quarantined(spark, odd_root):
    payments, projects = read_table(spark, odd_root, "payments").distinct(), read_table(spark, odd_root, "projects")
    accepted = tjobs.ingest_payments(spark, odd_root)
    stored = spark.read.parquet(f"{newest_folder(spark, 'ingest_payments')}/payments")
    held = stored.where("quarantined = 'true'")
    assert accepted.count() + held.count() == payments.count() and held.count() > 0
    assert accepted.select("id").intersect(held.select("id")).count() == 0
    guarded = projects.where("fpe_enabled").join(
        read_table(spark, odd_root, "column_policies").where("table_name = 'payments' AND column_name = 'card_number'"),
        projects["id"] == F.col("project_id"), "left_semi")
    mine = accepted.join(guarded.select("tenant_id"), "tenant_id", "left_semi").where("card_number IS NOT NULL")
    assert mine.where("NOT tokenized").count() == 0 and mine.count() > 0
    plain = mine.select("id", ciphers.digits_token("card_number", tjobs.TEST_KEY, 16, decrypt=True).alias("card_number"))
    assert plain.exceptAll(payments.select("id", "card_number")).count() == 0
    left = accepted.where("NOT tokenized").select("id", "card_number")
    assert left.exceptAll(payments.select("id", "card_number")).count() == 0
