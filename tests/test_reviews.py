import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from terrane.operators import catch_up, free_text
from terrane.plans import geo, history, reviews
from terrane.sources.tables import read_table, schema
from oracle import assert_matches_sql, normalize

CASES = [
    (history.merge_branch, history.MERGE_BRANCH_SQL),
    (history.client_catch_up, history.CLIENT_CATCH_UP_SQL),
    (history.masked_history_diff, history.MASKED_HISTORY_DIFF_SQL),
    (geo.cross_border_transfers, geo.CROSS_BORDER_SQL),
    (reviews.key_usage_report, reviews.KEY_USAGE_SQL),
    (reviews.developer_overview, reviews.DEVELOPER_OVERVIEW_SQL),
    (reviews.tenant_audit_trail, reviews.TENANT_AUDIT_TRAIL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale, root, odd_root):
    folder = root if scale == "sf0.01" else odd_root
    assert_matches_sql(job(spark, folder), folder, sql)


def at(day, month=8):
    return dt.datetime(2025, month, day, tzinfo=dt.timezone.utc)


def rows(spark, name, *items):
    """Rows of table ``name`` from dictionaries; absent columns are NULL."""
    columns = schema(name)
    return spark.createDataFrame([tuple(i.get(c) for c in columns.names) for i in items], columns)


# ---- merging a branch


def test_merge_takes_over_what_only_the_branch_changed(spark, scratch):
    def user(id, name, **more):
        return {"id": id, "tenant_id": "t", "region_code": "US", "full_name": name, "valid_from": at(1, 1), "created_at": at(1, 1)} | more
    users = rows(spark, "app_users", user("edited", "a"), user("edited", "a"), user("gone", "b"), user("both", "main", valid_from=at(2)),
                 user("agreed", "new", valid_from=at(2)), user("kept", "e"), user("touched", "f"))
    old = rows(spark, "user_history", user("both", "base", valid_to=at(2)), user("agreed", "old", valid_to=at(2)))
    def change(seq, op, id, name=None, day=3):
        return {"seq": seq, "op": op, "id": id, "full_name": name, "tenant_id": "t", "region_code": "US", "commit_ts": at(day), "lsn": seq}
    changes = rows(
        spark, "user_changes", change(1, "U", "edited", "x"), change(2, "U", "edited", "y"), change(3, "D", "gone"), change(4, "U", "both", "branch"),
        change(5, "U", "agreed", "new"), change(6, "I", "fresh", "z"), change(7, "U", "touched", "f"), change(8, "T", None), change(9, "D", "never"))
    versions = users.withColumn("source", F.lit("live")).unionByName(old.withColumn("source", F.lit("history")))
    got = history.merge_into_main(users, versions, changes, scratch).collect()
    assert sorted(map(tuple, got)) == [
        ("agreed", "changed", "same"), ("both", "changed", "conflict"), ("edited", "changed", "merged"), ("fresh", "added", "merged"), ("gone", "removed", "merged")]
    after = spark.read.parquet(f"{scratch}/app_users")
    assert after.columns == users.columns
    assert sorted((r.id, r.full_name) for r in after.collect()) == [
        ("agreed", "new"), ("both", "main"), ("edited", "y"), ("fresh", "z"), ("kept", "e"), ("touched", "f")]
    conflicts = spark.read.parquet(f"{scratch}/conflicts").collect()
    assert sorted((r.side, r.id, r.full_name) for r in conflicts) == [("base", "both", "base"), ("branch", "both", "branch"), ("main", "both", "main")]


# ---- reconnecting clients


def test_deliveries_bring_every_client_up_to_date(spark, scratch):
    """Replays the log for each client by hand, then applies what the job stored for its tenant."""
    dice = random.Random(5)
    log = [{"seq": i, "lsn": i // 2 * 3000, "op": dice.choice("IUUD"), "id": f"u{dice.randrange(12)}", "tenant_id": dice.choice(["a", "b", "c", None]),
            "region_code": "US", "commit_ts": at(1) + dt.timedelta(minutes=i), "created_at": at(1)} for i in range(120)]
    places = [None, 0, 2999, 3000, 50_000, 90_001, 177_000, 10**9]
    sessions = [{"id": f"{t}{i}{k}", "tenant_id": t, "sub": f"{t}{i}", "last_flush_lsn": p if k else None}
                for t in ("a", "b", "nobody") for i, p in enumerate(places) for k in (0, 1)]
    changes = rows(spark, "user_changes", *log, log[3], {"seq": 500, "lsn": 5, "op": "T"}, {"seq": 501, "lsn": 5, "op": "D"})
    got = history.client_deliveries(changes, rows(spark, "sync_sessions", *sessions), scratch).collect()
    stored = spark.read.parquet(f"{scratch}/deliveries").withColumn("removed", F.col("removed").cast("boolean")).collect()

    def data(tenant, upto):
        held = {}
        for c in log:
            if c["lsn"] <= upto:
                held[c["id"]] = c["tenant_id"] if c["op"] != "D" else None
        return {i for i, t in held.items() if t == tenant}

    last = {c["id"]: c["lsn"] for c in log}
    assert len(got) == len(places) * 3
    needed = set()
    for r in got:
        position = -1 if r.position_lsn is None else r.position_lsn
        held, now = data(r.tenant_id, position), data(r.tenant_id, 10**12)
        send = {i for i in now if last[i] > position}
        assert (r.users_to_send, r.users_to_remove) == (len(send), len(held - now))
        assert (held | send) - (held - now) == now
        needed |= {(r.tenant_id, i, False) for i in send} | {(r.tenant_id, i, True) for i in held - now}
    assert {(r.tenant_id, r.id, r.removed) for r in stored} == needed and len(stored) == len(needed)
    assert set(stored[0].asDict()) == {"id", "tenant_id", "region_code", "created_at", "commit_ts", "removed"}


def test_no_clients_and_no_changes(spark, scratch):
    none, session = rows(spark, "sync_sessions"), {"id": "s", "tenant_id": "t", "sub": "c", "last_flush_lsn": 7}
    assert history.client_deliveries(rows(spark, "user_changes"), none, f"{scratch}/a").count() == 0
    assert catch_up.clients(none).count() == 0
    got = history.client_deliveries(rows(spark, "user_changes"), rows(spark, "sync_sessions", session), f"{scratch}/b").collect()
    assert [tuple(r) for r in got] == [("t", "c", 7, 0, 0)]


# ---- personal data in texts; all values below are made up for the test

FORMS = [
    re.compile(r"[A-Za-z0-9._%+-]+@(?=[A-Za-z0-9-]*\.)[A-Za-z0-9.-]*[A-Za-z0-9]"),
    re.compile(r"[0-9]{16}|[0-9]{4}([ -][0-9]{4}){3}"), re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"), re.compile(r"([0-9]{3}-)?[0-9]{3}-[0-9]{4}"),
]


def values_in(text):
    """All personal values by trying every stretch: the first to start counts, then the longest."""
    def edge(i):
        return not (0 <= i < len(text) and text[i].isascii() and text[i].isalnum())
    found, start = [], 0
    while start < len(text):
        ends = [e for e in range(len(text), start, -1) if edge(start - 1) and edge(e) and any(f.fullmatch(text, start, e) for f in FORMS)]
        if ends:
            found.append(text[start : ends[0]])
        start = ends[0] if ends else start + 1
    return found


def odd_texts():
    dice = random.Random(3)
    parts = ["bob@x.com", "a.b@c", "@", ".", "-", " ", "_", "%", "é", "x", "123-45-6789", "555-1234", "212-555-1234", "1234567812345678",
             "1234 5678-1234 5678", "1234", "Ann@Mail.example.org", "\n", "$1", "\\", "[pii:"]
    return ["".join(dice.choices(parts, k=dice.randint(1, 7))) for _ in range(1500)] + ["", "a@b.com", "A@b.com", "a@b.com a@b.com", "1234 5678 1234 5678-bob@x.com"]


def test_texts_are_safe_and_can_be_restored(spark, scratch):
    texts = odd_texts()
    given = spark.createDataFrame([("posts", str(i), t) for i, t in enumerate(texts)] + [("posts", "none", None)], "source string, id string, text string")
    safe = free_text.tokenize_texts(given, f"{scratch}/vault", f"{scratch}/first")
    found = {int(r.id): r for r in safe.collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert not values_in(found[i].safe_text), (text, found[i].safe_text)
        # A lone symbol between a value and an '@' would start an email once the value is gone, so it goes too.
        if not re.search(r"[0-9A-Za-z][._%+-]@", text):
            assert found[i].replaced_values == len(values_in(text)), text
    back = {int(r.id): r.text for r in free_text.restore_texts(safe, f"{scratch}/vault").collect()}
    assert back == dict(enumerate(texts))
    vault = spark.read.parquet(f"{scratch}/vault").collect()
    assert len({r.value for r in vault}) == len({r.token for r in vault}) == len(vault)
    again = free_text.tokenize_texts(given, f"{scratch}/vault", f"{scratch}/second")
    assert normalize(again.collect()) == normalize(found.values())
    assert spark.read.parquet(f"{scratch}/vault").count() == len(vault)


@pytest.mark.parametrize("piece", [".", "-", "a.", "a@", "a@.", "1-", "1234 ", "@", "a"])
def test_long_stretches_take_linear_time(spark, scratch, piece):
    given = spark.createDataFrame([("posts", "1", piece * (1_000_000 // len(piece)))], "source string, id string, text string")
    start = dt.datetime.now()
    assert free_text.mentions(given, free_text.PERSONAL_VALUE).count() == 0 or piece in ("1234 ", "a@.")
    assert dt.datetime.now() - start < dt.timedelta(seconds=20)


def test_texts_of_the_platform(spark, odd_root, scratch):
    posts = read_table(spark, odd_root, "posts").select(F.lit("posts").alias("source"), "id", F.col("content").alias("text"))
    safe = free_text.tokenize_texts(posts, f"{scratch}/vault", f"{scratch}/run")
    assert safe.where("replaced_values > 0").count() > 0
    assert free_text.mentions(safe.withColumnRenamed("safe_text", "text"), free_text.PERSONAL_VALUE).count() == 0
    assert normalize(free_text.restore_texts(safe, f"{scratch}/vault").collect()) == normalize(posts.where("text IS NOT NULL").collect())
