"""Properties over generated inputs (Hypothesis): history, masking and isolation laws."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrane.context import Context
from terrane.operators import access, history, masking

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

change = st.tuples(
    st.sampled_from(["I", "U", "D", "T"]),
    st.sampled_from(["a", "b", "c", None]),
    st.integers(min_value=0, max_value=6),      # commit minute: ties on purpose
    st.sampled_from(["t1", "t2", None]),
)


def _feed(spark, rows):
    data = []
    for seq, (op, key, minute, tenant) in enumerate(rows):
        data.append((seq, T0 + dt.timedelta(minutes=minute), op, key, tenant, "US", f"e{seq}"))
    data += data[: len(data) // 4]  # replayed copies of some changes
    df = spark.createDataFrame(data, "seq long, commit_ts timestamp, op string, id string, tenant_id string, "
                                     "region_code string, email string")
    return (df.withColumn("full_name", F.lit("n")).withColumn("created_at", F.lit(None).cast("timestamp"))
            .withColumn("ssn", F.lit(None).cast("string")).withColumn("national_id_number", F.lit(None).cast("bigint")))


@SETTINGS
@given(st.lists(change, min_size=1, max_size=25))
def test_versions_never_overlap_and_replay_to_current_state(spark, rows):
    feed = _feed(spark, rows)
    versions = history.version_rows(feed).collect()
    by_id = {}
    for v in versions:
        by_id.setdefault(v.id, []).append(v)
    for vs in by_id.values():
        vs.sort(key=lambda v: (v.valid_from, v.seq))
        for a, b in zip(vs, vs[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from
        assert all(v.valid_to is None or v.valid_from < v.valid_to for v in vs)
    current = sorted((v.id, v.seq) for v in versions if v.valid_to is None)
    state = sorted((r.id, r.seq) for r in history.replica_state(feed).collect())
    assert current == state


secret = st.text(alphabet="abcdefghijklmnopqrstuvwxyz0123456789", min_size=6, max_size=12)


@SETTINGS
@given(st.lists(st.tuples(secret, secret, st.text(alphabet="0123456789", min_size=9, max_size=9)), min_size=1, max_size=15))
def test_no_planted_secret_reaches_masked_output(spark, rows):
    # Made-up personal data planted for the test.
    data = [(f"id{i}", "t", "US", f"{local}@{domain}.test", f"Name {local}", ssn, 123456789)
            for i, (local, domain, ssn) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, tenant_id string, region_code string, email string, "
                                     "full_name string, ssn string, national_id_number long")
    out = masking.mask_table(df, masking.USERS_RULES, Context(role="support")).collect()
    for (local, domain, ssn), r in zip(rows, sorted(out, key=lambda r: int(r.id[2:]))):
        assert local not in (r.email or "")[2:].split("@")[0]
        assert ssn[:5] not in (r.ssn or "") and r.national_id_number is None
        assert local not in r.full_name


@SETTINGS
@given(st.lists(st.sampled_from(["t1", "t2", "t3", None]), min_size=1, max_size=30), st.sampled_from(["t1", "t2", "t9"]))
def test_no_row_reaches_another_tenant(spark, tenants, me):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tenants)], "k long, tenant_id string")
    got = access.tenant_filter(df, Context(tenant_id=me)).collect()
    assert all(r.tenant_id == me for r in got)
    assert len(got) == sum(1 for t in tenants if t == me)
