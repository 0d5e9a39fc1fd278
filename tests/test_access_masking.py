import json

import pytest
from pyspark.sql import functions as F

from terrane.context import ADMIN, Context
from terrane.functions import json_text, masks
from terrane.operators import access, masking, reports
from terrane.plans import access as ajobs
from terrane.plans import masking as mjobs
from oracle import assert_matches_sql

CASES = [
    (ajobs.tenant_filter, ajobs.TENANT_ROWS_SQL),
    (ajobs.tenant_write_check, ajobs.WRITE_CHECK_SQL),
    (ajobs.explorer_filter, ajobs.EXPLORER_SQL),
    (ajobs.sync_buckets, ajobs.SYNC_BUCKETS_SQL),
    (ajobs.governed_sql, ajobs.GOVERNED_SQL_SQL),
    (ajobs.residency_violations, ajobs.RESIDENCY_SQL),
    (ajobs.residency_summary, ajobs.RESIDENCY_SUMMARY_SQL),
    (ajobs.tenants_by_region, ajobs.TENANTS_BY_REGION_SQL),
    (ajobs.registry_listing, ajobs.REGISTRY_SQL),
    (mjobs.mask_table, mjobs.MASK_TABLE_SQL),
    (mjobs.mask_partial, mjobs.MASK_PARTIAL_SQL),
    (mjobs.mask_email, mjobs.MASK_EMAIL_SQL),
    (mjobs.mask_fake, mjobs.MASK_FAKE_SQL),
    (mjobs.mask_value, mjobs.MASK_VALUE_SQL),
    (mjobs.auto_mask, mjobs.AUTO_MASK_SQL),
    (mjobs.masking_report, mjobs.MASKING_REPORT_SQL),
    (mjobs.mask_generalize, mjobs.MASK_GENERALIZE_SQL),
    (mjobs.mask_noise, mjobs.MASK_NOISE_SQL),
    (mjobs.anonymize_snapshot, mjobs.ANONYMIZE_SNAPSHOT_SQL),
    (mjobs.environment_view, mjobs.ENVIRONMENT_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, root, odd_root):
    folder = root if scale == "sf0.01" else odd_root
    assert_matches_sql(job(spark, folder), folder, sql)


def test_no_tenant_gives_no_rows_and_admin_sees_all(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "tenant_id string, v int")
    assert access.tenant_filter(df, Context()).count() == 0
    assert access.tenant_filter(df, Context(role=ADMIN)).count() == 3
    assert access.tenant_filter(df, Context(tenant_id="a")).count() == 1
    assert access.tenant_filter(df, Context(tenant_id="zz")).count() == 0


def test_write_check_rejects_null_and_other_tenants(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "seq long, tenant_id string")
    got = {r.seq: r.accepted for r in access.tenant_write_check(df, Context(tenant_id="a")).collect()}
    assert got == {1: True, 2: False, 3: False}
    assert not any(r.accepted for r in access.tenant_write_check(df, Context()).collect())
    ok, bad = access.split_writes(access.tenant_write_check(df, Context(tenant_id="a")))
    assert ok.count() == 1 and bad.count() == 2


def test_explorer_filter_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (2, "0", "50%_off"), (3, "false", "abc"), (4, "12", "ABC"), (5, "abc", None)],
        "k int, v string, t string",
    )

    def keys(conds):
        return sorted(r.k for r in access.explorer_filter(df, conds).collect())

    assert keys([("v", "=", "")]) == [1]
    assert keys([("v", "=", "0")]) == [2]
    assert keys([("v", "=", "false")]) == [3]
    assert keys([("v", "<", "1")]) == [1, 2]
    assert keys([("v", ">", "5")]) == [4]
    assert keys([("t", "LIKE", "%_")]) == [2]
    assert keys([("t", "LIKE", "abc")]) == [3]
    assert keys([("t", "ILIKE", "abc")]) == [3, 4]
    with pytest.raises(ValueError):
        access.explorer_filter(df, [("v", "~", "x")])


def test_mask_edge_cases(spark):
    df = spark.createDataFrame(
        [(None,), ("",), ("a",), ("ab@x.org",), (" zé@dömain",), ("noat",), ("x@y@z",)], "s string"
    )
    rows = df.select(
        "s", masks.email("s").alias("e"), masks.partial("s", 2, "**", 2).alias("p"), masks.last4("s").alias("l")
    ).collect()
    got = {r.s: (r.e, r.p, r.l) for r in rows}
    assert got[None] == (None, None, None)
    assert got[""] == ("******", "**", "***-**-")
    assert got["a"] == ("******", "a**a", "***-**-a")
    assert got["ab@x.org"][0] == "ab******@x.org"
    assert got[" zé@dömain"][0] == " z******@dömain"
    assert got["noat"][0] == "******"
    assert got["x@y@z"][0] == "x******@y@z"


def test_masked_output_never_leaks_planted_values(spark, root):
    out = mjobs.mask_table(spark, root)
    plain = ajobs.live_and_history(spark, root)
    leaked = out.select("email").intersect(plain.where(F.col("email").contains("@")).select("email"))
    assert leaked.count() == 0
    assert out.where(F.col("national_id_number").isNotNull()).count() == 0
    assert out.where(~F.col("ssn").startswith("***-**-")).count() == 0


def test_privileged_role_reads_plain(spark, root):
    users = spark.read.parquet(f"{root}/app_users.parquet")
    same = masking.mask_table(users, masking.USERS_RULES, Context(role=ADMIN))
    assert same.exceptAll(users).count() == 0


def test_json_keys_against_python(spark, odd_root):
    rows = spark.read.parquet(f"{odd_root}/query_log.parquet").select("id", "metadata").collect()
    got = {r.id: r.m for r in mjobs.mask_json_keys(spark, odd_root).withColumnRenamed("metadata_masked", "m").collect()}
    for r in rows:
        text = r.metadata
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            want = {k: ("***MASKED***" if k in mjobs.SENSITIVE_JSON_KEYS else v) for k, v in obj.items()}
            assert json.loads(got[r.id]) == want
        else:
            assert got[r.id] == text


def test_role_payload_against_python(spark, odd_root):
    users = {(r.id, r.region_code): r for r in spark.read.parquet(f"{odd_root}/app_users.parquet").collect()}
    for r in mjobs.role_payload(spark, odd_root).collect():
        u = users[(r.id, r.region_code)]
        support = json.loads(r.payload_support)
        assert support["full_name"] == "***MASKED***" and support["email"] == "***MASKED***"
        assert support["ssn"] == (None if u.ssn is None else "***-**-" + u.ssn[-4:])
        plain = {k: v for k, v in (("full_name", u.full_name), ("email", u.email), ("ssn", u.ssn)) if v is not None}
        assert json.loads(r.payload_plain) == plain


def test_governed_session_blocks_files_and_other_tenants(spark, root):
    ctx = ajobs.tenant_context(spark, root, ajobs.EU_TENANT)
    loaders = {"app_users": lambda s: s.read.parquet(f"{root}/app_users.parquet")}
    session = access.governed_session(spark, loaders, ctx, {"app_users": masking.USERS_RULES})
    tenants = {r[0] for r in session.sql("SELECT DISTINCT tenant_id FROM app_users").collect()}
    assert tenants == {ctx.tenant_id}
    with pytest.raises(Exception):
        session.sql(f"SELECT * FROM parquet.`{root}/app_users.parquet`").collect()


def test_anonymized_values_are_stable_and_in_range(spark, root):
    a = mjobs.anonymize_snapshot(spark, root)
    bad = a.where(
        ~F.col("ssn").rlike("^[0-9]{9}$")
        | ~F.col("national_id_number").between(100000000, 999999998)
        | (F.size(F.split("email", "@")) != 2)
        | (F.size(F.split("full_name", " ")) != 2)
        | F.col("national_id_encrypted").isNotNull()
    )
    assert bad.count() == 0
    per_id = a.groupBy("id").agg(F.countDistinct("full_name", "email", "ssn", "national_id_number").alias("n"))
    assert per_id.where("n > 1").count() == 0


def test_governed_session_offers_mask_functions(spark, root):
    ctx = ajobs.tenant_context(spark, root, ajobs.EU_TENANT)
    loaders = {"app_users": lambda s: s.read.parquet(f"{root}/app_users.parquet")}
    session = access.governed_session(spark, loaders, ctx, {})
    row = session.sql("SELECT mask_last4('123456789') a, mask_email('ab.cd@x.org') b, "
                      "mask_partial('abcdef', 1, '**', 1) c, mask_email('noat') d").first()
    assert tuple(row) == ("***-**-6789", "ab******@x.org", "a**f", "******")


def test_regional_scan_and_union(spark, root):
    from terrane.sources import regions

    parts = regions.federated_scan(spark, {"US": root, "EU": root}, "projects")
    both = regions.union_regions(parts.values())
    assert both.count() == 2 * spark.read.parquet(f"{root}/projects.parquet").count()


def test_governed_sql_reads_only_governed_views(spark, root):
    from terrane.operators import access, masking
    from terrane.plans import access as jobs

    users = spark.read.parquet(f"{root}/app_users.parquet")
    users.createOrReplaceGlobalTempView("raw_users")
    ctx = jobs.tenant_context(spark, root, jobs.EU_TENANT)
    run = lambda text: access.governed_sql(
        spark, text, {"app_users": lambda s: s.read.parquet(f"{root}/app_users.parquet")}, ctx,
        {"app_users": masking.USERS_RULES},
    )
    assert run("SELECT count(*) AS n FROM app_users;").first().n > 0
    for text in ("SELECT * FROM global_temp.raw_users", "DROP VIEW app_users", "SHOW TABLES",
                 "SELECT (SELECT max(ssn) FROM global_temp.raw_users) AS x FROM app_users",
                 "WITH a AS (SELECT * FROM `global_temp`.`raw_users`) SELECT * FROM a"):
        with pytest.raises(Exception):
            run(text)


def test_json_with_trailing_text_is_unchanged(spark):
    from terrane.functions import masks

    texts = ['{"email":"x"} junk', '{"email":"x"},{"email":"y"}', '[1]', '{"email":"x"}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.m for r in df.select("t", masks.json_keys("t", ["email"]).alias("m")).collect()}
    assert [got[t] == t for t in texts] == [True, True, True, False]


def test_accepted_and_rejected_writes_are_stored_apart(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "seq long, tenant_id string")
    stored = access.store_checked(access.tenant_write_check(df, Context(tenant_id="a")), f"{scratch}/writes")
    assert stored.schema["accepted"].dataType.typeName() == "boolean"
    accepted, rejected = access.split_writes(stored)
    assert [r.seq for r in accepted.collect()] == [1] and sorted(r.seq for r in rejected.collect()) == [2, 3]
    assert all("accepted=true" in path for path in accepted.select("_metadata.file_path").toPandas()["file_path"])


# Texts that start with a JSON object but are not one, invented for the tests.
BROKEN_METADATA = ['{"ip": "1.2.3.4", "latency_ms": 7, "credit_card": "0000111122223333"} junk',
                   '{"ip": "1.2.3.4", "latency_ms": 7}] junk', '{"ip": "1.2.3.4", "latency_ms": 7},{}']


def test_text_behind_a_json_object_makes_it_no_object(spark):
    texts = spark.createDataFrame([(t,) for t in [*BROKEN_METADATA, ' {"ip": "1.2.3.4", "latency_ms": 7} ']], "metadata string")
    column = F.col("metadata")
    got = texts.select(json_text.string_member(column, "ip"), json_text.integer_member(column, "latency_ms"),
                       masks.json_keys(column, ["ip"]) == column).collect()
    assert [tuple(r) for r in got] == [(None, None, True)] * 3 + [("1.2.3.4", 7, False)]


def test_the_feed_shows_defaults_for_metadata_that_is_no_object(spark):
    log = spark.createDataFrame([("1", BROKEN_METADATA[0])], "id string, metadata string").withColumns(
        {c: F.lit(None).cast("string") for c in ("event_type", "title", "description", "tenant_id", "region_code")}
    ).withColumn("occurred_at", F.current_timestamp())
    projects = spark.createDataFrame([], "tenant_id string, company_name string")
    row = reports.traffic_feed(log, projects).first()
    assert (row.ip, row.latency_ms) == ("0.0.0.0", 0)
