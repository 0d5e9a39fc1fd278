import pytest
from pyspark.errors import AnalysisException

from terrane.operators import federation
from terrane.plans import federation as jobs
from terrane.sources.regions import federated_scan, split_by_storage
from oracle import assert_matches_sql


def test_user_count_matches_sql(spark, root):
    assert_matches_sql(jobs.federated_user_count(spark, root), root, jobs.USER_COUNT_PER_TENANT_SQL, ordered=True)


def test_region_breakdown_matches_sql(spark, root):
    assert_matches_sql(jobs.federated_region_breakdown(spark, root), root, jobs.USER_COUNT_BY_REGION_SQL, ordered=True)


def test_counts_add_up_to_rows(spark, odd_root):
    users = spark.read.parquet(f"{odd_root}/app_users.parquet")
    total = jobs.federated_user_count(spark, odd_root).agg({"global_user_count": "sum"}).first()[0]
    assert total == users.count()


def test_missing_region_fails(spark, root):
    sources = jobs.regional_users(spark, root)
    del sources["AF"]
    with pytest.raises(ValueError):
        federation.federated_user_count(sources)
    partial = federation.federated_user_count(sources, allow_partial=True)
    assert partial.count() > 0


def test_counts_over_separate_regional_roots(spark, root, scratch):
    for region, users in jobs.regional_users(spark, root).items():
        users.write.parquet(f"{scratch}/{region}/app_users.parquet")
    roots = {region: f"{scratch}/{region}" for region in ("US", "EU", "AF")}
    got = federation.federated_user_count(federated_scan(spark, roots, "app_users"))
    assert_matches_sql(got, root, jobs.USER_COUNT_PER_TENANT_SQL, ordered=True)
    with pytest.raises(AnalysisException):
        federated_scan(spark, roots | {"AF": f"{scratch}/gone"}, "app_users")


def test_each_region_is_aggregated_before_the_union(spark, root):
    plan = jobs.federated_user_count(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    union_at = plan.index("Union")
    assert plan.count("Aggregate") >= 4
    assert "Aggregate" in plan[union_at:]


def test_default_partition_stored_in_us(spark):
    df = spark.createDataFrame(
        [("t1", "US"), ("t1", "AP"), ("t1", " eu"), ("t2", "EU"), ("t2", "AF")], "tenant_id string, region_code string"
    )
    parts = split_by_storage(df)
    assert parts["US"].count() == 3 and parts["EU"].count() == 1 and parts["AF"].count() == 1
