from oracle import assert_matches_sql
from terrane.plans import lake


def test_lake_queries_match_sql(spark, root):
    assert_matches_sql(lake.lake_volume_by_region(spark, root), root, lake.LAKE_VOLUME_SQL)
    assert_matches_sql(lake.lake_scan_events(spark, root), root, lake.LAKE_SCAN_SQL)


def test_lake_scan_prunes_partitions(spark, root):
    plan = lake.lake_scan_events(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_month" in plan
