import pytest
from pyspark.sql import functions as F

from terrane.operators import reports
from terrane.plans import reports as rjobs
from oracle import assert_matches_sql

CASES = [
    (rjobs.tenant_overview, rjobs.TENANT_OVERVIEW_SQL),
    (rjobs.traffic_feed, rjobs.TRAFFIC_FEED_SQL),
    (rjobs.replication_lag, rjobs.REPLICATION_LAG_SQL),
    (rjobs.resolve_tenant, rjobs.RESOLVE_TENANT_SQL),
    (rjobs.recent_event_count, rjobs.RECENT_EVENT_COUNT_SQL),
    (rjobs.platform_metrics, rjobs.PLATFORM_METRICS_SQL),
    (rjobs.tenant_metrics, rjobs.TENANT_METRICS_SQL),
    (rjobs.region_share, rjobs.REGION_SHARE_SQL),
    (rjobs.active_sessions_by_region, rjobs.ACTIVE_SESSIONS_SQL),
    (rjobs.latest_sync_by_tenant, rjobs.LATEST_SYNC_SQL),
    (rjobs.tenant_sync_lag, rjobs.TENANT_SYNC_LAG_SQL),
    (rjobs.reconcile_counts, rjobs.RECONCILE_COUNTS_SQL),
    (rjobs.storage_estimate, rjobs.STORAGE_ESTIMATE_SQL),
    (rjobs.recent_events, rjobs.RECENT_EVENTS_SQL),
    (rjobs.page_rows, rjobs.PAGE_ROWS_SQL),
    (rjobs.governed_table_read, rjobs.GOVERNED_TABLE_READ_SQL),
]
ORDERED = {"tenant_overview", "traffic_feed", "recent_events", "page_rows", "governed_table_read"}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, root, odd_root):
    folder = root if scale == "sf0.01" else odd_root
    assert_matches_sql(job(spark, folder), folder, sql, ordered=job.__name__ in ORDERED)


def test_top_distinct_widens_past_copies(spark):
    rows = [(i, "k%d" % (i // 10)) for i in range(100)]
    df = spark.createDataFrame([(v, k) for _, k in rows for v in [int(k[1:])]], "v long, k string")
    got = reports.top_distinct(df, [F.col("v").desc()], ["k"], 3).collect()
    assert [r.k for r in got] == ["k9", "k8", "k7"]
    page = reports.top_distinct(df, [F.col("v").asc()], ["k"], 2, offset=8).collect()
    assert [r.k for r in page] == ["k8", "k9"]
    assert reports.top_distinct(df, [F.col("v").asc()], ["k"], 5, offset=20).count() == 0


def test_size_and_age_labels(spark):
    df = spark.createDataFrame([(0,), (10239,), (10240,), (10485759,), (10737418240,), (1 << 60,)], "b long")
    got = [r[0] for r in df.select(reports.size_label(F.col("b"))).collect()]
    assert got == ["0 bytes", "10239 bytes", "10 kB", "10240 kB" if False else "10 MB", "10 GB", "1048576 TB"]
    ages = spark.createDataFrame([(0,), (59,), (60,), (3599,), (3600,), (86399,), (86400,), (200000,)], "a long")
    got = [r[0] for r in ages.select(reports.age_label(F.col("a"))).collect()]
    assert got == ["just now", "just now", "1m ago", "59m ago", "1h ago", "23h ago", "1d ago", "2d ago"]


def test_alert_levels_at_thresholds(spark):
    df = spark.createDataFrame([(None,), (0,), (104857599,), (104857600,), (524287999,), (524288000,)], "l long")
    got = [r[0] for r in df.select(reports.alert_level(F.col("l"))).collect()]
    assert got == ["CRITICAL", "OK", "OK", "WARNING", "WARNING", "CRITICAL"]


def test_rounded_share_halves_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 200), (1, 3), (0, 0), (2, 3)], "p long, t long")
    got = [r[0] for r in df.select(reports.rounded_share(F.col("p"), F.col("t"))).collect()]
    assert got == [13, 1, 33, 0, 67]


def test_every_console_read_adds_an_event_to_one_log(spark, root):
    rjobs.governed_table_read(spark, root)
    before = spark.read.parquet(rjobs.console_log(spark)).count()
    rjobs.governed_table_read(spark, root)
    log = spark.read.parquet(rjobs.console_log(spark))
    assert log.count() == before + 1 and {r.event_type for r in log.collect()} == {"READ"}


def test_a_deep_page_reads_its_range_only(spark, scratch):
    rows = spark.range(1_200_000).select(F.sha1(F.col("id").cast("string")).alias("id"), F.col("id").alias("n"))
    reports.store_pages(rows.unionByName(rows.limit(1000)), ["id"], f"{scratch}/pages", 40)
    pages = spark.read.parquet(f"{scratch}/pages")
    page = reports.stored_page(pages, ["id"], 1_000_000, 50)
    assert [tuple(r) for r in page.collect()] == [tuple(r) for r in rows.orderBy("id").offset(1_000_000).limit(50).collect()]
    scan = [line for line in page._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line][-1]
    assert "PartitionFilters: [page_range" in scan or "page_range" in scan.split("PartitionFilters")[1]
    across = reports.stored_page(pages, ["id"], 0, 100_000)
    assert across.count() == 100_000 and across.distinct().count() == 100_000
    assert reports.stored_page(pages, ["id"], 1_200_000, 10).count() == 0
