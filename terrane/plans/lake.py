"""Jobs over a data lake: flat tables laid out as partitioned Parquet, then read with pruning.

Transactions are partitioned by region and audit events by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.operators import reports
from terrane.session import run_dir
from terrane.sources.regions import lake_scan
from terrane.sources.tables import read_table

# Months of audit events read by the lake scan (the last quarter of the activity year).
SCANNED_MONTHS = ("2025-10", "2025-11", "2025-12")


def write_transaction_lake(spark: SparkSession, root: str, path: str) -> None:
    """Orders with their customer's region, as Parquet partitioned by region."""
    orders = read_table(spark, root, "orders")
    customer = read_table(spark, root, "customer").select("c_custkey", "c_nationkey")
    nation = read_table(spark, root, "nation").select("n_nationkey", "n_regionkey")
    region = read_table(spark, root, "region")
    tx = (
        orders.join(customer, orders.o_custkey == customer.c_custkey)
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
        .select("o_orderkey", F.col("o_totalprice").cast("decimal(18,2)").alias("amount"),
                F.col("o_orderdate").alias("order_date"), F.col("r_name").alias("region"))
    )
    tx.hint("rebalance", "region").write.partitionBy("region").parquet(path)


def lake_volume_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and their volume per region, from region-partitioned files."""
    path = f"{run_dir(spark, 'lake_volume_by_region')}/transactions"
    write_transaction_lake(spark, root, path)
    return reports.volume_by_region(lake_scan(spark, path))


def write_audit_lake(spark: SparkSession, root: str, path: str) -> None:
    """The query log as Parquet partitioned by event month."""
    log = read_table(spark, root, "query_log").withColumn("event_month", F.date_format("occurred_at", "yyyy-MM"))
    log.hint("rebalance", "event_month").write.partitionBy("event_month").parquet(path)


def lake_scan_events(spark: SparkSession, root: str) -> DataFrame:
    """Audit events of the last quarter, reading only those months' files."""
    path = f"{run_dir(spark, 'lake_scan')}/audit"
    write_audit_lake(spark, root, path)
    return lake_scan(spark, path, "parquet", F.col("event_month").isin(*SCANNED_MONTHS))


LAKE_VOLUME_SQL = """
SELECT r.r_name AS region, count(*) AS transactions, sum(CAST(o.o_totalprice AS DECIMAL(18, 2))) AS volume
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey GROUP BY r.r_name
"""

LAKE_SCAN_SQL = """
SELECT *, strftime(occurred_at, '%Y-%m') AS event_month FROM query_log
WHERE strftime(occurred_at, '%Y-%m') IN ('2025-10', '2025-11', '2025-12')
"""
