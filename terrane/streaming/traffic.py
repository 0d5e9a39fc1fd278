"""Structured Streaming jobs over the query log: live totals, live feed, audit enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrane.operators import reports
from terrane.sources.tables import schema
from terrane.streaming.versioned import stored

# Refresh period of the live dashboard.
REFRESH = "2 seconds"


def log_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Query-log files in ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(schema("query_log")).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": REFRESH}))


def traffic_totals(log: DataFrame) -> DataFrame:
    """Running totals: every logged request (copies included), and those of type exactly 'ERROR'."""
    return log.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("event_type") == "ERROR").alias("failed_requests"),
    )


def start_totals(log: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the totals table at ``path`` current; the aggregate state lives in the checkpoint."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    writer = traffic_totals(log).writeStream.outputMode("complete").foreachBatch(publish)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def start_feed(log: DataFrame, projects: DataFrame, path: str, checkpoint: str, k: int = 20,
               trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest ``k`` requests at ``path``: each batch writes a new version
    built from the previous version and the batch, so a retried batch rewrites the same version."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch
        versions = stored(spark, f"{path}/raw")
        if versions is not None:
            last = versions.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
            if last is not None:
                rows = rows.unionByName(versions.where(F.col("batch") == last).drop("batch"))
        top = reports.top_distinct(rows, [F.col("occurred_at").desc(), F.col("id").desc()], ["id"], k)
        top.coalesce(1).write.mode("overwrite").parquet(f"{path}/raw/batch={batch_id}")
        feed = reports.traffic_feed(spark.read.parquet(f"{path}/raw/batch={batch_id}"), projects, k)
        feed.coalesce(1).write.mode("overwrite").parquet(f"{path}/feed")

    writer = log.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def enrich(log: DataFrame, projects: DataFrame) -> DataFrame:
    """Events stamped with the tenant and region of the project their namespace names exactly.

    Among projects of one name the earliest created (then smallest id) wins;
    no match gives a NULL tenant and region 'US'.  Works on a stream (a
    stream-static join) or on a table.
    """
    names = projects.groupBy(F.col("company_name").alias("_name")).agg(
        F.min_by(F.struct("tenant_id", "region_code"), F.struct("created_at", "id")).alias("_p")
    )
    j = log.join(names, F.col("namespace") == F.col("_name"), "left")
    return j.select(
        "id", "occurred_at", "namespace", F.col("_p.tenant_id").alias("tenant_id"),
        F.coalesce(F.col("_p.region_code"), F.lit("US")).alias("region_code"),
    )


ENRICHED = "id string, occurred_at timestamp, namespace string, tenant_id string, region_code string"
# Partition columns of the enriched log.
LOG_BATCH = "log_batch"
LOG_DAY = "log_day"


def _enriched_partitions(spark: SparkSession, path: str) -> DataFrame | None:
    return stored(spark, path, f"{ENRICHED}, {LOG_BATCH} long, {LOG_DAY} string")


def enriched_log(spark: SparkSession, path: str) -> DataFrame:
    """The log that ``start_enrichment`` keeps at ``path``."""
    return _enriched_partitions(spark, path).drop(LOG_BATCH, LOG_DAY)


def start_enrichment(log: DataFrame, projects: DataFrame, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append enriched events to the Parquet log at ``path``, one row per event id.

    Copies of an event share its id and time, so a batch is compared only with
    the days of the log that it holds events of, and no stream state grows
    with the log.  Every batch writes a folder of its own: earlier rows are
    never rewritten, and a batch that runs again after a failure replaces only
    its own folder.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(F.to_date("occurred_at").cast("string"), F.lit("none"))
        new = enrich(batch.dropDuplicates(["id"]), projects).withColumn(LOG_DAY, day)
        earlier = _enriched_partitions(spark, path)
        if earlier is not None:
            days = [row[0] for row in batch.select(day).distinct().collect()]
            seen = earlier.where((F.col(LOG_BATCH) < batch_id) & F.col(LOG_DAY).isin(days)).select("id")
            new = new.join(seen, "id", "left_anti")
        new.hint("rebalance", LOG_DAY).write.mode("overwrite").partitionBy(LOG_DAY).parquet(f"{path}/{LOG_BATCH}={batch_id}")

    writer = log.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
