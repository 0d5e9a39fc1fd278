"""Reading input tables and cutting lineage with tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, path: str) -> DataFrame:
    """`df` stored at `path` and read back, so later steps never recompute it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
