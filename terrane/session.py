"""Shared-storage folders for job outputs and stream checkpoints.

Jobs that write tables or keep stream state put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Each run takes a fresh sub-folder, so retries and concurrent runs never
overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder on shared "
            "storage that all executors can read and write"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/terrane/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD checkpoints at the shared folder, so ``checkpoint()`` works."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/terrane/rdd")
    return sc.getCheckpointDir()


def written(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """``df`` stored at ``path`` (split by ``partitions``) and read back, so nothing is computed twice."""
    writer = df.hint("rebalance", *partitions).write.partitionBy(*partitions) if partitions else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
