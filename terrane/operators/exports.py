"""Masked exports, one folder per tenant under its home region, and what was written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrane.operators.dml import uuid7
from terrane.sources.regions import storage_home

HOME, TENANT = "home_region", "exported_tenant"


def write_exports(users: DataFrame, projects: DataFrame, path: str) -> DataFrame:
    """Store each tenant's rows of ``users`` at ``path/home_region=.../exported_tenant=...``.

    Returns (tenant_id, exported_rows), counted over the files that were
    written; the count reads their footers, not their rows.
    """
    homes = projects.select(F.col("tenant_id").alias(TENANT), storage_home(F.col("region_code")).alias(HOME))
    placed = users.join(homes, F.col("tenant_id") == F.col(TENANT))
    placed.hint("rebalance", HOME, TENANT).write.partitionBy(HOME, TENANT).parquet(path)
    stored = users.sparkSession.read.schema(placed.schema).parquet(path)
    return stored.groupBy(F.col(TENANT).alias("tenant_id")).agg(F.count(F.lit(1)).alias("exported_rows"))


def export_events(projects: DataFrame, counts: DataFrame, run: str, at: dt.datetime) -> DataFrame:
    """One READ event per project, with how many rows its export holds (0 when it has no users)."""
    time = F.lit(at)
    return projects.join(counts, "tenant_id", "left").select(
        uuid7(time, F.concat(F.lit(f"{run}:"), F.col("id"))).alias("id"), F.lit("READ").alias("event_type"),
        F.col("company_name").alias("namespace"), "tenant_id", "region_code",
        F.coalesce("exported_rows", F.lit(0)).cast("bigint").alias("exported_rows"), time.alias("occurred_at"),
    )
