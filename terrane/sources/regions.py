"""Region storage: route rows to their region's root and read regions back.

Three regions have storage of their own; every other region code goes to the
default partition, which lives on US storage.  Writes partition by the
storage region, never by tenant (that would make many small files), so reads
of one region prune every other region's folders.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Regions with their own storage, and the partition for all other codes.
STORAGE_REGIONS = ("US", "EU", "AF")
DEFAULT_PARTITION = "DEFAULT"
# Storage root of the default partition.
DEFAULT_HOME = "US"


def storage_partition(region_code: Column) -> Column:
    """'US', 'EU' or 'AF' for an exact match, else 'DEFAULT'."""
    return F.when(region_code.isin(*STORAGE_REGIONS), region_code).otherwise(
        F.lit(DEFAULT_PARTITION)
    )


def storage_home(region_code: Column) -> Column:
    """The storage region that holds a row: its own region, or US for the default."""
    return F.when(region_code.isin("EU", "AF"), region_code).otherwise(F.lit(DEFAULT_HOME))


def write_by_region(
    df: DataFrame,
    path: str,
    region_col: str = "region_code",
    mode: str = "errorifexists",
    sort_cols: Iterable[str] = (),
) -> None:
    """Write ``df`` partitioned by storage partition (US, EU, AF, DEFAULT).

    Rows are clustered by partition before the write so each task writes few
    files, and a large region is split over as many tasks as its size needs;
    optional ``sort_cols`` order rows inside each file, which keeps row-group
    statistics tight for later filters.
    """
    out = df.withColumn("storage_region", storage_partition(F.col(region_col)))
    out = out.hint("rebalance", "storage_region")
    sort_cols = list(sort_cols)
    if sort_cols:
        out = out.sortWithinPartitions("storage_region", *sort_cols)
    out.write.mode(mode).partitionBy("storage_region").parquet(path)


def scan_regions(df: DataFrame, regions: Iterable[str], region_col: str = "region_code") -> DataFrame:
    """Rows whose region code is exactly one of ``regions``.

    On a table read from Parquet the predicate reaches the scan as a pushed
    filter; on a table written by ``write_by_region`` it prunes partitions.
    """
    regions = list(regions)
    return df.where(F.col(region_col).isin(*regions))


def read_partitions(spark: SparkSession, path: str, partitions: Iterable[str]) -> DataFrame:
    """Read only the named storage partitions of a ``write_by_region`` table."""
    parts = list(partitions)
    df = spark.read.option("basePath", path).parquet(path)
    return df.where(F.col("storage_region").isin(*parts))


def split_by_storage(df: DataFrame, region_col: str = "region_code") -> dict[str, DataFrame]:
    """One DataFrame per storage region; US also holds the default partition."""
    region, apart = F.col(region_col), [r for r in STORAGE_REGIONS if r != DEFAULT_HOME]
    rest = ~region.isin(*apart) | region.isNull()
    return {home: df.where(rest if home == DEFAULT_HOME else region == home) for home in STORAGE_REGIONS}


def require_sources(
    sources: Mapping[str, DataFrame], regions: Iterable[str] = STORAGE_REGIONS, allow_partial: bool = False
) -> list[tuple[str, DataFrame]]:
    """The sources for ``regions`` in order; a missing one is an error unless allowed."""
    missing = [r for r in regions if sources.get(r) is None]
    if missing and not allow_partial:
        raise ValueError(f"missing regional sources: {', '.join(missing)}")
    return [(r, sources[r]) for r in regions if sources.get(r) is not None]


def lake_scan(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    partition_filter: Column | None = None,
    schema=None,
) -> DataFrame:
    """Read a lake table (partitioned Parquet, or Delta or Iceberg when installed).

    ``partition_filter`` is applied right after the scan so that partition
    pruning and pushed filters reach the files.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        reader = reader.option("basePath", path)
    df = reader.load(path)
    if partition_filter is not None:
        df = df.where(partition_filter)
    return df


def federated_scan(spark: SparkSession, roots: Mapping[str, str], table: str, schema=None) -> dict[str, DataFrame]:
    """One DataFrame per region, each read from that region's own storage root.

    ``roots`` maps a region (US, EU, AF) to the folder holding its copy of
    ``table`` as ``<root>/<table>.parquet``.
    """
    out = {}
    for region, root in roots.items():
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        out[region] = reader.parquet(f"{root.rstrip('/')}/{table}.parquet")
    return out


def union_regions(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of regional frames by column name; duplicates are kept."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
