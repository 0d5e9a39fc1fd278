"""Cross-region aggregates that only move per-region counts between regions.

Each regional source is aggregated on its own; only the small per-tenant
counts are unioned and summed.  Catalyst does not push an aggregate below a
union by itself, so both phases are written out here.  Sources must be
disjoint: nothing is deduplicated across regions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrane.sources.regions import STORAGE_REGIONS, require_sources, union_regions


def _per_region(sources, allow_partial, build):
    return union_regions(build(region, df) for region, df in require_sources(sources, STORAGE_REGIONS, allow_partial))


def federated_user_count(sources: Mapping[str, DataFrame], allow_partial: bool = False) -> DataFrame:
    """Users per tenant over the US, EU and AF sources, busiest tenant first.

    Columns: tenant_id, global_user_count.
    """
    partial = _per_region(
        sources,
        allow_partial,
        lambda region, df: df.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n")),
    )
    return (
        partial.groupBy("tenant_id")
        .agg(F.sum("n").cast("bigint").alias("global_user_count"))
        .orderBy(F.col("global_user_count").desc(), F.col("tenant_id").asc())
    )


def federated_region_breakdown(sources: Mapping[str, DataFrame], allow_partial: bool = False) -> DataFrame:
    """Per tenant: all rows, and rows whose region code is exactly US, EU and AF.

    Columns: tenant_id, global_user_count, us_users, eu_users, af_users.
    """

    def build(region, df):
        rc = F.col("region_code")
        return df.groupBy("tenant_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(rc == "US").alias("us"),
            F.count_if(rc == "EU").alias("eu"),
            F.count_if(rc == "AF").alias("af"),
        )

    partial = _per_region(sources, allow_partial, build)
    return (
        partial.groupBy("tenant_id")
        .agg(
            F.sum("n").cast("bigint").alias("global_user_count"),
            F.sum("us").cast("bigint").alias("us_users"),
            F.sum("eu").cast("bigint").alias("eu_users"),
            F.sum("af").cast("bigint").alias("af_users"),
        )
        .orderBy(F.col("global_user_count").desc(), F.col("tenant_id").asc())
    )


def regional_engagement(users: DataFrame, posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Users, posts and likes per tenant inside one region.

    A post or like belongs to the tenant of its author's row in this region.
    It is counted per author first, so copies of a user row multiply nothing
    and a busy author's rows shrink to one before the join.
    """
    author = [F.col("user_region_code").alias("region_code"), F.col("user_id").alias("id")]
    made = posts.select(*author, F.lit(1).alias("post"), F.lit(0).alias("like")).unionByName(
        likes.select(*author, F.lit(0).alias("post"), F.lit(1).alias("like"))
    ).groupBy("region_code", "id").agg(F.sum("post").alias("posts"), F.sum("like").alias("likes"))
    people = users.select("region_code", "id", "tenant_id").dropDuplicates(["region_code", "id"])
    return people.join(made, ["region_code", "id"], "left").groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("posts").alias("posts"), F.sum("likes").alias("likes")
    )


def federated_engagement(
    users: Mapping[str, DataFrame], posts: Mapping[str, DataFrame], likes: Mapping[str, DataFrame]
) -> DataFrame:
    """Users, posts and likes per tenant over all regions; only totals per tenant leave a region.

    A region that lacks one of its tables fails the job.
    """
    shared = [dict(require_sources(tables)) for tables in (users, posts, likes)]
    totals = union_regions(regional_engagement(*(tables[region] for tables in shared)) for region in STORAGE_REGIONS)
    count = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("users", "posts", "likes")]
    return totals.groupBy("tenant_id").agg(*count)
