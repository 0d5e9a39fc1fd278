"""Federated user counts over the users table split into its storage regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrane.operators import federation
from terrane.session import run_dir
from terrane.sources.regions import STORAGE_REGIONS, federated_scan, split_by_storage
from terrane.sources.tables import read_table, schema, table_path


def regional_users(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The users table as three regional sources (US also holds the default partition)."""
    return split_by_storage(read_table(spark, root, "app_users").select("tenant_id", "region_code"))


def federated_user_count(spark: SparkSession, root: str) -> DataFrame:
    """How many users each tenant has across all storage regions."""
    return federation.federated_user_count(regional_users(spark, root))


def federated_region_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's users across regions, with separate US, EU and AF counts."""
    return federation.federated_region_breakdown(regional_users(spark, root))


# Tables that every region stores, with the column that places their rows.
REGIONAL_TABLES = {"app_users": "region_code", "posts": "user_region_code", "likes": "user_region_code"}


def store_by_region(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Each region's users, posts and likes stored under a root of its own; returns the roots."""
    roots = {region: f"{out}/{region}" for region in STORAGE_REGIONS}
    for name, placed_by in REGIONAL_TABLES.items():
        for region, rows in split_by_storage(read_table(spark, root, name), placed_by).items():
            rows.write.parquet(table_path(roots[region], name))
    return roots


def engagement_over_roots(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """Each tenant's users, posts and likes from regional roots; a missing table fails the job."""
    return federation.federated_engagement(*(federated_scan(spark, roots, name, schema(name)) for name in REGIONAL_TABLES))


def federated_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's users, posts and likes, joined inside each region's own storage."""
    return engagement_over_roots(spark, store_by_region(spark, root, run_dir(spark, "federated_engagement")))


USER_COUNT_PER_TENANT_SQL = """
WITH per_region AS (
    SELECT tenant_id, count(*) AS n FROM app_users WHERE region_code NOT IN ('EU', 'AF') GROUP BY tenant_id
    UNION ALL
    SELECT tenant_id, count(*) FROM app_users WHERE region_code = 'EU' GROUP BY tenant_id
    UNION ALL
    SELECT tenant_id, count(*) FROM app_users WHERE region_code = 'AF' GROUP BY tenant_id
)
SELECT tenant_id, CAST(sum(n) AS BIGINT) AS global_user_count
FROM per_region GROUP BY tenant_id
ORDER BY global_user_count DESC, tenant_id
"""

USER_COUNT_BY_REGION_SQL = """
SELECT tenant_id,
       count(*) AS global_user_count,
       count(*) FILTER (WHERE region_code = 'US') AS us_users,
       count(*) FILTER (WHERE region_code = 'EU') AS eu_users,
       count(*) FILTER (WHERE region_code = 'AF') AS af_users
FROM app_users GROUP BY tenant_id
ORDER BY global_user_count DESC, tenant_id
"""

ENGAGEMENT_SQL = """
WITH people AS (SELECT DISTINCT tenant_id, region_code, id FROM app_users),
written AS (SELECT tenant_id, count(*) AS n FROM people JOIN posts ON user_region_code = region_code AND user_id = people.id
            GROUP BY tenant_id),
liked AS (SELECT tenant_id, count(*) AS n FROM people JOIN likes ON user_region_code = region_code AND user_id = people.id
          GROUP BY tenant_id)
SELECT tenant_id, count(*) AS users, coalesce(any_value(written.n), 0) AS posts, coalesce(any_value(liked.n), 0) AS likes
FROM people LEFT JOIN written USING (tenant_id) LEFT JOIN liked USING (tenant_id) GROUP BY tenant_id
"""
