"""Moving misplaced users to their tenant's home region, with all that refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANY_REGION = "Multi-Region"


def user_moves(users: DataFrame, projects: DataFrame) -> DataFrame:
    """(region_code, id, new_region) of every user row outside the regions its tenant's pin allows.

    A pin allows the regions whose code it contains.  Users without a project
    stay, as do users already in the home region.
    """
    homes = projects.where(F.col("region_pin") != ANY_REGION).select(
        "tenant_id", "region_pin", F.col("region_code").alias("new_region")
    )
    misplaced = ~F.contains("region_pin", "region_code") & (F.col("region_code") != F.col("new_region"))
    return users.join(homes, "tenant_id").where(misplaced).select("region_code", "id", "new_region").distinct()


def relocated_users(users: DataFrame, moves: DataFrame) -> DataFrame:
    """The users table after ``moves``, with one row per moved id in its new region.

    Where rows of one id meet, the latest valid_from stays; on a tie the row
    that was already there, then the one from the smallest old region.  Rows
    that meet no moved one are left exactly as they are, copies included.
    """
    key = ["region_code", "id"]
    stayed = users.join(moves, key, "left_anti").select(*users.columns)
    moved = users.join(moves, key).select(
        *[F.col("new_region").alias(c) if c == "region_code" else F.col(c) for c in users.columns],
        F.col("region_code").alias("_old"),
    )
    targets = moves.select(F.col("new_region").alias("region_code"), "id").distinct()
    there = stayed.join(targets, key, "left_semi").select(*users.columns, F.lit(None).cast("string").alias("_old"))
    rank = F.struct(-F.unix_micros("valid_from"), F.col("_old").isNotNull(), "_old")
    rest = [c for c in users.columns if c not in key]
    met = there.unionByName(moved).groupBy(*key).agg(F.min_by(F.struct(*rest), rank).alias("_row"))
    kept = met.select(*[F.col(c) if c in key else F.col("_row")[c].alias(c) for c in users.columns])
    return stayed.join(targets, key, "left_anti").select(*users.columns).unionByName(kept)


def follow_users(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Posts or likes with ``new_region``: where their user moved, NULL when the user stays."""
    to = moves.select(F.col("region_code").alias("user_region_code"), F.col("id").alias("user_id"), "new_region")
    return rows.join(to, ["user_region_code", "user_id"], "left").select(*rows.columns, "new_region")


def moved_rows(name: str, rows: DataFrame, old_region: str) -> DataFrame:
    """The move report of one table: its rows that have a ``new_region``."""
    return rows.where(F.col("new_region").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.col(old_region).alias("old_region_code"),
        F.col("new_region").alias("new_region_code"),
    ).distinct()
