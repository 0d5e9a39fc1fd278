"""Three-way merges: what a branch changed since it left a table, against what the table did since.

Rows are compared as sets per id.  Each distinct row carries flags of the
sides that hold it, so two aggregates decide every id and no set is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrane.operators import history

COMPARED = ("region_code", *history.COMPARED_COLUMNS)
BASE, MAIN, BRANCH = 1, 2, 4
SIDES = {BASE: "base", MAIN: "main", BRANCH: "branch"}


def branch_edits(changes: DataFrame, since) -> DataFrame:
    """The last change of each id after ``since``: its op and row image."""
    later = history.clean_changes(changes).where(F.col("commit_ts") > since)
    return history.latest_changes(later, ["commit_ts", "seq"], [*history.IMAGE_COLUMNS, "commit_ts"])


def edited_sides(base: DataFrame, main: DataFrame, edits: DataFrame) -> DataFrame:
    """Every distinct row of the edited ids, with the ``sides`` that hold it (a sum of BASE, MAIN and BRANCH).

    The branch is the base with all rows of an edited id replaced by its edit.
    """
    ids = edits.select("id")
    rows = edits.where(F.col("op") != "D").select("id", *COMPARED, F.lit(BRANCH).alias("side"))
    for side, table in ((BASE, base), (MAIN, main)):
        rows = rows.unionByName(table.join(ids, "id", "left_semi").select("id", *COMPARED, F.lit(side).alias("side")))
    return rows.groupBy("id", *COMPARED).agg(F.bit_or("side").alias("sides"))


def merge_outcomes(sides: DataFrame) -> DataFrame:
    """(id, branch_change, outcome) of every id whose branch differs from the base.

    'merged' ids were changed by the branch only, 'same' ids alike on both
    sides, and the others are in 'conflict'.
    """
    def holds(side: int):
        return F.col("sides").bitwiseAND(side) != 0

    def differ(a: int, b: int):
        return F.max(holds(a) != holds(b))

    compared = sides.groupBy("id").agg(
        F.max(holds(BASE)).alias("in_base"), F.max(holds(BRANCH)).alias("in_branch"), differ(BASE, BRANCH).alias("edited"),
        differ(BASE, MAIN).alias("main_moved"), differ(MAIN, BRANCH).alias("apart"),
    )
    change = F.when(~F.col("in_base"), "added").when(~F.col("in_branch"), "removed").otherwise("changed")
    outcome = F.when(~F.col("main_moved"), "merged").when(~F.col("apart"), "same").otherwise("conflict")
    return compared.where("edited").select("id", change.alias("branch_change"), outcome.alias("outcome"))


def merged_users(main: DataFrame, edits: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The main table after the merge: merged ids take the branch's row, all others keep theirs."""
    merged = outcomes.where(F.col("outcome") == "merged").select("id")
    taken = edits.where(F.col("op") != "D").join(merged, "id", "left_semi").withColumn("valid_from", F.col("commit_ts"))
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in main.schema if f.name not in taken.columns]
    return main.join(merged, "id", "left_anti").unionByName(taken.select("*", *absent).select(*main.columns))


def conflicting_rows(sides: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The rows of ids in conflict, one for each side ('base', 'main', 'branch') that holds them."""
    ids = outcomes.where(F.col("outcome") == "conflict").select("id")
    names = F.array_compact(F.array(*[F.when(F.col("sides").bitwiseAND(s) != 0, name) for s, name in SIDES.items()]))
    return sides.join(ids, "id", "left_semi").select(F.explode(names).alias("side"), "id", *COMPARED)
