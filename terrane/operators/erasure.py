"""Erasing deleted accounts from every table that still holds something about them.

Two small key tables decide everything: the deleted ids and the posts that go
with them.  Both the rewritten tables and the certificate are computed from
these, so they cannot disagree.  Tables either lose the rows of a subject or
keep them with the personal columns blanked.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBJECT = "subject_id"


@dataclass(frozen=True)
class Erasure:
    """How one table names a subject, and which columns to blank (none: the row is removed)."""

    subject_column: str
    blanked: tuple[str, ...] = ()
    only_where: str = "true"


# Every table with personal data, and what happens there.
ERASURES: dict[str, Erasure] = {
    "app_users": Erasure("id"),
    "user_history": Erasure("id"),
    "posts": Erasure("user_id"),
    "likes": Erasure("user_id"),
    "sync_sessions": Erasure("sub"),
    "user_changes": Erasure("id", ("email", "full_name", "ssn", "national_id_number"), "op IN ('I', 'U')"),
    "payments": Erasure("user_id", ("user_id", "card_number")),
    "query_log": Erasure("actor_id", ("actor_id",)),
}


def deleted_subjects(changes: DataFrame) -> DataFrame:
    """Ids whose last change by (commit_ts, seq) is a delete."""
    keyed = changes.where((F.col("op") != "T") & F.col("id").isNotNull())
    last = keyed.groupBy("id").agg(F.max_by("op", F.struct("commit_ts", "seq")).alias("_last"))
    return last.where(F.col("_last") == "D").select(F.col("id").alias(SUBJECT))


def removed_posts(posts: DataFrame, subjects: DataFrame) -> DataFrame:
    """(post_id, subject_id) of every post written by a subject."""
    return posts.join(subjects, F.col("user_id") == F.col(SUBJECT)).select(F.col("id").alias("post_id"), SUBJECT).distinct()


def _holds_something(rule: Erasure) -> Column:
    """True for a row the rule changes: removed, or blanked where a value was not NULL."""
    if not rule.blanked:
        return F.lit(True)
    return F.expr(rule.only_where) & reduce(or_, [F.col(c).isNotNull() for c in rule.blanked])


def affected_rows(name: str, table: DataFrame, subjects: DataFrame, posts: DataFrame) -> DataFrame:
    """(subject_id, table_name, affected_rows) of one table; ``posts`` are the removed ones.

    A like on a removed post counts for the post's author, and for its own
    user when that is another subject.
    """
    rule = ERASURES[name]
    hit = table.where(_holds_something(rule)).select(F.col(rule.subject_column).alias(SUBJECT)).join(subjects, SUBJECT, "left_semi")
    if name == "likes":
        others = ~F.col("user_id").eqNullSafe(F.col(SUBJECT))
        hit = hit.unionByName(table.join(posts, "post_id").where(others).select(SUBJECT))
    return hit.groupBy(SUBJECT).agg(F.count(F.lit(1)).alias("affected_rows")).select(
        SUBJECT, F.lit(name).alias("table_name"), "affected_rows"
    )


def certificate(tables: Mapping[str, DataFrame], subjects: DataFrame, posts: DataFrame) -> DataFrame:
    """How many rows of each table the erasure removes or blanks, per subject."""
    parts = [affected_rows(name, table, subjects, posts) for name, table in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_subjects(name: str, table: DataFrame, subjects: DataFrame, posts: DataFrame) -> DataFrame:
    """One table without what it held about the subjects; all other values stay."""
    rule = ERASURES[name]
    same = F.col(rule.subject_column) == F.col(SUBJECT)
    if not rule.blanked:
        kept = table.join(subjects, same, "left_anti")
        return kept.join(posts, "post_id", "left_anti").select(*table.columns) if name == "likes" else kept
    marked = table.join(subjects, same, "left")
    blank = F.col(SUBJECT).isNotNull() & F.expr(rule.only_where)
    return marked.select(*[F.when(~F.coalesce(blank, F.lit(False)), F.col(c)).alias(c) if c in rule.blanked else F.col(c)
                           for c in table.columns])
