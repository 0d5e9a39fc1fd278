"""Row history: versions from a change feed, point-in-time reads, diffs and merges.

A version is a row image with a half-open period [valid_from, valid_to);
valid_to NULL means still current.  Versions come from the change feed ordered
by (commit_ts, seq) within each id: the next change of an id closes the
period the previous insert or update opened.  The ordering runs on
daily segments (``terrane.operators.sequences``), so an id with a huge
number of changes is spread over many tasks.  Latest-wins merges
use ``max_by`` aggregates, which combine partially before the shuffle, so a
hot id never gathers all its changes in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrane.operators import sequences

# Columns of the row image carried by a change.
IMAGE_COLUMNS = ("id", "tenant_id", "region_code", "email", "full_name", "created_at", "ssn", "national_id_number")
# Columns compared when deciding whether a user row changed.
COMPARED_COLUMNS = ("tenant_id", "email", "full_name", "ssn", "national_id_number")


def clean_changes(changes: DataFrame) -> DataFrame:
    """Inserts, updates and deletes of keyed rows, one row per seq.

    Truncates are left out, replayed copies of a change (same seq) count
    once, and changes without an id name no row.
    """
    return (
        changes.where(F.col("op").isin("I", "U", "D") & F.col("id").isNotNull())
        .dropDuplicates(["seq"])
    )


def timeline(new: DataFrame, old: DataFrame | None = None) -> DataFrame:
    """Every change with what its neighbours of the same id tell about it.

    Adds ``valid_to`` (when the next change came), ``last_op`` (the previous
    change's op) and ``before`` (tenant and region of the last earlier insert
    or update).  ``old`` may hold an earlier timeline's rows of the ids in
    ``new``: for each id all rows from some moment before its new changes on.
    What only rows left out could tell is taken from the first row given.
    """
    order = ["commit_ts", "seq"]
    known = {"last_op": "string", "before": "struct<tenant_id: string, region_code: string>"}
    rows = clean_changes(new).withColumns({c: F.lit(None).cast(kind) for c, kind in known.items()})
    if old is not None:
        rows = rows.join(old.select("seq"), "seq", "left_anti").select(*rows.columns).unionByName(old.select(*rows.columns))
    first = rows.groupBy("id").agg(F.min_by(F.struct("before"), F.struct(*order)).alias("_first"))
    image = F.when(F.col("op").isin("I", "U"), F.struct("tenant_id", "region_code"))
    kept = [c for c in rows.columns if c not in known]
    rows = sequences.last_before(rows, "id", order, image, "_carried")
    rows = sequences.neighbors(rows, "id", order, ["commit_ts", "op"]).join(first, "id")
    return rows.select(
        *kept, F.col("_next.commit_ts").alias("valid_to"), F.coalesce("_prev.op", "last_op").alias("last_op"),
        F.coalesce("_carried", "_first.before").alias("before"),
    )


def versions_of(changes: DataFrame) -> DataFrame:
    """The versions that a ``timeline`` holds: inserts and updates that were current for some time."""
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") != F.col("commit_ts"))
    return changes.where(F.col("op").isin("I", "U") & lasting).select(
        *IMAGE_COLUMNS, F.col("commit_ts").alias("valid_from"), "valid_to", "seq"
    )


def version_rows(changes: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Versioned history of each row from its change feed; ``key`` names a row.

    Each insert or update opens a version holding its image; the next change
    of the row closes it; a delete opens none.  Zero-length versions are
    dropped, so periods of one row never overlap.
    """
    c = clean_changes(changes).withColumn("_row", F.struct(*key) if len(key) > 1 else F.col(key[0]))
    with_next = sequences.neighbors(c, "_row", ["commit_ts", "seq"], ["commit_ts"])
    with_next = with_next.withColumn("valid_to", F.col("_next.commit_ts")).drop("_row", "_prev", "_next")
    versions = with_next.where(F.col("op").isin("I", "U")).where(
        F.col("valid_to").isNull() | (F.col("valid_to") != F.col("commit_ts"))
    )
    return versions.select(*IMAGE_COLUMNS, F.col("commit_ts").alias("valid_from"), "valid_to", "seq")


def current_at(versions: DataFrame, ts: Column) -> Column:
    """True for versions whose half-open period contains ``ts``."""
    return (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))


def as_of(versions: DataFrame, ts: Column) -> DataFrame:
    """The versions current at ``ts``; rows repeated in full appear once."""
    return versions.where(current_at(versions, ts)).distinct()


def snapshot(versions: DataFrame, ts: Column, key: Sequence[str] = ("id", "region_code")) -> DataFrame:
    """One version per key at ``ts``: the latest valid_from, ties to the live row.

    ``versions`` carries a ``source`` column ('live' or 'history').
    """
    cur = versions.where(current_at(versions, ts))
    rank = F.struct(F.col("valid_from"), (F.col("source") == "live").alias("_live"))
    cols = [c for c in cur.columns if c not in key]
    best = cur.groupBy(*key).agg(F.max_by(F.struct(*cols), rank).alias("_v"))
    return best.select(*key, *[F.col("_v")[c].alias(c) for c in cols])


def version_at_event(events: DataFrame, versions: DataFrame, actor: str = "actor_id", at: str = "occurred_at") -> DataFrame:
    """Each distinct event with the tenant, region and start of its actor's version at that moment.

    Periods may overlap, and the version that started last may be closed while
    an older one is still open, so every version open at the event competes:
    the latest valid_from wins, then the smallest region and tenant.  Events
    without one keep NULLs; events without an actor are left out.

    The result is grouped by the event's ``id`` alone.  Grouped by the actor
    too, it would keep the join's partitioning, and then adaptive execution
    could not split the events of a very busy actor over many tasks.
    """
    columns = events.columns
    rest = [c for c in columns if c != "id"]
    open_at = (F.col("_from") <= F.col(at)) & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    states = versions.select(
        F.col("id").alias("_actor"), F.col("tenant_id").alias("_tenant"), F.col("region_code").alias("_region"),
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
    )
    matched = events.where(F.col(actor).isNotNull()).join(states, (F.col(actor) == F.col("_actor")) & open_at, "left")
    found = F.struct("_tenant", "_region", "_from")
    best = matched.groupBy("id").agg(
        *[F.any_value(c).alias(c) for c in rest],
        F.min_by(found, F.struct(-F.unix_micros("_from"), "_region", "_tenant")).alias("_best"),
    )
    return best.select(
        *columns, F.col("_best._tenant").alias("actor_tenant_id"), F.col("_best._region").alias("actor_region_code"),
        F.col("_best._from").alias("actor_valid_from"),
    )


def _differs(a: str, b: str, columns: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return out


def diff_snapshots(
    a: DataFrame, b: DataFrame, key: Sequence[str] = ("id", "region_code"), compared: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Keys added in ``b``, removed from ``a`` and changed between them.

    Values come from ``b``, or from ``a`` for removed keys.  NULL equals only
    NULL.
    """
    key = list(key)
    cols = list(compared)
    left = a.select(*key, *cols, F.lit(True).alias("_in"))
    right = b.select(*key, *cols, F.lit(True).alias("_in"))
    j = left.alias("a").join(right.alias("b"), key, "full_outer")
    change = (
        F.when(F.col("a._in").isNull(), F.lit("added"))
        .when(F.col("b._in").isNull(), F.lit("removed"))
        .when(_differs("a", "b", cols), F.lit("changed"))
    )
    side = {c: F.when(F.col("b._in").isNull(), F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in cols}
    return j.select(*key, change.alias("change"), *[side[c] for c in cols]).where(F.col("change").isNotNull())


def changed_values(
    a: DataFrame, b: DataFrame, compared: Sequence[str], key: Sequence[str] = ("id", "region_code")
) -> DataFrame:
    """Keys added, removed or changed from ``a`` to ``b``, with the ``compared`` values before and after."""
    left, right = (df.select(*key, F.struct(*compared).alias("v")) for df in (a, b))
    j = left.alias("a").join(right.alias("b"), list(key), "full_outer").where(~F.col("a.v").eqNullSafe(F.col("b.v")))
    change = F.when(F.col("a.v").isNull(), "added").when(F.col("b.v").isNull(), "removed").otherwise("changed")
    values = [F.col(f"{side}.v.{c}").alias(f"{c}_{name}") for c in compared for side, name in (("a", "before"), ("b", "after"))]
    return j.select(*key, change.alias("change"), *values)


def rollback_changes(
    current: DataFrame, target: DataFrame, key: Sequence[str] = ("id", "region_code"),
    compared: Sequence[str] = ("email", "full_name", "ssn", "national_id_number"),
    carried: Sequence[str] = ("tenant_id",),
) -> DataFrame:
    """The changes that turn ``current`` into ``target``: I, D and U by key."""
    key = list(key)
    cols = list(carried) + list(compared)
    left = current.select(*key, *cols, F.lit(True).alias("_in"))
    right = target.select(*key, *cols, F.lit(True).alias("_in"))
    j = left.alias("a").join(right.alias("b"), key, "full_outer")
    op = (
        F.when(F.col("a._in").isNull(), F.lit("I"))
        .when(F.col("b._in").isNull(), F.lit("D"))
        .when(_differs("a", "b", list(compared)), F.lit("U"))
    )
    side = {c: F.when(F.col("b._in").isNull(), F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in cols}
    return j.select(op.alias("op"), *key, *[side[c] for c in cols]).where(F.col("op").isNotNull())


def as_change_feed(ops: DataFrame, commit_ts: Column, first_seq: int) -> DataFrame:
    """Rows of ``rollback_changes`` as a change feed applied at ``commit_ts``.

    Each key has one change, so its sequence number is ``first_seq`` plus a
    63-bit hash of the key: computed row by row, with no global numbering.
    """
    seq = F.lit(first_seq) + F.xxhash64("id", "region_code").bitwiseAND(F.lit(0x3FFFFFFFFFFFFFFF))
    return ops.select(
        seq.cast("bigint").alias("seq"), commit_ts.alias("commit_ts"), "op",
        "id", "tenant_id", "region_code", "email", "full_name",
        F.lit(None).cast("timestamp").alias("created_at"), "ssn", "national_id_number",
    )


def latest_changes(changes: DataFrame, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per id, the change with the greatest ``order``, deletes included: ``op`` and ``columns``."""
    rank = F.struct(*[F.col(c) for c in order])
    rest = ["op", *[c for c in columns if c != "id"]]
    best = changes.groupBy("id").agg(F.max_by(F.struct(*rest), rank).alias("_w"))
    return best.select("id", *[F.col("_w")[c].alias(c) for c in rest])


def latest_state(changes: DataFrame, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per id, the change with the greatest ``order``; ids whose winner is a delete drop out."""
    return latest_changes(changes, order, columns).where(F.col("op") != "D").select(*columns)


def merge_replicas(changes: DataFrame, origin_col: str = "origin") -> DataFrame:
    """Merge per-region feeds: each keeps its own region's rows; the last change wins.

    Order of the last change: (commit_ts, origin, seq).
    """
    own = clean_changes(changes).where(F.col("region_code") == F.col(origin_col))
    cols = [*IMAGE_COLUMNS, "commit_ts", origin_col, "seq"]
    return latest_state(own, ["commit_ts", origin_col, "seq"], cols)


REPLICA_COLUMNS = ("id", "tenant_id", "region_code", "created_at", "commit_ts", "seq")


def replica_winners(changes: DataFrame) -> DataFrame:
    """Per id the change with the greatest (commit_ts, seq), deletes kept as tombstones.

    The winners of two sets of changes, put together, have the same winners as
    all the changes, so a replica can be merged batch by batch.
    """
    keyed = changes.where(F.col("op").isin("I", "U", "D") & F.col("id").isNotNull())
    return latest_changes(keyed, ["commit_ts", "seq"], REPLICA_COLUMNS)


def live_rows(winners: DataFrame) -> DataFrame:
    """The rows of a replica from its ``replica_winners``."""
    return winners.where(F.col("op") != "D").select(
        "id", "tenant_id", "region_code", "created_at", F.col("commit_ts").alias("valid_from"), "seq"
    )


def replica_state(changes: DataFrame) -> DataFrame:
    """Current state of the synced users table: per id the change with the greatest
    (commit_ts, seq), absent when that change is a delete."""
    return live_rows(replica_winners(changes))
