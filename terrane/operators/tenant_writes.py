"""One tenant session's writes merged into the shared users table.

Every write is decided first, from the table as it stood before the session:
it is applied or rejected with a reason.  Applied writes form an ordered log,
of which only the last write of each id shows in the result, so the merge is
one aggregate and one join, whatever the length of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrane.operators.history import IMAGE_COLUMNS

WRITES = ("I", "U", "D")
REASON = "reason"
# Why a write is rejected, in the order of the checks.
NO_TENANT, NO_ID, FOREIGN_TENANT, FOREIGN_ROW = "no_tenant", "no_id", "foreign_tenant", "foreign_row"


def decide_writes(writes: DataFrame, users: DataFrame, tenant_id: str | None) -> DataFrame:
    """Inserts, updates and deletes, one row per seq, with the ``reason`` for rejecting each (NULL: applied).

    A session writes only its own tenant's rows: an insert or update must
    carry that tenant, and no write may name an id that another tenant holds
    in any region.  Without a tenant every write is rejected.
    """
    tenant = F.lit(tenant_id).cast("string")
    foreign = users.where(~F.col("tenant_id").eqNullSafe(tenant)).select("id").distinct().withColumn("_foreign", F.lit(True))
    log = writes.where(F.col("op").isin(*WRITES)).dropDuplicates(["seq"])
    reason = (
        F.when(tenant.isNull(), F.lit(NO_TENANT))
        .when(F.col("id").isNull(), F.lit(NO_ID))
        .when((F.col("op") != "D") & ~F.col("tenant_id").eqNullSafe(tenant), F.lit(FOREIGN_TENANT))
        .when(F.col("_foreign"), F.lit(FOREIGN_ROW))
    )
    return log.join(foreign, "id", "left").select(*writes.columns, reason.alias(REASON))


def apply_writes(users: DataFrame, applied: DataFrame) -> DataFrame:
    """The users table after the ``applied`` writes in (commit_ts, seq) order.

    A delete removes all rows of its id; an insert or update replaces them by
    one row that holds the write's values and is valid from its commit.
    """
    image = [c for c in IMAGE_COLUMNS if c != "id"]
    last = applied.groupBy("id").agg(F.max_by(F.struct("op", "commit_ts", *image), F.struct("commit_ts", "seq")).alias("w"))
    values = {c: F.col("w")[c] for c in image} | {"id": F.col("id"), "valid_from": F.col("w.commit_ts")}
    types = dict(users.dtypes)
    rows = last.where(F.col("w.op") != "D").select(
        *[values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in users.columns]
    )
    return users.join(last.select("id"), "id", "left_anti").select(*users.columns).unionByName(rows)
