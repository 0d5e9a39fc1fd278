"""What edge clients must receive when they reconnect, from the change log and their last positions.

A client holds its tenant's data as of its position in the log.  Comparing
every client with every change would multiply them, so both are laid on one
line per tenant: running sums along it tell each position how many users
joined or left after it, and each change how many clients stand before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrane.operators import history, sequences

# Positions in the log are not negative; a client that never received anything stands before all of them.
NO_POSITION = -1
# Parts that the log is cut into, so that a busy tenant or id is spread over tasks.
SEGMENTS = 1000


def clients(sessions: DataFrame) -> DataFrame:
    """One row per client (tenant_id, sub) with the furthest position it ever flushed, NULL without one."""
    return sessions.groupBy("tenant_id", "sub").agg(F.max("last_flush_lsn").alias("position_lsn"))


def membership_steps(changes: DataFrame, step: int) -> DataFrame:
    """Where users joined or left a tenant's data for good, as far as clients need to know.

    ``joined`` is 1 at the last change of a user that is in the tenant's data
    now.  For users that are not, ``held`` is 1 where they came in and -1 where
    they went out again.
    """
    columns = ["tenant_id", "region_code", "created_at", "lsn", "seq", "commit_ts"]
    c = history.clean_changes(changes).select("id", "op", *columns)
    c = c.withColumn("tenant_id", F.when(F.col("op") != "D", F.col("tenant_id")))
    now = c.groupBy("id").agg(F.max_by(F.struct("tenant_id"), F.struct("lsn", "seq")).alias("_now"))
    c = sequences.neighbors(c, "id", ["lsn", "seq"], ["lsn", "seq", "commit_ts"], step).join(now, "id")
    inside = c.where(F.col("tenant_id").isNotNull())
    here = F.col("tenant_id").eqNullSafe(F.col("_now.tenant_id"))

    def step_at(source: str, joined: int, held: int):
        at = [F.col(f"{source}{c}").alias(c) for c in ("commit_ts", "lsn", "seq")]
        return F.struct(*at, F.lit(joined).alias("joined"), F.lit(held).alias("held"))

    # A user that is elsewhere now has a later change, so its stay has an end.
    stay = F.when(~here, F.array(step_at("", 0, 1), step_at("_next.", 0, -1)))
    steps = stay.when(F.col("_next").isNull(), F.array(step_at("", 1, 0)))
    return inside.select("id", "tenant_id", "region_code", "created_at", F.inline(steps))


def catch_up_line(steps: DataFrame, clients: DataFrame, step: int) -> DataFrame:
    """Steps and client positions of each tenant with running sums of ``joined``, ``held`` and ``clients``.

    A position comes after the changes that it covers.
    """
    positions = clients.groupBy("tenant_id", F.coalesce("position_lsn", F.lit(NO_POSITION)).alias("lsn")).agg(
        F.count(F.lit(1)).alias("clients"))
    points = steps.withColumn("clients", F.lit(0).cast("bigint")).unionByName(positions, allowMissingColumns=True)
    points = points.withColumn("is_client", F.col("clients") > 0).fillna(0, ["joined", "held"])
    return sequences.running_sums(points, "tenant_id", ["lsn", "is_client"], ["joined", "held", "clients"], step)


def client_needs(line: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client, how many users to send and how many to remove."""
    totals = line.groupBy("tenant_id").agg(F.sum("joined").alias("_all"))
    found = line.where("is_client").select("tenant_id", F.col("lsn").alias("_at"), "joined_so_far", "held_so_far")
    placed = clients.withColumn("_at", F.coalesce("position_lsn", F.lit(NO_POSITION))).join(found, ["tenant_id", "_at"])
    return placed.join(totals, "tenant_id").select(
        "tenant_id", "sub", "position_lsn", (F.col("_all") - F.col("joined_so_far")).alias("users_to_send"),
        F.col("held_so_far").alias("users_to_remove"),
    )


def deliveries(line: DataFrame) -> DataFrame:
    """The rows and removals that at least one client of a tenant still needs.

    ``removed`` tells them apart.  Only the columns that clients may see are
    kept, with the number of ``clients`` that need the delivery.
    """
    waiting = (F.col("joined") - F.col("held")) * F.col("clients_so_far")
    last = F.struct("region_code", "created_at", "commit_ts")
    return line.where("NOT is_client").groupBy("tenant_id", "id").agg(
        F.sum(waiting).alias("clients"), F.max("joined").alias("joined"), F.max_by(last, F.struct("lsn", "seq")).alias("_last"),
    ).where("clients > 0").select(
        "id", "tenant_id", "_last.region_code", "_last.created_at", "_last.commit_ts", (F.col("joined") == 0).alias("removed")
    )
