"""Set-based inserts, updates, deletes, constraint checks and cascades.

Parquet tables are immutable, so every operator returns the new table (or
the rows it adds) and writers put it in a new folder.  Updates are joins
with ``when(matched, new).otherwise(old)`` rather than ``coalesce``, since a
patch may set NULL.  Deletes and cascades are anti and semi joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uuid7(ts: Column, salt: Column) -> Column:
    """A time-ordered (version 7) UUID from a timestamp and a salt.

    The first 48 bits are the Unix milliseconds of ``ts``; the rest come from
    SHA-256 of the salt, so the same input always gives the same id.
    """
    ms = F.lpad(F.lower(F.hex(F.unix_millis(ts))), 12, "0")
    h = F.sha2(salt.cast("string"), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 4, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(ms, 1, 8), F.lit("-"), F.substring(ms, 9, 4), F.lit("-7"), F.substring(h, 1, 3), F.lit("-"),
        variant, F.substring(h, 5, 3), F.lit("-"), F.substring(h, 8, 12),
    )


def inserted_rows(changes: DataFrame) -> DataFrame:
    """The live-table rows that the feed's inserts append, one per change.

    created_at falls back to the commit time; the period starts at the commit;
    a missing id gets a fresh time-ordered id derived from the change.
    """
    ins = changes.where(F.col("op") == "I").dropDuplicates(["seq"])
    fresh = uuid7(F.col("commit_ts"), F.concat(F.lit("insert:"), F.col("seq").cast("string")))
    return ins.select(
        F.coalesce(F.col("id"), fresh).alias("id"), "tenant_id", "region_code", "email", "full_name",
        F.coalesce(F.col("created_at"), F.col("commit_ts")).alias("created_at"),
        F.lit(None).cast("binary").alias("national_id_encrypted"),
        F.col("commit_ts").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        "ssn", "national_id_number",
    )


def latest_patches(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per id, the newest update by (commit_ts, seq): its columns and commit time."""
    upd = changes.where((F.col("op") == "U") & F.col("id").isNotNull()).dropDuplicates(["seq"])
    rank = F.struct("commit_ts", "seq")
    best = upd.groupBy("id").agg(F.max_by(F.struct(*columns, "commit_ts"), rank).alias("_p"))
    return best.select("id", *[F.col("_p")[c].alias(f"_new_{c}") for c in [*columns, "commit_ts"]])


def update_rows(table: DataFrame, patches: DataFrame, columns: Sequence[str], key: str = "id",
                stamp: str | None = "valid_from") -> DataFrame:
    """Set ``columns`` (NULLs included) on every row whose key has a patch.

    ``patches`` comes from ``latest_patches``; rows without a patch keep their
    values and the table keeps its column order.
    """
    j = table.join(patches.withColumn("_hit", F.lit(True)), key, "left")
    hit = F.col("_hit").isNotNull()
    sets = {c: F.col(f"_new_{c}") for c in columns}
    if stamp:
        sets[stamp] = F.col("_new_commit_ts")
    return j.select(*[F.when(hit, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c)
                      for c in table.columns])


def delete_rows(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose key equals no row of ``keys`` (exact text)."""
    return table.join(keys.select(*on).distinct(), list(on), "left_anti").select(*table.columns)


def insert_if_absent(table: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of ``rows`` whose key ``table`` does not hold yet, one per key."""
    return rows.dropDuplicates(list(key)).join(table.select(*key), list(key), "left_anti").select(*rows.columns)


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Missing columns added at the end with their defaults; existing ones untouched.

    Applying it again changes nothing.
    """
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


# Pattern of policy table and column names.
NAME_PATTERN = r"^[a-z][a-z0-9_]*\z"
FPE_TYPES = ("FF1_NUMERIC", "FF1_ALPHA", "IP_PSEUDONYM")


def _violations(df: DataFrame, table: str, key: Column, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per (check, row) where the check's predicate holds."""
    failed = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in checks]), lambda x: x.isNotNull()
    )
    return df.select(key.alias("row_key"), F.explode(failed).alias("check_name")).select(
        F.lit(table).alias("table_name"), "check_name", "row_key"
    )


def duplicated(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs more than once."""
    dups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return df.join(dups, list(key), "left_semi")


def check_constraints(users: DataFrame, likes: DataFrame, posts: DataFrame, policies: DataFrame) -> DataFrame:
    """Every constraint violation: one row per (table_name, check_name, row_key)."""
    ukey = F.concat(F.coalesce("region_code", F.lit("")), F.lit("|"), F.coalesce("id", F.lit("")))
    checks = [(f"not_null_{c}", F.col(c).isNull()) for c in ("id", "tenant_id", "region_code", "full_name", "created_at")]
    checks += [
        ("length_region_code", F.length("region_code") > 2),
        ("length_email", F.length("email") > 255),
        ("length_full_name", F.length("full_name") > 255),
    ]
    parts = [
        _violations(users, "app_users", ukey, checks),
        duplicated(users, ["region_code", "id"]).select(
            F.lit("app_users").alias("table_name"), F.lit("primary_key").alias("check_name"), ukey.alias("row_key")
        ),
        duplicated(likes, ["post_id", "user_id"]).select(
            F.lit("likes").alias("table_name"), F.lit("unique_post_user").alias("check_name"), F.col("id").alias("row_key")
        ),
        likes.join(posts.select(F.col("id").alias("post_id")), "post_id", "left_anti").select(
            F.lit("likes").alias("table_name"), F.lit("fk_post").alias("check_name"), F.col("id").alias("row_key")
        ),
        likes.join(
            users.select(F.col("region_code").alias("user_region_code"), F.col("id").alias("user_id")),
            ["user_region_code", "user_id"], "left_anti",
        ).select(F.lit("likes").alias("table_name"), F.lit("fk_user").alias("check_name"), F.col("id").alias("row_key")),
        _violations(policies, "column_policies", F.col("id"), [
            ("pattern_table_name", ~F.coalesce(F.col("table_name").rlike(NAME_PATTERN), F.lit(False))),
            ("pattern_column_name", ~F.coalesce(F.col("column_name").rlike(NAME_PATTERN), F.lit(False))),
            ("enum_fpe_type", ~F.coalesce(F.col("fpe_type").isin(*FPE_TYPES), F.lit(False))),
        ]),
        duplicated(policies, ["project_id", "table_name", "column_name"]).select(
            F.lit("column_policies").alias("table_name"), F.lit("unique_policy").alias("check_name"),
            F.col("id").alias("row_key"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def removed(table: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"))


def cascade_users(users: DataFrame, posts: DataFrame, likes: DataFrame, removed_users: DataFrame):
    """Posts and likes that depend on ``removed_users``: (removed posts, removed likes).

    A post depends on its author row; a like on its post or on its author.
    """
    ukeys = removed_users.select(F.col("region_code").alias("user_region_code"), F.col("id").alias("user_id")).distinct()
    gone_posts = posts.join(ukeys, ["user_region_code", "user_id"], "left_semi")
    by_post = likes.join(gone_posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    by_user = likes.join(ukeys, ["user_region_code", "user_id"], "left_semi")
    return gone_posts, by_post.unionByName(by_user)


def orphan_users(users: DataFrame, projects: DataFrame) -> DataFrame:
    """User rows whose tenant has no project."""
    return users.join(projects.select("tenant_id"), "tenant_id", "left_anti")


def cascade_delete(projects: DataFrame, users: DataFrame, posts: DataFrame, likes: DataFrame):
    """Remove users of tenants without a project, their posts and the likes on or by them.

    Returns (removed rows as (table_name, row_id), kept users, kept posts, kept likes).
    """
    gone_users = orphan_users(users, projects)
    gone_posts, gone_likes = cascade_users(users, posts, likes, gone_users)
    report = (
        removed("app_users", gone_users).unionByName(removed("posts", gone_posts)).unionByName(removed("likes", gone_likes))
    ).distinct()
    kept_users = users.join(projects.select("tenant_id"), "tenant_id", "left_semi")
    kept_posts = posts.join(gone_posts.select("id"), "id", "left_anti")
    kept_likes = likes.join(gone_likes.select("id"), "id", "left_anti")
    return report, kept_users, kept_posts, kept_likes


def offboard_developer(projects: DataFrame, policies: DataFrame, rotations: DataFrame, developer_id: str | None):
    """Remove a developer's projects with their policies and key rotations.

    Returns (removed rows as (table_name, row_id), kept projects, kept policies, kept rotations).
    """
    mine = F.col("developer_id") == F.lit(developer_id)
    gone_projects = projects.where(F.coalesce(mine, F.lit(False)))
    ids = gone_projects.select(F.col("id").alias("project_id"))
    gone_policies = policies.join(ids, "project_id", "left_semi")
    gone_rotations = rotations.join(ids, "project_id", "left_semi")
    report = (
        removed("projects", gone_projects)
        .unionByName(removed("column_policies", gone_policies))
        .unionByName(removed("key_rotations", gone_rotations))
    )
    kept = (
        projects.where(~F.coalesce(mine, F.lit(False))),
        policies.join(ids, "project_id", "left_anti"),
        rotations.join(ids, "project_id", "left_anti"),
    )
    return (report, *kept)


def pin_posts(posts: DataFrame, users: DataFrame, projects: DataFrame, default_region: str = "US") -> DataFrame:
    """Posts with ``storage_region``: the home region of the tenant owning the author.

    Authors match on (user_region_code, user_id) = (region_code, id); a post
    without an author, or whose author's tenant has no project, goes to the
    default region.
    """
    homes = projects.select("tenant_id", F.col("region_code").alias("_home"))
    authors = (
        users.select(F.col("region_code").alias("user_region_code"), F.col("id").alias("user_id"), "tenant_id")
        .dropDuplicates(["user_region_code", "user_id"])
        .join(homes, "tenant_id")
        .drop("tenant_id")
    )
    j = posts.join(authors, ["user_region_code", "user_id"], "left")
    return j.select(*posts.columns, F.coalesce(F.col("_home"), F.lit(default_region)).alias("storage_region"))
