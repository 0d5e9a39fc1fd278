"""Masking jobs: read-time masks for masked roles and permanent anonymized copies.

A rule set maps a column name to a rule.  A rule is a named rule (see
``RULES``), a Spark SQL expression string, or a callable taking the column
name and returning a Column.  ``mask_table`` compiles the rule set into a
single ``select`` that keeps column names, types and order, so Catalyst can
prune masks of columns a later step does not read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrane.context import Context
from terrane.functions import fakes, masks

Rule = str | Callable[[str], Column]

# Seed of read-time fake names; snapshots take their own seed.
READ_MASK_SEED = "read-mask"


def _named_rule(name: str, column: str, dtype: str, key: str, seed: str) -> Column:
    if name == "partial_email":
        return masks.email(column)
    if name == "partial_last4":
        return masks.last4(column)
    if name == "null":
        return masks.null_of(dtype)
    if name == "fake_first_name":
        return F.when(F.col(column).isNotNull(), fakes.first_name(seed, F.col(key), column))
    if name == "masked_text":
        return F.when(F.col(column).isNotNull(), F.lit(masks.MASKED_TEXT))
    raise KeyError(name)


RULES = ("partial_email", "partial_last4", "null", "fake_first_name", "masked_text")

# Rules of the users tables for every masked role; live and history share them.
USERS_RULES: dict[str, str] = {
    "email": "partial_email",
    "full_name": "fake_first_name",
    "national_id_encrypted": "null",
    "ssn": "partial_last4",
    "national_id_number": "null",
}


def rule_column(rule: Rule, column: str, dtype: str, key: str = "id", seed: str = READ_MASK_SEED) -> Column:
    """The Column that rule ``rule`` puts in place of ``column``."""
    if callable(rule):
        out = rule(column)
    elif rule in RULES:
        out = _named_rule(rule, column, dtype, key, seed)
    else:
        out = F.expr(rule)
    return out.cast(dtype)


def apply_rules(df: DataFrame, rules: Mapping[str, Rule], key: str = "id", seed: str = READ_MASK_SEED) -> DataFrame:
    """Replace every ruled column in one projection, keeping names and order."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = [
        rule_column(rules[c], c, types[c], key, seed).alias(c) if c in rules else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def mask_table(
    df: DataFrame, rules: Mapping[str, Rule], ctx: Context, key: str = "id", seed: str = READ_MASK_SEED
) -> DataFrame:
    """Masked view of ``df`` for a masked role; privileged roles read it unchanged."""
    if not ctx.is_masked:
        return df
    return apply_rules(df, rules, key, seed)


def auto_rules(df: DataFrame, flagged: Sequence[str]) -> dict[str, str]:
    """A rule per flagged column, first match wins.

    Name contains 'email': partial email; name contains 'name': fake first
    name; text type: last four; anything else: NULL.
    """
    out: dict[str, str] = {}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for c in df.columns:
        if c not in flagged:
            continue
        if "email" in c:
            out[c] = "partial_email"
        elif "name" in c:
            out[c] = "fake_first_name"
        elif types[c] == "string":
            out[c] = "partial_last4"
        else:
            out[c] = "null"
    return out


def flagged_columns(policies: DataFrame, table_name: str, df: DataFrame) -> list[str]:
    """Columns of ``df`` that some policy names exactly for ``table_name``.

    The policy table is filtered and reduced to distinct names before it is
    brought to the driver, so only a handful of column names move.
    """
    names = (
        policies.where(F.col("table_name") == table_name)
        .where(F.col("column_name").isin(*df.columns))
        .select("column_name")
        .distinct()
        .collect()
    )
    return [r[0] for r in names]


def auto_mask(df: DataFrame, flagged: Sequence[str], ctx: Context | None = None) -> DataFrame:
    """Mask every flagged column with the rule chosen from its name and type."""
    return mask_table(df, auto_rules(df, flagged), ctx or Context())


def role_payload(df: DataFrame) -> DataFrame:
    """JSON payloads of name, email and SSN as the support role and other roles see them."""
    support = F.to_json(
        F.struct(
            F.lit(masks.MASKED_TEXT).alias("full_name"),
            F.lit(masks.MASKED_TEXT).alias("email"),
            masks.last4("ssn").alias("ssn"),
        ),
        {"ignoreNullFields": "false"},
    )
    plain = F.to_json(
        F.struct(F.col("full_name"), F.col("email"), F.col("ssn")),
        {"ignoreNullFields": "true"},
    )
    return df.select(
        "id", "tenant_id", "region_code", "created_at",
        support.alias("payload_support"), plain.alias("payload_plain"),
    )


def anonymize(df: DataFrame, seed: str, key: str = "id") -> DataFrame:
    """Permanently anonymized copy of a users table.

    Names, emails, SSNs and national ids are replaced by fakes derived from
    (seed, column, key); ciphertext becomes NULL; the rest is kept.
    """
    k = F.col(key)
    replaced = {
        "full_name": fakes.full_name(seed, k),
        "email": fakes.email(seed, k),
        "ssn": fakes.digits(seed, k, 9, "ssn"),
        "national_id_number": fakes.integer_between(seed, k, 100000000, 999999998, "national_id_number"),
        "national_id_encrypted": masks.null_of("binary"),
    }
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.select(*[replaced[c].cast(types[c]).alias(c) if c in replaced else F.col(c) for c in df.columns])


def masking_report(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Mapping[str, str]], ctx: Context
) -> DataFrame:
    """Rules in force for a masked role, with the non-null values each one hides.

    One pass of ``count(col)`` per table, unpivoted to (column, count) rows and
    joined to the rules.  Empty for a role that is not masked.
    """
    parts = []
    for name, df in tables.items():
        ruled = [c for c in df.columns if c in rules.get(name, {})]
        if not ruled:
            continue
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c in ruled])
        long = counts.unpivot([], ruled, "column_name", "hidden_values").withColumn("table_name", F.lit(name))
        rule_map = F.create_map(*[x for c in ruled for x in (F.lit(c), F.lit(rules[name][c]))])
        parts.append(
            long.select(
                "table_name", "column_name",
                rule_map[F.col("column_name")].alias("masking_rule"),
                F.col("hidden_values").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if not ctx.is_masked:
        out = out.where(F.lit(False))
    return out.orderBy("table_name", "column_name")
