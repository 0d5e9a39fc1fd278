"""Column expressions that hide personal data.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Text functions count Unicode code points, and NULL input
gives NULL output unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrane.functions.json_text import json_object

MASKED_TEXT = "***MASKED***"
# Padding of the SSN mask: '***-**-' then the last four characters.
SSN_PAD = "***-**-"
# Padding of the generic partial mask and of the email local part.
EMAIL_PAD = "******"
# Secrets keep 12 leading characters, then 16 stars.
SECRET_PAD = "*" * 16
# Joins the parts of a seeded hash input.
HASH_SEPARATOR = "\x1f"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def partial(col, keep_start: int, pad: str, keep_end: int) -> Column:
    """First ``keep_start`` characters, ``pad``, last ``keep_end`` characters.

    A value shorter than either end is taken whole for that end, so the ends
    may overlap; empty text gives just the padding.
    """
    c = _c(col)
    head = F.left(c, F.lit(keep_start)) if keep_start > 0 else F.lit("")
    tail = F.right(c, F.lit(keep_end)) if keep_end > 0 else F.lit("")
    return F.when(c.isNotNull(), F.concat(head, F.lit(pad), tail))


def last4(col) -> Column:
    """'***-**-' followed by the last four characters."""
    return partial(col, 0, SSN_PAD, 4)


def email(col) -> Column:
    """Two leading characters of the local part, '******@', then the whole domain.

    Text without '@' becomes '******'.
    """
    c = _c(col)
    at = F.instr(c, "@")
    local = F.substring_index(c, "@", 1)
    rest = c.substr(at + 1, F.lit(2147483647))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(at == 0, F.lit(EMAIL_PAD))
        .otherwise(F.concat(F.left(local, F.lit(2)), F.lit(EMAIL_PAD + "@"), rest))
    )


def null_of(dtype: str) -> Column:
    """A NULL of the given type, so a masked column keeps its type."""
    return F.lit(None).cast(dtype)


def generalize(col, width: int) -> Column:
    """Start of the fixed-width range holding the value: floor(x / width) * width."""
    c = _c(col)
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast("bigint")


def seeded_hash(seed: str, column: str, key) -> Column:
    """A non-negative 60-bit hash of (seed, column name, row key).

    The first 15 hex digits of SHA-256 over the three parts joined by the
    unit separator: stable across runs, tables and engines.
    """
    text = F.concat_ws(HASH_SEPARATOR, F.lit(seed), F.lit(column), _c(key).cast("string"))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def unit_interval(seed: str, column: str, key) -> Column:
    """A repeatable value in [0, 1) derived from (seed, column, key)."""
    h = seeded_hash(seed, column, key)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def noise(col, ratio: float, seed: str, key, column: str = "noise") -> Column:
    """x * (1 + u) with u in [-ratio, ratio], repeatable for (seed, key)."""
    u = (unit_interval(seed, column, key) * 2.0 - 1.0) * F.lit(ratio)
    return _c(col).cast("double") * (F.lit(1.0) + u)


def pick(words: Sequence[str], seed: str, column: str, key) -> Column:
    """A word from ``words`` chosen by the seeded hash of (seed, column, key)."""
    arr = F.array(*[F.lit(w) for w in words])
    idx = F.pmod(seeded_hash(seed, column, key), F.lit(len(words))) + 1
    return F.element_at(arr, idx.cast("int"))


def json_keys(col, keys: Sequence[str], replacement: str = MASKED_TEXT) -> Column:
    """Replace the values of the named top-level keys of a JSON object.

    Keys match exactly (case matters); nested objects and other values keep
    their JSON types.  NULL stays NULL and text that is not a JSON object is
    returned unchanged.
    """
    c = _c(col)
    parsed = F.from_json(c, "map<string,variant>")
    replaced = F.transform_values(
        parsed,
        lambda k, v: F.when(k.isin(*keys), F.parse_json(F.lit(f'"{replacement}"'))).otherwise(v),
    )
    return F.when(parsed.isNull() | json_object(c).isNull(), c).otherwise(F.to_json(replaced))
