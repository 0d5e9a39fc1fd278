"""Whole JSON texts: an object counts only when nothing else follows it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The text as a variant when all of it is one JSON object, else NULL.

    Alone, the parser stops after the first value and accepts anything behind
    it.  So the text is parsed as the first of two array elements, the second
    being its own hash: only a text that ends where its object ends leaves
    that hash in second place.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    first = F.try_variant_get(pair, "$[0]", "variant")
    whole = F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(whole & F.schema_of_variant(first).startswith("OBJECT"), first)


def member(text: Column, name: str, kind: str, cast: str) -> Column:
    """A top-level member of a JSON object when it has the variant type ``kind``, else NULL."""
    holder = json_object(text)
    found = F.schema_of_variant(F.try_variant_get(holder, f"$.{name}", "variant")) == kind
    return F.when(found, F.try_variant_get(holder, f"$.{name}", cast))


def string_member(text: Column, name: str) -> Column:
    """A top-level string member of a JSON object, else NULL."""
    return member(text, name, "STRING", "string")


def integer_member(text: Column, name: str) -> Column:
    """A top-level whole-number member of a JSON object, else NULL."""
    return member(text, name, "BIGINT", "bigint")
