"""Synthetic replacement values for anonymized copies.

Every fake is a function of (seed, column name, row key) only: the same key
gets the same fake in every table and every run, and no fake depends on the
value it replaces.  The name lists are invented, built by joining syllables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrane.functions.masks import pick, seeded_hash

# Syllables of the invented first names (12 x 10 = 120 names).
FIRST_STARTS = ["Al", "Bri", "Ca", "Dor", "El", "Fa", "Gi", "Ha", "Io", "Ja", "Ke", "Lu"]
FIRST_ENDS = ["ra", "no", "vin", "lia", "der", "mi", "sa", "ton", "ren", "wyn"]
# Syllables of the invented last names (12 x 10 = 120 names).
LAST_STARTS = ["Ash", "Bram", "Cor", "Dun", "Elm", "Fen", "Gar", "Hol", "Kest", "Lind", "Mor", "Pen"]
LAST_ENDS = ["ford", "wick", "dale", "more", "ton", "by", "well", "ridge", "stead", "ley"]
# Reserved example domains for synthetic email addresses.
EMAIL_DOMAINS = ["example.com", "example.net", "example.org"]

FIRST_NAMES = [a + b for a in FIRST_STARTS for b in FIRST_ENDS]
LAST_NAMES = [a + b for a in LAST_STARTS for b in LAST_ENDS]


def first_name(seed: str, key, column: str = "full_name") -> Column:
    return pick(FIRST_NAMES, seed, column, key)


def full_name(seed: str, key, column: str = "full_name") -> Column:
    """Two words: a fake first name and a fake last name."""
    return F.concat_ws(" ", pick(FIRST_NAMES, seed, column, key), pick(LAST_NAMES, seed, column + ":last", key))


def email(seed: str, key, column: str = "email") -> Column:
    """firstname.lastnameNNNN@example.xxx, with exactly one '@'."""
    num = F.pmod(seeded_hash(seed, column + ":n", key), F.lit(10000))
    local = F.concat(
        F.lower(pick(FIRST_NAMES, seed, column, key)),
        F.lit("."),
        F.lower(pick(LAST_NAMES, seed, column + ":last", key)),
        num.cast("string"),
    )
    return F.concat(local, F.lit("@"), pick(EMAIL_DOMAINS, seed, column + ":domain", key))


def digits(seed: str, key, width: int, column: str) -> Column:
    """A string of ``width`` ASCII digits, leading zeros kept."""
    return F.lpad(F.pmod(seeded_hash(seed, column, key), F.lit(10**width)).cast("string"), width, "0")


def integer_between(seed: str, key, low: int, high: int, column: str) -> Column:
    """An integer in [low, high], inclusive."""
    return (F.lit(low) + F.pmod(seeded_hash(seed, column, key), F.lit(high - low + 1))).cast("bigint")
