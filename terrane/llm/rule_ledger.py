"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit next to the
measurements it read.  A policy is a version name and the set of rules that
it enforces, so applying, changing or comparing policies needs the bits only
and never the texts again.  Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

WIDTH = 5
SPACES = r"[\x20\x09-\x0D]+"

# Rule name and failure condition, in bit order.  Append only: stored ledgers
# keep the meaning of their bits.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 10,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 20 * F.col("n_words"),
    "repeated_lines": lambda: (F.col("n_dup_lines") > 2) & (100 * F.col("n_dup_lines") > 30 * F.col("n_lines")),
    "shouting": lambda: 100 * F.col("n_capitals") > 50 * F.col("word_chars"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
}
BASE = ("few_words", "repeated_words")
POLICIES = {"base": BASE, "strict": tuple(RULES)}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def _windows(words: Column) -> Column:
    """A hash of every run of five words."""
    every = _let(words, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WIDTH)))))
    return F.slice(every, 1, F.greatest(F.size(words) - WIDTH + 1, F.lit(0)))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more.

    Sorted by hash, equal windows are neighbours; sorted by place again, each
    repeated one adds the words up to the next, five at most.
    """
    ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeated = _let(ordered, lambda o: F.filter(
        o, lambda x, k: x["w"].eqNullSafe(F.get(o, k - 1)["w"]) | x["w"].eqNullSafe(F.get(o, k + 1)["w"])
    ))
    places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    steps = _let(places, lambda p: F.transform(
        p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(WIDTH)), F.lit(WIDTH))
    ))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measure every document once and set bit k of `failures` if rule k of RULES fails.

    Takes columns doc_id and text and returns one row per input row: doc_id,
    the measurements (n_words, word_chars, n_symbols, n_capitals, n_lines,
    n_dup_lines, n_repeat_words) and failures.  Words are runs of characters
    other than ASCII white space; a null text has none and fails `few_words`.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(
        "doc_id", text.alias("text"),
        F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    count = lambda kept: F.char_length(F.regexp_replace("text", kept, "")).cast("long")
    measured = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        count(SPACES).alias("word_chars"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        count(r"[^\p{Lu}]+").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("words")).alias("windows"),
    )
    unique = F.size(F.array_distinct("windows")) == F.size("windows")
    counted = measured.withColumn(
        "n_repeat_words", F.when(unique, F.lit(0)).otherwise(_covered(F.col("windows"))).cast("long")
    ).drop("windows")
    bits = [F.when(failed(), F.lit(1 << k)).otherwise(0).cast("long") for k, failed in enumerate(RULES.values())]
    return counted.withColumn("failures", reduce(Column.bitwiseOR, bits))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def failed(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of the policy: documents failing it, and documents kept if only it were dropped.

    Counts each pattern of failure bits first, so at most 2 ** rules rows are
    looked at per rule.  An empty ledger gives zero counts.
    """
    enforced = mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(enforced).cast("long")).alias("bits")).count()
    sums = []
    for rule in POLICIES[policy]:
        bit = F.lit(mask((rule,))).cast("long")
        sums += [
            F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, F.col("count"))).alias(f"failing_{rule}"),
            F.sum(F.when(F.col("bits") == bit, F.col("count"))).alias(f"only_{rule}"),
        ]
    totals = patterns.agg(*sums)
    rows = [
        F.struct(F.lit(rule).alias("rule"), F.coalesce(f"failing_{rule}", F.lit(0)).alias("failing"),
                 F.coalesce(f"only_{rule}", F.lit(0)).alias("regained"))
        for rule in POLICIES[policy]
    ]
    return totals.select(F.inline(F.array(*rows)))
