"""Groups of spelling variants: rare words next to a much more frequent one.

Comparing all words with all others is out of the question, so letters are
hashed to a few symbols.  Words one edit apart are then equal or one edit
apart in symbols too, and there are so few symbols that every edit of a
reduced word can simply be listed and looked up among the reduced words.  The
original spellings decide about the pairs that meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from terrane.llm.tables import written

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORTEST, LEAST = 6, 5
# How many times more frequent a form must be than its variant.
RATIO = 5
# One digit stands for a letter.
SYMBOLS = 8


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each run of Latin letters occurs, with A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    cased = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return cased.groupBy(F.translate("run", UPPER, UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))


def reduced(word: Column) -> Column:
    """The word with every letter hashed to one of a few digits."""
    return F.array_join(F.transform(F.split(word, ""), lambda c: F.pmod(F.ascii(c), F.lit(SYMBOLS)).cast("string")), "")


def edits(code: Column) -> Column:
    """The reduced word itself and every reduced word one deletion or one upward replacement away.

    The other half of the neighbourhood, insertions and downward
    replacements, is listed by the word at the other end of the pair.
    """
    places = F.sequence(F.lit(1), F.length(code))

    def around(at: Column, middle: Column) -> Column:
        return F.concat(F.substring(code, F.lit(1), at - 1), middle, F.substring(code, at + 1, F.length(code)))

    deleted = F.transform(places, lambda at: around(at, F.lit("")))
    replaced = F.transform(places, lambda at: F.transform(
        F.sequence(F.substring(code, at, F.lit(1)).cast("int"), F.lit(SYMBOLS - 1)), lambda s: around(at, s.cast("string"))))
    return F.array_distinct(F.concat(deleted, F.flatten(replaced)))


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b), both ways round: words that differ by one inserted, deleted or replaced character."""
    coded = words.select("word", "n", reduced(F.col("word")).alias("code"))
    listed = coded.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(edits(F.col("code"))).alias("code"),
                          F.col("code").alias("own"))
    other = coded.select(F.col("word").alias("b"), F.col("n").alias("n_b"), "code")
    # Words with equal codes meet from both sides; one side is enough.
    once = (F.col("code") != F.col("own")) | (F.col("a") < F.col("b"))
    met = listed.join(other, "code").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")
    ways = F.array(F.struct("a", "n_a", "b", "n_b"), F.struct(F.col("b").alias("a"), F.col("n_b").alias("n_a"),
                                                             F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    return met.select(F.inline(ways))


def with_roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root) of every word with a form: forms followed to the last one.

    A form is several times as frequent as its word, so chains are short;
    each pass doubles the steps taken.
    """
    roots, step = written(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        step += 1
        jump = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        farther = written(
            roots.join(jump, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{folder}/roots-{step}",
        )
        roots = farther.select("word", "root")
        if farther.where("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, folder: str, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Each word with its more frequent spelling, where it has one, and the root of its group.

    `counts` holds one row per word with its count `n`; words shorter than
    `shortest` characters or rarer than `least` are left out.  Returns word,
    form, root, n, n_near and form_n.  The form is the most frequent word one
    edit away (ties: the smallest), if it is RATIO times as frequent; the root
    is the last word on the way from form to form, or the word itself.  Null
    words are left out, and an empty table gives no rows.  `folder` takes
    intermediate tables.
    """
    words = written(counts.select("word", "n").where((F.char_length("word") >= shortest) & (F.col("n") >= least)), f"{folder}/words")
    best = near_pairs(words).groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("order"), "b")).alias("top")
    )
    enough = -F.col("top.order") >= RATIO * F.col("n")
    judged = written(
        words.join(best, "word", "left").select(
            "word", F.when(enough, F.col("top.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, -F.col("top.order")).alias("form_n")),
        f"{folder}/judged",
    )
    roots = with_roots(judged.where("form IS NOT NULL"), folder)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
