"""Mix sources of documents to target sizes in blocks of equal word counts.

Blocks are apportioned by Sainte-Laguë's method: each goes to the party with
the highest quotient weight / (2 * blocks so far + 1), first among sources,
then among a source's shards.  A shard is a seeded random part of one source,
about a million words, laid end to end and cut into equal blocks.  Its quota
becomes whole passes over the shard plus one run of neighbouring blocks that
starts at a seeded place, so only documents at the ends of a run are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from terrane.llm.tables import written
from terrane.session import run_dir

WEIGHTS = (5, 2, 1)
MOST_PASSES = 2
SHARE = 1.5
BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple = WEIGHTS) -> DataFrame:
    """Target words for each source, from columns source and source_size.

    Sources in code point order, null last, take the weights in turn and
    share `share` times all words.  No target passes MOST_PASSES times its
    source's size; what that cuts off is shared again by weight.  The level
    per unit of weight is the largest that any set of capped sources leaves
    for the others, taking sources in the order in which they reach the cap.
    There is one row per source, so the windows over all of them stay small.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", MOST_PASSES * F.col("source_size"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (
        share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    ) / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        ranked.withColumn("level", level).withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def apportion(parties: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add `seats`: the `house` seats of each group shared by highest quotients over `weight`.

    Rounding weight / divisor gives the same seats as awarding them one by
    one.  A divisor that can't overshoot places all but at most one seat per
    party; each party then offers its next quotients and the highest win.
    """
    whole = Window.partitionBy(*group)
    part = F.coalesce(F.col("weight") / F.nullif(F.sum("weight").over(whole), F.lit(0)), F.lit(0.0))
    based = (
        parties.withColumn("part", part).withColumn("parties", F.count(F.lit(1)).over(whole))
        .withColumn("placed", F.ceil(F.col("part") * (F.col("house") - F.col("parties") / 2) - 0.5))
        .withColumn("placed", F.greatest(F.col("placed"), F.lit(0)).cast("long"))
        .withColumn("open", F.col("house") - F.sum("placed").over(whole))
    )
    seats = F.sequence(F.col("placed"), F.col("placed") + F.ceil(F.col("parties") * F.col("part")) + 2)
    best = Window.partitionBy(*group).orderBy(F.desc(F.col("weight") / (2 * F.col("seat") + 1)), *order, "seat")
    won = (
        based.where("weight > 0 and open > 0").select(*{*order, *group}, "open", "weight", F.explode(seats).alias("seat"))
        .withColumn("rank", F.row_number().over(best)).where("rank <= open")
        .groupBy(*(F.col(c).alias(f"won_{c}") for c in order)).agg(F.count(F.lit(1)).alias("more"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"won_{c}")) for c in order]
    return based.join(won, same, "left").select(
        *parties.columns, (F.col("placed") + F.coalesce("more", F.lit(0))).alias("seats")
    )


def _measured(docs: DataFrame, seed: int, *more) -> DataFrame:
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    return docs.select(*more, F.col("source").alias("of"), word_count(F.col("text")).alias("size"), draw.alias("draw"))


def _edge(block: Column) -> Column:
    """Words before a block, when the shard's words are cut into equal blocks."""
    return F.floor(block * F.col("weight") / F.col("blocks")).cast("long")


def _clip(at: str) -> Column:
    """A place in the shard as a place in the document."""
    return F.least(F.greatest(F.col(at) - F.col("start"), F.lit(0)), F.col("size"))


def _taken(rows: DataFrame, sizes: DataFrame, folder: str, seed: int, share: float, block_words: int) -> DataFrame:
    """Add to `rows` what the mix takes of each, by the totals of `sizes`."""
    targets = source_targets(sizes.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("source_size")), share)
    house = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = written(
        apportion(targets.withColumn("house", house).withColumn("weight", F.col("target")), [], ["source"]).select(
            "source", "source_size", "target", F.col("seats").alias("house"),
            F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1)).alias("shards"),
        ),
        f"{folder}/sources",
    )

    def sharded(df: DataFrame) -> DataFrame:
        return df.join(sources, F.col("of").eqNullSafe(F.col("source")), "left").withColumn("shard", F.pmod("draw", "shards"))

    lengths = sharded(sizes).groupBy("source", "shard", "house").agg(F.sum("size").cast("double").alias("weight"))
    blocks = F.greatest(F.round(F.col("weight") / block_words), F.lit(1)).cast("long")
    quota = F.least("seats", MOST_PASSES * F.col("blocks"))
    rest = F.pmod("quota", "blocks")
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks") - rest + 1)
    shards = written(
        apportion(lengths, ["source"], ["source", "shard"]).withColumn("blocks", blocks).withColumn("quota", quota)
        .select(
            F.col("source").alias("shard_source"), F.col("shard").alias("shard_number"),
            F.floor(F.col("quota") / F.col("blocks")).alias("passes"),
            _edge(first).alias("run_start"), _edge(first + rest).alias("run_end"),
        ),
        f"{folder}/shards",
    )
    laid = Window.partitionBy("of", "shard").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sharded(rows).withColumn("start", F.sum("size").over(laid) - F.col("size"))
        .join(shards, F.col("of").eqNullSafe(F.col("shard_source")) & (F.col("shard") == F.col("shard_number")), "left")
        .withColumn("run_from", _clip("run_start")).withColumn("run_to", _clip("run_end"))
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("run_to") - F.col("run_from"))
    )


def mix_plan(docs: DataFrame, seed: int = 1, share: float = SHARE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of every document.

    Takes columns doc_id, text and source and ignores others.  Returns per
    row: doc_id, source, size (its words), source_size, target, passes (whole
    copies), run_from and run_to (the words that one further copy covers; it
    may be empty) and taken, the words of all copies.  A null or blank text
    has size 0.  Rows that repeat a doc_id are mixed as rows of their own.
    The same rows and seed give the same plan, however they are partitioned.
    """
    folder = run_dir(docs.sparkSession, "mixing")
    sizes = written(_measured(docs, seed, "doc_id"), f"{folder}/sizes")
    return _taken(sizes, sizes, folder, seed, share, block_words).select(
        "doc_id", "source", "size", "source_size", "target", "passes", "run_from", "run_to", "taken"
    )


def mixed_documents(docs: DataFrame, seed: int = 1, share: float = SHARE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: every copy that the plan takes as a row, with all columns of `docs`.

    A document taken twice is two rows.  A partial copy holds the covered
    words with the white space after each; n_chars, if present, is its
    length.  Documents of which nothing is taken are left out.
    """
    folder = run_dir(docs.sparkSession, "mixing")
    sizes = written(_measured(docs, seed), f"{folder}/sizes")
    rows = _measured(docs, seed, F.struct(*docs.columns).alias("doc"))
    taken = _taken(rows, sizes, folder, seed, share, block_words)
    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("a"), F.col("size").alias("b")), F.col("passes").cast("int"))
    run = F.array(F.struct(F.col("run_from").alias("a"), F.col("run_to").alias("b")))
    copies = taken.where("taken > 0").select(
        "doc", "size", F.explode(F.filter(F.concat(whole, run), lambda c: c["a"] < c["b"])).alias("copy")
    )
    words = F.split(F.regexp_replace("doc.text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    length = F.col("copy.b") - F.col("copy.a")
    part = F.array_join(F.slice(words, (F.col("copy.a") + 1).cast("int"), length.cast("int")), "")
    text = F.when(length == F.col("size"), F.col("doc.text")).otherwise(part)
    out = copies.withColumn("text", text)
    pick = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return out.select(*(pick.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
