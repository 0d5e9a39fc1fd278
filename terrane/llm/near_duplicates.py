"""Near-duplicate documents through MinHash samples and odd sketches.

A document is its set of distinct five-word shingles.  128 MinHash samples
give 32 band keys of four samples each, and the same samples, folded into a
512-bit parity bitmap (an odd sketch), estimate the similarity of two
documents from the number of bits in which their bitmaps differ.  A second
odd sketch, of the full set, bounds the difference of two sets from below and
so rules out pairs without error.  Documents that share a band key and pass
both are compared on their full sets.

Work stays linear in a group of copies: texts with the same words are one
node; within a band key every node is first compared with the smallest node
only; after that only pairs that lie in different components are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType

from terrane.session import run_dir
from terrane.llm.components import connected_components
from terrane.llm.tables import written
from terrane.llm.words import mix, shingles

SAMPLES = 128
BANDS = 32
SKETCH_BITS = 512
# Two documents of similarity 0.75 differ in 57 bits on average, with a
# deviation of 9; beyond this many bits a pair is not compared.
MOST_FLIPS = 108
LEAST_PERCENT = 75
SET_BITS = 1024

_random = np.random.default_rng(20)
FACTORS = (_random.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
SIGNATURE = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>, parity array<long>"
)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest of the set's values under each of 128 hash functions."""
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(hashes), 1024):
        part = hashes[at : at + 1024]
        values = FACTORS * (part >> np.uint64(32)).astype(np.uint32)
        values += part.astype(np.uint32)
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band for each row of samples; the band's number is part of the key."""
    groups = samples.reshape(len(samples), BANDS, -1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), groups.shape[:2])
    for k in range(groups.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + groups[:, :, k])
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: each (sample number, value) flips one of 512 bits; rows of eight longs."""
    numbered = samples.astype(np.uint64) | (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))
    bit = (mix(numbered + np.uint64(0x51ED270B)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    bit += np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(bit.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), SKETCH_BITS), axis=1).view(np.int64)


def set_parity(hashes: np.ndarray) -> np.ndarray:
    """Parity bitmap of a full set: two sets differ in at least as many elements as their bitmaps in bits."""
    odd = np.bincount((hashes >> np.uint64(54)).astype(np.int64), minlength=SET_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sizes, digests, parities, samples = [], [], [], np.empty((len(frame), SAMPLES), np.uint32)
        for row, text in enumerate(frame["text"]):
            words, distinct = shingles(text)
            sizes.append(len(distinct))
            digests.append(hashlib.md5(words.tobytes()).digest())
            parities.append(set_parity(distinct))
            samples[row] = minhash(distinct)
        yield pd.DataFrame({
            "doc_id": frame["doc_id"], "n_shingles": sizes, "digest": digests,
            "bands": list(band_keys(samples)), "sketch": list(odd_sketches(samples)),
            "parity": parities,
        })


@F.pandas_udf(BooleanType())
def _similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two texts' full shingle sets reach the similarity."""
    out = []
    for a, b in zip(left, right):
        x, y = shingles(a)[1], shingles(b)[1]
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both > 0 and 100 * both >= LEAST_PERCENT * (len(x) + len(y) - both))
    return pd.Series(out, dtype=bool)


def _flips(left: str, right: str, bits: int) -> Column:
    return sum(F.bit_count(F.col(left)[k].bitwiseXOR(F.col(right)[k])) for k in range(bits // 64))


def _close(one: str = "_a", two: str = "_b") -> Column:
    """Whether sizes and odd sketches of two nodes allow the similarity.

    Sets of similarity s differ in (1 - s) / (1 + s) of their summed sizes.
    """
    n_a, n_b = F.col("n_shingles" + one), F.col("n_shingles" + two)
    sizes = 100 * F.least(n_a, n_b) >= LEAST_PERCENT * F.greatest(n_a, n_b)
    unlike = (100 + LEAST_PERCENT) * _flips("parity" + one, "parity" + two, SET_BITS)
    return (
        sizes
        & (_flips("sketch" + one, "sketch" + two, SKETCH_BITS) <= MOST_FLIPS)
        & (unlike <= (100 - LEAST_PERCENT) * (n_a + n_b))
    )


def _side(nodes: DataFrame, suffix: str) -> DataFrame:
    return nodes.select(*(F.col(c).alias(c + suffix) for c in nodes.columns))


def _plausible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose set sizes and odd sketches allow the similarity."""
    return (
        pairs.join(_side(nodes, "_a"), F.col("a") == F.col("doc_id_a"))
        .join(_side(nodes, "_b"), (F.col("b") == F.col("doc_id_b")) & _close())
        .select("a", "b").distinct()
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The pairs whose full sets are similar enough, written to `folder`."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    needed = written(texts.join(ids, "doc_id", "left_semi"), f"{folder}/texts")
    left = needed.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = needed.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    found = pairs.join(left, "a").join(right, "b").where(_similar("text_a", "text_b"))
    return written(found.select("a", "b").distinct(), f"{folder}/links")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Link documents of similarity 0.75 or more and name each one's group.

    Takes columns doc_id and text and ignores others.  Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether that is the row's own).  Words
    are compared with A-Z lower-cased; a text of fewer than five words is one
    shingle.  A null or blank text links with nothing.  Rows that repeat a
    doc_id count as one document.  A row without doc_id can't be named as a
    copy of anything: its component_id is null and it is kept.
    """
    folder = run_dir(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = written(texts.mapInPandas(_signatures, SIGNATURE), f"{folder}/signatures")
    same = written(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id")),
        f"{folder}/same_words",
    )
    nodes = written(
        rows.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
        .select("doc_id", "n_shingles", "sketch", "parity", "bands"),
        f"{folder}/nodes",
    )
    sketches = nodes.drop("bands")
    keys = nodes.select("doc_id", F.explode("bands").alias("band"))
    shared = written(
        keys.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
        .select("band", "hub"),
        f"{folder}/shared_bands",
    )
    crowded = written(keys.join(shared, "band"), f"{folder}/crowded_bands")

    spokes = crowded.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    tried = written(_plausible(spokes, sketches), f"{folder}/hub_pairs")
    links = _confirmed(tried, texts, f"{folder}/hubs")
    groups = connected_components(links, f"{folder}/hub_components")

    placed = written(
        crowded.join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")),
        f"{folder}/placed",
    )
    split = written(
        placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("band"),
        f"{folder}/split_bands",
    )
    apart = placed.join(split, "band").join(sketches, "doc_id")
    across = (
        _side(apart, "_a").join(
            _side(apart, "_b"),
            (F.col("band_a") == F.col("band_b")) & (F.col("component_a") < F.col("component_b")) & _close(),
        )
        .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()
    )
    rest = written(across.join(tried, ["a", "b"], "left_anti"), f"{folder}/cross_pairs")
    more = _confirmed(rest, texts, f"{folder}/cross")
    if not more.isEmpty():
        groups = connected_components(links.union(more), f"{folder}/components")

    named = F.col("doc_id").isNotNull()
    return (
        rows.select("doc_id", "n_shingles", F.when(named & (F.col("n_shingles") > 0), F.col("digest")).alias("digest"))
        .join(same, "digest", "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with one left of each group of near copies.

    That one has the smallest doc_id; of rows that repeat it, one is left.
    Rows without doc_id all stay.
    """
    kept = duplicate_groups(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return (
        docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
        .union(docs.where("doc_id is null"))
    )
