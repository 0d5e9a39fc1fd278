"""Stretches of a text that repeat themselves with a fixed period, and the text without the repeats.

A run is a longest possible stretch of words in which words `period` apart
are equal, at least twice as long as its smallest period and at least
`shortest` words long.  Such a run repeats itself at the lag of its period
over enough words to hold a whole block of a few words, so blocks at fixed
places are the seeds: each block is paired with its later occurrences at the
lags it stands for, and a pair is extended both ways.  Longer lags use longer
blocks, so all pairs of a text grow with its length times its logarithm, even
where one word fills the whole text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

SHORTEST = 12


def _numbered(*parts: np.ndarray) -> np.ndarray:
    """Equal numbers for places at which all parts are equal."""
    out = parts[0]
    for part in parts[1:]:
        out = np.unique(out * (part.max(initial=0) + 1) + part, return_inverse=True)[1]
    return out


def _seed_pairs(blocks: np.ndarray, width: int, least: int, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Every block at a multiple of `width` with each equal block `least` to `below` - 1 words later: places and lags."""
    size = len(blocks) + below
    order = np.argsort(blocks, kind="stable")
    index = blocks[order] * size + order
    places = np.arange(0, len(blocks), width)
    own = blocks[places] * size + places
    first = np.searchsorted(index, own + least)
    counts = np.searchsorted(index, np.minimum(own + below, (blocks[places] + 1) * size)) - first
    if not counts.any():
        return places[:0], places[:0]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places = np.repeat(places, counts)
    return places, order[np.repeat(first, counts) + within] - places


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    size, at, step = min(len(left), len(right)), 0, 16
    while at < size:
        other = left[at : at + step][: size - at] != right[at : at + step][: size - at]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, step * 2
    return size


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of numbered words, by start and then period."""
    periods: dict[tuple[int, int], int] = {}
    covered: dict[int, int] = {}
    width = max(1, (shortest // 2 + 1) // 2)
    blocks = _numbered(*(words[k : len(words) - width + 1 + k] for k in range(width))) if len(words) >= width else words[:0]
    least, below = 1, 4 * width
    while 2 * least <= len(words) and len(blocks) > blocks.max(initial=-1) + 1:
        places, lags = _seed_pairs(blocks, width, least, below)
        if len(places) and periods:
            # Inside a run of a shorter period, longer lags only repeat that run.
            known = sorted((s, e) for (s, e), p in periods.items() if p <= width)
            if known:
                starts, ends = np.array(known).T
                ends = np.append(0, np.maximum.accumulate(ends))
                new = ends[np.searchsorted(starts, places, side="right")] < places + lags + width
                places, lags = places[new], lags[new]
        for place, lag in zip(places.tolist(), lags.tolist()):
            if place < covered.get(lag, 0):
                continue
            end = place + _equal_ahead(words[place:], words[place + lag :])
            start = place - _equal_ahead(words[:place][::-1], words[: place + lag][::-1][: place])
            covered[lag] = end
            if end + lag - start >= max(shortest, 2 * lag):
                periods.setdefault((start, end + lag), lag)
        least, below = below, 2 * below
        blocks = _numbered(blocks[: max(0, len(blocks) - width)], blocks[width:])
        width *= 2
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def kept_words(size: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words stay when every run keeps its first period only."""
    change = np.zeros(size + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


FOUND = StructType([StructField(c, ArrayType(LongType())) for c in ("start", "length", "period")]).add("collapsed", StringType())


@F.pandas_udf(FOUND)
def _text_runs(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        numbers: dict[bytes, int] = {}
        runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
        if runs:
            words = [words[k] for k in np.flatnonzero(kept_words(len(words), runs))]
        starts, lengths, periods = ([run[k] for run in runs] for k in range(3))
        rows.append((starts, lengths, periods, b" ".join(words).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=FOUND.names)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document and its text with each run cut to one period.

    Words are separated by ASCII white space.  Returns doc_id, `runs` (start
    word, length and period in words, by start and then period) and
    `collapsed` (the kept words, one space apart).  A null or blank text has
    no runs and an empty collapsed text; rows that repeat give equal rows; a
    table without rows gives none.  Other columns are ignored.
    """
    found = docs.select("doc_id", _text_runs("text").alias("found"))
    return found.select(
        "doc_id", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), "found.collapsed"
    )
