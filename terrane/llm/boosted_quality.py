"""Quality scores from gradient-boosted trees over document statistics.

Trees are grown on histograms: every statistic is cut into at most 64 bins,
and a split is chosen from the sums of gradients per bin.  The forest is kept
as flat arrays, one row per tree in heap order, so that scoring walks all
documents of a batch down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from terrane.llm.words import WHITE, raw_bytes, window_hashes, word_hashes, word_spans

# Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 20_000
TREES = 80
DEPTH = 4
RATE = 0.15
BINS = 64
SMOOTHING = 5.0
KEEP_SCORE = 0.7

STATISTICS = (
    "words", "word_bytes", "distinct_words", "top_word", "same_neighbours", "repeated_windows", "lines",
    "repeated_lines", "upper", "digits", "symbols", "exclamations", "stops", "commas", "beyond_ascii", "short_words",
)
_UPPER, _LOWER, _DIGITS = np.arange(65, 91), np.arange(97, 123), np.arange(48, 58)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def _repeats(values: np.ndarray) -> float:
    return 1 - len(np.unique(values)) / len(values) if len(values) else 0.0


def statistics(text: str | None) -> list[float]:
    """The document's STATISTICS, over its whole text; all zero without words."""
    raw = raw_bytes(text)
    starts, ends = word_spans(raw)
    n = len(starts)
    if n == 0:
        return [0.0] * len(STATISTICS)
    words = word_hashes(raw, starts, ends)
    _, times = np.unique(words, return_counts=True)
    breaks = np.concatenate([[-1], np.flatnonzero(raw == 10), [len(raw)]])
    full = np.diff(np.searchsorted(starts, breaks)) > 0
    lines = word_hashes(raw, breaks[:-1][full] + 1, breaks[1:][full])
    bytes_ = np.bincount(raw, minlength=256)
    letters = bytes_[_UPPER].sum() + bytes_[_LOWER].sum()
    filled = len(raw) - bytes_[WHITE].sum()
    return [
        np.log1p(n), filled / n, len(times) / n, times.max() / n, np.mean(words[1:] == words[:-1]) if n > 1 else 0.0,
        _repeats(window_hashes(words, 5)), n / len(lines), _repeats(lines), bytes_[_UPPER].sum() / max(letters, 1),
        bytes_[_DIGITS].sum() / filled, bytes_[_SYMBOLS].sum() / n, bytes_[33] / n, bytes_[46] / n, bytes_[44] / n,
        bytes_[128:].sum() / filled, np.mean(ends - starts < 3),
    ]


@dataclass(frozen=True)
class Forest:
    """Trees in heap order: node k has children 2k + 1 and 2k + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost TREES trees on the logistic loss.

    Without rows, or with one label only, the forest scores everything by the
    smoothed share of label 1, which is one half without rows.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    trees = TREES if 0 < labels.sum() < len(labels) else 0
    inner = 2**DEPTH - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not trees:
        return Forest(feature, threshold, leaf, start)
    width = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(width)], axis=1)
    total = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, many = 2**level - 1, 2**level
            cell = (((node - first) * width)[:, None] + np.arange(width)) * BINS + binned
            size = many * width * BINS
            sums = [
                np.bincount(cell.ravel(), np.repeat(part, width), size).reshape(many, width, BINS)
                for part in (slope, weight)
            ]
            left = [np.cumsum(s, axis=2) for s in sums]
            right = [s[:, :, -1:] - s for s in left]
            gain = left[0] ** 2 / (left[1] + SMOOTHING) + right[0] ** 2 / (right[1] + SMOOTHING)
            best = gain.reshape(many, -1).argmax(axis=1)
            for k, (f, b) in enumerate(zip(best // BINS, best % BINS)):
                feature[tree, first + k] = f
                threshold[tree, first + k] = cuts[f][b] if b < len(cuts[f]) else np.inf
            own = feature[tree][node]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), own] > threshold[tree][node])
        place = node - inner
        leaf[tree] = RATE * np.bincount(place, slope, inner + 1) / (np.bincount(place, weight, inner + 1) + SMOOTHING)
        total += leaf[tree][place]
    return Forest(feature, threshold, leaf, start)


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Forest:
    """Fit a forest on at most `most_rows` labelled documents, drawn by the hash of their doc_id.

    Takes doc_id and text of `docs`, doc_id and quality (0 or 1) of `labels`;
    rows with a null there are left out.  Only the statistics of the drawn
    rows reach the driver.
    """
    drawn = (
        labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"row": [statistics(t) for t in frame["text"]], "quality": frame["quality"]})

    rows = texts.mapInPandas(measured, "row array<double>, quality double").toPandas()
    rows = rows.sort_values("row", key=lambda column: column.map(tuple), ignore_index=True)
    table = np.array(rows["row"].tolist(), float).reshape(len(rows), len(STATISTICS))
    return fit_forest(table, rows["quality"].to_numpy(float))


def quality_scores(docs: DataFrame, forest: Forest) -> DataFrame:
    """`docs` with quality_score, the chance that a document is good, from its text alone.

    All columns stay; a column of that name is replaced.  Null and empty texts
    are scored like a document without words.
    """
    kept = [c for c in docs.columns if c != "quality_score"]

    def scored(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(t) for t in texts], float).reshape(len(texts), len(STATISTICS))
        return pd.Series(forest.score(rows))

    score = F.pandas_udf(scored, "double")
    return docs.select(*(F.col(f"`{c}`") for c in kept), score(F.col("text").cast("string")).alias("quality_score"))
