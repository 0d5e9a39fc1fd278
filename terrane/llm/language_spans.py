"""Language of each document, from the languages of its words.

The script of a word's letters narrows the candidate languages.  Each
candidate scores the word by its letter triples, and the best path through all
words (Viterbi), which pays a penalty for every switch, labels spans of
mixed-language text.  A document's language is the one with the most letters.
Words in a script that no learned language uses are of unknown language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

UNKNOWN = "und"
# A language has a script if at least this share of its words is written in it.
SCRIPT_SHARE = 0.01
# Words whose scores are held at once.
HELD_WORDS = 1_000_000
CELLS = 1 << 15
SWITCH = 12.0
OUT_OF_SCRIPT = -30.0

# Starts of Unicode ranges and the script of the letters from there on.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x2C60, "latin"), (0x2C80, "other"), (0x3040, "kana"),
    (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x20000, "han"),
)
_STARTS = np.array([start for start, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_CODES = np.array([_NAMES.index(name) for _, name in SCRIPTS])


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _lower(text: str) -> str:
    """Lower case with every character in its place."""
    lowered = text.lower()
    if len(lowered) == len(text):
        return lowered
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and script of every run of letters, and for each letter the cell of the triple around it."""
    points = np.frombuffer(_lower(text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(points) + 2, bool)
    inside[1:-1] = _letters()[points]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    letters = np.zeros(len(points) + 2, np.uint32)
    letters[1:-1] = points
    letters[~inside] = 0
    triples = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1]) * np.uint32(0x85EBCA6B) + letters[2:]
    cells = ((triples * np.uint32(0xC2B2AE35)) >> np.uint32(17))[inside[1:-1]]
    return starts, ends, _CODES[np.searchsorted(_STARTS, points[starts], side="right") - 1], cells


@dataclass(frozen=True)
class LanguageModel:
    """Log chances of letter triples by cell and language, and the languages of each script."""

    languages: tuple[str, ...]
    chances: np.ndarray
    scripts: np.ndarray

    def word_scores(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, whether a language uses its script, and its score in every language."""
        starts, ends, script, cells = _words(text)
        if not len(starts):
            return starts, ends, np.zeros(0, bool), np.zeros((0, len(self.languages)), np.float32)
        lengths = ends - starts
        sums = np.add.reduceat(self.chances[cells], np.cumsum(lengths) - lengths)
        usual = self.scripts[script]
        return starts, ends, usual.any(axis=1), np.where(usual, sums, np.float32(OUT_OF_SCRIPT))


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Letter triples by cell, then words by script, for each language of the partition."""
    counts: dict[str, np.ndarray] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for lang, found in counts.items():
            cells = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "cell": cells, "n": found[cells]})
        counts.clear()

    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            _, _, script, cells = _words(text)
            found = counts.setdefault(lang, np.zeros(CELLS + len(_NAMES), np.int64))
            np.add.at(found, cells, 1)
            np.add.at(found, CELLS + script, 1)
        if len(counts) > 200:
            yield from rows()
    yield from rows()


def train_languages(docs: DataFrame) -> LanguageModel:
    """Count the letter triples of all rows that have text and lang.

    What reaches the driver is one count per language and cell.  Without such
    rows the model knows no language.
    """
    counts = (
        docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
        .mapInPandas(_counted, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(counts["lang"].unique()))
    found = np.zeros((CELLS + len(_NAMES), len(languages)))
    found[counts["cell"].to_numpy(np.int64), np.searchsorted(languages, counts["lang"].to_numpy(str))] = counts["n"]
    triples, words = found[:CELLS], found[CELLS:]
    chances = np.log((triples + 0.5) / (triples.sum(axis=0) + 0.5 * CELLS)).astype(np.float32)
    return LanguageModel(languages, chances, words >= SCRIPT_SHARE * np.maximum(words.sum(axis=0), 1))


def best_paths(scores: list[np.ndarray], switch: float = SWITCH) -> list[np.ndarray]:
    """The best language for every word of every text, all texts stepping together.

    Texts are taken longest first, so those still running are always the
    first rows.  Ties keep the language, then take the first.
    """
    order = sorted(range(len(scores)), key=lambda k: -len(scores[k]))
    lengths = np.array([len(scores[k]) for k in order], np.int64)
    steps = int(lengths[0]) if len(order) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), side="left")
    at = np.concatenate([[0], np.cumsum(running)])
    width = scores[0].shape[1] if scores else 0
    flat = np.empty((int(at[-1]), width), np.float32)
    for row, k in enumerate(order):
        flat[at[: lengths[row]] + row] = scores[k]
    came = np.empty(flat.shape, np.int16)
    own = np.arange(width, dtype=np.int16)
    value = np.zeros((len(order), width), np.float32)
    for step in range(steps):
        now = value[: running[step]]
        top = now.argmax(axis=1)
        jump = np.take_along_axis(now, top[:, None], 1) - switch
        moved = jump > now
        came[at[step] : at[step + 1]] = np.where(moved, top[:, None], own)
        np.maximum(now, jump, out=now)
        now += flat[at[step] : at[step + 1]]
        now -= now.max(axis=1, keepdims=True)
    last = value.argmax(axis=1)
    label = np.empty(len(flat), np.int16)
    for step in range(steps - 1, -1, -1):
        rows = slice(at[step], at[step + 1])
        label[rows] = last[: running[step]]
        last[: running[step]] = np.take_along_axis(came[rows], last[: running[step], None], 1)[:, 0]
    paths: list[np.ndarray] = [np.empty(0, np.int16)] * len(scores)
    for row, k in enumerate(order):
        paths[k] = label[at[: lengths[row]] + row]
    return paths


def _spans(starts: np.ndarray, ends: np.ndarray, path: np.ndarray, languages: tuple[str, ...]) -> list[dict]:
    first = np.flatnonzero(np.diff(path, prepend=-1))
    last = np.append(first[1:], len(path)) - 1
    return [
        {"start": int(starts[a]), "end": int(ends[b]), "lang": languages[path[a]]} for a, b in zip(first, last)
    ]


def _labelled(texts: list[str | None], model: LanguageModel) -> Iterator[tuple[str, float, float, list[dict]]]:
    scored = [model.word_scores(text) for text in texts]
    names = (*model.languages, UNKNOWN)
    for (starts, ends, known, _), path in zip(scored, best_paths([s for *_, s in scored])):
        path = np.where(known, path, len(model.languages))
        letters = np.bincount(path, ends - starts, len(names))
        every, letters = letters.sum(), letters[:-1]
        spans = _spans(starts, ends, path, names)
        if every:
            yield names[letters.argmax()], letters.max() / every, letters.sum() / every, spans
        else:
            yield UNKNOWN, 0.0, 0.0, spans


def document_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with a column `language`: lang_pred, score, in_scripts and spans, from the text alone.

    lang_pred is the language of most letters and score its share of them;
    spans give start, end (characters of the text) and lang.  Words in a script
    that no language of the model uses are spans of `und`, and in_scripts is
    the share of letters in the other words.  It tells texts that the model
    can't judge: one wholly in such scripts gets the first language, with
    score 0.  A null text, one without a letter, and any text if the model
    knows no language are `und` with score 0 and no spans.  All columns stay;
    one named `language` is replaced.
    """
    def labelled(texts: pd.Series) -> pd.DataFrame:
        rows, held, words = [], [], 0
        for text in texts if model.languages else ():
            held.append(text)
            words += len(text or "") // 6
            if words > HELD_WORDS:
                rows += _labelled(held, model)
                held, words = [], 0
        if held:
            rows += _labelled(held, model)
        rows = rows or [(UNKNOWN, 0.0, 0.0, [])] * len(texts)
        return pd.DataFrame(rows, columns=["lang_pred", "score", "in_scripts", "spans"])

    kind = "lang_pred string, score double, in_scripts double, spans array<struct<start: int, end: int, lang: string>>"
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "language"]
    return docs.select(*kept, F.pandas_udf(labelled, kind)(F.col("text").cast("string")).alias("language"))
