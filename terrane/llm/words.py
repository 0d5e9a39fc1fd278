"""Words and word shingles of UTF-8 text as numpy arrays.

A word is a run of bytes other than ASCII white space.  Hashing works on the
whole text at once: a word's hash is the difference of two running sums, so
no Python loop touches single words.
"""

from __future__ import annotations

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# An odd base has an inverse modulo 2**64, which moves every word to offset 0.
BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: int, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def raw_bytes(text: str | None, lower: bool = False) -> np.ndarray:
    """The text's UTF-8 bytes; `lower` changes A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return np.frombuffer(data.lower() if lower else data, np.uint8)


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~WHITE[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power("up", BASE, len(raw)), out=sums[1:])
    own = (sums[ends] - sums[starts]) * _power("down", pow(BASE, -1, 1 << 64), len(raw) + 1)[starts]
    return mix(own + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of `width` words, or one for all words if there are fewer."""
    if len(words) == 0:
        return words
    size = min(width, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(BASE) + words[k : k + count])
    return out


def shingles(text: str | None, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the lower-cased text, and its distinct shingles in order."""
    raw = raw_bytes(text, lower=True)
    words = word_hashes(raw, *word_spans(raw))
    return words, np.unique(window_hashes(words, width))
