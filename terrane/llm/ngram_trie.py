"""Word pairs and their probabilities in a compact trie of Elias-Fano levels.

The first level holds the context words, the second the words that follow
each context.  Both are non-decreasing sequences, as are the pointers between
them, so each takes about two bits a value more than its average gap needs.
Probabilities are quantised to one byte.  All levels are flat byte arrays that
are read in place, many lookups at a time.
"""

from __future__ import annotations

import numpy as np

# Values of the code book for probabilities, and bits of a follower inside its context.
CODES, FOLLOWER_BITS = 256, 32
# Values that are coded or looked up at a time, a multiple of 8; bounds the memory that intermediate steps take.
STEP = 1 << 17


class Monotone:
    """A non-decreasing sequence of integers below `universe`, Elias-Fano coded."""

    def __init__(self, values: np.ndarray, universe: int):
        values = values.astype(np.uint64)
        self.size = len(values)
        self.bits = min(56, max(0, (universe // max(1, self.size)).bit_length() - 1))
        packed = []
        for at in range(0, self.size, STEP):
            part = values[at : at + STEP]
            low = np.zeros((len(part), self.bits), np.uint8)
            for k in range(self.bits):
                low[:, k] = (part >> np.uint64(k)) & np.uint64(1)
            packed.append(np.packbits(low.ravel(), bitorder="little"))
        self.low = np.concatenate([*packed, np.zeros(8, np.uint8)])
        ones = (values >> np.uint64(self.bits)).astype(np.int64) + np.arange(self.size)
        high = np.zeros(-(-(self.size + (universe >> self.bits) + 2) // 64) * 64, np.uint8)
        high[ones] = 1
        self.high = np.packbits(high, bitorder="little").view("<u8")
        self.ones = np.append(0, np.cumsum(np.bitwise_count(self.high), dtype=np.int64))
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _place(self, index: np.ndarray, before: np.ndarray, flip: int = 0) -> np.ndarray:
        """Bit number of the index-th one (or zero, with flipped bits) among the high parts."""
        block = np.searchsorted(before, index, side="right") - 1
        word, left = self.high[block] ^ np.uint64(flip), index - before[block]
        place = block * 64
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(word & np.uint64((1 << width) - 1))
            later = left >= ones
            left = left - ones * later
            word = word >> (later * np.uint64(width))
            place += width * later
        return place

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        index = np.asarray(index, np.int64)
        high = (self._place(index, self.ones) - index).astype(np.uint64) << np.uint64(self.bits)
        at = index * self.bits
        bytes_from = np.ndarray((len(self.low) - 7,), "<u8", self.low, strides=(1,))
        low = (bytes_from[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.bits) - 1)
        return high | low

    def successor(self, wanted: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Index of the first value in [first, last) that is not below `wanted`; `last` if there is none.

        The high part of `wanted` leads to the few values that share it, so
        hardly anything is left to search.
        """
        part = (wanted >> np.uint64(self.bits)).astype(np.int64)
        upto = self._place(part, self.zeros, (1 << 64) - 1) - part
        since = np.where(part > 0, self._place(np.maximum(part - 1, 0), self.zeros, (1 << 64) - 1) - part + 1, 0)
        low, high = np.clip(since, first, last), np.clip(upto, first, last)
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                return low
            middle = (low[open_] + high[open_]) // 2
            below = self[middle] < wanted[open_]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]

    def find(self, wanted: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where `wanted` lies in [first, last), and whether it is there."""
        place = self.successor(wanted, first, last)
        found = place < last
        found[found] = self[place[found]] == wanted[found]
        return place, found


class Quantised:
    """Numbers as one-byte codes: each stands for the mean of a range of values.

    Half of the ranges are equally frequent and half equally wide, so common
    values are exact or nearly so and rare ones never far off.
    """

    def __init__(self, values: np.ndarray):
        parts = np.linspace(0, 1, CODES // 2 + 1)[1:-1]
        edges = values
        if len(values):
            edges = np.unique(np.append(np.quantile(values, parts), values.min() + parts * np.ptp(values)))
        self.codes = np.searchsorted(edges, values, side="left").astype(np.uint8)
        count = np.maximum(1, np.bincount(self.codes, minlength=len(edges) + 1))
        self.book = np.bincount(self.codes, values, len(edges) + 1) / count

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return self.book[self.codes[index]]


class PairTrie:
    """Learned pairs (context, follower), sorted, with a number for each; lookups give that number."""

    def __init__(self, contexts: np.ndarray, followers: np.ndarray, numbers: np.ndarray):
        new = np.append(True, contexts[1:] != contexts[:-1]) if len(contexts) else np.zeros(0, bool)
        begins = np.flatnonzero(new)
        self.contexts = Monotone(contexts[begins], 1 << 64)
        self.pointers = Monotone(np.append(begins, len(contexts)), len(contexts) + 1)
        own = (np.cumsum(new) - 1).astype(np.uint64) << np.uint64(FOLLOWER_BITS)
        self.followers = Monotone(own | followers.astype(np.uint64), max(1, len(begins)) << FOLLOWER_BITS)
        self.numbers = Quantised(numbers)

    def lookup(self, contexts: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """The number of each pair, NaN for pairs that were not learned; equal contexts stand together."""
        parts = [self._lookup(contexts[at : at + STEP], followers[at : at + STEP]) for at in range(0, len(contexts), STEP)]
        return np.concatenate([np.zeros(0), *parts])

    def _lookup(self, contexts: np.ndarray, followers: np.ndarray) -> np.ndarray:
        out = np.full(len(contexts), np.nan)
        new = np.append(True, contexts[1:] != contexts[:-1])[: len(contexts)]
        asked = contexts[new]
        node, known = self.contexts.find(asked, np.zeros(len(asked), np.int64), np.full(len(asked), self.contexts.size))
        first, last = np.zeros((2, len(asked)), np.int64)
        first[known], last[known] = self.pointers[node[known]], self.pointers[node[known] + 1]
        group = np.cumsum(new) - 1
        rows = np.flatnonzero(known[group])
        group = group[rows]
        wanted = (node[group].astype(np.uint64) << np.uint64(FOLLOWER_BITS)) | followers[rows].astype(np.uint64)
        place, found = self.followers.find(wanted, first[group], last[group])
        out[rows[found]] = self.numbers[place[found]]
        return out
