"""Keyed bijection on [0, domain): a 32-bit Feistel network with cycle walking.

The block splits a 32-bit value into 16-bit halves L and R and applies nine
rounds (L, R) -> (R, L xor F(i, R)), where F(i, R) is the first two bytes of
SHA-256(key || i || R).  The block is repeated until the value falls below
the domain.  F depends only on (round, 16-bit half), so the whole round
function is a 9 x 65536 table computed once per key and shipped to the
executors as a broadcast variable; the walks then run vectorized in NumPy
inside an Arrow-batched pandas UDF, since the number of walks per value is
not bounded in advance.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ROUNDS = 9
HALF = 1 << 16


@functools.lru_cache(maxsize=8)
def round_table(key: bytes) -> np.ndarray:
    """F(i, r) for every round i and 16-bit half r, as a (9, 65536) uint32 array."""
    table = np.empty((ROUNDS, HALF), dtype=np.uint32)
    for i in range(ROUNDS):
        prefix = key + bytes([i])
        table[i] = [
            int.from_bytes(hashlib.sha256(prefix + r.to_bytes(2, "big")).digest()[:2], "big") for r in range(HALF)
        ]
    return table


def walk(values: np.ndarray, table: np.ndarray, domain: int, inverse: bool = False) -> np.ndarray:
    """Apply the block (or its inverse) to each value until it falls below ``domain``."""
    x = values.astype(np.int64)
    if ((x < 0) | (x >= domain)).any():
        raise ValueError(f"value outside the permutation domain [0, {domain})")
    out = x.copy()
    todo = np.arange(len(x))
    cur = x.copy()
    while len(todo):
        left = (cur >> 16) & 0xFFFF
        right = cur & 0xFFFF
        if not inverse:
            for i in range(ROUNDS):
                left, right = right, left ^ table[i, right].astype(np.int64)
        else:
            for i in range(ROUNDS - 1, -1, -1):
                left, right = right ^ table[i, left].astype(np.int64), left
        cur = (left << 16) | right
        done = cur < domain
        out[todo[done]] = cur[done]
        todo = todo[~done]
        cur = cur[~done]
    return out


def permutation(spark: SparkSession, key: bytes, domain: int, inverse: bool = False):
    """A pandas UDF mapping a bigint column through the keyed permutation (or back).

    NULL stays NULL; a value outside [0, domain) fails the job.
    """
    if not 1 <= domain <= 1 << 32:
        raise ValueError("domain must be between 1 and 2^32")
    shared = spark.sparkContext.broadcast(round_table(bytes(key)))

    @F.pandas_udf("bigint")
    def apply(values: pd.Series) -> pd.Series:
        mask = values.notna().to_numpy()
        out = np.zeros(len(values), dtype=np.int64)
        if mask.any():
            out[mask] = walk(values[mask].to_numpy(dtype=np.int64), shared.value, domain, inverse)
        return pd.Series(out).where(mask, None).astype("Int64")

    return apply


def permute(spark: SparkSession, col, key: bytes, domain: int, inverse: bool = False) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return permutation(spark, key, domain, inverse)(c)
