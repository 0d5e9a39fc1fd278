"""Pack tokenized documents into training sequences of a fixed length.

Lengths above an eighth of a sequence are sorted, split into groups of equal
cardinality and rounded up to the largest of their group, which leaves few
sizes.  Configurations of those sizes are built one after another, each the
fullest that starts with the largest size left, and used as often as the
counts allow.  The actual documents then take the places of their sizes, and
the small ones go where they fit best.  Pieces of long documents that fill a
sequence are not packed with others, so each document adds one length at most.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from terrane.llm.tables import written
from terrane.session import run_dir

CAPACITY = 2048
SIZES = 512
# Documents packed together in one task; more groups than that leave a few
# part-filled sequences each.
GROUP_DOCUMENTS = 50_000
END_OF_DOCUMENT = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
PIECES = "doc_id long, copy long, piece int, start long, length long, ids binary"
PACKED = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@lru_cache(1)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks `ranks_file` lists; special token strings are ordinary text."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, codec: tiktoken.Encoding) -> np.ndarray:
    """The text's ids.  Runs of white space too long for the codec's pattern engine are split off first."""
    try:
        return codec.encode_to_numpy(text)
    except ValueError:
        parts = [codec.encode_to_numpy(m.group()) for m in regex.finditer(SPLIT, text)]
        return np.concatenate(parts)


def _pieces(frames: Iterator[pd.DataFrame], ranks_file: str, capacity: int) -> Iterator[pd.DataFrame]:
    codec = encoding(ranks_file)
    names = ["doc_id", "copy", "piece", "start", "length", "ids"]
    copy = TaskContext.get().partitionId() << 40
    for frame in frames:
        rows, held = [], 0
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            ids = np.append(token_ids(text or "", codec), END_OF_DOCUMENT).astype("<u4")
            edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            rows += [
                (doc_id, copy, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:]))
            ]
            copy += 1
            held += len(ids)
            if held > 2_000_000:
                yield pd.DataFrame(rows, columns=names)
                rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, followed by id 0, in pieces of at most `capacity`.

    Takes columns doc_id and text; a null text is empty.  Only documents
    longer than `capacity` are cut; their first piece takes the odd length.
    Returns doc_id, copy (a number of each row's own), piece, start, length
    and ids (little-endian unsigned 32-bit numbers).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(partial(_pieces, ranks_file=ranks_file, capacity=capacity), PIECES)


def _fullest(sizes: list[int], counts: list[int], first: int, capacity: int) -> dict[int, int]:
    """The multiset of sizes, with `first` in it, that fills a sequence best; larger sizes are preferred."""
    room = capacity - sizes[first]
    within, reached, steps = (1 << room + 1) - 1, 1, []
    for k in range(first, len(sizes)):
        for _ in range(min(counts[k] - (k == first), room // sizes[k])):
            steps.append((k, reached))
            reached |= reached << sizes[k] & within
        if reached >> room:
            break
    total = reached.bit_length() - 1
    used = defaultdict(int, {first: 1})
    for k, before in reversed(steps):
        if not before >> total & 1:
            used[k] += 1
            total -= sizes[k]
    return used


def pack(lengths: np.ndarray, capacity: int = CAPACITY, most_sizes: int = SIZES) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length; no length exceeds `capacity`."""
    order = np.argsort(-lengths, kind="stable")
    large = order[lengths[order] > capacity // 8]
    by_size = defaultdict(list)
    for group in np.array_split(large, max(1, min(most_sizes, len(large)))):
        if len(group):
            by_size[int(lengths[group[0]])] += group.tolist()
    sizes = sorted(by_size, reverse=True)
    items = [by_size[s][::-1] for s in sizes]
    counts = [len(x) for x in items]
    sequences: list[list[int]] = []
    for first in range(len(sizes)):
        while counts[first]:
            used = _fullest(sizes, counts, first, capacity)
            for _ in range(min(counts[k] // n for k, n in used.items())):
                sequences.append([items[k].pop() for k, n in used.items() for _ in range(n)])
            counts = [len(x) for x in items]

    room = defaultdict(list)
    for number, members in enumerate(sequences):
        room[capacity - int(lengths[members].sum())].append(number)
    open_rooms = sum(1 << r for r in room)
    for item in order[len(large):].tolist():
        length = int(lengths[item])
        fitting = open_rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = room[free].pop()
            if not room[free]:
                open_rooms ^= 1 << free
        else:
            free, number = capacity, len(sequences)
            sequences.append([])
        sequences[number].append(item)
        room[free - length].append(number)
        open_rooms |= 1 << free - length

    where, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for number, members in enumerate(sequences):
        where[members] = number
        offset[members] = np.cumsum(lengths[members]) - lengths[members]
    return where, offset


def packed_pieces(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of at most `capacity` tokens.

    `ranks_file` defaults to byte_bpe_50k.tiktoken in the folder that the
    environment names in TOKENIZER_DIR.  Returns per piece doc_id, piece,
    start, length, ids_crc32, sequence_id and offset.  Sequences are gapless
    from offset 0.  An empty text is one piece that holds only id 0; rows that
    repeat a doc_id are packed as rows of their own.  `with_ids` adds the ids
    themselves and copy, a number that tells such rows apart.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, ranks_file, capacity).withColumn("ids_crc32", F.crc32("ids"))
    tokens = written(pieces if with_ids else pieces.drop("ids"), f"{run_dir(docs.sparkSession, 'packing')}/pieces")
    pieces = tokens.drop("ids")
    full, parts = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    groups = -(-parts.count() // GROUP_DOCUMENTS) or 1

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        where, offset = pack(frame["length"].to_numpy(np.int64), capacity)
        first = int(frame["pack_group"].iloc[0]) << 32
        return frame.assign(sequence_id=first + where, offset=offset).drop(columns="pack_group")

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    together = parts.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(packed, PACKED)
    # Their numbers follow those of all groups.
    number = F.monotonically_increasing_id() + F.lit(groups << 32)
    placed = together.unionByName(full.withColumns({"sequence_id": number, "offset": F.lit(0).cast("long")}))
    if not with_ids:
        return placed.drop("copy")
    return placed.join(tokens.select("copy", "piece", "ids"), ["copy", "piece"]).select(*placed.columns, "ids")
