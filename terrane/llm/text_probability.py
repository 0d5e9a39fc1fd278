"""How probable each document is to a language model of word pairs learned from the corpus.

The probability of a word after another is its discounted share of what
followed there in the learned documents; a word that never followed gets what
the discounts left, times its overall share.  The logarithms of these factors
add up, so no place needs all counts: words are dealt by the word before them
to shards, each shard learns its part of the model as a trie and scores every
document's words against it, and only small sums per document leave.  Words
new to their context take a second trip, to the counts of single words.

A very frequent word's followers are spread over several shards.  Which words
are spread is read from a sample of documents; it changes where the work is
done, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from terrane.llm.ngram_trie import PairTrie
from terrane.llm.tables import written
from terrane.llm.words import mix, raw_bytes, word_hashes, word_spans

# What every learned pair gives up for words that never followed there.
DISCOUNT = 0.75
# The end of a text is a token of its own and also comes before the first word.
END = np.uint64(0x5E0F7E87A1D3C2B5)
# Words that a shard holds, about; and documents of the sample that finds frequent words.
SHARD_WORDS, SAMPLE_DOCS = 3_000_000, 20_000
# Characters of the documents that are dealt at a time, about: a task holds the words of no more than these.
SLICE_CHARS = 1 << 21
LOW = np.uint64(0xFFFFFFFF)
# A null id, and an id that another shard gets.
NO_ID, NOT_SENT = -(1 << 63), 1 - (1 << 63)

BLOCKS = StructType([StructField("shard", IntegerType()), StructField("row", LongType())] + [
    StructField(c, BinaryType()) for c in ("rows", "ids", "learned", "contexts", "spread", "lengths", "followers", "docs", "times", "rest")
])
SUMS = StructType(
    [StructField(c, LongType()) for c in ("row", "doc_id", "word", "n", "n_new", "n_known", "n_followers")]
    + [StructField(c, DoubleType()) for c in ("base", "score")]
)


def _tokens(text: str | None) -> np.ndarray:
    raw = raw_bytes(text, lower=True)
    return np.append(word_hashes(raw, *word_spans(raw)), END)


def _frequent_words(docs: DataFrame, n_docs: int, shard_words: int) -> tuple[int, dict[int, int]]:
    """How many shards the corpus needs, and over how many of them to spread each very frequent word."""
    sample = docs.select("text")
    if n_docs > SAMPLE_DOCS:
        sample = sample.sample(SAMPLE_DOCS / n_docs, seed=1)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words, n = np.unique(np.concatenate([_tokens(t) for t in frame["text"]]), return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n, "docs": len(frame) * (words == END)})

    counted = sample.mapInPandas(count, StructType([StructField(c, LongType()) for c in ("word", "n", "docs")]))
    counted = counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    total = counted.agg(F.sum("n"), F.sum("docs")).first()
    if not total[1]:
        return 1, {}
    grow = n_docs / total[1]
    often = counted.where(F.col("n") * grow > shard_words // 4).where("n >= 5").select("word", "n").collect()
    shards = int(total[0] * grow / shard_words) + 8
    return shards, {r.word: min(shards, 1 + int(r.n * grow * 4 / shard_words)) for r in often}


def _dealt(shards: int, spread: dict[int, int]):
    """The words of a batch of documents as one row of packed arrays per shard."""
    words = np.array(sorted(spread), np.int64).view(np.uint64)
    words, parts = np.sort(words), np.array([spread[int(w)] for w in np.sort(words).view(np.int64)], np.uint64)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for frame in frames:
            # Every document counts some characters more, so a slice has at most 2**14 of them.
            ends = np.cumsum([len(t or "") + (SLICE_CHARS >> 14) for t in frame["text"]])
            for _, part in frame.groupby(ends // SLICE_CHARS):
                yield pd.DataFrame(list(blocks(part, row)), columns=BLOCKS.names)
                row += len(part)

    def blocks(frame: pd.DataFrame, row: int) -> Iterator[tuple]:
        texts = [_tokens(t) for t in frame["text"]]
        ids = np.array([NO_ID if pd.isna(i) else int(i) for i in frame["doc_id"]], np.int64)
        learned = frame["learned"].to_numpy(bool)
        doc = np.repeat(np.arange(len(texts), dtype=np.uint16), [len(t) for t in texts])
        follower = np.concatenate(texts)
        context = np.concatenate([np.append(END, t[:-1]) for t in texts])
        # Equal pairs of a document come to stand together and are sent once, with their number.
        order = np.argsort((context & ~np.uint64(0xFFFFFF)) | (follower & np.uint64(0xFFFFFF)), kind="stable")
        context, follower, doc = context[order], follower[order], doc[order]
        new = np.append(True, (context[1:] != context[:-1]) | (follower[1:] != follower[:-1]) | (doc[1:] != doc[:-1]))
        begins = np.flatnonzero(new)
        times = np.diff(np.append(begins, len(context))).astype(np.uint32)
        context, follower, doc = context[begins], follower[begins], doc[begins]
        often, route = np.zeros(len(context), bool), mix(context)
        if len(words):
            place = np.minimum(np.searchsorted(words, context), len(words) - 1)
            often = words[place] == context
            route = np.where(often, route + mix(follower) % parts[place], route)
        shard = (route % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        for number, k in enumerate(np.flatnonzero(np.diff(cuts))):
            mine = order[cuts[k] : cuts[k + 1]]
            # The first shard gets all documents with their ids, the others just those with words there.
            here = np.full(len(ids), number == 0)
            here[doc[mine]] = True
            rows, own, other = np.flatnonzero(here), context[mine], follower[mine]
            runs = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            # Only documents that are not learned hold pairs the model may not know.
            unsure = ~learned[doc[mine]]
            yield (
                int(k), row, rows.astype(np.uint16).tobytes(), ids.tobytes() if number == 0 else b"", learned[rows].tobytes(), own[runs].tobytes(), often[mine][runs].tobytes(),
                np.diff(np.append(runs, len(own))).astype(np.uint32).tobytes(), (other & LOW).astype(np.uint32).tobytes(),
                (np.cumsum(here) - 1)[doc[mine]].astype(np.uint16).tobytes(), times[mine].tobytes(),
                (other[unsure] >> np.uint64(32)).astype(np.uint32).tobytes(),
            )

    return deal


def _table(**columns: np.ndarray) -> pa.Table:
    """Rows of SUMS; columns that are not given are null."""
    size = len(next(iter(columns.values())))
    kinds = {f.name: pa.float64() if f.dataType == DoubleType() else pa.int64() for f in SUMS}
    return pa.table({c: pa.array(columns[c], kind) if c in columns else pa.nulls(size, kind) for c, kind in kinds.items()})


def _score_shard(blocks: pa.Table) -> pa.Table:
    """Learn one shard's pairs and score all its words: sums per document, new words, and word counts."""
    def joined(column: str, kind) -> np.ndarray:
        return np.concatenate([np.frombuffer(b.as_buffer(), kind) for b in blocks[column]])

    def sizes(column: str, width: int) -> np.ndarray:
        return pc.binary_length(blocks[column]).to_numpy() // width

    begins = np.cumsum(sizes("rows", 2)) - sizes("rows", 2)
    rows = joined("rows", np.uint16) + np.repeat(blocks["row"].to_numpy(), sizes("rows", 2))
    learned = joined("learned", bool)
    lengths = joined("lengths", np.uint32)
    context, often = np.repeat(joined("contexts", np.uint64), lengths), np.repeat(joined("spread", bool), lengths)
    follower, times = joined("followers", np.uint32), joined("times", np.uint32)
    doc = joined("docs", np.uint16) + np.repeat(begins.astype(np.int32), sizes("docs", 2))
    rest = np.zeros(len(doc), np.uint32)
    rest[~learned[doc]] = joined("rest", np.uint32)

    order = np.argsort(follower, kind="stable")
    order = order[np.argsort(context[order], kind="stable")]
    context, follower, times, doc = context[order], follower[order], times[order], doc[order]
    new_context = np.append(True, context[1:] != context[:-1])
    new_pair = new_context | np.append(True, follower[1:] != follower[:-1])
    # From here on, arrays hold an element per pair or per context; `pair` leads to them from each word.
    pairs, pair = np.flatnonzero(new_pair), np.cumsum(new_pair, dtype=np.int32) - 1
    node = np.cumsum(new_context[pairs], dtype=np.int32) - 1
    words, often, rest = context[new_context], often[order][pairs], rest[order][pairs]
    del order
    context, follower = context[pairs], follower[pairs]
    counts = np.bincount(pair, times * learned[doc])
    totals, followers = np.bincount(node, counts), np.bincount(node, counts > 0)

    seen = counts > 0
    term = PairTrie(context[seen], follower[seen], np.log10(counts[seen] - DISCOUNT)).lookup(context, follower)
    missing, known = np.isnan(term), totals[node] > 0
    # A spread word's totals lie in several shards; its terms are added when they are known.
    own = known & ~often
    term[missing] = 0.0
    term[own] -= np.log10(totals[node[own]])
    term[own & missing] += np.log10(DISCOUNT * followers[node[own & missing]])
    base = np.where(often, 0.0, np.log10(totals[node] + 1))

    def per_row(numbers: np.ndarray) -> np.ndarray:
        return np.bincount(doc, times * numbers[pair], len(rows))

    ids = [np.frombuffer(b.as_buffer(), np.int64) for b in blocks["ids"]]
    ids = np.concatenate([i if len(i) else np.full(n, NOT_SENT) for i, n in zip(ids, sizes("rows", 2))])
    sums = _table(
        row=rows, doc_id=pa.array(ids, mask=ids == NOT_SENT), n=np.bincount(doc, times, len(rows)).astype(np.int64),
        n_known=per_row(own).astype(np.int64), base=per_row(base), score=per_row(term),
    )
    counted = _table(word=words.view(np.int64), n=totals.astype(np.int64), n_followers=followers.astype(np.int64))
    lost = np.flatnonzero(missing[pair])
    full = (rest.astype(np.uint64) << np.uint64(32)) | follower
    unknown = _table(row=rows[doc[lost]], word=full[pair[lost]].view(np.int64), n_new=times[lost])
    late = np.flatnonzero(often[pair])
    each, which = np.unique(doc[late].astype(np.int64) * len(words) + node[pair[late]], return_inverse=True)
    later = _table(
        row=rows[each // len(words)], word=words[each % len(words)].view(np.int64), n_followers=np.full(len(each), -1),
        n=np.bincount(which, times[late], len(each)).astype(np.int64),
        n_new=np.bincount(which, times[late] * missing[pair[late]], len(each)).astype(np.int64),
    )
    return pa.concat_tables([sums, counted, unknown, later])


def text_probabilities(docs: DataFrame, learned: Column, folder: str, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The log10 probability of every document to a model learned from the rows where `learned` holds.

    A text is its words (separated by ASCII white space, A-Z in lower case)
    and one end token; a null text is just its end.  Returns, per row: doc_id,
    n_tokens, n_known (tokens that occur in the learned texts), train_tokens,
    base_score (from counts of single words plus one) and score (from pairs).
    Repeated rows and null ids get a row each; an empty table gives none; a
    corpus without learned rows gives finite scores.  `folder` takes
    intermediate tables; `shard_words` bounds a task's work, not the result.
    """
    texts = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    shards, spread = _frequent_words(texts, texts.count(), shard_words)
    blocks = texts.mapInPandas(_dealt(shards, spread), BLOCKS)
    found = written(blocks.repartition(shards, "shard").groupBy("shard").applyInArrow(_score_shard, SUMS), f"{folder}/sums")

    counts = found.where("row IS NULL").groupBy("word").agg(F.sum("n").alias("total"), F.sum("n_followers").alias("kinds"))
    counts = written(counts, f"{folder}/words")
    size = counts.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("train_tokens"), F.count_if(F.col("total") > 0).alias("vocabulary"))
    per_row = ["n", "n_known", "n_lost", "base", "score"]
    direct = found.where("row IS NOT NULL AND word IS NULL").select(
        "row", "doc_id", "n", "n_known", F.lit(0).cast("long").alias("n_lost"), "base", "score")
    total, count = F.coalesce("total", F.lit(0)), F.col("n")
    looked_up = found.where("row IS NOT NULL AND word IS NOT NULL").join(counts, "word", "left")
    is_context = F.coalesce(F.col("n_followers") == -1, F.lit(False))
    left_over = F.when(total > 0, F.col("n_new") * F.log10(DISCOUNT * F.col("kinds")) - count * F.log10(total)).otherwise(0.0)
    indirect = looked_up.select(
        "row", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n"),
        F.when(is_context & (total > 0), count).otherwise(0).alias("n_known"), F.when(is_context, 0).otherwise(F.col("n_new")).alias("n_lost"),
        F.when(is_context, count * F.log10(total + 1)).otherwise(0.0).alias("base"),
        F.when(is_context, left_over).otherwise(F.col("n_new") * F.log10(total + 1)).alias("score"),
    )
    sums = direct.unionByName(indirect).groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in per_row])
    room = F.log10(F.col("train_tokens") + F.col("vocabulary") + 1)
    return sums.crossJoin(size).select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), F.col("n").alias("n_tokens"), "n_known", "train_tokens",
        (F.col("base") - F.col("n") * room).alias("base_score"), (F.col("score") - F.col("n_lost") * room).alias("score"),
    )
