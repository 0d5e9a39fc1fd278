"""Periodic runs, text probabilities and spelling groups against plain versions of the same rules."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrane.llm import ngram_trie, periodic_runs, spelling, text_probability

DOCS = "doc_id long, text string, runs string, word long, row long"
# Made-up rows: null and blank texts, copies, a null id, other scripts, one word over and over.
ODD = [
    (1, "one two one two one two one two one two one two", "x", 1, 1), (2, None, None, None, None), (3, " \n\t", "x", 1, 1),
    (4, "ä b ä b", "x", 2, 2), (4, "ä b ä b", "x", 2, 2), (None, "漢字 ✓ the The THE", "x", 3, 3), (5, "a " * 30_000, "x", 1, 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, DOCS)


def plain_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(shortest, 2 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(7)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3) if len(words) > 4 else 0):
            first = rng.randrange(len(words) - 1)
            period = rng.randint(1, max(1, (len(words) - first) // 2))
            for k in range(first, rng.randint(first, len(words))):
                words[k] = words[first + (k - first) % period]
        assert periodic_runs.find_runs(np.array(words, np.int64)) == plain_runs(words), words


def test_runs_of_odd_rows(spark, docs):
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, [(0, 12, 2)], "one two"), (2, [], ""), (3, [], ""), (4, [], "ä b ä b"), (4, [], "ä b ä b"),
        (None, [], "漢字 ✓ the The THE"), (5, [(0, 30_000, 1)], "a")], key=str)
    assert periodic_runs.periodic_runs(spark.createDataFrame([], DOCS)).collect() == []


def test_coded_sequences_give_every_value_and_successor():
    rng = np.random.default_rng(3)
    for size, universe in ((0, 10), (1, 1), (300, 40), (5000, 1 << 62)):
        values = np.sort(rng.integers(0, universe, size))
        coded = ngram_trie.Monotone(values, universe)
        assert (coded[np.arange(size)] == values.astype(np.uint64)).all()
        asked = rng.integers(0, universe, 400)
        first, last = np.sort(rng.integers(0, size + 1, (2, 400)), axis=0)
        want = [f + np.searchsorted(values[f:l], a) for a, f, l in zip(asked, first, last)]
        assert (coded.successor(asked.astype(np.uint64), first, last) == want).all()


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def plain_scores(rows, learned):
    """Per row: tokens, known tokens, and the scores from single words and from pairs."""
    words, pairs, after = Counter(), Counter(), Counter()
    for (_, text, *_), train in zip(rows, learned):
        if train:
            words.update(tokens(text))
            pairs.update(zip([None] + tokens(text), tokens(text)))
    for before, _ in pairs:
        after[before] += 1
    room = math.log10(sum(words.values()) + len(words) + 1)
    out = []
    for doc_id, text, *_ in rows:
        base = score = 0.0
        for before, word in zip([None] + tokens(text), tokens(text)):
            alone = math.log10(words[word] + 1) - room
            base += alone
            if pairs[before, word]:
                score += math.log10((pairs[before, word] - 0.75) / words[before])
            else:
                score += alone + (math.log10(0.75 * after[before] / words[before]) if words[before] else 0)
        out.append((doc_id, len(tokens(text)), sum(words[w] > 0 for w in tokens(text)), base, score))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_words", [text_probability.SHARD_WORDS, 400])
def test_scores_equal_plain_counts_however_the_words_are_spread(spark, scratch, shard_words):
    rng = random.Random(5)
    rows = [(k, " ".join(rng.choice(["the", "of", "a", f"w{rng.randrange(200)}"]) for _ in range(60)), "x", 1, 1) for k in range(60)]
    rows += [r for r in ODD if r[0] != 5]
    docs = spark.createDataFrame(rows, DOCS)
    found = text_probability.text_probabilities(docs, F.col("doc_id") % 3 > 0, scratch, shard_words)
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in found.collect()), key=str)
    want = plain_scores(rows, [r[0] is not None and r[0] % 3 > 0 for r in rows])
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want], rel=0.02)


def test_long_texts_are_dealt_in_slices_and_scored_whole(spark, scratch):
    rng = random.Random(7)
    rows = [(k, " ".join(rng.choices([f"w{n}" for n in range(300)], k=40_000)), "x", 1, 1) for k in range(24)]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    texts = docs.select("doc_id", "text", (F.col("doc_id") % 3 > 0).alias("learned"))
    blocks = texts.mapInPandas(text_probability._dealt(1, {}), text_probability.BLOCKS)
    sizes = [r[0] for r in blocks.select(F.length("followers") / 4).collect()]
    longest = max(len(r[1]) for r in rows)
    assert len(sizes) > 1 and max(sizes) * 2 <= text_probability.SLICE_CHARS + longest
    found = text_probability.text_probabilities(docs, F.col("doc_id") % 3 > 0, scratch)
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in found.collect()), key=str)
    want = plain_scores(rows, [r[0] % 3 > 0 for r in rows])
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want], rel=0.02)


def test_looking_up_many_pairs_takes_little_memory_beside_the_result():
    contexts, followers = np.repeat(np.arange(1000, dtype=np.uint64) << np.uint64(50), 1000), np.tile(np.arange(1000, dtype=np.uint32), 1000)
    trie = ngram_trie.PairTrie(contexts, followers, followers % 7 / 7)
    tracemalloc.start()
    found = trie.lookup(contexts, followers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == pytest.approx(followers % 7 / 7) and peak < 8 * found.nbytes


def test_scores_without_rows_or_without_learned_rows(spark, docs, scratch):
    assert text_probability.text_probabilities(spark.createDataFrame([], DOCS), F.lit(True), f"{scratch}/a").collect() == []
    found = text_probability.text_probabilities(docs, F.lit(None).cast("boolean"), f"{scratch}/b").collect()
    assert len(found) == len(ODD) and all(r.train_tokens == 0 and r.score == r.base_score == 0 for r in found)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_spelling_groups_equal_all_pairs(spark, scratch):
    rng = random.Random(2)
    words = {"".join(rng.choice("abcdéß") for _ in range(6)) for _ in range(150)}
    for word in list(words):
        k = rng.randrange(6)
        words |= {word[:k] + word[k + 1:], word[:k] + rng.choice("xyzÿ") + word[k:], word[:k] + "q" + word[k + 1:]}
    counts = {w: 5 ** rng.randint(0, 5) + rng.randint(0, 1) for w in sorted(words)}
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 9, "x")], "word string, n long, form string")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(frame, scratch).collect()}
    vocabulary = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in vocabulary if one_edit(w, o)] for w in vocabulary}
    best = {w: min(near[w], key=lambda o: (-vocabulary[o], o), default=None) for w in vocabulary}
    form = {w: b if b and vocabulary[b] >= 5 * vocabulary[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert got == {w: (form[w], root(w), n, len(near[w]), vocabulary.get(form[w])) for w, n in vocabulary.items()}


def test_words_are_counted_in_lower_case(spark, docs, scratch):
    texts = spark.createDataFrame([("Café-café CAFÉ x2y",), (None,), ("",)], "text string")
    assert {r.word: r.n for r in spelling.word_counts(texts).collect()} == {"café": 2, "cafÉ": 1, "x": 1, "y": 1}
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(empty, scratch).collect() == []
