"""Each corpus operator on small tables made up for the test, against plain versions of the same rule."""

import gzip
import hashlib
import io
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from terrane.llm import (
    boosted_quality, chat, language_spans, main_text, mixing, near_duplicates, packing, queries, rule_ledger,
    vector_graph, warc,
)

DOCS = "doc_id long, text string, source string, doc struct<a: int>, digest string, n_chars long"
# Null and blank texts, repeated rows, a row without id, ties, and columns named like internal ones.
WORDS = [f"w{k}" for k in range(60)]
LONG = " ".join(WORDS)
ODD = [
    (1, LONG, "b", (1,), "x", 1), (2, LONG.upper(), "b", None, None, None), (3, LONG.replace("w30", "zz"), "a", (2,), "y", 2),
    (4, None, None, None, None, None), (5, " \n\t", "a", (3,), "", 3), (6, "one two", "a", (1,), "x", 7),
    (7, "One  two", None, (1,), "x", 8), (8, "é ß 漢字 ✓", "é", (1,), "x", 9), (8, "é ß 漢字 ✓", "é", (1,), "x", 9),
    (None, LONG, "b", (1,), "x", 1), (9, "a " * 30_000, "c", None, "x", 60_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for base in range(12):
        words = [f"b{base}x{k}" for k in range(80)]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(80)] = f"e{rng.random()}"
            texts.append(" ".join(copy))
    rows = [(k + 10, t) for k, t in enumerate(texts)]
    sets = {k: _sets(t) for k, t in rows}
    part = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    got = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == part
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_near_duplicates_of_odd_rows(docs, no_docs):
    got = near_duplicates.duplicate_groups(docs).collect()
    assert len(got) == len(ODD)
    groups = {r.doc_id: r.component_id for r in got}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, None: None}
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 9]
    assert near_duplicates.duplicate_groups(no_docs).count() == near_duplicates.one_per_group(no_docs).count() == 0


def test_chat_turns_come_back(spark):
    # Made-up turns that imitate markup, repeat a number or lack a value.
    texts = ["</s>[INST] ok [/INST]", r"<\s>[\INST] <\\/s>", "", None, "a\nb", "<s>user\n"]
    rows = [(1, k, role, t) for k, t in enumerate(texts) for role in ("assistant", "user")]
    rows += [(2, None, None, "x"), (2, 1, "assis\ntant", "y"), (None, 1, "user", "z")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    assert set(got) == {1, 2} and not got[1].rewrites
    assert [(t.role, t.text) for t in got[1].read] == [(r, t or "") for _, _, r, t in rows[:12]]
    assert [t.text for t in got[2].read] == ["y", "x"]
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_long_chats_are_located_as_from_full_prefixes():
    # Made-up chat of 41 turns, with a system turn first.
    turns = [("system", "be brief")] + [(("user", "assistant")[k % 2], f"text {k} </s>" * (k % 3)) for k in range(40)]

    def strict(some):
        assert not some or some[0][0] in ("system", "user")
        return "<bos>" + chat.turn_markup(some)

    numbered = lambda some: "".join(f"[{k}]{text}\n" for k, (_, text) in enumerate(some))
    for template in (chat.turn_markup, strict, numbered):
        output, places = chat.locate(turns, template, turn_local=True)
        assert output == template(turns) and chat.locate(turns, template) == (output, places)
        assert (output, places) == chat._compared(turns, template, len(turns))
        assert [end for *_, end in places] == [len(template(turns[: k + 1])) for k in range(len(turns))]
    hides_old = lambda some: "".join(f"{role}:{text if k > len(some) - 9 else ''};" for k, (role, text) in enumerate(some))
    assert chat.locate(turns, hides_old) == chat.locate(turns, hides_old, turn_local=True) == (hides_old(turns), None)
    for_a_while = lambda some: chat.turn_markup(some).replace("text", "TEXT" if 21 <= len(some) <= 30 else "text")
    assert chat.locate(turns, for_a_while) == (for_a_while(turns), None)


def test_chat_template_that_rewrites_history(spark):
    df = spark.createDataFrame([(1, k, "user", "x" * k) for k in range(3)], "conv_id long, turn int, role string, text string")
    last_only = lambda turns: f"{len(turns)}:" + turns[-1][1]
    row = chat.format_conversations(df, last_only).first()
    assert row.rewrites and row.turns is None and row.formatted == "3:xx"


def test_seats_go_to_highest_quotients(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0, "e": 1.5}
    for house in (0, 1, 7, 100, 1001):
        seats = Counter()
        for _ in range(house):
            seats[max(weights, key=lambda p: (weights[p] / (2 * seats[p] + 1), -ord(p)))] += 1
        parties = spark.createDataFrame([(p, w, house) for p, w in weights.items()], "p string, weight double, house long")
        assert {r.p: r.seats for r in mixing.apportion(parties, [], ["p"]).collect()} == {p: seats[p] for p in weights}


def test_mix_meets_targets(spark, docs, no_docs):
    rng = random.Random(1)
    rows = [(k, " ".join(["w"] * rng.randint(0, 300)), f"s{k % 5}") for k in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(df).collect()
    assert sorted(plan) == sorted(mixing.mix_plan(df.repartition(7)).collect())
    assert all(0 <= r.taken <= 2 * r["size"] for r in plan)
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK_WORDS
        assert own[0].target <= 2 * own[0].source_size
    copies = Counter()
    for r in mixing.mixed_documents(df).collect():
        copies[r.doc_id] += len(r.text.split())
    assert copies == Counter({r.doc_id: r.taken for r in plan if r.taken})
    assert mixing.mix_plan(docs).count() == len(ODD) and mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_plan(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0


def test_nearest_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(10, 24))
    data = np.round(centres[rng.integers(0, 10, 1500)] + rng.normal(size=(1500, 24)) * 0.7, 3)
    data[100:140] = data[100]
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    bad = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] + [1.0] * 23), (None, [1.0] * 24), (9020, [])]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = vector_graph.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 20, shard_vectors=600).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, best in found.items():
        scores = (data * data[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & {r.vec_id for r in best})
        assert [r.rank for r in best] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in best] == sorted((-r.score, r.vec_id) for r in best)
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in best)
    assert hits / (20 * len(found)) >= 0.9
    assert vector_graph.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
    assert vector_graph.nearest_neighbours(df.where("vec_id = 0"), df.where("vec_id = 0")).count() == 0


def test_rule_measurements(spark, docs, no_docs):
    import re

    rng = random.Random(1)
    texts = ["".join(rng.choice(["a ", "b ", "c\n", "é$ ", "\x0b", "\x85", "𝒳", "A\t", " "]) for _ in range(50)) for _ in range(500)]
    rows = list(enumerate([*texts, None, "", LONG * 3]))
    for r in rule_ledger.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text = rows[r.doc_id][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    ledger = rule_ledger.rule_ledger(docs)
    assert ledger.count() == len(ODD) and rule_ledger.rule_ledger(no_docs).count() == 0
    report = {r.rule: r for r in rule_ledger.ablation(ledger, "strict").collect()}
    assert report["few_words"].failing == ledger.where("n_words < 10").count()


def test_quality_forest_learns_and_scores_odd_rows(spark, docs, no_docs):
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choice(WORDS) if k % 2 else "same" for _ in range(rng.randint(20, 90)))) for k in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    forest = boosted_quality.train_quality(df, labels.where("doc_id < 400"))
    got = boosted_quality.quality_scores(df, forest).where("doc_id >= 400").collect()
    assert np.mean([(r.quality_score >= 0.7) == (r.doc_id % 2 == 1) for r in got]) > 0.95
    odd = boosted_quality.quality_scores(docs, forest)
    assert odd.columns == [*docs.columns, "quality_score"] and all(0 <= r.quality_score <= 1 for r in odd.collect())
    blank = boosted_quality.train_quality(no_docs, labels.limit(0))
    assert {r.quality_score for r in boosted_quality.quality_scores(docs, blank).collect()} == {0.5}


@pytest.mark.parametrize("spread", [0.1, 0.5])
def test_neighbours_are_found_when_lengths_differ(spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 48))
    vectors *= np.exp(spread * rng.normal(size=(3000, 1))) / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = np.arange(0, 3000, 20)
    found = {(q, v) for q, v, _ in vector_graph.ShardIndex(np.arange(3000), vectors).search(asked, vectors[asked], 20)}
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = {(q, v) for q, row in zip(asked.tolist(), np.argsort(-scores, axis=1)[:, :20].tolist()) for v in row}
    assert len(found & best) >= 0.9 * len(best)


def test_packed_tokens_rebuild_every_copy(spark, odd_root):
    """All pipeline stages on the odd tables; the last one's tokens give back every text it was given."""
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_root).cache()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_root).collect()
    codec = packing.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    copies = {}
    for r in sorted(packed, key=lambda r: r.piece):
        copies.setdefault((r.doc_id, r.copy), []).append(np.frombuffer(r.ids, "<u4"))
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
    texts = Counter((doc_id, codec.decode(np.concatenate(ids)[:-1].tolist())) for (doc_id, _), ids in copies.items())
    assert texts == Counter((r.doc_id, r.text or "") for r in docs.collect()) and len(texts) < len(copies)


def test_storage_schemes_that_only_spark_knows():
    assert warc.arrow_uri("s3a://bucket/a/s3a://b") == "s3://bucket/a/s3a://b"
    assert warc.arrow_uri("file:///a") == "file:///a"


def test_packing_round_trip(spark, docs, no_docs):
    codec = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {k: t for k, t, *_ in ODD if k is not None} | {20: " " * 1_200_000 + "b"}
    df = docs.select("doc_id", "text").union(spark.createDataFrame([(20, texts[20])], "doc_id long, text string"))
    got = packing.packed_pieces(df.where("doc_id is not null").distinct()).collect()
    for doc_id, text in texts.items():
        ids = np.array(codec.encode(text or "", add_special_tokens=False).ids + [0], "<u4") if doc_id != 20 else None
        own = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 2048 for r in own[1:])
        if ids is not None:
            assert sum(r.length for r in own) == len(ids)
            assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    assert packing.packed_pieces(docs).count() >= len(ODD) and packing.packed_pieces(no_docs).count() == 0


def test_full_pieces_are_packed_outside_groups(spark):
    df = spark.createDataFrame([(k, "a " * 3000 * k) for k in range(6)], "doc_id long, text string").repartition(3)
    got = packing.packed_pieces(df).collect()
    full, parts = [r for r in got if r.length == 2048], [r for r in got if r.length < 2048]
    assert len(parts) == len({r.doc_id for r in parts}) == 6 and len(full) == 1 + 2 + 4 + 5 + 7
    assert len({r.sequence_id for r in full}) == len(full) and {r.offset for r in full} == {0}
    assert not {r.sequence_id >> 32 for r in full} & {r.sequence_id >> 32 for r in parts}


def test_packing_is_tight():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 2049, 20_000), np.full(100, 1025), np.array([2048, 1]), np.full(999, 683), np.array([], int)):
        where, offset = packing.pack(lengths)
        sums = np.bincount(where, lengths) if len(lengths) else np.zeros(0)
        assert (sums <= 2048).all() and (np.bincount(where) > 0).all() if len(lengths) else len(where) == 0
        best = max(-(-lengths.sum() // 2048), (lengths > 1024).sum())
        assert len(sums) <= 1.01 * best + 1 or lengths[0] == 683 and len(sums) == 500


def test_languages_by_script_and_path(spark, docs, no_docs):
    english, german = "the and of that with from this have", "der und nicht mit eine ich werden durch"
    russian = "это как что для они был его так"
    rng = random.Random(3)
    say = lambda words, n: " ".join(rng.choice(words.split()) for _ in range(n))
    rows = [(say(w, 40), lang) for w, lang in ((english, "en"), (german, "de"), (russian, "ru")) for _ in range(30)]
    model = language_spans.train_languages(spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string"))
    assert model.languages == ("de", "en", "ru")
    mixed = say(english, 30) + ". " + say(german, 60)
    texts = [mixed, say(russian, 5), None, "", "12 !?", "İ" + say(english, 20)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.language for r in language_spans.document_languages(df, model).collect()}
    assert [got[k].lang_pred for k in range(6)] == ["de", "ru", "und", "und", "und", "en"]
    assert [s.lang for s in got[0].spans] == ["en", "de"] and got[0].spans[1].start == mixed.index(". ") + 2
    assert language_spans.document_languages(docs, model).count() == len(ODD)
    nothing = language_spans.train_languages(no_docs.withColumn("lang", F.lit("en")))
    assert {r.language.lang_pred for r in language_spans.document_languages(docs, nothing).collect()} == {"und"}


def test_languages_in_scripts_never_learned(spark):
    rows = [("the and of that with from", "en"), ("der und nicht mit eine ich", "de")] * 9
    texts = ["это как что для они", "的是不了人我在有", "the and это как что для они", "the and of that with это", "the and of that"]
    df = spark.createDataFrame([(*row, -1) for row in rows] + [(t, None, k) for k, t in enumerate(texts)], "text string, lang string, doc_id long")
    model = language_spans.train_languages(df)
    named = language_spans.document_languages(df.where("doc_id >= 0"), model)
    got = [r.language for r in named.orderBy("doc_id").collect()]
    assert [r.lang_pred for r in got] == ["de", "de", "en", "en", "en"]
    assert [r.score for r in got] == [0, 0, pytest.approx(6 / 21), pytest.approx(16 / 19), 1]
    assert [r.in_scripts for r in got] == [r.score for r in got]
    assert [s.lang for s in got[3].spans] == ["en", "und"]
    kept = corpus_pipeline.known_languages(spark, df, "").where("doc_id >= 0")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4]


def test_best_paths_equal_full_search():
    rng = np.random.default_rng(5)
    scores = [rng.normal(size=(n, 3)).astype(np.float32) * 4 for n in (0, 1, 5, 7, 7)]
    for own, path in zip(scores, language_spans.best_paths(scores, 3.0)):
        value = lambda p: sum(own[k, s] for k, s in enumerate(p)) - 3.0 * sum(a != b for a, b in zip(p, p[1:]))
        every = np.array(np.meshgrid(*[range(3)] * len(own))).T.reshape(-1, len(own)) if len(own) else [[]]
        assert value(path) == pytest.approx(max(map(value, every)), abs=1e-4)


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 600
    rows = [(1, "http://a/\nb", page), (5, None, page), (3, "u", page), (2, "u", "small"), (4, "u", "small"), (6, "u", None), (7, "u", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    streams, folder = warc.archive_pages(df)
    got = {r.page_id: r for r in warc.read_archives(*warc.normalise_archives(streams, folder)).collect()}
    for page_id, _, html in rows:
        data, r = (html or "").encode(), got[page_id]
        revisit = page_id in (1, 3)
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == data
    none, place = warc.archive_pages(df.limit(0))
    assert warc.read_archives(*warc.normalise_archives(none, place)).count() == 0


def test_normalised_members_open_alone():
    data = [warc.record(k, f"http://x/{k}", os.urandom(50), None) for k in range(5)]
    target = io.BytesIO()
    index = warc.normalise(io.BytesIO(gzip.compress(b"".join(data))), target)
    for entry, original in zip(index, data):
        member = target.getvalue()[entry["offset"] : entry["offset"] + entry["length"]]
        assert gzip.decompress(member).endswith(original[-60:])
    with pytest.raises(ValueError, match="is cut"):
        warc.normalise(io.BytesIO(gzip.compress(b"".join(data)[:-30])), io.BytesIO())


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain text", "plain text"), ("<main><p>a&nbsp;b &lt;c&gt; <i>d</i>e</main><p cla", "a b <c> de"),
    ("<nav>menu</nav><article><h1>T</h1><p><b>x<br>y<p>z.</article><footer>f</footer>", "T x y z."),
    ("<header><h1>Site</h1></header><div class='cookie-notice'>ok?</div><div><p>" + "word " * 60 + "<p>Short.</div>"
     "<div id=sidebar>side</div><section class=comments><article>nice</article></section>", "word " * 60 + "Short."),
    ("<script>var t='</p>'</script><article><p>a</p><div class='ad'>buy</div><form>mail</form><p>b</p></article>", "a b"),
    ("<div id='content' class='has-sidebar'><p>" + "word " * 60 + "</p><div class='sidebar'>side</div></div>", ("word " * 60).strip()),
    ("<div class='sidebar-right'><h1>T</h1><p>" + "word " * 60 + "<p>b<div class='comments'>" + "no " * 90 + "</div></div>", "T " + "word " * 60 + "b"),
    ("<div class='ad'>" + "buy " * 60 + "</div><article class='post category-social'><h1>T</h1><p>a</article>", "T a"),
    ("<div class='sidebar-left'><main><p>a</main></div><div class='comments'><article>" + "no " * 90 + "</article></div>", "a"),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("part", [
    "<h2 id='search'>Search</h2>", "<h2 id='related-work' class='related'>Search</h2>", "<section id='search'><p>Search</p></section>",
    "<section id='related-work'><h3>Search</h3></section>", "<table id='ad-spend-by-year'><tr><td>Search</td></tr></table>",
])
def test_ids_name_topics_inside_an_article(part):
    page = f"<article><p>a</p>{part}<div class='sidebar'>no</div><section id='comments'>no</section><p>b</p></article>"
    assert main_text.main_text(page) == "a Search b"


@pytest.mark.parametrize("piece", ["<a ", "<!--", "<?", "</", "<a b='", "&#"])
def test_malformed_pages_take_linear_time(piece):
    begun = time.process_time()
    text = main_text.main_text("<article><p>" + "word " * 99 + "</p></article>" + piece * (1_000_000 // len(piece)))
    assert text.split()[:99] == ["word"] * 99 and time.process_time() - begun < 3


def test_main_text_keeps_nested_parts():
    long, items = "<p>" + "word " * 120 + "</p>", [f"i{k}" for k in range(12)]
    for outer, inner in (("ul", "li"), ("table", "tr"), ("blockquote", "p"), ("section", "div")):
        nested = f"<{outer}>" + "".join(f"<{inner}>{item}</{inner}>" for item in items) + f"</{outer}>"
        page = f"<div>{'<p>Site</p>' * 5}</div><div>{long}{nested}<div>{long}</div></div>"
        assert main_text.main_text(page).split()[-252:] == ["word"] * 120 + items + ["word"] * 120


def test_main_text_outside_a_small_article():
    long = "<p>" + "word " * 120 + "</p>"
    page = f"<div>{long * 3}</div><div><article><p>Read this too</p></article></div>"
    assert main_text.main_text(page).split()[:360] == ["word"] * 360
    assert main_text.main_text(f"<p>Site</p><article><h1>T</h1>{long}</article><p>End</p>").split() == ["T"] + ["word"] * 120


def test_whole_table_queries_on_odd_rows(spark, odd_root):
    for query in (queries.page_main_text, queries.document_quality, queries.document_language, queries.quality_rules):
        table = "pages" if query is queries.page_main_text else "documents"
        assert query(spark, odd_root).count() == spark.read.parquet(f"{odd_root}/{table}.parquet").count()
