"""Each operator applied to a whole table: functions of a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from terrane.llm.boosted_quality import KEEP_SCORE, quality_scores, train_quality
from terrane.llm.chat import format_conversations, read_back
from terrane.llm.language_spans import document_languages, train_languages
from terrane.llm.main_text import page_texts
from terrane.llm.mixing import mix_plan
from terrane.llm.near_duplicates import duplicate_groups
from terrane.llm.packing import packed_pieces
from terrane.llm.rule_ledger import failed, rule_ledger
from terrane.llm.tables import table
from terrane.llm.text_probability import text_probabilities
from terrane.llm.vector_graph import nearest_neighbours
from terrane.llm.warc import archive_pages, normalise_archives, read_archives
from terrane.session import run_dir


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one to keep."""
    return duplicate_groups(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes, with sources weighing 5, 2 and 1 in turn."""
    plan = mix_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    return packed_pieces(table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, and whether it passes the basic and the strict quality policy."""
    ledger = rule_ledger(table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed("base").alias("base_failed"), (~failed("base") & ~failed("strict")).alias("kept"), "failures",
    )


def _remainder(parts: int) -> Column:
    """A fixed part number for each document, so that some documents are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of three quarters of them."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    forest = train_quality(docs, labels.where(_remainder(4) != 2))
    return quality_scores(docs.select("doc_id", "text"), forest).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents")
    model = train_languages(docs.where(_remainder(3) != 1))
    return document_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "language.lang_pred", "language.score"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page after a round trip through web archives, with equal pages stored once."""
    streams, place = archive_pages(table(spark, folder, "pages"))
    return read_archives(*normalise_archives(streams, place)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# A made-up conversation whose texts look like the markup of a chat template.
MARKUP_CONVERSATION = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]")]


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation in chat markup, with digests of its turns and of the assistant's texts read back from it."""
    columns = ["conv_id", "turn", "role", "text"]
    turns = table(spark, folder, "conversations").select(columns)
    turns = turns.union(spark.createDataFrame(MARKUP_CONVERSATION, "conv_id long, turn long, role string, text string"))
    back = read_back(format_conversations(turns))
    every = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("read", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return back.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(F.encode(every, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(F.encode(loss, "UTF-8"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "rewrites",
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a language model learned from six sevenths of them."""
    docs = table(spark, folder, "documents")
    scored = text_probabilities(docs, _remainder(7) != 2, run_dir(spark, "probability"))
    return scored.select(
        "doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
