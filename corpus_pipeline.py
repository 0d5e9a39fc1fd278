"""Documents to training sequences: score, identify, deduplicate, mix and pack.

Every stage takes a session, the documents that the stage before kept and the
folder of source tables.  `run` writes each stage's result to shared storage
and reads it back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrane.llm.boosted_quality import KEEP_SCORE, quality_scores, train_quality
from terrane.llm.language_spans import UNKNOWN, document_languages, train_languages
from terrane.llm.mixing import mixed_documents
from terrane.llm.near_duplicates import one_per_group
from terrane.llm.packing import packed_pieces
from terrane.llm.tables import table, written
from terrane.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, scores as good."""
    forest = train_quality(docs, table(spark, folder, "labels"))
    scored = quality_scores(docs, forest)
    return scored.where(F.col("quality_score") >= KEEP_SCORE).select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus names; texts without letters or mostly in other scripts go."""
    named = document_languages(docs, train_languages(docs))
    return named.where((F.col("language.lang_pred") != UNKNOWN) & (F.col("language.in_scripts") >= 0.5)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Copies and parts of documents that bring every source to its target."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each piece of each document, and where they lie in the packed sequences."""
    return packed_pieces(docs, with_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("language ID", known_languages),
    ("near-duplicate removal", distinct_documents),
    ("source mixing", mixed_sources),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table; returns the packed pieces with their tokens."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
