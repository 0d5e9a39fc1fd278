"""Personal data inside free text, replaced by tokens from a vault that is kept apart.

The vault holds one random token per value, so texts can be shared, joined
and counted by token, while only the vault's holder can put the values back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.session import written
from terrane.streaming.versioned import stored

VAULT_DDL = "value string, token string"

_LOCAL = "A-Za-z0-9._%+-"
# An email starts where a stretch of its characters does, or behind a value that ended inside the stretch.
# Together with the possessive parts, this keeps the search linear on long stretches of dots or dashes.
_EMAIL = (
    rf"(?:(?<![{_LOCAL}])|(?<=\G[._%+-])|\G(?=[._%+-]@))[{_LOCAL}]++"
    r"@[A-Za-z0-9-]*+\.[A-Za-z0-9.-]*[A-Za-z0-9]"
)
_CARD = r"[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}"
_SSN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
_PHONE = r"(?:[0-9]{3}-)?[0-9]{3}-[0-9]{4}"
# Emails, card numbers, SSNs and phone numbers; no letter or digit may adjoin them.
PERSONAL_VALUE = rf"{_EMAIL}|(?<![A-Za-z0-9])(?:{_CARD}|{_SSN}|{_PHONE})(?![A-Za-z0-9])"
# Brackets occur in no personal value, so a token never becomes part of one.
TOKEN = r"\[pii:[0-9a-f]{32}\]"


def mentions(texts: DataFrame, pattern: str) -> DataFrame:
    """(source, id, place, found): each match of ``pattern`` in the texts, in order."""
    return texts.select("source", "id", F.posexplode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("place", "found"))


def replaced(texts: DataFrame, pattern: str, found: DataFrame, substitutes: DataFrame) -> DataFrame:
    """The texts with their matches (``found``) exchanged by ``substitutes`` (found, substitute), and how many were.

    Matches without a substitute stay.  Only matches travel to the
    substitutes; the texts themselves are moved once.
    """
    chosen = found.join(substitutes, "found", "left").groupBy("source", "id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("substitute", "found").alias("word")))).alias("_words"))
    between = F.split("text", pattern, -1)
    woven = F.zip_with(between, F.col("_words.word"), lambda piece, word: F.concat(piece, F.coalesce(word, F.lit(""))))
    return texts.join(chosen, ["source", "id"], "left").select(
        "source", "id", F.when(F.col("_words").isNull(), F.col("text")).otherwise(F.array_join(woven, "")).alias("text"),
        F.when(F.col("_words").isNull(), 0).otherwise(F.size("_words")).cast("bigint").alias("n_replaced"),
    )


def vault_tokens(spark: SparkSession, vault: str) -> DataFrame:
    """(value, token) of the vault at ``vault``, empty where it does not exist yet.

    Two runs at the same time may both add a token for a value.  From then on
    the smaller one is used, and both still lead back to the value.
    """
    known = stored(spark, vault, VAULT_DDL)
    return spark.createDataFrame([], VAULT_DDL) if known is None else known


def tokenize_texts(texts: DataFrame, vault: str, folder: str) -> DataFrame:
    """The texts (source, id, text) without personal values: source, id, safe_text and replaced_values.

    Equal values get equal tokens in all texts and in all runs with the same
    ``vault``, to which new values are added.  NULL texts are left out and
    (source, id) must be unique.  ``folder`` takes intermediate tables.
    """
    spark, texts = texts.sparkSession, texts.where(F.col("text").isNotNull())
    found = written(mentions(texts, PERSONAL_VALUE), f"{folder}/mentions")
    unknown = found.select(F.col("found").alias("value")).distinct().join(vault_tokens(spark, vault), "value", "left_anti")
    token = F.concat(F.lit("[pii:"), F.replace(F.uuid(), F.lit("-"), F.lit("")), F.lit("]"))
    # Random tokens are fixed by storing them; the vault then grows by whole files only.
    written(unknown.select("value", token.alias("token")), f"{folder}/new_tokens").write.mode("append").parquet(vault)
    tokens = vault_tokens(spark, vault).groupBy(F.col("value").alias("found")).agg(F.min("token").alias("substitute"))
    return replaced(texts, PERSONAL_VALUE, found, tokens).select(
        "source", "id", F.col("text").alias("safe_text"), F.col("n_replaced").alias("replaced_values"))


def restore_texts(safe: DataFrame, vault: str) -> DataFrame:
    """The original texts (source, id, text) of ``tokenize_texts``, for those who may read the vault."""
    texts = safe.select("source", "id", F.col("safe_text").alias("text"))
    values = vault_tokens(safe.sparkSession, vault).select(F.col("token").alias("found"), F.col("value").alias("substitute"))
    return replaced(texts, TOKEN, mentions(texts, TOKEN), values).select("source", "id", "text")
