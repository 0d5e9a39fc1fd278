"""Ready-made tokenization jobs over a folder of tables.

Keys are arguments of every operator.  The jobs here use fixed test keys
(hex 000102...1f for FF1, pseudonyms and AES-GCM; the ASCII key below for the
id permutation) and a keyring derived from a passphrase for policy-driven
tokenization; production callers pass their own keys, ideally as a binary
column joined in from a key table so that no key appears in a plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.functions import addresses, ciphers, json_text
from terrane.operators import free_text, tokens
from terrane.session import run_dir, shared_dir, written
from terrane.sources.tables import read_table

# The 32 key bytes 00 01 02 ... 1f.
TEST_KEY = bytes(range(32))
SSN_WIDTH = 9
CARD_WIDTH = 16
# Key and domain of the national id permutation.
PERMUTATION_KEY = b"perm-key-0000001"
PERMUTATION_DOMAIN = 1000000000
KEYRING_PASSPHRASE = b"terrane keyring"
ROTATION_NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def keyring(projects: DataFrame, passphrase: bytes = KEYRING_PASSPHRASE) -> DataFrame:
    """(key_version, key): a 32-byte key, derived from a passphrase, for each version in use and the next."""
    versions = projects.select(F.explode(F.array("fpe_key_version", F.col("fpe_key_version") + 1)).alias("key_version"))
    text = F.concat(F.lit(passphrase.decode() + ":"), F.col("key_version").cast("string"))
    return versions.where("key_version is not null").distinct().withColumn("key", F.unhex(F.sha2(text, 256)))


def _users(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "app_users").select("id", "region_code", *cols).distinct()


def tokenize_digits(spark: SparkSession, root: str) -> DataFrame:
    """SSNs replaced by deterministic nine-digit FF1 tokens."""
    return tokens.tokenize_digits(_users(spark, root, "ssn"), "ssn", TEST_KEY, SSN_WIDTH, "ssn_token")


def detokenize_digits(spark: SparkSession, root: str) -> DataFrame:
    """SSN tokens turned back into the original digits."""
    tok = tokens.tokenize_digits(_users(spark, root, "ssn"), "ssn", TEST_KEY, SSN_WIDTH, "ssn_token")
    out = tokens.detokenize_digits(tok, "ssn_token", TEST_KEY, SSN_WIDTH, "ssn_plain")
    return out.select("id", "region_code", "ssn_token", "ssn_plain")


def shared_ssn_tokens(spark: SparkSession, root: str) -> DataFrame:
    """SSN tokens held by two or more users, counted on tokens only."""
    users = read_table(spark, root, "app_users").select("id", "tenant_id", "ssn")
    tok = users.select("id", "tenant_id", ciphers.digits_token(F.col("ssn"), TEST_KEY, SSN_WIDTH).alias("ssn_token"))
    return tokens.shared_tokens(tok, "ssn_token")


def tokenize_cards(spark: SparkSession, root: str) -> DataFrame:
    """Card numbers found in event metadata, tokenized with the 16-digit preset."""
    log = read_table(spark, root, "query_log").select("id", "metadata").dropDuplicates(["id"])
    cards = log.select("id", json_text.string_member(F.col("metadata"), "credit_card").alias("card"))
    cards = cards.where(F.col("card").rlike(f"^[0-9]{{{CARD_WIDTH}}}\\z"))
    return cards.select("id", ciphers.digits_token(F.col("card"), TEST_KEY, CARD_WIDTH).alias("card_token"))


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with protected card numbers, stored by home region; cards that no token fits are quarantined."""
    t = {name: read_table(spark, root, name) for name in ("payments", "projects", "column_policies")}
    routed = tokens.protect_cards(t["payments"], t["projects"], t["column_policies"], TEST_KEY, CARD_WIDTH)
    # The cipher runs once: its outcome names the folder that a row is written to.
    stored = written(routed, f"{run_dir(spark, 'ingest_payments')}/payments", "quarantined", "storage_region")
    return stored.where(~F.col("quarantined")).drop("quarantined")


def text_vault(spark: SparkSession) -> str:
    """Where the tokens of personal data in texts are kept for all runs, apart from the texts."""
    return f"{shared_dir(spark)}/terrane/text_vault"


def tokenize_free_text(spark: SparkSession, root: str) -> DataFrame:
    """Posts and logged SQL with tokens in place of the personal data written into them."""
    posts = read_table(spark, root, "posts").select(F.lit("posts").alias("source"), "id", F.col("content").alias("text"))
    log = read_table(spark, root, "query_log").select(F.lit("query_log").alias("source"), "id", F.col("description").alias("text"))
    texts = posts.unionByName(log.dropDuplicates(["id"]))
    return free_text.tokenize_texts(texts, text_vault(spark), run_dir(spark, "tokenize_free_text"))


def permute_ids(spark: SparkSession, root: str) -> DataFrame:
    """National ids mapped through the keyed permutation of [0, 10^9)."""
    users = _users(spark, root, "national_id_number").where(F.col("national_id_number").isNotNull())
    return tokens.permute_ids(users, "national_id_number", PERMUTATION_KEY, PERMUTATION_DOMAIN, "permuted_id")


def unpermute_ids(spark: SparkSession, root: str) -> DataFrame:
    """Permuted national ids mapped back to the originals."""
    perm = permute_ids(spark, root)
    back = tokens.permute_ids(perm, "permuted_id", PERMUTATION_KEY, PERMUTATION_DOMAIN, "national_id_number_back",
                              inverse=True)
    return back.select("id", "region_code", "permuted_id", "national_id_number_back")


def _clients(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "query_log").select("id", "client_ip").dropDuplicates(["id"])
    return log.select("id", addresses.first_forwarded(F.col("client_ip")).alias("client"))


def pseudonymize_ips(spark: SparkSession, root: str) -> DataFrame:
    """Client addresses replaced by reversible, prefix-preserving pseudonyms."""
    return tokens.pseudonymize_addresses(_clients(spark, root), "client", TEST_KEY).select("id", "client", "pseudonym")


def reveal_ips(spark: SparkSession, root: str) -> DataFrame:
    """Address pseudonyms reversed with the key."""
    pseudo = tokens.pseudonymize_addresses(_clients(spark, root), "client", TEST_KEY)
    return tokens.reveal_addresses(pseudo, "pseudonym", TEST_KEY).select("id", "pseudonym", "revealed")


def encrypt_columns(spark: SparkSession, root: str) -> DataFrame:
    """Emails encrypted with AES-256-GCM."""
    return tokens.encrypt_columns(_users(spark, root, "email"), ["email"], TEST_KEY).select(
        "id", "region_code", "email_encrypted"
    )


def decrypt_columns(spark: SparkSession, root: str) -> DataFrame:
    """Encrypted emails decrypted back to text."""
    enc = encrypt_columns(spark, root)
    return tokens.decrypt_columns(enc, ["email_encrypted"], TEST_KEY).select(
        "id", "region_code", F.col("email_encrypted_plain").alias("email_plain")
    )


def tokenize_by_policy(spark: SparkSession, root: str) -> DataFrame:
    """Users tokenized column by column as each tenant's policies say, at its key version."""
    projects = read_table(spark, root, "projects")
    return tokens.tokenize_by_policy(
        read_table(spark, root, "app_users"), "app_users", projects, read_table(spark, root, "column_policies"),
        keyring(projects),
    )


def rotate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Tokenized users moved to their tenant's next key version, with old-key retention."""
    projects = read_table(spark, root, "projects")
    policies = read_table(spark, root, "column_policies")
    keys = keyring(projects)
    stored = tokens.tokenize_by_policy(read_table(spark, root, "app_users"), "app_users", projects, policies, keys)
    return tokens.rotate_keys(stored, "app_users", projects, policies, keys, read_table(spark, root, "key_rotations"),
                              F.lit(ROTATION_NOW))


def _round_sql(round_sql: str, half: str) -> str:
    key = "'" + PERMUTATION_KEY.decode() + "'::BLOB"
    return (f"CAST(('0x' || substr(sha256({key} || unhex(lpad(hex({round_sql}), 2, '0')) || "
            f"unhex(lpad(hex({half}), 4, '0'))), 1, 4)) AS BIGINT)")


def _walk_sql(source: str, value: str, inverse: bool) -> str:
    if not inverse:
        step = f"r, xor(l, {_round_sql('k % 9', 'r')})"
    else:
        step = f"xor(r, {_round_sql('8 - k % 9', 'l')}), l"
    return f"""
WITH RECURSIVE src AS ({source}),
w(id, region_code, n, l, r, k) AS (
    SELECT id, region_code, {value}, {value} >> 16, {value} & 65535, 0 FROM src
    UNION ALL
    SELECT id, region_code, n, {step}, k % 9 + 1 FROM w
    WHERE NOT (k = 9 AND l * 65536 + r < {PERMUTATION_DOMAIN})
)
SELECT id, region_code, n, l * 65536 + r AS out FROM w WHERE k = 9 AND l * 65536 + r < {PERMUTATION_DOMAIN}
"""


PERMUTE_IDS_SQL = f"""
SELECT id, region_code, n AS national_id_number, out AS permuted_id FROM ({_walk_sql(
    "SELECT DISTINCT id, region_code, national_id_number FROM app_users WHERE national_id_number IS NOT NULL",
    "national_id_number", False)})
"""

UNPERMUTE_IDS_SQL = f"""
SELECT id, region_code, n AS permuted_id, out AS national_id_number_back FROM ({_walk_sql(
    f"SELECT id, region_code, permuted_id FROM ({PERMUTE_IDS_SQL})", "permuted_id", True)})
"""

DECRYPT_COLUMNS_SQL = "SELECT DISTINCT id, region_code, email AS email_plain FROM app_users"
