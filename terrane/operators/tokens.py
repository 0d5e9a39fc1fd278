"""Tokenization jobs: format-preserving tokens, ID permutations, address pseudonyms,
column encryption, policy-driven tokenization and key rotation.

Per-value ciphers live in ``terrane.functions``; these jobs decide which rows
and columns they apply to, run them once per distinct value where values
repeat (addresses), and join the results back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.functions import addresses, ciphers, feistel, pseudonyms

# Token types a column policy may name.
FF1_NUMERIC = "FF1_NUMERIC"
FF1_ALPHA = "FF1_ALPHA"
IP_PSEUDONYM = "IP_PSEUDONYM"
TOKEN_TYPES = (FF1_NUMERIC, FF1_ALPHA, IP_PSEUDONYM)
# Digits of a tokenized whole number, and the mark of tokens for text of no fixed format.
NUMBER_WIDTH = 18
SEALED = "~"
# How long an old key stays readable after a rotation, unless the rotation says otherwise.
DEFAULT_RETENTION_DAYS = 30


def tokenize_digits(df: DataFrame, col: str, key, width: int, out: str) -> DataFrame:
    """Adds ``out``: the FF1 token of ``col`` when it is exactly ``width`` digits, else NULL.

    Runs the rounds as projections in generated code.  Plans that then feed
    the token into distinct aggregates are better served by the single
    expression ``ciphers.digits_token``, which the optimizer rewrites freely.
    """
    return ciphers.with_ff1_digits(df, col, key, width, out)


def detokenize_digits(df: DataFrame, col: str, key, width: int, out: str) -> DataFrame:
    """Adds ``out``: the digits whose token is ``col``."""
    return ciphers.with_ff1_digits(df, col, key, width, out, decrypt=True)


def shared_tokens(df: DataFrame, token_col: str, holder_cols: Sequence[str] = ("id", "tenant_id")) -> DataFrame:
    """Tokens held by several users: distinct holders per token, two or more users."""
    counts = df.where(F.col(token_col).isNotNull()).groupBy(token_col).agg(
        F.count_distinct(holder_cols[0]).alias("user_count"), F.count_distinct(holder_cols[1]).alias("tenant_count")
    )
    return counts.where(F.col("user_count") >= 2)


def permute_ids(df: DataFrame, col: str, key: bytes, domain: int, out: str, inverse: bool = False) -> DataFrame:
    """Adds ``out``: ``col`` mapped through the keyed permutation of [0, domain) (or back)."""
    return df.withColumn(out, feistel.permute(df.sparkSession, F.col(col), key, domain, inverse))


def pseudonymize_addresses(df: DataFrame, client_col: str, key, out: str = "pseudonym") -> DataFrame:
    """Adds ``out``: the prefix-preserving pseudonym of the address text in ``client_col``.

    Each distinct address is encrypted once and joined back; text that is not
    an IPv4 or IPv6 address gives NULL.
    """
    distinct = df.select(F.col(client_col).alias("_client")).where(F.col("_client").isNotNull()).distinct()
    parsed = addresses.with_address(distinct, "_client")
    mapped = pseudonyms.encrypt_rows(parsed, "addr_family", "addr_hex", key, "_p").select(
        "_client", addresses.format_address(F.col("addr_family"), F.col("_p")).alias(out)
    )
    return df.join(mapped, F.col(client_col) == F.col("_client"), "left").drop("_client")


def reveal_addresses(df: DataFrame, pseudonym_col: str, key, out: str = "revealed") -> DataFrame:
    """Adds ``out``: the address whose pseudonym is in ``pseudonym_col``, in canonical text."""
    distinct = df.select(F.col(pseudonym_col).alias("_pseudo")).where(F.col("_pseudo").isNotNull()).distinct()
    parsed = addresses.with_address(distinct, "_pseudo")
    mapped = parsed.withColumn("_a", pseudonyms.decrypt(F.col("addr_family"), F.col("addr_hex"), key)).select(
        "_pseudo", addresses.format_address(F.col("addr_family"), F.col("_a")).alias(out)
    )
    return df.join(mapped, F.col(pseudonym_col) == F.col("_pseudo"), "left").drop("_pseudo")


def canonical_address(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds ``out``: the canonical text of the address in ``col`` (NULL when not an address)."""
    parsed = addresses.with_address(df, col, "_canon")
    return parsed.withColumn(out, addresses.format_address(F.col("_canon_family"), F.col("_canon_hex"))).drop(
        "_canon_family", "_canon_hex"
    )


def encrypt_columns(df: DataFrame, cols: Sequence[str], key, suffix: str = "_encrypted") -> DataFrame:
    return df.withColumns({c + suffix: ciphers.encrypt_text(F.col(c), key) for c in cols})


def decrypt_columns(df: DataFrame, cols: Sequence[str], key, suffix: str = "_plain") -> DataFrame:
    return df.withColumns({c + suffix: ciphers.decrypt_text(F.col(c), key) for c in cols})


def policy_types(policies: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per project, the token type of each column of ``table`` its policies name.

    Only exact column names and known types count; when a column has several
    policies the earliest created (then smallest id) wins.  One row per
    project with a ``<column>`` type column for every column of ``columns``.
    """
    usable = policies.where(
        (F.col("table_name") == table) & F.col("fpe_type").isin(*TOKEN_TYPES) & F.col("column_name").isin(*columns)
    )
    best = usable.groupBy("project_id", "column_name").agg(
        F.min_by("fpe_type", F.struct("created_at", "id")).alias("fpe_type")
    )
    return best.groupBy("project_id").pivot("column_name", list(columns)).agg(F.first("fpe_type"))


def sealed(text: Column, key: Column) -> Column:
    """A deterministic token for text that no format-preserving type covers.

    The AES initial vector is a keyed hash of the text, so equal values keep
    equal tokens.  The mark in front occurs in no other kind of token.
    """
    vector = F.unhex(F.substring(F.sha2(F.concat(key, F.encode(text, "UTF-8")), 256), 1, 32))
    return F.concat(F.lit(SEALED), F.base64(F.aes_encrypt(F.encode(text, "UTF-8"), key, F.lit("CBC"), F.lit("PKCS"), vector)))


def unsealed(token: Column, key: Column) -> Column:
    data = F.unbase64(F.substring(token, len(SEALED) + 1, 1 << 30))
    return F.decode(F.aes_decrypt(data, key, F.lit("CBC"), F.lit("PKCS")), "UTF-8")


def tokenize_value(value: Column, token_type: Column, key: Column, dtype: str, decrypt: bool = False) -> Column:
    """The token (or plain value) of one cell for its column's token type.

    Whole numbers are padded to NUMBER_WIDTH digits both ways, so leading
    zeros survive; a number outside that width fails the job.  Text that the
    type does not cover (wrong characters or length) gets a ``sealed`` token.
    """
    if dtype != "string":
        number = value.cast("bigint")
        inside = number.between(0, 10**NUMBER_WIDTH - 1)
        checked = F.when(inside, F.lpad(number.cast("string"), NUMBER_WIDTH, "0")).otherwise(
            F.raise_error(F.lit("a number is too large or negative for its token type"))
        )
        token = ciphers.ff1(F.when(number.isNotNull(), checked), key, ciphers.DIGITS, decrypt).cast(dtype)
        return F.when(token_type.isNull() | value.isNull(), value).otherwise(token)

    def body(text: Column) -> Column:
        fitted = F.when(token_type == FF1_NUMERIC, ciphers.ff1(text, key, ciphers.DIGITS, decrypt)).when(
            token_type == FF1_ALPHA, ciphers.ff1(text, key, ciphers.ALPHANUMERIC, decrypt)
        )
        if decrypt:
            out = F.when(text.startswith(SEALED), unsealed(text, key)).otherwise(fitted)
        else:
            out = F.coalesce(fitted, sealed(text, key))
        return F.when(token_type.isNull() | text.isNull(), text).otherwise(out)

    return ciphers.let(value, body)


def tokenize_by_policy(
    df: DataFrame, table: str, projects: DataFrame, policies: DataFrame, keys: DataFrame,
    tenant_col: str = "tenant_id", version_offset: int = 0, decrypt: bool = False,
) -> DataFrame:
    """Tokenize every column the tenant's policies name, with the tenant's key version.

    ``keys`` holds (key_version int, key binary).  Only tenants with
    tokenization on are touched; ``key_version`` is added to each row (NULL
    for rows left plain).  IP_PSEUDONYM columns get address pseudonyms under
    the tenant's key.  Every non-NULL value gets a token that decrypts to it,
    and a tokenizing tenant whose key is missing fails the job.
    """
    types = policy_types(policies, table, df.columns)
    tenants = (
        projects.where(F.col("fpe_enabled"))
        .select(F.col("id").alias("project_id"), F.col(tenant_col).alias("_tenant"),
                (F.col("fpe_key_version") + version_offset).alias("key_version"))
        .join(types, "project_id")
        .join(keys.select("key_version", F.col("key").alias("_found")), "key_version", "left")
        .withColumn("_key", F.coalesce("_found", F.raise_error(
            F.concat(F.lit("no key of version "), F.col("key_version").cast("string"), F.lit(" for tenant "), F.col("_tenant"))
        ).cast("binary")))
        .select("_tenant", "key_version", "_key", *[F.col(c).alias(f"_type_{c}") for c in df.columns])
    )
    j = df.join(tenants, F.col(tenant_col) == F.col("_tenant"), "left")
    dtypes = dict(df.dtypes)
    named = named_columns(policies, table, df.columns)
    cipher_cols = [c for c in df.columns if named.get(c, set()) - {IP_PSEUDONYM}]
    out = j.withColumns({
        c: F.when(F.col(f"_type_{c}") == IP_PSEUDONYM, F.col(c)).otherwise(
            tokenize_value(F.col(c), F.col(f"_type_{c}"), F.col("_key"), dtypes[c], decrypt))
        for c in cipher_cols
    })
    crypt = pseudonyms.decrypt if decrypt else pseudonyms.encrypt
    for c in [c for c in df.columns if IP_PSEUDONYM in named.get(c, set())]:
        is_ip = F.col(f"_type_{c}") == IP_PSEUDONYM
        if dtypes[c] != "string":
            number = tokenize_value(F.col(c), F.when(is_ip, F.lit(FF1_NUMERIC)), F.col("_key"), dtypes[c], decrypt)
            out = out.withColumn(c, number)
            continue
        parsed = addresses.with_address(out, c, f"_ip_{c}")
        hexed = crypt(F.col(f"_ip_{c}_family"), F.col(f"_ip_{c}_hex"), F.col("_key"))
        address = addresses.format_address(F.col(f"_ip_{c}_family"), hexed)
        if decrypt:
            token = F.when(F.col(c).startswith(SEALED), unsealed(F.col(c), F.col("_key"))).otherwise(address)
        else:
            # Only canonical text comes back from a pseudonym as it was.
            plain = addresses.format_address(F.col(f"_ip_{c}_family"), F.col(f"_ip_{c}_hex"))
            token = F.coalesce(F.when(plain == F.col(c), address), sealed(F.col(c), F.col("_key")))
        out = parsed.withColumn(c, F.when(is_ip & F.col(c).isNotNull(), token).otherwise(F.col(c))).drop(f"_ip_{c}_family", f"_ip_{c}_hex")
    return out.select(*df.columns, "key_version")


def named_columns(policies: DataFrame, table: str, columns: Sequence[str]) -> dict[str, set[str]]:
    """Token types that some policy gives each column of ``table``.

    A distinct list of at most (columns x token types) rows, so it is fine to
    bring it to the driver and plan only the ciphers that are needed.
    """
    rows = (
        policies.where((F.col("table_name") == table) & F.col("fpe_type").isin(*TOKEN_TYPES)
                       & F.col("column_name").isin(*columns))
        .select("column_name", "fpe_type").distinct().collect()
    )
    out: dict[str, set[str]] = {}
    for r in rows:
        out.setdefault(r[0], set()).add(r[1])
    return out


def key_retention(rotations: DataFrame, now: Column) -> DataFrame:
    """Per rotation: until when the old key stays readable, and whether that has passed."""
    days = F.coalesce(F.col("retention_days"), F.lit(DEFAULT_RETENTION_DAYS))
    until = F.col("rotated_at") + F.make_dt_interval(days)
    return rotations.select(
        "project_id", "key_version_from", "key_version_to", "rotated_at", days.alias("retention_days"),
        until.alias("readable_until"), (until <= now).alias("expired"),
    )


def rotate_keys(
    tokenized: DataFrame, table: str, projects: DataFrame, policies: DataFrame, keys: DataFrame,
    rotations: DataFrame, now: Column,
) -> DataFrame:
    """Move tokenized rows to the next key version.

    Values are decrypted with the current version's key and encrypted with
    the next one.  Each row also says until when its old key stays readable
    (``now`` + default retention, or the rotation recorded for that version)
    and whether that has expired.
    """
    base_cols = [c for c in tokenized.columns if c != "key_version"]
    plain = tokenize_by_policy(tokenized.select(*base_cols), table, projects, policies, keys, decrypt=True)
    rotated = tokenize_by_policy(plain.select(*base_cols), table, projects, policies, keys, version_offset=1)
    tenants = projects.select(F.col("id").alias("project_id"), F.col("tenant_id").alias("_tenant"),
                              F.col("fpe_key_version").alias("_from"))
    recorded = key_retention(rotations, now).select(
        "project_id", F.col("key_version_from").alias("_from"), F.col("readable_until").alias("_until"),
    ).groupBy("project_id", "_from").agg(F.max("_until").alias("_until"))
    windows = tenants.join(recorded, ["project_id", "_from"], "left").select(
        "_tenant", "_from",
        F.coalesce(F.col("_until"), now + F.make_dt_interval(F.lit(DEFAULT_RETENTION_DAYS))).alias("old_key_readable_until"),
    )
    out = rotated.join(windows, F.col("tenant_id") == F.col("_tenant"), "left")
    return out.select(
        *base_cols, "key_version",
        F.when(F.col("key_version").isNotNull(), F.col("_from")).alias("old_key_version"),
        F.when(F.col("key_version").isNotNull(), F.col("old_key_readable_until")).alias("old_key_readable_until"),
        F.when(F.col("key_version").isNotNull(), F.col("old_key_readable_until") <= now).alias("old_key_expired"),
    )


def protected_projects(policies: DataFrame, projects: DataFrame, table: str, column: str) -> DataFrame:
    """Tokenizing projects with any policy on exactly this column."""
    named = policies.where((F.col("table_name") == table) & (F.col("column_name") == column)).select(F.col("project_id").alias("id"))
    return projects.where(F.col("fpe_enabled")).join(named, "id", "left_semi")


def protect_cards(payments: DataFrame, projects: DataFrame, policies: DataFrame, key, width: int = 16) -> DataFrame:
    """Payments with their card number tokenized where the tenant's policies ask for it.

    Adds ``storage_region`` (the tenant's home, US without a project),
    ``tokenized`` (the number was replaced) and ``quarantined``: protected,
    yet not exactly ``width`` digits, so no token can stand for it.  Such rows
    keep their text and must not be stored with the others.
    """
    guarded = protected_projects(policies, projects, "payments", "card_number").select("tenant_id", F.lit(True).alias("_guarded"))
    homes = projects.select("tenant_id", F.col("region_code").alias("_home")).join(guarded, "tenant_id", "left")
    rows = payments.distinct().join(homes, "tenant_id", "left")
    rows = rows.withColumn("_plain", F.when(F.col("_guarded"), F.col("card_number")))
    done = tokenize_digits(rows, "_plain", key, width, "_token")
    return done.select(
        *[F.coalesce("_token", c).alias(c) if c == "card_number" else F.col(c) for c in payments.columns],
        F.coalesce("_home", F.lit("US")).alias("storage_region"), F.col("_token").isNotNull().alias("tokenized"),
        (F.col("_plain").isNotNull() & F.col("_token").isNull()).alias("quarantined"),
    )
