"""SQL text of the seeded fakes, for reference queries run by another engine.

These mirror ``terrane.functions.masks`` and ``terrane.functions.fakes`` in
plain SQL (SHA-256 and string functions only), so reference queries can
state exactly which fake a row gets.
"""

from __future__ import annotations

from terrane.functions import fakes
from terrane.functions.masks import EMAIL_PAD, HASH_SEPARATOR, SSN_PAD


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def seeded_hash(seed: str, column: str, key: str) -> str:
    sep = f"chr({ord(HASH_SEPARATOR)})"
    return f"CAST(('0x' || substr(sha256(concat_ws({sep}, {lit(seed)}, {lit(column)}, CAST({key} AS VARCHAR))), 1, 15)) AS BIGINT)"


def pick(words, seed: str, column: str, key: str) -> str:
    arr = "[" + ", ".join(lit(w) for w in words) + "]"
    return f"list_element({arr}, CAST({seeded_hash(seed, column, key)} % {len(words)} AS INTEGER) + 1)"


def first_name(seed: str, key: str, column: str = "full_name") -> str:
    return pick(fakes.FIRST_NAMES, seed, column, key)


def full_name(seed: str, key: str, column: str = "full_name") -> str:
    return f"({pick(fakes.FIRST_NAMES, seed, column, key)} || ' ' || {pick(fakes.LAST_NAMES, seed, column + ':last', key)})"


def email(seed: str, key: str, column: str = "email") -> str:
    num = f"CAST({seeded_hash(seed, column + ':n', key)} % 10000 AS VARCHAR)"
    return (
        f"(lower({pick(fakes.FIRST_NAMES, seed, column, key)}) || '.' || "
        f"lower({pick(fakes.LAST_NAMES, seed, column + ':last', key)}) || {num} || '@' || "
        f"{pick(fakes.EMAIL_DOMAINS, seed, column + ':domain', key)})"
    )


def digits(seed: str, key: str, width: int, column: str) -> str:
    return f"lpad(CAST({seeded_hash(seed, column, key)} % {10 ** width} AS VARCHAR), {width}, '0')"


def integer_between(seed: str, key: str, low: int, high: int, column: str) -> str:
    return f"CAST({low} + {seeded_hash(seed, column, key)} % {high - low + 1} AS BIGINT)"


def unit_interval(seed: str, column: str, key: str) -> str:
    return f"(CAST({seeded_hash(seed, column, key)} % {1 << 30} AS DOUBLE) / {float(1 << 30)})"


def mask_email(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN strpos({col}, '@') = 0 THEN {lit(EMAIL_PAD)} "
        f"ELSE left(split_part({col}, '@', 1), 2) || {lit(EMAIL_PAD + '@')} || substr({col}, strpos({col}, '@') + 1) END"
    )


def mask_last4(col: str) -> str:
    return f"({lit(SSN_PAD)} || right({col}, 4))"


def anonymized_users(table: str, seed: str, source: str | None = None, keep_source: bool = False) -> str:
    """SELECT of ``table`` anonymized with ``seed``, optionally with a source column."""
    src = f", {lit(source)} AS source" if source else (", source" if keep_source else "")
    return (
        f"SELECT id, tenant_id, region_code, {email(seed, 'id')} AS email, {full_name(seed, 'id')} AS full_name, "
        f"created_at, CAST(NULL AS BLOB) AS national_id_encrypted, valid_from, valid_to, "
        f"{digits(seed, 'id', 9, 'ssn')} AS ssn, "
        f"{integer_between(seed, 'id', 100000000, 999999998, 'national_id_number')} AS national_id_number{src} "
        f"FROM {table}"
    )


def masked_users(table: str, seed: str, source: str | None = None, where: str = "TRUE", keep_source: bool = False) -> str:
    """SELECT of ``table`` under the users masking rules."""
    src = f", {lit(source)} AS source" if source else (", source" if keep_source else "")
    return (
        f"SELECT id, tenant_id, region_code, {mask_email('email')} AS email, "
        f"CASE WHEN full_name IS NOT NULL THEN {first_name(seed, 'id')} END AS full_name, created_at, "
        f"CAST(NULL AS BLOB) AS national_id_encrypted, valid_from, valid_to, {mask_last4('ssn')} AS ssn, "
        f"CAST(NULL AS BIGINT) AS national_id_number{src} FROM {table} WHERE {where}"
    )


def uuid7(ts: str, salt: str) -> str:
    """The time-ordered id of ``terrane.operators.dml.uuid7``."""
    ms = f"lpad(lower(hex(epoch_us({ts}) // 1000)), 12, '0')"
    h = f"sha256(CAST({salt} AS VARCHAR))"
    variant = f"substr('89ab', CAST(('0x' || substr({h}, 4, 1)) AS INTEGER) % 4 + 1, 1)"
    return (
        f"(substr({ms}, 1, 8) || '-' || substr({ms}, 9, 4) || '-7' || substr({h}, 1, 3) || '-' || {variant} || "
        f"substr({h}, 5, 3) || '-' || substr({h}, 8, 12))"
    )


VERSIONS = "(SELECT *, 'live' AS source FROM app_users UNION ALL SELECT *, 'history' AS source FROM user_history)"


def current_at(ts: str) -> str:
    return f"valid_from <= {ts} AND (valid_to IS NULL OR {ts} < valid_to)"
