"""Ready-made masking jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrane.context import Context
from terrane.functions import fakes, json_text, masks
from terrane.operators import access, masking
from terrane.plans import sqltext as q
from terrane.plans.access import live_and_history, with_source
from terrane.session import run_dir
from terrane.sources.tables import read_table

MASKED_ROLE = Context(role="support")
# Seeds of the anonymized staging copy and of the fake-name job.
STAGING_SEED = "staging-2026"
FAKE_SEED = "mask-1"
# Top-level JSON keys hidden in logged metadata.
SENSITIVE_JSON_KEYS = ("email", "ssn", "password", "credit_card", "phone", "patient_id")


def mask_table(spark: SparkSession, root: str) -> DataFrame:
    """Live and historical users as a masked role reads them."""
    return masking.mask_table(live_and_history(spark, root), masking.USERS_RULES, MASKED_ROLE)


def mask_partial(spark: SparkSession, root: str) -> DataFrame:
    """The three partial-mask presets over SSN, email and (as a secret) full name."""
    users = read_table(spark, root, "app_users").select("id", "region_code", "ssn", "email", "full_name").distinct()
    return users.select(
        "id", "region_code",
        masks.partial("ssn", 0, masks.SSN_PAD, 4).alias("ssn_masked"),
        masks.partial("email", 2, masks.EMAIL_PAD, 2).alias("email_generic"),
        masks.partial("full_name", 12, masks.SECRET_PAD, 0).alias("secret_masked"),
    )


def mask_email(spark: SparkSession, root: str) -> DataFrame:
    """Emails with the local part hidden and the domain kept."""
    users = read_table(spark, root, "app_users").select("id", "region_code", "email").distinct()
    return users.select("id", "region_code", masks.email("email").alias("email_masked"))


def mask_fake(spark: SparkSession, root: str) -> DataFrame:
    """A stable fake first name per user id, the same in live and history."""
    both = live_and_history(spark, root).select("id", "region_code", "source", "full_name")
    faked = both.select(
        "id", "region_code", "source",
        F.when(F.col("full_name").isNotNull(), fakes.first_name(FAKE_SEED, F.col("id"))).alias("fake_first_name"),
    )
    return faked.distinct()


def mask_value(spark: SparkSession, root: str) -> DataFrame:
    """Users with both national identifier columns replaced by typed NULLs."""
    users = read_table(spark, root, "app_users")
    return masking.apply_rules(users, {"national_id_encrypted": "null", "national_id_number": "null"})


def auto_mask(spark: SparkSession, root: str) -> DataFrame:
    """Users masked on every column a tokenization policy flags."""
    users = read_table(spark, root, "app_users")
    flagged = masking.flagged_columns(read_table(spark, root, "column_policies"), "app_users", users)
    return masking.auto_mask(users, flagged, MASKED_ROLE)


def mask_json_keys(spark: SparkSession, root: str) -> DataFrame:
    """Logged metadata with sensitive top-level keys masked."""
    log = read_table(spark, root, "query_log").select("id", "metadata").dropDuplicates(["id"])
    return log.select("id", masks.json_keys("metadata", SENSITIVE_JSON_KEYS).alias("metadata_masked"))


def role_payload(spark: SparkSession, root: str) -> DataFrame:
    """Each user's JSON payload as the support role and as other roles see it."""
    return masking.role_payload(read_table(spark, root, "app_users"))


def masking_report(spark: SparkSession, root: str) -> DataFrame:
    """Rules in force for the support role, with the number of values each hides."""
    tables = {"app_users": read_table(spark, root, "app_users"), "user_history": read_table(spark, root, "user_history")}
    rules = {name: masking.USERS_RULES for name in tables}
    return masking.masking_report(tables, rules, MASKED_ROLE)


# Width of the national id ranges.
NATIONAL_ID_WIDTH = 1000000


def mask_generalize(spark: SparkSession, root: str) -> DataFrame:
    """National ids replaced by the start of their million-wide range."""
    users = read_table(spark, root, "app_users").select("id", "region_code", "national_id_number").distinct()
    return users.select(
        "id", "region_code", masks.generalize("national_id_number", NATIONAL_ID_WIDTH).alias("national_id_range_start")
    )


NOISE_RATIO = 0.1
NOISE_SEED = "noise-1"


def mask_noise(spark: SparkSession, root: str) -> DataFrame:
    """Request latencies with repeatable noise of at most ten percent."""
    log = read_table(spark, root, "query_log").select("id", "metadata").dropDuplicates(["id"])
    with_latency = log.select("id", json_text.integer_member(F.col("metadata"), "latency_ms").alias("latency_ms"))
    return with_latency.select(
        "id", "latency_ms", masks.noise("latency_ms", NOISE_RATIO, NOISE_SEED, F.col("id")).alias("latency_noisy")
    )


def write_staging(spark: SparkSession, root: str, seed: str, job: str) -> dict[str, str]:
    """Write the anonymized live and history tables; returns their paths."""
    out = run_dir(spark, job)
    paths = {}
    for name in ("app_users", "user_history"):
        path = f"{out}/{name}_staging"
        masking.anonymize(read_table(spark, root, name), seed).write.parquet(path)
        paths[name] = path
    return paths


def anonymize_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the anonymized staging copy of live and history users and read it back."""
    paths = write_staging(spark, root, STAGING_SEED, "anonymize_snapshot")
    live = with_source(spark.read.parquet(paths["app_users"]), "live")
    hist = with_source(spark.read.parquet(paths["user_history"]), "history")
    return live.unionByName(hist)


def environment_view(spark: SparkSession, root: str) -> DataFrame:
    """Users as the staging environment serves them: the anonymized snapshot."""
    live = read_table(spark, root, "app_users")
    staging = masking.anonymize(live, STAGING_SEED)
    return access.environment_view(live, staging, Context(environment="staging"))


MASK_TABLE_SQL = (
    q.masked_users("app_users", masking.READ_MASK_SEED, "live")
    + " UNION ALL "
    + q.masked_users("user_history", masking.READ_MASK_SEED, "history")
)

MASK_PARTIAL_SQL = """
SELECT DISTINCT id, region_code,
       CASE WHEN ssn IS NOT NULL THEN '***-**-' || right(ssn, 4) END AS ssn_masked,
       CASE WHEN email IS NOT NULL THEN left(email, 2) || '******' || right(email, 2) END AS email_generic,
       CASE WHEN full_name IS NOT NULL THEN left(full_name, 12) || '****************' END AS secret_masked
FROM app_users
"""

MASK_EMAIL_SQL = f"SELECT DISTINCT id, region_code, {q.mask_email('email')} AS email_masked FROM app_users"

MASK_FAKE_SQL = f"""
SELECT DISTINCT id, region_code, source,
       CASE WHEN full_name IS NOT NULL THEN {q.first_name(FAKE_SEED, 'id')} END AS fake_first_name
FROM (SELECT id, region_code, full_name, 'live' AS source FROM app_users
      UNION ALL SELECT id, region_code, full_name, 'history' FROM user_history)
"""

MASK_VALUE_SQL = """
SELECT id, tenant_id, region_code, email, full_name, created_at, CAST(NULL AS BLOB) AS national_id_encrypted,
       valid_from, valid_to, ssn, CAST(NULL AS BIGINT) AS national_id_number
FROM app_users
"""


def _flag(column: str) -> str:
    return f"EXISTS (SELECT 1 FROM column_policies WHERE table_name = 'app_users' AND column_name = '{column}')"


def _auto(column: str, masked: str) -> str:
    return f"CASE WHEN {_flag(column)} THEN {masked} ELSE {column} END AS {column}"


AUTO_MASK_SQL = "SELECT " + ", ".join(
    [
        _auto("id", "'***-**-' || right(id, 4)"),
        _auto("tenant_id", "'***-**-' || right(tenant_id, 4)"),
        _auto("region_code", "'***-**-' || right(region_code, 4)"),
        _auto("email", q.mask_email("email")),
        _auto("full_name", f"CASE WHEN full_name IS NOT NULL THEN {q.first_name(masking.READ_MASK_SEED, 'id')} END"),
        _auto("created_at", "CAST(NULL AS TIMESTAMPTZ)"),
        _auto("national_id_encrypted", "CAST(NULL AS BLOB)"),
        _auto("valid_from", "CAST(NULL AS TIMESTAMPTZ)"),
        _auto("valid_to", "CAST(NULL AS TIMESTAMPTZ)"),
        _auto("ssn", "'***-**-' || right(ssn, 4)"),
        _auto("national_id_number", "CAST(NULL AS BIGINT)"),
    ]
) + " FROM app_users"

MASKING_REPORT_SQL = """
SELECT table_name, column_name, masking_rule, hidden_values FROM (
    SELECT 'app_users' AS table_name, 'email' AS column_name, 'partial_email' AS masking_rule, count(email) AS hidden_values FROM app_users
    UNION ALL SELECT 'app_users', 'full_name', 'fake_first_name', count(full_name) FROM app_users
    UNION ALL SELECT 'app_users', 'national_id_encrypted', 'null', count(national_id_encrypted) FROM app_users
    UNION ALL SELECT 'app_users', 'national_id_number', 'null', count(national_id_number) FROM app_users
    UNION ALL SELECT 'app_users', 'ssn', 'partial_last4', count(ssn) FROM app_users
    UNION ALL SELECT 'user_history', 'email', 'partial_email', count(email) FROM user_history
    UNION ALL SELECT 'user_history', 'full_name', 'fake_first_name', count(full_name) FROM user_history
    UNION ALL SELECT 'user_history', 'national_id_encrypted', 'null', count(national_id_encrypted) FROM user_history
    UNION ALL SELECT 'user_history', 'national_id_number', 'null', count(national_id_number) FROM user_history
    UNION ALL SELECT 'user_history', 'ssn', 'partial_last4', count(ssn) FROM user_history
) ORDER BY table_name, column_name
"""

MASK_GENERALIZE_SQL = f"""
SELECT DISTINCT id, region_code,
       CAST(floor(national_id_number / {NATIONAL_ID_WIDTH}.0) * {NATIONAL_ID_WIDTH} AS BIGINT) AS national_id_range_start
FROM app_users
"""

MASK_NOISE_SQL = f"""
WITH log AS (SELECT DISTINCT id, metadata FROM query_log),
lat AS (
    SELECT id,
           CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT'
                     AND json_type(metadata, '$.latency_ms') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(metadata, '$.latency_ms') AS BIGINT) END AS latency_ms
    FROM log
)
SELECT id, latency_ms,
       latency_ms * (1.0 + ({q.unit_interval(NOISE_SEED, 'noise', 'id')} * 2.0 - 1.0) * {NOISE_RATIO}) AS latency_noisy
FROM lat
"""

ANONYMIZE_SNAPSHOT_SQL = (
    q.anonymized_users("app_users", STAGING_SEED, "live")
    + " UNION ALL "
    + q.anonymized_users("user_history", STAGING_SEED, "history")
)

ENVIRONMENT_VIEW_SQL = q.anonymized_users("app_users", STAGING_SEED)
