"""Declared schemas of the platform's tables and a reader for them.

Schemas are fixed and declared rather than inferred, so batch and streaming
reads agree and a malformed file fails loudly instead of widening a type.
Tables live as Parquet under one root folder: ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

USERS_DDL = (
    "id string, tenant_id string, region_code string, email string, "
    "full_name string, created_at timestamp, national_id_encrypted binary, "
    "valid_from timestamp, valid_to timestamp, ssn string, national_id_number bigint"
)

SCHEMAS_DDL = {
    "projects": (
        "id string, developer_id string, tenant_id string, company_name string, "
        "created_at timestamp, region_pin string, region_code string, "
        "fpe_enabled boolean, fpe_enabled_at timestamp, fpe_key_version int"
    ),
    "app_users": USERS_DDL,
    "user_history": USERS_DDL,
    "user_changes": (
        "seq bigint, lsn bigint, commit_ts timestamp, op string, table_name string, "
        "origin string, id string, tenant_id string, region_code string, email string, "
        "full_name string, created_at timestamp, ssn string, national_id_number bigint"
    ),
    "posts": (
        "id string, user_region_code string, user_id string, content string, "
        "created_at timestamp, valid_from timestamp, valid_to timestamp"
    ),
    "likes": (
        "id string, post_id string, user_region_code string, user_id string, "
        "created_at timestamp"
    ),
    "query_log": (
        "id string, event_type string, title string, description string, "
        "tenant_id string, region_code string, namespace string, client_ip string, "
        "actor_id string, metadata string, occurred_at timestamp"
    ),
    "column_policies": (
        "id string, project_id string, table_name string, column_name string, "
        "fpe_type string, created_at timestamp, created_by string"
    ),
    "key_rotations": (
        "id string, project_id string, rotated_at timestamp, rotated_by string, "
        "key_version_from int, key_version_to int, rotation_reason string, "
        "retention_days int"
    ),
    "sync_sessions": (
        "id string, tenant_id string, region_code string, sub string, "
        "connected_at timestamp, disconnected_at timestamp, last_flush_lsn bigint, "
        "client_user_agent string, is_active boolean, backend_pid bigint"
    ),
    "replication_slots": (
        "slot_name string, plugin string, slot_type string, active boolean, "
        "active_pid bigint, restart_lsn bigint, confirmed_flush_lsn bigint"
    ),
    "payments": (
        "id string, tenant_id string, user_id string, card_number string, "
        "amount_cents bigint, paid_at timestamp"
    ),
    "api_keys": (
        "id string, project_id string, name string, key_type string, status string, "
        "created_at timestamp, revoked_at timestamp, last_used_at timestamp"
    ),
    "stored_tokens": (
        "id string, project_id string, table_name string, column_name string, "
        "token string, key_version int, stored_at timestamp"
    ),
    "touched_rows": "event_id string, region_code string, user_id string",
    "asn_ranges": "ip_start bigint, ip_end bigint, asn bigint, org string, timezone string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
        "c_mktsegment string"
    ),
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


def schema(name: str) -> StructType:
    """The declared Spark schema of table ``name``."""
    return StructType.fromDDL(SCHEMAS_DDL[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Table ``name`` as the path of a file stream, whether it is one file or a folder of files.

    A stream takes a plain path for a folder; a pattern may match either.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(root, name))


class Tables:
    """Lazy access to every table under one root: ``Tables(spark, root).app_users``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS_DDL:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
