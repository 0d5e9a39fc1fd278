"""Reports and dashboards: tenant overviews, traffic, sync health and metrics.

Aggregates run before joins (partial aggregation absorbs hot tenants), and
adaptive execution broadcasts a dimension table where its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrane.functions import json_text

# Lag thresholds of the sync alerts, in bytes (100 MiB and 500 MiB).
LAG_OK_BYTES = 100 * 1024 * 1024
LAG_WARNING_BYTES = 500 * 1024 * 1024


def top_distinct(df: DataFrame, order: Sequence[Column], key: Sequence[str], k: int, offset: int = 0) -> DataFrame:
    """Rows ``offset`` to ``offset + k`` of ``df`` ordered by ``order``, one per ``key``.

    Rows equal in ``key`` must be copies.  Instead of deduplicating the whole
    table (a full shuffle), this takes the top n rows with a per-partition
    heap, widening n until it holds enough distinct keys; the result is exact.
    """
    want = k + offset
    n = max(want, 1)
    while True:
        cand = df.orderBy(*order).limit(n)
        stats = cand.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(c) for c in key]).alias("keys")).first()
        if stats["keys"] >= want or stats["rows"] < n:
            break
        n *= 4
    out = cand.dropDuplicates(list(key)).orderBy(*order)
    if offset:
        out = out.offset(offset)
    return out.limit(k)


PAGE_RANGE = "page_range"


def store_pages(df: DataFrame, key: Sequence[str], path: str, ranges: int) -> None:
    """Store ``df``, one row per ``key``, in ``ranges`` consecutive ranges of the key, for reading pages from.

    Rows equal in ``key`` must be copies.
    """
    placed = df.dropDuplicates(list(key)).repartitionByRange(ranges, *key).withColumn(PAGE_RANGE, F.spark_partition_id())
    placed.sortWithinPartitions(*key).write.partitionBy(PAGE_RANGE).parquet(path)


def stored_page(pages: DataFrame, key: Sequence[str], offset: int, size: int) -> DataFrame:
    """Rows ``offset`` to ``offset + size`` in ascending order of ``key``, from a table by ``store_pages``.

    The number of rows per range, read from the files' footers, leads to the
    ranges that hold the page.  Only these are read, however deep it lies.
    """
    counts = pages.groupBy(PAGE_RANGE).count().orderBy(PAGE_RANGE).collect()
    before, first, wanted = 0, 0, []
    for number, count in counts:
        if before + count > offset and before < offset + size:
            first = first if wanted else before
            wanted.append(number)
        before += count
    found = pages.where(F.col(PAGE_RANGE).isin(wanted)).drop(PAGE_RANGE)
    return found.orderBy(*key).offset(offset - first if wanted else 0).limit(size)


def alert_level(lag: Column) -> Column:
    """'OK' under 100 MiB, 'WARNING' under 500 MiB, else 'CRITICAL' (also for NULL)."""
    return (
        F.when(lag.isNull(), F.lit("CRITICAL"))
        .when(lag < LAG_OK_BYTES, F.lit("OK"))
        .when(lag < LAG_WARNING_BYTES, F.lit("WARNING"))
        .otherwise(F.lit("CRITICAL"))
    )


def size_label(n_bytes: Column) -> Column:
    """Human size in powers of 1024: the first unit whose rounded value is under 10240."""
    units = ["bytes", "kB", "MB", "GB", "TB"]
    out = None
    for i, unit in reversed(list(enumerate(units))):
        v = F.round(n_bytes.cast("double") / float(1024**i)).cast("bigint")
        text = F.concat(v.cast("string"), F.lit(" " + unit))
        out = text if out is None else F.when(v < 10240, text).otherwise(out)
    return out


def age_label(age_seconds: Column) -> Column:
    """'just now', 'Nm ago', 'Nh ago' or 'Nd ago', rounded down."""
    a = age_seconds
    return (
        F.when(a < 60, F.lit("just now"))
        .when(a < 3600, F.concat(F.floor(a / 60).cast("string"), F.lit("m ago")))
        .when(a < 86400, F.concat(F.floor(a / 3600).cast("string"), F.lit("h ago")))
        .otherwise(F.concat(F.floor(a / 86400).cast("string"), F.lit("d ago")))
    )


def tenant_overview(projects: DataFrame, users: DataFrame) -> DataFrame:
    """Every tenant with its residency settings and user count, newest first."""
    counts = users.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("user_count"))
    return (
        projects.select("tenant_id", "company_name", "region_pin", "fpe_enabled", "region_code", "created_at")
        .join(counts, "tenant_id", "left")
        .withColumn("user_count", F.coalesce(F.col("user_count"), F.lit(0)).cast("bigint"))
        .orderBy(F.col("created_at").desc(), F.col("tenant_id").asc())
    )


def traffic_feed(log: DataFrame, projects: DataFrame, k: int = 20) -> DataFrame:
    """The newest k logged requests with tenant names and metadata fields."""
    newest = top_distinct(log, [F.col("occurred_at").desc(), F.col("id").desc()], ["id"], k)
    names = projects.select("tenant_id", F.col("company_name").alias("_company"))
    joined = newest.join(names, "tenant_id", "left")
    joined = joined.withColumn("_is_object", json_text.json_object(F.col("metadata")).isNotNull())

    def field(name: str, default, cast: str | None = None) -> Column:
        raw = F.get_json_object(F.col("metadata"), f"$.{name}")
        value = raw.try_cast(cast) if cast else raw
        present = F.col("_is_object") & raw.isNotNull() & (raw != "") & value.isNotNull()
        return F.when(present, value).otherwise(F.lit(default))

    return (
        joined.select(
            "id", "event_type", "title", "description", "tenant_id", "region_code", "occurred_at",
            F.coalesce(F.col("_company"), F.lit("public")).alias("company_name"),
            field("gateway_node", "L7-Edge-Unknown").alias("gateway_node"),
            field("asn", "Unknown ASN").alias("asn"),
            field("ip", "0.0.0.0").alias("ip"),
            field("latency_ms", 0, "bigint").cast("bigint").alias("latency_ms"),
        )
        .orderBy(F.col("occurred_at").desc(), F.col("id").desc())
    )


# Share of a day's requests that are at most as slow as the reported latency.
LATENCY_SHARE = "0.95"


def daily_usage(log: DataFrame) -> DataFrame:
    """Per tenant and UTC day: requests, failures, acting users and the 95th percentile of latency.

    Retried copies of an event count once.  Events without a tenant are a
    group of their own.  The percentile is exact: requests are counted per
    latency value, and running sums over the distinct values find the one at
    position ceil(0.95 * n), so a busy tenant's requests are never sorted or
    collected together.
    """
    group, value = ["tenant_id", "usage_day"], F.col("latency_ms")
    day = F.to_date("occurred_at").alias("usage_day")
    latency = json_text.integer_member(F.col("metadata"), "latency_ms").alias("latency_ms")
    events = log.select("id", "tenant_id", day, (F.col("event_type") == "ERROR").alias("failed"), latency)
    per_value = events.dropDuplicates(["id"]).groupBy(*group, "latency_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failures")
    )
    whole, measured = Window.partitionBy(*group), F.when(value.isNotNull(), F.col("n"))
    so_far = whole.orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = per_value.withColumns({"_upto": F.sum(measured).over(so_far), "_all": F.sum(measured).over(whole)})
    reached = F.col("_upto") >= F.ceil(F.lit(LATENCY_SHARE).cast("decimal(3,2)") * F.col("_all"))
    usage = placed.groupBy(*group).agg(
        F.sum("n").alias("requests"), F.sum("failures").alias("failed_requests"),
        F.min(F.when(reached, value)).alias("latency_p95_ms"),
    )
    actors = log.select(F.col("tenant_id").alias("_tenant"), day.alias("_day"), "actor_id").groupBy("_tenant", "_day").agg(
        F.count_distinct("actor_id").alias("actors")
    )
    same = F.col("tenant_id").eqNullSafe(F.col("_tenant")) & (F.col("usage_day") == F.col("_day"))
    return usage.join(actors, same).select(*group, "requests", "failed_requests", "actors", "latency_p95_ms")


def replication_lag(slots: DataFrame, sessions: DataFrame, head: int) -> DataFrame:
    """Lag of each sync consumer behind the change-log head, with alert and client."""
    clients = (
        sessions.where(F.col("is_active") & F.col("backend_pid").isNotNull())
        .groupBy(F.col("backend_pid").alias("active_pid"))
        .agg(F.min("id").alias("client"))
    )
    lag = F.lit(head) - F.col("confirmed_flush_lsn")
    return slots.join(clients, "active_pid", "left").select(
        "slot_name", "plugin", "slot_type", "active",
        F.coalesce(lag, F.lit(0)).cast("bigint").alias("lag_bytes"),
        alert_level(lag).alias("alert_level"),
        F.coalesce(F.col("client"), F.lit("not connected")).alias("client"),
        "confirmed_flush_lsn",
    )


def sanitized_name(name: Column) -> Column:
    """Company name lower-cased with spaces removed, as clients send namespaces."""
    return F.replace(F.lower(name), F.lit(" "), F.lit(""))


def first_tenant_by(projects: DataFrame, key: Column, alias: str) -> DataFrame:
    """One row per key value (column ``alias + '_key'``): the tenant of the earliest
    created project with that key, then the smallest id."""
    return projects.groupBy(key.alias(alias + "_key")).agg(
        F.min_by(F.col("tenant_id"), F.struct("created_at", "id")).alias(alias)
    )


def resolve_tenant(requests: DataFrame, projects: DataFrame, column: str = "namespace") -> DataFrame:
    """Adds tenant_id and match_kind: exact company name first, then its sanitized form."""
    exact = first_tenant_by(projects, F.col("company_name"), "_exact")
    loose = first_tenant_by(projects, sanitized_name(F.col("company_name")), "_loose")
    ns = F.col(column)
    out = requests.join(exact, ns == F.col("_exact_key"), "left")
    out = out.join(loose, ns == F.col("_loose_key"), "left")
    return (
        out.withColumn(
            "match_kind",
            F.when(F.col("_exact").isNotNull(), F.lit("exact")).when(F.col("_loose").isNotNull(), F.lit("sanitized")),
        )
        .withColumn("tenant_id", F.coalesce("_exact", "_loose"))
        .drop("_exact", "_loose", "_exact_key", "_loose_key")
    )


def recent_event_count(log: DataFrame, now: Column, days: int = 30) -> DataFrame:
    """Events per tenant from ``now - days`` to ``now``, both inclusive."""
    since = now - F.make_dt_interval(F.lit(days))
    return (
        log.where((F.col("occurred_at") >= since) & (F.col("occurred_at") <= now))
        .groupBy("tenant_id")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def platform_metrics(projects: DataFrame, users: DataFrame, history: DataFrame, changes: DataFrame) -> DataFrame:
    """One row: tenants, users (and per region), history rows and distinct writes."""
    rc = F.col("region_code")
    u = users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(rc == "US").alias("us_users"),
        F.count_if(rc == "EU").alias("eu_users"),
        F.count_if(rc == "AF").alias("af_users"),
    )
    p = projects.agg(F.count(F.lit(1)).alias("tenant_count"))
    h = history.agg(F.count(F.lit(1)).alias("history_rows"))
    w = changes.where(F.col("op").isin("I", "U", "D")).agg(F.count_distinct("seq").alias("total_writes"))
    return (
        p.crossJoin(u).crossJoin(h).crossJoin(w)
        .select(*[F.col(c).cast("bigint") for c in
                  ["tenant_count", "total_users", "us_users", "eu_users", "af_users", "history_rows", "total_writes"]])
    )


def writer_tenant(changes: DataFrame) -> DataFrame:
    """One row per change (by seq) with ``writer_tenant``: its own tenant for I and U,
    the tenant of the id's latest earlier I or U (by commit_ts, seq) for D."""
    from terrane.operators import sequences

    c = changes.where(F.col("op").isin("I", "U", "D")).dropDuplicates(["seq"])
    upsert = F.when(F.col("op").isin("I", "U"), F.struct("tenant_id"))
    c = sequences.last_before(c, "id", ["commit_ts", "seq"], upsert, "_prev")
    # A delete without an id names no user, so it has no writer tenant.
    deleted = F.when(F.col("id").isNotNull(), F.col("_prev.tenant_id"))
    return c.withColumn("writer_tenant", F.when(F.col("op") == "D", deleted).otherwise(F.col("tenant_id"))).drop("_prev")


def tenant_metrics(projects: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """Per tenant: user rows, writes, and the rows counted toward its home region."""
    rows = users.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("total_user_rows"))
    writes = (
        writer_tenant(changes).where(F.col("writer_tenant").isNotNull())
        .groupBy(F.col("writer_tenant").alias("tenant_id")).agg(F.count(F.lit(1)).alias("total_writes"))
    )
    out = projects.select("tenant_id", "region_code").join(rows, "tenant_id", "left").join(writes, "tenant_id", "left")
    total = F.coalesce(F.col("total_user_rows"), F.lit(0)).cast("bigint")

    def home(code: str) -> Column:
        return F.when(F.col("region_code") == code, total).otherwise(F.lit(0)).cast("bigint")

    return out.select(
        "tenant_id", total.alias("total_user_rows"),
        F.coalesce(F.col("total_writes"), F.lit(0)).cast("bigint").alias("total_writes"),
        home("US").alias("us_user_rows"), home("EU").alias("eu_user_rows"), home("AF").alias("af_user_rows"),
    )


def rounded_share(part: Column, total: Column) -> Column:
    """round(100 * part / total) with halves up, in exact integer arithmetic; 0 for total 0."""
    return F.when(total == 0, F.lit(0)).otherwise(F.floor((part * 200 + total) / (total * 2))).cast("int")


def region_share(users: DataFrame, regions: Sequence[str] = ("US", "EU", "AF")) -> DataFrame:
    """Each storage region's rows and rounded share of all rows; every region present."""
    rc = F.col("region_code")
    counts = users.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(rc == r).alias(r) for r in regions])
    long = counts.unpivot(["total"], list(regions), "region_code", "user_rows")
    return long.select(
        "region_code", F.col("user_rows").cast("bigint"), rounded_share(F.col("user_rows"), F.col("total")).alias("share_pct")
    )


def active_sessions_by_region(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("is_active")).groupBy("region_code").agg(F.count(F.lit(1)).alias("active_sessions"))


def latest_sync_by_tenant(sessions: DataFrame, now: Column) -> DataFrame:
    """When each tenant last synced, its furthest flushed position and an age label."""
    agg = sessions.groupBy("tenant_id").agg(
        F.max("connected_at").alias("last_connected_at"), F.max("last_flush_lsn").alias("last_flush_lsn")
    )
    age = F.floor((F.unix_micros(now) - F.unix_micros(F.col("last_connected_at"))) / 1_000_000)
    return agg.select("tenant_id", "last_connected_at", "last_flush_lsn", age_label(age).alias("age_label"))


def tenant_sync_lag(sessions: DataFrame, head: int) -> DataFrame:
    """Each tenant's sync freshness: furthest flushed position against the head."""
    agg = sessions.groupBy("tenant_id").agg(
        F.count_if(F.col("is_active")).cast("bigint").alias("active_sessions"),
        F.max("last_flush_lsn").alias("max_flush_lsn"),
    )
    lag = F.lit(head) - F.col("max_flush_lsn")
    return agg.select("tenant_id", "active_sessions", "max_flush_lsn", lag.cast("bigint").alias("lag_bytes"),
                      alert_level(lag).alias("alert_level"))


def reconcile_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, with the sorted list of all table names on every row."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).withColumn("table_name", F.lit(n))
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    names = F.array_join(F.array_sort(F.array(*[F.lit(n) for n in tables])), ", ")
    return out.select("table_name", "row_count", names.alias("table_list"))


def storage_estimate(projects: DataFrame, total_bytes: int) -> DataFrame:
    """Total storage split evenly across tenants, with a human-readable size."""
    n = projects.agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("_n"))
    share = F.floor(F.lit(total_bytes) / F.col("_n")).cast("bigint")
    return projects.crossJoin(F.broadcast(n)).select(
        "tenant_id", share.alias("storage_est_bytes"), size_label(share).alias("storage_est")
    )


def volume_by_region(transactions: DataFrame, region_col: str = "region", amount_col: str = "amount") -> DataFrame:
    """Transaction count and exact decimal volume per region."""
    return transactions.groupBy(F.col(region_col).alias("region")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col(amount_col).cast("decimal(18,2)")).alias("volume"),
    )
