import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from terrane.plans.reports import TRAFFIC_FEED_SQL
from terrane.sources.tables import schema
from terrane.streaming import traffic


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_table(src, dest, parts, key):
    """Write the table in ``parts`` files, shuffled out of key order, so a stream sees several batches."""
    table = pq.read_table(src)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    os.makedirs(dest, exist_ok=True)
    size = (n + parts - 1) // parts
    paths = []
    for p in range(parts):
        idx = order[p * size:(p + 1) * size]
        path = os.path.join(dest, f"part-{p:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def test_live_totals_restart_keeps_counts(spark, odd_root, scratch):
    staged = os.path.join(scratch, "staged")
    feed = os.path.join(scratch, "feed")
    paths = _split_table(os.path.join(odd_root, "query_log.parquet"), staged, 3, "id")
    os.makedirs(feed)
    out, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    for start, stop in ((0, 1), (1, 3)):
        for p in paths[start:stop]:
            os.link(p, os.path.join(feed, os.path.basename(p)))
        q = traffic.start_totals(traffic.log_stream(spark, feed), out, ckpt, {"availableNow": True})
        q.awaitTermination()
    got = spark.read.parquet(out).first()
    log = spark.read.parquet(f"{odd_root}/query_log.parquet")
    assert got.total_requests == log.count()
    assert got.failed_requests == log.where("event_type = 'ERROR'").count()


def _log_in_folders(spark, folder):
    """Made-up events, one of them twice, and a project, each table stored as a folder of files."""
    day = dt.datetime(2025, 3, 1)
    events = [(f"e{k}", "ERROR" if k % 3 == 0 else "READ", "t", None, "x", "AF", "Acme" if k % 2 else None, None, None, None, day)
              for k in [*range(9), 8]]
    project = ("p", "d", "acme", "Acme", day, None, "EU", False, None, 1)
    for name, rows in (("query_log", events), ("projects", [project])):
        spark.createDataFrame(rows, schema(name)).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder
