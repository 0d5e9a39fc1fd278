"""Web archives: write pages as WARC records, normalise the compression, read them back.

Archives often arrive as one gzip stream over the whole file, which can only
be read from its start.  The normaliser inflates such a stream once, rewrites
every record as a gzip member of its own and puts an index of offsets beside
the file, so that any record can be read alone.  Files go to storage that all
executors share; each task writes files under new names, and only those that a
finished task reports are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from terrane.llm.tables import written
from terrane.session import run_dir

# Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
# Uncompressed bytes after which a task starts its next archive.
ARCHIVE_BYTES = 64 << 20
DATE = "1970-01-01T00:00:00Z"
FILES = "archive string, records long"
RECORDS = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
    "payload binary"
)


def _fields(named: dict[str, str | int | None]) -> bytes:
    lines = [f"{k}: {re.sub(r'[\r\n]+', '%0A', str(v))}\r\n" for k, v in named.items() if v is not None]
    return "".join(lines).encode("utf-8", "surrogatepass") + b"\r\n"


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _page_id(record_id: str | None) -> int | None:
    return int(record_id[10:-1]) if record_id and record_id.startswith("<urn:page:") else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same one."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = _fields({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id), "WARC-Date": DATE, "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    })
    return b"WARC/1.1\r\n" + head + block + b"\r\n\r\n"


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    named = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        named[name.strip().lower()] = value.strip()
    return named


def raw_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record in an inflated archive; a cut last record is an error."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        named = _read_fields(stream)
        size = int(named["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {named.get('warc-record-id')} is cut")
        yield named, version + _fields(named) + block + b"\r\n\r\n"


def normalise(source: BinaryIO, target: BinaryIO) -> list[dict]:
    """Rewrite a whole-file gzip stream with one member per record; return the index of the new file."""
    index, offset = [], 0
    with gzip.GzipFile(fileobj=source) as stream:
        for named, data in raw_records(stream):
            member = gzip.compress(data, 6, mtime=0)
            target.write(member)
            index.append({"id": named.get("warc-record-id"), "offset": offset, "length": len(member)})
            offset += len(member)
    return index


def arrow_uri(uri: str) -> str:
    """A folder's URI as Arrow reads it: Spark's s3a and s3n are its s3."""
    return re.sub(r"\As3[an]://", "s3://", uri)


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path in it."""
    return fs.FileSystem.from_uri(arrow_uri(uri))


def _write_streams(frames: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    """Pages into archives that are one gzip stream each."""
    store, root = store_of(folder)
    rows = (row for frame in frames for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False))
    row = next(rows, None)
    while row is not None:
        name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as file, gzip.GzipFile(
            fileobj=file, mode="wb", compresslevel=1
        ) as stream:
            while row is not None and size < ARCHIVE_BYTES:
                size += stream.write(record(*row))
                count += 1
                row = next(rows, None)
        yield pd.DataFrame({"archive": [name], "records": [count]})


def _normalise_files(frames: Iterator[pd.DataFrame], folder: str, target: str) -> Iterator[pd.DataFrame]:
    store, root = store_of(folder)
    _, out = store_of(target)
    for frame in frames:
        for archive in frame["archive"]:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with store.open_input_stream(f"{root}/{archive}", compression=None) as source:
                with store.open_output_stream(f"{out}/{name}", compression=None) as sink:
                    index = normalise(source, sink)
            with store.open_output_stream(f"{out}/{name}.index") as sidecar:
                sidecar.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
            yield pd.DataFrame({"archive": [name], "records": [len(index)]})


def _page(data: bytes) -> tuple:
    """A RECORDS row from one inflated record."""
    head, _, block = data.partition(b"\r\n\r\n")
    named = _read_fields(io.BytesIO(head.partition(b"\r\n")[2] + b"\r\n\r\n"))
    http, _, rest = block.partition(b"\r\n\r\n")
    size = int(_read_fields(io.BytesIO(http.partition(b"\r\n")[2] + b"\r\n\r\n"))["content-length"])
    revisit = named["warc-type"] == "revisit"
    digest = base64.b32decode(named["warc-payload-digest"].removeprefix("sha1:")).hex()
    payload = None if revisit else rest[:size]
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {named['warc-record-id']} is damaged")
    return (
        _page_id(named["warc-record-id"]), named.get("warc-target-uri"), named["warc-type"], size, digest,
        _page_id(named.get("warc-refers-to")), payload,
    )


def _read_files(frames: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    store, root = store_of(folder)
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]

    def batch(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=names)
        return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    for frame in frames:
        for archive in frame["archive"]:
            with store.open_input_stream(f"{root}/{archive}.index") as sidecar:
                index = [json.loads(line) for line in sidecar.read().splitlines()]
            rows, held = [], 0
            with store.open_input_file(f"{root}/{archive}") as file:
                for entry in index:
                    file.seek(entry["offset"])
                    data = gzip.decompress(file.read(entry["length"]))
                    rows.append(_page(data))
                    held += len(data)
                    if held > ARCHIVE_BYTES // 4:
                        yield batch(rows)
                        rows, held = [], 0
            yield batch(rows)


def _records_of(pages: DataFrame, folder: str) -> DataFrame:
    """Columns page_id, url, payload and refers_to for each page."""
    body = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), body.alias("payload"))
    large = F.octet_length("payload") >= LEAST_REVISIT
    shared = written(
        rows.where(large).groupBy(F.sha1("payload").alias("digest"))
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"),
        f"{folder}/shared",
    )
    refers = F.when(F.coalesce(F.col("page_id") != F.col("response"), F.col("response").isNotNull()), F.col("response"))
    return (
        rows.withColumn("own", F.when(large, F.sha1("payload")))
        .join(shared, F.col("own") == F.col("digest"), "left")
        .select("page_id", "url", "payload", refers.alias("refers_to"))
    )


def archive_pages(pages: DataFrame) -> tuple[DataFrame, str]:
    """Write a record for every page (page_id, url, html) into archives of one gzip stream each.

    Of pages with the same payload of at least 1000 bytes, the one with the
    largest page_id is a response and the others revisit it.  A null html is
    an empty payload.  Returns the list of archives and their folder.
    """
    folder = run_dir(pages.sparkSession, "warc")
    files = f"{_made(folder)}"
    streams = _records_of(pages, folder).mapInPandas(partial(_write_streams, folder=files), FILES)
    return written(streams, f"{folder}/streams"), files


def _made(folder: str) -> str:
    """A new folder for archives below `folder`, as a URI."""
    target = f"{folder}/{uuid.uuid4().hex}"
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    store, path = store_of(target)
    store.create_dir(path, recursive=True)
    return target


def _one_task_each(archives: DataFrame) -> DataFrame:
    return archives.repartition(max(1, archives.count()))


def normalise_archives(archives: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """Rewrite the listed archives of `folder` with a gzip member per record and an index beside each."""
    own = run_dir(archives.sparkSession, "warc")
    target = _made(own)
    rewritten = _one_task_each(archives).mapInPandas(partial(_normalise_files, folder=folder, target=target), FILES)
    return written(rewritten, f"{own}/normalised"), target


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed normalised archives; revisits have no payload."""
    return _one_task_each(archives).mapInPandas(partial(_read_files, folder=folder), RECORDS)
