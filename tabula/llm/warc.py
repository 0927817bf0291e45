"""Writing and reading WARC archives, and joining their records into captures.

A capture is a web transaction: a request, a response (or a revisit, when its payload is stored with
another response) and metadata, tied together by their concurrent-to identifiers. Archives are gzip
files with one member per record, written and read as streams by the tasks themselves. Writers return
the files that were finished: what a lost task left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.llm.storage import stored
from tabula.session import fresh_dir

#: Columns of a record: its type and identifiers, where it comes from, and its content.
RECORD = "record_type string, record_id string, concurrent_to array<string>, refers_to string, target_uri string, payload_digest string, content_type string, block binary"
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "concurrent_to": "WARC-Concurrent-To",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30


def record_bytes(record: dict) -> bytes:
    """One record as it stands in an archive, with a header line for every identifier in
    ``concurrent_to``. Line ends inside header values become spaces."""
    values = [(header, record[name]) for name, header in FIELDS.items() if record[name] is not None]
    values = [(header, one) for header, value in values for one in (value if isinstance(value, list) else [value])]
    lines = ["WARC/1.1", *(f"{header}: {' '.join(str(value).split())}" for header, value in values)]
    if record["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    block = record["block"] or b""
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_archive(stream: BinaryIO, types: tuple[str, ...]) -> Iterator[dict]:
    """The records of the given types, in order, from an uncompressed stream."""
    names = {header.lower(): name for name, header in FIELDS.items()}
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        size, record = 0, dict.fromkeys(FIELDS)
        while (line := stream.readline()).strip():
            header, _, value = line.decode("utf-8", "replace").partition(":")
            header, value = header.strip().lower(), value.strip()
            if header == "content-length":
                size = int(value)
            elif header == "warc-concurrent-to":
                record["concurrent_to"] = [*(record["concurrent_to"] or []), value]
            elif header in names:
                record[names[header]] = value
        block = stream.read(size)
        if record["record_type"] in types:
            yield record | {"block": block}


def write_archives(records: DataFrame, name: str = "archives") -> DataFrame:
    """Writes ``records`` (columns of ``RECORD``) to archives in a new folder of the shared checkpoint
    folder. Returns ``path`` and ``records`` of every finished archive."""
    folder = fresh_dir(records.sparkSession, name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        sink, path, count = None, "", 0
        for batch in batches:
            for record in batch.to_pylist():
                if sink is None:
                    path, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    sink = store.open_output_stream(path, compression=None)
                sink.write(gzip.compress(record_bytes(record), 5))
                count += 1
                if sink.tell() >= FILE_BYTES:
                    sink.close()
                    sink = None
                    yield _file(path, count)
        if sink is not None:
            sink.close()
            yield _file(path, count)

    return stored(records.select(*_names()).mapInArrow(write, "path string, records long"), f"{name}-files").withColumn("folder", F.lit(folder))


def _names() -> list[str]:
    return [*FIELDS, "block"]


def _file(path: str, count: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], ["path", "records"])


def read_records(archives: DataFrame, *types: str, bare: tuple[str, ...] = ()) -> DataFrame:
    """The records of the given types in ``archives`` (``path`` within the file system of ``folder``); those of
    the types ``bare`` come without their content.
    Every archive is read as a stream, by one task, a few megabytes at a time; there are as many tasks
    as archives, since a path's own size says nothing about the work behind it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, folder in zip(batch.column("path").to_pylist(), batch.column("folder").to_pylist()):
                store, _ = fs.FileSystem.from_uri(folder)
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as plain:
                    held, size = [], 0
                    for record in read_archive(io.BufferedReader(plain, 1 << 20), types + bare):
                        if record["record_type"] in bare:
                            record["block"] = b""
                        held.append(record)
                        size += len(record["block"])
                        if size > 1 << 23 or len(held) >= 10_000:
                            yield _records(held)
                            held, size = [], 0
                    yield _records(held)

    spread = archives.select("path", "folder").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, RECORD)


def _records(held: list[dict]) -> pa.RecordBatch:
    kinds = [pa.list_(pa.string()) if name == "concurrent_to" else pa.string() for name in FIELDS] + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in held], kind) for n, kind in zip(_names(), kinds)], _names())


def captures(archives: DataFrame) -> DataFrame:
    """One row per response or revisit in ``archives``: ``record_id``, ``record_type``, ``target_uri``,
    ``refers_to``, ``payload_digest``, ``response`` (HTTP head and body), ``requests`` and ``metadata``.

    ``requests`` and ``metadata`` are arrays of ``record_id``, ``content_type`` and ``block``, by identifier,
    null for none. A record belongs to every response whose identifier it names as concurrent, or that
    names it. Records that are tied to no response here make no row; a record that repeats another's
    identifier and content counts once. Archives are read twice, so that payloads move once and are never
    stored again: for the ties between records, and for the responses.
    """
    ties = stored(read_records(archives, "request", "metadata", bare=("response", "revisit")), "archive-ties")
    main = read_records(archives, "response", "revisit")
    parts = ties.where("record_type in ('request', 'metadata')")
    naming = parts.select("record_id", F.explode("concurrent_to").alias("owner"))
    named = ties.where("record_type in ('response', 'revisit')").select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("owner"))
    part = F.struct("record_id", "content_type", "block")
    of = lambda kind: F.array_sort(F.collect_set(F.when(F.col("record_type") == kind, part)))
    found = parts.join(naming.unionByName(named).distinct(), "record_id").groupBy("owner").agg(of("request").alias("requests"), of("metadata").alias("metadata"))
    whole = main.drop("concurrent_to", "content_type").withColumnRenamed("block", "response")
    some = lambda name: F.when(F.size(name) > 0, F.col(name)).alias(name)
    return whole.join(found, F.col("record_id") == F.col("owner"), "left").select(*whole.columns, some("requests"), some("metadata"))


def header_value(block: Column, name: str) -> Column:
    """The value of a header line in an HTTP head or a list of WARC fields."""
    return F.regexp_extract(block.cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def base32_digest(sha1_hex: str) -> str:
    """A SHA-1 digest as archives write it."""
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def responses(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Response and revisit records of ``pages`` (``page_id``, ``record_id``, ``url``, ``payload``).

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with the largest ``page_id``
    is the response. The others are revisits: they name it and keep their HTTP head, which tells the
    payload's length, but not the payload. Only digests and ids are grouped, so a payload shared by
    very many pages costs one row each. Rows that repeat a ``record_id`` are written again each. Pages
    without a ``page_id`` come last among equal payloads.
    """
    of = pages.select("page_id", "record_id", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    firsts = of.where(F.col("size") >= min_bytes).groupBy("sha1", "size").agg(F.max_by("record_id", "page_id").alias("first"))
    again = of.join(firsts, ["sha1", "size"]).where("record_id <> first").select("record_id", "first").distinct()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("payload_digest")
            coded = [f"sha1:{base32_digest(x)}" for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, "payload_digest", pa.array(coded, pa.string()))

    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    records = pages.join(again, "record_id", "left").select(
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        "record_id",
        F.lit(None).cast("array<string>").alias("concurrent_to"),
        F.col("first").alias("refers_to"),
        F.col("url").alias("target_uri"),
        F.sha1("payload").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.when(F.col("first").isNull(), F.concat(head.cast("binary"), F.col("payload"))).otherwise(head.cast("binary")).alias("block"),
    )
    return records.mapInArrow(digests, RECORD)
