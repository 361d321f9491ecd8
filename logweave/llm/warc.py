"""Web archives: pages written as WARC records and read back through an index.

Every record is its own gzip member, so it can be read alone. The index holds
the file, offset, length, URL and payload digest of each record; a reader picks
records there first and then fetches them in few long reads, because records
that lie close together are read at once.

A payload that occurs more than once is stored once: the record of the largest
page id carries it, and the others are revisits that name that page.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import part_name, shared_uri

# Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 0
# An archive file is closed beyond this size.
FILE_BYTES = 256 << 20
# Records at most this far apart are fetched by one read, of at most this length.
MAX_GAP = 64 << 10
MAX_READ = 8 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_DDL = "uri STRING, offset BIGINT, length BIGINT, page_id BIGINT, url STRING, payload_digest STRING"
RECORD_DDL = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload_bytes BIGINT, "
    "payload_digest STRING, payload STRING"
)


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"BIGINT": pa.int64(), "STRING": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(","))])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:  # white space would break the header
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Header fields of the record, those of its HTTP response, and the payload it carries."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def page_of(urn: str | None) -> int | None:
    number = urn[len("<urn:page:") : -1] if urn else ""
    return int(number) if number else None


def with_first_copy(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Adds ``refers_to``: the page that stores an equal payload, null where the page stores its own.

    Only digests are grouped, and only those that occur twice are joined back.
    """
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = (
        digested.where(F.octet_length("html") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "holder")
    )
    return digested.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("holder"), F.col("holder")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str | None = None, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Writes a record per page and returns the index of all records.

    A null html is an empty payload. Equal rows give a record each. Pages
    without an id are always stored in full. The index lists only files of
    tasks that succeeded.
    """
    spark = pages.sparkSession
    folder = folder or shared_uri(spark, "archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                    if out is None or offset > FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = part_name(".warc.gz"), 0
                        out = store.open_output_stream(f"{base}/{name}", compression=None)
                    payload = html.as_py().encode()
                    digest = payload_digest(payload)
                    record = gzip.compress(
                        record_bytes(page_id.as_py(), url.as_py(), payload, digest, refers_to.as_py(), date), 4, mtime=0
                    )
                    out.write(record)
                    rows.append((f"{folder}/{name}", offset, len(record), page_id.as_py(), url.as_py(), digest))
                    offset += len(record)
                schema = arrow_schema(INDEX_DDL)
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)
        finally:
            if out is not None:
                out.close()

    with_first_copy(pages, min_bytes).mapInArrow(write, INDEX_DDL).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_DDL).parquet(f"{folder}/index")


def byte_ranges(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Neighbouring records, sorted by file and offset, that one read should fetch."""
    group: list[dict] = []
    for row in rows:
        if group:
            end = group[-1]["offset"] + group[-1]["length"]
            far = row["uri"] != group[0]["uri"] or row["offset"] - end > MAX_GAP
            if far or row["offset"] + row["length"] - group[0]["offset"] > MAX_READ:
                yield group
                group = []
        group.append(row)
    if group:
        yield group


def read_records(selected: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that the given index rows point to.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of
    revisits, which carry none themselves.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, uri, source = arrow_schema(RECORD_DDL), None, None
        for group in byte_ranges(row for batch in batches for row in batch.to_pylist()):
            if group[0]["uri"] != uri:
                uri = group[0]["uri"]
                store, path = fs.FileSystem.from_uri(uri)
                source = store.open_input_file(path)
            first, last = group[0], group[-1]
            data = source.read_at(last["offset"] + last["length"] - first["offset"], first["offset"])
            out = []
            for row in group:
                at = row["offset"] - first["offset"]
                warc, http, payload = parse_record(zlib.decompress(data[at : at + row["length"]], wbits=31))
                digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                if warc["WARC-Type"] == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"damaged record at {row['offset']} of {uri}")
                out.append({
                    "page_id": page_of(warc["WARC-Record-ID"]),
                    "url": row["url"],
                    "record_type": warc["WARC-Type"],
                    "refers_to": page_of(warc.get("WARC-Refers-To")),
                    "payload_bytes": int(http["Content-Length"]),
                    "payload_digest": digest,
                    "payload": payload.decode() if with_payload and warc["WARC-Type"] == "response" else None,
                })
            yield pa.RecordBatch.from_pylist(out, schema)

    # Index rows are small but stand for long reads: one task per file, however few the rows.
    files = max(1, min(selected.select("uri").distinct().count(), 10_000))
    return (
        selected.select("uri", "offset", "length", "url")
        .repartition(files, "uri")
        .sortWithinPartitions("uri", "offset")
        .mapInArrow(read, RECORD_DDL)
    )
