"""Token ids on disk as directly addressable codes.

An id is split into bytes, lowest first, and leading zero bytes are not stored.
Level k holds byte k of every id that is long enough, next to a bitmap that
says whether the id goes on in level k + 1. Because a directory counts the set
bits up to each block of the bitmap, the position of any id in the next level
is one lookup and one short count away: a single token can be read without
decoding what lies around it.

File layout, little-endian: magic ``DACT``, four unsigned 64-bit numbers
(documents, ids, levels, flags of null document ids follow), then the document
ids, their null flags, the first id of each document, and per level its length,
bytes, bitmap and directory.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import part_name, shared_uri
from logweave.llm.tokens import shared_encoder

MAGIC = b"DACT"
# Bytes of bitmap that one directory entry covers.
BLOCK = 64
# A file is closed once it holds this many ids, which bounds a task's memory.
FILE_IDS = 4_000_000

INDEX_DDL = "part INT, number INT, uri STRING, n_docs BIGINT, n_ids BIGINT"
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.uint64)


def split_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, continuation bitmap and rank directory of each level."""
    levels = []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 255
        bitmap = np.packbits(more)
        ones = np.add.reduceat(BITS[bitmap], np.arange(0, len(bitmap), BLOCK)) if len(bitmap) else np.zeros(0, np.uint64)
        directory = np.concatenate([[0], np.cumsum(ones)]).astype(np.uint64)
        levels.append((rest.astype(np.uint8), bitmap, directory))
        rest = rest[more] >> 8
        if not len(rest):
            return levels


def write_codes(out, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> None:
    """Writes documents, given as one run of ids, to a binary stream."""
    levels = split_levels(ids)
    out.write(MAGIC + struct.pack("<3Q", len(doc_ids), len(ids), len(levels)))
    out.write(np.array([d or 0 for d in doc_ids], np.int64).tobytes())
    out.write(np.array([d is None for d in doc_ids], np.uint8).tobytes())
    out.write(np.concatenate([[0], np.cumsum(lengths)]).astype(np.uint64).tobytes())
    for low, bitmap, directory in levels:
        out.write(struct.pack("<Q", len(low)))
        for part in (low, bitmap, directory):
            out.write(part.tobytes())


class Codes:
    """A file of codes, given as bytes or a memory map."""

    def __init__(self, data):
        if bytes(data[:4]) != MAGIC:
            raise ValueError("not a token file")
        docs, self.n_ids, levels = struct.unpack("<3Q", data[4:28])
        self.at, self.data = 28, data
        numbers = self._take(np.int64, docs)
        nulls = self._take(np.uint8, docs)
        self.doc_ids = [None if gone else int(d) for d, gone in zip(numbers, nulls, strict=True)]
        self.starts = self._take(np.uint64, docs + 1)
        self.levels = []
        for _ in range(levels):
            (n,) = struct.unpack("<Q", data[self.at : self.at + 8])
            self.at += 8
            size = -(-n // 8)
            self.levels.append((self._take(np.uint8, n), self._take(np.uint8, size), self._take(np.uint64, -(-size // BLOCK) + 1)))

    def _take(self, kind, count: int) -> np.ndarray:
        self.at, at = self.at + np.dtype(kind).itemsize * count, self.at
        return np.frombuffer(self.data, kind, count, at)

    def token(self, i: int) -> int:
        """The i-th id, from one byte per level."""
        value = 0
        for k, (low, bitmap, directory) in enumerate(self.levels):
            value |= int(low[i]) << (8 * k)
            byte = i >> 3
            if not bitmap[byte] >> (7 - (i & 7)) & 1:
                break
            block = byte // BLOCK
            before = int(bitmap[byte]) >> (8 - (i & 7))
            i = int(directory[block]) + int(BITS[bitmap[block * BLOCK : byte]].sum()) + before.bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id of the file in order."""
        ids = np.zeros(0, np.uint32)
        for low, bitmap, _ in reversed(self.levels):
            here = low.astype(np.uint32)
            here[np.unpackbits(bitmap, count=len(low)).astype(bool)] |= ids << 8
            ids = here
        return ids


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Encodes all texts and writes their ids in ascending ``doc_id`` order.

    Returns the index of the files written, in order: ``part``, ``number``,
    ``uri``, ``n_docs``, ``n_ids`` and ``start``, the ids in earlier files. The
    index lists only files of tasks that succeeded; a retried task writes anew
    under another name.
    """
    spark = docs.sparkSession
    folder = folder or shared_uri(spark, "tokens")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer), TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        doc_ids, coded, held, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = part_name(".dac")
            with store.open_output_stream(f"{base}/{name}") as out:
                write_codes(out, doc_ids, [len(c) // 4 for c in coded], np.frombuffer(b"".join(coded), np.uint32))
            row = {"part": part, "number": number, "uri": f"{folder}/{name}", "n_docs": len(doc_ids), "n_ids": held}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("number", pa.int32()), ("uri", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64()),
            ]))

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"]), strict=True):
                doc_ids.append(doc_id)
                coded.append(ids)
                held += len(coded[-1]) // 4
                if held >= FILE_IDS:
                    yield close()
                    doc_ids, coded, held, number = [], [], 0, number + 1
        if doc_ids:
            yield close()

    # The hash spreads rows that share an id, or have none, over several tasks.
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, INDEX_DDL).write.parquet(f"{folder}/index")
    # One row per file: a running sum over millions of files still fits one task.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(INDEX_DDL).parquet(f"{folder}/index").withColumn(
        "start", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("bigint"))
    )


def read_documents(index: DataFrame) -> DataFrame:
    """Per document of the files in ``index``: its place, length and checksum."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["uri"])
                with store.open_input_stream(path) as source:
                    codes = Codes(source.read())
                ids, starts = codes.all().tobytes(), codes.starts.astype(np.int64)
                checks = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(codes.doc_ids, pa.int64()),
                        pa.array(starts[:-1] + row["start"]),
                        pa.array(np.diff(starts)),
                        pa.array(checks, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # A row stands for a whole file, so rows are dealt out one by one, not by size.
    return index.repartition(max(1, min(index.count(), 10_000))).mapInArrow(
        read, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    )
