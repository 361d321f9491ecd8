"""Packing of documents into fixed-length training sequences.

Documents are encoded where they lie; only the lengths of their pieces travel.
Randomly formed groups of documents are packed on their own by first-fit
decreasing. A document brings one piece that is shorter than a sequence, so a
group is as large as its number of documents; full pieces fill a sequence each
and need no place. Inside a group a tournament tree over the free space of all
sequences finds the first one that a piece fits in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tokens import shared_encoder

SEQUENCE_LENGTH = 2048
# Documents per group. Larger groups pad a little less and take longer.
GROUP_DOCS = 8192

PIECES_DDL = "doc_tokens BIGINT, pieces ARRAY<STRUCT<start: BIGINT, length: BIGINT, ids_crc32: BIGINT>>"
PIECE_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
PIECES_TYPE = pa.struct([("doc_tokens", pa.int64()), ("pieces", pa.list_(PIECE_TYPE))])


def piece_measurer(tokenizer: str, size: int):
    """Column function that encodes a text and cuts its ids every ``size``."""

    @F.arrow_udf(PIECES_DDL)
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(tokenizer)
        for batch in texts:
            rows = []
            for ids in encoder.encode_all(batch):
                rows.append({
                    "doc_tokens": len(ids) // 4,
                    "pieces": [
                        {"start": a // 4, "length": len(ids[a : a + 4 * size]) // 4, "ids_crc32": zlib.crc32(ids[a : a + 4 * size])}
                        for a in range(0, len(ids), 4 * size)
                    ],
                })
            yield pa.array(rows, PIECES_TYPE)

    return measure


class FreeSpace:
    """Free space of ``n`` equal bins; each inner node knows the best below it."""

    def __init__(self, n: int, size: int):
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.best = [size] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Puts ``length`` into the first bin with room for it and returns the bin."""
        best, node = self.best, 1
        while node < self.leaves:
            node *= 2
            if best[node] < length:
                node += 1
        best[node] -= length
        at = node - self.leaves
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
        return at


def first_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """Bin and offset of every piece, placed from the longest to the shortest."""
    free, filled = FreeSpace(len(lengths), size), [0] * len(lengths)
    out = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = free.place(lengths[i])
        out[i] = (at, filled[at])
        filled[at] += lengths[i]
    return out


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and
    ``padding``, what the piece's sequence is filled up with; a sequence whose
    length is a power of two is left as it is. Documents are cut only every
    ``size`` ids. A null or empty text is its end-of-text id alone. Repeated
    rows are packed once each. An empty table gives no rows.
    """
    groups = max(1, -(-docs.count() // group_docs))
    measured = (
        docs.select("doc_id", piece_measurer(tokenizer, size)(F.col("text")).alias("cut"))
        # Rows are dealt by their place in the input, so equal documents spread as well.
        .select("doc_id", "cut.*", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group"))
    )

    def place(group: pa.Table) -> pa.Table:
        # The order of equal lengths follows the ids, so a repeated run packs alike.
        group = group.sort_by([("doc_id", "ascending"), ("doc_tokens", "ascending")])
        tokens = group["doc_tokens"].to_numpy()
        full, rest = tokens // size, tokens % size
        short = np.flatnonzero(rest)
        placed = np.array(first_fit_decreasing(rest[short].tolist(), size), np.int64).reshape(-1, 2)
        filled = np.bincount(placed[:, 0], rest[short]).astype(np.int64)
        last = np.zeros((len(tokens), 3), np.int64)  # sequence, offset and padding of the short piece
        last[short, :2] = placed
        last[short, 2] = np.where(filled & (filled - 1), size - filled, 0)[placed[:, 0]]
        # Full pieces are numbered after the shared sequences.
        own = len(filled) + np.cumsum(full) - full
        first = group["group"][0].as_py() << 40
        columns = {"shared": first + last[:, 0], "at": last[:, 1], "padding": last[:, 2], "own": first + own}
        group = group.drop_columns(["group"])
        for name, values in columns.items():
            group = group.append_column(name, pa.array(values, pa.int64()))
        return group

    short = F.col("piece.length") < size
    return (
        measured.groupBy("group")
        .applyInArrow(place, f"doc_id BIGINT, {PIECES_DDL}, shared BIGINT, at BIGINT, padding BIGINT, own BIGINT")
        .select("*", F.posexplode("pieces").alias("n", "piece"))
        .select(
            "doc_id",
            "piece.*",
            "doc_tokens",
            F.when(short, F.col("shared")).otherwise(F.col("own") + F.col("n")).alias("sequence_id"),
            F.when(short, F.col("at")).otherwise(0).alias("offset"),
            F.when(short, F.col("padding")).otherwise(0).alias("padding"),
        )
    )
