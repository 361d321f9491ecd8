"""Packing of whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut, into full pieces and one shorter
first piece. First pieces and whole documents, the *loads*, share sequences.
Random groups of documents are packed on their own, so a task never holds more
than one group's lengths.

Inside a group, best-fit decreasing gives a start. Local search then empties
sequences: it takes the emptiest one and passes its loads to other underfull
sequences by moving one, exchanging one for one, or exchanging two for one
either way. Each step shifts ids from an emptier to a fuller sequence, so the
sum of squared fills grows and the search ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tokens import shared_encoder

SEQUENCE_LENGTH = 1024
END_ID = 2
# Documents per group. Each group leaves less than one sequence more than it needs to.
GROUP_DOCS = 8192
LOADS_DDL = "tokens BIGINT, crcs ARRAY<BIGINT>"
PLACED_DDL = f"doc_id BIGINT, {LOADS_DDL}, shared_sequence BIGINT, shared_offset BIGINT, own_sequence BIGINT"


def first_length(tokens: int, size: int) -> int:
    """Length of a document's first piece; all others are full."""
    return (tokens - 1) % size + 1


def piece_checksums(tokenizer: str, size: int, end_id: int):
    """Column function: a text's number of ids and the CRC-32 of each of its pieces."""

    @F.pandas_udf(LOADS_DDL)
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer)
        for batch in texts:
            rows = []
            for ids in encoder.encode_all(pa.array(batch, pa.string()), end_id):
                n = len(ids) // 4
                cuts = [0, *range(4 * first_length(n, size), len(ids) + 1, 4 * size)]
                rows.append((n, [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]))
            yield pd.DataFrame(rows, columns=["tokens", "crcs"])

    return measure


def best_fit_decreasing(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Loads of each sequence, every load put where it leaves the least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by free space
    rooms = 0  # bit f is set where a sequence with free space f exists
    for load in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[load])
        fitting = rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            at = with_room[free].pop()
            if not with_room[free]:
                rooms ^= 1 << free
        else:
            free, at = size, len(bins)
            bins.append([])
        bins[at].append(load)
        with_room[free - length].append(at)
        rooms |= 1 << (free - length)
    return bins


class Exchange:
    """Local search over the underfull sequences of one group.

    An *offer* is what a sequence can part with in one step: nothing, one load
    or two. The offers of all underfull sequences lie in flat arrays, so one
    comparison finds every exchange that an outgoing load can enter.
    """

    def __init__(self, bins: list[list[int]], lengths: np.ndarray, size: int):
        self.bins, self.lengths = bins, lengths
        self.free = np.array([size - int(lengths[b].sum()) for b in bins], np.int64)
        self.size = size
        under = np.flatnonzero(self.free).tolist()
        parts = [self.offers(at) for at in under] or [np.empty((5, 0), np.int64)]
        self.table = np.concatenate(parts, axis=1)

    def offers(self, at: int) -> np.ndarray:
        """Columns of: sequence, length, number of loads, and the loads (-1 for none)."""
        loads = self.bins[at]
        given = [(-1, -1), *((x, -1) for x in loads), *combinations(loads, 2)]
        pair = np.array(given, np.int64).T
        length = np.where(pair >= 0, self.lengths[pair], 0).sum(0)
        return np.vstack([np.full(len(given), at), length, (pair >= 0).sum(0), pair])

    def step(self, at: int) -> bool:
        """The exchange that shifts most ids out of ``at``; False if none makes the squared fills grow."""
        giver, given, count, *_ = self.table
        room = self.free[giver]
        best, most = None, 0
        for _, length, loads, *out in self.offers(at)[:, 1:].T.tolist():
            shift = length - given
            better = (shift > most) & (shift <= room) & (shift > room - self.free[at]) & (giver != at)
            if loads == 2:
                better &= count == 1
            if better.any():
                pick = int(np.argmax(np.where(better, shift, 0)))
                best, most = (out, self.table[:, pick].tolist()), int(shift[pick])
        if best is None:
            return False
        out, (to, _, _, *back) = best
        self.bins[at] = [x for x in self.bins[at] if x not in out] + [x for x in back if x >= 0]
        self.bins[to] = [x for x in self.bins[to] if x not in back] + [x for x in out if x >= 0]
        self.free[at] += most
        self.free[to] -= most
        kept = self.table[:, (giver != at) & (giver != to)]
        self.table = np.concatenate([kept, *(self.offers(b) for b in (at, to) if 0 < self.free[b] < self.size)], axis=1)
        return True

    def run(self) -> list[list[int]]:
        """Empties sequences, the emptiest first, until none can be emptied or none needs to."""
        stuck: set[tuple[int, ...]] = set()  # lengths held by sequences that could not be emptied
        while True:
            used = np.flatnonzero((self.free > 0) & (self.free < self.size))
            if self.free[used].sum() < self.size:
                break  # what is left fits into no fewer sequences
            for at in used[np.argsort(-self.free[used], kind="stable")].tolist():
                if self.held(at) not in stuck:
                    while self.bins[at] and self.step(at):
                        pass
                    if not self.bins[at]:
                        stuck = set()
                        break
                    stuck.add(self.held(at))
            else:
                break
        return [b for b in self.bins if b]

    def held(self, at: int) -> tuple[int, ...]:
        return tuple(sorted(self.lengths[self.bins[at]].tolist()))


def pack_loads(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Loads of each sequence, in as few sequences as the search finds."""
    return Exchange(best_fit_decreasing(lengths, size), lengths, size).run()


def pack(
    docs: DataFrame,
    tokenizer: str,
    size: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    group_docs: int = GROUP_DOCS,
) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    A null or empty text is its end id alone. Repeated rows, and rows without an
    id, are packed once each. An empty table gives no rows.
    """
    groups = max(1, -(-docs.count() // group_docs))
    loads = (
        docs.select("doc_id", piece_checksums(tokenizer, size, end_id)(F.col("text")).alias("cut"))
        # Rows are dealt by their place in the input, so equal documents spread as well.
        .select("doc_id", "cut.*", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group"))
    )

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("tokens", "ascending")])
        tokens = group["tokens"].to_numpy()
        bins = pack_loads((tokens - 1) % size + 1, size)
        sequence, offset = np.empty(len(tokens), np.int64), np.empty(len(tokens), np.int64)
        lengths = (tokens - 1) % size + 1
        for at, members in enumerate(bins):
            sequence[members] = at
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        # Full pieces have a sequence each, numbered after the shared ones.
        full = (tokens - 1) // size
        own = len(bins) + np.cumsum(full) - full
        base = group["group"][0].as_py() << 40
        return (
            group.drop_columns(["group"])
            .append_column("shared_sequence", pa.array(base + sequence))
            .append_column("shared_offset", pa.array(offset))
            .append_column("own_sequence", pa.array(base + own))
        )

    first = F.col("piece") == 0
    shorter = F.pmod(F.col("tokens") - 1, F.lit(size)) + 1
    return (
        loads.groupBy("group")
        .applyInArrow(place, PLACED_DDL)
        .select("*", F.posexplode("crcs").alias("piece", "ids_crc32"))
        .select(
            "doc_id",
            "piece",
            F.when(first, F.lit(0)).otherwise(shorter + (F.col("piece") - 1) * size).cast("bigint").alias("start"),
            F.when(first, shorter).otherwise(F.lit(size)).cast("bigint").alias("length"),
            "ids_crc32",
            F.when(first, F.col("shared_sequence")).otherwise(F.col("own_sequence") + F.col("piece") - 1).alias("sequence_id"),
            F.when(first, F.col("shared_offset")).otherwise(F.lit(0)).cast("bigint").alias("offset"),
        )
    )
