"""The prefix trie of a set of conversations, with totals for every subtree.

A node is a distinct sequence of first turns. It is known by 128 bits that
gather the hashes of its turns and their places, so turns meet their node by
grouping, whatever the texts' length.

Totals travel from the leaves to the root by time-forward processing: nodes are
sorted deepest first, and each sends its totals to its parent through a priority
queue that gives them out when the parent's turn comes. Nodes that many
conversations share are few and form the top of the trie; each subtree below
them is a shard. Shards are processed side by side, and the top, to which every
shard's root reports, comes last.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.running import running, sliced
from logweave.llm.tables import part_name, shared_uri
from logweave.session import materialize

# Messages a queue holds in memory, at about 250 bytes each; the rest goes to files.
QUEUE_ROWS = 400_000
# Ids that agree above this many bits are joined as text before they are digested.
DIGEST_BITS = 14
WORD = r"[^\x20\x09-\x0D]+"

KEY = ["k1", "k2"]
PARENT = ["p1", "p2"]
MESSAGE = pa.schema([(name, pa.int64()) for name in ("up", "k1", "k2", "n_leaves", "saved_tokens")])
TOTALS_DDL = "k1 BIGINT, k2 BIGINT, p1 BIGINT, p2 BIGINT, reports BOOLEAN, n_leaves BIGINT, saved_tokens BIGINT"


class SpillingQueue:
    """A priority queue of integer tuples that moves sorted runs to files when it grows."""

    def __init__(self, folder: str, limit: int = QUEUE_ROWS):
        self.folder, self.limit = folder, limit
        self.heap: list[tuple[int, ...]] = []
        self.runs: list[tuple[tuple[int, ...], int, Iterator[tuple[int, ...]]]] = []  # next item, number, rest
        self.spilled = 0

    def push(self, item: tuple[int, ...]) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self.spill()

    def spill(self) -> None:
        store, base = fs.FileSystem.from_uri(self.folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/{part_name('.arrow')}"
        items = sorted(self.heap)
        with store.open_output_stream(path) as out, pa.ipc.new_stream(out, MESSAGE) as writer:
            for at in range(0, len(items), 10_000):
                writer.write(pa.record_batch([pa.array(c, pa.int64()) for c in zip(*items[at : at + 10_000])], schema=MESSAGE))
        self.heap = []
        self.spilled += 1
        self.follow(self.spilled, self.read(store, path))

    def read(self, store: fs.FileSystem, path: str) -> Iterator[tuple[int, ...]]:
        """The items of a run; its file, which this queue made, goes once they are read."""
        with store.open_input_stream(path) as source:
            for batch in pa.ipc.open_stream(source):
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)
        store.delete_file(path)

    def follow(self, number: int, rest: Iterator[tuple[int, ...]]) -> None:
        item = next(rest, None)
        if item is not None:
            heapq.heappush(self.runs, (item, number, rest))

    def first(self) -> tuple[int, ...] | None:
        heads = ([self.heap[0]] if self.heap else []) + ([self.runs[0][0]] if self.runs else [])
        return min(heads, default=None)

    def pop(self) -> tuple[int, ...]:
        if self.heap and (not self.runs or self.heap[0] <= self.runs[0][0]):
            return heapq.heappop(self.heap)
        item, number, rest = heapq.heappop(self.runs)
        self.follow(number, rest)
        return item


def totals_upward(nodes: DataFrame, folder: str, limit: int = QUEUE_ROWS) -> DataFrame:
    """Subtree totals of ``nodes``, of which each partition holds whole shards, deepest first.

    A node that ``reports`` tops its shard: its parent lies elsewhere.
    """

    def process(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(folder, limit)
        for batch in batches:
            leaves, saved = [], []
            columns = (batch[c].to_pylist() for c in ("depth", *KEY, *PARENT, "reports", "n_leaves", "saved_tokens"))
            for depth, k1, k2, p1, p2, reports, n, tokens in zip(*columns, strict=True):
                while (item := queue.first()) is not None and item[:3] == (-depth, k1, k2):
                    _, _, _, more, more_tokens = queue.pop()
                    n, tokens = n + more, tokens + more_tokens
                leaves.append(n)
                saved.append(tokens)
                if not reports:
                    queue.push((1 - depth, p1, p2, n, tokens))
            yield pa.record_batch(
                [*(batch[c] for c in (*KEY, *PARENT, "reports")), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())],
                names=[*KEY, *PARENT, "reports", "n_leaves", "saved_tokens"],
            )

    return nodes.mapInArrow(process, TOTALS_DDL)


def placed_turns(turns: DataFrame) -> DataFrame:
    """Per turn: its conversation, depth, node and parent node, and the words of its text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    narrow = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit(1), text, role).alias("h2"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
        F.lit(1).cast("bigint").alias("one"),
    )
    order = ["turn", "h1", "h2"]
    numbered = running(sliced(narrow, "conv_id", order), "conv_id", order, {"depth": "one"})
    hashed = numbered.withColumns({"h1": F.xxhash64("depth", "h1", "h2"), "h2": F.xxhash64("h2", "depth", "h1")})
    keyed = running(hashed, "conv_id", ["depth"], {"k1": "h1", "k2": "h2"}, "bit_xor")
    return keyed.select(
        "conv_id",
        "depth",
        *KEY,
        F.col("k1").bitwiseXOR(F.col("h1")).alias("p1"),
        F.col("k2").bitwiseXOR(F.col("h2")).alias("p2"),
        "words",
    )


def id_digests(ids: DataFrame) -> DataFrame:
    """Per node (``k1``, ``k2``), the SHA-256 of its ``conv_id`` values in ascending order, comma-joined.

    Ids are joined in short ranges first; the digest then reads the ranges one
    by one, so a node where many conversations end needs no memory for them.
    """
    texts = (
        ids.groupBy(*KEY, F.shiftright("conv_id", DIGEST_BITS).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition(*KEY)
        .sortWithinPartitions(*KEY, "range")
    )

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []

        def rows() -> pa.RecordBatch:
            columns = list(zip(*done)) or [(), (), ()]
            return pa.record_batch(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                names=[*KEY, "ends_sha256"],
            )

        for batch in batches:
            for k1, k2, text in zip(*(batch[c].to_pylist() for c in (*KEY, "ids")), strict=True):
                if (k1, k2) == node:
                    state.update(b"," + text.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (k1, k2), hashlib.sha256(text.encode())
            yield rows()
            done = []
        if node is not None:
            done.append((*node, state.hexdigest()))
            yield rows()

    return texts.mapInArrow(digest, "k1 BIGINT, k2 BIGINT, ends_sha256 STRING")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_convs: int | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest conversation that starts with the node's turns;
    together with ``depth`` it names the node. ``parent_conv_id`` names the
    parent likewise and is null at the root. ``n_convs``, ``n_children`` and
    ``n_leaves`` count the conversations, the children and the childless nodes
    below (a childless node counts itself). ``saved_tokens`` are the words that
    the subtree stores once instead of once per conversation. ``ends_sha256``
    digests the ids of the conversations that end at the node.

    ``conversations`` lists all ids (``conv_id``), also those without a turn.
    Turns come in the order of ``turn``, null first; equal ones are turns of
    their own, in an order that depends on their content alone. A null role or
    text is an empty one. Turns without a ``conv_id`` are left out. Without
    conversations there are no nodes. Nodes that more than ``shard_convs``
    conversations share form the top; by default that is the square root of
    the number of turns, which bounds both the top and every shard.
    """
    spark = turns.sparkSession
    placed = materialize(placed_turns(turns), "placed-turns")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = materialize(ids.where("conv_id IS NOT NULL").distinct(), "conversation-ids")
    many = shard_convs or max(2, math.isqrt(placed.count()))

    nowhere = [F.lit(None).cast("bigint").alias(c) for c in PARENT]
    root = ids.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = (
        placed.groupBy(*KEY)
        .agg(
            F.min("conv_id").alias("conv_id"),
            *[F.min(c).alias(c) for c in ("depth", *PARENT, "words")],
            F.count("*").alias("n_convs"),
        )
        .unionByName(root.select("*", *[F.lit(0).cast("bigint").alias(c) for c in (*KEY, "depth", "words")], *nowhere))
    )
    nodes = materialize(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone")
    )
    # A node of one conversation heads a chain: one leaf, and nothing to save.
    counted = nodes.join(children, KEY, "left").fillna(0, ["n_children", "lone"])
    shared = (F.col("n_convs") > 1) | (F.col("depth") == 0)
    own = counted.where(shared).select(
        "conv_id",
        "depth",
        "n_convs",
        *KEY,
        *PARENT,
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("lone")).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    own = materialize(own, "shared-nodes")
    is_top = (F.col("n_convs") > many) | (F.col("depth") == 0)
    top = own.where(is_top)

    # A conversation's shard is named by its first node below the top. The top has at most turns / many nodes.
    shards = (
        placed.join(F.broadcast(top.select(*KEY)), KEY, "left_anti")
        .groupBy("conv_id")
        .agg(F.min(F.struct("depth", *KEY)).alias("shard"))
    )
    folder = shared_uri(spark, "trie-queues")
    below = (
        own.where(~is_top)
        .join(shards, "conv_id")
        .withColumn("reports", F.col("depth") == F.col("shard.depth"))
        .repartition("shard")
        .sortWithinPartitions(F.desc("depth"), *KEY)
    )
    inner = materialize(totals_upward(below, folder), "shard-totals")
    reported = inner.where("reports").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens")
    )
    above = (
        top.join(reported, KEY, "left")
        .fillna(0, ["more_leaves", "more_tokens"])
        .withColumns({
            "n_leaves": F.col("n_leaves") + F.col("more_leaves"),
            "saved_tokens": F.col("saved_tokens") + F.col("more_tokens"),
            "reports": F.col("depth") == 0,
        })
        .repartition(1)
        .sortWithinPartitions(F.desc("depth"), *KEY)
    )
    totals = inner.union(totals_upward(above, folder)).select(*KEY, "n_leaves", "saved_tokens")

    ends = placed.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("end"))
    digests = id_digests(
        ids.join(ends, "conv_id", "left").select("conv_id", *[F.coalesce(f"end.{c}", F.lit(0)).alias(c) for c in KEY])
    )
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        counted.join(totals, KEY, "left")
        .join(digests, KEY, "left")
        .join(parents, PARENT, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
