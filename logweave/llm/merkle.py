"""A Merkle manifest of a dataset: one root digest that vouches for every document.

Documents are leaves, ordered by id within their source. Every three
neighbouring nodes have one parent, up to a root per source and from these to
the root of the dataset. Only every few levels are stored. A proof needs the
levels between as well: they are computed anew for one block of stored nodes at
a time, give the siblings on the way up, and are dropped again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.running import running, sliced
from logweave.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
# Levels from one stored level to the next; a block below a stored node has at most ARITY ** STRIDE nodes.
STRIDE = 4

STEP = [pa.field("before", pa.string()), pa.field("after", pa.string())]
STEPS_DDL = "ARRAY<STRUCT<before: STRING, after: STRING>>"


@dataclass
class Manifest:
    """Every ``stride``-th level of the sources' trees and of the tree over the sources.

    Each level has a row per node: ``tree`` (the source; null in the tree over
    all sources), ``position`` from 0, ``digest`` and, above the leaves,
    ``top``: whether it is the root of its tree.
    """

    sources: list[DataFrame]
    dataset: list[DataFrame]
    fields: tuple[str, ...]
    stride: int


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 over the fields, each as ``bytes:value`` or ``-`` where null."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(name) for name in fields]), 256)


def numbered_leaves(docs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Leaves with their ``position`` in the source; ``copy`` numbers those that share an id."""
    leaves = docs.select(
        F.col("source").cast("string").alias("tree"),
        "doc_id",
        F.struct("source", "doc_id").alias("document"),
        leaf_digest(fields).alias("digest"),
        F.lit(1).cast("bigint").alias("one"),
    )
    order = ["doc_id", "digest"]
    cut = sliced(leaves, "tree", order)
    placed = running(running(cut, "tree", order, {"position": "one"}), "document", ["digest"], {"copy": "one"})
    return placed.select("tree", "doc_id", (F.col("position") - 1).alias("position"), "copy", "digest")


def parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(nodes), ARITY)]


def levels_below(nodes: list[str], top: bool, stride: int) -> list[list[str]]:
    """All levels of a block, from its stored nodes to the one node that stands for it.

    The block of a whole tree ends with the first level that has one node.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or (not top and len(levels) <= stride):
        levels.append(parents(levels[-1]))
    return levels


def blocks(level: DataFrame, stride: int, *carried: str) -> DataFrame:
    """Gathers the nodes that share a stored node, in order."""
    return level.groupBy("tree", F.expr(f"position div {ARITY**stride}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "digest", *carried))).alias("nodes")
    )


def stored_levels(nodes: DataFrame, stride: int = STRIDE) -> list[DataFrame]:
    """Climbs from ``nodes`` to the roots of all trees at once and writes every ``stride``-th level."""

    def climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, top = batch["digests"].to_pylist(), batch["top"].to_pylist()
            digests = [levels_below(n, t, stride)[-1][0] for n, t in zip(nodes, top, strict=True)]
            yield pa.record_batch(
                [batch["tree"], batch["block"], pa.array(digests, pa.string()), batch["top"]],
                names=["tree", "position", "digest", "top"],
            )

    levels = [nodes]
    while True:
        gathered = blocks(levels[-1], stride).select("tree", "block", F.col("nodes.digest").alias("digests"))
        last = levels[-1].groupBy(F.col("tree").alias("_tree")).agg(
            (F.max("position") < ARITY**stride).alias("top")
        )
        whole = gathered.join(last, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
        climbed = whole.mapInArrow(climb, "tree STRING, position BIGINT, digest STRING, top BOOLEAN")
        levels.append(materialize(climbed, "merkle-level"))
        if not levels[-1].where("NOT top").head(1):
            return levels


def build(docs: DataFrame, fields: tuple[str, ...] = FIELDS, stride: int = STRIDE) -> Manifest:
    """The manifest of ``docs``, which need ``doc_id``, ``source`` and all ``fields``.

    A null source is a source of its own and comes first, as does a missing id.
    Documents that share an id are ordered by digest. An empty table has no root.
    """
    sources = stored_levels(materialize(numbered_leaves(docs, fields), "merkle-leaves"), stride)
    roots = sources[-1].select(F.lit(0).alias("all"), "tree", "digest", F.lit(1).cast("bigint").alias("one"))
    ranked = running(sliced(roots, "all", ["tree"]), "all", ["tree"], {"position": "one"}).select(
        F.lit(None).cast("string").alias("tree"),
        F.col("tree").alias("source"),
        (F.col("position") - 1).alias("position"),
        "digest",
    )
    dataset = stored_levels(materialize(ranked, "merkle-sources"), stride)
    return Manifest(sources, dataset, fields, stride)


def with_steps(level: DataFrame, above: DataFrame, stride: int, *kept: str) -> DataFrame:
    """Adds to each node of a stored level the siblings on its way to the root.

    ``above`` holds the same for the next stored level, with ``root`` and
    ``subroot``, which nodes take over from the one they lie under. ``kept``
    names further columns of ``level`` to keep.
    """
    inherited = ["root", "subroot"]
    gathered = blocks(level, stride, *kept).withColumnRenamed("tree", "_tree")
    met = gathered.join(above, F.col("_tree").eqNullSafe(F.col("tree")) & (F.col("block") == F.col("position")))

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)):
            nodes = pa.RecordBatch.from_struct_array(one["nodes"].flatten())
            *levels, _ = levels_below(nodes["digest"].to_pylist(), one["top"][0].as_py(), stride)
            higher = one["steps"][0].as_py()
            before, after, ends = [], [], [0]
            for i in range(len(nodes)):
                for siblings in levels:
                    run = i - i % ARITY
                    before.append("".join(siblings[run:i]))
                    after.append("".join(siblings[i + 1 : run + ARITY]))
                    i //= ARITY
                before += [step["before"] for step in higher]
                after += [step["after"] for step in higher]
                ends.append(len(before))
            steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=STEP)
            tree, *rest = (pa.array([one[c][0].as_py()] * len(nodes), pa.string()) for c in ("tree", *inherited))
            yield pa.record_batch(
                [tree, *nodes.columns, *rest, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)],
                names=["tree", *nodes.schema.names, *inherited, "steps"],
            )

    types = "".join(f"{name} {level.schema[name].dataType.simpleString()}, " for name in kept)
    return met.select("tree", "nodes", "top", "steps", *inherited).mapInArrow(
        extend, f"tree STRING, position BIGINT, digest STRING, {types}root STRING, subroot STRING, steps {STEPS_DDL}"
    )


def proofs(manifest: Manifest, leaves: DataFrame | None = None, kept: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per leaf: ``digest``, ``subroot``, ``root``, and ``steps``, the siblings on its way up.

    A step holds the digests before and after the node in its run, each side
    joined; both are empty where a node is alone. ``leaves`` may stand in for
    the manifest's leaves with more columns, which ``kept`` names.
    """
    stride = manifest.stride
    above = manifest.dataset[-1].select(
        "tree",
        "position",
        "top",
        F.col("digest").alias("root"),
        F.lit(None).cast("string").alias("subroot"),
        F.expr(f"CAST(array() AS {STEPS_DDL})").alias("steps"),
    )
    for level in reversed(manifest.dataset[1:-1]):
        above = with_steps(level, above, stride, "top")
    above = with_steps(manifest.dataset[0], above, stride, "source").select(
        F.col("source").alias("tree"), F.lit(0).alias("position"), F.lit(True).alias("top"), "root", F.col("digest").alias("subroot"), "steps"
    )
    for level in reversed(manifest.sources[1:-1]):
        above = with_steps(level, above, stride, "top")
    return with_steps(manifest.sources[0] if leaves is None else leaves, above, stride, *kept)


def verify(received: DataFrame, manifest: Manifest) -> DataFrame:
    """Checks documents as received against the manifest of the originals.

    One row per original: ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (digest of all siblings on the way up), ``folded_root``,
    which the received document and these siblings lead to, and ``verified``:
    whether that is the root. Documents are matched by source and id, those that
    share both in the order of their digests. A document that was not received
    has no ``folded_root`` and isn't verified; one that has no original is left out.
    """
    came = numbered_leaves(received, manifest.fields).select(
        F.col("tree").alias("_tree"), F.col("doc_id").alias("_doc_id"), F.col("copy").alias("_copy"), F.col("digest").alias("received")
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    leaves = manifest.sources[0].join(came, same & (F.col("copy") == F.col("_copy")), "left")
    proven = proofs(manifest, leaves, ("doc_id", "received"))
    folded = F.aggregate(
        "steps", F.col("received"), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256)
    )
    return proven.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
        F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"),
    )
