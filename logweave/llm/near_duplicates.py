"""Near-duplicate documents by MinHash with tensored banding.

Documents are linked when their sets of word shingles are similar enough.
A small pool of MinHash values is computed per document, in groups of three;
the keys that documents meet under are pairs of those groups. ``GROUPS`` groups
give GROUPS * (GROUPS - 1) / 2 keys of six values each, so the number of hash
computations grows only with the square root of the number of keys.

Documents with equal sets form one class and are compared once. Keys only
propose: every link is confirmed on the full sets. Large groups of copies never
turn into all their pairs, because documents already known to be connected
need no further link between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from logweave.session import materialize

SHINGLE_WORDS = 5
# Share of common shingles, in percent of all shingles of both documents.
MIN_PERCENT = 80

# Two documents at the threshold share a group of three values with
# probability 0.8 ** 3, and at least two of fourteen with 0.9993.
GROUPS = 14
GROUP_HASHES = 3

_random = np.random.default_rng(20_260_302)
MULTIPLIERS = _random.integers(1, 2**63, (GROUPS * GROUP_HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, (GROUPS * GROUP_HASHES, 1), dtype=np.uint64)
PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, size, np.uint64)
    for k in range(size):
        total = mixed(total + hashes[k : k + runs] * PLACES[k])
    return np.unique(total)


def group_values(shingles: np.ndarray) -> np.ndarray:
    """One number per group of MinHash values."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):  # bounds the memory for very long texts
        part = mixed(shingles[at : at + 4096] * MULTIPLIERS + OFFSETS)
        least = np.minimum(least, part.min(axis=1))
    out = np.zeros(GROUPS, np.uint64)
    for column in least.reshape(GROUPS, GROUP_HASHES).T:
        out = mixed(out + column)
    return out.view(np.int64)


def sketch(size: int):
    """Column function for a text's set size, fingerprint and MinHash groups."""

    @F.pandas_udf("n_shingles BIGINT, fingerprint STRING, groups ARRAY<BIGINT>")
    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                s = shingle_set(text, size)
                rows.append((len(s), hashlib.md5(s.tobytes()).hexdigest(), group_values(s)) if len(s) else (0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "fingerprint", "groups"])

    return describe


def set_column(size: int):
    @F.pandas_udf(ArrayType(LongType()))
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, size).view(np.int64) for t in texts], dtype=object)

    return shingles


def similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left, "a").join(right, "b").where(similar(common, F.size("sa"), F.size("sb"), percent)).select("a", "b")
    )


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id per linked id: ``id``, ``root``.

    Each round hangs every id under the smallest one it sees, first among
    larger and then among smaller neighbours, until the links form stars. The
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links"
    )
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        joined = hung.join(least, "u")
        edges = materialize(
            joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct(),
            "links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        state = now


def able_to_link(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The meetings of classes that could be similar to another one, with ``most``.

    A shingle that no other class here has can't be a common one, so what is
    left of a set, ``most``, bounds what it shares with any other.
    """
    own = (
        sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    bounded = meetings.join(own, "id", "left").withColumn("most", F.col("size") - F.coalesce("own", F.lit(0)))
    return bounded.where(similar(F.col("most"), F.col("size"), F.col("most"), percent)).drop("own")


def link_classes(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the classes that meet under common keys: ``id``, ``root``.

    ``meetings`` has a row per key and class: ``key``, ``id`` and ``size``.
    First every class is compared with the one of its key that has the fewest
    shingles of its own. In a group of altered copies that is the least altered
    one, which joins nearly the whole group at once. Then what still meets
    across two components is compared.
    """
    able = materialize(able_to_link(meetings, sets, percent), "meetings")
    heads = able.groupBy("key").agg(
        F.max_by(F.struct("id", "size", "most"), F.struct(F.col("most") / F.col("size"), -F.col("id"))).alias("head")
    )

    def close(x: str, y: str) -> Column:
        return similar(F.least(f"{x}most", f"{y}most"), F.col(f"{x}size"), F.col(f"{y}size"), percent)

    first = materialize(
        able.join(heads, "key")
        .where((F.col("id") != F.col("head.id")) & close("", "head."))
        .select(F.greatest("id", "head.id").alias("a"), F.least("id", "head.id").alias("b"))
        .distinct(),
        "pairs",
    )
    links = materialize(confirmed_links(first, sets, percent), "links")
    placed = able.join(components(links), "id", "left").withColumn("root", F.coalesce("root", "id"))
    more = links_across(materialize(placed.select("key", "id", "root", "size", "most"), "meetings"), sets, percent)
    return components(links.union(more))


def links_across(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes of different components that meet under some key.

    What meets are components: a large group of copies counts once per key, and
    two that can't share enough shingles are not held against each other. Of
    two that meet, every member of the smaller one is held against all of the
    larger one inside the join, so only links come out of it.
    """
    roots = meetings.groupBy("key", "root").agg(F.max("most").alias("most"), F.min("size").alias("size"))
    x, y = roots.alias("x"), roots.alias("y")
    met = x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.root") < F.col("y.root"))
        & similar(F.least("x.most", "y.most"), F.col("x.size"), F.col("y.size"), percent),
    )
    met = met.select(F.col("x.root").alias("r"), F.col("y.root").alias("s")).distinct()
    members = meetings.select("id", "root", "most").distinct()
    crowd = members.groupBy("root").agg(F.count("*").alias("n"))
    sized = met.join(crowd.toDF("r", "rn"), "r").join(crowd.toDF("s", "sn"), "s")
    few = F.when(F.col("rn") < F.col("sn"), F.struct(F.col("r").alias("few"), F.col("s").alias("many"))).otherwise(
        F.struct(F.col("s").alias("few"), F.col("r").alias("many"))
    )
    held = materialize(members.join(sets, "id"), "members")
    left = sized.select(few.alias("p")).select("p.*").join(
        held.select(F.col("root").alias("few"), F.col("id").alias("a"), F.col("most").alias("ma"), F.col("shingles").alias("sa")), "few"
    )
    right = held.select(F.col("root").alias("many"), F.col("id").alias("b"), F.col("most").alias("mb"), F.col("shingles").alias("sb"))
    na, nb = F.size("sa"), F.size("sb")
    return left.join(
        right,
        (left["many"] == right["many"])
        & similar(F.least("ma", "mb"), na, nb, percent)
        & similar(F.size(F.array_intersect("sa", "sb")), na, nb, percent),
    ).select("a", "b")


def grouped(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Each document's group of near copies.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (true for that document). A null, empty or
    word-free text is linked with nothing. Rows without a ``doc_id`` are left
    alone: they have no component and are kept. Rows that share a ``doc_id``
    share its fate.
    """
    sketched = materialize(
        docs.select("doc_id", sketch(size)(F.col("text")).alias("s")).select("doc_id", "s.*"), "sketches"
    )
    classes = (
        sketched.where("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("groups").alias("groups"))
    )
    pairs = F.array(*[
        F.xxhash64(F.lit(i), F.lit(j), F.get("groups", F.lit(i)), F.get("groups", F.lit(j)))
        for i in range(GROUPS)
        for j in range(i)
    ])
    keys = classes.select("id", "size", F.explode(pairs).alias("key"))
    crowds = Window.partitionBy("key")
    meetings = keys.withColumn("crowd", F.count("*").over(crowds)).where("crowd > 1").drop("crowd")
    meetings = materialize(meetings, "meetings")

    wanted = meetings.select(F.col("id").alias("doc_id")).distinct()
    sets = materialize(
        docs.join(wanted, "doc_id", "left_semi")
        .select(F.col("doc_id").alias("id"), set_column(size)(F.col("text")).alias("shingles"))
        .dropDuplicates(["id"]),
        "shingles",
    )
    roots = link_classes(meetings, sets, percent)
    # Only classes with copies or links are looked up; all other documents stand alone.
    moved = (
        sketched.where("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
        .join(roots, "id", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", F.coalesce("root", "id").alias("root"))
    )
    return (
        sketched.join(moved, "fingerprint", "left")
        .withColumn("component_id", F.coalesce("root", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with the columns it came with."""
    gone = grouped(docs.select("doc_id", "text")).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti")
