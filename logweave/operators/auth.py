"""Sign-in and failed-password analysis: sessions, brute-force bursts,
distinct remote addresses and user/address clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import logline as L
from logweave.operators.logs import split_once
from logweave.session import materialize


def auth_events(records: DataFrame, year: int | None = None) -> DataFrame:
    """Sign-in and failed-password lines as (kind, user, address, component, event_time).

    ``event_time`` is included when ``year`` is given. Lines whose code and
    content do not both fit one of the two kinds give no row.
    """
    parts = F.col("pieces")
    content = F.get(parts, 7)
    code = F.get(parts, 8)
    is_sign_in = F.coalesce((code == L.SIGN_IN_CODE) & content.rlike(L.SIGN_IN_PATTERN), F.lit(False))
    is_failure = F.coalesce(
        (code == L.FAILED_PASSWORD_CODE) & content.rlike(L.FAILED_PASSWORD_PATTERN), F.lit(False)
    )

    def part(i: int) -> Column:
        return F.when(is_sign_in, F.regexp_extract(content, L.SIGN_IN_PATTERN, i)).otherwise(
            F.regexp_extract(content, L.FAILED_PASSWORD_PATTERN, i)
        )

    cols = [
        F.when(is_sign_in, "sign_in").when(is_failure, "failure").alias("kind"),
        part(1).alias("user"),
        part(2).alias("address"),
        F.get(parts, 5).alias("component"),
    ]
    if year is not None:
        cols.append(L.event_time(F.get(parts, 1), F.get(parts, 2), F.get(parts, 3), year).alias("event_time"))
    return (
        split_once(records, ("partition", "offset", "timestamp"))
        .select("partition", "offset", "timestamp", *cols)
        .where(F.col("kind").isNotNull())
    )


def sessionize(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    split_at_gap_equal: bool,
    chunk_seconds: int = 3_600,
) -> DataFrame:
    """Adds ``session_start``: events of a key split wherever the time gap breaks.

    A new session starts when the gap to the previous event of the key is more
    than ``gap_seconds`` (or equal to it, with ``split_at_gap_equal``).

    To keep a hot key from landing in one task, each key's events are cut into
    time chunks (an hour by default). Sessions are found inside each chunk by a sorted window; the
    chunk fragments (a few per key and chunk) are then stitched across chunk
    borders by a second window over fragments only, and joined back on
    (key, chunk, fragment).
    """
    gap_us = gap_seconds * 1_000_000

    def breaks(gap: Column) -> Column:
        return gap >= gap_us if split_at_gap_equal else gap > gap_us

    chunked = events.withColumn("_us", F.unix_micros(ts)).withColumn(
        "_chunk", F.floor(F.col("_us") / F.lit(chunk_seconds * 1_000_000))
    )
    # An event opens a fragment when no earlier event of its key and chunk lies
    # within the gap. Range frames treat events at the same instant alike, so
    # ties (repeated deliveries) never split or reorder a session.
    reach = gap_us - 1 if split_at_gap_equal else gap_us
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_us")
    recent = F.max("_us").over(in_chunk.rangeBetween(-reach, -1))
    fragged = chunked.withColumn("_new", F.when(recent.isNull(), 1).otherwise(0)).withColumn(
        "_frag", F.sum("_new").over(in_chunk.rangeBetween(Window.unboundedPreceding, 0))
    )
    # Fragments are read twice (to stitch them and to label the events): write once.
    fragged = materialize(fragged, "sessions")
    fragments = fragged.groupBy(key, "_chunk", "_frag").agg(
        F.min(ts).alias("_fstart"), F.max(ts).alias("_fend")
    )
    by_key = Window.partitionBy(key).orderBy("_fstart")
    prev_end = F.lag(F.unix_micros("_fend")).over(by_key)
    opens = prev_end.isNull() | breaks(F.unix_micros("_fstart") - prev_end)
    stitched = fragments.withColumn("_open", F.when(opens, F.col("_fstart"))).withColumn(
        "session_start",
        F.last("_open", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, 0)),
    ).select(key, "_chunk", "_frag", "session_start")
    return fragged.join(stitched, [key, "_chunk", "_frag"]).drop("_chunk", "_frag", "_new", "_us")


def login_sessions(auth: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, sign-ins and failures grouped into sessions split by inactivity."""
    timed = auth.where(F.col("event_time").isNotNull())
    sessions = sessionize(timed, "user", "event_time", gap_minutes * 60, split_at_gap_equal=True)
    return sessions.groupBy("user", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count_if(F.col("kind") == "sign_in").alias("sign_ins"),
        F.count_if(F.col("kind") == "failure").alias("failures"),
        F.count_distinct("address").alias("addresses"),
    )


def failure_bursts(auth: DataFrame, gap_minutes: int = 10, min_failures: int = 5) -> DataFrame:
    """Runs of failed password checks per address, each within the gap of the last.

    Copies of one delivery (same topic position) count once; re-sent messages count.
    """
    failures = (
        auth.where((F.col("kind") == "failure") & F.col("event_time").isNotNull())
        .dropDuplicates(["partition", "offset"])
    )
    runs = sessionize(failures, "address", "event_time", gap_minutes * 60, split_at_gap_equal=False)
    return (
        runs.groupBy("address", F.col("session_start").alias("burst_start"))
        .agg(
            F.max("event_time").alias("burst_end"),
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("user").alias("users"),
        )
        .where(F.col("failures") >= min_failures)
    )


def distinct_addresses_approx(auth: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per UTC day and component."""
    return (
        auth.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("event_date"), "component")
        .agg(F.approx_count_distinct("address", rsd).alias("addresses_approx"))
    )


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("m"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and an order-free hash sum of an edge set (two scalars)."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h"),
    ).first()
    return (row["n"], row["h"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph as (node, root), root the smallest node.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014): every round is
    a groupBy-min and a join, with no per-node lists, and the number of rounds
    grows with the log of the graph size. Each round's edges are written once
    to the session's checkpoint folder, which cuts the lineage.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both = e.union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    current = materialize(both, "components")
    seen = _fingerprint(current)
    while True:
        # large-star: link every strictly larger neighbour to the smallest of N(u) and u.
        m = _min_neighbour(current).withColumn("m", F.least("m", "src"))
        large = (
            current.join(m, "src")
            .where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct()
        )
        large_sym = large.union(large.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # small-star: link u and its not-larger neighbours to the smallest of them.
        smaller = large_sym.where(F.col("dst") <= F.col("src"))
        m2 = _min_neighbour(smaller).withColumn("m", F.least("m", "src"))
        small = (
            smaller.join(m2, "src")
            .select(F.col("dst").alias("a"), F.col("m").alias("b"))
            .union(m2.select(F.col("src").alias("a"), F.col("m").alias("b")))
            .where(F.col("a") != F.col("b"))
        )
        current = (
            small.union(small.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .distinct()
        )
        current = materialize(current, "components")
        # Converged when a round leaves the edge set unchanged (same size and
        # same order-free fingerprint).
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    roots = _min_neighbour(current).select(
        F.col("src").alias("node"), F.least("m", "src").alias("root")
    )
    return roots


def user_address_clusters(auth: DataFrame) -> DataFrame:
    """Users and addresses linked by auth lines, grouped into connected clusters.

    Node names carry a kind prefix so a user and an address with equal text
    stay distinct. Each cluster is named by its smallest user name.
    """
    user_node = F.concat(F.lit("u\u0000"), F.col("user"))
    addr_node = F.concat(F.lit("a\u0000"), F.col("address"))
    links = auth.select(user_node.alias("src"), addr_node.alias("dst")).distinct()
    nodes = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    roots = connected_components(links)
    labelled = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    ).select(
        "root",
        F.when(F.col("node").startswith("u\u0000"), "user").otherwise("address").alias("kind"),
        F.substring("node", 3, 1 << 30).alias("name"),
    )
    per_root = labelled.groupBy("root").agg(
        F.min(F.when(F.col("kind") == "user", F.col("name"))).alias("component"),
        F.count_if(F.col("kind") == "user").alias("users"),
        F.count_if(F.col("kind") == "address").alias("addresses"),
    )
    return labelled.join(per_root, "root").select("kind", "name", "component", "users", "addresses")
