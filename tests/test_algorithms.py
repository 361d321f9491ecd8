"""Distributed algorithms checked against brute-force Python on small random inputs."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from logweave.operators import archive as A
from logweave.operators import auth as U
from logweave.operators import health as H
from logweave.operators import heavy_hitters as HH
from logweave.operators.joins import interval_join
from logweave.operators.ordered import exclusive_running_max

BASE = dt.datetime(2026, 3, 2)


def _sessions_brute(events, gap_s, split_equal):
    by_key = defaultdict(list)
    for key, ts in events:
        by_key[key].append(ts)
    out = set()
    for key, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            gap = (t - prev).total_seconds()
            if gap > gap_s or (split_equal and gap == gap_s):
                out.add((key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((key, start, prev, n))
    return out


def test_sessionize_matches_brute_force_across_chunks(spark):
    rng = random.Random(7)
    events = []
    for _ in range(400):
        key = rng.choice(["a", "b", "c", "hot", "hot", "hot"])
        ts = BASE + dt.timedelta(seconds=rng.choice([0, 600, 1800]) * rng.randint(0, 200))
        events.append((key, ts))
    df = spark.createDataFrame(events, "k string, ts timestamp")
    for split_equal, gap in ((True, 1800), (False, 600)):
        # chunks of one hour force sessions to be stitched across chunk borders
        got = (
            U.sessionize(df, "k", "ts", gap, split_equal, chunk_seconds=3600)
            .groupBy("k", "session_start")
            .agg(F.max("ts").alias("end"), F.count(F.lit(1)).alias("n"))
            .collect()
        )
        assert {tuple(r) for r in got} == _sessions_brute(events, gap, split_equal)


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]  # a long path
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["root"] for r in U.connected_components(df).collect()}
    want = {n: r for n, r in _components_brute(edges).items() if any(n in e and e[0] != e[1] for e in edges)}
    assert got == want


def test_exclusive_running_max_matches_scan(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, rng.randint(0, 10_000)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "pos long, v long")
    got = {r["pos"]: r["m"] for r in exclusive_running_max(df, ["pos"], "v", "m", slices=7).collect()}
    best = None
    for pos, v in rows:
        assert got[pos] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_exact_percentile_is_smallest_value_covering_the_fraction(spark):
    rng = random.Random(11)
    rows = [(g, float(rng.randint(0, 50))) for g in ("a", "b") for _ in range(rng.randint(1, 300))]
    rows += [("c", 1.0)] * 19 + [("c", 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["p"] for r in H.exact_percentile(df, ["g"], "x", 0.95, "p").collect()}
    for g in ("a", "b", "c"):
        xs = sorted(x for gg, x in rows if gg == g)
        want = next(x for x in xs if sum(1 for y in xs if y <= x) * 100 >= 95 * len(xs))
        assert got[g] == want
    assert got["c"] == 1.0


def test_heavy_hitter_summary_bounds(spark):
    rng = random.Random(2)
    stream = [f"/e{min(int(rng.expovariate(0.05)), 400)}" for _ in range(6000)] + [None] * 50
    counters = 40
    summary = spark.createDataFrame([], "endpoint string, hits bigint")
    for i in range(0, len(stream), 1500):
        batch = spark.createDataFrame([(e,) for e in stream[i:i + 1500]], "endpoint string")
        summary = HH.merge(summary, HH.exact_counts(batch), counters).cache()
    rows = {r["endpoint"]: r["hits"] for r in summary.collect()}
    n = sum(1 for e in stream if e is not None)
    assert rows[None] == n
    exact = defaultdict(int)
    for e in stream:
        if e is not None:
            exact[e] += 1
    assert len(rows) - 1 <= counters
    for e, est in rows.items():
        if e is not None:
            assert exact[e] - n / (counters + 1) <= est <= exact[e]
    reported = {r["endpoint"] for r in HH.report(summary, 0.01, counters).collect()}
    assert {e for e, c in exact.items() if c >= 0.01 * n} <= reported
    assert all(exact[e] >= 0.005 * n for e in reported)


def test_compaction_is_order_free_and_replay_safe(spark):
    cols = "batch_id long, cluster string, window_start timestamp, window_end timestamp, service string, " \
           "endpoint string, errors long, requests long, avg_response_time double, hits long, " \
           "metric_type string, date string"
    w = BASE
    rows = [(b, "c1", w, w + dt.timedelta(minutes=1), s, None, None, b * 10 + i, None, None,
             "requests_per_service", "2026-03-02") for b in range(1, 5) for i, s in enumerate(["x", None])]
    full = spark.createDataFrame(rows, cols)
    once = sorted((tuple(r) for r in A.compact(full).collect()), key=repr)
    slices = [spark.createDataFrame([r for r in rows if r[0] == b], cols) for b in (3, 1, 4, 2, 3)]
    merged = A.compact(slices[0])
    for part in slices[1:]:
        merged = A.upsert(merged, part)
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == once
    assert len(once) == 2 and all(r[0] == 4 for r in once)


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(9)
    points = [("s" + str(rng.randint(0, 2)), BASE + dt.timedelta(minutes=rng.randint(0, 600))) for _ in range(300)]
    spans = []
    for i in range(25):
        start = BASE + dt.timedelta(minutes=rng.randint(0, 550))
        spans.append((i, "s" + str(rng.randint(0, 2)), start, start + dt.timedelta(minutes=rng.randint(1, 200))))
    spans.append((99, "s1", BASE + dt.timedelta(minutes=400), None))  # still open
    p = spark.createDataFrame(points, "service string, t timestamp")
    s = spark.createDataFrame(spans, "id long, service string, start timestamp, stop timestamp")
    want = sorted((i, t) for (svc, t) in points for (i, svc2, a, b) in spans
                  if svc == svc2 and a <= t and (b is None or t < b))
    joined = interval_join(p, s, "service", "t", "start", "stop", 1800)
    assert sorted((r["id"], r["t"]) for r in joined.collect()) == want


def test_compacted_table_rewrites_only_touched_dates(spark, tmp_path):
    cols = "batch_id long, cluster string, window_start timestamp, window_end timestamp, service string, " \
           "endpoint string, errors long, requests long, avg_response_time double, hits long, " \
           "metric_type string, date string"
    rows = []
    for day in (2, 3):
        w = dt.datetime(2026, 3, day)
        for b in range(1, 4):
            rows.append((b * day, "c1", w, w + dt.timedelta(minutes=1), "x", None, None, b, None, None,
                         "requests_per_service", f"2026-03-0{day}"))
    full = spark.createDataFrame(rows, cols)
    once = sorted((tuple(r) for r in A.compact(full).collect()), key=repr)
    for order in ((3, 1, 2, 1), (1, 2, 3)):
        table = A.CompactedTable(spark, str(tmp_path / f"t{len(order)}"))
        for b in order:
            table.merge(spark.createDataFrame([r for r in rows if r[0] in (b * 2, b * 3)], cols))
        assert sorted((tuple(r) for r in table.current().collect()), key=repr) == once


def test_interval_join_never_broadcasts_its_points(spark):
    p = spark.range(10).selectExpr("string(id % 2) AS service", "timestamp_seconds(id) AS t")
    s = spark.range(10).selectExpr("string(id % 2) AS service", "timestamp_seconds(id) AS start", "timestamp_seconds(id + 5) AS stop")
    plan = interval_join(p, s, "service", "t", "start", "stop")._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [service" in line and "_bucket" in line.split("]")[0]]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_requests_are_summed_up_where_no_incident_starts_or_ends(spark):
    from logweave.operators.incidents import incident_impact, traffic_totals

    events = spark.range(1200).selectExpr(
        "'api' AS service", "timestamp_seconds(id / 10) AS event_time", "'CRITICAL' AS category", "double(id) AS response_time"
    )
    phases = spark.sql("SELECT 'api' AS service, timestamp_seconds(90.05D) AS _start, CAST(NULL AS TIMESTAMP) AS _end")
    totals = traffic_totals(events, phases)
    assert totals.where("event_time < timestamp_seconds(60)").collect() == [
        ("api", dt.datetime(1970, 1, 1), 600, 600, float(sum(range(600))), 600)
    ]
    assert totals.count() == 1 + 600
    incidents = phases.selectExpr("7L AS incident_id", "service", "_start AS opened_at", "_end AS resolved_at")
    assert [tuple(r) for r in incident_impact(incidents, events).collect()] == [
        (7, "api", 299, 299, 1050.0, 901, 901, 450.0)
    ]
