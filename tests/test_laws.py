"""Properties every job must keep, checked on the sf0.01 tables."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.plans import batch as B
from logweave.plans import streams as ST


def test_decoding_keeps_rows_and_bytes(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/log_records.parquet")
    decoded = B.message_decode(spark, sf_small)
    assert decoded.count() == raw.count()
    pairs = raw.select("partition", "offset", "value").join(
        decoded.select("partition", "offset", "line"), ["partition", "offset"]
    ).collect()
    for r in pairs:
        if r["value"] is None:
            assert r["line"] is None
            continue
        try:
            text = bytes(r["value"]).decode("utf-8")
        except UnicodeDecodeError:
            continue  # invalid UTF-8 is left open
        assert r["line"] == text


def test_clean_and_rejected_cover_the_input(spark, sf_small):
    n = spark.read.parquet(f"{sf_small}/log_records.parquet").count()
    assert B.clean_logs(spark, sf_small).count() + B.rejected_logs(spark, sf_small).count() == n


def test_dedupe_is_idempotent_and_keeps_distinct_rows(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/log_records.parquet")
    out = B.dedupe_messages(spark, sf_small)
    assert out.count() == raw.distinct().count()
    assert out.dropDuplicates(["partition", "offset"]).count() == out.count()


def test_filter_parsed_is_a_sub_multiset(spark, sf_small):
    kept = B.filter_parsed(spark, sf_small)
    levels = {r[0] for r in kept.select("level").distinct().collect()}
    assert levels <= {"INFO", "DEBUG", "WARN", "ERROR", "TRACE"}
    extracted = B.extract_fields(spark, sf_small)
    assert kept.exceptAll(extracted).count() == 0


def test_json_messages_decode_to_their_rows(spark, sf_small):
    order = ["line_id", "month", "date", "time", "level", "component", "pid", "content", "event_id",
             "template", "processed_at", "error_category", "event_date"]
    decoded_rows = Counter()
    for r in B.json_encode(spark, sf_small).collect():
        obj = json.loads(r["value"])
        keys = list(obj)
        assert keys == [k for k in order if k in obj]
        decoded_rows[tuple(obj.get(k) for k in order if k != "processed_at")] += 1
    from logweave.operators.logs import classify_records
    from logweave.sources.tables import read_log_records

    rows = classify_records(read_log_records(spark, sf_small), 2026).drop("processed_at")
    direct = Counter(
        tuple(v.isoformat() if hasattr(v, "isoformat") else v for v in r)
        for r in rows.collect()
        if all(v is None or not isinstance(v, str) or "\ufffd" not in v for v in r)
    )
    assert sum((direct - decoded_rows).values()) == 0
    metrics = B.metrics_json(spark, sf_small)
    decoded = Counter()
    for r in metrics.collect():
        obj = json.loads(r["value"])
        decoded[(obj["metric_type"], obj["window_start"][:19], obj.get("service"), obj.get("endpoint"),
                 obj.get("errors"), obj.get("requests"), obj.get("hits"))] += 1
    direct = Counter()
    for r in B.metrics_all(spark, sf_small).collect():
        direct[(r["metric_type"], r["window_start"].isoformat()[:19], r["service"], r["endpoint"],
                r["errors"], r["requests"], r["hits"])] += 1
    assert decoded == direct


def test_keyed_messages(spark, sf_small):
    for r in B.json_encode_keyed(spark, sf_small).limit(2000).collect():
        obj = json.loads(r["value"])
        assert set(obj) <= {"day", "month", "year", "level", "service", "raw_message", "processed_at"}
        assert r["key"] == obj.get("service")


def test_quality_shares_sum_to_one(spark, sf_small):
    sums = B.parse_quality_report(spark, sf_small).groupBy("arrival_date").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())


def test_request_and_sliding_totals(spark, sf_small):
    events = B.json_decode(spark, sf_small).where("event_time IS NOT NULL").count()
    assert B.requests_per_service(spark, sf_small).agg(F.sum("requests")).first()[0] == events
    assert B.sliding_request_rates(spark, sf_small).agg(F.sum("requests")).first()[0] == 5 * events


def test_top_k_is_a_prefix_of_the_hits(spark, sf_small):
    top = B.top_k_endpoints(spark, sf_small)
    assert top.agg(F.max("rank")).first()[0] <= 3
    hits = B.top_endpoints(spark, sf_small)
    per_window = hits.groupBy("window_start").agg(F.least(F.count(F.lit(1)), F.lit(3)).alias("k"))
    ranked = top.groupBy("window_start").agg(F.count(F.lit(1)).alias("k"))
    assert per_window.exceptAll(ranked).count() == 0


def test_approximate_distinct_counts_are_within_tolerance(spark, sf_small):
    events = B.json_decode(spark, sf_small).where("event_time IS NOT NULL AND endpoint IS NOT NULL")
    exact = {
        (r[0], r[1]): r[2]
        for r in events.groupBy(F.to_date("event_time"), "service").agg(F.count_distinct("endpoint")).collect()
    }
    for r in B.distinct_endpoints_approx(spark, sf_small).collect():
        e = exact[(r["event_date"], r["service"])]
        assert abs(r["endpoints_approx"] - e) <= (1 if e < 20 else 0.05 * e)


def test_percentiles_are_within_rank_error(spark, sf_small):
    events = B.json_decode(spark, sf_small).where("event_time IS NOT NULL AND response_time IS NOT NULL")
    values = defaultdict(list)
    for r in events.select(F.date_trunc("hour", "event_time").alias("h"), "service", "response_time").collect():
        values[(r["h"], r["service"])].append(r["response_time"])
    for r in B.response_time_percentiles(spark, sf_small).collect():
        xs = values[(r["hour_start"], r["service"])]
        assert r["n"] == len(xs)
        assert min(xs) <= r["p50"] <= r["p95"] <= r["p99"] <= max(xs)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            assert sum(1 for x in xs if x <= v) >= (q - 0.01) * len(xs)
            assert sum(1 for x in xs if x < v) <= (q + 0.01) * len(xs)


def test_heavy_hitters_report_every_heavy_endpoint(spark, sf_small):
    endpoints = [r[0] for r in B.json_decode(spark, sf_small).select("endpoint").collect() if r[0] is not None]
    exact = Counter(endpoints)
    n = len(endpoints)
    got = {r["endpoint"]: r["hits_approx"] for r in ST.heavy_hitter_endpoints_approx(spark, sf_small).collect()}
    assert {e for e, c in exact.items() if c >= 0.01 * n} <= set(got)
    for e, est in got.items():
        assert exact[e] >= 0.005 * n
        assert abs(est - exact[e]) <= 0.001 * n


def test_ingest_positions_are_unique(spark, sf_small):
    lines = B.ingest_log_files(spark, sf_small)
    assert lines.count() == lines.select("host", "path", "line_no").distinct().count()


def test_partitioned_sinks_read_back_by_partition(spark, sf_small):
    by_date = ST.sink_parquet_by_date(spark, sf_small)
    assert by_date.where("event_date IS NULL").count() > 0
    one_day = by_date.where("event_date = DATE'2026-03-10'")
    assert one_day.count() == one_day.where("event_date = DATE'2026-03-10'").count() > 0
    by_level = ST.sink_parquet_by_level(spark, sf_small)
    assert by_level.count() == B.parse_syslog(spark, sf_small).count()


def test_components_are_consistent(spark, sf_small):
    rows = B.user_address_components(spark, sf_small).collect()
    comp = defaultdict(set)
    for r in rows:
        comp[r["component"]].add((r["users"], r["addresses"]))
    assert all(len(v) == 1 for v in comp.values())
    sizes = Counter(r["component"] for r in rows)
    for c, ((u, a),) in ((c, tuple(v)) for c, v in comp.items()):
        assert sizes[c] == u + a


@pytest.mark.parametrize("name", ["incident_prediction"])
def test_scores_are_probabilities(spark, sf_small, name):
    out = getattr(B, name)(spark, sf_small)
    bounds = out.agg(F.min("score"), F.max("score"), F.count(F.lit(1))).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0 and bounds[2] > 0


def test_fan_out_sinks_carry_the_same_rows_and_stamps(spark, sf_small, tmp_path):
    from logweave.sources.tables import stream_table
    from logweave.streaming import jobs as J
    from logweave.streaming.sinks import MessageSink

    out, ckpt, msgs = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "messages")
    records = stream_table(spark, sf_small, "log_records")
    J.classify_job(records, out, ckpt, 2026, MessageSink("parsed-logs", folder=msgs), trigger=None).awaitTermination()
    parquet = spark.read.parquet(out).drop("batch_id")
    stamps = {r[0] for r in parquet.select("processed_at").distinct().collect()}
    assert len(stamps) == 1
    stamp = stamps.pop().isoformat()

    def key(obj):
        return (obj.get("line_id"), obj.get("content"), obj.get("error_category"), obj.get("event_date"))

    from_messages = Counter()
    for r in spark.read.parquet(msgs).select("value").collect():
        obj = json.loads(r["value"])
        assert obj["processed_at"].replace("Z", "")[:19] == stamp[:19]
        from_messages[key(obj)] += 1
    from_parquet = Counter(
        (r["line_id"], r["content"], r["error_category"], r["event_date"].isoformat() if r["event_date"] else None)
        for r in parquet.collect()
    )
    assert from_messages == from_parquet


def test_incident_model_ranks_held_out_minutes(spark, data_root):
    import os

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    base = os.path.join(data_root, "sf0.1")
    scored = B.incident_prediction(spark, base)
    held_out = scored.where("window_start >= TIMESTAMP'2026-03-23 00:00:00'").withColumn(
        "label", F.col("label").cast("double")
    )
    labels = {r[0] for r in held_out.select("label").distinct().collect()}
    if labels != {0.0, 1.0}:
        pytest.skip("the held-out minutes hold only one label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held_out)
    assert auc >= 0.75


def test_streamed_sessions_are_closed_batch_sessions(spark, sf_small):
    streamed = ST.stream_login_sessions(spark, sf_small)
    batch = {
        (r["user"], r["session_start"]): r for r in B.user_login_sessions(spark, sf_small).collect()
    }
    rows = streamed.collect()
    assert rows and len(rows) <= len(batch)
    for r in rows:
        b = batch[(r["user"], r["session_start"])]
        assert (r["session_end"], r["sign_ins"], r["failures"]) == (b["session_end"], b["sign_ins"], b["failures"])
        assert abs(r["addresses_approx"] - b["addresses"]) <= max(1, 0.05 * b["addresses"])


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    import os

    from logweave.__main__ import jobs, main

    assert "metrics_all" in jobs(False) and "stream_metrics_append" in jobs(True)
    out = str(tmp_path / "out")
    main(["template_frequency", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).count() == B.template_frequency(spark, os.path.join(data_root, "sf0.001")).count()
