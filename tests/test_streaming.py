"""Streaming jobs on file streams: late data, output modes, restart and replay."""

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from logweave.sources.tables import TOPIC_RECORD_DDL, stream_files
from logweave.streaming import jobs as J

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _write_batches(folder, batches, topic="parsed-logs"):
    """One Parquet file of topic records per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for i, values in enumerate(batches):
        rows = {"topic": [], "partition": [], "offset": [], "timestamp": [], "value": []}
        for v in values:
            rows["topic"].append(topic)
            rows["partition"].append(0)
            rows["offset"].append(offset)
            rows["timestamp"].append(T0 + dt.timedelta(seconds=offset))
            rows["value"].append(v.encode("utf-8") if v is not None else None)
            offset += 1
        table = pa.table({
            "topic": pa.array(rows["topic"], pa.string()),
            "partition": pa.array(rows["partition"], pa.int32()),
            "offset": pa.array(rows["offset"], pa.int64()),
            "timestamp": pa.array(rows["timestamp"], pa.timestamp("us", tz="UTC")),
            "value": pa.array(rows["value"], pa.binary()),
        })
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _request(clock: str, category: str, rt) -> str:
    return json.dumps({"timestamp": f"2024-01-01 {clock}", "service": "api", "endpoint": "/a",
                       "category": category, "response_time": rt})


# The late-data sequence: each list is one micro-batch.
LATE_SEQUENCE = [
    [_request("00:00:10", "CRITICAL", 100), _request("00:00:59", "ERROR", None),
     _request("00:01:00", "INFO", 30)],
    [_request("00:02:30", "INFO", 10)],
    [_request("00:00:20", "INFO", 50)],
    [_request("00:10:00", "INFO", 1)],
    [_request("00:10:10", "INFO", 1)],
    [_request("00:00:30", "CRITICAL", 999)],
]


def _service_rows(rows):
    out = {}
    for r in rows:
        if r["service"] is None:
            continue
        m = r["window_start"].strftime("%H:%M")
        slot = out.setdefault(m, {})
        slot[r["metric_type"]] = r
    return {
        m: (v["requests_per_service"]["requests"], v["errors_per_minute"]["errors"],
            v["avg_response_time"]["avg_response_time"])
        for m, v in out.items()
    }


def test_append_mode_emits_closed_windows_once(spark, tmp_path):
    src = str(tmp_path / "in")
    _write_batches(src, LATE_SEQUENCE)
    stream = stream_files(spark, src, TOPIC_RECORD_DDL, max_files_per_trigger=1)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    J.metrics_append_job(stream, out, ckpt).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert _service_rows(rows) == {"00:00": (3, 1, 75.0), "00:01": (1, 0, 30.0), "00:02": (1, 0, 10.0)}
    assert len(rows) == 3 * 4


def test_update_mode_last_emission_is_current_value(spark, tmp_path):
    src = str(tmp_path / "in")
    _write_batches(src, LATE_SEQUENCE)
    stream = stream_files(spark, src, TOPIC_RECORD_DDL, max_files_per_trigger=1)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    J.metrics_update_job(stream, ckpt, folder=out).awaitTermination()
    from logweave.streaming.sinks import latest_by_batch

    emitted = spark.read.parquet(out)
    latest = latest_by_batch(emitted, ["metric_type", "window_start", "service", "endpoint"]).collect()
    assert _service_rows(latest) == {
        "00:00": (3, 1, 75.0), "00:01": (1, 0, 30.0), "00:02": (1, 0, 10.0), "00:10": (2, 0, 1.0)}
    first = emitted.where("service = 'api' AND metric_type = 'requests_per_service' AND batch_id = 0")
    assert {r["requests"] for r in first.collect()} == {2, 1}


def _log_batches():
    return [[f"{b}{i}\tMar\t3\t00:00:0{i}\tINFO\tapi\t1\tc\t200\tt" for i in range(5)] for b in range(4)]


def _committed_parse_rows(spark, out):
    return sorted(tuple(r) for r in spark.read.parquet(out).select("line_id", "content").collect())


def test_parse_job_restart_and_replay_add_nothing(spark, tmp_path):
    src = str(tmp_path / "in")
    _write_batches(src, _log_batches(), topic="raw-logs")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def stream():
        return stream_files(spark, src, TOPIC_RECORD_DDL, max_files_per_trigger=1)

    first = J.parse_job(stream(), out, ckpt, trigger="1 second")
    deadline = time.time() + 120
    while time.time() < deadline:
        done = [p for p in first.recentProgress if p.get("numInputRows", 0) > 0]
        if done:
            break
        time.sleep(0.2)
    first.stop()
    J.parse_job(stream(), out, ckpt, trigger=None).awaitTermination()
    expected = sorted((f"{b}{i}", "c") for b in range(4) for i in range(5))
    assert _committed_parse_rows(spark, out) == expected

    # Forget the last commit: the batch is run again and must replace itself.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    J.parse_job(stream(), out, ckpt, trigger=None).awaitTermination()
    assert _committed_parse_rows(spark, out) == expected


def test_dedupe_job_keeps_each_position_once(spark, tmp_path):
    src = str(tmp_path / "in")
    _write_batches(src, [["a", "b"], ["c"]], topic="raw-logs")
    # A second copy of the first file: the same positions delivered again.
    copy = os.path.join(src, "batch-009.parquet")
    pq.write_table(pq.read_table(os.path.join(src, "batch-000.parquet")), copy)
    os.utime(copy, (1_700_000_100, 1_700_000_100))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = stream_files(spark, src, TOPIC_RECORD_DDL, max_files_per_trigger=1)
    J.dedupe_job(stream, out, ckpt).awaitTermination()
    got = sorted(r["offset"] for r in spark.read.parquet(out).collect())
    assert got == [0, 1, 2]


def test_file_ingest_keeps_lines_and_takes_each_file_once(spark, tmp_path):
    from logweave.streaming.sinks import MessageSink

    logs = tmp_path / "logs" / "host-a"
    logs.mkdir(parents=True)
    # made-up log file content for the test, with a byte-order mark and CR/LF endings
    (logs / "app.log.1").write_bytes(b"\xef\xbb\xbffirst\r\n\nthird\tx\n")
    archive, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")
    sink = MessageSink("raw-logs", folder=str(tmp_path / "messages"))
    J.file_ingest_job(spark, str(tmp_path / "logs"), archive, ckpt, sink).awaitTermination()
    J.file_ingest_job(spark, str(tmp_path / "logs"), archive, ckpt, sink).awaitTermination()
    rows = sorted((r["line_no"], r["line"]) for r in spark.read.parquet(archive).collect())
    assert rows == [(1, "﻿first\r"), (2, ""), (3, "third\tx")]
    values = sorted(r["value"] for r in spark.read.parquet(str(tmp_path / "messages")).collect())
    assert values == sorted(line for _, line in rows)


def test_rejected_rows_of_the_job_equal_the_batch_checks(spark, sf_small):
    from collections import Counter

    from logweave.plans import batch as B
    from logweave.plans import streams as ST

    job = Counter(map(tuple, ST.rejected_logs(spark, sf_small).collect()))
    batch = Counter(map(tuple, B.rejected_logs(spark, sf_small).collect()))
    assert job == batch


def test_far_future_events_can_be_kept_from_the_watermark(spark, tmp_path):
    batches = [
        [_request("00:00:10", "INFO", 1)],
        # made-up straggler stamped decades ahead of its arrival
        [json.dumps({"timestamp": "2099-01-01 00:00:00", "service": "api", "endpoint": "/a",
                     "category": "INFO", "response_time": 1})],
        [_request("00:00:15", "INFO", 1)],  # still checked against the watermark before the jump
        [_request("00:00:20", "INFO", 1)],
        [_request("00:05:00", "INFO", 1)],
        [_request("00:05:10", "INFO", 1)],
    ]
    src = str(tmp_path / "in")
    _write_batches(src, batches)
    results = {}
    for lead in (None, "1 day"):
        out, ckpt = str(tmp_path / f"out-{lead}"), str(tmp_path / f"ckpt-{lead}")
        stream = stream_files(spark, src, TOPIC_RECORD_DDL, max_files_per_trigger=1)
        J.metrics_append_job(stream, out, ckpt, max_lead=lead).awaitTermination()
        rows = spark.read.parquet(out).where("metric_type = 'requests_per_service'").collect()
        results[lead] = {r["window_start"].strftime("%H:%M"): r["requests"] for r in rows}
    # behind the straggler every window closes at once and the later rows are late
    assert results[None] == {"00:00": 2}
    assert results["1 day"] == {"00:00": 3}


def test_heavy_hitter_summary_survives_batches_and_replay(spark, tmp_path):
    from logweave.operators import heavy_hitters as HH

    # made-up request messages for the test: one endpoint much hotter than the rest
    batches = [[json.dumps({"timestamp": "2024-01-01 00:00:00", "service": "s", "endpoint": e,
                            "category": "INFO", "response_time": 1})
                for e in (["/hot"] * 30 + [f"/e{b}{i}" for i in range(20)])] for b in range(4)]
    src = str(tmp_path / "in")
    _write_batches(src, batches)
    out, ckpt = str(tmp_path / "summary"), str(tmp_path / "ckpt")

    def run():
        stream = stream_files(spark, src, TOPIC_RECORD_DDL, max_files_per_trigger=1)
        J.heavy_hitter_job(stream, out, ckpt, counters=10).awaitTermination()

    run()
    first = {r["endpoint"]: r["hits"] for r in HH.latest_summary(spark, out).collect()}
    assert first[None] == 200 and first["/hot"] >= 120 - 200 / 11
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    assert {r["endpoint"]: r["hits"] for r in HH.latest_summary(spark, out).collect()} == first
    reported = {r["endpoint"] for r in HH.report(HH.latest_summary(spark, out), 0.01, 10).collect()}
    assert "/hot" in reported


def test_metric_table_replay_leaves_the_table_as_written_once(spark, tmp_path):
    src = str(tmp_path / "in")
    _write_batches(src, LATE_SEQUENCE[:3])
    ckpt = str(tmp_path / "ckpt")
    table = J.MetricTable(spark, "metric_replay_check", str(tmp_path / "table"))

    def run():
        stream = stream_files(spark, src, TOPIC_RECORD_DDL, max_files_per_trigger=1)
        J.metrics_update_job(stream, ckpt, table=table).awaitTermination()

    run()
    before = sorted(map(tuple, spark.table("metric_replay_check").collect()), key=repr)
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    spark.sql("REFRESH TABLE metric_replay_check")
    run()
    spark.sql("REFRESH TABLE metric_replay_check")
    after = sorted(map(tuple, spark.table("metric_replay_check").collect()), key=repr)
    assert after == before
    latest = {(r["metric_type"], r["window_start"].strftime("%H:%M"), r["service"]): r for r in table.latest().collect()}
    assert latest[("requests_per_service", "00:00", "api")]["requests"] == 3


def test_console_computes_only_the_printed_rows(spark, tmp_path):
    from pyspark.sql import functions as F

    from logweave.streaming.sinks import console_writer, with_trigger

    spark.range(0, 1000, 1, 1).write.parquet(str(tmp_path / "rows"))
    unprinted = F.raise_error(F.lit("a row that is not printed")).cast("bigint")
    rows = stream_files(spark, str(tmp_path / "rows"), "id BIGINT").select(F.when(F.col("id") < 500, F.col("id")).otherwise(unprinted))
    with_trigger(console_writer(rows, rows=5), None).start().awaitTermination()


def test_many_small_log_files_come_in_one_batch(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    for i in range(60):
        (tmp_path / "logs" / f"app-{i}.log").write_text(f"line {i}\n")
    archive = str(tmp_path / "archive")
    J.file_ingest_job(
        spark, str(tmp_path / "logs"), archive, str(tmp_path / "ckpt"), max_bytes_per_trigger=1 << 20
    ).awaitTermination()
    rows = spark.read.parquet(archive).collect()
    assert sorted(r["line"] for r in rows) == sorted(f"line {i}" for i in range(60))
    assert {r["batch_id"] for r in rows} == {0}


def test_open_sessions_take_little_memory(spark, tmp_path):
    from tests.helpers import log_line

    from logweave.functions.logline import SIGN_IN_CODE

    users = [f"user{i}" for i in range(200)]  # made-up users and addresses
    lines = [log_line(content=f"user {u} signed in from 10.0.0.{i}", code=SIGN_IN_CODE) for i, u in enumerate(users)]
    _write_batches(str(tmp_path / "in"), [lines])
    query = J.login_session_job(
        stream_files(spark, str(tmp_path / "in"), TOPIC_RECORD_DDL), 2026, str(tmp_path / "out"), str(tmp_path / "ckpt"), partitions=1
    )
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == len(users)
    assert state["memoryUsedBytes"] < 4_000 * len(users)
