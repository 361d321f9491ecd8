"""Streaming jobs run over a landed topic folder until it is consumed.

Each function replays an input table as a stream (the file source remembers
in its checkpoint what it has read), runs the job with an ``availableNow``
trigger, waits for it to finish and returns what the job wrote, read back
with an explicit schema. Outputs and checkpoints go to a fresh folder under
the session's checkpoint root. In production the same jobs run with a
processing-time trigger on broker topics (see ``logweave.sources.kafka``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import session
from logweave.functions.logline import LOG_FIELDS
from logweave.operators import heavy_hitters as HH
from logweave.operators import metrics as M
from logweave.operators.archive import CompactedTable
from logweave.operators.files import latest_file_lines
from logweave.operators.logs import CLEAN_COLUMNS, classify_records, parse_delimited, parse_syslog
from logweave.operators.requests import decode_requests
from logweave.sources import tables as T
from logweave.streaming import jobs as J
from logweave.streaming.sinks import MessageSink, latest_by_batch, write_metric_datasets

LOG_YEAR = 2026

PARSED_DDL = ", ".join(f"{f} STRING" for f in LOG_FIELDS) + ", processed_at TIMESTAMP"
CLASSIFIED_DDL = PARSED_DDL + ", error_category STRING, event_date DATE"
SYSLOG_DDL = "timestamp TIMESTAMP, level STRING, service STRING, pid INT, message STRING"
EXTRACTED_DDL = (
    "kafka_timestamp TIMESTAMP, partition INT, offset BIGINT, day STRING, month STRING, "
    "year STRING, level STRING, service STRING, raw_message STRING, processed_at TIMESTAMP"
)
METRIC_DDL = (
    "window_start TIMESTAMP, window_end TIMESTAMP, service STRING, endpoint STRING, "
    "errors BIGINT, requests BIGINT, avg_response_time DOUBLE, hits BIGINT, "
    "metric_type STRING, date STRING"
)
MESSAGE_DDL = "topic STRING, key STRING, value STRING"
METRIC_KEYS = ["metric_type", "window_start", "service", "endpoint"]


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = session.new_job_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def _source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The landed table as a stream."""
    return T.stream_table(spark, base_dir, name)


def _state(spark: SparkSession) -> int:
    """State partitions for a landed-folder run: two per core."""
    return 2 * spark.sparkContext.defaultParallelism


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(path)


def parse_raw_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parse job: raw records -> ten fields + stamp -> Parquet and JSON messages."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "parse")
    topic = MessageSink("parsed-logs", folder=out + "-messages")
    _run(J.parse_job(_source(spark, base_dir, "log_records"), out, ckpt, topic, trigger=None))
    return _read(spark, out, PARSED_DDL)


def classify_raw_logs(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """The classify job: parse + severity -> Parquet by event date and JSON messages."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "classify")
    topic = MessageSink("parsed-logs", folder=out + "-messages")
    records = _source(spark, base_dir, "log_records")
    _run(J.classify_job(records, out, ckpt, year, topic, trigger=None))
    return _read(spark, out, CLASSIFIED_DDL)


def stream_fanout(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """One parse per batch feeding Parquet, JSON messages and the console."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "fanout")
    topic = MessageSink("parsed-logs", folder=out + "-messages")
    records = _source(spark, base_dir, "log_records")
    _run(J.classify_job(records, out, ckpt, year, topic, trigger=None, console=True))
    return _read(spark, out, CLASSIFIED_DDL)


def parse_syslog_by_level(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """The syslog job: matching lines -> Parquet by level and JSON messages."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "syslog")
    topic = MessageSink("parsed-logs", folder=out + "-messages")
    records = _source(spark, base_dir, "log_records")
    _run(J.syslog_job(records, out, ckpt, year, topic, trigger=None))
    return _read(spark, out, SYSLOG_DDL).select("timestamp", "level", "service", "pid", "message")


def replay_extract_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replay job: records from the start, six-field values, keyed messages."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "replay")
    topic = MessageSink("parsed-logs", folder=out + "-messages")
    records = _source(spark, base_dir, "log_records")
    _run(J.replay_job(records, out, ckpt, topic, trigger=None))
    return _read(spark, out, EXTRACTED_DDL)


def sink_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed rows through the exactly-once Parquet file sink, read back."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "sink-parquet")
    rows = parse_delimited(_source(spark, base_dir, "log_records"))
    _run(J.file_sink_job(rows, out, ckpt))
    return _read(spark, out, PARSED_DDL)


def sink_parquet_by_date(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Classified rows in a folder partitioned by event date, read back."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "sink-by-date")
    rows = classify_records(_source(spark, base_dir, "log_records"), year)
    _run(J.file_sink_job(rows, out, ckpt, partition_by=["event_date"]))
    return _read(spark, out, CLASSIFIED_DDL)


def sink_parquet_by_level(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Syslog records in a folder partitioned by level text, read back."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "sink-by-level")
    rows = parse_syslog(_source(spark, base_dir, "log_records"), year)
    _run(J.file_sink_job(rows, out, ckpt, partition_by=["level"]))
    return _read(spark, out, SYSLOG_DDL).select("timestamp", "level", "service", "pid", "message")


def sink_raw_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-NULL raw payload archived byte for byte, read back."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "raw-archive")
    _run(J.archive_job(_source(spark, base_dir, "log_records"), out, ckpt))
    return _read(spark, out, "value BINARY")


def stream_dedupe_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request-topic records with repeated deliveries dropped while streaming."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "dedupe")
    _run(J.dedupe_job(_source(spark, base_dir, "request_messages"), out, ckpt))
    return _read(spark, out, T.TOPIC_RECORD_DDL).select("topic", "partition", "offset", "timestamp", "value")


def stream_metrics_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final per-minute metrics, emitted once when the watermark closes each window."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "metrics-append")
    _run(J.metrics_append_job(_source(spark, base_dir, "request_messages"), out, ckpt, partitions=_state(spark)))
    return _read(spark, out, METRIC_DDL)


def sink_metrics_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final per-minute metrics as JSON lines with top-level keys, read back."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "metrics-json")
    messages = _source(spark, base_dir, "request_messages")
    _run(J.metrics_append_job(messages, out, ckpt, file_format="json", partitions=_state(spark)))
    return spark.read.schema(METRIC_DDL).options(
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).json(out)


def stream_metrics_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals per batch; the last emission of each group is returned."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "metrics-update")
    messages = _source(spark, base_dir, "request_messages")
    _run(J.metrics_update_job(messages, ckpt, folder=out, partitions=_state(spark)))
    emitted = _read(spark, out, METRIC_DDL + ", batch_id BIGINT")
    return latest_by_batch(emitted, METRIC_KEYS).select(*M.METRIC_COLUMNS)


def live_log_metrics(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """From raw logs to running metrics: one job publishes request events, the next reads only those."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "live-metrics")
    events = out + "-events"
    _run(J.request_event_job(
        _source(spark, base_dir, "log_records"), ckpt + "-events", year, MessageSink("parsed-logs", folder=events), trigger=None
    ))
    published = T.stream_files(spark, events, "value STRING")
    totals = MessageSink("aggregated-logs", folder=out + "-messages")
    _run(J.metrics_update_job(published, ckpt, folder=out, topic=totals, partitions=_state(spark), console=True))
    emitted = _read(spark, out, METRIC_DDL + ", batch_id BIGINT")
    return latest_by_batch(emitted, METRIC_KEYS).select(*M.METRIC_COLUMNS)


def sink_metrics_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update batches in a date-partitioned catalog table, read as latest revisions."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "metrics-table")
    name = "aggregated_metrics_" + os.path.basename(os.path.dirname(out)).replace("-", "_")
    table = J.MetricTable(spark, name, out)
    messages = _source(spark, base_dir, "request_messages")
    _run(J.metrics_update_job(messages, ckpt, table=table, partitions=_state(spark)))
    return table.latest()


def aggregate_request_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metrics job: update batches to the topic and table, final windows to JSON.

    Two queries read the same source: running totals (update mode) feed the
    metric topic and the catalog table; final windows (append mode) go to
    JSON files. Returned: the table read as the latest revision per group.
    """
    session.prepare(spark)
    out, ckpt = _dirs(spark, "metrics-job")
    name = "aggregated_metrics_" + os.path.basename(os.path.dirname(out)).replace("-", "_")
    table = J.MetricTable(spark, name, out + "-table")
    topic = MessageSink("aggregated-logs", folder=out + "-messages")
    running = J.metrics_update_job(
        _source(spark, base_dir, "request_messages"), ckpt + "-update", table=table, topic=topic,
        partitions=_state(spark),
    )
    final = J.metrics_append_job(
        _source(spark, base_dir, "request_messages"), out + "-daily", ckpt + "-append",
        file_format="json", partitions=_state(spark),
    )
    _run(running)
    _run(final)
    return table.latest()


def sink_by_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    """The combined metrics written as four per-metric datasets by date, read back."""
    session.prepare(spark)
    out, _ = _dirs(spark, "by-metric")
    metrics = M.metrics_all(decode_requests(T.read_request_messages(spark, base_dir)))
    write_metric_datasets(metrics, out)
    return _read(spark, out, METRIC_DDL).select(*M.METRIC_COLUMNS)


def stream_error_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for final service-minutes with at least 5 CRITICAL requests and 20%."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "alerts")
    _run(J.error_alert_job(_source(spark, base_dir, "request_messages"), out, ckpt, partitions=_state(spark)))
    return _read(spark, out, "window_start TIMESTAMP, service STRING, errors BIGINT, requests BIGINT")


def heavy_hitter_endpoints_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Endpoints with at least 1% of all requests, from a bounded stream summary."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "heavy-hitters")
    _run(J.heavy_hitter_job(_source(spark, base_dir, "request_messages"), out, ckpt))
    return HH.report(HH.latest_summary(spark, out))


def topic_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both topics read as streams, each message with its position and arrival time.

    On a broker the reader (``kafka_topic_stream``) starts from the latest
    offsets; over landed folders, which have no live end, every landed message
    is read once.
    """
    session.prepare(spark)
    out, ckpt = _dirs(spark, "topic-scan")
    both = _source(spark, base_dir, "log_records").unionByName(
        _source(spark, base_dir, "request_messages")
    )
    _run(J.file_sink_job(both, out, ckpt))
    return _read(spark, out, T.TOPIC_RECORD_DDL).select("topic", "partition", "offset", "timestamp", "value")


def topic_sink(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Parsed events and metric rows published as unkeyed JSON messages, read back."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "topic-sink")
    parsed = MessageSink("parsed-logs", folder=out + "-parsed")
    metrics = MessageSink("aggregated-logs", folder=out + "-metrics")
    logs = _source(spark, base_dir, "log_records")
    _run(J.classify_job(logs, out + "-events", ckpt + "-events", year, parsed, trigger=None))
    requests = _source(spark, base_dir, "request_messages")
    _run(J.metrics_update_job(requests, ckpt + "-metrics", topic=metrics, partitions=_state(spark)))
    events, totals = (_read(spark, out + kind, MESSAGE_DDL).select("topic", "value") for kind in ("-parsed", "-metrics"))
    return events.unionByName(totals)


def _table_name(out: str, prefix: str) -> str:
    return prefix + "_" + os.path.basename(os.path.dirname(out)).replace("-", "_")


def _run_clean_logs_job(spark: SparkSession, base_dir: str, year: int):
    session.prepare(spark)
    out, ckpt = _dirs(spark, "clean-logs")
    table = J.BatchTable(
        spark, _table_name(out, "clean_logs"), out + "-table", J.CLEAN_LOG_DDL, ("event_date",)
    )
    rejected = out + "-rejected"
    _run(J.clean_logs_job(_source(spark, base_dir, "log_records"), year, table, rejected, ckpt, trigger=None))
    return table.read().select(*CLEAN_COLUMNS), rejected


def clean_logs(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """The clean-log job: clean rows land in a catalog table by event date; read back."""
    clean, _ = _run_clean_logs_job(spark, base_dir, year)
    return clean


def rejected_logs(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """The clean-log job's rejected folder: failing records with their first failed check."""
    _, rejected = _run_clean_logs_job(spark, base_dir, year)
    return _read(
        spark, rejected,
        "partition INT, offset BIGINT, kafka_timestamp TIMESTAMP, line STRING, reason STRING, batch_id BIGINT",
    ).drop("batch_id")


def validate_request_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validation job: valid events to a table, failures to quarantine; every check read back."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "validate")
    table = J.BatchTable(
        spark, _table_name(out, "request_events"), out + "-table", J.REQUEST_EVENT_TABLE_DDL,
        ("event_date",),
    )
    quarantine = out + "-quarantine"
    _run(J.quarantine_job(_source(spark, base_dir, "request_messages"), table, quarantine, ckpt, trigger=None))
    good = table.read().select("partition", "offset", "kafka_timestamp", F.lit(True).alias("valid"),
                               F.lit(None).cast("string").alias("reason"))
    bad = _read(spark, quarantine, "partition INT, offset BIGINT, kafka_timestamp TIMESTAMP, reason STRING, "
                "batch_id BIGINT").select("partition", "offset", "kafka_timestamp",
                                           F.lit(False).alias("valid"), "reason")
    return good.unionByName(bad)


def ingest_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ingest job over landed file lines: newest versions, each line once, archived."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "ingest")
    topic = MessageSink("raw-logs", folder=out + "-messages")
    lines = _source(spark, base_dir, "log_file_lines")
    _run(J.file_version_ingest_job(lines, out, out + "-taken", ckpt, topic))
    archived = _read(spark, out, "path STRING, mtime TIMESTAMP, line_no BIGINT, line STRING, host STRING")
    return latest_file_lines(archived)


def compact_metric_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive compacted into a versioned table by upserting it slice by slice.

    The archive is merged in two slices, older batches second, then the second
    slice again: the newest batch still wins and the replay changes nothing.
    """
    session.prepare(spark)
    out, _ = _dirs(spark, "compacted")
    archive = T.read_metric_updates(spark, base_dir)
    cut = archive.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    newer = archive.where(F.col("batch_id") > F.lit(cut))
    older = archive.where(F.col("batch_id") <= F.lit(cut))
    table = CompactedTable(spark, out)
    table.merge(newer)
    table.merge(older)
    return table.merge(older)


def stream_login_sessions(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Sign-in sessions per user as streaming session windows, closed sessions only."""
    session.prepare(spark)
    out, ckpt = _dirs(spark, "login-sessions")
    records = _source(spark, base_dir, "log_records")
    _run(J.login_session_job(records, year, out, ckpt, partitions=_state(spark)))
    return _read(
        spark, out,
        "user STRING, session_start TIMESTAMP, session_end TIMESTAMP, sign_ins BIGINT, failures BIGINT, "
        "addresses_approx BIGINT",
    )
