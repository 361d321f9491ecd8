"""The streaming jobs: parse, classify, syslog, replay, metrics, alerts, dedupe.

Each job takes a streaming DataFrame of topic records (from a broker or a
landed folder), output locations and a checkpoint folder, and returns the
started ``StreamingQuery``. Work that several outputs share is done once: rows
are stored first, and messages and console output are made from the stored
rows (``logweave.streaming.chains``), so all of them carry the same processing
stamp. Running totals are small; their batches go to several outputs inside
``foreachBatch``. A job stops as a whole when any of its writes fails.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.requests import REQUEST_FIELDS
from logweave.operators import logs as LG
from logweave.operators import messages as MS
from logweave.operators import metrics as M
from logweave.operators import requests as RQ
from logweave.streaming.chains import Chain, chained, stored_rows
from logweave.streaming.sinks import (
    MessageSink,
    console_sink,
    console_writer,
    file_stream_writer,
    state_partitions,
    with_trigger,
    write_batch_partition,
)

EVENT_TRIGGER = "10 seconds"


def _fan_out(
    source: DataFrame,
    checkpoint: str,
    outputs: list[Callable[[DataFrame, int], None]],
    trigger: str | None,
    output_mode: str = "append",
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for write in outputs:
                write(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (
        source.writeStream.outputMode(output_mode)
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    with state_partitions(source.sparkSession, partitions):
        return with_trigger(writer, trigger).start()


def _to_folder(path: str, partition_by: tuple[str, ...] = ()):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, batch_id, path, partition_by=partition_by)

    return write


def _to_topic(sink: MessageSink | None, encode: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        if sink is not None:
            sink.publish(encode(batch), batch_id)

    return write


def _to_console(enabled: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        if enabled:
            console_sink(batch)

    return write


def _stored_job(
    rows: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str | None,
    messages: MessageSink | None = None,
    encode: Callable[[DataFrame], DataFrame] = MS.encode_rows,
    partition_by: list[str] | None = None,
    console: bool = False,
) -> StreamingQuery | Chain:
    """Stores a stream of rows once; messages and console output follow from what is stored."""
    spark = rows.sparkSession
    starts = [lambda: with_trigger(file_stream_writer(rows, output, checkpoint, partition_by=partition_by), trigger).start()]
    if messages is not None:
        starts.append(lambda: messages.start(encode(stored_rows(spark, output, rows)), f"{checkpoint}-messages", trigger))
    if console:
        starts.append(lambda: with_trigger(console_writer(stored_rows(spark, output, rows), rows=5), trigger).start())
    return chained(starts, trigger)


def parse_job(
    records: DataFrame,
    output: str,
    checkpoint: str,
    messages: MessageSink | None = None,
    trigger: str | None = EVENT_TRIGGER,
    console: bool = False,
) -> StreamingQuery | Chain:
    """Raw records -> ten fields + processing time -> Parquet and JSON messages."""
    return _stored_job(LG.parse_delimited(records), output, checkpoint, trigger, messages, console=console)


def classify_job(
    records: DataFrame,
    output: str,
    checkpoint: str,
    year: int,
    messages: MessageSink | None = None,
    trigger: str | None = EVENT_TRIGGER,
    console: bool = False,
) -> StreamingQuery | Chain:
    """Parse + severity + event date -> Parquet by event date, JSON messages, console."""
    classified = LG.classify_records(records, year)
    return _stored_job(classified, output, checkpoint, trigger, messages, partition_by=["event_date"], console=console)


def request_event_job(
    records: DataFrame,
    checkpoint: str,
    year: int,
    messages: MessageSink,
    trigger: str | None = EVENT_TRIGGER,
) -> StreamingQuery:
    """Raw log records -> request events as JSON messages, which the metric jobs read."""
    events = LG.logs_to_request_events(records, year).select(*REQUEST_FIELDS)
    return messages.start(MS.encode_rows(events), checkpoint, trigger)


def syslog_job(
    records: DataFrame,
    output: str,
    checkpoint: str,
    year: int,
    messages: MessageSink | None = None,
    trigger: str | None = EVENT_TRIGGER,
) -> StreamingQuery | Chain:
    """Syslog-style lines -> Parquet partitioned by level (as written) and JSON messages."""
    return _stored_job(LG.parse_syslog(records, year), output, checkpoint, trigger, messages, partition_by=["level"])


def replay_job(
    records: DataFrame,
    output: str,
    checkpoint: str,
    messages: MessageSink | None = None,
    trigger: str | None = EVENT_TRIGGER,
) -> StreamingQuery | Chain:
    """Six-field extraction with provenance -> Parquet and messages keyed by service."""
    extracted = LG.filter_parsed(LG.extract_fields(records)).withColumn("processed_at", F.current_timestamp())
    return _stored_job(extracted, output, checkpoint, trigger, messages, MS.encode_keyed)


def file_sink_job(
    rows: DataFrame,
    output: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger: str | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Rows appended to a folder by Spark's exactly-once file sink."""
    writer = file_stream_writer(rows, output, checkpoint, file_format, partition_by)
    return with_trigger(writer, trigger).start()


def request_events(messages: DataFrame, max_lead: str | None = None) -> DataFrame:
    """Decoded request events for the metric jobs.

    With ``max_lead`` (an interval such as ``"1 day"``), events stamped further
    ahead of their own arrival time are dropped before the watermark sees
    them: one far-future straggler would otherwise close every open window.
    Without it, every event counts, as the jobs are specified.
    """
    if max_lead is None:
        return RQ.decode_requests(messages)
    arrived = messages.withColumnRenamed("timestamp", "_arrival")
    events = RQ.decode_requests(arrived, keep=("_arrival",))
    return events.where(
        F.col("event_time") <= F.col("_arrival") + F.expr(f"INTERVAL {max_lead}")
    ).drop("_arrival")


def metrics_append_job(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    file_format: str = "parquet",
    watermark: str = M.DEFAULT_WATERMARK,
    trigger: str | None = None,
    max_lead: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Final per-minute metrics, each window written once when the watermark closes it."""
    metrics = M.metrics_all(request_events(messages, max_lead), watermark=watermark)
    options = {"timestampFormat": MS.JSON_OPTIONS["timestampFormat"]} if file_format == "json" else None
    writer = file_stream_writer(metrics, output, checkpoint, file_format, options=options)
    with state_partitions(messages.sparkSession, partitions):
        return with_trigger(writer, trigger).start()


def metrics_update_job(
    messages: DataFrame,
    checkpoint: str,
    table: "MetricTable | None" = None,
    folder: str | None = None,
    topic: MessageSink | None = None,
    watermark: str = M.DEFAULT_WATERMARK,
    trigger: str | None = None,
    max_lead: str | None = None,
    partitions: int | None = None,
    console: bool = False,
) -> StreamingQuery:
    """Running metric totals of changed groups, per batch, to a table, folder, topic and console."""
    metrics = M.metrics_all(request_events(messages, max_lead), watermark=watermark)
    outputs = [_to_topic(topic, MS.encode_metrics), _to_console(console)]
    if folder:
        outputs.append(_to_folder(folder))
    if table is not None:
        outputs.append(table.write_batch)
    return _fan_out(metrics, checkpoint, outputs, trigger, output_mode="update", partitions=partitions)


class BatchTable:
    """A catalog table written one micro-batch at a time, partitioned by batch id.

    Each batch overwrites only its own partitions (its ``partition_by`` values
    and its batch id), so a retried batch leaves the table as if written once.
    """

    def __init__(
        self,
        spark,
        name: str,
        location: str,
        ddl: str,
        partition_by: tuple[str, ...],
        spread_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.name = name
        self.spread_by = spread_by
        fields = [c.strip().split(" ", 1) for c in ddl.split(",")]
        self.columns = [f[0] for f in fields]
        self.partition_by = partition_by
        quoted = ", ".join(f"`{n}` {t}" for n, t in fields)
        parts = ", ".join(f"`{c}`" for c in (*partition_by, "batch_id"))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({quoted}, batch_id BIGINT) "
            f"USING parquet PARTITIONED BY ({parts}) LOCATION '{location}'"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        data = [c for c in self.columns if c not in self.partition_by]
        rows = batch.select(
            *data, *self.partition_by, F.lit(int(batch_id)).cast("bigint").alias("batch_id")
        )
        if self.spread_by:
            # Contiguous ranges of (partition values, spread columns): each task
            # writes into one or two folders, so a batch makes few files, and a
            # busy date is still split over several tasks.
            rows = rows.repartitionByRange(*self.partition_by, *self.spread_by)
        # The batch runs in its own session: set the overwrite mode there.
        batch.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        rows.write.insertInto(self.name, overwrite=True)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.columns)


METRIC_TABLE_DDL = (
    "window_start TIMESTAMP, window_end TIMESTAMP, service STRING, endpoint STRING, "
    "errors BIGINT, requests BIGINT, avg_response_time DOUBLE, hits BIGINT, "
    "metric_type STRING, date STRING"
)


class MetricTable(BatchTable):
    """Metric batches in a catalog table partitioned by date; readers take the
    row of the highest batch id per group (metric, window, service, endpoint)."""

    KEYS = ["metric_type", "window_start", "service", "endpoint"]

    def __init__(self, spark, name: str, location: str):
        super().__init__(spark, name, location, METRIC_TABLE_DDL, ("date",), ("window_start",))

    def latest(self) -> DataFrame:
        from logweave.streaming.sinks import latest_by_batch

        return latest_by_batch(self.spark.table(self.name), self.KEYS).select(*M.METRIC_COLUMNS)


CLEAN_LOG_DDL = (
    "partition INT, offset BIGINT, kafka_timestamp TIMESTAMP, line_id BIGINT, "
    "event_time TIMESTAMP, level STRING, component STRING, pid INT, content STRING, "
    "event_id STRING, template STRING, error_category STRING, event_date DATE"
)


def clean_logs_job(
    records: DataFrame,
    year: int,
    clean: BatchTable,
    rejected: str,
    checkpoint: str,
    trigger: str | None = EVENT_TRIGGER,
) -> StreamingQuery:
    """Checks each record once per batch: clean rows to a catalog table partitioned
    by event date, failing rows with their reason to the rejected folder."""
    checked = LG.check_records(records, year).withColumn("event_date", F.to_date("event_time"))

    def clean_rows(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("reason").isNull()).select(*LG.CLEAN_COLUMNS, "event_date")
        clean.write_batch(rows, batch_id)

    def rejected_rows(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("reason").isNotNull()).select(*LG.REJECT_COLUMNS)
        write_batch_partition(rows, batch_id, rejected)

    return _fan_out(checked, checkpoint, [clean_rows, rejected_rows], trigger)


REQUEST_EVENT_TABLE_DDL = (
    "partition INT, offset BIGINT, kafka_timestamp TIMESTAMP, timestamp STRING, service STRING, "
    "endpoint STRING, category STRING, response_time DOUBLE, event_time TIMESTAMP, event_date DATE"
)


def quarantine_job(
    messages: DataFrame,
    valid: BatchTable,
    quarantine: str,
    checkpoint: str,
    trigger: str | None = EVENT_TRIGGER,
) -> StreamingQuery:
    """Valid request messages to a request-event table by event date; the rest,
    with their first failed check, to a quarantine folder."""
    checked = RQ.validate_requests(messages).withColumn("event_date", F.to_date("event_time"))

    def good(batch: DataFrame, batch_id: int) -> None:
        valid.write_batch(batch.where("valid"), batch_id)

    def bad(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(~F.col("valid")).select("partition", "offset", "kafka_timestamp", "reason")
        write_batch_partition(rows, batch_id, quarantine)

    return _fan_out(checked, checkpoint, [good, bad], trigger)


def earlier_batches(spark, folder: str, ddl: str, batch_id: int, hosts: list | None = None) -> DataFrame | None:
    """What batches before ``batch_id`` wrote to a folder; None before the first write.

    With ``hosts``, only the folders of these hosts are read.
    """
    try:
        rows = spark.read.schema(f"{ddl}, batch_id BIGINT").parquet(folder)
    except AnalysisException:
        return None
    mine = F.lit(True) if hosts is None else F.col("host").isin(hosts)
    return rows.where((F.col("batch_id") < batch_id) & mine).drop("batch_id")


def file_version_ingest_job(
    lines: DataFrame,
    archive: str,
    taken: str,
    checkpoint: str,
    messages: MessageSink | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Landed file lines -> the newest version of each file, each line once.

    A version may arrive over several batches: lines of the newest version seen
    so far (recorded under ``taken``) are published and archived unless the
    archive has them already, and older versions are passed over. Lines of a
    version that a later one supersedes stay in the archive; readers take the
    newest version per file (``latest_file_lines``).
    """
    from logweave.operators.files import as_raw_records, latest_file_lines

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = latest_file_lines(batch)
        # One value per machine that shipped files; both folders are laid out by host.
        hosts = [r[0] for r in batch.select("host").distinct().collect()]
        seen = earlier_batches(spark, taken, "path STRING, mtime TIMESTAMP, host STRING", batch_id, hosts)
        if seen is not None:
            known = seen.groupBy("host", "path").agg(F.max("mtime").alias("_taken"))
            fresh = fresh.join(known, ["host", "path"], "left").where("_taken IS NULL OR mtime >= _taken").drop("_taken")
        kept = earlier_batches(spark, archive, "path STRING, mtime TIMESTAMP, line_no BIGINT, host STRING", batch_id, hosts)
        if kept is not None:
            fresh = fresh.join(kept, ["host", "path", "mtime", "line_no"], "left_anti")
        fresh.persist()
        try:
            by_file = fresh.sortWithinPartitions("host", "path", "line_no")
            write_batch_partition(by_file, batch_id, archive, partition_by=("host",))
            if messages is not None:
                messages.publish(as_raw_records(fresh), batch_id)
            write_batch_partition(fresh.select("host", "path", "mtime").distinct(), batch_id, taken, partition_by=("host",))
        finally:
            fresh.unpersist()

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def file_ingest_job(
    spark,
    folder: str,
    archive: str,
    checkpoint: str,
    messages: MessageSink | None = None,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Rolled log files -> one raw message per line, and an archive of the lines.

    Each finished file is read whole (``binaryFile``), so nothing is altered:
    lines are split at line feeds only, and a carriage return, a byte-order
    mark or an empty line stays as written; each line keeps its 1-based
    position. The file source records every file it has taken in its
    checkpoint, so a file is never taken twice. Rolled files are bounded in
    size, which keeps one file per row workable.

    A batch can be limited by files or by bytes. Small files
    are better limited by bytes: each batch has a fixed cost, however little it holds.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    files = reader.load(folder).select("path", "modificationTime", F.col("content").cast("string").alias("text"))
    pieces = F.split(F.col("text"), "\n", -1)
    whole_lines = F.when(
        F.col("text").endswith("\n"), F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    ).otherwise(pieces)
    lines = files.select(
        "path",
        F.col("modificationTime").alias("mtime"),
        F.posexplode(whole_lines).alias("pos", "line"),
    ).select("path", "mtime", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")

    def archive_lines(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, batch_id, archive)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if messages is not None:
            messages.publish(batch.select(F.col("line").alias("value")), batch_id)

    return _fan_out(lines, checkpoint, [archive_lines, publish], trigger)


def error_alert_job(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    min_errors: int = 5,
    min_ratio: float = 0.2,
    watermark: str = M.DEFAULT_WATERMARK,
    trigger: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """One alert per final service-minute whose CRITICAL requests reach the threshold."""
    events = RQ.decode_requests(messages).where(
        F.col("event_time").isNotNull() & F.col("service").isNotNull()
    )
    per_minute = (
        events.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 minute").alias("w"), "service")
        .agg(
            F.count_if(F.coalesce(F.col("category") == "CRITICAL", F.lit(False))).alias("errors"),
            F.count(F.lit(1)).alias("requests"),
        )
    )
    alerts = per_minute.where(
        (F.col("errors") >= min_errors) & (F.col("errors") >= F.lit(min_ratio) * F.col("requests"))
    ).select(F.col("w.start").alias("window_start"), "service", "errors", "requests")
    with state_partitions(messages.sparkSession, partitions):
        return with_trigger(file_stream_writer(alerts, output, checkpoint), trigger).start()


def login_session_job(
    records: DataFrame,
    year: int,
    output: str,
    checkpoint: str,
    gap: str = "30 minutes",
    watermark: str = "1 hour",
    trigger: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Sign-in and failed-password sessions per user, kept as session windows.

    A session closes after ``gap`` without events and is written once, when
    the watermark passes its end. Distinct addresses are counted with a
    HyperLogLog sketch, which keeps each session's state bounded however
    many addresses a single user tries. Every event starts as a session of its
    own, so the sketch is one that holds few addresses in a few bytes.
    """
    from logweave.operators.auth import auth_events

    auth = auth_events(records, year).where(F.col("event_time").isNotNull())
    sessions = (
        auth.withWatermark("event_time", watermark)
        .groupBy("user", F.session_window("event_time", gap).alias("s"))
        .agg(
            F.count_if(F.col("kind") == "sign_in").alias("sign_ins"),
            F.count_if(F.col("kind") == "failure").alias("failures"),
            F.hll_sketch_estimate(F.hll_sketch_agg("address", 14)).alias("addresses_approx"),  # within 1 %
            F.max("event_time").alias("session_end"),
        )
        .select(
            "user", F.col("s.start").alias("session_start"), "session_end", "sign_ins", "failures",
            "addresses_approx",
        )
    )
    with state_partitions(records.sparkSession, partitions):
        return with_trigger(file_stream_writer(sessions, output, checkpoint), trigger).start()


# Offsets per folder of the deduplicated topic.
OFFSETS_PER_RANGE = 10_000_000


def dedupe_job(
    records: DataFrame, output: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Each topic position once, however late a copy or a first delivery arrives.

    The output is laid out by topic partition and offset range. A batch is held
    only against the ranges it touches, so no state is kept and nothing expires.
    """
    place = ["partition", "offset_range"]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["topic", "partition", "offset"]).withColumn(
            "offset_range", F.floor(F.col("offset") / OFFSETS_PER_RANGE).cast("bigint")
        )
        written = earlier_batches(
            batch.sparkSession, output, "topic STRING, offset BIGINT, partition INT, offset_range BIGINT", batch_id
        )
        if written is not None:
            near = written.join(fresh.select(*place).distinct(), place, "left_semi")
            fresh = fresh.join(near.drop("offset_range"), ["topic", "partition", "offset"], "left_anti")
        write_batch_partition(fresh, batch_id, output, partition_by=tuple(place))

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def archive_job(
    records: DataFrame, output: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Every non-NULL raw payload, byte for byte, in a folder that replays as a stream."""
    payloads = records.where(F.col("value").isNotNull()).select("value")
    return with_trigger(file_stream_writer(payloads, output, checkpoint), trigger).start()


def heavy_hitter_job(
    messages: DataFrame,
    summary_folder: str,
    checkpoint: str,
    counters: int = 1000,
    trigger: str | None = None,
) -> StreamingQuery:
    """Keeps a bounded Misra-Gries summary of endpoint counts over the whole stream.

    Each batch's exact endpoint counts (a distributed aggregate) are merged
    into the previous summary; when more than ``counters`` endpoints remain,
    the (counters+1)-th largest count is subtracted from all and non-positive
    ones are dropped. Every estimate is at most N/(counters+1) below the true
    count, N being the number of requests with an endpoint. The summary of
    batch b is built only from the summary of batch b-1, kept in the other of
    two slots, so a replayed batch rebuilds the same summary and storage stays
    at two summaries.
    """
    from logweave.operators.heavy_hitters import merge_summary, store_summary

    endpoints = RQ.decode_requests(messages).select("endpoint")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merged = merge_summary(batch.sparkSession, summary_folder, batch, batch_id, counters)
        store_summary(merged, summary_folder, batch_id)

    writer = endpoints.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


__all__ = [
    "parse_job", "classify_job", "syslog_job", "replay_job", "file_sink_job",
    "metrics_append_job", "metrics_update_job", "MetricTable", "BatchTable", "error_alert_job",
    "clean_logs_job", "quarantine_job", "file_ingest_job", "file_version_ingest_job",
    "dedupe_job", "archive_job", "heavy_hitter_job", "login_session_job",
]
