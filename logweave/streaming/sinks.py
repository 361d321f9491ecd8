"""Stream sinks with exactly-once files and idempotent per-batch writes.

File outputs of a stream use Spark's file sink, whose metadata log commits
each batch's files atomically: a batch that is re-run after a failure or a
restart never adds its rows twice, and readers of the folder see committed
files only. Outputs written from ``foreachBatch`` are keyed by the batch id
and overwrite that batch's partition, so a replayed batch replaces itself.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.sources.kafka import kafka_topic_writer, write_kafka_batch


def file_stream_writer(
    df: DataFrame,
    path: str,
    checkpoint: str,
    file_format: str = "parquet",
    partition_by: list[str] | None = None,
    output_mode: str = "append",
    options: dict | None = None,
):
    """A checkpointed, exactly-once file sink writer (not yet started)."""
    writer = (
        df.writeStream.format(file_format)
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


@contextmanager
def state_partitions(spark, count: int | None):
    """Sets the partition count of stateful operators for queries started inside.

    A streaming aggregate or deduplication keeps the shuffle partition count
    of its first start in its checkpoint, one state store per partition, and
    adaptive execution does not resize it; so it is chosen here, for the
    state the job will hold, rather than taken from the batch setting.
    """
    if not count:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(count)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def with_trigger(writer, trigger: str | None):
    """``None`` runs everything available and stops; otherwise a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_batch_partition(
    batch: DataFrame,
    batch_id: int,
    path: str,
    file_format: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Writes one micro-batch under ``batch_id=<id>``, replacing a previous attempt.

    With dynamic partition overwrite only the partitions this batch produces
    are replaced, so a replay of the batch leaves the folder as if written once.
    """
    (
        batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .format(file_format)
        .save(path)
    )


class MessageSink:
    """Publishes JSON messages to a topic.

    With ``bootstrap_servers`` the messages go to the broker (at least once).
    Without it they land in ``folder`` as a topic table. ``start`` publishes a
    whole stream: a landed folder then holds each message once, also for
    streams that read it, whatever stops and restarts come between.
    ``publish`` is for single batches of running totals, which ``start`` can't
    take; it replaces the batch's earlier attempt.
    """

    def __init__(self, topic: str, folder: str | None = None, bootstrap_servers: str | None = None):
        if not folder and not bootstrap_servers:
            raise ValueError("a message sink needs a folder or a broker")
        self.topic = topic
        self.folder = folder
        self.bootstrap_servers = bootstrap_servers

    def start(self, messages: DataFrame, checkpoint: str, trigger: str | None) -> StreamingQuery:
        """Starts a query that publishes every message of a stream."""
        if self.bootstrap_servers:
            writer = kafka_topic_writer(messages, self.bootstrap_servers, self.topic, checkpoint)
        else:
            writer = file_stream_writer(self.landed(messages), self.folder, checkpoint)
        return with_trigger(writer, trigger).start()

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        if self.bootstrap_servers:
            write_kafka_batch(messages, self.bootstrap_servers, self.topic)
        else:
            write_batch_partition(self.landed(messages), batch_id, self.folder)

    def landed(self, messages: DataFrame) -> DataFrame:
        return messages.select(F.lit(self.topic).alias("topic"), *[c for c in ("key", "value") if c in messages.columns])


def console_sink(batch: DataFrame, rows: int = 5) -> None:
    """Prints the first rows of a batch, untruncated (for operators watching a job)."""
    batch.show(rows, truncate=False)


def console_writer(df: DataFrame, rows: int = 20, truncate: bool = True, output_mode: str = "append"):
    """A console stream writer (not started); it keeps no checkpoint and no result table.

    Spark's own console format brings every row of a batch to the driver; here
    only the printed rows leave the executors.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=truncate)

    return df.writeStream.outputMode(output_mode).foreachBatch(show)


def latest_by_batch(folder_rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` per key (NULL keys match NULL)."""
    rest = [c for c in folder_rows.columns if c not in keys and c != "batch_id"]
    newest = F.max(F.struct("batch_id", *rest)).alias("_row")
    return folder_rows.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in rest]
    )


def write_metric_datasets(metrics: DataFrame, path: str, mode: str = "overwrite") -> None:
    """The combined metric feed as one dataset per metric type, each partitioned by date.

    The folder is laid out ``metric_type=<name>/date=<yyyy-MM-dd>/``: reading
    one metric's folder touches only its files, and a date filter prunes the
    rest. With dynamic overwrite, rewriting a day replaces only that day.
    Rows are range-partitioned on (metric, date, window) first, so each task
    writes a contiguous slice into one or two folders: few files per folder,
    and a busy day is still split over several tasks.
    """
    (
        metrics.repartitionByRange("metric_type", "date", "window_start")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("metric_type", "date")
        .parquet(path)
    )
