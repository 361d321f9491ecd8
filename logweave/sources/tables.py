"""Readers for the landed inputs: topic records, host log files, the metric
archive and the incident register.

Every reader takes the folder that holds the tables and names the schema
explicitly, so nothing is inferred at read time and a stream reader sees the
same columns as a batch reader. Batch readers return plain scans: filters and
column choices made later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of a topic as landed: one row per delivered message.
TOPIC_RECORD_DDL = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"

LOG_FILE_LINE_DDL = "host STRING, path STRING, mtime TIMESTAMP, line_no BIGINT, line STRING"

METRIC_ROW_DDL = (
    "batch_id BIGINT, cluster STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "service STRING, endpoint STRING, errors BIGINT, requests BIGINT, "
    "avg_response_time DOUBLE, hits BIGINT, metric_type STRING, date STRING"
)

INCIDENT_DDL = (
    "incident_id BIGINT, service STRING, severity STRING, opened_at TIMESTAMP, "
    "resolved_at TIMESTAMP, detected_by STRING, title STRING"
)

# Table name -> schema of the inputs this library reads.
TABLE_SCHEMAS = {
    "log_records": TOPIC_RECORD_DDL,
    "request_messages": TOPIC_RECORD_DDL,
    "log_file_lines": LOG_FILE_LINE_DDL,
    "metric_updates": METRIC_ROW_DDL,
    "incidents": INCIDENT_DDL,
    "auth_records": TOPIC_RECORD_DDL,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of a named input table under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch scan of ``log_records``."""
    return read_table(spark, base_dir, "log_records")


def read_request_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch scan of ``request_messages``."""
    return read_table(spark, base_dir, "request_messages")


def read_log_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch scan of ``log_file_lines``."""
    return read_table(spark, base_dir, "log_file_lines")


def read_metric_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch scan of ``metric_updates``."""
    return read_table(spark, base_dir, "metric_updates")


def read_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch scan of ``incidents``."""
    return read_table(spark, base_dir, "incidents")


def read_auth_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch scan of ``auth_records``."""
    return read_table(spark, base_dir, "auth_records")


def stream_files(
    spark: SparkSession,
    location: str,
    schema: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Streaming scan of landed files.

    ``location`` is a folder, or one file inside a folder; new files that
    appear in the folder are picked up by later micro-batches, and the source
    remembers in its checkpoint which files it has taken.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(location):
        folder, name = os.path.split(location)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(location)


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One input table read as a stream (the landed topic replayed from its start)."""
    return stream_files(spark, table_path(base_dir, name), TABLE_SCHEMAS[name], max_files_per_trigger)
