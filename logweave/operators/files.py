"""Rolled host log files: pick the newest version of each file and emit its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import logline as L


def latest_file_lines(lines: DataFrame) -> DataFrame:
    """Lines of the newest version of each (host, path), each line once.

    A file read twice gives identical rows (dropped as copies); a file
    rewritten later under the same path supersedes the older version entirely.
    """
    newest = lines.groupBy("host", "path").agg(F.max("mtime").alias("mtime"))
    return (
        lines.join(newest, ["host", "path", "mtime"], "left_semi")
        .dropDuplicates(["host", "path", "mtime", "line_no"])
        .select("host", "path", "mtime", "line_no", "line")
    )


def as_raw_records(lines: DataFrame, topic: str = "raw-logs") -> DataFrame:
    """File lines as unkeyed raw messages: the line text, unmodified, as UTF-8 bytes."""
    return lines.select(F.lit(topic).alias("topic"), F.encode("line", "UTF-8").alias("value"))


def host_log_volume(lines: DataFrame) -> DataFrame:
    """Per host and file day: files, lines, bytes and stack-trace continuation lines.

    Input is the newest version of each file (``latest_file_lines``). The day is
    the UTC date of the file's modification time; continuation lines are those
    starting with a tab (a stack trace carried over from the line before).
    """
    return (
        lines.groupBy("host", F.to_date("mtime").alias("file_date"))
        .agg(
            F.count_distinct("path").alias("files"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.octet_length("line")).cast("bigint").alias("bytes"),
            F.count_if(F.col("line").startswith("\t")).alias("continuation_lines"),
        )
    )


def file_shipping_lag(lines: DataFrame) -> DataFrame:
    """Per host and file day: how far file modification times trail their last events.

    Input is the newest version of each file (``latest_file_lines``). Lines in
    the ten-field layout carry a yearless month, day and time; their year is
    the one nearest the file's modification time. A file's lag is its
    modification time minus its latest line event time, in microseconds;
    files without a timed line count in ``files`` only. Per host and UTC day
    of the modification time: files, timed files, timed lines, and the
    smallest, mean and largest lag in seconds. A large lag means the host
    ships a file long after its last line was written.
    """
    pieces = L.split_tabs(F.col("line"))
    timed = lines.select(
        "host", "path", "mtime",
        L.nearest_year_time(F.get(pieces, 1), F.get(pieces, 2), F.get(pieces, 3), F.col("mtime"))["ts"]
        .alias("event_time"),
    )
    per_file = timed.groupBy("host", "path", "mtime").agg(
        F.max("event_time").alias("last_event"),
        F.count("event_time").alias("timed_lines"),
    )
    lag = F.unix_micros("mtime") - F.unix_micros("last_event")
    return (
        per_file.select("host", F.to_date("mtime").alias("file_date"), "timed_lines", lag.alias("lag"))
        .groupBy("host", "file_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count("lag").alias("timed_files"),
            F.sum("timed_lines").cast("bigint").alias("timed_lines"),
            (F.min("lag") / F.lit(1e6)).alias("min_lag_seconds"),
            (F.sum("lag") / F.count("lag") / F.lit(1e6)).alias("avg_lag_seconds"),
            (F.max("lag") / F.lit(1e6)).alias("max_lag_seconds"),
        )
    )
