"""Rewriting the small files of a daily table into few large ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.sources.partitioned import DailyTable, file_sizes

FILE_BYTES = 128 << 20


@dataclass
class DayFiles:
    """Files of one day."""

    rows: int
    files: int
    bytes: int

    def wanted(self, file_bytes: int) -> int:
        """How many files of about ``file_bytes`` the day should have at most."""
        return self.bytes // file_bytes + 1


def measured(rows: DataFrame, day: str) -> dict:
    """Files per day, as a dictionary: a row per day is all that comes to the driver."""
    return {r[day]: DayFiles(r["rows"], r["files"], r["bytes"]) for r in file_sizes(rows, day).collect()}


def in_files(rows: DataFrame, files: dict, day: str) -> DataFrame:
    """Rows of the days in ``files``, dealt over as many tasks, and so new files, as it says per day.

    A row's task follows from its place in its old file, so a repeated task
    deals alike.
    """
    spark = rows.sparkSession
    plan = spark.createDataFrame(list(files.items()), "_day DATE, _files BIGINT")
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    dealt = rows.select("*", place.alias("_place")).join(F.broadcast(plan), F.col(day).eqNullSafe(F.col("_day")))
    slot = F.pmod("_place", "_files")
    return dealt.withColumn("_slot", slot).repartitionByRange(sum(files.values()), day, "_slot").select(*rows.columns)


def compact_days(table: DailyTable, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrites every day that has more files than its size needs; others stay as they are.

    New files often compress better than many small ones, so they are measured
    before the switch and rewritten once more where they came out too small.
    One row per day: the date, ``rows``, ``files_before`` and ``files_after``.
    """
    day, spark = table.day, table.spark
    before = measured(table.read(), day)
    left = {d: f.wanted(file_bytes) for d, f in before.items() if f.files > f.wanted(file_bytes)}
    after = dict(before)
    source = table.of_days(list(left))
    while left:
        folder = table.stage(in_files(source, left, day))
        staged = spark.read.schema(source.schema).parquet(folder)
        written = measured(staged, day)
        if any(written[d].rows != before[d].rows for d in left):
            raise RuntimeError(f"rows of {table.name} changed while it was rewritten; nothing was switched")
        done = [d for d in left if written[d].files <= written[d].wanted(file_bytes)]
        table.switch(folder, done)
        after |= {d: written[d] for d in done}
        left = {d: written[d].wanted(file_bytes) for d in left if d not in done}
        source = staged
    return spark.createDataFrame(
        [(d, f.rows, f.files, after[d].files) for d, f in before.items()],
        f"{day} DATE, rows BIGINT, files_before BIGINT, files_after BIGINT",
    )
