"""Catalog tables by date whose days can be replaced while others read them.

Each day is a partition that the catalog points to a folder. Replacing a day
writes its new files to a fresh folder first and then points the partition
there, which is one step in the catalog: a reader plans with the old files or
the new ones, never with both. A run that stops halfway leaves files that no
partition points to; running it again completes it. Replaced files are kept,
because readers may still be busy with them; storage lifecycle rules expire them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class DailyTable:
    """A Parquet table in the catalog, partitioned by the date column ``day``."""

    def __init__(self, spark: SparkSession, name: str, location: str, ddl: str, day: str = "event_date"):
        self.spark, self.name, self.location, self.day = spark, name, location, day
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, {day} DATE) USING parquet PARTITIONED BY ({day}) "
            f"LOCATION '{location}'"
        )

    def take_in(self) -> None:
        """Registers day folders that other jobs wrote to the table's location."""
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def of_days(self, days: list[dt.date | None]) -> DataFrame:
        """Rows of the given days; the scan opens no other day's files."""
        known = [d for d in days if d is not None]
        wanted = F.col(self.day).isin(known)
        return self.read().where(wanted | F.col(self.day).isNull() if None in days else wanted)

    def stage(self, rows: DataFrame) -> str:
        """Writes rows to a fresh folder that no partition points to yet."""
        folder = f"{self.location}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(self.day).parquet(folder)
        return folder

    def switch(self, folder: str, days: list[dt.date | None]) -> None:
        """Points each of the days to its staged files, one step per day."""
        for day in days:
            value, place = ("NULL", NULL_FOLDER) if day is None else (f"DATE'{day}'", day)
            target = f"'{folder}/{self.day}={place}'"
            partition = f"ALTER TABLE {self.name} {{}} PARTITION ({self.day}={value})"
            self.spark.sql(partition.format("ADD IF NOT EXISTS") + f" LOCATION {target}")
            self.spark.sql(partition.format("") + f" SET LOCATION {target}")

    def replace(self, rows: DataFrame, days: list[dt.date | None]) -> None:
        """Replaces the given days by ``rows``, which hold rows of these days only."""
        if days:
            self.switch(self.stage(rows), days)

    def drop(self) -> None:
        """Takes the table out of the catalog; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def file_sizes(rows: DataFrame, day: str = "event_date") -> DataFrame:
    """Per day of a plain table scan: ``rows``, ``files`` and ``bytes``. No data column is read."""
    return (
        rows.groupBy(day, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        .count()
        .groupBy(day)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))
    )
