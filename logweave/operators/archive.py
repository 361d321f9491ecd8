"""The metric archive: compaction to current rows and daily totals.

The streaming metric job appends running totals; a group (cluster, metric,
window, service or endpoint) appears once per batch that changed it. The
newest batch's row is the group's current value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.requests import weighted_mean


ARCHIVE_COLUMNS = (
    "batch_id", "cluster", "window_start", "window_end", "service", "endpoint", "errors",
    "requests", "avg_response_time", "hits", "metric_type", "date",
)
GROUP_KEYS = ("cluster", "metric_type", "window_start", "service", "endpoint")


def compact(archive: DataFrame) -> DataFrame:
    """One current row per group: the row with the highest ``batch_id``.

    ``max`` over a struct led by ``batch_id`` is an ordinary partial
    aggregate, deterministic even when a retried batch repeats a row, and
    groupBy keeps a NULL service or endpoint as a group of its own.
    """
    rest = [c for c in ARCHIVE_COLUMNS if c not in GROUP_KEYS]
    newest = F.max(F.struct(*rest)).alias("_row")
    return (
        archive.groupBy(*GROUP_KEYS)
        .agg(newest)
        .select(*[F.col(c) if c in GROUP_KEYS else F.col(f"_row.{c}") for c in ARCHIVE_COLUMNS])
    )


def upsert(compacted: DataFrame, updates: DataFrame) -> DataFrame:
    """Merges an archive slice into a compacted table; the newer batch always wins.

    Order and repetition of slices do not matter: the result equals compacting
    everything at once.
    """
    return compact(compacted.select(*ARCHIVE_COLUMNS).unionByName(updates.select(*ARCHIVE_COLUMNS)))


def daily_totals(current: DataFrame) -> DataFrame:
    """Per cluster, date, metric and group: the number of windows and the day's value.

    Counts are summed. The mean response time is weighted by the requests of
    the same cluster, window and service, over windows whose mean is known:
    the two metric rows of a window are paired by one aggregate on (cluster,
    window, service) rather than a join, and NULL services pair like any other.
    """
    keys = ["cluster", "date", "metric_type", "service", "endpoint"]
    value = (
        F.when(F.col("metric_type") == "errors_per_minute", F.col("errors"))
        .when(F.col("metric_type") == "requests_per_service", F.col("requests"))
        .when(F.col("metric_type") == "top_endpoints", F.col("hits"))
    )
    counts = (
        current.where(F.col("metric_type") != "avg_response_time")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("windows"), F.sum(value).cast("double").alias("value"))
    )
    is_mean = F.col("metric_type") == "avg_response_time"
    is_requests = F.col("metric_type") == "requests_per_service"
    paired = (
        current.where(is_mean | is_requests)
        .groupBy("cluster", "window_start", "service")
        .agg(
            F.max(F.when(is_mean, F.col("date"))).alias("date"),
            F.count_if(is_mean).alias("means"),
            F.max(F.when(is_mean, F.col("avg_response_time"))).alias("mean"),
            F.max(F.when(is_requests, F.col("requests"))).alias("weight"),
        )
        .where(F.col("means") > 0)
    )
    mean_rows = paired.groupBy("cluster", "date", "service").agg(
        F.sum("means").alias("windows"),
        weighted_mean(F.col("mean"), F.col("weight")).alias("value"),
    ).select(
        "cluster", "date", F.lit("avg_response_time").alias("metric_type"), "service",
        F.lit(None).cast("string").alias("endpoint"), F.col("windows").cast("bigint").alias("windows"),
        "value",
    )
    return counts.unionByName(mean_rows).select(*keys, "windows", "value")


class CompactedTable:
    """The compacted metric archive as one Parquet table partitioned by date.

    ``merge`` upserts an archive slice: only the dates the slice touches are
    read, compacted with the slice and written back with dynamic partition
    overwrite, so other dates are left alone. Merging slices in any order, or
    one slice twice, gives the same table; a merge interrupted midway is
    repaired by running it again.
    """

    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder

    def current(self) -> DataFrame:
        """The table as it stands (empty before the first merge)."""
        from pyspark.errors import AnalysisException

        schema = ", ".join(f"{c} {t}" for c, t in _ARCHIVE_TYPES)
        try:
            return self.spark.read.schema(schema).parquet(self.folder).select(*ARCHIVE_COLUMNS)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def merge(self, archive_slice: DataFrame) -> DataFrame:
        """Upserts a slice and returns the table after it."""
        from logweave.session import materialize

        touched = self.current().join(archive_slice.select("date").distinct(), "date", "left_semi")
        # Written once before the overwrite, so the table is not read while rewritten.
        merged = materialize(upsert(touched, archive_slice), "compaction")
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.folder)
        )
        return self.current()


_ARCHIVE_TYPES = (
    ("batch_id", "BIGINT"), ("cluster", "STRING"), ("window_start", "TIMESTAMP"),
    ("window_end", "TIMESTAMP"), ("service", "STRING"), ("endpoint", "STRING"),
    ("errors", "BIGINT"), ("requests", "BIGINT"), ("avg_response_time", "DOUBLE"),
    ("hits", "BIGINT"), ("metric_type", "STRING"), ("date", "STRING"),
)
