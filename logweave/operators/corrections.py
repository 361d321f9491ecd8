"""Daily service totals that are closed at midnight and corrected for late requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.requests import CRITICAL
from logweave.operators.requests import decode_requests
from logweave.sources.partitioned import DailyTable
from logweave.session import materialize

MEASURES = ("requests", "errors", "avg_response_time")
TOTALS_DDL = "service STRING, requests BIGINT, errors BIGINT, avg_response_time DOUBLE"


def day_totals(messages: DataFrame) -> DataFrame:
    """Per UTC day and service, totals of the requests that arrived by midnight and of all.

    ``requests_closed``, ``errors_closed`` and ``avg_response_time_closed``
    cover arrivals before the day's end, the same with ``_corrected`` every
    arrival; both come from one pass over the messages.
    """
    events = decode_requests(messages.withColumn("_arrival", F.col("timestamp")), keep=("_arrival",))
    dated = events.where("event_time IS NOT NULL").withColumn("event_date", F.to_date("event_time"))
    in_time = F.col("_arrival") < F.date_add("event_date", 1).cast("timestamp")

    def totals(name: str, counted: Column) -> list[Column]:
        return [
            F.count_if(counted).alias(f"requests_{name}"),
            F.count_if(counted & (F.col("category") == CRITICAL)).alias(f"errors_{name}"),
            F.avg(F.when(counted, F.col("response_time"))).alias(f"avg_response_time_{name}"),
        ]

    return dated.groupBy("event_date", "service").agg(*totals("closed", in_time), *totals("corrected", F.lit(True)))


def table_rows(totals: DataFrame, state: str) -> DataFrame:
    """The ``closed`` or ``corrected`` totals as rows of the daily table."""
    rows = totals.select("service", *[F.col(f"{m}_{state}").alias(m) for m in MEASURES], "event_date")
    return rows.where("requests > 0")


def outdated_days(table: DailyTable, totals: DataFrame) -> list:
    """Days whose stored totals lack requests: a late request always raises its service's count."""
    stored = table.read().select(F.col("event_date").alias("_date"), F.col("service").alias("_service"), F.col("requests").alias("_requests"))
    same = (F.col("event_date") == F.col("_date")) & F.col("service").eqNullSafe(F.col("_service"))
    behind = totals.join(stored, same, "left").where(F.coalesce("_requests", F.lit(0)) != F.col("requests_corrected"))
    return [r[0] for r in behind.select("event_date").distinct().collect()]


def close_days(table: DailyTable, totals: DataFrame) -> None:
    """Stores the totals of each day as they stood at its end."""
    closed = table_rows(totals, "closed")
    table.replace(closed, [r[0] for r in closed.select("event_date").distinct().collect()])


def correct_days(table: DailyTable, totals: DataFrame) -> list:
    """Replaces the days that late requests changed, and only these; returns them."""
    days = outdated_days(table, totals)
    table.replace(table_rows(totals, "corrected").where(F.col("event_date").isin(days)), days)
    return days


def late_corrections(totals: DataFrame) -> DataFrame:
    """Closed and corrected totals of the services that had late requests."""
    return totals.where("requests_corrected > requests_closed").select(
        "event_date", "service", *[f"{m}_{state}" for m in MEASURES for state in ("closed", "corrected")]
    )


def restate(table: DailyTable, messages: DataFrame) -> DataFrame:
    """Brings the table up to date with ``messages`` and reports what changed.

    Days the table lacks are closed first. Running it again with the same
    messages writes nothing.
    """
    totals = materialize(day_totals(messages), "day-totals")
    known = table.read().select("event_date").distinct()
    close_days(table, totals.join(known, "event_date", "left_anti"))
    correct_days(table, totals)
    return late_corrections(totals)
