"""Transforms of request messages: decoding, validation, routes and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import logline as L
from logweave.functions import requests as R
from logweave.operators.ordered import exclusive_running_max

def _parsed_once(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Parses each payload once, behind a one-row generator.

    Later filters on decoded fields (for example ``event_time IS NOT NULL``)
    would otherwise be pushed below the projection with the JSON parse copied
    into them; a filter cannot move below a generator that produces the
    columns it reads, so every payload is parsed exactly once.
    """
    rows = R.parsed_requests(L.decode_utf8(F.col("value")))
    parsed = messages.select(*keep, F.explode(F.array(rows)).alias("_rows"))
    return parsed.select(*keep, R.request_parts(F.col("_rows")).alias("_parts"))


def decode_requests(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Request events from topic records: the five payload fields and ``event_time``.

    Every record gives one row; a payload that is not one JSON object gives
    NULL fields. ``keep`` names record columns to carry along (for example the
    topic position).
    """
    parts = F.col("_parts")
    ts = F.when(parts["whole"], parts["timestamp"])
    return _parsed_once(messages, keep).select(
        *keep, *R.finish_request(parts), R.parse_event_time(ts).alias("event_time")
    )


# Checks on a request message, in order; the first failing one is its reason.
VALIDATION_REASONS = (
    "not_json", "no_time", "bad_time", "no_service", "no_endpoint", "bad_category",
    "bad_response_time",
)


def validate_requests(messages: DataFrame) -> DataFrame:
    """Every message with ``valid`` and the first failed check as ``reason``.

    The checks run on the decoded fields in one projection; nothing is trimmed
    or case-folded, and every delivery is checked on its own.
    """
    positioned = messages.select(
        "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), "value"
    )
    keep = ("partition", "offset", "kafka_timestamp")
    checked = (
        _parsed_once(positioned, keep)
        .select(*keep, F.col("_parts.whole").alias("is_object"), *R.finish_request(F.col("_parts")))
        .withColumn("event_time", R.parse_event_time(F.col("timestamp")))
    )
    reason = (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("timestamp").isNull(), "no_time")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.coalesce(F.col("service"), F.lit("")) == "", "no_service")
        .when(F.coalesce(F.col("endpoint"), F.lit("")) == "", "no_endpoint")
        .when(~F.coalesce(F.col("category").isin(*R.CATEGORIES), F.lit(False)), "bad_category")
        .when(F.coalesce(F.col("response_time") < 0, F.lit(True)), "bad_response_time")
    )
    return (
        checked.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("is_object")
    )


def normalize_endpoints(events: DataFrame) -> DataFrame:
    """Distinct endpoints with their route and the number of requests carrying them."""
    return (
        events.groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("endpoint", R.normalize_route(F.col("endpoint")).alias("route"), "requests")
    )


def late_arrivals(messages: DataFrame, delay_seconds: int = 120, window_seconds: int = 60) -> DataFrame:
    """How far each request event lags the event-time frontier when it arrives.

    The frontier of a position is the largest event time among positions that
    arrived strictly before it (by timestamp, partition, offset): an exact
    running maximum over the arrival order, spread over range slices.
    """
    records = messages.select("partition", "offset", F.col("timestamp").alias("kafka_timestamp"), "value")
    # Copies of a delivery are identical: drop them after parsing, on the few
    # columns kept, rather than shuffling whole payloads.
    events = (
        decode_requests(records, keep=("partition", "offset", "kafka_timestamp"))
        .select("partition", "offset", "kafka_timestamp", "event_time")
        .dropDuplicates(["partition", "offset"])
    )
    with_frontier = exclusive_running_max(
        events, ["kafka_timestamp", "partition", "offset"], "event_time", "frontier"
    )
    window_end = F.timestamp_seconds(
        (F.floor(F.unix_micros("event_time") / F.lit(window_seconds * 1_000_000)) + 1) * window_seconds
    )
    behind = (F.unix_micros("frontier") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return with_frontier.where(F.col("event_time").isNotNull()).select(
        "partition",
        "offset",
        "kafka_timestamp",
        "event_time",
        "frontier",
        behind.alias("behind_seconds"),
        F.coalesce(
            window_end <= F.col("frontier") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"),
            F.lit(False),
        ).alias("late"),
    )
