"""Windowed request metrics.

The four per-minute metrics of the metrics job (CRITICAL count, request
count and mean response time per service, hits per endpoint) come from one
aggregate: each event is emitted twice, once keyed by its service and once by
its endpoint, and a single ``groupBy(window, dimension, key)`` keeps the
additive parts (rows, CRITICAL rows, response-time sum and non-NULL count).
That is one scan and one shuffle for all four metrics, the partial aggregation
absorbs hot services and endpoints map-side, and in a stream it is one state
store instead of four. The additive parts also roll up exactly to days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.requests import CRITICAL

METRIC_COLUMNS = (
    "window_start", "window_end", "service", "endpoint", "errors", "requests",
    "avg_response_time", "hits", "metric_type", "date",
)
# Metric labels: three per service group, one per endpoint group.
SERVICE_METRICS = ("errors_per_minute", "requests_per_service", "avg_response_time")
ENDPOINT_METRIC = "top_endpoints"

DEFAULT_WINDOW = "1 minute"
DEFAULT_WATERMARK = "2 minutes"


def _timed(events: DataFrame, watermark: str | None) -> DataFrame:
    timed = events.where(F.col("event_time").isNotNull())
    return timed.withWatermark("event_time", watermark) if watermark else timed


def _is_critical(category: Column) -> Column:
    return F.coalesce(category == F.lit(CRITICAL), F.lit(False))


def metric_parts(
    events: DataFrame, window: str = DEFAULT_WINDOW, watermark: str | None = None
) -> DataFrame:
    """Additive per-window parts keyed by (dimension, key); NULL keys are groups."""
    dims = F.array(
        F.struct(F.lit("service").alias("dim"), F.col("service").alias("key")),
        F.struct(F.lit("endpoint").alias("dim"), F.col("endpoint").alias("key")),
    )
    keyed = _timed(events, watermark).select(
        F.window("event_time", window).alias("window"),
        "category",
        "response_time",
        F.inline(dims),
    )
    return keyed.groupBy("window", "dim", "key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_is_critical(F.col("category"))).alias("criticals"),
        F.avg("response_time").alias("rt_mean"),
    )


def _metric_row(label: str, errors: str, requests: str, avg: str, hits: str) -> str:
    return (
        f"named_struct('errors', CAST({errors} AS BIGINT), 'requests', CAST({requests} AS BIGINT), "
        f"'avg_response_time', CAST({avg} AS DOUBLE), 'hits', CAST({hits} AS BIGINT), "
        f"'metric_type', '{label}')"
    )


# The expansion as one SQL expression: three rows per service group, one per
# endpoint group, each measure in its own column and the others NULL.
_EXPAND_SQL = (
    "inline(CASE WHEN dim = 'service' THEN array("
    + _metric_row(SERVICE_METRICS[0], "criticals", "NULL", "NULL", "NULL") + ", "
    + _metric_row(SERVICE_METRICS[1], "NULL", "rows", "NULL", "NULL") + ", "
    + _metric_row(SERVICE_METRICS[2], "NULL", "NULL", "rt_mean", "NULL")
    + ") ELSE array("
    + _metric_row(ENDPOINT_METRIC, "NULL", "NULL", "NULL", "rows")
    + ") END)"
)


def expand_metrics(parts: DataFrame) -> DataFrame:
    """One row per metric: three per service group, one per endpoint group."""
    return parts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.expr("CASE WHEN dim = 'service' THEN key END").alias("service"),
        F.expr("CASE WHEN dim = 'endpoint' THEN key END").alias("endpoint"),
        F.expr(_EXPAND_SQL),
        F.date_format("window.start", "yyyy-MM-dd").alias("date"),
    )


def metrics_all(
    events: DataFrame, window: str = DEFAULT_WINDOW, watermark: str | None = None
) -> DataFrame:
    """The combined metric feed: every value in its named column, with the date."""
    return expand_metrics(metric_parts(events, window, watermark))


def _per_service(events: DataFrame, window: str, name: str, agg: Column) -> DataFrame:
    return (
        _timed(events, None)
        .groupBy(F.window("event_time", window).alias("w"), "service")
        .agg(agg.alias(name))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "service", name,
        )
    )


def errors_per_minute(events: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """CRITICAL requests per window and service; 0 for windows without any."""
    return _per_service(events, window, "errors", F.count_if(_is_critical(F.col("category"))))


def requests_per_service(events: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """All requests per window and service."""
    return _per_service(events, window, "requests", F.count(F.lit(1)))


def avg_response_time(events: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Mean of the non-NULL response times per window and service."""
    return _per_service(events, window, "avg_response_time", F.avg("response_time"))


def endpoint_hits(events: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Hits per window and endpoint across services, unranked and unlimited."""
    return (
        _timed(events, None)
        .groupBy(F.window("event_time", window).alias("w"), "endpoint")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "endpoint", "hits",
        )
    )


def top_k_endpoints(hits: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most hit endpoints of each window, ties broken by endpoint text.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so only k candidates per window and task are exchanged.
    """
    order = Window.partitionBy("window_start").orderBy(
        F.col("hits").desc(), F.col("endpoint").asc_nulls_last()
    )
    return (
        hits.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("window_start", "window_end", "rank", "endpoint", "hits")
    )


def sliding_rates(
    events: DataFrame, length_minutes: int = 5, slide_minutes: int = 1
) -> DataFrame:
    """Requests, CRITICAL requests and their ratio in sliding windows per service.

    Events are first counted per slide interval and service; only those small
    partial counts are fanned out to the ``length/slide`` windows that cover
    them, so the fan-out never touches raw events.
    """
    slide_us = slide_minutes * 60 * 1_000_000
    copies = length_minutes // slide_minutes
    per_slot = (
        _timed(events, None)
        .groupBy(
            F.floor(F.unix_micros("event_time") / F.lit(slide_us)).alias("slot"), "service"
        )
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(_is_critical(F.col("category"))).alias("errors"),
        )
    )
    fanned = per_slot.select(
        "slot", "service", "requests", "errors",
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("back"),
    ).withColumn("start_slot", F.col("slot") - F.col("back"))
    return (
        fanned.groupBy("start_slot", "service")
        .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        .select(
            F.timestamp_micros(F.col("start_slot") * slide_us).alias("window_start"),
            F.timestamp_micros((F.col("start_slot") + copies) * slide_us).alias("window_end"),
            "service",
            F.col("requests").cast("bigint").alias("requests"),
            F.col("errors").cast("bigint").alias("errors"),
            (F.col("errors") / F.col("requests")).alias("error_rate"),
        )
    )
