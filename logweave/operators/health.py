"""Service health reports over request events: daily and hourly rollups,
percentiles, distinct counts, slowest requests and error spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.requests import (
    CRITICAL,
    ERROR,
    normalize_route,
    weighted_mean,
)


def _is(category: str) -> Column:
    return F.coalesce(F.col("category") == F.lit(category), F.lit(False))


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_time").isNotNull())


def percentile_from_counts(
    counted: DataFrame, group_cols: list[str], value_col: str, count_col: str, fraction: float,
    out_col: str,
) -> DataFrame:
    """Smallest value r of each group with at least ``fraction`` of the values <= r.

    ``counted`` holds one row per (group, value) with its multiplicity, so
    repeated values are already merged and a hot group is spread over many
    shuffle keys. A running count then walks each group's distinct values in
    order; the comparison is done in integers (parts per million) so no
    rounding decides a borderline rank.
    """
    ppm = int(round(fraction * 1_000_000))
    present = counted.where(F.col(value_col).isNotNull())
    group = Window.partitionBy(*group_cols)
    running = group.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    ranked = present.select(
        *group_cols,
        value_col,
        F.sum(count_col).over(running).alias("_cum"),
        F.sum(count_col).over(group).alias("_total"),
    )
    return (
        ranked.where(F.col("_cum") * 1_000_000 >= F.col("_total") * ppm)
        .groupBy(*group_cols)
        .agg(F.min(value_col).alias(out_col))
    )


def exact_percentile(
    values: DataFrame, group_cols: list[str], value_col: str, fraction: float, out_col: str
) -> DataFrame:
    """``percentile_from_counts`` over raw values."""
    counted = (
        values.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return percentile_from_counts(counted, group_cols, value_col, "_n", fraction, out_col)


def service_health_daily(events: DataFrame, fraction: float = 0.95) -> DataFrame:
    """Per UTC day and service: counts, error rate, mean and exact p95 response time.

    Events are first aggregated to (day, service, response time) with their
    counts, which merges repeated values and spreads a hot service-day over
    many shuffle keys. One window pass over each service-day's distinct values
    (in order) then yields both the totals and the running count that locates
    the percentile: one scan, two shuffles, no join.
    """
    keys = ["event_date", "service"]
    ppm = int(round(fraction * 1_000_000))
    by_value = (
        _timed(events)
        .groupBy(F.to_date("event_time").alias("event_date"), "service", "response_time")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(_is(ERROR)).alias("errors"),
            F.count_if(_is(CRITICAL)).alias("criticals"),
        )
    )
    timed_n = F.when(F.col("response_time").isNotNull(), F.col("n")).otherwise(F.lit(0))
    group = Window.partitionBy(*keys)
    running = group.orderBy(F.col("response_time").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    walked = by_value.select(
        *keys,
        "response_time",
        "n",
        "errors",
        "criticals",
        F.sum(timed_n).over(running).alias("cum"),
        F.sum(timed_n).over(group).alias("timed"),
    )
    reached = F.col("response_time").isNotNull() & (F.col("cum") * 1_000_000 >= F.col("timed") * ppm)
    daily = walked.groupBy(*keys).agg(
        F.sum("n").alias("requests"),
        F.sum("errors").alias("errors"),
        F.sum("criticals").alias("criticals"),
        weighted_mean(F.col("response_time"), F.col("n")).alias("avg_response_time"),
        F.min(F.when(reached, F.col("response_time"))).alias("p95_response_time"),
    )
    return daily.select(
        *keys,
        F.col("requests").cast("bigint").alias("requests"),
        F.col("errors").cast("bigint").alias("errors"),
        F.col("criticals").cast("bigint").alias("criticals"),
        ((F.col("errors") + F.col("criticals")) / F.col("requests")).alias("error_rate"),
        "avg_response_time",
        "p95_response_time",
    )


def route_metrics_hourly(events: DataFrame) -> DataFrame:
    """Hourly requests, CRITICAL count and mean response time per service and route."""
    return (
        _timed(events)
        .groupBy(
            F.date_trunc("hour", "event_time").alias("hour_start"),
            "service",
            normalize_route(F.col("endpoint")).alias("route"),
        )
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(_is(CRITICAL)).alias("criticals"),
            F.avg("response_time").alias("avg_response_time"),
        )
    )


def response_time_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p95 / p99 per hour and service from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot group never gathers its values in one place. With the
    default accuracy the rank error is at most 1/10,000 of the group size.
    """
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return (
        _timed(events)
        .where(F.col("response_time").isNotNull())
        .groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "service")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "hour_start", "service", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
        )
    )


def distinct_endpoints_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct endpoints per UTC day and service."""
    return (
        _timed(events)
        .where(F.col("endpoint").isNotNull())
        .groupBy(F.to_date("event_time").alias("event_date"), "service")
        .agg(F.approx_count_distinct("endpoint", rsd).alias("endpoints_approx"))
    )


def slowest_requests(positioned_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest requests per UTC day and service, with topic position.

    Copies of one delivery (same partition and offset) count once; they are
    dropped after parsing and projecting, so only the few needed columns are
    shuffled. ``row_number() <= k`` is planned with a per-partition group
    limit ahead of the ranking shuffle, so at most k rows per group and task
    are exchanged.
    """
    rows = (
        positioned_events.where(
            F.col("event_time").isNotNull()
            & F.col("service").isNotNull()
            & F.col("response_time").isNotNull()
        )
        .select(
            F.to_date("event_time").alias("event_date"),
            "service", "response_time", "endpoint", "partition", "offset",
        )
        .dropDuplicates(["partition", "offset"])
    )
    order = Window.partitionBy("event_date", "service").orderBy(
        F.col("response_time").desc(), F.col("partition").asc(), F.col("offset").asc()
    )
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("event_date", "service", "rank", "response_time", "endpoint", "partition", "offset")
    )


def minute_errors(events: DataFrame) -> DataFrame:
    """CRITICAL and total counts per service and minute (minute as epoch index)."""
    return (
        _timed(events)
        .where(F.col("service").isNotNull())
        .groupBy(
            "service",
            F.floor(F.unix_micros("event_time") / F.lit(60_000_000)).alias("minute"),
        )
        .agg(F.count_if(_is(CRITICAL)).alias("errors"), F.count(F.lit(1)).alias("requests"))
    )


def error_spikes(
    events: DataFrame, history_minutes: int = 60, min_errors: int = 3, sigmas: float = 3.0
) -> DataFrame:
    """Service-minutes whose CRITICAL count jumps above the trailing baseline.

    The baseline is the mean and population standard deviation over the
    ``history_minutes`` minutes before, silent minutes counting as zero. A
    range frame over the minute index sums counts and squares of the rows
    present; dividing by the full span accounts for the silent minutes. Rows
    per service are minutes, not events, so a hot service stays small here.
    """
    per_minute = minute_errors(events)
    frame = Window.partitionBy("service").orderBy("minute").rangeBetween(-history_minutes, -1)
    s = F.coalesce(F.sum("errors").over(frame), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("errors") * F.col("errors")).over(frame), F.lit(0))
    n = float(history_minutes)
    with_base = per_minute.select(
        "service", "minute", "errors",
        (s / F.lit(n)).alias("baseline_mean"),
        F.sqrt(F.greatest((s2 * F.lit(n) - s * s) / F.lit(n * n), F.lit(0.0))).alias(
            "baseline_std"
        ),
    )
    return with_base.where(
        (F.col("errors") >= min_errors)
        & (F.col("errors") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    ).select(
        F.timestamp_seconds(F.col("minute") * 60).alias("window_start"),
        "service",
        F.col("errors").cast("bigint").alias("errors"),
        "baseline_mean",
        "baseline_std",
    )


def route_status_daily(request_lines: DataFrame, fraction: float = 0.95) -> DataFrame:
    """Per UTC day and normalised route of request log lines: status bands and latency.

    Input rows are request events adapted from log lines (endpoint and
    response time present). Counts of 4xx (ERROR) and 5xx (CRITICAL) codes,
    their shares, and the exact 95th-percentile response time, found from
    per-value counts as in ``percentile_from_counts``.
    """
    rows = request_lines.where(
        F.col("event_time").isNotNull() & F.col("endpoint").isNotNull() & F.col("response_time").isNotNull()
    ).select(
        F.to_date("event_time").alias("event_date"),
        normalize_route(F.col("endpoint")).alias("route"),
        "category",
        "response_time",
    )
    keys = ["event_date", "route"]
    by_value = rows.groupBy(*keys, "response_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is(ERROR)).alias("errors"),
        F.count_if(_is(CRITICAL)).alias("criticals"),
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy("response_time").rowsBetween(Window.unboundedPreceding, 0)
    ppm = int(round(fraction * 1_000_000))
    walked = by_value.select(
        *keys, "response_time", "n", "errors", "criticals",
        F.sum("n").over(running).alias("cum"), F.sum("n").over(group).alias("total"),
    )
    reached = F.col("cum") * 1_000_000 >= F.col("total") * ppm
    return walked.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.sum("criticals").cast("bigint").alias("criticals"),
        (F.sum("errors") / F.sum("n")).alias("error_share"),
        (F.sum("criticals") / F.sum("n")).alias("critical_share"),
        F.min(F.when(reached, F.col("response_time"))).alias("p95_response_time"),
    )


def route_latency_regressions(
    events: DataFrame, factor: float = 1.5, min_requests: int = 5, fraction: float = 0.95
) -> DataFrame:
    """Per service, normalised route and hour: exact p95 against the same hour a week before.

    Every (service, route, hour) that also had requests 168 hours earlier
    gives one row with both hours' request counts and p95 response times,
    their ratio, and ``regressed`` when the current p95 exceeds ``factor``
    times the earlier one and both hours carry at least ``min_requests``
    requests. Hours are whole epoch-hour indexes, so the week shift is exact
    integer arithmetic. The pairing groups per-hour summaries, one row per
    key and role, so it shuffles summaries rather than events, and a hot
    service is spread over its routes and hours.
    """
    keys = ["service", "route", "hour"]
    rows = _timed(events).where(
        F.col("service").isNotNull() & F.col("endpoint").isNotNull() & F.col("response_time").isNotNull()
    ).select(
        "service",
        normalize_route(F.col("endpoint")).alias("route"),
        F.floor(F.unix_micros("event_time") / F.lit(3_600_000_000)).alias("hour"),
        "response_time",
    )
    by_value = rows.groupBy(*keys, "response_time").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("response_time").rowsBetween(Window.unboundedPreceding, 0)
    ppm = int(round(fraction * 1_000_000))
    walked = by_value.select(
        *keys, "response_time", "n",
        F.sum("n").over(running).alias("cum"), F.sum("n").over(group).alias("total"),
    )
    reached = F.col("cum") * 1_000_000 >= F.col("total") * ppm
    hourly = walked.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.min(F.when(reached, F.col("response_time"))).alias("p95"),
    )
    # Each summary is emitted twice, as itself and as the prior of the hour a
    # week later; one grouping pairs them, so the summaries are built once.
    week = 7 * 24
    shifted = hourly.select(
        "service", "route", "requests", "p95",
        F.explode(F.array(F.lit(0), F.lit(week))).alias("shift"), "hour",
    ).select("service", "route", (F.col("hour") + F.col("shift")).alias("hour"), "shift", "requests", "p95")
    current = F.col("shift") == 0
    joined = (
        shifted.groupBy(*keys)
        .agg(
            F.max(F.when(current, F.col("requests"))).alias("requests"),
            F.max(F.when(current, F.col("p95"))).alias("p95"),
            F.max(F.when(~current, F.col("requests"))).alias("prior_requests"),
            F.max(F.when(~current, F.col("p95"))).alias("prior_p95"),
        )
        .where(F.col("requests").isNotNull() & F.col("prior_requests").isNotNull())
    )
    enough = (F.col("requests") >= min_requests) & (F.col("prior_requests") >= min_requests)
    return joined.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        "service",
        "route",
        "requests",
        F.col("p95").alias("p95_response_time"),
        "prior_requests",
        F.col("prior_p95").alias("prior_p95_response_time"),
        F.when(F.col("prior_p95") != 0, F.col("p95") / F.col("prior_p95")).alias("p95_ratio"),
        (enough & (F.col("p95") > F.lit(factor) * F.col("prior_p95"))).alias("regressed"),
    )
