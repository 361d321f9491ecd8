"""The incident register against request traffic: resolution times, impact,
alert precision and a per-minute incident model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.requests import CRITICAL, exact_mean
from logweave.operators.joins import interval_join
from logweave.session import materialize


def resolution_times(incidents: DataFrame) -> DataFrame:
    """Per service and severity: incident counts and resolution minutes."""
    micros = F.unix_micros("resolved_at") - F.unix_micros("opened_at")
    return incidents.groupBy("service", "severity").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("resolved_at").isNull()).alias("open_incidents"),
        # exact sums of microseconds, converted once: the mean does not depend on order
        (exact_mean(F.sum(micros), F.count(micros)) / F.lit(60_000_000.0)).alias("mean_minutes"),
        (F.max(micros) / F.lit(60_000_000.0)).alias("max_minutes"),
    )


def traffic_totals(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Events summed up as far as no interval of their service tells them apart.

    A minute in which no interval starts or ends lies wholly inside or outside
    each of them, so it becomes one row at its start; in the other minutes
    events are summed per instant. The rows therefore follow the minutes and
    the intervals, not the number of events.
    """
    cuts = (
        intervals.select("service", F.explode(F.array("_start", "_end")).alias("_cut"))
        .where(F.col("_cut").isNotNull())
        .select("service", F.date_trunc("minute", "_cut").alias("_minute"))
        .distinct()
        .withColumn("_is_cut", F.lit(True))
    )
    at = F.when(F.col("_is_cut"), F.col("event_time")).otherwise(F.col("_minute"))
    return (
        events.withColumn("_minute", F.date_trunc("minute", "event_time"))
        .join(cuts, ["service", "_minute"], "left")
        .groupBy("service", at.alias("event_time"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("category") == CRITICAL).alias("criticals"),
            F.sum("response_time").alias("rt_sum"),
            F.count("response_time").alias("rt_count"),
        )
    )


def incident_impact(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Traffic, CRITICAL count and mean response time during each incident and the hour before.

    An open incident lasts to the newest event time seen, inclusive, so it
    takes every later event of its service. Both phases are intervals joined
    to totals of the service's traffic by service and hour bucket.
    """
    timed = events.where(F.col("event_time").isNotNull() & F.col("service").isNotNull())
    attributed = incidents.where(F.col("service").isNotNull())
    during = attributed.select(
        "incident_id", "service", F.lit("during").alias("phase"),
        F.col("opened_at").alias("_start"), F.col("resolved_at").alias("_end"),
    )
    before = attributed.select(
        "incident_id", "service", F.lit("before").alias("phase"),
        (F.col("opened_at") - F.expr("INTERVAL 1 HOUR")).alias("_start"),
        F.col("opened_at").alias("_end"),
    )
    phases = during.unionByName(before)
    totals = materialize(traffic_totals(timed, phases), "incident-traffic")  # the join reads its points twice
    matched = interval_join(totals, phases, "service", "event_time", "_start", "_end")
    per_phase = matched.groupBy("incident_id").agg(
        *[
            agg
            for phase in ("during", "before")
            for agg in (
                F.sum(F.when(F.col("phase") == phase, F.col("requests"))).alias(f"requests_{phase}"),
                F.sum(F.when(F.col("phase") == phase, F.col("criticals"))).alias(f"criticals_{phase}"),
                F.try_divide(
                    F.sum(F.when(F.col("phase") == phase, F.col("rt_sum"))),
                    F.sum(F.when(F.col("phase") == phase, F.col("rt_count"))),
                ).alias(f"avg_rt_{phase}"),
            )
        ]
    )
    return (
        attributed.select("incident_id", "service")
        .join(per_phase, "incident_id", "left")
        .select(
            "incident_id",
            "service",
            F.coalesce("requests_during", F.lit(0)).cast("bigint").alias("requests_during"),
            F.coalesce("criticals_during", F.lit(0)).cast("bigint").alias("criticals_during"),
            "avg_rt_during",
            F.coalesce("requests_before", F.lit(0)).cast("bigint").alias("requests_before"),
            F.coalesce("criticals_before", F.lit(0)).cast("bigint").alias("criticals_before"),
            "avg_rt_before",
        )
    )


def alert_precision(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per service: alerts inside an incident of their service, and incidents alerted on.

    The alerts (a few rows per service) are written once and read three times.
    """
    alerts = materialize(alerts.select("service", "window_start"), "alerts")
    attributed = incidents.where(F.col("service").isNotNull())
    spans = attributed.select("incident_id", "service", "opened_at", F.col("resolved_at").alias("_end"))
    pairs = interval_join(
        alerts.select("service", "window_start"), spans, "service", "window_start", "opened_at", "_end"
    ).select("service", "window_start", "incident_id")
    true_alerts = pairs.groupBy("service").agg(
        F.count_distinct("window_start").alias("true_alerts"),
        F.count_distinct("incident_id").alias("detected"),
    )
    alert_counts = alerts.groupBy("service").agg(F.count(F.lit(1)).alias("alerts"))
    incident_counts = attributed.groupBy("service").agg(F.count(F.lit(1)).alias("incidents"))
    return (
        alert_counts.join(incident_counts, "service", "full")
        .join(true_alerts, "service", "left")
        .select(
            "service",
            F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
            F.coalesce("true_alerts", F.lit(0)).cast("bigint").alias("true_alerts"),
            F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
            F.coalesce("detected", F.lit(0)).cast("bigint").alias("detected"),
        )
        .withColumn(
            "precision", F.when(F.col("alerts") > 0, F.col("true_alerts") / F.col("alerts"))
        )
        .withColumn(
            "recall", F.when(F.col("incidents") > 0, F.col("detected") / F.col("incidents"))
        )
    )


def incident_log_changes(incidents: DataFrame, lines: DataFrame) -> DataFrame:
    """Per incident and kind of message, how its share of the service's lines changed.

    ``lines`` have ``component``, ``event_id`` and ``event_time``. Counts and
    shares cover the incident (an open one never ends) and the 24 hours before
    it; ``lift`` is the share during over the share before.
    """
    attributed = incidents.where(F.col("service").isNotNull()).select("incident_id", "service", "opened_at", "resolved_at")
    day_before = F.col("opened_at") - F.expr("INTERVAL 24 HOURS")
    spans = attributed.select(
        "incident_id",
        "service",
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("during"), F.col("opened_at").alias("_start"), F.col("resolved_at").alias("_end")),
                F.struct(F.lit(False).alias("during"), day_before.alias("_start"), F.col("opened_at").alias("_end")),
            )
        ),
    )
    # Hourly counts of each kind would blur the incident's edges, so single lines are matched.
    timed = lines.where("event_time IS NOT NULL").select(F.col("component").alias("service"), "event_id", "event_time")
    counts = (
        interval_join(timed, spans, "service", "event_time", "_start", "_end")
        .groupBy("incident_id", "service", "event_id")
        .agg(F.count_if("during").alias("lines_during"), F.count_if(~F.col("during")).alias("lines_before"))
    )
    incident = Window.partitionBy("incident_id")
    shares = {f"share_{when}": F.try_divide(F.col(f"lines_{when}"), F.sum(f"lines_{when}").over(incident)) for when in ("during", "before")}
    return counts.withColumns(shares).withColumn("lift", F.try_divide("share_during", "share_before"))
