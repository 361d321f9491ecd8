"""Hourly traffic forecasts per service from a seasonal model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize

# How many days of a service's own hours weigh as much as the rhythm of all services.
PRIOR_DAYS = 60


def hourly_requests(events: DataFrame) -> DataFrame:
    """Requests per service and UTC hour; events without a service or time are left out."""
    return (
        events.where("event_time IS NOT NULL AND service IS NOT NULL")
        .groupBy("service", F.date_trunc("hour", "event_time").alias("hour_start"))
        .agg(F.count("*").alias("requests"))
    )


def traffic_forecast(events: DataFrame, learn_from: str, learn_until: str, days: int, prior_days: int = PRIOR_DAYS) -> DataFrame:
    """Expected and actual requests per service and hour for the ``days`` after ``learn_until`` (UTC dates).

    Traffic is a service's daily volume times the share of the hour of the day
    times the factor of the weekday. Weekdays are learned from all services
    together. The share of an hour is a service's own, drawn towards that of
    all services, so quiet services get a usable rhythm too. One row for every
    service seen while learning and every hour, also those without requests.
    """
    start, end = F.lit(learn_from).cast("timestamp"), F.lit(learn_until).cast("timestamp")
    hour, weekday = F.hour("hour_start").alias("hour"), F.dayofweek("hour_start").alias("weekday")
    counts = materialize(hourly_requests(events.where(F.col("event_time") >= start)), "hourly-requests")
    learned = counts.where(F.col("hour_start") < end)
    span = F.datediff(end, start)

    # The rhythm that all services share: 24 hours and 7 weekdays at most.
    in_hours = learned.groupBy(hour).agg(F.sum("requests").alias("in_hour"))
    on_days = learned.groupBy(weekday, F.to_date("hour_start").alias("day")).agg(F.sum("requests").alias("on_day"))
    everything = Window.partitionBy()
    rhythm = in_hours.select("hour", (F.col("in_hour") / F.sum("in_hour").over(everything)).alias("share"))
    factor = on_days.groupBy("weekday").agg(F.avg("on_day").alias("usual")).select(
        "weekday", (F.col("usual") / F.avg("usual").over(everything)).alias("factor")
    )

    volume = learned.groupBy("service").agg((F.sum("requests") / span).alias("per_day"))
    own = learned.groupBy("service", hour).agg(F.sum("requests").alias("own"))
    ahead = F.sequence(end, end + F.make_interval(days=F.lit(days), hours=F.lit(-1)), F.expr("INTERVAL 1 HOUR"))
    wanted = volume.select("service", "per_day", F.explode(ahead).alias("hour_start")).select("*", hour, weekday)
    usual = F.col("per_day") * F.coalesce("share", F.lit(0))
    expected = (F.coalesce("own", F.lit(0)) + prior_days * usual) / (span + prior_days) * F.coalesce("factor", F.lit(1.0))
    return (
        wanted.join(F.broadcast(rhythm), "hour", "left")
        .join(F.broadcast(factor), "weekday", "left")
        .join(own, ["service", "hour"], "left")
        .join(counts, ["service", "hour_start"], "left")
        .select("service", "hour_start", F.coalesce("requests", F.lit(0)).alias("requests"), expected.alias("forecast"))
    )
