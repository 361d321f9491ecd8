"""Time-interval joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    point_time: str,
    start: str,
    end: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Points joined to the intervals of the same key that contain them.

    A point at time t matches an interval when ``start <= t < end``; a NULL
    ``end`` leaves the interval open, matching every later point.

    A closed interval is copied once per time bucket it touches and each point
    carries its own bucket, so the equi-join on (key, bucket) compares a point
    only with intervals active in its bucket: a hot key is split by time and
    the work follows the matches, not points x intervals. An open interval (for
    example an incident not yet resolved) is copied to the buckets in which its
    key has points from its start on, however far apart those lie.
    """
    bucket_us = bucket_seconds * 1_000_000

    def bucket(ts: Column) -> Column:
        return F.floor(F.unix_micros(ts) / F.lit(bucket_us))

    closed = intervals.where(F.col(end).isNotNull() & (F.col(end) > F.col(start)))
    spread = closed.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                bucket(F.col(start)),
                # the last bucket holding an instant before ``end``
                bucket(F.col(end) - F.expr("INTERVAL 1 MICROSECOND")),
            )
        ),
    )
    located = points.withColumn("_bucket", bucket(F.col(point_time)))
    busy = located.select(key, "_bucket").distinct()
    open_ = intervals.where(F.col(end).isNull()).join(busy, key).where(F.col("_bucket") >= bucket(F.col(start)))
    contains = (F.col(point_time) >= F.col(start)) & (
        F.col(end).isNull() | (F.col(point_time) < F.col(end))
    )
    # Sizes of rows parsed from text are badly underestimated, so a plain join could broadcast all points.
    return located.hint("merge").join(spread.unionByName(open_), [key, "_bucket"]).where(contains).drop("_bucket")
