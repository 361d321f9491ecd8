"""Runs of topic offsets that never landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets looked at by one task at a time, so that a busy topic partition is spread.
SPAN = 1_000_000


def delivery_gaps(records: DataFrame, span: int = SPAN) -> DataFrame:
    """The longest runs of missing offsets between the first and last one of each topic partition.

    Neighbours are compared within spans of offsets. The rows at the edges of
    each span are then compared across spans; only these, and the rows after a
    gap, take part in the second pass. Copies of a record leave no gap.
    """
    topic = ["topic", "partition"]
    inside = Window.partitionBy(*topic, "span").orderBy("offset")
    place = F.struct("offset", "timestamp")
    neighbours = (
        records.select(*topic, "offset", "timestamp", F.expr(f"offset div {span}").alias("span"))
        .select(*topic, "offset", "timestamp", F.lag(place).over(inside).alias("before"), F.lead("offset").over(inside).alias("next"))
        .where("before IS NULL OR next IS NULL OR offset - before.offset > 1")
    )
    across = Window.partitionBy(*topic).orderBy("offset", F.col("before").isNotNull())
    stitched = neighbours.select(
        *topic, "offset", "timestamp", F.coalesce("before", F.lag(place).over(across)).alias("before")
    )
    return stitched.where("offset - before.offset > 1").select(
        *topic,
        (F.col("before.offset") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("before.offset") - 1).alias("missing"),
        F.col("before.timestamp").alias("before_time"),
        F.col("timestamp").alias("after_time"),
    )
