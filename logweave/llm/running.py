"""Running sums within groups of any size.

A window over a group runs in one task, however large the group. Here the rows
are cut into slices along the group and its order. Each slice sums on its own,
and what came before it in the group that it opens with is added afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize

SLICE = "_slice"


def sliced(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Writes ``rows`` in slices along ``key`` and ``order`` (nulls first) and numbers them in ``_slice``."""
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.repartitionByRange(slices, key, *order).withColumn(SLICE, F.spark_partition_id()), "slices")


def running(rows: DataFrame, key: str, order: list[str], columns: dict[str, str], combine: str = "sum") -> DataFrame:
    """Adds running values of sliced ``rows``: each new column adds up its source column within ``key``.

    ``combine`` is ``sum`` or ``bit_xor``. The row's own value is included.
    Rows of a group that are equal in ``order`` should be equal in the source
    columns as well; they come in any order.
    """
    total = {"sum": F.sum, "bit_xor": F.bit_xor}[combine]
    # Only the group that a slice opens with can have rows in earlier slices, so there is one row per slice.
    opening = rows.groupBy(SLICE).agg(F.min(F.struct(key)).alias("opening"))
    spread = F.broadcast(opening.select(F.col(f"opening.{key}").alias("_key")).distinct())
    parts = (
        rows.join(spread, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
        .groupBy(F.col(key).alias("_key"), F.col(SLICE).alias("_at"))
        .agg(*[total(source).alias(f"_{name}") for name, source in columns.items()])
    )
    before = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_key", "_at", *[total(f"_{name}").over(before).alias(f"_{name}") for name in columns])
    within = Window.partitionBy(SLICE, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("*", *[total(source).over(within).alias(name) for name, source in columns.items()])
    joined = summed.join(F.broadcast(carried), F.col(key).eqNullSafe(F.col("_key")) & (F.col(SLICE) == F.col("_at")), "left")

    def whole(name: str):
        earlier = F.coalesce(F.col(f"_{name}"), F.lit(0))
        return F.col(name).bitwiseXOR(earlier) if combine == "bit_xor" else F.col(name) + earlier

    return joined.select(*rows.columns, *[whole(name).alias(name) for name in columns])
