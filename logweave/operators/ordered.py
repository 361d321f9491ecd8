"""Running values over a global order, computed without one-task windows.

A window with ORDER BY but no PARTITION BY moves every row into one task.
Here the rows are instead range-partitioned on the order into slices, each
slice computes its own running value, and a prefix over the per-slice totals
(one row per slice, so its size is bounded by the slice count) carries values
from earlier slices forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize


def exclusive_running_max(
    df: DataFrame,
    order_cols: list[str],
    value_col: str,
    out_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Adds ``out_col``: the largest ``value_col`` over rows strictly before each row.

    ``order_cols`` must order the rows totally. NULL values are ignored; the
    first row, and rows preceded only by NULLs, get NULL.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning balances the slices by the order itself (keys are unique,
    # so no slice can be hot); writing them once fixes which slice each row is in.
    ranged = materialize(
        df.repartitionByRange(n, *order_cols).withColumn("_slice", F.spark_partition_id()),
        "ordered-slices",
    )
    totals = ranged.groupBy("_slice").agg(F.max(value_col).alias("_slice_max"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_slice", F.max("_slice_max").over(before).alias("_carry"))
    within = Window.partitionBy("_slice").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        ranged.withColumn("_local", F.max(value_col).over(within))
        .join(F.broadcast(carry), "_slice")
        .withColumn(out_col, F.greatest("_local", "_carry"))
        .drop("_slice", "_local", "_carry")
    )
