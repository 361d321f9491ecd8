"""Heavy-hitter endpoints with a bounded, mergeable Misra-Gries summary.

A summary holds at most ``counters`` (endpoint, estimate) rows plus one row
with a NULL endpoint that carries N, the number of requests with an
endpoint. Estimates never exceed the true count and fall short of it by at
most N / (counters + 1). Summaries merge by adding counts and subtracting the
(counters+1)-th largest count (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def exact_counts(endpoints: DataFrame) -> DataFrame:
    """Per-endpoint counts of a batch plus the NULL-keyed total row."""
    present = endpoints.where(F.col("endpoint").isNotNull())
    counts = present.groupBy("endpoint").agg(F.count(F.lit(1)).alias("hits"))
    total = present.agg(F.count(F.lit(1)).alias("hits")).select(
        F.lit(None).cast("string").alias("endpoint"), "hits"
    )
    return counts.unionByName(total)


def merge(summary: DataFrame, addition: DataFrame, counters: int) -> DataFrame:
    """Merges two summaries (or a summary and exact counts) into one of bounded size."""
    combined = (
        summary.select("endpoint", "hits")
        .unionByName(addition.select("endpoint", "hits"))
        .groupBy("endpoint")
        .agg(F.sum("hits").cast("bigint").alias("hits"))
    )
    total = combined.where(F.col("endpoint").isNull())
    kept = combined.where(F.col("endpoint").isNotNull())
    # The (counters+1)-th largest count: a top-k taken per task, then merged.
    cut, present = (
        kept.orderBy(F.desc("hits")).limit(counters + 1)
        .agg(F.min("hits"), F.count(F.lit(1)))
        .first()
    )
    if present > counters:
        kept = kept.select("endpoint", (F.col("hits") - F.lit(cut)).alias("hits")).where(
            F.col("hits") > 0
        )
    return kept.unionByName(total)


SLOT_DDL = "endpoint STRING, hits BIGINT, batch_id BIGINT, slot INT"


def previous_summary(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The summary stored by batch ``batch_id - 1`` (empty before the first batch).

    Summaries alternate between two slots (``slot=0`` and ``slot=1``): batch b
    reads slot (b-1) mod 2 and writes slot b mod 2, so storage stays at two
    summaries however long the stream runs, and a failed or replayed write of
    batch b never touches the summary it reads.
    """
    empty = spark.createDataFrame([], "endpoint STRING, hits BIGINT")
    if batch_id == 0:
        return empty
    try:
        stored = spark.read.schema(SLOT_DDL).parquet(folder)
    except AnalysisException:
        return empty
    slot = stored.where(F.col("slot") == (batch_id - 1) % 2)
    found = slot.agg(F.max("batch_id")).first()[0]
    if found is None:
        return empty
    if found != batch_id - 1:
        raise RuntimeError(f"summary slot holds batch {found}, expected {batch_id - 1}")
    return slot.select("endpoint", "hits")


def merge_summary(
    spark: SparkSession, folder: str, batch: DataFrame, batch_id: int, counters: int
) -> DataFrame:
    """The summary after batch ``batch_id``: the previous one merged with the batch's counts."""
    return merge(previous_summary(spark, folder, batch_id), exact_counts(batch), counters)


def store_summary(summary: DataFrame, folder: str, batch_id: int) -> None:
    """Writes the summary of ``batch_id`` into its slot, replacing what the slot held."""
    (
        summary.select("endpoint", "hits")
        .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .withColumn("slot", F.lit(batch_id % 2))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(folder)
    )


def latest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored summary."""
    try:
        stored = spark.read.schema(SLOT_DDL).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], "endpoint STRING, hits BIGINT")
    newest = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == F.lit(newest)).select("endpoint", "hits")


def report(summary: DataFrame, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Endpoints whose estimate shows they may hold at least ``share`` of requests.

    The cut is lowered by the largest possible shortfall, N / (counters+1),
    so no endpoint at or above the share is missed.
    """
    n = summary.where(F.col("endpoint").isNull()).agg(F.sum("hits")).first()[0] or 0
    cut = share * n - n / (counters + 1)
    return (
        summary.where(F.col("endpoint").isNotNull() & (F.col("hits") >= F.lit(cut)))
        .select("endpoint", F.col("hits").alias("hits_approx"))
    )
