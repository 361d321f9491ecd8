"""Session settings and the shared working folder the jobs write into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pins the settings every job relies on.

    Dates, hours and minute windows are UTC, so the session time zone is set to
    UTC. Adaptive execution stays on: it coalesces small shuffle partitions,
    splits skewed join partitions and turns joins against small sides into
    broadcasts only after measuring them at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). On a cluster this must name shared storage. Where nothing is
    configured, as in a local run, it lies in the warehouse folder, which all
    executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    root = configured or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_jobs")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the checkpoint root and reads it back.

    This cuts the lineage of iterative or multi-pass work: later passes read
    the written files instead of recomputing the plan, and a lost executor
    costs a re-read, not a recomputation from the start. Unlike an eager RDD
    checkpoint, the plan runs only once.
    """
    path = new_job_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
