"""The corpus tables and the shared folder that operators write files into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from logweave.session import new_job_dir



def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Plain scan of one corpus table under ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shared_uri(spark: SparkSession, name: str) -> str:
    """A fresh folder, as a URI, that the driver and all executors reach."""
    path = new_job_dir(spark, name)
    if "://" in path:
        return path
    return "file://" + os.path.abspath(path.removeprefix("file:"))


def part_name(suffix: str) -> str:
    """A file name no other task attempt uses, so a retried task never meets old files."""
    return f"part-{uuid.uuid4().hex}{suffix}"
