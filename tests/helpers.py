"""Small hand-built inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logweave.sources.tables import TOPIC_RECORD_DDL

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def records(spark: SparkSession, values, arrivals=None, topic="raw-logs", partition=0) -> DataFrame:
    """Topic records with the given payloads (str, bytes or None), offsets 0, 1, 2, ..."""
    rows = []
    for i, v in enumerate(values):
        payload = v.encode("utf-8") if isinstance(v, str) else v
        ts = arrivals[i] if arrivals else T0 + dt.timedelta(seconds=i)
        rows.append((topic, partition, i, ts, bytearray(payload) if payload is not None else None))
    return spark.createDataFrame(rows, TOPIC_RECORD_DDL)


def tab(*fields) -> str:
    return "\t".join(fields)


def log_line(month="Mar", day="3", time="04:05:06", level="INFO", component="api", pid="77",
             content="configuration reloaded", code="E309", template="configuration reloaded",
             line_id="1") -> str:
    return tab(line_id, month, day, time, level, component, pid, content, code, template)
