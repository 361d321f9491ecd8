"""JSON messages for the parsed-event and metric topics.

Rows become one JSON object each, keys in column order and NULL fields left
out. Timestamps are written as ISO-8601 UTC text with microseconds, so a
decoded message gives back its row unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.metrics import METRIC_COLUMNS

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "true",
}

KEYED_VALUE_COLUMNS = ("day", "month", "year", "level", "service", "raw_message", "processed_at")


def encode_rows(rows: DataFrame) -> DataFrame:
    """Every row as one JSON text message in ``value``."""
    return rows.select(F.to_json(F.struct(*rows.columns), JSON_OPTIONS).alias("value"))


def encode_keyed(extracted: DataFrame) -> DataFrame:
    """Extracted records keyed by service; transport columns stay out of the value."""
    return extracted.select(
        F.col("service").alias("key"),
        F.to_json(F.struct(*KEYED_VALUE_COLUMNS), JSON_OPTIONS).alias("value"),
    )


def encode_metrics(metrics: DataFrame) -> DataFrame:
    """Each metric row as one JSON message, every measure under its own key."""
    return metrics.select(F.to_json(F.struct(*METRIC_COLUMNS), JSON_OPTIONS).alias("value"))
