"""logweave: log-processing jobs on Apache Spark.

Raw service logs and request messages are parsed, classified and rolled up
into per-minute operational metrics, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
