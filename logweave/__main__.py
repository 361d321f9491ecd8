"""Command line: run one named job over a folder of input tables and write its result.

    python -m logweave metrics_all /data/landed /data/out/metrics_all
    python -m logweave service_health_daily /data/landed /data/out/health --format json
    python -m logweave stream_metrics_append /data/landed /data/out/final --stream

The Spark session comes from the environment (``spark-defaults.conf`` or the
settings of the launching cluster).

Batch jobs come from ``logweave.plans.batch``; jobs of the same name in
``logweave.plans.streams`` (the streaming jobs run over a landed folder) are
used when ``--stream`` is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from logweave.plans import batch, streams


def jobs(stream: bool) -> dict:
    """The runnable jobs by name: batch reports, or the streaming jobs with ``stream``."""
    module = streams if stream else batch
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    """Parses the arguments, runs the job and writes its result."""
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example metrics_all")
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--stream", action="store_true", help="run the streaming job of that name")
    args = parser.parse_args(argv)
    available = jobs(args.stream)
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"logweave-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
