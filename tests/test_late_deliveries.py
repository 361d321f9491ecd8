"""Jobs whose input comes in several batches, late or twice."""

import datetime as dt

from logweave.operators.files import latest_file_lines
from logweave.sources.tables import LOG_FILE_LINE_DDL, TOPIC_RECORD_DDL, stream_files
from logweave.streaming import jobs
from tests.helpers import T0, records


def test_a_partition_that_lags_for_hours_loses_nothing(spark, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    late = T0 - dt.timedelta(hours=6)
    batches = [(0, [T0] * 3), (1, [late] * 3), (1, [late] * 4), (0, [T0] * 2)]
    for partition, arrivals in batches:
        rows = records(spark, [f"line {i}" for i in range(len(arrivals))], arrivals, partition=partition)
        rows.union(rows).write.mode("append").parquet(landed)
        source = stream_files(spark, landed, TOPIC_RECORD_DDL)
        jobs.dedupe_job(source, out, str(tmp_path / "checkpoint")).awaitTermination()
    got = sorted((r["partition"], r["offset"]) for r in spark.read.schema(TOPIC_RECORD_DDL).parquet(out).collect())
    assert got == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (1, 3)]


def test_file_versions_over_several_batches(spark, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    new = T0 + dt.timedelta(hours=1)

    def lines(mtime, numbers, path="/a b.log"):
        return [("h1", path, mtime, n, f"{mtime} {n}") for n in numbers]

    for rows in (lines(T0, [1, 2]), lines(T0, [2, 3]) + lines(T0, [1], "/c.log"), lines(new, [1, 2]), lines(T0, [4]) + lines(new, [2, 3])):
        spark.createDataFrame(rows, LOG_FILE_LINE_DDL).write.mode("append").parquet(landed)
        source = stream_files(spark, landed, LOG_FILE_LINE_DDL)
        jobs.file_version_ingest_job(source, out, out + "-taken", str(tmp_path / "checkpoint")).awaitTermination()
    archived = spark.read.schema(LOG_FILE_LINE_DDL).parquet(out)
    assert archived.count() == archived.distinct().count() == 7
    want = latest_file_lines(spark.read.schema(LOG_FILE_LINE_DDL).parquet(landed))
    assert sorted(latest_file_lines(archived).collect()) == sorted(want.collect()) and want.count() == 4
