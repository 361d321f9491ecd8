"""Daily tables whose days are replaced one by one: corrections and compaction."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from logweave.operators import compaction, corrections
from logweave.sources.partitioned import DailyTable, file_sizes
from tests.helpers import records


@pytest.fixture
def table(spark, tmp_path):
    def make(ddl):
        made.append(DailyTable(spark, f"daily_{uuid.uuid4().hex[:8]}", str(tmp_path / "table"), ddl))
        return made[-1]

    made = []
    yield make
    for one in made:
        one.drop()


def files(table):
    rows = table.read().select("event_date", F.col("_metadata.file_path").alias("f")).distinct().collect()
    return {(r["event_date"], r["f"]) for r in rows}


def at(day, hour):
    return dt.datetime(2026, 3, day, hour)


def requests(spark, rows):
    """Invented requests: (service, event time, arrival, category, response time)."""
    payloads = [
        json.dumps({"timestamp": event.isoformat(), "service": s, "endpoint": "/x", "category": c, "response_time": rt})
        for s, event, _, c, rt in rows
    ]
    return records(spark, payloads, [arrival for _, _, arrival, _, _ in rows], topic="parsed-logs")


IN_TIME = [
    ("api", at(3, 5), at(3, 5), "INFO", 10.0),
    ("api", at(3, 23), at(3, 23), "CRITICAL", 30.0),
    ("web", at(3, 5), at(3, 6), "INFO", None),
    ("web", at(4, 5), at(4, 6), "INFO", 7.0),
    (None, at(5, 5), at(5, 6), "INFO", 1.0),
]
LATE = [("api", at(3, 22), at(4, 0), "CRITICAL", 50.0), ("new", at(3, 1), at(9, 0), "INFO", None), (None, at(5, 1), at(6, 0), "INFO", 3.0)]


def test_late_requests_change_only_their_days(spark, table):
    totals = table(corrections.TOTALS_DDL)
    assert corrections.restate(totals, requests(spark, IN_TIME)).count() == 0
    before = files(totals)
    changes = corrections.restate(totals, requests(spark, IN_TIME + LATE)).collect()
    assert {tuple(r) for r in changes} == {
        (dt.date(2026, 3, 3), "api", 2, 3, 1, 2, 20.0, 30.0),
        (dt.date(2026, 3, 3), "new", 0, 1, 0, 0, None, None),
        (dt.date(2026, 3, 5), None, 1, 2, 0, 0, 1.0, 2.0),
    }
    after = files(totals)
    assert {day for day, _ in before ^ after} == {dt.date(2026, 3, 3), dt.date(2026, 3, 5)}
    stored = {(r["event_date"].day, r["service"]): r["requests"] for r in totals.read().collect()}
    assert stored == {(3, "api"): 3, (3, "web"): 1, (3, "new"): 1, (4, "web"): 1, (5, None): 2}
    corrections.restate(totals, requests(spark, IN_TIME + LATE))
    assert files(totals) == after


def archive(spark, table, days=3, batches=4):
    """An archive that four batches left in small files, with rows that have no date."""
    made = table("id BIGINT, line STRING")
    rows = spark.range(900).select(
        "id", F.lit("x").alias("line"), F.expr(f"IF(id % 10 = 0, NULL, DATE'2026-03-01' + CAST(id % {days} AS INT))").alias("event_date")
    )
    for batch in range(batches):
        rows.where(f"id % {batches} = {batch}").repartition(2).write.mode("append").partitionBy("event_date").parquet(made.location)
    made.take_in()
    return made


def content(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_compaction_keeps_rows_and_then_has_nothing_to_do(spark, table):
    logs = archive(spark, table)
    before = content(logs)
    report = compaction.compact_days(logs).collect()
    assert sum(r["rows"] for r in report) == 900 and len(report) == 4
    assert all(r["files_before"] >= 2 and r["files_after"] == 1 for r in report)
    assert content(logs) == before
    compacted = files(logs)
    assert len(compacted) == 4
    compaction.compact_days(logs)
    assert files(logs) == compacted


def test_large_days_keep_several_files_of_the_wanted_size(spark, table):
    logs = archive(spark, table)
    size = 1500
    report = compaction.compact_days(logs, file_bytes=size).collect()
    sizes = {r["event_date"]: r for r in file_sizes(logs.read()).collect()}
    assert all(r["files_after"] == sizes[r["event_date"]]["files"] <= sizes[r["event_date"]]["bytes"] // size + 1 for r in report)


def test_reader_and_stopped_run_see_every_row_once(spark, table, monkeypatch):
    logs = archive(spark, table)
    before, reader = content(logs), logs.read()
    switch = DailyTable.switch

    def stop_halfway(self, folder, days):
        switch(self, folder, days[:2])
        raise KeyboardInterrupt

    monkeypatch.setattr(DailyTable, "switch", stop_halfway)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact_days(logs)
    monkeypatch.undo()
    assert content(logs) == before
    assert reader.count() == 900  # planned before the switch, run after it
    compaction.compact_days(logs)
    assert content(logs) == before and len(files(logs)) == 4
