"""The path from raw log lines through published request events to metrics."""

import pytest

from logweave.operators import logs
from logweave.plans import batch, streams
from logweave.sources.tables import stream_files
from logweave.streaming import jobs
from logweave.streaming.sinks import MessageSink
from tests.compare import normalized
from tests.helpers import log_line, records


def test_live_metrics_equal_the_batch_metrics_of_the_same_lines(spark, sf_small):
    live = streams.live_log_metrics(spark, sf_small)
    want = batch.classified_logs_to_metrics(spark, sf_small).select(*live.columns)
    got = normalized(live.collect())
    assert got == normalized(want.collect()) and got


def test_every_line_is_published_once_over_a_restart(spark, tmp_path):
    landed, events = str(tmp_path / "landed"), str(tmp_path / "events")
    for k in range(2):
        lines = records(spark, [log_line(pid=str(k)), "junk", None], partition=k)
        lines.write.mode("append").parquet(landed)
        source = stream_files(spark, landed, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
        sink = MessageSink("parsed-logs", folder=events)
        jobs.request_event_job(source, str(tmp_path / "checkpoint"), 2026, sink, trigger=None).awaitTermination()
    published = spark.read.parquet(events)
    assert published.count() == 6
    assert logs.logs_to_request_events(spark.read.parquet(landed), 2026).count() == 6


def forget_last_commit(checkpoint):
    """The state of a job that stopped after writing a batch and before recording it."""
    commits = checkpoint / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)


def test_metrics_count_once_when_events_are_published_again(spark, tmp_path):
    landed, events, totals = (str(tmp_path / name) for name in ("landed", "events", "totals"))
    records(spark, [log_line(content="request GET /a took 5 ms", code="200")]).write.parquet(landed)

    def publish():
        source = stream_files(spark, landed, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
        sink = MessageSink("parsed-logs", folder=events)
        jobs.request_event_job(source, str(tmp_path / "publishing"), 2026, sink, trigger=None).awaitTermination()

    def count():
        published = stream_files(spark, events, "value STRING")
        jobs.metrics_update_job(published, str(tmp_path / "counting"), folder=totals, partitions=2).awaitTermination()
        return spark.read.parquet(totals).agg({"requests": "max"}).first()[0]

    publish()
    assert count() == 1
    forget_last_commit(tmp_path / "publishing")
    publish()
    assert count() == 1


@pytest.mark.parametrize("trigger", [None, "1 second"])
def test_a_failing_sink_stops_the_whole_job(spark, tmp_path, trigger):
    landed = str(tmp_path / "landed")
    records(spark, [log_line()]).write.parquet(landed)
    source = stream_files(spark, landed, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
    (tmp_path / "taken").write_text("a file where the messages should go")
    sink = MessageSink("parsed-logs", folder=str(tmp_path / "taken" / "messages"))
    with pytest.raises(Exception, match="taken"):
        jobs.parse_job(source, str(tmp_path / "out"), str(tmp_path / "checkpoint"), sink, trigger=trigger).awaitTermination()
    assert not spark.streams.active
