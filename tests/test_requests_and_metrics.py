"""Request decoding, validation, routes and the windowed metrics on hand-built events."""

import datetime as dt
import json

from pyspark.sql import functions as F

from logweave.functions import requests as R
from logweave.operators import metrics as M
from logweave.operators import requests as RQ
from tests.helpers import records


def _msg(**fields) -> str:
    return json.dumps(fields)


def test_decode_keeps_fields_and_nulls_bad_payloads(spark):
    # made-up payloads for the test, several deliberately malformed
    values = [
        _msg(timestamp="2026-03-02T00:10:41.720Z", service="api", endpoint="/a", category="INFO",
             response_time=12.5, trace_id="x"),
        '{"service":"api","response_time":"slow"}',
        '{bad',
        '{"service":"a"} trailing',
        '[{"service":"a"}]',
        '  {"service": 5, "endpoint": {"k": 1}, "response_time": 7}\n',
        '{"service":"api","response_time":true}',
        None,
        '{"Service":"api","timestamp":"junk"}',
    ]
    rows = RQ.decode_requests(records(spark, values, topic="parsed-logs")).collect()
    assert rows[0]["service"] == "api" and rows[0]["response_time"] == 12.5
    assert rows[0]["event_time"] == dt.datetime(2026, 3, 2, 0, 10, 41, 720000)
    assert rows[1]["service"] == "api" and rows[1]["response_time"] is None
    for r in rows[2:5] + rows[7:8]:
        assert all(r[f] is None for f in R.REQUEST_FIELDS)
    assert rows[5]["service"] == "5" and json.loads(rows[5]["endpoint"]) == {"k": 1}
    assert rows[5]["response_time"] == 7.0
    assert rows[6]["response_time"] is None
    assert rows[8]["service"] is None and rows[8]["event_time"] is None


def test_event_time_formats(spark):
    cases = {
        "2026-03-02 00:09:36": dt.datetime(2026, 3, 2, 0, 9, 36),
        "2026-03-02T00:09:36+01:00": dt.datetime(2026, 3, 1, 23, 9, 36),
        "2026-03-02T00:09:36.5-00:30": dt.datetime(2026, 3, 2, 0, 39, 36, 500000),
        "1772409600000": None,
        "n/a": None,
        "": None,
        " 2026-03-02 00:09:36": None,
        "2026-13-02 00:09:36": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts string")
    got = dict(df.select("ts", R.parse_event_time(F.col("ts"))).collect())
    assert got == cases


def test_validation_reasons(spark):
    good = dict(timestamp="2026-03-02 00:00:01", service="api", endpoint="/a", category="INFO",
                response_time=1.0)
    # made-up messages for the test, each broken in one way
    values = [
        _msg(**good),
        "nope",
        _msg(**{**good, "timestamp": None}),
        _msg(**{**good, "timestamp": "junk"}),
        _msg(**{**good, "service": ""}),
        _msg(**{**good, "endpoint": None}),
        _msg(**{**good, "category": "info"}),
        _msg(**{**good, "response_time": -1}),
        _msg(**{**good, "response_time": "1"}),
    ]
    got = [r["reason"] for r in RQ.validate_requests(records(spark, values)).orderBy("offset").collect()]
    assert got == [None, "not_json", "no_time", "bad_time", "no_service", "no_endpoint",
                   "bad_category", "bad_response_time", "bad_response_time"]


def test_route_normalisation_is_idempotent(spark):
    cases = {
        "/api/v1/alerts/351523923": "/api/v1/alerts/{id}",
        "/api/v1/exports/search?page=40": "/api/v1/exports/search",
        "/api/v2/webhooks/": "/api/v2/webhooks",
        "/": "/",
        "/?x=1": "/",
        "/a/12b/7/": "/a/12b/{id}",
        "/API/V1/Ids/12": "/API/V1/Ids/{id}",
        "/files/résumé_138": "/files/résumé_138",
        "12/x": "{id}/x",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    route = R.normalize_route(F.col("e"))
    got = dict(df.select("e", route).collect())
    assert got == cases
    again = df.select(route.alias("r")).select("r", R.normalize_route(F.col("r")).alias("rr"))
    assert all(r["r"] == r["rr"] for r in again.collect())


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "event_time timestamp, service string, endpoint string, category string, response_time double"
    )


def test_metric_edges(spark):
    t = dt.datetime(2026, 3, 2, 0, 0)
    rows = [
        (t + dt.timedelta(seconds=10), "api", "/a", "CRITICAL", 100.0),
        (t + dt.timedelta(seconds=59), "api", "/a", "ERROR", None),
        (t + dt.timedelta(seconds=60), "api", "/b", "critical", 30.0),
        (t + dt.timedelta(seconds=5), None, None, "ERROR", None),
        (None, "api", "/a", "CRITICAL", 1.0),
    ]
    out = {
        (r["metric_type"], r["window_start"], r["service"], r["endpoint"]): r
        for r in M.metrics_all(_events(spark, rows)).collect()
    }
    assert out[("errors_per_minute", t, "api", None)]["errors"] == 1
    assert out[("requests_per_service", t, "api", None)]["requests"] == 2
    assert out[("avg_response_time", t, "api", None)]["avg_response_time"] == 100.0
    later = t + dt.timedelta(minutes=1)
    assert out[("errors_per_minute", later, "api", None)]["errors"] == 0
    assert out[("avg_response_time", t, None, None)]["avg_response_time"] is None
    assert out[("requests_per_service", t, None, None)]["requests"] == 1
    assert out[("top_endpoints", t, None, "/a")]["hits"] == 2
    assert out[("top_endpoints", t, None, None)]["hits"] == 1
    assert out[("top_endpoints", t, None, "/a")]["date"] == "2026-03-02"
    assert len(out) == 3 * 3 + 3


def test_top_k_breaks_ties_by_endpoint_with_null_last(spark):
    t = dt.datetime(2026, 3, 2, 0, 0)
    rows = [(t, "s", e, "INFO", 1.0) for e in ["/b", "/a", None, "/c", "/c"]]
    top = M.top_k_endpoints(M.endpoint_hits(_events(spark, rows)), 3).orderBy("rank").collect()
    assert [(r["rank"], r["endpoint"], r["hits"]) for r in top] == [(1, "/c", 2), (2, "/a", 1), (3, "/b", 1)]


def test_daily_mean_is_not_a_mean_of_means(spark):
    t = dt.datetime(2026, 3, 2, 0, 0)
    rows = [(t, "s", "/a", "INFO", 10.0), (t, "s", "/a", "INFO", 20.0),
            (t + dt.timedelta(hours=1), "s", "/a", "INFO", 90.0)]
    daily = M.metrics_all(_events(spark, rows), window="1 day")
    mean = daily.where("metric_type = 'avg_response_time'").first()["avg_response_time"]
    assert mean == 40.0


def test_sliding_windows_count_each_event_five_times(spark):
    t = dt.datetime(2026, 3, 2, 0, 0, 30)
    rows = [(t, "s", "/a", "CRITICAL", 1.0), (t + dt.timedelta(minutes=2), "s", "/a", "INFO", 1.0)]
    out = M.sliding_rates(_events(spark, rows)).collect()
    assert sum(r["requests"] for r in out) == 10
    by_start = {r["window_start"]: r for r in out}
    first = by_start[dt.datetime(2026, 3, 2, 0, 0)]
    assert (first["requests"], first["errors"], first["error_rate"]) == (2, 1, 0.5)
    assert first["window_end"] == dt.datetime(2026, 3, 2, 0, 5)
