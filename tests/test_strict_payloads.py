"""Payload decoding and means on values at the edges."""

import math

from pyspark.sql import functions as F

from logweave.operators.metrics import avg_response_time, metrics_all
from logweave.operators.requests import decode_requests
from tests.helpers import T0, records

GOOD = '{"timestamp": "2026-03-02T00:00:00Z", "service": "api", "endpoint": "/a", "category": "INFO", "response_time": 5}'


def test_only_one_complete_json_object_is_an_event(spark):
    bad = [GOOD + GOOD, GOOD + " junk}", GOOD + "}", GOOD.replace('"', "'"), GOOD.replace("5}", "NaN}"),
           "[" + GOOD + "]", GOOD + "]", GOOD + "] junk", GOOD + ",{}", GOOD + ",", "", "7", "null", GOOD + "," + GOOD, None]
    rows = decode_requests(records(spark, [GOOD, f" {GOOD}\n", *bad]), keep=("offset",)).orderBy("offset").collect()
    assert [r["service"] for r in rows] == ["api", "api"] + [None] * len(bad)
    assert [r["response_time"] for r in rows[:2]] == [5.0, 5.0]
    assert all(r["response_time"] is None and r["event_time"] is None for r in rows[2:])


def test_only_json_numbers_are_response_times(spark):
    values = {"1e7": 1e7, "-3": -3.0, "0.25": 0.25, '"12"': None, "true": None, "null": None, "12345678901234567890123": 12345678901234567890123.0}
    rows = decode_requests(records(spark, [GOOD.replace("5}", v + "}") for v in values]), keep=("offset",))
    got = [r["response_time"] for r in rows.orderBy("offset").collect()]
    assert got == list(values.values())


def test_payload_is_parsed_once(spark):
    events = decode_requests(records(spark, [GOOD])).where("event_time IS NOT NULL AND service IS NOT NULL")
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("from_json") + plan.lower().count("jsontostructs") == 1


def test_means_take_values_as_given(spark):
    cases = {"large": [1e16, 2.0], "tiny": [1e-7], "many": [9.9e14] * 10_000, "none": [None]}
    rows = [(T0, s, "/a", "INFO", v) for s, values in cases.items() for v in values]
    events = spark.createDataFrame(rows, "event_time timestamp, service string, endpoint string, category string, response_time double")
    want = {s: sum(v) / len(v) if v[0] is not None else None for s, v in cases.items()}
    combined = metrics_all(events).where(F.col("metric_type") == "avg_response_time")
    for df in (avg_response_time(events), combined):
        got = {r["service"]: r["avg_response_time"] for r in df.collect()}
        assert got.keys() == want.keys()
        assert all(got[s] is None if w is None else math.isclose(got[s], w, rel_tol=1e-12) for s, w in want.items())
