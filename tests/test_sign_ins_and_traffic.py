"""Takeovers, pseudonyms, forecasts and incident log changes."""

import datetime as dt
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from logweave.operators import forecast, incidents, pseudonyms, takeovers
from tests.helpers import log_line, records


def auth_line(second, kind, user, address, salt=0):
    """An invented sign-in or failed check; ``salt`` tells equal events apart."""
    at = dt.datetime(2026, 3, 3, 4) + dt.timedelta(seconds=second)
    content = f"user {user} signed in from {address}" if kind else f"password check failed for {user} from {address}"
    return log_line(day=str(at.day), time=f"{at:%H:%M:%S}", content=content, code="E301" if kind else "E302", line_id=str(salt))


def test_takeovers_equal_a_search_of_all_pairs(spark):
    rng = random.Random(8)
    events = {
        (rng.randrange(0, 9000, 100), rng.random() < 0.2, rng.choice(["ann", "bo b", "", "c"]), rng.choice(["10.0.0.1", "10.0.0.1", "h2"]), i % 2)
        for i in range(900)
    }
    lines = [auth_line(*e) for e in events]
    expected = set()
    for second, kind, user, address, _ in events:
        before = [e for e in events if not e[1] and e[3] == address and second - 600 <= e[0] < second]
        if kind and len(before) >= 5:
            at = dt.datetime(2026, 3, 3, 4) + dt.timedelta(seconds=second)
            expected.add((user, address, at, len(before), len({e[2] for e in before}), sum(e[2] == user for e in before)))
    found = takeovers.account_takeovers(records(spark, lines + lines[:200]), 2026)
    found = found.select("user", "address", "signed_in_at", "failures", "users_tried", "own_failures").collect()
    assert len(expected) > 50 and len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_pseudonyms_are_stable_and_keep_the_rest(spark):
    lines = [
        auth_line(1, 1, "ann", "10.0.0.1"), auth_line(2, 0, "ann", "10.0.0.1"), auth_line(3, 0, "10.0.0.1", "h2"),
        "peer 10.0.0.1 closed the connection", "user  signed in from <*>", "user <*> signed in from é9\nuser b c signed in from x\tend",
        "user a\tsigned in from b", "nothing personal", "", None,
    ]
    key = b"made up for this test"
    frame = pseudonyms.pseudonymize_lines(records(spark, lines), key)
    plan = frame._jdf.queryExecution().toString()
    out = [r["line"] for r in frame.orderBy("offset").collect()]
    user = re.search(r"user (\S+) signed", out[0])[1]
    address = re.search(r"from (\S+)", out[0])[1]
    assert f"failed for {user} from {address}" in out[1] and out[3] == f"peer {address} closed the connection"
    third = re.search(r"failed for (\S+) from (\S+)", out[2])
    assert len({user, address, third[1], third[2]}) == 4
    assert out[4] == lines[4] and out[6:] == lines[6:]
    assert re.fullmatch(r"user <\*> signed in from address-\S+\nuser user-\S+ signed in from address-\S+\tend", out[5])
    assert not any(secret in text for text in [plan, *filter(None, out)] for secret in (key.decode(), "ann"))
    again = pseudonyms.pseudonymize_lines(records(spark, lines[:1]), b"another key").first()["line"]
    assert user not in again


def test_forecast_beats_last_week_and_learns_only_from_the_past(spark):
    rng, start = random.Random(1), dt.datetime(2026, 3, 2)
    rows = [
        (service, start + dt.timedelta(hours=h, minutes=1))
        for service, size in (("big", 8), ("small", 1), (None, 1))
        for h in range(28 * 24)
        for _ in range(int(rng.expovariate(1 / (size * (0.2 if h % 24 < 8 else 1.0)))))
    ]
    events = spark.createDataFrame(rows, "service string, event_time timestamp")
    span = ("2026-03-02", "2026-03-23", 7)
    got = {(r["service"], r["hour_start"]): r for r in forecast.traffic_forecast(events, *span).collect()}
    actual = Counter((s, t.replace(minute=0)) for s, t in rows)
    hours = [start + dt.timedelta(hours=h) for h in range(21 * 24, 28 * 24)]
    assert set(got) == {(s, h) for s in ("big", "small") for h in hours}
    assert all(r["requests"] == actual[k] and r["forecast"] >= 0 for k, r in got.items())
    naive = sum((actual[s, h - dt.timedelta(days=7)] - actual[s, h]) ** 2 for s, h in got)
    assert sum((r["forecast"] - r["requests"]) ** 2 for r in got.values()) < 0.65 * naive
    past = forecast.traffic_forecast(events.where(F.col("event_time") < "2026-03-23"), *span).collect()
    assert {(r["service"], r["hour_start"]): round(r["forecast"], 9) for r in past} == {k: round(r["forecast"], 9) for k, r in got.items()}


def test_log_changes_equal_a_search_of_all_pairs(spark):
    rng, start = random.Random(4), dt.datetime(2026, 3, 2)

    def hour(h):
        return start + dt.timedelta(hours=h)

    register = [(1, "a", hour(30), hour(33)), (2, "a", hour(32), None), (3, "b", hour(40), hour(40)), (4, None, hour(1), hour(90)), (5, "c", hour(2), hour(3))]
    lines = [(rng.choice("ab"), rng.choice(["E1", "E2", "", None]), start + dt.timedelta(minutes=rng.randrange(0, 4000, 30))) for _ in range(500)]
    expected = {}
    for incident, service, opened, resolved in register:
        mine = [(e, t) for s, e, t in lines if s == service]
        during = Counter(e for e, t in mine if opened <= t and (resolved is None or t < resolved))
        before = Counter(e for e, t in mine if opened - dt.timedelta(days=1) <= t < opened)
        for e in during.keys() | before.keys():
            shares = [c[e] / c.total() if c.total() else None for c in (during, before)]
            lift = shares[0] / shares[1] if shares[0] is not None and shares[1] else None
            expected[incident, e] = (service, during[e], before[e], *shares, lift)
    found = incidents.incident_log_changes(
        spark.createDataFrame(register, "incident_id long, service string, opened_at timestamp, resolved_at timestamp"),
        spark.createDataFrame(lines, "component string, event_id string, event_time timestamp"),
    ).collect()
    assert len(found) == len(expected)
    for r in found:
        got = [r[c] for c in ("service", "lines_during", "lines_before", "share_during", "share_before", "lift")]
        wanted = expected[r["incident_id"], r["event_id"]]
        assert all(a == b or abs(a - b) < 1e-9 for a, b in zip(got, wanted, strict=True))
