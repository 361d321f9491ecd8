"""Property checks: column functions agree with plain-Python statements of the
same rules on generated text, including odd characters."""

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions import logline as L
from logweave.functions import requests as R

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

code_text = st.one_of(
    st.integers(-1000, 100_000).map(str),
    st.sampled_from(["E304", "404.5", "99999999999", "", " 503 ", "+200", "\t404\r", "2 00", "５００"]),
    st.text(alphabet="0123456789+- \tE.", max_size=6),
)


def py_severity(code):
    if code is None:
        return "UNKNOWN"
    s = code.strip("".join(chr(c) for c in range(0x21)))
    if not re.fullmatch(r"[+-]?[0-9]+", s, re.ASCII) or not -(2**31) <= int(s) < 2**31:
        return "UNKNOWN"
    v = int(s)
    return next((label for label, lo, hi in L.SEVERITY_BANDS if lo <= v <= hi), "UNKNOWN")


@SETTINGS
@given(st.lists(st.one_of(st.none(), code_text), min_size=1, max_size=60))
def test_severity_matches_the_rule(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(L.severity(F.col("code"))).collect()]
    assert got == [py_severity(c) for c in codes]


month_text = st.one_of(st.sampled_from(MONTHS + ["Mar", "MAR", "March", "Foo", "", " mar"]), st.text(max_size=4))
day_text = st.one_of(st.integers(0, 40).map(str), st.sampled_from(["05", "007", " 3", "3 ", "+1", "٣"]))
time_text = st.one_of(
    st.tuples(st.integers(0, 30), st.integers(0, 70), st.integers(0, 70)).map(lambda t: f"{t[0]}:{t[1]}:{t[2]}"),
    st.sampled_from(["01:02:03.5", "1:2", "24:00:00", "00:00:00", "23:59:59", "1:2:3\r", "ab:cd:ef"]),
)


def py_event_time(month, day, clock, year):
    if month is None or day is None or clock is None:
        return None
    if not re.fullmatch(r"[0-9]{1,2}", day, re.ASCII):
        return None
    if not re.fullmatch(r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", clock, re.ASCII):
        return None
    if month.lower() not in MONTHS:
        return None
    h, m, s = (int(x) for x in clock.split(":"))
    mo, d = MONTHS.index(month.lower()) + 1, int(day)
    if h > 23 or m > 59 or s > 59 or not 1 <= d <= calendar.monthrange(year, mo)[1]:
        return None
    return dt.datetime(year, mo, d, h, m, s)


@SETTINGS
@given(st.lists(st.tuples(month_text, day_text, time_text), min_size=1, max_size=60), st.sampled_from([2024, 2026]))
def test_event_time_matches_the_rule(spark, parts, year):
    df = spark.createDataFrame(parts, "m string, d string, t string")
    got = [r[0] for r in df.select(L.event_time(F.col("m"), F.col("d"), F.col("t"), year)).collect()]
    assert got == [py_event_time(m, d, t, year) for m, d, t in parts]


segment = st.one_of(st.integers(0, 10**9).map(str), st.text(alphabet="abcXYZ_-.é0123456789", min_size=1, max_size=6))
endpoint = st.builds(
    lambda segs, query, slash: "/" + "/".join(segs) + ("/" if slash else "") + (f"?{query}" if query else ""),
    st.lists(segment, max_size=4),
    st.one_of(st.none(), st.text(alphabet="a=&1/", max_size=6)),
    st.booleans(),
)


def py_route(e):
    if e is None:
        return None
    e = e.split("?", 1)[0]
    e = "/".join("{id}" if re.fullmatch(r"[0-9]+", s, re.ASCII) else s for s in e.split("/"))
    return e[:-1] if e != "/" and e.endswith("/") else e


@SETTINGS
@given(st.lists(st.one_of(st.none(), endpoint), min_size=1, max_size=60))
def test_routes_match_the_rule_and_are_stable(spark, endpoints):
    df = spark.createDataFrame([(e,) for e in endpoints], "e string")
    rows = df.select(R.normalize_route(F.col("e")).alias("r")).select(
        "r", R.normalize_route(F.col("r")).alias("rr")
    ).collect()
    assert [r["r"] for r in rows] == [py_route(e) for e in endpoints]
    assert all(r["r"] == r["rr"] for r in rows)


@SETTINGS
@given(st.lists(st.lists(st.text(alphabet="ab \r\né\x00", max_size=4), min_size=1, max_size=10),
                min_size=1, max_size=40))
def test_short_lines_round_trip_through_the_split(spark, pieces):
    lines = ["\t".join(p) for p in pieces]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    rows = df.select(*L.tab_fields(F.col("line"))).collect()
    for line, row in zip(lines, rows):
        assert "\t".join(v for v in row if v is not None) == line
