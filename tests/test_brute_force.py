"""Per-record jobs against plain-Python versions over the sf0.01 log records.

Records whose payload is not valid UTF-8 are skipped: their decoding is left
open. Everything else must agree row for row, in multiset terms.
"""

import calendar
import datetime as dt
import re
from collections import Counter

import pytest

from logweave.plans import batch as B

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _records(spark, base):
    rows = spark.read.parquet(f"{base}/log_records.parquet").collect()
    out = []
    for r in rows:
        if r["value"] is None:
            out.append((r, None))
            continue
        try:
            out.append((r, bytes(r["value"]).decode("utf-8")))
        except UnicodeDecodeError:
            continue
    return out


def _event_time(month, day, clock, year):
    if month is None or day is None or clock is None:
        return None
    if not re.fullmatch(r"[0-9]{1,2}", day) or not re.fullmatch(r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", clock):
        return None
    if month.lower() not in MONTHS:
        return None
    h, m, s = (int(x) for x in clock.split(":"))
    mo = MONTHS.index(month.lower()) + 1
    d = int(day)
    if h > 23 or m > 59 or s > 59 or d < 1 or d > calendar.monthrange(year, mo)[1]:
        return None
    return dt.datetime(year, mo, d, h, m, s)


def _severity(code):
    if code is None:
        return "UNKNOWN"
    stripped = code.strip("".join(chr(c) for c in range(0x21)))
    if not re.fullmatch(r"[+-]?[0-9]+", stripped):
        return "UNKNOWN"
    v = int(stripped)
    if not -(2**31) <= v < 2**31:
        return "UNKNOWN"
    for label, lo, hi in (("INFO", 200, 299), ("WARN", 300, 399), ("ERROR", 400, 499), ("CRITICAL", 500, 599)):
        if lo <= v <= hi:
            return label
    return "UNKNOWN"


def _fields(line):
    if line is None:
        return [None] * 10
    parts = line.split("\t")
    return [parts[i] if i < len(parts) else None for i in range(10)]


@pytest.fixture(scope="module")
def recs(spark, sf_small):
    return _records(spark, sf_small)


def test_split_severity_and_times(spark, sf_small, recs):
    want_fields = Counter(tuple(_fields(line)) + (_severity(_fields(line)[8]),) for _, line in recs)
    got = Counter(tuple(r) for r in B.classify_severity(spark, sf_small).collect())
    assert want_fields - got == Counter()
    want_times = Counter(
        (f[1], f[2], f[3], _event_time(f[1], f[2], f[3], 2026)) for f in (_fields(line) for _, line in recs)
    )
    got_times = Counter(tuple(r) for r in B.assemble_timestamp(spark, sf_small).collect())
    assert want_times - got_times == Counter()


EXTRACT = {
    "day": (r"(\d{1,2})\t", 1),
    "month": (r"\t(\w+)\t", 1),
    "year": (r"\t(\d+)\t", 1),
    "level": (r"\t(INFO|DEBUG|WARN|ERROR|TRACE)\t", 1),
    "service": (r"(INFO|DEBUG|WARN|ERROR|TRACE)\t(\w+)", 2),
}


def test_independent_extraction(spark, sf_small, recs):
    want = Counter()
    for r, line in recs:
        vals = []
        for name in ("day", "month", "year", "level", "service"):
            if line is None:
                vals.append(None)
                continue
            pattern, group = EXTRACT[name]
            m = re.search(pattern, line, re.ASCII)
            vals.append(m.group(group) if m else "")
        want[(r["partition"], r["offset"], *vals, line)] += 1
    got = Counter(
        (x["partition"], x["offset"], x["day"], x["month"], x["year"], x["level"], x["service"], x["raw_message"])
        for x in B.extract_fields(spark, sf_small).collect()
    )
    assert want - got == Counter()


SYSLOG = re.compile(r"^(\w+)\s+(\w+)\s+(\d+)\s+(\d+:\d+:\d+)\s+(\w+)\s+([\w()]+)\s+(\d+)\s+(.*)")


def test_syslog_lines(spark, sf_small, recs):
    want = Counter()
    for _, line in recs:
        m = SYSLOG.match(line) if line is not None else None
        if not m:
            continue
        pid = int(m.group(7))
        want[(_event_time(m.group(2), m.group(3), m.group(4), 2026), m.group(5), m.group(6),
              pid if pid < 2**31 else None, m.group(8).strip())] += 1
    got = Counter(tuple(r) for r in B.parse_syslog(spark, sf_small).collect())
    assert got == want


def test_nearest_year(spark, sf_small, recs):
    want = Counter()
    for r, line in recs:
        f = _fields(line)
        arrival = r["timestamp"]
        cands = []
        for y in (arrival.year - 1, arrival.year, arrival.year + 1):
            t = _event_time(f[1], f[2], f[3], y)
            if t is not None:
                cands.append((abs((t - arrival).total_seconds()), t, y))
        best = min(cands) if cands else (None, None, None)
        want[(r["partition"], r["offset"], f[1], f[2], f[3], best[2], best[1])] += 1
    got = Counter(
        (x["partition"], x["offset"], x["month"], x["date"], x["time"], x["event_year"], x["event_time"])
        for x in B.infer_event_year(spark, sf_small).collect()
    )
    assert want - got == Counter()


REQUEST = re.compile(r"request ([A-Z]+) ([^ ]+) took ([0-9]+) ms")


def test_log_lines_as_request_events(spark, sf_small, recs):
    want = Counter()
    for _, line in recs:
        f = _fields(line)
        t = _event_time(f[1], f[2], f[3], 2026)
        m = REQUEST.fullmatch(f[7]) if f[7] is not None else None
        want[(t.strftime("%Y-%m-%d %H:%M:%S") if t else None, f[5], m.group(2) if m else None,
              _severity(f[8]), float(m.group(3)) if m else None, t)] += 1
    got = Counter(tuple(r) for r in B.logs_to_metrics(spark, sf_small).collect())
    assert want - got == Counter()


def test_layouts_per_arrival_day(spark, sf_small, recs):
    want = Counter()
    for r, line in recs:
        parts = line.split("\t") if line is not None else None
        if line is None:
            layout = "null"
        elif len(parts) >= 10:
            layout = "ten_field"
        elif len(parts) == 6 and re.fullmatch(r"[0-9]{1,2}", parts[0]) and re.fullmatch(r"[0-9]{4}", parts[2]):
            layout = "six_field"
        elif SYSLOG.match(line):
            layout = "syslog"
        elif len(parts) >= 2:
            layout = "partial"
        else:
            layout = "other"
        want[(r["timestamp"].date(), layout)] += 1
    got = {(x["arrival_date"], x["layout"]): x["records"] for x in B.parse_quality_report(spark, sf_small).collect()}
    for k, n in want.items():
        assert got[k] >= n  # records with undecodable payloads add to the Spark side only
    total = spark.read.parquet(f"{sf_small}/log_records.parquet").count()
    assert sum(got.values()) - sum(want.values()) == total - len(recs)


def test_learned_templates_agree_with_the_template_field(spark, sf_small):
    mined = B.template_mining(spark, sf_small)
    given = spark.read.parquet(f"{sf_small}/log_records.parquet").selectExpr(
        "partition", "offset", "get(split(CAST(value AS STRING), '\\t'), 9) AS given"
    ).dropDuplicates(["partition", "offset"])
    pairs = Counter(
        (r["template"], r["given"])
        for r in mined.dropDuplicates(["partition", "offset"]).join(given, ["partition", "offset"])
        .where("given IS NOT NULL").collect()
    )
    by_learned, by_given = Counter(), Counter()
    for (learned, g), n in pairs.items():
        by_learned[learned] = max(by_learned[learned], n)
        by_given[g] = max(by_given[g], n)
    total = sum(pairs.values())
    assert sum(by_learned.values()) / total >= 0.95  # purity
    assert sum(by_given.values()) / total >= 0.95  # completeness
