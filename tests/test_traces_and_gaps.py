"""Log events, stack traces and missing offsets against plain-Python versions."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from logweave.operators import deliveries, traces
from logweave.sources.tables import LOG_FILE_LINE_DDL

T0 = dt.datetime(2026, 3, 2)


def random_lines(seed):
    """Invented file lines with traces, empty lines, an older version and copies."""
    rng, rows = random.Random(seed), []
    for host in ("a", "b"):
        for path in ("/x", "/y y"):
            for version in range(rng.choice([1, 2])):
                for n in range(1, rng.randint(20, 60)):
                    line = rng.choice(["\tat f(A:1)", "\tat f(B:2)", "\tat g", "\tat  h (x)\r", "", "\r\r", "message\r", "other\ttext", "\tno frame"])
                    rows += [(host, path, T0 + dt.timedelta(hours=version), n, line)] * rng.choice([1, 1, 2])
    return rows


def plain_events(rows):
    newest = {}
    for host, path, mtime, _, _ in rows:
        newest[host, path] = max(mtime, newest.get((host, path), mtime))
    events = defaultdict(list)
    for host, path, mtime, n, line in sorted(set(rows), key=lambda r: (r[:2], r[3])):
        text = line.rstrip("\r")
        if mtime != newest[host, path] or not text:
            continue
        file = events[host, path]
        if text.startswith("\tat ") and file:
            file[-1].append((n, text))
        else:
            file.append([(n, text)])
    return {
        (*file, e[0][0], e[-1][0], sum(t.startswith("\tat ") for _, t in e), "\n".join(t for _, t in e))
        for file, found in events.items()
        for e in found
    }


@pytest.mark.parametrize("slice_lines", [1, 3, 7, 100_000])
def test_events_are_whole_wherever_slices_end(spark, slice_lines):
    rows = random_lines(slice_lines)
    frame = spark.createDataFrame(rows, LOG_FILE_LINE_DDL)
    found = traces.assemble_events(frame, slice_lines).collect()
    assert Counter(map(tuple, found)) == Counter(plain_events(rows))


def test_hotspots_count_each_function_once_per_trace(spark):
    rows = random_lines(9)
    events = [e for e in plain_events(rows) if e[4]]
    seen, first, hosts = Counter(), Counter(), defaultdict(set)
    for host, *_, text in events:
        functions = [line[4:].split("(")[0] for line in text.split("\n") if line.startswith("\tat ")]
        seen.update(set(functions))
        first[functions[0]] += 1
        for function in functions:
            hosts[function].add(host)
    found = traces.trace_hotspots(traces.assemble_events(spark.createDataFrame(rows, LOG_FILE_LINE_DDL))).collect()
    assert {tuple(r) for r in found} == {(f, seen[f], first[f], len(hosts[f])) for f in seen}
    assert sum(r["first_frames"] for r in found) == len(events)


@pytest.mark.parametrize("span", [1, 4, 10, 1_000_000])
def test_gaps_and_present_offsets_cover_each_partition(spark, span):
    rng, rows, expected = random.Random(span), [], set()
    for topic, partition in (("a", 0), ("a", 1), ("b", 0)):
        offsets = sorted(rng.sample(range(60), 25))
        rows += [(topic, partition, o, T0 + dt.timedelta(seconds=o)) for o in offsets + offsets[:3] + offsets[-1:]]
        expected |= {
            (topic, partition, a + 1, b - 1, b - a - 1, T0 + dt.timedelta(seconds=a), T0 + dt.timedelta(seconds=b))
            for a, b in zip(offsets, offsets[1:])
            if b - a > 1
        }
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, ("lone", 0, 5, T0)], "topic string, partition int, offset long, timestamp timestamp")
    found = [tuple(r) for r in deliveries.delivery_gaps(frame, span).collect()]
    assert len(found) == len(expected) and set(found) == expected
