"""Learned templates and template-count anomalies on hand-built lines."""

import datetime as dt
import random

from logweave.operators import templates as TP
from tests.helpers import log_line, records


def test_mined_templates_mark_variable_tokens(spark):
    rng = random.Random(1)
    # made-up log messages for the test
    lines = []
    for i in range(60):
        user = rng.choice(["ana", "bob", "cy", "dee", "eve"])
        lines.append(log_line(content=f"user {user} logged out", code="E1"))
        lines.append(log_line(content=f"disk sd{i % 7} is {rng.randint(1, 99)} percent full", code="E2"))
        lines.append(log_line(content=f"request {rng.choice(['GET', 'PUT', 'POST'])} /v{i}/x took {i} ms",
                              code="200"))
    lines.append("not a tab line at all")
    out = TP.assign_templates(records(spark, lines)).collect()
    assert len(out) == len(lines)
    templates = {r["template"] for r in out}
    assert "user <*> logged out" in templates
    assert "disk <*> is <*> percent full" in templates
    assert "request <*> <*> took <*> ms" in templates
    assert len({r["template_id"] for r in out}) == len(templates)


def test_count_vector_anomaly_flags_the_burst(spark):
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    rng = random.Random(4)
    for h in range(48):
        start = t0 + dt.timedelta(hours=h)
        rows.append((start, start + dt.timedelta(hours=1), "a", 10 + rng.randint(-2, 2)))
        rows.append((start, start + dt.timedelta(hours=1), "b", 5 + rng.randint(-1, 1)))
    burst = t0 + dt.timedelta(hours=30)
    rows = [(s, e, t, 80 if (s == burst and t == "a") else n) for s, e, t, n in rows]
    counts = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, template string, lines long")
    flagged = [r["window_start"] for r in TP.count_vector_anomalies(counts).where("anomalous").collect()]
    assert flagged == [burst]
