"""Edge cases of raw log parsing: splitting, severity, times, syslog and six-field lines."""

import datetime as dt

from pyspark.sql import functions as F

from logweave.functions import logline as L
from logweave.operators import logs as LG
from tests.helpers import log_line, records, tab


def test_split_keeps_empty_pieces_and_ignores_extras(spark):
    # made-up lines for the test, most of them deliberately incomplete
    lines = ["7\tMar\t3", "7\t\t3", tab(*[str(i) for i in range(11)]), "", None]
    rows = LG.parse_delimited(records(spark, lines)).collect()
    assert [rows[0][i] for i in range(3)] == ["7", "Mar", "3"]
    assert all(rows[0][i] is None for i in range(3, 10))
    assert rows[1]["month"] == ""
    assert rows[2]["template"] == "9"
    assert rows[3]["line_id"] == "" and all(rows[3][i] is None for i in range(1, 10))
    assert all(rows[4][i] is None for i in range(10))
    assert len({r["processed_at"] for r in rows}) == 1


def test_split_round_trips_short_lines(spark):
    lines = ["a\tb\t\tc", "x", "1\t2\t3\t4\t5\t6\t7\t8\t9\t10"]
    rows = LG.parse_delimited(records(spark, lines)).collect()
    for line, row in zip(lines, rows):
        assert "\t".join(v for v in list(row)[:10] if v is not None) == line


def test_severity_bands(spark):
    codes = ["200", "299", "300", "399", "400", "499", "500", "599", " 404 ", "+503",
             "199", "600", "E16", "404.5", "99999999999", "", None, "0404", "-500", "5 03"]
    want = ["INFO", "INFO", "WARN", "WARN", "ERROR", "ERROR", "CRITICAL", "CRITICAL", "ERROR",
            "CRITICAL", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN",
            "UNKNOWN", "ERROR", "UNKNOWN", "UNKNOWN"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(L.severity(F.col("code"))).collect()]
    assert got == want


def test_event_time_is_strict(spark):
    cases = [
        (("Feb", "29", "01:02:03"), 2024, dt.datetime(2024, 2, 29, 1, 2, 3)),
        (("Feb", "29", "01:02:03"), 2026, None),
        (("jan", "05", "1:2:3"), 2025, dt.datetime(2025, 1, 5, 1, 2, 3)),
        (("MAR", "3", "23:59:59"), 2026, dt.datetime(2026, 3, 3, 23, 59, 59)),
        (("Foo", "3", "01:02:03"), 2026, None),
        (("January", "3", "01:02:03"), 2026, None),
        (("Mar", "3", "25:00:00"), 2026, None),
        (("Mar", "3", "24:00:00"), 2026, None),
        (("Mar", "3", "01:60:00"), 2026, None),
        (("Mar", " 3", "01:02:03"), 2026, None),
        (("Mar", "3", "01:02:03.5"), 2026, None),
        (("Mar", "+3", "01:02:03"), 2026, None),
        (("Mar", "3", "01:02:03\r"), 2026, None),
        ((None, "3", "01:02:03"), 2026, None),
        (("Mar", "123", "01:02:03"), 2026, None),
    ]
    for (m, d, t), year, want in cases:
        df = spark.createDataFrame([(m, d, t)], "m string, d string, t string")
        got = df.select(L.event_time(F.col("m"), F.col("d"), F.col("t"), year)).first()[0]
        assert got == want, (m, d, t, year)


def test_syslog_lines(spark):
    # made-up syslog lines for the test; the variants are deliberately malformed
    ok = "9 Mar 3 04:05:06 INFO su(pam_unix) 77 opened"
    lines = [
        ok,
        ok.replace("su(pam_unix)", "my-svc"),
        ok.replace(" 77 ", " x "),
        " " + ok,
        log_line(content="request GET /a took 5 ms", code="200", template="t"),
        "1 Mar 3 04:05:06 INFO api 99999999999 big pid  ",
    ]
    rows = LG.parse_syslog(records(spark, lines), 2026).collect()
    assert len(rows) == 3
    first = rows[0]
    assert (first["service"], first["pid"], first["message"]) == ("su(pam_unix)", 77, "opened")
    assert first["timestamp"] == dt.datetime(2026, 3, 3, 4, 5, 6)
    assert rows[1]["message"] == "request GET /a took 5 ms\t200\tt"
    assert rows[2]["pid"] is None and rows[2]["message"] == "big pid"


def test_extract_fields_and_filter(spark):
    lines = [tab("14", "Mar", "2024", "WARN", "api", "slow"), "123\tMar\t3\tx", "plain", None,
             tab("14", "Mar", "2024", "warn", "api", "slow")]
    rows = LG.extract_fields(records(spark, lines)).collect()
    assert (rows[0]["day"], rows[0]["month"], rows[0]["year"], rows[0]["level"], rows[0]["service"]) == (
        "14", "Mar", "2024", "WARN", "api")
    assert (rows[1]["day"], rows[1]["year"]) == ("23", "3")
    assert rows[2]["level"] == "" and rows[2]["raw_message"] == "plain"
    assert rows[3]["day"] is None and rows[3]["raw_message"] is None
    kept = LG.filter_parsed(LG.extract_fields(records(spark, lines))).collect()
    assert [r["offset"] for r in kept] == [0]


def test_six_field_lines(spark):
    lines = [tab("14", "mar", "2026", "WARN", "api", "slow"), tab("29", "Feb", "2026", "INFO", "a", "m"),
             tab("123", "Mar", "2026", "INFO", "a", "m"), tab("1", "Mar", "2026", "INFO", "a", "m", "x")]
    rows = LG.parse_six_field_lines(records(spark, lines)).collect()
    assert len(rows) == 2
    assert rows[0]["event_date"] == dt.date(2026, 3, 14) and rows[0]["month"] == "mar"
    assert rows[1]["event_date"] is None and rows[1]["day"] == 29


def test_clean_and_rejected_partition_every_record(spark):
    # made-up records for the test, each failing one check
    lines = [log_line(), None, "1\tMar", log_line(line_id="x1"), log_line(pid="-5"),
             log_line(time="24:00:00"), log_line(line_id="99999999999999999999")]
    checked = LG.check_records(records(spark, lines), 2026)
    clean = LG.clean_logs(checked).collect()
    rejected = {r["offset"]: r["reason"] for r in LG.rejected_logs(checked).collect()}
    assert [r["offset"] for r in clean] == [0]
    assert clean[0]["line_id"] == 1 and clean[0]["pid"] == 77
    assert rejected == {1: "null_value", 2: "too_few_fields", 3: "bad_line_id", 4: "bad_pid",
                        5: "bad_time", 6: "bad_line_id"}


def test_infer_event_year_picks_nearest(spark):
    arrivals = [dt.datetime(2026, 1, 1, 0, 5), dt.datetime(2026, 12, 31, 23, 0), dt.datetime(2026, 3, 1)]
    lines = [log_line(month="Dec", day="31", time="23:59:00"), log_line(month="Jan", day="1", time="00:10:00"),
             log_line(month="Feb", day="29", time="00:00:00")]
    rows = LG.infer_event_year(records(spark, lines, arrivals)).collect()
    assert rows[0]["event_year"] == 2025 and rows[0]["event_time"] == dt.datetime(2025, 12, 31, 23, 59)
    assert rows[1]["event_year"] == 2027
    # 29 February exists in none of 2025, 2026 and 2027
    assert rows[2]["event_year"] is None and rows[2]["event_time"] is None


def test_logs_to_request_events(spark):
    lines = [log_line(content="request GET /a/1 took 12 ms", code="503"),
             log_line(content="request get /a took 12 ms", code="200"),
             log_line(content="request GET /a took 12 ms\n\tat x", code="200")]
    rows = LG.logs_to_request_events(records(spark, lines), 2026).collect()
    assert (rows[0]["endpoint"], rows[0]["response_time"], rows[0]["category"]) == ("/a/1", 12.0, "CRITICAL")
    assert rows[0]["timestamp"] == "2026-03-03 04:05:06"
    assert rows[1]["endpoint"] is None and rows[2]["response_time"] is None


def test_syslog_words_hold_letters_digits_and_underscores_only(spark):
    lines = [f"1 Mar 3 04:05:06 INFO {service} 77 up" for service in ("añ_9٣", "añ", "a‿b", "(pam)")]
    services = [r["service"] for r in LG.parse_syslog(records(spark, lines), 2026).collect()]
    assert services == ["añ_9٣", "(pam)"]
