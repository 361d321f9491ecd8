"""Transforms of raw log records: decoding, splitting, classifying and typing.

Dates and hours are taken in the session time zone, which the jobs pin to UTC.

Each function maps a DataFrame to a DataFrame with built-in expressions only
(no Python UDFs), so the same code runs in batch jobs and streaming queries.
All but the deduplication and the quality report are per-record projections
and filters that need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import logline as L

def split_once(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records with their decoded ``line`` and its tab ``pieces``, split once.

    The split sits behind a one-row generator, so filters on values derived
    from the pieces are not pushed below it with the split copied into them.
    """
    line = L.decode_utf8(F.col("value"))
    both = F.struct(line.alias("line"), L.split_tabs(line).alias("pieces"))
    return records.select(*keep, F.inline(F.array(both)))


def _piece(i: int) -> Column:
    return F.get(F.col("pieces"), i)


def processing_stamp(processed_at: Column | None = None) -> Column:
    """Processing time: one value per query (batch) or per micro-batch (stream)."""
    return (processed_at if processed_at is not None else F.current_timestamp()).alias(
        "processed_at"
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Topic records as text lines with their position and arrival time."""
    return records.select(
        F.col("timestamp").alias("kafka_timestamp"),
        "partition",
        "offset",
        L.decode_utf8(F.col("value")).alias("line"),
    )


def parse_delimited(records: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """The ten tab-separated fields of every record plus the processing time.

    No row is dropped: missing pieces are NULL, empty pieces stay "".
    """
    line = L.decode_utf8(F.col("value"))
    return records.select(*L.tab_fields(line), processing_stamp(processed_at))


def classify(parsed: DataFrame, code_column: str = "event_id") -> DataFrame:
    """Adds ``error_category``, the severity band of the numeric code."""
    return parsed.withColumn("error_category", L.severity(F.col(code_column)))


def with_event_date(df: DataFrame, year: int) -> DataFrame:
    """Adds ``event_date`` from the yearless month / date / time fields."""
    ts = L.event_time(F.col("month"), F.col("date"), F.col("time"), year)
    return df.withColumn("event_date", F.to_date(ts))


def classify_records(
    records: DataFrame, year: int, processed_at: Column | None = None
) -> DataFrame:
    """Parse, classify and date raw records in one projection."""
    return with_event_date(classify(parse_delimited(records, processed_at)), year)


def assemble_timestamps(records: DataFrame, year: int) -> DataFrame:
    """Month, date and time fields with the event time they name in ``year``."""
    month, day, time = (_piece(i) for i in (1, 2, 3))
    return split_once(records).select(
        month.alias("month"),
        day.alias("date"),
        time.alias("time"),
        L.event_time(month, day, time, year).alias("event_time"),
    )


def parse_syslog(records: DataFrame, year: int) -> DataFrame:
    """Syslog-style lines as (timestamp, level, service, pid, message).

    Lines that do not match the layout from their first character give no row.
    """
    line = L.decode_utf8(F.col("value"))
    matched = records.select(line.alias("line")).where(L.syslog_matches(F.col("line")))

    def g(i: int) -> Column:
        return L.syslog_group(F.col("line"), i)

    return matched.select(
        L.event_time(g(2), g(3), g(4), year).alias("timestamp"),
        g(5).alias("level"),
        g(6).alias("service"),
        g(7).try_cast("int").alias("pid"),
        L.strip_unicode_space(g(8)).alias("message"),
    )


def extract_fields(records: DataFrame) -> DataFrame:
    """Day, month, year, level and service by independent searches, with provenance."""
    line = L.decode_utf8(F.col("value"))
    return records.select(
        F.col("timestamp").alias("kafka_timestamp"),
        "partition",
        "offset",
        *[L.extract_search(line, f).alias(f) for f in ("day", "month", "year", "level", "service")],
        line.alias("raw_message"),
    )


def filter_parsed(extracted: DataFrame) -> DataFrame:
    """Keeps the extracted rows whose level was found."""
    return extracted.where(F.col("level") != "")


def parse_six_field_lines(records: DataFrame) -> DataFrame:
    """Typed records from lines in the day, month, year, level, service, message layout."""
    six = split_once(records, ("timestamp", "partition", "offset")).where(
        L.six_field_pieces(F.col("pieces"))
    )
    day = _piece(0).try_cast("int")
    year = _piece(2).try_cast("int")
    month = _piece(1)
    midnight = F.try_make_timestamp(
        year, L.month_number(month), day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    return six.select(
        F.col("timestamp").alias("kafka_timestamp"),
        "partition",
        "offset",
        day.alias("day"),
        month.alias("month"),
        year.alias("year"),
        _piece(3).alias("level"),
        _piece(4).alias("service"),
        _piece(5).alias("message"),
        F.to_date(midnight).alias("event_date"),
    )


def infer_event_year(records: DataFrame) -> DataFrame:
    """Event time for yearless lines, the year chosen nearest to arrival.

    Candidates are the arrival's UTC year and its neighbours; the valid one
    closest to the arrival time wins, the earlier one on a tie. Each row is
    resolved on its own, so this never shuffles.
    """
    month, day, time = (_piece(i) for i in (1, 2, 3))
    arrival = F.col("timestamp")
    best = L.nearest_year_time(month, day, time, arrival)
    return split_once(records, ("partition", "offset", "timestamp")).select(
        "partition",
        "offset",
        arrival.alias("kafka_timestamp"),
        month.alias("month"),
        day.alias("date"),
        time.alias("time"),
        best["year"].cast("int").alias("event_year"),
        best["ts"].alias("event_time"),
    )


# Reasons a record is kept out of the clean table, in the order they are checked.
REJECT_REASONS = ("null_value", "too_few_fields", "bad_line_id", "bad_pid", "bad_time")


def check_records(records: DataFrame, year: int) -> DataFrame:
    """Every record with its typed fields and the first failed check (NULL when clean)."""
    field = {name: _piece(i) for i, name in enumerate(L.LOG_FIELDS)}
    line_id = L.digits_fit(field["line_id"], "bigint")
    pid = L.digits_fit(field["pid"], "int")
    ts = L.event_time(field["month"], field["date"], field["time"], year)
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.size("pieces") < 10, "too_few_fields")
        .when(line_id.isNull(), "bad_line_id")
        .when(pid.isNull(), "bad_pid")
        .when(ts.isNull(), "bad_time")
    )
    return split_once(records, ("partition", "offset", "timestamp", "value")).select(
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        "line",
        line_id.alias("line_id"),
        ts.alias("event_time"),
        field["level"].alias("level"),
        field["component"].alias("component"),
        pid.alias("pid"),
        field["content"].alias("content"),
        field["event_id"].alias("event_id"),
        field["template"].alias("template"),
        L.severity(field["event_id"]).alias("error_category"),
        reason.alias("reason"),
    )


CLEAN_COLUMNS = (
    "partition", "offset", "kafka_timestamp", "line_id", "event_time", "level",
    "component", "pid", "content", "event_id", "template", "error_category",
)
REJECT_COLUMNS = ("partition", "offset", "kafka_timestamp", "line", "reason")


def clean_logs(checked: DataFrame) -> DataFrame:
    """The checked records that passed every check, typed."""
    return checked.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejected_logs(checked: DataFrame) -> DataFrame:
    """The checked records that failed a check, with the first failed check."""
    return checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def logs_to_request_events(records: DataFrame, year: int) -> DataFrame:
    """Log lines adapted to request events, so they can feed the metrics.

    Service is the component and category the severity band. Endpoint and
    response time come from ``request <METHOD> <path> took <n> ms`` contents
    and are NULL on every other line.
    """
    month, day, time = (_piece(i) for i in (1, 2, 3))
    content = _piece(7)
    ts = L.event_time(month, day, time, year)
    is_request = F.coalesce(content.rlike(L.REQUEST_CONTENT_PATTERN), F.lit(False))
    return split_once(records).select(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        _piece(5).alias("service"),
        F.when(is_request, F.regexp_extract(content, L.REQUEST_CONTENT_PATTERN, 2)).alias("endpoint"),
        L.severity(_piece(8)).alias("category"),
        F.when(is_request, F.regexp_extract(content, L.REQUEST_CONTENT_PATTERN, 3))
        .try_cast("double")
        .alias("response_time"),
        ts.alias("event_time"),
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per topic position; copies of a delivery are identical rows.

    Re-sent messages (same value, another offset) are separate records and stay.
    The aggregate is keyed by the position, so no key is hot.
    """
    return records.dropDuplicates(["topic", "partition", "offset"])


def layout_of(pieces: Column, line: Column, value: Column) -> Column:
    """The first recognised layout of a record's line."""
    n = F.size(pieces)
    return (
        F.when(value.isNull(), "null")
        .when(n >= 10, "ten_field")
        .when(L.six_field_pieces(pieces), "six_field")
        .when(L.syslog_matches(line), "syslog")
        .when(n >= 2, "partial")
        .otherwise("other")
    )


def parse_quality_report(records: DataFrame) -> DataFrame:
    """Records per arrival day and recognised layout, with each layout's share."""
    counted = (
        split_once(records, ("timestamp", "value"))
        .select(
            F.to_date(F.col("timestamp")).alias("arrival_date"),
            layout_of(F.col("pieces"), F.col("line"), F.col("value")).alias("layout"),
        )
        .groupBy("arrival_date", "layout")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    day = Window.partitionBy("arrival_date")
    return counted.withColumn("share", F.col("records") / F.sum("records").over(day))
