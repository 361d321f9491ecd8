"""Batch jobs over the landed tables, one function per report or table.

Every job takes the Spark session and the folder holding the input tables,
reads what it needs and returns a lazy DataFrame; nothing is collected.
The raw logs carry no year, so the jobs that need event times take it as a
parameter (the landed logs are from 2026).
"""

from __future__ import annotations

import os
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import session
from logweave.operators import archive as A
from logweave.operators import auth as U
from logweave.operators import corrections as C
from logweave.operators import files as FL
from logweave.operators import health as H
from logweave.operators import incidents as I
from logweave.operators import logs as LG
from logweave.operators import metrics as M
from logweave.operators import requests as RQ
from logweave.operators import templates as TP
from logweave.operators import traces as TR
from logweave.operators.deliveries import delivery_gaps as missing_offsets
from logweave.operators.forecast import traffic_forecast as forecast_traffic
from logweave.operators.pseudonyms import pseudonymize_lines
from logweave.operators.takeovers import account_takeovers as find_takeovers
from logweave.sources import tables as T
from logweave.sources.partitioned import DailyTable

LOG_YEAR = 2026


def _logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.read_log_records(session.prepare(spark), base_dir)


def _events(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return RQ.decode_requests(T.read_request_messages(session.prepare(spark), base_dir), keep)


# --- raw log records -------------------------------------------------------

def message_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records as text lines with their topic position and arrival time."""
    return LG.decode_messages(_logs(spark, base_dir))


def parse_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line split into the ten named fields, stamped with processing time."""
    return LG.parse_delimited(_logs(spark, base_dir))


def classify_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed lines with the severity band of their numeric status code."""
    return LG.classify(LG.parse_delimited(_logs(spark, base_dir))).drop("processed_at")


def assemble_timestamp(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Event time of every line from its yearless month, day and time fields."""
    return LG.assemble_timestamps(_logs(spark, base_dir), year)


def parse_syslog(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Syslog-style lines parsed into time, level, service, pid and message."""
    return LG.parse_syslog(_logs(spark, base_dir), year)


def extract_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-field values found by independent searches, with topic provenance."""
    return LG.extract_fields(_logs(spark, base_dir))


def filter_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extracted records whose level was found."""
    return LG.filter_parsed(LG.extract_fields(_logs(spark, base_dir)))


def parse_six_field_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines in the day/month/year/level/service/message layout, typed."""
    return LG.parse_six_field_lines(_logs(spark, base_dir))


def infer_event_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearless lines given the event year nearest their arrival time."""
    return LG.infer_event_year(_logs(spark, base_dir))


def clean_logs(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Well-formed ten-field lines with typed ids and event times."""
    return LG.clean_logs(LG.check_records(_logs(spark, base_dir), year))


def rejected_logs(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Records that fail the clean-table checks, with the first failed check."""
    return LG.rejected_logs(LG.check_records(_logs(spark, base_dir), year))


def dedupe_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw topic position once."""
    return LG.dedupe_records(_logs(spark, base_dir))


def parse_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per arrival day by recognised layout, with shares."""
    return LG.parse_quality_report(_logs(spark, base_dir))


def logs_to_metrics(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Classified log lines adapted to request events."""
    return LG.logs_to_request_events(_logs(spark, base_dir), year)


def classified_logs_to_metrics(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """The four per-minute metrics computed from raw log lines."""
    return M.metrics_all(LG.logs_to_request_events(_logs(spark, base_dir), year))


def json_encode(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Each classified log row as one JSON message."""
    from logweave.operators.messages import encode_rows

    return encode_rows(LG.classify_records(_logs(spark, base_dir), year))


def json_encode_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed JSON messages of the extracted six-field records."""
    from logweave.operators.messages import encode_keyed

    extracted = LG.filter_parsed(LG.extract_fields(_logs(spark, base_dir)))
    return encode_keyed(extracted.withColumn("processed_at", F.current_timestamp()))


def template_frequency(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Lines per day, component, event code and template."""
    return TP.template_frequency(TP.typed_lines(_logs(spark, base_dir), year))


def level_counts_by_service(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Lines per hour, component and level (case ignored)."""
    return TP.level_counts(TP.typed_lines(_logs(spark, base_dir), year))


def template_mining(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line assigned to a learned message template."""
    return TP.assign_templates(_logs(spark, base_dir))


def template_count_anomalies(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Hourly template count vectors scored for anomalies."""
    lines = TP.typed_lines(_logs(spark, base_dir), year)
    return TP.count_vector_anomalies(TP.template_window_counts(lines))


def route_status_daily(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Status bands and p95 latency per day and route, from request log lines."""
    return H.route_status_daily(LG.logs_to_request_events(_logs(spark, base_dir), year))


def pseudonymize_logs(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """Raw lines with pseudonyms for users and addresses; without ``key``, under one made for this run."""
    return pseudonymize_lines(_logs(spark, base_dir), key or secrets.token_bytes(32))


def delivery_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of offsets that never landed, in all topics."""
    session.prepare(spark)
    topics = [T.read_table(spark, base_dir, name) for name in ("log_records", "request_messages", "auth_records")]
    return missing_offsets(reduce(DataFrame.unionByName, topics))


# --- authentication lines ----------------------------------------------------

def user_login_sessions(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Per user, auth lines grouped into sessions split by 30 minutes of quiet."""
    return U.login_sessions(U.auth_events(_logs(spark, base_dir), year))


def auth_failure_bursts(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Addresses with runs of at least five failed password checks."""
    return U.failure_bursts(U.auth_events(_logs(spark, base_dir), year))


def distinct_remote_addresses_approx(
    spark: SparkSession, base_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Approximate distinct remote addresses per day and component."""
    return U.distinct_addresses_approx(U.auth_events(_logs(spark, base_dir), year))


def user_address_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and addresses grouped into connected clusters."""
    return U.user_address_clusters(U.auth_events(_logs(spark, base_dir)))


def account_takeovers(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Sign-ins right after at least five failed password checks from the same address."""
    return find_takeovers(T.read_auth_records(session.prepare(spark), base_dir), year)


# --- request messages -----------------------------------------------------------

def json_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request messages decoded into the request-event fields and event time."""
    return _events(spark, base_dir)


def validate_request_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request message checked, with the first failed check."""
    checked = RQ.validate_requests(T.read_request_messages(session.prepare(spark), base_dir))
    return checked.select("partition", "offset", "kafka_timestamp", "valid", "reason")


def normalize_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct endpoints with their stable route and request count."""
    return RQ.normalize_endpoints(_events(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag of each request event behind the event-time frontier at arrival."""
    return RQ.late_arrivals(T.read_request_messages(session.prepare(spark), base_dir))


def errors_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRITICAL requests per service and one-minute window."""
    return M.errors_per_minute(_events(spark, base_dir))


def requests_per_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """All requests per service and one-minute window."""
    return M.requests_per_service(_events(spark, base_dir))


def avg_response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean response time per service and one-minute window."""
    return M.avg_response_time(_events(spark, base_dir))


def top_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per endpoint and one-minute window, every endpoint, unranked."""
    return M.endpoint_hits(_events(spark, base_dir))


def top_k_endpoints(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k most hit endpoints of each one-minute window."""
    return M.top_k_endpoints(M.endpoint_hits(_events(spark, base_dir)), k)


def metrics_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four per-minute metrics in one uniformly shaped feed."""
    return M.metrics_all(_events(spark, base_dir))


def metrics_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each combined metric row as one JSON message."""
    from logweave.operators.messages import encode_metrics

    return encode_metrics(M.metrics_all(_events(spark, base_dir)))


def metrics_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metrics rolled up to UTC days, the mean recomputed from all values."""
    return M.metrics_all(_events(spark, base_dir), window="1 day")


def sliding_request_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and CRITICAL requests per service in 5-minute windows sliding by 1."""
    return M.sliding_rates(_events(spark, base_dir))


def service_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily requests, error counts, error rate, mean and exact p95 per service."""
    return H.service_health_daily(_events(spark, base_dir))


def route_metrics_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly requests, CRITICAL count and mean response time per service and route."""
    return H.route_metrics_hourly(_events(spark, base_dir))


def route_latency_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly p95 per service and route against the same hour one week earlier."""
    return H.route_latency_regressions(_events(spark, base_dir))


def response_time_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50 / p95 / p99 response times per service and hour."""
    return H.response_time_percentiles(_events(spark, base_dir))


def distinct_endpoints_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct endpoints per service and day."""
    return H.distinct_endpoints_approx(_events(spark, base_dir))


def slowest_requests_top_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The slowest requests per day and service, each topic position once."""
    messages = T.read_request_messages(session.prepare(spark), base_dir)
    return H.slowest_requests(RQ.decode_requests(messages, ("partition", "offset")), k)


def error_spike_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service-minutes whose CRITICAL count jumps above the trailing hour."""
    return H.error_spikes(_events(spark, base_dir))


def traffic_forecast(
    spark: SparkSession, base_dir: str, learn_from: str = "2026-03-02", learn_until: str = "2026-03-23", days: int = 7
) -> DataFrame:
    """Expected and actual requests per service and hour of the week after the learning span."""
    return forecast_traffic(_events(spark, base_dir), learn_from, learn_until, days)


def correct_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed daily totals corrected for requests that arrived after midnight; the corrections."""
    session.prepare(spark)
    location = session.new_job_dir(spark, "daily-totals")
    name = os.path.basename(location).replace("-", "_")
    table = DailyTable(spark, name, location, C.TOTALS_DDL)
    try:
        return C.restate(table, T.read_request_messages(spark, base_dir))
    finally:
        table.drop()


# --- incidents -------------------------------------------------------------------

def incident_resolution_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident counts and resolution minutes per service and severity."""
    return I.resolution_times(T.read_incidents(session.prepare(spark), base_dir))


def incident_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic, CRITICAL count and mean response time during and before each incident."""
    return I.incident_impact(T.read_incidents(session.prepare(spark), base_dir), _events(spark, base_dir))


def incident_alert_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spike alerts scored against the incident register per service."""
    alerts = H.error_spikes(_events(spark, base_dir))
    return I.alert_precision(T.read_incidents(session.prepare(spark), base_dir), alerts)


def incident_prediction(
    spark: SparkSession, base_dir: str, train_before: str = "2026-03-23 00:00:00"
) -> DataFrame:
    """Per-minute incident scores from a model trained on the minutes before ``train_before``."""
    from logweave.operators.prediction import predict_incidents

    return predict_incidents(
        _events(spark, base_dir), T.read_incidents(session.prepare(spark), base_dir), train_before
    )


def incident_log_changes(spark: SparkSession, base_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Kinds of log message that became more common in each incident."""
    return I.incident_log_changes(T.read_incidents(session.prepare(spark), base_dir), TP.typed_lines(_logs(spark, base_dir), year))


# --- metric archive and host files ---------------------------------------------------

def compact_metric_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metric archive reduced to the newest revision of each group."""
    return A.compact(T.read_metric_updates(session.prepare(spark), base_dir))


def archive_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals per cluster, metric and group of the compacted archive."""
    return A.daily_totals(A.compact(T.read_metric_updates(session.prepare(spark), base_dir)))


def ingest_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the newest version of each host file, each once."""
    return FL.latest_file_lines(T.read_log_file_lines(session.prepare(spark), base_dir))


def host_log_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, lines, bytes and stack-trace lines per host and day of the newest file versions."""
    return FL.host_log_volume(FL.latest_file_lines(T.read_log_file_lines(session.prepare(spark), base_dir)))


def file_shipping_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag between the last event and the modification time of newest file versions, per host and day."""
    return FL.file_shipping_lag(FL.latest_file_lines(T.read_log_file_lines(session.prepare(spark), base_dir)))


def assemble_log_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log events of host files, each with its stack trace."""
    return TR.assemble_events(T.read_log_file_lines(session.prepare(spark), base_dir))


def stack_trace_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Functions by the number of stack traces they appear in and start."""
    return TR.trace_hotspots(assemble_log_events(spark, base_dir))
