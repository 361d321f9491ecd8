"""The Spark jobs agree with independent DuckDB statements of their results."""

import os

import pytest

from logweave.plans import batch as B
from logweave.plans import reference_sql as S
from logweave.plans import streams as ST
from tests.compare import assert_same, duck

CASES = [
    (B.errors_per_minute, S.ERRORS_PER_MINUTE_SQL),
    (B.requests_per_service, S.REQUESTS_PER_SERVICE_SQL),
    (B.avg_response_time, S.AVG_RESPONSE_TIME_SQL),
    (B.top_endpoints, S.ENDPOINT_HITS_SQL),
    (B.top_k_endpoints, S.TOP_THREE_ENDPOINTS_SQL),
    (B.metrics_all, S.MINUTE_METRICS_SQL),
    (B.metrics_daily, S.DAILY_METRICS_SQL),
    (B.service_health_daily, S.SERVICE_HEALTH_DAILY_SQL),
    (B.route_metrics_hourly, S.ROUTE_METRICS_HOURLY_SQL),
    (B.sliding_request_rates, S.SLIDING_REQUEST_RATES_SQL),
    (B.dedupe_messages, S.DEDUPED_RAW_RECORDS_SQL),
    (B.compact_metric_table, S.CURRENT_METRIC_ROWS_SQL),
    (B.incident_resolution_times, S.INCIDENT_RESOLUTION_TIMES_SQL),
    (B.ingest_log_files, S.LATEST_FILE_LINES_SQL),
    (B.template_frequency, S.TEMPLATE_FREQUENCY_SQL),
    (B.level_counts_by_service, S.LEVEL_COUNTS_SQL),
    (B.clean_logs, S.CLEAN_LOG_ROWS_SQL),
    (B.user_login_sessions, S.USER_LOGIN_SESSIONS_SQL),
    (B.auth_failure_bursts, S.AUTH_FAILURE_BURSTS_SQL),
    (B.slowest_requests_top_k, S.SLOWEST_REQUESTS_SQL),
    (B.error_spike_detection, S.ERROR_SPIKES_SQL),
    (B.incident_alert_precision, S.INCIDENT_ALERT_PRECISION_SQL),
    (B.incident_impact, S.INCIDENT_IMPACT_SQL),
    (B.late_arrivals, S.LATE_ARRIVALS_SQL),
    (B.validate_request_messages, S.VALIDATED_REQUESTS_SQL),
    (B.normalize_endpoints, S.NORMALIZED_ENDPOINTS_SQL),
    (B.archive_daily_totals, S.DAILY_ARCHIVE_TOTALS_SQL),
    (B.classified_logs_to_metrics, S.LOG_MINUTE_METRICS_SQL),
    (B.json_decode, S.REQUEST_EVENTS_SQL),
    (B.route_status_daily, S.ROUTE_STATUS_DAILY_SQL),
    (B.route_latency_regressions, S.ROUTE_LATENCY_REGRESSIONS_SQL),
    (B.host_log_volume, S.HOST_LOG_VOLUME_SQL),
    (B.file_shipping_lag, S.FILE_SHIPPING_LAG_SQL),
    (B.parse_syslog, S.SYSLOG_RECORDS_SQL),
    (B.parse_six_field_lines, S.SIX_FIELD_RECORDS_SQL),
    (B.correct_daily_metrics, S.DAILY_CORRECTIONS_SQL),
    (B.delivery_gaps, S.DELIVERY_GAPS_SQL),
    (B.assemble_log_events, S.LOG_EVENTS_SQL),
    (B.stack_trace_hotspots, S.TRACE_HOTSPOTS_SQL),
    (B.account_takeovers, S.ACCOUNT_TAKEOVERS_SQL),
    (B.incident_log_changes, S.INCIDENT_LOG_CHANGES_SQL),
]

STREAM_CASES = [
    (ST.stream_metrics_update, S.MINUTE_METRICS_SQL),
    (ST.sink_metrics_table, S.MINUTE_METRICS_SQL),
    (ST.aggregate_request_metrics, S.MINUTE_METRICS_SQL),
    (ST.sink_by_metric, S.MINUTE_METRICS_SQL),
    (ST.stream_metrics_append, S.FINAL_MINUTE_METRICS_SQL),
    (ST.sink_metrics_json, S.FINAL_MINUTE_METRICS_SQL),
    (ST.stream_dedupe_messages, S.DEDUPED_REQUEST_RECORDS_SQL),
    (ST.sink_raw_archive, S.RAW_ARCHIVE_SQL),
    (ST.stream_error_alerts, S.ERROR_ALERTS_SQL),
    (ST.clean_logs, S.CLEAN_LOG_ROWS_SQL),
    (ST.validate_request_messages, S.VALIDATED_REQUESTS_SQL),
    (ST.ingest_log_files, S.LATEST_FILE_LINES_SQL),
    (ST.compact_metric_table, S.CURRENT_METRIC_ROWS_SQL),
    (ST.parse_syslog_by_level, S.SYSLOG_RECORDS_SQL),
    (ST.sink_parquet_by_level, S.SYSLOG_RECORDS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, dataset, job, sql):
    base = os.path.join(data_root, dataset)
    if not os.path.isdir(base):
        pytest.skip(f"{dataset} is not available")
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_reference_sql(spark, data_root, dataset, job, sql):
    base = os.path.join(data_root, dataset)
    if not os.path.isdir(base):
        pytest.skip(f"{dataset} is not available")
    assert_same(job(spark, base), duck(base), sql)
