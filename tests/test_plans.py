"""Physical plans: one scan and one shuffle for the metric aggregate, no Python in
any transform, no single-partition windows, group limits before top-k shuffles."""

import re

import pytest

from logweave.plans import batch as B


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_metric_feed_is_one_scan_and_one_shuffle(spark, sf_small):
    plan = _plan(B.metrics_all(spark, sf_small))
    assert plan.count("FileScan parquet") == 1
    assert _hash_shuffles(plan) == 1
    assert "ReadSchema: struct<value:binary>" in plan


def test_daily_health_reads_once_without_a_join(spark, sf_small):
    plan = _plan(B.service_health_daily(spark, sf_small))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("job", [B.top_k_endpoints, B.slowest_requests_top_k])
def test_top_k_limits_each_group_before_the_shuffle(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


BATCH_JOBS = [
    B.message_decode, B.parse_delimited, B.classify_severity, B.assemble_timestamp, B.parse_syslog,
    B.extract_fields, B.filter_parsed, B.parse_six_field_lines, B.infer_event_year, B.clean_logs,
    B.dedupe_messages, B.parse_quality_report, B.logs_to_metrics, B.classified_logs_to_metrics,
    B.json_encode, B.template_frequency, B.level_counts_by_service, B.json_decode,
    B.validate_request_messages, B.normalize_endpoints, B.metrics_all, B.metrics_daily,
    B.sliding_request_rates, B.service_health_daily, B.route_metrics_hourly,
    B.response_time_percentiles, B.distinct_endpoints_approx, B.slowest_requests_top_k,
    B.error_spike_detection, B.incident_impact, B.archive_daily_totals, B.route_status_daily,
    B.host_log_volume, B.user_login_sessions, B.route_latency_regressions,
    B.file_shipping_lag,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_and_no_single_partition_window(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
