"""Every exact job against its independent DuckDB statement, on the sf0.01 tables."""

from functools import partial

import pytest

from streamhealth.plans import fact_table, incidents, jobs, lifecycle, oracle, quality, reports
from tests.conftest import assert_same_rows

RUN_DATE = "2026-03-20"

JOBS = {
    "fact_history_repair": fact_table.fact_history_repair,
    "load_accounting": lifecycle.load_accounting,
    "stream_incidents": incidents.stream_incidents,
    "outage_host_cause": incidents.outage_host_cause,
    "stream_silences": incidents.stream_silences,
    "linear_rio_health": incidents.linear_rio_health,
    "weekly_availability_trend": incidents.weekly_availability_trend,
    "counter_meaning_check": quality.counter_meaning_check,
    "raw_partition_drop": partial(lifecycle.raw_partition_drop, as_of=RUN_DATE),
    "linear_job": jobs.linear_job,
    "pillar_job": jobs.pillar_job,
    "rio_job": jobs.rio_job,
    "linear_rejects": jobs.linear_rejects,
    "rio_rejects": jobs.rio_rejects,
    "linear_sentinel_facts": jobs.linear_sentinel_facts,
    "linear_raw": jobs.linear_raw,
    "rio_raw": jobs.rio_raw,
    "linear_raw_sink": jobs.linear_raw_sink,
    "rio_raw_sink": jobs.rio_raw_sink,
    "linear_csv_scan": jobs.linear_csv_scan,
    "rio_csv_scan": jobs.rio_csv_scan,
    "fact_history_dedup": quality.fact_history_dedup,
    "fact_bucket_merge": quality.fact_bucket_merge,
    "history_stream_daily": quality.history_stream_daily,
    "history_component_daily": quality.history_component_daily,
    "fact_upsert": quality.fact_upsert,
    "export_dedup": quality.export_dedup,
    "restated_buckets": quality.restated_buckets,
    "late_rows": quality.late_rows,
    "export_file_audit": quality.export_file_audit,
    "reject_reason_summary": quality.reject_reason_summary,
    "daily_component_summary": quality.daily_component_summary,
    "fact_reconcile": quality.fact_reconcile,
    "stream_daily_availability": reports.stream_daily_availability,
    "stream_hourly_availability": reports.stream_hourly_availability,
    "facility_region_availability": reports.facility_region_availability,
    "host_daily_errors": reports.host_daily_errors,
    "pillar_version_availability": reports.pillar_version_availability,
    "worst_streams_daily": reports.worst_streams_daily,
    "low_availability_buckets": reports.low_availability_buckets,
    "outage_runs": reports.outage_runs,
    "rolling_hour_availability": reports.rolling_hour_availability,
    "rio_outage_runs": reports.rio_outage_runs,
    "linear_rollup": jobs.linear_rollup,
    "pillar_rollup": jobs.pillar_rollup,
    "rio_rollup": jobs.rio_rollup,
    "rio_sentinel_facts": jobs.rio_sentinel_facts,
    "utc_time_keys": jobs.utc_time_keys,
    "rio_local_time_keys": jobs.rio_local_time_keys,
    "rio_sql_view": jobs.rio_sql_view,
    "component_routing": jobs.component_routing,
    "component_hourly_availability": reports.component_hourly_availability,
    "bucket_coverage": reports.bucket_coverage,
    "stream_directory": reports.stream_directory,
    "rio_true_success_rate": reports.rio_true_success_rate,
    "rio_host_daily": reports.rio_host_daily,
    "interrupted_loads": lifecycle.interrupted_loads,
    "load_latency": lifecycle.load_latency,
    "export_arrival_delay": lifecycle.export_arrival_delay,
    "missing_export_hours": partial(
        lifecycle.missing_export_hours,
        span_start="2026-03-01 00:00:00",
        span_end="2026-03-28 23:00:00",
    ),
    "linear_incremental_load": lifecycle.linear_incremental_load,
    "rio_incremental_load": lifecycle.rio_incremental_load,
    "archive_retention": partial(lifecycle.archive_retention, as_of=RUN_DATE),
    "epoch_time_keys": lifecycle.epoch_time_keys,
    "raw_partition_retention": partial(lifecycle.raw_partition_retention, as_of=RUN_DATE),
    "today_filter": partial(lifecycle.today_filter, as_of=RUN_DATE),
    "yesterday_filter": partial(lifecycle.yesterday_filter, as_of=RUN_DATE),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(name, spark, mid_dir, duck_mid):
    assert_same_rows(JOBS[name](spark, mid_dir), duck_mid.sql(oracle.BY_QUERY[name]))


ODD = [
    "linear_job",
    "pillar_job",
    "rio_job",
    "late_rows",
    "stream_directory",
    "stream_incidents",
    "outage_host_cause",
    "stream_silences",
    "linear_rio_health",
    "weekly_availability_trend",
    "counter_meaning_check",
    "fact_history_repair",
    "load_accounting",
]


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_tables(name, spark, duck_for_odd, odd_dir):
    assert_same_rows(JOBS[name](spark, odd_dir), duck_for_odd.sql(oracle.BY_QUERY[name]))
