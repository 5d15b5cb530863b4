"""Every job and report by name, for the command line and for discovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from streamhealth.plans import fact_table, incidents, jobs, lifecycle, period_report, quality, reports

# Name -> function of (spark, data_dir, **options) returning a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    "linear_job": jobs.linear_job,
    "pillar_job": jobs.pillar_job,
    "rio_job": jobs.rio_job,
    "linear_rejects": jobs.linear_rejects,
    "rio_rejects": jobs.rio_rejects,
    "linear_sentinel_facts": jobs.linear_sentinel_facts,
    "rio_sentinel_facts": jobs.rio_sentinel_facts,
    "linear_rollup": jobs.linear_rollup,
    "pillar_rollup": jobs.pillar_rollup,
    "rio_rollup": jobs.rio_rollup,
    "utc_time_keys": jobs.utc_time_keys,
    "rio_local_time_keys": jobs.rio_local_time_keys,
    "rio_sql_view": jobs.rio_sql_view,
    "component_routing": jobs.component_routing,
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
    "rio_reconcile": quality.rio_reconcile,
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
    "component_hourly_availability": reports.component_hourly_availability,
    "bucket_coverage": reports.bucket_coverage,
    "stream_directory": reports.stream_directory,
    "rio_true_success_rate": reports.rio_true_success_rate,
    "rio_host_daily": reports.rio_host_daily,
    "approx_distinct_streams": reports.approx_distinct_streams,
    "approx_availability_quantiles": reports.approx_availability_quantiles,
    "interrupted_loads": lifecycle.interrupted_loads,
    "load_latency": lifecycle.load_latency,
    "export_arrival_delay": lifecycle.export_arrival_delay,
    "missing_export_hours": lifecycle.missing_export_hours,
    "linear_incremental_load": lifecycle.linear_incremental_load,
    "rio_incremental_load": lifecycle.rio_incremental_load,
    "archive_retention": lifecycle.archive_retention,
    "archive_retention_catch_up": lifecycle.archive_retention_catch_up,
    "archive_volume": lifecycle.archive_volume,
    "epoch_time_keys": lifecycle.epoch_time_keys,
    "raw_partition_retention": lifecycle.raw_partition_retention,
    "raw_partition_drop": lifecycle.raw_partition_drop,
    "incremental_load_rejects": lifecycle.incremental_load_rejects,
    "load_accounting": lifecycle.load_accounting,
    "stream_incidents": incidents.stream_incidents,
    "outage_host_cause": incidents.outage_host_cause,
    "outage_groups": incidents.outage_groups,
    "stream_silences": incidents.stream_silences,
    "linear_rio_health": incidents.linear_rio_health,
    "weekly_availability_trend": incidents.weekly_availability_trend,
    "fact_history_repair": fact_table.fact_history_repair,
    "period_service_report": period_report.period_service_report,
    "counter_meaning_check": quality.counter_meaning_check,
    "today_filter": lifecycle.today_filter,
    "yesterday_filter": lifecycle.yesterday_filter,
}


def describe() -> list[tuple[str, str]]:
    """(name, first docstring line) of every job."""
    return [(name, (fn.__doc__ or "").strip().splitlines()[0]) for name, fn in JOBS.items()]
