"""Incident and trend reports: who failed first, which host, who fell silent, better or worse than last week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamhealth.operators import incidents, trends
from streamhealth.operators import reports as rep
from streamhealth.operators import rio
from streamhealth.plans.jobs import all_linear_facts, read_rio_export
from streamhealth.plans.quality import read_fact_history
from streamhealth.plans.reports import valid_linear


def stream_incidents(spark: SparkSession, data_dir: str, threshold: float = 95.0) -> DataFrame:
    """Incidents per stream across all linear components, with the component that failed first."""
    return incidents.stream_incidents(rep.stream_buckets(valid_linear(spark, data_dir)), threshold)


def outage_host_cause(spark: SparkSession, data_dir: str, threshold: float = 95.0) -> DataFrame:
    """For each outage, the host with most errors and whether the stream was healthy without it."""
    return incidents.outage_hosts(valid_linear(spark, data_dir), threshold)


def outage_groups(spark: SparkSession, data_dir: str, threshold: float = 95.0) -> DataFrame:
    """Outages that share a failing host at the same time, so that one fault raises one alert."""
    return incidents.outage_groups(valid_linear(spark, data_dir), threshold)


def stream_silences(spark: SparkSession, data_dir: str, min_buckets: int = 4) -> DataFrame:
    """Streams that sent nothing for at least ``min_buckets`` buckets in which their component reported."""
    return incidents.stream_silences(rep.stream_buckets(valid_linear(spark, data_dir)), min_buckets)


def linear_rio_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear availability and rio success side by side, per stream and UTC quarter hour."""
    # Without an offset, rio keys are the clock digits themselves.
    samples = rio.flag_usable(rio.rio_samples(read_rio_export(spark, data_dir), utc_offset_hours=0))
    return trends.both_families(valid_linear(spark, data_dir), samples)


def weekly_availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily availability of each stream next to that of its previous seven days."""
    return trends.weekly_trend(read_fact_history(spark, data_dir), all_linear_facts(spark, data_dir))
