"""Service reports: availability per stream, site, host and version, alerts and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.operators import linear as lin
from streamhealth.operators import reports as rep
from streamhealth.operators import rio
from streamhealth.plans.jobs import all_linear_facts, read_linear_export, read_rio_export

QUANTILE_ACCURACY = 1_000


def valid_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear samples flagged ``ok`` when usable: stream id, UTC time and both counts."""
    return lin.flag_usable(lin.linear_samples(read_linear_export(spark, data_dir)))


def valid_rio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rio samples flagged ``ok`` when usable: local time, stream id and both counts."""
    return rio.flag_usable(rio.rio_samples(read_rio_export(spark, data_dir)))


def stream_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily availability per stream and component."""
    return rep.availability_by(valid_linear(spark, data_dir), ["component", "DATE_KEY", "STREAM_ID"])


def stream_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly availability per stream and component over all locations."""
    return rep.availability_by(
        valid_linear(spark, data_dir), ["component", "DATE_KEY", "HOUR_KEY", "STREAM_ID"]
    )


def facility_region_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily availability per facility and region for each component."""
    out = rep.availability_with_streams(
        valid_linear(spark, data_dir), ["component", "DATE_KEY", "facility", "region"]
    )
    return out.select(
        "component",
        "DATE_KEY",
        "facility",
        "region",
        "streams",
        "ERROR_COUNT",
        "TOTAL_COUNT",
        "availability",
    )


def host_daily_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily errors per host across linear components, with the host's share of the day."""
    per_host = rep.availability_by(valid_linear(spark, data_dir), ["DATE_KEY", "host"])
    return rep.with_day_share(per_host, "ERROR_COUNT", ["DATE_KEY"], "error_share").select(
        "DATE_KEY", "host", "ERROR_COUNT", "TOTAL_COUNT", "error_share"
    )


def pillar_version_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily availability per pillar software version, with its share of observations."""
    pillar = valid_linear(spark, data_dir).where(F.col("component") == lin.VERSIONED_COMPONENT)
    per_version = rep.availability_by(pillar, ["DATE_KEY", "version"])
    return rep.with_day_share(per_version, "TOTAL_COUNT", ["DATE_KEY"], "observation_share").select(
        "DATE_KEY", "version", "ERROR_COUNT", "TOTAL_COUNT", "availability", "observation_share"
    )


def worst_streams_daily(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` streams with most errors per component and day."""
    daily = stream_daily_availability(spark, data_dir)
    return rep.top_streams_by_errors(daily, k)


def low_availability_buckets(
    spark: SparkSession, data_dir: str, threshold: float = 99.0
) -> DataFrame:
    """Facts of every component whose availability is below ``threshold``."""
    return all_linear_facts(spark, data_dir).where(F.col("ERROR_FREE") < F.lit(threshold)).select(
        "component",
        "DATE_KEY",
        "HOUR_KEY",
        "MINUTE_KEY",
        "STREAM_NAME",
        "STREAM_ID",
        "FACILITY",
        "REGION",
        "HOST",
        "VERSION",
        "ERROR_COUNT",
        "TOTAL_COUNT",
        "ERROR_FREE",
    )


def outage_runs(spark: SparkSession, data_dir: str, threshold: float = 95.0) -> DataFrame:
    """Runs of consecutive 15-minute buckets with availability below ``threshold``."""
    return rep.outage_runs(rep.stream_buckets(valid_linear(spark, data_dir)), threshold)


def rio_outage_runs(spark: SparkSession, data_dir: str, threshold: float = 95.0) -> DataFrame:
    """Runs of consecutive local 15-minute buckets whose rio success from counts is below ``threshold``.

    Success is successes / (failures + successes) x 100 per stream and bucket
    over all regions and hosts; buckets are in the fixed UTC-5 local clock.
    """
    return rep.outage_runs(rep.rio_stream_buckets(valid_rio(spark, data_dir)), threshold)


def component_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly availability of each linear component over all its streams, with the stream count."""
    out = rep.availability_with_streams(
        valid_linear(spark, data_dir), ["component", "DATE_KEY", "HOUR_KEY"]
    )
    return out.select(
        "component", "DATE_KEY", "HOUR_KEY", "streams", "ERROR_COUNT", "TOTAL_COUNT", "availability"
    )


def rolling_hour_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-hour availability per stream at every bucket with data."""
    return rep.trailing_hour(rep.stream_buckets(valid_linear(spark, data_dir)))


def bucket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a day's 96 buckets have data, per stream and component."""
    return rep.bucket_coverage(valid_linear(spark, data_dir))


def stream_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory of streams: current title and location, first and last sample."""
    return rep.stream_directory(valid_linear(spark, data_dir))


def rio_true_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rio success per stream and local day from counts, next to the summed rates."""
    out = rep.success_rate_by(
        valid_rio(spark, data_dir), ["component", "DATE_KEY", "STREAM_ID"], with_streams=False
    )
    return out.select(
        "component",
        "DATE_KEY",
        "STREAM_ID",
        "ERROR_COUNT",
        "SUCCESS_COUNT",
        "success_rate",
        "summed_rate",
    )


def rio_host_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rio success per region and host for each component."""
    out = rep.success_rate_by(
        valid_rio(spark, data_dir), ["component", "DATE_KEY", "cRegion", "host"], with_streams=True
    )
    return out.select(
        "component",
        "DATE_KEY",
        "cRegion",
        "host",
        "streams",
        "ERROR_COUNT",
        "SUCCESS_COUNT",
        "success_rate",
    )


def approx_distinct_streams(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct streams per family, component and day (HyperLogLog++).

    The sketch is a fixed-size partial aggregate, so the cost stays flat however
    many samples a day holds. ``rsd`` 0.01 keeps estimates well inside 5%.
    A rio sample counts when it has a local time and a stream id.
    """
    keys = ["family", "component", "DATE_KEY"]
    lin_ids = valid_linear(spark, data_dir).withColumn("family", F.lit("linear"))
    rio_rows = rio.rio_samples(read_rio_export(spark, data_dir))
    rio_ids = rio_rows.withColumn(
        "ok", F.col("local_ts").isNotNull() & F.col("STREAM_ID").isNotNull()
    ).withColumn("family", F.lit("rio"))
    cols = keys + ["STREAM_ID", "ok"]
    return rep.approx_streams(lin_ids.select(*cols).unionByName(rio_ids.select(*cols)), keys, rsd)


def approx_availability_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate 1%, 5% and 50% quantiles of 15-minute availability per component and day.

    ``percentile_approx`` keeps a bounded summary per group and merges summaries
    across partitions; rank error is at most n / ``accuracy``.
    """
    facts = all_linear_facts(spark, data_dir)
    q = F.percentile_approx("ERROR_FREE", [0.01, 0.05, 0.5], accuracy)
    out = facts.groupBy("component", "DATE_KEY").agg(
        F.count(F.lit(1)).alias("facts"), q.alias("q")
    )
    return out.select(
        "component",
        "DATE_KEY",
        "facts",
        F.col("q")[0].alias("p01"),
        F.col("q")[1].alias("p05"),
        F.col("q")[2].alias("p50"),
    )
