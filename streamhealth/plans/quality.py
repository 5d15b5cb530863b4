"""Data-quality jobs: cleaning the fact table and checking exports and loads."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.functions.parse import stream_id_from_title
from streamhealth.operators import exports as ex
from streamhealth.operators import history as hist
from streamhealth.operators import linear as lin
from streamhealth.operators import rio
from streamhealth.plans.jobs import (
    all_linear_facts,
    all_linear_groups,
    all_rio_groups,
    read_linear_export,
    read_rio_export,
)
from streamhealth.sinks.writers import replace_table
from streamhealth.sources.tables import read_table


def read_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_history")


def fact_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded fact table without placeholder rows and exact repeats."""
    return hist.distinct_facts(read_fact_history(spark, data_dir))


def fact_bucket_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bucket of a stream location, split rows merged by summing."""
    return hist.merge_split_buckets(read_fact_history(spark, data_dir))


def history_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily availability per stream from the loaded fact table."""
    return hist.stream_daily_from_history(read_fact_history(spark, data_dir))


def history_component_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per component from the loaded fact table, with noise counts."""
    return hist.component_daily_from_history(read_fact_history(spark, data_dir))


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after merging in facts computed from the exports."""
    return hist.upsert_facts(read_fact_history(spark, data_dir), all_linear_facts(spark, data_dir))


def run_fact_upsert(
    spark: SparkSession, export: DataFrame, table: str, versions_root: str
) -> str:
    """Merge facts computed from ``export`` into catalog ``table`` and swap it in atomically.

    The merged table is written as a new version under ``versions_root``;
    returns that folder.
    """
    new = lin.linear_facts(lin.linear_groups(lin.linear_samples(export)), "ERROR_FREE", True)
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = hist.upsert_facts(spark.table(table), new, split_by_day=True)
        return replace_table(spark, merged, table, versions_root)
    finally:
        new.unpersist()


def export_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear export with repeated samples removed, keeping the first arrival."""
    return ex.dedup_export(read_linear_export(spark, data_dir))


def restated_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear facts fed by several export files, with first-load and final counts."""
    return ex.restated_groups(lin.linear_samples(read_linear_export(spark, data_dir)))


def _timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.timed_export_rows(read_linear_export(spark, data_dir), read_rio_export(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export samples timed before the hour their file covers."""
    return ex.late_samples(_timed_rows(spark, data_dir))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows, unreadable times, time range and late samples."""
    return ex.file_audit(_timed_rows(spark, data_dir))


def counter_meaning_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether ``success_count`` holds errors or successes, by the exporter's own percentages."""
    return ex.counter_meaning(lin.flag_usable(lin.linear_samples(read_linear_export(spark, data_dir))))


def _linear_rejects_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return lin.linear_rejects(all_linear_groups(spark, data_dir)).select(
        F.lit("linear").alias("family"), "component", "reject_reason", "input_rows", "DATE_KEY"
    )


def _rio_rejects_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return rio.rio_rejects(all_rio_groups(spark, data_dir)).select(
        F.lit("rio").alias("family"), "component", "reject_reason", "input_rows", "DATE_KEY"
    )


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined groups and their input rows per family, component and reason."""
    rejects = _linear_rejects_family(spark, data_dir).unionByName(
        _rio_rejects_family(spark, data_dir)
    )
    return rejects.groupBy("family", "component", "reject_reason").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("input_rows").cast("bigint").alias("input_rows"),
    )


def _sum_or_zero(values: Column) -> Column:
    """Sum of whole numbers: 0 if there are none, null if they leave the 64-bit range."""
    return F.when(F.count(values) == 0, F.lit(0).cast("bigint")).otherwise(F.try_sum(values))


def _read_or_zero(total: str, counter: str) -> Column:
    """A sum of one counter: 0 if none was readable, null if it left the 64-bit range."""
    return F.when(F.col(f"{counter}_read") == 0, F.lit(0).cast("bigint")).otherwise(F.col(total))


def daily_component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family, component and day: facts, rejected groups, errors and observations."""
    ok = F.col("reject_reason").isNull()
    lin_groups = all_linear_groups(spark, data_dir).select(
        F.lit("linear").alias("family"),
        "component",
        "DATE_KEY",
        ok.alias("ok"),
        F.col("ERROR_COUNT").alias("e"),
        F.col("TOTAL_COUNT").alias("obs"),
    )
    rio_groups = all_rio_groups(spark, data_dir).select(
        F.lit("rio").alias("family"),
        "component",
        "DATE_KEY",
        ok.alias("ok"),
        F.col("ERROR_COUNT").alias("e"),
        F.try_add(F.col("ERROR_COUNT"), F.col("SUCCESS_COUNT")).alias("obs"),
    )
    groups = lin_groups.unionByName(rio_groups)
    return groups.groupBy("family", "component", "DATE_KEY").agg(
        F.count_if(F.col("ok")).cast("bigint").alias("facts"),
        F.count_if(~F.col("ok")).cast("bigint").alias("rejected_groups"),
        _sum_or_zero(F.when(F.col("ok"), F.col("e"))).alias("error_count"),
        _sum_or_zero(F.when(F.col("ok"), F.col("obs"))).alias("observation_count"),
    )


def fact_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts plus quarantined groups must account for all input, per component and day.

    One grouping-sets aggregation reads and parses the export once and sums it
    at two levels: per day straight from the samples (the input side) and per
    rollup group (from which facts and rejects are split). The two sides are
    still computed independently of each other, so a group that lost or
    gained rows would show as unbalanced.
    """
    samples = lin.linear_samples(read_linear_export(spark, data_dir))
    timed = F.col("sample_ts").isNotNull()
    day = ["component", "DATE_KEY"]
    keys = list(lin.GROUP_KEYS)
    sums = samples.groupingSets([keys, day], *keys).agg(
        F.try_sum(F.when(timed, F.col("err"))).alias("ERROR_COUNT"),
        F.try_sum(F.when(timed, F.col("tot"))).alias("TOTAL_COUNT"),
        *[F.count(F.when(timed, F.col(c))).alias(f"{c}_read") for c in ("err", "tot")],
        F.count_if(timed).alias("timed_rows"),
        F.grouping_id().alias("level"),
    ).where(F.col("timed_rows") > 0)
    day_level = F.col("level") != 0
    inputs = sums.where(day_level).select(
        *day,
        _read_or_zero("ERROR_COUNT", "err").alias("input_error_count"),
        _read_or_zero("TOTAL_COUNT", "tot").alias("input_total_count"),
    )
    groups = (
        sums.where(~day_level)
        .withColumn("STREAM_ID", stream_id_from_title("title"))
        .withColumn("reject_reason", lin.group_reject_reason())
    )
    ok = F.col("reject_reason").isNull()

    def part(cond, col):
        return _sum_or_zero(F.when(cond, F.col(col)))

    outputs = groups.groupBy(*day).agg(
        part(ok, "ERROR_COUNT").alias("fact_error_count"),
        part(~ok, "ERROR_COUNT").alias("rejected_error_count"),
        part(ok, "TOTAL_COUNT").alias("fact_total_count"),
        part(~ok, "TOTAL_COUNT").alias("rejected_total_count"),
    )
    # Every timed sample is in a group, so each day is on both sides.
    out = inputs.join(outputs, day).select(
        *day,
        "input_error_count",
        "fact_error_count",
        "rejected_error_count",
        "input_total_count",
        "fact_total_count",
        "rejected_total_count",
    )
    balanced = (
        F.col("input_error_count") == F.try_add(F.col("fact_error_count"), F.col("rejected_error_count"))
    ) & (F.col("input_total_count") == F.try_add(F.col("fact_total_count"), F.col("rejected_total_count")))
    # Sums beyond 64 bits can't be compared, so they don't balance.
    return out.withColumn("balanced", F.coalesce(balanced, F.lit(False)))


def rio_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rio facts plus quarantined groups must account for all input, per component and local day.

    As for the linear check, one grouping-sets aggregation sums the parsed
    samples per day and per rollup group in a single pass. Failures and
    successes must balance exactly; summed rates (sums of multiples of 1/1024
    in practice) are compared within a small tolerance, because floating-point
    sums depend on their order.
    """
    samples = rio.rio_samples(read_rio_export(spark, data_dir))
    timed = F.col("local_ts").isNotNull()
    day = ["component", "DATE_KEY"]
    keys = list(rio.GROUP_KEYS)
    sums = samples.groupingSets([keys, day], *keys).agg(
        F.try_sum(F.when(timed, F.col("err"))).alias("ERROR_COUNT"),
        F.try_sum(F.when(timed, F.col("succ"))).alias("SUCCESS_COUNT"),
        (F.sum(F.when(timed, F.col("rate"))) * F.lit(100)).alias("SUCCESS_RATE"),
        *[F.count(F.when(timed, F.col(c))).alias(f"{c}_read") for c in ("err", "succ")],
        F.count_if(timed).alias("timed_rows"),
        F.grouping_id().alias("level"),
    ).where(F.col("timed_rows") > 0)
    day_level = F.col("level") != 0
    inputs = sums.where(day_level).select(
        *day,
        _read_or_zero("ERROR_COUNT", "err").alias("input_error_count"),
        _read_or_zero("SUCCESS_COUNT", "succ").alias("input_success_count"),
        F.coalesce(F.col("SUCCESS_RATE"), F.lit(0.0)).alias("input_rate_sum"),
    )
    groups = sums.where(~day_level).withColumn("reject_reason", rio.group_reject_reason())
    ok = F.col("reject_reason").isNull()

    def part(cond, col, zero):
        own = F.when(cond, F.col(col))
        return _sum_or_zero(own) if col != "SUCCESS_RATE" else F.coalesce(F.sum(own), zero)

    outputs = groups.groupBy(*day).agg(
        part(ok, "ERROR_COUNT", F.lit(0)).alias("fact_error_count"),
        part(~ok, "ERROR_COUNT", F.lit(0)).alias("rejected_error_count"),
        part(ok, "SUCCESS_COUNT", F.lit(0)).alias("fact_success_count"),
        part(~ok, "SUCCESS_COUNT", F.lit(0)).alias("rejected_success_count"),
        part(ok, "SUCCESS_RATE", F.lit(0.0)).alias("fact_rate_sum"),
        part(~ok, "SUCCESS_RATE", F.lit(0.0)).alias("rejected_rate_sum"),
    )
    out = inputs.join(outputs, day)
    balanced = (
        (F.col("input_error_count") == F.try_add(F.col("fact_error_count"), F.col("rejected_error_count")))
        & (
            F.col("input_success_count")
            == F.try_add(F.col("fact_success_count"), F.col("rejected_success_count"))
        )
        & (
            F.abs(F.col("input_rate_sum") - F.col("fact_rate_sum") - F.col("rejected_rate_sum"))
            <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs("input_rate_sum"))
        )
    )
    return out.withColumn("balanced", F.coalesce(balanced, F.lit(False)))
