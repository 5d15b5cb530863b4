"""Export-level quality: repeats, late samples, per-file audits and arrivals.

Each export file names the UTC hour it covers (``..._yyyy_MM_dd_HH_...``).
Samples whose own time lies before that hour arrived late; files landing long
after their hour delay the facts; hours without any file are gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.functions.keys import minutes_between, whole_minutes_between
from streamhealth.functions.metrics import percent_of, ratio_percent
from streamhealth.functions.parse import (
    file_hour,
    rio_clock_time,
    with_file_hour,
    stream_id_from_title,
    utc_sample_time,
)
from streamhealth.operators import linear as lin
from streamhealth.operators.rows import select_rows_once

SAMPLE_COLUMNS = (
    "component",
    "sample_time",
    "title",
    "facility",
    "region",
    "host",
    "version",
    "success_count",
    "total",
    "availability_pct",
)


def dedup_export(export: DataFrame) -> DataFrame:
    """One row per distinct sample: the copy that arrived first.

    Rows equal in every column but ``source_file`` and ``arrived_at`` are one
    sample; the kept copy has the earliest arrival, ties to the smallest file
    name. ``min`` over a struct is an ordinary partial aggregate, so repeats are
    combined before the shuffle.
    """
    firsts = export.groupBy(*SAMPLE_COLUMNS).agg(
        F.min(F.struct("arrived_at", "source_file")).alias("first")
    )
    return firsts.select(
        F.col("first.source_file").alias("source_file"),
        "component",
        F.col("first.arrived_at").alias("arrived_at"),
        *SAMPLE_COLUMNS[1:],
    )


def restated_groups(samples: DataFrame) -> DataFrame:
    """Valid linear groups fed by two or more export files, first load vs final.

    Samples are first summed per group and file (partial aggregation combines
    a file's rows before any shuffle), then per group, where the first file is
    the minimum of (arrival, name).
    """
    per_file = samples.groupBy(*lin.GROUP_KEYS, "source_file").agg(
        F.try_sum("err").alias("file_err"),
        F.try_sum("tot").alias("file_tot"),
        F.min("arrived_at").alias("file_arrived"),
    )
    groups = per_file.groupBy(*lin.GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("files"),
        F.min(F.struct("file_arrived", "source_file", "file_err", "file_tot")).alias("first"),
        F.try_sum("file_err").alias("ERROR_COUNT"),
        F.try_sum("file_tot").alias("TOTAL_COUNT"),
    )
    checked = groups.withColumn("STREAM_ID", stream_id_from_title("title")).withColumn(
        "reject_reason", lin.group_reject_reason()
    )
    return checked.where(F.col("reject_reason").isNull() & (F.col("files") >= 2)).select(
        "component",
        "DATE_KEY",
        "HOUR_KEY",
        "MINUTE_KEY",
        F.col("title").alias("STREAM_NAME"),
        "STREAM_ID",
        F.col("facility").alias("FACILITY"),
        F.col("region").alias("REGION"),
        F.col("host").alias("HOST"),
        F.col("group_version").alias("VERSION"),
        "files",
        F.col("first.source_file").alias("first_file"),
        F.col("first.file_err").alias("first_error_count"),
        F.col("first.file_tot").alias("first_total_count"),
        "ERROR_COUNT",
        "TOTAL_COUNT",
    )


def timed_export_rows(linear_export: DataFrame, rio_export: DataFrame) -> DataFrame:
    """Both families' rows with their sample time (UTC, unshifted) and file hour.

    Linear times are read to the second; rio times from their clock digits to
    the minute. Invalid text gives a null ``sample_at``.
    """
    lin_rows = linear_export.select(
        F.lit("linear").alias("family"),
        "source_file",
        "component",
        "arrived_at",
        "sample_time",
        utc_sample_time("sample_time").alias("sample_at"),
    )
    rio_rows = rio_export.select(
        F.lit("rio").alias("family"),
        "source_file",
        "component",
        "arrived_at",
        F.col("_time").alias("sample_time"),
        rio_clock_time("_time").alias("sample_at"),
    )
    return with_file_hour(lin_rows.unionByName(rio_rows))


def late_samples(rows: DataFrame) -> DataFrame:
    """Samples whose valid time lies before the hour their file covers."""
    timed = rows.withColumn(
        "lateness_minutes", whole_minutes_between(F.col("sample_at"), F.col("file_hour"))
    )
    return select_rows_once(
        timed,
        F.col("sample_at") < F.col("file_hour"),
        ["family", "source_file", "component", "sample_time", "file_hour", "lateness_minutes"],
    )


def file_audit(rows: DataFrame) -> DataFrame:
    """Per export file: rows, unreadable times, sample time range and late samples."""
    late = (F.col("sample_at") < F.col("file_hour")).cast("bigint")
    return rows.groupBy("family", "source_file").agg(
        F.min("component").alias("component"),
        F.min("arrived_at").alias("arrived_at"),
        F.min("file_hour").alias("file_hour"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sample_at").isNull()).cast("bigint").alias("bad_time_rows"),
        F.min("sample_at").alias("min_sample_time"),
        F.max("sample_at").alias("max_sample_time"),
        F.coalesce(F.sum(late), F.lit(0)).cast("bigint").alias("late_rows"),
    ).select(
        "family",
        "source_file",
        "component",
        "arrived_at",
        "file_hour",
        "rows",
        "bad_time_rows",
        "min_sample_time",
        "max_sample_time",
        "late_rows",
    )


def export_files(linear_export: DataFrame, rio_export: DataFrame) -> DataFrame:
    """One row per export file and family with its component, arrival and hour."""
    cols = ("source_file", "component", "arrived_at")
    lin_files = linear_export.select(*cols).dropDuplicates().withColumn("family", F.lit("linear"))
    rio_files = rio_export.select(*cols).dropDuplicates().withColumn("family", F.lit("rio"))
    return lin_files.unionByName(rio_files).withColumn("file_hour", file_hour("source_file"))


def arrival_delay(files: DataFrame) -> DataFrame:
    """How long after their hour ends files land, per family, component and day."""
    delay = minutes_between(F.timestamp_add("HOUR", F.lit(1), F.col("file_hour")), F.col("arrived_at"))
    return (
        files.withColumn("delay", delay)
        .withColumn("file_date", F.to_date("file_hour"))
        .groupBy("family", "component", "file_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.avg("delay").alias("avg_delay_minutes"),
            F.max("delay").alias("max_delay_minutes"),
        )
    )


def missing_hours(files: DataFrame, span_start=None, span_end=None) -> DataFrame:
    """Hours in the span for which a component delivered no file at all.

    Each component's expected hours are generated from its own row with
    ``sequence``/``explode``; the delivered hours are then removed with an
    anti join. Without an explicit span, the span runs from the earliest to the
    latest file hour seen in the family.
    """
    components = files.groupBy("family", "component").agg(
        F.min("file_hour").alias("first_hour"), F.max("file_hour").alias("last_hour")
    )
    if span_start is None or span_end is None:
        bounds = files.groupBy("family").agg(
            F.min("file_hour").alias("span_start"), F.max("file_hour").alias("span_end")
        )
        components = components.join(bounds, "family")
    else:
        components = components.withColumn(
            "span_start", F.lit(str(span_start)).cast("timestamp_ntz")
        ).withColumn("span_end", F.lit(str(span_end)).cast("timestamp_ntz"))
    expected = components.select(
        "family",
        "component",
        F.explode(
            F.sequence("span_start", "span_end", F.expr("INTERVAL 1 HOUR"))
        ).alias("hour_start"),
    )
    delivered = files.select(
        "family", "component", F.col("file_hour").alias("hour_start")
    ).where(F.col("hour_start").isNotNull()).dropDuplicates()
    return expected.join(delivered, ["family", "component", "hour_start"], "left_anti")


def counter_meaning(samples: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Samples per component and day whose percentage fits errors, or successes, in ``success_count``.

    ``samples`` are flagged linear samples. A row fits a reading if the
    exporter's percentage differs by less than ``tolerance`` from the one the
    counts give; it can fit both or neither.
    """
    compared = F.col("ok") & (F.col("tot") != 0) & F.col("pct").isNotNull()

    def fits(percent: Column) -> Column:
        return F.count_if(compared & (F.abs(percent - F.col("pct")) < F.lit(tolerance)))

    counted = samples.groupBy("component", "DATE_KEY").agg(
        F.count_if(compared).alias("compared_rows"),
        fits(ratio_percent("tot", "err")).alias("error_matches"),
        fits(percent_of("err", "tot")).alias("success_matches"),
    )
    return counted.where("compared_rows > 0")
