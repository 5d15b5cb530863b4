"""Linear-family rollup: samples to 15-minute facts per stream location.

The linear exporter writes one row per sample with a ``success_count`` column
that, despite its name, holds the error count, and a ``total`` of all
observations. Samples are keyed by their UTC 15-minute bucket and rolled up
per stream title, facility, region and host; the ``pillar`` component also
keys by software version. A group becomes a fact only when its bucket, stream
id and sums are usable; other groups are quarantined with the first reason
that applies.

One grouping covers every component at once: the version key is the sample's
version for ``pillar`` and ``''`` otherwise, so all components share a single
hash aggregation (partial on the map side, one shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.functions.keys import time_keys
from streamhealth.functions.metrics import ratio_percent
from streamhealth.operators.rows import select_rows_once
from streamhealth.functions.parse import (
    decimal_number,
    stream_id_from_title,
    strict_long,
    utc_sample_time,
)

# The component whose facts are also keyed by software version.
VERSIONED_COMPONENT = "pillar"
# Titles must be longer than this to carry a stream id at their end.
MIN_TITLE_CHARS = 20

BUCKET_KEYS = ("DATE_KEY", "HOUR_KEY", "MINUTE_KEY")
GROUP_KEYS = ("component",) + BUCKET_KEYS + ("title", "facility", "region", "host", "group_version")

# Reasons a rollup group cannot become a fact, in the order they are tested.
REJECT_REASONS = ("bad_time", "bad_stream_id", "null_count", "zero_total")


def metric_name(component: str) -> str:
    """Stored name of the availability metric for a component's table."""
    return "ERROR_FREE" if component == VERSIONED_COMPONENT else "AVAILABILITY"


def version_key(component: Column, version: Column) -> Column:
    """The version a sample is grouped and stored under: pillar's own, else ''."""
    return F.when(component == F.lit(VERSIONED_COMPONENT), version).otherwise(F.lit(""))


def names_stream(title: str = "title") -> Column:
    """Whether a title is long enough to end in a stream id; false for null."""
    return F.coalesce(F.length(title) >= MIN_TITLE_CHARS, F.lit(False))


def linear_samples(export: DataFrame, component: str | None = None, untitled: bool = False) -> DataFrame:
    """Parse linear export rows whose title can carry a stream id.

    Adds the UTC bucket keys, the sample time, the typed counters (``err`` from
    ``success_count``, ``tot`` from ``total``), the raw percentage ``pct`` and the
    grouping version ``group_version``. Titles of 19 characters or fewer, and null titles, are
    dropped here, as they name no stream, unless ``untitled`` asks for them.
    """
    df = export
    if component is not None:
        df = df.where(F.col("component") == F.lit(component))
    if not untitled:
        df = df.where(F.length("title") >= MIN_TITLE_CHARS)
    parsed = df.select(
        "*",
        utc_sample_time("sample_time").alias("sample_ts"),
        strict_long("success_count").alias("err"),
        strict_long("total").alias("tot"),
        decimal_number("availability_pct").alias("pct"),
        version_key(F.col("component"), F.col("version")).alias("group_version"),
    )
    return parsed.withColumns(time_keys(F.col("sample_ts")))


def flag_usable(samples: DataFrame) -> DataFrame:
    """Add ``STREAM_ID`` and ``ok``: the sample has a bucket, a stream id and both counts.

    Reports aggregate with ``ok`` as a mask instead of filtering rows first. A
    row filter on parsed values would be pushed below the parsing projection
    and evaluate every parser twice; a mask keeps one evaluation per row.
    """
    with_id = samples.withColumn("STREAM_ID", stream_id_from_title("title"))
    return with_id.withColumn(
        "ok",
        F.col("sample_ts").isNotNull()
        & F.col("STREAM_ID").isNotNull()
        & F.col("err").isNotNull()
        & F.col("tot").isNotNull(),
    )


def group_reject_reason() -> Column:
    """First reason a rolled-up linear group cannot become a fact, else null."""
    return (
        F.when(
            F.col("DATE_KEY").isNull() | F.col("HOUR_KEY").isNull() | F.col("MINUTE_KEY").isNull(),
            F.lit("bad_time"),
        )
        .when(F.col("STREAM_ID").isNull(), F.lit("bad_stream_id"))
        .when(F.col("ERROR_COUNT").isNull() | F.col("TOTAL_COUNT").isNull(), F.lit("null_count"))
        .when(F.col("TOTAL_COUNT") == 0, F.lit("zero_total"))
    )


def linear_groups(samples: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Roll samples up per bucket and stream location, before any validity check.

    Null is a grouping value and repeated rows each count. Sums skip null
    counts; a sum that would overflow 64 bits is null rather than wrong. The
    stream id and the reject reason are derived once per group.
    """
    keys = GROUP_KEYS + tuple(extra_keys)
    grouped = samples.groupBy(*keys).agg(
        F.try_sum("err").alias("ERROR_COUNT"),
        F.try_sum("tot").alias("TOTAL_COUNT"),
        F.count(F.lit(1)).alias("input_rows"),
    )
    return grouped.withColumn("STREAM_ID", stream_id_from_title("title")).withColumn(
        "reject_reason", group_reject_reason()
    )


def fact_columns(metric: str, with_component: bool = False) -> list[Column]:
    """The stored fact layout: 12 columns, optionally led by the component."""
    cols = [
        F.col("DATE_KEY"),
        F.col("HOUR_KEY"),
        F.col("MINUTE_KEY"),
        F.col("title").alias("STREAM_NAME"),
        F.col("STREAM_ID"),
        F.col("facility").alias("FACILITY"),
        F.col("region").alias("REGION"),
        F.col("ERROR_COUNT"),
        F.col("TOTAL_COUNT"),
        ratio_percent("TOTAL_COUNT", "ERROR_COUNT").alias(metric),
        F.col("host").alias("HOST"),
        F.col("group_version").alias("VERSION"),
    ]
    return ([F.col("component")] if with_component else []) + cols


def linear_facts(groups: DataFrame, metric: str, with_component: bool = False) -> DataFrame:
    """Valid groups shaped as stored facts."""
    return groups.where(F.col("reject_reason").isNull()).select(
        *fact_columns(metric, with_component)
    )


def linear_rejects(groups: DataFrame) -> DataFrame:
    """Groups that cannot become facts, with their first reason and input size."""
    return groups.where(F.col("reject_reason").isNotNull()).select(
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
        "ERROR_COUNT",
        "TOTAL_COUNT",
        "input_rows",
        "reject_reason",
    )


def linear_sentinel_facts(groups: DataFrame, metric: str) -> DataFrame:
    """Compatibility layout: every invalid group becomes an all-zero, all-empty row.

    Older fact tables hold such placeholders, one per invalid group, in place
    of a quarantine table.
    """
    bad = F.col("reject_reason").isNotNull()

    def keep(c: Column, blank: Column) -> Column:
        return F.when(bad, blank).otherwise(c)

    zero_int, zero_long, empty = F.lit(0).cast("int"), F.lit(0).cast("bigint"), F.lit("")
    return groups.select(
        keep(F.col("DATE_KEY"), zero_int).alias("DATE_KEY"),
        keep(F.col("HOUR_KEY"), zero_int).alias("HOUR_KEY"),
        keep(F.col("MINUTE_KEY"), zero_int).alias("MINUTE_KEY"),
        keep(F.col("title"), empty).alias("STREAM_NAME"),
        keep(F.col("STREAM_ID"), zero_long).alias("STREAM_ID"),
        keep(F.col("facility"), empty).alias("FACILITY"),
        keep(F.col("region"), empty).alias("REGION"),
        keep(F.col("ERROR_COUNT"), zero_long).alias("ERROR_COUNT"),
        keep(F.col("TOTAL_COUNT"), zero_long).alias("TOTAL_COUNT"),
        keep(ratio_percent("TOTAL_COUNT", "ERROR_COUNT"), F.lit(0.0)).alias(metric),
        keep(F.col("host"), empty).alias("HOST"),
        keep(F.col("group_version"), empty).alias("VERSION"),
    )


def raw_reject_reason() -> Column:
    """First reason a single linear sample cannot be stored as a detail record."""
    return (
        F.when(F.col("DATE_KEY").isNull(), F.lit("bad_time"))
        .when(F.col("STREAM_ID").isNull(), F.lit("bad_stream_id"))
        .when(F.col("ERROR_COUNT").isNull() | F.col("TOTAL_COUNT").isNull(), F.lit("null_count"))
        .when(F.col("ERROR_FREE").isNull(), F.lit("null_metric"))
    )


def linear_raw_records(samples: DataFrame) -> DataFrame:
    """One detail record per sample, with the reason it cannot be stored (or null).

    The exporter's own percentage is kept as written: it is already a
    percentage, so it is not scaled. The original time text is kept.
    """
    shaped = samples.select(
        "component",
        "DATE_KEY",
        "HOUR_KEY",
        "MINUTE_KEY",
        F.col("title").alias("STREAM_NAME"),
        stream_id_from_title("title").alias("STREAM_ID"),
        F.col("facility").alias("FACILITY"),
        F.col("region").alias("REGION"),
        F.col("host").alias("HOST"),
        F.col("err").alias("ERROR_COUNT"),
        F.col("tot").alias("TOTAL_COUNT"),
        F.col("pct").alias("ERROR_FREE"),
        F.col("sample_time").alias("TIMESTAMP"),
        F.col("group_version").alias("VERSION"),
    )
    return shaped.withColumn("reject_reason", raw_reject_reason())


RAW_SINK_COLUMNS = (
    "component",
    "DATE_KEY",
    "HOUR_KEY",
    "MINUTE_KEY",
    "STREAM_NAME",
    "STREAM_ID",
    "FACILITY",
    "REGION",
    "ERROR_COUNT",
    "TOTAL_COUNT",
    "HOST",
    "ERROR_FREE",
    "TIMESTAMP",
    "VERSION",
)


def linear_raw_kept(records: DataFrame) -> DataFrame:
    """Storable detail records in the detail table's column order."""
    return select_rows_once(records, F.col("reject_reason").isNull(), RAW_SINK_COLUMNS)
