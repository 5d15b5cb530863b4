"""Rio-family rollup: samples to 15-minute facts in fixed local time.

Rio samples carry explicit ``Failures`` and ``Successes`` counters and a
sampled ``successRate`` fraction. Buckets are taken in a fixed UTC-5 local
clock (no daylight saving) from the clock digits of ``_time``; an offset
written in the text is ignored. Facts are grouped per local bucket, region,
host and stream id. The stored ``SUCCESS_RATE`` is the *sum* of the sampled
rates times 100, so it can exceed 100; the true rate is available from the
two count columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.functions.keys import time_keys
from streamhealth.operators.rows import select_rows_once
from streamhealth.functions.parse import (
    decimal_number,
    rio_clock_time,
    shift_hours,
    strict_long,
)

# Fixed offset of the rio local clock from UTC, in hours.
RIO_UTC_OFFSET_HOURS = -5

GROUP_KEYS = ("component", "DATE_KEY", "HOUR_KEY", "MINUTE_KEY", "cRegion", "host", "STREAM_ID")
REJECT_REASONS = ("bad_time", "bad_stream_id", "null_count")


def rio_samples(
    export: DataFrame, component: str | None = None, utc_offset_hours: int = RIO_UTC_OFFSET_HOURS
) -> DataFrame:
    """Parse rio export rows: local bucket keys, stream id, counts and rate.

    Adds ``clock_utc`` (the unshifted clock reading), ``local_ts``, the three
    local keys, ``STREAM_ID``, ``err``, ``succ`` and ``rate`` (a fraction).
    """
    df = export
    if component is not None:
        df = df.where(F.col("component") == F.lit(component))
    parsed = df.select(
        "*",
        rio_clock_time("_time").alias("clock_utc"),
        strict_long("streamID").alias("STREAM_ID"),
        strict_long("Failures").alias("err"),
        strict_long("Successes").alias("succ"),
        decimal_number("successRate").alias("rate"),
    )
    parsed = parsed.withColumn("local_ts", shift_hours(F.col("clock_utc"), utc_offset_hours))
    return parsed.withColumns(time_keys(F.col("local_ts")))


def group_reject_reason() -> Column:
    """First reason a rolled-up rio group cannot become a fact, else null."""
    return (
        F.when(
            F.col("DATE_KEY").isNull() | F.col("HOUR_KEY").isNull() | F.col("MINUTE_KEY").isNull(),
            F.lit("bad_time"),
        )
        .when(F.col("STREAM_ID").isNull(), F.lit("bad_stream_id"))
        .when(
            F.col("ERROR_COUNT").isNull()
            | F.col("SUCCESS_COUNT").isNull()
            | F.col("SUCCESS_RATE").isNull(),
            F.lit("null_count"),
        )
    )


def rio_groups(samples: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Roll rio samples up per local bucket, region, host and stream id."""
    keys = GROUP_KEYS + tuple(extra_keys)
    grouped = samples.groupBy(*keys).agg(
        F.try_sum("err").alias("ERROR_COUNT"),
        F.try_sum("succ").alias("SUCCESS_COUNT"),
        (F.sum("rate") * F.lit(100)).alias("SUCCESS_RATE"),
        F.count(F.lit(1)).alias("input_rows"),
    )
    return grouped.withColumn("reject_reason", group_reject_reason())


FACT_COLUMNS = (
    "DATE_KEY",
    "HOUR_KEY",
    "MINUTE_KEY",
    "REGION",
    "HOST",
    "STREAM_ID",
    "ERROR_COUNT",
    "SUCCESS_COUNT",
    "SUCCESS_RATE",
)


def _renamed(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"cRegion": "REGION", "host": "HOST"})


def rio_facts(groups: DataFrame, with_component: bool = False) -> DataFrame:
    """Valid groups in the stored nine-column fact layout."""
    cols = (("component",) if with_component else ()) + FACT_COLUMNS
    return _renamed(groups.where(F.col("reject_reason").isNull())).select(*cols)


def rio_rejects(groups: DataFrame) -> DataFrame:
    """Groups that cannot become facts, with their first reason and input size."""
    return _renamed(groups.where(F.col("reject_reason").isNotNull())).select(
        "component", *FACT_COLUMNS, "input_rows", "reject_reason"
    )


def rio_sentinel_facts(groups: DataFrame) -> DataFrame:
    """Compatibility layout: every invalid rio group becomes an all-zero, all-empty row."""
    bad = F.col("reject_reason").isNotNull()

    def keep(c: str, blank: Column) -> Column:
        return F.when(bad, blank).otherwise(F.col(c)).alias(c)

    zero_int, zero_long, empty = F.lit(0).cast("int"), F.lit(0).cast("bigint"), F.lit("")
    return _renamed(groups).select(
        keep("DATE_KEY", zero_int),
        keep("HOUR_KEY", zero_int),
        keep("MINUTE_KEY", zero_int),
        keep("REGION", empty),
        keep("HOST", empty),
        keep("STREAM_ID", zero_long),
        keep("ERROR_COUNT", zero_long),
        keep("SUCCESS_COUNT", zero_long),
        keep("SUCCESS_RATE", F.lit(0.0)),
    )


def raw_reject_reason() -> Column:
    """First reason a single rio sample cannot be stored as a detail record."""
    return (
        F.when(F.col("DATE_KEY").isNull(), F.lit("bad_time"))
        .when(F.col("STREAM_ID").isNull(), F.lit("bad_stream_id"))
        .when(
            F.col("ERROR_COUNT").isNull() | F.col("SUCCESS_COUNT").isNull(), F.lit("null_count")
        )
        .when(F.col("SUCCESS_RATE").isNull(), F.lit("null_metric"))
    )


RAW_COLUMNS = (
    "component",
    "DATE_KEY",
    "HOUR_KEY",
    "MINUTE_KEY",
    "REGION",
    "HOST",
    "STREAM_ID",
    "ERROR_COUNT",
    "SUCCESS_COUNT",
    "SUCCESS_RATE",
    "TIMESTAMP",
)


def rio_raw_records(samples: DataFrame) -> DataFrame:
    """One detail record per rio sample, rate scaled to a percentage, with a reason."""
    shaped = samples.select(
        "component",
        "DATE_KEY",
        "HOUR_KEY",
        "MINUTE_KEY",
        F.col("cRegion").alias("REGION"),
        F.col("host").alias("HOST"),
        "STREAM_ID",
        F.col("err").alias("ERROR_COUNT"),
        F.col("succ").alias("SUCCESS_COUNT"),
        (F.col("rate") * F.lit(100)).alias("SUCCESS_RATE"),
        F.col("_time").alias("TIMESTAMP"),
    )
    return shaped.withColumn("reject_reason", raw_reject_reason())


def rio_raw_kept(records: DataFrame) -> DataFrame:
    """Storable rio detail records."""
    return select_rows_once(records, F.col("reject_reason").isNull(), RAW_COLUMNS)


def flag_usable(samples: DataFrame) -> DataFrame:
    """Add ``ok``: the sample has a local bucket, a stream id and both integer counts."""
    return samples.withColumn(
        "ok",
        F.col("local_ts").isNotNull()
        & F.col("STREAM_ID").isNotNull()
        & F.col("err").isNotNull()
        & F.col("succ").isNotNull(),
    )
