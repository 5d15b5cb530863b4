"""Availability of a stream next to that of another source or time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.functions.keys import bucket_start
from streamhealth.functions.metrics import percent_of, ratio_percent
from streamhealth.operators.history import FACT_TABLE_COLUMNS

BUCKET = ("STREAM_ID", "DATE_KEY", "HOUR_KEY", "MINUTE_KEY")
DAY = ("component", "STREAM_ID", "DATE_KEY")
WEEK_DAYS = 7


def both_families(linear: DataFrame, rio: DataFrame) -> DataFrame:
    """Linear availability and rio success per stream and UTC bucket, null for a family without data there.

    Both sides have ``STREAM_ID``, UTC bucket keys and ``ok``; counts are
    ``err, tot`` and ``err, succ``. Their rows are summed together in one
    aggregation, which gives what a full outer join of two would, with one
    shuffle and nothing to match up.
    """
    ok = F.col("ok")
    none = F.lit(None).cast("bigint")
    counts = [
        linear.select(*BUCKET, "ok", F.when(ok, F.col("err")).alias("le"), F.when(ok, F.col("tot")).alias("lt"), none.alias("re"), none.alias("rs")),
        rio.select(*BUCKET, "ok", none.alias("le"), none.alias("lt"), F.when(ok, F.col("err")).alias("re"), F.when(ok, F.col("succ")).alias("rs")),
    ]
    sums = counts[0].unionByName(counts[1]).groupBy(*BUCKET).agg(
        F.try_sum("le").alias("linear_error_count"),
        F.try_sum("lt").alias("linear_total_count"),
        F.try_sum("re").alias("rio_error_count"),
        F.try_sum("rs").alias("rio_success_count"),
        F.count_if(ok).alias("usable"),
    )
    rio_total = F.try_add(F.col("rio_error_count"), F.col("rio_success_count"))
    return sums.where("usable > 0").select(
        "STREAM_ID",
        bucket_start().alias("bucket_start"),
        "linear_error_count",
        "linear_total_count",
        ratio_percent("linear_total_count", "linear_error_count").alias("linear_availability"),
        "rio_error_count",
        "rio_success_count",
        percent_of("rio_success_count", rio_total).alias("rio_success_rate"),
    )


def weekly_trend(history: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Each stream's daily availability next to that of the seven calendar days before.

    ``history`` is the loaded fact table, in which repeated rows count once and
    rows without a real date not at all; ``new_facts`` come on top. Days
    without facts add nothing, and the week is null if it has none.
    """
    loaded = history.select(*FACT_TABLE_COLUMNS).dropDuplicates().select(*DAY, "ERROR_COUNT", "TOTAL_COUNT")
    facts = loaded.unionByName(new_facts.select(*DAY, "ERROR_COUNT", "TOTAL_COUNT"))
    sums = facts.groupBy(*DAY).agg(
        F.try_sum("ERROR_COUNT").alias("ERROR_COUNT"), F.try_sum("TOTAL_COUNT").alias("TOTAL_COUNT")
    )
    midnight = bucket_start("DATE_KEY", F.lit(0), F.lit(0))
    dated = sums.withColumn("day", F.unix_date(F.to_date(midnight))).where("day is not null and DATE_KEY > 9999")
    week = Window.partitionBy("component", "STREAM_ID").orderBy("day").rangeBetween(-WEEK_DAYS, -1)
    rolled = dated.select(
        *DAY,
        "ERROR_COUNT",
        "TOTAL_COUNT",
        ratio_percent("TOTAL_COUNT", "ERROR_COUNT").alias("availability"),
        F.try_sum("ERROR_COUNT").over(week).alias("week_error_count"),
        F.try_sum("TOTAL_COUNT").over(week).alias("week_total_count"),
    )
    return rolled.withColumn("week_availability", ratio_percent("week_total_count", "week_error_count"))
