"""Service reports over usable samples: availability by stream, site, host and version.

A usable linear sample has a title naming a stream, a readable UTC sample time
and both counters (column ``ok``). Availability is always recomputed as a ratio
of summed counts, never as a mean of stored percentages.

Every report aggregates all samples with ``ok`` as a mask and keeps the groups
that hold at least one usable sample. Filtering rows on parsed values first
would make Spark evaluate each parser twice (once in the pushed-down filter,
once in the projection); the mask evaluates it once.

Reports that need a per-stream sequence (outage runs, trailing hours) first
reduce samples to one row per stream and 15-minute bucket. The size of such a
sequence is bounded by the time span covered, not by the number of samples, so
even a stream holding a large share of all rows gives a small window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.functions.keys import BUCKET_MINUTES, bucket_index, bucket_start, epoch_micros
from streamhealth.functions.metrics import percent_of, ratio_percent, share_of
from streamhealth.functions.parse import utc_sample_instant

OK = "ok"


def _masked(c: Column | str) -> Column:
    return F.when(F.col(OK), F.col(c) if isinstance(c, str) else c)


def usable_groups(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Aggregate per ``keys`` and keep groups with at least one usable sample.

    The group filter is on an aggregate, so it stays above the aggregation.
    """
    out = df.groupBy(*keys).agg(*aggs, F.count_if(F.col(OK)).alias("_usable"))
    return out.where(F.col("_usable") > 0).drop("_usable")


def usable_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Errors and observations of usable samples per ``keys``."""
    return usable_groups(
        df,
        keys,
        F.try_sum(_masked("err")).alias("ERROR_COUNT"),
        F.try_sum(_masked("tot")).alias("TOTAL_COUNT"),
    )


def availability_by(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Summed counts of usable samples and availability per ``keys``."""
    return usable_sums(samples, keys).withColumn(
        "availability", ratio_percent("TOTAL_COUNT", "ERROR_COUNT")
    )


def availability_with_streams(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Availability per ``keys`` plus the number of distinct streams.

    The distinct count is taken in two aggregation levels (per stream, then per
    key) so both levels combine rows on the map side.
    """
    per_stream = usable_sums(samples, keys + ["STREAM_ID"])
    out = per_stream.groupBy(*keys).agg(
        F.count("STREAM_ID").alias("streams"),
        F.try_sum("ERROR_COUNT").alias("ERROR_COUNT"),
        F.try_sum("TOTAL_COUNT").alias("TOTAL_COUNT"),
    )
    return out.withColumn("availability", ratio_percent("TOTAL_COUNT", "ERROR_COUNT"))


def with_day_share(df: DataFrame, part: str, day_keys: list[str], name: str) -> DataFrame:
    """Add ``part`` / the day's total of ``part``.

    The window runs over already aggregated rows (one per host or version and
    day), so each partition is small.
    """
    day_total = F.sum(part).over(Window.partitionBy(*day_keys))
    return df.withColumn(name, share_of(F.col(part), day_total))


def top_streams_by_errors(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` streams with most errors per component and day (ties by id).

    A ``row_number`` filter lets Spark keep only the top ``k`` rows of each
    group within every map partition before the shuffle.
    """
    w = Window.partitionBy("component", "DATE_KEY").orderBy(
        F.col("ERROR_COUNT").desc_nulls_last(), F.col("STREAM_ID").asc_nulls_last()
    )
    ranked = daily.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "component",
        "DATE_KEY",
        F.col("rank").cast("int").alias("rank"),
        "STREAM_ID",
        "ERROR_COUNT",
        "TOTAL_COUNT",
        "availability",
    )


def stream_buckets(samples: DataFrame) -> DataFrame:
    """One row per component, stream and 15-minute bucket over all locations."""
    per_bucket = usable_sums(samples, ["component", "STREAM_ID", "DATE_KEY", "HOUR_KEY", "MINUTE_KEY"])
    start = bucket_start()
    return per_bucket.select(
        "component",
        "STREAM_ID",
        start.alias("bucket"),
        bucket_index(start).alias("bucket_index"),
        "ERROR_COUNT",
        "TOTAL_COUNT",
    )


def rio_stream_buckets(samples: DataFrame) -> DataFrame:
    """One row per rio component, stream and local 15-minute bucket.

    ``ERROR_COUNT`` sums failures and ``TOTAL_COUNT`` failures plus successes,
    so the shared run and trend logic applies unchanged.
    """
    per_bucket = usable_groups(
        samples,
        ["component", "STREAM_ID", "DATE_KEY", "HOUR_KEY", "MINUTE_KEY"],
        F.try_sum(_masked("err")).alias("ERROR_COUNT"),
        F.try_sum(_masked(F.try_add(F.col("err"), F.col("succ")))).alias("TOTAL_COUNT"),
    )
    start = bucket_start()
    return per_bucket.select(
        "component",
        "STREAM_ID",
        start.alias("bucket"),
        bucket_index(start).alias("bucket_index"),
        "ERROR_COUNT",
        "TOTAL_COUNT",
    )


def is_bad(total: Column, errors: Column, threshold: float) -> Column:
    """Whether there are observations and their availability is below ``threshold``."""
    return (total > 0) & (ratio_percent(total, errors) < F.lit(threshold))


def bad_buckets(buckets: DataFrame, threshold: float) -> DataFrame:
    """Buckets with observations and an availability below ``threshold``."""
    return buckets.where(is_bad(F.col("TOTAL_COUNT"), F.col("ERROR_COUNT"), threshold))


def outage_runs(buckets: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Maximal runs of consecutive bad buckets per stream.

    A bucket is bad when it has observations and its availability is below
    ``threshold``. Consecutive bad buckets share ``bucket_index - row_number``,
    which labels each run (gaps-and-islands), so runs come from one window and
    one aggregation.
    """
    bad = bad_buckets(buckets, threshold)
    w = Window.partitionBy("component", "STREAM_ID").orderBy("bucket_index")
    labelled = bad.withColumn("run_id", F.col("bucket_index") - F.row_number().over(w))
    runs = labelled.groupBy("component", "STREAM_ID", "run_id").agg(
        F.min("bucket").alias("run_start"),
        F.max("bucket").alias("last_bucket"),
        F.count(F.lit(1)).alias("buckets"),
        F.try_sum("ERROR_COUNT").alias("ERROR_COUNT"),
        F.try_sum("TOTAL_COUNT").alias("TOTAL_COUNT"),
    )
    return runs.select(
        "component",
        "STREAM_ID",
        "run_start",
        F.timestamp_add("MINUTE", F.lit(BUCKET_MINUTES), F.col("last_bucket")).alias("run_end"),
        "buckets",
        "ERROR_COUNT",
        "TOTAL_COUNT",
    )


def trailing_hour(buckets: DataFrame) -> DataFrame:
    """Per present bucket, sums over it and the three buckets before it by time."""
    w = (
        Window.partitionBy("component", "STREAM_ID")
        .orderBy("bucket_index")
        .rangeBetween(-3, 0)
    )
    rolled = buckets.select(
        "component",
        "STREAM_ID",
        F.col("bucket").alias("bucket_start"),
        F.try_sum("ERROR_COUNT").over(w).alias("hour_error_count"),
        F.try_sum("TOTAL_COUNT").over(w).alias("hour_total_count"),
    )
    return rolled.withColumn(
        "hour_availability", ratio_percent("hour_total_count", "hour_error_count")
    )


def bucket_coverage(samples: DataFrame, buckets_per_day: int = 96) -> DataFrame:
    """Distinct 15-minute buckets with usable data per stream and day, out of 96."""
    present = usable_groups(
        samples, ["component", "STREAM_ID", "DATE_KEY", "HOUR_KEY", "MINUTE_KEY"]
    )
    counted = present.groupBy("component", "STREAM_ID", "DATE_KEY").agg(
        F.count(F.lit(1)).cast("int").alias("buckets")
    )
    return counted.withColumn(
        "missing_buckets", (F.lit(buckets_per_day) - F.col("buckets")).cast("int")
    )


def success_rate_by(samples: DataFrame, keys: list[str], with_streams: bool) -> DataFrame:
    """Rio success from counts of usable samples per ``keys``: S / (E + S) x 100."""
    if with_streams:
        per_stream = usable_groups(
            samples,
            keys + ["STREAM_ID"],
            F.try_sum(_masked("err")).alias("e"),
            F.try_sum(_masked("succ")).alias("s"),
        )
        out = per_stream.groupBy(*keys).agg(
            F.count("STREAM_ID").alias("streams"),
            F.try_sum("e").alias("ERROR_COUNT"),
            F.try_sum("s").alias("SUCCESS_COUNT"),
        )
    else:
        out = usable_groups(
            samples,
            keys,
            F.try_sum(_masked("err")).alias("ERROR_COUNT"),
            F.try_sum(_masked("succ")).alias("SUCCESS_COUNT"),
            (F.sum(_masked("rate")) * F.lit(100)).alias("summed_rate"),
        )
    return out.withColumn(
        "success_rate",
        percent_of("SUCCESS_COUNT", F.try_add(F.col("ERROR_COUNT"), F.col("SUCCESS_COUNT"))),
    )


def stream_directory(samples: DataFrame) -> DataFrame:
    """Current title and location of each stream, its first and last sample.

    The current row is the one with the latest sample time, ties to the
    smallest title, then facility, then region, nulls last. Sample
    times keep their fraction of a second here.
    """
    # Numbers only in the large aggregation, so it hashes; what is left to order is
    # one row for each title and place of a stream.
    timed = samples.withColumn("instant", utc_sample_instant("sample_time"))
    places = usable_groups(
        timed,
        ["STREAM_ID", "component", "title", "facility", "region"],
        F.min(_masked("instant")).alias("first_seen"),
        F.max(_masked("instant")).alias("last_seen"),
        F.count_if(F.col(OK)).alias("rows"),
    )
    order = F.struct(
        (-epoch_micros(F.col("last_seen"))).alias("newest"),
        F.col("title").isNull().alias("t0"),
        F.col("title").alias("t"),
        F.col("facility").isNull().alias("f0"),
        F.col("facility").alias("f"),
        F.col("region").isNull().alias("r0"),
        F.col("region").alias("r"),
    )
    per_component = places.groupBy("STREAM_ID", "component").agg(
        F.min(order).alias("current"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("rows").alias("rows"),
    )
    streams = per_component.groupBy("STREAM_ID").agg(
        F.min("current").alias("current"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("component").alias("components"),
        F.sum("rows").alias("rows"),
    )
    return streams.select(
        "STREAM_ID",
        F.col("current.t").alias("title"),
        F.col("current.f").alias("facility"),
        F.col("current.r").alias("region"),
        "first_seen",
        "last_seen",
        "components",
        F.col("rows").cast("bigint").alias("rows"),
    )


def approx_streams(samples: DataFrame, keys: list[str], rsd: float) -> DataFrame:
    """HyperLogLog++ estimate of distinct usable stream ids per ``keys``."""
    return usable_groups(
        samples,
        keys,
        F.approx_count_distinct(_masked("STREAM_ID"), rsd).cast("bigint").alias("approx_streams"),
    )
