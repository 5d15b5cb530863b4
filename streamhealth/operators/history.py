"""The loaded fact table: cleaning, merging split buckets and upserts.

Loaded linear facts can carry three kinds of noise: placeholder rows that an
older compatibility mode wrote for invalid groups, exact repeats left by
re-runs, and buckets split over several rows because their samples arrived in
more than one export.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.functions.metrics import ratio_percent

FACT_TABLE_COLUMNS = (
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
    "ERROR_FREE",
    "HOST",
    "VERSION",
)
# A bucket of one stream location: rows sharing it are one fact.
MERGE_KEY = (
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
)
# The key a newly computed fact replaces older rows by.
UPSERT_KEY = (
    "component",
    "DATE_KEY",
    "HOUR_KEY",
    "MINUTE_KEY",
    "STREAM_NAME",
    "FACILITY",
    "REGION",
    "HOST",
    "VERSION",
)
FACT_KEY = "fact_key"
TEXT_COLUMNS = ("STREAM_NAME", "FACILITY", "REGION", "HOST", "VERSION")


def is_placeholder() -> Column:
    """True for the all-zero, all-empty rows written in place of invalid groups."""
    cond = (F.col("DATE_KEY") == 0) & (F.col("STREAM_ID") == 0)
    for c in TEXT_COLUMNS:
        cond = cond & (F.col(c) == F.lit(""))
    return F.coalesce(cond, F.lit(False))


def distinct_facts(history: DataFrame) -> DataFrame:
    """Non-placeholder rows, each distinct row once (null equals null)."""
    return history.select(*FACT_TABLE_COLUMNS).where(~is_placeholder()).dropDuplicates()


def merge_split_buckets(history: DataFrame) -> DataFrame:
    """One row per bucket of a stream location, availability recomputed from sums.

    Repeats are removed by an aggregation over all columns first. Its partial
    step runs before the shuffle, so even a row repeated very many times (a
    re-run loaded over and over) leaves each map task as a single row; only
    distinct rows reach the merge by key.
    """
    merged = (
        distinct_facts(history)
        .groupBy(*MERGE_KEY)
        .agg(
            F.try_sum("ERROR_COUNT").alias("ERROR_COUNT"),
            F.try_sum("TOTAL_COUNT").alias("TOTAL_COUNT"),
            F.count(F.lit(1)).alias("merged_rows"),
        )
    )
    return merged.select(
        *MERGE_KEY[:8],
        "ERROR_COUNT",
        "TOTAL_COUNT",
        ratio_percent("TOTAL_COUNT", "ERROR_COUNT").alias("ERROR_FREE"),
        "HOST",
        "VERSION",
        "merged_rows",
    )


def stream_daily_from_history(history: DataFrame) -> DataFrame:
    """Daily availability per stream from the cleaned fact table.

    Rows are first reduced per bucket (one small group per stream and bucket),
    then per day, so a stream holding a large share of rows is combined on the
    map side at every level instead of landing whole in one task.
    """
    per_bucket = (
        distinct_facts(history)
        .groupBy("component", "DATE_KEY", "STREAM_ID", "HOUR_KEY", "MINUTE_KEY")
        .agg(F.try_sum("ERROR_COUNT").alias("e"), F.try_sum("TOTAL_COUNT").alias("t"))
    )
    daily = per_bucket.groupBy("component", "DATE_KEY", "STREAM_ID").agg(
        F.try_sum("e").alias("ERROR_COUNT"),
        F.try_sum("t").alias("TOTAL_COUNT"),
        F.count(F.lit(1)).alias("buckets"),
    )
    return daily.select(
        "component",
        "DATE_KEY",
        "STREAM_ID",
        "ERROR_COUNT",
        "TOTAL_COUNT",
        ratio_percent("TOTAL_COUNT", "ERROR_COUNT").alias("availability"),
        "buckets",
    )


def component_daily_from_history(history: DataFrame) -> DataFrame:
    """Daily totals per component with counts of repeated and placeholder rows."""
    rows = history.select(*FACT_TABLE_COLUMNS).withColumn("placeholder", is_placeholder())
    copies = (
        rows.where(~F.col("placeholder"))
        .groupBy(*FACT_TABLE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_stream = copies.groupBy("component", "DATE_KEY", "STREAM_ID").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(F.col("copies") - 1).alias("repeat_rows"),
        F.try_sum("ERROR_COUNT").alias("e"),
        F.try_sum("TOTAL_COUNT").alias("t"),
    )
    daily = per_stream.groupBy("component", "DATE_KEY").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("repeat_rows").alias("repeat_rows"),
        F.count("STREAM_ID").alias("streams"),
        F.try_sum("e").alias("ERROR_COUNT"),
        F.try_sum("t").alias("TOTAL_COUNT"),
    )
    placeholders = (
        rows.groupBy("component")
        .agg(F.sum(F.col("placeholder").cast("bigint")).alias("placeholder_rows"))
    )
    return daily.join(placeholders, "component", "left").select(
        "component",
        "DATE_KEY",
        F.col("fact_rows").cast("bigint").alias("fact_rows"),
        F.col("repeat_rows").cast("bigint").alias("repeat_rows"),
        F.col("streams").cast("bigint").alias("streams"),
        "ERROR_COUNT",
        "TOTAL_COUNT",
        ratio_percent("TOTAL_COUNT", "ERROR_COUNT").alias("availability"),
        F.coalesce(F.col("placeholder_rows"), F.lit(0)).cast("bigint").alias("placeholder_rows"),
    )


def with_fact_key(facts: DataFrame) -> DataFrame:
    """Add ``fact_key``, a number for the key by which new facts replace old ones."""
    return facts.withColumn(FACT_KEY, F.xxhash64(*UPSERT_KEY))


def upsert_by_key(stored: DataFrame, new_facts: DataFrame, buckets: int) -> DataFrame:
    """``upsert_facts`` for a table that is stored in ``buckets`` by its ``fact_key``.

    The join is on that column alone, so stored rows stay in their buckets and
    only new facts are shuffled. Keys that share a number are told apart
    afterwards, column by column and null-safely.
    """
    new = with_fact_key(new_facts.select(*FACT_TABLE_COLUMNS)).repartition(buckets, FACT_KEY)
    replaced = new.groupBy(FACT_KEY).agg(F.collect_list(F.struct(*UPSERT_KEY)).alias("_replaced"))

    def same_key(key: Column) -> Column:
        return functools.reduce(lambda a, b: a & b, [key[c].eqNullSafe(F.col(c)) for c in UPSERT_KEY])

    joined = stored.join(replaced.hint("merge"), FACT_KEY, "left")
    stays = ~F.coalesce(F.exists("_replaced", same_key), F.lit(False))
    columns = [*FACT_TABLE_COLUMNS, FACT_KEY]
    return joined.where(stays).select(*columns).unionByName(new.select(*columns))


def upsert_facts(history: DataFrame, new_facts: DataFrame, split_by_day: bool = False) -> DataFrame:
    """Old rows whose key has no new fact, plus every new fact once.

    Keys compare null-safely, so a null region in both matches. A bucket seen
    again therefore replaces its old rows instead of adding to them. New facts
    are rollup groups, so each key occurs once among them.

    With ``split_by_day``, only days that receive new facts go through the
    key-by-key anti join: rows of other days pass through with a join against
    the set of touched days (one row per calendar day, so it is broadcast). A
    daily load into a table spanning years then shuffles a few days instead of
    the table. ``new_facts`` is read three times in that plan, so callers
    should persist it first, as ``run_fact_upsert`` does.
    """
    old = history.select(*FACT_TABLE_COLUMNS)
    new = new_facts.select(*FACT_TABLE_COLUMNS)
    keys = new.select(*UPSERT_KEY)
    if split_by_day:
        days = F.broadcast(new.select("DATE_KEY").distinct())
        untouched = old.join(days, "DATE_KEY", "left_anti").select(*FACT_TABLE_COLUMNS)
        candidates = old.join(days, "DATE_KEY", "left_semi")
    else:
        untouched, candidates = None, old
    cond = None
    for k in UPSERT_KEY:
        c = candidates[k].eqNullSafe(keys[k])
        cond = c if cond is None else cond & c
    kept = candidates.join(keys, cond, "left_anti")
    if untouched is not None:
        kept = untouched.unionByName(kept)
    return kept.unionByName(new)
