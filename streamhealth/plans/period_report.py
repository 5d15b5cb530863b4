"""Weekly and monthly service figures from one small stored summary per family, component and day.

Exports expire after a few days, summaries stay. They hold sketches, which
merge: distinct streams of a week can't be had from daily counts, nor its
quantiles from daily quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.functions.keys import bucket_start
from streamhealth.functions.metrics import percent_of
from streamhealth.operators import rio
from streamhealth.plans.jobs import all_linear_facts, all_rio_groups
from streamhealth.session import new_folder
from streamhealth.sinks.writers import overwrite_partitions

# About 0.8% error of distinct streams, and 0.3% of n in the rank of a quantile.
STREAMS_LG_K = 14
RATES_K = 1000
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5}


def daily_summaries(facts: DataFrame) -> DataFrame:
    """One row per family, component and day of ``facts`` (with ``STREAM_ID`` and ``rate``)."""
    return facts.groupBy("family", "component", "DATE_KEY").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count("rate").alias("rates"),
        F.hll_sketch_agg("STREAM_ID", STREAMS_LG_K).alias("streams"),
        F.kll_sketch_agg_double("rate", RATES_K).alias("rate_sketch"),
    )


def store_summaries(facts: DataFrame, path: str) -> None:
    """Write the summaries of the days in ``facts``, replacing those of the same family and day."""
    overwrite_partitions(daily_summaries(facts), path, ("family", "DATE_KEY"))


def periods(summaries: DataFrame) -> DataFrame:
    """Weeks from Monday and months from the first, merged from daily summaries alone."""
    day = F.to_date(bucket_start("DATE_KEY", F.lit(0), F.lit(0)))
    starts = [F.struct(F.lit(p).alias("period"), F.trunc(day, p).alias("period_start")) for p in ("week", "month")]
    merged = (
        summaries.withColumn("in", F.explode(F.array(*starts)))
        .groupBy("family", "component", "in.period", "in.period_start")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("facts").alias("facts"),
            F.hll_sketch_estimate(F.hll_union_agg("streams")).alias("approx_streams"),
            F.sum("rates").alias("rates"),
            F.kll_merge_agg_double("rate_sketch").alias("sketch"),
        )
    )
    some = F.col("rates") > 0
    quantiles = [F.when(some, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select("family", "component", "period", "period_start", "days", "facts", "approx_streams", *quantiles)


def facts_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid facts of both families with one rate in percent: availability, or rio success from counts."""
    columns = ["family", "component", "DATE_KEY", "STREAM_ID", "rate"]
    linear = all_linear_facts(spark, data_dir).withColumns({"family": F.lit("linear"), "rate": F.col("ERROR_FREE")})
    success = percent_of("SUCCESS_COUNT", F.try_add(F.col("ERROR_COUNT"), F.col("SUCCESS_COUNT")))
    rios = rio.rio_facts(all_rio_groups(spark, data_dir), with_component=True)
    return linear.select(*columns).unionByName(rios.withColumns({"family": F.lit("rio"), "rate": success}).select(*columns))


def period_service_report(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Days, facts, distinct streams and low quantiles of availability per component, week and month.

    Daily summaries are stored under ``summaries`` first, by default in a new
    shared folder; the report also covers days that are there already.
    """
    path = summaries or new_folder(spark, "daily-summaries")
    store_summaries(facts_with_rates(spark, data_dir), path)
    return periods(spark.read.parquet(path))
