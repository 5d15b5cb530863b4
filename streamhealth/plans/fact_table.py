"""The fact table as a published view: stored by key, merged with new facts and repaired in place."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.operators import history as hist
from streamhealth.operators import linear as lin
from streamhealth.plans.quality import read_fact_history
from streamhealth.sinks.versions import new_view_name, publish

PARTITIONS = ("component", "DATE_KEY")
BUCKETS = 200


def store_facts(facts: DataFrame, view: str, buckets: int = BUCKETS) -> str:
    """Publish ``facts`` as ``view``, hashed by fact key into ``buckets`` files for later merges."""
    keyed = hist.with_fact_key(facts.select(*hist.FACT_TABLE_COLUMNS)).repartition(buckets, hist.FACT_KEY)
    return publish(keyed, view, bucket_by=(hist.FACT_KEY, buckets))


def merge_facts(spark: SparkSession, export: DataFrame, view: str, buckets: int = BUCKETS) -> str:
    """Merge facts computed from ``export`` into ``view``, as stored by ``store_facts`` with as many ``buckets``.

    Only the new facts are shuffled: stored ones are read, compared and written
    bucket by bucket.
    """
    new = lin.linear_facts(lin.linear_groups(lin.linear_samples(export)), "ERROR_FREE", True)
    # Needed twice: to find what they replace, and to be stored.
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = hist.upsert_by_key(spark.table(view), new, buckets)
        return publish(merged, view, bucket_by=(hist.FACT_KEY, buckets))
    finally:
        new.unpersist()


def repair_facts(spark: SparkSession, view: str) -> DataFrame:
    """Replace the facts behind ``view`` by a version without placeholders, repeats and split buckets.

    Returns rows, errors and observations per component and day before and
    after; both are counted on the stored versions.
    """
    old = spark.table(view)
    before = _day_sums(old, "before")
    publish(hist.merge_split_buckets(old).select(*hist.FACT_TABLE_COLUMNS), view, PARTITIONS)
    both = before.join(_day_sums(spark.table(view), "after"), list(PARTITIONS), "full")
    names = [f"{what}_{when}" for what in ("rows", "error_count", "total_count") for when in ("before", "after")]
    return both.select(*PARTITIONS, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def _day_sums(facts: DataFrame, when: str) -> DataFrame:
    return facts.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias(f"rows_{when}"),
        F.try_sum("ERROR_COUNT").alias(f"error_count_{when}"),
        F.try_sum("TOTAL_COUNT").alias(f"total_count_{when}"),
    )


def fact_history_repair(spark: SparkSession, data_dir: str, view: str | None = None) -> DataFrame:
    """Publish the loaded fact table, repair it in place and report what changed per component and day.

    ``view`` is the name to publish under; without it, a new one is used.
    """
    view = view or new_view_name("facts")
    publish(read_fact_history(spark, data_dir).select(*hist.FACT_TABLE_COLUMNS), view, PARTITIONS)
    return repair_facts(spark, view)
