"""What lies behind bad buckets: incidents across components, failing hosts and silent streams.

All reports start from one row per component, stream and 15-minute bucket (or
one per host in it). A stream's rows are bounded by the time covered, so its
windows stay small even where a stream holds a large share of all samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.functions.keys import BUCKET_MINUTES, bucket_index, bucket_start
from streamhealth.functions.metrics import ratio_percent
from streamhealth.operators.reports import bad_buckets, is_bad, usable_sums
from streamhealth.session import checkpoint_dir

STREAM = ["component", "STREAM_ID"]


def _bucket_end(start: Column) -> Column:
    return F.timestamp_add("MINUTE", F.lit(BUCKET_MINUTES), start)


def stream_incidents(buckets: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Stretches of time in which a stream was bad in at least one component at a time.

    ``buckets`` has a row per component, stream and bucket. An incident ends
    with the last bucket before one that is good, or missing, everywhere.
    ``origin`` is the component that failed in its first bucket; of several,
    the one with most errors there, then the smallest name.
    """
    # Buckets in a row share index minus rank; components bad at the same time share a rank.
    order = Window.partitionBy("STREAM_ID").orderBy("bucket_index")
    bad = bad_buckets(buckets, threshold).withColumn("incident", F.col("bucket_index") - F.dense_rank().over(order))
    # Inverted bits put large counts first without leaving the 64-bit range.
    failed = F.struct("bucket_index", F.bitwise_not("ERROR_COUNT").alias("errors"))
    per_component = bad.groupBy("STREAM_ID", "incident", "component").agg(
        F.min(failed).alias("failed"),
        F.min("bucket").alias("first"),
        F.max("bucket").alias("last"),
        F.max("bucket_index").alias("last_index"),
        F.try_sum("ERROR_COUNT").alias("ERROR_COUNT"),
        F.try_sum("TOTAL_COUNT").alias("TOTAL_COUNT"),
    )
    incidents = per_component.groupBy("STREAM_ID", "incident").agg(
        F.min(F.struct("failed", "component")).alias("origin"),
        F.min("first").alias("incident_start"),
        F.max("last").alias("last"),
        F.max("last_index").alias("last_index"),
        F.count(F.lit(1)).alias("components"),
        F.try_sum("ERROR_COUNT").alias("ERROR_COUNT"),
        F.try_sum("TOTAL_COUNT").alias("TOTAL_COUNT"),
    )
    return incidents.select(
        "STREAM_ID",
        "incident_start",
        _bucket_end(F.col("last")).alias("incident_end"),
        (F.col("last_index") - F.col("origin.failed.bucket_index") + 1).alias("buckets"),
        "components",
        F.col("origin.component").alias("origin"),
        "ERROR_COUNT",
        "TOTAL_COUNT",
    )


def _hosts_in_outages(samples: DataFrame, threshold: float) -> DataFrame:
    """Sums per host and bucket inside the outages of ``reports.outage_runs``, which ``run_id`` tells apart."""
    keys = [*STREAM, "DATE_KEY", "HOUR_KEY", "MINUTE_KEY", "host"]
    start = bucket_start()
    hosts = usable_sums(samples, keys).select(
        *STREAM, "host", start.alias("bucket"), bucket_index(start).alias("bucket_index"), "ERROR_COUNT", "TOTAL_COUNT"
    )
    # Both windows and the sums by outage use this one shuffle.
    hosts = hosts.repartition(*STREAM)
    bucket = Window.partitionBy(*STREAM, "bucket_index")
    totals = hosts.select(
        "*",
        F.try_sum("ERROR_COUNT").over(bucket).alias("errors"),
        F.try_sum("TOTAL_COUNT").over(bucket).alias("total"),
    )
    order = Window.partitionBy(*STREAM).orderBy("bucket_index")
    bad = totals.where(is_bad(F.col("total"), F.col("errors"), threshold))
    return bad.withColumn("run_id", F.col("bucket_index") - F.dense_rank().over(order))


def outage_hosts(samples: DataFrame, threshold: float = 95.0) -> DataFrame:
    """For each outage of a stream, the host with most errors and how the others did without it.

    Hosts tie to the smallest name, null last. ``healthy_without_host`` is null
    where no other host has observations.
    """
    per_host = _hosts_in_outages(samples, threshold).groupBy(*STREAM, "run_id", "host").agg(
        F.min("bucket").alias("first"),
        F.try_sum("ERROR_COUNT").alias("host_error_count"),
        F.try_sum("TOTAL_COUNT").alias("host_total_count"),
    )
    run = Window.partitionBy(*STREAM, "run_id")
    ranked = per_host.select(
        "*",
        F.min("first").over(run).alias("run_start"),
        F.count(F.lit(1)).over(run).alias("hosts"),
        F.try_subtract(F.try_sum("host_error_count").over(run), F.col("host_error_count")).alias("rest_errors"),
        F.try_subtract(F.try_sum("host_total_count").over(run), F.col("host_total_count")).alias("rest_total"),
        F.row_number()
        .over(run.orderBy(F.col("host_error_count").desc_nulls_last(), F.col("host").asc_nulls_last()))
        .alias("rank"),
    )
    rest = F.when(F.col("hosts") > 1, ratio_percent("rest_total", "rest_errors"))
    worst = ranked.where("rank = 1").withColumn("rest_availability", rest)
    return worst.select(
        *STREAM,
        "run_start",
        "hosts",
        "host",
        "host_error_count",
        "host_total_count",
        "rest_availability",
        (F.col("rest_availability") >= F.lit(threshold)).alias("healthy_without_host"),
    )


def outage_groups(samples: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Outages that share a failing host at the same time, directly or through others, as groups.

    A group is named by its first outage: earliest start, then smallest
    component and stream id. A null host links nothing.

    Each round hands the smallest name among an outage's neighbours on, and then
    that outage's own name, so long chains shorten quickly. Outages meet at
    their failing hosts, never pair by pair.
    """
    checkpoint_dir(samples.sparkSession)
    hosts = _hosts_in_outages(samples, threshold)
    start = F.min("bucket").over(Window.partitionBy(*STREAM, "run_id"))
    # Ordered as groups are named.
    named = hosts.withColumn("outage", F.struct(start.alias("start"), F.col("component"), F.col("STREAM_ID").alias("stream")))
    fails = F.col("host").isNotNull() & is_bad(F.col("TOTAL_COUNT"), F.col("ERROR_COUNT"), threshold)
    meetings = named.select("outage", F.when(fails, F.struct("host", "bucket_index")).alias("at")).distinct().checkpoint()
    links = meetings.where("at is not null")
    groups = meetings.select("outage").distinct().select("outage", F.col("outage").alias("group"))
    while True:
        nearest = links.join(groups, "outage").groupBy("at").agg(F.min("group").alias("near"))
        lower = links.join(nearest, "at").groupBy("outage").agg(F.min("near").alias("near"))
        told = groups.join(lower, "outage", "left").select("outage", "group", F.coalesce("near", "group").alias("near"))
        ahead = told.select(F.col("outage").alias("near"), F.col("near").alias("next"))
        # An outage's name is never larger than its own place in the order.
        moved = told.join(ahead, "near").select("outage", F.col("group").alias("was"), F.least("near", "next").alias("group"))
        moved = moved.checkpoint()
        groups = moved.select("outage", "group")
        if moved.where(F.col("group") < F.col("was")).isEmpty():
            break
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_outages"))
    return groups.join(sizes, "group").select(
        "outage.component",
        F.col("outage.stream").alias("STREAM_ID"),
        F.col("outage.start").alias("run_start"),
        F.col("group.start").alias("group_start"),
        F.col("group.component").alias("group_component"),
        F.col("group.stream").alias("group_stream_id"),
        "group_outages",
    )


def stream_silences(buckets: DataFrame, min_buckets: int = 4) -> DataFrame:
    """Stretches of at least ``min_buckets`` buckets in which a stream sent nothing though its component did.

    Buckets in which the whole component was quiet don't count, nor does the
    time before a stream's first sample. ``resumed_at`` is null for a stream
    that has not come back.
    """
    # One row for each bucket of a component: its place among the component's buckets.
    live = buckets.groupBy("component", "bucket").agg(F.count(F.lit(1)).alias("streams"))
    order = Window.partitionBy("component").orderBy("bucket")
    live = live.select(
        "component",
        "bucket",
        F.row_number().over(order).cast("bigint").alias("place"),
        F.lead("bucket").over(order).alias("silence_start"),
        F.count(F.lit(1)).over(Window.partitionBy("component")).alias("places"),
    )
    own = Window.partitionBy(*STREAM).orderBy("place")
    placed = buckets.select(*STREAM, "bucket").join(live, ["component", "bucket"])
    gaps = placed.select(
        *STREAM,
        "silence_start",
        F.lead("bucket").over(own).alias("resumed_at"),
        (F.coalesce(F.lead("place").over(own), F.col("places") + 1) - F.col("place") - 1).alias("missed_buckets"),
    )
    return gaps.where(F.col("missed_buckets") >= min_buckets)
