"""Streaming rollups: export files consumed once, in arrival order, as they land.

Two designs are offered.

*Exact, late-row tolerant* (``start_linear_rollup`` / ``start_rio_rollup``):
each micro-batch of newly landed files is rolled up to partial sums per group,
and written to a delta table partitioned by batch id with dynamic partition
overwrite. A replayed batch (after a restart between writing and committing)
therefore replaces its own partition instead of counting twice, and the
streaming checkpoint guarantees every file is taken exactly once. Facts are the
groups of all partial sums (``maintained_*_facts``): a late row updates its
bucket's group, never adds a second row, and no bucket is held back. The state
lives in the delta table, not in executor memory, so it grows with storage
rather than with the state store; ``compact`` folds the deltas into one
partition when they pile up.

*Watermarked* (``start_watermarked_linear_rollup``): Spark's own stateful
aggregation with an event-time watermark. A bucket is emitted once, when the
watermark passes its end, and rows arriving later than the watermark are
dropped. State stays bounded, at the price of finality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamhealth.functions.keys import epoch_micros
from streamhealth.functions.parse import stream_id_from_title
from streamhealth.operators import linear as lin
from streamhealth.operators import rio
from streamhealth.sinks.writers import overwrite_partitions
from streamhealth.sources.exports import LINEAR_HEADER_NAMES, with_file_columns, with_optional_columns

LINEAR_EXPORT_SCHEMA = (
    "source_file string, component string, arrived_at timestamp_ntz, sample_time string, "
    "title string, facility string, region string, host string, version string, "
    "success_count string, total string, availability_pct string"
)
RIO_EXPORT_SCHEMA = (
    "source_file string, component string, arrived_at timestamp_ntz, _time string, "
    "cRegion string, host string, streamID string, Failures string, Successes string, "
    "successRate string"
)


# Spark forgets files older than the newest one by this age, and never reads
# them. Backfilled exports are dated weeks back and must still be loaded.
NEVER_TOO_OLD = "36500d"


def _file_stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None):
    reader = (
        spark.readStream.schema(schema)
        .option("latestFirst", False)
        .option("maxFileAge", NEVER_TOO_OLD)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def csv_export_stream(
    spark: SparkSession,
    landing: str,
    header: list[str] | tuple[str, ...],
    family: str,
    files_per_batch: int | None = None,
    component: str | None = None,
) -> DataFrame:
    """Raw CSV exports landing in ``landing`` as a stream, in the stored text layout.

    ``header`` lists the exporter's column names in file order; every file's
    header line is checked against it (a file with other columns or another
    order fails the query rather than binding columns by position). Columns
    are renamed to the stored names and ``source_file``, ``component`` and
    ``arrived_at`` come from the file path and its modification time.
    """
    schema = ", ".join(f"`{c}` string" for c in header)
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("latestFirst", False)
        .option("maxFileAge", NEVER_TOO_OLD)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.csv(landing)
    if family == "linear":
        raw = raw.withColumnsRenamed({k: v for k, v in LINEAR_HEADER_NAMES.items() if k in header})
        raw = with_optional_columns(raw)
        cols = LINEAR_EXPORT_SCHEMA
    else:
        cols = RIO_EXPORT_SCHEMA
    names = [part.split()[0] for part in cols.split(", ")]
    return with_file_columns(raw, component).select(*names)


def start_rollup_from_stream(
    stream: DataFrame,
    family: str,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Roll up any export stream (for instance ``csv_export_stream``) into a delta table."""
    return _start(stream, family, state_dir, checkpoint_dir, available_now)


def _samples(export: DataFrame, family: str) -> DataFrame:
    return lin.linear_samples(export) if family == "linear" else rio.rio_samples(export)


def _linear_partials(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*lin.GROUP_KEYS).agg(
        F.try_sum("err").alias("err"),
        F.try_sum("tot").alias("tot"),
        F.count(F.lit(1)).alias("rows"),
    )


def _rio_partials(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*rio.GROUP_KEYS).agg(
        F.try_sum("err").alias("err"),
        F.try_sum("succ").alias("succ"),
        F.sum("rate").alias("rate"),
        F.count(F.lit(1)).alias("rows"),
    )


def write_batch_partials(batch: DataFrame, batch_id: int, state_dir: str, family: str) -> None:
    """Write one micro-batch's partial sums as partition ``batch_id`` of the delta table.

    The partition is overwritten, not appended, so writing the same batch again
    (a replay after a restart) leaves the table as if it had been written once.
    All rows go to one partition, so the tasks that sum them also write them.
    """
    _write_partials(_samples(batch, family), batch_id, state_dir, family)


def _write_partials(samples: DataFrame, batch_id: int, state_dir: str, family: str) -> None:
    partials = _linear_partials if family == "linear" else _rio_partials
    # As text, the number isn't part of the generated code, which every batch then shares.
    delta = partials(samples).withColumn("batch_id", F.lit(str(batch_id)))
    (
        delta.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(state_dir)
    )


def _start(
    stream: DataFrame, family: str, state_dir: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    def write_batch(samples: DataFrame, batch_id: int) -> None:
        _write_partials(samples, batch_id, state_dir, family)

    # The long parsing expressions are built once for the stream, not for each batch.
    writer = _samples(stream, family).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def start_linear_rollup(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Consume linear export files from ``landing`` into the delta table ``state_dir``."""
    stream = _file_stream(spark, landing, LINEAR_EXPORT_SCHEMA, files_per_batch)
    return _start(stream, "linear", state_dir, checkpoint_dir, available_now)


def start_rio_rollup(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Consume rio export files from ``landing`` into the delta table ``state_dir``."""
    stream = _file_stream(spark, landing, RIO_EXPORT_SCHEMA, files_per_batch)
    return _start(stream, "rio", state_dir, checkpoint_dir, available_now)


def _linear_groups_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    deltas = spark.read.parquet(state_dir)
    groups = deltas.groupBy(*lin.GROUP_KEYS).agg(
        F.try_sum("err").alias("ERROR_COUNT"),
        F.try_sum("tot").alias("TOTAL_COUNT"),
        F.sum("rows").alias("input_rows"),
    )
    return groups.withColumn("STREAM_ID", stream_id_from_title("title")).withColumn(
        "reject_reason", lin.group_reject_reason()
    )


def _rio_groups_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    deltas = spark.read.parquet(state_dir)
    groups = deltas.groupBy(*rio.GROUP_KEYS).agg(
        F.try_sum("err").alias("ERROR_COUNT"),
        F.try_sum("succ").alias("SUCCESS_COUNT"),
        (F.sum("rate") * F.lit(100)).alias("SUCCESS_RATE"),
        F.sum("rows").alias("input_rows"),
    )
    return groups.withColumn("reject_reason", rio.group_reject_reason())


def maintained_linear_facts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current linear facts of every component from the delta table, metric ``ERROR_FREE``."""
    facts = lin.linear_facts(
        _linear_groups_from_state(spark, state_dir), "ERROR_FREE", with_component=True
    )
    return facts.select(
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
        "ERROR_COUNT",
        "TOTAL_COUNT",
        "ERROR_FREE",
    )


def maintained_linear_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Currently quarantined linear groups, with their first reason."""
    return lin.linear_rejects(_linear_groups_from_state(spark, state_dir))


def maintained_rio_facts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current rio facts of every component from the delta table."""
    return rio.rio_facts(_rio_groups_from_state(spark, state_dir), with_component=True)


def maintained_rio_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Currently quarantined rio groups, with their first reason."""
    return rio.rio_rejects(_rio_groups_from_state(spark, state_dir))


def compact(spark: SparkSession, state_dir: str, compacted_dir: str, family: str) -> None:
    """Fold all deltas into one partial-sum partition written to ``compacted_dir``.

    The result has the delta layout (batch id -1), so it can replace the
    deltas it was built from once written.
    """
    keys = lin.GROUP_KEYS if family == "linear" else rio.GROUP_KEYS
    sums = ["err", "tot"] if family == "linear" else ["err", "succ"]
    deltas = spark.read.parquet(state_dir)
    aggs = [F.try_sum(c).alias(c) for c in sums] + [F.sum("rows").alias("rows")]
    if family == "rio":
        aggs.append(F.sum("rate").alias("rate"))
    folded = deltas.groupBy(*keys).agg(*aggs).withColumn("batch_id", F.lit(-1).cast("bigint"))
    overwrite_partitions(folded, compacted_dir, ("batch_id",))


def start_watermarked_linear_rollup(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    delay: str = "2 hours",
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Linear 15-minute facts finalised by an event-time watermark.

    The event time is the sample's UTC instant. Each bucket is written once,
    when the watermark (latest event time seen minus ``delay``) passes its end.
    A sample whose bucket was already written is discarded, so no bucket is
    ever written twice; Spark compares with the watermark of the previous
    micro-batch, so a late sample whose bucket is still open may yet be counted.
    Valid facts are appended to a Parquet table partitioned by ``DATE_KEY``.

    Open buckets are kept in ``state_partitions`` stores, by default as many as
    a shuffle has partitions. Every micro-batch opens and saves each of them, so
    many more than there are cores only cost time. A checkpoint keeps its number.
    """
    stream = _file_stream(spark, landing, LINEAR_EXPORT_SCHEMA, files_per_batch)
    samples = lin.linear_samples(stream).where(F.col("sample_ts").isNotNull())
    timed = samples.withColumn("event_time", F.timestamp_micros(epoch_micros(F.col("sample_ts"))))
    grouped = (
        timed.withWatermark("event_time", delay)
        .groupBy(
            F.window("event_time", "15 minutes").alias("w"),
            *lin.GROUP_KEYS,
        )
        .agg(
            F.try_sum("err").alias("ERROR_COUNT"),
            F.try_sum("tot").alias("TOTAL_COUNT"),
            F.count(F.lit(1)).alias("input_rows"),
        )
    )
    checked = grouped.withColumn("STREAM_ID", stream_id_from_title("title")).withColumn(
        "reject_reason", lin.group_reject_reason()
    )
    facts = lin.linear_facts(checked, "ERROR_FREE", with_component=True)
    writer = (
        facts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("DATE_KEY")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    if not state_partitions:
        return writer.start()
    # A stream copies the session's settings when it starts.
    shuffle = "spark.sql.shuffle.partitions"
    before = spark.conf.get(shuffle)
    spark.conf.set(shuffle, state_partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set(shuffle, before)
