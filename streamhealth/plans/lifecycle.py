"""Scheduling and housekeeping jobs: incremental loads, restarts, retention, arrivals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.operators import exports as ex
from streamhealth.operators import lifecycle as lc
from streamhealth.operators import linear as lin
from streamhealth.operators import rio
from streamhealth.plans.jobs import read_linear_export, read_rio_export
from streamhealth.session import checkpoint_dir, new_folder
from streamhealth.sinks.detail_table import DetailTable
from streamhealth.sinks.writers import overwrite_partitions
from streamhealth.sources.tables import read_table

LOAD_LOG_COLUMNS = (
    "load_id",
    "source_file",
    "family",
    "component",
    "status",
    "started_at",
    "finished_at",
)


def read_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_files")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


# ---------------------------------------------------------------- load log


def interrupted_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files whose load was attempted but never finished."""
    return lc.unfinished_loads(read_load_log(spark, data_dir))


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long finished loads waited after arrival and how long they ran."""
    files = ex.export_files(read_linear_export(spark, data_dir), read_rio_export(spark, data_dir))
    arrivals = files.groupBy("family", "source_file").agg(F.min("arrived_at").alias("arrived_at"))
    return lc.load_latency(lc.first_done_loads(read_load_log(spark, data_dir)), arrivals)


def export_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from the end of a file's hour to its arrival, per component and day."""
    files = ex.export_files(read_linear_export(spark, data_dir), read_rio_export(spark, data_dir))
    return ex.arrival_delay(files)


def missing_export_hours(
    spark: SparkSession,
    data_dir: str,
    span_start: dt.datetime | str | None = None,
    span_end: dt.datetime | str | None = None,
) -> DataFrame:
    """Hours in the span in which a component delivered no export file."""
    files = ex.export_files(read_linear_export(spark, data_dir), read_rio_export(spark, data_dir))
    return ex.missing_hours(files, span_start, span_end)


# ---------------------------------------------------------------- incremental loads


def unloaded_rows(export: DataFrame, load_log: DataFrame) -> DataFrame:
    """Export rows of files without a finished load attempt.

    The finished-file list is one row per file, far smaller than the export;
    Spark broadcasts it when its measured size allows and shuffles otherwise.
    """
    done = load_log.where(F.col("status") == F.lit(lc.DONE)).select("source_file").distinct()
    return export.join(done, "source_file", "left_anti")


def new_file_groups(export: DataFrame, load_log: DataFrame, family: str) -> DataFrame:
    """Rollup groups of each not yet loaded file, valid or not."""
    new = unloaded_rows(export, load_log)
    if family == "linear":
        return lin.linear_groups(lin.linear_samples(new), extra_keys=("source_file",))
    return rio.rio_groups(rio.rio_samples(new), ("source_file",))


def linear_new_file_facts(export: DataFrame, load_log: DataFrame) -> DataFrame:
    """Facts of each not yet loaded linear file, rolled up on its own."""
    return _file_facts(new_file_groups(export, load_log, "linear"), "linear")


def _file_facts(groups: DataFrame, family: str) -> DataFrame:
    """The valid ones of rollup groups that were made file by file."""
    if family == "rio":
        valid = groups.where(F.col("reject_reason").isNull())
        return valid.withColumnsRenamed({"cRegion": "REGION", "host": "HOST"}).select(
            "source_file", "component", *rio.FACT_COLUMNS
        )
    return groups.where(F.col("reject_reason").isNull()).select(
        "source_file", *lin.fact_columns("ERROR_FREE", with_component=True)
    )


def rio_new_file_facts(export: DataFrame, load_log: DataFrame) -> DataFrame:
    """Facts of each not yet loaded rio file, rolled up on its own."""
    return _file_facts(new_file_groups(export, load_log, "rio"), "rio")


def load_groups(new: DataFrame, family: str) -> DataFrame:
    """Rollup groups of newly arrived rows, with ``skipped`` true for those that name no stream.

    Every row is in exactly one group, so the groups account for the whole input.
    """
    if family == "linear":
        flagged = new.withColumn("skipped", ~lin.names_stream())
        return lin.linear_groups(lin.linear_samples(flagged, untitled=True), ("source_file", "skipped"))
    return rio.rio_groups(rio.rio_samples(new), ("source_file",)).withColumn("skipped", F.lit(False))


def load_figures(groups: DataFrame, family: str) -> DataFrame:
    """Per file and component: input rows, and how many of them were skipped, stored and set aside."""
    skipped, valid = F.col("skipped"), F.col("reject_reason").isNull()

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("input_rows"))), F.lit(0))

    return groups.groupBy(F.lit(family).alias("family"), "source_file", "component").agg(
        F.sum("input_rows").alias("input_rows"),
        rows(skipped).alias("skipped_rows"),
        F.count_if(~skipped & valid).alias("facts"),
        rows(~skipped & valid).alias("fact_rows"),
        F.count_if(~skipped & ~valid).alias("rejected_groups"),
        rows(~skipped & ~valid).alias("rejected_rows"),
    )


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all newly arrived exports and account for each of their rows: stored, set aside or skipped.

    Facts, rejects, log and figures go to a new folder beside the checkpoints.
    """
    folder = new_folder(spark, "accounted-load")
    log = f"{folder}/log"
    read_load_log(spark, data_dir).select(*LOAD_LOG_COLUMNS).write.parquet(log)
    run_incremental_load(spark, read_linear_export(spark, data_dir), "linear", log, f"{folder}/linear_facts")
    run_incremental_load(spark, read_rio_export(spark, data_dir), "rio", log, f"{folder}/rio_facts")
    columns = ["input_rows", "skipped_rows", "facts", "fact_rows", "rejected_groups", "rejected_rows"]
    return spark.read.parquet(figures_path(log)).select("family", "source_file", "component", *columns)


def figures_path(load_log_path: str) -> str:
    """Where a load keeps its figures: next to its log."""
    return f"{load_log_path.rstrip('/')}_figures"


def linear_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts the next scheduled linear load appends, per new file."""
    return linear_new_file_facts(read_linear_export(spark, data_dir), read_load_log(spark, data_dir))


def rio_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts the next scheduled rio load appends, per new file."""
    return rio_new_file_facts(read_rio_export(spark, data_dir), read_load_log(spark, data_dir))


def incremental_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of newly arrived linear and rio exports that cannot become facts, per file."""
    log = read_load_log(spark, data_dir)
    linear = new_file_groups(read_linear_export(spark, data_dir), log, "linear").withColumn("family", F.lit("linear"))
    missing = {c: F.lit(None).cast("string") for c in ("title", "facility", "group_version")}
    rios = new_file_groups(read_rio_export(spark, data_dir), log, "rio").withColumns({"family": F.lit("rio"), **missing})
    columns = [
        "family",
        "source_file",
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
        "input_rows",
        "reject_reason",
    ]
    bad = F.col("reject_reason").isNotNull()
    rios = rios.withColumnRenamed("cRegion", "region")
    return linear.where(bad).select(*columns).unionByName(rios.where(bad).select(*columns))


def run_incremental_load(
    spark: SparkSession,
    export: DataFrame,
    family: str,
    load_log_path: str,
    facts_path: str,
    rejects_path: str | None = None,
) -> DataFrame:
    """Load every export file without a finished attempt, once, and log it as done.

    Each file is logged as started first, so a run that stops halfway shows up
    in ``interrupted_loads``. Groups that cannot become facts are written with
    their reason to ``rejects_path``, by default the facts' path with
    ``_rejects`` added.

    Facts are written partitioned by ``source_file`` with dynamic partition
    overwrite, so reloading a file (after a failed or interrupted attempt, or a
    replayed run) replaces that file's facts instead of adding them again. The
    ``done`` rows are logged only after the facts are written. Returns the log rows
    added; a run with no new file adds nothing.

    The export is read once: facts, rejects and the figures of each file
    (``load_figures``, kept in ``figures_path``) all come from the same groups.
    """
    if family not in ("linear", "rio"):
        raise ValueError(f"unknown family: {family!r}")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # Fixed before this run adds to the log that it is read from.
    checkpoint_dir(spark)
    log = _read_log_or_empty(spark, load_log_path).checkpoint()
    # Fix the groups before anything is written, so the facts and the log
    # entries describe the same files even if the log changes meanwhile.
    groups = load_groups(unloaded_rows(export, log), family).checkpoint()
    figures = load_figures(groups, family).checkpoint()
    new_files = figures.select("source_file", "component")
    named = groups.where(~F.col("skipped")).drop("skipped")
    facts = _file_facts(named, family)
    rejects = named.where(F.col("reject_reason").isNotNull())

    def entries(status: str, finished: dt.datetime | None) -> DataFrame:
        return new_files.select(
            F.xxhash64("source_file", F.lit(started.isoformat())).alias("load_id"),
            "source_file",
            F.lit(family).alias("family"),
            "component",
            F.lit(status).alias("status"),
            F.lit(started).cast("timestamp_ntz").alias("started_at"),
            F.lit(finished).cast("timestamp_ntz").alias("finished_at"),
        )

    entries("started", None).write.mode("append").parquet(load_log_path)
    overwrite_partitions(rejects, rejects_path or f"{facts_path.rstrip('/')}_rejects", ("source_file",), "parquet", True)
    overwrite_partitions(facts, facts_path, ("source_file",), "parquet", True)
    overwrite_partitions(figures, figures_path(load_log_path), ("family", "source_file"), "parquet", True)
    done = entries(lc.DONE, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    done.write.mode("append").parquet(load_log_path)
    return done


def _read_log_or_empty(spark: SparkSession, path: str) -> DataFrame:
    schema = (
        "load_id bigint, source_file string, family string, component string, status string, "
        "started_at timestamp_ntz, finished_at timestamp_ntz"
    )
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- retention and time keys


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    folder: str = "linear",
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Archived exports of ``folder`` dated exactly three days before the run date."""
    return lc.expired_archive(read_archive(spark, data_dir), folder, as_of)


def archive_retention_catch_up(
    spark: SparkSession,
    data_dir: str,
    folder: str = "linear",
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Archived exports of ``folder`` dated three or more days before the run date."""
    return lc.expired_archive(read_archive(spark, data_dir), folder, as_of, catch_up=True)


def archive_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per archive folder and per date named in the file names."""
    return lc.archive_volume(read_archive(spark, data_dir))


def epoch_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC date text and bucket keys of archive modification times."""
    return lc.with_epoch_keys(read_archive(spark, data_dir))


def raw_partition_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | str | None = None,
    catch_up: bool = False,
) -> DataFrame:
    """Date partitions of the linear detail table due for expiry, with record counts."""
    samples = lin.linear_samples(read_linear_export(spark, data_dir))
    kept = lin.linear_raw_kept(lin.linear_raw_records(samples))
    return lc.expired_partitions(kept, as_of, catch_up=catch_up)


def raw_partition_drop(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | str | None = None,
    catch_up: bool = False,
    days: int = lc.RETENTION_DAYS,
) -> DataFrame:
    """Store the linear detail records by date, delete the expired dates and count what is left.

    Calling this is the request to delete. It writes a table of its own to the
    catalog and deletes from that one alone; the table stays.
    """
    samples = lin.linear_samples(read_linear_export(spark, data_dir))
    table = DetailTable(lin.linear_raw_kept(lin.linear_raw_records(samples)), "linear_details")
    table.drop_expired(lc.run_date(as_of) - dt.timedelta(days=days), catch_up)
    return table.records().groupBy("component", "DATE_KEY").agg(F.count(F.lit(1)).alias("records"))


def today_filter(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Linear samples of the run's own UTC day."""
    return lc.on_utc_day(read_linear_export(spark, data_dir), lc.run_date(as_of))


def yesterday_filter(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Linear samples of the UTC day before the run date."""
    day = lc.run_date(as_of) - dt.timedelta(days=1)
    return lc.on_utc_day(read_linear_export(spark, data_dir), day)

