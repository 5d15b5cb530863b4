"""Load log and archive housekeeping: restarts, latency, expiry and volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.functions.keys import date_key, epoch_ms_keys, minutes_between
from streamhealth.functions.parse import calendar_dates, first_calendar_date, utc_sample_time

DONE = "done"
# Days an archived export is kept before it expires.
RETENTION_DAYS = 3


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def run_date(as_of: dt.date | str | None) -> dt.date:
    """The run's date: ``as_of`` when given, else today's UTC date."""
    if as_of is None:
        return utc_today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def unfinished_loads(load_log: DataFrame) -> DataFrame:
    """Files with at least one load attempt and none that finished.

    The last attempt is the latest start, ties to the larger attempt id; it is
    found with ``max`` over a struct so attempts combine on the map side.
    """
    per_file = load_log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("started_at", "load_id", "status", "family", "component")).alias("last"),
        F.max((F.col("status") == F.lit(DONE)).cast("int")).alias("any_done"),
    )
    return per_file.where(F.coalesce(F.col("any_done"), F.lit(0)) == 0).select(
        "source_file",
        F.col("last.family").alias("family"),
        F.col("last.component").alias("component"),
        "attempts",
        F.col("last.status").alias("last_status"),
        F.col("last.started_at").alias("last_started_at"),
    )


def first_done_loads(load_log: DataFrame) -> DataFrame:
    """Per file, its earliest finished load attempt (ties to the smaller id)."""
    done = load_log.where(F.col("status") == F.lit(DONE))
    firsts = done.groupBy("source_file").agg(
        F.min(F.struct("started_at", "load_id", "finished_at", "family", "component")).alias("a")
    )
    return firsts.select(
        "source_file",
        F.col("a.family").alias("family"),
        F.col("a.component").alias("component"),
        F.col("a.started_at").alias("started_at"),
        F.col("a.finished_at").alias("finished_at"),
    )


def load_latency(first_done: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Wait after arrival and run time of finished loads, per family, component and day.

    ``arrivals`` has one row per family and file with its ``arrived_at``; files
    missing from it are skipped.
    """
    joined = first_done.join(arrivals, ["family", "source_file"], "inner")
    timed = joined.select(
        "family",
        "component",
        F.to_date("started_at").alias("load_date"),
        minutes_between(F.col("arrived_at"), F.col("started_at")).alias("wait"),
        minutes_between(F.col("started_at"), F.col("finished_at")).alias("run"),
    )
    return timed.groupBy("family", "component", "load_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.avg("wait").alias("avg_wait_minutes"),
        F.max("wait").alias("max_wait_minutes"),
        F.avg("run").alias("avg_run_minutes"),
    )


def _file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def in_archive_folder(path: Column, folder: str) -> Column:
    """True for paths directly inside ``/<folder>/archive/`` (no deeper folder)."""
    prefix = f"/{folder}/archive/"
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & ~rest.contains("/")


def expired_archive(
    archive: DataFrame,
    folder: str = "linear",
    as_of: dt.date | str | None = None,
    days: int = RETENTION_DAYS,
    catch_up: bool = False,
) -> DataFrame:
    """Archived exports of ``folder`` whose name dates them ``days`` before the run.

    By default only the day exactly ``days`` before ``as_of`` is selected, so a
    missed day is never caught up; ``catch_up`` also selects every older day.
    Any real ``yyyy_MM_dd_`` date in the name that is due is enough, whatever
    other dates stand beside it. Nothing is deleted here: the result lists what
    may be removed.
    """
    cutoff = run_date(as_of) - dt.timedelta(days=days)
    path = F.col("path")
    name = _file_name(path)
    inside = in_archive_folder(path, folder)
    if catch_up:
        due = F.exists(calendar_dates(name, trailing_underscore=True), lambda day: day <= F.lit(cutoff))
        keep = inside & due
    else:
        keep = inside & name.contains(cutoff.strftime("%Y_%m_%d_"))
    return archive.where(keep).select("path")


def archive_volume(archive: DataFrame) -> DataFrame:
    """Files and bytes per folder and per date named in the file names."""
    path = F.col("path")
    folder = F.substring(path, F.lit(1), F.length(path) - F.length(_file_name(path)) - 1)
    keyed = archive.select(
        F.when(path.contains("/"), folder).alias("folder"),
        first_calendar_date(_file_name(path), trailing_underscore=False).alias("name_date"),
        "length_bytes",
    )
    return keyed.groupBy("folder", "name_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length_bytes").alias("bytes"),
        F.count_if(F.col("length_bytes") == 0).cast("bigint").alias("empty_files"),
    )


def with_epoch_keys(archive: DataFrame) -> DataFrame:
    """UTC date text and bucket keys of each archive entry's modification time."""
    keys = epoch_ms_keys(F.col("modified_ms"))
    return archive.select(
        "path",
        "modified_ms",
        keys["date_text"].alias("date_text"),
        keys["DATE_KEY"].alias("DATE_KEY"),
        keys["HOUR_KEY"].alias("HOUR_KEY"),
        keys["MINUTE_KEY"].alias("MINUTE_KEY"),
    )


def expired_partitions(
    records: DataFrame,
    as_of: dt.date | str | None = None,
    days: int = RETENTION_DAYS,
    catch_up: bool = False,
) -> DataFrame:
    """Date partitions of a detail table due for expiry, with their record counts."""
    cutoff = run_date(as_of) - dt.timedelta(days=days)
    cutoff_key = cutoff.year * 10000 + cutoff.month * 100 + cutoff.day
    cond = (
        F.col("DATE_KEY") <= F.lit(cutoff_key) if catch_up else F.col("DATE_KEY") == F.lit(cutoff_key)
    )
    return (
        records.where(cond)
        .groupBy("component", "DATE_KEY")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def on_utc_day(export: DataFrame, day: dt.date) -> DataFrame:
    """Rows of a linear export whose UTC sample date is ``day``; columns unchanged."""
    ts = utc_sample_time("sample_time")
    key = day.year * 10000 + day.month * 100 + day.day
    # A readable sample time starts with its date, so this prefix test can be
    # pushed into the Parquet scan to skip row groups before the exact check.
    prefix = F.col("sample_time").startswith(day.isoformat())
    return export.where(prefix & (date_key(ts) == F.lit(key)))
