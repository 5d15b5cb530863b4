"""Exports that are dated back, lack columns or hold corrupt counters still give facts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamhealth.operators import linear as lin
from streamhealth.operators import reports as rep
from streamhealth.plans import lifecycle, quality
from streamhealth.sources.tables import RIO_EXPORT_COLUMNS
from streamhealth.streaming import rollup

# Made-up samples of one stream.
TITLE = "news_hd_8000000000000000001"
COLUMNS = [part.split()[0] for part in rollup.LINEAR_EXPORT_SCHEMA.split(", ")]


def _export(spark, *samples):
    """Rows of (sample time, title, errors, total) in the stored text layout."""
    arrived = dt.datetime(2026, 3, 7, 15)
    rows = [
        ("/linear/incoming/pillar_2026_03_07_14_a.csv", "pillar", arrived, time, title, "f", "r", "h", "1", err, tot, "0")
        for time, title, err, tot in samples
    ]
    return spark.createDataFrame(rows, rollup.LINEAR_EXPORT_SCHEMA)


def test_stream_reads_a_file_dated_before_the_newest(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    landing = os.path.join(root, "landing")

    def land(day, age_days):
        before = set(os.listdir(landing)) if os.path.isdir(landing) else set()
        row = _export(spark, (f"2026-03-{day} 14:00:00.000 UTC", TITLE, "1", "4"))
        row.coalesce(1).write.mode("append").parquet(landing)
        when = dt.datetime(2026, 3, 20).timestamp() - age_days * 86400
        for name in set(os.listdir(landing)) - before:
            os.utime(os.path.join(landing, name), (when, when))

    def load():
        stream = rollup._file_stream(spark, landing, rollup.LINEAR_EXPORT_SCHEMA, None)
        rollup.start_rollup_from_stream(
            stream, "linear", os.path.join(root, "state"), os.path.join(root, "ckpt")
        ).awaitTermination()

    land("07", 0)
    load()
    land("08", 10)
    load()
    days = {r["DATE_KEY"] for r in spark.read.parquet(os.path.join(root, "state")).collect()}
    assert days == {20260307, 20260308}


def test_extreme_counts_do_not_stop_a_job(spark):
    most = str(2**63 - 1)
    one = ("2026-03-07 14:00:00.000 UTC", TITLE, "-1", most)
    facts = lin.linear_facts(lin.linear_groups(lin.linear_samples(_export(spark, one))), "ERROR_FREE")
    assert facts.first()["ERROR_FREE"] == 100.0
    twice = lin.flag_usable(lin.linear_samples(_export(spark, one, one)))
    assert rep.usable_sums(twice, ["STREAM_ID"]).first()["TOTAL_COUNT"] is None


def test_sums_out_of_range_do_not_stop_the_reconciling_reports(spark, scratch_dir):
    most = str(2**63 - 1)
    folder = tempfile.mkdtemp(dir=scratch_dir)
    late = ("2026-03-08 14:00:00.000 UTC", TITLE, "1", "4")
    rows = [("2026-03-07 14:00:00.000 UTC", TITLE, most, most), ("2026-03-07 15:00:00.000 UTC", TITLE, most, most), late]
    _export(spark, *rows).write.parquet(f"{folder}/linear_export.parquet")
    columns = ", ".join(f"{c} string" for c in RIO_EXPORT_COLUMNS)
    sample = {"component": "recorder", "_time": "2026-03-07T14:00:00", "streamID": "7", "Failures": most, "Successes": most, "successRate": "1"}
    rio_rows = [tuple(sample.get(c) for c in RIO_EXPORT_COLUMNS)] * 2
    spark.createDataFrame(rio_rows, columns).write.parquet(f"{folder}/rio_export.parquet")
    found = {r.DATE_KEY: r for r in quality.fact_reconcile(spark, folder).collect()}
    assert (found[20260307].input_error_count, found[20260307].balanced) == (None, False)
    assert (found[20260308].input_error_count, found[20260308].balanced) == (1, True)
    assert [r.balanced for r in quality.rio_reconcile(spark, folder).collect()] == [False]
    summary = {(r.family, r.DATE_KEY): r.error_count for r in quality.daily_component_summary(spark, folder).collect()}
    assert summary == {("linear", 20260307): None, ("linear", 20260308): 1, ("rio", 20260307): 0}


def test_directory_tells_samples_of_one_second_apart(spark):
    other = "sports_8000000000000000001"
    samples = _export(
        spark,
        ("2026-03-07 14:00:00.900 UTC", TITLE, "0", "1"),
        ("2026-03-07 14:00:00.347 UTC", other, "0", "1"),
    )
    found = rep.stream_directory(lin.flag_usable(lin.linear_samples(samples))).first()
    assert found["title"] == TITLE
    assert found["first_seen"] == dt.datetime(2026, 3, 7, 14, 0, 0, 347000)
    assert found["last_seen"] == dt.datetime(2026, 3, 7, 14, 0, 0, 900000)


def test_a_load_that_stops_halfway_is_seen_as_interrupted(spark, scratch_dir, monkeypatch):
    root = tempfile.mkdtemp(dir=scratch_dir)
    export = _export(spark, ("2026-03-07 14:00:00.000 UTC", TITLE, "1", "4"), ("junk", TITLE, "1", "4"))

    def fails(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(lifecycle, "overwrite_partitions", fails)
        with pytest.raises(OSError):
            lifecycle.run_incremental_load(spark, export, "linear", f"{root}/log", f"{root}/facts")
    spark.read.parquet(f"{root}/log").write.parquet(f"{root}/loaded_files.parquet")
    assert lifecycle.interrupted_loads(spark, root).count() == 1
    assert lifecycle.run_incremental_load(spark, export, "linear", f"{root}/log", f"{root}/facts").count() == 1
    assert [r["reject_reason"] for r in spark.read.parquet(f"{root}/facts_rejects").collect()] == ["bad_time"]
    assert spark.read.parquet(f"{root}/facts").where(F.col("TOTAL_COUNT") == 4).count() == 1
