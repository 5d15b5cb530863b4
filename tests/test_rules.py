"""Hand-worked rows for the parsing, keying, rollup and quarantine rules.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from streamhealth.functions.keys import epoch_ms_keys, minutes_between
from streamhealth.functions.parse import (
    decimal_number,
    file_hour,
    first_calendar_date,
    rio_clock_time,
    strict_long,
    utc_sample_time,
)
from streamhealth.operators import lifecycle as lc
from streamhealth.operators import rio

LINEAR_CSV = """_time,title,cFacility,cRegion,host,version,SuccessCount,Total,availability%
2024-01-15 14:00:00.000 UTC,news_8000000000000000001,fac0,east,h1,1.10,1,10,90
2024-01-15 14:14:59.000 UTC,news_8000000000000000001,fac0,east,h1,1.10,9,30,70
2024-01-15 14:05:00.000 UTC,news_8000000000000000001,fac0,east,h1,1.1,0,40,100
2024-01-15 14:15:00.000 UTC,news_8000000000000000001,fac0,east,h1,1.10,5,20,75
2024-01-15 23:59:00.000 UTC,news_8000000000000000001,fac0,,h1,,3,2,-50
2024-01-15 14:00:00.000 UTC,8000000000000000001,fac0,east,h1,1.10,1,10,90
2024-01-15 14:00:00.000 UTC,news_9999999999999999999,fac0,east,h1,1.10,1,10,90
2024-01-15 14:00:00.000 UTC,no_numeric_suffix_in_here,fac0,east,h1,1.10,1,10,90
2024-01-15 14:30:00.000 UTC,news_8000000000000000001,fac0,east,h1,1.10,0,0,0
not a time,news_8000000000000000001,fac0,east,h1,1.10,1,10,90
"""

RIO_CSV = """_time,cRegion,host,streamID,Failures,Successes,successRate
2024-01-15 04:59:00.000 UTC,east,h1,8000000000000000001,1,3,0.75
2024-01-15 05:00:00.000 UTC,east,h1,8000000000000000001,1,1,0.5
2024-01-15 05:14:59.000 UTC,east,h1,8000000000000000001,0,8,1.0
2024-07-01 03:07:00.000 UTC,east,h1,8000000000000000001,2,2,0.5
2024-01-15T14:07:00.000-0700,east,h1,8000000000000000001,3,1,0.25
"""


def _write(folder: str, family: str, name: str, text: str) -> str:
    path = os.path.join(folder, family, "incoming")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w") as fh:
        fh.write(text)
    return os.path.join(path, name)


@pytest.fixture(scope="module")
def csv_dir(scratch_dir):
    import tempfile

    return tempfile.mkdtemp(dir=scratch_dir)


def test_strict_parsers(spark):
    rows = [("5",), ("+5",), ("-1",), (" 5",), ("1e3",), ("N/A",), ("9223372036854775808",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(strict_long("s")).collect()]
    assert got == [5, 5, -1, None, None, None, None, None]
    got = [r[0] for r in df.select(decimal_number("s")).collect()]
    assert got == [5.0, 5.0, -1.0, None, None, None, 9223372036854775808.0, None]


def test_utc_sample_time_is_strict_and_zone_free(spark):
    rows = [
        ("2026-03-08 02:30:00.000 UTC",),
        ("2026-03-08T02:30:00Z",),
        ("2026-03-08 02:30:00.347 UTC",),
        ("2026-03-08 02:30:00 UTC",),
        ("2026-02-30 10:00:00.000 UTC",),
        ("2026-03-08 02:30:00.000+0100",),
        ("14/03/2026 05:17",),
        ("2026",),
        ("",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "s string").select(utc_sample_time("s").alias("t"))
    got = [r["t"] for r in df.collect()]
    want = dt.datetime(2026, 3, 8, 2, 30)
    assert got == [want, want, want, want, None, None, None, None, None, None]


def test_rio_clock_ignores_offset_and_seconds(spark):
    rows = [("2024-01-15T14:07:00.000-0700",), ("2024-01-15 14:07:59.999 UTC",), ("14/03/2026 05:17",)]
    df = spark.createDataFrame(rows, "s string").select(rio_clock_time("s").alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got == [dt.datetime(2024, 1, 15, 14, 7), dt.datetime(2024, 1, 15, 14, 7), None]


def test_epoch_keys(spark):
    now = 1705327620000
    offsets = [100, 200, 500, 1000, 5000, 10000, 12500, 101, 213, 573, 1123, 5830, 11203, 12523]
    rows = [(0,), (-1,), (now,), (now - 86_400_000,)] + [(now - o,) for o in offsets]
    df = spark.createDataFrame(rows, "ms bigint")
    keys = epoch_ms_keys(F.col("ms"))
    got = df.select(*[v.alias(k) for k, v in keys.items()]).collect()
    assert got[0]["date_text"] == "1970-01-01" and len(got[0]["date_text"]) == 10
    assert (got[1]["DATE_KEY"], got[1]["HOUR_KEY"], got[1]["MINUTE_KEY"]) == (19691231, 23, 45)
    assert (got[2]["DATE_KEY"], got[2]["HOUR_KEY"], got[2]["MINUTE_KEY"]) == (20240115, 14, 0)
    assert got[3]["date_text"] == "2024-01-14"
    for r in got[4:]:
        assert 0 <= r["HOUR_KEY"] < 24
        assert r["MINUTE_KEY"] in (0, 15, 30, 45)


def test_time_differences_ignore_daylight_saving(spark):
    # 2026-03-08 is a daylight-saving change in the tests' session zone.
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 8, 1, 0), dt.datetime(2026, 3, 8, 4, 0))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(minutes_between(F.col("a"), F.col("b"))).first()[0] == 180.0


def test_file_hour_and_calendar_dates(spark):
    rows = [
        ("/linear/incoming/origin_shield_2026_03_07_17_c00n1.csv",),
        ("/linear/archive/pillar_2026_02_30_05_x.csv",),
        ("/x/no_date_here.csv",),
    ]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(file_hour("p")).collect()]
    assert got == [dt.datetime(2026, 3, 7, 17), None, None]
    names = spark.createDataFrame(
        [("a_2026_02_30_x_2026_03_01_b",), ("x12026_03_17_",), ("2026_03_17.csv",)], "n string"
    )
    got = [r[0] for r in names.select(first_calendar_date("n", True)).collect()]
    assert got == [dt.date(2026, 3, 1), dt.date(2026, 3, 17), None]


def test_day_filters_use_as_of(spark):
    rows = [
        ("2026-03-20 00:00:00.000 UTC",),
        ("2026-03-19T23:59:59Z",),
        ("2026-03-20 10:00:00.000+0000",),
        ("2026-02-30 00:00:00.000 UTC",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "sample_time string")
    assert lc.on_utc_day(df, dt.date(2026, 3, 20)).count() == 1
    assert lc.on_utc_day(df, dt.date(2026, 3, 19)).count() == 1
    assert lc.run_date(None) == dt.datetime.now(dt.timezone.utc).date()


def test_archive_selection(spark):
    rows = [
        ("/linear/archive/pillar_2024_01_27_05.csv",),
        ("/linear/archive/pillar_2024_01_26_05.csv",),
        ("/linear/archive/pillar_2024_01_28_05.csv",),
        ("/linear/archive/pillar_2024_01_27.csv",),
        ("/rio/archive/edge_2024_01_27_05.csv",),
        ("/linear/archive/old/pillar_2024_01_20_05.csv",),
    ]
    df = spark.createDataFrame(rows, "path string")
    daily = {r[0] for r in lc.expired_archive(df, "linear", "2024-01-30").collect()}
    assert daily == {"/linear/archive/pillar_2024_01_27_05.csv"}
    catch_up = {r[0] for r in lc.expired_archive(df, "linear", "2024-01-30", catch_up=True).collect()}
    assert catch_up == {
        "/linear/archive/pillar_2024_01_27_05.csv",
        "/linear/archive/pillar_2024_01_26_05.csv",
    }


def test_sql_view_keys_match_dataframe_keys(spark, mid_dir):
    from streamhealth.plans import jobs
    from streamhealth.plans.sql_views import rio_local_keys_sql

    export = jobs.read_rio_export(spark, mid_dir)
    via_sql = rio_local_keys_sql(spark, export).select(
        "component", "DATE_KEY", "HOUR_KEY", "MINUTE_KEY", "streamID", "ErrorCount", "SuccessCount", "SuccessRate"
    )
    via_df = rio.rio_samples(export).select(
        "component", "DATE_KEY", "HOUR_KEY", "MINUTE_KEY", "STREAM_ID", "err", "succ", "rate"
    )
    assert via_sql.count() == via_df.count()
    assert via_sql.exceptAll(via_df).count() == 0


def test_csv_exports_stream_into_the_rollup(spark, csv_dir):
    import tempfile as tf

    from streamhealth.streaming import rollup

    root = tf.mkdtemp(dir=csv_dir)
    landing = os.path.join(root, "linear", "incoming")
    os.makedirs(landing)
    with open(os.path.join(landing, "pillar_2024_01_15_14_s.csv"), "w") as fh:
        fh.write(LINEAR_CSV)
    header = LINEAR_CSV.splitlines()[0].split(",")
    stream = rollup.csv_export_stream(spark, landing, header, "linear")
    state, ckpt = os.path.join(root, "state"), os.path.join(root, "ckpt")
    rollup.start_rollup_from_stream(stream, "linear", state, ckpt).awaitTermination()
    facts = rollup.maintained_linear_facts(spark, state).collect()
    assert len(facts) == 4
    assert sorted(r["ERROR_FREE"] for r in facts) == [-50.0, 75.0, 75.0, 100.0]
    assert {r["component"] for r in facts} == {"pillar"}
