"""Incident, trend and retention reports on small tables with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from streamhealth.functions.keys import bucket_index
from streamhealth.operators import incidents, linear, rio, trends
from streamhealth.operators.history import FACT_TABLE_COLUMNS
from streamhealth.plans import lifecycle
from streamhealth.plans.reports import outage_runs, valid_linear
from streamhealth.sinks.detail_table import DetailTable
from streamhealth.sources.tables import LINEAR_EXPORT_COLUMNS, RIO_EXPORT_COLUMNS

A, B = 1000000000000000001, 1000000000000000002
MAX = 2**63 - 1


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-{text}")


def _buckets(spark, rows):
    """``component, stream, 'dd hh:mm', errors, total`` as rows of one bucket each."""
    table = spark.createDataFrame(
        [(c, s, _at(t), e, n) for c, s, t, e, n in rows],
        "component string, STREAM_ID bigint, bucket timestamp_ntz, ERROR_COUNT bigint, TOTAL_COUNT bigint",
    )
    return table.withColumn("bucket_index", bucket_index(F.col("bucket")))


def _export(spark, rows):
    """Linear export rows from ``component, stream, time, host, errors, total``."""
    filled = []
    for component, stream, time, host, errors, total in rows:
        values = {"source_file": "f", "component": component, "sample_time": time, "host": host}
        values |= {"title": f"stream {stream}", "success_count": str(errors), "total": str(total)}
        filled.append(tuple(values.get(c) for c in LINEAR_EXPORT_COLUMNS))
    return spark.createDataFrame(filled, ", ".join(f"{c} string" for c in LINEAR_EXPORT_COLUMNS))


def test_incidents_join_components_and_name_the_first(spark):
    rows = [
        # One after the other, with one bucket in both: one incident over midnight.
        ("packager", A, "01 23:30", 5, 10), ("packager", A, "01 23:45", 5, 10),
        ("edgecache", A, "01 23:45", 9, 10), ("edgecache", A, "02 00:00", 10, 10),
        # Good everywhere at 00:15, then both bad at once with equal errors.
        ("edgecache", A, "02 00:15", 0, 10),
        ("pillar", A, "02 00:30", 4, 10), ("edgecache", A, "02 00:30", 4, 10), ("packager", A, "02 00:30", 3, 10),
        # No observations and a healthy stream give nothing; more errors than observations do.
        ("pillar", B, "01 10:00", 0, 0), ("pillar", B, "01 10:15", 0, 7), ("pillar", B, "01 10:30", 9, 3),
        ("pillar", B, "01 11:00", -MAX - 1, 1), ("pillar", B, "01 11:15", MAX, 1),
    ]
    got = {tuple(r) for r in incidents.stream_incidents(_buckets(spark, rows)).collect()}
    assert got == {
        (A, _at("01 23:30"), _at("02 00:15"), 3, 2, "packager", 29, 40),
        (A, _at("02 00:30"), _at("02 00:45"), 1, 3, "edgecache", 11, 30),
        (B, _at("01 10:30"), _at("01 10:45"), 1, 1, "pillar", 9, 3),
        (B, _at("01 11:15"), _at("01 11:30"), 1, 1, "pillar", MAX, 1),
    }


def test_the_worst_host_of_an_outage(spark):
    def t(minute):
        return f"2026-03-01 10:{minute}:00.000 UTC"

    rows = [
        # Only h1 fails: the stream was healthy without it.
        ("pillar", A, t("00"), "h1", 50, 100), ("pillar", A, t("00"), "h2", 0, 100), ("pillar", A, t("15"), "h1", 90, 100),
        # Equal errors: the smaller name; a null host comes last but counts.
        ("pillar", B, t("00"), None, 50, 100), ("pillar", B, t("00"), "h9", 50, 100), ("pillar", B, t("00"), "h3", 50, 100),
        # A single host, and a good bucket that belongs to no outage.
        ("edgecache", A, t("30"), "h1", 1, 2), ("edgecache", A, t("45"), "h1", 0, 2),
    ]
    samples = linear.flag_usable(linear.linear_samples(_export(spark, rows)))
    got = {tuple(r) for r in incidents.outage_hosts(samples).collect()}
    assert got == {
        ("pillar", A, _at("01 10:00"), 2, "h1", 140, 200, 100.0, True),
        ("pillar", B, _at("01 10:00"), 3, "h3", 50, 100, 50.0, False),
        ("edgecache", A, _at("01 10:30"), 1, "h1", 1, 2, None, None),
    }


def test_silences_skip_buckets_without_any_stream(spark):
    alive = [("pillar", A, f"01 {h:02}:{m}", 0, 1) for h in (10, 11) for m in ("00", "15", "30", "45")]
    # The component is quiet from 12:00 to 13:45.
    alive += [("pillar", A, "01 14:00", 0, 1), ("pillar", A, "01 14:15", 0, 1)]
    seen = [("pillar", B, t, 0, 1) for t in ("01 10:15", "01 11:15", "01 14:15")]
    other = [("edgecache", B, "01 09:00", 0, 1)]
    got = {tuple(r) for r in incidents.stream_silences(_buckets(spark, alive + seen + other), 3).collect()}
    assert got == {
        ("pillar", B, _at("01 10:30"), _at("01 11:15"), 3),
        ("pillar", B, _at("01 11:30"), _at("01 14:15"), 3),
    }
    gone = incidents.stream_silences(_buckets(spark, alive + seen[:2]), 4).collect()
    assert [tuple(r) for r in gone] == [("pillar", B, _at("01 11:30"), None, 4)]


def test_both_families_on_one_clock(spark):
    lin = [
        ("pillar", A, "2026-03-01 10:07:00.000 UTC", "h", 1, 4),
        ("edgecache", A, "2026-03-01T10:14:59Z", "h", 0, 4),
        ("pillar", A, "2026-03-01 10:15:00 UTC", "h", 0, 0),
        ("pillar", A, "no time", "h", 1, 4),
    ]
    # The offset in the text is ignored, and so is the local clock that stored facts use.
    rios = [("2026-03-01T10:01:00.000-0700", A, "2", "6"), ("2026-03-01T10:31:00", A, "0", "0"), ("2026-03-01T10:46:00", A, "x", "1")]
    filled = [
        tuple({"_time": t, "streamID": str(s), "Failures": f, "Successes": ok}.get(c) for c in RIO_EXPORT_COLUMNS)
        for t, s, f, ok in rios
    ]
    export = spark.createDataFrame(filled, ", ".join(f"{c} string" for c in RIO_EXPORT_COLUMNS))
    got = trends.both_families(
        linear.flag_usable(linear.linear_samples(_export(spark, lin))),
        rio.flag_usable(rio.rio_samples(export, utc_offset_hours=0)),
    )
    assert {tuple(r) for r in got.collect()} == {
        (A, _at("01 10:00"), 1, 8, 87.5, 2, 6, 75.0),
        (A, _at("01 10:15"), 0, 0, None, None, None, None),
        (A, _at("01 10:30"), None, None, None, 0, 0, None),
    }


def test_weekly_trend_over_month_ends_and_gaps(spark):
    def facts(rows):
        full = [
            tuple({"component": "pillar", "DATE_KEY": d, "STREAM_ID": A, "ERROR_COUNT": e, "TOTAL_COUNT": t}.get(c) for c in FACT_TABLE_COLUMNS)
            for d, e, t in rows
        ]
        longs = ("STREAM_ID", "ERROR_COUNT", "TOTAL_COUNT")
        kinds = {c: "bigint" if c in longs else "int" if c.endswith("_KEY") else "string" for c in FACT_TABLE_COLUMNS}
        return spark.createDataFrame(full, ", ".join(f"{c} {k}" for c, k in kinds.items()))

    # A repeated row counts once; 30 February, month 13 and the zero date are no days.
    history = facts([(20260221, 1, 10), (20260228, 2, 10), (20260228, 2, 10), (20260230, 9, 9), (20261301, 9, 9), (0, 0, 0)])
    new = facts([(20260228, 2, 10), (20260301, 0, 0), (20260310, 1, 4)])
    got = {tuple(r)[2:] for r in trends.weekly_trend(history, new).collect()}
    assert got == {
        (20260221, 1, 10, 90.0, None, None, None),
        (20260228, 4, 20, 80.0, 1, 10, 90.0),
        (20260301, 0, 0, None, 4, 20, 80.0),
        (20260310, 1, 4, 75.0, None, None, None),
    }


def test_dropped_and_expired_partitions_are_all_there_were(spark, small_dir):
    for catch_up in (False, True):
        listed = lifecycle.raw_partition_retention(spark, small_dir, "2026-03-20", catch_up).collect()
        left = lifecycle.raw_partition_drop(spark, small_dir, "2026-03-20", catch_up).collect()
        every = lifecycle.raw_partition_retention(spark, small_dir, "2100-01-01", True).collect()
        assert listed and sorted(map(tuple, listed + left)) == sorted(map(tuple, every))


def test_a_second_drop_removes_nothing_more(spark):
    records = spark.createDataFrame([("a", 20260301), ("b", 20260301), ("a", 20260302), ("a", 20260304)], "component string, DATE_KEY int")
    table = DetailTable(records)
    assert table.drop_expired(dt.date(2026, 3, 2)) == [20260302]
    assert table.drop_expired(dt.date(2026, 3, 2)) == []
    assert table.drop_expired(dt.date(2026, 3, 3), catch_up=True) == [20260301]
    assert [tuple(r) for r in table.records().collect()] == [("a", 20260304)]
    assert DetailTable(records.limit(0)).drop_expired(dt.date(2026, 3, 2), catch_up=True) == []


def test_new_files_give_each_group_to_facts_or_rejects(spark, small_dir):
    rejects = lifecycle.incremental_load_rejects(spark, small_dir)
    log = lifecycle.read_load_log(spark, small_dir)
    exports = {"linear": lifecycle.read_linear_export(spark, small_dir), "rio": lifecycle.read_rio_export(spark, small_dir)}
    facts = {"linear": lifecycle.linear_incremental_load(spark, small_dir), "rio": lifecycle.rio_incremental_load(spark, small_dir)}
    for family, export in exports.items():
        groups = lifecycle.new_file_groups(export, log, family)
        own = rejects.where(F.col("family") == family)
        assert own.count() > 0 and own.where("reject_reason is null").count() == 0
        assert own.count() + facts[family].count() == groups.count()


def _groups_by_hand(samples, runs):
    """Merge groups that share a failing host and bucket, one meeting after the other."""
    sums = samples.where("ok").groupBy("component", "STREAM_ID", "DATE_KEY", "HOUR_KEY", "MINUTE_KEY", "host")
    hosts = sums.agg(F.sum("err").alias("e"), F.sum("tot").alias("t")).where("host is not null and t > 0 and (t - e) / t * 100 < 95").collect()
    ends = {(r.run_start, r.component, r.STREAM_ID): r.run_end for r in runs}
    group, first, by_stream = {key: {key} for key in ends}, {}, defaultdict(list)
    for key in ends:
        by_stream[key[1:]].append(key)
    for r in hosts:
        at = dt.datetime.strptime(str(r.DATE_KEY), "%Y%m%d") + dt.timedelta(hours=r.HOUR_KEY, minutes=r.MINUTE_KEY)
        for outage in [key for key in by_stream[r.component, r.STREAM_ID] if key[0] <= at < ends[key]]:
            other = first.setdefault((r.host, at), outage)
            joined = group[outage] | group[other]
            for member in joined:
                group[member] = joined
    return {(c, s, start, *min(members), len(members)) for (start, c, s), members in group.items()}


def test_outages_with_a_common_failing_host_are_one_group(spark):
    def at(minute):
        return f"2026-03-01 10:{minute}:00.000 UTC"

    rows = [
        # A chain: each neighbour shares a host and time, the ends share nothing.
        ("pillar", 10**18 + 5, at("15"), "h1", 9, 10), ("pillar", 10**18 + 5, at("30"), "h2", 9, 10),
        ("edgecache", 10**18 + 4, at("30"), "h2", 9, 10), ("edgecache", 10**18 + 4, at("45"), "h3", 9, 10),
        ("packager", 10**18 + 3, at("45"), "h3", 9, 10),
        # The same host at another time, a null host and a healthy host link nothing.
        ("pillar", 10**18 + 2, at("00"), "h3", 9, 10), ("pillar", 10**18 + 1, at("45"), None, 9, 10),
        ("origin_shield", 10**18 + 1, at("45"), None, 9, 10), ("origin_shield", 10**18 + 1, at("45"), "h3", 0, 1),
    ]
    samples = linear.flag_usable(linear.linear_samples(_export(spark, rows)))
    chain = (_at("01 10:15"), "pillar", 10**18 + 5, 3)
    got = {tuple(r) for r in incidents.outage_groups(samples).collect()}
    assert got == {
        ("pillar", 10**18 + 5, _at("01 10:15"), *chain),
        ("edgecache", 10**18 + 4, _at("01 10:30"), *chain),
        ("packager", 10**18 + 3, _at("01 10:45"), *chain),
        ("pillar", 10**18 + 2, _at("01 10:00"), _at("01 10:00"), "pillar", 10**18 + 2, 1),
        ("pillar", 10**18 + 1, _at("01 10:45"), _at("01 10:45"), "pillar", 10**18 + 1, 1),
        ("origin_shield", 10**18 + 1, _at("01 10:45"), _at("01 10:45"), "origin_shield", 10**18 + 1, 1),
    }


def test_outage_groups_match_a_plain_merge(spark, odd_dir):
    samples = valid_linear(spark, odd_dir).select("component", "STREAM_ID", "DATE_KEY", "HOUR_KEY", "MINUTE_KEY", "host", "err", "tot", "ok")
    runs = outage_runs(spark, odd_dir).collect()
    got = {tuple(r) for r in incidents.outage_groups(samples).collect()}
    assert len(got) == len(runs) and got == _groups_by_hand(samples, runs)
