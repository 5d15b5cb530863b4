"""The published fact table: versions change at once, merges leave stored facts where they are."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from streamhealth.operators import history as hist
from streamhealth.plans import fact_table, jobs, quality
from streamhealth.sinks.versions import new_view_name, publish


def _plan(df):
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_readers_see_whole_versions_without_old_partitions(spark):
    view = new_view_name("test_facts")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "day int, text string")
    publish(rows, view, ("day",))
    opened = spark.table(view)
    publish(spark.table(view).where("day = 2"), view, ("day",))
    assert [r.text for r in spark.table(view).collect()] == ["b"]
    # A reader that had opened the old version still gets all of it.
    assert opened.count() == 2
    broken = rows.withColumn("text", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        publish(broken, view, ("day",))
    assert [r.text for r in spark.table(view).collect()] == ["b"]
    table = new_view_name("test_plain")
    rows.write.saveAsTable(table)
    with pytest.raises(ValueError, match="not a view"):
        publish(rows, table)


def test_merge_reads_stored_facts_bucket_by_bucket(spark, small_dir):
    view = new_view_name("test_bucketed")
    export = jobs.read_linear_export(spark, small_dir)
    expected = quality.fact_upsert(spark, small_dir)
    fact_table.store_facts(quality.read_fact_history(spark, small_dir), view, buckets=4)
    # The second merge replaces what the first one brought.
    for _ in range(2):
        fact_table.merge_facts(spark, export, view, buckets=4)
        merged = spark.table(view).drop(hist.FACT_KEY)
        assert merged.count() == expected.count()
        assert merged.exceptAll(expected).count() == 0
    new = jobs.all_linear_facts(spark, small_dir)
    plan = _plan(hist.upsert_by_key(spark.table(view), new, 4))
    # Between the join and the scan of the stored facts, nothing is shuffled.
    stored = plan[plan.index("SortMergeJoin") :]
    assert "Exchange" not in stored[: stored.index("FileScan")] and view in stored


def test_keys_that_share_a_number_are_told_apart(spark, monkeypatch, small_dir):
    monkeypatch.setattr(hist, "with_fact_key", lambda facts: facts.withColumn(hist.FACT_KEY, F.lit(7).cast("bigint")))
    history = quality.fact_history_dedup(spark, small_dir).limit(60).persist()
    new = history.limit(20).withColumn("ERROR_COUNT", F.lit(-1).cast("bigint")).persist()
    got = hist.upsert_by_key(hist.with_fact_key(history), new, 2).drop(hist.FACT_KEY)
    expected = hist.upsert_facts(history, new)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_a_second_repair_changes_nothing(spark, odd_dir):
    view = new_view_name("test_repair")
    fact_table.fact_history_repair(spark, odd_dir, view)
    once = spark.table(view).collect()
    report = fact_table.repair_facts(spark, view)
    assert sorted(map(str, spark.table(view).collect())) == sorted(map(str, once))
    assert report.where("rows_before <> rows_after or error_count_before <> error_count_after").count() == 0
