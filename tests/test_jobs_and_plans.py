"""Whole jobs with writes, replays and restarts, properties, and plan shape."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from streamhealth.operators import linear as lin
from streamhealth.plans import jobs, lifecycle, quality, reports
from streamhealth.sources.tables import read_table
from streamhealth.streaming import rollup


def _fresh(scratch_dir: str) -> str:
    return tempfile.mkdtemp(dir=scratch_dir)


def test_linear_job_writes_facts_and_rejects(spark, small_dir, scratch_dir):
    out = _fresh(scratch_dir)
    export = jobs.read_linear_export(spark, small_dir)
    table = jobs.run_linear_job(export, "Pillar", out, rejects_path=out)
    assert table == "w_pillar_raw_streams_15m_a"
    written = spark.read.parquet(os.path.join(out, table))
    expected = jobs.pillar_job(spark, small_dir)
    assert written.select(*expected.columns).exceptAll(expected).count() == 0
    assert written.count() == expected.count()
    rejects = spark.read.parquet(os.path.join(out, table + "_rejects"))
    assert rejects.count() == jobs.linear_rejects(spark, small_dir).where(
        F.col("component") == "pillar"
    ).count()


def test_component_must_be_an_identifier(spark, small_dir):
    export = jobs.read_linear_export(spark, small_dir)
    try:
        jobs.run_linear_job(export, "pillar; drop table x", "/nonexistent")
    except ValueError:
        return
    raise AssertionError("a non-identifier component was accepted")


def test_incremental_load_is_idempotent(spark, small_dir, scratch_dir):
    root = _fresh(scratch_dir)
    log_path, facts_path = os.path.join(root, "log"), os.path.join(root, "facts")
    # Start from the stored load log, keeping only attempts that did not finish.
    read_table(spark, small_dir, "loaded_files").where(F.col("status") != "done").write.parquet(
        log_path
    )
    export = jobs.read_linear_export(spark, small_dir)
    first = lifecycle.run_incremental_load(spark, export, "linear", log_path, facts_path).count()
    assert first == export.select("source_file").distinct().count()
    facts = spark.read.parquet(facts_path)
    expected = lifecycle.linear_new_file_facts(
        export, spark.createDataFrame([], "source_file string, status string")
    )
    assert facts.count() == expected.count()
    again = lifecycle.run_incremental_load(spark, export, "linear", log_path, facts_path).count()
    assert again == 0
    assert spark.read.parquet(facts_path).count() == expected.count()


def test_fact_upsert_replaces_table_atomically(spark, small_dir, scratch_dir):
    history = read_table(spark, small_dir, "fact_history")
    history.write.mode("overwrite").saveAsTable("facts_for_upsert")
    before = spark.sql("DESCRIBE TABLE EXTENDED facts_for_upsert").where("col_name = 'Location'").first()[1]
    versions = _fresh(scratch_dir)
    new_dir = quality.run_fact_upsert(
        spark, jobs.read_linear_export(spark, small_dir), "facts_for_upsert", versions
    )
    after = spark.sql("DESCRIBE TABLE EXTENDED facts_for_upsert").where("col_name = 'Location'").first()[1]
    assert after.endswith(new_dir) and after != before
    # The old version is untouched: a reader that resolved it earlier still sees it whole.
    assert spark.read.parquet(before).count() == history.count()
    merged = spark.table("facts_for_upsert")
    expected = quality.fact_upsert(spark, small_dir)
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).count() == 0


def test_stream_rollup_restarts_without_loss_or_double_count(spark, small_dir, scratch_dir):
    root = _fresh(scratch_dir)
    landing, state, ckpt = (os.path.join(root, n) for n in ("landing", "state", "ckpt"))
    export = read_table(spark, small_dir, "linear_export")
    files = sorted(r[0] for r in export.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    for i, chunk in enumerate((half, files[len(half):])):
        export.where(F.col("source_file").isin(chunk)).write.parquet(os.path.join(landing, f"w{i}"))
        query = rollup.start_linear_rollup(spark, os.path.join(landing, "*", "*.parquet"), state, ckpt)
        query.awaitTermination()
    # A third start with nothing new must add nothing.
    rollup.start_linear_rollup(spark, os.path.join(landing, "*", "*.parquet"), state, ckpt).awaitTermination()
    got = rollup.maintained_linear_facts(spark, state)
    expected = jobs.all_linear_facts(spark, small_dir).select(*got.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_facts_and_rejects_account_for_all_input(spark, mid_dir):
    assert quality.fact_reconcile(spark, mid_dir).where(~F.col("balanced")).count() == 0
    assert quality.rio_reconcile(spark, mid_dir).where(~F.col("balanced")).count() == 0


def test_pillar_versions_sum_to_unversioned_rollup(spark, mid_dir):
    samples = lin.linear_samples(jobs.read_linear_export(spark, mid_dir), "pillar")
    by_version = lin.linear_groups(samples).groupBy("DATE_KEY", "title").agg(
        F.sum("ERROR_COUNT").alias("e"), F.sum("TOTAL_COUNT").alias("t")
    )
    flat = samples.groupBy("DATE_KEY", "title").agg(F.sum("err").alias("e"), F.sum("tot").alias("t"))
    assert by_version.exceptAll(flat).count() == 0


def test_approximate_distinct_streams_within_five_percent(spark, mid_dir):
    approx = reports.approx_distinct_streams(spark, mid_dir)
    valid = reports.valid_linear(spark, mid_dir).where("ok").select(
        F.lit("linear").alias("family"), "component", "DATE_KEY", "STREAM_ID"
    )
    exact = valid.groupBy("family", "component", "DATE_KEY").agg(
        F.countDistinct("STREAM_ID").alias("exact")
    )
    joined = approx.join(exact, ["family", "component", "DATE_KEY"])
    assert joined.count() == exact.count()
    bad = joined.where(F.abs(F.col("approx_streams") - F.col("exact")) > F.col("exact") * 0.05)
    assert bad.count() == 0


def test_approximate_quantiles_within_one_percent_rank(spark, mid_dir):
    approx = {(r["component"], r["DATE_KEY"]): r for r in reports.approx_availability_quantiles(spark, mid_dir).collect()}
    facts = jobs.all_linear_facts(spark, mid_dir).select("component", "DATE_KEY", "ERROR_FREE")
    values: dict = {}
    for r in facts.collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert set(values) == set(approx)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, int(n * 0.01))
        row = approx[key]
        assert row["facts"] == n
        for q, col in ((0.01, "p01"), (0.05, "p05"), (0.5, "p50")):
            rank = max(1, math.ceil(q * n))
            window = vals[max(0, rank - 1 - slack): min(n, rank + slack)]
            assert row[col] in window


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_plan_has_one_shuffle_and_no_python(spark, mid_dir):
    export = read_table(spark, mid_dir, "linear_export")
    groups = jobs.linear_component_groups(export, "pillar")
    plan = _plan(lin.linear_facts(groups, "ERROR_FREE"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(component,pillar)" in plan
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_bucket_merge_combines_repeats_before_each_shuffle(spark, mid_dir):
    plan = _plan(quality.fact_bucket_merge(spark, mid_dir))
    lines = [ln.strip(" +-:") for ln in plan.splitlines()]
    exchanges = [i for i, ln in enumerate(lines) if ln.startswith("Exchange")]
    assert exchanges
    for i in exchanges:
        assert lines[i + 1].startswith("HashAggregate")


def test_top_k_limits_before_the_shuffle(spark, mid_dir):
    plan = _plan(reports.worst_streams_daily(spark, mid_dir))
    assert "WindowGroupLimit" in plan


def test_day_filter_reaches_the_scan(spark, mid_dir):
    plan = _plan(lifecycle.today_filter(spark, mid_dir, as_of="2026-03-20"))
    assert "StringStartsWith(sample_time,2026-03-20)" in plan


def test_raw_sink_partitions_by_component_and_day(spark, small_dir, scratch_dir):
    from streamhealth.operators import linear as lin_ops

    root = _fresh(scratch_dir)
    records = lin_ops.linear_raw_records(lin_ops.linear_samples(jobs.read_linear_export(spark, small_dir)))
    folders = jobs.run_raw_sink(records, root, "linear")
    kept = jobs.linear_raw_sink(spark, small_dir)
    table = spark.read.parquet(folders["stored"])
    assert table.count() == kept.count()
    rejected = spark.read.parquet(folders["rejected"])
    assert rejected.count() == records.where(F.col("reject_reason").isNotNull()).count()
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0
    one_day = table.where((F.col("component") == "pillar") & (F.col("DATE_KEY") == 20260310))
    plan = _plan(one_day)
    assert "PartitionFilters" in plan and "20260310" in plan
    expected = kept.where((F.col("component") == "pillar") & (F.col("DATE_KEY") == 20260310))
    assert one_day.select(*expected.columns).exceptAll(expected).count() == 0


def test_rollups_split_into_facts_and_rejects(spark, mid_dir):
    for component in ("edgecache", "pillar"):
        groups = jobs.linear_rollup(spark, mid_dir, component)
        facts = jobs.linear_job(spark, mid_dir, component)
        assert groups.where(F.col("reject_reason").isNull()).count() == facts.count()
        rejected = jobs.linear_rejects(spark, mid_dir).where(F.col("component") == component)
        assert groups.where(F.col("reject_reason").isNotNull()).count() == rejected.count()
    rio_groups = jobs.rio_rollup(spark, mid_dir)
    assert rio_groups.where(F.col("reject_reason").isNull()).count() == jobs.rio_job(spark, mid_dir).count()


def test_key_jobs_cover_every_sample(spark, mid_dir):
    assert jobs.utc_time_keys(spark, mid_dir).count() == jobs.linear_raw(spark, mid_dir).count()
    assert jobs.rio_local_time_keys(spark, mid_dir).count() == jobs.rio_raw(spark, mid_dir).count()
    assert jobs.rio_sql_view(spark, mid_dir).count() == jobs.rio_raw(spark, mid_dir).count()


def test_component_routing(spark, mid_dir):
    routes = {(r["family"], r["component"]): r for r in jobs.component_routing(spark, mid_dir).collect()}
    assert routes[("linear", "pillar")]["fact_table"] == "w_pillar_raw_streams_15m_a"
    assert routes[("linear", "pillar")]["metric_column"] == "ERROR_FREE"
    assert routes[("linear", "edgecache")]["metric_column"] == "AVAILABILITY"
    assert routes[("rio", "recorder")]["fact_table"] == "rio_recorder_availability_15m_a"


def test_repartitioning_and_session_zone_change_nothing(spark, mid_dir):
    export = read_table(spark, mid_dir, "linear_export")
    base = lin.linear_facts(lin.linear_groups(lin.linear_samples(export)), "ERROR_FREE", True)
    shuffled = lin.linear_facts(
        lin.linear_groups(lin.linear_samples(export.repartition(7, "host"))), "ERROR_FREE", True
    )
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0
    # DataFrames are lazy, so results are collected before the zone changes.
    base_rows = sorted(map(tuple, base.collect()), key=repr)
    before = sorted(map(tuple, quality.late_rows(spark, mid_dir).collect()), key=repr)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with a half-hour offset and no daylight saving, far from UTC.
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        again = lin.linear_facts(lin.linear_groups(lin.linear_samples(export)), "ERROR_FREE", True)
        assert sorted(map(tuple, again.collect()), key=repr) == base_rows
        late = sorted(map(tuple, quality.late_rows(spark, mid_dir).collect()), key=repr)
        assert late == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_facts_round_trip_through_csv_and_parquet(spark, small_dir, scratch_dir):
    facts = jobs.pillar_job(spark, small_dir)
    root = _fresh(scratch_dir)
    # Versions such as '3.2.1 ' keep their spaces only if the CSV writer and
    # reader are told not to trim, and '' stays apart from null only with a
    # null marker of its own.
    keep_spaces = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "nullValue": "\\N",
    }
    facts.write.options(header=True, **keep_spaces).csv(os.path.join(root, "csv"))
    facts.write.parquet(os.path.join(root, "parquet"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in facts.schema.fields)
    from_csv = (
        spark.read.schema(schema)
        .options(header=True, enforceSchema=False, **keep_spaces)
        .csv(os.path.join(root, "csv"))
    )
    from_parquet = spark.read.parquet(os.path.join(root, "parquet"))
    for back in (from_csv, from_parquet):
        assert back.count() == facts.count()
        # Doubles pass through text, so compare them rounded.
        rounded = [F.round(c, 9).alias(c) if c == "ERROR_FREE" else F.col(c) for c in facts.columns]
        assert back.select(*rounded).exceptAll(facts.select(*rounded)).count() == 0


def test_rio_job_and_incremental_load_write_once(spark, small_dir, scratch_dir):
    out = _fresh(scratch_dir)
    export = jobs.read_rio_export(spark, small_dir)
    table = jobs.run_rio_job(export, "Recorder", out, rejects_path=out)
    assert table == "rio_recorder_availability_15m_a"
    written = spark.read.parquet(os.path.join(out, table))
    expected = jobs.rio_job(spark, small_dir)
    assert written.count() == expected.count()
    assert written.select(*expected.columns).exceptAll(expected).count() == 0

    log_path, facts_path = os.path.join(out, "log"), os.path.join(out, "facts")
    added = lifecycle.run_incremental_load(spark, export, "rio", log_path, facts_path).count()
    assert added == export.select("source_file").distinct().count()
    loaded = spark.read.parquet(facts_path).count()
    assert lifecycle.run_incremental_load(spark, export, "rio", log_path, facts_path).count() == 0
    assert spark.read.parquet(facts_path).count() == loaded
    log = spark.read.parquet(log_path)
    assert log.where("status = 'done'").select("source_file").distinct().count() == added
    assert log.where("status = 'started'").count() == added
    rejects = spark.read.parquet(facts_path + "_rejects")
    assert rejects.where("reject_reason is null").count() == 0 and rejects.count() > 0


def test_upsert_split_by_day_gives_the_same_table(spark, mid_dir):
    from streamhealth.operators import history as hist

    history = read_table(spark, mid_dir, "fact_history")
    new = jobs.all_linear_facts(spark, mid_dir)
    plain = hist.upsert_facts(history, new)
    split = hist.upsert_facts(history, new, split_by_day=True)
    assert split.count() == plain.count()
    assert split.exceptAll(plain).count() == 0
    assert "BroadcastExchange" in _plan(split)


def test_missing_hours_default_span_is_the_seen_file_hours(spark, mid_dir):
    from streamhealth.operators import exports as ex

    files = ex.export_files(jobs.read_linear_export(spark, mid_dir), jobs.read_rio_export(spark, mid_dir))
    default = ex.missing_hours(files).where(F.col("family") == "linear")
    bounds = files.where(F.col("family") == "linear").agg(F.min("file_hour"), F.max("file_hour")).first()
    explicit = ex.missing_hours(files, bounds[0], bounds[1]).where(F.col("family") == "linear")
    assert default.count() == explicit.count() > 0
    assert default.exceptAll(explicit).count() == 0


def test_rio_rollup_plan_and_row_selection_plan(spark, mid_dir):
    export = read_table(spark, mid_dir, "rio_export")
    plan = _plan(jobs.rio.rio_facts(jobs.rio_component_groups(export, "recorder")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EqualTo(component,recorder)" in plan
    # Row-level outputs select through a generator, so no filter repeats the parsers.
    late = _plan(quality.late_rows(spark, mid_dir))
    assert "Generate" in late
    assert "RLIKE" not in "".join(ln for ln in late.splitlines() if "Filter" in ln)
