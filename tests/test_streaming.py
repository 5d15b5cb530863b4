"""Stream rollups on small made-up export files: watermark semantics and compaction."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from streamhealth.streaming import rollup

COLUMNS = (
    "source_file string, component string, arrived_at timestamp_ntz, sample_time string, "
    "title string, facility string, region string, host string, version string, "
    "success_count string, total string, availability_pct string"
)
TITLE = "news_8000000000000000001"


def _file(spark, folder, name, arrived, samples):
    # Made-up samples: (sample_time, errors, total).
    rows = [
        (f"/linear/incoming/{name}", "edgecache", dt.datetime.fromisoformat(arrived), t, TITLE, "f", "r", "h", None, str(e), str(n), None)
        for t, e, n in samples
    ]
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(path)
    stamp = dt.datetime.fromisoformat(arrived).timestamp()
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def test_watermark_finalises_buckets_and_drops_late_rows(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    landing = os.path.join(root, "landing")
    out, ckpt = os.path.join(root, "facts"), os.path.join(root, "ckpt")

    def run():
        rollup.start_watermarked_linear_rollup(
            spark, os.path.join(landing, "*", "*.parquet"), out, ckpt,
            delay="10 minutes", files_per_batch=1,
        ).awaitTermination()

    _file(spark, landing, "edgecache_2024_01_15_10_a.csv", "2024-01-15 11:00:00",
          [("2024-01-15 10:00:00.000 UTC", 1, 10), ("2024-01-15 10:20:00.000 UTC", 2, 10)])
    _file(spark, landing, "edgecache_2024_01_15_12_b.csv", "2024-01-15 13:00:00",
          [("2024-01-15 12:00:00.000 UTC", 0, 10)])
    run()
    # The watermark now stands at 11:50: 10:00 and 10:15 are final, 12:00 is open.
    first = sorted((r["HOUR_KEY"], r["MINUTE_KEY"], r["ERROR_COUNT"], r["TOTAL_COUNT"]) for r in spark.read.parquet(out).collect())
    assert first == [(10, 0, 1, 10), (10, 15, 2, 10)]
    _file(spark, landing, "edgecache_2024_01_15_13_c.csv", "2024-01-15 14:00:00",
          [("2024-01-15 10:05:00.000 UTC", 7, 7), ("2024-01-15 13:00:00.000 UTC", 0, 10)])
    run()
    # The 10:05 sample belongs to a bucket already written: it is discarded, and
    # no bucket is written twice.
    second = sorted((r["HOUR_KEY"], r["MINUTE_KEY"], r["ERROR_COUNT"], r["TOTAL_COUNT"]) for r in spark.read.parquet(out).collect())
    assert second == [(10, 0, 1, 10), (10, 15, 2, 10), (12, 0, 0, 10)]


def test_compacted_deltas_give_the_same_facts(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    landing = os.path.join(root, "landing")
    _file(spark, landing, "edgecache_2024_01_15_10_a.csv", "2024-01-15 11:00:00",
          [("2024-01-15 10:00:00.000 UTC", 1, 10), ("bad", 1, 1)])
    _file(spark, landing, "edgecache_2024_01_15_11_b.csv", "2024-01-15 12:00:00",
          [("2024-01-15 10:05:00.000 UTC", 3, 10), ("2024-01-15 11:00:00.000 UTC", 0, 0)])
    state = os.path.join(root, "state")
    rollup.start_linear_rollup(
        spark, os.path.join(landing, "*", "*.parquet"), state, os.path.join(root, "ckpt"), files_per_batch=1
    ).awaitTermination()
    assert spark.read.parquet(state).select("batch_id").distinct().count() == 2
    facts = rollup.maintained_linear_facts(spark, state)
    late = facts.where((F.col("HOUR_KEY") == 10) & (F.col("MINUTE_KEY") == 0)).collect()
    assert [(r["ERROR_COUNT"], r["TOTAL_COUNT"], r["ERROR_FREE"]) for r in late] == [(4, 20, 80.0)]
    reasons = sorted(r["reject_reason"] for r in rollup.maintained_linear_rejects(spark, state).collect())
    assert reasons == ["bad_time", "zero_total"]
    compacted = os.path.join(root, "compacted")
    rollup.compact(spark, state, compacted, "linear")
    again = rollup.maintained_linear_facts(spark, compacted)
    assert again.exceptAll(facts).count() == 0 and facts.exceptAll(again).count() == 0


def test_replayed_batch_replaces_its_own_partials(spark, small_dir, scratch_dir):
    from streamhealth.plans import jobs
    from streamhealth.sources.tables import read_table

    state = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "state")
    export = read_table(spark, small_dir, "linear_export")
    files = sorted(r[0] for r in export.select("source_file").distinct().collect())
    first, rest = export.where(F.col("source_file") == files[0]), export.where(F.col("source_file") != files[0])
    rollup.write_batch_partials(first, 0, state, "linear")
    rollup.write_batch_partials(rest, 1, state, "linear")
    rollup.write_batch_partials(rest, 1, state, "linear")
    facts = rollup.maintained_linear_facts(spark, state)
    expected = jobs.all_linear_facts(spark, small_dir).select(*facts.columns)
    assert facts.count() == expected.count()
    assert facts.exceptAll(expected).count() == 0
