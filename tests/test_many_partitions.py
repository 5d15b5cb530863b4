"""Tables of many small partitions."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamhealth.plans import jobs, lifecycle
from streamhealth.sources.tables import LINEAR_EXPORT_COLUMNS, RIO_EXPORT_COLUMNS, read_table


def test_a_load_of_many_small_files_is_written_by_several_tasks(spark, mid_dir, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    log, facts = f"{root}/log", f"{root}/facts"
    added = lifecycle.run_incremental_load(spark, read_table(spark, mid_dir, "linear_export"), "linear", log, facts)
    assert added.count() == 26
    for table, folders in ((facts, "*"), (f"{facts}_rejects", "*"), (lifecycle.figures_path(log), "*/*")):
        files = [os.path.basename(f) for f in glob.glob(f"{table}/{folders}/part-*")]
        # One file a partition, and names that tell which task wrote it.
        assert len(files) == len(glob.glob(f"{table}/{folders}/"))
        assert len({name.split("-")[1] for name in files}) > 2


@pytest.mark.parametrize(
    "table, columns, read",
    [
        ("linear_export", LINEAR_EXPORT_COLUMNS, jobs.read_linear_export),
        ("rio_export", RIO_EXPORT_COLUMNS, jobs.read_rio_export),
    ],
)
def test_a_task_reads_a_small_part_of_many_exports(spark, scratch_dir, table, columns, read):
    root = tempfile.mkdtemp(dir=scratch_dir)
    files = 8 * spark.sparkContext.defaultParallelism
    rows = spark.range(0, files, 1, files).select(*[F.lit("x").alias(c) for c in columns])
    rows.write.parquet(f"{root}/{table}.parquet")
    tasks = read(spark, root).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == files
    # Spark counts each file as 4 MB at least.
    assert max(t["count"] for t in tasks) <= 4
