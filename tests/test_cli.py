"""The job catalogue and the command line."""

import os
import tempfile

from streamhealth.__main__ import main
from streamhealth.plans.catalog import JOBS, describe


def test_every_job_is_documented():
    for name, doc in describe():
        assert doc, name
    assert len(JOBS) >= 50


def test_command_line_writes_a_result(spark, small_dir, scratch_dir):
    out = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "outages")
    assert main(["outage_runs", small_dir, out, "--threshold", "90"]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:3] == ["component", "STREAM_ID", "run_start"]


def test_session_settings_and_checkpoint_folder(spark):
    from streamhealth.session import build_session, checkpoint_dir

    session = build_session(conf={"spark.sql.shuffle.partitions": "8"})
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert checkpoint_dir(session) == session.sparkContext.getCheckpointDir()


def test_jdbc_append_checks_the_table_name_first(spark):
    import pytest

    from streamhealth.sinks.writers import JdbcTarget, append_jdbc

    # A made-up address; the name check fails before any connection is tried.
    target = JdbcTarget(url="jdbc:none://nowhere/db")
    df = spark.range(1)
    with pytest.raises(ValueError):
        append_jdbc(df, target, "facts; drop table facts")
