"""Stored tables, one Parquet dataset per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared columns of the landed exports; every counter is still text.
LINEAR_EXPORT_COLUMNS = (
    "source_file",
    "component",
    "arrived_at",
    "sample_time",
    "title",
    "facility",
    "region",
    "host",
    "version",
    "success_count",
    "total",
    "availability_pct",
)
RIO_EXPORT_COLUMNS = (
    "source_file",
    "component",
    "arrived_at",
    "_time",
    "cRegion",
    "host",
    "streamID",
    "Failures",
    "Successes",
    "successRate",
)
# How much of the stored exports one task reads, where the session does not say. Their columns
# pack millions of rows into Spark's own limit, and a task that rolls them up holds all their groups.
SPLIT_LIMIT = ("spark.sql.files.maxPartitionBytes", "16m")


def small_splits(spark: SparkSession) -> None:
    """Keep the part of a table that one task reads small for the rest of the session, unless it sets its own limit."""
    name, limit = SPLIT_LIMIT
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, limit)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (local path or URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table. Parquet carries its schema, so nothing is inferred."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str], what: str) -> None:
    """Fail fast, naming the gap, when ``df`` lacks a required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
