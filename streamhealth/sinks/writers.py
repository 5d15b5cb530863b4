"""Writers for facts, rejects and detail records.

All writes go through Spark's ``DataFrameWriter``: each task writes its own
partition and a failed task is retried by Spark, so a write either completes
or fails the job; rows are never silently dropped.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*\Z")


def table_identifier(name: str) -> str:
    """Check a table or component name is a plain SQL identifier before it is used."""
    if not _IDENTIFIER.match(name or ""):
        raise ValueError(f"not an identifier: {name!r}")
    return name


@dataclass
class JdbcTarget:
    """A SQL database reached over JDBC.

    ``batchsize`` rows go in one round trip and at most ``num_partitions``
    connections write at once, so a large cluster does not flood the database.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batchsize: int = 10_000
    num_partitions: int | None = 32


def append_jdbc(df: DataFrame, target: JdbcTarget, table: str) -> None:
    """Append ``df`` to ``table``; any failed batch fails the write."""
    table_identifier(table)
    writer = df.write.mode("append").option("batchsize", target.batchsize)
    if target.num_partitions:
        writer = writer.option("numPartitions", target.num_partitions)
    writer.jdbc(target.url, table, properties=dict(target.properties))


def append_partitioned(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ("DATE_KEY",), fmt: str = "parquet"
) -> None:
    """Append to a file table partitioned by ``partition_by`` (date by default).

    A ``rebalance`` hint clusters rows by the partition columns, so each task
    writes few files per partition instead of one per task and partition, and
    lets adaptive execution split a partition value that holds a large share
    of the rows (a busy day) over several tasks instead of one.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("append")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(path)
    )


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: tuple[str, ...], fmt: str = "parquet", many_small: bool = False
) -> None:
    """Replace only the partitions present in ``df``, leaving the others alone.

    Replaying the same batch therefore replaces its own output instead of
    appending it a second time. Rows are rebalanced by the partition columns,
    as for appends, to keep few files per partition.

    Rebalancing goes by bytes, so thousands of partitions of a few rows would all
    be opened by one task. With ``many_small`` they are dealt over as many tasks
    as a shuffle has partitions.
    """
    if many_small:
        dealt = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    else:
        dealt = df.hint("rebalance", *partition_by)
    (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(path)
    )


def replace_table(spark: SparkSession, df: DataFrame, table: str, versions_root: str) -> str:
    """Atomically replace a Parquet catalog table's contents with ``df``.

    ``df`` is written in full to a new version folder under ``versions_root``
    and the table is then pointed at it with one ``ALTER TABLE ... SET
    LOCATION``, a single catalog update. A reader resolves the table to the old
    or the new folder, never to a half-written one, and ``df`` may itself read
    ``table`` because nothing it reads is overwritten. The previous version's
    folder is left in place for the storage's retention to remove. Returns the
    new folder.

    A partitioned table lists its partitions apart from its location, so it
    can't change at once; publish such a table behind a view instead
    (``sinks.versions``).
    """
    for part in table.split("."):
        table_identifier(part)
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} is partitioned and cannot be replaced in one change")
    version = f"{versions_root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format("parquet").save(version)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    spark.catalog.refreshTable(table)
    return version
