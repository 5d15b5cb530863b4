"""Tables that readers see through a view, so that a new version replaces the old one at once.

Each version is a table of its own, written in full before anyone sees it. The
view names the current one, and moving it is a single change in the catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from streamhealth.sinks.writers import table_identifier


def new_view_name(prefix: str) -> str:
    """A name that nothing in the catalog has yet."""
    return f"{table_identifier(prefix)}_{uuid.uuid4().hex}"


def publish(
    df: DataFrame, view: str, partition_by: tuple[str, ...] = (), bucket_by: tuple[str, int] | None = None
) -> str:
    """Write ``df`` as a new version and point ``view`` at it; returns the version's table name.

    Readers see all of the old version or all of the new one, and partitions
    that the new one lacks are gone with the old. If writing fails, the old
    version stays published. ``df`` may read the view. Old versions stay in the
    catalog, for queries that still read them, until their owner drops them.

    ``bucket_by`` names a column and a number of buckets. Rows that are already
    hashed by that column into as many partitions give one file a bucket.
    """
    spark = df.sparkSession
    view = table_identifier(view)
    exists = spark.catalog.tableExists(view)
    if exists and spark.catalog.getTable(view).tableType != "VIEW":
        raise ValueError(f"{view} is a table, not a view of versions")
    version = new_view_name(view)
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        column, buckets = bucket_by
        writer = writer.bucketBy(buckets, column)
    writer.mode("errorifexists").saveAsTable(version)
    # Replacing a view would drop it first; altering it leaves no moment without one.
    spark.sql(f"{'ALTER' if exists else 'CREATE'} VIEW {view} AS SELECT * FROM {version}")
    return version
