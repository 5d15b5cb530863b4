"""Lookups by keys that many rows share, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.llm.storage import kept

# Rows that share a key are dealt over so many groups when they look something up.
SALTS = 32


def salted_lookup(rows: DataFrame, key: str, table: DataFrame, spread_by: str) -> DataFrame:
    """``rows`` with the columns that ``table`` has for their ``key``, null where it has none.

    ``table`` names each key once. A key may belong to a third of all rows:
    they are spread by a hash of ``spread_by``.
    """
    salted = table.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    own = rows.withColumn("__salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    return own.join(salted, [key, "__salt"], "left").drop("__salt")


def small_side(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``rows`` of a few numbers each, sent whole to every task if counted to be few; else joined by shuffle."""
    return F.broadcast(rows) if rows.count() <= most else rows


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node it is connected to.

    Each round takes the smallest label among neighbours and then the label of
    that label, so long chains shorten quickly. Labels stay in the cluster.
    """
    both = kept(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = kept(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.least("component", "near").alias("low"), F.col("component").alias("was")
        )
        ahead = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        lower = kept(lower.join(ahead, "low").select("node", F.least("low", "next").alias("component"), "was"))
        labels = lower.select("node", "component")
        if lower.where("component < was").isEmpty():
            return labels
