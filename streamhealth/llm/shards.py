"""Shards of nearly equal bytes, found by histogram sort.

Every document has a sort key. The bytes and rows below candidate keys are
counted over all partitions; only the ranges that still hold a boundary are
counted again, more finely, until each boundary is close enough. Then the
documents move once, straight to their place.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.llm.storage import kept

KEY_BITS = 62
ROUND_BITS = 8
# How far a boundary may lie from its target, as a share of one shard's bytes.
TOLERANCE = 0.001
# Each shard is ordered in several ranges at once, so no task holds a whole shard.
MOST_RANGES = 1024


@dataclass
class Boundary:
    """All rows with a smaller key hold so many bytes and rows."""

    key: int
    bytes: int
    rows: int


def sort_key(id: Column, text: Column) -> Column:
    """A 62-bit key: equal texts lie side by side, in the order of a hash of their ids."""
    low = F.lit((1 << 31) - 1)
    return F.shiftleft(F.xxhash64(text).bitwiseAND(low), 31).bitwiseOR(F.xxhash64(id).bitwiseAND(low))


def find_boundaries(sizes: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[Boundary]:
    """Keys that cut ``sizes`` (``key, size``) into ``parts`` ranges of nearly equal bytes.

    A boundary misses its target by at most ``tolerance`` of a range's bytes,
    or by the rows that share one key. What reaches the driver is bounded by
    the number of parts.
    """
    shift = KEY_BITS - ROUND_BITS
    counts = _histogram(sizes, shift)
    total = sum(c.bytes for c in counts)
    found = [Boundary(0, 0, 0)] * parts
    # For each boundary not yet settled: the range that holds it and what lies below.
    open_ = {part: Boundary(0, 0, 0) for part in range(1, parts)}
    while open_:
        by_parent: dict[int, list[Boundary]] = {}
        for c in counts:
            by_parent.setdefault(c.key >> ROUND_BITS, []).append(c)
        for part, below in list(open_.items()):
            target = total * part // parts
            for c in by_parent.get(below.key >> (shift + ROUND_BITS), []):
                after = Boundary((c.key + 1) << shift, below.bytes + c.bytes, below.rows + c.rows)
                if after.bytes > target:
                    break
                below = after
            else:
                c = None
            near = target - below.bytes <= tolerance * total / parts
            if c is None or near or shift == 0:
                found[part] = below
                del open_[part]
            else:
                open_[part] = Boundary(c.key << shift, below.bytes, below.rows)
        if open_:
            ranges = sorted({below.key >> shift for below in open_.values()})
            inside = sizes.where(F.shiftright("key", shift).isin(ranges))
            shift = max(shift - ROUND_BITS, 0)
            counts = _histogram(inside, shift)
    return found


def _histogram(sizes: DataFrame, shift: int) -> list[Boundary]:
    sums = sizes.groupBy(F.shiftright("key", shift).alias("range")).agg(F.sum("size"), F.count("*"))
    return sorted((Boundary(*row) for row in sums.collect()), key=lambda b: b.key)


def _place(key: Column, keys: list[int], low: int, high: int) -> Column:
    """Number of the range that holds ``key``, by halving."""
    if high - low == 1:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(key < F.lit(keys[middle]), _place(key, keys, low, middle)).otherwise(
        _place(key, keys, middle, high)
    )


def shard_by_bytes(docs: DataFrame, id: str, text: str, shards: int = 16, carry: list[Column] | None = None) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of nearly equal bytes.

    Returns the columns of ``carry`` (default: the whole row as ``record``),
    ``size`` (UTF-8 bytes of the text plus one; null counts as no bytes),
    ``shard`` from 0, and ``slot``, the row's gapless place in its shard.
    Rows alike in id and text share a key and stay together. An empty table
    gives an empty result.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    key = sort_key(F.col(id), F.col(text))
    sizes = kept(docs.select(key.alias("key"), size.alias("size")))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = shards * max(1, min(-(-tasks // shards), MOST_RANGES // shards))
    cuts = find_boundaries(sizes, ranges)
    keys = [cut.key for cut in cuts]
    starts = [cut.rows - cuts[i - i % (ranges // shards)].rows for i, cut in enumerate(cuts)]
    rows = docs.select(
        F.struct(*(carry or [F.struct("*").alias("record")])).alias("carried"),
        key.alias("key"),
        size.alias("size"),
        F.struct(F.col(id).alias("id")).alias("tie"),
    )
    rows = rows.withColumn("range", _place(F.col("key"), keys, 0, ranges))
    order = Window.partitionBy("range").orderBy("key", "tie", "size")
    first = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("range") + 1)
    return rows.select(
        "carried.*",
        "size",
        F.floor(F.col("range") / (ranges // shards)).cast("int").alias("shard"),
        (first + F.row_number().over(order) - 1).cast("long").alias("slot"),
    )


def range_of(key: int, boundaries: list[Boundary]) -> int:
    """Number of the range that holds one key."""
    return bisect_right([b.key for b in boundaries], key) - 1
