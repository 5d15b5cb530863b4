"""Interleave sources so that every stretch of the mix follows their target weights.

Each source is cut into blocks of equal bytes. A source of weight w owes its
j-th block a time slot between the release j / w and the deadline (j + 1) / w;
in every slot the released block with the earliest deadline goes next. So at
any time each source is less than one block away from its share. Releases and
deadlines come from the weights as given, in whole numbers, so no rounding
adds up however long the mix is.
"""

from __future__ import annotations

import heapq
import math
from array import array
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BLOCK_BYTES = 1 << 16
# Blocks of a source whose slots travel in one row.
STRETCH = 1000
# Without given weights, a source weighs its bytes to this power: large ones count for less.
TEMPER = 0.7


def plan_slots(weights: dict, blocks: dict[object, int]) -> dict[object, array]:
    """The slot of every block of each source, earliest deadline first.

    ``blocks`` has the number of blocks of each source. When a source has ended,
    its slots stay empty or go to blocks of others that are already released.
    """
    if any(weights[s] <= 0 for s in blocks):
        raise ValueError("weights must be above zero")
    exact = {s: Fraction(weights[s]) for s in blocks}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    sources = sorted(blocks, key=lambda s: (s is None, str(s)))
    owed = [int(exact[s] * unit) for s in sources]
    total = sum(owed)
    slots = [array("q") for _ in sources]
    waiting = [(0, -(-total // n), i) for i, n in enumerate(owed)]
    ready: list = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, deadline, i = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, i))
        _, i = heapq.heappop(ready)
        slots[i].append(slot)
        slot += 1
        j, n = len(slots[i]), owed[i]
        if j < blocks[sources[i]]:
            heapq.heappush(waiting, (j * total // n, -(-(j + 1) * total // n), i))
    return dict(zip(sources, slots))


def mix(
    docs: DataFrame,
    id: str,
    text: str,
    source: str,
    weights: dict | None = None,
    block_bytes: int = BLOCK_BYTES,
    carry: list[Column] | None = None,
) -> DataFrame:
    """Give every row of ``docs`` its place in the mix; no row is dropped or repeated.

    Returns the columns of ``carry`` (default: the whole row as ``record``),
    ``source``, ``block`` (number within the source), ``slot`` (time in the
    schedule) and ``start`` (bytes of the source before this row). Ordering by
    slot and start gives the mix. A null source is a source of its own; a
    source that ends early leaves its slots to the others. ``weights`` must
    name every source; the driver plans one number for each block.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.struct(*(carry or [F.struct("*").alias("record")])).alias("carried"),
        F.col(source).alias("source"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.xxhash64(id, text).alias("order"),
    )
    # A source may hold a third of all rows, so each is counted in lanes.
    lane = F.pmod("order", F.lit(tasks)).cast("int")
    rows = rows.withColumn("lane", lane)
    sizes = docs.select(
        F.col(source).alias("source"),
        F.pmod(F.xxhash64(id, text), F.lit(tasks)).cast("int").alias("lane"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
    )
    lanes = sizes.groupBy("source", "lane").agg(F.sum("size").alias("bytes"))
    totals = {r["source"]: r["bytes"] for r in lanes.groupBy("source").agg(F.sum("bytes").alias("bytes")).collect()}
    chosen = {s: weights[s] if weights else b**TEMPER for s, b in totals.items()}
    slots = plan_slots(chosen, {s: -(-b // block_bytes) for s, b in totals.items()})

    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select("source", "lane", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "lane").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    lanes = lanes.withColumnsRenamed({"source": "lane_source", "lane": "lane_number"})
    rows = rows.join(
        lanes, F.col("source").eqNullSafe(F.col("lane_source")) & (F.col("lane") == F.col("lane_number"))
    )
    rows = rows.withColumn("start", F.col("before") + F.col("inside"))
    rows = rows.withColumn("block", F.floor(F.col("start") / block_bytes).cast("long"))
    stretches = [(s, k, x[k : k + STRETCH]) for s, x in slots.items() for k in range(0, len(x), STRETCH)]
    kind = docs.schema[source].dataType
    planned = pa.table(
        {
            "planned": pa.array([s for s, _, _ in stretches], to_arrow_type(kind)),
            "stretch": pa.array([k // STRETCH for _, k, _ in stretches], pa.int64()),
            "slots": pa.array([x for _, _, x in stretches], pa.list_(pa.int64())),
        }
    )
    plan = docs.sparkSession.createDataFrame(planned)
    # Eight bytes for each block.
    rows = rows.join(
        F.broadcast(plan),
        F.col("source").eqNullSafe(F.col("planned")) & (F.floor(F.col("block") / STRETCH) == F.col("stretch")),
    )
    slot = F.element_at("slots", (F.col("block") % STRETCH + 1).cast("int"))
    return rows.select("carried.*", "source", "block", slot.alias("slot"), "start")
