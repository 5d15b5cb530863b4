"""Bounded samples of labelled documents, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A label may belong to nearly all rows: its rows are first thinned out in so many lanes.
LANES = 32


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int | dict[int, int]) -> DataFrame:
    """Columns ``id, label, text`` of at most ``per_label`` labelled documents of each label.

    ``docs`` has ``id, text`` and ``labels`` has ``id, label``. The choice follows
    a hash of the id, so it is the same on every run. Null labels are left out;
    an id labelled more than once takes its larger label, and one that names
    several texts its smallest text.
    """
    known = labels.where("id is not null and label is not null")
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    known = known.withColumn("order", F.xxhash64("id"))
    lane = Window.partitionBy("label", F.pmod("order", F.lit(LANES))).orderBy("order", "id")
    whole = Window.partitionBy("label").orderBy("order", "id")
    if isinstance(per_label, dict):
        most = F.coalesce(*[F.when(F.col("label") == k, F.lit(n)) for k, n in per_label.items()], F.lit(0))
    else:
        most = F.lit(per_label)
    largest = max(per_label.values()) if isinstance(per_label, dict) else per_label
    # The first rows of a label are also among the first of their lanes.
    chosen = known.withColumn("place", F.row_number().over(lane)).where(F.col("place") <= largest)
    chosen = chosen.withColumn("place", F.row_number().over(whole)).where(F.col("place") <= largest)
    chosen = chosen.where(F.col("place") <= most).select("id", "label")
    # At most per_label rows of each label: small enough to send to every task.
    found = docs.join(F.broadcast(chosen), "id")
    return found.groupBy("id", "label").agg(F.min("text").alias("text"))
