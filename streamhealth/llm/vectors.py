"""Vectors in pages, met by the queries that ask for them.

An index deals vectors over cells and says which cells each query visits. A
cell's vectors are packed into pages and its queries into blocks, both of
bounded size, so a cell that holds a third of all vectors is searched by many
tasks, and no task holds more than one page and one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_ROWS = 4096
BLOCK_ROWS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Rows of doubles; short vectors are filled up with zeros, which add nothing to a product."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < lengths[:, None]] = values
    return out


def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, summed component by component: equal vectors always get equal scores."""
    total = np.zeros(len(rows))
    for i in range(rows.shape[1]):
        total += rows[:, i] * query[i]
    return total


def packed(rows: DataFrame, columns: list[str], size: int, name: str) -> DataFrame:
    """``cell`` and a struct ``name`` of arrays, with about ``size`` rows of a cell in each."""
    counts = rows.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias("parts"))
    # One row for each cell; an index has a fixed number of cells.
    dealt = rows.join(F.broadcast(counts), "cell")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    lists = F.array_sort(F.collect_list(F.struct("id", *columns)))
    return dealt.groupBy("cell", part.alias("part")).agg(lists.alias(name)).drop("part")


def nearest(
    vectors: DataFrame,
    asked: DataFrame,
    k: int,
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]],
    dims: int,
    score_type: str,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of what ``search`` finds in every visited cell.

    ``vectors`` has ``id, vector, cell``; ``asked`` has ``id, vector, floor, cell``, a row
    for each visit. ``search(ids, rows, query_ids, queries, floors)`` yields ``(query id,
    ids, scores)`` for one page and one block. Equal scores go to the smaller id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.int64() if score_type == "bigint" else pa.float64()
        for batch in batches:
            for page, block in zip(batch.column("page"), batch.column("block")):
                rows, queries = page.values, block.values
                found = list(
                    search(
                        rows.field("id").to_numpy(),
                        matrix(rows.field("vector"), dims),
                        queries.field("id").to_numpy(),
                        matrix(queries.field("vector"), dims),
                        queries.field("floor").to_numpy(),
                    )
                )
                if found:
                    query = np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found])
                    ids, scores = (np.concatenate([f[i] for f in found]) for i in (1, 2))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, kind)],
                        names=["query_id", "vec_id", "score"],
                    )

    pages = packed(vectors, ["vector"], PAGE_ROWS, "page")
    blocks = packed(asked, ["vector", "floor"], BLOCK_ROWS, "block")
    # Pairs are spread anew: a large cell has many pages, each to be met by many blocks.
    pairs = pages.join(blocks, "cell").select("page", "block")
    found = pairs.mapInArrow(run, f"query_id bigint, vec_id bigint, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def sampled(vectors: DataFrame, rows: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of at most ``rows`` rows, chosen by a hash of the id."""
    chosen = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(rows).toArrow()
    if not chosen.num_rows:
        return np.zeros(0, np.int64), np.zeros((0, dims))
    column = chosen.column("vector").combine_chunks()
    column = column if isinstance(column, pa.Array) else column.chunk(0)
    return chosen.column("id").to_numpy(), matrix(column, dims)
