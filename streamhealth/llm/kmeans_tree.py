"""Approximate nearest vectors with a hierarchical k-means tree.

A query walks down the tree to the nearest leaf and keeps the branches it
passed in a priority queue, so the next most promising leaf comes next. How
many leaves to visit is not guessed: some queries are answered exactly over
all vectors, and visits are widened until their neighbours are found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.llm.storage import stored
from streamhealth.llm.vectors import matrix, nearest, products, sampled

# Rows that the tree is fitted on, its branches and levels, and the queries that set the width.
SAMPLE_ROWS = 20_000
BRANCHES = 8
LEVELS = 2
CALIBRATION_QUERIES = 200
RECALL = 0.95


def kmeans(rows: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centres, and the nearest one of each row."""
    order = np.random.default_rng(3)
    centres = rows[order.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        home = (rows @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)
        held = np.unique(home)
        centres = np.array([rows[home == i].mean(axis=0) for i in held])
    return centres, (rows @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)


@dataclass
class Node:
    centres: np.ndarray
    children: list  # of Node or leaf number


class KMeansTree:
    """Fitted on a sample; every vector belongs to one leaf."""

    def __init__(self, sample: np.ndarray):
        self.leaves = 0
        self.root = self._split(sample, LEVELS)

    def _split(self, rows: np.ndarray, levels: int) -> Node | int:
        if not levels or len(rows) <= BRANCHES:
            self.leaves += 1
            return self.leaves - 1
        centres, home = kmeans(rows, BRANCHES)
        return Node(centres, [self._split(rows[home == i], levels - 1) for i in range(len(centres))])

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        out = np.zeros(len(rows), np.int32)
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            if isinstance(node, int):
                out[at] = node
                continue
            near = rows[at] @ node.centres.T - (node.centres**2).sum(axis=1) / 2
            home = near.argmax(axis=1)
            waiting += [(child, at[home == i]) for i, child in enumerate(node.children) if (home == i).any()]
        return out

    def visits(self, query: np.ndarray, limit: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``limit`` leaves, most promising branch first, and more until they hold ``least`` vectors.

        ``sizes`` has the number of vectors of each leaf that is not empty.
        """
        found: list[int] = []
        held = 0
        waiting: list = [(0.0, 0, self.root)]
        ticket = 0
        while waiting and (len(found) < limit or held < least):
            _, _, node = heapq.heappop(waiting)
            while not isinstance(node, int):
                promise = node.centres @ query
                best = int(promise.argmax())
                for i, child in enumerate(node.children):
                    if i != best:
                        ticket += 1
                        heapq.heappush(waiting, (-float(promise[i]), ticket, child))
                node = node.children[best]
            found.append(node)
            held += sizes.get(node, 0) if sizes else 0
        return found


def best_of(ids: np.ndarray, rows: np.ndarray, query_id: int, query: np.ndarray, quick: np.ndarray, k: int):
    """The ``k`` best rows for one query: a fast product narrows them down, an exact one ranks them."""
    others = np.flatnonzero(ids != query_id)
    if len(others) > k:
        least = np.partition(quick[others], -k)[-k]
        others = others[quick[others] >= least - 1e-9 * (1 + abs(least))]
    scores = products(rows[others], query)
    order = np.lexsort((ids[others], -scores))[:k]
    return ids[others][order], scores[order]


def approximate_top(vectors: DataFrame, queries: DataFrame, k: int, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` of the largest inner products of each query.

    Both tables have ``id`` and ``vector`` (doubles); a row never finds its own id. The
    tree is fitted on a bounded sample and holds every vector. Visits are
    widened until calibration queries find ``recall`` of their true neighbours, and
    each query goes on until its leaves hold ``k`` vectors besides itself.
    """
    dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    _, sample = sampled(vectors, SAMPLE_ROWS, dims)
    tree = KMeansTree(sample)

    def with_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.assign(matrix(batch.column("vector"), dims))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["id", "vector", "cell"])

    placed = vectors.select("id", "vector").mapInArrow(with_leaf, "id bigint, vector array<double>, cell int")
    placed = stored(placed, "leaves")
    sizes = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    width = _calibrated_width(tree, placed, sizes, queries, k, dims, recall)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), dims)
            leaves = [tree.visits(row, width, sizes, k + 1) for row in rows]
            asked = batch.take(pa.array(np.repeat(np.arange(len(rows)), [len(x) for x in leaves])))
            cells = pa.array([leaf for found in leaves for leaf in found], pa.int32())
            floors = pa.array(np.zeros(len(cells)))
            yield pa.RecordBatch.from_arrays([*asked.columns, floors, cells], names=["id", "vector", "floor", "cell"])

    def search(ids, rows, query_ids, asked, floors):
        quick = asked @ rows.T
        for i, query_id in enumerate(query_ids.tolist()):
            yield query_id, *best_of(ids, rows, query_id, asked[i], quick[i], k)

    asked = queries.select("id", "vector").mapInArrow(visits, "id bigint, vector array<double>, floor double, cell int")
    return nearest(placed, asked, k, search, dims, "double")


def _calibrated_width(
    tree: KMeansTree, placed: DataFrame, sizes: dict[int, int], queries: DataFrame, k: int, dims: int, recall: float
) -> int:
    """How many leaves to visit, from queries that are answered exactly over all vectors."""
    query_ids, asked = sampled(queries, CALIBRATION_QUERIES, dims)
    if not len(query_ids):
        return tree.leaves

    def truth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, cells = batch.column("id").to_numpy(), matrix(batch.column("vector"), dims), batch.column("cell").to_numpy()
            quick = asked @ rows.T
            for i, query_id in enumerate(query_ids.tolist()):
                quick[i, ids == query_id] = -np.inf
                best = np.argsort(-quick[i], kind="stable")[:k]
                best = best[np.isfinite(quick[i, best])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best), i)), pa.array(cells[best]), pa.array(quick[i, best])], names=["query", "cell", "score"]
                )

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    found = placed.mapInArrow(truth, "query bigint, cell int, score double")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect()
    places, enough = [], 1
    order_of = [{leaf: i + 1 for i, leaf in enumerate(tree.visits(q, tree.leaves))} for q in asked]
    for visits in order_of:
        held = np.cumsum([sizes.get(leaf, 0) for leaf in visits])
        enough = max(enough, int(np.searchsorted(held, k + 1)) + 1)
    places = sorted(order_of[r["query"]][r["cell"]] for r in best)
    needed = places[max(int(np.ceil(recall * len(places))) - 1, 0)] if places else tree.leaves
    return min(max(needed, enough), tree.leaves)
