"""Exact nearest vectors by inner product, with M-trees searched best first.

One more coordinate gives all vectors the same length, so that the largest
inner product is the smallest distance. Each node of a tree has a routing
vector, a covering radius, and its members' distances to the routing vector.
The triangle inequality then rules out whole nodes by their radius, and single
members by their stored distance, before their own distance is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.llm.vectors import matrix, nearest, sampled

# Routing vectors of the top node, the rows they are chosen from, and members of a leaf.
CELLS = 32
SAMPLE_ROWS = 4096
LEAF_ROWS = 128
# Sums of whole numbers are exact in doubles up to here.
EXACT = 2.0**53
_LONG = 2**63 - 1


def routing_vectors(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows that lie far apart: each next one is the farthest from those before."""
    chosen = [0]
    away = ((rows - rows[0]) ** 2).sum(axis=1)
    while len(chosen) < n and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
    return np.array(chosen)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


class MTree:
    """A page of vectors as a root and leaves; ``lift`` is the squared length all are brought to."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, lift: float):
        self.ids, self.rows = ids, rows
        self.lifted = np.hstack([rows, np.sqrt(np.maximum(lift - (rows * rows).sum(axis=1), 0))[:, None]])
        routes = routing_vectors(self.lifted, -(-len(rows) // LEAF_ROWS))
        apart = np.sqrt(squared_distances(self.lifted, self.lifted[routes]))
        home = apart.argmin(axis=1)
        self.centres = self.lifted[routes]
        self.leaves = [np.flatnonzero(home == i) for i in range(len(routes))]
        self.to_centre = [apart[leaf, i] for i, leaf in enumerate(self.leaves)]
        self.radii = np.array([d.max(initial=0) for d in self.to_centre])
        self.lift = lift

    def search(self, query_id: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` largest inner products that are at least ``floor``."""
        length = float(query @ query)
        slack = 1e-6 * (1 + np.sqrt(length + self.lift))

        def reach(score: float) -> float:
            return np.sqrt(max(length + self.lift - 2 * score, 0)) + slack

        away = np.sqrt(squared_distances(np.append(query, 0.0)[None], self.centres)[0])
        waiting = [(near, i) for i, near in enumerate(np.maximum(away - self.radii, 0).tolist())]
        heapq.heapify(waiting)
        ids, scores, most = np.zeros(0, np.int64), np.zeros(0), reach(floor)
        while waiting and waiting[0][0] <= most:
            _, i = heapq.heappop(waiting)
            members = self.leaves[i][np.abs(self.to_centre[i] - away[i]) <= most]
            members = members[self.ids[members] != query_id]
            ids = np.concatenate([ids, self.ids[members]])
            scores = np.concatenate([scores, whole_products(self.rows[members], query)])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                most = min(most, reach(float(scores[-1])))
        return ids, scores


def whole_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles."""
    if not len(rows) or np.abs(rows).max() * np.abs(query).max() * len(query) < EXACT:
        return rows @ query
    whole = [int(q) for q in query]
    exact = [sum(int(x) * q for x, q in zip(row, whole)) for row in rows]
    return np.array([max(-_LONG, min(_LONG, x)) for x in exact], dtype=object)


def exact_top(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    Both tables have ``id`` and ``vector`` of whole numbers (as doubles); a row never
    finds its own id. Ties go to the smaller id, and a query has fewer rows if there
    are fewer vectors. Scores beyond 64 bits stop at the largest 64-bit number.
    """
    shape = vectors.agg(
        F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    ).first()
    dims, lift = shape[0] or 1, shape[1] or 0.0
    sample_ids, sample = sampled(vectors, SAMPLE_ROWS, dims)
    routes = sample[routing_vectors(sample, CELLS)] if len(sample) else np.zeros((1, dims))

    def with_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), dims)
            cell = squared_distances(rows, routes).argmin(axis=1)
            away = np.sqrt(((rows - routes[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(away)], names=["id", "vector", "cell", "away"]
            )

    placed = vectors.select("id", "vector").mapInArrow(with_cell, "id bigint, vector array<double>, cell int, away double")
    radii = {r["cell"]: r["radius"] for r in placed.groupBy("cell").agg(F.max("away").alias("radius")).collect()}

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every cell that can hold a score above what the sample already has."""
        for batch in batches:
            rows, out = matrix(batch.column("vector"), dims), []
            for i, query_id in enumerate(batch.column("id").to_pylist()):
                known = (sample @ rows[i])[sample_ids != query_id]
                floor = float(np.partition(known, -k)[-k]) if len(known) >= k else -np.inf
                floor -= 1e-9 * abs(floor) if np.isfinite(floor) else 0
                length = np.sqrt(rows[i] @ rows[i])
                for cell, radius in radii.items():
                    if routes[cell] @ rows[i] + length * radius * (1 + 1e-9) + 1e-6 >= floor:
                        out.append((i, floor, cell))
            at, floors, cells = zip(*out) if out else ((), (), ())
            asked = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*asked.columns, pa.array(floors, pa.float64()), pa.array(cells, pa.int32())],
                names=["id", "vector", "floor", "cell"],
            )

    def search(ids, rows, query_ids, asked, floors):
        tree = MTree(ids, rows, lift)
        for query_id, query, floor in zip(query_ids.tolist(), asked, floors):
            found, scores = tree.search(query_id, query, k, max(floor, -1e300))
            if len(found):
                yield query_id, found, np.array([int(s) for s in scores], np.int64)

    asked = queries.select("id", "vector").mapInArrow(visits, "id bigint, vector array<double>, floor double, cell int")
    return nearest(placed.drop("away"), asked, k, search, dims, "bigint")
