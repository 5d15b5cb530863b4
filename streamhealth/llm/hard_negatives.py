"""Hard negatives: for an anchor and each of its positives, close rows of other labels.

Scores are inner products. A negative's score has to lie in a window below its
positive's score, and the best of each window are wanted. They are found by
threshold joins over inverted indexes (as in L2AP): with a high threshold, most
dimensions of most rows can't matter and stay out of the index. Products are
summed up dimension by dimension, and a row is dropped once the length of what
is left of it can't lift it over the threshold. Where a window is still short of
rows, its threshold is lowered.

Vectors lie in pages and anchors in blocks, both of bounded size. Pages of one
shelf meet a block one after the other, and what the first pages gave raises the
thresholds for the next.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.llm.storage import stored
from streamhealth.llm.vectors import matrix

PAGE_ROWS = 1024
BLOCK_ROWS = 256
SHELF_PAGES = 8
# Dimensions whose products are summed up together.
STEP = 8
# How far down its window a threshold goes before it goes to the end.
SHARES = (0.1, 0.4)
# Blocks whose windows a task keeps open.
OPEN_BLOCKS = 32


class Index:
    """Rows of a page, listed under each group of dimensions by the length of what is left of them there."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels = ids, labels
        # Dimensions with most weight come first, so that little is left soon.
        self.dims = np.argsort(-(rows * rows).sum(axis=0), kind="stable")
        self.rows = rows[:, self.dims]
        self.rest = remaining_lengths(self.rows)
        self.lists = []
        for step in range(self.rest.shape[1] - 1):
            by_rest = np.argsort(-self.rest[:, step], kind="stable")
            values = self.rows[by_rest, step * STEP : (step + 1) * STEP]
            self.lists.append((by_rest, -self.rest[by_rest, step], values))

    def above(self, queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, query and inner product of all pairs that reach the query's floor."""
        queries = queries[:, self.dims]
        rest = remaining_lengths(queries)
        wanted = floors
        # Lengths are rounded: no row may be lost by a hair.
        floors = floors - 1e-9 * (1 + rest[:, 0] * self.rest[:, 0].max(initial=0))
        with np.errstate(divide="ignore", invalid="ignore"):
            lengths = np.where(floors > 0, floors / rest[:, 0], -np.inf)
        least = np.nanmin(lengths, initial=np.inf)
        sums = np.zeros((len(self.rows), len(queries)))
        steps = np.zeros(len(self.rows), np.int64)
        alive = np.ones(len(self.rows), bool)
        for step, (by_rest, shorter, values) in enumerate(self.lists):
            listed = by_rest[: np.searchsorted(shorter, -least, side="right")]
            use = alive[listed]
            listed = listed[use]
            sums[listed] += values[: len(use)][use] @ queries[:, step * STEP : (step + 1) * STEP].T
            steps[listed] = step + 1
            reach = sums[listed] + self.rest[listed, step + 1, None] * rest[:, step + 1]
            alive[listed] = (reach >= floors).any(axis=1)
        left = np.flatnonzero(alive)
        reach = sums[left] + self.rest[left, steps[left], None] * rest.T[steps[left]]
        row, query = np.nonzero(reach >= floors)
        row = left[row]
        scores = sums[row, query]
        short = np.flatnonzero(steps[row] < len(self.lists))
        scores[short] = np.einsum("ij,ij->i", self.rows[row[short]], queries[query[short]])
        scores = np.rint(scores)
        reached = scores >= wanted[query]
        return row[reached], query[reached], scores[reached]


def remaining_lengths(rows: np.ndarray) -> np.ndarray:
    """Length of each row from every ``STEP``-th dimension on, and 0 after the last."""
    squares = np.add.reduceat(rows * rows, np.arange(0, rows.shape[1], STEP), axis=1)
    left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.hstack([np.sqrt(left), np.zeros((len(rows), 1))])


class Windows:
    """The best rows found so far in the score windows of a block of anchors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        # One column for each window; one that can't hold anything ends below its start.
        self.low, self.high, self.k, self.same = low, high, k, same
        self.floor = low.copy()
        self.full = np.zeros(low.shape, bool)
        # Anchor, window, row id and score.
        self.best = tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.float64))

    def meet(self, page: Index) -> None:
        """Take what ``page`` has to offer, with thresholds that sink until each window is full or at its end."""
        reach = np.linalg.norm(self.vectors, axis=1) * page.rest[:, 0].max(initial=0) + 1
        high = np.minimum(self.high, reach[:, None])
        low = np.maximum(self.low, -reach[:, None])
        real = low <= high
        waiting = np.flatnonzero(real.any(axis=1))
        for tried in [*(high - share * (high - low) for share in SHARES), low]:
            if not len(waiting):
                return
            tried = np.where(real, np.where(self.full, np.maximum(self.floor, low), tried), np.inf)
            floors = tried[waiting].min(axis=1)
            row, query, score = page.above(self.vectors[waiting], floors)
            query = waiting[query]
            fits = (page.labels[row] == self.labels[query]) == self.same
            fits &= page.ids[row] != self.ids[query]
            self._take(page.ids[row[fits]], query[fits], score[fits])
            # Rows below the threshold are unknown, so only windows filled above it are settled.
            filled = self.full[waiting] & (self.floor[waiting] >= floors[:, None])
            settled = filled | (low[waiting] >= floors[:, None]) | ~real[waiting]
            waiting = waiting[~settled.all(axis=1)]

    def _take(self, ids: np.ndarray, query: np.ndarray, score: np.ndarray) -> None:
        """Keep the best of each window, also of rows that lower thresholds bring again."""
        parts = [self.best]
        for window in range(self.low.shape[1]):
            inside = (score >= self.low[query, window]) & (score <= self.high[query, window])
            n = int(inside.sum())
            parts.append((query[inside], np.full(n, window), ids[inside], score[inside]))
        anchor, window, found, scores = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort((found, -scores, window, anchor))
        anchor, window, found, scores = anchor[order], window[order], found[order], scores[order]
        group = anchor * self.low.shape[1] + window
        new = np.append(True, (group[1:] != group[:-1]) | (found[1:] != found[:-1]))[: len(group)]
        anchor, window, found, scores, group = (column[new] for column in (anchor, window, found, scores, group))
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
        rank = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        last = rank == self.k - 1
        self.full[anchor[last], window[last]] = True
        self.floor[anchor[last], window[last]] = scores[last]
        keep = rank < self.k
        self.best = (anchor[keep], window[keep], found[keep], scores[keep])

    def rows(self) -> pa.RecordBatch:
        anchor, window, found, scores = self.best
        columns = [self.ids[anchor], window.astype(np.int32), found, scores.astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "window", "id", "score"])


def _fill(rows: DataFrame, asked: DataFrame, k: int, same: bool, dims: int) -> DataFrame:
    """``anchor_id, window, rank, id, score``: the ``k`` best rows of each window of each anchor.

    ``asked`` has ``id, label, vector, windows``, an array of ``low, high``.
    With ``same``, only rows of the anchor's label count, else only others.
    """
    # Anchors that look for their own label need not meet the pages of others.
    group = F.col("label") if same else F.lit(0)
    rows, asked = rows.withColumn("group", group), asked.withColumn("group", group)

    def parts(table: DataFrame, size: int, name: str) -> Callable[[DataFrame], DataFrame]:
        """What adds, as column ``name``, in how many parts of about ``size`` rows each group of ``table`` lies."""
        if same:
            counts = table.groupBy("group").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
            return lambda other: other.join(counts, "group")
        everything = max(1, -(-table.count() // size))
        return lambda other: other.withColumn(name, F.lit(everything))

    with_pages, with_blocks = parts(rows, PAGE_ROWS, "pages"), parts(asked, BLOCK_ROWS, "blocks")
    page, block = (F.pmod(F.xxhash64("id"), F.col(n)).alias(n[:-1]) for n in ("pages", "blocks"))
    held = F.collect_list(F.struct("id", "label", "vector")).alias("rows")
    pages = with_pages(rows).groupBy("group", page).agg(held).withColumn("shelf", F.floor(F.col("page") / SHELF_PAGES))
    lists = F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors")
    anchors = with_blocks(asked).groupBy("group", block).agg(lists)
    shelves = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("pages") - 1) / SHELF_PAGES)))
    visits = with_pages(anchors).withColumn("shelf", shelves)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes: OrderedDict[tuple, Index] = OrderedDict()
        blocks: OrderedDict[tuple, Windows] = OrderedDict()
        for batch in batches:
            for i in range(batch.num_rows):
                group, shelf, page, block = (batch.column(c)[i].as_py() for c in ("group", "shelf", "page", "block"))
                if (group, page) not in indexes:
                    values = batch.column("rows")[i].values
                    labels = values.field("label").to_numpy(zero_copy_only=False)
                    indexes[group, page] = Index(values.field("id").to_numpy(), labels, matrix(values.field("vector"), dims))
                    if len(indexes) > SHELF_PAGES:
                        indexes.popitem(last=False)
                if (group, shelf, block) not in blocks:
                    if len(blocks) == OPEN_BLOCKS:
                        yield blocks.popitem(last=False)[1].rows()
                    blocks[group, shelf, block] = _windows(batch.column("anchors")[i].values, k, same, dims)
                blocks[group, shelf, block].meet(indexes[group, page])
        for windows in blocks.values():
            yield windows.rows()

    # Shelves are few bytes but much work: they keep their own tasks. Anchors come once for each
    # shelf, far too much to send whole to the driver and every task, however small the tables look.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["group", "shelf"] if same else ["shelf"]
    pages = pages.select(*keys, "page", "rows")
    visits, pages = (side.repartition(tasks, *keys) for side in (visits, pages))
    met = visits.hint("merge").join(pages, keys).select("group", "shelf", "page", "block", "rows", "anchors")
    found = met.mapInArrow(run, "anchor_id bigint, window int, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _windows(anchors: pa.StructArray, k: int, same: bool, dims: int) -> Windows:
    lists = anchors.field("windows")
    lengths = lists.value_lengths().to_numpy()
    inside = np.arange(lengths.max(initial=1)) < lengths[:, None]
    low, high = np.ones(inside.shape), np.zeros(inside.shape)
    low[inside], high[inside] = lists.flatten().field("low").to_numpy(), lists.flatten().field("high").to_numpy()
    ids, labels = anchors.field("id").to_numpy(), anchors.field("label").to_numpy(zero_copy_only=False)
    return Windows(ids, labels, matrix(anchors.field("vector"), dims), low, high, k, same)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id, label, vector``: whole numbers as doubles, with inner
    products below 2**53. Rows for which ``anchors`` is true are the anchors.
    An anchor's positives are the ``positives`` other rows of its label with
    the highest inner products. For each, the result has the ``negatives`` best
    rows of other labels whose score is at least ``least`` and at most ``most``
    percent of the positive's; fewer if there are fewer. Equal scores go to the
    smaller id. A positive whose score is negative has no negatives.

    Rows with a null in any of the three columns take no part, and of rows that
    repeat an id only the one with the smallest label and vector does. Shorter
    vectors count as filled up with zeros. Other columns are ignored, and an
    empty table gives no rows.
    """
    whole = vectors.select("id", "label", "vector").dropna()
    once = whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = stored(once, "vectors")
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    asked = rows.where(anchors)

    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    closest = stored(_fill(rows, asked.withColumn("windows", everything), positives, True, dims), "positives")

    exact = F.col("score").cast("decimal(19,0)")
    low, high = F.ceil(exact * least / 100), F.floor(exact * most / 100)
    bounds = F.struct("rank", low.cast("double").alias("low"), high.cast("double").alias("high"))
    windows = closest.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(bounds)).alias("windows"))
    found = _fill(rows, asked.join(windows, "id"), negatives, False, dims)

    found = found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    known = closest.withColumnsRenamed({"id": "positive_id", "score": "positive_score"})
    known = known.withColumn("window", F.col("rank") - 1).drop("rank")
    return found.join(known, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
