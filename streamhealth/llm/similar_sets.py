"""Documents that share nearly all their word shingles, found without missing a pair.

Documents with equal shingle sets are one class from the start. Classes meet in
buckets, one for each signature that similar sets are certain to share. Inside
a bucket, outlines of the sets rule out most pairs; the rest are compared
exactly. A first pass links each class to one similar class, which joins most
groups; a second looks only at pairs that are still in different groups. So a
group of thousands of near copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.llm.graph import components, salted_lookup, small_side
from streamhealth.llm.meetings import PACKED, SHARED, meet, pack
from streamhealth.llm.shingles import mixed, shingle_sets
from streamhealth.llm.signatures import Scheme, apart, outlines, same_cells
from streamhealth.llm.storage import kept, stored
from streamhealth.llm.texts import small_batches

# How much finer the outlines are by which pairs are screened.
FINER = 4
# Texts handled together, and classes that a task remembers having seen.
BLOCK = 128
REMEMBERED = 200_000
# Shingles whose signatures one task compares; they take about 100 MB.
SHINGLES_PER_TASK = 4_000_000
# Buckets that a class brings along, to tell where else it has met another.
KNOWN = 16
NO_BUCKET = 2**63 - 1


def class_keys(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 63-bit number for each shingle set, the same for equal sets."""
    n = np.diff(starts)
    sums = np.zeros(len(n), np.uint64)
    held = np.flatnonzero(n)
    if len(held):
        sums[held] = np.add.reduceat(mixed(elements + np.uint64(5)), starts[:-1][held])
    return (mixed(sums + n.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches in blocks, with the shingle sets of their ``text``."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, *shingle_sets(part.column("text"), width)


def read_classes(docs: DataFrame, width: int) -> DataFrame:
    """``id, n_shingles, node, outline`` of every document (``id, text``); ``node`` is null without shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, elements, starts in _sets(batches, width):
            n = np.diff(starts)
            node = pa.array(class_keys(elements, starts), mask=n == 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n), node, outlines(elements, starts)],
                names=["id", "n_shingles", "node", "outline"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles bigint, node bigint, outline binary")


def shared_buckets(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """``bucket, node``: classes that share a signature; buckets with the same classes appear once.

    ``nodes`` has the ``n_shingles`` of every class. A class leaves its crowded
    buckets if they are so few that it also meets all it links to elsewhere.
    """
    scheme = Scheme(percent)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        seen: set[int] = set()
        for _, elements, starts in _sets(batches, width):
            keys = class_keys(elements, starts)
            # Copies would only repeat what is known; whichever task meets one first speaks for it.
            fresh = np.array([key not in seen and not seen.add(key) for key in keys.tolist()])
            if len(seen) > REMEMBERED:
                seen.clear()
            found, owner = scheme.signatures(elements, starts)
            use = fresh[owner]
            yield found[use], keys[owner[use]]

    def bound_to_stay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, odd, crowded = (batch.column(c).to_numpy() for c in ("n_shingles", "odd", "crowded"))
            stays = crowded > scheme.crowded_allowed(size, odd)
            yield batch.select(["node", "odd"]).filter(pa.array(stays))

    shingles = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), shingles // SHINGLES_PER_TASK + 1)
    packed = docs.select("text").mapInArrow(lambda batches: pack(signatures(batches), ranges), PACKED)
    shared = stored(packed.repartitionById(ranges, "range").mapInArrow(meet, SHARED), "shared")
    crowded = shared.where("crowded > 0")
    often = crowded.groupBy("node", "odd").agg(F.sum("crowded").alias("crowded")).join(nodes.select("node", "n_shingles"), "node")
    stay = crowded.join(often.mapInArrow(bound_to_stay, "node bigint, odd int"), ["node", "odd"], "left_semi")
    return shared.where("crowded = 0").select("bucket", "node").union(stay.select("bucket", "node")).distinct()


def candidates(buckets: DataFrame, percent: int, across: bool) -> DataFrame:
    """Pairs ``a, b`` of classes in a bucket whose outlines allow a link.

    ``buckets`` has ``bucket, node, n_shingles, outline, component``. Without
    ``across``, each class is paired with the first such class before it, and
    ``open`` names the bucket if there were more. With it, all pairs of
    different components are named; ``known`` then has the first buckets of each
    class, and a pair that is seen to share an earlier bucket is left to that one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, node, size, group, known, cells in _whole_buckets(batches):
            pairs = _possible_pairs(node, size, group, cells, percent, across, known < bucket[0], known)
            if pairs:
                a, b, more = zip(*pairs)
                open_ = pa.array(np.full(len(a), bucket[0]), mask=~np.array(more))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), open_], names=["a", "b", "open"])

    together = buckets.repartition("bucket").sortWithinPartitions("bucket", "n_shingles", "node")
    known = F.col("known") if across else F.array().cast("array<bigint>").alias("known")
    pairs = together.select("bucket", "node", "n_shingles", "component", known, "outline").mapInArrow(run, "a bigint, b bigint, open bigint")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "open").distinct()


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The rows of one bucket after the other, from batches sorted by bucket."""
    held: list[tuple[np.ndarray | pa.Array, ...]] = []
    current = None

    def joined() -> tuple[np.ndarray, ...]:
        *numbers, cells = zip(*held)
        return *(np.concatenate(column) for column in numbers), same_cells(pa.concat_arrays(cells))

    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, node, size, group = (batch.column(i).to_numpy() for i in range(4))
        known = batch.column(4).flatten().to_numpy().reshape(batch.num_rows, -1)
        cells = batch.column(5)
        edges = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
        for start, stop in zip(edges, edges[1:]):
            if held and bucket[start] != current:
                yield joined()
                held = []
            current = bucket[start]
            numbers = (column[start:stop] for column in (bucket, node, size, group, known))
            held.append((*numbers, cells.slice(start, stop - start)))
    if held:
        yield joined()


def _possible_pairs(
    node: np.ndarray,
    size: np.ndarray,
    group: np.ndarray,
    cells: np.ndarray,
    percent: int,
    across: bool,
    earlier: np.ndarray,
    known: np.ndarray,
) -> list[tuple[int, int, bool]]:
    """Pairs of one bucket, sorted by size, that may link, and whether others were passed over.

    ``known`` has buckets of each class, and ``earlier`` tells which of them come before this one.
    """
    pairs: list[tuple[int, int, bool]] = []
    if across and (group == group[0]).all():
        return pairs
    smallest = np.searchsorted(size, -(-size * percent // 100))
    if across:
        names, number = np.unique(known, return_inverse=True)
        number, own = number.reshape(known.shape), np.zeros(len(names), bool)
    for i in range(1, len(node)):
        before = np.arange(smallest[i], i)
        if across:
            before = before[group[before] != group[i]]
            own[number[i, earlier[i]]] = True
            before = before[~own[number[before]].any(axis=1)]
            own[number[i]] = False
        if not len(before):
            continue
        able = before[apart(cells[before], cells[i]) * (100 + percent) <= (size[before] + size[i]) * (100 - percent)]
        more = not across and len(able) > 1
        pairs += [(int(node[j]), int(node[i]), more) for j in (able if across else able[:1])]
    return pairs


def linked(pairs: DataFrame, docs: DataFrame, speakers: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose shingle sets overlap by at least ``percent`` of their union.

    ``speakers`` names one document (``node, id``) of each class; only their texts are read again.
    """

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, elements, starts in _sets(batches, width):
            sets = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(elements.view(np.int64)))
            fine = outlines(elements, starts, FINER)
            yield pa.RecordBatch.from_arrays(
                [pa.array(class_keys(elements, starts)), pa.array(np.diff(starts)), fine, sets],
                names=["node", "size", "fine", "elements"],
            )

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                both = same_cells(pa.concat_arrays([part.column(c) for c in ("one", "other")]))
                least = apart(both[: part.num_rows], both[part.num_rows :])
                able = least * (100 + percent) <= part.column("both").to_numpy() * (100 - percent)
                yield part.select(["a", "b"]).filter(pa.array(able))

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = small_side(kept(speakers.join(wanted, "node").select("id").distinct()))
    found = docs.join(ids, "id").mapInArrow(sets_of, "node bigint, size bigint, fine binary, elements array<bigint>")
    sets = stored(found, "sets")
    # Ids that name several texts can bring a class twice.
    sets = sets.join(small_side(wanted), "node", "left_semi")

    def attached(pairs: DataFrame, column: str) -> DataFrame:
        one = sets.select(F.col("node").alias("a"), F.col(column).alias("one"), F.col("size").alias("size_a"))
        other = sets.select(F.col("node").alias("b"), F.col(column).alias("other"), F.col("size").alias("size_b"))
        both = (F.col("size_a") + F.col("size_b")).alias("both")
        return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other", both)

    likely = kept(attached(pairs, "fine").mapInArrow(screen, "a bigint, b bigint").distinct())
    common = F.size(F.array_intersect("one", "other"))
    return attached(likely, "elements").where(100 * common >= percent * (F.col("both") - common)).select("a", "b").distinct()


def similar_documents(docs: DataFrame, id: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` of every document.

    Words are separated by ASCII white space, with A-Z lower-cased; a document's
    set is its distinct ``width``-word shingles, or its whole sequence if it has
    fewer words. Two documents link when their sets share at least ``percent``
    of their union. ``component_id`` is the smallest id that links lead to. A
    document without words has no set and links with nothing; rows that repeat
    an id each get a row.
    """
    small_batches(docs.sparkSession)
    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    classes = stored(read_classes(source, width), "classes")
    nodes = classes.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.count("*").alias("n")
    )
    nodes = stored(nodes, "nodes")
    buckets = stored(shared_buckets(source, nodes, width, percent), "buckets")
    # One outline for each class that is in a bucket, taken from the document that speaks for it.
    met = buckets.select("node").distinct().join(nodes, "node").select("node", "id")
    outlines = stored(classes.join(met, ["node", "id"]).select("node", "n_shingles", "outline").dropDuplicates(["node"]), "outlines")

    alone = buckets.join(outlines, "node").withColumn("component", F.col("node"))
    first = kept(candidates(alone, percent, across=False))
    pairs = first.select("a", "b").distinct()
    links = kept(linked(pairs, source, nodes, width, percent))
    groups = components(links)
    # Only buckets in which a class had a choice can hold a link that was not tried.
    left = buckets.join(small_side(first.where("open is not null").select(F.col("open").alias("bucket")).distinct()), "bucket", "left_semi")
    left = kept(left)
    in_order = F.concat(F.sort_array(F.collect_set("bucket")), F.array_repeat(F.lit(NO_BUCKET), KNOWN))
    known = left.groupBy("node").agg(F.slice(in_order, 1, KNOWN).alias("known"))
    joined = left.join(outlines.join(known, "node"), "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rest = kept(candidates(joined, percent, across=True).select("a", "b").join(pairs, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        groups = components(kept(links.union(linked(rest, source, nodes, width, percent))))

    # Classes of one document without links keep their own id and need no lookup.
    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("id").alias("component_id"), F.sum("n").alias("n")).where("n > 1")
    found = placed.join(least.drop("n"), "component").select("node", "component_id")
    every = salted_lookup(classes.select("id", "n_shingles", "node"), "node", found, "id")
    return every.select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def without_copies(docs: DataFrame, id: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each group of similar documents, all columns kept.

    Of rows that repeat an id, one stays. Rows without an id are left alone.
    """
    found = similar_documents(docs, id, text, width, percent)
    found = kept(found)
    leaving = small_side(found.where("component_id <> id").select(F.col("id").alias(id)).distinct())
    left = docs.join(leaving, id, "left_anti")
    # Few ids are ever repeated: only their rows have to move to be told apart.
    repeated = small_side(found.groupBy("id").count().where("count > 1 and id is not null").select(F.col("id").alias(id)))
    once = left.join(repeated, id, "left_semi").dropDuplicates([id])
    return left.join(repeated, id, "left_anti").unionByName(once).select(*docs.columns)
