"""Toxicity by comparing each text with the nearest labelled examples.

Terms are lower-cased words and the first letters of longer ones (so inflected
forms meet). Every term of the examples counts: texts and examples become
TF-IDF vectors over all of them, with document counts over the whole
collection, and terms that lean to toxic examples weigh more. An inverted index
in blocks finds the exact nearest examples by cosine. Where there are many blocks,
the largest weight of each term in each tells which of them cannot hold one. Near
examples have a larger vote than far ones, and the votes are calibrated on the
examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from streamhealth.llm.samples import labelled_sample
from streamhealth.llm.storage import stored
from streamhealth.llm.texts import blocks

# Labelled texts to learn from; examples in a block of the index; voters.
EXAMPLES_PER_LABEL = 3000
BLOCK = 1024
NEIGHBOURS = 15
# Part of the examples beyond which a term is common; blocks looked at first.
COMMON = 0.08
FIRST = 8
# Letters of a word that also count as a term, marked with a trailing dash.
STEM = 5
# Added to the distance of a voter, so that an exact copy has a finite vote.
NEAREST = 0.05

# Everything between two words. Words consist of letters, digits and underscores.
_BETWEEN = r"[^\p{L}\p{N}_]+"
# Vectors that are compared with all examples at once; texts whose terms a task holds at once.
TOGETHER = 64
COUNTED = 2000

# Ascending numbers of the known terms of a text, and a value for each.
Terms = tuple[np.ndarray, np.ndarray]


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms of whole texts, and for every occurrence its term and the text it is in.

    Null and empty texts have no terms.
    """
    lists = pc.split_pattern_regex(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), _BETWEEN)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    words = lists.flatten().dictionary_encode()
    distinct, word = words.dictionary, words.indices.to_numpy()
    sizes = pc.utf8_length(distinct).to_numpy()[word]
    stems = pc.utf8_replace_slice(distinct, STEM, 1 << 30, "-")
    long = sizes >= STEM
    # Several words may share a stem.
    found = pa.concat_arrays([distinct, stems]).dictionary_encode()
    term = np.concatenate([word[sizes > 0], word[long] + len(distinct)])
    return found.dictionary, found.indices.to_numpy()[term], np.concatenate([text[sizes > 0], text[long]])


class Vocabulary:
    """Numbers of terms: their places in an Arrow array."""

    def __init__(self, terms: pa.Array):
        self.terms = terms.cast(pa.large_string())

    def __len__(self) -> int:
        return len(self.terms)

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, number of the term and occurrences, for each known term of each text, in this order."""
        found, term, text = terms(texts)
        number = pc.index_in(found, value_set=self.terms).fill_null(-1).to_numpy()[term]
        known = number >= 0
        pair, counts = np.unique(text[known] * np.int64(max(len(self), 1)) + number[known], return_counts=True)
        return *np.divmod(pair, max(len(self), 1)), counts

    def counts(self, texts: pa.Array) -> list[Terms]:
        """Known terms of each text and how often each occurs."""
        text, number, counts = self.pairs(texts)
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        return [(number[i:j], counts[i:j]) for i, j in zip(ends, ends[1:])]


def leaning(toxic: np.ndarray, all_: np.ndarray, share: float) -> np.ndarray:
    """How much each term's weight grows because toxic examples hold it more than others.

    ``toxic`` and ``all_`` count the examples that hold each term; ``share`` of the
    examples are toxic. The factor is one for terms that do not lean to toxic
    examples, and grows with the odds against drawing theirs at random (Chernoff's
    bound of the binomial tail).
    """
    if not 0 < share < 1:
        return np.ones(len(all_))
    part = np.clip(toxic / np.maximum(all_, 1), share, 1)
    rest = np.where(part < 1, (1 - part) * np.log(np.maximum(1 - part, 1e-300) / (1 - share)), 0)
    return 1 + np.sqrt(np.maximum(all_ * (part * np.log(part / share) + rest), 0))


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given ranges in turn, and the range each belongs to."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes - starts)[owner], owner


class BlockMaxIndex:
    """Postings of unit vectors, with each term's largest weight in every block of vectors.

    The few terms that a large part of the vectors hold are kept as whole columns
    instead, and are summed up for all vectors first. What they give is exact, so
    the bound of a block is loose only in its rarer terms.
    """

    def __init__(self, vectors: list[Terms], n_terms: int):
        self.size, self.n_blocks = len(vectors), -(-len(vectors) // BLOCK)
        rows = np.repeat(np.arange(self.size), [len(t) for t, _ in vectors])
        terms = np.concatenate([np.zeros(0, np.int64), *(t for t, _ in vectors)])
        weights = np.concatenate([np.zeros(0), *(w for _, w in vectors)])
        common = np.flatnonzero(np.bincount(terms, minlength=n_terms) > self.size * COMMON)
        self.column = np.full(n_terms, -1)
        self.column[common] = np.arange(len(common))
        self.columns = np.zeros((len(common), self.n_blocks * BLOCK))
        column = self.column[terms]
        self.columns[column[column >= 0], rows[column >= 0]] = weights[column >= 0]
        order = np.lexsort((rows, terms))
        order = order[column[order] < 0]
        terms, self.rows, self.weights = terms[order], rows[order], weights[order]
        # A stretch holds the postings of one term in one block.
        block = self.rows // BLOCK
        starts = np.flatnonzero(np.diff(terms, prepend=-1) | np.diff(block, prepend=-1))
        self.stretches = np.append(starts, len(terms))
        self.blocks = block[starts]
        self.peaks = np.maximum.reduceat(self.weights, starts) if len(starts) else np.zeros(0)
        self.of_term = np.searchsorted(terms[starts], np.arange(n_terms + 1))
        self.of_posting = self.stretches[self.of_term]

    def nearest(self, asked: list[Terms], k: int, own: int | None = None) -> Iterator[list[tuple[float, int]]]:
        """For each vector, the ``k`` indexed ones with the largest cosine above zero, ties to the earlier one.

        If the vectors asked for are themselves indexed, ``own`` is the place of the
        first; none then finds itself.
        """
        for start in range(0, len(asked), TOGETHER):
            some = asked[start : start + TOGETHER]
            weights = np.zeros((len(some), len(self.columns)))
            for i, (terms, w) in enumerate(some):
                column = self.column[terms]
                weights[i, column[column >= 0]] = w[column >= 0]
            for i, scores in enumerate(weights @ self.columns):
                rare = self.column[some[i][0]] < 0
                skip = None if own is None else own + start + i
                yield self._nearest(scores, some[i][0][rare], some[i][1][rare], k, skip)

    def _nearest(self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int, skip: int | None) -> list:
        """Complete the scores by the rarer terms, in blocks that may hold one of the ``k`` largest."""
        if not self.size:
            return []
        if self.n_blocks <= FIRST:
            # All blocks would be looked at first, so bounds could leave out none.
            starts, sizes = self.of_posting[terms], self.of_posting[terms + 1] - self.of_posting[terms]
            posting = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            posting += np.arange(len(posting))
            parts = np.repeat(weights, sizes) * self.weights.take(posting)
            scores += np.bincount(self.rows.take(posting), parts, len(scores))
            return self._largest(scores, k, skip)
        if skip is not None:
            scores[skip] = 0
        at, term = _ranges(self.of_term[terms], self.of_term[terms + 1])
        asked, block = weights[term], self.blocks[at]
        bounds = scores.reshape(-1, BLOCK).max(axis=1) + np.bincount(block, asked * self.peaks[at], self.n_blocks)
        place = len(scores) - min(k, len(scores))
        # The most promising blocks first: they raise the score that others must reach.
        first = np.zeros(self.n_blocks, bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST]] = True
        for chosen in (first, ~first):
            least = np.partition(scores, place)[place]
            part = np.flatnonzero((chosen & (bounds >= least - 1e-9))[block])
            posting, stretch = _ranges(self.stretches[at[part]], self.stretches[at[part] + 1])
            scores += np.bincount(self.rows[posting], asked[part][stretch] * self.weights[posting], len(scores))
            if skip is not None:
                scores[skip] = 0
        return self._largest(scores, k, skip)

    @staticmethod
    def _largest(scores: np.ndarray, k: int, skip: int | None) -> list:
        if skip is not None:
            scores[skip] = 0
        place = len(scores) - min(k, len(scores))
        least = np.partition(scores, place)[place]
        found = np.flatnonzero((scores >= least - 1e-9) & (scores > 0))
        cosines = np.round(scores[found], 12)
        return [(float(cosines[i]), int(found[i])) for i in np.lexsort((found, -cosines))[:k]]


@dataclass
class ToxicityModel:
    """Labelled examples to compare texts with. Each task builds the index anew: it is many times larger."""

    vocabulary: Vocabulary
    rarity: np.ndarray
    examples: list[Terms]
    labels: np.ndarray
    ids: list
    prior: float
    curve: np.ndarray = field(default_factory=lambda: np.array([4.0, -3.0]))

    @cached_property
    def index(self) -> BlockMaxIndex:
        return BlockMaxIndex(self.vectors(self.examples), len(self.vocabulary))

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "index"}

    def vectors(self, texts: list[Terms]) -> list[Terms]:
        return [(t, unit_weights(n, self.rarity[t])) for t, n in texts]

    def near(self, texts: list[Terms], own: int | None = None) -> Iterator[list[tuple[float, int]]]:
        """The nearest examples of each text with their cosines."""
        return self.index.nearest(self.vectors(texts), NEIGHBOURS, own)

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Share of toxic ones among the neighbours, each weighted by its nearness."""
        cosines = np.array([min(s, 1.0) for s, _ in near])
        voices = cosines / (1 - cosines + NEAREST)
        return float(voices @ self.labels[[i for _, i in near]] / voices.sum())

    def score(self, near: list[tuple[float, int]]) -> float:
        """Calibrated vote; the share of toxic labels where a text has no neighbour."""
        if not near:
            return self.prior
        return float(1 / (1 + np.exp(-np.clip(self.vote(near) * self.curve[0] + self.curve[1], -30, 30))))


def unit_weights(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * rarity
    return weights / np.sqrt(weights @ weights) if len(weights) else weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL) -> ToxicityModel:
    """Fit on ``labels`` (``id, label`` with 1 for toxic text) of ``docs`` (``id, text``).

    At most ``examples_per_label`` texts of each label are used, exact copies
    once. The rarity of their terms is counted over all documents. Without
    toxic examples every score is low.
    """
    sample = labelled_sample(docs, labels.select("id", F.col("label").cast("int")), examples_per_label)
    id_type = sample.schema["id"].dataType.simpleString()

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, term, text = terms(batch.column("text"))
            text, term = np.divmod(np.unique(text * np.int64(max(len(found), 1)) + term), max(len(found), 1))
            yield pa.RecordBatch.from_arrays(
                [found.take(pa.array(term)).cast(pa.string()), batch.column("label").take(pa.array(text))], names=["term", "label"]
            )

    once = stored(sample.groupBy("text", "label").agg(F.min("id").alias("id")), "examples")
    # The terms of a bounded number of texts, as Arrow columns: small enough for Spark's driver.
    known = once.select("text", "label").mapInArrow(held, "term string, label int").groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")
    ).toArrow().combine_chunks().sort_by("term")
    toxic, n = (known.column(c).to_numpy().astype(np.float64) for c in ("toxic", "n"))
    vocabulary = Vocabulary(pa.concat_arrays(known.column("term").chunks or [pa.array([], pa.string())]))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = vocabulary.counts(batch.column("text"))
            lists = [pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), *lists], names=["id", "label", "terms", "counts"]
            )

    kinds = f"id {id_type}, label int, terms array<int>, counts array<int>"
    examples = once.select("id", "label", "text").mapInArrow(counted, kinds).toArrow().combine_chunks().sort_by("id")
    labelled = examples.column("label").to_numpy().astype(np.float64)
    seen, n_docs = _document_counts(docs, vocabulary)
    share = labelled.mean() if len(labelled) else 0.0
    rarity = (np.log((n_docs + 1) / (seen + 1)) + 0.1) * leaning(toxic, n, share)
    texts = [
        (t.values.to_numpy(), c.values.to_numpy()) for t, c in zip(examples.column("terms"), examples.column("counts"))
    ]
    # Examples with the same strongest term share blocks, so that other blocks can be left out.
    strongest = [t[np.argmax(unit_weights(c, rarity[t]))] if len(t) else -1 for t, c in texts]
    order = np.argsort(strongest, kind="stable")
    texts, labelled = [texts[i] for i in order], labelled[order]
    shares = {r["label"]: r["count"] for r in labels.where("label is not null").groupBy("label").count().collect()}
    prior = shares.get(1, 0) / max(sum(shares.values()), 1)
    ids = examples.column("id").to_pylist()
    model = ToxicityModel(vocabulary, rarity, texts, labelled, [ids[i] for i in order], prior)
    if 0 < share < 1:
        # Each example is voted on by the others; a label counts by its share of all labels.
        near = list(model.near(texts, own=0))
        heard = np.array([bool(found) for found in near])
        votes = np.array([[model.vote(found), 1.0] for found in near if found]).reshape(-1, 2)
        voices = np.where(labelled == 1, prior / share, (1 - prior) / (1 - share))
        model.curve = _logistic(votes, labelled[heard], voices[heard])
    return model


def _logistic(x: np.ndarray, y: np.ndarray, voices: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (voices * (p - y)) + ridge * w
        bend = (x * (voices * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w


def _document_counts(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and the number of documents."""
    size = len(vocabulary)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One place for each term, and the last one for the documents.
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            seen[:-1] += np.bincount(vocabulary.pairs(batch.column(0))[1], minlength=size)
            seen[-1] += batch.num_rows
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(seen[some])], names=["term", "n"])

    sums = docs.select("text").mapInArrow(per_task, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 1)
    counts[sums.column("term").to_numpy()] = sums.column("n").to_numpy()
    return counts[:-1], int(counts[-1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``evidence``: ids of the nearest toxic examples.

    Null and empty texts, and those that share no term with an example, score
    by the share of toxic labels alone.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores, evidence = [], []
            for some in blocks(texts, COUNTED):
                for near in model.near(model.vocabulary.counts(some)):
                    scores.append(model.score(near))
                    evidence.append([str(model.ids[i]) for _, i in near if model.labels[i]][:3])
            yield pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))],
                names=["score", "evidence"],
            )

    return arrow_udf(score, "score double, evidence array<string>")(text)
