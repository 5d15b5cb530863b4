"""Text quality by voting among the nearest labelled documents.

Documents become vectors by latent semantic analysis: counts of byte
three-grams, weighted by how rare each is among all documents, projected onto
the main directions of the labelled examples. A document's score is the share
of good examples among its nearest ones by exact cosine, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from streamhealth.llm.samples import labelled_sample
from streamhealth.llm.texts import BLOCK_TEXTS, ByteNgrams, blocks, small_batches, slot_document_counts, unit_rows

# Labelled documents of each label that the vote may use, latent dimensions, and voters.
EXAMPLES_PER_LABEL = 2000
LATENT_DIMS = 64
NEIGHBOURS = 15
# Powers of two that stand for how often n-grams repeat within a text.
REPETITION_BANDS = np.arange(-9, -2)


@dataclass
class QualityModel:
    ngrams: ByteNgrams
    slot_weights: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    votes: np.ndarray
    voices: np.ndarray
    prior: float

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _latent(counts, self.slot_weights, self.directions)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One score from 0 to 1 for each text; the prior where nothing is similar."""
        out = np.full(len(texts), self.prior)
        if not len(self.votes):
            return out
        near = self.latent(self.ngrams.counts(texts)) @ self.examples.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 2
        weight *= self.voices[best]
        total = weight.sum(axis=1)
        heard = total > 0
        out[heard] = (weight * self.votes[best]).sum(axis=1)[heard] / total[heard]
        return np.clip(out, 0, 1)


def _weighted(counts: np.ndarray, slot_weights: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(counts) * slot_weights)


def _repetition(counts: np.ndarray) -> np.ndarray:
    """How few n-grams make up the text, as soft membership of bands.

    The chance that two places of a text hold the same n-gram: low in prose of
    any length, high where the same words come again and again.
    """
    total = np.maximum(counts.sum(axis=1), 1)
    same = ((counts * counts).sum(axis=1) - total) / np.maximum(total * (total - 1), 1)
    level = np.log2(np.clip(same, 2.0**-9, 2.0**-3))
    return np.maximum(1 - np.abs(level[:, None] - REPETITION_BANDS), 0).astype(np.float32)


def _latent(counts: np.ndarray, slot_weights: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Unit vectors: the latent directions, and how repetitive the text is; zero for no n-grams."""
    meaning = unit_rows(_weighted(counts, slot_weights) @ directions)
    shape = _repetition(counts) * (counts.sum(axis=1, keepdims=True) > 0)
    return unit_rows(np.hstack([meaning, shape]))


def _main_directions(x: np.ndarray, k: int) -> np.ndarray:
    """The leading right singular vectors of ``x``, by randomized subspace iteration."""
    k = min(k, *x.shape)
    basis = np.random.default_rng(7).standard_normal((x.shape[1], k + 8)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    _, _, rotation = np.linalg.svd(x @ basis, full_matrices=False)
    return (basis @ rotation.T)[:, :k].astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL) -> QualityModel:
    """Fit on ``labels`` (``id, label`` with 1 for good text) of ``docs`` (``id, text``).

    Slot weights come from all documents; the voters are a bounded sample of the
    labelled ones. Without any labelled document every score is 0.5.
    """
    small_batches(docs.sparkSession)
    ngrams = ByteNgrams()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = np.minimum(ngrams.counts(part.column("text")), 60_000).astype(np.float16)
                vectors = pa.array([r.tobytes() for r in rows], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), vectors], names=["id", "label", "counts"]
                )

    sample = labelled_sample(docs, labels.select("id", F.col("label").cast("int")), examples_per_label)
    id_type = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(features, f"id {id_type}, label int, counts binary").collect()
    rows.sort(key=lambda r: r["id"])
    shares = {
        int(r["label"]): r["count"]
        for r in labels.where("label is not null").groupBy("label").count().collect()
    }
    seen, n = slot_document_counts(docs, F.col("text"), ngrams)
    weights = np.log((n + 1) / (seen + 1)).astype(np.float32) + np.float32(0.1)
    votes = np.array([r["label"] for r in rows], dtype=np.float64)
    if not rows:
        none = np.zeros((0, 0), np.float32)
        return QualityModel(ngrams, weights, none, none, votes, votes, 0.5)
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.float16).reshape(len(rows), -1)
    del rows
    # Only one copy of the sample is ever held in full precision.
    weighted = np.empty(counts.shape, np.float32)
    parts = [slice(start, start + BLOCK_TEXTS) for start in range(0, len(counts), BLOCK_TEXTS)]
    for part in parts:
        weighted[part] = _weighted(counts[part].astype(np.float32), weights)
    directions = _main_directions(weighted, LATENT_DIMS)
    del weighted
    latent = np.vstack([_latent(counts[part].astype(np.float32), weights, directions) for part in parts])
    # The sample may hold more of a rare label than its share; voices undo that.
    voices = np.array([shares[int(v)] / np.sum(votes == v) for v in votes])
    prior = float(np.sum(votes * voices) / np.sum(voices))
    return QualityModel(ngrams, weights, directions, latent, votes, voices, prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each text from 0 to 1, higher for better text; null and empty texts get the prior."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.scores(block) for block in blocks(texts)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return arrow_udf(score, "double")(text)
