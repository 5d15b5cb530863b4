"""Registered corpus jobs and the pipeline on empty tables, clashing columns and odd rows."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamhealth.llm import queries

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
PAGES = "page_id bigint, url string, html string"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"

JOBS = [
    queries.closest_vectors,
    queries.document_quality,
    queries.similar_vectors,
    queries.document_tokens,
    queries.page_archive,
    queries.document_shards,
    queries.source_mix,
    queries.document_toxicity,
    queries.near_copies,
    queries.document_language,
    queries.packed_documents,
    corpus_pipeline.run,
]


def _store(spark, root, tables):
    folder = os.path.join(root, uuid.uuid4().hex)
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, scratch_dir):
    schemas = {"documents": DOCUMENTS, "labels": LABELS, "pages": PAGES, "embeddings": EMBEDDINGS}
    return _store(spark, scratch_dir, {name: (schema, []) for name, schema in schemas.items()})


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_pipeline_with_clashing_columns_and_odd_texts(spark, scratch_dir):
    extra = ", slot string, start string, record string, id string, label int, size int, block int"
    texts = [f"document number {i} tells of place {i * 7} and of day {i * 3} in plain words" for i in range(40)]
    texts += [None, "", "12 34", texts[3], "long words " * 60_000]
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 else "web", None, "x", "y", "z", "i", 1, 2, 3) for i, t in enumerate(texts)]
    labels = [(i, 1, 0) for i in range(40)]
    folder = _store(spark, scratch_dir, {"documents": (DOCUMENTS + extra, rows), "labels": (LABELS, labels)})
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # All are good by their neighbours; texts without letters and the copy go.
    assert set(found) == set(range(45)) - {40, 41, 42, 43}
    assert all(r.exact for r in found.values())


def test_documents_without_a_known_language_stay(spark, scratch_dir):
    rows = [(1, "some words", None, "web", 10), (2, "other words", None, "web", 11)]
    folder = _store(spark, scratch_dir, {"documents": (DOCUMENTS, rows)})
    found = queries.document_language(spark, folder).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 2
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert corpus_pipeline.keep_languages(spark, docs, folder).count() == 2


def test_held_out_rows_and_thresholds(spark, small_dir):
    """Held-out rows follow a checksum of the id, and predictions a threshold on the score."""
    held = {"document_quality": (5, 0, 0.3), "document_toxicity": (5, 0, 0.5)}
    for name, (parts, part, least) in held.items():
        scored = getattr(queries, name)(spark, small_dir)
        mark = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part
        assert scored.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
        assert scored.where((F.col("held_out") != mark) | (F.col("predicted") != (F.col("score") >= least).cast("int"))).count() == 0
