"""Corpus jobs on small made-up rows, against brute force and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamhealth.llm import kmeans_tree, language, metric_tree, mixing, quality, shards
from streamhealth.llm import similar_sets, tokens, toxicity, warc

DOCS = "doc_id bigint, text string, source string, record string"


def _words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def _documents(spark):
    """Near copies, exact copies, odd texts, a repeated row and a null id."""
    base, other = _words(1, 120), _words(2, 400)
    texts = [" ".join(base)] * 3
    texts += [" ".join(base[:i] + ["edited"] + base[i + 1 :]) for i in (5, 50, 90)]
    texts += [" ".join(other), " ".join(other[:200]), None, "", " \t", "one", "ONE", "two words", "é é é"]
    rows = [(i, t, "big" if i % 3 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", "small", "x")], DOCS)


def _brute_components(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, width, percent):
    docs = _documents(spark).where("doc_id is not null")
    found = similar_sets.similar_documents(docs, "doc_id", "text", width, percent).collect()
    assert len(found) == docs.count()
    expected = _brute_components([(r.doc_id, r.text) for r in docs.collect()], width, percent)
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == expected


def test_one_copy_of_each_group_stays(spark):
    kept = similar_sets.without_copies(_documents(spark), "doc_id", "text").collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [0, 6, 7, 8, 9, 10, 11, 13, 14]
    assert sum(r.doc_id is None for r in kept) == 1


def test_shards_hold_every_row_at_gapless_slots(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 97), "a", "x") for i in range(3000)] + [(None, None, None, None)], DOCS)
    rows = shards.shard_by_bytes(docs, "doc_id", "text", 4).collect()
    assert sorted(str(r.record.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.collect())
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes)
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shards.shard_by_bytes(docs.limit(0), "doc_id", "text", 4).count() == 0


def test_mix_stays_within_one_block_of_its_weights(spark):
    for weights in (
        {"a": 0.5, "b": 0.3, None: 0.2},
        {"a": 1, "b": 1, None: 1},
        {"a": 0.7, "b": 0.29999, None: 0.00001},
    ):
        length = 20_000
        plan = mixing.plan_slots(weights, {s: int(w / sum(weights.values()) * length) + 1 for s, w in weights.items()})
        for source, slots in plan.items():
            done = np.searchsorted(slots, np.arange(length), side="right")
            due = np.arange(1, length + 1) * weights[source] / sum(weights.values())
            assert np.abs(done - due).max() < 1
        assert len({slot for slots in plan.values() for slot in slots}) == sum(map(len, plan.values()))
    docs = _documents(spark)
    mixed = mixing.mix(docs, "doc_id", "text", "source", block_bytes=64).collect()
    assert len(mixed) == docs.count()
    ends: dict = {}
    for r in mixed:
        ends[r.source] = max(ends.get(r.source, 0), r.start + len((r.record.text or "").encode()) + 1)
    plan = mixing.plan_slots({s: n**mixing.TEMPER for s, n in ends.items()}, {s: -(-n // 64) for s, n in ends.items()})
    assert all(r.slot == plan[r.source][r.block] and r.block == r.start // 64 for r in mixed)
    assert mixing.mix(docs.limit(0), "doc_id", "text", "source").count() == 0


def test_token_ids_keep_the_order_of_the_mix(spark):
    docs = _documents(spark)
    mixed = mixing.mix(docs, "doc_id", "text", "source").orderBy("slot", "start").collect()
    # Read back in another order, as files are.
    placed = corpus_pipeline.mix_sources(spark, docs, "").orderBy(F.desc("text"))
    encoded = corpus_pipeline.encode(spark, placed, "").orderBy("slot", "start").collect()
    assert [(r.slot, r.start, r.source) for r in encoded] == [(r.slot, r.start, r.source) for r in mixed]
    assert [r.doc_id for r in encoded] == [r.record.doc_id for r in mixed]


def test_archive_gives_back_every_payload(spark, scratch_dir):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    html = [None, "", tricky, "é" * 500, "é" * 500, "plain", "long" * 1000]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    path = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "warc")
    archive = warc.write_pages(pages, "page_id", "url", "html", path, segment_bytes=333)
    got = {int(r.id): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_pages(spark, archive).collect()}
    for i, text in enumerate(html):
        data = (text or "").encode()
        last = max(j for j, h in enumerate(html) if (h or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i] == (len(data), digest, *(("response", None) if i == last else ("revisit", str(last))))


def test_tokens_of_pieces_equal_those_of_the_whole(spark):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tokens.local_encoding(ranks)
    text = "It's 42  words,\n\n  and été 世界!\t " * 40
    assert [i for p in tokens.pieces(text, 50) for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)
    docs = _documents(spark).withColumn("ids", tokens.token_ids(F.col("text"), ranks))
    back = docs.select("text", tokens.token_bytes(F.col("ids"), ranks).alias("decoded")).collect()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in back)
    both = docs.select("ids", tokens.round_trip(F.col("text"), ranks).alias("both"), "text").collect()
    assert all(r.both.ids == r.ids and bytes(r.both.decoded).decode() == (r.text or "") for r in both)


def test_vector_searches_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = rng.integers(-200, 200, (600, 8)).astype(float)
    rows[100:300] = rows[100]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id bigint, vector array<double>")
    asked = table.where("id % 50 = 0")
    exact = {(r.query_id, r.rank): (r.vec_id, r.score) for r in metric_tree.exact_top(table, asked, 5).collect()}
    near = kmeans_tree.approximate_top(table, asked, 20).collect()
    hits = 0
    for q in range(0, 600, 50):
        scores = rows @ rows[q]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q]
        assert [exact[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in order[:5]]
        own = [r for r in near if r.query_id == q]
        assert len(own) == 20
        hits += sum(r.score >= scores[order[19]] for r in own)
    assert hits >= 0.9 * 20 * 12
    few = table.limit(3)
    assert metric_tree.exact_top(few, few, 5).count() == 6
    assert metric_tree.exact_top(table.limit(0), table.limit(0), 5).count() == 0
    assert kmeans_tree.approximate_top(table.limit(0), table.limit(0), 5).count() == 0


def test_queries_in_small_leaves_find_enough_vectors(spark, monkeypatch):
    rows = np.random.default_rng(6).normal(size=(600, 8))
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id bigint, vector array<double>")
    # One leaf is enough for the calibration queries, but holds fewer than 20 vectors for others.
    monkeypatch.setattr(kmeans_tree, "_calibrated_width", lambda *_: 1)
    found = kmeans_tree.approximate_top(table, table, 20).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [20] * 600


def test_classifiers_on_texts_they_have_not_seen(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumnRenamed("doc_id", "id")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").withColumnRenamed("doc_id", "id")
    seen = labels.where("id % 4 <> 0")
    good = quality.fit_quality(docs, seen.select("id", F.col("quality").alias("label")))
    toxic = toxicity.fit_toxicity(docs, seen.select("id", F.col("toxic").alias("label")))
    spoken = language.fit_languages(docs.where("id % 4 <> 0").select("id", "text", "lang"))
    odd = spark.createDataFrame([(-1, None, "und"), (-2, "", "und"), (-3, "12 !", "und")], "id bigint, text string, lang string")
    tried = docs.where("id % 4 = 0").select("id", "text", "lang").union(odd)
    text = F.col("text")
    found = tried.select(
        "id", "lang", quality.quality_score(text, good).alias("good"), toxicity.toxicity(text, toxic)["score"].alias("toxic_score"),
        language.language(text, spoken)["lang"].alias("found"),
    ).join(labels, "id", "left").collect()
    assert np.mean([r.lang == r.found for r in found]) > 0.97
    assert all(0 <= r.good <= 1 and 0 <= r.toxic_score <= 1 for r in found)
    known = [r for r in found if r.quality is not None]
    assert np.mean([(r.good >= 0.3) == r.quality for r in known]) > 0.9
    assert np.mean([(r.toxic_score >= 0.5) == r.toxic for r in known]) > 0.9


def test_classes_that_share_many_buckets_are_paired_in_the_first_of_them():
    node, size, group = np.array([1, 2]), np.array([50, 50]), np.array([1, 2])
    cells, known = np.ones((2, 128), np.uint8), np.array([[3, 5, 8], [3, 5, 9]])
    named = [similar_sets._possible_pairs(node, size, group, cells, 80, True, known < bucket, known) for bucket in (3, 5)]
    assert named == [[(1, 2, False)], []]
