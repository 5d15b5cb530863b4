"""Nearest labelled examples against all cosines, and insults that few examples hold.

All texts and the insults in them are made up for these tests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamhealth.llm import toxicity


@pytest.mark.parametrize("common", [0.0, 0.2, 1.0])
@pytest.mark.parametrize("size", [5, 700])
def test_nearest_match_all_cosines(monkeypatch, common, size):
    monkeypatch.setattr(toxicity, "COMMON", common)
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    monkeypatch.setattr(toxicity, "FIRST", 2)
    chance = np.random.default_rng(5)
    held = chance.random((size, 60)) < np.linspace(0.01, 0.6, 60)
    whole = np.where(held, chance.random(held.shape), 0.0)
    whole[3] = whole[1]  # a tie
    whole[2] = 0  # a text without known terms
    whole /= np.maximum(np.linalg.norm(whole, axis=1, keepdims=True), 1e-9)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in whole]
    found = list(toxicity.BlockMaxIndex(vectors, 60).nearest(vectors, 7, own=0))
    for i, row in enumerate(whole):
        cosines = np.round(whole @ row, 12)
        cosines[i] = 0
        order = np.lexsort((np.arange(size), -cosines))[:7]
        assert [j for _, j in found[i]] == [j for j in order if cosines[j] > 0]
        assert np.allclose([s for s, _ in found[i]], [cosines[j] for j in order if cosines[j] > 0])


def test_few_blocks_are_scored_without_bounds():
    chance = np.random.default_rng(6)
    whole = np.where(chance.random((700, 90)) < 0.05, chance.random((700, 90)), 0.0) + np.eye(700, 90)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in whole]
    index = toxicity.BlockMaxIndex(vectors, 90)
    index.peaks[:] = np.nan
    for row, found in zip(whole, index.nearest(vectors, 7)):
        cosines = np.sort(whole @ row)[::-1][:7]
        assert np.allclose([s for s, _ in found], cosines[cosines > 0])


def test_terms_are_whole_words_and_stems_of_whole_texts():
    found = toxicity.Vocabulary(pa.array(["crane", "crane-", "été", "late"])).counts(
        pa.array([None, "", "Cranes, crane! ÉTÉ " + "x " * 50_000 + "late", "--"])
    )
    assert [dict(zip(t.tolist(), n.tolist())) for t, n in found] == [{}, {}, {0: 1, 1: 2, 2: 1, 3: 1}, {}]


def test_rare_insult_in_a_copy_of_an_example(spark):
    chance = np.random.default_rng(8)
    words = ["".join(chance.choice(list("abcdefghij"), 6)) for _ in range(400)]
    texts = [" ".join(chance.choice(words, 30)) for _ in range(300)]
    toxic = [i % 6 == 0 for i in range(300)]
    texts = [text + " zounderkite" * t for text, t in zip(texts, toxic)]
    texts[0] = texts[0].replace("zounderkite", "gobermouch")  # no other text holds this one
    rows = [*enumerate(texts), (1000, texts[0]), (1001, texts[1]), (1002, None), (1003, "?")]
    docs = spark.createDataFrame(rows, "id bigint, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "id bigint, label int")
    model = toxicity.fit_toxicity(docs, labels)
    asked = docs.where("id >= 1000").select("id", toxicity.toxicity(F.col("text"), model).alias("found"))
    found = {r["id"]: r["found"] for r in asked.collect()}
    assert found[1000]["score"] >= 0.5 and found[1000]["evidence"][0] == "0"
    assert found[1001]["score"] < 0.5
    assert found[1002] == found[1003] and found[1002]["score"] == pytest.approx(50 / 300)
