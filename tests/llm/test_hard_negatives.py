"""Hard negatives against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamhealth.llm import hard_negatives as mining

TABLE = "id bigint, label int, vector array<double>, score string"


def brute(rows, anchors, positives, negatives):
    ids, labels, vectors = (np.array(column) for column in zip(*sorted(rows, key=lambda r: r[0])))
    found = []
    for i in np.flatnonzero(anchors(ids)):
        scores = (vectors @ vectors[i]).astype(int)
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:positives]:
            fits = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            found += [(ids[i], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fits[:negatives])]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("page_rows", [40, 1024])
def test_negatives_match_brute_force(spark, monkeypatch, page_rows):
    monkeypatch.setattr(mining, "PAGE_ROWS", page_rows)
    monkeypatch.setattr(mining, "BLOCK_ROWS", 7)
    monkeypatch.setattr(mining, "OPEN_BLOCKS", 2)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 12)) * 40
    # Most rows have one label, many are equal, and some point away from the rest.
    labels = np.where(rng.random(700) < 0.4, 0, rng.integers(0, 5, 700))
    vectors = np.floor(centres[(labels + (rng.random(700) < 0.3)) % 5] + rng.normal(size=(700, 12)) * 25)
    vectors[50:120] = vectors[50]
    vectors[5], vectors[10] = 0, -vectors[10]
    rows = [(i, int(l), v.tolist()) for i, (l, v) in enumerate(zip(labels, vectors))]
    odd = [(None, 1, [1.0] * 12), (900, None, [1.0] * 12), (901, 1, None), rows[20], rows[21]]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], TABLE)
    found = mining.hard_negatives(table, F.col("id") % 10 == 0, 3, 4).collect()
    assert sorted(map(tuple, found)) == brute(rows, lambda ids: ids % 10 == 0, 3, 4)


def test_few_rows_give_few_negatives(spark):
    rows = [(0, 1, [10.0, 0.0]), (1, 1, [10.0, 1.0]), (2, 2, [5.0]), (3, 2, [10.0, 3.0])]
    table = spark.createDataFrame([(*r, None) for r in rows], TABLE)
    found = mining.hard_negatives(table, F.col("id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 100, 50)]
    assert mining.hard_negatives(table.limit(0), F.col("id") == 0).count() == 0
    assert mining.hard_negatives(table.where("id = 0"), F.col("id") == 0).count() == 0


@pytest.mark.parametrize("same", [True, False])
def test_anchors_are_not_sent_whole_to_every_task(spark, capsys, same):
    rows = spark.createDataFrame([(i, i % 2, [float(i), 1.0]) for i in range(6)], "id bigint, label int, vector array<double>")
    window = F.array(F.struct(F.lit(0.0).alias("low"), F.lit(9.0).alias("high")))
    mining._fill(rows, rows.withColumn("windows", window), 2, same, 2).explain()
    below = capsys.readouterr().out.split("MapInArrow", 1)[1]
    joins = [line for line in below.splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0]
