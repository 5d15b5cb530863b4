"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from streamhealth.llm.periodic_runs import find_runs, periodic_runs


def brute_runs(words, least=6, times=4):
    """Every stretch of a period that can't be extended, unless a smaller period fits."""
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            smaller = any(part[q:] == part[:-q] for q in range(1, period))
            if end > start and len(part) >= max(least, times * period) and not smaller:
                found.append((start, len(part), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    rng = random.Random(4)
    for _ in range(1500):
        words = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 70))]
        if words and rng.random() < 0.7:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            block = words[start : start + period]
            words = (words[:start] + block * len(words))[: len(words)]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == brute_runs(words)
        often = [tuple(r) for r in find_runs(np.array(words, np.int64), 3, 3).tolist()]
        assert often == brute_runs(words, 3, 3)


def test_texts_are_searched_whole(spark):
    texts = [
        None, "", " \t\n", "one", "a a a a a", "a a a a a a", " x  y x\ty x y\nx y z ", "é É é É é É é É",
        "intro " + "buy now " * 20_000 + "end", "           ",
        "p q r " * 4 + "p q s " * 5, "a a a a a a",
    ]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, None, None)]
    docs = spark.createDataFrame(rows, "id bigint, text string, runs string")
    found = docs.select("id", "text", periodic_runs(F.col("text")).alias("found")).collect()
    assert len(found) == len(rows)
    for r in found:
        words = [w.decode() for w in (r.text or "").encode().split()]
        runs = [tuple(run) for run in r.found.runs]
        if len(words) < 1000:
            assert runs == brute_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    long = next(r for r in found if r.id == 8)
    assert (long.found.runs, long.found.collapsed) == ([(1, 40_000, 2)], "intro buy now end")
    assert docs.limit(0).select(periodic_runs(F.col("text"))).count() == 0
