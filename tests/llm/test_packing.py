"""Packing against the tokenizers library, with every token accounted for."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamhealth.llm import packing, tokens

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


def _check(rows, docs, length):
    """Pieces join up to each document's ids, and sequences have no gap and no padding."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        n = len(r.ids) // 4
        assert n > 0
        pieces[r.id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, n))
    for id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for start, part, total in sorted(pieces.pop(id)):
            assert (start, part, total) == (at, ids[at : at + len(part)], len(ids))
            at += len(part)
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at == length or (at < length and at & (at - 1) == 0)


def test_every_token_has_one_place(spark, ranks):
    odd = [None, "", " ", "one", "é 世界 <|endoftext|>", "word " * 3000, "x" * 5000, "same text", "same text"]
    docs = [(i, t, "clash") for i, t in enumerate(odd + [f"w{i} " * (i % 90) for i in range(200)])]
    table = spark.createDataFrame(docs, "id bigint, text string, ids string").repartition(3)
    rows = packing.pack_documents(table, "id", "text", ranks, length=64).collect()
    _check(rows, [(i, t) for i, t, _ in docs], 64)
    assert packing.pack_documents(table.limit(0), "id", "text", ranks).count() == 0


def test_full_groups_leave_before_the_task_ends(spark, ranks, monkeypatch):
    packer = packing.Packer(16, 0, packing.pa.int64())
    monkeypatch.setattr(packing, "GROUP_TOKENS", 50)
    ids = {i: np.arange(i, i + 5 + i % 9, dtype="<u4").tobytes() for i in range(40)}
    batches = [b for i, packed in ids.items() for b in packer.add(i, packed)]
    assert len(batches) > 5
    batches += packer.finish()
    rows = [r for b in batches for r in b.to_pylist()]
    for i, packed in ids.items():
        assert b"".join(r["ids"] for r in sorted(rows, key=lambda r: r["start"]) if r["id"] == i) == packed


def test_rows_that_repeat_an_id_are_documents_of_their_own(spark, ranks):
    table = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "id bigint, text string")
    rows = packing.pack_documents(table, "id", "text", ranks).collect()
    assert sum(len(r.ids) // 4 for r in rows) == 3 + 3 + 2


def test_long_documents_go_first_and_to_the_cheapest_sequence():
    lengths = [2, 9, 5, 4, 4]
    placed = {piece: into for piece, _, _, into in packing.place(lengths, [12, 12])}
    # The longest alone costs most, so the others share a sequence while there is room.
    assert placed[1] != placed[2] == placed[3]
    costs = np.zeros(8)
    rng = np.random.default_rng(3)
    lengths = rng.integers(10, 700, 40).tolist()
    room = [1024] * (sum(lengths) // 1024 + 1)
    for _, _, n, into in packing.place(lengths, room):
        costs = np.pad(costs, (0, max(0, into + 1 - len(costs))))
        costs[into] += packing.attention_cost(n)
    full = costs[costs > 900]
    assert full.max() / full.min() < 1.15
