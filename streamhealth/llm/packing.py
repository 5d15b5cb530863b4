"""Training sequences of equal length, packed so that they also cost about the same.

A sequence's cost is linear in its tokens plus quadratic in the length of each
piece, as attention stays within a document. Documents are taken from the
longest down, and each goes to the cheapest sequence that has room for it. One
that fits nowhere whole is cut to fill what room is left, so no sequence is
padded: what remains at the end of a task goes into sequences whose lengths are
powers of two.

Every task packs its own documents in groups of bounded size. Nothing is
shuffled, and ids leave the task once, in their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.llm.tokens import encode, local_encoding

# Tokens packed together; they take four bytes each.
GROUP_TOKENS = 1 << 20
# Width of the model whose costs are estimated.
MODEL_WIDTH = 4096
ID_BYTES = 4


def attention_cost(tokens: np.ndarray | int, width: int = MODEL_WIDTH) -> np.ndarray | float:
    """Cost of one piece in units of a token's dense layers: linear plus quadratic."""
    return tokens + tokens * tokens / (6 * width)


def place(lengths: list[int], room: list[int], width: int = MODEL_WIDTH) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(piece, start, length, sequence)`` until all pieces are placed or no room is left.

    ``room`` holds the free tokens of each sequence.
    """
    free = np.array(room, np.int64)
    cost = np.zeros(len(free))
    left = int(free.sum())
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start = 0
        while start < lengths[piece] and left:
            n = lengths[piece] - start
            into = int(np.where(free >= n, cost, np.inf).argmin())
            if free[into] < n:
                into = int(free.argmax())
                n = int(free[into])
            yield piece, start, n, into
            free[into] -= n
            cost[into] += attention_cost(n, width)
            start += n
            left -= n


class Packer:
    """Packs the documents of one task; full groups leave as soon as they are complete."""

    def __init__(self, length: int, first_sequence: int, id_type: pa.DataType):
        self.length, self.sequence, self.id_type = length, first_sequence, id_type
        # Pieces that wait: document id, tokens before the piece, packed ids, tokens of the document.
        self.waiting: list[tuple[object, int, bytes, int]] = []
        self.tokens = 0

    def add(self, id: object, ids: bytes) -> Iterator[pa.RecordBatch]:
        """Stretches as long as a sequence fill one each; the rest of the document waits for a group."""
        total = len(ids) // ID_BYTES
        whole = total // self.length
        if whole:
            starts = [i * self.length for i in range(whole)]
            step = self.length * ID_BYTES
            rows = [(id, s, ids[s * ID_BYTES : s * ID_BYTES + step], total, self.sequence + i, 0) for i, s in enumerate(starts)]
            self.sequence += whole
            yield self._batch(rows)
        if total > whole * self.length:
            self.waiting.append((id, whole * self.length, ids[whole * self.length * ID_BYTES :], total))
            self.tokens += total - whole * self.length
        if self.tokens >= GROUP_TOKENS:
            yield self._group([self.length] * (self.tokens // self.length))

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Pack what still waits, the last of it into sequences of power-of-two lengths."""
        if self.tokens:
            rest = self.tokens % self.length
            powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
            yield self._group([self.length] * (self.tokens // self.length) + powers)

    def _group(self, room: list[int]) -> pa.RecordBatch:
        used = [0] * len(room)
        placed = [0] * len(self.waiting)
        rows = []
        for piece, start, n, into in place([len(w[2]) // ID_BYTES for w in self.waiting], room):
            id, before, ids, total = self.waiting[piece]
            part = ids[start * ID_BYTES : (start + n) * ID_BYTES]
            rows.append((id, before + start, part, total, self.sequence + into, used[into]))
            used[into] += n
            placed[piece] = start + n
        self.sequence += len(room)
        over = [
            (id, before + done, ids[done * ID_BYTES :], total)
            for (id, before, ids, total), done in zip(self.waiting, placed)
            if done * ID_BYTES < len(ids)
        ]
        self.waiting, self.tokens = over, sum(len(w[2]) for w in over) // ID_BYTES
        return self._batch(rows)

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        kinds = [self.id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, names=["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame, id: str, text: str, ranks: dict[bytes, int], length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack all ``docs`` into sequences of ``length`` tokens, or of a power of two below it.

    Returns a row for each piece of a document: its ``id``, the ``start`` of the
    piece in its document, its token ``ids`` as little-endian unsigned 32-bit
    integers, the document's ``doc_tokens``, its ``sequence_id`` and its
    ``offset`` there. A document is its text's ids and then ``end_id``; a null
    or empty text is ``end_id`` alone. Rows that repeat an id are documents of
    their own. Other columns play no part. An empty table gives no sequences.

    Sequence numbers are unique but have gaps between tasks. They follow the
    order of ``docs``, so tables whose rows come in another order each time
    they are read have to be written out first.
    """
    ending = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = local_encoding(ranks)
        packer = None
        for batch in batches:
            if packer is None:
                packer = Packer(length, TaskContext.get().partitionId() << 40, batch.schema.field("id").type)
            for key, value in zip(*batch.columns):
                yield from packer.add(key.as_py(), encode(encoding, value.as_py() or "") + ending)
        if packer is not None:
            yield from packer.finish()

    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        run, f"id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
