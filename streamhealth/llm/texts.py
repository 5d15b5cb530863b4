"""Text columns as raw bytes: hashed byte n-grams computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts handled together, and byte positions looked at together; both bound a task's memory.
BLOCK_TEXTS = 256
SLICE_BYTES = 1 << 20
# How much Spark hands to Python at once, where the session does not say.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def small_batches(spark: SparkSession) -> None:
    """Keep batches of texts small for the rest of the session, unless it sets its own limits.

    Spark's own limits let each task hold several copies of 64 MB.
    """
    for name, limit in BATCH_LIMITS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, limit)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column as one byte array, and the offsets between them."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=column.offset + len(column) + 1)[column.offset :]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def blocks(texts: pa.Array, size: int = BLOCK_TEXTS) -> Iterator[pa.Array]:
    for start in range(0, len(texts), size):
        yield texts.slice(start, size)


class ByteNgrams:
    """Counts of hashed three-byte sequences, one row of ``dims`` slots per text.

    Texts under three bytes, empty ones and nulls give a row of zeros.
    ``dims`` must be a power of two. ``fold_case`` lower-cases A-Z first.
    """

    def __init__(self, dims: int = 4096, fold_case: bool = False):
        self.dims = dims
        self.shift = np.uint32(32 - int(dims).bit_length() + 1)
        self.bytes = np.arange(256, dtype=np.uint32)
        if fold_case:
            self.bytes[65:91] += 32

    def counts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(texts)
        rows = len(texts)
        total = np.zeros(rows * self.dims, dtype=np.float32)
        for start in range(0, max(len(data) - 2, 0), SLICE_BYTES):
            stop = min(start + SLICE_BYTES, len(data) - 2)
            b = self.bytes[data[start : stop + 2]]
            code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
            slot = (code * np.uint32(0x9E3779B1)) >> self.shift
            row = np.repeat(np.arange(rows), np.diff(np.clip(offsets, start, stop)))
            inside = np.ones(stop - start, dtype=bool)
            across = np.concatenate([offsets[1:] - 2, offsets[1:] - 1])
            inside[across[(across >= start) & (across < stop)] - start] = False
            total += np.bincount(
                row[inside] * self.dims + slot[inside], minlength=rows * self.dims
            ).astype(np.float32)
        return total.reshape(rows, self.dims)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay zero."""
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(norms > 0, norms, 1)


def slot_document_counts(docs: DataFrame, text: Column, ngrams: ByteNgrams) -> tuple[np.ndarray, int]:
    """In how many of all documents each n-gram slot occurs, and the number of documents.

    Every task sends one row per slot, so what reaches the driver is ``dims`` sums.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(ngrams.dims, dtype=np.int64), 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                seen += (ngrams.counts(block) > 0).sum(axis=0)
                n += len(block)
        slots = np.arange(-1, ngrams.dims, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots), pa.array(np.concatenate([[n], seen]))], names=["slot", "n"]
        )

    sums = docs.select(text.alias("text")).mapInArrow(per_task, "slot int, n bigint")
    found = dict(sums.groupBy("slot").agg(F.sum("n")).collect())
    return np.array([found.get(i, 0) for i in range(ngrams.dims)], dtype=np.float64), found.get(-1, 0)
