"""Byte-level BPE token ids with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# How texts are split before merging; the rank files were made with this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer texts are encoded piece by piece.
PIECE_CHARS = 1 << 16

# No match of the split pattern runs from a visible character into white space.
_SAFE = regex.compile(r"(?<=\S)(?=\s)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file on the machine that starts the job."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text where no token can cross, at the first such place after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Packed ids of a whole text, the same as one call of the library on all of it."""
    return b"".join(
        encoding.encode_to_numpy(piece, disallowed_special=()).astype("<u4").tobytes() for piece in pieces(text)
    )


def decode(encoding: tiktoken.Encoding, packed: bytes) -> bytes:
    """The raw bytes that packed ids stand for."""
    ids = np.frombuffer(packed, "<u4")
    parts = (ids[start : start + PIECE_CHARS] for start in range(0, len(ids), PIECE_CHARS))
    return b"".join(encoding.decode_bytes(part.tolist()) for part in parts)


def local_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = local_encoding(ranks)
        for texts in batches:
            yield pa.array([encode(encoding, t.as_py() or "") for t in texts], pa.binary())

    return arrow_udf(run, "binary")(text)


def token_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The raw bytes that packed token ids stand for; null for null."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = local_encoding(ranks)
        for packed in batches:
            found = (p.as_py() for p in packed)
            yield pa.array([None if p is None else decode(encoding, p) for p in found], pa.binary())

    return arrow_udf(run, "binary")(ids)


def round_trip(text: Column, ranks: dict[bytes, int]) -> Column:
    """Struct of ``ids`` as from ``token_ids`` and ``decoded`` as from ``token_bytes`` on them.

    One Python worker does both, where the two columns after each other take two.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = local_encoding(ranks)
        for texts in batches:
            ids = [encode(encoding, t.as_py() or "") for t in texts]
            decoded = [decode(encoding, packed) for packed in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return arrow_udf(run, "ids binary, decoded binary")(text)
