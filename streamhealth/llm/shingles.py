"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from streamhealth.llm.texts import utf8_bytes

_RANDOM = np.random.default_rng(20)
# A random odd number for each byte value; A-Z count as a-z.
_LETTERS = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that close ones end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many each text has.

    Words are separated by ASCII white space; A-Z are lower-cased, nothing else is changed.
    """
    data, offsets = utf8_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    starts[borders] = inside[borders]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # A word's hash sums its letters, each scrambled with its place in the word.
    lengths = np.diff(np.append(first, len(data)))
    place = np.arange(first[0], len(data), dtype=np.uint64) - np.repeat(first.astype(np.uint64), lengths)
    letters = _LETTERS[data[first[0] :]] * (place * np.uint64(2) + np.uint64(1))
    letters = (letters ^ (letters >> np.uint64(29))) * _BASE
    letters[~inside[first[0] :]] = 0
    hashes = mixed(np.add.reduceat(letters, first - first[0]))
    return hashes, np.diff(np.searchsorted(first, offsets))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``width``-word shingles of each text, sorted, and where each text's begin.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    words, counts = word_hashes(texts)
    n = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    first_word = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(texts)), n)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + first_word[text]
    left = np.minimum(counts, width)[text]
    padded = np.append(words, np.zeros(width, np.uint64))
    shingles = np.zeros(len(text), np.uint64)
    for i in range(width):
        shingles = np.where(i < left, mixed(shingles * _BASE + padded[at + i] + np.uint64(i + 1)), shingles)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))
