"""Stretches of a text that repeat the same words over and over.

The search names all stretches of 1, 2, 4, 8, ... words, so that equal stretches
of a text have equal names (a dictionary of basic factors). Occurrences of a
stretch that both lie within twice its length form arithmetic progressions,
whose step is the period of what surrounds them. Neighbouring progressions with
the same step are one run, which they cover from its first word to its last.

A longer stretch can only recur if both of its halves do. So words that occur
once drop out at once, and ordinary prose is done after a few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Fewest words of a run, and how often its period has to fit in, three times at least.
LEAST_WORDS = 6
LEAST_TIMES = 4
# Texts searched together hold at most so many bytes, or are a single text.
BLOCK_BYTES = 1 << 20

RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_runs(names: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """Rows of ``start, length, period`` by start, then period, for a sequence of named words.

    A run is as long as its period allows, has no smaller period, and is at
    least ``least_words`` and ``least_times`` (three or more) periods long.
    """
    found = [np.zeros((0, 3), np.int64)]
    at, name, length = np.arange(len(names)), names, 1
    while len(at) > 1:
        order = np.argsort(name, kind="stable")
        place, sorted_names = at[order], name[order]
        recurs = sorted_names[1:] == sorted_names[:-1]
        step = np.diff(place)
        # Each period is looked for at one length only: the first that is not below it.
        near = recurs & (step <= length) & (2 * step > length)
        first, period = place[:-1][near], step[near]
        if len(first):
            by_place = np.argsort(first)
            first, period = first[by_place], period[by_place]
            starts = np.flatnonzero(np.append(True, (np.diff(first) != 1) | (np.diff(period) != 0)))
            ends = np.append(starts[1:], len(first)) - 1
            period = period[starts]
            words = first[ends] - first[starts] + length + period
            enough = words >= np.maximum(least_words, least_times * period)
            found.append(np.column_stack([first[starts], words, period])[enough])
        again = np.zeros(len(at), bool)
        again[order[1:][recurs]] = True
        again[order[:-1][recurs]] = True
        at, name = at[again], name[again]
        half = np.searchsorted(at, at + length)
        whole = np.append(at, -1)[half] == at + length
        pairs = name[whole] * (name.max(initial=0) + 1) + name[half[whole]]
        at, name = at[whole], np.unique(pairs, return_inverse=True)[1]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def _search(texts: pa.Array, least_words: int, least_times: int) -> pa.StructArray:
    """Runs and collapsed texts of a block, found in one pass over all its words."""
    lists = pc.ascii_split_whitespace(texts)
    text = pc.list_parent_indices(lists)
    words = lists.flatten()
    # White space at either end leaves an empty string.
    real = pc.not_equal(words, "")
    words, text = words.filter(real), text.filter(real).to_numpy()
    counts = np.bincount(text, minlength=len(texts))
    before = np.cumsum(counts) - counts
    named = words.dictionary_encode()
    # Words of different texts never match, so no run leaves its text.
    names = text * np.int64(len(named.dictionary)) + named.indices.to_numpy()
    names = np.unique(names, return_inverse=True)[1] if len(names) else names
    runs = find_runs(names, least_words, least_times)
    start, length, period = runs.T
    # A word goes if it repeats one that the run began with.
    covered = np.zeros(len(names) + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    stays = np.cumsum(covered[:-1]) == 0
    kept = np.bincount(text[stays], minlength=len(texts))
    left = pa.ListArray.from_arrays(_offsets(kept), words.filter(pa.array(stays)))
    collapsed = pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())
    home = text[start] if len(runs) else np.zeros(0, np.int64)
    fields = [pa.array(column) for column in (start - before[home], length, period)]
    rows = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    per_text = pa.ListArray.from_arrays(_offsets(np.bincount(home, minlength=len(texts))), rows)
    return pa.StructArray.from_arrays([per_text, collapsed], ["runs", "collapsed"])


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))


def periodic_runs(text: Column, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> Column:
    """Struct of a text's ``runs`` and of the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space and numbered from 0; they match
    only if they are exactly equal. ``runs`` holds ``start, length, period`` in
    words, by start, then period. ``collapsed`` joins by one space the words
    that no run repeats from its own first period. Null and empty texts have no
    runs and collapse to an empty text. A whole text is searched at once.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.cast(pa.large_string()).fill_null("")
            found = [_search(block, least_words, least_times) for block in _blocks(texts)]
            if found:
                yield pa.concat_arrays(found)
            else:
                yield _search(texts, least_words, least_times)

    return arrow_udf(run, RESULT)(text)
