"""Signatures that sufficiently similar sets are certain to share (PartEnum).

Two sets that link differ in few elements for their size. The elements are
dealt over so many partitions that at least one, and a few to spare, hold at
most one difference, and each partition over ``PARTS`` parts. Every choice of
all parts but one gives a signature: with one difference, one choice misses it.

So linked sets share more signatures than there are partitions to spare. A set
with no more crowded signatures than that shares an uncrowded one with every
set it links to, and need not be looked for under the crowded ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from streamhealth.llm.shingles import mixed

PARTS = 3
SPARE = 0.12
# Fewest cells of an outline, and elements for each cell of a larger set. With
# many more elements a cell, unlike sets would look alike.
CELLS = 128
CELL_ELEMENTS = 8


@dataclass(frozen=True)
class Scheme:
    """Signatures for sets whose overlap is at least ``percent`` of their union."""

    percent: int

    @cached_property
    def bands(self) -> np.ndarray:
        """Smallest set size of each band; sets in a band get the same number of partitions."""
        edges, ratio = [1], (100 / self.percent) ** 2
        while edges[-1] < 2**40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * ratio)))
        return np.array(edges)

    def differences(self, band: np.ndarray) -> np.ndarray:
        """Most elements in which two linked sets can differ if the smaller is in ``band``."""
        smaller = self.bands[band + 1] - 1
        return (smaller + smaller * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)

    def spare(self, band: np.ndarray) -> np.ndarray:
        return 1 + (self.differences(band) // 2 * SPARE).astype(np.int64)

    def crowded_allowed(self, sizes: np.ndarray, odd: np.ndarray) -> np.ndarray:
        """How many crowded signatures sets can do without, in the odd or even one of their bands."""
        band = np.searchsorted(self.bands, sizes, side="right") - 1
        return self.spare(np.maximum(band - ((band & 1) != odd), 0))

    def signatures(self, elements: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of many sets, and the number of the set that each belongs to.

        ``elements`` holds the sets one after the other, ``starts`` where each
        begins. The last bit of a signature tells whether its band is odd.
        """
        sizes = np.diff(starts)
        sets = np.flatnonzero(sizes)
        band = np.searchsorted(self.bands, sizes[sets], side="right") - 1
        # Linked sets meet in the band of the smaller one, which can be the band below.
        reaches = -(-sizes[sets] * self.percent // 100) < self.bands[band]
        sets, band = np.concatenate([sets, sets[reaches]]), np.concatenate([band, band[reaches] - 1])
        # Sets that cannot differ and still link are equal; they need no signature.
        able = self.differences(band) > 0
        sets, band = sets[able], band[able]
        if not len(sets):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        partitions = self.differences(band) // 2 + 1 + self.spare(band)
        n = sizes[sets]
        owner = np.repeat(np.arange(len(sets)), n)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + starts[sets][owner]
        chosen = elements[at]
        dealt = mixed(chosen + np.uint64(77))
        partition = (dealt >> np.uint64(32)) * partitions[owner].astype(np.uint64) >> np.uint64(32)
        part = (dealt & np.uint64(0xFFFFFFFF)) * np.uint64(PARTS) >> np.uint64(32)
        first = np.cumsum(partitions) - partitions
        cell = (first[owner] + partition.astype(np.int64)) * PARTS + part.astype(np.int64)
        order = np.argsort(cell, kind="stable")
        total = int(partitions.sum()) * PARTS
        counts = np.bincount(cell, minlength=total)
        sums = np.zeros(total, np.uint64)
        held = np.flatnonzero(counts)
        sums[held] = np.add.reduceat(mixed(chosen)[order], (np.cumsum(counts) - counts)[held])
        sums = sums.reshape(-1, PARTS)
        # All parts but one: the sum over the partition without that part's.
        rest = sums.sum(axis=1, keepdims=True) - sums
        home = np.repeat(np.arange(len(sets)), partitions)
        number = (np.arange(len(home)) - first[home]).astype(np.uint64)
        name = (band[home].astype(np.uint64) << np.uint64(48)) + number * np.uint64(PARTS)
        named = mixed(rest + mixed(name[:, None] + np.arange(PARTS, dtype=np.uint64)))
        odd = (band[home] & 1).astype(np.uint64)[:, None]
        return (named & ~np.uint64(1) | odd).ravel(), np.repeat(sets[home], PARTS)


def outlines(elements: np.ndarray, starts: np.ndarray, finer: int = 1) -> pa.Array:
    """How many elements of each set fall into each cell of its outline, up to 255, as bytes.

    The summed difference of two outlines is never more than the number of
    elements in which the sets differ, so it rules pairs out without the sets.
    Larger sets have more cells, always a power of two; ``finer`` multiplies them.
    """
    n = np.diff(starts)
    cells = CELLS * finer << np.ceil(np.log2(np.maximum(n / (CELLS * CELL_ELEMENTS), 1))).astype(np.int64)
    first = np.append(0, np.cumsum(cells))
    owner = np.repeat(np.arange(len(n)), n)
    cell = (elements >> np.uint64(20)).astype(np.int64) % cells[owner] + first[owner]
    counts = np.minimum(np.bincount(cell, minlength=first[-1]), 255).astype(np.uint8)
    return pa.array([counts[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())


def same_cells(column: pa.Array) -> np.ndarray:
    """Outlines as rows of equally many cells: finer ones are folded to the coarsest."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)
    cells = np.diff(offsets)
    width = cells.min()
    if (cells == width).all():
        return data[offsets[0] : offsets[-1]].reshape(-1, width)
    rows = np.empty((len(cells), width), np.uint8)
    for wide in np.unique(cells):
        own = np.flatnonzero(cells == wide)
        values = data[offsets[own, None] + np.arange(wide)].reshape(len(own), -1, width)
        rows[own] = np.minimum(values.sum(axis=1, dtype=np.int64), 255)
    return rows


def apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The least number of elements in which sets with these outlines differ."""
    return (np.maximum(one, other) - np.minimum(one, other)).sum(axis=-1, dtype=np.int64)
