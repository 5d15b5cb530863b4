"""Which sets share a signature, from signatures that travel packed.

A set has hundreds of signatures, and most are shared with no other set. They
cross the network as five bytes each, in one row for each task and range of
signatures, with the sets they belong to named once for each run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from streamhealth.llm.shingles import mixed

PACKED = "range int, marks binary, nodes binary, runs binary"
SHARED = "bucket bigint, node bigint, odd int, crowded bigint"
# Signatures that a task gathers before it packs them.
GATHERED = 500_000
MARK_BYTES = 5
# A signature of more sets than this is crowded.
CROWD = 32


def pack(found: Iterable[tuple[np.ndarray, np.ndarray]], ranges: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED`` from arrays of signatures and the nodes they belong to."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for part in found:
        held.append(part)
        if sum(len(signatures) for signatures, _ in held) >= GATHERED:
            yield _packed(held, ranges)
            held = []
    if any(len(signatures) for signatures, _ in held):
        yield _packed(held, ranges)


def _packed(held: list[tuple[np.ndarray, np.ndarray]], ranges: int) -> pa.RecordBatch:
    signatures, nodes = (np.concatenate(column) for column in zip(*held))
    at = ((signatures >> np.uint64(40)) % np.uint64(ranges)).astype(np.uint16 if ranges < 2**16 else np.uint32)
    order = np.argsort(at, kind="stable")
    signatures, nodes, at = signatures[order], nodes[order], at[order]
    marks = signatures.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES]
    run = np.flatnonzero(np.append(True, (nodes[1:] != nodes[:-1]) | (at[1:] != at[:-1])))
    lengths = np.diff(np.append(run, len(at))).astype(np.uint32)
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    edges, runs = np.append(starts, len(at)), np.append(np.searchsorted(run, starts), len(run))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(at[starts].astype(np.int32)),
            pa.array([marks[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
            pa.array([nodes[run[a:b]].tobytes() for a, b in zip(runs, runs[1:])], pa.binary()),
            pa.array([lengths[a:b].tobytes() for a, b in zip(runs, runs[1:])], pa.binary()),
        ],
        names=["range", "marks", "nodes", "runs"],
    )


def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``SHARED`` from all packed rows of one or more ranges.

    A bucket is named by its members, so signatures of the same sets give one
    bucket. ``crowded`` counts those signatures if they are crowded, else it is 0.
    """
    marks, nodes = [], []
    for batch in batches:
        for at, mark, node, run in zip(*(batch.column(i) for i in range(4))):
            low = np.frombuffer(mark.as_buffer(), np.uint8).reshape(-1, MARK_BYTES)
            wide = np.zeros((len(low), 8), np.uint8)
            wide[:, :MARK_BYTES] = low
            marks.append(wide.view("<u8").ravel() | np.uint64(at.as_py() << 8 * MARK_BYTES))
            nodes.append(np.repeat(np.frombuffer(node.as_buffer(), np.int64), np.frombuffer(run.as_buffer(), np.uint32)))
    if not marks:
        return
    mark, node = np.concatenate(marks), np.concatenate(nodes)
    del marks, nodes
    order = np.argsort(mark)
    mark, node = mark[order], node[order]
    same = mark[1:] == mark[:-1]
    shared = np.append(same, False) | np.append(False, same)
    mark, node = mark[shared], node[shared]
    order = np.lexsort((node, mark))
    mark, node = mark[order], node[order]
    # Tasks that met copies of one text each sent its signatures.
    once = np.append(True, (mark[1:] != mark[:-1]) | (node[1:] != node[:-1]))[: len(mark)]
    mark, node = mark[once], node[once]
    if not len(mark):
        return
    starts = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
    members = np.diff(np.append(starts, len(mark)))
    odd = (mark[starts] & np.uint64(1)).astype(np.int64)
    name = mixed(np.add.reduceat(mixed(node.view(np.uint64)), starts) + members.astype(np.uint64) * np.uint64(2) + odd.astype(np.uint64))
    name, first, times = np.unique(name, return_index=True, return_counts=True)
    use = members[first] > 1
    name, first, times = name[use].view(np.int64), first[use], times[use]
    n, start = members[first], starts[first]
    if not len(n):
        return
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start, n)
    columns = [np.repeat(name, n), node[at], np.repeat(odd[first], n).astype(np.int32), np.repeat(np.where(n > CROWD, times, 0), n)]
    rows = pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["bucket", "node", "odd", "crowded"])
    for start in range(0, rows.num_rows, 100_000):
        yield rows.slice(start, 100_000)
