"""NumPy and Arrow idioms for the work inside a task: ragged arrays, hashing and counting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
"""2^64 over the golden ratio, the usual odd multiplier for combining hashes."""

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_TALLY_ROWS = 1_000_000


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of the unsigned 64-bit numbers in which every bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """The group of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """`start, start + 1, ...` for each size, end to end."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each group, 0 for an empty one. Unsigned sums wrap around."""
    totals = np.zeros(len(sizes), values.dtype)
    filled = sizes > 0
    totals[filled] = np.add.reduceat(values, group_offsets(sizes)[:-1][filled])
    return totals


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal rows."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(differs)
    return starts, np.diff(starts, append=len(differs))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order, and each element's index among them."""
    encoded = pa.array(hashes).dictionary_encode()
    values = encoded.dictionary.to_numpy()
    order = np.argsort(values)
    return values[order], invert_permutation(order)[encoded.indices.to_numpy()]


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """The place to which a permutation takes each element."""
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return places


def find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's index in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[places] == values, places, -1)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive groups as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(sizes), pa.int32()), values)


def binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """The raw bytes of consecutive groups."""
    offsets = pa.array(group_offsets(sizes) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def get_byte_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column without nulls, and the offsets of its rows in them."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def preaggregate_counts(counts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the last column by the others before the rows leave a task, in bounded memory.

    A key comes out more than once only where there are too many keys to hold.
    """
    held: list[pa.RecordBatch] = []
    for batch in counts:
        held.append(batch)
        if sum(map(len, held)) > _TALLY_ROWS:
            held = _sum_by_key(held)
            if sum(map(len, held)) > _TALLY_ROWS // 2:
                yield from held
                held = []
    if held:
        yield from _sum_by_key(held)


def _sum_by_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    *keys, count = names = batches[0].schema.names
    totals = (
        pa.Table.from_batches(batches)
        .group_by(keys, use_threads=False)
        .aggregate([(count, "sum")])
    )
    return totals.select([*keys, f"{count}_sum"]).rename_columns(names).to_batches()
