"""Helpers for the numpy and Arrow arrays that tasks work on.

Ragged data is held as one flat array and ``bounds``: row ``i`` is ``flat[bounds[i]:bounds[i+1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finaliser of SplitMix64)."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows of the given lengths, laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of rows of the given lengths, the number of its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the row before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run, given which rows begin one."""
    starts = np.flatnonzero(heads)
    return starts, np.diff(starts, append=len(heads))


def rank_in_run(*columns: np.ndarray) -> np.ndarray:
    """Each row's place, from 0, among the adjacent rows that equal it."""
    return concat_ranges(0, find_runs(run_start_mask(*columns))[1])


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as numpy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column in one piece."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binary values as bytes and bounds. A null is empty."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = combine_chunks(values).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as elements and bounds. A null list is empty."""
    values = combine_chunks(values)
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    return values.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(elements: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), elements)


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Spans of bytes, which may overlap, as binary values."""
    view = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([bytes(view[start:end]) for start, end in spans], pa.binary())


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For every position, the eight bytes from there on as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_rows(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    lengths = np.diff(bounds)
    word_counts = (lengths + 7) // 8
    row = parent_indices(word_counts)
    skipped = 8 * concat_ranges(0, word_counts)
    within = _LOW_BYTE_MASKS[np.minimum(lengths[row] - skipped, 8)]
    words = sliding_uint64(data)[bounds[row] + skipped] & within
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix64(words + skipped.astype(np.uint64) * GOLDEN_GAMMA), out=sums[1:])
    return mix64(
        np.diff(sums[lengths_to_offsets(word_counts)]) + lengths.astype(np.uint64)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds about ``size`` bytes or elements of a column."""
    for batch in batches:
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        starts = lengths_to_offsets(measure(values).fill_null(0).to_numpy())[:-1]
        for first, count in zip(
            *find_runs(run_start_mask(starts // size)), strict=True
        ):
            yield batch.slice(first, count)
