"""Segment texts so that identical byte windows get the same key regardless of position.

A window's anchor is its n-gram with the minimum hash (Schleimer, Wilkerson and Aiken, "Winnowing",
SIGMOD 2003). It depends only on the window's bytes and is usually shared by adjacent windows. A
segment is a run of windows with the same anchor, so each window belongs to exactly one segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    concat_ranges,
    find_runs,
    sliding_uint64,
)

_CHUNK_WINDOWS = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    """A batch of segments, stored as parallel arrays."""

    text: np.ndarray
    """Index of the source text."""
    position: np.ndarray
    """Byte offset of the first window in the concatenated texts."""
    windows: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray
    """Byte offset of the anchor within the first window."""


def iter_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[Segments]:
    """Yield batches of segments covering every ``window_size``-byte window within each text."""
    ngram_size = max(8, window_size // 3 // 8 * 8)
    for base in range(0, len(data) - window_size + 1, _CHUNK_WINDOWS):
        starts = (
            _window_starts(offsets, base, base + _CHUNK_WINDOWS, window_size) - base
        )
        hashes = _gram_hashes(
            data[base : base + _CHUNK_WINDOWS + window_size - 1], ngram_size
        )
        min_positions = _sliding_argmin(hashes, window_size - ngram_size + 1)[starts]
        run_starts, run_lengths = find_runs(run_start_mask(min_positions))
        positions = base + starts[run_starts]
        anchor_pos = min_positions[run_starts]
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        anchors = mix64(hashes[anchor_pos]).view(np.int64)
        yield Segments(
            text_ids, positions, run_lengths, anchors, anchor_pos - starts[run_starts]
        )


def _window_starts(
    offsets: np.ndarray, start: int, end: int, window_size: int
) -> np.ndarray:
    bounds = offsets[
        np.searchsorted(offsets, start, "right") - 1 : np.searchsorted(offsets, end) + 1
    ]
    low = np.maximum(bounds[:-1], start)
    high = np.minimum(bounds[1:] - window_size + 1, end)
    return concat_ranges(low, np.maximum(high - low, 0))


def _gram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    words = mix64(sliding_uint64(data))
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for shift in range(0, ngram_size, 8):
        hashes *= GOLDEN_GAMMA
        hashes += words[shift : shift + len(hashes)]
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties."""
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return (keys & _POSITION_MASK).view(np.int64)
