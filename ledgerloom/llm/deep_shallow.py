"""Deep-shallow suffix sorting to a fixed depth, vectorized across buckets.

Based on Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm"
(Algorithmica 2004). Multikey quicksort orders suffixes by their first few bytes. Groups that are
still tied share a long prefix, which a blind trie skips in one step instead of byte by byte.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.arrays import (
    run_start_mask,
    parent_indices,
    find_runs,
    sliding_uint64,
)

SHALLOW_BYTES = 16

_COMPARISON_BATCH_SIZE = 1 << 13


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket and then by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the stable sort order and a mask
    marking the sorted positions whose suffix ties with the previous one.
    """
    order = np.argsort(buckets, kind="stable")
    groups = _SuffixGroups(order, run_start_mask(buckets[order]))
    _multikey_quicksort(
        groups, sliding_uint64(data, ">"), starts, min(SHALLOW_BYTES, depth) // 8 * 8
    )
    _blind_trie_sort(groups, sliding_window_view(data, depth), starts)
    return groups.order, ~groups.heads


class _SuffixGroups:
    """A partially sorted suffix order, divided into groups of suffixes that are still tied."""

    def __init__(self, order: np.ndarray, start_mask: np.ndarray) -> None:
        self.order, self.heads = order, start_mask

    def unsettled(self, positions: np.ndarray) -> np.ndarray:
        """Filter singleton groups out of ``positions``, which must cover whole groups."""
        sizes = find_runs(self.heads[positions])[1]
        return positions[np.repeat(sizes > 1, sizes)]

    def split(
        self, positions: np.ndarray, group_ids: np.ndarray, branch_keys: np.ndarray
    ) -> None:
        """Split groups by a one-byte key, in ascending order."""
        keys = group_ids * 256 + branch_keys
        permutation = np.argsort(keys, kind="stable")
        self.order[positions] = self.order[positions[permutation]]
        self.heads[positions] = run_start_mask(keys[permutation])


def _multikey_quicksort(
    groups: _SuffixGroups, words: np.ndarray, starts: np.ndarray, depth: int
) -> None:
    """Three-way partition each group on a pivot word, advancing ties to the next 8-byte word."""
    rng = np.random.default_rng(0)
    matched_bytes = np.zeros(len(starts), np.int64)
    positions = np.arange(len(starts))
    while len(
        positions := groups.unsettled(
            positions[matched_bytes[groups.order[positions]] < depth]
        )
    ):
        group_starts, sizes = find_runs(groups.heads[positions])
        group_ids = parent_indices(sizes)
        suffixes = groups.order[positions]
        word = words[starts[suffixes] + matched_bytes[suffixes]].astype(np.uint64)
        pivot = word[group_starts + rng.integers(sizes)][group_ids]
        matched_bytes[suffixes] += 8 * (word == pivot)
        groups.split(
            positions, group_ids, (word >= pivot).astype(np.int64) + (word > pivot)
        )


def _blind_trie_sort(
    groups: _SuffixGroups, prefixes: np.ndarray, starts: np.ndarray
) -> None:
    """Sort each group by building a blind trie level by level, keeping its leaves in order.

    Each node tracks only the depth at which its suffixes first differ, and branches on that byte.
    """
    depth = prefixes.shape[1]
    positions = np.arange(len(starts))
    while len(positions := groups.unsettled(positions)):
        group_starts, sizes = find_runs(groups.heads[positions])
        node_ids = parent_indices(sizes)
        offsets = starts[groups.order[positions]]
        tied = np.flatnonzero(~groups.heads[positions])
        lcp = np.full(len(positions), depth)
        lcp[tied] = _common_prefix_lengths(
            prefixes, offsets[tied], offsets[group_starts[node_ids[tied]]]
        )
        skip = np.minimum.reduceat(lcp, group_starts)[node_ids]
        is_internal = skip < depth
        positions = positions[is_internal]
        groups.split(
            positions,
            node_ids[is_internal],
            prefixes[offsets[is_internal], skip[is_internal]],
        )


def _common_prefix_lengths(
    prefixes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.empty(len(left), np.int64)
    for start in range(0, len(left), _COMPARISON_BATCH_SIZE):
        batch = slice(start, start + _COMPARISON_BATCH_SIZE)
        mismatch = prefixes[left[batch]] != prefixes[right[batch]]
        lengths[batch] = np.where(
            mismatch.any(axis=1), mismatch.argmax(axis=1), prefixes.shape[1]
        )
    return lengths
