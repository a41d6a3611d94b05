"""Word shingle hashing, MinHash signatures and exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_start_mask,
    flatten_bytes,
    hash_rows,
    mix64,
    parent_indices,
    concat_ranges,
    combine_chunks,
)

SIGNATURE_LENGTH = 128
"""Number of two-byte values in a MinHash signature."""

_MULTIPLIERS = mix64(np.arange(1, SIGNATURE_LENGTH + 1)).astype(np.uint32) | 1
_RARE_PAIRS = 256
_DENSE_COLUMNS = 2048
_RARE_ENTRIES = 1 << 14


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word shingle, in order, and the offsets of each text.

    Texts are lower-cased and split on whitespace. A text with fewer than ``shingle_size`` words
    yields one shingle, and a text with no words yields none.
    """
    word_lists = pc.utf8_split_whitespace(
        pc.utf8_lower(combine_chunks(texts).fill_null(""))
    )
    data, offsets = flatten_bytes(word_lists.flatten())
    is_word = np.diff(offsets) > 0
    word_hashes = hash_rows(data, offsets)[is_word]
    text_idx = word_lists.value_parent_indices().to_numpy()[is_word]
    word_counts = np.bincount(text_idx, minlength=len(texts))

    # Zero-pad each text to complete short shingles and stop them from crossing into the next text.
    padded = np.zeros(len(word_hashes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + shingle_size * text_idx] = word_hashes
    combined = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift + len(combined)]
    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return mix64(
        combined[
            concat_ranges(lengths_to_offsets(word_counts + shingle_size)[:-1], counts)
        ]
    ), lengths_to_offsets(counts)


def minhash_signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature for each non-empty set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    """
    keys = hashes.astype(np.uint32) | 1
    permuted = np.empty_like(keys)
    signatures = np.empty((len(starts), SIGNATURE_LENGTH), np.uint16)
    for i, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(keys, multiplier, out=permuted)
        signatures[:, i] = np.minimum.reduceat(permuted, starts) >> 1
    return signatures


def jaccard_similarities(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of Jaccard similarities between the ``left`` and ``right`` sets."""
    order = np.argsort(hashes, kind="stable")
    hashes, set_ids = hashes[order], parent_indices(np.diff(offsets))[order]
    is_distinct = run_start_mask(hashes, set_ids)
    shingle_ids, set_ids = (
        np.cumsum(run_start_mask(hashes[is_distinct])) - 1,
        set_ids[is_distinct],
    )
    sizes = np.bincount(set_ids, minlength=len(offsets) - 1)

    def get_sparse_entries(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.full(len(sizes), -1)
        positions[side] = np.arange(len(side))
        is_selected = positions[set_ids] >= 0
        return positions[set_ids[is_selected]], shingle_ids[is_selected]

    shared_counts = _count_shared_shingles(
        *get_sparse_entries(left),
        *get_sparse_entries(right),
        (len(left), len(right)),
        shingle_ids[-1] + 1
    )
    return shared_counts / (sizes[left, None] + sizes[right] - shared_counts)


def _count_shared_shingles(
    rows: np.ndarray,
    row_shingles: np.ndarray,
    columns: np.ndarray,
    column_shingles: np.ndarray,
    shape: tuple[int, int],
    shingle_count: int,
) -> np.ndarray:
    """Count shared shingles: rare ones pair by pair, and common ones by matrix multiplication."""
    column_freqs = np.bincount(column_shingles, minlength=shingle_count)
    pair_counts = np.bincount(row_shingles, minlength=shingle_count) * column_freqs
    shared_counts = np.zeros(shape)

    posting_offsets = lengths_to_offsets(column_freqs)
    rare_entries = np.flatnonzero(pair_counts[row_shingles] <= _RARE_PAIRS)
    for start in range(0, len(rare_entries), _RARE_ENTRIES):
        batch = rare_entries[start : start + _RARE_ENTRIES]
        counts = column_freqs[row_shingles[batch]]
        matching_columns = columns[
            concat_ranges(posting_offsets[row_shingles[batch]], counts)
        ]
        np.add.at(
            shared_counts.reshape(-1),
            np.repeat(rows[batch], counts) * shape[1] + matching_columns,
            1.0,
        )

    def build_incidence_matrix(
        set_ids: np.ndarray,
        shingles: np.ndarray,
        num_sets: int,
        batch_shingles: np.ndarray,
    ) -> np.ndarray:
        entry_range = slice(
            *np.searchsorted(shingles, [batch_shingles[0], batch_shingles[-1] + 1])
        )
        is_common = pair_counts[shingles[entry_range]] > _RARE_PAIRS
        matrix = np.zeros((num_sets, len(batch_shingles)), np.float32)
        matrix[
            set_ids[entry_range][is_common],
            np.searchsorted(batch_shingles, shingles[entry_range][is_common]),
        ] = 1
        return matrix

    common_shingles = np.flatnonzero(pair_counts > _RARE_PAIRS)
    for start in range(0, len(common_shingles), _DENSE_COLUMNS):
        batch = common_shingles[start : start + _DENSE_COLUMNS]
        column_matrix = build_incidence_matrix(
            columns, column_shingles, shape[1], batch
        )
        shared_counts += (
            build_incidence_matrix(rows, row_shingles, shape[0], batch)
            @ column_matrix.T
        )
    return shared_counts
