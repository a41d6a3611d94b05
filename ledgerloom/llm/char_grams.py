"""Character n-gram extraction and hashing for the language models."""

import functools
import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

_SPACE = ord(" ")
_OTHER, _MARK, _LETTER = range(3)
_NGRAM_BATCH_SIZE = 1 << 20


class NgramBatch(NamedTuple):
    """A dictionary-encoded batch of consecutive n-grams."""

    text: np.ndarray
    """Index of each n-gram's source text."""
    kind: np.ndarray
    """Row index of each n-gram in ``distinct``."""
    distinct: np.ndarray
    """One row of code points per distinct n-gram."""


def iter_char_ngrams(texts: pa.Array, order: int) -> Iterator[NgramBatch]:
    """Yield batches of the n-grams that end at each letter and at the space after each word.

    Texts are lowercased and left-padded with spaces, and each run of non-word characters is
    collapsed to a single space. Null texts and texts without letters produce no n-grams.
    """
    code_points, text_ids = _word_code_points(texts)
    text_starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
    padded = np.insert(code_points, np.repeat(text_starts, order - 1), _SPACE)
    ngram_text_ids = np.insert(text_ids, np.repeat(text_starts, order - 1), -1)[
        order - 1 :
    ]
    for start in range(0, len(ngram_text_ids), _NGRAM_BATCH_SIZE):
        ngrams = sliding_window_view(
            padded[start : start + _NGRAM_BATCH_SIZE + order - 1], order
        )
        valid_indices = np.flatnonzero(
            ngram_text_ids[start : start + _NGRAM_BATCH_SIZE] >= 0
        )
        encoded = pa.array(
            _combine_code_points(ngrams)[valid_indices]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_indices = np.empty(len(encoded.dictionary), np.int64)
        distinct_indices[codes] = valid_indices
        yield NgramBatch(
            ngram_text_ids[start + valid_indices], codes, ngrams[distinct_indices]
        )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points. Leading zeros do not affect the hash."""
    return mix64(_combine_code_points(ngrams))


def hash_ngram_strings(ngrams: pa.ChunkedArray, order: int) -> np.ndarray:
    """Apply ``hash_ngrams`` to strings of up to ``order`` characters."""
    padded = pc.utf8_lpad(ngrams, order, "\0").to_pylist()
    return hash_ngrams(_code_points(padded).reshape(-1, order))


def ngrams_to_strings(ngrams: np.ndarray) -> pa.Array:
    """Convert rows of code points to strings."""
    return pa.array(
        np.ascontiguousarray(ngrams, "<u4").view(f"<U{ngrams.shape[1]}").ravel()
    )


def _combine_code_points(ngrams: np.ndarray) -> np.ndarray:
    combined = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        combined += column
        combined *= GOLDEN_GAMMA
    return combined


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def _word_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all words, each followed by a space, and their text indices."""
    lowercased = [f"{text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    lengths = np.fromiter(map(len, lowercased), np.int64, len(lowercased))
    code_points = _code_points(lowercased)
    char_classes = _build_char_class_table()[code_points]
    has_letter = (
        np.maximum.reduceat(char_classes, lengths_to_offsets(lengths)[:-1]) == _LETTER
    )
    in_word = (char_classes != _OTHER) & np.repeat(has_letter, lengths)
    keep_mask = in_word | np.roll(in_word, 1)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    return np.where(in_word, code_points, _SPACE)[keep_mask], text_ids[keep_mask]


@functools.cache
def _build_char_class_table() -> np.ndarray:
    class_map = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_map.get(category[0], _OTHER) for category in categories), np.uint8
    )
