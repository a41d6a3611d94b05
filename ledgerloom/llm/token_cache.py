"""Shared tokenisation utilities: vocabulary paths and a cache of encoded words."""

import functools
import os
import threading
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import to_binary_array, flatten_bytes, hash_rows
from ledgerloom.llm.tasks import release_memory

ID_TYPE = np.dtype("<u4")
"""Token ids are stored contiguously in binary columns as little-endian unsigned 32-bit integers."""

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_IDLE_SECONDS = 20

Source = TypeVar("Source")
Encoder = TypeVar("Encoder")
EncodeWords = Callable[[list[bytes]], list[bytes]]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def kept_while_used(build: Callable[[Source], Encoder]) -> Callable[[Source], Encoder]:
    """Cache an encoder across a worker's tasks, evicting it when idle to free memory.

    An idle worker does not run garbage collection, so the encoder must not be in a reference cycle.
    """
    cached_build = functools.lru_cache(maxsize=1)(build)

    def evict() -> None:
        cached_build.cache_clear()
        release_memory()

    idle_timer = threading.Timer(_IDLE_SECONDS, evict)

    @functools.wraps(build)
    def get_encoder(source: Source) -> Encoder:
        nonlocal idle_timer
        idle_timer.cancel()
        idle_timer = threading.Timer(_IDLE_SECONDS, evict)
        idle_timer.daemon = True
        idle_timer.start()
        return cached_build(source)

    return get_encoder


class TokenCache:
    """Encodes each distinct word in a batch once and caches up to ``capacity`` words.

    Words and token ids are stored in flat arrays, which use a fraction of the memory of a dict.
    Sorted hashes only locate a candidate entry; a cache hit requires the bytes to match.
    """

    def __init__(self, capacity: int = _MAX_CACHED_WORDS) -> None:
        self._capacity = capacity
        # Seed the cache with the empty word so that every lookup resolves to a valid index.
        self._words = self._ids = pa.array([b""])
        self._hashes = np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int32)

    def __len__(self) -> int:
        return len(self._words)

    def encode(self, texts: pa.ListArray, encode_words: EncodeWords) -> pa.Array:
        """Return token ids for each text's word list, calling ``encode_words`` on cache misses."""
        dict_encoded = texts.flatten().cast(pa.binary()).dictionary_encode()
        data, byte_offsets = flatten_bytes(
            self._ids_of(dict_encoded.dictionary, encode_words).take(
                dict_encoded.indices
            )
        )
        text_offsets = texts.offsets.to_numpy()
        return to_binary_array(data, byte_offsets[text_offsets - text_offsets[0]])

    def _ids_of(self, words: pa.Array, encode_words: EncodeWords) -> pa.Array:
        hashes = hash_rows(*flatten_bytes(words))
        cache_idx = self._places.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        is_miss = pc.not_equal(self._words.take(cache_idx), words)
        new_words = words.filter(is_miss)
        new_ids = pa.array(encode_words(new_words.to_pylist()), pa.binary())
        self._remember(
            new_words, new_ids, hashes[is_miss.to_numpy(zero_copy_only=False)]
        )
        return pc.replace_with_mask(self._ids.take(cache_idx), is_miss, new_ids)

    def _remember(self, words: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        cacheable_idx = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        added_idx = cacheable_idx[: self._capacity - len(self)]
        if not len(added_idx):
            return
        added_idx = added_idx[np.argsort(hashes[added_idx])]
        insert_positions = np.searchsorted(self._hashes, hashes[added_idx])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[added_idx])
        self._places = np.insert(
            self._places, insert_positions, len(self) + np.arange(len(added_idx))
        )
        self._words = pa.concat_arrays([self._words, words.take(added_idx)])
        self._ids = pa.concat_arrays([self._ids, ids.take(added_idx)])
