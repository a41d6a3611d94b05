"""Byte-level BPE encoding and decoding of a corpus, using a token ranks file.

Texts are split into pre-tokens with a regex. Pre-tokens already in the vocabulary are looked up
with a minimal perfect hash. The rest are merged from their bytes, lowest rank first, using a heap
over a linked list, which takes ``O(n log n)`` time even for very long pre-tokens.
"""

import base64
import functools
import heapq
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import to_binary_array, flatten_bytes
from ledgerloom.llm.perfect_hash import PerfectHash
from ledgerloom.llm.tasks import with_computed_columns
from ledgerloom.llm.token_cache import ID_TYPE, TokenCache, kept_while_used

# Standard byte-level pre-tokenization: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode(
    documents: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize ``text`` into ``ids`` (see ``token_cache.ID_TYPE``), without special tokens.

    Each line of ``ranks_file`` holds a base64-encoded token and its rank; only the driver reads the
    file. Null text produces no tokens. Each row is encoded independently, regardless of its other
    columns, and any existing ``ids`` column is replaced.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def encode_batch(texts: pa.Array) -> dict:
        split = regex.compile(pattern).findall
        words = pa.array(
            [split(text or "") for text in texts.to_pylist()], pa.list_(pa.string())
        )
        return {"ids": _load_vocabulary(ranks.value).encode(words)}

    return with_computed_columns(documents, "text", encode_batch, "ids binary")


def decode(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing it if it already exists.

    Null ``ids`` decode to empty bytes. A token ID missing from ``ranks_file`` fails the job.
    """
    ranks = df.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def decode_batch(ids: pa.Array) -> dict:
        return {"decoded": _load_vocabulary(ranks.value).decode(ids)}

    return with_computed_columns(df, "ids", decode_batch, "decoded binary")


class Vocabulary:
    """A BPE vocabulary parsed from a ranks file, used for encoding and decoding."""

    def __init__(self, ranks_text: bytes) -> None:
        lines = (line.split() for line in ranks_text.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tokens = pa.array(list(self._ranks), pa.binary())
        self._ids = np.fromiter(self._ranks.values(), ID_TYPE)
        self._place_of_id = np.full(self._ids.max() + 2, -1)
        self._place_of_id[self._ids] = np.arange(len(self._ids))
        self._cache = TokenCache()

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Encode each text, given as a list of pre-tokens, into token IDs."""
        return self._cache.encode(texts, self._encode_words)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each sequence of token IDs into bytes."""
        id_bytes, id_offsets = flatten_bytes(ids)
        indices = self._place_of_id.take(id_bytes.view(ID_TYPE), mode="clip")
        if (indices < 0).any():
            raise ValueError(
                f"unknown token id {id_bytes.view(ID_TYPE)[indices < 0][0]}"
            )
        data, offsets = flatten_bytes(self._tokens.take(indices))
        return to_binary_array(data, offsets[id_offsets // ID_TYPE.itemsize])

    @functools.cached_property
    def _whole_tokens(self) -> PerfectHash:
        return PerfectHash(self._tokens)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        indices = self._whole_tokens.find(pa.array(words, pa.binary())).tolist()
        return [
            self._merge(word) if index < 0 else self._ids[index : index + 1].tobytes()
            for word, index in zip(words, indices, strict=True)
        ]

    def _merge(self, word: bytes) -> bytes:
        """Apply BPE merges until none remain, lowest rank first and leftmost on ties."""
        get_rank, size = self._ranks.get, len(word)
        # Linked list nodes are indexed by start offset. Nodes merged into their left neighbour,
        # and the end-of-word sentinel, point past the end of the word.
        next_pos = [*range(1, size + 2), size + 1]
        prev_pos = list(range(-1, size + 1))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(word[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, size + 1, start
            if start and (rank := get_rank(word[prev_pos[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(word[start : next_pos[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, next_pos[end]))
        ids = [
            get_rank(word[start:end])
            for start, end in enumerate(next_pos)
            if end <= size
        ]
        return struct.pack(f"<{len(ids)}I", *ids)


@kept_while_used
def _load_vocabulary(ranks_text: bytes) -> Vocabulary:
    return Vocabulary(ranks_text)
