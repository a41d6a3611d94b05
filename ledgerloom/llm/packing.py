"""Training sequences that never cross document boundaries, using power-of-two decomposition.

Based on Pouransari et al., "Dataset decomposition" (NeurIPS 2024). Each document is split into
chunks following the binary decomposition of its length. Each chunk is a complete sequence and
chunks are bucketed by length, so a batch from one bucket needs no padding or attention mask.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    slice_batches,
)
from ledgerloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    deduplicate_by_key,
    get_shuffle_partitions,
)
from ledgerloom.llm.token_cache import ID_TYPE, TokenCache, kept_while_used

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_WORDS_PER_CALL = 512
_MAX_SHARD_BITS = 18
_PROBE_TEXT = "One  text,\twith 2 lines.\nIt's Short. "


def pack_documents(
    documents: DataFrame, tokenizer_file: str, eos_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenise ``text``, append ``eos_id``, and split every document into sequences.

    Returns one row per chunk: ``doc_id``; ``start``, its token offset in the document; ``length``,
    a power of two up to ``max_length``; ``doc_tokens``; ``ids`` (see ``token_cache.ID_TYPE``); and
    ``sequence_id``. Sequence ids are contiguous from 0, ordered by bucket from longest to shortest,
    and within a bucket in a pseudorandom order that depends only on the documents.

    A null or empty text yields only ``eos_id``. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored. Only the driver reads ``tokenizer_file``.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    spark = documents.sparkSession
    definition_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_and_chunk(batches: Batches) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
            encoder = _load_encoder(definition_bc.value)
            data, offsets = flatten_bytes(encoder.encode(batch["text"].fill_null("")))
            offsets = offsets // ID_TYPE.itemsize
            token_ids = np.insert(data.view(ID_TYPE), offsets[1:], eos_id)
            yield _split_into_chunks(
                batch["doc_id"], token_ids, np.diff(offsets) + 1, max_length
            )

    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id")
    return _assign_sequence_numbers(
        map_batches(texts, tokenize_and_chunk, _CHUNKS_SCHEMA)
    )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.Table:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_lengths[:, None] // bucket_lengths
    chunk_counts[:, 1:] %= 2
    doc_idx = parent_indices(chunk_counts.sum(axis=1))
    chunk_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), chunk_counts.ravel()
    )
    offsets = lengths_to_offsets(chunk_lengths)
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_idx],
            "length": chunk_lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": to_binary_array(token_ids, offsets * ID_TYPE.itemsize),
        }
    )


def _assign_sequence_numbers(chunks: DataFrame) -> DataFrame:
    """Assign ``sequence_id`` as the row number within a bucket's shard plus that shard's offset.

    Shards are ranges of the hash that orders a bucket, so ids do not depend on the shard count.
    The offsets table has one row per length and shard regardless of corpus size, and is broadcast.
    """
    shard_bits = min(
        get_shuffle_partitions(chunks.sparkSession).bit_length() + 2, _MAX_SHARD_BITS
    )
    sort_hash = F.xxhash64("doc_id", "start")
    sharded = chunks.withColumn("shard", F.shiftright(sort_hash, 64 - shard_bits))
    # Apply the join's implicit null filter and count all columns to prevent column pruning, so both
    # branches plan an identical shuffle. Spark then reuses the exchange and tokenises only once.
    sharded = sharded.filter("length IS NOT NULL").repartition("length", "shard")
    size_expr = F.expr(f"count({', '.join(chunks.columns)}) AS size")
    shard_sizes = sharded.groupBy("length", "shard").agg(size_expr)
    running_total = F.sum("size").over(Window.orderBy(F.desc("length"), "shard"))
    shard_offsets = shard_sizes.select(
        "length", "shard", (running_total - F.col("size")).alias("first")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        sort_hash, "doc_id", "start"
    )
    sequence_id = F.col("first") + F.row_number().over(shard_window) - 1
    with_offsets = sharded.join(F.broadcast(shard_offsets), ["length", "shard"])
    return with_offsets.select(*chunks.columns, sequence_id.alias("sequence_id"))


class _Encoder:
    """A tokenizer wrapper that encodes and caches individual words when that gives the same ids.

    This requires a tokenizer that ignores case and whitespace and splits off punctuation, which is
    checked against a probe text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = TokenCache()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        encoded_by_word = self._cache.encode(
            _split_normalized_words(pa.array([_PROBE_TEXT, *added_tokens])),
            self._encode_words,
        )
        self._by_word = encoded_by_word.to_pylist() == self._encode_texts(
            [_PROBE_TEXT, *added_tokens]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens."""
        if self._by_word:
            return self._cache.encode(
                _split_normalized_words(texts), self._encode_words
            )
        return pa.array(self._encode_texts(texts.to_pylist()), pa.binary())

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        starts = range(0, len(words), _WORDS_PER_CALL)
        batches = (
            self._encode_together(words[start : start + _WORDS_PER_CALL])
            for start in starts
        )
        return list(chain.from_iterable(batches))

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoding.ids, ID_TYPE).tobytes()
        token_offsets = np.searchsorted(encoding.word_ids, range(len(words) + 1))
        byte_offsets = (token_offsets * ID_TYPE.itemsize).tolist()
        return [
            id_bytes[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
        ]


def _split_normalized_words(texts: pa.Array) -> pa.Array:
    """Split texts before whitespace and trailing periods or commas, and lowercase word initials.

    This gives a word the same form anywhere in a sentence. Only ASCII characters are affected.
    """
    data, offsets = flatten_bytes(texts)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_initial_cap = (
        (data >= ord("A"))
        & (data <= ord("Z"))
        & np.roll(is_space, 1)
        & np.roll(is_lower, -1)
    )
    is_trailing_punct = (
        ((data == ord(".")) | (data == ord(",")))
        & np.roll(is_lower, 1)
        & np.roll(is_space, -1)
    )
    normalized = data + is_initial_cap * np.uint8(ord("a") - ord("A"))
    normalized[data == ord("\n")] = ord(" ")
    is_boundary = np.append(is_space | is_trailing_punct, True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(normalized, word_offsets),
        np.searchsorted(word_offsets, offsets),
    )


@kept_while_used
def _load_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
