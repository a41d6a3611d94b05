"""Tests for byte-level BPE against tiktoken and sequence packing against full-text tokenization."""

import base64
import hashlib
import struct
import time
import weakref
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import bpe, token_cache
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.perfect_hash import PerfectHash
from ledgerloom.llm.queries import (
    BYTE_RANKS,
    WORD_TOKENIZER,
    packed_sequences,
    token_round_trip,
)
from ledgerloom.llm.token_cache import vocabulary_path
from tests.llm.corpus import random_text, table, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's   12345 o'clock,\r\n\r\n  WE'LL see <|endoftext|> <|ENDOFTEXT|> x.<|endoftext|>. ",
    "ΟΔΟΣ İstanbul é ́x J̌ 漢字かな 👩‍👩‍👧 \x00\x1c\x85\xa0 end",
    "A. B, 'S. a'S, I'm. e.g., U.S. É. é, a.. 1. 2, ?. ., A Z\x0bZ\x0cZ",
    "a" * 30_000,
    random_text(1, 4000),
]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def ranks_text():
    return Path(vocabulary_path(BYTE_RANKS)).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(ranks_text):
    return bpe.Vocabulary(ranks_text)


@pytest.fixture(scope="module")
def expected_ids(ranks_text):
    lines = map(bytes.split, ranks_text.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: packed(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def small_sample(sample_root):
    sample_dir = sample_root / "sf0.001"
    documents = pq.read_table(sample_dir / "documents.parquet").to_pydict()
    return str(sample_dir), dict(zip(documents["doc_id"], documents["text"]))


def test_sample_encoding_matches_tiktoken_and_round_trips(
    spark, small_sample, expected_ids
):
    sample_dir, texts = small_sample
    rows = token_round_trip(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = expected_ids(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )


def test_edge_case_rows_round_trip_independently(spark, expected_ids):
    ranks_path = vocabulary_path(BYTE_RANKS)
    input_df = with_conflicting_columns(
        table(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")])
    )
    actual = bpe.decode(bpe.encode(input_df, ranks_path), ranks_path).collect()
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2
    for row in actual:
        assert (row.ids, row.decoded) == (
            expected_ids(row.text),
            (row.text or "").encode(),
        )
        assert row.score == "clash"
    assert (
        bpe.decode(bpe.encode(table(spark, []), ranks_path), ranks_path).collect() == []
    )


@settings(deadline=None)
@given(st.text(st.characters(max_codepoint=0x52F)) | st.text("ab \n'st1"))
def test_arbitrary_text_encoding_matches_tiktoken(vocabulary, expected_ids, text):
    pre_tokens = pa.array(
        [regex.findall(bpe.SPLIT_PATTERN, text)], pa.list_(pa.string())
    )
    ids = vocabulary.encode(pre_tokens)
    assert ids.to_pylist() == [expected_ids(text)]
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]


def test_encoder_is_cached_until_idle_timeout(monkeypatch):
    monkeypatch.setattr(token_cache, "_IDLE_SECONDS", 0.5)
    get_encoder = token_cache.kept_while_used(list)
    first_encoder = get_encoder("ranks")
    assert get_encoder("ranks") is first_encoder
    time.sleep(1.5)
    assert get_encoder("ranks") is not first_encoder


def test_idle_encoder_is_garbage_collected(monkeypatch):
    monkeypatch.setattr(token_cache, "_IDLE_SECONDS", 0.5)
    ranks = b"\n".join(b"%s %d" % (base64.b64encode(bytes([n])), n) for n in range(256))
    encoder_ref = weakref.ref(token_cache.kept_while_used(bpe.Vocabulary)(ranks))
    time.sleep(2)
    assert encoder_ref() is None


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize("capacity", [1, 5, 1000])
def test_token_cache_preserves_token_ids(monkeypatch, capacity, colliding):
    if colliding:
        monkeypatch.setattr(
            token_cache,
            "hash_rows",
            lambda _, offsets: np.diff(offsets).view(np.uint64),
        )
    cache = token_cache.TokenCache(capacity)
    texts = [
        [],
        ["", "x" * 99],
        *(random_text(seed, 40, "ab").split() for seed in range(4)),
    ]
    for batch in ([], texts[:1], texts[:3], texts, texts[::-1]):
        ids = cache.encode(
            pa.array(batch, pa.list_(pa.string())),
            lambda misses: [*map(packed, misses)],
        )
        assert ids.to_pylist() == [packed("".join(words).encode()) for words in batch]
    assert len(cache) <= capacity


def test_cached_word_is_encoded_once():
    encoded_words = []
    cache = token_cache.TokenCache()
    for words in (["b", "a", "b"], ["c", "a"], ["a", "b", "c"]):
        cache.encode(
            pa.array([words]), lambda misses: encoded_words.extend(misses) or misses
        )
    assert encoded_words == [b"b", b"a", b"c"]


def test_decode_rejects_unknown_token_id(vocabulary):
    with pytest.raises(ValueError, match="70000"):
        vocabulary.decode(pa.array([packed([5, 70_000])]))


@pytest.mark.parametrize("size", [1, 2, 3, 5000])
def test_hash_is_minimal_and_perfect(size):
    keys = pa.array([b"\0" * (n % 20) + bytes(str(n), "ascii") for n in range(size)])
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.find(keys).tolist() == list(range(size))
    assert perfect_hash.find(pa.array([b"", b"other"])).tolist() == [-1, -1]


def test_packing_splits_sample_into_power_of_two_chunks(spark, small_sample):
    sample_dir, texts = small_sample
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    expected = set()
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(1 << (len(ids) - start).bit_length() - 1, 2048)
            checksum = zlib.crc32(packed(ids[start : start + length]))
            expected.add((doc_id, start, length, checksum, len(ids)))
            start += length
    chunks = packed_sequences(spark, sample_dir).orderBy("sequence_id").collect()
    assert {chunk[:5] for chunk in chunks} == expected
    assert [(c.sequence_id, c.offset) for c in chunks] == [
        (n, 0) for n in range(len(expected))
    ]
    assert [c.length for c in chunks] == sorted(
        (c.length for c in chunks), reverse=True
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_packing_edge_cases_emits_each_token_exactly_once(spark, name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    input_df = with_conflicting_columns(
        table(
            spark, [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "x")]
        )
    )
    chunks = sorted(pack_documents(input_df, vocabulary_path(name), 7, 64).collect())
    assert {chunk.length for chunk in chunks} <= {1, 2, 4, 8, 16, 32, 64}
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        assert b"".join(
            chunk.ids for chunk in chunks if chunk.doc_id == doc_id
        ) == packed(ids)


def test_sequence_ids_do_not_depend_on_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "17")
    rows = [(n, random_text(n, n)) for n in range(30)]
    tokenizer_path = vocabulary_path(WORD_TOKENIZER)
    single_partition_df = pack_documents(
        table(spark, rows).coalesce(1), tokenizer_path, 1
    )
    multi_partition_df = pack_documents(table(other_session, rows), tokenizer_path, 1)
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())
    assert pack_documents(table(spark, []), tokenizer_path, 1).collect() == []


def test_packing_tokenizes_and_shuffles_once(spark, small_sample, capsys):
    chunks_df = packed_sequences(spark, small_sample[0])
    chunks_df.collect()
    chunks_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (plan.count("MapInArrow"), plan.count("+- Exchange hashpartitioning")) == (
        1,
        1,
    )
