"""Tests for substring deduplication against a brute-force sliding-window scan."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.anchors import iter_segments
from ledgerloom.llm.deep_shallow import sort_suffixes
from ledgerloom.llm.queries import repeated_passages
from ledgerloom.llm.suffix_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.llm.corpus import random_text, table, with_conflicting_columns


def brute_force_dedup(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[int, list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            deduplicated,
        )
    return results


def test_sample_deduplication_matches_brute_force(spark, sample):
    documents = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    reference = brute_force_dedup(
        dict(zip(documents["doc_id"], documents["text"])), 100
    )
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduplicated) in reference.items()
    }
    assert set(repeated_passages(spark, sample).collect()) == expected


@pytest.mark.parametrize(("length", "hot_rows"), [(100, 3), (9, 200)])
def test_handles_frequent_passages_periodic_text_and_edge_cases(
    spark, length, hot_rows
):
    passage = random_text(1, 40)
    long_text = random_text(2, 25_000)
    texts = {
        -3: None,
        -2: "",
        -1: passage[:99],
        0: passage[:100],
        1: passage[100:],
        2: "a" * 700,
        3: "ab" * 300 + "\0" * 150,
        4: "é" * 90 + "ê" + "é" * 90,
        5: long_text,
        2**62: long_text[60_000:70_000] + long_text[:100],
    }
    texts |= {
        10 + n: random_text(n, n % 7, "xy") + passage + random_text(n, n % 5, "yz")
        for n in range(60)
    }
    texts |= {100 + n: random_text(n, 120, "ab") for n in range(5)}
    input_df = with_conflicting_columns(
        table(spark, [*texts.items(), (5, long_text), (None, passage)])
    )
    actual = find_duplicate_spans(input_df, length, hot_rows).collect()
    assert len(actual) == len(texts)
    assert {
        r.document.doc_id: (r.n_bytes, r.spans, r.kept) for r in actual
    } == brute_force_dedup(texts, length)


def test_span_removal_preserves_schema_and_utf8_boundaries(spark):
    passage = random_text(1, 40)
    rows = [
        (1, f"é{passage}é"),
        (2, f"© {random_text(2, 3)} ©{passage}ê"),
        (3, passage),
        (4, None),
    ]
    input_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = remove_duplicate_spans(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: rows[0][1],
        2: f"© {random_text(2, 3)} ©ê",
        4: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_spans(table(spark, [])).collect() == []


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([b"a" * 17, b"ab" * 9, b"\0", b"\xff", b"b"]), min_size=45)
)
def test_suffix_sort_is_stable_and_flags_ties(parts):
    text, depth = b"".join(parts), 40
    starts = np.arange(len(text) - depth + 1)
    sort_keys = [(start % 2, text[start : start + depth]) for start in starts]
    order, ties = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 2, depth
    )
    assert order.tolist() == sorted(starts, key=sort_keys.__getitem__)
    assert ties.tolist() == [
        False,
        *(sort_keys[a] == sort_keys[b] for a, b in zip(order, order[1:])),
    ]


def test_segments_cover_each_window_exactly_once():
    data = np.frombuffer(random_text(0, 30_000).encode(), np.uint8)
    offsets = np.array([0, 0, 99, 199, 65_600, 65_600, len(data)])
    window_starts = [
        start
        for batch in iter_segments(data, offsets, 100)
        for position, n_windows in zip(batch.position, batch.windows)
        for start in range(position, position + n_windows)
    ]
    assert window_starts == [
        s
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for s in range(doc_start, doc_end - 99)
    ]
