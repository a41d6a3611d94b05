"""Exact substring deduplication of a corpus by distributed suffix sorting.

Follows Lee et al., "Deduplicating training data makes language models better" (ACL 2022), except
that the first occurrence is retained. The full suffix array is never materialised:

1. Suffixes are bucketed by their anchor (see ``anchors``). Only the anchors are shuffled at first,
   because a suffix with a unique anchor needs no sorting.
2. The bytes of all other segments are shuffled to their buckets and sorted by ``deep_shallow``.
   When suffixes match over the whole window, all but the earliest are duplicates.
3. Hot anchors are salted across many buckets. The first occurrences from each are then bucketed by
   their whole window and sorted again.

Hashes are used only for partitioning. Equality is always checked on the bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.anchors import iter_segments
from ledgerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    extract_spans,
    flatten_bytes,
    flatten_lists,
    hash_rows,
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    find_runs,
    combine_chunks,
    slice_batches,
)
from ledgerloom.llm.deep_shallow import sort_suffixes
from ledgerloom.llm.exchange import (
    assign_buckets,
    pack,
    pack_stream,
    packed_schema,
    unpack,
)
from ledgerloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Workspace,
    map_batches,
    map_groups,
    deduplicate_by_key,
    get_shuffle_partitions,
)

_TEXT_BYTES_PER_BUCKET = 4 << 20
_COMBINED_BYTES = 8 << 20
_SUFFIX_BATCH_SIZE = 1 << 17

_ANCHORS_SCHEMA = "anchor long, weight int, doc_id long, start int, end int"
_SPANS_SCHEMA = "doc_id long, start int, end int"
_SPAN_LISTS_SCHEMA = "doc_id long, starts array<int>, ends array<int>"
_SEGMENTS_SCHEMA = "anchor long, lead int, doc_id long, start int, bytes binary"
_MATCHES_SCHEMA = "doc_id long, start int, end int, pending binary"
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def find_duplicate_spans(
    documents: DataFrame,
    length: int = 100,
    hot_rows: int = 4096,
    whole_characters: bool = False,
) -> DataFrame:
    """Find all bytes covered by a substring of ``length`` bytes that also occurs earlier.

    Texts are compared as UTF-8 and matches never cross documents. Occurrences are ordered by
    ``doc_id``, then by position in the text.

    Returns one row per document with ``document``, the input row as a struct; ``n_bytes``;
    ``spans``, the maximal duplicate byte ranges (``end`` is exclusive); and ``kept``, the remaining
    bytes. With ``whole_characters``, a character that a span only partly covers is retained.

    Null text is treated as empty. Rows with a null id are dropped and the rest are deduplicated by
    id. Anchors with more than ``hot_rows`` segments are salted.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    spark = documents.sparkSession
    documents = deduplicate_by_key(documents, "doc_id")
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(spark), math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET)
    )
    search = _DuplicateSpanSearch(length, hot_rows, num_buckets)
    with Workspace(spark, "suffixes") as workspace:
        spans = Workspace(spark, "repeats").keep(
            search.repeated_spans(texts, workspace)
        )

    keyed_documents = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "struct(*) AS document"
    )
    schema = StructType(
        [keyed_documents.schema["document"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    joined = keyed_documents.join(spans, "doc_id", "left")
    return map_batches(
        joined, lambda batches: _remove_spans(batches, whole_characters), schema
    )


def remove_duplicate_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from each text, preserving all columns.

    Multi-byte characters are never split. Documents whose text is entirely removed are dropped,
    while texts that were already null or empty are unchanged.
    """
    is_unchanged = F.size("spans") == 0
    text = F.when(is_unchanged, F.col("document.text")).otherwise(
        F.col("kept").cast("string")
    )
    with_spans = find_duplicate_spans(documents, length, whole_characters=True)
    retained = with_spans.filter(is_unchanged | (F.length("kept") > 0))
    return retained.select(
        F.col("document").withField("text", text).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """Stages of a duplicate search. Until the last, spans are ranges of window start positions."""

    length: int
    hot_rows: int
    buckets: int

    def repeated_spans(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the duplicate byte ranges of each document that has any."""
        anchors = map_batches(texts, self._anchors, packed_schema(_ANCHORS_SCHEMA))
        counts_schema = (
            packed_schema(_SPANS_SCHEMA).add("anchor", "long").add("rows", "long")
        )
        shared = workspace.keep(
            map_groups(anchors, ["bucket"], self._count_anchors, counts_schema)
        )
        hot_anchors = workspace.keep(
            shared.filter("anchor IS NOT NULL").select("anchor", "rows")
        )
        candidates = self._by_document(
            shared.filter("anchor IS NULL").drop("anchor", "rows")
        )

        segments = map_batches(
            texts.join(workspace.keep(candidates), "doc_id"),
            self._segments,
            _SEGMENTS_SCHEMA,
        )
        salt = F.pmod(
            F.xxhash64("doc_id", "start"), F.ceil(F.col("rows") / self.hot_rows)
        )
        salted = (
            segments.join(hot_anchors, "anchor", "left")
            .withColumn("salt", salt)
            .drop("rows")
        )
        matches = workspace.keep(self._sorted(salted))

        windows = map_batches(
            matches.filter("pending IS NOT NULL"), self._windows, _SEGMENTS_SCHEMA
        )
        cross_salt_matches = self._sorted(
            windows.withColumn("salt", F.lit(None).cast("long"))
        )
        duplicates = matches.filter("pending IS NULL").union(
            workspace.keep(cross_salt_matches)
        )
        byte_spans = duplicates.selectExpr(
            "doc_id", "start", f"end + {self.length - 1} AS end"
        )
        return self._by_document(
            map_batches(byte_spans, self._send_home, packed_schema(_SPANS_SCHEMA))
        )

    def _sorted(self, segments: DataFrame) -> DataFrame:
        bucketed = segments.withColumn(
            "bucket", F.pmod(F.xxhash64("anchor", "salt"), F.lit(self.buckets))
        )
        return map_groups(bucketed, ["bucket"], self._sort_bucket, _MATCHES_SCHEMA)

    def _by_document(self, packed: DataFrame) -> DataFrame:
        return map_groups(packed, ["bucket"], _merge_spans, _SPAN_LISTS_SCHEMA)

    def _anchors(self, batches: Batches) -> Iterator[pa.Table]:
        """Yield each segment's anchor and span, without its bytes.

        Counts are pre-aggregated per batch: one segment per anchor goes to the anchor's bucket with
        the count as its weight. The others are already known to share an anchor, so they go to an
        arbitrary bucket with weight 0.
        """
        for batch in slice_batches(batches, "text", _COMBINED_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            if not (segments := list(iter_segments(data, offsets, self.length))):
                continue
            text_idx, position, window_counts, anchor, _ = map(
                np.concatenate, zip(*segments, strict=True)
            )
            order = np.argsort(anchor)
            run_starts, counts = find_runs(run_start_mask(anchor[order]))
            weight = np.zeros(len(anchor), np.int32)
            weight[order[run_starts]] = counts
            start = (position - offsets[text_idx]).astype(np.int32)
            records = {
                "bucket": assign_buckets(
                    np.where(weight, anchor, anchor ^ position), self.buckets
                ),
                "anchor": anchor,
                "weight": weight,
                "doc_id": batch["doc_id"].take(text_idx),
                "start": start,
                "end": start + window_counts.astype(np.int32),
            }
            yield pack(pa.table(records))

    def _count_anchors(self, bucket: pa.Table) -> pa.Table:
        """Return the spans with a shared anchor, packed by document, plus a row per hot anchor."""
        records = unpack(bucket)
        anchor, weight = columns_to_numpy(records, "anchor", "weight")
        unique_anchors, anchor_idx = np.unique(anchor, return_inverse=True)
        counts = np.bincount(anchor_idx, weight).astype(np.int64)
        spans = records.select(["doc_id", "start", "end"]).filter(
            (weight == 0) | (counts[anchor_idx] > 1)
        )
        hot_anchors = pa.table({"anchor": unique_anchors, "rows": counts}).filter(
            counts > self.hot_rows
        )
        return pa.concat_tables(
            [pack(self._addressed(spans)), hot_anchors], promote_options="default"
        )

    def _addressed(self, spans: pa.Table) -> pa.Table:
        return spans.append_column(
            "bucket", [assign_buckets(*columns_to_numpy(spans, "doc_id"), self.buckets)]
        )

    def _send_home(self, batches: Batches) -> Iterator[pa.Table]:
        return pack_stream(self._addressed(pa.table(batch)) for batch in batches)

    def _segments(self, batches: Batches) -> Iterator[pa.Table]:
        """Yield the segments of each text's candidate spans, including their bytes."""
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            text_data, text_offsets = flatten_bytes(batch["text"])
            (starts, span_offsets), (ends, _) = flatten_lists(
                batch["starts"]
            ), flatten_lists(batch["ends"])
            row_idx = parent_indices(np.diff(span_offsets))
            base = text_offsets[row_idx]
            data, offsets = flatten_bytes(
                extract_spans(text_data, base + starts, base + ends + self.length - 1)
            )
            for span_idx, position, window_counts, anchor, lead in iter_segments(
                data, offsets, self.length
            ):
                segments = {
                    "anchor": anchor,
                    "lead": lead,
                    "doc_id": batch["doc_id"].take(row_idx[span_idx]),
                    "start": starts[span_idx] + position - offsets[span_idx],
                    "bytes": extract_spans(
                        data, position, position + window_counts + self.length - 1
                    ),
                }
                yield pa.table(segments)

    def _windows(self, batches: Batches) -> Iterator[pa.Table]:
        """Yield each pending window as its own segment, anchored by the hash of all its bytes."""
        for batch in slice_batches(batches, "pending", SLICE_BYTES // 8):
            data, offsets = flatten_bytes(batch["pending"])
            doc_id, start, end = columns_to_numpy(batch, "doc_id", "start", "end")
            row_idx = parent_indices(end - start)
            positions = concat_ranges(offsets[:-1], end - start)
            windows = extract_spans(data, positions, positions + self.length)
            segments = {
                "anchor": hash_rows(*flatten_bytes(windows)).view(np.int64),
                "lead": np.zeros(len(positions), np.int32),
                "doc_id": doc_id[row_idx],
                "start": concat_ranges(start, end - start),
                "bytes": windows,
            }
            yield pa.table(segments)

    def _sort_bucket(self, bucket: pa.Table) -> pa.Table:
        """Return duplicate spans, plus first occurrences per salt with their bytes in ``pending``."""
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("anchor", "doc_id", "start")]
        )
        # Dictionary codes increase with each new value, so a reused code marks a duplicate segment.
        codes = combine_chunks(bucket["bytes"]).dictionary_encode().indices.to_numpy()
        is_new = run_start_mask(np.maximum.accumulate(codes))
        window_counts = np.diff(flatten_bytes(bucket["bytes"])[1]) - self.length + 1
        doc_id, start = (
            column[~is_new] for column in columns_to_numpy(bucket, "doc_id", "start")
        )
        matches = [_build_match_table(doc_id, start, window_counts[~is_new])]

        unique_segments = bucket.filter(is_new)
        run_starts, sizes = find_runs(
            run_start_mask(*columns_to_numpy(unique_segments, "anchor"))
        )
        batch_ids = np.repeat(
            lengths_to_offsets(window_counts[is_new])[run_starts] // _SUFFIX_BATCH_SIZE,
            sizes,
        )
        for batch_start, batch_size in zip(
            *find_runs(run_start_mask(batch_ids)), strict=True
        ):
            matches += self._sort_segments(
                unique_segments.slice(batch_start, batch_size)
            )
        return pa.concat_tables(matches)

    def _sort_segments(self, segments: pa.Table) -> list[pa.Table]:
        data, offsets = flatten_bytes(segments["bytes"])
        anchor, lead, doc_id, start = columns_to_numpy(
            segments, "anchor", "lead", "doc_id", "start"
        )
        window_counts = np.diff(offsets) - self.length + 1
        row_idx = parent_indices(window_counts)
        shift = concat_ranges(0, window_counts)
        positions = offsets[row_idx] + shift
        buckets = (np.cumsum(run_start_mask(anchor)) * self.length + lead)[
            row_idx
        ] - shift
        order, ties = sort_suffixes(data, positions, buckets, self.length)
        is_duplicate = np.zeros(len(positions), bool)
        is_duplicate[order[ties]] = True

        run_starts, counts = find_runs(run_start_mask(row_idx, is_duplicate))
        row_idx, positions, is_duplicate = (
            row_idx[run_starts],
            positions[run_starts],
            is_duplicate[run_starts],
        )
        spans = doc_id[row_idx], start[row_idx] + shift[run_starts], counts
        is_pending = ~is_duplicate & segments["salt"].is_valid().to_numpy()[row_idx]
        pending_bytes = extract_spans(
            data,
            positions[is_pending],
            (positions + counts + self.length - 1)[is_pending],
        )
        return [
            _build_match_table(*(column[is_duplicate] for column in spans)),
            _build_match_table(
                *(column[is_pending] for column in spans), pending_bytes
            ),
        ]


def _build_match_table(
    doc_id: np.ndarray,
    start: np.ndarray,
    window_counts: np.ndarray,
    pending: pa.Array | None = None,
) -> pa.Table:
    start = start.astype(np.int64)
    pending = pa.nulls(len(start), pa.binary()) if pending is None else pending
    return pa.table(
        {
            "doc_id": doc_id,
            "start": start,
            "end": start + window_counts,
            "pending": pending,
        }
    )


def _merge_spans(bucket: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans and return one row per document."""
    doc_id, start, end = columns_to_numpy(unpack(bucket), "doc_id", "start", "end")
    unique_doc_ids, doc_idx = np.unique(doc_id, return_inverse=True)
    # Starts and ends can be sorted independently: a gap occurs where a start exceeds the prior end.
    starts = np.sort(doc_idx << 32 | start)
    ends = np.sort(doc_idx << 32 | end)
    run_starts, counts = find_runs(np.concatenate([[True], starts[1:] > ends[:-1]]))
    offsets = lengths_to_offsets(np.bincount(starts[run_starts] >> 32))
    return pa.table(
        {
            "doc_id": unique_doc_ids,
            "starts": to_list_array(starts[run_starts].astype(np.int32), offsets),
            "ends": to_list_array(
                ends[run_starts + counts - 1].astype(np.int32), offsets
            ),
        }
    )


def _remove_spans(batches: Batches, whole_characters: bool) -> Iterator[pa.Table]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["document"].field("text"))
        (starts, span_offsets), (ends, _) = flatten_lists(
            batch["starts"]
        ), flatten_lists(batch["ends"])
        base = np.repeat(offsets[:-1], np.diff(span_offsets))
        starts, ends = base + starts, base + ends
        if whole_characters:
            starts = _align_to_char_boundary(data, starts, 1)
            ends = _align_to_char_boundary(data, ends, -1)
        retained_bytes, _ = flatten_bytes(
            extract_spans(data, np.append(0, ends), np.append(starts, len(data)))
        )
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        yield pa.table(
            {
                "document": batch["document"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def _align_to_char_boundary(
    data: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    """Move each byte position by ``step`` until it is on a UTF-8 character boundary."""
    while (
        is_continuation := (positions < len(data))
        & (data.take(positions, mode="clip") >> 6 == 0b10)
    ).any():
        positions = positions + step * is_continuation
    return positions
