"""Near-duplicate document detection using a chosen-path similarity join on word shingles.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018):

1. Each shingle set is reduced to a fixed number of MinHash tokens; identical sets are deduplicated.
2. Each run recursively partitions the sets on sampled tokens. A bucket samples ``1 / threshold``
   tokens on average, so a pair at the threshold is expected to stay together on one path.
3. Small buckets are compared by brute force on their tokens. A large bucket becomes one candidate
   group if its mean similarity reaches ``threshold`` squared, as splitting it would add rows.
4. Runs are added until a pair at the threshold survives to the deepest level reached with the
   target probability.
5. Connected components of candidates are verified exactly, in tiles, so no link is a false positive.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    mix64,
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    find_runs,
    slice_batches,
)
from ledgerloom.llm.components import (
    BLOCK_ROWS,
    find_components,
    count_links,
    local_components,
)
from ledgerloom.llm.shingles import (
    SIGNATURE_LENGTH,
    hash_shingles,
    minhash_signatures,
    jaccard_similarities,
)
from ledgerloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Workspace,
    skew_join_aggregate,
    map_batches,
    map_small_groups,
    deduplicate_by_key,
)
from ledgerloom.operators.frames import union_by_name

_LEVELS_PER_STEP = 3
_PLANNED_LEVELS = 12
_FILTER_DEVIATIONS = 4
_SKETCH_BITS = 32


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``target_recall`` applies to the worst case: a pair at the threshold in the deepest bucket.
    ``bucket_rows`` and ``block_rows`` limit the comparisons per task without dropping any rows.
    """

    threshold: float = 0.8
    width: int = 5
    target_recall: float = 0.99
    bucket_rows: int = 128
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError("threshold must lie in (0, 1] and target_recall in (0, 1)")

    def classes(self, documents: DataFrame) -> DataFrame:
        """Cluster near-duplicates and return ``class_id`` and ``n_links`` for each ``doc_id``.

        ``class_id`` is the smallest id in the document's connected component. Exact duplicates are
        linked to each other and each counts as a link. A text of fewer than ``width`` words is a
        single shingle; a null or blank text has no links. Rows with a null id are dropped, repeated
        ids are deduplicated, and columns other than ``doc_id`` and ``text`` are ignored.
        """
        spark = documents.sparkSession
        texts = deduplicate_by_key(
            documents.selectExpr("bigint(doc_id) AS id", "text"), "id"
        )
        with Workspace(spark, "chosen-path") as workspace:
            sketches = self._sets(texts, workspace)
            representatives = sketches.filter("id = original")
            candidates = self._candidates(representatives.filter("size > 0"), workspace)
            set_stats = representatives.select("id", "weight", "size")
            members = workspace.keep(
                find_components(candidates, workspace).join(set_stats, "id")
            )
            tiles = workspace.keep(
                count_links(members, texts, self._link, self.block_rows)
            )
            clusters = find_components(tiles.select("id", "root"), workspace)
            link_counts = clusters.join(
                tiles.groupBy("id").agg(F.sum("links").alias("links")), "id"
            )
            link_counts = link_counts.withColumnRenamed("id", "original")
            result = skew_join_aggregate(sketches, link_counts, ["original"], "left")
            return Workspace(spark, "classes").keep(
                result.selectExpr(
                    "id AS doc_id",
                    "coalesce(component, original) AS class_id",
                    "coalesce(links, 0) + weight - 1 AS n_links",
                )
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the lowest-id document of each cluster, with all its columns.

        See ``classes`` for how nulls and repeated ids are handled.
        """
        duplicates = (
            self.classes(documents).filter("doc_id != class_id").select("doc_id")
        )
        # Materialize the ids so Spark knows their size and can broadcast them when small.
        duplicate_ids = Workspace(documents.sparkSession, "copies").keep(duplicates)
        deduped = deduplicate_by_key(documents, "doc_id").join(
            duplicate_ids, "doc_id", "left_anti"
        )
        return deduped.to(documents.schema)

    def runs_needed(self, levels: int) -> int:
        """Return the number of runs needed to reach ``target_recall``.

        Assumes a pair exactly at the threshold that must survive ``levels`` splits.
        """
        min_branches, p_extra = divmod(1 / self.threshold, 1)
        p_survival = 1.0
        for _ in range(levels):
            p_miss = 1 - self.threshold * p_survival
            p_survival = 1 - p_miss**min_branches * (1 - p_extra + p_extra * p_miss)
        if p_survival == 1:
            return 1
        return math.ceil(math.log(1 - self.target_recall) / math.log(1 - p_survival))

    def _sets(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        """Sketch each text and group texts with identical shingle sets.

        ``original`` is the smallest id in the group and ``weight`` is the group size. Only the
        ``original`` row keeps its tokens.
        """
        schema = "id long, size long, digest binary, tokens binary, bits int"
        sketches = workspace.keep(map_batches(texts, self._sketch, schema))
        digest_groups = sketches.groupBy("digest").agg(
            F.min("id").alias("original"), F.count("*").alias("weight")
        )
        tokens_sql = "if(id = original, tokens, NULL) AS tokens"
        joined = skew_join_aggregate(sketches, digest_groups, ["digest"])
        return workspace.keep(
            joined.selectExpr("* EXCEPT (digest, tokens)", tokens_sql)
        )

    def _sketch(self, batches: Batches) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            hashes, offsets = hash_shingles(batch["text"], self.width)
            sizes = np.diff(offsets)
            tokens = np.zeros((len(batch), SIGNATURE_LENGTH), np.uint16)
            tokens[sizes > 0] = minhash_signatures(hashes, offsets[:-1][sizes > 0])
            # Use the id as the digest for texts with no words, so they never match as duplicates.
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else id_.tobytes()
                for id_, shingles in zip(
                    *columns_to_numpy(batch, "id"), np.split(hashes, offsets[1:-1])
                )
            ]
            sketches = {
                "tokens": to_binary_array(
                    tokens, np.arange(len(batch) + 1) * 2 * SIGNATURE_LENGTH
                ),
                "bits": np.packbits(tokens[:, :_SKETCH_BITS] & 1).view(np.int32),
            }
            yield pa.table(
                {"id": batch["id"], "size": sizes, "digest": digests, **sketches}
            )

    def _candidates(self, sketches: DataFrame, workspace: Workspace) -> DataFrame:
        """Return edges connecting potentially similar sets, at most one per set and bucket."""
        tokens = sketches.select("id", "tokens", "bits")
        leaf_dfs: list[DataFrame] = []
        completed_runs, levels = 0, _PLANNED_LEVELS
        while completed_runs < (required_runs := self.runs_needed(levels)):
            step_leaves = self._split(
                tokens, range(completed_runs, required_runs), workspace
            )
            leaf_dfs += step_leaves
            completed_runs = required_runs
            levels = max(levels, len(step_leaves) * _LEVELS_PER_STEP)
        leaves = union_by_name(*leaf_dfs)
        is_small = F.col("rows") <= self.bucket_rows
        small_buckets = (
            leaves.filter(is_small).select("path", "id").join(tokens.drop("bits"), "id")
        )
        edges = map_small_groups(
            small_buckets, "path", self._brute_force, "id long, first long"
        )
        return edges.union(leaves.filter(~is_small).select("id", "first"))

    def _split(
        self, tokens: DataFrame, runs: range, workspace: Workspace
    ) -> list[DataFrame]:
        """Partition the sets for several runs at once and return each step's leaf buckets."""
        frontier = tokens.selectExpr(
            "id", "tokens", f"sequence({runs[0]}L, {runs[-1]}L) AS paths"
        )
        is_large = F.col("rows") > self.bucket_rows
        is_dense = F.col("similarity") >= self.threshold**2
        step_leaves, pending = [], True
        while pending:
            paths = workspace.keep(
                map_batches(frontier, self._descend, "path long, id long")
            )
            bucket_sizes = paths.groupBy("path").agg(
                F.count("*").alias("rows"), F.min("id").alias("first")
            )
            collisions = skew_join_aggregate(
                paths, bucket_sizes.filter("rows > 1"), ["path"]
            )
            bucketed, pending = workspace.keep_measured(
                collisions, F.count_if(is_large)
            )
            workspace.release(paths)
            leaves = bucketed.filter(~is_large)
            if pending:
                oversized = bucketed.filter(is_large).join(tokens, "id")
                scored = skew_join_aggregate(
                    oversized, _estimate_mean_similarities(oversized), ["path"]
                )
                scored, pending = workspace.keep_measured(scored, F.count_if(~is_dense))
                leaves = leaves.union(scored.filter(is_dense).select(bucketed.columns))
                frontier = scored.filter(~is_dense).selectExpr(
                    "id", "tokens", "array(path) paths"
                )
            step_leaves.append(leaves)
        return step_leaves

    def _descend(self, batches: Batches) -> Iterator[pa.Table]:
        """Extend each path by ``_LEVELS_PER_STEP`` levels, sampling tokens by the path's hash."""
        for batch in batches:
            tokens = (
                flatten_bytes(batch["tokens"])[0]
                .view(np.uint16)
                .reshape(-1, SIGNATURE_LENGTH)
            )
            paths, offsets = flatten_lists(batch["paths"])
            paths = mix64(paths + 1)
            row_idx = parent_indices(np.diff(offsets))
            for _ in range(_LEVELS_PER_STEP):
                branches = (1 / self.threshold + (paths >> 32) / (1 << 32)).astype(
                    np.int64
                )
                paths = mix64(
                    np.repeat(paths, branches)
                    + concat_ranges(1, branches).astype(np.uint64)
                )
                row_idx = np.repeat(row_idx, branches)
                paths = mix64(paths + tokens[row_idx, paths % SIGNATURE_LENGTH])
            yield pa.table(
                {"path": paths.view(np.int64), "id": batch["id"].take(row_idx)}
            )

    def _brute_force(self, buckets: pa.Table) -> pa.Table:
        """Connect sets within each bucket that share enough tokens to need exact verification."""
        stddev = math.sqrt(SIGNATURE_LENGTH * self.threshold * (1 - self.threshold))
        min_matches = SIGNATURE_LENGTH * self.threshold - _FILTER_DEVIATIONS * stddev
        paths, ids = columns_to_numpy(buckets, "path", "id")
        tokens = (
            flatten_bytes(buckets["tokens"])[0]
            .view(np.uint16)
            .reshape(-1, SIGNATURE_LENGTH)
        )
        bucket_starts, sizes = find_runs(run_start_mask(paths))
        bucket_ends = np.repeat(bucket_starts + sizes, sizes)
        roots = rows = np.arange(len(ids))
        for gap in range(1, sizes.max()):
            rows = rows[rows + gap < bucket_ends[rows]]
            unmerged = rows[roots[rows] != roots[rows + gap]]
            similar = unmerged[
                (tokens[unmerged] == tokens[unmerged + gap]).sum(axis=1) >= min_matches
            ]
            roots = local_components(len(ids), roots[similar], roots[similar + gap])[
                roots
            ]
        return pa.table({"id": ids, "first": ids[roots]})

    def _link(self, tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes, offsets = hash_shingles(tile["text"], self.width)
        return jaccard_similarities(hashes, offsets, left, right) >= self.threshold


def _estimate_mean_similarities(members: DataFrame) -> DataFrame:
    """Estimate each bucket's mean pairwise similarity from 1-bit MinHash sketches.

    If a fraction ``p`` of the members has a bit set, ``2p(1 - p)`` of the pairs differ in that bit,
    and twice as many differ in the corresponding token.
    """
    bit_means = [f"avg(bit_get(bits, {bit}))" for bit in range(_SKETCH_BITS)]
    mismatch_sql = " + ".join(f"4 * {mean} * (1 - {mean})" for mean in bit_means)
    return members.groupBy("path").agg(
        F.expr(f"1 - ({mismatch_sql}) / {_SKETCH_BITS} AS similarity")
    )
