"""Approximate nearest neighbours by Euclidean distance, using a sharded pruned-graph index.

Vectors are hash-partitioned by id, so clusters and duplicates cannot skew shard sizes. Each shard
has its own graph (see ``pruned_graph``). Each block of queries runs against every shard, and the
per-shard results are merged by exact distance.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    flatten_lists,
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    rank_in_run,
    find_runs,
)
from ledgerloom.llm.pruned_graph import NO_NODE, PrunedGraph
from ledgerloom.llm.tasks import Workspace, map_cogroups, map_groups, deduplicate_by_key
from ledgerloom.llm.vectors import is_valid_vector, to_matrix

_MIN_SHARDS = 8
_RANKED_ELEMENTS = 1 << 21


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 32_768,
    degree: int = 24,
    beam_width: int = 48,
    alpha: float = 1.2,
) -> DataFrame:
    """Index every valid ``embedding``; the result can be saved and reused across searches.

    Returns one row per vector: ``shard``, ``dimensions``, ``node``, ``vec_id``, ``vector`` and the
    node's ``edges``. Identical vectors in a shard share a node. Vectors that are null, zero, or
    contain a null or non-finite component are dropped, as are rows with a null ``vec_id``. Rows
    are deduplicated by id, and other columns are ignored.
    """
    vectors = _filter_valid_embeddings(embeddings)
    num_shards = max(_MIN_SHARDS, math.ceil(embeddings.count() / shard_rows))

    def build_shard(shard: pa.Table) -> pa.Table:
        points, inverse = np.unique(
            to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(points))
        nodes = np.argsort(permutation)[inverse]
        edges = PrunedGraph.build(points[permutation], degree, beam_width, alpha).edges[
            nodes
        ]
        adjacency = to_list_array(
            edges[edges != NO_NODE], lengths_to_offsets((edges != NO_NODE).sum(axis=1))
        )
        return shard.append_column("node", [nodes]).append_column("edges", adjacency)

    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"shard int, dimensions int, node int, vec_id long, vector {vector_type}, edges array<int>"
    sharded = vectors.withColumn(
        "shard", F.expr(f"int(pmod(xxhash64(vec_id), {num_shards}))")
    )
    partitioned = sharded.repartitionById(num_shards, "shard")
    index = map_groups(partitioned, ["shard", "dimensions"], build_shard, schema)
    return Workspace(embeddings.sparkSession, "index").keep(index)


@dataclass(frozen=True)
class NearestNeighbourSearch:
    """A top-``k`` neighbour search, with ``block_rows`` queries and one shard per task.

    Each task first runs a brute-force search of its shard for ``audit_rows`` sampled queries, then
    doubles the beam ``width`` until recall on that sample reaches ``target_recall``.
    """

    k: int = 10
    width: int = 64
    target_recall: float = 0.97
    audit_rows: int = 32
    block_rows: int = 16_384

    def nearest(self, index: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and distance (``score``) per neighbour.

        ``queries`` has the same columns as ``build_index``'s input, and invalid rows are dropped in
        the same way. A query never matches its own id or a vector of a different dimension. Ties go
        to the smaller id. ``audited_recall`` is measured by the task that found the neighbour.
        """
        num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
        num_blocks = max(1, math.ceil(queries.count() / self.block_rows))
        replicated_queries = _filter_valid_embeddings(queries).selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {num_blocks})) AS block",
            f"explode(sequence(0, {num_shards - 1})) AS shard",
        )
        replicated_index = index.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )
        schema = "query_id long, vec_id long, score double, audited_recall double"
        group_keys = ["shard", "dimensions", "block"]
        candidates = map_cogroups(
            replicated_index, replicated_queries, group_keys, self._search, schema
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "audited_recall"
        )
        return ranked.filter(F.col("rank") <= self.k)

    def _search(self, rows: pa.Table, queries: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        queries = queries.sort_by("vec_id")
        ids = queries["vec_id"].to_numpy()
        vectors = to_matrix(queries["vector"])
        beam_width = max(self.width, self.k + 1)
        sample = vectors[:: math.ceil(len(vectors) / self.audit_rows)]
        ground_truth = [shard.brute_force(query, self.k + 1) for query in sample]
        while (recall := shard.recall(sample, ground_truth, beam_width)) < min(
            self.target_recall, 1
        ):
            beam_width *= 2
        batch_size = max(1, _RANKED_ELEMENTS // (beam_width * vectors.shape[1]))
        results = pa.concat_tables(
            shard.nearest(
                ids[start : start + batch_size],
                vectors[start : start + batch_size],
                self.k,
                beam_width,
            )
            for start in range(0, len(ids), batch_size)
        )
        return results.append_column("audited_recall", [np.full(len(results), recall)])


class _Shard:
    """An in-memory index shard: its graph and the vector ids at each node."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        self._ids = rows["vec_id"].to_numpy()
        self._firsts, self._copies = find_runs(
            run_start_mask(*columns_to_numpy(rows, "node"))
        )
        self._points = to_matrix(rows["vector"].take(self._firsts))
        targets, offsets = flatten_lists(rows["edges"].take(self._firsts))
        degrees = np.diff(offsets)
        edges = np.full((len(degrees), degrees.max()), NO_NODE, np.int32)
        edges[parent_indices(degrees), concat_ranges(0, degrees)] = targets
        self._graph = PrunedGraph(self._points, edges)

    def brute_force(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the exact ``k`` nearest nodes."""
        return np.argsort(np.square(self._points - query).sum(axis=1))[:k]

    def recall(
        self, queries: np.ndarray, ground_truth: list[np.ndarray], beam_width: int
    ) -> float:
        """Return the fraction of the true nearest nodes that beam search finds at this width."""
        beams = self._graph.search(queries, beam_width)
        return float(
            np.mean([np.isin(*pair) for pair in zip(ground_truth, beams, strict=True)])
        )

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, k: int, beam_width: int
    ) -> pa.Table:
        """Return the top ``k`` vectors in each query's beam, ranked by exact distance, then id."""
        beams = self._graph.search(queries, beam_width)
        query_idx = np.nonzero(beams != NO_NODE)[0]
        nodes = beams[beams != NO_NODE]
        distance = np.sqrt(
            np.square(self._points[nodes] - queries[query_idx]).sum(axis=1)
        )
        ids_per_node = np.minimum(self._copies[nodes], k + 1)
        vec_id = self._ids[concat_ranges(self._firsts[nodes], ids_per_node)]
        query_id = np.repeat(ids[query_idx], ids_per_node)
        distance = np.repeat(distance, ids_per_node)
        order = np.lexsort((vec_id, distance, query_id))
        order = order[vec_id[order] != query_id[order]]
        top_k = order[rank_in_run(query_id[order]) < k]
        return pa.table(
            {
                "query_id": query_id[top_k],
                "vec_id": vec_id[top_k],
                "score": distance[top_k],
            }
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    valid_vectors = deduplicate_by_key(vectors, "vec_id").filter(
        is_valid_vector("vector")
    )
    return valid_vectors.withColumn("dimensions", F.size("vector"))
