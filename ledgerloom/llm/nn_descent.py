"""Near-duplicate embedding detection using a neighbour graph refined by NN-descent.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic
similarity measures" (WWW 2011). Each iteration groups every vector's neighbours and reverse
neighbours into a cell, compares them pairwise, and keeps each vector's nearest candidates so far.
Random-hyperplane LSH cells initialise the graph and add new candidates in every iteration.

A link is a pair that meets the similarity threshold. A neighbour list containing only links is
saturated and doubles in size, up to a limit. Links that do not fit still connect their components,
and final link counts come from a tiled pairwise comparison of each component, so the limit loses
no links even in a very large group of near duplicates.
"""

import warnings
from collections.abc import Iterator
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
    mix64,
    columns_to_numpy,
    rank_in_run,
    find_runs,
    slice_batches,
)
from ledgerloom.llm.components import (
    BLOCK_ROWS,
    find_components,
    count_links,
    local_components,
)
from ledgerloom.llm.tasks import (
    Batches,
    Workspace,
    skew_join_aggregate,
    map_batches,
    map_small_groups,
    deduplicate_by_key,
)
from ledgerloom.llm.vectors import l2_normalize, is_valid_vector, to_matrix
from ledgerloom.operators.frames import union_by_name

_NEIGHBOUR_LISTS_SCHEMA = (
    "id long, near array<long>, cosine array<double>, roots array<long>"
)
_SLICE_ELEMENTS = 1 << 17
_CONVERGENCE_THRESHOLD = 0.02


@dataclass(frozen=True)
class NeighbourDescent:
    """Links same-label vectors whose double-precision cosine similarity is at least ``threshold``.

    Neighbour lists start with ``neighbours`` entries and grow up to ``max_neighbours``. Each
    iteration builds ``tables`` LSH tables, with cells of about ``cell_rows`` vectors. Recall is
    measured by brute force on a sample of ``audit_rows`` vectors. Iteration stops once it reaches
    ``target_recall`` and few new links are found, or with a warning after ``max_iterations``.
    """

    threshold: float = 0.93
    neighbours: int = 6
    max_neighbours: int = 48
    tables: int = 8
    cell_rows: int = 256
    audit_rows: int = 2048
    target_recall: float = 0.99
    max_iterations: int = 20
    block_rows: int = BLOCK_ROWS

    def duplicates(self, embeddings: DataFrame) -> DataFrame:
        """Return ``n_links``, ``component_id`` (smallest reachable id) and ``kept`` per ``vec_id``.

        ``audited_recall`` is the same in all rows. A vector has no links if its ``label`` is null
        or its ``embedding`` is null, zero, or contains a null or non-finite component. Vectors of
        different dimensions are not compared. Identical vectors are linked. Rows with a null id are
        dropped, the rest are deduplicated by id, and other columns are ignored.
        """
        spark = embeddings.sparkSession
        vectors = embeddings.selectExpr(
            "bigint(vec_id) AS id", "label", "embedding AS vector"
        )
        vectors = deduplicate_by_key(vectors, "id")
        with Workspace(spark, "descent") as workspace:
            exact_groups = workspace.keep(self._merge_copies(vectors))
            points = exact_groups.filter("id = original")
            links, recall = self._descend(
                points.select("id", "space", "bits", "vector"), workspace
            )
            point_stats = points.select("id", "weight", F.size("vector").alias("size"))
            members = workspace.keep(
                find_components(links, workspace).join(point_stats, "id")
            )
            tile_counts = count_links(
                members, points.select("id", "vector"), self._link, self.block_rows
            )
            link_counts = members.join(
                tile_counts.groupBy("id").agg(F.sum("links").alias("links")), "id"
            )
            assignments = skew_join_aggregate(
                exact_groups.select("id", "original", "weight"),
                link_counts.selectExpr("id AS original", "component", "links"),
                ["original"],
                "left",
            )
            component = F.coalesce("component", "original", "id")
            result = vectors.join(assignments, "id", "left").select(
                F.col("id").alias("vec_id"),
                F.expr("coalesce(links, 0) + coalesce(weight, 1) - 1 AS n_links"),
                component.alias("component_id"),
                (component == F.col("id")).alias("kept"),
                F.lit(recall).alias("audited_recall"),
            )
            return Workspace(spark, "duplicates").keep(result)

    def _merge_copies(self, vectors: DataFrame) -> DataFrame:
        """Map each valid vector to the smallest id among its exact duplicates (``original``).

        Also adds the group size (``weight``), the blocking key (``space``) and the number of LSH
        hyperplanes for that key (``bits``).
        """
        valid_vectors = vectors.filter(
            F.col("label").isNotNull() & is_valid_vector("vector")
        )
        keyed = valid_vectors.select(
            "id", F.xxhash64("label", F.size("vector")).alias("space"), "vector"
        )
        groups = keyed.groupBy("space", "vector").agg(
            F.min("id").alias("original"), F.count("*").alias("weight")
        )
        bits = F.greatest(F.ceil(F.log2(F.count("*") / self.cell_rows)), F.lit(0))
        bits_per_space = keyed.groupBy("space").agg(bits.alias("bits"))
        return skew_join_aggregate(
            skew_join_aggregate(keyed, groups, ["space", "vector"]),
            bits_per_space,
            ["space"],
        )

    def _descend(
        self, points: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, float]:
        """Run NN-descent and return edges spanning the components found, and the sample recall."""
        expected_counts = self._audit(points)
        graphs: list[DataFrame] = []
        prev_num_links, recall = 0, 0.0
        for iteration in range(self.max_iterations):
            cells = self._random_cells(points, iteration, workspace)
            if graphs:
                cells = cells.union(self._neighbourhoods(graphs[-1], iteration))
            cell_vectors = cells.join(points.select("id", "vector"), "id")
            candidates = map_small_groups(
                cell_vectors, "cell", self._local_join, _NEIGHBOUR_LISTS_SCHEMA
            )
            prev_neighbours = [
                graph.select("id", "near", "cosine") for graph in graphs[-1:]
            ]
            merged = map_small_groups(
                union_by_name(candidates, *prev_neighbours),
                "id",
                self._merge,
                f"{_NEIGHBOUR_LISTS_SCHEMA}, links long",
            )
            graph, num_links = workspace.keep_measured(
                merged, F.coalesce(F.sum("links"), F.lit(0))
            )
            graphs.append(graph)
            converged = num_links - prev_num_links <= _CONVERGENCE_THRESHOLD * num_links
            prev_num_links = num_links
            recall = self._recall(graph, expected_counts)
            if iteration and converged and recall >= self.target_recall:
                break
        else:
            warnings.warn(
                f"the neighbour graph did not settle; audited recall is {recall:.3f}"
            )
        return union_by_name(*graphs).select("id", F.explode("roots")), recall

    def _random_cells(
        self, points: DataFrame, iteration: int, workspace: Workspace
    ) -> DataFrame:
        """Assign vectors to cells by random-hyperplane LSH, salting oversized buckets."""

        def assign_buckets(batches: Batches) -> Iterator[pa.Table]:
            for batch in slice_batches(batches, "vector", _SLICE_ELEMENTS):
                lengths = np.diff(flatten_lists(batch["vector"])[1])
                for length in np.unique(lengths):
                    yield from self._hash_sides(
                        batch.filter(lengths == length), iteration
                    )

        hashed = workspace.keep(
            map_batches(points, assign_buckets, "bucket long, id long")
        )
        num_salts = F.ceil(F.count("*") / (2 * self.cell_rows)).alias("parts")
        with_salt_counts = skew_join_aggregate(
            hashed, hashed.groupBy("bucket").agg(num_salts), ["bucket"]
        )
        cell_expr = "xxhash64(bucket, pmod(xxhash64(bucket, id), parts)) AS cell"
        return with_salt_counts.selectExpr(cell_expr, "id")

    def _hash_sides(self, points: pa.RecordBatch, iteration: int) -> Iterator[pa.Table]:
        vectors, (space, bits) = to_matrix(points["vector"]), columns_to_numpy(
            points, "space", "bits"
        )
        for table_idx in range(self.tables):
            rng = np.random.default_rng([iteration, table_idx])
            planes = rng.standard_normal((bits.max(), vectors.shape[1]))
            signature = (vectors @ planes.T > 0) @ (1 << np.arange(bits.max())) & (
                1 << bits
            ) - 1
            bucket = mix64(signature * self.tables + table_idx).view(np.int64) ^ space
            yield pa.table({"bucket": bucket, "id": points["id"]})

    def _neighbourhoods(self, graph: DataFrame, iteration: int) -> DataFrame:
        """Build a cell per vector from its neighbours and resampled reverse neighbours."""
        edges = graph.select("id", F.explode("near").alias("near"))
        sample_window = Window.partitionBy("near").orderBy(
            F.xxhash64("id", "near", F.lit(iteration))
        )
        ranked = edges.withColumn("place", F.row_number().over(sample_window))
        sampled = ranked.filter(F.col("place") <= self.max_neighbours)
        return sampled.selectExpr(
            "stack(2, id, near, near, id) AS (cell, id)"
        ).distinct()

    def _local_join(self, cells: pa.Table) -> pa.Table:
        """Compare all pairs in each cell and return each member's top candidates, linked or not."""
        cells = cells.sort_by([("cell", "ascending"), ("id", "ascending")])
        (cell_ids, ids), (values, offsets) = columns_to_numpy(
            cells, "cell", "id"
        ), flatten_lists(cells["vector"])
        values = values.astype(np.float64)
        candidate_ids = []
        candidate_cosines = []
        counts = np.zeros(len(ids), np.int64)
        roots = ids.copy()
        for start, size in zip(*find_runs(run_start_mask(cell_ids)), strict=True):
            members = slice(start, start + size)
            unit_vectors = l2_normalize(
                values[offsets[start] : offsets[start + size]].reshape(size, -1)
            )
            cosines = unit_vectors @ unit_vectors.T
            np.fill_diagonal(cosines, -np.inf)
            capacity = self.neighbours
            if (is_linked := cosines >= self.threshold).any():
                roots[members] = ids[members][
                    local_components(size, *np.nonzero(is_linked))
                ]
                capacity = self._capacity(is_linked.sum(axis=1))
            counts[members] = np.minimum(capacity, size - 1)
            row_idx, ranks = np.nonzero(np.arange(size) < counts[members, None])
            top_k = np.argsort(-cosines, axis=1)[row_idx, ranks]
            candidate_ids.append(ids[start + top_k])
            candidate_cosines.append(cosines[row_idx, top_k])
        return pa.table(
            {
                "id": ids,
                "near": to_list_array(
                    np.concatenate(candidate_ids), lengths_to_offsets(counts)
                ),
                "cosine": to_list_array(
                    np.concatenate(candidate_cosines), lengths_to_offsets(counts)
                ),
                "roots": to_list_array(
                    roots[roots != ids], lengths_to_offsets(roots != ids)
                ),
            }
        )

    def _merge(self, candidates: pa.Table) -> pa.Table:
        """Deduplicate each vector's candidates and keep the most similar as its neighbour list."""
        ids, inverse = np.unique(
            *columns_to_numpy(candidates, "id"), return_inverse=True
        )

        def explode_distinct(column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            values, offsets = flatten_lists(candidates[column])
            parent_idx = np.repeat(inverse, np.diff(offsets))
            order = np.lexsort((values, parent_idx))
            order = order[run_start_mask(parent_idx[order], values[order])]
            return parent_idx[order], values[order], order

        def collect_lists(parent_idx: np.ndarray, values: np.ndarray) -> pa.Array:
            return to_list_array(
                values, lengths_to_offsets(np.bincount(parent_idx, minlength=len(ids)))
            )

        parent_idx, candidate_ids, source_idx = explode_distinct("near")
        cosines = flatten_lists(candidates["cosine"])[0][source_idx]
        link_counts = np.bincount(
            parent_idx[cosines >= self.threshold], minlength=len(ids)
        )
        top_k = np.lexsort((-cosines, parent_idx))[
            rank_in_run(parent_idx) < self._capacity(link_counts)[parent_idx]
        ]
        return pa.table(
            {
                "id": ids,
                "near": collect_lists(parent_idx[top_k], candidate_ids[top_k]),
                "cosine": collect_lists(parent_idx[top_k], cosines[top_k]),
                "roots": collect_lists(*explode_distinct("roots")[:2]),
                "links": np.minimum(link_counts, self.max_neighbours),
            }
        )

    def _capacity(self, link_counts: np.ndarray) -> np.ndarray:
        """Return list sizes, doubled until they exceed the link count, up to ``max_neighbours``."""
        doublings = np.ceil(
            np.log2(np.maximum((link_counts + 1) / self.neighbours, 1))
        ).astype(np.int64)
        return np.minimum(self.neighbours << doublings, self.max_neighbours)

    def _audit(self, points: DataFrame) -> dict[int, int]:
        """Count links by brute force for a bounded sample, capping each at ``max_neighbours``."""
        sample = points.orderBy(F.xxhash64("id"), "id").limit(self.audit_rows).toArrow()
        sample_bc = points.sparkSession.sparkContext.broadcast(sample)

        def count_sample_links(batches: Batches) -> Iterator[pa.Table]:
            sample_spaces = sample_bc.value["space"].to_numpy()
            for batch in slice_batches(batches, "vector", _SLICE_ELEMENTS):
                spaces = batch["space"].to_numpy()
                for space in np.intersect1d(spaces, sample_spaces):
                    join_sides = sample_bc.value.filter(
                        sample_spaces == space
                    ), batch.filter(spaces == space)
                    sample_vectors, batch_vectors = (
                        l2_normalize(to_matrix(side["vector"])) for side in join_sides
                    )
                    sample_ids, batch_ids = (
                        side["id"].to_numpy() for side in join_sides
                    )
                    is_linked = (sample_vectors @ batch_vectors.T >= self.threshold) & (
                        sample_ids[:, None] != batch_ids
                    )
                    yield pa.table({"id": sample_ids, "links": is_linked.sum(axis=1)})

        counts = map_batches(points, count_sample_links, "id long, links long").filter(
            "links > 0"
        )
        totals = counts.groupBy("id").agg(
            F.least(F.sum("links"), F.lit(self.max_neighbours))
        )
        return dict(totals.collect())

    def _recall(self, graph: DataFrame, expected_counts: dict[int, int]) -> float:
        """Return link recall, macro-averaged over the sampled vectors."""
        if not expected_counts:
            return 1.0
        ids_sql = ", ".join(f"{id_}L" for id_ in expected_counts)
        actual_counts = dict(
            graph.filter(f"id IN ({ids_sql})").select("id", "links").collect()
        )
        return float(
            np.mean(
                [
                    min(actual_counts[id_] / expected_counts[id_], 1)
                    for id_ in sorted(expected_counts)
                ]
            )
        )

    def _link(self, tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unit_vectors = l2_normalize(to_matrix(tile["vector"]))
        return unit_vectors[left] @ unit_vectors[right].T >= self.threshold
