"""Tests for embedding deduplication and nearest neighbour search against brute-force results."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.nearest import NearestNeighbourSearch, build_index
from ledgerloom.llm.nn_descent import NeighbourDescent
from ledgerloom.llm.pruned_graph import NO_NODE, PrunedGraph
from ledgerloom.llm.queries import nearest_neighbours
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def brute_force_clusters(vectors: np.ndarray, labels: np.ndarray) -> set[tuple]:
    unit_vectors = vectors.astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    is_duplicate = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    adjacency = {
        n: set(np.flatnonzero(row).tolist()) for n, row in enumerate(is_duplicate)
    }
    component_ids = reference_connected_components(adjacency)
    return {
        (n, len(adjacency[n]), component_ids[n], component_ids[n] == n)
        for n in adjacency
    }


def test_handles_pairs_chains_skewed_clusters_and_invalid_vectors(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((300, 32))
    angles = np.arange(12)[:, None] * 0.3
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:100] + 0.35 * rng.standard_normal((100, 32)),
            base_vectors[100] + 0.2 * rng.standard_normal((300, 32)),
            np.tile(base_vectors[101], (40, 1)),
            np.repeat(
                np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
                2,
                axis=0,
            ),
        ]
    ).astype(np.float32)
    labels = np.arange(len(vectors)) % 2
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    edge_case_rows = [
        (-n, vector, 0)
        for n, vector in enumerate([*INVALID_VECTORS, *INVALID_VECTORS, [1.0, 2.0]], 3)
    ]
    edge_case_rows += [(-1, rows[0][1], None), (-2, rows[0][1], None)]
    embeddings_df = table(
        spark,
        [*rows, *edge_case_rows, rows[5], (None, rows[6][1], 0)],
        EMBEDDING_SCHEMA,
    )

    nn_descent = NeighbourDescent(cell_rows=48, max_neighbours=24, block_rows=64)
    actual = nn_descent.duplicates(with_conflicting_columns(embeddings_df)).collect()
    expected = brute_force_clusters(vectors, labels) | {
        (row[0], 0, row[0], True) for row in edge_case_rows
    }
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert actual[0].audited_recall >= 0.99


def test_nn_descent_recovers_neighbours_missed_by_initial_bucketing(spark):
    vectors = np.random.default_rng(1).standard_normal((600, 4)).astype(np.float32)
    embeddings_df = table(
        spark, [(n, v, 0) for n, v in enumerate(vectors.tolist())], EMBEDDING_SCHEMA
    )
    with pytest.warns(UserWarning, match="did not settle"):
        first_iteration_df = NeighbourDescent(
            tables=1, cell_rows=8, max_iterations=1
        ).duplicates(embeddings_df)
    assert first_iteration_df.first().audited_recall < 0.7
    actual = NeighbourDescent(tables=1, cell_rows=8).duplicates(embeddings_df).collect()
    assert actual[0].audited_recall >= 0.99
    assert {row[:4] for row in actual} == brute_force_clusters(vectors, np.zeros(600))


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], EMBEDDING_SCHEMA)
    assert NeighbourDescent().duplicates(empty_df).collect() == []
    assert (
        NearestNeighbourSearch().nearest(build_index(empty_df), empty_df).collect()
        == []
    )


def test_sample_search_has_high_recall_and_exact_distances(spark, large_sample):
    embeddings = pq.read_table(f"{large_sample}/embeddings.parquet").to_pydict()
    ids = np.array(embeddings["vec_id"])
    vectors = np.array(embeddings["embedding"])
    actual = sorted(nearest_neighbours(spark, large_sample).collect())
    hits = 0
    for query_index in np.flatnonzero(ids % 100 == 0):
        distances = dict(
            zip(ids, np.linalg.norm(vectors - vectors[query_index], axis=1))
        )
        neighbours = [row for row in actual if row.query_id == ids[query_index]]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(distances[r.vec_id] for r in neighbours)
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(distances, key=distances.get)[1:11])
        )
    assert hits >= 0.98 * len(actual)


def test_breaks_ties_by_smallest_id_and_skips_invalid_vectors(spark):
    rows = [(n, [1.0, 1.0], None) for n in range(200)]
    rows += [(200, [3e38, 3e38, 1.0], 0), (201, [-3e38, 3e38, 1.0], 1)]
    rows += [(None, [1.0, 1.0], 0), rows[1]]
    rows += [(300 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)]
    embeddings_df = with_conflicting_columns(table(spark, rows, EMBEDDING_SCHEMA))
    queries_df = embeddings_df.filter("vec_id IN (3, 200) OR vec_id >= 300")
    actual = sorted(
        row[:4]
        for row in NearestNeighbourSearch()
        .nearest(build_index(embeddings_df), queries_df)
        .collect()
    )
    exact_matches = [
        (3, rank, n, 0.0) for rank, n in enumerate([0, 1, 2, 4, 5, 6, 7, 8, 9, 10], 1)
    ]
    assert actual == [*exact_matches, (200, 1, 201, pytest.approx(6e38))]


def test_graph_with_dense_cluster_has_bounded_degree_and_high_recall():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((3000, 24))
    points[::3] = 0.001 * rng.standard_normal((1000, 24))
    graph = PrunedGraph.build(points, degree=16, width=32, alpha=1.2)
    assert (graph.edges != NO_NODE).sum(axis=1).max() <= 24
    queries = rng.standard_normal((50, 24))
    beams = graph.search(queries, 64)
    ground_truth = np.argsort(
        np.linalg.norm(queries[:, None] - points, axis=2), axis=1
    )[:, :3]
    assert (
        np.mean([np.isin(nearest, beam) for nearest, beam in zip(ground_truth, beams)])
        >= 0.9
    )
