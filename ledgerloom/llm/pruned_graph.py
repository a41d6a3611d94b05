"""Nearest-neighbour graph for one shard, built with greedy search and robust pruning.

Based on Subramanya et al., "DiskANN" (NeurIPS 2019). Points are inserted in batches of growing
size, as in Manohar et al., "ParlayANN" (PPoPP 2024), so that every step is vectorised.
"""

import numpy as np

from ledgerloom.llm.arrays import rank_in_run

NO_NODE = -1
"""Sentinel that pads the unused end of a row of node ids."""

_BATCH_SIZE = 256
_WORKING_ELEMENTS = 1 << 20
_NUM_ENTRY_POINTS = 16
_CELL_AXES = 8
_EMPTY_ENTRY = np.iinfo(np.int64).max
_MAX_DISTANCE = np.finfo(np.float32).max


class PrunedGraph:
    """A directed graph over distinct points. Row ``i`` of ``edges`` lists the neighbours of ``i``.

    The points should be in random order: they are inserted as given, and every search uses the
    first few as entry points to avoid getting stuck in one dense cluster.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray) -> None:
        self._points, self.edges = points, edges
        self._crowds = _crowds(points)

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, width: int, alpha: float
    ) -> "PrunedGraph":
        """Build the graph. An adjacency list may exceed ``degree`` by 50% before it is pruned."""
        graph = cls(
            points, np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
        )
        inserted = 1
        while inserted < len(points):
            nodes = np.arange(
                inserted, min(2 * inserted, inserted + _BATCH_SIZE, len(points))
            )
            _, visited = graph._walk(
                points[nodes], width, min(inserted, _NUM_ENTRY_POINTS)
            )
            graph._choose_edges(nodes, visited, degree, alpha)
            graph._link_back(nodes, degree, alpha)
            inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` nearest nodes per query found by a beam search of that width."""
        num_entry_points = min(len(self._points), max(_NUM_ENTRY_POINTS, width // 2))
        batch_size = np.clip(
            _WORKING_ELEMENTS // (num_entry_points * queries.shape[1]), 1, _BATCH_SIZE
        )
        batches = np.split(queries, range(batch_size, len(queries), batch_size))
        return np.concatenate(
            [self._walk(batch, width, num_entry_points)[0] for batch in batches]
        )

    def _walk(
        self, queries: np.ndarray, width: int, num_entry_points: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search for each query and return the final beams and the expanded nodes.

        Each step expands the nearest unexpanded node, until none is left. A cluster of
        near-duplicates would fill the beam and end the search early, so the first pass visits each
        cluster only once and the second explores the clusters that are still in the beam.

        Each beam entry is packed into one integer so that a plain sort merges beams. From high to
        low bits, it holds the distance, the node id and an expanded flag.
        """
        seen = np.zeros((len(queries), self._crowds.max() + 2), bool)
        seen[:, NO_NODE] = True
        beam = np.full((len(queries), width), _EMPTY_ENTRY)
        candidates = np.tile(np.arange(num_entry_points), (len(queries), 1))
        nodes = np.append(np.arange(len(self._points)), NO_NODE)
        path = []
        for labels in (self._crowds, nodes):
            rows = np.arange(len(queries))
            while len(rows):
                is_new = ~seen[rows[:, None], labels[candidates]]
                query_idx = np.repeat(rows, is_new.sum(axis=1))
                node_ids = candidates[is_new]
                seen[query_idx, node_ids] = seen[query_idx, labels[node_ids]] = True
                diffs = self._points[node_ids] - queries[query_idx]
                distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs)).clip(
                    max=_MAX_DISTANCE
                )
                new_entries = np.full(candidates.shape, _EMPTY_ENTRY)
                new_entries[is_new] = (
                    np.int64(np.float32(distances).view(np.int32)) << 32 | node_ids << 1
                )
                beam[rows] = np.sort(np.hstack([beam[rows], new_entries]), axis=1)[
                    :, :width
                ]

                is_unexpanded = beam[rows] & 1 == 0
                is_active = is_unexpanded.any(axis=1)
                rows = rows[is_active]
                beam_idx = is_unexpanded.argmax(axis=1)[is_active]
                beam[rows, beam_idx] |= 1
                path.append(np.full(len(queries), NO_NODE, np.int32))
                path[-1][rows] = _unpack_node_ids(beam[rows, beam_idx])
                candidates = self.edges[path[-1][rows]]
            beam[self._crowds[_unpack_node_ids(beam)] >= len(self._points)] &= ~1
            candidates = np.full((len(queries), 1), NO_NODE)
        return _unpack_node_ids(beam), _compact_rows(np.stack(path, axis=1))

    def _choose_edges(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Replace each node's edges with its pruned candidates, in batches to bound memory."""
        elements_per_node = candidates.shape[1] * max(
            candidates.shape[1], self._points.shape[1]
        )
        batch_size = max(_WORKING_ELEMENTS // elements_per_node, 1)
        for start in range(0, len(nodes), batch_size):
            batch = nodes[start : start + batch_size], _compact_rows(
                candidates[start : start + batch_size]
            )
            self.edges[batch[0]] = self._prune(*batch, degree, alpha)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> np.ndarray:
        """Select up to ``degree`` neighbours per node by robust pruning, nearest first.

        A candidate is skipped if a selected neighbour is ``alpha`` times closer to it than the node
        is. A strict pass runs before the relaxed one, so that a cluster of near-duplicates cannot
        displace the edges that lead out of it.
        """
        diffs = self._points[candidates] - self._points[nodes, None]
        sq_dists = np.where(
            candidates == NO_NODE, np.inf, np.einsum("ijk,ijk->ij", diffs, diffs)
        )
        order = np.argsort(sq_dists, axis=1)
        row_idx = np.arange(len(nodes))[:, None]
        candidates = candidates[row_idx, order]
        diffs = diffs[row_idx, order]
        sq_dists = sq_dists[row_idx, order]
        dot_products = diffs @ diffs.transpose(0, 2, 1)

        selected = np.full((len(nodes), self.edges.shape[1]), NO_NODE, np.int32)
        counts = np.zeros(len(nodes), np.int64)
        sq_dists_to_selected = np.full(sq_dists.shape, np.inf)
        for factor in (1.0, alpha**2):
            for rank in range(candidates.shape[1]):
                is_eligible = factor * sq_dists_to_selected[:, rank] > sq_dists[:, rank]
                rows = np.flatnonzero(is_eligible & (counts < degree))
                selected[rows, counts[rows]] = candidates[rows, rank]
                counts[rows] += 1
                pair_sq_dists = (
                    sq_dists[rows]
                    + sq_dists[rows, rank, None]
                    - 2 * dot_products[rows, rank]
                )
                sq_dists_to_selected[rows] = np.minimum(
                    sq_dists_to_selected[rows], pair_sq_dists
                )
                sq_dists_to_selected[rows, rank] = 0
        return selected

    def _link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges to the new nodes and prune any adjacency lists that overflow."""
        sources, edge_idx = np.nonzero(self.edges[nodes] != NO_NODE)
        targets = self.edges[nodes[sources], edge_idx]
        order = np.lexsort((edge_idx, targets))
        unique_targets, row = np.unique(targets[order], return_inverse=True)
        column = rank_in_run(row)
        within_degree = column < degree
        incoming = np.full((len(unique_targets), degree), NO_NODE, np.int32)
        incoming[row[within_degree], column[within_degree]] = nodes[sources[order]][
            within_degree
        ]

        capacity = self.edges.shape[1]
        merged = np.sort(np.hstack([self.edges[unique_targets], incoming]), axis=1)[
            :, ::-1
        ]
        self.edges[unique_targets] = merged[:, :capacity]
        overflows = merged[:, capacity] != NO_NODE
        self._choose_edges(unique_targets[overflows], merged[overflows], degree, alpha)


def _crowds(points: np.ndarray) -> np.ndarray:
    """Return a near-duplicate cluster label for each node, followed by ``NO_NODE``.

    Nodes share a label if their random projections fall in the same cell of a fine grid. A
    singleton is labelled with its own node id, and shared labels are greater than any node id.
    """
    rng = np.random.default_rng(0)
    projections = points @ rng.standard_normal((points.shape[1], _CELL_AXES))
    cells = np.floor(
        2 * projections / (projections.std(axis=0).mean() or 1) + rng.random(_CELL_AXES)
    )
    _, cell_idx, sizes = np.unique(
        cells, axis=0, return_inverse=True, return_counts=True
    )
    shared_labels = len(points) + np.cumsum(sizes > 1)
    return np.append(
        np.where(sizes[cell_idx] > 1, shared_labels[cell_idx], np.arange(len(points))),
        NO_NODE,
    )


def _compact_rows(nodes: np.ndarray) -> np.ndarray:
    """Sort each row of node ids in descending order and drop columns that hold only padding."""
    return np.sort(nodes, axis=1)[:, ::-1][:, : (nodes != NO_NODE).sum(axis=1).max()]


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    """Extract the node id from the low 32 bits of each beam entry, or ``NO_NODE`` if empty."""
    return entries.astype(np.int32) >> 1
