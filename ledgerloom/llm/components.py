"""Connected components over integer ids, and exact pairwise comparison within each component."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import columns_to_numpy
from ledgerloom.llm.tasks import Workspace, skew_join_aggregate, map_groups

BLOCK_ROWS = 1024
BLOCK_ELEMENTS = 1 << 19

Linker = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node in their component, in memory."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``component`` of each ``id`` linked to another in the two-column ``links``.

    A component is labeled with its smallest id. Edges point from the larger id to the smaller. Each
    iteration shortcuts a node's lowest edge to its grandparent and moves its other edges to the
    parents, so the edge count never grows; see Liu and Tarjan, "Simple concurrent labeling
    algorithms for connected components" (SOSA 2019). High-degree nodes only go through partial
    aggregations and skew joins.
    """
    edges = workspace.keep(_orient_edges(links.toDF("one", "other")).distinct())
    changed = True
    while changed:
        parents = edges.groupBy("id").agg(F.min("low").alias("parent"))
        with_parent = skew_join_aggregate(edges, parents, ["id"])
        with_both_parents = skew_join_aggregate(
            with_parent, parents.toDF("low", "above"), ["low"], "left"
        )
        rewired = with_both_parents.selectExpr(
            "if(low = parent, id, parent) AS one",
            "coalesce(above, low) AS other",
            "low != parent OR above IS NOT NULL AS moved",
        )
        merged = (
            _orient_edges(rewired, "moved")
            .groupBy("id", "low")
            .agg(F.max("moved").alias("moved"))
        )
        previous_edges, (edges, changed) = edges, workspace.keep_measured(
            merged, F.max("moved")
        )
        workspace.release(previous_edges)
    roots = edges.selectExpr("low AS id", "low").distinct()
    return edges.select("id", "low").union(roots).toDF("id", "component")


def _orient_edges(links: DataFrame, *extra_columns: str) -> DataFrame:
    endpoints = ("greatest(one, other) AS id", "least(one, other) AS low")
    return links.filter("one != other").selectExpr(*endpoints, *extra_columns)


def count_links(
    members: DataFrame,
    contents: DataFrame,
    linker: Linker,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Count links within each component by exact comparison, without emitting a row per pair.

    ``members`` has ``id``, ``component``, ``weight`` (the number of copies it represents) and
    ``size`` (its element count). ``contents`` has ``id`` and the columns that ``linker`` reads.
    Each component is split into bounded blocks, and each pair of blocks forms a tile processed by
    one task. ``linker(tile, left, right)`` returns a boolean matrix marking the linked row pairs.

    Returns one row per member and tile: ``id``, ``links`` (the total weight of its neighbors in the
    tile) and ``root`` (the smallest id it is connected to within the tile).
    """
    min_blocks = F.greatest(F.count("*") / block_rows, F.sum("size") / BLOCK_ELEMENTS)
    block_counts = members.groupBy("component").agg(
        F.least(F.ceil(min_blocks), F.count("*")).alias("blocks")
    )
    tiled = (
        skew_join_aggregate(members, block_counts, ["component"])
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .join(contents, "id")
        .withColumn("facing", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        .drop("size", "blocks", "facing")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, weight, block, low, high = columns_to_numpy(
            tile, "id", "weight", "block", "low", "high"
        )
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        adjacency = linker(tile, left, right)
        rows, columns = np.nonzero(
            np.triu(adjacency, 1) if low[0] == high[0] else adjacency
        )
        src, dst = left[rows], right[columns]
        link_counts = np.bincount(
            np.append(src, dst), weight[np.append(dst, src)], len(ids)
        )
        return pa.table(
            {
                "id": ids,
                "links": link_counts,
                "root": ids[local_components(len(ids), src, dst)],
            }
        )

    schema = "id long, links long, root long"
    return map_groups(tiled, ["component", "low", "high"], compare_tile, schema)
