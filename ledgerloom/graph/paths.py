"""Reachability over time-respecting paths in a temporal graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.sizing import estimate_partition_count
from ledgerloom.operators.skew import Salting
from ledgerloom.scratch import Scratch


def earliest_arrivals(origins: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Return the minimum ``hops`` and the ``earliest_level`` of each reachable ``address``.

    ``origins`` has ``address`` and ``earliest_level`` columns; ``edges`` has ``source``,
    ``destination`` and ``level``. An edge is traversed only if its level is greater than the
    arrival level at its source. Earlier arrivals dominate later ones, so paths are never
    enumerated: each address keeps its earliest arrival and is revisited only when that improves.
    """
    scratch = Scratch(edges.sparkSession, "arrivals")
    edges = scratch.keep(edges.select("source", "destination", "level").distinct())
    salting = Salting.of(edges, ["source"])
    # Caching is only an optimization: lost partitions are recomputed from the materialized edges.
    salted = salting.scatter(edges).repartition(
        estimate_partition_count(edges), *salting.join_columns
    )
    salted = salted.sortWithinPartitions(salting.join_columns).persist()
    try:
        return _expand_frontier(origins, salted, salting, max_hops, scratch)
    finally:
        salted.unpersist()
        scratch.release(edges)


def _expand_frontier(
    origins: DataFrame,
    edges: DataFrame,
    salting: Salting,
    max_hops: int,
    scratch: Scratch,
) -> DataFrame:
    """Traverse edges already partitioned by source, so each join shuffles only the frontier."""
    reached = scratch.keep(origins.selectExpr("*", "0L AS hops", "true AS improved"))
    for hop in range(1, max_hops + 1):
        frontier = reached.filter("improved").selectExpr(
            "address AS source", "earliest_level"
        )
        out_edges = edges.join(salting.replicate(frontier), salting.join_columns)
        arrivals = out_edges.filter("level > earliest_level")
        merged = (
            union_by_name(
                reached, arrivals.selectExpr("destination AS address", "level")
            )
            .groupBy("address")
            .agg(
                F.expr(f"coalesce(min(hops), {hop}) AS hops"),
                F.expr("least(min(level), min(earliest_level)) AS earliest_level"),
                F.expr(
                    "min(hops) IS NULL OR min(level) < min(earliest_level) AS improved"
                ),
            )
        )
        previous = reached
        reached, improved_count = scratch.keep_measured(merged, F.count_if("improved"))
        scratch.release(previous)
        if not improved_count:
            break
    return reached.select("address", "hops", "earliest_level")
