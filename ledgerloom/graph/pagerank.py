"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import coalesce_zero, sum_or_zero
from ledgerloom.graph.network import Network
from ledgerloom.operators.sizing import estimate_partition_count
from ledgerloom.operators.skew import Salting
from ledgerloom.scratch import Scratch, materialize


def pagerank(
    network: Network, iterations: int, damping: float, scratch: Scratch
) -> DataFrame:
    """Return the PageRank ``score`` of each ``address`` after a fixed number of iterations.

    A node's score is the sum of its incoming contributions plus a uniform base score. The base
    score accounts for teleportation and dangling nodes, and is chosen so that scores sum to 1.
    Edges are partitioned once, so each iteration shuffles only the inflows.

    All joins are sort-merge joins. Without the hints, Spark broadcasts the inflows when their files
    are small, which sends one row per node through the driver on every iteration.
    """
    node_count = max(network.node_count, 1)
    salting = Salting.of(network.links, ["src"])
    totals = (
        network.links.groupBy("src").agg(F.sum("weight").alias("sent")).hint("merge")
    )
    edges = salting.join(network.links, totals).selectExpr(
        "src", "dst", "weight / sent AS share"
    )
    # Caching is only an optimization: lost partitions are recomputed from the materialized edges.
    num_partitions = estimate_partition_count(network.links)
    salted_edges = salting.scatter(edges).repartition(
        num_partitions, *salting.join_columns
    )
    salted_edges = salted_edges.sortWithinPartitions(salting.join_columns).persist()
    try:
        inflows, base = (
            network.nodes.selectExpr("node", "0D AS inflow").limit(0),
            1 / node_count,
        )
        for _ in range(iterations):
            src_inflows = salting.replicate(inflows.withColumnRenamed("node", "src"))
            contribution = (coalesce_zero("inflow") + base) * F.col("share") * damping
            next_inflows = (
                salted_edges.join(
                    src_inflows.hint("merge"), salting.join_columns, "left"
                )
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(contribution).alias("inflow"))
            )
            previous = inflows
            inflows, total_inflow = scratch.keep_measured(
                next_inflows, sum_or_zero("inflow")
            )
            scratch.release(previous)
            base = (1 - total_inflow) / node_count
    finally:
        salted_edges.unpersist()
    score = (coalesce_zero("inflow") + base).alias("score")
    scores = network.nodes.join(inflows.hint("merge"), "node", "left").select(
        "address", score
    )
    return materialize(scores, "scores")
