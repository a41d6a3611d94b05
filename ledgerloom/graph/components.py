"""Connected components by randomised contraction.

Each iteration merges every node into the highest-priority node among itself and its neighbours,
and the remaining edges form the next, smaller graph. High-degree nodes take priority, so a hub
absorbs all its neighbours at once. Other priorities are re-randomised in each iteration, so a path
of any length halves. See Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.graph.network import SERIAL_BITS, Network
from ledgerloom.operators.skew import salted_join
from ledgerloom.scratch import Scratch, materialize


def connected_components(network: Network, scratch: Scratch) -> DataFrame:
    """Return each ``address`` with its ``component`` (the minimum address) and component size."""
    label_maps = []
    edges = network.links
    remaining = True
    while remaining:
        label_maps.append(scratch.keep(_assign_labels(edges, seed=len(label_maps))))
        contracted, remaining = scratch.keep_measured(
            _contract_edges(edges, label_maps[-1]), F.count("*")
        )
        scratch.release(edges)
        edges = contracted

    labelled = network.nodes.join(_resolve_final_labels(label_maps), "node")
    members = materialize(labelled.select("address", "label"), "components")
    components = members.groupBy("label").agg(
        F.min("address").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(members, components, ["label"]).drop("label")


def _assign_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``label``, the ID of the node it merges into."""
    adjacency = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")

    def priority(node: str) -> str:
        return f"({node} ^ shiftrightunsigned(xxhash64({seed}, {node}), {64 - SERIAL_BITS}))"

    targets = adjacency.groupBy("node").agg(
        F.expr(f"max_by(other, {priority('other')}) AS other")
    )
    label_sql = f"if({priority('other')} > {priority('node')}, other, node)"
    return targets.selectExpr("node", f"{label_sql} AS label")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicates."""
    labelled = edges
    for key in ("src", "dst"):
        labelled = salted_join(
            labelled, labels.toDF(key, f"{key}_label"), [key], skewed_like=edges
        )
    contracted = labelled.selectExpr(
        "least(src_label, dst_label) AS src", "greatest(src_label, dst_label) AS dst"
    )
    return contracted.filter("src != dst").distinct()


def _resolve_final_labels(label_maps: list[DataFrame]) -> DataFrame:
    """Resolve each node's final label, joining the mappings from last (smallest) to first."""
    resolved = label_maps[-1]
    for labels in reversed(label_maps[:-1]):
        joined = salted_join(
            labels, resolved.toDF("label", "later_label"), ["label"], "left"
        )
        resolved = joined.selectExpr("node", "coalesce(later_label, label) AS label")
    return resolved
