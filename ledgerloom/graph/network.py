"""A directed graph of addresses, with integer node IDs so that iterations shuffle 8-byte keys."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.skew import salted_join
from ledgerloom.scratch import Scratch

SERIAL_BITS = 57
"""Number of low bits that make a node ID unique; the high bits store log2 of its transfer count."""


@dataclass(frozen=True)
class Network:
    """Materialized nodes (``address``, ``node``) and edges (``src``, ``dst``, ``weight``).

    A node with at least twice as many transfers as another has a higher ID, so algorithms can
    identify an edge's hub endpoint without joining node degrees.
    """

    nodes: DataFrame
    links: DataFrame
    node_count: int

    @classmethod
    def build(cls, transfers: DataFrame, scratch: Scratch) -> Self:
        """Build one edge per ``source`` and ``destination`` pair, weighted by total ``amount``."""
        endpoints = transfers.selectExpr(
            "explode(array(source, destination)) AS address"
        )
        # The low bits are nondeterministic, but stable once the table is materialized.
        id_sql = f"shiftleft(floor(log2(count)), {SERIAL_BITS}) + monotonically_increasing_id()"
        node_ids = (
            endpoints.groupBy("address")
            .count()
            .selectExpr("address", f"{id_sql} AS node")
        )
        nodes, node_count = scratch.keep_measured(node_ids, F.count("*"))
        edges = transfers.groupBy("source", "destination").agg(
            F.expr("sum(double(amount)) AS weight")
        )
        for key, id_col in (("source", "src"), ("destination", "dst")):
            edges = salted_join(
                edges, nodes.toDF(key, id_col), [key], skewed_like=transfers
            )
        return cls(
            nodes, scratch.keep(edges.select("src", "dst", "weight")), node_count
        )
