"""Graph queries over transfers between addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.graph.components import connected_components
from ledgerloom.graph.network import Network
from ledgerloom.graph.pagerank import pagerank
from ledgerloom.graph.paths import earliest_arrivals
from ledgerloom.graph.rings import count_rings
from ledgerloom.scratch import Scratch
from ledgerloom.sources.tables import read_table, read_transfers


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components, each labelled with its smallest address."""
    with Scratch(spark, "network") as scratch:
        network = Network.build(read_transfers(spark, data_dir), scratch)
        return connected_components(network, scratch)


def account_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score addresses with PageRank, weighted by transfer amount."""
    with Scratch(spark, "network") as scratch:
        network = Network.build(read_transfers(spark, data_dir), scratch)
        return pagerank(network, iterations, damping, scratch)


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the directed 3-cycles that each address belongs to in the transfer graph."""
    with Scratch(spark, "network") as scratch:
        return count_rings(Network.build(read_transfers(spark, data_dir), scratch))


def fund_trace(
    spark: SparkSession, data_dir: str, grant_kind: str = "invoice", max_hops: int = 6
) -> DataFrame:
    """Find the addresses that protocol grants may have reached via time-ordered transfers."""
    grants = read_table(spark, data_dir, "migrations").filter(
        F.col("kind") == grant_kind
    )
    origins = (
        grants.dropna(subset=["address", "level"])
        .groupBy("address")
        .agg(F.min("level").alias("earliest_level"))
    )
    return earliest_arrivals(origins, read_transfers(spark, data_dir), max_hops)
