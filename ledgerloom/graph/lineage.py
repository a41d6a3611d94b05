"""Lineage queries for contract originations and block predecessors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.activity.contracts import get_originated_contracts
from ledgerloom.graph.forest import find_roots
from ledgerloom.operators.skew import with_group_size
from ledgerloom.sources.tables import read_table


def contract_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's creator, root address and depth in its origination tree.

    Uses each contract's earliest origination, breaking ties by ascending creator address.
    Contracts whose ancestry contains a cycle have a null root, depth and family size.
    """
    contracts = get_originated_contracts(
        read_table(spark, data_dir, "origination_operations")
    )
    edges = (
        contracts.filter("source IS NOT NULL")
        .groupBy(F.col("contract").alias("node"))
        .agg(F.min(F.struct("level", "source")).alias("origination"))
        .selectExpr("node", "origination.source AS parent", "origination.level")
    )
    lineage = find_roots(edges, "level").selectExpr(
        "node AS contract", "parent AS creator", "above AS root", "depth + 1 AS depth"
    )
    return with_group_size(lineage, "root", "family_size").select(
        *lineage.columns, "family_size"
    )


def chain_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's root and depth within its contiguous chain segment.

    Blocks whose ancestry contains a cycle have a null root, depth and segment size.
    """
    blocks = read_table(spark, data_dir, "blocks")
    edges = blocks.selectExpr(
        "block_hash AS node", "nullif(predecessor, block_hash) AS parent", "level"
    )
    lineage = find_roots(edges.distinct(), "level").selectExpr(
        "node AS block_hash", "top AS root_hash", "depth"
    )
    with_sizes = with_group_size(lineage, "root_hash", "segment_size")
    return with_sizes.select(*lineage.columns, "segment_size")
