"""Cluster addresses that probably share an owner.

Each heuristic links two addresses, and owners are the connected components of these links. Regular
trading triggers none of them, so an exchange is not clustered with its customers.

``creation``: an account signed the origination of a contract.
``sweep``: an address received multiple transfers and forwarded nearly all funds to one wallet.
``trail``: an address was emptied into a new address, which was then emptied too.
``common_funder``: most of the addresses that a funder paid have no other funder and behave alike,
by choosing the same delegate or by paying only the same receiver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.activity.accounts import FLOW_COLUMNS, explode_transfer_sides
from ledgerloom.activity.contracts import get_originated_contracts
from ledgerloom.consensus.delegation import read_delegations
from ledgerloom.functions.ledger import is_signed
from ledgerloom.graph.components import connected_components
from ledgerloom.graph.network import Network
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.skew import salted_join
from ledgerloom.scratch import Scratch, materialize
from ledgerloom.sources.tables import read_table, read_transfers

EMPTIED_SHARE = 0.9
"""An address counts as emptied if it forwarded between this share and 100% of what it received."""


def owner_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linked addresses with their ``owner`` (smallest cluster address) and evidence."""
    with Scratch(spark, "owners") as scratch:
        profiles = scratch.keep(
            _build_address_profiles(
                read_transfers(spark, data_dir), read_delegations(spark, data_dir)
            )
        )
        candidate_links = union_by_name(
            _creation_links(read_table(spark, data_dir, "origination_operations")),
            _sweep_links(profiles),
            _trail_links(profiles),
            _common_funder_links(profiles),
        )
        links = materialize(
            candidate_links.filter("source != destination"), "owner-links"
        )
        network = Network.build(links.withColumn("amount", F.lit(1)), scratch)
        clusters = connected_components(network, scratch)
    evidence = (
        links.selectExpr("explode(array(source, destination)) AS address", "evidence")
        .groupBy("address")
        .agg(F.sort_array(F.collect_set("evidence")).alias("evidence"))
    )
    return clusters.join(evidence, "address").selectExpr(
        "address", "component AS owner", "component_size AS cluster_size", "evidence"
    )


def _build_address_profiles(transfers: DataFrame, delegations: DataFrame) -> DataFrame:
    """Return each address's delegate and its ``funder`` and ``receiver`` (null unless unique)."""
    sums = [F.sum(name).alias(name) for name in FLOW_COLUMNS]
    sole_counterparty = (
        "if(count_if({0} > 0) = 1, max(counterparty) FILTER (WHERE {0} > 0), NULL)"
    )
    profiles = (
        explode_transfer_sides(transfers)
        .groupBy("address", "counterparty")
        .agg(*sums)
        .groupBy("address")
        .agg(
            F.expr(sole_counterparty.format("received_count")).alias("funder"),
            F.expr(sole_counterparty.format("sent_count")).alias("receiver"),
            F.expr("count_if(sent_count > 0) AS receivers"),
            F.expr("sum(received_count) AS receipts"),
            F.expr("try_divide(sum(sent_amount), sum(received_amount)) AS passed_on"),
        )
    )
    # Returning funds to the funder is not evidence of common ownership.
    was_emptied = F.col("passed_on").between(EMPTIED_SHARE, 1) & F.expr(
        "receiver IS NOT NULL AND receiver IS DISTINCT FROM funder"
    )
    delegates = delegations.groupBy(F.col("source").alias("address")).agg(
        F.max("setting")["delegate"].alias("delegate")
    )
    return profiles.withColumn("was_emptied", was_emptied).join(
        delegates, "address", "left"
    )


def _link(
    df: DataFrame, source_col: str, destination_col: str, evidence: str
) -> DataFrame:
    return df.selectExpr(
        f"{source_col} AS source",
        f"{destination_col} AS destination",
        f"'{evidence}' AS evidence",
    )


def _creation_links(originations: DataFrame) -> DataFrame:
    return _link(
        get_originated_contracts(originations.filter(is_signed())),
        "source",
        "contract",
        "creation",
    )


def _sweep_links(profiles: DataFrame) -> DataFrame:
    return _link(
        profiles.filter("was_emptied AND receipts > 1"), "address", "receiver", "sweep"
    )


def _trail_links(profiles: DataFrame) -> DataFrame:
    emptied = profiles.filter("was_emptied")
    return _link(emptied, "address", "receiver", "trail").intersect(
        _link(emptied, "funder", "address", "trail")
    )


def _common_funder_links(profiles: DataFrame) -> DataFrame:
    traits = "'delegates to ' || nullif(delegate, funder), 'pays ' || nullif(receiver, funder)"
    funded = profiles.selectExpr(
        "address", "funder", f"explode(array({traits})) AS trait"
    ).dropna()
    groups = funded.groupBy("funder", "trait").count().filter("count > 1")
    funders = profiles.selectExpr("address AS funder", "receivers")
    majority_groups = salted_join(
        groups, funders, ["funder"], skewed_like=funded
    ).filter("2 * count > receivers")
    members = salted_join(funded, majority_groups, ["funder", "trait"], "semi")
    return _link(members, "funder", "address", "common_funder")
