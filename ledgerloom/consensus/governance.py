"""Governance: protocol proposal support and ballot tallies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.skew import salted_join
from ledgerloom.schemas import OPERATION_INDEXES
from ledgerloom.scratch import materialize
from ledgerloom.sources.tables import read_table

BALLOTS = ("yay", "nay", "pass")


def ballot_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each proposal's vote counts, approval rate and turnout among the period's bakers.

    Only a voter's first valid ballot on a proposal counts.
    """
    ballots = (
        read_table(spark, data_dir, "ballot_operations")
        .filter(F.col("ballot").isin(*BALLOTS))
        .dropna(subset=["period", "source", "proposal"])
    )
    first_ballot = F.min(F.struct("level", *OPERATION_INDEXES, "ballot"))["ballot"]
    votes = ballots.groupBy("period", "proposal", "source").agg(
        first_ballot.alias("ballot")
    )
    bakers = (
        read_table(spark, data_dir, "blocks")
        .selectExpr("voting_period AS period", "baker AS source", "true AS bakes")
        .filter("period IS NOT NULL AND source IS NOT NULL")
        .distinct()
    )
    tallies = (
        salted_join(votes, bakers, ["period", "source"], "left", skewed_like=ballots)
        .groupBy("period", "proposal")
        .agg(
            *(
                F.expr(f"count_if(ballot = '{ballot}') AS {ballot}_count")
                for ballot in BALLOTS
            ),
            F.count("bakes").alias("voting_bakers"),
        )
    )
    baker_counts = bakers.groupBy("period").agg(F.count("*").alias("bakers"))
    return salted_join(
        tallies, baker_counts, ["period"], "left", skewed_like=ballots
    ).selectExpr(
        "* EXCEPT (voting_bakers, bakers)",
        "try_divide(yay_count, yay_count + nay_count) AS approval",
        "voting_bakers / bakers AS baker_turnout",
    )


def proposal_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each voting period's proposals by distinct supporter count; ties share a rank."""
    proposals = (
        read_table(spark, data_dir, "proposals_operations")
        .select("period", "source", "level", F.explode("proposals").alias("proposal"))
        .dropna()
    )
    supporter_counts = proposals.groupBy("period", "proposal").agg(
        F.count_distinct("source").alias("supporter_count"),
        F.min("level").alias("first_level"),
    )
    support = materialize(supporter_counts, "proposal-support")
    # Rank distinct counts, not proposals: n upvotes yield at most sqrt(2n) distinct counts.
    histogram = support.groupBy("period", "supporter_count").count()
    window = Window.partitionBy("period").orderBy(F.desc("supporter_count"))
    ranks = histogram.withColumn(
        "position", F.sum("count").over(window) - F.col("count") + 1
    )
    ranked = salted_join(support, ranks, ["period", "supporter_count"])
    return ranked.select(*support.columns, "position")
