"""Predict churn for recently active senders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import credit
from ledgerloom.functions.dates import ONE_DAY, utc_date
from ledgerloom.functions.ledger import is_applied
from ledgerloom.models.linear import fit_logistic_regression
from ledgerloom.periods import recent_cutoff
from ledgerloom.scratch import materialize
from ledgerloom.sources.tables import read_transactions

HORIZON_DAYS = 30
"""A sender is active if it sent within this many days, and churns after as many without sending."""

_TRAINING_OFFSET_DAYS = (30, 45, 60)
"""Training cutoffs, in days before the scoring cutoff, by which time all labels are known."""

_FEATURES = (
    "ln(days_silent)",
    "ln(active_days)",
    "ln(transactions / active_days)",
    "log1p(earlier_days)",
    "log1p(receiving_days)",
    "days_unfunded < days_silent",
    "least(spent_share, 1)",
    "spent_share BETWEEN 0.95 AND 1",
)


def build_sender_features(
    transactions: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build history features and the ``churned`` label for senders active at each ``cutoff``."""
    sides = transactions.filter(is_applied()).selectExpr(
        "timestamp",
        "amount",
        "stack(2, source, true, destination, false) AS (address, sends)",
    )
    daily_activity = (
        sides.filter("address IS NOT NULL")
        .groupBy("address", "sends", utc_date().alias("date"))
        .agg(
            F.count("*").alias("count"),
            F.sum(credit("amount").cast("double")).alias("amount"),
        )
    )
    # Each address now has at most two rows per day, so one shuffle can serve all cutoffs.
    activity_by_cutoff = (
        daily_activity.repartition("address")
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("age", F.datediff("cutoff", "date"))
    )
    sent = "sends AND age > 0"
    received = "NOT sends AND age > 0"
    is_recent = f"age <= {HORIZON_DAYS}"
    aggregations = {
        "days_silent": f"min(age) FILTER (WHERE {sent})",
        "days_unfunded": f"min(age) FILTER (WHERE {received})",
        "active_days": f"count_if({sent} AND {is_recent})",
        "earlier_days": f"count_if({sent} AND NOT {is_recent} AND age <= {2 * HORIZON_DAYS})",
        "receiving_days": f"count_if({received} AND {is_recent})",
        "transactions": f"sum(count) FILTER (WHERE {sent} AND {is_recent})",
        "spent_share": f"try_divide(sum(if({sent}, amount, 0)), sum(if({received}, amount, 0)))",
        "churned": f"count_if(sends AND age <= 0 AND age > -{HORIZON_DAYS}) = 0",
    }
    features = activity_by_cutoff.groupBy("address", "cutoff").agg(
        *(F.expr(expression).alias(name) for name, expression in aggregations.items())
    )
    return features.filter("active_days > 0")


def sender_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Predict the 30-day churn probability of senders active in the 30 days before ``cutoff``.

    ``churned`` is the observed label. The score uses no data from the cutoff onward.
    """
    cutoff = cutoff or recent_cutoff()
    cutoffs = [cutoff, *(cutoff - offset * ONE_DAY for offset in _TRAINING_OFFSET_DAYS)]
    senders = materialize(
        build_sender_features(read_transactions(spark, data_dir), cutoffs), "senders"
    )
    probability = fit_logistic_regression(
        senders.filter(F.col("cutoff") < cutoff), _FEATURES, "churned"
    )
    candidates = senders.filter(F.col("cutoff") == cutoff)
    return candidates.select("address", "churned", probability.alias("churn_score"))
