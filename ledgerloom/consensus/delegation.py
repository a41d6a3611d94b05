"""Delegation history, flows between bakers, staking balances and payouts.

An address's last applied delegation at a level sets its delegate; a null delegate undelegates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.balances.book import read_book
from ledgerloom.functions.amounts import coalesce_zero, sum_or_zero
from ledgerloom.functions.dates import reporting_month_end, utc_today, utc_month
from ledgerloom.functions.ledger import delegate_setting, sets_delegate
from ledgerloom.operators.calendar import (
    forward_fill_month_ends,
    lead_date,
    cumulative_daily_window,
)
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.running import WindowFrame, window_by_level, max_of, min_of
from ledgerloom.operators.skew import salted_join
from ledgerloom.periods import CALENDAR_START
from ledgerloom.scratch import materialize
from ledgerloom.sources.tables import read_table, read_transfers, filter_through_day


def read_delegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read applied delegations and add a ``setting`` struct that sorts in chain order."""
    delegations = read_table(spark, data_dir, "delegation_operations").filter(
        sets_delegate()
    )
    return delegations.withColumn("setting", delegate_setting())


def delegate_changes(delegations: DataFrame) -> DataFrame:
    """Return each ``level`` at which a ``source`` switched from ``previous`` to ``delegate``."""
    latest_per_level = delegations.groupBy("source", "level").agg(
        F.max("setting").alias("setting")
    )
    window = window_by_level(delegations.sparkSession, "source")
    return (
        window.add(latest_per_level, before=max_of("setting", WindowFrame.EARLIER))
        .selectExpr(
            "source", "level", "setting.delegate", "before.delegate AS previous"
        )
        .filter("delegate IS DISTINCT FROM previous")
    )


def delegation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's delegation intervals as ``[from_level, to_level)``.

    Redelegating to the same delegate does not start a new interval. Open intervals have a null
    ``to_level``.
    """
    changes = delegate_changes(read_delegations(spark, data_dir)).drop("previous")
    intervals = window_by_level(spark, "source").add(
        changes, to_level=min_of("level", WindowFrame.LATER)
    )
    return intervals.filter("delegate IS NOT NULL").selectExpr(
        "source", "delegate", "level AS from_level", "to_level"
    )


def delegation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delegate changes for each pair of bakers; a null baker means undelegated."""
    changes = delegate_changes(read_delegations(spark, data_dir))
    transitions = changes.withColumnsRenamed(
        {"previous": "from_baker", "delegate": "to_baker"}
    )
    return transitions.groupBy("from_baker", "to_baker").agg(
        F.count("*").alias("move_count"),
        F.count_distinct("source").alias("delegator_count"),
        F.max("level").alias("last_level"),
    )


def staking_balances(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date | None = None,
) -> DataFrame:
    """Compute each baker's month-end delegator count, delegated balance and own balance.

    Net entries and delegations are unioned into one monthly history per address to avoid a join.
    A baker is any address that is delegated to. Self-delegating bakers do not count as delegators.
    """
    end = end or utc_today()
    month_end = reporting_month_end(start).alias("date")
    entries = read_book(spark, data_dir, end)
    delegations = filter_through_day(read_delegations(spark, data_dir), end)
    history = union_by_name(
        entries.groupBy("address", month_end).agg(F.sum("value").alias("net")),
        delegations.groupBy(F.col("source").alias("address"), month_end).agg(
            F.max("setting").alias("setting")
        ),
        delegations.selectExpr("delegate AS address", "true AS is_named").distinct(),
    )
    cumulative_window = cumulative_daily_window("address")
    states = history.filter("address IS NOT NULL").select(
        "address",
        "date",
        lead_date("address").alias("next_date"),
        coalesce_zero(F.sum("net").over(cumulative_window)).alias("balance"),
        F.max("setting").over(cumulative_window)["delegate"].alias("delegate"),
        F.max("is_named").over(cumulative_window).alias("is_named"),
    )
    participants = states.filter("delegate IS NOT NULL OR is_named")
    roles = forward_fill_month_ends(participants, end).selectExpr(
        "*",
        "stack(2, true, delegate, false, if(is_named, address, NULL)) AS (stakes, baker)",
    )
    is_delegator = F.expr("stakes AND address != baker")
    bakers = (
        roles.filter("baker IS NOT NULL")
        .groupBy("date", "baker")
        .agg(
            F.count_if(is_delegator).alias("delegator_count"),
            sum_or_zero("balance", is_delegator).alias("delegated_balance"),
            sum_or_zero("balance", ~F.col("stakes")).alias("own_balance"),
            F.bool_or("stakes").alias("is_chosen"),
        )
    )
    return bakers.filter("is_chosen").drop("is_chosen")


def baker_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each baker's monthly payouts to addresses delegating to it at transfer time.

    A delegation takes effect at the next level. The as-of lookup runs only on candidate transfers,
    whose recipient delegated to the sender at some point.
    """
    delegations = read_delegations(spark, data_dir).withColumnRenamed(
        "source", "recipient"
    )
    delegation_pairs = delegations.selectExpr(
        "delegate AS baker", "recipient"
    ).distinct()
    transfers = read_transfers(spark, data_dir).select(
        F.col("source").alias("baker"),
        F.col("destination").alias("recipient"),
        "level",
        utc_month().alias("month"),
        "amount",
    )
    candidates = salted_join(
        transfers, delegation_pairs, ["baker", "recipient"], "semi"
    )
    with_delegate = window_by_level(spark, "recipient").as_of(
        materialize(candidates, "payouts"),
        delegations,
        "then",
        max_of("setting", WindowFrame.EARLIER),
    )
    return (
        with_delegate.filter(F.col("then.delegate") == F.col("baker"))
        .groupBy("baker", "month")
        .agg(
            F.count("*").alias("payout_count"),
            F.sum("amount").alias("payout_amount"),
            F.count_distinct("recipient").alias("recipient_count"),
        )
    )
