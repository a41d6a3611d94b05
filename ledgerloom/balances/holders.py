"""Holder metrics: top holders, wealth concentration and dormant balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.balances.book import closing_balance_intervals, read_book
from ledgerloom.functions.amounts import WIDE_INTEGER, sum_or_zero
from ledgerloom.functions.dates import reporting_month_end, utc_today, utc_date
from ledgerloom.operators.calendar import (
    forward_fill_month_ends,
    explode_days,
    lead_date,
    split_by_month,
    cumulative_daily_window,
)
from ledgerloom.operators.ranks import top_n_per_group, with_ranks
from ledgerloom.operators.running import WindowFrame, sum_of
from ledgerloom.periods import CALENDAR_START


def daily_top_holders(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the top addresses by closing balance for each day, breaking ties by lower address.

    A balance outside the top N of those with the same interval within a month cannot be in the
    top N on any day of that interval. Pruning these leaves only a few thousand candidates per
    month to explode into days.
    """
    end = end or utc_today()
    rank_order = [F.desc("balance"), F.asc("address")]
    funded_intervals = closing_balance_intervals(
        read_book(spark, data_dir, end), start, end
    ).filter("balance > 0")
    monthly_intervals = split_by_month(funded_intervals)
    candidates = top_n_per_group(
        monthly_intervals, ["first_date", "last_date"], rank_order, limit
    )
    daily_candidates = candidates.select(
        explode_days(F.col("first_date"), F.col("last_date")).alias("date"),
        "address",
        "balance",
    )
    ranked = top_n_per_group(daily_candidates, ["date"], rank_order, limit)
    return ranked.selectExpr(
        "date", "bigint(position) AS position", "address", "balance"
    )


def month_end_balances(book: DataFrame, start: date, end: date) -> DataFrame:
    """Return each non-null address's ``balance`` per month-end ``date`` since its first entry."""
    monthly_changes = (
        book.filter("address IS NOT NULL")
        .groupBy("address", reporting_month_end(start).alias("date"))
        .agg(sum_or_zero("value").alias("net"))
    )
    balances = monthly_changes.select(
        "address",
        "date",
        lead_date("address").alias("next_date"),
        F.sum("net").over(cumulative_daily_window("address")).alias("balance"),
    )
    return forward_fill_month_ends(balances, end)


def wealth_concentration(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date | None = None,
) -> DataFrame:
    """Compute concentration metrics over the positive balances at each month end.

    Returns the Gini coefficient, the share held by the top 1% and the minimum number of holders
    that own more than half. All metrics are exact. Holders with equal balances are processed as
    one group covering ranks ``below + 1`` to ``below + count``.
    """
    end = end or utc_today()
    holders = month_end_balances(read_book(spark, data_dir, end), start, end).filter(
        "balance > 0"
    )
    histogram = holders.groupBy("date", "balance").agg(
        F.count("*").alias("count"), F.sum("balance").alias("held")
    )
    ranked = with_ranks(
        histogram,
        ["date"],
        "balance",
        held_below=sum_of("held", WindowFrame.EARLIER),
        supply=sum_of("held", WindowFrame.ALL),
    )
    rank_groups = ranked.selectExpr(
        "*",
        f"cast(held AS {WIDE_INTEGER}) * (2 * below + count - group_size) AS spread",
        "(group_size + 99) div 100 - (group_size - below - count) AS top_places_left",
        "supply div 2 - (supply - held_below - held) AS short_of_half",
    )
    monthly_totals = rank_groups.groupBy("date").agg(
        F.expr("sum(count) AS holder_count"),
        F.expr("sum(held) AS total_balance"),
        F.expr("sum(spread) AS spread"),
        F.expr(
            "sum(balance * least(count, greatest(top_places_left, 0))) AS held_by_top"
        ),
        F.expr(
            "sum(least(count, short_of_half div balance + 1)) FILTER (WHERE short_of_half >= 0)"
        ).alias("holders_for_half"),
    )
    return monthly_totals.selectExpr(
        "date",
        "holder_count",
        "total_balance",
        "double(spread) / holder_count / total_balance AS gini",
        "held_by_top / total_balance AS top_percent_share",
        "holders_for_half",
    )


def dormant_balances(
    spark: SparkSession, data_dir: str, end: date | None = None
) -> DataFrame:
    """Aggregate positive balances as of ``end`` by full weeks since the holder's last spend.

    ``idle_weeks`` is null for holders that never spent or whose spends are all undated.
    """
    end = end or utc_today()
    book = read_book(spark, data_dir, end).filter("address IS NOT NULL")
    holders = book.groupBy("address").agg(
        F.sum("value").alias("balance"),
        F.max(F.when(F.expr("is_spendable AND value < 0"), utc_date())).alias(
            "last_spent"
        ),
    )
    idle_weeks = F.floor(F.datediff(F.lit(end), "last_spent") / 7)
    return (
        holders.filter("balance > 0")
        .groupBy(idle_weeks.alias("idle_weeks"))
        .agg(
            F.count("*").alias("holder_count"), F.sum("balance").alias("total_balance")
        )
    )
