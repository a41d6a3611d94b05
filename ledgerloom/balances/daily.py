"""Daily balance queries.

Balances are represented as validity intervals. Only ``daily_balances``, whose output requires that
grain, explodes the intervals to one row per address and day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.balances.book import (
    closing_balance_intervals,
    read_book,
    running_balances,
)
from ledgerloom.functions.amounts import WIDE_INTEGER, coalesce_zero
from ledgerloom.functions.dates import utc_today
from ledgerloom.operators.calendar import (
    count_active_intervals,
    daily_sums,
    explode_days,
    split_by_month,
    cumulative_daily_window,
)
from ledgerloom.periods import CALENDAR_START, FIRST_FULL_MONTH


def intervals(book: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return running balances valid from ``date`` (inclusive) to ``next_date`` (exclusive).

    Each address's last interval ends at ``as_of``, which defaults to today.
    """
    default_end = F.lit(as_of or utc_today())
    return running_balances(book).withColumn(
        "next_date", F.coalesce("next_date", default_end)
    )


def _clip_intervals(book: DataFrame, start: date, as_of: date) -> DataFrame:
    """Return dated balance intervals with inclusive bounds, clipped to ``[start, as_of]``."""
    dated_intervals = intervals(book, as_of).filter("date IS NOT NULL")
    return dated_intervals.select(
        "address",
        "balance",
        F.greatest("date", F.lit(start)).alias("first_date"),
        F.least(F.date_sub("next_date", 1), F.lit(as_of)).alias("last_date"),
    ).filter("first_date <= last_date")


def count_funded_addresses(
    book: DataFrame, start: date = CALENDAR_START, as_of: date | None = None
) -> DataFrame:
    """Count positive-balance addresses per day up to ``as_of`` (default today), newest first."""
    as_of = as_of or utc_today()
    funded_intervals = _clip_intervals(book, start, as_of).filter("balance > 0")
    counts = count_active_intervals(funded_intervals, start, as_of, "address_count")
    return counts.filter("address_count > 0").orderBy(F.desc("date"))


def balance_intervals(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each address's running balances with their validity intervals."""
    return intervals(read_book(spark, data_dir), as_of)


def funded_accounts(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date | None = None,
) -> DataFrame:
    """Count the addresses with a positive balance on each day, newest first.

    ``as_of`` is treated as an incomplete day: its count only includes addresses with later entries.
    """
    return count_funded_addresses(read_book(spark, data_dir), start, as_of)


def daily_balances(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date | None = None,
) -> DataFrame:
    """Return each address's daily balance since its first entry, forward-filling inactive days."""
    as_of = as_of or utc_today()
    clipped_intervals = _clip_intervals(read_book(spark, data_dir), start, as_of)
    dates = explode_days(F.col("first_date"), F.col("last_date"))
    return clipped_intervals.select("address", dates.alias("date"), "balance")


def average_daily_balances(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_FULL_MONTH,
    end: date | None = None,
) -> DataFrame:
    """Return each address's average, minimum and maximum closing balance per month.

    Days of the month before the address's first entry are treated as having a balance of 0.
    """
    end = end or utc_today()
    monthly_intervals = split_by_month(
        closing_balance_intervals(read_book(spark, data_dir, end), start, end)
    )
    interval_days = F.datediff("last_date", "first_date") + 1
    monthly_stats = monthly_intervals.groupBy("address", "month").agg(
        F.sum(F.col("balance").cast(WIDE_INTEGER) * interval_days).alias(
            "balance_days"
        ),
        F.sum(interval_days).alias("known_days"),
        F.min("balance").alias("lowest"),
        F.max("balance").alias("highest"),
    )
    period_start = F.greatest("month", F.lit(start))
    period_end = F.least(F.last_day("month"), F.lit(end))
    period_days = F.datediff(period_end, period_start) + 1
    opening_zero = F.when(F.col("known_days") < period_days, 0)
    return monthly_stats.select(
        "address",
        "month",
        (F.col("balance_days").cast("double") / period_days).alias("average_balance"),
        F.least("lowest", opening_zero).alias("min_balance"),
        F.greatest("highest", opening_zero).alias("max_balance"),
    )


def funded_account_turnover(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date | None = None,
) -> DataFrame:
    """Count addresses first funded, funded again and emptied per day, along with the total funded."""
    end = end or utc_today()
    book = read_book(spark, data_dir, end).filter("address IS NOT NULL")
    address_window = Window.partitionBy("address").orderBy("date")
    preceding_window = address_window.rowsBetween(Window.unboundedPreceding, -1)
    states = running_balances(book).withColumn("funded", coalesce_zero("balance") > 0)
    transitions = states.select(
        "date",
        "funded",
        F.lag("funded", default=False).over(address_window).alias("was_funded"),
        (F.count_if("funded").over(preceding_window) > 0).alias("ever_funded"),
    ).filter("funded != was_funded")
    events = transitions.selectExpr(
        "date",
        "int(funded AND NOT ever_funded) AS first_funded",
        "int(funded AND ever_funded) AS funded_again",
        "int(NOT funded) AS emptied",
    )
    net_change = F.expr("first_funded + funded_again - emptied")
    daily_counts = daily_sums(events, start, end)
    return daily_counts.withColumn(
        "funded_count", F.sum(net_change).over(cumulative_daily_window())
    ).filter("date IS NOT NULL")


def overdrawn_spells(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date | None = None,
) -> DataFrame:
    """Find periods of consecutive days on which an address had a negative closing balance.

    These indicate missing or duplicate entries.
    """
    end = end or utc_today()
    closing_intervals = closing_balance_intervals(
        read_book(spark, data_dir, end), start, end
    )
    # Gaps and islands: consecutive negative intervals share a running count of non-negative ones.
    address_window = Window.partitionBy("address").orderBy("first_date")
    with_island_id = closing_intervals.withColumn(
        "spell", F.count_if(F.col("balance") >= 0).over(address_window)
    )
    return (
        with_island_id.filter("balance < 0")
        .groupBy("address", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min("balance").alias("lowest_balance"),
        )
        .drop("spell")
    )
