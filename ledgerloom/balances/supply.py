"""Total supply and frozen balances per delegate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.balances.book import read_book
from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.functions.dates import utc_today, utc_date
from ledgerloom.functions.ledger import is_frozen_update
from ledgerloom.operators.calendar import daily_sums, cumulative_daily_window
from ledgerloom.operators.running import WindowFrame, window_by_level, sum_of
from ledgerloom.periods import CALENDAR_START
from ledgerloom.sources.tables import read_table

FROZEN_CATEGORIES = ("deposits", "fees", "rewards")


def daily_supply(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date | None = None,
) -> DataFrame:
    """Return the spendable, frozen and total supply and the net issuance for each day."""
    end = end or utc_today()
    entries = read_book(spark, data_dir, end).select(
        utc_date().alias("date"),
        F.col("value").alias("net_issuance"),
        F.expr("if(is_spendable, value, 0) AS net_spendable"),
    )
    daily_totals = daily_sums(entries, start, end).withColumns(
        {
            "spendable": F.sum("net_spendable").over(cumulative_daily_window()),
            "total_supply": F.sum("net_issuance").over(cumulative_daily_window()),
        }
    )
    return daily_totals.filter("date IS NOT NULL").selectExpr(
        "date",
        "spendable",
        "total_supply - spendable AS frozen",
        "total_supply",
        "net_issuance",
    )


def frozen_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delegate's frozen balance by category, its peak and the first level at the peak."""
    updates = read_table(spark, data_dir, "balance_updates").filter(is_frozen_update())
    level_totals = updates.groupBy("delegate", "level").agg(
        *(
            sum_or_zero("change", F.col("category") == name).alias(name)
            for name in FROZEN_CATEGORIES
        ),
        F.sum("change").alias("net"),
    )
    balances = window_by_level(spark, "delegate").add(
        level_totals, opening=sum_of("net", WindowFrame.EARLIER)
    )
    delegate_totals = balances.groupBy("delegate").agg(
        *(F.sum(name).alias(name) for name in FROZEN_CATEGORIES),
        F.sum("net").alias("total_frozen"),
        F.expr("max(struct(opening + net AS frozen, -level AS earliness)) AS peak"),
    )
    return delegate_totals.selectExpr(
        "delegate",
        *FROZEN_CATEGORIES,
        "total_frozen - deposits - fees - rewards AS other",
        "total_frozen",
        "peak.frozen AS peak_frozen",
        "-peak.earliness AS peak_level",
    )
