"""Holding periods of spent funds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.balances.book import read_book
from ledgerloom.functions.amounts import WIDE_INTEGER, credit, debit, sum_or_zero
from ledgerloom.functions.dates import utc_date
from ledgerloom.operators.calendar import cumulative_daily_window


def match_units_fifo(book: DataFrame) -> DataFrame:
    """Return FIFO-matched lots of ``units`` with their spend ``date`` and ``acquired`` date.

    Each address's daily net changes form two cumulative sums: units acquired and units spent. All
    units between two adjacent boundaries, taken from either sum, share both dates. This avoids
    joining spends to receipts and keeps at most one row per address and day.
    """
    min_date = book.agg(utc_date(F.min("timestamp"))).scalar()
    entries = book.filter("address IS NOT NULL").withColumn(
        "date", F.coalesce(utc_date(), min_date)
    )
    daily_changes = (
        entries.groupBy("address", "date")
        .agg(F.sum("value").alias("net"))
        .filter("net != 0")
    )
    is_inflow = F.col("net") > 0
    cumulative_window = cumulative_daily_window("address")
    cumulative_inflow = F.when(is_inflow, F.sum(credit("net")).over(cumulative_window))
    boundaries = daily_changes.withColumn(
        "reach",
        cumulative_inflow.otherwise(F.sum(debit("net")).over(cumulative_window)),
    )

    desc_window = Window.partitionBy("address").orderBy(F.desc("reach"), "date")
    running_desc_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lots = boundaries.select(
        (F.col("reach") - F.lead("reach", default=0).over(desc_window)).alias("units"),
        F.min(F.when(~is_inflow, F.col("date")))
        .over(running_desc_window)
        .alias("date"),
        F.min(F.when(is_inflow, F.col("date")))
        .over(running_desc_window)
        .alias("acquired"),
    )
    return lots.filter("units > 0 AND date IS NOT NULL")


def coin_days_destroyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units spent per day and how many days they had been held.

    Units that the address acquired only after the spend, or never, are reported as ``uncovered``
    and have no age. Undated entries are assigned to the earliest date in the book.
    """
    age_days = F.datediff("date", "acquired")
    daily_totals = (
        match_units_fifo(read_book(spark, data_dir))
        .groupBy("date")
        .agg(
            F.sum("units").alias("spent"),
            sum_or_zero("units", age_days >= 0).alias("covered"),
            sum_or_zero(
                F.col("units").cast(WIDE_INTEGER) * age_days, age_days >= 0
            ).alias("held"),
        )
    )
    return daily_totals.selectExpr(
        "date",
        "spent",
        "spent - covered AS uncovered",
        "double(held) AS unit_days",
        "try_divide(double(held), covered) AS mean_age",
    )
