"""The double-entry book: one signed entry per applied balance change.

Entries are pre-aggregated by address and day before any window function runs, so a window
partition holds at most one row per day, even for high-volume addresses.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.functions.dates import utc_date
from ledgerloom.functions.ledger import (
    is_spendable,
    is_effective_update,
    balance_update_address,
)
from ledgerloom.operators.calendar import lead_date, cumulative_daily_window
from ledgerloom.operators.ranks import top_n
from ledgerloom.sources.tables import read_table, filter_through_day

BOOK_TABLES = ("balance_updates", "migrations")


def build_book_entries(balance_updates: DataFrame, migrations: DataFrame) -> DataFrame:
    """Union applied balance updates and migrations into signed book entries.

    The result has columns ``level``, ``timestamp``, ``address``, ``value`` and ``is_spendable``.
    """
    update_entries = balance_updates.filter(is_effective_update()).select(
        "level",
        "timestamp",
        balance_update_address().alias("address"),
        F.col("change").alias("value"),
        is_spendable().alias("is_spendable"),
    )
    migration_entries = migrations.selectExpr(
        "level",
        "timestamp",
        "address",
        "balance_change AS value",
        "true AS is_spendable",
    )
    return update_entries.unionByName(migration_entries)


def read_book(spark: SparkSession, data_dir: str, end: date | None = None) -> DataFrame:
    """Read the book from a data directory, excluding entries dated after ``end`` if given."""
    tables = [read_table(spark, data_dir, name) for name in BOOK_TABLES]
    return build_book_entries(*(filter_through_day(table, end) for table in tables))


def daily_net_changes(book: DataFrame) -> DataFrame:
    """Return ``balance_increment`` per address and ``date``; undated entries share a null date."""
    grouped = book.groupBy("address", utc_date().alias("date"))
    return grouped.agg(F.sum("value").alias("balance_increment"))


def running_balances(book: DataFrame) -> DataFrame:
    """Return each address's running ``balance`` and ``next_date`` per ``date`` with entries."""
    return daily_net_changes(book).select(
        "address",
        "date",
        F.sum("balance_increment")
        .over(cumulative_daily_window("address"))
        .alias("balance"),
        lead_date("address").alias("next_date"),
    )


def closing_balance_intervals(book: DataFrame, start: date, end: date) -> DataFrame:
    """Return each address's closing ``balance`` as intervals from ``first_date`` to ``last_date``.

    Intervals lie within ``start`` to ``end``. Earlier and undated entries are assigned to
    ``start``. Null addresses are excluded.
    """
    daily_changes = (
        filter_through_day(book, end)
        .filter("address IS NOT NULL")
        .groupBy("address", F.greatest(utc_date(), F.lit(start)).alias("date"))
        .agg(sum_or_zero("value").alias("net"))
    )
    return daily_changes.select(
        "address",
        F.sum("net").over(cumulative_daily_window("address")).alias("balance"),
        F.col("date").alias("first_date"),
        F.coalesce(F.date_sub(lead_date("address"), 1), F.lit(end)).alias("last_date"),
    ).filter("first_date <= last_date")


def double_entry_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applied balance updates and migrations as a single table of signed entries."""
    return read_book(spark, data_dir).select("timestamp", "address", "value")


def daily_balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change per address and UTC day with entries.

    Undated entries are grouped under a null date.
    """
    return daily_net_changes(read_book(spark, data_dir))


def largest_balances(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the top addresses by balance over the full history, breaking ties by lower address."""
    balances = (
        read_book(spark, data_dir)
        .groupBy("address")
        .agg(F.sum("value").alias("balance"))
    )
    return top_n(
        balances, [F.desc_nulls_last("balance"), F.asc_nulls_last("address")], limit
    )
