"""Maintain the current balances table by incrementally merging batches of complete days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.balances.book import BOOK_TABLES, build_book_entries, read_book
from ledgerloom.errors import LedgerError
from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.sinks.merged_table import MergedTable
from ledgerloom.sources.tables import filter_date_range, read_table

_UNDATED_BATCH = "undated"


def open_balances_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of each address's current balance, entry count and latest entry timestamp."""
    schema = (
        "address string, balance bigint, entry_count bigint, last_timestamp timestamp"
    )
    return MergedTable(spark, path, schema, "address", _combine_balances)


def _combine_balances(rows: DataFrame) -> DataFrame:
    return rows.groupBy("address").agg(
        sum_or_zero("balance").alias("balance"),
        F.sum("entry_count").alias("entry_count"),
        F.max("last_timestamp").alias("last_timestamp"),
    )


def merge_entries(balances: MergedTable, batch_id: str, entries_df: DataFrame) -> bool:
    """Merge a batch of book entries; return False if ``batch_id`` was already merged."""
    changes_df = entries_df.selectExpr(
        "address",
        "value AS balance",
        "1L AS entry_count",
        "timestamp AS last_timestamp",
    )
    return balances.merge(batch_id, changes_df)


def merge_undated(balances: MergedTable, data_dir: str) -> bool:
    """Merge entries with a null timestamp as a separate batch, since no date range covers them."""
    undated_df = read_book(balances.spark, data_dir).filter("timestamp IS NULL")
    return merge_entries(balances, _UNDATED_BATCH, undated_df)


def merge_days(balances: MergedTable, data_dir: str, start: date, end: date) -> bool:
    """Merge the entries from ``start`` to ``end``, inclusive, as one batch.

    A date range that was already merged is skipped. One that overlaps a different batch raises
    ``LedgerError`` to prevent double counting.
    """
    batch_id = f"{start}_{end}"
    for merged_batch_id in balances.batches - {batch_id, _UNDATED_BATCH}:
        merged_start, merged_end = map(date.fromisoformat, merged_batch_id.split("_"))
        if merged_start <= end and start <= merged_end:
            raise LedgerError(
                f"the days from {merged_start} to {merged_end} are already merged"
            )
    source_dfs = [read_table(balances.spark, data_dir, name) for name in BOOK_TABLES]
    return merge_entries(
        balances,
        batch_id,
        build_book_entries(*(filter_date_range(df, start, end) for df in source_dfs)),
    )
