"""Streaming jobs that maintain per-address tables: balances, delegates and activity sessions.

The stored table is the only state. There is no watermark, so late data is never dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.functions.dates import to_microseconds, time_slot
from ledgerloom.functions.ledger import (
    delegate_setting,
    is_applied,
    is_signed,
    sets_delegate,
    is_effective_update,
    balance_update_address,
)
from ledgerloom.schemas import OPERATION_INDEXES
from ledgerloom.sinks.merged_table import MergedTable
from ledgerloom.streaming.runner import start_merge_stream

SESSION_GAP = timedelta(minutes=30)


def open_balances_table(spark: SparkSession, folder: str) -> MergedTable:
    """Open the table of each address's balance, update count and latest update level."""

    def aggregate_balances(df: DataFrame) -> DataFrame:
        return df.groupBy("address").agg(
            sum_or_zero("balance").alias("balance"),
            F.sum("update_count").alias("update_count"),
            F.max("last_level").alias("last_level"),
        )

    schema = "address string, balance bigint, update_count bigint, last_level bigint"
    return MergedTable(
        spark, f"{folder}/balances", schema, "address", aggregate_balances
    )


def follow_balances(
    updates: DataFrame, migrations: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Seed balances from the migrations exactly once, then apply a stream of balance updates."""
    table = open_balances_table(updates.sparkSession, folder)
    opening_balances = migrations.selectExpr(
        "address", "balance_change AS balance", "0L AS update_count"
    )
    table.merge("migrations", opening_balances)
    effective_updates = updates.filter(is_effective_update()).withColumn(
        "address", balance_update_address()
    )
    changes = effective_updates.selectExpr(
        "address", "change AS balance", "1L AS update_count", "level AS last_level"
    )
    return start_merge_stream(changes, table, folder, every)


def open_delegations_table(spark: SparkSession, folder: str) -> MergedTable:
    """Open the table of each address's latest delegation.

    The ``standing=active`` partition holds the current delegates. A withdrawal moves the address
    to ``standing=withdrawn`` as a tombstone, so older rows that arrive late cannot undo it.
    """

    def get_latest_delegations(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("source").agg(F.max(delegate_setting()).alias("latest"))
        standing_expr = "if(latest.delegate IS NULL, 'withdrawn', 'active') AS standing"
        return latest_df.selectExpr("source", "latest.*", standing_expr)

    indexes_ddl = ", ".join(f"{name} bigint" for name in OPERATION_INDEXES)
    schema = (
        f"source string, level bigint, {indexes_ddl}, delegate string, standing string"
    )
    return MergedTable(
        spark,
        f"{folder}/delegates",
        schema,
        "source",
        get_latest_delegations,
        ["standing"],
    )


def read_current_delegates(spark: SparkSession, folder: str) -> DataFrame:
    """Read each actively delegating address, its delegate and the level at which it was set."""
    active_df = (
        open_delegations_table(spark, folder).read().filter("standing = 'active'")
    )
    return active_df.selectExpr("source", "delegate", "level AS set_at_level")


def follow_delegates(
    delegations: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each address's latest delegate, by chain order rather than arrival order."""
    changes = delegations.filter(sets_delegate()).select(
        "source", "level", *OPERATION_INDEXES, "delegate"
    )
    return start_merge_stream(
        changes, open_delegations_table(delegations.sparkSession, folder), folder, every
    )


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each sender's partial sessions that overlap or are at most ``SESSION_GAP`` apart.

    Partial sessions that start in the same gap-sized time bucket always belong together, so they
    are pre-aggregated. The window then has at most one row per bucket, even for a hot sender.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("transaction_count").alias("transaction_count"),
        sum_or_zero("amount_sent").alias("amount_sent"),
    ]
    bucketed_df = pieces.groupBy("source", time_slot(SESSION_GAP, "session_start")).agg(
        *session_aggs
    )
    sender_window = Window.partitionBy("source").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.unix_micros("session_start") - F.unix_micros(
        max_previous_end
    ) > to_microseconds(SESSION_GAP)
    sessionized_df = bucketed_df.withColumn("opens", is_new_session).withColumn(
        "session", F.count_if("opens").over(sender_window)
    )
    return (
        sessionized_df.groupBy("source", "session").agg(*session_aggs).drop("session")
    )


def open_sessions_table(spark: SparkSession, folder: str) -> MergedTable:
    """Open the table of each sender's activity sessions, including those still in progress."""
    schema = (
        "source string, session_start timestamp, session_end timestamp,"
        " transaction_count bigint, amount_sent bigint"
    )
    return MergedTable(spark, f"{folder}/sessions", schema, "source", merge_sessions)


def follow_sessions(
    transactions: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize signed transactions; a late transaction may merge two existing sessions."""
    signed_df = transactions.filter(is_signed()).filter("source IS NOT NULL")
    partial_sessions = signed_df.withColumn(
        "amount_sent", F.when(is_applied(), F.col("amount"))
    ).selectExpr(
        "source",
        "timestamp AS session_start",
        "timestamp AS session_end",
        "1L AS transaction_count",
        "amount_sent",
    )
    return start_merge_stream(
        partial_sessions,
        open_sessions_table(transactions.sparkSession, folder),
        folder,
        every,
    )
