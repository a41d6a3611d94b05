"""Tests for streaming jobs: late data, duplicates, and crashes between batch write and commit."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.schemas import LANDED_SCHEMAS
from ledgerloom.sinks.merged_table import MergedTable
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import accounts, landing, operations
from tests.support.compare import collect_sorted, values
from tests.support.rows import (
    ARROW_SCHEMAS,
    at,
    block,
    day,
    delegation,
    landed,
    line,
    migration,
    transfer,
    update,
    write_table,
)


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        schema = from_arrow_schema(ARROW_SCHEMAS[table])
        self.stream = spark.readStream.schema(schema).parquet(str(self.folder))

    def deliver(self, *rows):
        staging_path = self.folder / "_draft"
        write_table(staging_path, self.table, rows)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: FileStreamSource(spark, tmp_path, table)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def crash_after(monkeypatch):
    """Run a query with a failure injected right after the given function, then restart it."""

    def crash_and_restart(target, func_name, start_query):
        original = getattr(target, func_name)

        def call_then_fail(*args, **kwargs):
            if original(*args, **kwargs) is not False:
                raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(target, func_name, call_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


def test_balances_apply_migrations_and_replayed_batch_exactly_once(
    spark, ledger, inbox, folder, crash_after
):
    updates = inbox("balance_updates")
    migrations = read_table(
        spark, ledger(migrations=[migration("a", 100)]), "migrations"
    )

    def start_query():
        return accounts.follow_balances(updates.stream, migrations, folder)

    updates.deliver(update("a", 1, level=9))
    start_query().awaitTermination()
    assert values(accounts.open_balances_table(spark, folder).read()) == [
        ("a", 101, 1, 9)
    ]
    updates.deliver(update("a", 10, level=2), update(None, 5))
    crash_after(MergedTable, "merge", start_query)
    assert collect_sorted(accounts.open_balances_table(spark, folder).read()) == [
        (None, 5, 1, 0),
        ("a", 111, 2, 9),
    ]


def test_late_delegation_does_not_overwrite_newer_withdrawal(spark, inbox, folder):
    delegations = inbox("delegation_operations")
    query = accounts.follow_delegates(
        delegations.stream, folder, every="50 milliseconds"
    )
    steps = [
        ("x", 1, ["x"]),
        ("y", 2, ["y"]),
        (None, 5, []),
        ("z", 4, []),
        ("x", 6, ["x"]),
    ]
    try:
        for delegate, level, expected in steps:
            delegations.deliver(delegation("a", delegate, level))
            query.processAllAvailable()
            current_df = accounts.read_current_delegates(spark, folder)
            assert [row.delegate for row in current_df.collect()] == expected
            live_folder = accounts.open_delegations_table(
                spark, folder
            ).stored.live_folder
            parquet_df = spark.read.parquet(f"{live_folder}/standing=active")
            assert [row.delegate for row in parquet_df.collect()] == expected
    finally:
        query.stop()


def test_late_transaction_merges_two_sessions(spark, inbox, folder):
    transactions = inbox("transaction_operations")

    def ingest_and_get_session_sizes(*times):
        transactions.deliver(
            *(transfer("a", "b", 1, f"07-01 {time}") for time in times)
        )
        accounts.follow_sessions(transactions.stream, folder).awaitTermination()
        return [
            row[3]
            for row in collect_sorted(
                accounts.open_sessions_table(spark, folder).read()
            )
        ]

    assert ingest_and_get_session_sizes("10:10:00", "11:10:00", "11:40:00.000001") == [
        1,
        1,
        1,
    ]
    assert ingest_and_get_session_sizes("10:40:00") == [3, 1]


def test_late_transaction_updates_hourly_volume_exactly_once(
    spark, inbox, folder, crash_after
):
    transactions = inbox("transaction_operations")
    transactions.deliver(transfer("a", "b", 5, "07-01"), transfer("a", "b", 1, "10-01"))
    operations.follow_volume(transactions.stream, folder).awaitTermination()
    transactions.deliver(transfer("a", "b", -2, "07-01 00:59:59.999999"))
    crash_after(
        MergedTable,
        "merge",
        lambda: operations.follow_volume(transactions.stream, folder),
    )
    hourly_df = operations.open_volume_table(spark, folder).read()
    assert collect_sorted(hourly_df, "hour_start", "transaction_count", "volume") == [
        (at("07-01"), 2, 3),
        (at("10-01"), 1, 1),
    ]


def test_feed_deduplicates_across_crash_and_keeps_late_records(
    spark, inbox, folder, crash_after
):
    transactions = inbox("transaction_operations")
    operations_df = transactions.stream.withColumn(
        "operation_kind", F.lit("transaction")
    )
    old_transfer = transfer("a", "b")
    transactions.deliver(old_transfer, transfer("a", "b", 1, "10-01"))
    operations.follow_operations(operations_df, folder).awaitTermination()
    transactions.deliver(old_transfer, old_transfer | {"internal_operation_index": 0})
    crash_after(
        operations,
        "append_unseen",
        lambda: operations.follow_operations(operations_df, folder),
    )
    assert collect_sorted(
        operations.read_feed(spark, folder), "block_date", "internal_operation_index"
    ) == [
        (day("07-01"), None),
        (day("07-01"), 0),
        (day("10-01"), None),
    ]


def test_block_becomes_complete_regardless_of_arrival_order(
    spark, inbox, folder, crash_after
):
    blocks = inbox("blocks")
    transactions = inbox("transaction_operations")
    operations_df = transactions.stream.withColumn(
        "operation_kind", F.lit("transaction")
    )
    original_conf = spark.conf.getAll

    def start_query():
        return operations.follow_completeness(blocks.stream, operations_df, folder)

    transactions.deliver(transfer("a", "b"))
    start_query().awaitTermination()
    assert values(operations.open_completeness_table(spark, folder).read()) == [
        ("B0", None, 1, "no_block")
    ]
    blocks.deliver(*[block(0, number_of_operations=2)] * 2)
    transactions.deliver(transfer("a", "b"), transfer("a", "b", content_index=1))
    crash_after(MergedTable, "merge", start_query)
    transactions.deliver(transfer("a", "b", content_index=1))
    start_query().awaitTermination()
    assert values(operations.open_completeness_table(spark, folder).read()) == [
        ("B0", 2, 2, "complete")
    ]
    assert spark.conf.getAll == original_conf


def test_lines_are_routed_to_table_or_quarantine_exactly_once(
    spark, inbox, folder, crash_after
):
    lines = inbox("landed_lines")
    # The truncated line is synthetic test data.
    raw_lines = [line(block(7)), line(block(7)), '{"level": ', ""]
    lines.deliver(
        *landed(
            *(("blocks", "07-02", text) for text in raw_lines),
            ("blocks_meta", "07-02", "7,7"),
        )
    )
    crash_after(
        landing, "route_lines", lambda: landing.follow_landing(lines.stream, folder)
    )

    assert values(landing.read_load_counts(spark, folder)) == [
        ("blocks", day("07-02"), 2, 1, 7)
    ]
    warehouse = Warehouse.at(spark, f"{folder}/tables")
    assert warehouse.stored("blocks").partitions() == {"block_date=2018-07-01"}
    blocks_df = warehouse.table("blocks").drop("folder_date", "block_date")
    assert blocks_df.schema.simpleString() == LANDED_SCHEMAS["blocks"].simpleString()
    quarantine_df = warehouse.table("blocks_quarantine")
    assert values(quarantine_df, "line", "reason") == [('{"level": ', "malformed")]
