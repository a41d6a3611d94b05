"""Tests for catalog tables, views and table maintenance jobs."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ledgerloom.balances import largest_balances
from ledgerloom.consensus import top_block_bakers
from ledgerloom.errors import LedgerError
from ledgerloom.plans.compaction import compact, get_daily_file_stats
from ledgerloom.plans.publish import publish
from ledgerloom.plans.upkeep import deduplicate, reload_updates
from ledgerloom.settings import overridden
from ledgerloom.sinks.warehouse import TableNotEmptyError, Warehouse, rebalance_by_day
from ledgerloom.sources.tables import (
    read_table,
    read_transactions,
    read_with_operation_tables,
)
from ledgerloom.stored_table import StoredTable
from tests.support.compare import collect_sorted, get_file_mtimes, values
from tests.support.rows import block, day, origination, transfer, update


@pytest.fixture
def updates(spark, ledger):
    def make_updates_df(*timestamps):
        rows = [update("a", 1, ts) for ts in timestamps]
        return read_table(spark, ledger(balance_updates=rows), "balance_updates")

    return make_updates_df


def list_day_partitions(warehouse, table_name):
    folder = Path(warehouse.stored(table_name).live_folder.removeprefix("file:"))
    return sorted(path.name[-5:] for path in folder.glob("block_date=*"))


def test_full_overwrite_removes_old_partitions_and_rows(warehouse, updates):
    reload_updates(updates("06-01", "07-01", "07-01"), warehouse)
    summary = reload_updates(updates("07-01 23:59:59.999999", "07-02"), warehouse)
    assert collect_sorted(summary, "block_date", "row_count") == [
        (day("07-01"), 1),
        (day("07-02"), 1),
    ]
    assert len(warehouse.stored("balance_updates").partitions()) == 2
    assert list_day_partitions(warehouse, "balance_updates") == ["07-01", "07-02"]
    assert reload_updates(updates(), warehouse).isEmpty()
    assert list_day_partitions(warehouse, "balance_updates") == []


def test_failed_write_leaves_table_unchanged(warehouse, updates):
    warehouse.replace_by_day("updates", updates("07-01"))
    mtimes_before = get_file_mtimes(warehouse.location)
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.replace_by_day(
            "updates", updates("07-01").filter("raise_error('made-up failure') IS NULL")
        )
    assert get_file_mtimes(warehouse.location) == mtimes_before
    assert warehouse.table("updates").count() == 1


def test_schema_change_requires_full_overwrite(warehouse, updates):
    warehouse.replace_by_day("updates", updates("07-01", "07-02"))
    extra_column_df = warehouse.table("updates").selectExpr("*", "1 AS more")
    with pytest.raises(LedgerError, match="other columns"):
        warehouse.stored("updates").update(extra_column_df)
    warehouse.replace_by_day("updates", updates("07-02").select("timestamp"))
    assert warehouse.table("updates").columns == ["timestamp", "block_date"]
    assert warehouse.table("updates").count() == 1


def test_new_namespace_discovers_existing_tables(spark, warehouse, updates):
    warehouse.replace_by_day("updates", updates("07-01", "07-02"))
    warehouse.save_new("saved", spark.range(1))
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert reopened.table("updates").count() == 2
    with pytest.raises(TableNotEmptyError):
        reopened.save_new("saved", spark.range(5))
    reopened.replace_by_day("updates", updates("07-02"))
    assert list_day_partitions(reopened, "updates") == ["07-02"]


def test_namespace_is_bound_to_its_location(spark, tmp_path):
    location = str(tmp_path / "my tables")
    Warehouse(spark, "bound", location).replace("numbers", spark.range(2))
    assert (
        Warehouse(spark, "bound", f"file://{location}/").table("numbers").count() == 2
    )
    with pytest.raises(LedgerError, match="lies at"):
        Warehouse(spark, "bound", str(tmp_path / "elsewhere"))


def test_save_new_requires_missing_or_empty_table(spark, warehouse):
    assert not warehouse.exists("saved")
    warehouse.save_new("saved", spark.range(0))
    same_namespace = Warehouse(spark, warehouse.namespace, warehouse.location)
    assert same_namespace.exists("saved")
    same_namespace.save_new("saved", spark.range(2))
    with pytest.raises(TableNotEmptyError):
        warehouse.save_new("saved", spark.range(5))
    assert collect_sorted(warehouse.table("saved")) == [(0,), (1,)]


def test_operations_view_is_not_materialized_and_reflects_reload(
    spark, ledger, warehouse
):
    def reload_transactions(*rows):
        transactions = read_transactions(spark, ledger(transaction_operations=rows))
        warehouse.replace_by_day("transaction_operations", transactions)

    reload_transactions(transfer("a", "b", level=1))
    mtimes_before = get_file_mtimes(warehouse.location)
    for _ in range(2):
        assert warehouse.replace_operations_view(["transaction"]).count() == 1
    assert get_file_mtimes(warehouse.location).keys() - mtimes_before == {
        "_journal/0000000001.json"
    }
    reload_transactions(transfer("a", "b", level=2))
    assert values(warehouse.table("operations"), "level", "operation_kind") == [
        (2, "transaction")
    ]


def test_reports_run_after_in_place_deduplication(spark, ledger, warehouse, updates):
    warehouse.replace_by_day(
        "balance_updates", updates("07-01", "07-01", "07-01 12:00:00")
    )
    warehouse.replace("migrations", read_table(spark, ledger(), "migrations"))
    for expected in [(3, 2, 1), (2, 2, 0)]:
        counts = deduplicate(
            {"balance_updates": warehouse.table("balance_updates")}, warehouse
        )
        assert values(counts, "rows_before", "rows_after", "rows_removed") == [expected]
    assert values(largest_balances(spark, warehouse.location)) == [("a", 2)]


@pytest.mark.parametrize(
    "days",
    [["07-01"], [f"07-{n:02}" for n in range(1, 31)], [None, "07-01"]],
    ids=["one large day", "many small days", "undated rows"],
)
def test_deduplicate_limits_bytes_per_task(spark, ledger, warehouse, days):
    table_name = "origination_operations"
    task_bytes = 200_000
    rows = [
        origination("a", when=days[n % len(days)], level=n, script="x" * 2000)
        for n in range(1200)
    ]
    input_df = read_table(spark, ledger(**{table_name: rows + rows[:30]}), table_name)
    with overridden(spark, {"spark.ledgerloom.taskBytes": str(task_bytes)}):
        counts = deduplicate({table_name: input_df}, warehouse)
    assert values(counts, "rows_before") == [(1230 // len(days),)] * len(days)
    output_df = warehouse.stored(table_name).read()
    assert sorted(values(output_df, "level")) == [(n,) for n in range(1200)]
    sizes_df = output_df.selectExpr(
        "split(_metadata.file_name, '-')[1] AS task", "length(script)"
    )
    assert (
        max(size for _, size in values(sizes_df.groupBy("task").sum()))
        < 1.25 * task_bytes
    )


def test_publish_exposes_only_verified_versions(spark, ledger, warehouse):
    blocks = [
        block(0, "07-01", number_of_operations=1),
        block(2, "07-02"),
        block(1, "07-03"),
    ]
    data = ledger(blocks=blocks, transaction_operations=[transfer("a", "b")])
    tables = read_with_operation_tables(spark, data, "blocks")

    assert len(publish(tables, day("06-30"), warehouse).failures) == 3
    assert not warehouse.exists("blocks")
    assert not publish(tables, day("07-01"), warehouse).failures
    rejected_version = publish(tables, day("07-02"), warehouse)
    assert list(rejected_version.failures) == ["blocks_count"]
    assert read_table(spark, rejected_version.folder, "blocks").count() == 2
    assert warehouse.table("blocks").count() == 1
    assert not publish(tables, day("07-03"), warehouse).failures
    assert (
        warehouse.table("blocks").count(),
        warehouse.table("operations").count(),
    ) == (3, 1)

    reopened = Warehouse.at(spark.newSession(), warehouse.location)
    assert values(reopened.sql("SELECT count(*) FROM operations")) == [(1,)]
    assert all("/block_date=" in file for file in reopened.table("blocks").inputFiles())
    assert values(top_block_bakers(spark, warehouse.location)) == [(None, 3)]


def test_publish_rotates_versions_through_bounded_set_of_folders(
    spark, ledger, warehouse
):
    data = ledger(blocks=[block(level, f"07-0{level + 1}") for level in range(3)])
    tables = {
        name: read_table(spark, data, name) for name in ("blocks", "ballot_operations")
    }
    folders = []
    for count in (1, 2, 3):
        folders.append(publish(tables, day(f"07-0{count}"), warehouse, keep=1).folder)
        assert warehouse.table("blocks").count() == count
    assert folders[0] == folders[2] != folders[1]


def test_failed_overwrite_leaves_unpartitioned_table_unchanged_for_all_readers(
    spark, warehouse
):
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made up')) AS level"
    )
    with pytest.raises(PySparkException, match="made up"):
        warehouse.replace("migrations", failing_df)
    assert not warehouse.exists("migrations")
    warehouse.replace("migrations", spark.range(2).toDF("level"))
    with pytest.raises(PySparkException, match="made up"):
        warehouse.replace("migrations", failing_df)
    assert collect_sorted(
        Warehouse.at(spark, warehouse.location).table("migrations")
    ) == [(0,), (1,)]
    assert collect_sorted(
        read_table(spark, warehouse.location, "migrations"), "level"
    ) == [(0,), (1,)]


def test_interrupted_compaction_recovers_without_changing_rows(
    warehouse, updates, monkeypatch
):
    warehouse.replace_by_day("updates", updates("07-01", "07-02"))
    table = warehouse.stored("updates")
    table.append(rebalance_by_day(updates("07-02", "07-03")))
    expected_rows = collect_sorted(table.read())
    mtimes_before = get_file_mtimes(table.live_folder)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_copy_partitions", lambda *_: 1 / 0)
        compact(table)
    assert collect_sorted(warehouse.table("updates")) == expected_rows
    # Worst case: a crash after deleting a partition's old files but before copying in the new ones.
    for file in Path(table.live_folder.removeprefix("file:")).glob("*07-02/*"):
        file.unlink()

    assert compact(warehouse.stored("updates")) == []
    mtimes_after = get_file_mtimes(table.live_folder)
    assert collect_sorted(warehouse.table("updates")) == expected_rows
    assert (
        len(mtimes_before),
        len(mtimes_after),
        len(mtimes_before.items() & mtimes_after.items()),
    ) == (4, 3, 2)


def test_large_partition_is_compacted_to_near_target_file_size(spark, warehouse):
    columns = (
        "id AS level",
        "sha2(string(id), 256) AS hash",
        "DATE '2018-07-01' AS block_date",
    )
    table = warehouse.stored("hashes")
    target_bytes = 200_000
    table.replace(
        spark.range(20_000, numPartitions=40).selectExpr(*columns), ["block_date"]
    )
    assert compact(table, target_bytes) == [day("07-01")]
    file_stats = get_daily_file_stats(table, target_bytes).first()
    assert file_stats.small == 0 and file_stats.largest <= 2 * target_bytes
    assert table.read().distinct().count() == table.read().count() == 20_000
