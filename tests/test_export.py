"""Test export, backfill and repair of the landing area."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.plans import export_balance_updates, export_blocks, export_operations
from ledgerloom.plans.export import EXPORTED_TABLES, backfill, export
from ledgerloom.plans.repair import repair
from ledgerloom.schemas import LANDED_SCHEMAS
from ledgerloom.sinks.landing import land_rows
from ledgerloom.sources.lines import decode_lines
from ledgerloom.sources.node import deduplicate_blocks
from ledgerloom.sources.tables import filter_date_range, read_table, read_transactions
from tests.support.compare import collect_sorted, get_file_mtimes, values
from tests.support.rows import at, day, land_file, node_block, transfer

PAYMENT = {
    "kind": "transaction",
    "source": "a",
    "amount": 5,
    "result": {"status": "applied"},
}
DAYS = [day("07-01"), day("07-02"), day("07-03")]


@pytest.fixture
def node(spark, ledger):
    return lambda *blocks: read_table(spark, ledger(node_blocks=blocks), "node_blocks")


def read_landed_text(landing, table, partition_date):
    files = list(Path(landing.folder(table, day(partition_date))).glob("[!_.]*"))
    assert files
    return "".join(file.read_text() for file in files)


def test_indexes_count_null_elements_and_internal_operations_do_not_inherit_values(
    spark, ledger
):
    internal_operation = {
        "kind": "delegation",
        "result": {"status": "failed", "balance_updates": [{"change": 3}]},
    }
    contract_call = PAYMENT | {
        "fee": 9,
        "internal": [None, internal_operation],
        "balance_updates": [None, {"change": 2}],
    }
    operations = [None, [], [None, {"hash": "o", "contents": [None, contract_call]}]]
    raw_block = node_block(
        4, "07-01", operations=operations, metadata={"balance_updates": [{"change": 1}]}
    )
    data_dir = ledger(node_blocks=[raw_block, raw_block])

    totals = values(
        export_blocks(spark, data_dir),
        "number_of_operation_groups",
        "number_of_operations",
    )
    assert totals == [(3, 2)]
    index_columns = [
        "operation_group_index",
        "operation_index",
        "content_index",
        "internal_operation_index",
    ]
    assert collect_sorted(
        export_operations(spark, data_dir), *index_columns, "source", "fee", "status"
    ) == [
        (2, 1, 1, None, "a", 9, "applied"),
        (2, 1, 1, 1, None, None, "failed"),
    ]
    updates_df = export_balance_updates(spark, data_dir)
    assert collect_sorted(
        updates_df, "change", "type", *index_columns, "balance_update_index", "status"
    ) == [
        (1, "block", None, None, None, None, 0, None),
        (2, "operation_metadata", 2, 1, 1, None, 1, None),
        (3, "internal_operation_result", 2, 1, 1, 1, 0, "failed"),
    ]


def test_export_writes_every_table_and_date_with_declared_columns(node, landing):
    blocks_df = node(
        node_block(3, "07-01"), node_block(4, "07-01 23:59:59.999999", PAYMENT)
    )
    export(blocks_df, day("07-01"), day("07-02"), landing.root)

    assert read_landed_text(landing, "blocks_meta", "07-01") == "3,4\n"
    record = json.loads(read_landed_text(landing, "transaction_operations", "07-01"))
    assert list(record) == LANDED_SCHEMAS["transaction_operations"].names
    assert (record["timestamp"], record["status"]) == (
        "2018-07-01T23:59:59.999999Z",
        "applied",
    )
    assert read_landed_text(landing, "ballot_operations", "07-01") == ""
    assert all(
        path.endswith(".json") for path in get_file_mtimes(landing.folder("blocks"))
    )
    assert {read_landed_text(landing, table, "07-02") for table in EXPORTED_TABLES} == {
        ""
    }


def test_reexport_overwrites_only_target_partitions_even_with_no_rows(node, landing):
    initial_df = node(node_block(1, "07-01", PAYMENT), node_block(2, "07-02", PAYMENT))
    export(initial_df, day("07-01"), day("07-02"), landing.root)
    initial_mtimes = get_file_mtimes(landing.root)
    export(
        node(node_block(1, "07-01"), node_block(7, "07-02")),
        day("07-02"),
        day("07-02"),
        landing.root,
    )

    assert read_landed_text(landing, "blocks_meta", "07-02") == "7,7\n"
    assert read_landed_text(landing, "blocks", "07-02").count("\n") == 1
    assert read_landed_text(landing, "transaction_operations", "07-02") == ""
    unchanged_mtimes = {
        path: mtime for path, mtime in initial_mtimes.items() if "07-01" in path
    }
    assert unchanged_mtimes.items() <= get_file_mtimes(landing.root).items()


def test_backfill_rewrites_incomplete_partitions_and_skips_complete_ones(node, landing):
    blocks_df = node(node_block(1, "07-01"), node_block(2, "07-02"))
    assert backfill(blocks_df, DAYS[:1], landing) == DAYS[:1]
    initial_mtimes = get_file_mtimes(landing.root)
    land_file(landing, "blocks", "07-02", "left by a run that stopped")

    assert backfill(blocks_df, DAYS, landing) == DAYS[1:]
    assert json.loads(read_landed_text(landing, "blocks", "07-02"))["level"] == 2
    resumed_mtimes = get_file_mtimes(landing.root)
    assert initial_mtimes.items() <= resumed_mtimes.items()
    assert backfill(blocks_df, DAYS, landing) == []
    assert get_file_mtimes(landing.root) == resumed_mtimes


def test_failed_backfill_preserves_completed_batches(node, landing):
    blocks_df = node(node_block(1, "07-01"), node_block(2, "07-02"))
    failing_df = blocks_df.withColumn(
        "level", F.expr("if(level = 2, raise_error('made up'), level)")
    )
    with pytest.raises(PySparkException, match="made up"):
        backfill(failing_df, DAYS, landing, days_per_pass=1)
    assert backfill(blocks_df, DAYS, landing) == DAYS[1:]


def test_edge_case_values_round_trip_through_landing_after_retry(huge, ledger, landing):
    texts = [
        None,
        "",
        " ",
        "null",
        'a"\\b',
        "line\nbreak\r\n",
        "\x00\u2028é\U0001f600",
        "x" * 60_000,
    ]
    rows = [
        transfer("a", "b", 2**63 - 1, "08-15 23:59:59.999999", parameters=text)
        for text in texts
    ]
    rows += [transfer("a", "b", -(2**63), "08-16")] * 2
    table = "transaction_operations"
    transactions_df = read_transactions(huge, ledger(transaction_operations=rows))
    land_rows(landing, table, transactions_df)
    land_rows(
        landing, table, filter_date_range(transactions_df, day("08-15"), day("08-15"))
    )
    result = decode_lines(landing.lines(table), LANDED_SCHEMAS[table], "block_date")
    retried_values = (day("08-15"), at("08-15 23:59:59.999999"), 2**63 - 1)
    assert collect_sorted(
        result, "block_date", "timestamp", "amount", "parameters"
    ) == [
        *((*retried_values, text) for text in [None, *sorted(texts[1:])]),
        *[(day("08-16"), at("08-16"), -(2**63), None)] * 2,
    ]


def test_repair_rewrites_corrupt_partitions_and_ignores_formatting(node, landing):
    table = "transaction_operations"
    days = [*DAYS, day("07-04")]
    blocks_df = node(*(node_block(n, f"07-0{n}", PAYMENT, PAYMENT) for n in (1, 2, 3)))
    export(blocks_df, DAYS[0], DAYS[-1], landing.root)

    def rewrite_partition(partition_date, transform):
        (file,) = Path(landing.folder(table, day(partition_date))).glob("[!_.]*")
        file.write_text(
            "\n".join(transform(*map(json.loads, file.read_text().splitlines())))
        )

    # Synthetic changes: equivalent serialization, a modified and a truncated line, a duplicate.
    rewrite_partition(
        "07-01",
        lambda a, b: [json.dumps(b | {"amount": "5", "new": 1}), "", json.dumps(a)],
    )
    rewrite_partition(
        "07-02", lambda a, b: [json.dumps(a), json.dumps(b | {"source": "A"}), "{"]
    )
    rewrite_partition("07-03", lambda a, b: map(json.dumps, [a, b, b]))
    unchanged_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(landing.root).items()
        if "07-01" in path
    }

    report_df = repair(blocks_df, days, landing).filter(F.col("table_name") == table)
    assert collect_sorted(report_df.drop("table_name")) == [
        (days[0], 0, 0, False, 2),
        (days[1], 1, 2, True, 2),
        (days[2], 0, 1, True, 2),
        (days[3], 0, 0, True, 0),
    ]
    repaired_mtimes = get_file_mtimes(landing.root)
    assert unchanged_mtimes.items() <= repaired_mtimes.items()
    assert repair(blocks_df, days, landing).filter("day_repaired").isEmpty()
    assert get_file_mtimes(landing.root) == repaired_mtimes


def test_repair_scans_valid_partition_once_and_parses_mismatched_partition_once(
    spark, node, landing, monkeypatch
):
    table, days = "transaction_operations", DAYS[:2]
    blocks_df = node(
        node_block(1, "07-01", *[PAYMENT] * 10), node_block(2, "07-02", PAYMENT)
    )
    export(blocks_df, days[0], days[-1], landing.root)
    # The truncated line is synthetic test data.
    land_file(landing, table, "07-02", "{")
    lines_read = spark.sparkContext.accumulator(0)
    original_read_lines = landing.lines

    @F.udf("boolean")
    def count_line(line):
        lines_read.add(1)
        return True

    def read_and_count_lines(name, folders=None):
        lines_df = original_read_lines(name, folders)
        return lines_df.filter(count_line("line")) if name == table else lines_df

    monkeypatch.setattr(landing, "lines", read_and_count_lines)
    report_df = repair(blocks_df, days, landing).filter(F.col("table_name") == table)
    assert collect_sorted(report_df, "surplus_count", "row_count") == [(0, 10), (1, 1)]
    compared_count = 12
    parsed_count = 2
    reread_count = 1
    assert lines_read.value == compared_count + parsed_count + reread_count


def test_repair_row_count_excludes_blank_and_removed_lines(node, landing):
    table, days = "transaction_operations", DAYS[:2]
    blocks_df = node(*[node_block(1, "07-01", PAYMENT)] * 2, node_block(2, "07-02"))
    export(blocks_df, days[0], days[-1], landing.root)
    # The blank and malformed lines are synthetic test data.
    land_file(landing, table, "07-01", "", "  ")
    land_file(landing, table, "07-02", "null", "{}", "{}", "")

    report_df = repair(blocks_df, days, landing).filter(F.col("table_name") == table)
    assert collect_sorted(report_df.drop("table_name")) == [
        (days[0], 0, 0, False, 1),
        (days[1], 0, 3, True, 0),
    ]
    assert repair(blocks_df, [], landing).isEmpty()


def test_deduplicate_blocks_keeps_first_per_hash_and_all_null_hashes(node):
    hashes = ["a", None, "a", "", None, "", "a", "b"]
    blocks_df = node(
        *(
            node_block(n, "07-01", block_hash=block_hash)
            for n, block_hash in enumerate(hashes)
        )
    )
    assert collect_sorted(deduplicate_blocks(blocks_df), "level") == [
        (0,),
        (1,),
        (3,),
        (4,),
        (7,),
    ]
    assert deduplicate_blocks(node()).isEmpty()
