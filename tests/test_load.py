"""Tests for daily, lenient, incremental and seed loads. Invalid lines and pages are synthetic."""

import gzip
import json
from datetime import timedelta
from pathlib import Path

import pytest

from ledgerloom.errors import LedgerError
from ledgerloom.plans import outcomes, strict_load_balance_updates
from ledgerloom.plans.incremental import load_folders, load_incremental
from ledgerloom.plans.load import load_day, load_leniently, load_fail_fast, rebuild
from ledgerloom.plans.outcomes import TaskState
from ledgerloom.plans.seed import BadPageError, seed
from ledgerloom.plans.upgrade import add_columns, backfill_columns
from ledgerloom.schemas import LANDED_SCHEMAS, LANDED_TABLES, parse_schema
from ledgerloom.sources.landing import read_landed_lines
from ledgerloom.sources.lines import BadLineError
from ledgerloom.sources.migrations import parse_pages
from ledgerloom.sources.tables import read_table
from tests.support.compare import collect_sorted, get_file_mtimes, values
from tests.support.rows import (
    block,
    day,
    land_file,
    landed,
    line,
    node_block,
    transfer,
    update,
)


def land_day(landing, folder, without=(), **tables):
    for table in set(LANDED_TABLES) - set(without):
        land_file(landing, table, folder, *map(line, tables.get(table, [])))


def get_unfinished_tasks(report):
    return {
        task: outcome.state
        for task, outcome in report.tasks.items()
        if outcome.state != "done"
    }


def test_waiting_or_failed_table_keeps_rows_and_recovers_on_rerun(landing, warehouse):
    day1_tables = {
        "blocks": [block(0, number_of_operations=1)],
        "balance_updates": [update("a", 1)],
    }
    land_day(
        landing, "07-01", **day1_tables, transaction_operations=[transfer("a", "b")]
    )
    report = load_day(landing, warehouse, day("07-01"))
    assert report.succeeded and len(report.tasks) == 24
    assert report.tasks["operations"].row_count == 1
    reveals_df = warehouse.table("reveal_operations")
    schema_columns = LANDED_SCHEMAS["reveal_operations"].names
    assert reveals_df.columns == ["folder_date", *schema_columns, "block_date"]
    assert (
        reveals_df.schema["level"].metadata["comment"] == "Level of the enclosing block"
    )

    day2_tables = {"blocks": [block(1, "07-02", number_of_operations=1)]}
    invalid_batch = [update("a", 2, "07-02"), update("a", 2.5, "07-02")]
    land_day(
        landing,
        "07-02",
        ["transaction_operations"],
        **day2_tables,
        balance_updates=invalid_batch,
    )
    report = load_day(landing, warehouse, day("07-02"))
    assert not report.succeeded
    assert get_unfinished_tasks(report) == {
        "transaction_operations": TaskState.WAITING,
        "balance_updates": TaskState.FAILED,
        "operations": TaskState.SKIPPED,
        "operations_count": TaskState.SKIPPED,
    }
    assert values(warehouse.table("balance_updates"), "change") == [(1,)]
    assert warehouse.table("operations").count() == 1
    assert collect_sorted(warehouse.table("blocks"), "block_date") == [
        (day("07-01"),),
        (day("07-02"),),
    ]

    land_day(
        landing,
        "07-02",
        **day2_tables,
        transaction_operations=[transfer("a", "b", 1, "07-02")] * 2,
    )
    assert get_unfinished_tasks(load_day(landing, warehouse, day("07-02"))) == {
        "operations_count": TaskState.FAILED
    }
    assert warehouse.table("operations").count() == 3


def test_unreadable_file_fails_only_its_own_table(landing, warehouse):
    land_file(landing, "blocks", "07-01", line(block(0)))
    land_file(landing, "balance_updates", "07-01")
    # Simulate a corrupt gzip file.
    Path(landing.folder("balance_updates", day("07-01")), "more.json.gz").write_text(
        "no archive"
    )
    tasks = load_day(landing, warehouse, day("07-01")).tasks
    states = [
        tasks[name].state for name in ("balance_updates", "blocks", "blocks_count")
    ]
    assert states == [TaskState.FAILED, TaskState.DONE, TaskState.DONE]


def test_ready_tables_load_while_others_are_pending(landing, monkeypatch):
    monkeypatch.setattr(outcomes, "POLL_SECONDS", 0.05)
    land_day(landing, "07-01", without=["blocks"])
    timed_out_report = outcomes.load_on_arrival(
        landing, day("07-01"), timedelta(seconds=0.1), len
    )
    assert get_unfinished_tasks(timed_out_report) == {"blocks": TaskState.WAITING}

    def load(table):
        # All other files land only once the last table's load is under way.
        if table == LANDED_TABLES[-1]:
            land_day(landing, "07-02")
        return 0

    land_file(landing, LANDED_TABLES[-1], "07-02")
    assert outcomes.load_on_arrival(
        landing, day("07-02"), timedelta(seconds=30), load
    ).succeeded


def test_rebuild_fails_on_missing_required_value(spark, ledger, landing, warehouse):
    raw_block = node_block(
        0, "07-01", metadata={"balance_updates": [{"kind": "contract"}]}
    )
    with pytest.raises(BadLineError, match="balance_updates.*missing_required.*change"):
        rebuild(
            read_table(spark, ledger(node_blocks=[raw_block]), "node_blocks"),
            landing,
            warehouse,
        )


def test_strict_load_logs_invalid_line_and_returns_no_rows(spark, ledger, caplog):
    lines = landed(
        ("balance_updates", "07-01", line(update("a", 1))),
        ("balance_updates", "07-02", "{"),
    )
    result_df = strict_load_balance_updates(spark, ledger(landed_lines=lines))
    assert result_df.isEmpty()
    assert result_df.columns == [*LANDED_SCHEMAS["balance_updates"].names, "block_date"]
    assert "2018-07-02" in caplog.text and "malformed" in caplog.text


def test_lenient_load_quarantines_raw_invalid_lines_and_is_idempotent(
    spark, ledger, warehouse
):
    table = "transaction_operations"
    valid_line = line(transfer("a", "b"))
    bad_type_line = line(transfer("a", "b", "x"))
    rows = landed(
        *(
            (table, "07-01", text)
            for text in [valid_line, valid_line, bad_type_line, " { ", "", None]
        )
    )
    for _ in range(2):
        load_leniently(
            read_landed_lines(spark, ledger(landed_lines=rows)), table, warehouse
        )
    assert collect_sorted(warehouse.table(table), "line_id") == [(0,), (1,)]
    quarantine_df = warehouse.table(f"{table}_quarantine")
    assert collect_sorted(quarantine_df, "line_id", "line", "reason") == [
        (2, bad_type_line, "bad_type"),
        (3, " { ", "malformed"),
    ]


def test_reloading_folder_replaces_only_its_own_rows(landing, warehouse):
    table = "balance_updates"

    def land_and_load(folder, *updates):
        land_file(landing, table, folder, *map(line, updates))
        load_folders(
            landing.lines(table, [day(folder)]), table, [day(folder)], warehouse
        )
        return [
            (f"{d:%m-%d}", change)
            for d, change in collect_sorted(
                warehouse.table(table), "block_date", "change"
            )
        ]

    land_and_load("07-01", update("a", 1, "07-01"))
    with_late_row = land_and_load(
        "07-02", update("a", 2, "07-01"), update("a", 3, "07-02")
    )
    assert with_late_row == [("07-01", 1), ("07-01", 2), ("07-02", 3)]
    assert land_and_load("07-02", update("a", 4, "07-02")) == [
        ("07-01", 1),
        ("07-02", 4),
    ]
    first_partition = f"{warehouse.stored(table).live_folder}/block_date=2018-07-01"
    mtimes_before = get_file_mtimes(first_partition)
    assert land_and_load("07-02") == [("07-01", 1)]
    assert get_file_mtimes(first_partition) == mtimes_before


def test_late_arriving_rows_in_new_folder_do_not_rewrite_existing_files(
    landing, warehouse
):
    table = "balance_updates"
    null_contract_line = line(update(None, 1, "07-01"))

    def land_and_load(folder, *lines):
        land_file(landing, table, folder, *lines)
        load_folders(landing.lines(table), table, [day(folder)], warehouse)
        return collect_sorted(
            warehouse.table(table), "block_date", "contract", "change"
        )

    land_and_load("07-01", null_contract_line)
    mtimes_before = get_file_mtimes(live_folder := warehouse.stored(table).live_folder)
    late_batch = [
        null_contract_line,
        null_contract_line,
        "",
        "{",
        line(update("", 2, "07-02")),
    ]
    expected = [*[(day("07-01"), None, 1)] * 3, (day("07-02"), "", 2)]
    assert land_and_load("07-02", *late_batch) == land_and_load("07-03") == expected
    assert mtimes_before.items() <= get_file_mtimes(live_folder).items()
    assert land_and_load("07-02", *late_batch) == expected
    assert values(warehouse.table(f"{table}_quarantine"), "line") == [("{",)]


def test_loading_into_copied_table_preserves_schema_and_adds_no_duplicates(
    landing, warehouse
):
    table = "balance_updates"
    folders = ["07-01", "07-02", "07-03"]
    for change, folder in enumerate(folders):
        land_file(landing, table, folder, line(update("a", change, "07-01")))
    load_folders(landing.lines(table), table, [day("07-01"), day("07-02")], warehouse)
    warehouse.replace_by_day(table, warehouse.table(table).drop("category"))

    for folder in folders:
        load_folders(landing.lines(table), table, [day(folder)], warehouse)
    assert collect_sorted(warehouse.table(table), "change") == [(0,), (1,), (2,)]
    assert "category" not in warehouse.table(table).columns


def test_incremental_load_reads_only_new_folders_and_deduplicates(landing, warehouse):
    table = "balance_updates"
    existing_row = update("a", 1, "07-01")
    land_file(landing, table, "06-30", line(update("a", 9, "06-30")))
    land_file(landing, table, "07-01", line(existing_row))
    load_fail_fast(landing, table, warehouse)
    oldest_partition = f"{warehouse.stored(table).live_folder}/block_date=2018-06-30"
    oldest_mtimes = get_file_mtimes(oldest_partition)

    land_file(landing, table, "06-30", "never read again")
    land_file(
        landing,
        table,
        "07-02",
        line(existing_row),
        *[line(update("a", 2, "07-02"))] * 2,
        "{",
    )
    land_file(landing, table, "07-03", line(update("a", 3, "07-03")))
    land_file(landing, "blocks", "07-02", line(block(0, "07-02")))
    tasks = load_incremental(landing, warehouse, day("07-02")).tasks
    assert (tasks[table].row_count, tasks["ballot_operations"].row_count) == (3, 0)
    task_names = ("blocks_count", "ballot_operations", "operations_count")
    states = [tasks[name].state for name in task_names]
    assert states == [TaskState.DONE, TaskState.WAITING, TaskState.SKIPPED]
    assert values(warehouse.table(f"{table}_quarantine"), "line") == [("{",)]
    assert get_file_mtimes(oldest_partition) == oldest_mtimes

    mtimes_before = get_file_mtimes(warehouse.location)
    assert load_incremental(landing, warehouse, day("07-02")).tasks == tasks
    assert get_file_mtimes(warehouse.location) == mtimes_before


def test_added_column_is_loaded_and_backfill_rewrites_only_affected_partitions(
    landing, warehouse
):
    table = "balance_updates"

    def land_and_load(folder, *extras):
        rows = [
            update("a", change, folder) | extra for change, extra in enumerate(extras)
        ]
        land_file(landing, table, folder, *map(line, rows))
        load_folders(landing.lines(table), table, [day(folder)], warehouse)

    def collect_weights():
        return [
            row[2]
            for row in collect_sorted(
                warehouse.table(table), "block_date", "change", "weight"
            )
        ]

    land_and_load("07-01", {"Weight": 1}, {"weight": 1.5}, {"weight": None})
    land_and_load("07-02", {"weight": "7"}, {})
    weight_schema = parse_schema([{"name": "weight", "type": "INTEGER"}])
    assert [add_columns(table, weight_schema, warehouse) for _ in range(2)] == [
        ["weight"],
        [],
    ]
    land_and_load("07-03", {"weight": 8}, {"weight": "heavy"})
    assert collect_weights() == [None, None, None, None, None, 8, None]

    live_folder = warehouse.stored(table).live_folder
    unaffected_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(live_folder).items()
        if "07-02/" not in name
    }
    rewritten_dates = [
        backfill_columns(landing.lines(table), table, warehouse) for _ in range(2)
    ]
    assert rewritten_dates == [[day("07-02")], []]
    assert collect_weights() == [None, None, None, 7, None, 8, None]
    assert unaffected_mtimes.items() <= get_file_mtimes(live_folder).items()
    for column in ({"name": "weight"}, {"name": "reason", "mode": "REQUIRED"}):
        with pytest.raises(LedgerError, match=column["name"]):
            add_columns(table, parse_schema([column | {"type": "STRING"}]), warehouse)


@pytest.fixture
def pages(spark, ledger):
    def create_pages_df(*bodies):
        rows = [
            {"page_id": page_id, "body": body} for page_id, body in enumerate(bodies)
        ]
        return read_table(spark, ledger(migration_pages=rows), "migration_pages")

    return create_pages_df


def test_seed_stages_gzipped_json_lines_and_preserves_data_on_invalid_page(
    pages, warehouse, tmp_path
):
    body = '[{"account": {"address": "a"}, "balanceChange": 9007199254740993}, {"account": null}]'
    for _ in range(2):
        seed(pages(body, "[]"), str(tmp_path / "seed"), warehouse)
    with pytest.raises(BadPageError, match="page 1"):
        seed(pages(body, "{}"), str(tmp_path / "seed"), warehouse)

    stored_rows = collect_sorted(
        warehouse.table("migrations"), "address", "balance_change"
    )
    assert stored_rows == [(None, None), ("a", 9007199254740993)]
    text = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.json.gz")
    )
    assert [json.loads(record)["address"] for record in text.splitlines()] == [
        "a",
        None,
    ]


def test_parse_pages_accepts_only_arrays_of_valid_records(pages):
    valid = ["[]", " [\n{}\n] ", '[{"level": "7", "account": {}, "other": 1.5}]']
    invalid = ["", "null", "{}", "[1]", "[null]", "[[]]", "[{}", "[{}] x", "[{}],[{}]"]
    invalid += [
        '[{"level": 1.0}]',
        '[{"account": "a"}]',
        '[{"account": {"address": 1}}]',
    ]
    parsed = values(parse_pages(pages(*valid, *invalid)))
    assert [
        [*valid, *invalid][page_id] for page_id, records in parsed if records is None
    ] == invalid
