"""Test the CLI end to end, from node blocks to a saved report."""

import pytest

from ledgerloom import activity, balances
from ledgerloom.catalog import QUERIES
from ledgerloom.cli import CommandError, main, parse_query_parameters
from ledgerloom.functions.dates import utc_today
from ledgerloom.plans.current_balances import open_balances_table
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.streaming.operations import read_feed
from tests.support.compare import collect_sorted, values
from tests.support.rows import (
    at,
    block,
    day,
    land_file,
    line,
    migration,
    node_block,
    transfer,
    update,
    write_table,
)


def test_daily_pipeline_end_to_end(spark, ledger, warehouse, tmp_path, capsys):
    reward = {"kind": "contract", "contract": "a", "change": 5}
    blocks = [
        node_block(0, "07-01", metadata={"balance_updates": [reward]}),
        node_block(2, "07-02"),
    ]
    (tmp_path / "page.json").write_text(
        '[\n{"account": {"address": "a"}, "balanceChange": 2}\n]'
    )
    node_args = f"--node-blocks {ledger(node_blocks=blocks)}/node_blocks.parquet"
    landing_args = f"--landing {tmp_path}/landing"
    data_args = f"--data {warehouse.location}"
    warehouse_args = (
        f"--warehouse {warehouse.location} --namespace {warehouse.namespace}"
    )
    output_args = f"--output {tmp_path}/reports"

    def run_cli(command):
        return main(command.split(), spark)

    assert (
        run_cli(
            f"export {node_args} {landing_args} --start 2018-07-01 --end 2018-07-01"
        )
        == 0
    )
    assert run_cli(f"backfill {node_args} {landing_args}") == 0
    assert "exported 1 days" in capsys.readouterr().out
    assert (
        run_cli(f"seed --pages {tmp_path}/page.json {landing_args} {warehouse_args}")
        == 0
    )
    assert run_cli(f"load {landing_args} {warehouse_args} --ds 2018-07-01") == 0
    assert (
        run_cli(
            f"load {landing_args} {warehouse_args} --ds 2018-07-03 --wait-minutes 0"
        )
        == 1
    )
    assert run_cli(f"verify {data_args} --ds 2018-07-01") == 0
    assert run_cli(f"verify {data_args} --ds 2018-07-02") == 1
    assert "blocks_count" in capsys.readouterr().err
    assert (
        run_cli(f"query largest_balances {data_args} --set limit=5 {output_args}") == 0
    )
    assert run_cli(f"query largest_balances {data_args} {output_args}") == 1
    assert values(spark.read.parquet(f"{tmp_path}/reports/largest_balances")) == [
        ("a", 7)
    ]


def test_merge_balances_is_idempotent_and_rejects_overlapping_ranges(
    spark, ledger, tmp_path
):
    updates = [
        update("a", 1, "07-01"),
        update("a", 10, "07-02"),
        update("a", 100, "07-03"),
    ]
    data_dir = ledger(balance_updates=updates, migrations=[migration("a", 1000, None)])
    command = f"merge-balances --data {data_dir} --state {tmp_path}"
    for start_day, end_day, exit_code in [(1, 2, 0), (1, 2, 0), (2, 3, 1), (3, 3, 0)]:
        date_args = f"--start 2018-07-0{start_day} --end 2018-07-0{end_day}"
        assert main(f"{command} {date_args}".split(), spark) == exit_code
    assert values(open_balances_table(spark, str(tmp_path)).read()) == [
        ("a", 1111, 4, at("07-03"))
    ]


def test_partial_loads_skip_malformed_lines(spark, landing, warehouse):
    # The truncated line is synthetic test data.
    land_file(landing, "blocks", "07-01", line(block(0)), "{")
    land_file(landing, "balance_updates", "07-01", line(update("a", 1)), "{")
    location_args = f"--landing {landing.root} --warehouse {warehouse.location}"
    for command in [
        "load-lenient --table blocks",
        "load-folders --table balance_updates --folders 2018-07-01",
        "manifest --start 2018-07-01",
    ]:
        assert (
            main(
                f"{command} {location_args} --namespace {warehouse.namespace}".split(),
                spark,
            )
            == 0
        )
    tables = ["blocks", "blocks_quarantine", "balance_updates", "landing_manifest"]
    assert [warehouse.table(table).count() for table in tables] == [1, 1, 1, 20]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_query_parameters_are_parsed_and_validated():
    parameters = parse_query_parameters(balances.funded_accounts, ["as_of=2018-07-01"])
    assert parameters == {"as_of": day("07-01")}
    with pytest.raises(CommandError, match="as_of"):
        parse_query_parameters(balances.funded_accounts, ["colour=red"])
    with pytest.raises(CommandError, match="start"):
        parse_query_parameters(balances.funded_accounts, ["start=soon"])


def test_follow_ingests_each_new_file_once(spark, tmp_path):
    table_dir = tmp_path / "data" / "transaction_operations"
    table_dir.mkdir(parents=True)
    for index, levels in enumerate([(1, 2), (2, 3)]):
        rows = [transfer("a", "b", level=level) for level in levels]
        write_table(table_dir / f"{index}.parquet", table_dir.name, rows)
        assert (
            main(
                f"follow feed --data {table_dir.parent} --state {tmp_path}/job".split(),
                spark,
            )
            == 0
        )
    assert collect_sorted(read_feed(spark, f"{tmp_path}/job"), "level") == [
        (1,),
        (2,),
        (3,),
    ]


def test_checks_default_to_today_and_reports_default_to_all_rows(spark, ledger, capsys):
    data_dir = ledger(
        blocks=[block(level, baker=f"baker{level}") for level in range(30)]
    )
    assert main(["query", "verify_load", "--data", data_dir], spark) == 0
    assert f"blocks_count\t{utc_today()}\t30\t30\ttrue" in capsys.readouterr().out
    for options, expected_line_count in [([], 31), (["--rows", "2"], 3)]:
        assert (
            main(["query", "top_block_bakers", "--data", data_dir, *options], spark)
            == 0
        )
        assert len(capsys.readouterr().out.splitlines()) == expected_line_count


def test_load_and_maintenance_commands_share_one_table(
    spark, landing, warehouse, capsys
):
    table = "transaction_operations"
    transfer_line = line(transfer("a", "b"))
    warehouse_args = (
        f"--warehouse {warehouse.location} --namespace {warehouse.namespace}"
    )

    def run_cli(command):
        capsys.readouterr()
        main(f"{command} {warehouse_args}".split(), spark)
        return capsys.readouterr().out

    land_file(landing, table, "07-01", transfer_line)
    load_output = run_cli(
        f"load --landing {landing.root} --ds 2018-07-01 --wait-minutes 0"
    )
    assert f"{table}\tdone\t1" in load_output
    land_file(
        landing, table, "07-02", transfer_line, line(transfer("a", "b", 2, "07-02"))
    )
    run_cli(
        f"load-folders --landing {landing.root} --table {table} --folders 2018-07-02"
    )
    dedup_output = run_cli(f"deduplicate --data {warehouse.location}").splitlines()[1:]
    assert dedup_output == [f"{table}\t2018-07-01\t2\t1\t1"]
    incremental_output = run_cli(
        f"load-new --landing {landing.root} --ds 2018-07-02 --wait-minutes 0"
    )
    assert f"{table}\tdone\t2" in incremental_output
    assert run_cli(f"compact --table {table}") == "rewrote 0 days\n"
    result = activity.biggest_transactions(spark, warehouse.location)
    assert (len(result.columns), values(result, "amount")) == (21, [(2,), (1,)])


def test_follow_streams_exported_files_into_date_partitions(spark, ledger, tmp_path):
    data_dir = ledger(node_blocks=[node_block(0, "07-01"), node_block(1, "07-02")])
    for ds in ("2018-07-01", "2018-07-02"):
        export_args = (
            f"--node-blocks {data_dir}/node_blocks.parquet --start {ds} --end {ds}"
        )
        assert (
            main(f"export {export_args} --landing {tmp_path}/files".split(), spark) == 0
        )
        follow_command = f"follow landing --data {tmp_path}/files --state {tmp_path}"
        assert main(follow_command.split(), spark) == 0
    blocks_table = Warehouse.at(spark, f"{tmp_path}/tables").stored("blocks")
    assert blocks_table.partitions() == {
        "block_date=2018-07-01",
        "block_date=2018-07-02",
    }
    assert collect_sorted(blocks_table.read(), "level") == [(0,), (1,)]


def test_ad_hoc_sql_prints_or_saves_results_without_overwriting(
    spark, warehouse, capsys
):
    warehouse.replace("numbers", spark.range(4))
    warehouse.switch(views={"odd": "SELECT id FROM numbers WHERE id % 2 = 1"})
    query = "WITH own AS (SELECT * FROM Odd) SELECT id, '{}' AS x FROM own ORDER BY id DESC;"

    def run_sql_command(sql, *options):
        warehouse_args = [
            "--warehouse",
            warehouse.location,
            "--namespace",
            f"{warehouse.namespace}_cli",
        ]
        return main(["sql", sql, *warehouse_args, *options], spark)

    assert run_sql_command(query) == 0
    assert capsys.readouterr().out == "id\tx\n3\t{}\n1\t{}\n"
    assert [
        run_sql_command(query, "--into", table) for table in ("saved", "saved", "odd")
    ] == [0, 1, 1]
    assert collect_sorted(warehouse.table("saved"), "id") == [(1,), (3,)]
    assert [
        run_sql_command("SELECT * FROM nowhere"),
        run_sql_command("DROP TABLE numbers"),
    ] == [1, 1]
