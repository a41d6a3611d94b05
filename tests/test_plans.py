"""Tests for the physical plan properties that determine whether reports scale to large ledgers."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom import activity, audits, balances, consensus, graph, plans
from ledgerloom.graph.network import Network
from ledgerloom.graph.pagerank import pagerank
from ledgerloom.plans.export import build_export_lines
from ledgerloom.plans.load import load_leniently, load_fail_fast
from ledgerloom.plans.upkeep import deduplicate_by_day
from ledgerloom.scratch import Scratch
from ledgerloom.settings import HOT_KEY_ROWS, overridden
from ledgerloom.sources.landing import read_landed_lines
from ledgerloom.sources.node import deduplicate_blocks
from ledgerloom.sources.tables import (
    read_operations,
    read_table,
    read_with_operation_tables,
)
from tests.support.rows import LOADED_TABLES, block, day, land_file, line, row

REPORTS = [
    getattr(p, name)
    for p in (activity, audits, balances, consensus)
    for name in p.__all__
]


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df, run=False):
        if run:
            df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_cartesian_joins_forced_broadcasts_and_python_udfs(
    cluster, sample, plan, report
):
    assert not re.search(
        "Cartesian|Broadcast|Python|InPandas|InArrow", plan(report(cluster, sample))
    )


@pytest.mark.parametrize(
    "report, scans",
    [
        (balances.account_statements, 2),
        (balances.frozen_balances, 1),
        (balances.wealth_concentration, 2),
        (balances.balance_before_transaction, 4),
        (activity.fee_percentiles, 1),
        (activity.round_trip_transfers, 2),
        (audits.block_level_defects, 1),
        (audits.sender_counter_gaps, 3),
        (audits.landing_range_check, 3),
        (consensus.delegation_history, 1),
        (consensus.block_intervals, 2),
    ],
)
def test_bucketed_windows_compute_input_once(cluster, sample, plan, report, scans):
    assert plan(report(cluster, sample), run=True).count("FileScan") == scans


def test_largest_balances_pushes_down_filters_and_prunes_columns(cluster, sample, plan):
    plan_text = plan(balances.largest_balances(cluster, sample))
    assert "TakeOrderedAndProject" in plan_text
    assert "PushedFilters: [Or(IsNull(status),EqualTo(status,applied))]" in plan_text
    assert (
        "<status:string,kind:string,contract:string,delegate:string,change:bigint>"
        in plan_text
    )


@pytest.mark.parametrize(
    "query",
    [plans.export_blocks, plans.export_operations, plans.export_balance_updates],
)
def test_flattening_does_not_read_scripts_or_parameters(cluster, sample, plan, query):
    assert not re.search("script|parameters", plan(query(cluster, sample)))


def test_biggest_transactions_pushes_down_amount_threshold(cluster, sample, plan):
    assert "GreaterThanOrEqual(amount," in plan(
        activity.biggest_transactions(cluster, sample)
    )


def test_receipt_shuffle_keys_exclude_comparison_only_columns(cluster, sample, plan):
    plan_text = plan(activity.operation_receipts(cluster, sample))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", plan_text)
    assert len(shuffle_keys) == 4
    assert not re.search(
        "signature|branch|source|balance_update_index", "".join(shuffle_keys)
    )
    assert sum("operation_hash" in key for key in shuffle_keys) == 1


def test_daily_top_holders_applies_group_limit_before_each_shuffle(
    cluster, sample, plan
):
    plan_text = plan(balances.daily_top_holders(cluster, sample))
    assert len(re.findall("WindowGroupLimit .* Partial", plan_text)) == 2


def test_operation_kind_filter_scans_one_table(cluster, sample, plan):
    ballots_df = read_operations(cluster, sample).where("operation_kind = 'ballot'")
    assert plan(ballots_df).count("FileScan") == 1


def test_load_checks_and_operations_view_prune_date_partitions(
    cluster, ledger, warehouse, plan
):
    data_dir = ledger(**{table: [row(table)] for table in LOADED_TABLES})
    for table, df in read_with_operation_tables(
        warehouse.spark, data_dir, "blocks"
    ).items():
        warehouse.replace_by_day(table, df)
    checks_plan = plan(audits.verify_load(cluster, warehouse.location, day("07-01")))
    pruning_pattern = r"PartitionFilters: \[[^]]*block_date#\d+ <?= 2018-07-01"
    assert (
        len(re.findall(pruning_pattern, checks_plan))
        == checks_plan.count("FileScan")
        == 7
    )

    warehouse.replace_operations_view(["transaction", "ballot"])
    query = "SELECT * FROM operations WHERE block_date = :ds"
    view_plan = plan(warehouse.sql(query, ds=day("07-01")))
    assert (
        len(re.findall(pruning_pattern, view_plan)) == view_plan.count("FileScan") == 2
    )


def test_export_scans_nested_operations_once_without_shuffling(spark, sample, plan):
    days = [day(f"07-0{n}") for n in range(1, 7)]
    plan_text = plan(build_export_lines(read_table(spark, sample, "node_blocks"), days))
    assert len(re.findall(r"FileScan parquet \[[^]]*operations#", plan_text)) == 1
    assert "LeftAnti" in plan_text
    assert not re.search("Aggregate|Sort|Exchange hashpartitioning", plan_text)


def test_deduplicate_blocks_uses_one_scan_and_one_shuffle(
    cluster, sample, plan, monkeypatch
):
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        write_plans.append(plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    deduplicate_blocks(read_table(cluster, sample, "node_blocks"))
    assert [
        (text.count("FileScan"), text.count("Exchange")) for text in write_plans
    ] == [(1, 1)]


def test_deduplicate_by_day_uses_one_shuffle(cluster, sample, plan):
    df = read_table(cluster, sample, "blocks").selectExpr(
        "*", "current_date() AS folder_date"
    )
    assert plan(deduplicate_by_day(df, {"2018-07-01": 10**9})).count("Exchange") == 1


@pytest.fixture
def writes_reading(monkeypatch):
    """Return a function counting Parquet writes so far with a given substring in an input path."""
    input_files = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        input_files.append(writer._df.inputFiles())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda substring: sum(
        any(substring in file for file in files) for files in input_files
    )


def test_fund_trace_scans_transactions_once(cluster, sample, writes_reading):
    assert graph.fund_trace(cluster, sample).where("hops > 2").count() > 0
    assert writes_reading("transaction_operations") == 1


@pytest.mark.parametrize("hot_key_rows", [HOT_KEY_ROWS.default, 4])
def test_pagerank_does_not_broadcast_scores(spark, plan, monkeypatch, hot_key_rows):
    transfers_df = spark.range(40).selectExpr(
        "id % 2 AS source", "id + 1 AS destination", "1 AS amount"
    )
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        write_plans.append(plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    settings = {HOT_KEY_ROWS.key: str(hot_key_rows)}
    with overridden(spark, settings), Scratch(spark, "network") as scratch:
        network = Network.build(transfers_df, scratch)
        monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
        scores_df = pagerank(network, 3, 0.85, scratch)
    assert sum(score for _, score in scores_df.collect()) == pytest.approx(1)
    assert ["Broadcast" in text for text in write_plans] == [False] * 4


def test_loads_scan_own_files_once_and_readiness_check_scans_none(
    spark, landing, warehouse, plan, writes_reading
):
    for table in ("blocks", "balance_updates"):
        land_file(landing, table, "07-01", line(block(0)))
    load_fail_fast(landing, "blocks", warehouse)
    load_leniently(
        read_landed_lines(spark, landing.root, "blocks"), "blocks", warehouse
    )
    assert (
        writes_reading("export/blocks"),
        writes_reading("export/balance_updates"),
    ) == (2, 0)
    assert "FileScan" not in plan(audits.landing_missing(spark, landing.root))
