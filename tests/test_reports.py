"""Tests for activity, consensus and audit reports against hand-computed results."""

import pytest

from ledgerloom import activity, audits, consensus
from ledgerloom.audits.checks import VerificationError
from ledgerloom.schemas import LANDED_TABLES
from tests.support.compare import collect_sorted, values
from tests.support.rows import (
    at,
    block,
    day,
    delegation,
    land_file,
    landed,
    line,
    row,
    transfer,
)


def test_biggest_transactions_breaks_ties_by_remaining_columns(spark, ledger):
    amounts = [(5, 3), (None, 0), (5, 2), (9, 7), (5, 2), (1, 1)]
    rows = [transfer("a", "b", amount, level=level) for amount, level in amounts]
    data = ledger(transaction_operations=[*rows, transfer("a", "b", 99, status=None)])
    ranking = [(9, 7), (5, 2), (5, 2), (5, 3), (1, 1), (None, 0)]
    for limit in (3, 6, 7):
        result = activity.biggest_transactions(spark, data, limit)
        assert values(result, "amount", "level") == ranking[:limit]


def test_round_trip_requires_strictly_later_return_within_one_week(huge, ledger):
    returns = [(1, "07-01"), (2, "07-02"), (4, "07-08"), (8, "07-08 00:00:00.000001")]
    rows = [
        transfer("a", "b", 50, "07-01"),
        *(transfer("b", "a", *args) for args in returns),
    ]
    result = activity.round_trip_transfers(huge, ledger(transaction_operations=rows))
    assert values(
        result, "amount", "first_return_at", "return_count", "returned_amount"
    ) == [(50, at("07-02"), 2, 6)]


def test_delegation_history_and_payouts_use_last_delegation_per_level(huge, ledger):
    delegations = [
        delegation("a", "y", 1),
        delegation("a", "x", 1, operation_index=1),
        delegation("a", "x", 5),
        delegation("a", None, 9),
        delegation("a", "y", 15, status="failed"),
        delegation("a", "x", 20),
    ]
    payments = [
        transfer("x", "a", 10**n, level=level)
        for n, level in enumerate([1, 2, 9, 10, 21])
    ]
    data = ledger(delegation_operations=delegations, transaction_operations=payments)
    assert collect_sorted(consensus.delegation_history(huge, data)) == [
        ("a", "x", 1, 9),
        ("a", "x", 20, None),
    ]
    assert values(consensus.baker_payouts(huge, data)) == [
        ("x", day("07-01"), 3, 10110, 1)
    ]


def test_contested_slots_ignore_null_delegates(spark, ledger):
    endorsements = [
        ("a", [0, 0, 1]),
        ("a", [1]),
        ("b", [0, 32]),
        (None, [1, None, 31]),
        ("c", []),
    ]
    rows = [
        row("endorsement_operations", delegate=name, slots=slots)
        for name, slots in endorsements
    ]
    result = consensus.endorsement_coverage(
        spark, ledger(blocks=[block(0)], endorsement_operations=rows)
    )
    assert values(result) == [("B0", 0, 3, list(range(2, 31)), 1, 3)]


def test_top_block_bakers_counts_rows_and_sorts_nulls_last(spark, ledger):
    blocks = [block(n, baker=baker) for n, baker in enumerate([None, "b", "a", "c"])]
    result = consensus.top_block_bakers(spark, ledger(blocks=[*blocks, blocks[3]]))
    assert values(result) == [("c", 2), ("a", 1), ("b", 1), (None, 1)]


def test_offsetting_gaps_and_duplicates_pass_count_check_but_are_reported_as_defects(
    spark, ledger
):
    data = ledger(blocks=[block(2), block(2), block(3), block(3, block_hash="rival")])
    checks = audits.verify_load(spark, data, day("07-01"), enforcing=True)
    assert values(checks, "passed", "message") == [(True, None)] * 3
    assert collect_sorted(audits.block_level_defects(spark, data)) == [
        ("gap", 0, 1, 0),
        ("repeat", 2, 2, 2),
        ("rival", 3, 3, 2),
    ]


def test_verification_error_lists_every_failed_check(spark, ledger):
    data = ledger(blocks=[block(1, number_of_operations=2)])
    with pytest.raises(
        VerificationError, match="blocks_count: .* operations_count: "
    ) as exc_info:
        audits.verify_load(spark, data, day("07-01"), enforcing=True)
    assert list(exc_info.value.failures) == ["blocks_count", "operations_count"]


def test_range_check_counts_huge_range_without_materializing_it(spark, ledger):
    ranges = [
        ("blocks_meta", "07-01", text) for text in (f"5,{10**15}", "7,9", f"1,{10**30}")
    ]
    blocks = [("blocks", "07-01", line(block(level))) for level in (4, 5, 5, 10**14)]
    result = audits.landing_range_check(
        spark, ledger(landed_lines=landed(*ranges, *blocks))
    )
    assert values(result) == [(day("07-01"), 10**15 - 4, 3, 10**15 - 6, 1)]


def test_landing_audits_read_raw_files(spark, landing, warehouse):
    land_file(landing, "blocks", "06-30", line(block(0, novelty=None)), "{")
    land_file(landing, "balance_updates", "06-30")
    for _ in range(2):
        manifest = audits.landing_manifest(spark, landing.root, warehouse=warehouse)
    assert collect_sorted(
        manifest.filter("state != 'missing'"), "table_name", "state", "row_count"
    ) == [
        ("balance_updates", "empty", 0),
        ("blocks", "landed", 2),
    ]
    missing = audits.landing_missing(spark, landing.root, ds=day("06-30"))
    assert values(missing, "missing_tables") == [(sorted(LANDED_TABLES[2:]),)]
    assert values(audits.landing_rejects(spark, landing.root), "reason") == [
        ("malformed",)
    ]
    assert values(audits.landing_unknown_fields(spark, landing.root), "field_name") == [
        ("novelty",)
    ]
