"""Tests for reports on small ledgers, with results hand-computed from each report's definition."""

import pytest

from ledgerloom import activity, audits, balances, consensus
from tests.support.compare import collect_sorted, values
from tests.support.rows import (
    at,
    block,
    day,
    delegation,
    landed,
    line,
    migration,
    origination,
    row,
    transfer,
    update,
)


def freezer_update(delegate, change, category, **overrides):
    return update(
        None, change, kind="freezer", delegate=delegate, category=category, **overrides
    )


@pytest.fixture
def small_book(ledger):
    updates = [
        update("a", 10, "06-29", level=1),
        update("a", -4, "07-01", level=3, status="applied"),
        update("a", 4, "07-01 23:59:59.999999", level=3),
        update("a", 99, "07-01", level=3, status="failed"),
        update("ignored", 7, "07-02", level=4, kind="freezer"),
    ]
    migrations = [migration("a", 100, None), migration("b", None, "07-02", level=2)]
    return ledger(balance_updates=updates, migrations=migrations)


def test_double_entry_book_includes_only_effective_entries(spark, small_book):
    assert collect_sorted(
        balances.double_entry_book(spark, small_book), "address", "value"
    ) == [
        (None, 7),
        *(("a", value) for value in (-4, 4, 10, 100)),
        ("b", None),
    ]


def test_daily_balance_changes_keep_zero_null_and_undated_totals(spark, small_book):
    assert collect_sorted(balances.daily_balance_changes(spark, small_book)) == [
        (None, day("07-02"), 7),
        ("a", None, 100),
        ("a", day("06-29"), 10),
        ("a", day("07-01"), 0),
        ("b", day("07-02"), None),
    ]


def test_daily_balances_forward_fill_to_day_before_as_of(spark, small_book):
    assert collect_sorted(
        balances.daily_balances(spark, small_book, as_of=day("07-03"))
    ) == [
        (None, day("07-02"), 7),
        *(("a", day(text), 110) for text in ("06-30", "07-01", "07-02")),
        ("b", day("07-02"), None),
    ]


def test_account_statements_order_null_levels_first(spark, small_book):
    assert collect_sorted(balances.account_statements(spark, small_book)) == [
        ("a", None, 1, 100, 0, 100),
        ("a", 1, 1, 10, 0, 110),
        ("a", 3, 2, 4, 4, 110),
        ("b", 2, 1, 0, 0, 0),
    ]


def test_daily_supply_includes_opening_balance(spark, small_book):
    assert collect_sorted(
        balances.daily_supply(spark, small_book, end=day("07-03"))
    ) == [
        (day("06-30"), 110, 0, 110, 0),
        (day("07-01"), 110, 0, 110, 0),
        (day("07-02"), 110, 7, 117, 7),
        (day("07-03"), 110, 7, 117, 0),
    ]


def test_peak_frozen_balance_uses_end_of_level_totals(spark, ledger):
    changes = [(1, 50, "deposits"), (1, -45, "deposits"), (2, 3, "fees"), (3, -1, None)]
    updates = [
        freezer_update("x", change, category, level=level)
        for level, change, category in changes
    ]
    data = ledger(
        balance_updates=[*updates, freezer_update("x", 1, "rewards", level=4)]
    )
    assert values(balances.frozen_balances(spark, data)) == [
        ("x", 5, 3, 1, -1, 8, 8, 2)
    ]


def test_dormancy_counts_full_weeks_since_last_debit(spark, ledger):
    updates = [update(address, 10) for address in "abcd"]
    updates += [
        update("a", -1, "07-08"),
        update("b", -2, "07-09"),
        update("d", -10, "07-09"),
    ]
    updates += [freezer_update("c", -3, "fees", when="07-10"), update("a", -1, "07-23")]
    result = balances.dormant_balances(
        spark, ledger(balance_updates=updates), day("07-22")
    )
    assert collect_sorted(result) == [(None, 1, 7), (1, 1, 8), (2, 1, 9)]


def test_coin_days_destroyed_uses_fifo_order(spark, ledger):
    changes = [("07-03", 5), ("07-05", -12), ("07-06", -7), ("07-08", 6), ("07-09", -1)]
    updates = [update("a", change, ts) for ts, change in changes]
    updates += [update(None, 1, "07-01"), update("b", -2, "07-02")]
    data = ledger(balance_updates=updates, migrations=[migration("a", 10, None)])
    assert collect_sorted(balances.coin_days_destroyed(spark, data)) == [
        (day("07-02"), 2, 2, 0.0, None),
        (day("07-05"), 12, 0, 10 * 4 + 2 * 2, 44 / 12),
        (day("07-06"), 7, 4, 3 * 3, 3.0),
        (day("07-09"), 1, 0, 1.0, 1.0),
    ]


def test_verify_history_shows_first_failure_date(spark, ledger):
    blocks = [block(0, "07-01", number_of_operations=1), block(2, "07-02")]
    data = ledger(blocks=blocks, transaction_operations=[transfer("a", "b")])
    assert [
        check[2:] for check in collect_sorted(audits.verify_history(spark, data))
    ] == [
        *[(None, 0, False), (1, 1, True), (3, 2, False)],
        *[(1, 0, False), (1, 1, True), (1, 1, True)],
        *[(None, 0, False), (1, 1, True), (1, 1, True)],
    ]


def test_block_link_breaks_flag_missing_parent_invalid_timestamp_and_fork(
    spark, ledger
):
    blocks = [block(0), *[block(1, "07-02")] * 2, block(2, "07-02"), block(4, "07-03")]
    data = ledger(blocks=[*blocks, block(1, "07-02", block_hash="rival")])
    assert collect_sorted(audits.block_link_breaks(spark, data)) == [
        ("B2", 2, False, True, False),
        ("B4", 4, True, False, False),
        ("rival", 1, False, False, True),
    ]


def test_duplicate_block_doubles_expected_operation_count(spark, ledger):
    blocks = [block(level, number_of_operations=1) for level in (0, 1, 1)]
    transactions = [transfer("a", "b", level=level) for level in (0, 1, 2)]
    data = ledger(blocks=blocks, transaction_operations=transactions)
    assert collect_sorted(audits.operation_count_mismatches(spark, data)) == [
        ("B1", 1, 2, 2, 1),
        ("B2", 2, 0, 0, 1),
    ]


def test_orphan_rows_have_missing_or_mismatched_block(spark, ledger):
    data = ledger(
        blocks=[block(0)] * 2,
        balance_updates=[
            update("a", 1),
            update("a", 1, "07-02"),
            *[update("a", 1, level=5)] * 2,
        ],
        migrations=[
            migration("a", 1, None),
            migration("a", 1, block_hash=None, level=9),
        ],
    )
    assert collect_sorted(audits.orphan_rows(spark, data)) == [
        ("balance_updates", "B0", "disagrees", 1, 0),
        ("balance_updates", "B5", "no_block", 2, 5),
    ]


def test_transfer_reconciliation_requires_full_credit_and_debit(spark, ledger):
    operation_key = {
        "operation_group_index": 0,
        "operation_index": 0,
        "content_index": 0,
    }
    result_fields = {"type": "operation_result", "status": "applied", **operation_key}
    changes = [(1, 5), (1, -5), (2, 5)]
    data = ledger(
        transaction_operations=[transfer("a", "b", 5, level=level) for level in (1, 2)],
        balance_updates=[
            update("a", change, level=level, **result_fields)
            for level, change in changes
        ],
    )
    assert values(audits.transfer_reconciliation(spark, data)) == [
        ("B2", 0, 0, 0, None, 5, 5, 0)
    ]


def test_fee_reconciliation_distinguishes_null_fees_from_missing_rows(spark, ledger):
    fees = [(1, 3), (2, 3), (2, None), (3, 3), (4, 9), (4, None)]
    transactions = [transfer("a", "b", level=level, fee=fee) for level, fee in fees]
    transactions += [transfer("a", "b", level=3, internal_operation_index=0)]
    updates = [
        freezer_update("x", change, "fees", level=level, type="operation_metadata")
        for level, change in [(1, 3), (2, 5), (3, 5), (4, 5)]
    ]
    data = ledger(transaction_operations=transactions, balance_updates=updates)
    assert collect_sorted(audits.fee_reconciliation(spark, data)) == [
        ("B2", 2, 3, 5, 1, "unknown_fee"),
        ("B3", 3, 3, 5, 0, "mismatch"),
        ("B4", 4, 9, 5, 1, "mismatch"),
    ]


def test_sender_counter_sequence_spans_all_operation_kinds(spark, ledger):
    counters = [(1, 1), (3, 3), (3, 4), (7, 9), (7, 8)]
    data = ledger(
        transaction_operations=[
            transfer("a", "b", counter=c, level=level) for c, level in counters
        ],
        delegation_operations=[delegation("a", "x", 2, counter=2, status="failed")],
    )
    assert values(audits.sender_counter_gaps(spark, data)) == [("a", 4, 6, 4, 8)]


def test_displaced_line_count_excludes_invalid_lines(spark, ledger):
    raw_lines = map(
        line, [block(0), block(0), block(1, "07-02"), block(2, cycle="unfit")]
    )
    data = ledger(
        landed_lines=landed(*(("blocks", "07-02", text) for text in raw_lines))
    )
    assert values(audits.landing_displaced_lines(spark, data)) == [
        ("blocks", day("07-02"), day("07-01"), 2)
    ]


def test_daily_operation_mix_zero_fills_days_without_operations(spark, ledger):
    data = ledger(
        transaction_operations=[
            transfer("a", "b"),
            transfer("a", "b", internal_operation_index=0),
        ],
        delegation_operations=[delegation("a", "x", 0)],
        ballot_operations=[row("ballot_operations", "07-03")],
    )
    assert collect_sorted(activity.daily_operation_mix(spark, data)) == [
        (day("07-01"), 2, 0, 1, 0, 0, 0, 1, 1),
        (day("07-02"), 0, 0, 0, 0, 0, 0, 0, 0),
        (day("07-03"), 0, 0, 0, 0, 1, 0, 0, 1),
    ]


def test_transaction_rollup_counts_distinct_senders_per_period(spark, ledger):
    rows = [transfer("a", "b", 2, "07-01", fee=1), transfer("a", "b", 3, "07-02")]
    rows += [transfer(None, "b", None, "08-01", status=None)]
    assert collect_sorted(
        activity.transaction_rollup(spark, ledger(transaction_operations=rows))
    ) == [
        ("all", None, None, 1, 0, 0, None, 0),
        ("all", None, "applied", 2, 5, 1, 3, 1),
        ("day", day("07-01"), "applied", 1, 2, 1, 2, 1),
        ("day", day("07-02"), "applied", 1, 3, 0, 3, 1),
        ("day", day("08-01"), None, 1, 0, 0, None, 0),
        ("month", day("07-01"), "applied", 2, 5, 1, 3, 1),
        ("month", day("08-01"), None, 1, 0, 0, None, 0),
    ]


def test_address_leaves_seven_day_rolling_window_on_eighth_day(spark, ledger):
    rows = [transfer("a", "b", 0, "07-01"), transfer("b", "A", 1, "07-08")]
    result = collect_sorted(
        activity.rolling_active_accounts(spark, ledger(transaction_operations=rows))
    )
    assert [counts[1:] for counts in result] == [
        (2, 2, 2, 2),
        *[(0, 2, 2, 0)] * 6,
        (2, 2, 3, 1),
    ]


def test_retention_cohorts_start_on_mondays(spark, ledger):
    events = [
        ("a", "07-02"),
        ("b", "07-08"),
        ("c", "07-09"),
        ("a", "07-16"),
        ("a", "07-17"),
    ]
    data = ledger(
        transaction_operations=[transfer(sender, "x", 1, ts) for sender, ts in events]
    )
    assert collect_sorted(activity.sender_retention(spark, data)) == [
        (day("07-02"), 0, 2, 2, 1.0),
        (day("07-02"), 1, 2, 0, 0.0),
        (day("07-02"), 2, 2, 1, 0.5),
        (day("07-09"), 0, 1, 1, 1.0),
        (day("07-09"), 1, 1, 0, 0.0),
    ]


def test_fee_percentiles_are_discrete(spark, ledger):
    rows = [transfer("a", "b", fee=10 * n) for n in range(11)]
    rows += [transfer("a", "b", fee=7, parameters="{}"), transfer("a", "b")]
    assert collect_sorted(
        activity.fee_percentiles(spark, ledger(transaction_operations=rows))
    ) == [
        (day("07-01"), False, 11, 50, 90, 100, 100),
        (day("07-01"), True, 1, 7, 7, 7, 7),
    ]


@pytest.fixture
def three_parties(ledger):
    rows = [transfer("b", "a", 5, level=1), transfer("a", "b", 2, "07-03", level=7)]
    rows += [
        transfer("a", "c", 7, level=2),
        transfer("a", "a", 9),
        transfer("a", "d", 0),
    ]
    return ledger(transaction_operations=rows)


def test_top_counterparty_uses_volume_in_both_directions(spark, three_parties):
    assert collect_sorted(activity.account_profiles(spark, three_parties)) == [
        ("a", 2, 9, 1, 5, at("07-01"), at("07-03"), 2, 2, "b"),
        ("b", 1, 5, 1, 2, at("07-01"), at("07-03"), 2, 1, "a"),
        ("c", 0, 0, 1, 7, at("07-01"), at("07-01"), 1, 1, "a"),
    ]


def test_counterparty_flows_are_netted_per_pair(spark, three_parties):
    assert collect_sorted(activity.counterparty_flows(spark, three_parties)) == [
        ("a", "b", 2, 5, -3, 2, 1, 7),
        ("a", "c", 7, 0, 7, 1, 2, 2),
    ]


def test_contract_registry_uses_first_origination(spark, ledger):
    originations = [
        origination("z", "k1", "k2", level=1, script="s"),
        origination("a", "k1", "k3", level=2),
        origination("a", "k4", status="failed", script="s"),
    ]
    calls = [
        transfer("a", "k1", 4),
        transfer("a", "k1", None, "07-02"),
        transfer(None, "k1", 1),
    ]
    data = ledger(origination_operations=originations, transaction_operations=calls)
    assert collect_sorted(activity.contract_registry(spark, data)) == [
        ("k1", "z", 1, 2, 3, 1, 5, at("07-02")),
        ("k2", "z", 1, 2, 0, 0, 0, None),
        ("k3", "a", 2, None, 0, 0, 0, None),
    ]


def test_truncated_parameters_yield_null_entrypoint(spark, ledger):
    swap_json = '{"entrypoint": "swap"}'
    calls = [
        transfer(sender, "k", parameters=swap_json, consumed_gas=len(sender))
        for sender in ("a", "bb")
    ]
    calls += [
        transfer("a", "k", parameters=swap_json, consumed_gas=99, status="failed")
    ]
    # The truncated JSON is synthetic test data.
    calls += [transfer("a", "k", parameters=swap_json[:-1]), transfer("a", "k")]
    assert collect_sorted(
        activity.entrypoint_usage(spark, ledger(transaction_operations=calls))
    ) == [
        ("k", None, 1, 0, 1, None),
        ("k", "swap", 3, 1, 2, 1.5),
    ]


def test_receipts_deduplicate_all_operation_kinds_and_net_changes_per_address(
    spark, ledger
):
    internal_transfer = transfer("k", "b", internal_operation_index=0, status=None)
    changes = [("a", -7), ("b", 7), ("k", 7), ("k", -7), (None, 1)]
    updates = [update(*change, operation_hash="x") for change in changes]
    data = ledger(
        transaction_operations=[*[transfer("a", "k", fee=2)] * 2, internal_transfer],
        delegation_operations=[
            delegation("a", "y", 0, content_index=1, fee=3, status="failed")
        ],
        balance_updates=[*updates, updates[0], update("a", 1, operation_hash="other")],
    )
    [(*operation, contents, fee, net_changes)] = values(
        activity.operation_receipts(spark, data)
    )
    assert (*operation, fee) == ("B0", "x", 0, 5)
    assert [tuple(content.values()) for content in contents] == [
        (0, None, "transaction", "applied"),
        (0, 0, "transaction", None),
        (1, None, "delegation", "failed"),
    ]
    assert net_changes == [
        {"address": "a", "change": -7},
        {"address": "b", "change": 7},
    ]


def test_receipts_deduplicate_on_all_source_columns(huge, ledger):
    timestamp_override = {"when": "07-01 00:00:00.000001"}
    transfer_overrides = [{}, timestamp_override, {"branch": "s"}, {"signature": "s"}]
    transfer_overrides += [{"parameters": text} for text in ("", "null")]
    update_overrides = [
        {},
        timestamp_override,
        {"delegate": ""},
        {"category": ""},
        {"content_index": 0},
    ]
    data = ledger(
        transaction_operations=[
            transfer("a", "b", fee=1, **fields) for fields in transfer_overrides
        ]
        * 2,
        endorsement_operations=[
            row("endorsement_operations", slots=slots)
            for slots in (None, [], [None], [], None)
        ],
        balance_updates=[
            update("a", 1, operation_hash="x", **fields) for fields in update_overrides
        ]
        * 2,
    )
    [(*_, contents, fee, net_changes)] = values(activity.operation_receipts(huge, data))
    assert (len(contents), fee, net_changes) == (9, 6, [{"address": "a", "change": 5}])


def test_receipt_keys_do_not_collide_on_null_empty_or_overlapping_hashes(spark, ledger):
    hash_pairs = [
        (None, None),
        (None, "ab"),
        ("", "ab"),
        ("a", "b"),
        ("ab", None),
        ("ab", ""),
    ]
    keys = [
        {"block_hash": block_hash, "operation_hash": op_hash}
        for block_hash, op_hash in hash_pairs
    ]
    data = ledger(
        transaction_operations=[transfer("a", "b", **key) for key in keys],
        balance_updates=[
            update("a", change, **key) for change, key in enumerate(keys, 1)
        ],
    )
    receipts = activity.operation_receipts(spark, data)
    assert collect_sorted(
        receipts, "block_hash", "operation_hash", "changes.change"
    ) == [
        (*pair, changes)
        for pair, changes in zip(hash_pairs, [[], [2], [3], [4], [], [6]])
    ]


def test_staking_balances_exclude_baker_from_own_delegators(spark, ledger):
    delegations = [delegation(address, "x", 1) for address in "abx"] + [
        delegation("b", None, 2, "08-31")
    ]
    updates = [
        update("a", 5),
        update("b", -1),
        update("x", 20),
        update("a", 1, "08-01"),
    ]
    data = ledger(delegation_operations=delegations, balance_updates=updates)
    assert collect_sorted(
        consensus.staking_balances(spark, data, end=day("08-31"))
    ) == [
        (day("07-31"), "x", 2, 4, 20),
        (day("08-31"), "x", 1, 6, 20),
    ]


def test_delegation_flows_ignore_redelegation_to_same_baker(spark, ledger):
    delegations = [delegation("a", baker, level) for level, baker in enumerate("xxyxy")]
    delegations += [delegation("b", "x", 7), delegation("b", None, 8)]
    data = ledger(delegation_operations=delegations)
    assert collect_sorted(consensus.delegation_flows(spark, data)) == [
        (None, "x", 2, 2, 7),
        ("x", None, 1, 1, 8),
        ("x", "y", 2, 1, 4),
        ("y", "x", 1, 1, 3),
    ]


def test_baker_cycle_report_deduplicates_blocks_and_excludes_freezer_releases(
    spark, ledger
):
    data = ledger(
        blocks=[*[block(0, baker="x", cycle=3)] * 2, block(1, cycle=3)],
        endorsement_operations=[
            row("endorsement_operations", delegate="y", slots=[1, 2])
        ]
        * 2,
        balance_updates=[freezer_update("x", n, "rewards") for n in (8, -3)]
        + [freezer_update("x", 2, "fees")],
    )
    assert collect_sorted(consensus.baker_cycle_report(spark, data)) == [
        (3, "x", 1, 0, 8, 2, 0.5),
        (3, "y", 0, 4, 0, 0, 0.0),
    ]


def test_baker_concentration_thresholds_are_exclusive(spark, ledger):
    blocks = [
        block(n, baker=baker, cycle=1) for n, baker in enumerate([*"aabcde", None])
    ]
    result = consensus.baker_concentration(spark, ledger(blocks=[*blocks, blocks[0]]))
    assert values(result) == [(1, 6, 5, 1 / 3, 2, 3)]


def test_longest_block_interval_breaks_ties_by_lowest_level(spark, ledger):
    blocks = [
        block(n, f"07-01 00:00:{second:02}")
        for n, second in enumerate([0, 9, 8, 17, 19])
    ]
    result = consensus.block_intervals(spark, ledger(blocks=[*blocks, blocks[1]]))
    assert values(result) == [(day("07-01"), 4, 4_750_000.0, 2_000_000, 9_000_000, 1)]


def test_ballot_tallies_count_only_first_ballot_per_voter(spark, ledger):
    votes = [
        ("a", "nay"),
        ("a", "yay"),
        ("b", "yay"),
        ("c", "yay"),
        ("d", "pass"),
        ("e", "Yay"),
    ]
    ballots = [
        row(
            "ballot_operations",
            level=level,
            period=1,
            proposal="p",
            source=source,
            ballot=ballot,
        )
        for level, (source, ballot) in enumerate(votes)
    ]
    blocks = [block(n, baker=baker, voting_period=1) for n, baker in enumerate("aaez")]
    result = consensus.ballot_tallies(
        spark, ledger(ballot_operations=ballots, blocks=blocks)
    )
    assert values(result) == [(1, "p", 2, 1, 1, 2 / 3, 1 / 3)]


def test_proposals_with_equal_support_have_same_rank(spark, ledger):
    upvotes = [("a", ["p", "p", "q"]), ("b", ["q", None, "r"]), ("b", ["p"]), ("c", [])]
    rows = [
        row(
            "proposals_operations",
            level=level,
            period=1,
            source=source,
            proposals=proposals,
        )
        for level, (source, proposals) in enumerate(upvotes)
    ]
    assert collect_sorted(
        consensus.proposal_support(spark, ledger(proposals_operations=rows))
    ) == [
        (1, "p", 2, 0, 1),
        (1, "q", 2, 0, 1),
        (1, "r", 1, 1, 3),
    ]
