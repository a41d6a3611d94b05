"""Test balance reports on ledgers small enough to verify by hand."""

from datetime import timedelta

import pytest

from ledgerloom import balances
from ledgerloom.functions.dates import utc_today
from tests.support.compare import collect_sorted, values
from tests.support.rows import day, migration, transfer, update


def test_largest_balances_sorts_nulls_last_and_breaks_ties_by_address(spark, ledger):
    updates = [
        update("b", 5),
        update("B", 5, status="applied"),
        update("b", 99, status="failed"),
        update("ignored", 5, kind="freezer"),
        update(None, -1, kind="freezer", delegate="baker"),
    ]
    data_dir = ledger(balance_updates=updates, migrations=[migration("unknown", None)])
    expected = [("B", 5), ("b", 5), (None, 5), ("baker", -1), ("unknown", None)]
    assert values(balances.largest_balances(spark, data_dir)) == expected
    assert values(balances.largest_balances(spark, data_dir, limit=2)) == expected[:2]


def test_as_of_date_counts_only_addresses_with_later_entries(spark, ledger):
    updates = [
        update("early", 1, "06-01"),
        update("early", -1, "07-01"),
        update("quiet", -1, "07-02"),
        update("busy", 1, "07-03"),
        update("busy", 1, "07-09"),
    ]
    undated_migrations = [migration("quiet", 2, None), migration("never seen", 2, None)]
    data_dir = ledger(balance_updates=updates, migrations=undated_migrations)
    assert values(balances.funded_accounts(spark, data_dir, as_of=day("07-04"))) == [
        (day("07-04"), 1),
        (day("07-03"), 2),
        (day("07-02"), 1),
        (day("06-30"), 1),
    ]


def test_balances_carry_forward_to_today_by_default(spark, ledger):
    data_dir = ledger(balance_updates=[update("a", 1, "12-24")])
    assert values(balances.balance_intervals(spark, data_dir), "next_date") == [
        (utc_today(),)
    ]
    funded_counts = values(balances.funded_accounts(spark, data_dir))
    assert (funded_counts[0], funded_counts[-1]) == (
        (utc_today() - timedelta(days=1), 1),
        (day("12-24"), 1),
    )
    assert values(balances.dormant_balances(spark, data_dir)) == [(None, 1, 1)]


def test_average_daily_balance_uses_zero_opening_balance_for_new_address(spark, ledger):
    data_dir = ledger(
        balance_updates=[update("a", 30, "09-21"), update("a", -61, "10-31")]
    )
    assert collect_sorted(
        balances.average_daily_balances(spark, data_dir, end=day("10-31"))
    ) == [
        ("a", day("09-01"), 10.0, 0, 30),
        ("a", day("10-01"), pytest.approx((30 * 30 - 31) / 31), -31, 30),
    ]


def test_inactive_holder_moves_up_when_top_holder_balance_drops(spark, ledger):
    updates = [
        update("a", 3, "06-01"),
        update("b", 2, "06-01"),
        update("a", -3, "07-01"),
    ]
    top_holders_df = balances.daily_top_holders(
        spark, ledger(balance_updates=updates), end=day("07-02"), limit=1
    )
    assert [address for _, _, address, _ in collect_sorted(top_holders_df)] == [
        "a",
        "b",
        "b",
    ]


def test_wealth_concentration_requires_strict_majority(spark, ledger):
    updates = [
        update(address, amount, "10-31")
        for address, amount in zip("abcde", [1, 1, 2, 4, -9])
    ]
    data_dir = ledger(balance_updates=updates)
    assert values(balances.wealth_concentration(spark, data_dir, end=day("10-31"))) == [
        (day("10-31"), 4, 8, pytest.approx(2 * 25 / 32 - 5 / 4), 0.5, 2)
    ]


def test_turnover_accounts_for_funding_before_start_date(spark, ledger):
    updates = [
        update("a", -5, "06-01"),
        update("a", 1, "06-30"),
        update("b", 1, "06-30"),
        update("b", -1),
    ]
    data_dir = ledger(balance_updates=updates, migrations=[migration("a", 5, None)])
    assert collect_sorted(
        balances.funded_account_turnover(spark, data_dir, end=day("07-01"))
    ) == [
        (day("06-30"), 1, 1, 0, 2),
        (day("07-01"), 0, 0, 1, 1),
    ]


def test_overdrafts_end_at_zero_and_ignore_intraday_negative_balances(spark, ledger):
    changes = [
        ("06-01", -1),
        ("07-02", -2),
        ("07-04", 3),
        ("08-01", -9),
        ("08-01", 9),
        ("10-30", -1),
    ]
    data_dir = ledger(
        balance_updates=[update("a", change, when) for when, change in changes]
    )
    assert collect_sorted(
        balances.overdrawn_spells(spark, data_dir, end=day("10-31"))
    ) == [
        ("a", day("06-30"), day("07-03"), -3),
        ("a", day("10-30"), day("10-31"), -1),
    ]


def test_balance_before_transaction_excludes_same_block_updates(spark, ledger):
    data_dir = ledger(
        balance_updates=[update("a", 4, level=1), update("a", 100, level=2)],
        transaction_operations=[transfer("a", "b", 6, level=level) for level in (1, 2)],
    )
    result = balances.balance_before_transaction(spark, data_dir)
    assert collect_sorted(result, "balance_before", "share_sent") == [
        (0, None),
        (4, 1.5),
    ]
