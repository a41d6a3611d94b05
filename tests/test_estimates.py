"""Compare sketch estimates with exact results on inputs that exceed sketch capacity."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom import activity
from tests.support.compare import collect_sorted, values
from tests.support.rows import at, transfer, update

DAYS = [at("07-01"), at("07-31 23:59:59.999999"), at("08-01")]


@pytest.fixture(scope="module")
def transactions():
    rng = np.random.default_rng(1)
    base_row = transfer("hub", None)
    sources = rng.integers(90_000, size=120_000)
    amounts = rng.integers(2**62, size=len(sources)) >> rng.integers(
        12, size=len(sources)
    )
    amounts[::5] = 0
    rows = [
        base_row
        | {"source": f"a{source}", "amount": int(amount), "timestamp": DAYS[n % 3]}
        for n, (source, amount) in enumerate(zip(sources, amounts))
    ]
    edge_cases = [("", "A", 3), ("a", "a", None), (None, None, 3)]
    return rows + [transfer(*fields, "09-09") for fields in edge_cases]


def test_approx_active_accounts_are_within_five_percent(spark, ledger, transactions):
    addresses_by_period = defaultdict(set)
    for row in transactions:
        date = row["timestamp"].date()
        for period in [("day", date), ("month", date.replace(day=1)), ("all", None)]:
            addresses_by_period[period] |= {row["source"], row["destination"]} - {None}
    failed_transfer = transfer("x", "y", 1, "10-01", status="failed")
    result = activity.approx_active_accounts(
        spark, ledger(transaction_operations=[*transactions, failed_transfer])
    )
    estimates = {(grain, start): estimate for grain, start, estimate in values(result)}
    assert estimates == pytest.approx(
        {period: len(addresses) for period, addresses in addresses_by_period.items()},
        rel=0.05,
    )


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, ledger, transactions
):
    amounts_by_month = defaultdict(list)
    for row in transactions:
        for month in [row["timestamp"].date().replace(day=1), None]:
            amounts_by_month[month] += [] if row["amount"] is None else [row["amount"]]
    result = collect_sorted(
        activity.approx_amount_quantiles(
            spark, ledger(transaction_operations=transactions)
        )
    )
    assert len(result) == 6 * len(amounts_by_month)
    for month, percentile, count, estimate in result:
        amounts = np.array(amounts_by_month[month])
        assert count == len(amounts) and estimate in amounts_by_month[month]
        assert (amounts < estimate).mean() <= (percentile + 1) / 100
        assert (amounts <= estimate).mean() >= (percentile - 1) / 100
        assert all(
            other <= estimate
            for m, p, _, other in result
            if m == month and p < percentile
        )


def test_approx_busiest_addresses_finds_heavy_hitters(spark, ledger):
    counts = Counter(
        {"hub": 33_000, "": 1_000, "nearly": 499} | {f"a{n}": 1 for n in range(65_501)}
    )
    addresses = np.random.default_rng(2).permutation(list(counts.elements())).tolist()
    base_row = update(None, 1, status="failed")
    rows = [
        base_row | {"contract": address} for address in [*addresses, *[None] * 5_000]
    ]
    result = collect_sorted(
        activity.approx_busiest_addresses(spark, ledger(balance_updates=rows))
    )
    assert result == [
        (address, pytest.approx(counts[address], abs=500), 100_000)
        for address in ("", "hub")
    ]
