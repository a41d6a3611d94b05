"""Balance queries: the book of signed entries and its aggregates by address, day and level."""

from ledgerloom.balances.book import (
    daily_balance_changes,
    double_entry_book,
    largest_balances,
)
from ledgerloom.balances.daily import (
    average_daily_balances,
    balance_intervals,
    daily_balances,
    funded_account_turnover,
    funded_accounts,
    overdrawn_spells,
)
from ledgerloom.balances.holders import (
    daily_top_holders,
    dormant_balances,
    wealth_concentration,
)
from ledgerloom.balances.holding import coin_days_destroyed
from ledgerloom.balances.statements import (
    account_statements,
    balance_before_transaction,
)
from ledgerloom.balances.supply import daily_supply, frozen_balances

__all__ = [
    "account_statements",
    "average_daily_balances",
    "balance_before_transaction",
    "balance_intervals",
    "coin_days_destroyed",
    "daily_balance_changes",
    "daily_balances",
    "daily_supply",
    "daily_top_holders",
    "dormant_balances",
    "double_entry_book",
    "frozen_balances",
    "funded_account_turnover",
    "funded_accounts",
    "largest_balances",
    "overdrawn_spells",
    "wealth_concentration",
]
