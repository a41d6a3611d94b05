"""Activity analytics for network traffic, addresses and contracts."""

from ledgerloom.activity.accounts import (
    account_profiles,
    rolling_active_accounts,
    sender_retention,
)
from ledgerloom.activity.contracts import contract_registry, entrypoint_usage
from ledgerloom.activity.counterparties import counterparty_flows, round_trip_transfers
from ledgerloom.activity.estimates import (
    approx_active_accounts,
    approx_amount_quantiles,
    approx_busiest_addresses,
)
from ledgerloom.activity.receipts import operation_receipts
from ledgerloom.activity.traffic import (
    biggest_transactions,
    daily_operation_mix,
    fee_percentiles,
    transaction_rollup,
)

__all__ = [
    "account_profiles",
    "approx_active_accounts",
    "approx_amount_quantiles",
    "approx_busiest_addresses",
    "biggest_transactions",
    "contract_registry",
    "counterparty_flows",
    "daily_operation_mix",
    "entrypoint_usage",
    "fee_percentiles",
    "operation_receipts",
    "rolling_active_accounts",
    "round_trip_transfers",
    "sender_retention",
    "transaction_rollup",
]
