"""Audits: data quality checks for loads, and reports for diagnosing check failures."""

from ledgerloom.audits.chain import block_level_defects, block_link_breaks
from ledgerloom.audits.checks import verify_history, verify_load
from ledgerloom.audits.consistency import (
    fee_reconciliation,
    operation_count_mismatches,
    orphan_rows,
    sender_counter_gaps,
    transfer_reconciliation,
)
from ledgerloom.audits.landing import (
    landing_displaced_lines,
    landing_manifest,
    landing_missing,
    landing_range_check,
    landing_rejects,
    landing_unknown_fields,
)
from ledgerloom.audits.profiles import column_profiles

__all__ = [
    "block_level_defects",
    "block_link_breaks",
    "column_profiles",
    "fee_reconciliation",
    "landing_displaced_lines",
    "landing_manifest",
    "landing_missing",
    "landing_range_check",
    "landing_rejects",
    "landing_unknown_fields",
    "operation_count_mismatches",
    "orphan_rows",
    "sender_counter_gaps",
    "transfer_reconciliation",
    "verify_history",
    "verify_load",
]
