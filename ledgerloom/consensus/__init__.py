"""Consensus: block production, endorsements, delegation and votes."""

from ledgerloom.consensus.baking import (
    baker_concentration,
    baker_cycle_report,
    block_intervals,
    endorsement_coverage,
    top_block_bakers,
)
from ledgerloom.consensus.delegation import (
    baker_payouts,
    delegation_flows,
    delegation_history,
    staking_balances,
)
from ledgerloom.consensus.governance import ballot_tallies, proposal_support

__all__ = [
    "baker_concentration",
    "baker_cycle_report",
    "baker_payouts",
    "ballot_tallies",
    "block_intervals",
    "delegation_flows",
    "delegation_history",
    "endorsement_coverage",
    "proposal_support",
    "staking_balances",
    "top_block_bakers",
]
