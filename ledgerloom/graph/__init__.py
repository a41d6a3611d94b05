"""Graph analytics: the transfer network, contract lineage and block ancestry."""

from ledgerloom.graph.lineage import chain_segments, contract_lineage
from ledgerloom.graph.transfers import (
    account_rank,
    fund_trace,
    transfer_components,
    transfer_cycles,
)

__all__ = [
    "account_rank",
    "chain_segments",
    "contract_lineage",
    "fund_trace",
    "transfer_components",
    "transfer_cycles",
]
