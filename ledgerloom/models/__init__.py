"""Models and heuristics for prediction, segmentation, owner clustering and outlier detection."""

from ledgerloom.models.churn import sender_churn_model
from ledgerloom.models.execution import gas_usage_model, transaction_failure_model
from ledgerloom.models.outliers import unusual_transfers
from ledgerloom.models.owners import owner_clusters
from ledgerloom.models.segments import account_segments

__all__ = [
    "account_segments",
    "gas_usage_model",
    "owner_clusters",
    "sender_churn_model",
    "transaction_failure_model",
    "unusual_transfers",
]
