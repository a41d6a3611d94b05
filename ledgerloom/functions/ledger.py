"""Column expressions for ledger semantics: operation status, balance ownership and chain order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import json_text
from ledgerloom.schemas import OPERATION_INDEXES


def is_applied() -> Column:
    """Check whether an operation succeeded."""
    return F.col("status") == "applied"


def is_failed() -> Column:
    """Check whether an operation itself failed, excluding batch rollbacks and skips."""
    return F.col("status") == "failed"


def is_signed() -> Column:
    """Check whether an operation was signed by a sender rather than emitted by a contract call."""
    return F.col("internal_operation_index").isNull()


def is_transfer() -> Column:
    """Check whether a transaction moved funds between two distinct, non-null addresses."""
    return (
        is_applied() & (F.col("amount") > 0) & (F.col("source") != F.col("destination"))
    )


def is_effective_update() -> Column:
    """Check whether a balance update took effect.

    Fees, rewards and deposits have no status and always take effect.
    """
    return F.col("status").isNull() | is_applied()


def is_spendable() -> Column:
    """Check whether a balance update affects spendable rather than frozen funds."""
    return F.col("kind") == "contract"


def is_frozen_update() -> Column:
    """Check whether a balance update took effect on the frozen funds of a non-null delegate."""
    return (
        (F.col("kind") == "freezer")
        & F.col("delegate").isNotNull()
        & is_effective_update()
    )


def balance_update_address() -> Column:
    """Return the address affected by a balance update."""
    return F.when(is_spendable(), F.col("contract")).otherwise(F.col("delegate"))


def sets_delegate() -> Column:
    """Check whether a delegation was applied and has a non-null source."""
    return is_applied() & F.col("source").isNotNull()


def delegate_setting() -> Column:
    """Build a delegation struct that sorts in chain order, so that ``max`` returns the latest."""
    return F.struct("level", *OPERATION_INDEXES, "delegate")


def called_entrypoint() -> Column:
    """Extract a call's entrypoint; null unless its parameters are a single valid JSON object."""
    return F.expr(json_text.extract_string_field("parameters", "entrypoint"))
