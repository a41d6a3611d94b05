"""Null-safe arithmetic for amounts and counts, treating missing values as zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"
"""Exact type for products and sums that may overflow 64 bits."""


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``condition``; return 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return coalesce_zero(
        F.sum(value if condition is None else F.when(condition, value))
    )


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def credit(amount_col: str) -> Column:
    """Return the amount if it is positive, otherwise 0."""
    return F.greatest(F.col(amount_col), F.lit(0))


def debit(amount_col: str) -> Column:
    """Return the absolute value of the amount if it is negative, otherwise 0."""
    return F.greatest(-F.col(amount_col), F.lit(0))
