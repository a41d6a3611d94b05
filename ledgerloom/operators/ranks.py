"""Exact ranks and percentiles for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.running import (
    WindowFrame,
    RunningAggregate,
    BucketedWindow,
    log_scale_buckets,
    sum_of,
)
from ledgerloom.operators.sizing import estimate_size_bytes

MANY_TASKS_BYTES = 16 << 30
_CANDIDATE_GROUPS = 256


def with_ranks(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    **extra_aggs: RunningAggregate
) -> DataFrame:
    """Add rank columns to a histogram that has a ``count`` per group and distinct value.

    Adds ``below``, the number of rows in the group with a lower value, and ``group_size``.
    """
    return BucketedWindow(keys, value_column, log_scale_buckets(value_column)).add(
        histogram_df,
        below=sum_of("count", WindowFrame.EARLIER),
        group_size=sum_of("count", WindowFrame.ALL),
        **extra_aggs
    )


def percentile(value_column: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of ``with_ranks``.

    Selects the value at the 1-based position ceil(percent * n / 100).
    """
    return F.max(
        F.when(
            F.col("below") * 100 < F.col("group_size") * percent, F.col(value_column)
        )
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``position`` column.

    For limits up to 1,000, Spark applies the group limit in each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def top_n(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, sorted by ``order``.

    Spark merges every task's candidates in one place, so inputs with very many tasks are first
    reduced with a top-N per group of partitions.
    """
    if estimate_size_bytes(rows) > MANY_TASKS_BYTES:
        grouped_df = rows.withColumn(
            "_group", F.spark_partition_id() % _CANDIDATE_GROUPS
        )
        rows = top_n_per_group(grouped_df, ["_group"], order, limit).select(
            rows.columns
        )
    return rows.orderBy(*order).limit(limit)
