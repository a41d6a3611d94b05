"""Approximate aggregations using bounded-size sketches, built per task and then merged.

Only sketches are shuffled, never input rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.activity.accounts import get_address_activity
from ledgerloom.functions.dates import explode_periods, utc_month
from ledgerloom.functions.ledger import is_applied, balance_update_address
from ledgerloom.scratch import materialize
from ledgerloom.sources.tables import read_table, read_transactions

PERCENTILES = (1, 25, 50, 75, 90, 99)

_HLL_LG_CONFIG_K = 15
"""HyperLogLog with 2^15 registers takes 32 KB and has a standard error of about 0.6%."""

_QUANTILE_SKETCH_SIZE = 4096
"""A KLL sketch of this size takes about 100 KB and has a rank error below 0.1%."""

_MAX_TRACKED_ADDRESSES = 3000
"""With this many counters, a frequent-items sketch's error is at most 0.1% of the row count."""

_HEAVY_HITTER_SHARE = 0.0075
"""Midway between 0.5% and 1%, so sketch error cannot misclassify an address outside that range."""

_MERGE_GROUPS = 512


def _merge_group_id() -> Column:
    """Assign partitions to groups for a two-stage merge, so no single task merges all sketches."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def build_daily_sketches(transactions: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog ``sketch`` of active addresses per ``date``."""
    activity = get_address_activity(transactions).filter("address IS NOT NULL")
    # The sketch ignores empty strings; hashing first makes them count like any other address.
    sketch = F.hll_sketch_agg(F.xxhash64("address"), _HLL_LG_CONFIG_K)
    return activity.groupBy("date").agg(sketch.alias("sketch"))


def estimate_active_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active addresses per day, per month and overall from daily sketches."""
    periods = sketches.select("sketch", explode_periods("date")).groupBy(
        "grain", "period_start"
    )
    return periods.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_estimate")
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate active addresses for all periods."""
    sketches = build_daily_sketches(read_transactions(spark, data_dir))
    return estimate_active_addresses(materialize(sketches, "daily-sketches"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of applied transaction amounts per month and overall (null month).

    Every estimate is an amount present in the data, with full 64-bit precision.
    """
    applied = (
        read_transactions(spark, data_dir)
        .filter(is_applied())
        .filter("amount IS NOT NULL")
    )
    partial_sketches = (
        applied.select(utc_month().alias("month"), "amount", _merge_group_id())
        .groupBy("month", "merge_group")
        .agg(F.kll_sketch_agg_bigint("amount", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    merged = (
        partial_sketches.selectExpr("explode(array(month, NULL)) AS month", "sketch")
        .groupBy("month")
        .agg(F.expr(f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE}) AS sketch"))
    )
    stack_args = ", ".join(
        f"{percent}L, kll_sketch_get_quantile_bigint(sketch, {percent / 100}D)"
        for percent in PERCENTILES
    )
    return merged.selectExpr(
        "month",
        "kll_sketch_get_n_bigint(sketch) AS row_count",
        f"stack({len(PERCENTILES)}, {stack_args}) AS (percent, amount_estimate)",
    ).select("month", "percent", "row_count", "amount_estimate")


def approx_busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses and estimate their balance update counts.

    Every address with at least 1% of the updates is listed, and none with less than 0.5%.
    """
    updates = read_table(spark, data_dir, "balance_updates")
    addresses = updates.select(balance_update_address().alias("address")).filter(
        "address IS NOT NULL"
    )
    partial_sketches = (
        addresses.select("address", _merge_group_id())
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(address, {_MAX_TRACKED_ADDRESSES}) AS sketch"
            ),
            F.count("*").alias("updates"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ADDRESSES}) AS sketch"),
        F.sum("updates").alias("total_updates"),
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {_MAX_TRACKED_ADDRESSES})"
    frequent = merged.selectExpr(
        f"inline({top_k_expr}) AS (address, update_estimate)", "total_updates"
    )
    return frequent.filter(
        F.col("update_estimate") >= F.col("total_updates") * _HEAVY_HITTER_SHARE
    )
