"""Network traffic: the largest transactions, and counts, volumes and fees over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.functions.dates import explode_periods, utc_date
from ledgerloom.functions.ledger import is_applied, is_signed
from ledgerloom.operators.calendar import fill_missing_days
from ledgerloom.operators.ranks import percentile, top_n, with_ranks
from ledgerloom.sources.tables import read_operations, read_transactions

# Maps each column of the daily operation mix to the operation kind it counts.
_OPERATION_KINDS_BY_COLUMN = {
    "transactions": "transaction",
    "endorsements": "endorsement",
    "delegations": "delegation",
    "originations": "origination",
    "ballots": "ballot",
    "proposals": "proposals",
}


def biggest_transactions(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """The applied transactions with the largest amounts; ties follow the other columns in order.

    A first scan of the amounts alone finds the smallest that makes the list. With that as a
    filter, the wide columns are read only from the few row groups that hold such an amount.
    """
    applied = read_transactions(spark, data_dir).filter(is_applied()).drop("block_date")
    amount_desc = F.desc_nulls_last("amount")
    top_amounts = top_n(applied.select("amount").dropna(), [amount_desc], limit)
    top_count, threshold = top_amounts.agg(F.count("*"), F.min("amount")).first()
    if top_count == limit:
        applied = applied.filter(F.col("amount") >= threshold)
    tiebreakers = [name for name in applied.columns if name != "amount"]
    return top_n(applied, [amount_desc, *tiebreakers], limit)


def daily_operation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operations by kind, internal operations and distinct batches per day."""
    kind_counts = [
        F.count_if(F.col("operation_kind") == kind).alias(name)
        for name, kind in _OPERATION_KINDS_BY_COLUMN.items()
    ]
    batches = (
        read_operations(spark, data_dir)
        .groupBy(utc_date().alias("date"), "operation_hash")
        .agg(*kind_counts, F.count("internal_operation_index").alias("internal_count"))
    )
    daily = batches.groupBy("date").agg(
        *(
            F.sum(name).alias(name)
            for name in [*_OPERATION_KINDS_BY_COLUMN, "internal_count"]
        ),
        F.count("operation_hash").alias("batch_count"),
    )
    return fill_missing_days(daily).fillna(0)


def transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts, volume, fees and distinct senders by status per day, month and overall.

    Rows are pre-aggregated by sender, status and day before being exploded to the three grains.
    """
    per_sender = (
        read_transactions(spark, data_dir)
        .groupBy(utc_date().alias("date"), "status", "source")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("amount").alias("amount"),
            F.sum("fee").alias("fee"),
            F.max("amount").alias("largest"),
        )
    )
    return (
        per_sender.select("*", explode_periods("date"))
        .groupBy("grain", "period_start", "status")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            sum_or_zero("amount").alias("amount_sum"),
            sum_or_zero("fee").alias("fee_sum"),
            F.max("largest").alias("max_amount"),
            F.count_distinct("source").alias("sender_count"),
        )
    )


def fee_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of offered fees, separately for plain transfers and calls."""
    signed = (
        read_transactions(spark, data_dir).filter(is_signed()).filter("fee IS NOT NULL")
    )
    histogram = signed.groupBy(
        utc_date().alias("date"), F.isnotnull("parameters").alias("is_call"), "fee"
    ).count()
    return (
        with_ranks(histogram, ["date", "is_call"], "fee")
        .groupBy("date", "is_call")
        .agg(
            F.sum("count").alias("fee_count"),
            *(
                percentile("fee", percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
            F.max("fee").alias("max_fee"),
        )
    )
