"""Streaming jobs over operations: hourly volume, a deduplicated feed and block completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.functions.dates import is_in_dates, utc_month, with_block_date
from ledgerloom.functions.ledger import is_applied, is_failed
from ledgerloom.operators.frames import union_by_name
from ledgerloom.schemas import BLOCK_COLUMNS, OPERATION_INDEXES
from ledgerloom.scratch import NO_SUCCESS_FILE, Scratch
from ledgerloom.settings import overridden
from ledgerloom.sinks.merged_table import MergedTable
from ledgerloom.storage import Storage
from ledgerloom.streaming.runner import start, start_merge_stream

OPERATION_KEY_COLUMNS = (*BLOCK_COLUMNS, "operation_hash", *OPERATION_INDEXES)
"""Columns that, together with the operation kind, uniquely identify an operation."""

_FEED_SCHEMA = (
    "operation_kind string, level bigint, timestamp timestamp, block_hash string,"
    f" operation_hash string, {', '.join(f'{name} bigint' for name in OPERATION_INDEXES)},"
    " block_date date, month date"
)

# Every state store partition writes files in every micro-batch, however few rows it holds.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def open_volume_table(spark: SparkSession, folder: str) -> MergedTable:
    """Open the table of latest metrics per hour. Counts only grow, so the highest is the latest."""
    count_columns = ["transaction_count", "applied_count", "failed_count"]
    metric_columns = [*count_columns, "volume", "fee_sum", "max_amount"]

    def get_latest_metrics(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("hour_start").agg(
            F.max(F.struct(*metric_columns)).alias("fullest")
        )
        return latest_df.select("hour_start", "fullest.*")

    schema = "hour_start timestamp, " + ", ".join(
        f"{name} bigint" for name in metric_columns
    )
    return MergedTable(
        spark, f"{folder}/hours", schema, "hour_start", get_latest_metrics
    )


def follow_volume(
    transactions: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts and volume per UTC hour. One state row per hour needs no watermark."""
    applied_amount = F.when(is_applied(), F.col("amount"))
    hourly_df = transactions.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count("*").alias("transaction_count"),
        F.count_if(is_applied()).alias("applied_count"),
        F.count_if(is_failed()).alias("failed_count"),
        sum_or_zero(applied_amount).alias("volume"),
        sum_or_zero("fee").alias("fee_sum"),
        F.max(applied_amount).alias("max_amount"),
    )
    changes = hourly_df.selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    spark = transactions.sparkSession
    with overridden(spark, _SMALL_STATE_CONF):
        return start_merge_stream(
            changes, open_volume_table(spark, folder), folder, every
        )


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the operation feed, including ``block_date`` and the ``month`` partition column."""
    return spark.read.schema(_FEED_SCHEMA).parquet(f"{folder}/feed")


def append_unseen(operations: DataFrame, folder: str) -> None:
    """Idempotently append the operations that are not yet in the feed.

    Duplicates share the original's timestamp, so only the batch's dates are scanned. Deduplicating
    against the feed itself means executors need not keep every past operation in state.
    """
    spark = operations.sparkSession
    key_columns = ["operation_kind", *OPERATION_KEY_COLUMNS]
    with Scratch(spark, "batch") as scratch:
        distinct_df = with_block_date(operations.select(key_columns).distinct())
        batch_df, batch_dates = scratch.keep_measured(
            distinct_df, F.collect_set("block_date")
        )
        month_filter = is_in_dates("month", {day.replace(day=1) for day in batch_dates})
        existing_df = read_feed(spark, folder).filter(
            month_filter & is_in_dates("block_date", batch_dates)
        )
        join_condition = " AND ".join(
            f"batch.{name} <=> seen.{name}" for name in key_columns
        )
        new_df = batch_df.alias("batch").join(
            existing_df.alias("seen"), F.expr(join_condition), "anti"
        )
        rebalanced_df = new_df.withColumn("month", utc_month()).hint(
            "rebalance", "block_date"
        )
        writer = rebalanced_df.sortWithinPartitions(
            "month", "timestamp"
        ).write.partitionBy("month")
        writer.options(**NO_SUCCESS_FILE).parquet(f"{folder}/feed", mode="append")


def follow_operations(
    operations: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream of operations, tagged by kind, to a deduplicated feed."""
    Storage(operations.sparkSession, folder).make_folder(f"{folder}/feed")
    return start(
        operations, lambda batch_df, _: append_unseen(batch_df, folder), folder, every
    )


def open_completeness_table(spark: SparkSession, folder: str) -> MergedTable:
    """Open the table of expected and received operation counts and completeness per block."""

    def compute_completeness(df: DataFrame) -> DataFrame:
        block_counts = df.groupBy("block_hash").agg(
            F.max("expected").alias("expected"), F.sum("received").alias("received")
        )
        state_expr = """CASE WHEN expected IS NULL THEN 'no_block' WHEN received < expected THEN 'short'
            WHEN received > expected THEN 'excess' ELSE 'complete' END"""
        return block_counts.withColumn("state", F.expr(state_expr))

    schema = "block_hash string, expected bigint, received bigint, state string"
    return MergedTable(
        spark, f"{folder}/blocks", schema, "block_hash", compute_completeness
    )


def follow_completeness(
    blocks: DataFrame, operations: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count each block's distinct operations, regardless of which stream is ahead.

    Deduplication state is kept in RocksDB, keyed by block hash, kind and operation indexes. Each
    micro-batch therefore looks up only its own keys, and a skewed block is spread across all tasks.
    """
    spark = blocks.sparkSession
    # Unlike dropDuplicates, an aggregation merges duplicates before the shuffle. current_timestamp
    # returns the batch time, even on replay, so a key is new if it has only one batch time.
    operation_keys = (
        operations.withColumn("batch_time", F.current_timestamp())
        .groupBy("block_hash", "operation_kind", *OPERATION_INDEXES)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    changes = union_by_name(
        blocks.selectExpr(
            "block_hash", "number_of_operations AS expected", "0L AS received"
        ),
        operation_keys.filter("is_new").selectExpr("block_hash", "1L AS received"),
    )
    with overridden(spark, _ROCKSDB_STATE_CONF):
        return start_merge_stream(
            changes, open_completeness_table(spark, folder), folder, every
        )
