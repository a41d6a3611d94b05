"""Denormalize the ledger tables into one nested record per signed operation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.functions.ledger import is_effective_update, balance_update_address
from ledgerloom.operators.frames import union_by_name
from ledgerloom.schemas import OPERATION_INDEXES
from ledgerloom.sinks.landing import to_json_line
from ledgerloom.sources.tables import read_operation_tables, read_table

_OPERATION_KEYS = ["block_hash", "operation_hash"]
_CONTENT_COLUMNS = ["content_index", "internal_operation_index", "kind", "status"]


def operation_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a receipt per operation with all its contents, fees and net balance change per address.

    Exact duplicate rows count once. Columns used only for comparison are shuffled as SHA-256
    digests: the content columns omitted from the receipt, and the two hashes that link a balance
    update to its operation. Balance updates without a matching operation are excluded.
    """
    content_dfs = [
        _select_receipt_columns(df).withColumn("kind", F.lit(kind))
        for kind, df in read_operation_tables(spark, data_dir).items()
    ]
    contents = (
        union_by_name(*content_dfs)
        .distinct()
        .withColumn("operation", _digest(*_OPERATION_KEYS))
    )
    updates = read_table(spark, data_dir, "balance_updates")
    net_changes = (
        updates.filter(is_effective_update() & F.col("operation_hash").isNotNull())
        .filter(balance_update_address().isNotNull())
        .withColumn("operation", _digest(*_OPERATION_KEYS))
        .drop(*_OPERATION_KEYS)
        .transform(_deduplicate_updates)
        .groupBy("operation", balance_update_address().alias("address"))
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .selectExpr("*", "bigint(NULL) AS fee", "string(NULL) AS status")
    )
    content_struct = F.when(F.col("kind").isNotNull(), F.struct(*_CONTENT_COLUMNS))
    change_struct = F.when(F.col("kind").isNull(), F.struct("address", "change"))
    return (
        union_by_name(contents, net_changes)
        .groupBy("operation")
        .agg(
            *(F.min(name).alias(name) for name in [*_OPERATION_KEYS, "level"]),
            F.sort_array(F.collect_list(content_struct)).alias("contents"),
            sum_or_zero("fee").alias("fee"),
            F.sort_array(F.collect_list(change_struct)).alias("changes"),
        )
        .filter("size(contents) > 0")
        .drop("operation")
    )


def _digest(*columns: str) -> Column:
    return F.unhex(F.sha2(to_json_line(*columns), 256))


def _select_receipt_columns(contents: DataFrame) -> DataFrame:
    """Keep the receipt columns and replace the rest with a digest used for deduplication."""
    other_columns = contents.drop(
        *_OPERATION_KEYS, *_CONTENT_COLUMNS, "level", "fee"
    ).columns
    return contents.withColumn("others", _digest(*other_columns)).drop(*other_columns)


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate balance updates, co-locating those of each operation content in one partition.

    Co-located updates compress well and are partially aggregated before the next shuffle. Each
    content has few updates, so a large operation still spreads across all partitions. ``distinct``
    would buffer the rows twice after this repartition.
    """
    # Without an explicit count, Spark coalesces partitions by compressed size and overloads tasks.
    num_partitions = int(updates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = updates.repartition(
        num_partitions, "operation", "level", *OPERATION_INDEXES
    )
    row_number = F.row_number().over(
        Window.partitionBy(updates.columns).orderBy("level")
    )
    return repartitioned.withColumn("copy", row_number).filter("copy = 1").drop("copy")
