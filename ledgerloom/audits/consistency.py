"""Cross-table consistency checks that find missing, duplicate or misplaced rows.

Comparisons by key use a union and an aggregation instead of a join. This takes one shuffle, and
skewed keys are reduced by partial aggregation before it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import credit, debit, sum_or_zero
from ledgerloom.functions.ledger import is_applied, is_signed
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.running import (
    WindowFrame,
    BucketedWindow,
    max_of,
    hierarchical_buckets,
)
from ledgerloom.operators.skew import salted_join
from ledgerloom.schemas import BLOCK_COLUMNS, OPERATION_INDEXES
from ledgerloom.sources.tables import (
    read_operation_tables,
    read_operations,
    read_table,
    read_transactions,
    read_with_operation_tables,
    union_tagged,
)


def operation_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks whose operation count differs from the control total, including missing ones."""
    control_totals = read_table(spark, data_dir, "blocks").selectExpr(
        "block_hash", "level AS block_level", "number_of_operations"
    )
    operations = read_operations(spark, data_dir).selectExpr(
        "block_hash", "level AS operation_level"
    )
    return (
        union_by_name(control_totals, operations)
        .groupBy("block_hash")
        .agg(
            F.coalesce(F.min("block_level"), F.min("operation_level")).alias("level"),
            F.count("block_level").alias("block_rows"),
            sum_or_zero("number_of_operations").alias("expected"),
            F.count("operation_level").alias("actual"),
        )
        .filter("actual != expected")
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose block is missing or differs in level or timestamp, per table and block."""
    tables = read_with_operation_tables(
        spark, data_dir, "balance_updates", "migrations"
    )
    block_refs = union_tagged(tables, "table_name", *BLOCK_COLUMNS).filter(
        "block_hash IS NOT NULL"
    )
    ref_counts = block_refs.groupBy("table_name", *BLOCK_COLUMNS).count()
    blocks = (
        read_table(spark, data_dir, "blocks")
        .groupBy("block_hash")
        .agg(
            F.min("level").alias("block_level"), F.min("timestamp").alias("block_time")
        )
    )
    problem_expr = """CASE WHEN block_level IS NULL THEN 'no_block'
        WHEN level != block_level OR timestamp != block_time THEN 'disagrees' END"""
    return (
        salted_join(ref_counts, blocks, ["block_hash"], "left", skewed_like=block_refs)
        .withColumn("problem", F.expr(problem_expr))
        .filter("problem IS NOT NULL")
        .groupBy("table_name", "block_hash", "problem")
        .agg(F.sum("count").alias("row_count"), F.min("level").alias("min_level"))
    )


def transfer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applied transactions whose amount differs from the balance update credits or debits."""
    key_columns = ["block_hash", *OPERATION_INDEXES]
    transactions = read_transactions(spark, data_dir).filter(is_applied())
    updates = (
        read_table(spark, data_dir, "balance_updates")
        .filter(is_applied())
        .filter("type IN ('operation_result', 'internal_operation_result')")
    )
    combined = union_by_name(
        transactions.selectExpr(*key_columns, "amount", "true AS is_transaction"),
        updates.select(*key_columns, "change"),
    )
    totals = combined.groupBy(key_columns).agg(
        sum_or_zero("amount").alias("amount"),
        F.sum(credit("change")).alias("credited"),
        F.sum(debit("change")).alias("debited"),
        F.bool_or("is_transaction").alias("has_transaction"),
    )
    mismatches = totals.filter(
        "has_transaction AND (credited != amount OR debited != amount)"
    )
    return mismatches.drop("has_transaction")


def fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks where the fees offered by operations differ from those frozen for the baker.

    ``unknown_fees`` counts signed operations with a null fee. If a block has any and its frozen
    fees exceed the known offered fees, the ``finding`` is ``unknown_fee``, as the nulls may explain
    the difference. Any other difference is a ``mismatch``: rows were lost, duplicated or altered.
    """
    columns = ("block_hash", "level", "internal_operation_index", "fee")
    offered_fees = _read_operations_with_columns(spark, data_dir, *columns).withColumn(
        "is_unknown", is_signed() & F.col("fee").isNull()
    )
    finding_expr = (
        "if(unknown_fees > 0 AND frozen > offered, 'unknown_fee', 'mismatch')"
    )
    frozen_fees = (
        read_table(spark, data_dir, "balance_updates")
        .filter(
            "type = 'operation_metadata' AND kind = 'freezer' AND category = 'fees'"
        )
        .select("block_hash", "level", "change")
    )
    return (
        union_by_name(offered_fees, frozen_fees)
        .groupBy("block_hash")
        .agg(
            F.min("level").alias("level"),
            sum_or_zero("fee").alias("offered"),
            sum_or_zero("change").alias("frozen"),
            F.count_if("is_unknown").alias("unknown_fees"),
        )
        .filter("offered != frozen")
        .withColumn("finding", F.expr(finding_expr))
    )


def sender_counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sender's counter sequence, which indicate missing operations.

    All stored operation kinds with a counter are included, since they share one sequence.
    """
    counters = (
        _read_operations_with_columns(spark, data_dir, "source", "counter", "level")
        .filter("source IS NOT NULL AND counter IS NOT NULL")
        .groupBy("source", "counter")
        .agg(F.min("level").alias("first_level"), F.max("level").alias("last_level"))
        .selectExpr(
            "source", "counter", "first_level", "struct(counter, last_level) AS use"
        )
    )
    window = BucketedWindow(
        ["source"], "counter", hierarchical_buckets(spark, "counter")
    )
    return (
        window.add(counters, previous=max_of("use", WindowFrame.EARLIER))
        .filter("previous.counter + 1 < counter")
        .selectExpr(
            "source",
            "previous.counter + 1 AS first_missing",
            "counter - 1 AS last_missing",
            "previous.last_level AS level_before",
            "first_level AS level_after",
        )
    )


def _read_operations_with_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Union the given columns from every operation table that contains all of them."""
    tables = read_operation_tables(spark, data_dir)
    matching_tables = {
        kind: df for kind, df in tables.items() if set(columns) <= set(df.columns)
    }
    return union_tagged(matching_tables, "operation_kind", *columns)
