"""Export a node's nested blocks to JSON Lines files, with one folder per table and day."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import (
    day_range,
    days_between,
    is_in_dates,
    utc_date,
    with_block_date,
)
from ledgerloom.schemas import (
    COMMON_COLUMNS,
    LANDED_SCHEMAS,
    LANDED_TABLES,
    RANGE_TABLE,
)
from ledgerloom.scratch import new_scratch_path
from ledgerloom.sinks.landing import LOSSLESS_JSON_OPTIONS, land_lines
from ledgerloom.sources.landing import LandingArea
from ledgerloom.sources.node import (
    flatten_balance_updates,
    flatten_blocks,
    flatten_to_json_lines,
    flatten_operations,
    read_node_blocks,
    deduplicate_blocks,
)
from ledgerloom.sources.tables import filter_date_range, read_table

EXPORTED_TABLES = (*LANDED_TABLES, RANGE_TABLE)

_ENVELOPE_FIELDS = ("hash", "branch", "signature", "result")
"""Fields of a node's operations that are always required to flatten their contents."""

_log = logging.getLogger(__name__)


def block_ranges(blocks_df: DataFrame) -> DataFrame:
    """Return the min and max block level per UTC day, also formatted as ``start,end``."""
    ranges_df = blocks_df.groupBy(utc_date().alias("block_date")).agg(
        F.min("level").alias("start_block"), F.max("level").alias("end_block")
    )
    return ranges_df.withColumn(
        "block_range", F.concat_ws(",", "start_block", "end_block")
    )


def export(node_blocks_df: DataFrame, start: date, end: date, output_dir: str) -> None:
    """Export the days from ``start`` to ``end``, overwriting any existing output for them."""
    landing = LandingArea(node_blocks_df.sparkSession, output_dir)
    export_days(node_blocks_df, days_between(start, end), landing)


def backfill(
    node_blocks_df: DataFrame,
    days: Sequence[date],
    landing: LandingArea,
    days_per_pass: int = 7,
) -> list[date]:
    """Export the ``days`` that are missing or incomplete in the landing area, and return them.

    Batches of ``days_per_pass`` days run sequentially, so an interruption loses at most one batch.
    """
    landed_days = landing.landed()
    incomplete_days = [
        day
        for day in days
        if any(day not in landed_days[table] for table in EXPORTED_TABLES)
    ]
    for offset in range(0, len(incomplete_days), days_per_pass):
        export_days(
            node_blocks_df, incomplete_days[offset : offset + days_per_pass], landing
        )
    return incomplete_days


def export_days(
    node_blocks_df: DataFrame, days: Collection[date], landing: LandingArea
) -> None:
    """Write all tables for ``days`` to the landing area in one pass, then the block ranges."""
    if not days:
        return
    _log.info("exporting %d days from %s to %s", len(days), min(days), max(days))
    land_lines(landing, build_export_lines(node_blocks_df, days), LANDED_TABLES, days)
    ranges_df = block_ranges(_filter_to_days(node_blocks_df, days)).select(
        F.lit(RANGE_TABLE).alias("table_name"),
        "block_date",
        F.col("block_range").alias("line"),
    )
    land_lines(landing, ranges_df, [RANGE_TABLE], days)


def build_export_lines(node_blocks_df: DataFrame, days: Collection[date]) -> DataFrame:
    """Return each JSON ``line`` to export for ``days``, with ``table_name`` and ``block_date``."""
    lines_df = flatten_to_json_lines(
        deduplicate_blocks(_filter_to_days(node_blocks_df, days)), LOSSLESS_JSON_OPTIONS
    )
    return with_block_date(lines_df).drop("timestamp")


def _filter_to_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    in_range_df = with_block_date(filter_date_range(df, min(days), max(days)))
    return in_range_df.filter(is_in_dates("block_date", days))


def export_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a node's blocks as flat rows with their control totals."""
    return flatten_blocks(read_node_blocks(spark, data_dir)).distinct()


def export_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per operation with its position, including internal operations."""
    operation_columns = [
        "source",
        "destination",
        "delegate",
        "amount",
        "fee",
        "status",
        "consumed_gas",
    ]
    node_blocks_df = deduplicate_blocks(
        read_node_blocks(spark, data_dir, *_ENVELOPE_FIELDS, *operation_columns)
    )
    return flatten_operations(node_blocks_df).select(
        *COMMON_COLUMNS, "operation_kind", *operation_columns
    )


def export_balance_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the balance updates from all four locations in a node's blocks into one table."""
    fields = [
        *_ENVELOPE_FIELDS,
        "balance_updates",
        *LANDED_SCHEMAS["balance_updates"].names,
    ]
    return flatten_balance_updates(
        deduplicate_blocks(read_node_blocks(spark, data_dir, *fields))
    )


def block_range_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's first and last loaded block level, the range its export covers."""
    return block_ranges(read_table(spark, data_dir, "blocks"))


def daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all days to a fresh folder; return row counts and level ranges per table and day."""
    node_blocks_df = read_table(spark, data_dir, "node_blocks")
    landing = LandingArea(spark, new_scratch_path(spark, "export"))
    export_days(node_blocks_df, day_range(node_blocks_df), landing)
    lines_df = landing.all_lines(LANDED_TABLES).selectExpr(
        "*", "bigint(get_json_object(line, '$.level')) AS level"
    )
    return lines_df.groupBy("table_name", "block_date").agg(
        F.count("line").alias("row_count"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
    )
