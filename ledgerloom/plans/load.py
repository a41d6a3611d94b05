"""Full loads from landed JSON lines into typed, day-partitioned tables.

All loaders, including the incremental and streaming ones, write the same layout: the declared
columns plus ``folder_date`` (the row's source folder), partitioned by ``block_date`` (the date of
its timestamp). Each records the loaded folders in the table metadata, so any can run after another.
"""

import logging
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.audits.checks import run_daily_checks
from ledgerloom.concurrency import map_concurrently, run_concurrently
from ledgerloom.functions.dates import day_range, utc_today, with_block_date
from ledgerloom.operators.sizing import repartition_if_small
from ledgerloom.plans.export import export_days
from ledgerloom.plans.outcomes import (
    LoadReport,
    TaskOutcome,
    TaskState,
    run_load_checks,
    load_on_arrival,
)
from ledgerloom.schemas import (
    LANDED_SCHEMAS,
    LANDED_TABLES,
    OPERATION_KINDS,
    is_declared,
)
from ledgerloom.scratch import Scratch, new_scratch_path
from ledgerloom.sinks.landing import restore_landing_area
from ledgerloom.sinks.warehouse import DAY_PARTITION_COLUMNS, OPERATIONS_VIEW, Warehouse
from ledgerloom.sources.landing import LandingArea, read_landed_lines
from ledgerloom.sources.lines import (
    BadLineError,
    decode_lines,
    split_valid_and_rejected,
    strict_rows,
)
from ledgerloom.sources.tables import read_table
from ledgerloom.stored_table import StoredTable

_log = logging.getLogger(__name__)


def get_loaded_folders(table: StoredTable) -> set[date]:
    """Return the dates of the landing folders already loaded into the table."""
    return set(map(date.fromisoformat, table.notes.get("folders", [])))


def serialize_folder_dates(folder_dates: Iterable[date]) -> list[str]:
    """Convert folder dates to sorted, distinct ISO strings for the table metadata."""
    return sorted({folder_date.isoformat() for folder_date in folder_dates})


def get_added_columns(table: StoredTable, table_name: str) -> StructType:
    """Return the stored table's declared columns that are not in its built-in schema."""
    base_columns = LANDED_SCHEMAS[table_name].names
    fields = table.schema if table.version else []
    return StructType(
        [
            field
            for field in fields
            if is_declared(field) and field.name not in base_columns
        ]
    )


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores invalid lines, partitioned by source folder."""
    return f"{table}_quarantine"


def with_folder_date(lines: DataFrame) -> DataFrame:
    """Copy ``block_date`` to ``folder_date`` before it is recomputed from the row's timestamp."""
    return lines.withColumn("folder_date", F.col("block_date"))


def load_fail_fast(landing: LandingArea, table: str, warehouse: Warehouse) -> int:
    """Overwrite a table with all its landed lines in a single pass and return the row count.

    An invalid line aborts the write with ``BadLineError`` and leaves the table unchanged.
    """
    folder_dates = landing.landed_days(table)
    lines = with_folder_date(landing.lines(table, folder_dates))
    added_columns = get_added_columns(warehouse.stored(table), table)
    with strict_rows(lines, table, "folder_date", added=added_columns) as df:
        warehouse.replace_by_day(
            table, df, folders=serialize_folder_dates(folder_dates)
        )
    return warehouse.stored(table).read().count()


def load_leniently(lines: DataFrame, table: str, warehouse: Warehouse) -> None:
    """Overwrite a table with its valid lines and its quarantine table with the raw invalid ones."""
    table_lines = with_folder_date(
        repartition_if_small(lines.filter(F.col("table_name") == table))
    )
    added_columns = get_added_columns(warehouse.stored(table), table)
    with Scratch(warehouse.spark, "lines") as scratch:
        split = split_valid_and_rejected(
            table_lines, table, scratch, "line_id", "folder_date", added=added_columns
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_by_day(
                table, split.good, folders=serialize_folder_dates(split.folders)
            ),
            lambda: warehouse.stored(quarantine_table_name(table)).replace(
                split.bad, DAY_PARTITION_COLUMNS
            ),
        )


def load_day(
    landing: LandingArea,
    warehouse: Warehouse,
    ds: date,
    timeout: timedelta = timedelta(0),
) -> LoadReport:
    """Fully reload each table once its file for ``ds`` lands, then run the data quality checks.

    If a table's file is still missing after ``timeout`` or its load fails, the table is left
    unchanged and only the view and checks that depend on it are skipped.
    """
    table_report = load_on_arrival(
        landing, ds, timeout, lambda t: load_fail_fast(landing, t, warehouse)
    )
    blocks = warehouse.table("blocks") if table_report.are_done("blocks") else None
    operations = None
    view_outcome = TaskOutcome(TaskState.SKIPPED)
    if table_report.succeeded:
        operations = warehouse.replace_operations_view(OPERATION_KINDS)
        view_outcome = TaskOutcome(TaskState.DONE, operations.count())
    check_outcomes = run_load_checks(blocks, operations, ds)
    report = LoadReport(
        table_report.tasks | {OPERATIONS_VIEW: view_outcome} | check_outcomes
    )
    report.log_problems()
    return report


def rebuild(
    node_blocks: DataFrame, landing: LandingArea, warehouse: Warehouse
) -> DataFrame:
    """Export all days, load all tables from the files, and return the last day's check results."""
    days = day_range(node_blocks)
    export_days(node_blocks, days, landing)
    map_concurrently(
        landing.spark,
        LANDED_TABLES,
        lambda table: load_fail_fast(landing, table, warehouse),
    )
    operations = warehouse.replace_operations_view(OPERATION_KINDS)
    return run_daily_checks(
        warehouse.table("blocks"), operations, max(days, default=None)
    )


def open_landing(spark: SparkSession, data_dir: str, *tables: str) -> LandingArea:
    """Open the landing area in ``data_dir``, or restore one from ``landed_lines`` if absent."""
    landing = LandingArea(spark, data_dir)
    if landing.storage.has_files(landing.export_folder):
        return landing
    return restore_landing_area(read_landed_lines(spark, data_dir, *tables))


def daily_load(spark: SparkSession, data_dir: str, ds: date | None = None) -> DataFrame:
    """Run the load for ``ds`` (default: today) in a new namespace and return each task's state."""
    landing = open_landing(spark, data_dir, *LANDED_TABLES)
    report = load_day(landing, Warehouse.temporary(spark), ds or utc_today())
    return report.to_frame(spark).select("task", "state", "row_count")


def export_load_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, load and validate a node's blocks in a scratch location; return the check results."""
    landing = LandingArea(spark, new_scratch_path(spark, "export"))
    node_blocks = read_table(spark, data_dir, "node_blocks")
    return rebuild(node_blocks, landing, Warehouse.temporary(spark)).drop("message")


def strict_load_balance_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load balance updates atomically. On an invalid line, log the error and return no rows."""
    table = "balance_updates"
    warehouse = Warehouse.temporary(spark)
    landing = open_landing(spark, data_dir, table)
    try:
        load_fail_fast(landing, table, warehouse)
    except BadLineError as error:
        _log.error("nothing was loaded: %s", error)
        return with_block_date(
            decode_lines(landing.lines(table, []), LANDED_SCHEMAS[table])
        )
    return warehouse.table(table).drop("folder_date")


def load_with_quarantine(
    spark: SparkSession, data_dir: str, table: str = "transaction_operations"
) -> DataFrame:
    """Load a table's valid lines, quarantine the invalid ones, and return the loaded rows."""
    warehouse = Warehouse.temporary(spark)
    load_leniently(read_landed_lines(spark, data_dir, table), table, warehouse)
    return warehouse.table(table).drop("block_date", "folder_date")
