"""Idempotent incremental loads that ingest new data without reprocessing earlier loads."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.dates import is_in_dates, utc_today, with_block_date
from ledgerloom.operators.frames import union_by_name
from ledgerloom.plans.load import (
    get_added_columns,
    serialize_folder_dates,
    get_loaded_folders,
    open_landing,
    quarantine_table_name,
    with_folder_date,
)
from ledgerloom.plans.outcomes import LoadReport, run_load_checks, load_on_arrival
from ledgerloom.plans.upkeep import deduplicate_rows
from ledgerloom.schemas import LANDED_TABLES, OPERATION_KINDS, operation_table
from ledgerloom.scratch import Scratch
from ledgerloom.sinks.warehouse import (
    DAY_PARTITION_COLUMNS,
    Warehouse,
    rebalance_by_day,
)
from ledgerloom.sources.landing import LandingArea
from ledgerloom.sources.lines import ParsedLines, split_valid_and_rejected
from ledgerloom.stored_table import StoredTable


def load_folders(
    lines_df: DataFrame,
    table_name: str,
    folder_dates: Collection[date],
    warehouse: Warehouse,
    distinct: bool = False,
) -> None:
    """Load valid lines from the given landing folders, replacing rows previously loaded from them.

    Rows are partitioned by the date of their timestamp, and only affected partitions are written.
    Invalid lines are quarantined. With ``distinct``, rows are deduplicated within each partition.
    Otherwise, rows that replace nothing are appended as new files, so late-arriving data does not
    trigger a partition rewrite.
    """
    table = warehouse.stored(table_name)
    batch_df = with_folder_date(
        lines_df.filter(is_in_dates("block_date", folder_dates))
    )
    with Scratch(warehouse.spark, "lines") as scratch:
        parsed = split_valid_and_rejected(
            batch_df,
            table_name,
            scratch,
            "folder_date",
            added=get_added_columns(table, table_name),
        )
        _quarantine(
            warehouse.stored(quarantine_table_name(table_name)), parsed, folder_dates
        )
        affected_days = set(parsed.days)
        metadata = {
            "folders": serialize_folder_dates(
                {*get_loaded_folders(table), *folder_dates}
            ),
            "distinct": distinct,
        }
        if table.exists and (
            get_loaded_folders(table) & set(folder_dates) or not table.notes
        ):
            existing_df = _read_with_folder_date(table).filter(
                is_in_dates("folder_date", folder_dates)
            )
            affected_days |= set(
                existing_df.agg(F.collect_set("block_date")).first()[0]
            )
        elif (
            table.exists
            and affected_days
            and not distinct
            and not _has_rows_from_folders(table, folder_dates, affected_days)
        ):
            extra_columns = set(parsed.good.columns) - set(table.schema.names)
            table.append(rebalance_by_day(parsed.good.drop(*extra_columns)), **metadata)
            return
        merge_into_days(table, parsed.good, folder_dates, affected_days, metadata)


def merge_into_days(
    table: StoredTable,
    df: DataFrame,
    folder_dates: Collection[date],
    days: Collection[date],
    metadata: dict,
) -> None:
    """Rewrite the partitions for ``days``, replacing the rows from ``folder_dates`` with ``df``."""
    if table.exists and not days:
        table.redeclare(table.schema, **metadata)
        return
    if table.exists:
        retained_df = _read_with_folder_date(table).filter(
            is_in_dates("block_date", days)
        )
        retained_df = retained_df.filter(
            F.col("folder_date").isNull() | ~is_in_dates("folder_date", folder_dates)
        )
        df = union_by_name(retained_df, with_block_date(df)).select(table.schema.names)
    df = rebalance_by_day(deduplicate_rows(df) if metadata["distinct"] else df)
    if table.exists:
        table.update(df, _partitions(days), **metadata)
    else:
        table.replace(df, DAY_PARTITION_COLUMNS, **metadata)


def _read_with_folder_date(table: StoredTable) -> DataFrame:
    """Read a table, adding a null ``folder_date`` if it was not loaded from landing folders."""
    if "folder_date" not in table.schema.names:
        *data_fields, partition_field = table.schema
        table.redeclare(
            StructType(data_fields).add("folder_date", "date").add(partition_field)
        )
    return table.read()


def _has_rows_from_folders(
    table: StoredTable, folder_dates: Collection[date], days: Collection[date]
) -> bool:
    """Check whether the partitions for ``days`` contain any rows from ``folder_dates``.

    File statistics can usually answer this query. Table metadata alone is not enough: a table
    created without it has no record of its earliest folders.
    """
    predicate = is_in_dates("block_date", days) & is_in_dates(
        "folder_date", folder_dates
    )
    return not _read_with_folder_date(table).filter(predicate).isEmpty()


def _partitions(days: Collection[date]) -> list[str]:
    return [f"block_date={day}" for day in days]


def _quarantine(
    table: StoredTable, parsed: ParsedLines, folder_dates: Collection[date]
) -> None:
    """Overwrite the folders' quarantined lines, creating the table on the first invalid line."""
    if not table.exists:
        if parsed.bad_count:
            table.replace(parsed.bad, DAY_PARTITION_COLUMNS)
    elif parsed.bad_count or table.partitions() & set(_partitions(folder_dates)):
        table.update(parsed.bad, _partitions(folder_dates))


def load_incremental(
    landing: LandingArea,
    warehouse: Warehouse,
    ds: date,
    timeout: timedelta = timedelta(0),
) -> LoadReport:
    """Run the daily load: ingest new landing folders through ``ds`` and validate the result.

    The first run loads the full history. Each table starts loading as soon as its file for ``ds``
    has landed. Rows are deduplicated, invalid lines are quarantined, and reruns are idempotent.
    """

    def count_rows(table_name: str) -> int:
        table = warehouse.stored(table_name)
        return table.read().count() if table.exists else 0

    def load_new_folders(table_name: str) -> int:
        available_days = {day for day in landing.landed_days(table_name) if day <= ds}
        if new_days := available_days - get_loaded_folders(
            warehouse.stored(table_name)
        ):
            load_folders(
                landing.lines(table_name, new_days),
                table_name,
                new_days,
                warehouse,
                distinct=True,
            )
        return count_rows(table_name)

    load_results = load_on_arrival(landing, ds, timeout, load_new_folders)
    table_outcomes = {
        table_name: (
            outcome
            if load_results.are_done(table_name)
            else replace(outcome, row_count=count_rows(table_name))
        )
        for table_name, outcome in load_results.tasks.items()
    }
    kinds = [
        kind
        for kind in OPERATION_KINDS
        if warehouse.stored(operation_table(kind)).exists
    ]
    operations_df = warehouse.replace_operations_view(kinds) if kinds else None
    check_outcomes = run_load_checks(
        warehouse.table("blocks") if load_results.are_done("blocks") else None,
        (
            operations_df
            if load_results.are_done(*map(operation_table, OPERATION_KINDS))
            else None
        ),
        ds,
    )
    report = LoadReport(table_outcomes | check_outcomes)
    report.log_problems()
    return report


def warehouse_routine(
    spark: SparkSession, data_dir: str, days: Sequence[date] = ()
) -> DataFrame:
    """Run the incremental load in a fresh warehouse for each of ``days`` (default: today)."""
    landing = open_landing(spark, data_dir, *LANDED_TABLES)
    warehouse = Warehouse.temporary(spark)
    report_dfs = [
        load_incremental(landing, warehouse, ds)
        .to_frame(spark)
        .withColumn("ds", F.lit(ds))
        for ds in days or [utc_today()]
    ]
    actual = F.coalesce("actual", "row_count").alias("actual")
    return union_by_name(*report_dfs).select("ds", "task", "state", "expected", actual)
