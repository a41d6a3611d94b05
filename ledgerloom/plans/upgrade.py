"""Schema evolution: add newly exported columns to live tables and backfill them.

Every loader reads the added columns from the stored table's schema, so loads continue unchanged.
Missing or incompatible values in these columns become null and never invalidate a line.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.errors import LedgerError
from ledgerloom.functions.dates import is_in_dates, with_block_date
from ledgerloom.plans.incremental import merge_into_days
from ledgerloom.plans.load import (
    get_added_columns,
    serialize_folder_dates,
    get_loaded_folders,
    with_folder_date,
)
from ledgerloom.schemas import is_required
from ledgerloom.scratch import Scratch
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.lines import parse_valid_rows


def add_columns(table: str, schema: StructType, warehouse: Warehouse) -> list[str]:
    """Add the columns of ``schema`` missing from a day-partitioned table and return their names.

    No data files are rewritten: existing rows read as null until ``backfill_columns`` runs.
    """
    stored_table = warehouse.stored(table)
    if not stored_table.exists:
        raise LedgerError(f"there is no table {warehouse.name(table)}")
    existing_types = {
        field.name.lower(): field.dataType for field in stored_table.schema
    }
    new_fields = [field for field in schema if field.name.lower() not in existing_types]
    for field in schema:
        if existing_types.get(field.name.lower(), field.dataType) != field.dataType:
            raise LedgerError(f"{table}.{field.name} cannot change its type")
    if required_columns := [field.name for field in new_fields if is_required(field)]:
        raise LedgerError(
            f"earlier rows have no value for the required columns {required_columns}"
        )
    if new_fields:
        *data_fields, partition_field = stored_table.schema
        pending_folders = serialize_folder_dates(get_loaded_folders(stored_table))
        stored_table.redeclare(
            StructType([*data_fields, *new_fields, partition_field]),
            unfilled=pending_folders,
        )
    return [field.name for field in new_fields]


def backfill_columns(lines: DataFrame, table: str, warehouse: Warehouse) -> list[date]:
    """Backfill added columns by reprocessing the folders loaded before the schema change.

    Only days with a non-null value in an added column are rewritten and returned. Reruns are no-ops.
    """
    stored_table = warehouse.stored(table)
    pending_folders = set(
        map(date.fromisoformat, stored_table.notes.get("unfilled", []))
    )
    if not pending_folders:
        return []
    added_columns = get_added_columns(stored_table, table)
    pending_lines = with_folder_date(
        lines.filter(is_in_dates("block_date", pending_folders))
    )
    has_value = F.array_max(
        F.array(*(F.col(name).isNotNull() for name in added_columns.names))
    )
    with Scratch(warehouse.spark, "backfill") as scratch:
        df, days = scratch.keep_measured(
            with_block_date(
                parse_valid_rows(
                    pending_lines, table, "folder_date", added=added_columns
                )
            ),
            F.collect_set(F.when(has_value, F.col("block_date"))),
        )
        metadata = {
            "unfilled": [],
            "distinct": stored_table.notes.get("distinct", False),
        }
        merge_into_days(
            stored_table,
            df.filter(is_in_dates("block_date", days)),
            pending_folders,
            days,
            metadata,
        )
    return sorted(days)
