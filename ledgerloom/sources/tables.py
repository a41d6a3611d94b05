"""Read ledger tables stored in a data directory as ``{table}`` or ``{table}.parquet``.

A table is either a single Parquet file or a directory of them. A ``Warehouse`` location is also a
valid data directory, so every report can run directly on the output of the load jobs.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.errors import LedgerError
from ledgerloom.functions.dates import ONE_DAY, is_before_day, with_block_date
from ledgerloom.functions.ledger import is_transfer
from ledgerloom.journal import Journal
from ledgerloom.schemas import (
    COMMON_COLUMNS,
    OPERATION_KINDS,
    TABLE_SCHEMAS,
    operation_table,
)
from ledgerloom.storage import Storage
from ledgerloom.stored_table import StoredTable

_SUFFIX = ".parquet"


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path to a table's data files (the current version for a warehouse table)."""
    return _resolve_table(spark, data_dir, table)[0]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, if any, plus ``block_date`` if partitioned by day."""
    path, schema = _resolve_table(spark, data_dir, table)
    if table in TABLE_SCHEMAS:
        partition_fields = [
            field for field in schema or [] if field.name == "block_date"
        ]
        schema = StructType([*TABLE_SCHEMAS[table], *partition_fields])
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _resolve_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[str, StructType | None]:
    if found := _find_table(spark, data_dir, table):
        return found
    raise LedgerError(f"{data_dir} holds no table {table}")


def _find_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[str, StructType | None] | None:
    """Return a table's path and warehouse schema (if recorded), or None if it does not exist."""
    storage = Storage(spark, data_dir)
    if storage.exists(path := f"{data_dir}/{table}{_SUFFIX}"):
        return path, None
    stored_table = StoredTable(spark, path := f"{data_dir}/{table}")
    if stored_table.version:
        return stored_table.live_folder, stored_table.schema
    if stored_table.exists or storage.exists(f"{path}/_SUCCESS"):
        return path, None
    if link := _read_table_links(storage, data_dir).get(table):
        return link["folder"], StructType.fromJson(link["schema"])
    return None


def _read_table_links(storage: Storage, data_dir: str) -> dict[str, dict]:
    return Journal(storage, data_dir).state.get("links", {})


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all transactions, regardless of status."""
    return read_table(spark, data_dir, "transaction_operations")


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions that transferred funds from one known address to another."""
    return read_transactions(spark, data_dir).filter(is_transfer())


def list_stored_kinds(spark: SparkSession, data_dir: str) -> list[str]:
    """List the operation kinds that have a table in the data directory."""
    storage = Storage(spark, data_dir)
    table_names = {name.removesuffix(_SUFFIX) for name in storage.names(data_dir)}
    table_names |= _read_table_links(storage, data_dir).keys()
    candidate_kinds = [
        kind for kind in OPERATION_KINDS if operation_table(kind) in table_names
    ]
    # A failed initial write leaves a directory but no committed table.
    kinds = [
        kind
        for kind in candidate_kinds
        if _find_table(spark, data_dir, operation_table(kind))
    ]
    if not kinds:
        raise LedgerError(f"{data_dir} holds no operation table")
    return kinds


def read_operation_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read every operation table in the data directory, keyed by operation kind."""
    kinds = list_stored_kinds(spark, data_dir)
    return {kind: read_table(spark, data_dir, operation_table(kind)) for kind in kinds}


def read_with_operation_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read the given tables plus every stored operation table, keyed by table name."""
    table_names = [*tables, *map(operation_table, list_stored_kinds(spark, data_dir))]
    return {name: read_table(spark, data_dir, name) for name in table_names}


def union_tagged(
    tables: Mapping[str, DataFrame], tag_column: str, *columns: str
) -> DataFrame:
    """Union ``columns`` of batch or streaming tables, with each table's key in ``tag_column``."""
    tagged_dfs = [
        df.selectExpr(*columns).withColumn(tag_column, F.lit(key))
        for key, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def union_operations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the common columns of operation tables keyed by kind, adding ``operation_kind``.

    ``block_date`` is included so that filtering on it prunes every day-partitioned table.
    """
    dated_tables = {
        kind: df if "block_date" in df.columns else with_block_date(df)
        for kind, df in tables.items()
    }
    return union_tagged(dated_tables, "operation_kind", *COMMON_COLUMNS, "block_date")


def read_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all operations in the data directory, with their common columns and kind."""
    return union_operations(read_operation_tables(spark, data_dir))


def filter_through_day(df: DataFrame, day: date | None) -> DataFrame:
    """Keep rows with a timestamp on or before the UTC ``day``, or null. No-op if ``day`` is None.

    Spark cannot infer that ``block_date`` is derived from ``timestamp``, so a day-partitioned
    table is filtered on both columns to prune later partitions.
    """
    if day is None:
        return df
    if "block_date" in df.columns:
        df = df.filter(F.col("block_date").isNull() | (F.col("block_date") <= day))
    return df.filter(F.col("timestamp").isNull() | is_before_day(day + ONE_DAY))


def filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Keep rows with a timestamp in the inclusive UTC date range; see ``filter_through_day``."""
    if "block_date" in df.columns:
        df = df.filter(F.col("block_date").between(start_date, end_date))
    return df.filter(~is_before_day(start_date) & is_before_day(end_date + ONE_DAY))
