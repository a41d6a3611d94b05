"""Warehouse maintenance: the operations view, full reloads and deduplication."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.concurrency import map_concurrently
from ledgerloom.functions.dates import utc_date, with_block_date
from ledgerloom.functions.sql_text import complex_literal
from ledgerloom.operators.frames import create_literal_df
from ledgerloom.operators.sizing import estimate_partition_count, estimate_row_bytes
from ledgerloom.settings import TASK_BYTES
from ledgerloom.sinks.warehouse import (
    DAY_PARTITION_COLUMNS,
    OPERATIONS_VIEW,
    Warehouse,
    build_operations_query,
    sort_for_storage,
)
from ledgerloom.sources.tables import (
    read_with_operation_tables,
    list_stored_kinds,
    table_path,
    union_tagged,
)

ORIGIN_COLUMNS = ("folder_date", "line_id")
"""Lineage columns added by the loaders. They are ignored when identifying duplicates."""

_TASK_RANGE_TYPE = "struct<first: int, count: int>"


def reload_updates(balance_updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fully overwrite the day-partitioned balance updates and summarize the resulting partitions."""
    warehouse.replace_by_day("balance_updates", balance_updates)
    return summarize_updates_by_day(warehouse.table("balance_updates"))


def summarize_updates_by_day(balance_updates: DataFrame) -> DataFrame:
    """Return the row count, level range and net change for each day."""
    return balance_updates.groupBy("block_date").agg(
        F.count("*").alias("row_count"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
        F.sum("change").alias("net_change"),
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all non-lineage columns, keeping the minimum of each lineage column."""
    lineage_columns = [name for name in ORIGIN_COLUMNS if name in df.columns]
    if not lineage_columns:
        return df.distinct()
    grouped = df.groupBy(df.drop(*lineage_columns).columns)
    return grouped.agg(*(F.min(name).alias(name) for name in lineage_columns)).select(
        df.columns
    )


def deduplicate_by_day(df: DataFrame, day_sizes: Mapping[str | None, int]) -> DataFrame:
    """Apply ``deduplicate_rows`` and prepare for a day-partitioned write in a single shuffle.

    Rows are partitioned by day, and large days are split further by a hash of the row values. This
    co-locates duplicates and keeps few days in each task. ``day_sizes`` are in bytes, with undated
    rows under None. They determine the task count, so task size does not grow with the table.
    """
    task_ranges, num_tasks = _assign_days_to_tasks(
        day_sizes, TASK_BYTES.of(df.sparkSession), estimate_partition_count(df)
    )
    undated_sql = complex_literal(
        task_ranges.pop(None, {"first": 0, "count": 1}), _TASK_RANGE_TYPE
    )
    entries = [
        {"day": day, "place": task_range} for day, task_range in task_ranges.items()
    ]
    dated_sql = complex_literal(
        entries, f"array<struct<day: date, place: {_TASK_RANGE_TYPE}>>"
    )
    range_col = F.expr(
        f"coalesce(try_element_at(map_from_entries({dated_sql}), block_date), {undated_sql})"
    )
    bucket = F.pmod(F.xxhash64(*df.drop(*ORIGIN_COLUMNS).columns), range_col["count"])
    assigned_df = with_block_date(df).withColumn(
        "_task", range_col["first"] + bucket.cast("int")
    )
    return sort_for_storage(
        deduplicate_rows(assigned_df.repartitionById(num_tasks, "_task")).drop("_task")
    )


def _assign_days_to_tasks(
    day_sizes: Mapping[str | None, int], task_bytes: int, target_tasks: int
) -> tuple[dict[str | None, dict[str, int]], int]:
    """Return each day's task range (``first``, ``count``) and the total number of tasks.

    Only days larger than ``task_bytes`` are split. Smaller days are packed into shared tasks,
    unless that would produce far fewer tasks than ``target_tasks``.
    """
    capacity = min(task_bytes, sum(day_sizes.values()) // target_tasks)
    task_ranges, num_tasks, remaining_bytes = {}, 0, 0
    for day in sorted(day_sizes, key=str):
        count = -(-day_sizes[day] // task_bytes)
        if day_sizes[day] > remaining_bytes:
            num_tasks = num_tasks + count
            remaining_bytes = capacity
        remaining_bytes -= day_sizes[day]
        task_ranges[day] = {"first": num_tasks - count, "count": count}
    return task_ranges, max(num_tasks, 1)


def deduplicate(tables: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Deduplicate and write each table, and return the before and after row counts per day.

    The inputs may be the warehouse's own tables, in which case loaded-folder metadata is preserved.
    """
    sized_tables = {
        name: df.withColumn("_bytes", estimate_row_bytes(df))
        for name, df in tables.items()
    }
    row_sizes = union_tagged(sized_tables, "table_name", "timestamp", "_bytes")
    day_stats = (
        row_sizes.groupBy("table_name", utc_date())
        .agg(F.count("*"), F.sum("_bytes"))
        .collect()
    )

    def rewrite_table(name: str) -> DataFrame:
        day_sizes = {
            day and str(day): size for table, day, _, size in day_stats if table == name
        }
        stored_table = warehouse.stored(name)
        metadata = stored_table.notes if "folder_date" in tables[name].columns else {}
        stored_table.replace(
            deduplicate_by_day(tables[name], day_sizes),
            DAY_PARTITION_COLUMNS,
            **metadata | {"distinct": True},
        )
        return stored_table.read()

    written_df = union_tagged(
        map_concurrently(warehouse.spark, tables, rewrite_table),
        "table_name",
        "block_date",
    )
    counts_after = written_df.groupBy("table_name", "block_date").agg(
        F.count("*").alias("rows_after")
    )
    schema = "table_name string, block_date date, rows_before bigint"
    counts_before = create_literal_df(
        warehouse.spark, [row[:3] for row in day_stats], schema
    )
    counts = counts_before.join(
        counts_after, ["table_name", "block_date"], "left"
    ).fillna(0)
    return counts.withColumn("rows_removed", F.expr("rows_before - rows_after"))


def deduplicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loaded tables into a new namespace and return the row counts per day."""
    tables = read_with_operation_tables(spark, data_dir, "balance_updates", "blocks")
    return deduplicate(tables, Warehouse.temporary(spark))


def operations_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the operations view and return the common columns and kind of every operation."""
    warehouse = Warehouse.temporary(spark)
    kinds = list_stored_kinds(spark, data_dir)
    tables = read_with_operation_tables(spark, data_dir)
    has_block_date = all("block_date" in df.columns for df in tables.values())
    warehouse.switch(
        views={OPERATIONS_VIEW: build_operations_query(kinds, has_block_date)},
        links={
            name: (table_path(spark, data_dir, name), tables[name].schema)
            for name in tables
        },
    )
    return warehouse.table(OPERATIONS_VIEW).drop("block_date")
