"""Stream landed lines into their tables and quarantine the invalid ones.

The tables use the same layout as every other loader. Each micro-batch appends files to the
affected day partitions without rewriting any, so the tables should be compacted periodically.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.concurrency import map_concurrently
from ledgerloom.operators.frames import create_literal_df, union_by_name
from ledgerloom.plans.load import (
    get_added_columns,
    serialize_folder_dates,
    get_loaded_folders,
    quarantine_table_name,
    with_folder_date,
)
from ledgerloom.schemas import LANDED_SCHEMAS, LANDED_TABLES
from ledgerloom.scratch import Scratch
from ledgerloom.sinks.warehouse import DAY_PARTITION_COLUMNS, rebalance_by_day
from ledgerloom.sources.lines import validate_lines, decode_lines, is_valid_line
from ledgerloom.stored_table import StoredTable
from ledgerloom.streaming.runner import start


def route_lines(lines: DataFrame, batch: int, tables_folder: str) -> None:
    """Write one micro-batch. Each table commits the batch ID with its data, so replays are skipped.

    Lines are validated once and partitioned by destination, so each write reads only its own rows.
    """
    spark = lines.sparkSession
    routing_columns = ["table_name", "verdict"]
    validated_df = validate_lines(lines).withColumn(
        "verdict", F.when(is_valid_line(), "good").otherwise("bad")
    )
    with Scratch(spark, "batch") as scratch:
        routed_df, partitions = scratch.keep_measured(
            validated_df.hint("rebalance", *routing_columns),
            F.collect_set(F.struct(*routing_columns, "block_date")),
            *routing_columns,
        )

        def write_destination(destination: tuple[str, str]) -> None:
            table, verdict = destination
            target_name = table if verdict == "good" else quarantine_table_name(table)
            target_table = StoredTable(spark, f"{tables_folder}/{target_name}")
            target_table.finish()
            if target_table.notes.get("last_batch", -1) >= batch:
                return
            df = routed_df.filter(
                (F.col("table_name") == table) & (F.col("verdict") == verdict)
            )
            df = df.drop("verdict")
            if verdict == "good":
                schema = LANDED_SCHEMAS[table]
                added_columns = get_added_columns(target_table, table)
                df = decode_lines(
                    with_folder_date(df), schema, "folder_date", added=added_columns
                )
                df = rebalance_by_day(df)
            folder_dates = {
                partition.block_date
                for partition in partitions
                if partition[:2] == destination
            }
            metadata = {
                "last_batch": batch,
                "folders": serialize_folder_dates(
                    get_loaded_folders(target_table) | folder_dates
                ),
            }
            if target_table.exists:
                target_table.append(df, **metadata)
            else:
                target_table.replace(df, DAY_PARTITION_COLUMNS, **metadata)

        map_concurrently(
            spark,
            sorted({partition[:2] for partition in partitions}),
            write_destination,
        )


def follow_landing(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Route a stream of landed lines into the warehouse at ``{folder}/tables``."""
    return start(
        lines, partial(route_lines, tables_folder=f"{folder}/tables"), folder, every
    )


def read_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows loaded and lines rejected so far, per table and landing date."""
    dfs = [
        create_literal_df(spark, [], "table_name string, block_date date, level bigint")
    ]
    for table in LANDED_TABLES:
        if (loaded_table := StoredTable(spark, f"{folder}/tables/{table}")).exists:
            loaded_df = loaded_table.read().selectExpr(
                "folder_date AS block_date", "level"
            )
            dfs.append(loaded_df.withColumn("table_name", F.lit(table)))
        if (
            quarantine_table := StoredTable(
                spark, f"{folder}/tables/{quarantine_table_name(table)}"
            )
        ).exists:
            dfs.append(quarantine_table.read().select("table_name", "block_date"))
    by_table_and_date = union_by_name(*dfs).groupBy("table_name", "block_date")
    return by_table_and_date.agg(
        F.count("level").alias("loaded_count"),
        F.expr("count_if(level IS NULL) AS rejected_count"),
        F.max("level").alias("max_level"),
    )
