"""Pre-load audits of the landing area.

Each audit reads either the ``landed_lines`` table of a data directory or, given the root of a
landing area, the landed files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import json_text
from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.functions.dates import utc_today
from ledgerloom.functions.sql_text import complex_literal
from ledgerloom.operators.calendar import build_date_spine, explode_days
from ledgerloom.operators.frames import union_by_name, with_column_evaluated_once
from ledgerloom.operators.running import WindowFrame, window_by_level, max_of
from ledgerloom.operators.sizing import repartition_if_small
from ledgerloom.periods import CALENDAR_START
from ledgerloom.schemas import LANDED_SCHEMAS, LANDED_TABLES, RANGE_TABLE
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.landing import read_landed_folders, read_landed_lines
from ledgerloom.sources.lines import (
    validate_lines,
    filter_data_lines,
    parse_valid_rows,
    is_valid_line,
)

_DECLARED_TABLES = complex_literal(LANDED_TABLES, "array<string>")


def build_manifest(lines: DataFrame, start: date) -> DataFrame:
    """Return the file state and data line count per declared table and day since ``start``."""
    row_counts = lines.groupBy("table_name", "block_date").agg(
        F.count_if(json_text.is_non_blank("line")).alias("row_count")
    )
    latest = lines.agg(F.max("block_date").alias("latest"))
    date_spine = latest.select(
        explode_days(F.lit(start), F.col("latest")).alias("block_date")
    )
    return (
        date_spine.selectExpr(
            f"explode({_DECLARED_TABLES}) AS table_name", "block_date"
        )
        .join(row_counts, ["table_name", "block_date"], "left")
        .selectExpr(
            "table_name",
            "block_date",
            "if(row_count IS NULL, 'missing', if(row_count = 0, 'empty', 'landed')) AS state",
            "row_count",
        )
    )


def landing_manifest(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite and return the manifest table of landed files and their line counts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.replace(
        "landing_manifest", build_manifest(read_landed_lines(spark, data_dir), start)
    )
    return warehouse.table("landing_manifest")


def landing_missing(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    ds: date | None = None,
) -> DataFrame:
    """Report whether each day is ready to load and which tables are still missing files."""
    ds = ds or utc_today()
    landed = (
        read_landed_folders(spark, data_dir)
        .filter(
            F.col("table_name").isin(*LANDED_TABLES)
            & F.col("block_date").between(start, ds)
        )
        .groupBy("block_date")
        .agg(F.collect_set("table_name").alias("tables"))
    )
    missing_sql = (
        f"sort_array(array_except({_DECLARED_TABLES}, coalesce(tables, array())))"
    )
    days = (
        build_date_spine(spark, start, ds)
        .toDF("block_date")
        .join(landed, "block_date", "left")
    )
    return days.withColumn("missing_tables", F.expr(missing_sql)).selectExpr(
        "block_date", "size(missing_tables) = 0 AS ready", "missing_tables"
    )


def landing_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's announced level range with the blocks that actually landed.

    Ranges are never exploded, so an oversized range adds no cost. Range starts and landed levels
    are scanned in order while tracking the running maximum of the preceding range ends.
    """
    lines = read_landed_lines(spark, data_dir, "blocks", RANGE_TABLE)
    bound_template = r"try_cast(regexp_extract(line, r'\A(\d+),(\d+)\z', {}) AS bigint)"
    ranges = lines.filter(F.col("table_name") == RANGE_TABLE).selectExpr(
        "block_date",
        f"{bound_template.format(1)} AS level",
        f"if(level IS NULL, NULL, {bound_template.format(2)}) AS range_end",
    )
    landed_levels = parse_valid_rows(lines, "blocks", "block_date").selectExpr(
        "block_date", "level", "true AS is_landed"
    )
    block_dates = lines.filter("table_name = 'blocks'").select("block_date")
    levels = (
        union_by_name(ranges, landed_levels, block_dates)
        .groupBy("block_date", "level")
        .agg(
            F.max("range_end").alias("range_end"),
            F.bool_or("is_landed").alias("is_landed"),
        )
    )
    with_max_end = window_by_level(spark, "block_date").add(
        levels, reach=max_of("range_end", WindowFrame.EARLIER)
    )
    newly_announced = F.expr("greatest(range_end - greatest(reach, level - 1), 0)")
    counts = with_max_end.groupBy("block_date").agg(
        sum_or_zero(newly_announced).alias("announced_count"),
        F.count("is_landed").alias("landed_count"),
        F.expr(
            "count_if(is_landed AND level <= greatest(reach, range_end)) AS matched"
        ),
    )
    return counts.selectExpr(
        "* EXCEPT (matched)",
        "announced_count - matched AS missing_count",
        "landed_count - matched AS unexpected_count",
    )


def landing_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: exported top-level fields that the load silently drops."""
    declared_fields = complex_literal(
        {table: schema.names for table, schema in LANDED_SCHEMAS.items()},
        "map<string, array<string>>",
    )
    unknown_keys = F.expr(
        f"array_except(json_object_keys(line), {declared_fields}[table_name])"
    )
    lines = filter_data_lines(repartition_if_small(read_landed_lines(spark, data_dir)))
    # Key extraction is lenient, so lines with unknown keys are also parsed strictly.
    strict_parse_sql = json_text.parse_json_strict(
        "line", json_text.variant_struct_type(["level"])
    )
    unknown_fields = with_column_evaluated_once(
        lines, "unknown", unknown_keys
    ).selectExpr(
        "table_name",
        "block_date",
        f"explode(if(size(unknown) > 0 AND {strict_parse_sql} IS NOT NULL, unknown, NULL)) AS field_name",
    )
    return unknown_fields.groupBy("table_name", "field_name").agg(
        F.count("*").alias("line_count"),
        F.min("block_date").alias("first_date"),
        F.max("block_date").alias("last_date"),
    )


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed lines that would fail the strict load, with the reason and offending field.

    When reading from a landing area, the result also includes the source ``file``.
    """
    rejects = validate_lines(
        repartition_if_small(read_landed_lines(spark, data_dir))
    ).filter(~is_valid_line())
    output_columns = [
        "line_id",
        "table_name",
        "block_date",
        "reason",
        "field_name",
        "file",
    ]
    return rejects.select([name for name in output_columns if name in rejects.columns])


def landing_displaced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines that landed in the wrong date partition.

    Re-exporting the day they belong to would duplicate them. Counts are grouped by table,
    partition (``block_date``) and event date (``own_date``).
    """
    lines = filter_data_lines(repartition_if_small(read_landed_lines(spark, data_dir)))
    event_date = F.expr(
        "try_cast(left(from_json(line, 'timestamp string').timestamp, 10) AS date)"
    )
    misplaced = with_column_evaluated_once(lines, "own_date", event_date).filter(
        "own_date != block_date"
    )
    grouped = (
        validate_lines(misplaced)
        .filter(is_valid_line())
        .groupBy("table_name", "block_date", "own_date")
    )
    return grouped.agg(F.count("*").alias("line_count"))
