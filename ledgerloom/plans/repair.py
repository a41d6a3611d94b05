"""Reconcile landed files against the node and re-export only missing or mismatched days."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import WIDE_INTEGER, credit, debit
from ledgerloom.functions.dates import is_in_dates
from ledgerloom.operators.frames import create_literal_df, union_by_name
from ledgerloom.plans.export import EXPORTED_TABLES, export_days, build_export_lines
from ledgerloom.schemas import LANDED_SCHEMAS, LANDED_TABLES
from ledgerloom.sinks.landing import to_json_line
from ledgerloom.sources.landing import LandingArea
from ledgerloom.sources.lines import (
    validate_lines,
    filter_data_lines,
    decode_lines,
    is_valid_line,
)

_FOLDER_KEYS = ["table_name", "block_date"]
_REPORT_SCHEMA = (
    "table_name string, block_date date,"
    " missing_count bigint, surplus_count bigint, day_repaired boolean, row_count bigint"
)


def repair(
    node_blocks: DataFrame, days: Sequence[date], landing: LandingArea
) -> DataFrame:
    """Re-export each of ``days`` for which any table has no file or differs from the node.

    Rows are compared on all declared columns, counting duplicates and ignoring line order and
    formatting. Returns, per table and day, the number of missing rows (``missing_count``) and
    extra lines (``surplus_count``), ``day_repaired``, and the final ``row_count``.
    Only repaired days are read back; the others reuse the counts from the comparison.
    """
    landed_days = landing.landed()
    counts, mismatched_folders = (
        _compare_checksums(node_blocks, days, landing) if days else ({}, {})
    )
    differences = (
        _count_row_differences(node_blocks, mismatched_folders, landing)
        if mismatched_folders
        else {}
    )
    repair_days = {day for _, day in differences}
    repair_days |= {
        day
        for day in days
        for table in EXPORTED_TABLES
        if day not in landed_days[table]
    }
    export_days(node_blocks, repair_days, landing)

    if repair_days:
        counts = {
            (table, day): n
            for (table, day), n in counts.items()
            if day not in repair_days
        }
        repaired_counts = (
            _read_lines_for_days(landing, repair_days)
            .groupBy(_FOLDER_KEYS)
            .count()
            .collect()
        )
        counts |= {(table, day): n for table, day, n in repaired_counts}
    report_rows = []
    for table, day in product(LANDED_TABLES, days):
        missing, surplus = differences.get((table, day), (0, 0))
        report_rows.append(
            (
                table,
                day,
                missing,
                surplus,
                day in repair_days,
                counts.get((table, day), 0),
            )
        )
    return create_literal_df(landing.spark, report_rows, _REPORT_SCHEMA)


def _read_lines_for_days(landing: LandingArea, days: Collection[date]) -> DataFrame:
    return filter_data_lines(landing.all_lines(LANDED_TABLES)).filter(
        is_in_dates("block_date", days)
    )


def _compare_checksums(
    node_blocks: DataFrame, days: Sequence[date], landing: LandingArea
) -> tuple[dict[tuple[str, date], int], dict[str, list[date]]]:
    """Return each folder's line count and, per table, the days that may differ from the node.

    A folder whose count and checksum match the node's is considered valid, which avoids shuffling
    the line text. Only the remaining folders need to be parsed and compared row by row.
    """
    signed_lines = _union_with_sign(
        build_export_lines(node_blocks, days), _read_lines_for_days(landing, days)
    )
    folder_stats = signed_lines.groupBy(_FOLDER_KEYS).agg(
        F.count_if(F.col("sign") > 0).alias("expected"),
        F.count_if(F.col("sign") < 0).alias("found"),
        F.sum(F.xxhash64("line").cast(WIDE_INTEGER) * F.col("sign")).alias("checksum"),
    )
    counts, mismatched_folders = {}, defaultdict(list)
    for table, day, expected, actual, checksum_diff in folder_stats.collect():
        counts[table, day] = actual
        if actual != expected or checksum_diff:
            mismatched_folders[table].append(day)
    return counts, mismatched_folders


def _count_row_differences(
    node_blocks: DataFrame,
    days_by_table: Mapping[str, Sequence[date]],
    landing: LandingArea,
) -> dict[tuple[str, date], tuple[int, int]]:
    """Count missing and surplus rows in the given folders, omitting those with no differences."""
    expected = build_export_lines(
        node_blocks, {day for days in days_by_table.values() for day in days}
    )
    folder_ids = [
        f"{table} {day}" for table, days in days_by_table.items() for day in days
    ]
    expected = expected.filter(F.concat_ws(" ", *_FOLDER_KEYS).isin(folder_ids))
    signed_lines = _union_with_sign(
        expected, _normalize_landed_lines(landing, days_by_table)
    )
    row_diffs = signed_lines.groupBy(*_FOLDER_KEYS, F.sha2("line", 256)).agg(
        F.sum("sign").alias("lacking")
    )
    diffs_by_folder = row_diffs.filter("lacking != 0").groupBy(_FOLDER_KEYS)
    totals = diffs_by_folder.agg(
        F.sum(credit("lacking")), F.sum(debit("lacking"))
    ).collect()
    return {(table, day): (missing, surplus) for table, day, missing, surplus in totals}


def _union_with_sign(expected: DataFrame, actual: DataFrame) -> DataFrame:
    signed = {1: expected, -1: actual}.items()
    columns = [*_FOLDER_KEYS, "line"]
    return expected.selectExpr(*columns, "1 AS sign").union(
        actual.selectExpr(*columns, "-1")
    )


def _normalize_landed_lines(
    landing: LandingArea, days_by_table: Mapping[str, Sequence[date]]
) -> DataFrame:
    """Re-serialize valid landed lines in the export format, leaving invalid lines unchanged."""
    normalized_dfs = []
    for table, days in days_by_table.items():
        schema = LANDED_SCHEMAS[table]
        validated = validate_lines(landing.lines(table, days), {table: schema})
        classified = validated.select(
            *_FOLDER_KEYS,
            F.when(~is_valid_line(), F.col("line")).alias("_bad_line"),
            F.when(is_valid_line(), F.col("line")).alias("line"),
        )
        decoded = decode_lines(classified, schema, *_FOLDER_KEYS, "_bad_line")
        line = F.coalesce("_bad_line", to_json_line(*schema.names))
        normalized_dfs.append(decoded.select(*_FOLDER_KEYS, line.alias("line")))
    return union_by_name(*normalized_dfs)
