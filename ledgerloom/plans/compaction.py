"""Compact the small files that incremental and streaming loads leave in daily partitions."""

import logging
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.errors import LedgerError
from ledgerloom.functions.dates import is_in_dates
from ledgerloom.functions.sql_text import complex_literal
from ledgerloom.sinks.warehouse import DAY_PARTITION_COLUMNS, sort_for_storage
from ledgerloom.stored_table import StoredTable

TARGET_BYTES = 128 << 20

_MAX_PASSES = 5

_log = logging.getLogger(__name__)


def get_daily_file_stats(
    table: StoredTable, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Return file counts and sizes per day. Files under half the target count as ``small``."""
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    partition_date = F.regexp_extract("path", r"block_date=([^/]+)/[^/]+$", 1).try_cast(
        "date"
    )
    return (
        reader.load(table.live_folder)
        .groupBy(partition_date.alias("block_date"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("length") < target_bytes / 2).alias("small"),
            F.sum("length").alias("bytes"),
            F.max("length").alias("largest"),
        )
    )


def compact(table: StoredTable, target_bytes: int = TARGET_BYTES) -> list[date]:
    """Compact partitions with two or more small files, preserving all rows, and return their dates.

    Output sizes are only known after writing, so a partition is rewritten again if its new files
    are still small or exceed twice the target. Other partitions are left untouched.
    """
    if not table.exists or table.partition_by != list(DAY_PARTITION_COLUMNS):
        raise LedgerError(
            f"{table.live_folder} holds no table that is partitioned by day"
        )
    table.finish()
    rewritten_days: set[date] = set()
    for _ in range(_MAX_PASSES):
        is_off_target = F.expr(
            f"largest > {2 * target_bytes} OR (small > 0 AND files > 1)"
        )
        needs_retry = is_in_dates("block_date", rewritten_days) & is_off_target
        candidates_df = get_daily_file_stats(table, target_bytes).filter(
            (F.col("small") > 1) | needs_retry
        )
        if not (
            bytes_by_day := dict(
                candidates_df.select("block_date", "bytes").dropna().collect()
            )
        ):
            break
        _rewrite_partitions(
            table,
            {
                day: max(round(size / target_bytes), 1)
                for day, size in bytes_by_day.items()
            },
        )
        rewritten_days |= bytes_by_day.keys()
    else:
        _log.warning(
            "files may still miss the target size after %d passes", _MAX_PASSES
        )
    return sorted(rewritten_days)


def _rewrite_partitions(table: StoredTable, file_counts: dict[date, int]) -> None:
    """Rewrite each partition into the given number of evenly sized files, one task per file."""
    offsets = accumulate(file_counts.values(), initial=0)
    task_ranges = {
        str(day): {"first": next(offsets), "count": count}
        for day, count in file_counts.items()
    }
    range_expr = f"{complex_literal(task_ranges, 'map<string, struct<first: int, count: int>>')}[string(block_date)]"
    hash_expr = "xxhash64(_metadata.file_path, _metadata.row_index)"
    task_id_expr = f"int({range_expr}.first + pmod({hash_expr}, {range_expr}.count))"
    df = (
        table.read()
        .filter(is_in_dates("block_date", file_counts))
        .selectExpr("*", f"{task_id_expr} AS _task")
    )
    repartitioned_df = df.repartitionById(sum(file_counts.values()), "_task").drop(
        "_task"
    )
    table.update(sort_for_storage(repartitioned_df))
