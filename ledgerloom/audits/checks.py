"""Data quality checks for a load, run on rows timestamped on or before the date ``ds``.

``blocks_count``: the block count equals the highest level plus one.
``blocks_have_latest``: there is at least one block on ``ds``.
``operations_count``: the operation count matches the blocks' control totals.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.errors import LedgerError
from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.functions.dates import utc_today, utc_date
from ledgerloom.operators.calendar import fill_missing_days, cumulative_daily_window
from ledgerloom.operators.frames import union_by_name
from ledgerloom.periods import CALENDAR_START
from ledgerloom.sources.tables import read_operations, read_table, filter_through_day


class Check(NamedTuple):
    """A comparison of two SQL expressions over a day's totals, with a failure message template."""

    actual: str
    comparison: str
    expected: str
    complaint: str


CHECKS = {
    "blocks_count": Check(
        "blocks",
        "=",
        "top_level + 1",
        "There are %s blocks up to %s, but their levels imply %s.",
    ),
    "blocks_have_latest": Check(
        "blocks_on_ds",
        ">=",
        "1L",
        "There are %s blocks on %s, but at least %s is needed.",
    ),
    "operations_count": Check(
        "operations",
        "=",
        "announced",
        "There are %s operations up to %s, but blocks announce %s.",
    ),
}


class VerificationError(LedgerError):
    """One or more load checks failed."""

    def __init__(self, failures: dict[str, str]) -> None:
        super().__init__(
            " ".join(f"{name}: {message}" for name, message in failures.items())
        )
        self.failures = failures


def run_daily_checks(
    blocks: DataFrame, operations: DataFrame, ds: date | None
) -> DataFrame:
    """Return one row per check with expected and actual values, and a message if it failed.

    ``ds`` is None if the ledger does not cover any dates yet.
    """
    totals = _daily_totals(
        filter_through_day(blocks, ds), filter_through_day(operations, ds)
    ).agg(
        F.max("top_level").alias("top_level"),
        F.sum("announced").alias("announced"),
        sum_or_zero("blocks").alias("blocks"),
        sum_or_zero("blocks", F.col("date") == ds).alias("blocks_on_ds"),
        sum_or_zero("operations").alias("operations"),
    )
    return _evaluate_checks(totals.withColumn("ds", F.lit(ds).cast("date")))


def failures(results: DataFrame) -> dict[str, str]:
    """Collect one day's check results and return the failure messages keyed by check name."""
    return dict(
        sorted(results.filter("NOT passed").select("check_name", "message").collect())
    )


def enforce_checks(results: DataFrame) -> None:
    """Evaluate one day's checks and raise a ``VerificationError`` listing any that failed."""
    if failed := failures(results):
        raise VerificationError(failed)


def verify_load(
    spark: SparkSession, data_dir: str, ds: date | None = None, enforcing: bool = False
) -> DataFrame:
    """Check the loaded tables for one day. If ``enforcing``, a failed check raises an error."""
    ds = ds or utc_today()
    results = run_daily_checks(
        read_table(spark, data_dir, "blocks"), read_operations(spark, data_dir), ds
    )
    if enforcing:
        enforce_checks(results)
    return results


def verify_history(
    spark: SparkSession, data_dir: str, start: date = CALENDAR_START
) -> DataFrame:
    """Run the checks for every day up to the last block, to show when they first failed.

    The tables are read once, and running totals are computed from the daily aggregates.
    """
    daily = _daily_totals(
        read_table(spark, data_dir, "blocks"), read_operations(spark, data_dir)
    )
    filled = fill_missing_days(daily, start).fillna(0, ["blocks", "operations"])
    window = cumulative_daily_window()
    totals = filled.select(
        F.col("date").alias("ds"),
        F.col("blocks").alias("blocks_on_ds"),
        F.max("top_level").over(window).alias("top_level"),
        *(
            F.sum(name).over(window).alias(name)
            for name in ("announced", "blocks", "operations")
        ),
        F.expr("max(if(blocks > 0, date, NULL))")
        .over(Window.partitionBy())
        .alias("end"),
    )
    return _evaluate_checks(
        totals.filter(F.col("ds").between(start, F.col("end")))
    ).drop("message")


def _daily_totals(blocks: DataFrame, operations: DataFrame) -> DataFrame:
    headers = blocks.selectExpr(
        "timestamp", "level", "number_of_operations", "true AS is_block"
    )
    combined = union_by_name(headers, operations.select("timestamp"))
    return combined.groupBy(utc_date().alias("date")).agg(
        F.max("level").alias("top_level"),
        F.sum("number_of_operations").alias("announced"),
        F.count("is_block").alias("blocks"),
        F.expr("count_if(is_block IS NULL) AS operations"),
    )


def _evaluate_checks(totals: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', ds, {check.expected}, {check.actual},"
        f" coalesce({check.actual} {check.comparison} {check.expected}, false), '{check.complaint}'"
        for name, check in CHECKS.items()
    )
    results = totals.selectExpr(
        f"stack({len(CHECKS)}, {stack_args}) AS (check_name, ds, expected, actual, passed, complaint)"
    )
    message = "format_string(complaint, actual, string(ds), coalesce(string(expected), 'nothing'))"
    return results.selectExpr(
        "* EXCEPT (complaint)", f"if(passed, NULL, {message}) AS message"
    )
