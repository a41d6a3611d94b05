"""Operators for daily time series and inclusive ``first_date`` to ``last_date`` intervals.

The size of a daily series depends on its date range rather than on the input volume, so
unpartitioned windows are safe here.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.operators.frames import union_by_name


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end``; none if ``end`` is earlier or null."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def explode_months(start: Column, end: Column) -> Column:
    """Generate the first day of each month that overlaps the range from ``start`` to ``end``."""
    start_month = F.trunc(start, "month")
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    months = F.transform(
        F.sequence(F.lit(0), month_diff),
        lambda offset: F.add_months(start_month, offset),
    )
    return F.explode(F.when(start <= end, months))


def cumulative_daily_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window through the current row, optionally partitioned by ``keys``."""
    window = Window.partitionBy(*keys).orderBy("date")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lead_date(*keys: str) -> Column:
    """Return the next row's ``date`` in a daily series, optionally partitioned by ``keys``."""
    return F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))


def fill_missing_days(df: DataFrame, start: date | None = None) -> DataFrame:
    """Add a row of nulls for each missing day before the last ``date``.

    The result starts at the first ``date``, or at ``start`` if that is earlier.
    """
    value_columns = [name for name in df.columns if name != "date"]
    day_after_previous = F.date_add(F.lag("date").over(Window.orderBy("date")), 1)
    fill_start = F.coalesce(day_after_previous, F.least("date", F.lit(start)))
    exploded_df = df.withColumn("_since", fill_start).withColumn(
        "_day", explode_days(F.col("_since"), F.col("date"))
    )
    return exploded_df.selectExpr(
        "_day AS date",
        *(f"if(_day = date, {name}, NULL) AS {name}" for name in value_columns),
    )


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``date`` row per day from ``start`` to ``end``; empty if ``end`` is earlier."""
    offsets_df = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )


def daily_sums(df: DataFrame, start: date, end: date) -> DataFrame:
    """Sum all other columns by ``date``, with a row for every day from ``first`` to ``last``.

    Earlier and undated rows are summed under a null date, which sorts first and so opens any
    running total. Later rows are left out.
    """
    day = F.col("date")
    filtered_df = df.filter(day.isNull() | (day <= end)).withColumn(
        "date", F.when(day >= start, day)
    )
    return (
        union_by_name(filtered_df, build_date_spine(df.sparkSession, start, end))
        .groupBy("date")
        .agg(*(sum_or_zero(name).alias(name) for name in df.columns if name != "date"))
    )


def count_active_intervals(
    intervals_df: DataFrame, start: date, end: date, output_column: str
) -> DataFrame:
    """Count the intervals that are active on each ``date`` from ``start`` to ``end``.

    Uses a running sum of +1 on each interval's first day and -1 on the day after its last, so the
    cost is independent of interval length.
    """
    deltas_df = intervals_df.selectExpr(
        "stack(2, first_date, 1, date_add(last_date, 1), -1) AS (date, step)"
    )
    active_count = F.sum("step").over(cumulative_daily_window()).alias(output_column)
    return (
        daily_sums(deltas_df, start, end)
        .select("date", active_count)
        .filter("date IS NOT NULL")
    )


def split_by_month(intervals_df: DataFrame) -> DataFrame:
    """Split intervals at month boundaries and add a ``month`` column."""
    monthly_df = intervals_df.withColumn(
        "month", explode_months(F.col("first_date"), F.col("last_date"))
    )
    return monthly_df.withColumns(
        {
            "first_date": F.greatest("first_date", "month"),
            "last_date": F.least("last_date", F.last_day("month")),
        }
    )


def forward_fill_month_ends(states_df: DataFrame, end: date) -> DataFrame:
    """Forward-fill each state over the month ends from ``date`` to ``next_date`` (exclusive).

    Both columns must be month ends. A state with a null ``next_date`` is filled through ``end``.
    """
    fill_end = F.coalesce(F.add_months("next_date", -1), F.lit(end))
    monthly_df = states_df.withColumn(
        "_month", explode_months(F.trunc("date", "month"), fill_end)
    )
    month_ends_df = monthly_df.withColumn("date", F.last_day("_month")).drop(
        "next_date", "_month"
    )
    return month_ends_df.filter(F.col("date") <= end)
