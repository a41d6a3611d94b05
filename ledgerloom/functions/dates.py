"""UTC date and time helpers that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)
ONE_HOUR = timedelta(hours=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_slot(duration: timedelta, timestamp: Column | str = "timestamp") -> Column:
    """Return a timestamp's bucket index, counting buckets of ``duration`` from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def utc_date(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(ONE_DAY, timestamp).cast("int"))


def with_block_date(df: DataFrame) -> DataFrame:
    """Add the ``block_date`` partition column, the UTC date of ``timestamp``."""
    return df.withColumn("block_date", utc_date())


def utc_month(timestamp: Column | str = "timestamp") -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_week(timestamp: Column | str = "timestamp") -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.date_sub(F.next_day(utc_date(timestamp), "Monday"), 7)


def reporting_month_end(start: date) -> Column:
    """Return a row's month-end date; null dates and dates before ``start`` count as ``start``."""
    return F.last_day(F.greatest(utc_date(), F.lit(start)))


def is_before_day(day: date, timestamp: str = "timestamp") -> Column:
    """Check whether a timestamp precedes a UTC date; supports Parquet predicate pushdown."""
    return F.col(timestamp) < F.lit(datetime.combine(day, time.min, UTC))


def is_in_dates(date_col: str, days: Iterable[date]) -> Column:
    """Check whether a date column's value is in ``days``."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"{date_col} IN ({date_literals})" if date_literals else "false")


def explode_periods(day: str) -> Column:
    """Explode a date into daily, monthly and all-time rows of ``grain`` and ``period_start``."""
    starts = {
        "day": F.col(day),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return F.inline(F.array(*periods))


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive; empty if ``end`` is earlier."""
    return [start + offset * ONE_DAY for offset in range((end - start).days + 1)]


def day_range(df: DataFrame) -> list[date]:
    """Return all UTC dates from the minimum to the maximum ``timestamp`` in ``df``."""
    start, end = df.agg(
        utc_date(F.min("timestamp")), utc_date(F.max("timestamp"))
    ).first()
    return days_between(start, end) if start else []
