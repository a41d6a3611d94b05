"""Address activity: active address counts, cohort retention and account profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.functions.dates import utc_date, utc_week
from ledgerloom.functions.ledger import is_applied, is_signed
from ledgerloom.operators.calendar import fill_missing_days
from ledgerloom.sources.tables import read_transactions, read_transfers

ACTIVITY_WINDOWS = (1, 7, 30)
"""Lengths in days of the trailing windows in which active addresses are counted."""

FLOW_COLUMNS = ("sent_count", "sent_amount", "received_count", "received_amount")


def get_address_activity(transactions: DataFrame) -> DataFrame:
    """Return ``date`` and ``address`` (null if unknown) for both sides of applied transactions."""
    return transactions.filter(is_applied()).select(
        utc_date().alias("date"),
        F.explode(F.array("source", "destination")).alias("address"),
    )


def explode_transfer_sides(transfers: DataFrame) -> DataFrame:
    """Unpivot transfers into sender and receiver rows with ``counterparty`` and flow columns."""
    stack_expr = """stack(2,
        source, destination, 1L, amount, 0L, 0L,
        destination, source, 0L, 0L, 1L, amount)"""
    aliases = ", ".join(["address", "counterparty", *FLOW_COLUMNS])
    return transfers.selectExpr("timestamp", f"{stack_expr} AS ({aliases})")


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of new addresses and of 1-, 7- and 30-day active addresses.

    In a trailing window, each address is attributed to its most recent active day, which holds
    until its next active day. It is therefore enough to count active days by the gap to the next
    one, which avoids a distinct count over a window.
    """
    max_days = max(ACTIVITY_WINDOWS)
    window = Window.partitionBy("address").orderBy("date")
    active_days = get_address_activity(read_transactions(spark, data_dir)).distinct()
    gaps = active_days.withColumns(
        {
            "pause": F.least(
                F.datediff(F.lead("date").over(window), "date"), F.lit(max_days)
            ),
            "is_new": F.lag("date").over(window).isNull(),
        }
    )
    # Null addresses are not counted, but their dates still contribute to the date range.
    counts = gaps.groupBy("date", "pause", "is_new").agg(
        F.count("address").alias("addresses")
    )
    exploded = counts.selectExpr("*", "explode(sequence(0, pause - 1)) AS age")
    daily = exploded.groupBy(F.expr("date_add(date, age) AS date")).agg(
        *(
            sum_or_zero("addresses", F.col("age") < n).alias(f"active_{n}d")
            for n in ACTIVITY_WINDOWS
        ),
        sum_or_zero("addresses", F.expr("is_new AND age = 0")).alias("new_addresses"),
        F.max("date").alias("latest_activity"),
    )
    bounded = daily.withColumn(
        "end", F.max("latest_activity").over(Window.partitionBy())
    )
    return fill_missing_days(
        bounded.filter("date <= end").drop("latest_activity", "end")
    ).fillna(0)


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of senders, grouped by their first active week."""
    signed = read_transactions(spark, data_dir).filter(is_applied() & is_signed())
    weeks = (
        signed.filter("source IS NOT NULL")
        .select("source", utc_week().alias("week"))
        .distinct()
    )
    with_cohort = weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("source"))
    )
    # Reduce to one row per cohort; each map has at most one entry per calendar week.
    cohorts = (
        with_cohort.groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "senders"
            ),
            F.max("week").alias("last_week"),
        )
        .withColumn("end", F.max("last_week").over(Window.partitionBy()))
    )
    offsets = cohorts.selectExpr(
        "*", "explode(sequence(0, datediff(end, cohort_week) div 7)) AS week_offset"
    )
    return offsets.selectExpr(
        "cohort_week",
        "week_offset",
        "senders[cohort_week] AS cohort_size",
        "coalesce(senders[date_add(cohort_week, int(7 * week_offset))], 0) AS active_senders",
    ).withColumn("retention", F.expr("active_senders / cohort_size"))


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per address with transfer totals, activity dates and counterparties.

    The top counterparty has the highest total sent and received; ties go to the smaller address.
    """
    sides = explode_transfer_sides(read_transfers(spark, data_dir))
    flow_aggs = [F.sum(name).alias(name) for name in FLOW_COLUMNS]
    pairs = sides.groupBy("address", "counterparty").agg(
        *flow_aggs,
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    top_expr = "min(struct(-(sent_amount + received_amount) AS place, counterparty)).counterparty"
    profiles = pairs.groupBy("address").agg(
        *flow_aggs,
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("*").alias("counterparty_count"),
        F.expr(top_expr).alias("top_counterparty"),
    )
    active_days = sides.groupBy("address").agg(
        F.count_distinct(utc_date()).alias("active_days")
    )
    return profiles.join(active_days, "address").select(
        "address",
        *FLOW_COLUMNS,
        "first_seen",
        "last_seen",
        "active_days",
        "counterparty_count",
        "top_counterparty",
    )
