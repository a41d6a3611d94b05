"""Counterparty analytics: net flows and round-trip transfers between address pairs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.functions.dates import ONE_HOUR, to_microseconds, time_slot
from ledgerloom.operators.running import WindowFrame, BucketedWindow, min_of, sum_of
from ledgerloom.operators.skew import salted_join
from ledgerloom.scratch import materialize
from ledgerloom.sources.tables import read_transfers


def counterparty_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount sent in each direction and the net flow for each counterparty pair."""
    is_a_to_b = F.col("source") < F.col("destination")
    a_to_b = sum_or_zero("amount", is_a_to_b)
    b_to_a = sum_or_zero("amount", ~is_a_to_b)
    pairs = read_transfers(spark, data_dir).groupBy(
        F.least("source", "destination").alias("address_a"),
        F.greatest("source", "destination").alias("address_b"),
    )
    return pairs.agg(
        a_to_b.alias("a_to_b"),
        b_to_a.alias("b_to_a"),
        (a_to_b - b_to_a).alias("net_to_b"),
        F.count("*").alias("transfer_count"),
        F.min("level").alias("first_level"),
        F.max("level").alias("last_level"),
    )


def round_trip_transfers(
    spark: SparkSession, data_dir: str, hours: int = 168
) -> DataFrame:
    """Find transfers followed by a return transfer from receiver to sender within ``hours``.

    Running totals avoid joining each transfer to its individual returns: the total returned
    within the window is the total after the transfer minus the total after the window ends.
    """
    columns = ["operation_hash", "source", "destination", "amount", "timestamp"]
    candidates = _filter_return_candidates(
        read_transfers(spark, data_dir).select(columns), hours * ONE_HOUR
    )
    transfers = materialize(candidates, "mutual-transfers")
    window_us = to_microseconds(hours * ONE_HOUR)
    totals = BucketedWindow(
        ["source", "destination"], "timestamp", [time_slot(ONE_HOUR)]
    ).add(
        _build_return_timeline(transfers, window_us),
        later_count=sum_of("returns", WindowFrame.LATER),
        later_amount=sum_of("returned", WindowFrame.LATER),
        next_return=min_of("returned_at", WindowFrame.LATER),
    )
    boundary_totals = totals.filter("later_count > 0").selectExpr(
        "source",
        "destination",
        f"""stack(2,
            opens, timestamp, later_count, later_amount,
            closes, timestamp_micros(unix_micros(timestamp) - {window_us}), -later_count, -later_amount
        ) AS (applies, timestamp, count, amount)""",
        "next_return",
    )
    join_keys = ["source", "destination", "timestamp"]
    return_stats = (
        boundary_totals.filter("applies")
        .groupBy(join_keys)
        .agg(
            F.min("next_return").alias("first_return_at"),
            F.sum("count").alias("return_count"),
            F.sum("amount").alias("returned_amount"),
        )
        .filter("return_count > 0")
    )
    return salted_join(transfers, return_stats, join_keys).select(
        *columns, "first_return_at", "return_count", "returned_amount"
    )


def _filter_return_candidates(
    transfers: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Keep transfers that have a reverse transfer in the same or an adjacent time slot.

    Only these can be part of a round trip. Hash collisions only cause harmless false positives.
    """
    slot = time_slot(window_duration)
    reverse_keys = F.array(
        *(F.xxhash64("destination", "source", slot + offset) for offset in (-1, 0, 1))
    )
    keys = transfers.select(F.explode(reverse_keys).alias("key")).distinct()
    keyed = transfers.withColumn("key", F.xxhash64("source", "destination", slot))
    return salted_join(keyed, keys, ["key"], "semi").drop("key")


def _build_return_timeline(transfers: DataFrame, window_us: int) -> DataFrame:
    """Aggregate window start, window end and return events per direction and timestamp."""
    events = transfers.selectExpr(
        f"""stack(3,
            'opens', source, destination, timestamp,
            'closes', source, destination, timestamp_micros(unix_micros(timestamp) + {window_us}),
            'returns', destination, source, timestamp
        ) AS (role, source, destination, timestamp)""",
        "amount",
    )
    timeline = events.groupBy("source", "destination", "timestamp").agg(
        F.expr("any(role = 'opens') AS opens"),
        F.expr("any(role = 'closes') AS closes"),
        F.expr("count_if(role = 'returns') AS returns"),
        F.expr("sum(amount) FILTER (WHERE role = 'returns') AS returned"),
    )
    return timeline.withColumn(
        "returned_at", F.expr("if(returns > 0, timestamp, NULL)")
    )
