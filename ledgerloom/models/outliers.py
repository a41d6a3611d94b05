"""Detect transfers that deviate from their sender's normal behavior.

Each transfer is compared with its sender's other transfers (leave-one-out), so it cannot bias its
own baseline. Its anomaly score is the sum of three negative log-likelihoods. For senders with
little history, the variance shrinks toward the global variance, so they rarely score high.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import ONE_DAY, time_slot
from ledgerloom.operators.ranks import top_n
from ledgerloom.operators.skew import salted_join
from ledgerloom.scratch import Scratch
from ledgerloom.sources.tables import read_transfers

_TIME_OF_DAY_BUCKETS = 6
_PRIOR_TRANSFERS = 2
_MIN_VARIANCE = 0.01

_OUTPUT_COLUMNS = (
    "level",
    "timestamp",
    "operation_hash",
    "content_index",
    "internal_operation_index",
    "source",
    "destination",
    "amount",
)


def score_transfers(transfers: DataFrame) -> DataFrame:
    """Return each transfer with its sender's ``usual_amount``, a ``score`` and its components.

    ``amount_surprise`` is based on a Student's t-distribution over the log amount.
    ``receiver_surprise`` applies to receivers the sender paid only once, and is high if the sender
    rarely makes one-off payments. ``time_surprise`` is high at times of day when it rarely sends.
    """
    features = transfers.select(
        *_OUTPUT_COLUMNS,
        F.log("amount").alias("size"),
        F.pmod(time_slot(ONE_DAY / _TIME_OF_DAY_BUCKETS), F.lit(_TIME_OF_DAY_BUCKETS))
        .cast("int")
        .alias("part"),
    )
    pair_stats, (mean, variance) = Scratch(
        transfers.sparkSession, "habits"
    ).keep_measured(
        _aggregate_by_sender_receiver(features),
        F.expr("struct(sum(s1) / sum(n), sum(s2) / sum(n) - pow(sum(s1) / sum(n), 2))"),
    )
    sender_stats = pair_stats.groupBy("source").agg(
        *(F.sum(name).alias(name) for name in ("n", "s1", "s2")),
        F.expr("count_if(n = 1) AS one_offs"),
        F.expr(
            f"array({', '.join(f'sum(parts[{bucket}])' for bucket in range(_TIME_OF_DAY_BUCKETS))}) AS parts"
        ),
    )
    repeat_pairs = pair_stats.filter("n > 1").selectExpr(
        "source", "destination", "true AS is_regular"
    )
    enriched = salted_join(features, repeat_pairs, ["source", "destination"], "left")
    enriched = salted_join(enriched, sender_stats, ["source"], skewed_like=features)

    prior_sum_squares = _PRIOR_TRANSFERS * max(variance or 0.0, _MIN_VARIANCE)
    leave_one_out = enriched.selectExpr(
        "*",
        f"n - 1 + {_PRIOR_TRANSFERS} AS weight",
        f"coalesce(try_divide(s1 - size, n - 1), {mean or 0.0!r}D) AS usual",
        f"greatest(s2 - size * size - (n - 1) * usual * usual, 0) + {prior_sum_squares!r}D AS squares",
    )
    return leave_one_out.selectExpr(
        *_OUTPUT_COLUMNS,
        "exp(usual) AS usual_amount",
        "(weight + 1) / 2 * log1p(pow(size - usual, 2) / squares) AS amount_surprise",
        "if(is_regular, 0, ln((n + 1) / one_offs)) AS receiver_surprise",
        f"greatest(ln((n - 1 + {_TIME_OF_DAY_BUCKETS}) / ({_TIME_OF_DAY_BUCKETS} * parts[part])), 0) AS time_surprise",
        "amount_surprise + receiver_surprise + time_surprise AS score",
    )


def _aggregate_by_sender_receiver(features: DataFrame) -> DataFrame:
    bucket_counts = ", ".join(
        f"count_if(part = {bucket})" for bucket in range(_TIME_OF_DAY_BUCKETS)
    )
    return features.groupBy("source", "destination").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(size) AS s1"),
        F.expr("sum(size * size) AS s2"),
        F.expr(f"array({bucket_counts}) AS parts"),
    )


def unusual_transfers(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the top ``limit`` transfers by anomaly score, highest first."""
    scored = score_transfers(read_transfers(spark, data_dir))
    return top_n(scored, [F.desc("score"), *_OUTPUT_COLUMNS], limit)
