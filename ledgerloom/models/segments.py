"""Segment addresses by their sending and receiving behavior."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.activity.accounts import explode_transfer_sides
from ledgerloom.scratch import materialize
from ledgerloom.sources.tables import read_transfers

_FEATURE_COLUMNS = ("sent_count", "received_count", "sent_amount", "received_amount")

_MAX_INITIALIZATIONS = 5
_GOOD_FIT_THRESHOLD = 0.3
"""Stop restarting once the within-cluster variance is at most this share of the total variance."""

_log = logging.getLogger(__name__)


def with_segments(
    df: DataFrame, columns: Sequence[str], num_segments: int
) -> DataFrame:
    """Add ``segment`` by running k-means on log-transformed, standardized counts or amounts."""
    log_columns = [F.log1p(name) for name in columns]
    row_count, means, stddevs = df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_columns)),
        F.array(*map(F.stddev_pop, log_columns)),
    ).first()
    scaled_columns = [
        (column - mean) / stddev
        for column, mean, stddev in zip(log_columns, means, stddevs)
        if stddev
    ]
    if not scaled_columns:
        return df.withColumn("segment", F.lit(0).cast("bigint"))
    points = df.withColumn("features", array_to_vector(F.array(*scaled_columns)))
    model = _fit_best_kmeans(points, num_segments, row_count * len(scaled_columns))
    return model.transform(points).selectExpr(
        *df.columns, "bigint(prediction) AS segment"
    )


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, total_variance: float
) -> KMeansModel:
    """Return the lowest-cost k-means model, restarting on a poor fit to escape local optima."""
    models_by_cost: dict[float, KMeansModel] = {}
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(k=num_segments, seed=seed, tol=0.02).fit(points)
        models_by_cost[model.summary.trainingCost] = model
        if min(models_by_cost) <= _GOOD_FIT_THRESHOLD * total_variance:
            break
    else:
        _log.warning(
            "no good clustering in %d starts; the best of them is kept",
            _MAX_INITIALIZATIONS,
        )
    return models_by_cost[min(models_by_cost)]


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Return each address's sent and received totals with its assigned segment."""
    sides = explode_transfer_sides(read_transfers(spark, data_dir))
    flows = sides.groupBy("address").agg(
        *(F.sum(name).alias(name) for name in _FEATURE_COLUMNS)
    )
    return with_segments(materialize(flows, "flows"), _FEATURE_COLUMNS, segments)
