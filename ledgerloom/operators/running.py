"""Running sums, minima and maxima per key that avoid sorting an entire key in one task.

A regular window shuffles all rows of a key to one task. Here the ordering column is bucketed
instead. One window runs within each bucket of a key, a second runs over the key's per-bucket
aggregates, and a join adds the contribution of the other buckets. If a key may have very many
buckets, the per-bucket aggregates are recursively grouped into coarser buckets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import coalesce_zero
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.skew import salted_join
from ledgerloom.settings import SPAN_WIDTH

_NULL_BUCKET = -(1 << 63)
_BUCKETS_PER_DOUBLING = (1 << 24, 1 << 8)
_COARSE_BUCKET_BITS = (31, 47)


class WindowFrame(Enum):
    """The rows of a key that an aggregate covers. Only ``ALL`` includes the current row."""

    EARLIER = auto()
    LATER = auto()
    ALL = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """A column aggregate whose partial results can be combined."""

    column: str
    over: WindowFrame
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]

    def within(self, column: str, partition_by: Sequence[str], order_by: str) -> Column:
        """Return the aggregate of ``column`` as a regular window expression."""
        window = Window.partitionBy(*partition_by)
        if self.over is not WindowFrame.ALL:
            direction = F.asc if self.over is WindowFrame.EARLIER else F.desc
            window = window.orderBy(direction(order_by)).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return self.aggregate(column).over(window)


def sum_of(column: str, frame: WindowFrame) -> RunningAggregate:
    """Build a running sum that defaults to 0 when the frame has no values."""
    return RunningAggregate(
        column,
        frame,
        F.sum,
        lambda left, right: coalesce_zero(left) + coalesce_zero(right),
    )


def max_of(column: str, frame: WindowFrame) -> RunningAggregate:
    """Build a running maximum.

    For structs whose first field is the ordering column, this selects the latest row's struct.
    """
    return RunningAggregate(column, frame, F.max, F.greatest)


def min_of(column: str, frame: WindowFrame) -> RunningAggregate:
    """Build a running minimum."""
    return RunningAggregate(column, frame, F.min, F.least)


def fixed_width_bucket(spark: SparkSession, column: str) -> Column:
    """Return a fixed-width bucket ID for sequential values, such as block levels."""
    return F.expr(f"{column} div {SPAN_WIDTH.of(spark)}")


def hierarchical_buckets(spark: SparkSession, column: str) -> list[Column]:
    """Return nested bucket IDs that bound the window size for any distribution of 64-bit values."""
    return [
        fixed_width_bucket(spark, column),
        *(F.shiftright(column, bits) for bits in _COARSE_BUCKET_BITS),
    ]


def log_scale_buckets(column: str) -> list[Column]:
    """Return log-scale bucket IDs for amounts. There are at most 32,768 coarse buckets."""
    value = F.col(column).cast("double")
    signed_log2 = F.signum(value) * F.log2(F.abs(value) + 1)
    return [F.floor(signed_log2 * num_buckets) for num_buckets in _BUCKETS_PER_DOUBLING]


@dataclass(frozen=True)
class BucketedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``spans`` holds the bucket ID expressions, finest first. Each must be non-decreasing in
    ``order``. Rows with a null key are dropped.
    """

    keys: Sequence[str]
    order: str
    spans: Sequence[Column]

    def add(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates to ``rows``, which must be unique by key and order value."""
        if not self.spans:
            window_exprs = {
                name: agg.within(agg.column, self.keys, self.order)
                for name, agg in columns.items()
            }
            return rows.withColumns(window_exprs)
        bucket_column = f"_span{len(self.spans)}"
        partition_keys = [*self.keys, bucket_column]
        bucketed_df = rows.withColumn(
            bucket_column, F.coalesce(self.spans[0], F.lit(_NULL_BUCKET))
        )
        bucketed_df = bucketed_df.repartition(*partition_keys)
        # Any row's order value can represent its bucket. Picking it by a hash of the whole row
        # makes both sides of the join require the same columns, so Spark reuses the shuffle
        # exchange instead of computing the input twice.
        bucket_aggs_df = bucketed_df.groupBy(*partition_keys).agg(
            F.min_by(self.order, F.hash(*rows.columns)).alias(self.order),
            *(agg.aggregate(agg.column).alias(name) for name, agg in columns.items()),
        )
        intra_bucket, cross_bucket, results = {}, {}, {}
        for name, agg in columns.items():
            cross_bucket[f"_far_{name}"] = replace(agg, column=name)
            results[name] = F.col(f"_far_{name}")
            if agg.over is not WindowFrame.ALL:
                intra_bucket[f"_near_{name}"] = agg.within(
                    agg.column, partition_keys, self.order
                )
                results[name] = agg.combine(F.col(f"_near_{name}"), results[name])
        cross_bucket_df = replace(self, spans=self.spans[1:]).add(
            bucket_aggs_df, **cross_bucket
        )
        cross_bucket_df = cross_bucket_df.select(*partition_keys, *cross_bucket)
        joined_df = bucketed_df.withColumns(intra_bucket).join(
            cross_bucket_df, partition_keys
        )
        return joined_df.withColumns(results).select(*rows.columns, *results)

    def as_of(
        self,
        rows: DataFrame,
        events_df: DataFrame,
        output_column: str,
        agg: RunningAggregate,
    ) -> DataFrame:
        """Add to each row a running aggregate over the events in ``events_df`` with the same key.

        This as-of join avoids joining rows directly to events. Both are aggregated into a timeline
        with one row per key and order value, which is then equi-joined back to ``rows``.
        """
        join_keys = [*self.keys, self.order]
        lookup_keys_df = rows.select(*join_keys, F.lit(True).alias("_wanted"))
        timeline_df = (
            union_by_name(events_df.select(*join_keys, agg.column), lookup_keys_df)
            .groupBy(*join_keys)
            .agg(
                agg.aggregate(agg.column).alias(agg.column),
                F.max("_wanted").alias("_wanted"),
            )
        )
        states_df = (
            self.add(timeline_df, **{output_column: agg})
            .filter("_wanted")
            .select(*join_keys, output_column)
        )
        return salted_join(rows, states_df, join_keys)


def window_by_level(spark: SparkSession, *keys: str) -> BucketedWindow:
    """Return a bucketed window partitioned by ``keys`` and ordered by block level."""
    return BucketedWindow(keys, "level", [fixed_width_bucket(spark, "level")])
