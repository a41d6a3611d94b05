"""Salted many-to-one joins that distribute skewed keys across multiple tasks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from ledgerloom.functions.sql_text import quote_name
from ledgerloom.operators.sizing import estimate_size_bytes
from ledgerloom.settings import HOT_KEY_ROWS

SALT_COLUMN = "_shard"

_SHARDS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_HOT_KEY = 100
_STORED_BYTES_PER_ROW = 16
_EXACT_TYPES = (DateType, IntegralType, StringType, TimestampType)


@dataclass(frozen=True)
class Salting:
    """The hot keys of a join and the number of shards for each.

    A hot key's rows are salted across its shards, and its lookup row is replicated to each shard.
    The choice of hot keys affects only load balancing, never the join result.
    """

    keys: tuple[str, ...]
    digest: str
    """SQL expression that hashes the join key."""
    shards: Mapping[int, int]
    """Shard count for each hot key, indexed by key hash."""

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys by sampling ``df``, unless the input is too small to have any."""
        hot_key_threshold = HOT_KEY_ROWS.of(df.sparkSession)
        if estimate_size_bytes(df) < hot_key_threshold * _STORED_BYTES_PER_ROW:
            return cls(tuple(keys), _key_hash_expr(df, keys), {})
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
        return cls.of_counts(
            df.select(*keys).sample(fraction, 0), keys, F.lit(1 / fraction)
        )

    @classmethod
    def of_counts(cls, df: DataFrame, keys: Sequence[str], weight: Column) -> Self:
        """Detect hot keys from ``df``, where each row represents ``weight`` rows with its key.

        A key is hot if it would fill over a quarter of an average partition, and gets one shard
        per quarter. This caps the number of hot keys at four per partition.
        """
        spark = df.sparkSession
        hash_expr = _key_hash_expr(df, keys)
        total_shards = _SHARDS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        weighted_df = df.select(F.expr(hash_expr).alias("digest"), weight.alias("n"))
        counts_df = weighted_df.rollup("digest").agg(F.sum("n").alias("n"))
        key_counts = dict(
            counts_df.orderBy(F.desc("n"), "digest").take(1 + total_shards)
        )
        rows_per_shard = key_counts.pop(None, 0) / total_shards
        threshold = max(rows_per_shard, HOT_KEY_ROWS.of(spark))
        shards = {
            key_hash: math.ceil(count / rows_per_shard)
            for key_hash, count in key_counts.items()
            if count > threshold
        }
        return cls(tuple(keys), hash_expr, shards)

    @property
    def is_hot(self) -> str | None:
        """SQL predicate matching rows with a hot key, or None if there are no hot keys."""
        key_hashes = ", ".join(f"{key_hash}L" for key_hash in self.shards)
        return f"{self.digest} IN ({key_hashes})" if key_hashes else None

    @property
    def _shard_count(self) -> str:
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.shards.items()
        )
        return f"if({self.is_hot}, map({entries})[{self.digest}], 1)"

    @property
    def join_columns(self) -> list[str]:
        """The join keys, plus the salt column if there are hot keys."""
        return [*self.keys, SALT_COLUMN] if self.is_hot else list(self.keys)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each hot-key row a salt that is stable across task retries."""
        if not self.is_hot:
            return df
        # Hash the input partition ID too, so that even exact duplicates are distributed. Exclude
        # fractional sums and collected lists, whose values may differ on retry.
        stable_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _EXACT_TYPES)
        ]
        salt = F.pmod(
            F.hash(F.spark_partition_id(), *stable_columns), F.expr(self._shard_count)
        )
        return df.withColumn(SALT_COLUMN, salt)

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row to all of its shards."""
        if not self.is_hot:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, F.expr(f"explode(sequence(0, {self._shard_count} - 1))")
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run an inner, left, semi or anti join of ``df`` to ``lookup_df`` (one row per key)."""
        return (
            self.scatter(df)
            .join(self.replicate(lookup_df), self.join_columns, how)
            .drop(SALT_COLUMN)
        )


def _key_hash_expr(df: DataFrame, keys: Sequence[str]) -> str:
    """Build the key hash SQL, with explicit casts so both sides of a join hash identically."""
    dtypes = dict(df.dtypes)
    return (
        f"xxhash64({', '.join(f'cast({quote_name(k)} AS {dtypes[k]})' for k in keys)})"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key), salting hot keys across multiple tasks.

    If ``df`` is expensive to compute, pass its source scan as ``skewed_like`` to detect hot keys
    there instead.
    """
    return Salting.of(df if skewed_like is None else skewed_like, keys).join(
        df, lookup_df, how
    )


def with_group_size(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add the number of rows that share each row's key; null where the key is null.

    ``df`` is scanned twice, so it should come from a materialized table.
    """
    return salted_join(
        df, df.groupBy(key).agg(F.count("*").alias(output_column)), [key], "left"
    )
