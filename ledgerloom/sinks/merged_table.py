"""A Parquet table with one current row per key, updated by exactly-once batch merges."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.frames import union_by_name
from ledgerloom.scratch import Scratch
from ledgerloom.settings import MERGE_BUCKETS
from ledgerloom.stored_table import StoredTable


class MergedTable:
    """A table that ``combine`` reduces to its current rows, regardless of batch boundaries.

    The table is partitioned by a hash bucket of ``key``, and a merge rewrites only the affected
    buckets. The bucket count is fixed by the first merge. Columns in ``partition_by`` add
    partition levels above the buckets. The batch ID is committed together with the data, so
    merges are idempotent: a batch that was already merged is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.stored = StoredTable(spark, folder)
        self._schema = schema
        self._key = key
        self._combine = combine
        self._partition_by = [*partition_by, "bucket"]
        self._buckets = self.stored.notes.get("buckets", MERGE_BUCKETS.of(spark))

    @property
    def batches(self) -> frozenset[str]:
        """The IDs of the named batches merged so far."""
        return frozenset(self.stored.notes.get("batches", []))

    def read(self) -> DataFrame:
        """Read the table as of the latest commit known to this instance."""
        empty_df = self._nothing()
        return self.stored.read().select(empty_df.columns) if self._exists else empty_df

    def merge(self, batch_id: str | int, changes: DataFrame) -> bool:
        """Merge a batch with some or all of the table's columns; return False if already merged.

        ``batch_id`` is a name or, for streaming, an increasing integer. Only the latest integer
        ID is stored.
        """
        self.stored.finish()
        if isinstance(batch_id, int):
            is_new = batch_id > self.stored.notes.get("last_batch", -1)
            metadata = {"last_batch": batch_id}
        else:
            is_new = batch_id not in self.batches
            metadata = {"batches": sorted({batch_id, *self.batches})}
        if not is_new:
            return False
        combined = self._combine(union_by_name(self._nothing(), changes))
        if self._exists:
            self._merge_into_buckets(combined, metadata)
        else:
            bucketed = self._arranged(combined)
            self.stored.replace(
                bucketed, self._partition_by, buckets=self._buckets, **metadata
            )
        return True

    @property
    def _exists(self) -> bool:
        return self.stored.version > 0

    def _nothing(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet()

    def _merge_into_buckets(self, changes: DataFrame, metadata: dict[str, Any]) -> None:
        with Scratch(self.spark, "changes") as scratch:
            changes, affected_buckets = scratch.keep_measured(
                changes, F.collect_set(F.expr(self._bucket))
            )
            current = (
                self.stored.read()
                .filter(F.col("bucket").isin(affected_buckets))
                .drop("bucket")
            )
            partitions_to_clear = []
            if len(self._partition_by) > 1:
                # A key can move to another parent partition, which may leave its old one empty.
                suffixes = tuple(f"/bucket={bucket}" for bucket in affected_buckets)
                partitions_to_clear = [
                    path for path in self.stored.partitions() if path.endswith(suffixes)
                ]
            merged = self._combine(union_by_name(current, changes))
            self.stored.update(self._arranged(merged), partitions_to_clear, **metadata)

    @property
    def _bucket(self) -> str:
        return f"int(pmod(xxhash64({self._key}), {self._buckets}))"

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.expr(self._bucket)).hint("rebalance", "bucket")
