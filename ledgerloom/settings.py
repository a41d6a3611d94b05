"""Tuning settings read from the Spark session. They affect how work is split, never the results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


HOT_KEY_ROWS = Setting("spark.ledgerloom.hotKeyRows", 250_000)
"""Skew threshold: a join key with fewer rows than this is never split across tasks."""

SPAN_WIDTH = Setting("spark.ledgerloom.spanWidth", 16_384)
"""Maximum number of consecutive levels or counters per key in one window partition."""

MERGE_BUCKETS = Setting("spark.ledgerloom.mergeBuckets", 8)
"""Number of partitions in a new merge target. A batch rewrites those that contain its keys."""

BATCH_BYTES = Setting("spark.ledgerloom.batchBytes", 64 << 30)
"""Approximate maximum bytes a stream reads per input per micro-batch, including during catch-up."""

TASK_BYTES = Setting("spark.ledgerloom.taskBytes", 64 << 20)
"""Approximate maximum uncompressed bytes per deduplication task."""


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
