"""Helpers for running Arrow UDFs in Spark tasks and checkpointing intermediate results."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import (
    run_start_mask,
    columns_to_numpy,
    find_runs,
    slice_batches,
)
from ledgerloom.scratch import Scratch, get_scratch_root
from ledgerloom.settings import overridden
from ledgerloom.storage import Storage

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20

_CHECKPOINT_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Workspace(Scratch):
    """Scratch tables for corpus-sized steps: once one is written, its shuffle files are freed."""

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        with overridden(df.sparkSession, _CHECKPOINT_CONF):
            return super().keep(df, *partition_by)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and deterministically keep one row per key.

    The duplicate check reads only the key, so full rows are never shuffled if keys are unique.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1").isEmpty():
        return df
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(row_hash))
    return (
        df.select(F.struct("*").alias("row"), row_number.alias("n"))
        .where("n = 1")
        .select("row.*")
    )


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, letting Spark split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle, and an aggregate is
    already partitioned by its keys. Passing the keys through ``explode`` forces a new shuffle.
    """
    for key in keys:
        agg_df = agg_df.withColumn(key, F.explode(F.array(key)))
    return df.join(agg_df, keys, how)


def release_memory() -> None:
    """Release unused memory held by Arrow and the C allocator so other processes can use it."""
    pa.default_memory_pool().release_unused()
    # pyarrow always releases the default pool, regardless of which pool the method is called on.
    with _use_system_memory_pool():
        pa.default_memory_pool().release_unused()


@contextmanager
def _use_system_memory_pool() -> Iterator[None]:
    """Switch Arrow to the allocator that NumPy uses, so each can reuse memory the other frees."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[pa.Table]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, casting its output tables to ``schema`` by column name."""
    conform = _prepare_arrow_task(df.sparkSession, schema)

    def run(batches: Batches) -> Batches:
        with _use_system_memory_pool():
            for table in func(batches):
                yield from conform(table).to_batches()
        release_memory()

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each group as one table. The caller must keep group sizes bounded."""
    conform = _prepare_arrow_task(df.sparkSession, schema)

    def run(group: pa.Table) -> pa.Table:
        with _use_system_memory_pool():
            return conform(func(group))

    return df.groupBy(*keys).applyInArrow(run, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but apply ``func`` to each cogroup that has rows on both sides."""
    conform = _prepare_arrow_task(left.sparkSession, schema)

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        with _use_system_memory_pool():
            return conform(
                func(left_group, right_group)
                if len(left_group) and len(right_group)
                else pa.table({})
            )

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def map_small_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by their integer ``key``."""

    def run(batches: Batches) -> Iterator[pa.Table]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            last_group_start = find_runs(run_start_mask(*columns_to_numpy(table, key)))[
                0
            ][-1]
            if last_group_start:
                yield func(table.slice(0, last_group_start))
            pending_batches = table.slice(last_group_start).to_batches()
        if pending_batches:
            yield func(pa.Table.from_batches(pending_batches))

    return map_batches(df.repartition(key).sortWithinPartitions(key), run, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], dict],
    columns_ddl: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``columns_ddl``, computed from slices of ``input_col``."""
    computed_schema = StructType.fromDDL(columns_ddl)
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in computed_schema.names
    ]

    def run(batches: Batches) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, input_col, slice_size):
            yield pa.table(
                {field.name: batch[field.name] for field in passthrough_fields}
                | compute(batch[input_col])
            )

    return map_batches(df, run, StructType([*passthrough_fields, *computed_schema]))


def _prepare_arrow_task(
    spark: SparkSession, schema: str | StructType
) -> Callable[[pa.Table], pa.Table]:
    _ship_library(spark)
    target = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return functools.partial(_conform_to_schema, target)


def _conform_to_schema(target: pa.Schema, table: pa.Table) -> pa.Table:
    return (
        table.select(target.names).cast(target) if len(table) else target.empty_table()
    )


_shipped_to: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, once per application.

    Skipped if the package was imported from an archive, which the executors already have.
    """
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in (*package_dir.rglob("*.py"), *package_dir.rglob("*.json")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    path = f"{get_scratch_root(spark)}/{package_dir.name}-{app_id}.zip"
    Storage(spark, path).create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(app_id)
