"""Input size estimation and size-based partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ledgerloom.functions.sql_text import quote_name

_SMALL_INPUT_BYTES_PER_CORE = 32 << 20
_BYTES_PER_COLUMN = 8
_VARIABLE_WIDTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size, which compressed file sizes do not reflect."""
    variable_width_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    length_exprs = [
        f"coalesce(octet_length(string({quote_name(name)})), 0)"
        for name in variable_width_columns
    ]
    return F.expr(
        " + ".join([f"{_BYTES_PER_COLUMN * len(df.columns)}L", *length_exprs])
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A few megabytes of compressed text can take a minute to parse but produce only one task.
    Large inputs are returned unchanged.
    """
    return df.repartition(_default_parallelism(df)) if _is_small(df) else df


def estimate_partition_count(df: DataFrame) -> int:
    """Choose a partition count for a cache or streaming state, which AQE cannot coalesce."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(shuffle_partitions, _default_parallelism(df))
        if _is_small(df)
        else shuffle_partitions
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _is_small(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df) < _default_parallelism(df) * _SMALL_INPUT_BYTES_PER_CORE
    )
