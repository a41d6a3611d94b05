"""Column profiling to detect data drift in exporter output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerloom.functions.sql_text import quote_name, quote_literal
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.sources.tables import read_with_operation_tables, union_tagged

_HLL_LG_CONFIG_K = 14
"""With 2^14 registers, a HyperLogLog estimate has a standard error of 0.8%."""

_MEASURE_FUNCTIONS = {
    ArrayType: "array_size",
    StringType: "length",
    TimestampType: "unix_micros",
}


def profile_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return one profile row per column, in a single scan that shuffles only partial aggregates."""
    profiles = df.selectExpr(
        f"array({', '.join(map(_column_summary_sql, schema))}) AS profiles"
    )
    return profiles.selectExpr("inline(profiles)")


def _column_summary_sql(field: StructField) -> str:
    column = quote_name(field.name)
    measure = f"bigint({_MEASURE_FUNCTIONS.get(type(field.dataType), '')}({column}))"
    # Hash arrays as JSON, because hashing them directly ignores null elements.
    hash_input = (
        f"to_json({column})" if isinstance(field.dataType, ArrayType) else column
    )
    sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({hash_input})), {_HLL_LG_CONFIG_K})"
    return f"""struct(
        {quote_literal(field.name)} AS column_name,
        count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        min({measure}) AS low,
        max({measure}) AS high,
        hll_sketch_estimate({sketch}) AS distinct_estimate)"""


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, range and approximate distinct count of every loaded column.

    Ranges use the value for numbers, epoch microseconds for timestamps, and the length for strings
    and arrays.
    """
    tables = read_with_operation_tables(
        spark, data_dir, "blocks", "balance_updates", "migrations"
    )
    profiles = {
        name: profile_columns(df, TABLE_SCHEMAS[name]) for name, df in tables.items()
    }
    all_profiles = union_tagged(profiles, "table_name", "*")
    return all_profiles.selectExpr("table_name", "* EXCEPT (table_name)")
