"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "start",
    "size",
    "score",
    "ids",
    "bucket",
    "length",
    "document",
    "n",
    "component",
)


def table(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame from tuples, spread across a few partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names; no operator should read them."""
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def random_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(random_words(seed, count, alphabet))


def reference_connected_components(adjacency: dict[int, set[int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node: dict[int, int] = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += adjacency[node]
    return component_by_node
