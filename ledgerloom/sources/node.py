"""Flatten the nested blocks returned by a node into rows of the declared tables.

A block contains operation groups, an operation contains contents, and a content may contain
internal contents. Indexes are zero-based; a null element occupies an index but produces no row.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from ledgerloom.functions.sql_text import quote_name, quote_literal
from ledgerloom.schemas import (
    BLOCK_COLUMNS,
    COMMON_COLUMNS,
    OPERATION_KINDS,
    TABLE_SCHEMAS,
    operation_table,
)
from ledgerloom.scratch import Scratch
from ledgerloom.sources.tables import read_table, table_path

_KIND_FIELDS = {
    field.name: field
    for kind in OPERATION_KINDS
    for field in TABLE_SCHEMAS[operation_table(kind)]
    if field.name not in COMMON_COLUMNS
}

_UPDATE_FIELDS = ("kind", "contract", "delegate", "change", "category")
_UPDATE_COLUMNS = [
    f"update.{name} AS {name}" if name in _UPDATE_FIELDS else name
    for name in TABLE_SCHEMAS["balance_updates"].names
]

_OPERATION_COUNT_EXPR = """aggregate(
    array_compact(flatten(array_compact(flatten(array_compact(operations)).contents))),
    0L, (count, content) -> count + 1 + coalesce(array_size(array_compact(content.internal)), 0))"""


def read_node_blocks(
    spark: SparkSession, data_dir: str, *field_names: str
) -> DataFrame:
    """Read node blocks, pruning the ``operations`` schema to the given fields at any depth.

    Spark's schema pruning does not reach through nested arrays, so it would otherwise read and
    shuffle every script and parameter even when the query uses none.
    """
    selected_names = {"contents", "internal", "kind", *field_names}

    def prune_type(data_type: DataType) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(prune_type(data_type.elementType))
        if isinstance(data_type, StructType):
            fields = [field for field in data_type if field.name in selected_names]
            return StructType(
                [
                    StructField(field.name, prune_type(field.dataType))
                    for field in fields
                ]
            )
        return data_type

    full_schema = read_table(spark, data_dir, "node_blocks").schema
    header_fields = [field for field in full_schema if field.name != "operations"]
    schema = StructType(header_fields).add(
        "operations", prune_type(full_schema["operations"].dataType)
    )
    return spark.read.schema(schema).parquet(table_path(spark, data_dir, "node_blocks"))


def deduplicate_blocks(node_blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks by ``block_hash``. The input must be read directly from files.

    Duplicates are identified by hash and file position alone, without reading or aggregating the
    nested operations, and removed with an anti join. If there are few, Spark broadcasts them.
    """
    position_exprs = ("_metadata.file_path AS _file", "_metadata.row_index AS _row")
    indexed_blocks = node_blocks.selectExpr("*", *position_exprs)
    positions = indexed_blocks.select("block_hash", "_file", "_row").filter(
        "block_hash IS NOT NULL"
    )
    row_number = F.row_number().over(
        Window.partitionBy("block_hash").orderBy("_file", "_row")
    )
    duplicates = positions.withColumn("copy", row_number).filter("copy > 1")
    scratch = Scratch(node_blocks.sparkSession, "copies")
    duplicate_positions, duplicate_count = scratch.keep_measured(
        duplicates.select("_file", "_row"), F.count("*")
    )
    if not duplicate_count:
        return node_blocks
    return indexed_blocks.join(
        duplicate_positions, duplicate_positions.columns, "anti"
    ).select(node_blocks.columns)


def flatten_blocks(node_blocks: DataFrame) -> DataFrame:
    """Build the ``blocks`` table, including each block's control totals."""
    return node_blocks.selectExpr(*_block_columns(node_blocks))


def flatten_operations(node_blocks: DataFrame) -> DataFrame:
    """Return one row per content and internal content.

    Each row has ``operation_kind`` and the columns of every operation kind.
    """
    contents = _explode_block_parts(node_blocks).filter("content IS NOT NULL")
    return contents.selectExpr(
        *COMMON_COLUMNS, "operation_kind", *_kind_columns(contents).values()
    )


def flatten_balance_updates(node_blocks: DataFrame) -> DataFrame:
    """Build ``balance_updates`` from block metadata, contents, results and internal results."""
    return (
        _explode_balance_updates(_explode_block_parts(node_blocks))
        .filter("type IS NOT NULL")
        .selectExpr(*_UPDATE_COLUMNS)
    )


def flatten_to_json_lines(
    node_blocks: DataFrame, json_options: Mapping[str, str]
) -> DataFrame:
    """Serialize all declared tables in one scan as ``table_name``, ``timestamp`` and ``line``.

    Contents of an undeclared kind are skipped, but their balance updates are still included.
    """
    exploded = _explode_balance_updates(_explode_block_parts(node_blocks))
    kind_exprs = _kind_columns(exploded)
    record_exprs = {
        "blocks": "header",
        "balance_updates": f"struct({', '.join(_UPDATE_COLUMNS)})",
    }
    for table in map(operation_table, OPERATION_KINDS):
        columns = (kind_exprs.get(name, name) for name in TABLE_SCHEMAS[table].names)
        record_exprs[table] = f"struct({', '.join(columns)})"
    options = ", ".join(
        quote_literal(text) for option in json_options.items() for text in option
    )
    cases = " ".join(
        f"WHEN '{t}' THEN to_json({r}, map({options}))" for t, r in record_exprs.items()
    )
    table_name_expr = """CASE WHEN type IS NOT NULL THEN 'balance_updates'
        WHEN content IS NULL THEN 'blocks' ELSE operation_kind || '_operations' END"""
    tagged = exploded.withColumn("table_name", F.expr(table_name_expr))
    filtered = tagged.filter(F.col("table_name").isin(*record_exprs))
    return filtered.selectExpr(
        "table_name", "timestamp", f"CASE table_name {cases} END AS line"
    )


def _block_columns(node_blocks: DataFrame) -> list[str]:
    metadata_fields = node_blocks.schema["metadata"].dataType.names
    derived_exprs = {name: f"metadata.{name}" for name in metadata_fields} | {
        "number_of_operation_groups": "bigint(size(operations))",
        "number_of_operations": _OPERATION_COUNT_EXPR,
    }
    return [
        f"{derived_exprs.get(name, name)} AS {name}"
        for name in TABLE_SCHEMAS["blocks"].names
    ]


def _kind_columns(block_parts: DataFrame) -> dict[str, str]:
    """Map each kind-specific column to its SQL expression over a content or internal content."""
    content_schema, internal_schema = (
        block_parts.schema[name].dataType for name in ("content", "internal")
    )

    def build_column_expr(field: StructField) -> str:
        content_expr = _field_expr("content", content_schema, field)
        internal_expr = _field_expr("internal", internal_schema, field)
        value_expr = (
            f"if(internal_operation_index IS NULL, {content_expr}, {internal_expr})"
        )
        if isinstance(field.dataType, ArrayType):
            value_expr = f"coalesce({value_expr}, array())"
        return f"{value_expr} AS {quote_name(field.name)}"

    return {name: build_column_expr(field) for name, field in _KIND_FIELDS.items()}


def _explode_block_parts(node_blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per ``header``, ``content`` and ``internal`` content.

    Internal rows also carry their parent ``content``.
    """
    header_expr = f"struct({', '.join(_block_columns(node_blocks))})"
    block_cols = [*BLOCK_COLUMNS, "header", "block_updates", "group_place"]
    operation_cols = [
        *block_cols,
        "operation_place",
        "branch",
        "signature",
        "operation_hash",
    ]
    padded_internals_expr = "concat(array(NULL), coalesce(whole.internal, array()))"
    return (
        node_blocks.selectExpr("*", f"{header_expr} AS header")
        .selectExpr(
            "*", "posexplode(concat(array(NULL), operations)) AS (group_place, group)"
        )
        .selectExpr(
            *BLOCK_COLUMNS,
            "if(group_place = 0, header, NULL) AS header",
            "if(group_place = 0, metadata.balance_updates, NULL) AS block_updates",
            "group_place",
            "group",
        )
        .selectExpr(
            *block_cols, "posexplode_outer(group) AS (operation_place, operation)"
        )
        .selectExpr("*", "operation.branch", "operation.signature")
        .withColumn("operation_hash", F.col("operation.hash"))
        .selectExpr(
            *operation_cols,
            "posexplode_outer(operation.contents) AS (content_place, whole)",
        )
        .filter("group_place = 0 OR whole IS NOT NULL")
        .withColumn("content", F.col("whole").dropFields("internal"))
        .selectExpr(
            "*", f"posexplode({padded_internals_expr}) AS (internal_place, internal)"
        )
        .filter("internal_place = 0 OR internal IS NOT NULL")
        .selectExpr(
            *operation_cols,
            "bigint(nullif(group_place, 0) - 1) AS operation_group_index",
            "bigint(operation_place) AS operation_index",
            "bigint(content_place) AS content_index",
            "bigint(nullif(internal_place, 0) - 1) AS internal_operation_index",
            "if(internal_place = 0, content.kind, internal.kind) AS operation_kind",
            "content",
            "internal",
        )
    )


def _explode_balance_updates(block_parts: DataFrame) -> DataFrame:
    """Emit each input row once with a null ``type``, plus once per balance ``update``."""
    stack_expr = f"""stack(5,
        NULL, NULL, cast(array(NULL) AS {block_parts.schema["block_updates"].dataType.simpleString()}),
        'block', NULL, block_updates,
        'operation_metadata', NULL, if(internal IS NULL, content.balance_updates, NULL),
        'operation_result', content.result.status,
            if(internal IS NULL, content.result.balance_updates, NULL),
        'internal_operation_result', internal.result.status, internal.result.balance_updates
    ) AS (type, status, updates)"""
    return (
        block_parts.selectExpr("*", stack_expr)
        .selectExpr("* EXCEPT (updates)", "posexplode(updates) AS (position, update)")
        .filter("type IS NULL OR update IS NOT NULL")
        .selectExpr("*", "bigint(position) AS balance_update_index")
    )


def _field_expr(struct_name: str, schema: StructType, field: StructField) -> str:
    """Build SQL to select a field from a content, else from its result, else a typed null."""
    if field.name in schema.names:
        return f"{struct_name}.{quote_name(field.name)}"
    if field.name in schema["result"].dataType.names:
        return f"{struct_name}.result.{quote_name(field.name)}"
    return f"cast(NULL AS {field.dataType.simpleString()})"
