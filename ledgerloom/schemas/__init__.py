"""Schemas of the ledger tables.

Columns are declared in this package's JSON files, each with a name, a type, an optional mode and a
description. An operation table has the common columns followed by its kind-specific columns.
"""

import json
from collections.abc import Mapping, Sequence
from importlib import resources
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Declaration = Mapping[str, Any]

_SCALAR_TYPES = {
    "INTEGER": LongType(),
    "STRING": StringType(),
    "TIMESTAMP": TimestampType(),
    "BOOLEAN": BooleanType(),
}
_MODES = ("NULLABLE", "REQUIRED", "REPEATED")

BLOCK_COLUMNS = ("level", "timestamp", "block_hash")
OPERATION_INDEXES = (
    "operation_group_index",
    "operation_index",
    "content_index",
    "internal_operation_index",
)


def parse_schema(declarations: Sequence[Declaration]) -> StructType:
    """Convert column declarations, including nested records, to a Spark schema.

    Spark's file sources ignore ``nullable=False``, so every field is nullable and the mode is
    stored in the field metadata for the loaders to enforce.
    """
    return StructType([_parse_field(declaration) for declaration in declarations])


def _parse_field(declaration: Declaration) -> StructField:
    name = declaration["name"]
    mode = declaration.get("mode", "NULLABLE").upper()
    if mode not in _MODES:
        raise ValueError(f"column {name} has the unknown mode {mode}")
    metadata = {"mode": mode}
    if declaration.get("description"):
        metadata["comment"] = declaration["description"]
    data_type = _parse_type(declaration)
    return StructField(
        name, ArrayType(data_type) if mode == "REPEATED" else data_type, True, metadata
    )


def _parse_type(declaration: Declaration) -> DataType:
    name = declaration["name"]
    type_name = declaration.get("type", "").upper()
    if type_name in _SCALAR_TYPES:
        return _SCALAR_TYPES[type_name]
    if type_name != "RECORD":
        raise ValueError(f"column {name} has the unknown type {type_name!r}")
    if not declaration.get("fields"):
        raise ValueError(f"record {name} has no fields")
    return parse_schema(declaration["fields"])


def is_declared(field: StructField) -> bool:
    """Return whether the field comes from a schema declaration rather than from a loader."""
    return "mode" in field.metadata


def is_required(field: StructField) -> bool:
    """Return whether rows without a value for this field must be rejected."""
    return field.metadata.get("mode") == "REQUIRED"


def operation_table(kind: str) -> str:
    """Return the table name for an operation kind."""
    return f"{kind}_operations"


def _load_declaration(name: str) -> Any:
    return json.loads(
        resources.files(__name__).joinpath(f"{name}.json").read_text("utf-8")
    )


_COMMON_DECLARATIONS = _load_declaration("operation_common")
_KIND_DECLARATIONS = _load_declaration("operation_kinds")


def _operation_schema(kind: str) -> StructType:
    common = _COMMON_DECLARATIONS
    if kind == "vdf_revelation":
        # Exporters may omit a revelation's position within its block. The table still has all
        # common columns so that it can be partitioned by day and included in the operations view.
        common = [
            c if c["name"] in BLOCK_COLUMNS else {**c, "mode": "NULLABLE"}
            for c in common
        ]
    return parse_schema([*common, *_KIND_DECLARATIONS[kind]])


COMMON_COLUMNS = tuple(column["name"] for column in _COMMON_DECLARATIONS)
OPERATION_KINDS = tuple(_KIND_DECLARATIONS)

LANDED_SCHEMAS = {
    "blocks": parse_schema(_load_declaration("blocks")),
    "balance_updates": parse_schema(_load_declaration("balance_updates")),
    **{operation_table(kind): _operation_schema(kind) for kind in OPERATION_KINDS},
}
LANDED_TABLES = tuple(LANDED_SCHEMAS)

TABLE_SCHEMAS = {
    **LANDED_SCHEMAS,
    "migrations": parse_schema(_load_declaration("migrations")),
}
MIGRATION_RECORD_SCHEMA = parse_schema(_load_declaration("migration_record"))

RANGE_TABLE = "blocks_meta"
"""Landed alongside the declared tables; stores each day's min and max level as ``start,end``."""
