"""Tests for table schema definitions and schema parsing."""

import pytest

from ledgerloom.schemas import (
    COMMON_COLUMNS,
    LANDED_TABLES,
    OPERATION_KINDS,
    TABLE_SCHEMAS,
    is_required,
    operation_table,
    parse_schema,
)
from tests.support.rows import LOADED_TABLES


def test_twenty_landed_tables_exist_and_operation_tables_start_with_common_columns():
    assert (len(LANDED_TABLES), len(OPERATION_KINDS), len(COMMON_COLUMNS)) == (
        20,
        18,
        10,
    )
    for kind in OPERATION_KINDS:
        assert tuple(TABLE_SCHEMAS[operation_table(kind)].names[:10]) == COMMON_COLUMNS


@pytest.mark.parametrize("table", LOADED_TABLES)
def test_declared_schema_matches_sample_data(spark, sample, table):
    sample_schema = spark.read.parquet(f"{sample}/{table}.parquet").schema
    assert sample_schema.simpleString() == TABLE_SCHEMAS[table].simpleString()


def test_every_column_has_a_comment():
    assert all(
        field.metadata["comment"]
        for schema in TABLE_SCHEMAS.values()
        for field in schema
    )


def test_vdf_revelation_requires_only_block_columns():
    schema = TABLE_SCHEMAS["vdf_revelation_operations"]
    assert [f.name for f in schema if is_required(f)] == [
        "level",
        "timestamp",
        "block_hash",
    ]


def test_parse_schema_preserves_nested_modes_and_descriptions():
    nested_field = {
        "name": "n",
        "type": "integer",
        "mode": "required",
        "description": "A number",
    }
    schema = parse_schema(
        [
            {
                "name": "items",
                "type": "RECORD",
                "mode": "REPEATED",
                "fields": [nested_field],
            }
        ]
    )
    assert schema.simpleString() == "struct<items:array<struct<n:bigint>>>"
    field = schema["items"].dataType.elementType["n"]
    assert is_required(field) and field.metadata["comment"] == "A number"


@pytest.mark.parametrize(
    "declaration",
    [
        {},
        {"type": "FLOAT"},
        {"type": "RECORD"},
        {"type": "STRING", "mode": "SOMETIMES"},
    ],
)
def test_invalid_declaration_raises_error_with_field_name(declaration):
    with pytest.raises(ValueError, match="oddity"):
        parse_schema([{"name": "oddity", **declaration}])
