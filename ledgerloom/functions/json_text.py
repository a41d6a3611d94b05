"""Strict JSON parsing with Spark's built-in parser.

By default the parser is permissive: it stops after the first value, coerces numbers to strings
and returns null for values it cannot convert. Here values are first parsed as variants, which
preserve their JSON type, and are validated before casting.
The SQL expressions are generated from declared schemas, never from data.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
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

from ledgerloom.functions.sql_text import let, quote_name, quote_literal
from ledgerloom.schemas import is_required

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'unparsed')"
)

# Accepted representations of each scalar type: a native JSON type or a string matching a pattern.
_NATIVE_TYPES = {LongType(): "BIGINT", StringType(): "STRING", BooleanType(): "BOOLEAN"}
_STRING_PATTERNS = {
    LongType(): r"\A-?\d+\z",
    TimestampType(): r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z\z",
}


def variant_struct_type(names: Iterable[str]) -> str:
    """Return the DDL for a struct with one variant field per name."""
    return "struct<" + ", ".join(f"{quote_name(name)}: variant" for name in names) + ">"


def parse_json_strict(text: str, data_type: str) -> str:
    """Build SQL that parses ``text`` as exactly one ``data_type`` value, or returns null.

    The input is wrapped in a JSON envelope, so trailing garbage or a second value fails the parse
    instead of being ignored. The envelope ends with a checksum of the input, which prevents the
    input from spoofing the end of the envelope.
    """
    checksum = f"xxhash64({text})"
    wrapped = f"""concat('{{"items":[', {text}, ',null],"seal":', {checksum}, '}}')"""
    schema = quote_literal(f"items array<{data_type}>, seal bigint, unparsed string")
    return let(
        "envelope",
        f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})",
        f"CASE WHEN envelope.seal = {checksum} AND envelope.unparsed IS NULL"
        " AND size(envelope.items) = 2 AND get(envelope.items, 1) IS NULL"
        " THEN get(envelope.items, 0) END",
    )


def extract_string_field(text: str, name: str) -> str:
    """Build SQL that returns a top-level string field of a single JSON object, or null."""
    variant = (
        f"{parse_json_strict(text, variant_struct_type([name]))}.{quote_name(name)}"
    )
    is_string = _matches_type("member", StringType())
    return let(
        "member", variant, f"CASE WHEN {is_string} THEN cast(member AS string) END"
    )


def extract_typed_field(text: str, field: StructField) -> str:
    """Build SQL that extracts and casts a top-level JSON field; null on a type mismatch."""
    name = quote_name(field.name)
    string_ddl = to_string_schema(StructType([field])).toDDL()
    variant = (
        f"from_json({text}, {quote_literal(variant_struct_type([field.name]))}).{name}"
    )
    value = cast_value(
        f"from_json({text}, {quote_literal(string_ddl)}).{name}", field.dataType
    )
    is_valid = f"{_is_present('member')} AND {_matches_type('member', field.dataType)}"
    return let("member", variant, f"CASE WHEN {is_valid} THEN {value} END")


def is_non_blank(text: str) -> Column:
    """Check whether a line contains a non-whitespace character."""
    return F.col(text).startswith("{") | F.col(text).rlike(r"(?U)\S")


def lacks_required(value: str, field: StructField) -> str:
    """Build a SQL predicate: variant ``value`` or a nested field is required but absent or null."""
    conditions = [f"NOT {_is_present(value)}"] if is_required(field) else []
    data_type = field.dataType
    if isinstance(data_type, StructType):
        conditions.append(_has_missing_field(value, data_type))
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        item_condition = _has_missing_field("item", data_type.elementType)
        conditions.append(f"exists({_as_array(value)}, item -> {item_condition})")
    return f"({' OR '.join(conditions)})" if conditions else "false"


def is_unfit(value: str, field: StructField) -> str:
    """Build a SQL predicate: variant ``value`` is present but does not match the field's type."""
    return f"({_is_present(value)} AND NOT {_matches_type(value, field.dataType)})"


def _is_present(value: str) -> str:
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def _as_array(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def _as_map(value: str) -> str:
    return f"try_cast({value} AS map<string, variant>)"


def _get_field(value: str, field: StructField) -> str:
    return f"{_as_map(value)}[{quote_literal(field.name)}]"


def _has_missing_field(value: str, schema: StructType) -> str:
    any_missing = " OR ".join(
        lacks_required(_get_field(value, field), field) for field in schema
    )
    return f"({_as_map(value)} IS NOT NULL AND ({any_missing}))"


def _matches_type(value: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        item_matches = _matches_type("item", data_type.elementType)
        return f"coalesce(forall({_as_array(value)}, item -> {item_matches}), false)"
    if isinstance(data_type, StructType):
        any_mismatch = " OR ".join(
            is_unfit(_get_field(value, field), field) for field in data_type
        )
        return f"({_as_map(value)} IS NOT NULL AND NOT ({any_mismatch}))"
    json_type = f"schema_of_variant({value})"
    text = f"cast({value} AS string)"
    conditions = []
    if data_type in _NATIVE_TYPES:
        conditions.append(f"{json_type} = '{_NATIVE_TYPES[data_type]}'")
    if data_type in _STRING_PATTERNS:
        conditions.append(
            f"{json_type} = 'STRING' AND {text} RLIKE {quote_literal(_STRING_PATTERNS[data_type])}"
            f" AND try_cast({text} AS {data_type.simpleString()}) IS NOT NULL"
        )
    return f"({' OR '.join(conditions)})"


def to_string_schema(data_type: DataType) -> DataType:
    """Replace all scalar types with strings, so quoted and unquoted numbers parse identically."""
    if isinstance(data_type, ArrayType):
        return ArrayType(to_string_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, to_string_schema(f.dataType)) for f in data_type]
        )
    return StringType()


def cast_value(value: str, data_type: DataType) -> str:
    """Build SQL that casts a valid string-schema value to ``data_type``.

    Null arrays become empty arrays.
    """
    if isinstance(data_type, ArrayType):
        item_sql = cast_value("item", data_type.elementType)
        return f"coalesce(transform({value}, item -> {item_sql}), array())"
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(cast_fields(value, data_type))
        return f"CASE WHEN {value} IS NOT NULL THEN struct({fields_sql}) END"
    return f"cast({value} AS {data_type.simpleString()})"


def cast_fields(value: str, schema: StructType) -> list[str]:
    """Build one aliased SQL cast expression per struct field; see ``cast_value``."""
    names = [quote_name(field.name) for field in schema]
    return [
        f"{cast_value(f'{value}.{name}', field.dataType)} AS {name}"
        for name, field in zip(names, schema)
    ]
