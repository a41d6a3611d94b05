"""Validate landed JSON lines against the declared schemas and parse valid ones into typed rows.

Input DataFrames must have at least the ``table_name`` and ``line`` columns.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerloom.errors import LedgerError
from ledgerloom.functions import json_text
from ledgerloom.functions.dates import utc_date
from ledgerloom.functions.json_screen import build_valid_line_pattern
from ledgerloom.functions.sql_text import (
    complex_literal,
    let,
    quote_name,
    quote_literal,
)
from ledgerloom.operators.frames import with_column_evaluated_once
from ledgerloom.schemas import LANDED_SCHEMAS, TABLE_SCHEMAS
from ledgerloom.scratch import Scratch

Schemas = Mapping[str, StructType]

_BAD_LINE_MESSAGE = "a strict load met a bad line"


class BadLineError(LedgerError):
    """Raised when a strict load encounters invalid lines."""


def filter_data_lines(lines: DataFrame, schemas: Schemas = LANDED_SCHEMAS) -> DataFrame:
    """Return the non-null, non-blank lines of the given tables."""
    return lines.filter(
        F.col("table_name").isin(*schemas) & json_text.is_non_blank("line")
    )


def validate_lines(lines: DataFrame, schemas: Schemas = LANDED_SCHEMAS) -> DataFrame:
    """Return the given tables' data lines with ``reason`` and ``field_name`` (null if valid).

    The reason is the first of ``malformed`` (not a single JSON object), ``missing_required`` and
    ``bad_type`` that applies; the field is the first declared column with that error. Unknown
    fields are allowed. All tables are validated in one pass, and only lines that fail a cheap
    regex pre-check are parsed.
    """
    precheck_cases = " ".join(
        f"WHEN {quote_literal(table)} THEN line RLIKE {quote_literal(build_valid_line_pattern(schema))}"
        for table, schema in schemas.items()
    )
    validation_error = F.expr(
        f"if(CASE table_name {precheck_cases} END, NULL, {_validation_error_expr(schemas)})"
    )
    validated = with_column_evaluated_once(
        filter_data_lines(lines, schemas), "_fault", validation_error
    )
    return validated.selectExpr(
        "* EXCEPT (_fault)", "_fault.reason", "_fault.field_name"
    )


def _validation_error_expr(schemas: Schemas) -> str:
    """Build SQL for a line's validation error struct, which is null or all-null if it is valid."""
    field_names = sorted({name for schema in schemas.values() for name in schema.names})
    missing_field = _first_invalid_column_expr(
        json_text.lacks_required, schemas, field_names
    )
    bad_type_field = _first_invalid_column_expr(
        json_text.is_unfit, schemas, field_names
    )
    errors = f"""array(
        named_struct('reason', 'missing_required', 'field_name', {missing_field}),
        named_struct('reason', 'bad_type', 'field_name', {bad_type_field}))"""
    first_error = let(
        "_members",
        "array("
        + ", ".join(f"_object.{quote_name(name)}" for name in field_names)
        + ")",
        f"get(filter({errors}, finding -> finding.field_name IS NOT NULL), 0)",
    )
    malformed_error = (
        "named_struct('reason', 'malformed', 'field_name', cast(NULL AS string))"
    )
    return let(
        "_object",
        json_text.parse_json_strict("line", json_text.variant_struct_type(field_names)),
        f"if(_object IS NULL, {malformed_error}, {first_error})",
    )


def _first_invalid_column_expr(
    error_condition: Callable[[str, StructField], str],
    schemas: Schemas,
    field_names: list[str],
) -> str:
    """Build SQL for the first column of a line's table with an invalid value in ``_members``.

    Columns are encoded in a lookup literal rather than as separate expressions. Each entry holds
    an index into ``_members`` and the ID of one of a few distinct rules, so the query plan stays
    small regardless of the number of tables and columns.
    """
    rule_ids: dict[str, int] = {}

    def build_field_spec(field: StructField) -> dict[str, str | int]:
        rule_id = rule_ids.setdefault(
            error_condition("_members[declared.slot]", field), len(rule_ids)
        )
        return {
            "name": field.name,
            "slot": field_names.index(field.name),
            "rule": rule_id,
        }

    field_specs = complex_literal(
        {
            table: [build_field_spec(field) for field in schema]
            for table, schema in schemas.items()
        },
        "map<string, array<struct<name: string, slot: int, rule: int>>>",
    )
    cases = " ".join(
        f"WHEN {rule_id} THEN {condition}" for condition, rule_id in rule_ids.items()
    )
    return f"get(filter({field_specs}[table_name], declared -> CASE declared.rule {cases} END), 0).name"


def is_valid_line() -> Column:
    """Return a predicate that is true for lines that passed validation."""
    return F.col("reason").isNull()


def decode_lines(
    valid_lines: DataFrame,
    schema: StructType,
    *keep: str,
    added: Iterable[StructField] = (),
) -> DataFrame:
    """Parse valid lines into the declared columns, passing the ``keep`` columns through.

    The ``added`` columns were not validated, and are null if missing or of the wrong type.
    """
    record = F.from_json("line", json_text.to_string_schema(schema))
    typed = with_column_evaluated_once(valid_lines, "_record", record).selectExpr(
        *keep,
        *json_text.cast_fields("_record", schema),
        *(
            f"{json_text.extract_typed_field('line', f)} AS {quote_name(f.name)}"
            for f in added
        ),
    )
    return typed.to(StructType([*typed.schema.fields[: len(keep)], *schema, *added]))


def parse_valid_rows(
    lines: DataFrame, table: str, *keep: str, added: Iterable[StructField] = ()
) -> DataFrame:
    """Parse a declared table's lines into typed rows, dropping invalid lines."""
    schema = TABLE_SCHEMAS[table]
    valid_lines = validate_lines(lines, {table: schema}).filter(is_valid_line())
    return decode_lines(valid_lines, schema, *keep, added=added)


class ParsedLines(NamedTuple):
    """The lines of one table, split into typed rows and rejected lines."""

    good: DataFrame
    bad: DataFrame
    """The raw rejected lines, with ``reason`` and ``field_name``."""
    bad_count: int
    days: list[date]
    """The distinct UTC dates of the valid rows' timestamps."""
    folders: list[date]
    """The distinct ``block_date`` partition values of the input lines."""


def split_valid_and_rejected(
    lines: DataFrame,
    table: str,
    scratch: Scratch,
    *keep: str,
    added: Iterable[StructField] = (),
) -> ParsedLines:
    """Validate and parse a table's lines in one pass, materializing both outputs in ``scratch``."""
    schema = TABLE_SCHEMAS[table]
    validated = validate_lines(lines, {table: schema})
    reject_struct = F.struct(*validated.drop("folder_date").columns)
    tagged = validated.select(
        *keep,
        F.col("block_date").alias("_folder"),
        F.when(~is_valid_line(), reject_struct).alias("_reject"),
        F.when(is_valid_line(), F.col("line")).alias("line"),
    )
    metrics_expr = F.struct(
        F.count("_reject"), F.collect_set(utc_date()), F.collect_set("_folder")
    )
    parsed, metrics = scratch.keep_measured(
        decode_lines(tagged, schema, "_folder", "_reject", *keep, added=added),
        metrics_expr,
    )
    valid_rows = parsed.filter("_reject IS NULL").drop("_folder", "_reject")
    rejected_lines = (
        parsed.filter("_reject IS NOT NULL")
        .select("_reject.*")
        .hint("rebalance", "block_date")
    )
    return ParsedLines(valid_rows, rejected_lines, *metrics)


@contextmanager
def strict_rows(
    lines: DataFrame, table: str, *keep: str, added: Iterable[StructField] = ()
) -> Iterator[DataFrame]:
    """Yield all lines of a declared table as typed rows, to be consumed inside the ``with`` block.

    Lines are validated during parsing, so valid input is scanned once. The first invalid line
    aborts the job; only then are invalid lines counted and reported in a ``BadLineError``.
    """
    schema = TABLE_SCHEMAS[table]
    validated = validate_lines(lines, {table: schema})
    line_or_error = F.when(is_valid_line(), F.col("line")).otherwise(
        F.raise_error(_BAD_LINE_MESSAGE)
    )
    try:
        yield decode_lines(
            validated.withColumn("line", line_or_error), schema, *keep, added=added
        )
    except (PySparkException, Py4JJavaError) as error:
        if _BAD_LINE_MESSAGE not in str(error):
            raise
        location_cols = [
            name for name in ("block_date", "line_id", "file") if name in lines.columns
        ]
        error_struct = F.struct(
            *location_cols,
            "reason",
            "field_name",
            F.left("line", F.lit(200)).alias("line"),
        )
        count, first_error = (
            validated.filter(~is_valid_line())
            .agg(F.count("*"), F.min(error_struct))
            .first()
        )
        details = ", ".join(
            f"{name} {value}" for name, value in first_error.asDict().items() if value
        )
        raise BadLineError(
            f"{table} has {count} bad lines; the first has {details}"
        ) from None
