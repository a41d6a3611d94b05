"""Tests for strict JSON Lines parsing. The invalid lines are synthetic test data."""

import json
import random
import re
from datetime import datetime

import pytest
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType

from ledgerloom.schemas import LANDED_SCHEMAS, is_required, parse_schema
from ledgerloom.sources.lines import (
    BadLineError,
    validate_lines,
    decode_lines,
    parse_valid_rows,
    strict_rows,
)
from ledgerloom.sources.tables import read_table
from tests.support.compare import collect_sorted, values
from tests.support.rows import at, block, landed, line, row

VALID = (None, None)
MALFORMED = ("malformed", None)
BLOCK_LINE = line(block(1))


def block_line_with_raw_json(**raw_fields):
    """Return a block's JSON line with the given fields set to raw JSON text."""
    base_line = line(
        {name: value for name, value in block(1).items() if name not in raw_fields}
    )
    return (
        base_line[:-1]
        + "".join(f', "{name}": {text}' for name, text in raw_fields.items())
        + "}"
    )


CASES = [
    (BLOCK_LINE, VALID),
    (f" \t{BLOCK_LINE} \r", VALID),
    (block_line_with_raw_json(level='"-007"'), VALID),
    (block_line_with_raw_json(level=2**63 - 1, proto=f'"{-(2**63)}"'), VALID),
    (
        block_line_with_raw_json(
            baker="null", fitness="null", Level='"x"', trace='{"a": [1e999]}'
        ),
        VALID,
    ),
    (block_line_with_raw_json(timestamp='"2020-02-29T23:59:59Z"'), VALID),
    (BLOCK_LINE.replace('"level"', '"\\u006cevel"'), VALID),
    *(
        (text, MALFORMED)
        for text in ["17", "null", '"x"', "{", f"[{BLOCK_LINE}]", BLOCK_LINE[:-1]]
    ),
    *(
        (BLOCK_LINE + suffix, MALFORMED)
        for suffix in ["x", ",", "]", "}", BLOCK_LINE, ',null],"seal":0}']
    ),
    (BLOCK_LINE.replace('"', "'"), MALFORMED),
    *(
        (block_line_with_raw_json(extra=text), MALFORMED)
        for text in ["NaN", "01", '"\\x"', '"\t"', "[1,]"]
    ),
    ("{}", ("missing_required", "level")),
    (
        block_line_with_raw_json(level="1.5", context="null"),
        ("missing_required", "context"),
    ),
    (BLOCK_LINE.replace('"proto"', '"Proto"'), ("missing_required", "proto")),
    *(
        (block_line_with_raw_json(level=text, cycle="true"), ("bad_type", "level"))
        for text in [
            "1.0",
            "1e2",
            '"+1"',
            '" 1"',
            '"1\\n"',
            '""',
            '"١"',
            2**63,
            f'"{2**63}"',
            "[1]",
        ]
    ),
    *(
        (
            block_line_with_raw_json(timestamp=f'"2018-{text}"'),
            ("bad_type", "timestamp"),
        )
        for text in [
            "02-29T00:00:00Z",
            "07-01T24:00:00Z",
            "07-01T00:00:60Z",
            "07-01T00:00:00",
            "07-01 00:00:00Z",
            "07-01T00:00:00.1234567Z",
        ]
    ),
    *(
        (block_line_with_raw_json(fitness=text), ("bad_type", "fitness"))
        for text in ['"a"', "[1]", "[null]", "{}"]
    ),
    *(
        (block_line_with_raw_json(baker=text), ("bad_type", "baker"))
        for text in ["1", "true", "[]", "{}"]
    ),
    (
        block_line_with_raw_json(expected_commitment='"true"'),
        ("bad_type", "expected_commitment"),
    ),
]


@pytest.fixture
def lines(spark, ledger):
    def create_lines_df(table, texts):
        rows = landed(*((table, "07-01", text) for text in texts))
        return read_table(spark, ledger(landed_lines=rows), "landed_lines")

    return create_lines_df


def test_validation_reports_first_error_reason_and_field(lines):
    validated_df = validate_lines(lines("blocks", [text for text, _ in CASES]))
    actual = {
        text: (reason, name)
        for text, reason, name in values(validated_df, "line", "reason", "field_name")
    }
    assert actual == dict(CASES)


def test_blank_lines_and_undeclared_tables_are_skipped(lines):
    assert validate_lines(lines("blocks", [None, "", " \t\r"])).isEmpty()
    assert validate_lines(lines("blocks_meta", ["1,2"])).isEmpty()


def matches_type(value, data_type):
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            matches_type(item, data_type.elementType) for item in value
        )
    if data_type == LongType():
        is_integer = type(value) in (int, str) and re.fullmatch("-?[0-9]+", str(value))
        return bool(is_integer) and -(2**63) <= int(value) < 2**63
    if data_type in (StringType(), BooleanType()):
        return type(value) is (str if data_type == StringType() else bool)
    try:
        datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return False
    return bool(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", value))


def reference_validate_line(text, schema):
    try:
        record = json.loads(text)
    except ValueError:
        return MALFORMED
    if not isinstance(record, dict):
        return MALFORMED
    for field in schema:
        if is_required(field) and record.get(field.name) is None:
            return "missing_required", field.name
    for field in schema:
        if record.get(field.name) is not None and not matches_type(
            record[field.name], field.dataType
        ):
            return "bad_type", field.name
    return VALID


@pytest.mark.parametrize(
    "table, extras",
    [
        (
            "blocks",
            {"fitness": ["a", 'b"\\'], "expected_commitment": True, "cycle": "12"},
        ),
        (
            "endorsement_operations",
            {"slots": [10, "2"], "delegate": None, "trace": {"a": [1]}},
        ),
    ],
)
def test_validation_matches_reference_parser_on_fuzzed_lines(lines, table, extras):
    rng = random.Random(5)

    def generate_fuzzed_line():
        text = line(row(table, **extras))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text))
            replacement = rng.choice(
                ["", "null", ', "level": 3', *'{}[],:"\\ -.e0123456789\t']
            )
            text = text[:index] + replacement + text[index + rng.randint(0, 2) :]
        return text

    texts = [generate_fuzzed_line() for _ in range(4000)]
    actual = values(validate_lines(lines(table, texts)), "line", "reason", "field_name")
    assert actual == [
        (text, *reference_validate_line(text, LANDED_SCHEMAS[table])) for text in texts
    ]
    assert {reason for _, reason, _ in actual} == {
        None,
        "malformed",
        "missing_required",
        "bad_type",
    }


def test_valid_lines_are_parsed_losslessly(lines):
    text = block_line_with_raw_json(
        level='"9007199254740993"',
        timestamp='"2018-07-01T23:59:59.000001Z"',
        fitness="null",
        baker='" \\u00e9\\n"',
    )
    parsed_df = parse_valid_rows(lines("blocks", [text, "{}"]), "blocks")
    assert values(parsed_df, "level", "timestamp", "fitness", "baker", "cycle") == [
        (9007199254740993, at("07-01 23:59:59.000001"), [], " é\n", None)
    ]


def test_strict_read_reports_error_count_and_first_invalid_line(lines):
    with pytest.raises(BadLineError, match="2 bad lines.*line_id 1.*bad_type.*level"):
        with strict_rows(
            lines("blocks", [BLOCK_LINE, block_line_with_raw_json(level="1.0"), "{"]),
            "blocks",
        ) as df:
            df.collect()


def test_nested_records_are_validated_and_decoded(lines):
    integer_field = {"name": "n", "type": "INTEGER", "mode": "REQUIRED"}
    schema = parse_schema(
        [
            {"name": "one", "type": "RECORD", "fields": [integer_field]},
            {
                "name": "many",
                "type": "RECORD",
                "mode": "REPEATED",
                "fields": [integer_field],
            },
        ]
    )
    texts = [
        '{"one": {"n": "1"}, "many": [{"n": 2}]}',
        "{}",
        '{"one": {}}',
        '{"many": [{"n": 1.5}]}',
    ]
    validated_df = validate_lines(lines("nested", texts), {"nested": schema})
    assert values(validated_df, "reason", "field_name") == [
        VALID,
        VALID,
        ("missing_required", "one"),
        ("bad_type", "many"),
    ]
    decoded_df = decode_lines(validated_df.filter("reason IS NULL"), schema, "line_id")
    assert collect_sorted(
        decoded_df.selectExpr("line_id", "one.n", "many.n AS all")
    ) == [
        (0, 1, [2]),
        (1, None, []),
    ]
