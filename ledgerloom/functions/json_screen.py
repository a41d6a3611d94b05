"""Regex fast path for validating typical JSON lines without parsing them.

Nearly all landed lines are flat objects with simple values, and matching them is much cheaper
than parsing and type-checking them. The pattern has no false positives: a matching line is always
valid. Edge cases (19-digit numbers, leap days, nested values, escaped names) do not match and
fall back to the parser.
"""

import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from ledgerloom.schemas import is_required

# Quantifiers are possessive, so matching takes linear time and long lines don't grow the stack.
_NEVER_MATCH = "(?!)"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_INTEGER = r'-?(?:0|[1-9]\d{0,17}+)|"-?\d{1,18}+"'
_BOOLEAN = "true|false"
_NON_LEAP_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_TIMESTAMP = rf'"\d{{4}}-(?:{_NON_LEAP_MONTH_DAY})T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}}+)?+Z"'
_SCALAR_PATTERNS = {
    LongType: _INTEGER,
    StringType: _STRING,
    BooleanType: _BOOLEAN,
    TimestampType: _TIMESTAMP,
}


def build_valid_line_pattern(schema: StructType) -> str:
    """Build a Java regex that matches only lines conforming to ``schema``.

    Each required field sets an empty named capture group. Backreferences at the end of the
    pattern fail unless all of these groups were set.
    """
    field_patterns, required_backrefs = [], ""
    for index, field in enumerate(schema):
        name = re.escape(field.name)
        value_pattern = _value_pattern(field.dataType)
        if is_required(field):
            field_patterns.append(f'{name}": ?+(?:{value_pattern})(?<seen{index}>)')
            required_backrefs += rf"\k<seen{index}>"
        else:
            field_patterns.append(f'{name}": ?+(?:null|{value_pattern})')
    known_names = "|".join(map(re.escape, schema.names))
    field_patterns.append(
        rf'(?!(?:{known_names})")\w++": ?+(?:null|{_STRING}|{_INTEGER}|{_BOOLEAN})'
    )
    any_field = '"(?:' + "|".join(field_patterns) + ")"
    return (
        r"\A\{"
        + _comma_separated_pattern(any_field, r"\}")
        + r"\r?+\z"
        + required_backrefs
    )


def _value_pattern(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return r"\[" + _comma_separated_pattern(
            _value_pattern(data_type.elementType), r"\]"
        )
    return _SCALAR_PATTERNS.get(type(data_type), _NEVER_MATCH)


def _comma_separated_pattern(item_pattern: str, terminator: str) -> str:
    return (
        f"(?:(?:{item_pattern})(?:, ?+(?!{terminator})|(?={terminator})))*+{terminator}"
    )
