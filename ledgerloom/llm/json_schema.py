"""Column expressions for canonical JSON serialization and JSON Schema validation."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_VALIDATION_KEYWORDS = {
    *("type", "enum", "properties", "required", "additionalProperties", "items"),
    *(
        "minItems",
        "maxItems",
        "minimum",
        "maximum",
        "minLength",
        "maxLength",
        "pattern",
    ),
}


def parse_variant(text: Column) -> Column:
    """Parse JSON as a variant; return null for malformed input, duplicate keys or trailing data."""
    # The parser stops after the first value, so wrap the text in an array to detect trailing data.
    wrapped = _try_cast_variant(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "array<variant>"
    )
    return F.when(F.size(wrapped) == 2, F.get(wrapped, 0))


def quote_json_string(text: Column) -> Column:
    """Encode a string as a JSON string literal, or as JSON ``null`` if it is null."""
    array_json = F.to_json(F.array(text))
    return array_json.substr(F.lit(2), F.length(array_json) - 2)


def json_object(**members: Column) -> Column:
    """Build a compact JSON object from JSON-encoded values, sorting keys and omitting SQL nulls."""
    pairs = [F.concat(F.lit(f'"{name}":'), members[name]) for name in sorted(members)]
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def json_array(elements: Column) -> Column:
    """Build a JSON array from an array of JSON-encoded values."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant against ``schema``; return an array of ``{path}: {keyword}`` violations.

    A missing value has no violations. Raises ``ValueError`` for unsupported schema keywords.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"unsupported keywords at {path}: {sorted(unsupported)}")
    checks = [
        F.when(failed, f"{path}{suffix}")
        for suffix, failed in _keyword_checks(value, schema)
    ]
    violations = [F.array_compact(F.array(*checks).cast("array<string>"))]
    for name, subschema in schema.get("properties", {}).items():
        member = F.try_element_at(
            _try_cast_variant(value, "map<string, variant>"), F.lit(name)
        )
        violations.append(find_violations(member, subschema, f"{path}.{name}"))
    if "items" in schema:
        elements = _try_cast_variant(value, "array<variant>")
        item_violations = F.transform(
            elements, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
        violations.append(
            F.coalesce(F.array_distinct(F.flatten(item_violations)), F.array())
        )
    return F.concat(*violations)


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield a message suffix and failure condition for each keyword check.

    A condition is true where the keyword is violated and null where it does not apply.
    """
    text = F.to_json(value)
    is_number = text.rlike("^[-0-9]")
    number = F.when(is_number, _try_cast_variant(value, "double"))
    string = F.when(text.startswith('"'), _try_cast_variant(value, "string"))
    keys = F.map_keys(_try_cast_variant(value, "map<string, variant>"))
    if "type" in schema:
        type_checks = {
            "object": text.startswith("{"),
            "array": text.startswith("["),
            "string": text.startswith('"'),
            "number": is_number,
            "integer": is_number & (number % 1 == 0),
            "boolean": text.isin("true", "false"),
            "null": text == "null",
        }
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~F.array_max(
            F.array(*(type_checks[type_] for type_ in allowed_types))
        )
    if "enum" in schema:
        choices = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        yield ": enum", ~text.isin(*choices)
    for name in schema.get("required", []):
        yield f".{name}: required", ~F.array_contains(keys, name)
    if not isinstance(
        allow_additional := schema.get("additionalProperties", True), bool
    ):
        raise ValueError("additionalProperties must be true or false")
    if not allow_additional:
        declared_keys = list(schema.get("properties", {}))
        yield ": additionalProperties", F.exists(
            keys, lambda key: ~key.isin(declared_keys)
        )
    if "pattern" in schema:
        yield ": pattern", ~string.rlike(schema["pattern"])
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", number),
        ("minLength", "maxLength", F.length(string)),
        (
            "minItems",
            "maxItems",
            F.array_size(_try_cast_variant(value, "array<variant>")),
        ),
    ):
        if min_keyword in schema:
            yield f": {min_keyword}", actual < schema[min_keyword]
        if max_keyword in schema:
            yield f": {max_keyword}", actual > schema[max_keyword]


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)
