"""Tests for tool call linking, using synthetic conversations with hand-computed results."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.chat import TOOL_CALLS_TYPE, format_messages, build_transcripts
from ledgerloom.llm.json_schema import parse_variant, find_violations
from tests.llm.corpus import table, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_SCHEMA = f"{TURN_SCHEMA}, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "number"}},
    }
}
NON_CANONICAL_JSON = '{ "z": [1.50], "a": 2 }'


def make_tool_call(call_id, *depends_on, name="add", arguments='{"a": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_response(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


INVALID_CALL_CASES = {
    10: ([make_tool_call("x", name="sub")], ["x"], ["unknown_tool"]),
    11: (
        [make_tool_call("x", arguments='{"a": 1} more')],
        ["x"],
        ["malformed_arguments"],
    ),
    12: ([make_tool_call("x", arguments='{"a": "1"}')], ["x"], ["$.a: type"]),
    13: ([make_tool_call("x"), make_tool_call("x")], ["x"], ["duplicate_id"]),
    14: ([make_tool_call("x")], ["y"], ["missing_result", "orphan_result"]),
    15: ([make_tool_call("x")], ["x", "x"], ["duplicate_result"]),
    16: (
        [make_tool_call("x", "y"), make_tool_call("y", "x"), make_tool_call("z")],
        ["x", "y", "z"],
        ["cyclic_dependency"],
    ),
    17: ([make_tool_call("x", "nobody")], ["x"], ["unknown_dependency"]),
    18: (
        [make_tool_call(None, name=None, arguments=None), None],
        [],
        ["malformed_arguments", "missing_id"],
    ),
}


@pytest.fixture(scope="module")
def conversations(spark):
    rows = [
        (1, 0, "user", 'Add "é"\n', None, None),
        make_assistant_message(
            1,
            2,
            make_tool_call("c", "b", "a"),
            make_tool_call("b", "a", arguments=NON_CANONICAL_JSON),
            make_tool_call("a"),
        ),
        make_tool_response(1, 1, "c", "third"),
        make_tool_response(1, 3, "b", "second"),
        (1, 4, "assistant", "Done", [], None),
        make_tool_response(1, 5, "a", "first"),
        make_tool_response(1, 5, "a", "first"),
        (1, None, None, "", None, None),
        (None, 0, "user", "lost", None, None),
        *(
            make_assistant_message(2, 0, make_tool_call("a")),
            make_assistant_message(2, 2, make_tool_call("b", "a")),
        ),
        *(
            make_assistant_message(3, 0, make_tool_call("a", "b")),
            make_assistant_message(3, 2, make_tool_call("b")),
        ),
        *(
            make_tool_response(conv_id, *response)
            for conv_id in (2, 3)
            for response in [(1, "a"), (3, "b")]
        ),
        *((4, turn, "user", str(turn), None, None) for turn in range(100)),
        *((5, 0, "user", str(n) * 5000, None, None) for n in range(300)),
    ]
    for conv_id, (calls, response_ids, _) in INVALID_CALL_CASES.items():
        rows += [
            make_assistant_message(conv_id, 0, *calls),
            *(make_tool_response(conv_id, *r) for r in enumerate(response_ids, 1)),
        ]
    formatted_df = format_messages(
        with_conflicting_columns(table(spark, rows, MESSAGE_SCHEMA)), TOOLS
    )
    parts_by_conv_id = {}
    for row in (
        build_transcripts(formatted_df, part_turns=8)
        .orderBy("first_turn", "part")
        .collect()
    ):
        parts_by_conv_id.setdefault(row.conv_id, []).append(row)
    return parts_by_conv_id


def test_orders_calls_and_results_and_emits_canonical_json(conversations):
    null_turn_part, main_part = conversations[1]
    calls = [
        {"id": "a", "name": "add", "arguments": {"a": 1}},
        {
            "id": "b",
            "name": "add",
            "arguments": {"z": [1.5], "a": 2},
            "depends_on": ["a"],
        },
        {"id": "c", "name": "add", "arguments": {"a": 1}, "depends_on": ["a", "b"]},
    ]
    messages = [
        {"role": "user", "content": 'Add "é"\n'},
        {"role": "assistant", "content": None, "tool_calls": calls},
        {"role": "tool", "content": "first", "tool_call_id": "a"},
        {"role": "tool", "content": "second", "tool_call_id": "b"},
        {"role": "tool", "content": "third", "tool_call_id": "c"},
        {"role": "assistant", "content": "Done"},
    ]
    canonical_options = {
        "sort_keys": True,
        "separators": (",", ":"),
        "ensure_ascii": False,
    }
    assert main_part.json == json.dumps({"messages": messages}, **canonical_options)
    assert (main_part.n_messages, main_part.n_calls, main_part.problems) == (6, 3, [])
    assert (null_turn_part.first_turn, null_turn_part.json) == (
        None,
        '{"messages":[{"content":"","role":null}]}',
    )
    assert None not in conversations


@pytest.mark.parametrize("conv_id", INVALID_CALL_CASES)
def test_reports_invalid_calls_without_dropping_messages(conversations, conv_id):
    _, response_ids, expected_problems = INVALID_CALL_CASES[conv_id]
    (row,) = conversations[conv_id]
    assert row.problems == expected_problems
    assert len(json.loads(row.json)["messages"]) == 1 + len(response_ids)


def test_call_can_depend_on_earlier_turn_but_not_later_turn(conversations):
    assert conversations[2][0].problems == []
    assert conversations[3][0].problems == ["unknown_dependency"]


def test_splits_long_conversations_and_oversized_turns(conversations):
    parts = [json.loads(row.json)["messages"] for row in conversations[4]]
    assert [message["content"] for part in parts for message in part] == [
        *map(str, range(100))
    ]
    assert max(map(len, parts)) == 8
    part_sizes = [row.n_messages for row in conversations[5]]
    assert sum(part_sizes) == 300
    assert max(part_sizes) < 48


def test_handles_missing_tool_columns_and_empty_input(spark):
    formatted_df = format_messages(
        table(spark, [(1, 0, "user", "Hi")], TURN_SCHEMA), {}
    )
    assert [row.json for row in formatted_df.collect()] == [
        '{"content":"Hi","role":"user"}'
    ]
    assert (
        build_transcripts(
            format_messages(table(spark, [], TURN_SCHEMA), TOOLS)
        ).collect()
        == []
    )


def test_validates_supported_schema_keywords_and_rejects_unsupported(spark):
    item_schema = {
        "type": "object",
        "required": ["k"],
        "properties": {"k": {"enum": ["a", 1, None]}},
    }
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "s": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^a"},
            "l": {"type": "array", "minItems": 1, "maxItems": 2, "items": item_schema},
            "b": {"type": "boolean"},
        },
    }
    expected = {
        '{"n": 2.0, "s": "ab", "l": [{"k": null}, {"k": 1}], "b": false}': [],
        '{"n": null}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$: additionalProperties"],
        '{"n": 0.5}': ["$.n: type", "$.n: minimum"],
        '{"n": 10, "b": "true"}': ["$.n: maximum", "$.b: type"],
        '{"s": "b"}': ["$.s: pattern", "$.s: minLength"],
        '{"s": "abcd", "l": []}': ["$.s: maxLength", "$.l: minItems"],
        '{"l": [{}, {"k": "1"}, {}]}': [
            "$.l: maxItems",
            "$.l[].k: required",
            "$.l[].k: enum",
        ],
    }
    input_df = table(spark, zip(expected), "text string")
    violations_df = input_df.select(
        "text", find_violations(parse_variant(F.col("text")), schema)
    )
    assert dict(violations_df.collect()) == expected
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("text"), {"oneOf": []})
