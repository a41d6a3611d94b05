"""Format conversations with tool calls as canonical JSON using only DataFrame operations.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls``, or be the
result of the call referenced by its ``tool_call_id``. Calls and results are joined on the call id
and sorted topologically: each call follows its dependencies, and each result follows its call.
Invalid messages are retained with their ``problems`` listed, so the caller decides what to drop.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.json_schema import (
    json_array,
    json_object,
    parse_variant,
    quote_json_string,
    find_violations,
)
from ledgerloom.llm.tasks import Workspace

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_MESSAGE_KEYS = ["conv_id", "place"]
_CALL_KEYS = ["conv_id", "call_id"]
_MAX_TURN = (1 << 63) - 1


def format_messages(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Validate each message and serialize it as canonical JSON.

    Returns one row per message with ``conv_id``, ``turn``, ``role``, ``json``, ``n_calls``,
    ``problems`` and ``position``, the sort key within the conversation.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments. A call can be flagged
    with ``unknown_tool``, ``malformed_arguments``, schema violations, ``missing_id``,
    ``duplicate_id`` (an earlier call has the same id), ``missing_result``, ``unknown_dependency``
    (no such call in this or an earlier message) and ``cyclic_dependency``. A result is flagged
    ``orphan_result`` if it has no matching call, or ``duplicate_result`` if it is not the first for
    its call; these results keep their original position.

    Identical rows are deduplicated and rows with a null ``conv_id`` are dropped. Ties on ``turn``
    are broken by hash, and null turns sort last. A null role or text becomes JSON null. The two
    tool columns are optional, and extra columns are ignored.
    """
    spark = messages.sparkSession
    with Workspace(spark, "chat") as workspace:
        messages = workspace.keep(_deduplicate_messages(messages))
        calls = workspace.keep(_validate_calls(messages, tool_schemas))
        results = messages.filter("call_id IS NOT NULL").select(*_CALL_KEYS, "place")
        links = workspace.keep(_link(calls, results))
        annotated = messages.join(
            _group_calls_by_message(calls, links), _MESSAGE_KEYS, "left"
        ).join(_match_results_to_calls(results, links), _MESSAGE_KEYS, "left")
        message_json = json_object(
            role=quote_json_string(F.col("role")),
            content=quote_json_string(F.col("text")),
            tool_calls=json_array(F.col("calls.json")),
            tool_call_id=F.when(
                F.col("call_id").isNotNull(), quote_json_string(F.col("call_id"))
            ),
        )
        problems_sql = (
            "array_append(coalesce(flatten(calls.problems), array()), problem)"
        )
        formatted = annotated.select(
            "conv_id",
            "turn",
            "role",
            message_json.alias("json"),
            F.expr("coalesce(array_size(calls), 0) AS n_calls"),
            F.expr(
                f"array_sort(array_distinct(array_compact({problems_sql}))) AS problems"
            ),
            F.expr("coalesce(after, struct(place, -1 AS step)) AS position"),
        )
        return Workspace(spark, "messages").keep(formatted)


def build_transcripts(formatted: DataFrame, part_turns: int = 256) -> DataFrame:
    """Aggregate formatted messages into ``{"messages":[...]}``, one row per ``part_turns`` turns.

    Returns ``conv_id``, ``first_turn``, ``part``, ``n_messages``, ``n_calls``, ``problems`` and
    ``json``. Sort by ``first_turn`` and ``part`` to order the rows of a conversation. A result is
    always in the same row as its call. Turn ranges with too many messages are split further,
    preserving order, so that row size does not grow with conversation size.
    """
    with_span = formatted.withColumn(
        "span", F.expr(f"position.place.turn div {part_turns}")
    )
    split_bits = (
        F.ceil(F.log2(F.count("*") / (4 * part_turns))).cast("int").alias("bits")
    )
    skewed_spans = (
        with_span.groupBy("conv_id", "span").agg(split_bits).filter("bits > 0")
    )
    part_sql = "coalesce(shiftright(position.place.tie, 64 - bits) + shiftleft(1L, bits - 1), 0)"
    grouped = with_span.join(skewed_spans, ["conv_id", "span"], "left").groupBy(
        "conv_id",
        "span",
        F.expr("if(bits > 0, position.place.turn, 0)"),
        F.expr(f"{part_sql} AS part"),
    )
    sorted_messages = F.sort_array(F.collect_list(F.struct("position", "json")))
    transcripts = grouped.agg(
        F.nullif(F.min("position.place.turn"), F.lit(_MAX_TURN)).alias("first_turn"),
        F.count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        F.expr(
            "array_sort(array_distinct(flatten(collect_list(problems)))) AS problems"
        ),
        json_object(messages=json_array(sorted_messages["json"])).alias("json"),
    )
    columns = (
        "conv_id",
        "first_turn",
        "part",
        "n_messages",
        "n_calls",
        "problems",
        "json",
    )
    return transcripts.select(*columns)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``place``, a unique sort key within each conversation."""

    def optional_column(name: str, data_type: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast(
            data_type
        )

    normalized = messages.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.col("turn").cast("long"),
        "role",
        "text",
        F.array_compact(optional_column("tool_calls", TOOL_CALLS_TYPE)).alias(
            "tool_calls"
        ),
        optional_column("tool_call_id", "string").alias("call_id"),
    )
    sort_key = F.struct(
        F.coalesce("turn", F.lit(_MAX_TURN)).alias("turn"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("tie"),
    )
    return normalized.distinct().withColumn("place", sort_key)


def _topological_layers(calls: Column) -> Column:
    """Assign each call in a message to a dependency layer using Kahn's algorithm.

    The layer is null for calls in or downstream of a cycle.
    """

    def assign_next_layer(layers: Column, layer: Column) -> Column:
        pending_ids = F.filter(calls["id"], lambda _, index: layers[index].isNull())

        def resolve_layer(call: Column, assigned_layer: Column) -> Column:
            blocked = F.coalesce(
                F.arrays_overlap(call["depends_on"], pending_ids), F.lit(False)
            )
            return F.coalesce(assigned_layer, F.when(~blocked, layer))

        should_continue = (layer == 1) | (F.array_max(layers) == layer - 1)
        return F.when(
            should_continue, F.zip_with(calls, layers, resolve_layer)
        ).otherwise(layers)

    initial_layers = F.array_repeat(F.lit(None).cast("int"), F.size(calls))
    return F.aggregate(
        F.sequence(F.lit(1), F.size(calls)), initial_layers, assign_next_layer
    )


def _validate_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per call with its ``step`` in the message, JSON and message-local problems."""
    with_calls = messages.filter("array_size(tool_calls) > 0")
    with_layers = with_calls.withColumn(
        "layers", _topological_layers(F.col("tool_calls"))
    )
    entry_sql = "struct(layers[i] IS NULL AS cyclic, layers[i] AS layer, i AS index, call AS call)"
    sorted_sql = f"sort_array(transform(tool_calls, (call, i) -> {entry_sql}))"
    calls = with_layers.selectExpr(
        *_MESSAGE_KEYS, f"posexplode({sorted_sql}) AS (step, entry)"
    )
    calls = calls.select(*_MESSAGE_KEYS, "step", "entry.cyclic", "entry.call.*")
    parsed_args = F.col("value")
    violations = F.when(parsed_args.isNull(), F.array(F.lit("malformed_arguments")))
    for name, schema in tool_schemas.items():
        violations = violations.when(
            F.col("name") == name, find_violations(parsed_args, schema)
        )
    problems = F.array_append(
        violations.otherwise(F.array(F.lit("unknown_tool"))),
        F.when(F.col("cyclic"), "cyclic_dependency"),
    )
    call_json = json_object(
        id=quote_json_string(F.col("id")),
        name=quote_json_string(F.col("name")),
        arguments=F.coalesce(
            F.to_json(parsed_args), quote_json_string(F.col("arguments"))
        ),
        depends_on=F.nullif(
            F.to_json(F.array_sort(F.array_distinct("depends_on"))), F.lit("[]")
        ),
    )
    return calls.withColumn("value", parse_variant(F.col("arguments"))).select(
        *_MESSAGE_KEYS,
        "step",
        F.col("id").alias("call_id"),
        "depends_on",
        call_json.alias("json"),
        problems.alias("problems"),
    )


def _link(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call (``owner``) and first result (``answer``) for each call id.

    Both sides are aggregated to one row per join key, so duplicate ids cannot fan out the join.
    """
    with_id = calls.filter("call_id IS NOT NULL")
    first_calls = with_id.groupBy(*_CALL_KEYS).agg(
        F.min(F.struct("place", "step")).alias("owner")
    )
    first_results = results.groupBy(*_CALL_KEYS).agg(F.min("place").alias("answer"))
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEYS, "left")


def _group_calls_by_message(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Collect each message's calls, with all their problems, into an ordered ``calls`` array."""
    # Position 0 of the exploded array (``name`` = 0) is the call's own id; the rest are dependencies.
    ids_sql = "posexplode(array_prepend(coalesce(depends_on, array()), call_id)) AS (name, call_id)"
    exploded = calls.selectExpr(*_MESSAGE_KEYS, "step", "json", "problems", ids_sql)
    exploded = exploded.withColumn("json", F.when(F.col("name") == 0, F.col("json")))
    problem_sql = """CASE
        WHEN name > 0 THEN if(owner IS NULL OR owner.place > place, 'unknown_dependency', NULL)
        WHEN call_id IS NULL THEN 'missing_id'
        WHEN owner != struct(place, step) THEN 'duplicate_id'
        WHEN answer IS NULL THEN 'missing_result' END"""
    annotation = F.expr(
        f"struct(step, json, array_append(problems, {problem_sql}) AS problems)"
    )
    grouped = exploded.join(links, _CALL_KEYS, "left").groupBy(*_MESSAGE_KEYS)
    annotations = grouped.agg(F.sort_array(F.collect_list(annotation)).alias("notes"))
    all_problems_sql = (
        "flatten(filter(notes, other -> other.step = call.step).problems) AS problems"
    )
    calls_sql = "filter(notes, note -> note.json IS NOT NULL)"
    merged_sql = f"transform({calls_sql}, call -> struct(call.json AS json, {all_problems_sql})) AS calls"
    return annotations.selectExpr(*_MESSAGE_KEYS, merged_sql)


def _match_results_to_calls(results: DataFrame, links: DataFrame) -> DataFrame:
    """Return the position of each result's matching call (``after``), or its ``problem``."""
    return results.join(links, _CALL_KEYS, "left").selectExpr(
        *_MESSAGE_KEYS,
        "if(place = answer, owner, NULL) AS after",
        """CASE WHEN owner IS NULL THEN 'orphan_result'
            WHEN place != answer THEN 'duplicate_result' END AS problem""",
    )
