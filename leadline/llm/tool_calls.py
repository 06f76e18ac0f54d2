"""Convert chat logs with tool calls into validated, canonical JSON transcripts.

Calls and results are hash-joined on their id. The calls in each message are topologically sorted by
their dependencies, and each is followed by its result. Arguments are validated against the tool's
schema. Validation errors are recorded and never cause rows to be dropped.

Only DataFrame functions are used. Calls are matched to results on a projection that excludes the text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from leadline.llm.json_schema import Schema, parse_json_strict, find_violations
from leadline.llm.text import bind_once
from leadline.operators.joins import prepare_for_skew_join
from leadline.sources.workspace import Workspace

TOOL_CALL_SCHEMA = (
    "struct<id string, name string, arguments string, depends_on array<string>>"
)
"""Element type of `tool_calls`. `arguments` is JSON, and `depends_on` lists the ids of other calls."""

_NULL_TURN_SENTINEL = 2**63 - 1


def format_conversations(
    turns: DataFrame,
    tools: Mapping[str, Schema],
    record_turns: int = 1024,
    record_messages: int = 4096,
) -> DataFrame:
    """Serialise each conversation as compact `{"messages":[...]}` JSON with sorted keys.

    `turns` has `conv_id`, `turn`, `role`, `text`, `tool_calls` (see `TOOL_CALL_SCHEMA`) and
    `tool_call_id`, the call that a row with the role `tool` responds to. `tools` maps each tool to the
    JSON Schema of its arguments. The result has `conv_id`, `first_turn`, `part`, `n_messages`,
    `n_calls`, `n_linked`, the distinct `errors`, `valid` and `json`. An invalid message also lists its
    own `errors`:

    - `missing_id`, `missing_result`, `missing_call`, `result_before_call`, and `ambiguous_id` if
      different calls or results in a conversation share an id. An unmatched result stays at its turn.
    - `unknown_tool`, `malformed_arguments` (kept as `raw_arguments`), or a violated schema constraint.
    - `dependency_cycle`, whose calls come last in their message, and `unmet_dependency` for a
      dependency on a call that is neither in the same message nor in an earlier turn.

    To bound row size, a conversation is split into one record per `record_turns` turn numbers; read
    them in order of `first_turn` and `part`. If such a range has more than `record_messages` messages,
    each of its turns gets its own records, numbered by `part`.

    Duplicate rows count once. Distinct rows in the same turn are ordered by content hash. A null turn
    sorts last, in a separate record, and rows with a null `conv_id` form one conversation. Null fields
    are omitted from the JSON, null calls and dependencies are skipped, and empty or long texts are kept
    intact. Other columns are ignored, and empty input gives an empty result.
    """
    workspace = Workspace(turns.sparkSession, "tool-calls")
    messages = _explode_messages(turns)
    metadata = messages.select(
        "conversation", "place", "kind", "id", "name", "depends_on"
    ).distinct()
    metadata = workspace.save("outline", metadata).rows
    links = workspace.save("links", _match_calls_to_results(metadata)).rows

    has_id = col("id").isNotNull()
    linked = messages.where(has_id).join(
        links.hint("shuffle_hash"), ["conversation", "id"], "left"
    )
    serialised = _serialise_messages(
        linked.unionByName(messages.where(~has_id), allowMissingColumns=True), tools
    )

    turn_bucket = expr(f"place.turn div {record_turns}")
    part_counts = metadata.groupBy("conversation", turn_bucket.alias("span")).agg(
        ceil(count("*") / record_messages).alias("parts")
    )
    oversized_buckets = workspace.save("crowded", part_counts.where("parts > 1")).rows
    records = (
        serialised.withColumn("span", turn_bucket)
        .join(oversized_buckets, ["conversation", "span"], "left")
        .groupBy(
            "conv_id",
            "span",
            expr("if(parts is null, null, place.turn) as own_turn"),
            expr("coalesce(pmod(place.digest, parts), 0) as part"),
        )
        .agg(
            expr(
                "sort_array(collect_set(struct(place, json, is_call, is_linked, errors))) as messages"
            )
        )
    )
    return records.selectExpr(
        "conv_id",
        f"nullif(messages[0].place.turn, {_NULL_TURN_SENTINEL}) as first_turn",
        "part",
        "size(messages) as n_messages",
        "size(filter(messages, message -> message.is_call)) as n_calls",
        "size(filter(messages, message -> message.is_call and message.is_linked)) as n_linked",
        "sort_array(array_distinct(flatten(messages.errors))) as errors",
        "size(errors) = 0 as valid",
        """concat('{"messages":[', array_join(messages.json, ','), ']}') as json""",
    )


def sort_calls_topologically(calls: Column) -> Column:
    """Topologically sort a message's calls into a struct of `ordered` and unresolved (`stuck`) calls.

    Uses Kahn's algorithm level by level: each iteration emits all calls with no pending dependencies,
    in their original order. Any calls left at the end are part of a cycle or depend on one.
    """

    def make_state(ordered: Column, pending: Column, made_progress: Column) -> Column:
        return struct(
            ordered.alias("ordered"),
            pending.alias("stuck"),
            made_progress.alias("moving"),
        )

    def advance(state: Column, _: Column) -> Column:
        def emit_ready_calls(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return coalesce(
                    arrays_overlap(call["depends_on"], pending_ids), lit(False)
                )

            ready = F.filter(state["stuck"], lambda call: ~is_blocked(call))
            blocked = F.filter(state["stuck"], is_blocked)
            return make_state(concat(state["ordered"], ready), blocked, size(ready) > 0)

        return when(
            state["moving"], bind_once(state["stuck"]["id"], emit_ready_calls)
        ).otherwise(state)

    return aggregate(calls, make_state(F.slice(calls, 1, 0), calls, lit(True)), advance)


def _explode_messages(turns: DataFrame) -> DataFrame:
    """Return one row per text, call or result, with the sort key `place` (turn, row hash, step in the row)."""
    df = turns.selectExpr(
        "conv_id",
        f"coalesce(cast(turn as long), {_NULL_TURN_SENTINEL}) as turn",
        "cast(role as string) as role",
        "cast(text as string) as content",
        "cast(tool_call_id as string) as answers",
        """coalesce(transform(array_compact(tool_calls), own -> struct(
            string(own.id) as id, own.name as name, own.arguments as arguments,
            sort_array(array_distinct(array_compact(own.depends_on))) as depends_on
        )), array()) as calls""",
    )
    df = df.select(
        "*",
        expr("xxhash64(to_json(struct(role, content, answers, calls))) as digest"),
        inline(array(sort_calls_topologically(col("calls")))),
    )
    # Index 0 is the row's own text; skip it for rows that contain only calls.
    start_index_sql = (
        "if(content is null and size(calls) > 0 and not role <=> 'tool', 1, 0)"
    )
    df = df.selectExpr(
        "*", f"explode(sequence({start_index_sql}, size(calls))) as number"
    ).selectExpr(
        "*",
        "number > size(ordered) as is_stuck",
        "if(is_stuck, get(stuck, number - 1 - size(ordered)), get(ordered, number - 1)) as own",
        "case when number > 0 then 'call' when role = 'tool' then 'result' else 'text' end as kind",
    )
    return df.selectExpr(
        "conv_id",
        "struct(conv_id) as conversation",
        "struct(turn, digest, 2 * number as step) as place",
        "kind",
        "if(kind = 'call', 'tool_call', role) as role",
        "if(kind = 'call', null, content) as content",
        "if(kind = 'result', answers, own.id) as id",
        "own.name",
        "own.arguments",
        "own.depends_on",
        "is_stuck",
    )


def _match_calls_to_results(metadata: DataFrame) -> DataFrame:
    """Return one row per conversation and id, with its `call`, `result`, and ambiguity and dependency flags."""
    with_ids = metadata.where("id is not null")
    links = with_ids.groupBy("conversation", "id").agg(
        expr("min(struct(place, name)) filter (where kind = 'call') as call"),
        expr("min(place) filter (where kind = 'result') as result"),
        expr(
            "count_if(kind = 'call') > 1 or count_if(kind = 'result') > 1 as is_ambiguous"
        ),
    )
    call_positions = prepare_for_skew_join(
        links.selectExpr("conversation", "id as needed", "call.place as source")
    )
    in_same_message = "source.turn = place.turn and source.digest = place.digest"
    unmet_dependencies = (
        with_ids.selectExpr(
            "conversation", "id", "place", "explode(depends_on) as needed"
        )
        .join(call_positions, ["conversation", "needed"], "left")
        .where(f"(source.turn < place.turn or {in_same_message}) is not true")
        .selectExpr("conversation", "id", "true as is_unmet")
        .distinct()
    )
    return links.join(unmet_dependencies, ["conversation", "id"], "left")


def _validation_errors(tools: Mapping[str, Schema]) -> Column:
    error_conditions = {
        "missing_id": expr("kind != 'text' and id is null"),
        "missing_result": expr("is_call and id is not null and result is null"),
        "missing_call": expr("id is not null and call is null"),
        "ambiguous_id": col("is_ambiguous"),
        "result_before_call": expr(
            "is_linked and not is_call and result.turn < call.place.turn"
        ),
        "unknown_tool": col("is_call")
        & ~coalesce(col("name").isin(list(tools)), lit(False)),
        "malformed_arguments": expr("is_call and parsed is null"),
        "dependency_cycle": col("is_stuck"),
        "unmet_dependency": expr("is_call and is_unmet"),
    }
    schema_violations = (
        when(col("name") == name, find_violations(col("parsed"), tools[name]))
        for name in tools
    )
    return concat(
        array_compact(
            array(
                *(when(condition, name) for name, condition in error_conditions.items())
            )
        ),
        coalesce(*schema_violations, array().cast("array<string>")),
    )


def _serialise_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Serialise each message as JSON, along with its errors and final sort key."""
    # Use generators so that the arguments are parsed and validated once, however often they are referenced.
    validated = messages.select(
        "*",
        expr("kind = 'call' as is_call"),
        expr(
            "call is not null and result is not null and not is_ambiguous as is_linked"
        ),
        explode(array(parse_json_strict(col("arguments")))).alias("parsed"),
    ).select("*", explode(array(sort_array(_validation_errors(tools)))).alias("errors"))
    return validated.selectExpr(
        "conv_id",
        "conversation",
        """if(
            is_linked and not is_call,
            struct(call.place.turn as turn, call.place.digest as digest, call.place.step + 1 as step),
            place
        ) as place""",
        """to_json(struct(
            parsed as arguments,
            content,
            if(size(depends_on) > 0, depends_on, null) as depends_on,
            if(size(errors) > 0, errors, null) as errors,
            id,
            if(is_linked, call.name, name) as name,
            if(parsed is null, arguments, null) as raw_arguments,
            role
        ), map('ignoreNullFields', 'true')) as json""",
        "is_call",
        "is_linked",
        "errors",
    )
