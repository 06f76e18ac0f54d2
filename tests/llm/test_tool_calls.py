"""Tests for tool-call linking on hand-written cases. All chat turns and tool calls are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, parse_json, sort_array, when

from leadline.llm.json_schema import parse_json_strict, find_violations
from leadline.llm.tool_calls import TOOL_CALL_SCHEMA, format_conversations
from tests.comparing import collect_rows
from tests.llm.corpus import make_df, uses_python_workers, with_conflicting_columns

TURNS_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls array<{TOOL_CALL_SCHEMA}>, tool_call_id string"
TOOL_SCHEMAS = {
    "any": {},
    "find": {
        "type": "object",
        "properties": {
            "city": {"type": ["string", "null"], "description": "Where to look."},
            "days": {"type": "integer", "minimum": 1, "maximum": 7},
            "unit": {"enum": ["C", 5, None]},
            "stops": {"type": "array", "items": {"type": "object", "required": ["at"]}},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}") -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_turn(turn, *calls, text=None) -> tuple:
    return turn, "assistant", text, list(calls), None


def make_tool_result_turn(turn, call_id, text="ok") -> tuple:
    return turn, "tool", text, None, call_id


def make_text_turn(turn, text, role="user") -> tuple:
    return turn, role, text, None, None


def format_and_collect(spark, conversations: dict, **options) -> list:
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    random.Random(0).shuffle(rows)
    result = format_conversations(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)),
        TOOL_SCHEMAS,
        **options,
    )
    assert not uses_python_workers(result)
    return result.orderBy("conv_id", asc_nulls_last("first_turn"), "part").collect()


def parse_messages(*records) -> list[dict]:
    return [
        message for record in records for message in json.loads(record.json)["messages"]
    ]


def test_transcript_is_ordered_linked_and_canonical(spark):
    first_call = make_tool_call(
        "a",
        name="find",
        arguments=' { "stops": [{"z": 1.50, "at": "\\u00e9"}],\n "city": null } ',
    )
    turns = [
        make_text_turn(0, 'Say "hi"\n'),
        make_tool_call_turn(
            1, make_tool_call("b", "a", None, "a"), None, first_call, text="Wait."
        ),
    ]
    turns += [
        make_tool_result_turn(2, "b", "B"),
        make_tool_result_turn(3, "a", "A"),
        make_text_turn(4, "", "assistant"),
    ]
    [record] = format_and_collect(spark, {7: turns * 2})
    arguments = {"city": None, "stops": [{"at": "é", "z": 1.5}]}
    expected = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "content": "Wait."},
        {"role": "tool_call", "id": "a", "name": "find", "arguments": arguments},
        {"role": "tool", "id": "a", "name": "find", "content": "A"},
        {
            "role": "tool_call",
            "id": "b",
            "name": "any",
            "arguments": {},
            "depends_on": ["a"],
        },
        {"role": "tool", "id": "b", "name": "any", "content": "B"},
        {"role": "assistant", "content": ""},
    ]
    canonical_json = json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert tuple(record) == (7, 0, 0, 7, 2, 2, [], True, canonical_json)


def test_reports_each_error_without_dropping_messages(spark):
    result_a = make_tool_result_turn(8, "a")
    result_b = make_tool_result_turn(9, "b")
    cases = [
        (
            [],
            [
                make_tool_call_turn(0, make_tool_call("a")),
                make_tool_call_turn(1, make_tool_call("b", "a")),
                result_a,
                result_b,
            ],
        ),
        (["missing_result"], [make_tool_call_turn(0, make_tool_call("a"))]),
        (["missing_call"], [result_a]),
        (
            ["missing_id"],
            [
                make_tool_call_turn(0, make_tool_call(None)),
                make_tool_result_turn(1, None),
            ],
        ),
        (
            ["result_before_call"],
            [result_a, make_tool_call_turn(9, make_tool_call("a"))],
        ),
        (
            ["ambiguous_id"],
            [
                make_tool_call_turn(0, make_tool_call("a")),
                make_tool_call_turn(1, make_tool_call("a")),
                result_a,
            ],
        ),
        (
            ["ambiguous_id"],
            [
                make_tool_call_turn(0, make_tool_call("a")),
                result_a,
                make_tool_result_turn(8, "a", "other"),
            ],
        ),
        (
            ["unknown_tool"],
            [
                make_tool_call_turn(0, make_tool_call("a", name="nope")),
                make_tool_call_turn(1, make_tool_call("b", name=None)),
                result_a,
                result_b,
            ],
        ),
        (
            ["malformed_arguments"],
            [make_tool_call_turn(0, make_tool_call("a", arguments="{")), result_a],
        ),
        (
            ["$.city: required"],
            [make_tool_call_turn(0, make_tool_call("a", name="find")), result_a],
        ),
        (
            ["dependency_cycle"],
            [make_tool_call_turn(0, make_tool_call("a", "a")), result_a],
        ),
        (
            ["unmet_dependency"],
            [make_tool_call_turn(0, make_tool_call("a", "nowhere")), result_a],
        ),
        (
            ["unmet_dependency"],
            [
                make_tool_call_turn(0, make_tool_call("a", "b")),
                make_tool_call_turn(1, make_tool_call("b", "a")),
                result_a,
                result_b,
            ],
        ),
    ]
    records = format_and_collect(spark, dict(enumerate(turns for _, turns in cases)))
    actual = [
        (record.errors, record.valid, len(parse_messages(record))) for record in records
    ]
    assert actual == [(errors, not errors, len(turns)) for errors, turns in cases]
    assert parse_messages(records[8])[0]["raw_arguments"] == "{"


def test_calls_are_topologically_sorted_with_cycles_last(spark):
    rng, conversations = random.Random(1), {}
    for conv_id in range(20):
        call_ids = [f"c{i}" for i in range(3 * conv_id)]
        calls = [
            make_tool_call(
                call_id, *rng.sample(call_ids[:n], min(n, rng.randint(0, 2)))
            )
            for n, call_id in enumerate(call_ids)
        ]
        calls += [
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("z", "y"),
        ]
        rng.shuffle(calls)
        conversations[conv_id] = [
            make_tool_call_turn(0, *calls),
            *(make_tool_result_turn(1, call["id"]) for call in calls),
        ]
    for record in format_and_collect(spark, conversations):
        messages = parse_messages(record)
        call_order = [message["id"] for message in messages[::2]]
        assert [(message["role"], message["id"]) for message in messages[1::2]] == [
            ("tool", call_id) for call_id in call_order
        ]
        assert all(
            set(message.get("depends_on", ())) <= set(call_order[:n])
            for n, message in enumerate(messages[:-6:2])
        )
        assert sorted(call_order[3 * record.conv_id :]) == ["x", "y", "z"]
        assert record.errors == ["dependency_cycle"]


def test_handles_nulls_and_very_long_text(spark):
    turns = [
        make_text_turn(None, "last"),
        make_text_turn(1, None, None),
        make_text_turn(0, "w" * 500_000),
        make_tool_call_turn(2, make_tool_call("a")),
    ]
    records = format_and_collect(
        spark, {None: [*turns, make_tool_result_turn(3, "a", None)]}
    )
    assert [
        (record.conv_id, record.first_turn, record.valid) for record in records
    ] == [
        (None, 0, True),
        (None, None, True),
    ]
    assert [message.get("content") for message in parse_messages(*records)] == [
        "w" * 500_000,
        None,
        None,
        None,
        "last",
    ]


def test_splits_large_conversation_into_ordered_bounded_records(spark):
    turns = [make_text_turn(turn, str(turn)) for turn in range(1000)] + [
        make_text_turn(505, "505", f"r{n}") for n in range(500)
    ]
    records = format_and_collect(spark, {1: turns}, record_turns=20, record_messages=50)
    assert [int(message["content"]) for message in parse_messages(*records)] == sorted(
        turn[0] for turn in turns
    )
    assert max(record.n_messages for record in records) < 100


def test_empty_input_returns_no_records(spark):
    assert format_and_collect(spark, {}) == []


def test_validates_arguments_against_json_schema(spark):
    cases = {
        '{"city": "A", "days": 7.0, "unit": null, "stops": []}': [],
        '{"city": null, "unit": 5}': [],
        '{"city": 1, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "A", "days": 7.5}': ["$.days: maximum", "$.days: type"],
        '{"city": "A", "days": 0, "unit": "5"}': ["$.days: minimum", "$.unit: enum"],
        '{"city": "A", "days": true, "stops": {}}': ["$.days: type", "$.stops: type"],
        '{"city": "A", "stops": [{"at": 1}, {}, {}, null]}': [
            "$.stops[].at: required",
            "$.stops[]: type",
        ],
        '{"City": "A"}': ["$.city: required", "$: additionalProperties"],
        "[]": ["$: type"],
        "null": ["$: type"],
    }
    cases |= dict.fromkeys(
        [None, "", "{} x", "{}]", "{}, {}", '{"a": 1, "a": 2}', "{'a': 1}", "NaN"]
    )
    value = parse_json_strict(col("text"))
    violations = when(
        value.isNotNull(), sort_array(find_violations(value, TOOL_SCHEMAS["find"]))
    ).alias("found")
    texts_df = make_df(spark, [(text,) for text in cases], "text string")
    assert dict(collect_rows(texts_df.select("text", violations))) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(value, {"properties": {"a": {"oneOf": []}}})


def test_validates_bounds_patterns_combinators_and_refs(spark):
    schema = {
        "$defs": {
            "code": {
                "type": "string",
                "pattern": "^[A-Z]+$",
                "minLength": 2,
                "maxLength": 3,
            }
        },
        "properties": {
            "from": {"$ref": "#/$defs/code", "format": "airport"},
            "via": {"anyOf": [{"$ref": "#/$defs/code"}, {"type": "null"}]},
            "seats": {"minItems": 1, "maxItems": 2, "uniqueItems": True},
            "price": {
                "allOf": [{"exclusiveMinimum": 0}, {"exclusiveMaximum": 10}],
                "not": {"const": 5},
            },
            "bags": {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 2}]},
            "notes": {
                "additionalProperties": {"type": "string"},
                "minProperties": 1,
                "maxProperties": 2,
            },
            "never": False,
        },
    }
    cases = {
        "{}": [],
        '{"from": "AB", "via": null, "seats": [1, "1"], "price": 9.5, "bags": 1, "notes": {"a": ""}}': [],
        '{"via": "ABC", "seats": "none", "price": "0", "bags": 2.5, "notes": []}': [],
        '{"from": "\U0001f600", "via": "ABCD"}': [
            "$.from: minLength",
            "$.from: pattern",
            "$.via: anyOf",
        ],
        '{"from": 12345, "never": null}': ["$.from: type", "$.never: not"],
        '{"from": "ABCD", "seats": []}': ["$.from: maxLength", "$.seats: minItems"],
        '{"seats": [{"a": 1, "b": 2}, 3, {"b": 2.0, "a": 1}]}': [
            "$.seats: maxItems",
            "$.seats: uniqueItems",
        ],
        '{"price": 0, "bags": 3}': ["$.bags: oneOf", "$.price: exclusiveMinimum"],
        '{"price": 10, "bags": 1.5}': ["$.bags: oneOf", "$.price: exclusiveMaximum"],
        '{"price": 5.0, "notes": {}}': ["$.notes: minProperties", "$.price: not"],
        '{"notes": {"a": "", "b": 1, "c": ""}}': [
            "$.notes.*: type",
            "$.notes: maxProperties",
        ],
    }
    texts_df = make_df(spark, [(text,) for text in cases], "text string")
    parsed_df = texts_df.withColumn("value", parse_json("text"))
    violations = sort_array(find_violations(col("value"), schema)).alias("found")
    assert dict(collect_rows(parsed_df.select("text", violations))) == cases


@pytest.mark.parametrize(
    "reference", ["#", "#/$defs/missing", "other.json#/$defs/code"]
)
def test_rejects_unresolvable_ref(spark, reference):
    with pytest.raises(ValueError, match="ref"):
        find_violations(col("value"), {"items": {"$ref": reference}})
