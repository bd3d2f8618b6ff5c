"""Tests for tool-call linking on handwritten conversations. All chat turns are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, get_physical_plan
from vigia.llm.json_values import (
    to_canonical_json,
    check_schema,
    parsed,
    iter_schema_violations,
)
from vigia.llm.tool_calls import build_linked_transcripts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"to": {"type": "integer", "minimum": 0}},
        "required": ["to"],
        "additionalProperties": False,
    }
}


def call(call_id, to=1, name="add"):
    body = json.dumps({"name": name, "id": call_id, "arguments": {"to": to}})
    return f"<tool_call>{body}</tool_call>"


def after(call_id):
    return {"$ref": call_id}


def calls(*blocks):
    return "assistant", "".join(blocks)


def result(call_id, content="done"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


INVALID_CONVERSATIONS = {
    "missing_result: a": [calls(call("a"))],
    "orphan_result: a": [result("a")],
    "orphan_result: a|missing_result: a": [result("a"), calls(call("a"))],
    "duplicate_result: a": [calls(call("a")), result("a"), result("a", "again")],
    "duplicate_call_id: a": [calls(call("a")), result("a"), calls(call("a", 2))],
    "duplicate_call_id: b": [calls(call("b"), call("b")), result("b")],
    "unknown_tool: a": [calls(call("a", name="sub")), result("a")],
    "invalid_arguments: a $.to minimum": [calls(call("a", -1)), result("a")],
    "unknown_dependency: a needs b": [
        *(calls(call("a", after("b"))), result("a")),
        *(calls(call("b")), result("b")),
    ],
    "dependency_cycle: a|dependency_cycle: b": [
        calls(call("a", after("b")), call("b", after("a")), call("c")),
        *map(result, "abc"),
    ],
    "malformed_call: message 1": [
        calls("<tool_call>{'id': 1}</tool_call> <tool_call>")
    ],
    "malformed_result: message 1": [("tool", "[" * 100_000)],
    "unknown_role: message 1|missing_text: message 2": [
        (None, ""),
        ("assistant", None),
    ],
}


def make_turn_rows(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]


def test_calls_are_ordered_by_dependency_and_followed_by_their_results(spark):
    conversation = [
        ("user", "¿Cuánto?"),
        calls("One moment.\n", call("late", after("early")), call("early", 2.0)),
        result("late", {"b": 1e2, "a": None}),
        ("user", "Well?"),
        result("early", 3),
    ]
    turns = with_conflicting_columns(
        frame(spark, TURNS_SCHEMA, make_turn_rows([conversation])[::-1] * 2)
    )
    transcripts = build_linked_transcripts(turns, TOOL_SCHEMAS)
    assert "ShuffledHashJoin" in get_physical_plan(transcripts)
    (row,) = transcripts.collect()
    assert row[:7] == (0, 0, 5, 2, 2, True, [])
    assert row.json == (
        '{"messages":[{"content":"¿Cuánto?","role":"user"},'
        '{"content":"One moment.","role":"assistant","tool_calls":['
        '{"arguments":{"to":2},"id":"early","name":"add"},'
        '{"arguments":{"to":{"$ref":"early"}},"id":"late","name":"add"}]},'
        '{"content":3,"name":"add","role":"tool","tool_call_id":"early"},'
        '{"content":{"a":null,"b":100},"name":"add","role":"tool","tool_call_id":"late"},'
        '{"content":"Well?","role":"user"}]}'
    )


def test_reports_all_validation_errors_without_dropping_messages(spark):
    transcripts = build_linked_transcripts(
        frame(spark, TURNS_SCHEMA, make_turn_rows(INVALID_CONVERSATIONS.values())),
        TOOL_SCHEMAS,
    )
    assert [
        ("|".join(r.problems), r.n_messages, r.valid)
        for r in sorted(transcripts.collect())
    ] == [
        (problems, len(conversation), False)
        for problems, conversation in INVALID_CONVERSATIONS.items()
    ]


def test_orders_ties_and_nulls_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b" * 10**6),
        (None, 1, "user", "a"),
    ]
    (row,) = build_linked_transcripts(
        frame(spark, TURNS_SCHEMA, [*rows, (None, 1, "system", "z")]), {}
    ).collect()
    assert [message["content"][:4] for message in json.loads(row.json)["messages"]] == [
        *("z", "a", "bbbb", "last")
    ]


def test_links_large_conversation_across_parts(cluster_like):
    num_calls = 3_000
    call_turns = [
        calls(call(f"c{n}", after(f"c{n - 1}") if n else 0)) for n in range(num_calls)
    ]
    large_conversation = call_turns + [
        result(f"c{n}", n) for n in reversed(range(num_calls))
    ]
    turns = frame(
        cluster_like,
        TURNS_SCHEMA,
        make_turn_rows([large_conversation, [calls(call("c0")), result("c0", "own")]]),
    )
    parts = sorted(
        build_linked_transcripts(turns, TOOL_SCHEMAS, part_turns=500).collect()
    )
    assert all(part.valid and part.n_messages <= 1_000 for part in parts)
    messages = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert [message["content"] for message in messages[1::2]] == [
        *range(num_calls),
        "own",
    ]


def test_empty_input_returns_no_transcripts(spark):
    assert build_linked_transcripts(
        frame(spark, TURNS_SCHEMA, []), TOOL_SCHEMAS
    ).isEmpty()


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 70 + "]" * 70, "{'a':1}", ""],
)
def test_rejects_json_that_cannot_be_canonicalized(text):
    with pytest.raises(ValueError):
        parsed(text)


def test_canonical_json_normalizes_equivalent_values():
    assert (
        to_canonical_json(parsed('{ "b": [1.0, -0.0, 0.50], "a": "\\u00e9" }'))
        == '{"a":"é","b":[1,0,0.5]}'
    )


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": "integer"}, ["$ type"]),
        (None, {"type": ["string", "null"], "minLength": 2}, []),
        (1, {"enum": [True, "1"]}, ["$ enum"]),
        (1, {"enum": [1.0]}, []),
        ("ab", {"pattern": "^b", "maxLength": 1}, ["$ maxLength", "$ pattern"]),
        (
            [1, "x"],
            {"items": {"type": "number"}, "minItems": 3},
            ["$ minItems", "$[1] type"],
        ),
        (5, {"anyOf": [{"type": "string"}, {"maximum": 4}]}, ["$ anyOf"]),
        ({"too": 1}, TOOL_SCHEMAS["add"], ["$.to required", "$.too not allowed"]),
    ],
)
def test_schema_violations(value, schema, expected):
    assert list(iter_schema_violations(value, schema)) == expected


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})
