"""Test tool-call linking. All conversations, calls and results are synthetic."""

import json
import random

import pytest

from bondmill.llm.json_schema import canonical, check_supported, parse, violations
from bondmill.llm.tool_chats import (
    CALL_SCHEMA,
    RESULT_SCHEMA,
    TURN_SCHEMA,
    format_tool_chats,
)
from bondmill.model import to_ddl
from tests.llm.texts import with_clashing_columns

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "minimum": 1},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "any": True}


def collect_transcripts(spark, turns=(), calls=(), results=(), **options) -> dict:
    inputs = zip((turns, calls, results), (TURN_SCHEMA, CALL_SCHEMA, RESULT_SCHEMA))
    input_dfs = (
        with_clashing_columns(spark.createDataFrame(list(rows), to_ddl(schema)))
        for rows, schema in inputs
    )
    return {
        (row.conv_id, row.part): row
        for row in format_tool_chats(*input_dfs, TOOLS, **options).collect()
    }


def get_tool_call_ids(row) -> list[str]:
    return [
        message["tool_calls"][0]["id"]
        for message in json.loads(row.json)["messages"]
        if "tool_calls" in message
    ]


def test_links_conversation_and_outputs_canonical_json(spark):
    turns = [
        (1, 2, "assistant", "Sunny."),
        (1, 0, "user", 'Weather in "Évora"?'),
        (2, 0, "user", "Hi"),
    ]
    calls = [(1, 1, "c", "weather", '{ "days": 2.0, "city": "\\u00c9vora" }', None)]
    transcripts = collect_transcripts(spark, turns, calls, [(1, "c", "21 °C")])
    assert transcripts[1, 0].json == (
        '{"messages":[{"content":"Weather in \\"Évora\\"?","role":"user"},'
        '{"role":"assistant",'
        '"tool_calls":[{"arguments":{"city":"Évora","days":2},"id":"c","name":"weather"}]},'
        '{"content":"21 °C","role":"tool","tool_call_id":"c"},{"content":"Sunny.","role":"assistant"}],'
        f'"tools":[{{"name":"weather","parameters":{canonical(WEATHER_SCHEMA)}}}]}}'
    )
    assert [
        (row.n_messages, row.n_calls, row.valid)
        for _, row in sorted(transcripts.items())
    ] == [(4, 1, True), (1, 0, True)]


def test_calls_are_topologically_sorted(spark):
    rng = random.Random(0)
    call_ids = rng.sample([f"c{number}" for number in range(24)], 24)
    dependencies = {
        call_id: rng.sample(call_ids[: i // 6 * 6], min(i // 6, 2))
        for i, call_id in enumerate(call_ids)
    }
    calls = [
        (1, 5, call_id, "any", None, [*deps, "earlier"])
        for call_id, deps in dependencies.items()
    ]
    calls.append((1, 4, "earlier", "any", "{}", []))
    row = collect_transcripts(spark, [], calls, [(1, call[2], "ok") for call in calls])[
        1, 0
    ]
    order = get_tool_call_ids(row)
    assert row.valid and order[0] == "earlier" and len(order) == len(calls)
    assert all(
        order.index(dep) < order.index(call_id)
        for call_id, deps in dependencies.items()
        for dep in deps
    )


def test_reports_all_validation_errors_without_dropping_calls(spark):
    calls = [
        (1, 0, "a", "weather", '{"days": 0, "wind": true}', None),
        (2, 0, "a", "weather", '{"city": ', None),
        (3, 0, "a", None, "{}", None),
        (4, 0, "a", "any", "{}", ["b"]),
        (4, 0, "b", "any", "{}", ["a"]),
        (4, 0, "z", "any", "{}", None),
        (5, 0, "a", "any", "{}", ["nowhere", None]),
        (6, 0, "a", "any", "1", None),
        (6, 0, "a", "any", "2", None),
        (7, 0, "a", "any", "{}", None),
        (8, None, None, "any", "{}", None),
    ]
    results = [(call[0], call[2], "ok") for call in calls] + [
        (7, "a", "other"),
        (9, "a", None),
    ]
    transcripts = collect_transcripts(spark, [], calls, results)
    schema_errors = ("$.city: required", "$.days: minimum", "$.wind: not allowed")
    assert {key[0]: row.problems for key, row in transcripts.items()} == {
        1: [f"call a: invalid_arguments {error}" for error in schema_errors],
        2: ["call a: malformed_arguments"],
        3: ["call a: unknown_tool"],
        4: ["call a: dependency_cycle", "call b: dependency_cycle"],
        5: ["call a: unmet_dependency"],
        6: ["call a: repeated_call_id"] * 2,
        7: ["call a: conflicting_results"],
        8: ["call None: missing_result", "call None: result_without_call"],
        9: ["call a: result_without_call"],
    }
    assert get_tool_call_ids(transcripts[4, 0]) == ["z", "a", "b"]
    assert sum(row.n_calls for row in transcripts.values()) == len(calls)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 2_000_000
    turns = [
        (None, None, "user", long_text),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    row = collect_transcripts(spark, turns + turns[1:2])[None, 0]
    assert [message["content"] for message in json.loads(row.json)["messages"]] == [
        "",
        "a",
        "b",
        long_text,
    ]
    assert row.problems == ["turn 0: missing_role"]
    assert collect_transcripts(spark) == {}


def test_splits_large_conversation_into_parts(spark, as_if_large):
    turns = [(0, number // 100, "user", f"{number:03}") for number in range(250)] * 2
    transcripts = collect_transcripts(
        spark,
        turns + [(number, 0, "user", "hi") for number in range(1, 200)],
        part_entries=100,
    )
    contents = [
        message["content"]
        for part in range(3)
        for message in json.loads(transcripts[0, part].json)["messages"]
    ]
    assert (
        contents == [f"{number:03}" for number in range(250)]
        and len(transcripts) == 202
    )


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":1}', "NaN", "1e999", '"\\ud800"', "[" * 200 + "]" * 200, "[" * 10**6],
    ids=len,
)
def test_rejects_ambiguous_or_deeply_nested_json(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    "schema, passing, failing",
    [
        ({"type": "integer"}, "2.0", "true"),
        ({"type": ["string", "null"]}, "null", "1"),
        ({"enum": [1.0, "a"]}, "1", "true"),
        ({"exclusiveMaximum": 3}, '"long text"', "3"),
        ({"pattern": "^a", "maxLength": 2}, '"aé"', '"ba"'),
        (
            {"items": {"anyOf": [{"type": "null"}, {"minItems": 1}]}},
            "[null, [0]]",
            "[[]]",
        ),
        ({"additionalProperties": {"type": "number"}}, '{"a": 0.5}', '{"a": "0.5"}'),
    ],
)
def test_enforces_schema_keywords(schema, passing, failing):
    assert not list(violations(parse(passing), schema)) and list(
        violations(parse(failing), schema)
    )


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_supported({"properties": {"a": {"oneOf": []}}})
