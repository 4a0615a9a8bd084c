"""Tests for linking, ordering and validating tool calls on synthetic conversations and tools."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import col, lit, to_json

from quayside.llm.json_schema import parse_canonically, violations
from quayside.llm.tool_calls import (
    TOOL_CALLS_SCHEMA,
    link_tool_calls,
    build_transcripts,
)
from quayside.operators.ordered import LARGE_GROUP_ROWS
from tests.llm.texts import has_native_plan
from tests.support import configured, evaluate_expression, create_df

MESSAGE_SCHEMA = f"""conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA},
    tool_call_id string"""

STOP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {"city": {"type": "string"}},
}
TRIP_SCHEMA = {
    "type": "object",
    "required": ["stops"],
    "additionalProperties": False,
    "properties": {
        "stops": {"type": "array", "items": STOP_SCHEMA, "maxItems": 2},
        "seats": {"type": "integer", "minimum": 1, "maximum": 9},
        "note": {"type": ["string", "null"], "minLength": 2, "maxLength": 3},
        "class": {"enum": ["first", 2, None]},
        "v": {"const": {"a": 1, "b": 2}},
    },
}


def make_tool_call(id_, *depends_on, name="ping", arguments="{}"):
    return {
        "id": id_,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_message(*calls):
    return "assistant", None, list(calls), None


def answers(id_, text="done"):
    return "tool", text, None, id_


def make_conversation(*messages, conv_id=1):
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("ping", None),
        ("trip", json.dumps(TRIP_SCHEMA)),
        ("trip", json.dumps(TRIP_SCHEMA)),
        (None, "{"),
    ]
    return create_df(spark, "name string, parameters string", rows)


@pytest.fixture
def link(spark, tools):
    def link_and_sort(rows):
        return link_tool_calls(create_df(spark, MESSAGE_SCHEMA, rows), tools).orderBy(
            "conv_id", "position"
        )

    return link_and_sort


def test_validates_values_at_every_nesting_level(spark):
    cases = {
        '{"stops": [{"city": "A"}], "seats": 2.0, "note": null, "class": null}': [],
        '{"stops": [], "class": 2, "v": {"b": 2, "a": 1}}': [],
        "{}": ["$.stops: required"],
        "[]": ["$: type"],
        "null": ["$: type"],
        '{"stops": [{}, {"city": 1}]}': [
            "$.stops[0].city: required",
            "$.stops[1].city: type",
        ],
        '{"stops": "[]", "seats": "0"}': ["$.seats: type", "$.stops: type"],
        '{"stops": [], "seats": 0.5}': ["$.seats: minimum", "$.seats: type"],
        '{"stops": [], "seats": 10, "x": null}': [
            "$.seats: maximum",
            "$.x: not allowed",
        ],
        '{"stops": [], "note": "é", "class": "2"}': [
            "$.class: enum",
            "$.note: minLength",
        ],
        '{"stops": [], "note": "long", "v": {}}': ["$.note: maxLength", "$.v: const"],
        json.dumps({"stops": [{"city": ""}] * 3}): ["$.stops: maxItems"],
    }
    schema = parse_canonically(lit(json.dumps(TRIP_SCHEMA)))
    actual = evaluate_expression(
        spark, violations(parse_canonically(col("value")), schema), cases
    )
    assert dict(zip(cases, actual)) == cases


def assert_violations(spark, cases):
    pairs = [[json.dumps(value), json.dumps(schema)] for schema, value, *_ in cases]
    violations_expr = violations(*(parse_canonically(col("value")[i]) for i in (0, 1)))
    actual = evaluate_expression(spark, violations_expr, pairs, "array<string>")
    assert [(*case[:2], *errors) for case, errors in zip(cases, actual)] == cases


def test_validates_refs_combinators_patterns_and_bounds(spark):
    str_schema = {"type": "string"}
    int_schema = {"type": "integer"}
    ref_schema = {
        "$defs": {"a/b c": STOP_SCHEMA},
        "items": {"$ref": "#/$defs/a~1b%20c"},
    }
    recursive_schema = {
        "anyOf": [int_schema, {"type": "array", "items": {"$ref": "#"}}]
    }
    one_of_schema = {"oneOf": [int_schema, {"minimum": 2}]}
    conditional_schema = {
        "if": str_schema,
        "then": {"minLength": 2},
        "else": int_schema,
    }
    pattern_schema = {
        "patternProperties": {"^x": int_schema},
        "additionalProperties": False,
    }
    cases = [
        (ref_schema, [{"city": "A"}, {}], "$[1].city: required"),
        (
            {"prefixItems": [str_schema, {"$ref": "#/prefixItems/0"}]},
            ["a", 1],
            "$[1]: type",
        ),
        (recursive_schema, [1, [[[[[[[[[2]]]]]]]]]]),
        (recursive_schema, [1, [[[[[[[[["2"]]]]]]]]]], "$: anyOf"),
        ({"items": one_of_schema}, [1, 2.5, 3, 0.5], "$[2]: oneOf", "$[3]: oneOf"),
        ({"items": {"not": one_of_schema}}, [1, 3], "$[0]: not"),
        (
            {"items": {"anyOf": [str_schema, {"type": "null"}]}},
            ["a", None, 1],
            "$[2]: anyOf",
        ),
        ({"allOf": [int_schema, {"minimum": 2}, True]}, 0.5, "$: minimum", "$: type"),
        ({"items": conditional_schema}, ["ab", "a", 1, None], "$[1]: if", "$[3]: if"),
        ({"if": str_schema}, "a"),
        ({"items": {"pattern": "^a+b"}}, ["aabc", "cab", 1], "$[1]: pattern"),
        ({"items": {"exclusiveMinimum": 0}}, [0, 0.1, "0"], "$[0]: exclusiveMinimum"),
        ({"exclusiveMaximum": 1}, 1, "$: exclusiveMaximum"),
        ({"items": {"multipleOf": 0.01}}, [19.99, 0.015, "x", 100], "$[1]: multipleOf"),
        ({"items": {"uniqueItems": True}}, [[1, 1.0], [1, "1"]], "$[0]: uniqueItems"),
        (
            {"prefixItems": [str_schema], "items": False},
            ["a", "b"],
            "$[1]: not allowed",
        ),
        ({"items": {"contains": str_schema}}, [[1, "a"], [], 1], "$[1]: contains"),
        ({"contains": str_schema, "maxContains": 1}, ["a", "b"], "$: contains"),
        (
            pattern_schema,
            {"x1": 1, "x2": "a", "y": 1},
            "$.x2: type",
            "$.y: not allowed",
        ),
        ({"propertyNames": {"maxLength": 1}}, {"a": 1, "bc": 2}, "$: propertyNames"),
        (
            {"propertyNames": {"maxLength": 1}, "minProperties": 2},
            {"a": 1},
            "$: minProperties",
        ),
        ({"maxProperties": 0}, {"a": 1}, "$: maxProperties"),
        ({"dependentRequired": {"a": ["b"], "c": ["d"]}}, {"a": 1}, "$.b: required"),
        (
            {"dependentSchemas": {"a": STOP_SCHEMA, "c": False}},
            {"a": 1},
            "$.city: required",
        ),
    ]
    assert_violations(spark, cases)


def test_reports_unchecked_keywords_and_ignores_annotations(spark):
    unsupported_schemas = [
        {"format": "date"},
        {"unevaluatedProperties": False},
        {"$ref": "other.json#/a"},
        {"$ref": "#/$defs/gone"},
        {"$ref": "#"},
        {"pattern": "("},
        {"patternProperties": {"(": True}},
        {"exclusiveMinimum": True},
        {"items": [True]},
        {"multipleOf": 1e-30},
    ]
    cases = [
        (schema, 1, f"$: unchecked_keyword {min(schema)}")
        for schema in unsupported_schemas
    ]
    cases += [
        ({"not": {"format": "date"}}, "a", "$: unchecked_keyword format"),
        ({"items": {"$id": "inner"}}, [1], "$[0]: unchecked_keyword $id"),
        (
            {"$id": "top", "title": "A", "properties": {"format": {"default": 1}}},
            {"format": 2},
        ),
    ]
    assert_violations(spark, cases)


def test_equivalent_json_has_same_canonical_form(spark):
    equivalent_json = [
        '{"b": [1e2, {"y":0.50,"x":null}], "a":"\\u00e9"}',
        '{"a":"é","b":[100,{"x":null,"y":0.5}]}',
    ]
    canonical_expr = to_json(parse_canonically(col("value")))
    actual = evaluate_expression(
        spark,
        canonical_expr,
        [*equivalent_json, '{"a":1,"a":2}', "{", "{} x", "1 2", "", "1],[2"],
    )
    assert actual == [equivalent_json[1]] * 2 + [None] * 6


def test_conversation_is_ordered_and_serialized_as_canonical_json(link):
    trip_call = make_tool_call(
        "b", "a", name="trip", arguments='{"stops": [], "seats": 1.0}'
    )
    steps_df = link(
        make_conversation(
            ("user", 'Say "hi"'),
            make_tool_call_message(trip_call, make_tool_call("a")),
            answers("b"),
            answers("a", None),
        )
    )
    call_fields = {"role": "assistant", "type": "call"}
    result_fields = {"role": "tool", "type": "result"}
    expected = [
        {"role": "user", "type": "message", "content": 'Say "hi"'},
        call_fields | {"call_id": "a", "name": "ping", "arguments": {}},
        result_fields | {"call_id": "a", "name": "ping"},
        call_fields
        | {"call_id": "b", "name": "trip", "arguments": {"stops": [], "seats": 1}},
        result_fields | {"call_id": "b", "name": "trip", "content": "done"},
    ]
    canonical_json = json.dumps(expected, sort_keys=True, separators=(",", ":"))
    assert build_transcripts(steps_df).collect() == [(1, 0, canonical_json, 0)]
    assert build_transcripts(steps_df, max_steps=2).count() == 3
    assert has_native_plan(steps_df)


def test_calls_with_random_dependencies_are_ordered_by_topological_level(spark, link):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(40):
        ids = [f"c{i}" for i in range(rng.randint(1, 12))]
        deps = {
            id_: rng.sample(ids[:i], min(i, rng.randrange(3)))
            for i, id_ in enumerate(ids)
        }
        rng.shuffle(ids)
        results = map(answers, rng.sample(ids, len(ids)))
        rows += make_conversation(
            make_tool_call_message(*(make_tool_call(id_, *deps[id_]) for id_ in ids)),
            *results,
            conv_id=conv_id,
        )
        sorter, steps = TopologicalSorter(deps), []
        sorter.prepare()
        while ready_ids := sorted(sorter.get_ready(), key=ids.index):
            steps += [
                (kind, id_, []) for kind in ("call", "result") for id_ in ready_ids
            ]
            sorter.done(*ready_ids)
        expected += [(conv_id, position, *step) for position, step in enumerate(steps)]
    with configured(
        spark, {LARGE_GROUP_ROWS: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert link(rows).drop("turn", "json").collect() == expected


def test_reports_all_errors_without_dropping_steps(link):
    rows = make_conversation(
        answers("early"),
        make_tool_call_message(
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("early", "later"),
            make_tool_call(None, name=None),
        ),
        make_tool_call_message(
            make_tool_call("later", "early", arguments="{oops"),
            make_tool_call("early", "never", name="trip"),
        ),
        *(answers(id_) for id_ in ("later", "later", "x", "nobody", None)),
    )
    steps = link(rows + rows).collect()
    assert [(step.turn, step.kind, step.call_id, *step.problems) for step in steps] == [
        (1, "call", "early", "unmet_dependency"),
        (1, "call", None, "missing_id", "unanswered", "unknown_tool"),
        (0, "result", "early"),
        (1, "call", "x", "dependency_cycle"),
        (1, "call", "y", "unanswered", "dependency_cycle"),
        (5, "result", "x"),
        (
            2,
            "call",
            "early",
            "duplicate_id",
            "unanswered",
            "unmet_dependency",
            "$.stops: required",
        ),
        (2, "call", "later", "malformed_arguments"),
        (3, "result", "later"),
        (4, "result", "later", "duplicate_result"),
        (6, "result", "nobody", "orphan_result"),
        (7, "result", None, "orphan_result"),
    ]
    assert json.loads(steps[7].json)["arguments"] == "{oops"


def test_handles_nulls_ties_long_texts_and_conflicting_columns(spark, tools):
    long_text = "x" * 3_000_000
    rows = [
        (None,) * 6,
        (1, 0, "user", long_text),
        (1, 0, "user", ""),
        (1, None, "user", "first", []),
    ]
    rows += [(2, 0, "assistant", "hm", [None, dict.fromkeys(make_tool_call("a"))])]
    messages_df = create_df(spark, MESSAGE_SCHEMA, rows).withColumns(
        dict.fromkeys(["place", "json"], lit(1))
    )
    steps = link_tool_calls(messages_df, tools).orderBy("conv_id", "position").collect()
    assert [step.position for step in steps] == [0, 0, 1, 2, 0, 1, 2]
    contents = [json.loads(step.json).get("content") for step in steps]
    assert contents[:2] == [None, "first"] and set(contents[2:4]) == {long_text, ""}
    assert link_tool_calls(messages_df.limit(0), tools.limit(0)).collect() == []
