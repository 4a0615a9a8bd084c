"""Format chats with tool use for training: link, order, validate and serialise their steps.

A step is the text of a message, one tool call or one result. Steps stay rows of their own
throughout, so a conversation may have any length. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    forall,
    lit,
    parse_json,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.expressions import let, names_where
from quayside.llm.json_schema import parse_canonically, violations
from quayside.operators.joins import attach
from quayside.operators.ordered import OrderedScan
from quayside.operators.sizes import broadcast_if_small
from quayside.sources.scratch import materialize, materialize_and_clean_up

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_JOIN_KEYS = ["conv_id", "call_id"]
_TEXT_WAVE, _CYCLE_WAVE = 0, 2**31 - 1


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Put the steps of each conversation into an order in which nothing precedes what it needs.

    Messages follow their turns. The calls of one message come in waves: first those that depend on
    no other, then their results wherever these were logged, then the calls that waited for them.

    Args:
        messages: ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` of the type
            :data:`TOOL_CALLS`, and ``tool_call_id``. A message with the role ``tool`` is the result
            of that call. Other columns are ignored.
        tools: Each tool's ``name`` and the JSON Schema of its ``parameters``. Of several schemas
            for one name the least is taken, and a null or malformed one allows anything.

    Returns:
        One row per step: ``conv_id``, ``position`` from 0, the ``turn`` it was logged in, its
        ``kind`` (``message``, ``call`` or ``result``), ``call_id``, canonical ``json`` with sorted
        keys and no spaces, and ``problems``. No step is left out for a problem. They are:

        - For a call: ``missing_id``, ``duplicate_id`` (the first call keeps the id),
          ``unanswered``, ``dependency_cycle`` (such calls come last in their message),
          ``unmet_dependency`` (on no call of this or an earlier message), ``unknown_tool``,
          ``malformed_arguments`` (these are written as a string), and each violation of the schema.
          A keyword of the schema that cannot be evaluated gives ``unchecked_keyword``.
        - For a result: ``orphan_result`` and ``duplicate_result``. Both stay in their own turn.

    A repeated row counts once. A null ``conv_id`` is a conversation like any other, a null turn
    comes first, and messages of one turn are ordered by a hash of their content. Null ids link
    nothing, null arguments are ``{}``, and other nulls are left out of the JSON.
    """
    steps = materialize_and_clean_up(
        lambda: _build_steps(messages, tools), "chat-steps"
    )
    numbering = OrderedScan(
        ["conv_id"], ["message", "wave", "kind", "index"], {"count": "one"}
    )
    return numbering.over(
        steps.selectExpr("* EXCEPT (place)", "place.*", "1 AS one")
    ).selectExpr(
        "conv_id",
        "count - 1 AS position",
        "turn",
        "kind",
        "call_id",
        "json",
        "problems",
    )


def build_transcripts(steps: DataFrame, max_steps: int = 10_000) -> DataFrame:
    """Join linked steps into one ``json`` array per ``conv_id``, with its ``n_problems``.

    A conversation of more than ``max_steps`` steps goes on in further rows, numbered by ``part``.
    """
    in_order = sort_array(collect_list(struct("position", "json")))["json"]
    return steps.groupBy(
        "conv_id", floor(col("position") / max_steps).alias("part")
    ).agg(
        concat(lit("["), array_join(in_order, ","), lit("]")).alias("json"),
        F.sum(size("problems")).alias("n_problems"),
    )


def _build_steps(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """All steps, each with the ``place`` that it sorts by. A result has that of its call."""
    content = ["role", "text", "tool_calls", "tool_call_id"]
    distinct = messages.select("conv_id", "turn", *content).distinct()
    tie_break = xxhash64(to_json(struct(*content))).alias("content")
    logged = materialize(
        distinct.withColumn("message", struct("turn", tie_break)), "messages"
    )
    logged = logged.withColumn("place", _sort_key(lit(_TEXT_WAVE), lit(0)))
    is_result = col("role").eqNullSafe("tool")
    only_calls = expr("text IS NULL AND array_size(tool_calls) > 0").eqNullSafe(True)

    calls = materialize(_explode_calls(logged), "calls")
    results = logged.where(is_result).withColumnRenamed("tool_call_id", "call_id")
    links = materialize(_build_links(calls, results), "links").hint("shuffle_hash")
    texts = _as_steps(
        logged.where(~is_result & ~only_calls).withColumn(
            "call_id", lit(None).cast("string")
        ),
        "message",
        array(),
        content=col("text"),
    )
    return texts.union(_call_steps(calls, links, tools)).union(
        _result_steps(results, links)
    )


def _sort_key(wave: Column, index: Column) -> Column:
    return struct("message", wave.alias("wave"), index.alias("index"))


def _explode_calls(messages: DataFrame) -> DataFrame:
    calls = col("tool_calls")
    in_waves = arrays_zip(calls, _topological_levels(calls).alias("wave"))
    exploded = messages.where(array_size(calls) > 0).select(
        "conv_id",
        "turn",
        "role",
        "message",
        posexplode(in_waves).alias("index", "entry"),
    )
    return exploded.select(
        "conv_id",
        "turn",
        "role",
        _sort_key(col("entry.wave"), col("index")).alias("place"),
        col("entry.tool_calls.id").alias("call_id"),
        *(f"entry.tool_calls.{name}" for name in ("name", "arguments", "depends_on")),
    )


def _topological_levels(calls: Column) -> Column:
    """Kahn's topological sort of one message's calls: the step at which each becomes ready."""

    def prerequisites(ids: Column) -> Column:
        def of_call(call: Column) -> Column:
            places = transform(call["depends_on"], lambda id_: array_position(ids, id_))
            return F.filter(coalesce(places, array()), lambda place: place > 0)

        return transform(calls, of_call)

    def sort(needs: Column) -> Column:
        def release(waves: Column, wave: Column) -> Column:
            def update(own: Column, needed: Column) -> Column:
                ready = forall(needed, lambda place: waves[place - 1] < wave)
                return when((own == _CYCLE_WAVE) & ready, wave).otherwise(own)

            progressing = array_contains(waves, wave - 1) | (wave == 1)
            return when(progressing, zip_with(waves, needs, update)).otherwise(waves)

        waiting = array_repeat(lit(_CYCLE_WAVE), size(needs))
        return aggregate(sequence(lit(1), size(needs)), waiting, release)

    return let(let(calls["id"], prerequisites), sort)


def _build_links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """One row per identifier, with its first call and first result, so that no join multiplies."""
    mentions = calls.select(
        *_JOIN_KEYS, struct("place", "name").alias("call")
    ).unionByName(
        results.select(*_JOIN_KEYS, col("place").alias("result_place")),
        allowMissingColumns=True,
    )
    firsts = (F.min(name).alias(name) for name in ("call", "result_place"))
    return mentions.where("call_id IS NOT NULL").groupBy(*_JOIN_KEYS).agg(*firsts)


def _call_steps(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    needs = calls.select("conv_id", "place", explode("depends_on").alias("call_id"))
    unmet = (
        attach(needs, links, _JOIN_KEYS)
        .where("call IS NULL OR call.place.message > place.message")
        .selectExpr("conv_id", "place", "true AS unmet")
        .distinct()
    )
    schema = coalesce(parse_canonically(F.min("parameters")), parse_json(lit("true")))
    schemas = tools.groupBy("name").agg(schema.alias("schema"))
    checked = (
        attach(attach(calls, links, _JOIN_KEYS), unmet, ["conv_id", "place"])
        .join(broadcast_if_small(schemas), "name", "left")
        .withColumn("parsed", parse_canonically(coalesce("arguments", lit("{}"))))
    )
    problems = {
        "missing_id": "call_id IS NULL",
        "duplicate_id": "call.place != place",
        "unanswered": "result_place IS NULL OR call.place != place",
        "dependency_cycle": f"place.wave = {_CYCLE_WAVE}",
        "unmet_dependency": "unmet",
        "unknown_tool": "schema IS NULL",
        "malformed_arguments": "parsed IS NULL",
    }
    return _as_steps(
        checked,
        "call",
        concat(
            names_where(
                {name: expr(condition) for name, condition in problems.items()}
            ),
            violations(col("parsed"), col("schema")),
        ),
        arguments=coalesce("parsed", col("arguments").cast("variant")),
        call_id=col("call_id"),
        name=col("name"),
    )


def _result_steps(results: DataFrame, links: DataFrame) -> DataFrame:
    problems = {
        "orphan_result": expr("call IS NULL"),
        "duplicate_result": expr("call IS NOT NULL AND result_place != place"),
    }
    beside_its_call = expr(
        "IF(result_place = place, coalesce(call.place, place), place)"
    )
    return _as_steps(
        attach(results, links, _JOIN_KEYS)
        .withColumn("problems", names_where(problems))
        .withColumn("place", beside_its_call),
        "result",
        col("problems"),
        call_id=col("call_id"),
        content=col("text"),
        name=col("call.name"),
    )


def _as_steps(
    rows: DataFrame, kind: str, problems: Column, **fields: Column
) -> DataFrame:
    fields |= {"role": col("role"), "type": lit(kind)}
    return rows.select(
        "conv_id",
        "place",
        "turn",
        lit(kind).alias("kind"),
        "call_id",
        to_json(struct(*(fields[key].alias(key) for key in sorted(fields)))).alias(
            "json"
        ),
        problems.cast("array<string>").alias("problems"),
    )
