"""Build chat transcripts for training, with each tool call linked to its result.

Logs store turns, calls and results separately and unordered. This module hash-joins calls to results
by id, sorts each turn's calls topologically by their dependencies, validates arguments against the
tool schemas, and serialises each conversation as canonical JSON.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from bondmill.llm.batches import Batches
from bondmill.llm.json_schema import (
    Schema,
    canonical,
    check_supported,
    parse,
    violations,
)
from bondmill.operators.frames import conform_to_schema, union_all
from bondmill.operators.joins import lookup_join
from bondmill.operators.ordering import running_count, split_by_group_size
from bondmill.sources.scratch import materialize

TURN_SCHEMA = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
CALL_SCHEMA = {
    "conv_id": "long",
    "turn": "long",
    "call_id": "string",
    "name": "string",
    "arguments": "string",
    "depends_on": "array<string>",
}
RESULT_SCHEMA = {"conv_id": "long", "call_id": "string", "content": "string"}

_TURN, _CALL, _STRAY_RESULT = range(3)
# Sort entries by all columns so the order is deterministic.
_SORT_COLUMNS = (
    "unplaced",
    "turn",
    "kind",
    "cyclic",
    "depth",
    "call_id",
    "role",
    "name",
    "arguments",
    "text",
    "faults",
)
_TRANSCRIPT_SCHEMA = "conv_id long, part long, n_messages long, n_calls long, problems array<string>, json string"
_TRANSCRIPT_BATCH_SIZE = 256


def format_tool_chats(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: Mapping[str, Schema],
    part_entries: int = 1000,
) -> DataFrame:
    """Build one transcript row per ``conv_id`` and ``part``.

    Each row also has ``n_messages``, ``n_calls``, ``problems``, ``json`` and ``valid``.

    The inputs follow ``TURN_SCHEMA``, ``CALL_SCHEMA`` and ``RESULT_SCHEMA``; missing columns are null
    and extra columns are ignored. ``tools`` maps each tool name to the JSON schema of its arguments.
    A conversation with more than ``part_entries`` turns and calls is split into parts, numbered from
    0, so that no single row or task has to hold all of it.

    Messages are ordered by ``turn``, nulls last, with ties broken by content. Each turn is followed by
    its calls and each call by its result; unmatched results come last. Identical rows are deduplicated,
    and if a call has several results, the first in code-point order is used. Null text is treated as
    empty, rows with a null ``conv_id`` form one conversation, and a null ``call_id`` never matches.
    Validation errors are listed in ``problems`` and set ``valid`` to false for that part. Empty input
    produces empty output.
    """
    for schema in tools.values():
        check_supported(schema)
    turn_entries = conform_to_schema(turns, TURN_SCHEMA).withColumn("kind", lit(_TURN))
    call_entries = materialize(
        _join_call_results(
            conform_to_schema(calls, CALL_SCHEMA),
            conform_to_schema(results, RESULT_SCHEMA),
        )
    )
    entries = union_all([turn_entries, _add_dependency_depth(call_entries)]).withColumn(
        "unplaced", isnull("turn")
    )

    def serialise(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _TRANSCRIPT_BATCH_SIZE):
                yield _build_transcripts(
                    batch.slice(start, _TRANSCRIPT_BATCH_SIZE), tools
                )

    parts = _split_into_parts(entries.select("conv_id", *_SORT_COLUMNS), part_entries)
    return parts.mapInArrow(serialise, _TRANSCRIPT_SCHEMA).withColumn(
        "valid", size("problems") == 0
    )


def _join_call_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return each distinct call with its result as ``text``, plus any results with no matching call."""
    join_key = struct("conv_id", "call_id").alias("id")
    calls = materialize(calls.distinct().withColumn("id", join_key))
    call_counts = (
        calls.filter(col("call_id").isNotNull())
        .groupBy("id")
        .agg(count("*").alias("n_calls"))
    )
    content = coalesce("content", lit(""))
    results_by_id = results.groupBy(join_key).agg(
        F.min(content).alias("text"), F.max(content).alias("last_text")
    )
    lookup = materialize(
        call_counts.join(results_by_id.hint("shuffle_hash"), "id", "full")
    )
    errors = array(
        when(col("text").isNull(), "missing_result"),
        when(col("text") != col("last_text"), "conflicting_results"),
        when(col("n_calls") > 1, "repeated_call_id"),
    )
    joined_calls = lookup_join(calls, lookup.filter(col("n_calls").isNotNull()), ["id"])
    unmatched_results = lookup.filter(col("n_calls").isNull()).select("id.*", "text")
    return union_all(
        [
            joined_calls.select(
                *CALL_SCHEMA,
                "text",
                lit(_CALL).alias("kind"),
                array_compact(errors).alias("faults"),
            ),
            unmatched_results.withColumns(
                {
                    "kind": lit(_STRAY_RESULT),
                    "faults": array(lit("result_without_call")),
                }
            ),
        ]
    )


def _add_dependency_depth(call_entries: DataFrame) -> DataFrame:
    """Add ``depth``, the length of a call's longest same-turn dependency chain, and a ``cyclic`` flag."""
    calls = call_entries.withColumn("call", struct("conv_id", "turn", "call_id"))
    exploded = calls.select(
        "call", "conv_id", "turn", explode("depends_on").alias("call_id")
    )
    dependencies = exploded.select(
        "call", "turn", struct("conv_id", "call_id").alias("id")
    )
    keyed_calls = calls.filter((col("kind") == _CALL) & col("call_id").isNotNull())
    lookup = keyed_calls.groupBy(struct("conv_id", "call_id").alias("id")).agg(
        F.min("call").alias("needed")
    )
    edges = materialize(lookup_join(dependencies, lookup, ["id"]))
    same_turn = col("needed").isNotNull() & col("needed.turn").eqNullSafe(col("turn"))
    earlier_turn = coalesce(
        col("needed.turn") < col("turn"), col("needed.turn").isNotNull()
    )
    unmet = edges.filter(~same_turn & ~earlier_turn).select(
        "call", lit(True).alias("unmet")
    )
    by_call = union_all(
        [
            unmet,
            *_pending_calls_by_depth(edges.filter(same_turn).select("call", "needed")),
        ]
    ).groupBy("call")
    annotated = lookup_join(
        calls,
        by_call.agg(
            *(F.max(name).alias(name) for name in ("depth", "cyclic", "unmet"))
        ),
        ["call"],
    )
    errors = array(
        when(col("cyclic"), "dependency_cycle"), when(col("unmet"), "unmet_dependency")
    )
    return annotated.withColumn("faults", concat("faults", array_compact(errors)))


def _pending_calls_by_depth(edges: DataFrame) -> list[DataFrame]:
    """Run Kahn's algorithm on all turns at once and return the calls still pending at each ``depth``.

    Each iteration removes the edges to calls with no remaining dependencies. If an iteration removes
    none, the remaining calls are in a cycle or depend on one.
    """
    pending, edge_count = [], edges.count()
    while True:
        pending.append(edges.select("call", lit(len(pending) + 1).alias("depth")))
        blocked = edges.select(col("call").alias("needed")).distinct()
        edges = materialize(lookup_join(edges, blocked, ["needed"], "left_semi"))
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count in (0, previous_count):
            return [*pending, edges.select("call", lit(True).alias("cyclic"))]


def _split_into_parts(entries: DataFrame, part_entries: int) -> DataFrame:
    parts = []
    for df, ordering in split_by_group_size(entries, ["conv_id"], _SORT_COLUMNS):
        # For normal-sized conversations, deduplication, numbering and aggregation share one shuffle.
        deduplicated = (df if ordering.sliced else df.repartition("conv_id")).distinct()
        numbered = ordering.add(deduplicated, position=running_count())
        grouped = numbered.groupBy(
            "conv_id", expr(f"(position - 1) DIV {part_entries:d}").alias("part")
        )
        parts.append(
            grouped.agg(
                sort_array(collect_list(struct("position", *_SORT_COLUMNS))).alias(
                    "entries"
                )
            )
        )
    return union_all(parts)


def _build_transcripts(
    parts: pa.RecordBatch, tools: Mapping[str, Schema]
) -> pa.RecordBatch:
    n_messages = []
    n_calls = []
    all_problems = []
    transcripts = []
    for entries in parts["entries"].to_pylist():
        messages, problems = [], []
        for entry in entries:
            entry_messages, errors = _build_messages(entry, tools)
            prefix = (
                f"turn {entry['turn']}"
                if entry["kind"] == _TURN
                else f"call {entry['call_id']}"
            )
            messages += entry_messages
            problems += [f"{prefix}: {error}" for error in errors]
        tool_names = [entry["name"] for entry in entries if entry["kind"] == _CALL]
        used_tools = [
            {"name": name, "parameters": tools[name]}
            for name in sorted(tools.keys() & tool_names)
        ]
        n_messages.append(len(messages))
        n_calls.append(len(tool_names))
        all_problems.append(problems)
        transcripts.append(canonical({"messages": messages, "tools": used_tools}))
    summary = {
        "n_messages": n_messages,
        "n_calls": n_calls,
        "problems": pa.array(all_problems, pa.list_(pa.string())),
    }
    return pa.record_batch(
        {
            "conv_id": parts["conv_id"],
            "part": parts["part"],
            **summary,
            "json": transcripts,
        }
    )


def _build_messages(
    entry: dict[str, Any], tools: Mapping[str, Schema]
) -> tuple[list[dict], list[str]]:
    """Return the chat messages and validation errors for an entry."""
    if entry["kind"] == _TURN:
        message = {"role": entry["role"], "content": entry["text"] or ""}
        return [message], [] if entry["role"] else ["missing_role"]
    result = {
        "role": "tool",
        "tool_call_id": entry["call_id"],
        "content": entry["text"],
    }
    if entry["kind"] == _STRAY_RESULT:
        return [result], entry["faults"]
    errors = entry["faults"] + ([] if entry["name"] in tools else ["unknown_tool"])
    try:
        arguments = parse(entry["arguments"] or "{}")
    except ValueError:
        arguments = entry["arguments"]
        errors.append("malformed_arguments")
    else:
        errors += [
            f"invalid_arguments {error}"
            for error in violations(arguments, tools.get(entry["name"], True))
        ]
    call = {
        "role": "assistant",
        "tool_calls": [
            {"id": entry["call_id"], "name": entry["name"], "arguments": arguments}
        ],
    }
    return [call] if entry["text"] is None else [call, result], errors
