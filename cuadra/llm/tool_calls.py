"""Linking tool calls to their results, for chat training data.

Calls and results are joined by their identifier.  Within a conversation a
call comes after the calls it refers to.  Arguments are checked against the
tool's JSON schema, and each linked call is written as canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.work import number_rows, written

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value) -> str:
    """JSON with sorted keys and no white space."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def faults(value, schema: Mapping, at: str = "$") -> list[str]:
    """What is wrong with a value by a JSON schema.

    Knows ``type``, ``enum``, ``minimum``, ``maximum``, ``required``,
    ``properties``, ``additionalProperties: false`` and ``items``.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, KINDS[k]) and (k in ("boolean",) or not isinstance(value, bool)) for k in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    out = [f"{at}: not one of the values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        out.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known:
                out += faults(value[k], known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                out.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        out += [x for i, v in enumerate(value) for x in faults(v, schema["items"], f"{at}[{i}]")]
    return out


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: a call comes after all calls of lower levels, and by turn within its own.

    Where every call of a conversation refers to earlier turns only, the turns
    are in order already and all levels are 0.  Elsewhere, a level is one more
    than the highest of the calls referred to: all calls whose references are
    settled get theirs in one round, and each round is written out.
    References to unknown calls don't count.  Calls that refer to each other
    in a circle, and those that need them, get null.
    """
    keys = ["conv_id", "call_id"]
    refs = calls.select(*keys, "turn", F.explode("refers_to").alias("ref")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("ref"), F.col("turn").alias("_then"))
    open_refs = refs.join(known, ["conv_id", "ref"])
    tangled = written(open_refs.filter("_then is null or turn is null or _then >= turn").select("conv_id").distinct(), "tangled_conversations")
    in_order = calls.join(tangled, "conv_id", "left_anti").select(*keys, F.lit(0).alias("level"))
    open_refs = written(open_refs.join(tangled, "conv_id", "left_semi").select(*keys, "ref"), "call_references")
    waiting = written(calls.join(tangled, "conv_id", "left_semi").select(*keys), "waiting_calls")
    done, level = in_order, 0
    while not waiting.isEmpty():
        ready = written(waiting.join(open_refs, keys, "left_anti").withColumn("level", F.lit(level)), "call_levels")
        if ready.isEmpty():
            ready, waiting = waiting.withColumn("level", F.lit(None).cast("int")), waiting.limit(0)
        else:
            waiting = written(waiting.join(ready, keys, "left_anti"), "waiting_calls")
            open_refs = written(open_refs.join(ready.select("conv_id", F.col("call_id").alias("ref")), ["conv_id", "ref"], "left_anti"), "call_references")
        done, level = done.unionByName(ready), level + 1
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Each call with its result, its place in the conversation and its canonical JSON.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments``
    (JSON) and ``refers_to`` (ids of calls whose results it uses); ``results``
    has ``conv_id``, ``turn``, ``call_id`` and ``content``.  Of calls or results repeated with their
    id, the first by turn counts.  Returns ``conv_id``, ``position`` (from 0,
    after all calls referred to; calls in a circle come later, and those
    without ``call_id`` last), ``call_id``, ``status`` (``ok``, ``no result``,
    ``unknown tool``, ``bad arguments``, ``circular`` or ``no identifier``),
    ``faults`` and ``json``.  Calls without ``conv_id`` or ``call_id`` can't be
    linked: all of them are kept as ``no identifier``, without a position
    where the conversation is unknown.  Results without a call are left out.
    """
    keys = ["conv_id", "call_id"]
    first = lambda df, rest: df.filter("conv_id is not null and call_id is not null").groupBy(*keys).agg(
        F.min(F.struct("turn", *rest)).alias("_x")).select(*keys, "_x.*")
    unnamed = calls.filter("conv_id is null or call_id is null").select(*keys, "turn", "name", "arguments")
    calls = written(first(calls, ["name", "arguments", "refers_to"]), "tool_calls")
    answers = first(results, ["content"]).select(*keys, "content", F.lit(True).alias("answered"))
    linked = calls.join(call_levels(calls), keys).join(answers, keys, "left").drop("refers_to").unionByName(
        unnamed, allowMissingColumns=True)

    @F.pandas_udf("status string, faults array<string>, json string")
    def formatted(x: pd.DataFrame) -> pd.DataFrame:
        out = []
        for call_id, name, arguments, level, content, answered in x.itertuples(index=False):
            try:
                value = json.loads(arguments)
                wrong = faults(value, schemas[name]) if name in schemas else []
            except (TypeError, ValueError):
                value, wrong = arguments, ["$: not JSON"]
            status = ("circular" if pd.isna(level) else "unknown tool" if name not in schemas else "bad arguments" if wrong
                      else "ok" if answered is True else "no result")
            out.append((status, wrong, canonical({"id": call_id, "name": name, "arguments": value, "result": content})))
        return pd.DataFrame(out, columns=["status", "faults", "json"])

    # calls in a circle come after the others, and those without identifier last
    unknown = F.col("conv_id").isNull() | F.col("call_id").isNull()
    order = linked.withColumn("_late", F.when(unknown, (1 << 31) - 1).otherwise(F.coalesce("level", F.lit((1 << 31) - 2))))
    out = formatted(F.struct("call_id", "name", "arguments", "level", "content", "answered"))
    rows = number_rows(order, ["conv_id", "_late", "turn", "call_id"], "_row").withColumn("_f", out)
    start = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.min("_row").alias("_start"))
    placed = rows.join(start, "conv_id").withColumn("position", F.col("_row") - F.col("_start"))
    lost = rows.filter("conv_id is null").withColumn("position", F.lit(None).cast("long"))
    return placed.unionByName(lost, allowMissingColumns=True).select(
        "conv_id", "position", "call_id", F.when(unknown, "no identifier").otherwise(F.col("_f.status")).alias("status"), "_f.faults", "_f.json")
