"""Chat formatting: tool calls linked to their results, ordered, validated and serialised."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.columns import stored
from civicflow.session import ship_package
from civicflow.sources.dimensions import broadcast_if_small

#: An assistant's message with calls, and a tool's message with a result, both as JSON text.
CALL_MESSAGE = "content string, tool_calls array<struct<id:string,name:string,arguments:string>>"
RESULT_MESSAGE = "tool_call_id string, content string"
#: How an argument refers to the result of another call: {"$result": "<id>"}.
REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def canonical(value) -> str:
    """JSON with sorted keys and no spaces, so that equal values give equal text. Halves of a
    surrogate pair, which no text can hold, stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m.group()):04x}", text)


def violations(value, schema: dict, at: str = "$") -> Iterator[str]:
    """Where ``value`` breaks ``schema``. Understands type, enum, minimum, maximum, required,
    properties, additionalProperties (as a flag) and items. A reference to another call's
    result fits everywhere."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return
    kind = schema.get("type")
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    fits = (kind is None or (kind == "number" and number) or (kind == "integer" and number and (isinstance(value, int) or value.is_integer()))
            or (kind in _TYPES and isinstance(value, _TYPES[kind])))
    if not fits:
        yield f"{at}: not {kind}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at}: not in enum"
    if number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        yield f"{at}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value)
        for name in sorted(value):
            if name in known:
                yield from violations(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            yield from violations(item, schema["items"], f"{at}[{i}]")


def _judged(arguments: str | None, schema: str) -> str | None:
    """What is wrong with a call's arguments, None if nothing."""
    try:
        rules = json.loads(schema)
        if not isinstance(rules, dict):
            return "invalid_schema"
    except (ValueError, RecursionError):
        return "invalid_schema"
    try:
        broken = next(violations(json.loads(arguments or "{}"), rules), None)
    except ValueError:
        broken = "$: not JSON"
    except RecursionError:
        broken = "$: nested too deeply"
    except (TypeError, AttributeError):        # a rule of the wrong type
        return "invalid_schema"
    return broken and f"invalid_arguments: {broken}".encode("utf-8", "backslashreplace").decode()


def _record(row: dict) -> str:
    """Canonical JSON of a call and its result; arguments that cannot be read stay text."""
    record = {"id": row["said"], "name": row["name"], "arguments": None, "result": row["result"]}
    if not row["n_calls"]:
        return canonical(record)
    try:
        return canonical(record | {"arguments": json.loads(row["arguments"] or "{}")})
    except (ValueError, RecursionError):
        return canonical(record | {"arguments": row["arguments"]})


def _uses(events: DataFrame) -> DataFrame:
    """``events`` with id made unique per use: an id that later calls take again is followed by
    ``#`` and the number of the use. ``said`` is the id as written.

    Results and references belong to the latest call of that id up to their turn, or to the
    first one if they come before it.
    """
    upto = Window.partitionBy("conv_id", "id").orderBy(F.col("turn").asc_nulls_first(), "kind", "place").rowsBetween(Window.unboundedPreceding, 0)
    use = F.greatest(F.lit(1), F.count(F.when(F.col("kind") == 0, 1)).over(upto))
    return (events.withColumn("_use", use).withColumn("said", F.col("id"))
            .withColumn("id", F.when(F.col("_use") > 1, F.concat("id", F.lit("\u0001#"), "_use")).otherwise(F.col("id"))).drop("_use"))


def _steps(calls: DataFrame, edges: DataFrame) -> DataFrame:
    """(conv_id, id, step) of the calls that wait for others: one more than the latest step
    they wait for. Calls in or behind a cycle get no row.

    Every round places the calls whose last open edge went in the round before, so there
    are as many rounds as the longest chain of references.
    """
    keys, step, placed = ["conv_id", "id"], 1, None
    same = lambda a, b, name: a["conv_id"].eqNullSafe(b["conv_id"]) & (a[name] == b["id"])
    waiting = stored(edges, "tool-edges")
    ready = calls.join(waiting.select(*keys).distinct(), keys, "left_anti")
    while not waiting.isEmpty():
        left = stored(waiting.join(ready, same(waiting, ready, "needs"), "left_anti"), "tool-edges")
        before, after = waiting.select(*keys).distinct(), left.select(*keys).distinct()
        ready = stored(before.join(after, same(before, after, "id"), "left_anti"), "tool-steps")
        if ready.isEmpty():
            break
        now = ready.withColumn("step", F.lit(step))
        placed, waiting, step = now if placed is None else placed.unionByName(now), left, step + 1
    return placed if placed is not None else calls.select(*keys, F.lit(0).alias("step")).limit(0)


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call of ``messages`` (conv_id, turn, role, text), and one per result
    without a call.

    Returns conv_id, id, name, step, call_turn, result_turn, n_calls, n_results, status and
    json. Within a conversation, calls ordered by step, then call_turn, come after every call
    whose result they use. ``schemas`` has one JSON schema (schema) per tool (name). Status is
    the first that applies: no_call, cycle (step is null), unknown_reference, unknown_tool,
    invalid_arguments: where, no_result or ok. json is the canonical text of id, name,
    arguments and result.

    Messages that are no such JSON, null texts included, carry no calls. A call without an
    id gets its place as ``#turn.place``. An id may be used again: each call keeps a row, with
    the results that follow it before the next use; n_results counts them and the first counts.
    Arguments or schemas that cannot be read give the call a status and stop nothing.
    """
    key = ["conv_id", "id"]
    call = (messages.where("role = 'assistant'").select("conv_id", "turn", F.from_json("text", CALL_MESSAGE).alias("_m"))
            .select("conv_id", "turn", F.posexplode("_m.tool_calls").alias("place", "_c")).where("_c is not null")
            .select("conv_id", F.coalesce("_c.id", F.concat(F.lit("#"), F.coalesce("turn", F.lit(-1)), F.lit("."), "place")).alias("id"),
                    "turn", F.lit(0).alias("kind"), "place", "_c.name", F.col("_c.arguments").alias("content"), F.lit(None).cast("string").alias("owner")))
    call = stored(_uses(call), "tool-calls")
    result = (messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT_MESSAGE).alias("_m"))
              .where("_m.tool_call_id is not null")
              .select("conv_id", F.col("_m.tool_call_id").alias("id"), "turn", F.lit(2).alias("kind"), F.lit(0).alias("place"),
                      F.lit(None).cast("string").alias("name"), F.col("_m.content").alias("content"), F.lit(None).cast("string").alias("owner")))
    named = F.explode(F.array_distinct(F.regexp_extract_all("content", F.lit(REFERENCE), 1)))
    reference = call.select("conv_id", "turn", "place", "said", F.col("id").alias("owner"), named.alias("id"))
    # A call that names its own id means an earlier use of it, so such references come before the turn's calls.
    reference = reference.select("conv_id", "id", "turn", F.when(F.col("id") == F.col("said"), -1).otherwise(1).alias("kind"), "place",
                                 F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("content"), "owner")
    again = call.select("conv_id", F.col("said").alias("id"), "turn", "kind", "place", "name", F.lit(None).cast("string").alias("content"), "owner")
    events = stored(_uses(again.unionByName(result).unionByName(reference)), "tool-events")
    calls = call.select(*key, "said", F.struct("turn", "place", "name", F.col("content").alias("arguments")).alias("call"), F.lit(1).cast("long").alias("n_calls"))
    results = (events.where("kind = 2").groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("result"), F.count(F.lit(1)).alias("n_results"),
                                                         F.first("said").alias("_said"))
               .select(F.col("conv_id").alias("_conv"), F.col("id").alias("_id"), "_said", "result", "n_results"))
    wants = events.where("owner is not null").select("conv_id", F.col("owner").alias("id"), F.col("id").alias("needs"))
    known = calls.select(F.col("conv_id").alias("_conv"), F.col("id").alias("_id"))
    found = wants.join(known, wants["conv_id"].eqNullSafe(known["_conv"]) & (wants["needs"] == known["_id"]), "left")
    found = stored(found.select(*key, "needs", F.col("_id").isNotNull().alias("known")), "tool-references")
    steps = _steps(calls.select(*key), found.where("known").drop("known"))
    state = (found.groupBy(*key).agg(F.bool_or(~F.col("known")).alias("_lost"), F.bool_or("known").alias("_waits"))
             .select(F.col("conv_id").alias("_c1"), F.col("id").alias("_i1"), "_lost", "_waits"))
    steps = steps.select(F.col("conv_id").alias("_c2"), F.col("id").alias("_i2"), "step")
    linked = (calls.join(state, F.col("conv_id").eqNullSafe(F.col("_c1")) & (F.col("id") == F.col("_i1")), "left")
              .join(steps, F.col("conv_id").eqNullSafe(F.col("_c2")) & (F.col("id") == F.col("_i2")), "left")
              .join(results, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("id") == F.col("_id")), "full")
              .select(F.coalesce("conv_id", "_conv").alias("conv_id"), F.coalesce("said", "_said").alias("said"),
                      F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments"),
                      F.when(F.col("call").isNotNull(), F.when(F.coalesce("_waits", F.lit(False)), F.col("step")).otherwise(F.lit(0))).alias("step"),
                      F.col("call.turn").cast("long").alias("call_turn"), F.col("result.turn").cast("long").alias("result_turn"),
                      F.coalesce("n_calls", F.lit(0)).alias("n_calls"), F.coalesce("n_results", F.lit(0)).alias("n_results"),
                      F.col("result.content").alias("result"), F.coalesce("_lost", F.lit(False)).alias("_lost")))
    tools = schemas.where("name is not null").groupBy("name").agg(F.min("schema").alias("schema"))
    linked = linked.join(broadcast_if_small(tools), "name", "left")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            status, text = [], []
            for row in batch.to_pylist():
                if not row["n_calls"]:
                    said = "no_call"
                elif row["step"] is None:
                    said = "cycle"
                elif row["_lost"]:
                    said = "unknown_reference"
                elif row["schema"] is None:
                    said = "unknown_tool"
                else:
                    said = _judged(row["arguments"], row["schema"]) or ("ok" if row["n_results"] else "no_result")
                status.append(said)
                text.append(_record(row))
            kept = batch.select(["conv_id", "said", "name", "step", "call_turn", "result_turn", "n_calls", "n_results"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(status, pa.string()), pa.array(text, pa.string())],
                                             names=["conv_id", "id", *kept.schema.names[2:], "status", "json"])

    ship_package(messages.sparkSession)
    kind = messages.schema["conv_id"].dataType.simpleString()
    return linked.mapInArrow(finish, f"conv_id {kind}, id string, name string, step int, call_turn long, result_turn long, "
                                     "n_calls long, n_results long, status string, json string")
