"""Formatting chats with tool calls: linked, ordered, validated, as canonical JSON.

Calls and results meet by conversation and call id. A conversation may use an id
again: a result then answers the latest call of its id that is still open. A call may
use the result of another one by giving ``{"$result": "<call id>"}`` as an argument,
which means the latest call of that id up to the same turn; calls are placed after
everything they use. Arguments are checked against the
tool's schema. Every message, with or without a call, becomes one line of JSON
with sorted keys and no spare white space, so equal messages are equal strings.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.llm.tables import staged

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict,
         "array": list, "null": type(None)}
ITEM = ["conv_id", "turn", "step", "item"]
HALF_SURROGATE = re.compile("[\ud800-\udfff]")
# Strings are matched as a whole, so that brackets within them do not count.
BRACKETS = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}]', re.DOTALL)


# Deeper arguments than this count as unreadable.
DEEPEST = 100


def canonical(value) -> str:
    """JSON with sorted keys and no spare white space; half surrogates stay escaped."""
    line = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return HALF_SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", line)


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


def read_arguments(text: str | None):
    """The value of some JSON text; ValueError if it is none, not a number or nested too deeply."""
    depth = deepest = 0
    for bracket in BRACKETS.findall(text or ""):
        depth += 1 if bracket in "[{" else -1 if bracket in "]}" else 0
        deepest = max(deepest, depth)
    if deepest > DEEPEST:
        raise ValueError("nested too deeply")
    value = json.loads(text or "", parse_constant=_no_number)
    canonical(value)
    return value


def _is_of(value, kind: str) -> bool:
    return isinstance(value, TYPES.get(kind, object)) and isinstance(value, bool) <= (kind not in ("integer", "number"))


def fits_schema(value, schema: dict) -> bool:
    """Whether a value meets a JSON schema's type, enum, required, properties and items.

    ``type`` may name one type or list several; one that is not known fits anything. A reference to another call's result fits anywhere.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return True
    kinds = schema.get("type", [])
    if kinds and not any(_is_of(value, kind) for kind in ([kinds] if isinstance(kinds, str) else kinds)):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if not set(schema.get("required", [])) <= set(value):
            return False
        if schema.get("additionalProperties") is False and set(value) - set(known):
            return False
        return all(fits_schema(v, known.get(k, {})) for k, v in value.items())
    if isinstance(value, list):
        return all(fits_schema(v, schema.get("items", {})) for v in value)
    return True


def call_steps(uses: DataFrame) -> DataFrame:
    """How many steps of other calls precede a call: conv_id, call_id, step.

    ``uses`` has conv_id, call_id and used_id. Calls in a circle get no row. The
    number of rounds is the length of the longest chain of calls.
    """
    waiting = staged(uses.where("used_id is not null").distinct(), "call-uses")
    key = ["conv_id", "call_id"]
    used = waiting.select("conv_id", F.col("used_id").alias("call_id")).distinct()
    placed = staged(used.join(waiting, key, "left_anti").withColumn("step", F.lit(0)), "call-steps")
    while True:
        before = placed.select("conv_id", F.col("call_id").alias("used_id"), "step")
        ready = (waiting.join(placed, key, "left_anti").join(before, ["conv_id", "used_id"], "left")
                 .groupBy(*key).agg(F.max("step").alias("step"), F.count_if(F.col("step").isNull()).alias("open"))
                 .where("open = 0").select(*key, (F.col("step") + 1).alias("step")))
        ready = staged(ready, "call-steps")
        if ready.isEmpty():
            return placed
        placed = staged(placed.unionByName(ready), "call-steps")


def answered_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Every call and result once, in one row if they belong together: conv_id, call_id, call, result.

    Along the turns of one id, each call opens a level and each result closes the
    last one. On a level calls and results take turns, so a result belongs to the
    call before it. A result in front of all calls belongs to the level's last one if
    that is open.
    """
    both = calls.unionByName(results, allowMissingColumns=True).withColumn("asks", F.col("call").isNotNull().cast("int"))
    # Of calls in one turn the first is answered first, so it is opened last.
    order = [F.coalesce("call.turn", "result.turn"), F.col("asks").desc(), F.col("call.item").desc(), "call", "result"]
    by_id = Window.partitionBy("conv_id", "call_id")
    by_level = Window.partitionBy("conv_id", "call_id", "level")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    opened = F.sum(2 * F.col("asks") - 1).over(by_id.orderBy(*order).rowsBetween(*so_far))
    levels = (both.withColumn("level", opened + 1 - F.col("asks"))
              .withColumn("number", F.sum("asks").over(by_level.orderBy(*order).rowsBetween(*so_far)))
              .withColumn("asked", F.sum("asks").over(by_level)).withColumn("events", F.count("*").over(by_level)))
    in_front = (F.col("number") == 0) & (F.col("events") == 2 * F.col("asked"))
    return (levels.withColumn("number", F.when(in_front, F.col("asked")).otherwise(F.col("number")))
            .groupBy("conv_id", "call_id", "level", "number")
            .agg(F.max("call").alias("call"), F.max("result").alias("result")).drop("level", "number"))


def used_calls(calls: DataFrame) -> DataFrame:
    """Which calls use the result of which: conv_id, call_id and used_id, both as (turn, item, id)."""
    place = F.struct("call.turn", "call.item", F.col("call_id").alias("id"))
    names = F.regexp_extract_all("call.arguments", F.lit(r'\{\s*"\$result"\s*:\s*"([^"]*)"\s*\}'), F.lit(1))
    uses = calls.select("conv_id", "call.turn", place.alias("user"), F.explode(names).alias("id"))
    made = calls.where("call_id is not null").select("conv_id", "call.turn", F.col("call_id").alias("id"), place.alias("place"))
    same_id = Window.partitionBy("conv_id", "id")
    unknown = F.struct(F.lit(None).cast("int").alias("turn"), F.lit(None).cast("int").alias("item"), "id")
    used = F.coalesce(F.max("place").over(same_id.orderBy("turn")), F.min("place").over(same_id), unknown)
    return (made.unionByName(uses, allowMissingColumns=True).withColumn("used_id", used).where("user is not null")
            .select("conv_id", F.col("user").alias("call_id"), "used_id"))


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per message or call: conv_id, turn, step, item, call_id, status, line.

    ``messages`` has conv_id, turn, role, text, calls (array of id, name, arguments
    as JSON text) and call_id (the call that a message of role tool answers). In a
    conversation, (turn, step, item) is the order of the lines; a result stands in
    the line of its call. ``status`` is ok, unanswered, unknown_tool,
    bad_arguments or circular for calls, no_call for results without one, no_id for
    calls and results without an id and message for the rest.
    """
    plain = messages.where("coalesce(role, '') <> 'tool' and (text is not null or coalesce(size(calls), 0) <= 0)")
    calls = (messages.select("conv_id", "turn", F.posexplode("calls").alias("item", "call"))
             .select("conv_id", F.col("call.id").alias("call_id"),
                     F.struct("turn", "item", "call.name", "call.arguments").alias("call")))
    results = messages.where("role = 'tool'").select("conv_id", "call_id", F.struct("turn", "text").alias("result"))
    uses = staged(used_calls(calls), "used-calls")
    steps = call_steps(uses).select("conv_id", F.col("call_id").alias("place"), F.col("step").alias("found_step"))
    waits = uses.select("conv_id", F.col("call_id").alias("place")).distinct().withColumn("uses", F.lit(True))
    with_id, without_id = F.col("call_id").isNotNull(), F.col("call_id").isNull()
    linked = (answered_calls(calls.where(with_id), results.where(with_id))
              .unionByName(calls.where(without_id), allowMissingColumns=True)
              .unionByName(results.where(without_id), allowMissingColumns=True)
              .withColumn("place", F.struct("call.turn", "call.item", F.col("call_id").alias("id"))))
    linked = linked.join(steps, ["conv_id", "place"], "left").join(waits, ["conv_id", "place"], "left").select(
        "conv_id", F.coalesce("call.turn", "result.turn").alias("turn"),
        (F.coalesce("found_step", F.lit(0)) + 1).alias("step"), F.coalesce("call.item", F.lit(0)).alias("item"),
        "call_id", F.lit(None).cast("string").alias("role"), F.col("result.text").alias("text"),
        "call.name", "call.arguments", F.col("call").isNotNull().alias("called"),
        F.col("result").isNotNull().alias("answered"),
        (F.col("uses").isNotNull() & F.col("found_step").isNull()).alias("circular"))
    spoken = plain.select("conv_id", "turn", F.lit(0).alias("step"), F.lit(0).alias("item"),
                          F.lit(None).cast("string").alias("call_id"), "role", "text",
                          *[F.lit(None).cast("string").alias(c) for c in ("name", "arguments")],
                          *[F.lit(False).alias(c) for c in ("called", "answered", "circular")])

    def write(row) -> tuple[str, str]:
        if not row.called and not row.answered:
            return "message", canonical({"role": row.role, "content": row.text})
        if not row.called:
            return "no_id" if row.call_id is None else "no_call", canonical({"role": "tool", "id": row.call_id, "content": row.text})
        try:
            arguments, readable = read_arguments(row.arguments), True
        except ValueError:
            arguments, readable = row.arguments, False
        status = ("no_id" if row.call_id is None else "circular" if row.circular else "unknown_tool" if row.name not in schemas
                  else "bad_arguments" if not readable or not fits_schema(arguments, schemas[row.name])
                  else "ok" if row.answered else "unanswered")
        return status, canonical({"role": "assistant", "id": row.call_id, "name": row.name,
                                  "arguments": arguments, "result": row.text})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.astype(object).where(frame.notna(), None)
            lines = [write(row) for row in frame.itertuples(index=False)]
            yield frame[[*ITEM, "call_id"]].assign(status=[s for s, _ in lines], line=[t for _, t in lines])

    return spoken.unionByName(linked).mapInPandas(
        run, "conv_id bigint, turn int, step int, item int, call_id string, status string, line string")
