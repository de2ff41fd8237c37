"""Tool calls of chat transcripts: linked to their results, ordered, validated and serialised.

Calls meet their results by conversation and identifier in a hash join.  A call
may name earlier calls whose results it needs; a call's step is one more than
the largest step it needs, found for all conversations at once by one join a
step.  Arguments are checked against the tool's JSON schema, and each call with
its result becomes one canonical JSON line: sorted keys, no spaces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentrank.session import cut_lineage, stored

KEY = ["conv_id", "call_id"]
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def errors(value: object, schema: dict, at: str = "") -> list[str]:
    """What a JSON value breaks of a schema: type, enum, minimum, maximum, required, properties, additionalProperties, items."""
    place = at or "/"
    kinds = schema.get("type", list(TYPES))
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return [f"{place}: not {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{place}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value):
            found.append(f"{place}: under the minimum")
        if value > schema.get("maximum", value):
            found.append(f"{place}: over the maximum")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}/{k}: missing" for k in sorted(set(schema.get("required", ())) - set(value))]
        for k in sorted(value):
            if k in known:
                found += errors(value[k], known[k], f"{at}/{k}")
            elif schema.get("additionalProperties", True) is False:
                found.append(f"{at}/{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [e for i, v in enumerate(value) for e in errors(v, schema["items"], f"{at}/{i}")]
    return found


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces; the same value always gives the same text."""
    return writable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def writable(text: str) -> str:
    """`text` with halves of surrogate pairs, which JSON allows alone and UTF-8 doesn't, as their escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def check(arguments: str | None, schema: dict | None, tool: str | None) -> tuple[object, list[str]]:
    """The value of a call's arguments, None if it can't be read, and what is wrong with the call."""
    try:
        value = json.loads(arguments)
        found = [f"unknown tool {tool}"] if schema is None else errors(value, schema)
        canonical(value)
    except RecursionError:
        return None, ["/: nested too deeply"]
    except (TypeError, ValueError):
        return None, [f"unknown tool {tool}"] if schema is None else ["/: not JSON"]
    return value, [writable(e) for e in found]


def _told_apart(calls: DataFrame) -> DataFrame:
    """One row per call, with the id that it was given as `given`: calls without an id or a conversation stay apart.

    Of calls that share an id, the one with the smallest turn, then name and arguments, counts.
    """
    fields = ["turn", "name", "arguments", "needs"]
    rows = stored(calls.select(*KEY, *fields, F.monotonically_increasing_id().alias("row")), "tool-calls")
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = rows.where(known).groupBy(*KEY).agg(F.min(F.struct(*fields)).alias("call"))
    return first.select(*KEY, F.col("call_id").alias("given"), "call.*").unionByName(
        rows.where(~known).select("conv_id", F.concat(F.lit("\0"), "row").alias("call_id"), F.col("call_id").alias("given"), *fields))


def steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of every call that can run: 0 without needs, else after the last step it needs.

    `calls` has needs, an array of call ids of the conversation.  Calls that need an unknown call, themselves or
    each other in a ring have no row.  One join per step; steps follow the longest chain, not the number of calls.
    """
    needs = cut_lineage(calls.select(*KEY, F.explode(F.array_distinct("needs")).alias("need")).distinct())
    total = needs.groupBy(*KEY).agg(F.count("*").alias("open"))
    done = cut_lineage(calls.where(F.coalesce(F.size("needs"), F.lit(0)) <= 0).select(*KEY).distinct()
                       .withColumn("step", F.lit(0)))
    while True:
        met = needs.join(done.select("conv_id", F.col("call_id").alias("need"), "step"), ["conv_id", "need"]).hint("shuffle_hash")
        ready = (met.groupBy(*KEY).agg(F.count("*").alias("met"), (F.max("step") + 1).alias("step"))
                 .join(total, KEY).where("met = open").select(*KEY, "step").join(done, KEY, "left_anti"))
        more = cut_lineage(ready)
        if more.isEmpty():
            return done
        done = cut_lineage(done.unionByName(more))


def link_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """conv_id, call_id, turn, step, status, problems and the canonical `line` of every call.

    calls: conv_id, call_id, turn, name, arguments (JSON text), needs (array of call ids).
    results: conv_id, call_id, content.  tools: schema of the arguments by tool name.

    status is the first that holds: `unordered` (see `steps`), `invalid` (unknown tool, arguments that are null,
    not JSON or break the schema), `unanswered` (no result), `ok`.  Of several results for a call the smallest text
    counts; results without a call are left out.  Repeated calls are one (see `_told_apart`).  A null id links to nothing,
    and every call with one has its row.
    Within a conversation, (step, turn, call_id) is a topological order.
    """
    calls = _told_apart(calls)
    answers = results.where("call_id is not null").groupBy(*KEY).agg(F.min(F.coalesce("content", F.lit(""))).alias("content"))
    linked = (calls.join(answers.hint("shuffle_hash"), KEY, "left").join(steps(calls), KEY, "left")
              .select("conv_id", F.col("given").alias("call_id"), "turn", "name", "arguments", "content",
                      F.coalesce("step", F.when(F.coalesce(F.size("needs"), F.lit(0)) <= 0, 0)).alias("step")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            status, problems, lines = [], [], []
            for row in batch.rename(columns={"name": "tool"}).itertuples():
                arguments, found = check(row.arguments, tools.get(row.tool), row.tool)
                content = None if pd.isna(row.content) else row.content
                status.append("unordered" if pd.isna(row.step) else "invalid" if found else "unanswered" if content is None else "ok")
                problems.append(found)
                call = {"arguments": arguments, "id": row.call_id, "name": row.tool}
                lines.append(canonical({"call": call, "result": content}))
            yield batch[["conv_id", "call_id", "turn", "step"]].assign(status=status, problems=problems, line=lines).astype({"step": "Int64", "turn": "Int64", "conv_id": "Int64"})

    return linked.mapInPandas(run, "conv_id long, call_id string, turn long, step long, status string, problems array<string>, line string")
