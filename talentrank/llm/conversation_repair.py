"""Cheapest repair of damaged conversations into an optional system turn and user-assistant pairs.

Every turn is one of a few symbols: its role and its fault.  What a symbol costs
between any two states of the wanted pattern is a small matrix, and matrices
join by taking the least sum (min-plus products).  So equal neighbours collapse
into a run, and a run of any length is passed with a few cached powers of two of
its matrix.  A second walk from the front reads the edits off the costs.

The edits of a conversation, in order, are its audit: D deletes a turn, I inserts
an empty one, K keeps one and R gives one the other role.  Of equally cheap
audits the first in the alphabet counts.

Turns are read in order by one task a conversation, which keeps one letter and
one digest for each of them; texts are streamed and never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns end with so far
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5  # costs; a kept unfinished text costs extra
AT_END = (0, 2 * INSERT, INSERT, 0)  # cost to complete the pattern from each state
LEGAL = {"su", "ua", "au"}
FAULTY, CUT = "x", "t"  # marks of a turn that has to go and of an unfinished one

PLAN = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
        "cost": pa.int64(), "audit": pa.string()}
TYPES = {pa.int64(): "long", pa.string(): "string"}
BATCH_ROWS = 5000

Matrix = tuple[tuple[float, ...], ...]


def steps(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that deals with one turn; a symbol is a role's initial and a mark."""
    yield "D", DELETE, state
    if FAULTY not in symbol:
        extra = UNFINISHED if CUT in symbol else 0
        if symbol[0] == "s" and state == START:
            yield "K", extra, SYSTEM
        elif symbol[0] == ROLE[NEXT[state]][0]:
            yield "K", extra, NEXT[state]
        yield "R", REROLE + extra, NEXT[state]


@lru_cache(maxsize=None)
def power(symbol: str, log: int) -> Matrix:
    """Least costs between all states over 2**log turns of one symbol, with insertions before each."""
    if log:
        half = power(symbol, log - 1)
        return tuple(tuple(min(half[a][b] + half[b][c] for b in range(4)) for c in range(4)) for a in range(4))
    costs = [[float("inf")] * 4 for _ in range(4)]
    for first in range(4):
        state = first
        for inserted in range(4):
            for _, cost, after in steps(symbol, state):
                costs[first][after] = min(costs[first][after], inserted * INSERT + cost)
            state = NEXT[state]
    return tuple(map(tuple, costs))


def before(symbol: str, count: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Least cost to the end from each state before `count` turns of a symbol, given that after them."""
    for log in range(count.bit_length()):
        if count >> log & 1:
            after = tuple(min(row[b] + after[b] for b in range(4)) for row in power(symbol, log))
    return after


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of runs of equal symbols."""
    ends = [AT_END]
    for symbol, count in reversed(runs):
        ends.append(before(symbol, count, ends[-1]))
    cost, state, audit = ends.pop()[START], START, []
    for symbol, count in runs:
        end = ends.pop()
        here = before(symbol, count, end)
        for left in reversed(range(count)):
            there = before(symbol, left, end)
            while True:
                best = min((edit, after) for edit, price, after in [*steps(symbol, state), ("I", INSERT, NEXT[state])]
                           if price + (here if edit == "I" else there)[after] == here[state])
                audit.append(best[0])
                state = best[1]
                if best[0] != "I":
                    break
            here = there
    while AT_END[state]:
        audit.append("I")
        state = NEXT[state]
    return int(cost), "".join(audit)


def _in_order(turns: DataFrame, *first: Column) -> DataFrame:
    """Whole conversations, each in the order of its turns; those with the same number go by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest")


def _by_conversation(rows: DataFrame, work: Callable[[Iterator[dict]], Iterable[dict]], columns: dict[str, pa.DataType]) -> DataFrame:
    """What `work` makes of the rows of each conversation, which it reads one by one, with the conv_id."""
    types = {"conv_id": pa.int64(), **columns}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        made = ({"conv_id": conv_id, **out} for conv_id, own in groupby(rows, itemgetter("conv_id")) for out in work(own))
        while held := list(islice(made, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(held, schema=pa.schema(types))

    return rows.mapInArrow(run, ", ".join(f"{name} {TYPES[kind]}" for name, kind in types.items()))


def _judge(turns: Iterator[dict]) -> dict:
    """Faults of a conversation and its cheapest repair."""
    found = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    seen: set[tuple[str, bytes]] = set()
    runs: list[tuple[str, int]] = []
    before_role, low, last, numbers = None, None, None, 0
    for row in turns:
        if row["role"] is None:  # the conversation's own row
            continue
        turn, role, key = row["turn"], row["role"][:1], (row["role"], row["digest"])
        if turn is not None and turn != last:
            low, last, numbers = turn if low is None else low, turn, numbers + 1
        fault = row["fault"] if row["fault"] == "blank" or key not in seen else "duplicate"
        seen.add(key)
        if fault:
            found[fault] += 1
        if before_role is not None and before_role + role not in LEGAL:
            found["illegal"] += 1
        before_role = role
        symbol = FAULTY if fault in ("blank", "duplicate") else (role if role in ("s", "u", "a") else "-") + (CUT if fault else "")
        if runs and runs[-1][0] == symbol:
            runs[-1] = (symbol, runs[-1][1] + 1)
        else:
            runs.append((symbol, 1))
    if numbers:
        found["gaps"] = last - low + 1 - numbers
    found["cost"], found["audit"] = cheapest_edits(runs)
    return found


def _keyed(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role").alias("role"), text("text").alias("text")
                        ).withColumn("digest", F.unhex(F.sha2("text", 256)))


def fault(text: Column) -> Column:
    """`blank` for a text without a character other than white space, `truncated` for one that doesn't end in . ! or ?"""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, faults, cost and audit of every conversation of `turns` (conv_id, turn, role, text) and of `conversations` (conv_id).

    A null role or text counts as one space, and rows without a conv_id are one conversation.  A turn's first fault
    counts: blank, duplicate (role and text were there before), truncated.  gaps are the missing numbers between the
    smallest and the largest turn; illegal are neighbours whose roles can't follow each other.  A conversation without
    turns has no faults and an empty audit.
    """
    rows = _keyed(turns).withColumn("fault", fault(F.col("text"))).drop("text")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)

    return _by_conversation(_in_order(rows), lambda turns: [_judge(turns)], PLAN)


def _edited(audit: str, turns: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn of the repaired conversation."""
    edits, last = iter(audit), ""

    def other() -> str:
        return "assistant" if last == "u" else "user"

    for row in turns:
        while (edit := next(edits)) == "I":
            role = other()
            yield edit, role, ""
            last = role[0]
        if edit != "D":
            role = row["role"] if edit == "K" else other()
            yield edit, role, row["text"]
            last = role[0]
    for edit in edits:
        role = other()
        yield edit, role, ""
        last = role[0]


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row with its plan."""
    rows = _keyed(turns).unionByName(plans, allowMissingColumns=True)
    return _in_order(rows, F.col("role").isNotNull())


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, place (from 0), edit (I, K or R), role and text of every turn after the repairs that `plan_repairs` found for `turns`."""
    def work(rows: Iterator[dict]) -> Iterator[dict]:
        for place, (edit, role, text) in enumerate(_edited(next(rows)["audit"], rows)):
            yield {"place": place, "edit": edit, "role": role, "text": text}

    return _by_conversation(_with_plans(turns, plans), work, {"place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()})


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The columns of `plan_repairs`, and repaired_sha256: the digest of the repaired turns as lines of `role:text`."""
    def work(rows: Iterator[dict]) -> Iterator[dict]:
        plan, digest, gap = next(rows), hashlib.sha256(), b""
        for _, role, text in _edited(plan["audit"], rows):
            digest.update(gap + f"{role}:{text}".encode())
            gap = b"\n"
        yield {**{name: plan[name] for name in PLAN}, "repaired_sha256": digest.hexdigest()}

    return _by_conversation(_with_plans(turns, plan_repairs(turns, conversations)), work, {**PLAN, "repaired_sha256": pa.string()})
