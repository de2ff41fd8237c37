"""Repairs of conversations against a search through all edits."""

import hashlib
import heapq
import random

import pytest

from talentrank.llm import conversation_repair as repair

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def by_search(symbols):
    """(cost, audit) by trying edits in order of cost, then of the alphabet."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(symbols) and last in ("", "a"):
            return cost, audit
        follow = AFTER[last]
        heapq.heappush(queue, (cost + 5, audit + "I", i, follow))
        if i < len(symbols):
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last))
            role, extra = symbols[i][0], 5 * symbols[i].endswith("t")
            if role != "x":
                heapq.heappush(queue, (cost + 1 + extra, audit + "R", i + 1, follow))
                if role == follow or role == "s" and last == "":
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role))


def runs(symbols):
    out = []
    for s in symbols:
        out[-1:] = [(s, out[-1][1] + 1)] if out and out[-1][0] == s else [*out[-1:], (s, 1)]
    return out


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(1)
    kinds = ["s", "u", "a", "-", "x", "st", "ut", "at", "-t"]
    for _ in range(400):
        symbols = [s for _ in range(rng.randint(0, 6)) for s in [rng.choice(kinds)] * rng.choice([1, 1, 2, 5])]
        assert repair.cheapest_edits(runs(symbols)) == by_search(symbols), symbols


def test_long_runs():
    assert repair.cheapest_edits([("u", 100_001)])[0] == by_search(["u"] * 101)[0] + 50_000 - 50
    assert repair.cheapest_edits([("x", 70_000)]) == (140_000, "D" * 70_000)


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up chat turns with the faults that the repair knows.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello! "), (1, 5, "assistant", "Hello! "),
            (2, 0, "user", "One."), (2, 1, "user", "no end"), (2, 2, "assistant", " \n"), (2, 4, "assistant", "Two."),
            (3, None, None, "What?"), (3, 9, "user", None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Nobody.")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_report_and_repaired_turns(spark, turns):
    everyone = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "conv_id long")
    report = {r.conv_id: r for r in repair.repair_report(turns, everyone).collect()}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[c] for c in columns) for k, r in report.items()} == {
        1: (2, 0, 1, 0, 1, 2, "KKKD"), 2: (1, 1, 0, 1, 2, 4, "KDDK"), 3: (0, 1, 0, 0, 1, 4, "DD"), 9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = {}
    for r in repair.repaired_turns(turns, repair.plan_repairs(turns, everyone)).orderBy("place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired[2] == ["user:One.", "assistant:Two."]
    for conv_id, r in report.items():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(repaired.get(conv_id, [])).encode()).hexdigest()
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_inserted_and_rerolled_turns_complete_the_pairs():
    turns = [{"role": "user", "text": "One?"}, {"role": "user", "text": "Two."}]
    assert list(repair._edited("KRI", iter(turns[:2]))) == [("K", "user", "One?"), ("R", "assistant", "Two."), ("I", "user", "")]
    assert list(repair._edited("IKD", iter([{"role": "assistant", "text": "Yes."}, turns[0]]))) == [("I", "user", ""), ("K", "assistant", "Yes.")]
