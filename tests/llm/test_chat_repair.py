"""Conversation repair against an exhaustive search, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import groupby

import pytest

from civicflow.llm.chat_repair import cheapest_edits, repair, repair_report, turn_code

BLANK = " \t\n\x0b\x0c\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def searched(codes: str) -> tuple[int, str]:
    """Cost and edits of the first conversation that settles, by cost and then by text."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(codes) and state in ("", "a"):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        heapq.heappush(heap, (cost + 5, edits + "I", i, NEXT[state]))
        if i < len(codes):
            role, stays = codes[i].lower(), cost + 5 * codes[i].isupper()
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state))
            if role != "-":
                heapq.heappush(heap, (stays + 1, edits + "R", i + 1, NEXT[state]))
            if role == NEXT[state] or (role == "s" and state == ""):
                heapq.heappush(heap, (stays, edits + "K", i + 1, role))
    raise AssertionError("no repair")


def reported(turns: list[tuple]) -> dict:
    """What a report says of each conversation, by going through its turns one at a time."""
    out = {}
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "",
                       hashlib.sha256((r[2] or "").encode()).hexdigest())
    for conv, rows in groupby(sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0)), key=lambda r: r[0]):
        rows = sorted(((t, role, text) for _, t, role, text in rows), key=order)
        seen, codes, faults = set(), "", []
        for _, role, text in rows:
            body = (text or "").strip(BLANK)
            faults.append("blank" if not body else "duplicate" if (role, text) in seen else
                          "truncated" if body[-1] not in ".!?" else None)
            seen.add((role, text))
            codes += turn_code(role, faults[-1])
        cost, edits = searched(codes)
        at, state, lines = 0, "", []
        for edit in edits:
            if edit == "I":
                state = NEXT[state]
                lines.append({"u": "user:", "a": "assistant:"}[state])
                continue
            _, role, text = rows[at]
            at += 1
            if edit == "D":
                continue
            state = role[0] if edit == "K" else NEXT[state]
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{text}")
        initials = [(role or "")[:1] for _, role, _ in rows]
        numbers = {t for t, _, _ in rows if t is not None}
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
                     hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def turns():
    draw, rows = random.Random(5), []
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "É. ", "long " * 3000 + "end."]
    for conv in [*range(60), None]:
        for turn in range(draw.choice([1, 2, 5, 9])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows += [(conv, draw.choice([turn, turn, turn + 2, None]), role, draw.choice(texts))] * draw.choice([1, 1, 1, 2])
    rows += [(99, n, "user" if n % 2 else "assistant", f"Turn {n}.") for n in range(3000)]
    return rows


def test_edits_are_the_cheapest_and_first_by_text():
    draw = random.Random(1)
    for length in [0, 1, 2, 3, 4, 6, 9, 30, 70] * 60:
        codes = "".join(draw.choice("-suaxSUAXuauaua") for _ in range(length))
        assert cheapest_edits(codes) == searched(codes)[1], codes


def test_report_equals_going_through_the_turns(spark, turns):
    frame = spark.createDataFrame([(*r, "own") for r in turns], "conv_id long, turn int, role string, text string, edit string")
    got = {r[0]: tuple(r[1:]) for r in repair_report(frame.repartition(5)).collect()}
    assert got == reported(turns)
    assert repair_report(frame.limit(0)).count() == 0


def test_repaired_turns_keep_texts(spark):
    rows = [(1, 1, "assistant", "Hello there."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "tool", "Fine.")]
    out = repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("place").collect()
    assert [(r.edit, r.fault, r.new_role, r.new_text) for r in out] == [
        ("D", None, None, None), ("K", None, "user", "Hi."), ("D", "duplicate", None, None), ("R", None, "assistant", "Fine.")]
