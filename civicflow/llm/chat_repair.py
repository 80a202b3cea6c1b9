"""Conversation structure repair: the cheapest edits that make turns alternate properly.

A repaired conversation has an optional system turn first, then user and assistant turns in
pairs; it may also be empty. Edits are arcs of a lattice whose nodes are the places between
turns, each once per state of the conversation so far. An auction finds the shortest path: a
path grows from its start over the cheapest arc, and shrinks after raising the price of a node
that no arc matches. The final prices tell which arcs lie on a cheapest path, and the first of
those by name is followed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.columns import BLANKS
from civicflow.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What it costs to leave a truncated turn in the conversation.
TRUNCATED_COST = 5
FAULTS = ("blank", "duplicate", "truncated")

#: States of a conversation: nothing yet, after the system turn, after a user, after an assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ENDINGS = (EMPTY, ASSISTANT)
#: The state after the next user or assistant turn; each state allows only one of the two.
FOLLOWING = (USER, USER, ASSISTANT, USER)
SPOKEN = {USER: "user", ASSISTANT: "assistant"}
#: Turns per auction. Prices rise with the length of the path, so long conversations are cut into
#: blocks, the last one first; the prices at a block's start are what leaving the block before costs.
BLOCK = 24

#: A turn as one character: its role's initial, upper case if truncated, or "-" if it must go.
MUST_GO = "-"


def turn_code(role: str | None, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return MUST_GO
    initial = (role or "")[:1]
    code = initial if initial and initial in "sua" else "x"
    return code.upper() if fault == "truncated" else code


def _arcs(codes: str, leaving: tuple[int, ...] | None) -> list[list[tuple[str, int, int]]]:
    """(edit, cost, next node) of every node, node 4 * place + state. The goal is the last node;
    ``leaving`` is the cost of reaching it from each state after the last turn, None where the
    conversation ends there."""
    goal, arcs = 4 * len(codes) + 4, []
    for place in range(len(codes) + 1):
        for state in range(4):
            here, stay = [], 4 * place + FOLLOWING[state]
            if place < len(codes):
                code, after = codes[place], 4 * place + 4
                here.append((DELETE, COSTS[DELETE], after + state))
                if code != MUST_GO:
                    extra = TRUNCATED_COST if code.isupper() else 0
                    here.append((REROLE, COSTS[REROLE] + extra, after + FOLLOWING[state]))
                    kept = {"s": SYSTEM if state == EMPTY else None, "u": USER, "a": ASSISTANT}.get(code.lower())
                    if kept == SYSTEM or (kept is not None and kept == FOLLOWING[state]):
                        here.append((KEEP, COSTS[KEEP] + extra, after + kept))
            if place < len(codes) or leaving is None:
                here.append((INSERT, COSTS[INSERT], stay))
            if place == len(codes):
                if leaving is not None:
                    here.append(("", leaving[state], goal))
                elif state in ENDINGS:
                    here.append(("", 0, goal))
            arcs.append(sorted(here))
    return arcs


def auction(arcs: list[list[tuple[str, int, int]]], prices: list[int], start: int) -> None:
    """Raise ``prices`` until that of ``start`` is its distance to the goal, the last node.

    No price ever exceeds an arc's cost plus the price at its end, so prices left by one start
    serve the next. All cycles cost something, which makes the path end.
    """
    path, goal = [start], len(arcs)
    while path[-1] != goal:
        node = path[-1]
        offer, following = min((cost + prices[end], end) for _, cost, end in arcs[node])
        if prices[node] < offer:
            prices[node] = offer
            if len(path) > 1:
                path.pop()
        else:
            path.append(following)


@lru_cache(maxsize=1 << 16)
def block_paths(codes: str, leaving: tuple[int, ...] | None) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """For each state before a block: the cost from there on, the cheapest edits within the block
    (the least text of those that cost the same) and the state after it."""
    arcs = _arcs(codes, leaving)
    goal = len(arcs)
    prices = [0] * (goal + 1)
    for state in range(4):
        auction(arcs, prices, state)
    arrives = {goal: True}

    def tight(node: int) -> list[tuple[str, int]]:
        return [(edit, end) for edit, cost, end in arcs[node] if prices[node] == cost + prices[end]]

    def reaches(node: int) -> bool:
        """Whether arcs that match their prices lead on to the goal."""
        if node not in arrives:
            arrives[node] = any(reaches(end) for _, end in tight(node))
        return arrives[node]

    found = []
    for state in range(4):
        node, edits = state, []
        while node != goal:
            last = node
            edit, node = min((edit, end) for edit, end in tight(node) if reaches(end))
            edits.append(edit)
        found.append(("".join(edits), last % 4))
    return tuple(prices[:4]), tuple(found)


def cheapest_edits(codes: str) -> str:
    """The edits, one letter each, that repair a conversation at the least cost; of several, the
    text that sorts first."""
    blocks = [(codes[i:i + BLOCK]) for i in range(0, len(codes), BLOCK)]
    steps = [block_paths("", None)]
    for block in reversed(blocks):
        costs = steps[-1][0]
        least = min(costs)
        steps.append(block_paths(block, tuple(c - least for c in costs)))
    edits, state = [], EMPTY
    for _, paths in reversed(steps):
        text, state = paths[state]
        edits.append(text)
    return "".join(edits)


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns twice, without texts and with them, by conversation and in order.

    The first copy tells each turn's fault, except that equal rows of one turn stand side by side
    and only the first of them is no duplicate. No window or set holds a conversation's texts: the
    few texts that occur in several turns are counted by hash and joined back.
    """
    keys = ["conv_id", "role", "digest"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    when = F.struct(F.col("turn").isNotNull(), "turn")
    again = (rows.groupBy(*keys).agg(F.min(when).alias("first"), F.max(when).alias("last")).where("first <> last")
             .select(*[F.col(k).alias(f"_{k}") for k in keys], "first"))
    body = F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    marked = rows.withColumn("fault", F.when(body == "", "blank").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    first = marked.drop("text").join(again, same[0] & same[1] & same[2], "left").select(
        "conv_id", F.lit(0).alias("part"), "turn", "role", "digest", F.lit(None).cast("string").alias("text"),
        F.when((F.col("fault").isNull() | (F.col("fault") != "blank")) & (when > F.col("first")), "duplicate")
        .otherwise(F.col("fault")).alias("fault"))
    second = rows.select("conv_id", F.lit(1).alias("part"), "turn", "role", "digest", "text",
                         F.lit(None).cast("string").alias("fault"))
    return (first.unionByName(second).repartition("conv_id")
            .sortWithinPartitions("conv_id", "part", "turn", "role", "digest"))


def repair(turns: DataFrame) -> DataFrame:
    """The turns of every conversation with the edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by
    turn, null first, equal ones by role and then by hash of their text (null counts as empty). Blank turns (no text but
    white space, null included) and repeats of an earlier role and text must go; turns that do
    not end with ".", "!" or "?" may stay at a cost. A null or unknown role has to change.

    Returns conv_id, place (from 0), turn, role, text, fault, edit (K keep, R change the role, D
    delete, I insert), new_role and new_text (null for deleted turns). Inserted turns have a null
    turn, role and text. Rows of a conversation come in order, in one partition. A task keeps one
    byte per turn of a conversation, and no texts beyond the rows it is reading.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, codes, faults, before = object(), None, None, None
        edits = state = place = at = None
        for batch in batches:
            out = []

            def ending() -> None:
                nonlocal at, place, state
                while at < len(edits) and edits[at] == INSERT:
                    state = FOLLOWING[state]
                    out.append((conv, place, None, None, None, None, INSERT, SPOKEN[state], ""))
                    at, place = at + 1, place + 1

            for row in batch.to_pylist():
                if row["part"] == 0:
                    if codes is None or row["conv_id"] != conv:
                        conv, codes, faults, before, edits = row["conv_id"], [], bytearray(), None, None
                    key = row["turn"], row["role"], row["digest"]
                    fault = "duplicate" if key == before and row["fault"] != "blank" else row["fault"]
                    before = key
                    codes.append(turn_code(row["role"], fault))
                    faults.append(FAULTS.index(fault) if fault else len(FAULTS))
                    continue
                if edits is None:
                    edits, state, place, at = cheapest_edits("".join(codes)), EMPTY, 0, 0
                    turn_faults, codes = iter(faults), []
                    ending()
                edit, fault = edits[at], (*FAULTS, None)[next(turn_faults)]
                role, text = row["role"], row["text"]
                if edit == DELETE:
                    new_role = new_text = None
                else:
                    state = SYSTEM if edit == KEEP and role[:1] == "s" else FOLLOWING[state]
                    new_role, new_text = role if edit == KEEP else SPOKEN[state], text
                out.append((conv, place, row["turn"], role, text, fault, edit, new_role, new_text))
                at, place = at + 1, place + 1
                ending()
            columns = list(zip(*out, strict=True)) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [batch.schema.field("conv_id").type, *types], strict=True)],
                                             names=names)

    names = ["conv_id", "place", "turn", "role", "text", "fault", "edit", "new_role", "new_text"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 6]
    ship_package(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _ordered(turns).mapInArrow(run, f"conv_id {kind}, place long, turn long, role string, text string, fault string, "
                                           "edit string, new_role string, new_text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: what was wrong, what the repair costs, and a digest.

    Returns conv_id; gaps (turn numbers missing between the least and the greatest); blank,
    duplicate and truncated (turns by their first fault); illegal (neighbouring turns whose roles
    may not follow each other); cost; audit (the edits in order); and repaired_sha256, the digest
    of the repaired turns as ``role:text`` lines. It reads the rows of ``repair`` as they come.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def finished(kind: pa.DataType) -> pa.RecordBatch:
            gaps = now["high"] - now["low"] + 1 - now["turns"] if now["turns"] else 0
            values = [now["conv_id"], gaps, *(now[f] for f in FAULTS), now["illegal"], now["cost"], "".join(now["audit"]),
                      now["sha"].hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, [kind, *types], strict=True)], names=names)

        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for row in batch.to_pylist():
                if row["place"] == 0:
                    if now:
                        done.append(finished(kind))
                    now = dict.fromkeys([*FAULTS, "illegal", "cost", "turns"], 0) | {
                        "conv_id": row["conv_id"], "audit": [], "sha": hashlib.sha256(), "lines": 0, "before": None,
                        "low": None, "high": None}
                edit, fault = row["edit"], row["fault"]
                now["audit"].append(edit)
                now["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
                if edit != INSERT:
                    if fault:
                        now[fault] += 1
                    initial = (row["role"] or "")[:1]
                    if now["before"] is not None and now["before"] + initial not in ("su", "ua", "au"):
                        now["illegal"] += 1
                    now["before"] = initial
                    if row["turn"] is not None and row["turn"] != now["high"]:
                        now["low"] = row["turn"] if now["low"] is None else now["low"]
                        now["high"], now["turns"] = row["turn"], now["turns"] + 1
                if edit != DELETE:
                    line = f"{row['new_role']}:{row['new_text']}"
                    now["sha"].update((line if not now["lines"] else "\n" + line).encode())
                    now["lines"] += 1
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if now:
            yield finished(kind)

    names = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    types = [*[pa.int64()] * 6, pa.string(), pa.string()]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return repair(turns).mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{n} long" for n in names[1:7])
                                    + ", audit string, repaired_sha256 string")
