"""Removing passages that an earlier document already has, with longest-previous-factor arrays."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.tokens import mixed, slices, text_bytes
from civicflow.session import ship_package
from civicflow.sources.tables import read_table

#: Bytes of the shortest passage that is removed, and of the anchors inside it.
LENGTH, ANCHOR = 50, 20
#: Places in a passage where its anchor may start.
PLACES = LENGTH - ANCHOR + 1
#: An anchor's surroundings: every passage that holds it lies in these bytes. Two more bytes
#: say where the document begins and ends in them.
AROUND = 2 * LENGTH - ANCHOR
#: Texts of one block are worked on together.
LEAST_BLOCK, MOST_BLOCK = 8 << 20, 256 << 20
LAST = np.iinfo(np.int64).max


def _shifted(x: np.ndarray, by: int, fill: int) -> np.ndarray:
    return np.concatenate((x[by:], np.full(min(by, len(x)), fill, x.dtype)))


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all texts.

    Of the short strings inside a passage of LENGTH bytes the one with the smallest hash is
    an anchor. Equal passages thus have equal anchors at equal places, while only about one
    byte in 16 starts one.
    """
    places, hashes = [], []
    for a, b in slices(offsets, 1 << 18):
        start = offsets[a]
        x = data[start:offsets[b]].astype(np.uint64) + np.uint64(1)
        if len(x) < LENGTH:
            continue
        parts = {1: x}
        for size in (1, 2, 4, 8):
            x = x * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + _shifted(x, size, 0)
            parts[2 * size] = x
        x = mixed(x * np.uint64(0xC2B2AE3D27D4EB4F) + _shifted(parts[4], 16, 0))
        least = x
        for step in (1, 2, 4, 8, PLACES - 16):
            least = np.minimum(least, _shifted(least, step, 0))
        inside = np.zeros(len(x), bool)         # passages that end in their own text
        for text in range(a, b):
            inside[offsets[text] - start:max(offsets[text], offsets[text + 1] - LENGTH + 1) - start] = True
        most = np.where(inside, least, np.uint64(0))[::-1]
        for step in (1, 2, 4, 8, PLACES - 16):
            most = np.maximum(most, _shifted(most, step, 0))
        chosen = np.flatnonzero((most[::-1] == x) & (x > 0))
        places.append(chosen + start)
        hashes.append(mixed(x[chosen] + np.uint64(1)))     # anchors have small hashes; buckets need even ones
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


def nearest_smaller(values: np.ndarray, lcp: np.ndarray, least: int) -> np.ndarray:
    """For each suffix, in suffix order, the longest prefix that it shares with the nearest
    suffix before it whose value is smaller; 0 where that is shorter than ``least``.

    ``lcp[i]`` is what suffix i shares with suffix i - 1. All suffixes follow their links at
    once; a link passes over everything that is not smaller, so its length doubles.
    """
    link, reach = np.arange(len(values)) - 1, lcp.copy()
    open_ = np.flatnonzero(reach >= least)
    reach[reach < least] = 0
    while len(open_):
        open_ = open_[values[link[open_]] >= values[open_]]
        to = link[open_]
        reach[open_] = np.minimum(reach[open_], reach[to])
        link[open_] = link[to]
        open_ = open_[reach[open_] >= least]
    return np.where(reach >= least, reach, 0)


def previous_factors(suffixes: np.ndarray, values: np.ndarray, least: int) -> np.ndarray:
    """Longest-previous-factor array: how much of each suffix also starts a suffix with a
    smaller value. ``suffixes`` is an array of byte strings of equal length.

    The longest such match is one of two neighbours in suffix order: the nearest smaller
    value before or after. Matches shorter than ``least`` count as 0.
    """
    if not len(suffixes):
        return np.zeros(0, np.int64)
    order = np.argsort(suffixes, kind="stable")
    chars = suffixes[order].view(np.uint8).reshape(len(order), -1)
    differs = chars[1:] != chars[:-1]
    lcp = np.where(differs.any(axis=1), differs.argmax(axis=1), chars.shape[1])
    before = nearest_smaller(values[order], np.concatenate(([0], lcp)), least)
    after = nearest_smaller(values[order][::-1], np.concatenate(([0], lcp[::-1])), least)[::-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.maximum(before, after)
    return out


class Block:
    """The texts of one block in a fixed order, their anchors and the anchors' surroundings."""

    def __init__(self, table: pa.Table):
        text = table["text"].combine_chunks()
        text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
        data, offsets = text_bytes(text)
        ids = table["doc_id"].to_pylist()
        marks = [hashlib.blake2b(data[a:b].tobytes(), digest_size=8).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, marks[i]))
        self.ids = [ids[i] for i in order]
        self.data = np.concatenate([data[offsets[i]:offsets[i + 1]] for i in order]) if order else data
        self.offsets = np.concatenate(([0], np.cumsum(np.diff(offsets)[order]))).astype(np.int64)
        self.places, self.hashes = anchors(self.data, self.offsets)
        owner = np.searchsorted(self.offsets, self.places, "right") - 1
        self.owner = owner
        self.docs = np.array([LAST if i is None else i for i in self.ids], np.int64)[owner]
        self.unique, self.code = np.unique(self.hashes, return_inverse=True)

    def buckets(self, count: int) -> np.ndarray:
        """First index in ``unique`` of each bucket; buckets are ranges of the hash."""
        edges = [((i << 64) + count - 1) // count for i in range(count)]
        return np.append(np.searchsorted(self.unique, np.array(edges, np.uint64)), len(self.unique))

    def repeated_here(self) -> np.ndarray:
        """For each unique hash, whether two documents of this block have it."""
        low, high = np.full(len(self.unique), LAST), np.full(len(self.unique), np.iinfo(np.int64).min)
        np.minimum.at(low, self.code, self.docs)
        np.maximum.at(high, self.code, self.docs)
        return low < high

    def surroundings(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct surroundings of the ``shared`` hashes, in order of hash.

        Returns the indices of the anchors, which surroundings each has, and for each of
        them the bytes, the smallest document and the hash's index.
        """
        at = np.flatnonzero(shared[self.code])
        at = at[np.argsort(self.code[at], kind="stable")]
        if not len(at):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros((0, AROUND + 2), np.uint8), none, none
        left = self.places[at] - (LENGTH - ANCHOR)
        low = np.maximum(self.offsets[self.owner[at]] - left, 0)
        high = np.minimum(self.offsets[self.owner[at] + 1] - left, AROUND)
        padded = np.concatenate((np.zeros(LENGTH, np.uint8), self.data, np.zeros(LENGTH, np.uint8)))
        around = np.empty((len(at), AROUND + 2), np.uint8)
        around[:, :AROUND] = np.lib.stride_tricks.sliding_window_view(padded, AROUND)[left + LENGTH]
        column = np.arange(AROUND)
        around[:, :AROUND][(column < low[:, None]) | (column >= high[:, None])] = 0
        around[:, AROUND], around[:, AROUND + 1] = low, high
        _, first, which = np.unique(_strings(around), return_index=True, return_inverse=True)
        order = np.argsort(self.code[at[first]], kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        which, first = rank[which], first[order]
        docs = np.full(len(first), LAST)
        np.minimum.at(docs, which, self.docs[at])
        return at, which, around[first], docs, self.code[at[first]]


def _strings(rows: np.ndarray) -> np.ndarray:
    rows = np.ascontiguousarray(rows)
    return rows.view(f"S{rows.shape[1]}").ravel()


def _valid(around: np.ndarray) -> np.ndarray:
    """Which of the PLACES passages in each surroundings lie inside the document."""
    at = np.arange(PLACES)
    return (at >= around[:, AROUND:AROUND + 1]) & (at + LENGTH <= around[:, AROUND + 1:])


def earlier_passages(around: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each surroundings, one bit per passage in it that a smaller document has too.

    Equal surroundings are settled by their smallest document. Where different ones share
    an anchor, the suffixes that start at their passages get a previous-factor array.
    """
    valid = _valid(around)
    bits = np.uint32(1) << np.arange(PLACES, dtype=np.uint32)
    _, which = np.unique(_strings(around), return_inverse=True)
    least = np.full(which.max(initial=-1) + 1, LAST)
    np.minimum.at(least, which, docs)
    hit = valid & (least[which] < docs)[:, None]
    order = np.lexsort((docs, which))
    first = order[np.concatenate(([True], np.diff(which[order]) > 0))] if len(order) else order
    anchor = _strings(around[first, LENGTH - ANCHOR:LENGTH])
    _, group, often = np.unique(anchor, return_inverse=True, return_counts=True)
    rest = first[often[group] > 1]
    rest = rest[np.argsort(group[often[group] > 1], kind="stable")]
    names = np.sort(group[often[group] > 1])
    start = 0
    while start < len(rest):                    # whole groups, about 10,000 surroundings at a time
        stop = int(np.searchsorted(names, names[min(start + 10_000, len(rest)) - 1], "right"))
        some = rest[start:stop]
        row, at = np.nonzero(valid[some])
        text = np.lib.stride_tricks.sliding_window_view(around[some, :AROUND], LENGTH, axis=1)
        factors = previous_factors(_strings(text[row, at]), docs[some][row], LENGTH)
        found = np.flatnonzero(factors >= LENGTH)
        hit[some[row[found]], at[found]] = True
        start = stop
    hit |= hit[first][which]        # what equal surroundings share, a still smaller document may have
    return (hit * bits).sum(axis=1, dtype=np.uint32)


_MESSAGE = "bucket int, block int, kind int, payload binary, docs binary"


def _message(rows: list[tuple]) -> pa.Table:
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["bucket", "block", "kind", "payload", "docs"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that a smaller doc_id also has.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 (of the remaining bytes) and spans (``start:end``, comma-joined,
    in bytes). Strings are judged on the input. A null text is empty. Rows with one doc_id
    do not remove each other's text; a null doc_id comes after all others.

    Texts are dealt into blocks. A block first names its anchors to buckets, which answer
    which of them other blocks have. Only the surroundings of those are sent and compared,
    and each distinct one once per block, however many documents repeat it.
    """
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = min(max(25 * math.sqrt(total), LEAST_BLOCK), MOST_BLOCK)
    count = max(1, math.ceil(total / size))
    rows = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("block"))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        block = Block(table)
        low, edge = block.unique.astype(np.uint32), block.buckets(count)
        return _message([(i, key[0].as_py(), 0, low[edge[i]:edge[i + 1]].tobytes(), None)
                         for i in range(count) if edge[i] < edge[i + 1]])

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, np.uint32) for x in table["payload"].to_pylist()]
        every = np.sort(np.concatenate([np.unique(x) for x in asked]))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        twice = np.append(twice, np.uint32(0)) if len(twice) else every[:0]
        found = [twice[np.searchsorted(twice[:-1], x)] == x if len(twice) else np.zeros(len(x), bool) for x in asked]
        return _message([(key[0].as_py(), block, 0, np.packbits(x).tobytes(), None)
                         for block, x in zip(table["block"].to_pylist(), found, strict=True) if x.any()])

    def shared(block: Block, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        edge, out = block.buckets(count), block.repeated_here()
        for row in answers:
            if row["kind"] == 0:
                a, b = edge[row["bucket"]], edge[row["bucket"] + 1]
                out[a:b] |= np.unpackbits(np.frombuffer(row["payload"], np.uint8), count=b - a).astype(bool)
        return edge, out

    def send(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _message([])
        block = Block(table)
        edge, known = shared(block, answers.to_pylist())
        _, _, around, least, code = block.surroundings(known)
        cut = np.searchsorted(code, edge)
        return _message([(i, key[0].as_py(), 1, around[cut[i]:cut[i + 1]].tobytes(), least[cut[i]:cut[i + 1]].tobytes())
                         for i in range(count) if cut[i] < cut[i + 1]])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint8).reshape(-1, AROUND + 2) for x in table["payload"].to_pylist()]
        least = np.concatenate([np.frombuffer(x, np.int64) for x in table["docs"].to_pylist()])
        masks = np.split(earlier_passages(np.concatenate(parts), least), np.cumsum([len(p) for p in parts])[:-1])
        return _message([(key[0].as_py(), block, 1, mask.tobytes(), None)
                         for block, mask in zip(table["block"].to_pylist(), masks, strict=True) if mask.any()])

    def cut_out(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        out = {"doc_id": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "spans": []}
        if table.num_rows:
            block, replies = Block(table), answers.to_pylist()
            edge, known = shared(block, replies)
            at, which, around, least, code = block.surroundings(known)
            masks, cut = np.zeros(len(code), np.uint32), np.searchsorted(code, edge)
            for row in replies:
                if row["kind"] == 1:
                    masks[cut[row["bucket"]]:cut[row["bucket"] + 1]] = np.frombuffer(row["payload"], np.uint32)
            bits = (masks[:, None] >> np.arange(PLACES, dtype=np.uint32) & 1).astype(bool)
            hit = np.where((block.docs[at] > least[which])[:, None], _valid(around)[which], bits[which])
            anchor, place = np.nonzero(hit)
            begins = np.zeros(len(block.data) + LENGTH, np.int32)
            begins[block.places[at[anchor]] - (LENGTH - ANCHOR) + place + LENGTH - 1] = 1
            upto = np.concatenate(([0], np.cumsum(begins, dtype=np.int32)))
            removed = upto[LENGTH:] > upto[:-LENGTH]
            for i, name in enumerate(block.ids):
                text, gone = block.data[block.offsets[i]:block.offsets[i + 1]], removed[block.offsets[i]:block.offsets[i + 1]]
                turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                kept = text[~gone] if len(turns) else text
                for column, value in zip(out.values(), (
                        name, len(text), len(text) - len(kept), len(turns) // 2, hashlib.sha256(kept.tobytes()).hexdigest(),
                        ",".join(f"{a}:{b}" for a, b in turns.reshape(-1, 2))), strict=True):
                    column.append(value)
        types = [table.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(out.values(), types, strict=True)], names=list(out))

    texts = rows.groupBy("block")
    known = texts.applyInArrow(ask, _MESSAGE).groupBy("bucket").applyInArrow(answer, _MESSAGE)
    sent = texts.cogroup(known.groupBy("block")).applyInArrow(send, _MESSAGE)
    replies = known.unionByName(sent.groupBy("bucket").applyInArrow(compare, _MESSAGE))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.cogroup(replies.groupBy("block")).applyInArrow(
        cut_out, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans string")


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    return remove_repeats(read_table(spark, folder, "documents"))
