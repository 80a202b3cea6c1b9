"""Secret scanning of whole texts, also below layers of encoding."""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civicflow.session import ship_package
from civicflow.sources.tables import read_table

#: Kinds of secrets in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")
#: Matches are taken from left to right; short ones are dropped afterwards. A run of hex digits
#: or of an access key's letters is one match, so the length can stand in the pattern there.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
VALUE_LENGTH = 8

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
LINE_LENGTH = 16

#: A decoded run is searched in windows of this many bytes, so that one that inflates to many times
#: its size cannot end a task. Windows overlap, and a secret across their border is found whole.
WINDOW_BYTES, OVERLAP_BYTES = 32 << 20, 1 << 20
#: Compressed bytes that are unpacked at a time.
PIECE_BYTES = 512
BROKEN = (zlib.error, OSError, lzma.LZMAError, EOFError)


@dataclass(frozen=True)
class Layer:
    """A decoded text, and for each of its characters the span of the document it came from.

    ``starts`` is None where the text is the document itself; a text from one encoded run
    has a single pair for all of it.
    """
    text: str
    starts: list[int] | None = None
    ends: list[int] | None = None
    whole: tuple[int, int] | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.whole:
            return self.whole
        if self.starts is None:
            return start, end
        return self.starts[start], self.ends[end - 1]


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of every secret that stands in ``text`` as it is."""
    if ASSIGN_HINT.search(text):
        for m in ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= VALUE_LENGTH:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _replaced(layer: Layer, pattern: re.Pattern, decode: Callable[[re.Match], str | None]) -> Layer | None:
    """``layer`` with every match decoded, its characters mapped to the match's span."""
    parts, starts, ends, at, changed = [], [], [], 0, False

    def copy(upto: int) -> None:
        parts.append(layer.text[at:upto])
        if layer.starts is None:
            starts.extend(range(at, upto))
            ends.extend(range(at + 1, upto + 1))
        else:
            starts.extend(layer.starts[at:upto])
            ends.extend(layer.ends[at:upto])

    for m in pattern.finditer(layer.text):
        decoded = decode(m)
        if decoded is None:
            continue
        changed = True
        if layer.whole is None:
            copy(m.start())
            start, end = layer.span(m.start(), m.end())
            starts.extend([start] * len(decoded))
            ends.extend([end] * len(decoded))
        else:
            parts.append(layer.text[at:m.start()])
        parts.append(decoded)
        at = m.end()
    if not changed:
        return None
    if layer.whole is None:
        copy(len(layer.text))
        return Layer("".join(parts), starts, ends)
    return Layer("".join(parts) + layer.text[at:], whole=layer.whole)


def _percent(m: re.Match) -> str:
    return bytes.fromhex(m.group().replace("%", "")).decode(errors="replace")


def _escape(m: re.Match) -> str | None:
    code = int(m.group(4)) if m.group(4) else int(m.group(1) or m.group(2) or m.group(3), 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _tool(data: bytes):
    """What unpacks ``data``, None if it is not compressed."""
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 1 and not (data[0] * 256 + data[1]) % 31):
        return zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\x00" else None


def _members(head: bytes, pieces: Iterator[bytes]) -> Iterator[bytes]:
    """What the compressed files in ``head`` and ``pieces`` hold, one after the other.

    A damaged file ends the search, but what came before the damage counts: the piece with
    the damage is taken again byte by byte.
    """
    while tool := _tool(head):
        piece: bytes | None = head
        while piece is not None:
            before = tool.copy() if hasattr(tool, "copy") else None
            try:
                yield tool.decompress(piece)
            except BROKEN:
                try:
                    for i in range(len(piece) if before else 0):
                        yield before.decompress(piece[i:i + 1])
                except BROKEN:
                    pass
                return
            if tool.eof:
                break
            piece = next(pieces, None)
        head = tool.unused_data if tool.eof else b""
        while len(head) < 6 and (piece := next(pieces, None)) is not None:
            head += piece


def _inflated(pieces: Iterator[bytes], seen: frozenset[bytes] = frozenset()) -> Iterator[bytes]:
    """``pieces`` without their compression, however often it was applied. Data that unpacks to
    its own beginning is left alone after one round."""
    head = b""
    while len(head) < PIECE_BYTES and (piece := next(pieces, None)) is not None:
        head += piece
    if _tool(head) and head not in seen:
        yield from _inflated(_members(head, pieces), seen | {head})
    else:
        yield head
        yield from pieces


def _windows(data: bytes) -> Iterator[str]:
    """The text in ``data``, unpacked, in overlapping windows. Bytes that are no UTF-8 are
    replaced, so that they hide nothing around them."""
    held, size = [], 0
    for piece in _inflated(data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)):
        held.append(piece)
        size += len(piece)
        if size >= WINDOW_BYTES:
            window = b"".join(held)
            yield window.decode(errors="replace")
            held, size = [window[-OVERLAP_BYTES:]], OVERLAP_BYTES
    yield b"".join(held).decode(errors="replace")


def _runs(text: str) -> Iterator[tuple[int, int]]:
    """Where base64 may stand in ``text``. Of a run over several lines, also each block of
    equally long lines with the shorter one that ends it, and each line: other words may
    stand right before or after the encoded ones."""
    for m in BASE64.finditer(text):
        if "\n" not in m.group():
            yield m.span()
            continue
        lines = [line.span() for line in BASE64_LINE.finditer(text, *m.span())]
        width = [end - start for start, end in lines]
        spans, first = {m.span(), *(x for x, n in zip(lines, width, strict=True) if n >= LINE_LENGTH)}, 0
        while first < len(lines):
            last = first
            while last + 1 < len(lines) and width[last + 1] == width[first]:
                last += 1
            ending = last + 1 < len(lines) and width[last + 1] < width[first]
            if width[first] >= LINE_LENGTH:
                spans.add((lines[first][0], lines[last + ending][1]))
            first = last + 1
        yield from sorted(spans)


def _unpacked(run: str, whole: tuple[int, int]) -> Iterator[Layer]:
    """The texts that a base64 run holds. Words of a language are valid base64 too; what they
    decode to holds no secrets and nothing encoded."""
    body = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:                  # the start of a group that was cut, or of another word
        body = body[:-1]
    for text in _windows(base64.b64decode(body + "=" * (-len(body) % 4))):
        if text:
            yield Layer(text, whole=whole)


def _narrowest(found: dict[tuple[str, int, int], set[str]]) -> set[tuple[str, int, int]]:
    """``found`` without spans whose secrets all stand in narrower spans inside them too."""
    places = defaultdict(list)
    for kind, start, end in sorted(found):
        for secret in found[kind, start, end]:
            places[kind, secret].append((start, end))

    def again(kind: str, start: int, end: int, secret: str) -> bool:
        others = places[kind, secret]
        for i in range(bisect_left(others, (start, 0)), len(others)):
            if others[i][0] >= end:
                break
            if others[i][1] <= end and others[i] != (start, end):
                return True
        return False

    return {hit for hit, secrets in found.items() if not all(again(*hit, secret) for secret in secrets)}


def scan(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Secrets of ``text`` itself, and secrets of all layers.

    A worklist starts with the text. Each layer is searched, then unwrapped in every way
    that applies: percent signs, character escapes, base64 runs with or without compression
    below. What comes out joins the list until nothing new appears. A layer seen before,
    with the same text from the same place, is not taken up again, so cycles end. Spans of
    inner layers are those of the encoded characters in the document. Base64 over several
    lines is read as a whole and by lines; a secret found both ways has the narrower span.
    The list holds layers still to be unpacked, so only one window of each depth is in memory.
    """
    base = list(matches(text))
    found, encoded, seen, work = set(base), defaultdict(set), set(), [iter([Layer(text)])]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if layer.text is not text:
            mark = (hashlib.sha256(layer.text.encode("utf-8", "replace")).digest(), layer.whole)
            if mark in seen:
                continue
            seen.add(mark)
            for kind, start, end in matches(layer.text):
                hit = (kind, *layer.span(start, end))
                if layer.whole:
                    encoded[hit].add(layer.text[start:end])
                else:
                    found.add(hit)
        if "%" in layer.text and (inner := _replaced(layer, PERCENT, _percent)):
            work.append(iter([inner]))
        if ("\\" in layer.text or "&#" in layer.text) and (inner := _replaced(layer, ESCAPE, _escape)):
            work.append(iter([inner]))
        work.extend(_unpacked(layer.text[start:end], layer.span(start, end)) for start, end in _runs(layer.text))
    found |= _narrowest(encoded)
    order = lambda hit: (hit[1], KINDS.index(hit[0]), hit[2])
    return sorted(base, key=order), sorted(found, key=order)


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document's whole text; null and empty texts have none.

    Returns doc_id, the number of secrets of each kind in the text itself (n_assign,
    n_access, n_hex), base_sha256 over their spans, spans (all layers, as
    ``kind:start:end`` in code points, the end exclusive) and n_decoded (spans that only
    decoding shows).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                base, every = scan(text.as_py() or "")
                kinds = [kind for kind, _, _ in base]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(),
                             _joined(every), len(every) - len(base)))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_decoded"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
             "base_sha256 string, spans string, n_decoded long")


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, plain or encoded, with their places."""
    return scan_secrets(read_table(spark, folder, "documents"))
