"""Words and hashes of many texts at once, on the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[:128] = [chr(c).isdigit() or chr(c).isalpha() for c in range(128)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of ``column``, end to end, and where each starts; the last
    number is the end. Nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return every[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` bytes each; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with its bits spread evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters and digits, A-Z folded to a-z, none across two texts.

    Returns the folded bytes, the start and end of every word, and for each text the
    number of words before it (with the total at the end).
    """
    folded = _FOLD[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[folded]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return folded, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial of its bytes, from one running sum."""
    up, down = _powers(1 << max(20, int(len(folded)).bit_length()))
    total = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * up[:len(folded)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def shingles(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words in each text, and where each text's begin.

    A text with fewer words, but not none, has one shorter run.
    """
    counts = np.diff(first)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(sizes)))
    begin = np.repeat(first[:-1] - at[:-1], sizes) + np.arange(at[-1])
    padded = np.concatenate((hashes, np.zeros(length, np.uint64)))
    out = np.zeros(at[-1], np.uint64)
    left = np.repeat(np.minimum(counts, length), sizes)
    for i in range(length):
        out = out * np.uint64(_FACTOR) + np.where(left > i, padded[begin + i], np.uint64(0))
    return mixed(out), at
