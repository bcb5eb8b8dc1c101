"""Vectorised word and n-gram hashing over Arrow string columns.

Texts are handled as one UTF-8 byte buffer per slice of rows, so the cost per
byte is a few numpy passes and no Python object is made per word. Slices hold
about ``SLICE_BYTES`` of text (a longer text forms its own slice), which bounds
the memory of a task whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of MurmurHash3: spreads every input bit over the output."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x ^= x >> _U(33)
    x *= _U(0xC4CEB9FE1A85EC53)
    x ^= x >> _U(33)
    return x


_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(0xD6E8FEB86659FD93))

# Lower-casing of A-Z, and which bytes belong to words (after lower-casing).
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


@cache
def _stored_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(2 * SLICE_BYTES + 1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=_U)
        steps[:1] = 1
        out.append(np.multiply.accumulate(steps))
    return tuple(out)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64; only as many as usual slices need are kept."""
    up, down = _stored_powers() if n <= 2 * SLICE_BYTES + 1 else _powers(n)
    return up[:n], down[:n]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string column holding about ``limit`` bytes each; nulls become empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.append(0, np.cumsum(size))
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield column.slice(start, stop - start).cast(pa.large_string()).fill_null("")
        start = stop


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a slice, and each row's first byte plus the end of the last row."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


@dataclass
class Words:
    """The words of a slice of texts, in order: byte spans, owning row and 64-bit hash."""

    raw: np.ndarray
    rows: int
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each row's first word, plus the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, i: int) -> str:
        """The word with index ``i`` as written in ``raw``."""
        return self.raw[self.start[i]:self.end[i]].tobytes().decode("utf-8", "replace")


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal wherever the bytes are equal; spans are ordered by ``start``.

    Bytes are read in blocks, so that the memory used does not grow with the length of a text.
    """
    out, i = np.empty(len(start), dtype=_U), 0
    while i < len(start):
        first = start[i]
        stop = int(np.searchsorted(start, first + SLICE_BYTES, side="right"))
        a, b = start[i:stop] - first, end[i:stop] - first
        block = raw[first:first + b.max()]
        up, down = powers(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=_U)
        np.cumsum(_BYTE_VALUES[block] * up[:-1], out=sums[1:])
        out[i:stop] = mix((sums[b] - sums[a]) * down[a])
        i = stop
    return out


def word_spans(raw: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of ``members`` bytes within a row, and the index of each row's first run plus their number."""
    inside = members[raw]
    n = len(raw)
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins, ends = inside.copy(), inside
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    last = inside[edges - 1]
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = last
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def words(column: pa.Array, members: np.ndarray, lower: bool = True) -> Words:
    """Split the texts of one slice into maximal runs of ``members`` bytes; A-Z are lower-cased first if ``lower``."""
    raw, offsets = buffer_of(column)
    if lower:
        raw = LOWER[raw]
    start, end, first = word_spans(raw, offsets, members)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(raw, len(column), start, end, row, span_hashes(raw, start, end), first)


def ngrams(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``n`` words that lies within one row."""
    total = len(w.hash) - n + 1
    if total <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    value = np.full(total, n, dtype=_U)
    for i in range(n):
        value *= _U(_BASE)
        value += w.hash[i:i + total]
    at = np.flatnonzero(w.row[:total] == w.row[n - 1:n - 1 + total])
    return at, mix(value[at])


def shingles(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``n`` words; a row with fewer words gives its whole word sequence."""
    at, value = ngrams(w, n)
    rows, values = [w.row[at]], [value]
    counts = w.counts
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        if len(short):
            total = np.full(len(short), size, dtype=_U)
            for i in range(size):
                total = total * _U(_BASE) + w.hash[w.first[short] + i]
            rows.append(short)
            values.append(mix(total))
    return np.concatenate(rows), np.concatenate(values)


def distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs, ordered by row and then value."""
    order = np.argsort(value)
    order = order[np.argsort(row[order], kind="stable")]
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def lists(row: np.ndarray, rows: int, values: pa.Array) -> pa.Array:
    """A list per row from values ordered by row."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
