"""Counts that describe the form of a text: words, symbols, repeated lines and repeated word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.llm.text import NOT_SPACE, buffer_of, mix, ngrams, slices, span_hashes, words

WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")
MEASURES_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])


def _cells(chars: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[[ord(c) for c in chars]] = True
    return out


SYMBOLS = _cells("#*$%&|<>")
MARKS = _cells("!?;:=_/\\@^~{}[]")
UPPER = np.zeros(256, dtype=bool)
UPPER[65:91] = True
FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a code point


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def _repeats(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (row, value) pair: whether it occurs again, and whether it occurred before."""
    value = mix(value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(value, kind="stable")
    same = value[order][1:] == value[order][:-1]
    before, again = np.zeros(len(row), bool), np.zeros(len(row), bool)
    before[order[1:]] = same  # the sort is stable, so the first occurrence comes first
    again[order[:-1]] = same
    return again, before


def measure(column: pa.Array) -> list[np.ndarray]:
    """The counts of ``COUNTS`` for one slice of texts."""
    raw, bounds = buffer_of(column)
    w = words(column, NOT_SPACE, lower=False)
    start = np.union1d(bounds[:-1], np.flatnonzero(raw == 10) + 1)
    start = start[start < len(raw)]
    end = np.append(start[1:], len(raw))
    end = end - (raw[end - 1] == 10) if len(end) else end
    filled = np.flatnonzero(_per_row(NOT_SPACE[raw], np.append(start, len(raw))) > 0) if len(start) else start
    start, end = start[filled], end[filled]
    line_row = np.searchsorted(bounds, start, side="right") - 1
    _, dup_line = _repeats(line_row, span_hashes(raw, start, end))
    at, value = ngrams(w, WINDOW)
    again, before = _repeats(w.row[at], value)
    cover = np.zeros(len(w.hash) + 1, np.int64)
    repeated = at[again | before]
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW, -1)
    rows = len(column)
    return [w.counts, _per_row(FIRST_BYTE[raw] & NOT_SPACE[raw], bounds), _per_row(SYMBOLS[raw], bounds),
            np.bincount(line_row[dup_line], minlength=rows), _per_row(np.cumsum(cover[:-1]) > 0, w.first),
            np.bincount(line_row, minlength=rows), _per_row(UPPER[raw], bounds), _per_row(MARKS[raw], bounds)]


def measure_texts(text: pa.Array) -> pa.Array:
    """A struct of the counts in ``COUNTS`` for each whole text; null counts as empty."""
    parts = [measure(part) for part in slices(text)]
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


measures = F.arrow_udf(measure_texts, MEASURES_TYPE)
# For rows that are filtered by the result: the planner then does not compute it once for the filter and once more.
measures_once = F.arrow_udf(measure_texts, MEASURES_TYPE).asNondeterministic()
