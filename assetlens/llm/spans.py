"""Spans of regular-expression matches as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
FOUND = "array<struct<start: int, stop: int, match: string, part: string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern``, leftmost and without overlap: code points ``start`` to ``stop``, the match and one of its groups.

    The texts between the matches and the matches themselves come from the same
    search, so their lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), 1, F.size(found))
    pieces = F.zip_with(gaps, F.arrays_zip(found.alias("match"), parts.alias("part")), lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        stop = start + F.length(piece["m"]["match"])
        row = F.struct(start.alias("start"), stop.alias("stop"), piece["m"]["match"].alias("match"), piece["m"]["part"].alias("part"))
        return F.struct(stop.alias("at"), F.concat(done["rows"], F.array(row)).alias("rows"))

    def move(done: Column, block: Column) -> Column:
        rows = F.transform(block["rows"], lambda r: F.struct(
            (done["at"] + r["start"]).alias("start"), (done["at"] + r["stop"]).alias("stop"), r["match"].alias("match"), r["part"].alias("part")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["rows"], F.array(rows)).alias("rows"))

    def placed(all_pieces: Column) -> Column:
        # Adding a row copies the list before it, so positions are added up in short blocks that are then moved as a whole.
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_pieces), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda i: F.aggregate(F.slice(all_pieces, i, BLOCK), _nothing(FOUND), add))
        return F.flatten(F.aggregate(blocks, _nothing(f"array<{FOUND}>"), move)["rows"])

    # As the variable of a function, the list of pieces is computed once for all blocks.
    return F.transform(F.array(pieces), placed)[0]


def _nothing(kind: str) -> Column:
    return F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("rows"))


def spans(text: Column, hint: Column, pattern: str, rank: int, keep: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Matches that ``keep`` accepts as ``start``, ``rank`` and ``stop``; texts without ``hint`` are not searched."""
    found = matches(text, pattern, group)
    if keep is not None:
        found = F.filter(found, keep)
    rows = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["stop"].alias("stop")))
    return F.when(hint, rows).otherwise(F.array().cast("array<struct<start: int, rank: int, stop: int>>"))


def joined(rows: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:stop`` of all spans, separated by commas, by start and then kind."""
    names = F.array(*map(F.lit, kinds))
    return F.concat_ws(",", F.transform(F.array_sort(rows), lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["stop"])))
