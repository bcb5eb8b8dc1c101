"""Removal of passages of lines that repeat across documents.

Texts are cut into chunks of a few lines at places that their content chooses: a rolling
hash over line hashes marks a boundary where it is smallest within ``WINDOW`` words. So a
passage has the same chunks wherever it stands, and one of over 50 words holds at least
one whole chunk. Chunks that occur more than once show where repeated passages are.

From every line there, and from those up to ``REACH`` words around, the shortest runs of
lines of at least ``MIN_WORDS`` words are followed in both directions. Each line of a
repeated passage lies in a run wholly inside the passage, so the passage goes from its first
line to its last, whatever stands around it. Runs are compared byte by byte, and all but
the first copy of each are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.llm.storage import membership_filter, passes, passing, stored
from assetlens.llm.text import NOT_SPACE, buffer_of, lists, mix, slices, span_hashes, word_spans

WINDOW = 12  # words within which a boundary is chosen; a line as long as this is a chunk of its own
REACH = 2 * WINDOW
MIN_WORDS = 12  # of a run of lines that may be removed

PLACE = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
RUNS = T.ArrayType(T.StructType([*SPANS.elementType.fields, T.StructField("run", T.BinaryType())]))


class Lines:
    """The lines of a slice of texts that have words: bytes, owning row and words before each."""

    def __init__(self, column: pa.Array):
        self.raw, self.bounds = buffer_of(column)
        start = np.union1d(self.bounds[:-1], np.flatnonzero(self.raw == 10) + 1)
        start = start[start < len(self.raw)]
        end = np.append(start[1:], len(self.raw))[:len(start)]
        words = np.searchsorted(word_spans(self.raw, self.bounds, NOT_SPACE)[0], np.append(start, len(self.raw)))
        filled = words[1:] > words[:-1]
        self.start, self.end = start[filled], end[filled]
        self.total = np.append(words[:-1][filled], words[-1:])
        self.row = np.searchsorted(self.bounds, self.start, side="right") - 1

    def __len__(self) -> int:
        return len(self.start)

    def text_end(self, line: np.ndarray) -> np.ndarray:
        """Where lines end without their line breaks, so that a passage at the end of a text matches too."""
        return self.end[line] - (self.raw[self.end[line] - 1] == 10)

    def chunks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last line and hash of each chunk."""
        n = len(self)
        value = span_hashes(self.raw, self.start, self.text_end(np.arange(n)))
        rolling = mix(value * np.uint64(3) + np.append(value[1:], value[:1]))
        best, at = rolling.copy(), np.arange(n)  # smallest rolling hash among the lines that start within the window
        for step in range(1, min(WINDOW, n)):
            near = np.flatnonzero((self.total[step:n] < self.total[:n - step] + WINDOW) & (self.row[step:] == self.row[:n - step]))
            near = near[rolling[near + step] < best[near]]
            best[near], at[near] = rolling[near + step], near + step
        cut = np.zeros(n + 1, bool)
        cut[at] = True
        long = np.flatnonzero(np.diff(self.total) >= WINDOW)
        cut[long] = cut[long + 1] = True
        cut[1:n] |= self.row[1:] != self.row[:-1]
        cut[[0, n]] = True
        edges = np.flatnonzero(cut)
        first, last = edges[:-1], edges[1:] - 1
        return first, last, span_hashes(self.raw, self.start[first], self.text_end(last))

    def around(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Whether each line lies in one of the given chunks or within reach of it."""
        cover = np.zeros(len(self) + 1, np.int64)
        np.add.at(cover, np.searchsorted(self.total[:-1], self.total[first] - REACH), 1)
        np.add.at(cover, np.searchsorted(self.total[:-1], self.total[last + 1] + REACH), -1)
        return np.cumsum(cover[:-1]) > 0

    def runs(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last line of the shortest runs of at least ``MIN_WORDS`` words that start or end with one of ``lines``."""
        last = np.searchsorted(self.total, self.total[lines] + MIN_WORDS) - 1
        first = np.searchsorted(self.total, self.total[lines + 1] - MIN_WORDS, side="right") - 1
        row = self.row[lines]
        down, up = last < np.searchsorted(self.row, row, side="right"), first >= np.searchsorted(self.row, row)
        return np.divmod(np.unique(np.concatenate([lines[down] * len(self) + last[down], first[up] * len(self) + lines[up]])), max(1, len(self)))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _chunk_hashes(text: pa.Array) -> pa.Array:
    out = []
    for part in slices(text):
        lines = Lines(part)
        first, _, value = lines.chunks() if len(lines) else (np.zeros(0, np.int64),) * 3
        out.append(lists(lines.row[first], len(part), pa.array(value.view(np.int64))))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def _runs_near(cells: np.ndarray):
    """A function from texts to the runs of lines around the chunks whose hashes pass ``cells``."""

    @F.arrow_udf(RUNS)
    def near(text: pa.Array) -> pa.Array:
        out = []
        for part in slices(text):
            lines = Lines(part)
            first = last = np.zeros(0, np.int64)
            if len(lines):
                a, b, value = lines.chunks()
                repeated = passes(cells, value)
                first, last = lines.runs(np.flatnonzero(lines.around(a[repeated], b[repeated])))
            row, start, stop = lines.row[first], lines.start[first], lines.end[last]
            data = [lines.raw[i:j].tobytes() for i, j in zip(start.tolist(), lines.text_end(last).tolist())]
            values = pa.StructArray.from_arrays([pa.array(start - lines.bounds[row], pa.int64()), pa.array(stop - lines.bounds[row], pa.int64()),
                                                 pa.array(data, pa.binary())], ["start", "stop", "run"])
            out.append(lists(row, len(part), values))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.struct([*PLACE, ("run", pa.binary())])))

    return near


@F.arrow_udf(SPANS)
def _merged(spans: pa.Array) -> pa.Array:
    """The spans of each row in order, those that overlap or touch as one."""
    out = []
    for row in spans:
        done = []
        for span in sorted(row.as_py(), key=lambda s: s["start"]):
            if done and span["start"] <= done[-1]["stop"]:
                done[-1]["stop"] = max(done[-1]["stop"], span["stop"])
            else:
                done.append(span)
        out.append(done)
    return pa.array(out, pa.list_(PLACE))


@F.arrow_udf(T.StringType())
def _cut(text: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for value, spans in zip(text, removed):
        if value.is_valid and spans.is_valid:
            data, parts, at = value.as_py().encode(), [], 0
            for span in spans.as_py():
                parts.append(data[at:span["start"]])
                at = span["stop"]
            out.append(b"".join([*parts, data[at:]]).decode())
        else:
            out.append(value.as_py())
    return pa.array(out, pa.string())


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the spans cut out as ``removed`` (bytes of the old text).

    Of equal runs of lines the one with the smallest (``doc_id``, text hash, position) stays, and so do copies that overlap it.
    Null and empty texts stay as they are, with ``removed`` null like any text that loses nothing. Rows equal in ``doc_id`` and
    ``text`` count as one document and keep the same text. A column of ``docs`` named ``removed`` is replaced.
    """
    keyed = docs.drop("removed").withColumn("_text_hash", F.xxhash64("text"))
    owner = ["doc_id", "_text_hash"]
    chunks = docs.select(F.explode(_chunk_hashes("text")).alias("hash"))
    cells = membership_filter(chunks.groupBy("hash").count().where("count > 1"), "hash")
    found = stored(keyed.select(*owner, F.explode(_runs_near(cells)("text")).alias("r")).select(*owner, "r.*"), "repeated_lines")
    first = found.groupBy("run").agg(F.min(F.struct(*owner, "start", "stop")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    beside = F.struct(*owner).eqNullSafe(F.struct("first.doc_id", "first._text_hash")) & (F.col("start") < F.col("first.stop"))
    later = found.join(first, "run").where(~beside)
    spans = stored(later.groupBy(*owner).agg(_merged(F.collect_set(F.struct("start", "stop"))).alias("removed")), "removed_spans")

    # Only texts that may lose something are sent to the join with the spans; the others stay where they are.
    loses = passing(membership_filter(spans.select(F.xxhash64(*owner).alias("key")), "key"))
    flagged = keyed.withColumn("_loses", loses(F.xxhash64(*owner)))
    columns = [c for c in docs.columns if c != "removed"]
    spans = spans.withColumnsRenamed({"doc_id": "_id", "_text_hash": "_hash"}).hint("merge")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    changed = flagged.where("_loses").join(spans, same, "left").select(*columns, "removed")
    changed = changed.withColumn("text", _cut.asNondeterministic()("text", "removed"))  # so that a later filter does not repeat it
    return flagged.where("not _loses").select(*columns, F.lit(None).cast(SPANS).alias("removed")).union(changed)
