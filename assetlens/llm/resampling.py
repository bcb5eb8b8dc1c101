"""Sampling of documents by how much they resemble a target collection.

Texts are described by hashed word n-grams. A document's weight says how much more
common its n-grams are in the target than among all documents, and documents are
drawn without replacement by weight, with noise that is fixed for each document.

An n-gram's hash is its CRC-32. Texts are brought to words with single spaces between
them and scanned once, with the CRC of everything read so far stored at every byte. CRCs
are linear over GF(2): the prefix before an n-gram, shifted by the n-gram's length and
taken out of the prefix that ends with it, leaves the CRC of the n-gram alone. So no
n-gram is built or read again, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.llm.storage import stored
from assetlens.llm.text import ALPHANUMERIC, LOWER, buffer_of, slices, word_spans

BUCKETS = 10_000
LONGEST = 2  # words of an n-gram
MIN_WORDS = 20
PER_CENT = 25
SEED = 7
LANE = 256  # bytes that are read one after the other; the lanes of a slice are read side by side

_ONES = np.uint32(0xFFFFFFFF)  # a standard CRC-32 starts from it and is inverted by it at the end
_BYTE = np.uint32(255)


def _after_zero_byte(crc: np.ndarray) -> np.ndarray:
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ np.where(crc & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return crc


def _looked_up(tables: np.ndarray, crc: np.ndarray, *rows: np.ndarray) -> np.ndarray:
    """Each CRC as its four bytes are mapped by ``tables[..., byte, value]``."""
    out = tables[(*rows, 0, crc & _BYTE)]
    for byte in range(1, 4):
        out ^= tables[(*rows, byte, (crc >> np.uint32(8 * byte)) & _BYTE)]
    return out


class Crcs:
    """CRC registers, starting from 0, of all prefixes of a byte sequence, and of any part of it."""

    def __init__(self) -> None:
        values = np.arange(256, dtype=np.uint32)
        table = np.stack([values << np.uint32(8 * byte) for byte in range(4)])
        self.shifts = np.empty((LANE + 1, 4, 256), np.uint32)  # a register after 0, 1, 2, ... bytes of zeros
        for length in range(LANE + 1):
            self.shifts[length] = table
            table = _after_zero_byte(table)
        self.lanes = [self.shifts[LANE]]  # after 1, 2, 4, ... lanes of zeros

    def over_lanes(self, power: int) -> np.ndarray:
        """The table that shifts by ``2 ** power`` lanes."""
        while len(self.lanes) <= power:
            self.lanes.append(_looked_up(self.lanes[-1], self.lanes[-1]))
        return self.lanes[power]

    def shifted(self, crc: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Each register after ``length`` more bytes of zeros."""
        out = _looked_up(self.shifts, crc, length % LANE)
        lanes, power = length // LANE, 0
        while lanes.any():
            odd = np.flatnonzero(lanes & 1)
            out[odd] = _looked_up(self.over_lanes(power), out[odd])
            lanes, power = lanes >> 1, power + 1
        return out

    def prefixes(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The registers of the prefixes that end before the places ``ends``, from one scan of ``data``."""
        count = len(data) // LANE + 1
        lanes = np.zeros(count * LANE, np.uint8)
        lanes[:len(data)] = data
        running = np.zeros((LANE + 1, count), np.uint32)
        step = self.shifts[1, 0]
        for i, column in enumerate(np.ascontiguousarray(lanes.reshape(count, LANE).T)):
            running[i + 1] = step[(running[i] ^ column) & _BYTE] ^ (running[i] >> np.uint32(8))
        before, power = running[LANE].copy(), 0  # becomes the register after each lane and all before it
        while 1 << power < count:
            before[1 << power:] ^= _looked_up(self.over_lanes(power), before[:-(1 << power)])
            power += 1
        lane, place = np.divmod(ends, LANE)
        return running[place, lane] ^ _looked_up(self.shifts, np.append(np.uint32(0), before)[lane], place)


def ngram_crcs(column: pa.Array, crcs: Crcs, longest: int = LONGEST) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text of a slice, and row and CRC-32 of every run of 1, 2, ... ``longest`` words joined by one space."""
    raw, offsets = buffer_of(column)
    raw = LOWER[raw]
    start, end, first = word_spans(raw, offsets, ALPHANUMERIC)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    stop = np.cumsum(end - start + 1)  # each word is followed by one space
    spaced = np.full(stop[-1] if len(stop) else 0, 32, np.uint8)
    letters = np.ones(len(spaced), bool)
    letters[stop - 1] = False
    spaced[letters] = raw[ALPHANUMERIC[raw]]
    start, end = np.append(0, stop)[:-1], stop - 1
    before, after = np.split(crcs.prefixes(spaced, np.concatenate([start, end])), 2)
    found = []
    for size in range(1, longest + 1):
        at = np.flatnonzero(row[:len(row) - size + 1] == row[size - 1:])
        last = at + size - 1
        found.append((row[at], crcs.shifted(before[at] ^ _ONES, end[last] - start[at]) ^ after[last] ^ _ONES))
    return np.diff(first), found


def bucket_counts(texts: DataFrame, column: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crcs, total = Crcs(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for _, value in ngram_crcs(part, crcs)[1]:
                    total += np.bincount(value % np.uint32(BUCKETS), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select(column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target, with one added to each count."""
    ratio = (target + 1.0) * (source.sum() + float(BUCKETS)) / ((source + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weights(gains: np.ndarray):
    """A function from texts to their numbers of words and n-grams and their mean gain."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(text: pa.Array) -> pa.Array:
        crcs, out = Crcs(), []
        for part in slices(text):
            n_words, found = ngram_crcs(part, crcs)
            count, total = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
            for row, value in found:
                count += np.bincount(row, minlength=len(part))
                sums = np.append(0, np.cumsum(gains[value % np.uint32(BUCKETS)]))
                total += np.diff(sums[np.searchsorted(row, np.arange(len(part) + 1))])
            out.append([n_words, count, total // np.maximum(count, 1)])
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    return weigh


def with_ranks(rows: DataFrame, drawn: int) -> DataFrame:
    """Number the ``drawn`` eligible rows of highest ``score`` from 1; ties go to the smaller ``doc_id``.

    Rows are dealt out by ranges of the order, so no task holds them all: a row's
    rank is its place in its range plus the sizes of the ranges before.
    """
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_place", 33)  # the identifier holds the partition above 33 bits and the row below
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())  # one row per partition
    before = dict(zip([part for part, _ in sizes], accumulate([n for _, n in sizes], initial=0)))
    offsets = rows.sparkSession.createDataFrame(list(before.items()), "_part long, _before long")
    rank = F.col("_place").bitwiseAND((1 << 33) - 1) + F.col("_before") + 1
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("rank", F.when(F.col("eligible") & (rank <= drawn), rank)).drop("_part", "_place", "_before"))


def resample(docs: DataFrame, target: DataFrame, per_cent: int = PER_CENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``per_cent`` of the documents of at least ``min_words`` words by their likeness to ``target`` (``text``).

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs`` (``doc_id``,
    ``text``); ``rank`` is null for those not drawn. Null and empty texts have no n-grams and weight 0. Rows that
    repeat a ``doc_id`` are drawn each by itself with the same noise; a null ``doc_id`` counts as an empty one.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / F.lit(float(1 << 32)))))
    rows = docs.select("doc_id", weights(gains).asNondeterministic()("text").alias("w")).select("doc_id", "w.*")
    rows = stored(rows.withColumn("score", F.col("weight") + gumbel).withColumn("eligible", F.col("n_words") >= min_words), "document_weights")
    drawn = per_cent * rows.where("eligible").count() // 100
    return with_ranks(rows, drawn).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
