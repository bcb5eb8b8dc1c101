"""Finding benchmark passages in training documents by winnowing.

A window of ten words is the shortest passage that counts. Of every six
neighbouring 5-grams, which is what such a window holds, the one with the smallest
hash becomes a fingerprint; a passage shared by a document and an item therefore
gives both the same fingerprint. Matching fingerprints are extended word by word
in both directions, and runs of at least a window are hits. An item shorter than
a window has to occur as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.llm.storage import membership_filter, passes, stored
from assetlens.llm.text import ALPHANUMERIC, Words, ngrams, slices, words

WINDOW = 10
GRAM = 5

PRINT_TYPE = T.ArrayType(T.StructType([
    T.StructField("hash", T.LongType()), T.StructField("size", T.IntegerType()), T.StructField("at", T.IntegerType()),
    T.StructField("gram", T.StringType()), T.StructField("before", T.ArrayType(T.StringType())),
    T.StructField("after", T.ArrayType(T.StringType())),
]))


def winnow(w: Words, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the ``gram``-grams kept: the least of each window, the last one among equals."""
    at, value = ngrams(w, gram)
    width = window - gram + 1
    total = len(at) - width + 1
    if total <= 0:
        return at[:0], value[:0]
    best = np.arange(total)
    for i in range(1, width):
        best = np.where(value[i:i + total] <= value[best], np.arange(i, i + total), best)
    whole = w.row[at[:total]] == w.row[at[width - 1:width - 1 + total]]
    kept = np.unique(best[whole])
    return at[kept], value[kept]


def fingerprints(column: pa.Array, window: int, short: list[int], cells: np.ndarray | None, items: bool) -> tuple[list[int], list]:
    """Word counts and fingerprints of one slice of texts.

    ``short`` lists the lengths of items below a window. A document has every
    n-gram of these lengths as a fingerprint, an item (``items``) itself. Only hashes
    that pass ``cells`` are returned.
    """
    w = words(column, ALPHANUMERIC)
    out: list[list] = [[] for _ in range(len(column))]
    context = window - GRAM
    for size, gram, reach in [(window, GRAM, context), *((n, n, 0) for n in short)]:
        at, value = winnow(w, gram, size)
        if items and size < window:
            whole = w.counts[w.row[at]] == size
            at, value = at[whole], value[whole]
        if cells is not None:
            near = passes(cells, value)
            at, value = at[near], value[near]
        for i, h in zip(at.tolist(), value.view(np.int64).tolist()):
            row = int(w.row[i])
            low, high = max(int(w.first[row]), i - reach), min(int(w.first[row + 1]), i + gram + reach)
            out[row].append((h, size, i - int(w.first[row]), " ".join(map(w.text, range(i, i + gram))),
                             [w.text(j) for j in range(i - 1, low - 1, -1)], [w.text(j) for j in range(i + gram, high)]))
    return w.counts.tolist(), out


def _prints_of(text: Column, window: int, short: list[int], cells: np.ndarray | None = None, items: bool = False) -> Column:
    result = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("prints", PRINT_TYPE)])
    names = PRINT_TYPE.elementType.names
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string())]
    arrow = pa.list_(pa.struct(list(zip(names, kinds))))

    @F.arrow_udf(result)
    def prints(column: pa.Array) -> pa.Array:
        counts, found = [], []
        for part in slices(column):
            n, p = fingerprints(part, window, short, cells, items)
            counts += n
            found += [[dict(zip(names, x)) for x in row] for row in p]
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, arrow)], ["n_words", "prints"])

    return prints(text)


def _shared(a: str, b: str) -> Column:
    """How many leading words two lists share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _covered(spans: Column) -> Column:
    """The number of words in the union of sorted spans."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["words"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], acc["end"]))).alias("words"),
        F.greatest(acc["end"], s["stop"]).alias("end")), lambda acc: acc["words"].cast("long"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which items of ``benchmark`` (``item_id``, ``text``) occur in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_hash`` (of the text as given), ``n_words``, ``n_hit`` (words inside shared passages)
    and ``items`` (identifiers as sorted strings) for every row, repeated rows included. Null and empty
    texts have no words and no hits. Items without an identifier give hits but are not listed.
    """
    plain = _prints_of(F.col("text"), window, list(range(1, window)), items=True)
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), plain.alias("p"))
                   .select("item", F.explode("p.prints").alias("i")), "benchmark_prints")
    short = sorted(r[0] for r in items.select("i.size").where(F.col("i.size") < window).distinct().collect())
    cells = membership_filter(items.select("i.hash"), "hash")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
                              _prints_of(F.col("text"), window, short, cells).alias("p")), "document_prints")
    found = rows.select("row", F.explode("p.prints").alias("d"))
    same = (F.col("d.hash") == F.col("i.hash")) & (F.col("d.size") == F.col("i.size")) & (F.col("d.gram") == F.col("i.gram"))
    left, right = _shared("d.before", "i.before"), _shared("d.after", "i.after")
    gram = F.when(F.col("d.size") == window, GRAM).otherwise(F.col("d.size"))
    spans = (found.join(items, same)
             .select("row", "item", (F.col("d.at") - left).alias("start"), (F.col("d.at") + gram + right).alias("stop"), "d.size")
             .where("stop - start >= size"))
    hits = spans.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"),
                                    _covered(F.array_sort(F.collect_set(F.struct("start", "stop")))).alias("n_hit"))
    return (rows.select("row", "doc_id", "text_hash", "p.n_words").join(hits, "row", "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with their columns unchanged."""
    hit = stored(benchmark_hits(docs, benchmark).where("n_hit > 0").select("doc_id", "text_hash").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(hit["doc_id"]) & (F.xxhash64(docs["text"]) == hit["text_hash"])
    return docs.join(hit, same, "left_anti")
