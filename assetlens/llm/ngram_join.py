"""Groups of near-duplicate texts by an exact similarity join on word n-grams.

Two texts are linked if the Jaccard similarity of their sets of n-grams reaches a
threshold. Each set is ordered from rare to frequent n-grams, and only a prefix
of it is joined: sets that are similar enough must share an n-gram there. Pairs
then pass a length, a positional and a suffix filter, and what remains is
verified once on the whole sets.

Only groups are asked for, so the join need not list every pair of a large group:
in each round the texts that share an n-gram are compared with one hub among
them, and texts already known to belong together are not compared again. N-grams are
joined within classes of set sizes, since sets of very different sizes are never alike. Once few
enough pairs are left, or a round no longer halves them, all of them are compared,
so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.llm.graph import components
from assetlens.llm.storage import membership_filter, passing, stored
from assetlens.llm.text import NOT_SPACE, distinct, lists, mix, shingles, slices, words

RARITY_BITS = 22  # cells of the frequency table: its size is fixed
BATCH_NGRAMS = 2_000_000  # n-grams counted together
BATCH_KEYS = 500_000  # n-grams of prefixes packed together
LOCAL_REPEATS = 2  # occurrences among them from which an n-gram counts as frequent
PIVOTS = 256  # parts of a set compared by the suffix filter
MOST_IN_PART = 127  # part sizes are kept in a byte; larger ones count as this
KEY_BITS, PART_BITS = 32, 10  # n-grams are told apart by the first bits of their hash: a part and a key in it
SHARED_BITS = 26  # cells of the filter for n-grams that several sets have (8 MB)
MOST_ROUNDS = 8

_LONGS = T.ArrayType(T.LongType())


def _in_order(values: list[np.ndarray]) -> np.ndarray:
    """All ``values``, sorted. The list is emptied first, so that a task holds them only once."""
    out = np.concatenate(values)
    values.clear()
    out.sort()
    return out


def frequent_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """The logarithm of how often the n-grams of each cell repeat, over all texts; 0 for rare ones.

    N-grams are counted a few million at a time, and those that repeat there are summed
    over the corpus. Errors cost time, never links: any fixed order is valid.
    """

    def repeated(values: list[np.ndarray]) -> pa.RecordBatch:
        value = _in_order(values)
        value, more = np.unique(value[1:][value[1:] == value[:-1]], return_counts=True)
        often = more + 1 >= LOCAL_REPEATS
        return pa.RecordBatch.from_arrays([pa.array((value[often] >> np.uint64(64 - RARITY_BITS)).astype(np.int64)),
                                           pa.array(more[often] + 1)], names=["cell", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, held = [], 0
        for batch in batches:
            for part in slices(batch.column(0)):
                values.append(distinct(*shingles(words(part, NOT_SPACE), n))[1])
                held += len(values[-1])
                if held >= BATCH_NGRAMS:
                    yield repeated(values)
                    held = 0
        if values:
            yield repeated(values)

    cells = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.ceil(F.log2(F.sum("n"))).alias("level"))
    table = cells.select(F.col("cell").cast("int"), F.col("level").cast("int")).toArrow()
    levels = np.zeros(1 << RARITY_BITS, np.uint8)
    levels[table["cell"].to_numpy()] = table["level"].to_numpy()
    return levels


def _repeated(grams: DataFrame) -> DataFrame:
    """The values of ``gram`` that occur more than once.

    Most occur once, and a row for each would take several times the space of its
    key. So each task sends one array of keys for each part of the hash range. A
    value that repeats within a task is sent twice, however common it is.
    """
    low = 64 - PART_BITS - KEY_BITS

    def packed(values: list[np.ndarray]) -> pa.RecordBatch:
        value = _in_order(values)
        value = np.append(value[:2], value[2:][value[2:] != value[:-2]])
        first = np.searchsorted(value, np.arange(1 << PART_BITS, dtype=np.uint64) << np.uint64(64 - PART_BITS))
        part = np.flatnonzero(np.diff(first, append=len(value)))
        keys = pa.array((value >> np.uint64(low)).astype(np.uint32).view(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.ListArray.from_arrays(
            pa.array(np.append(first[part], len(value)).astype(np.int32)), keys)], names=["part", "keys"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, held = [], 0
        for batch in batches:
            values.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            held += len(batch)
            if held >= BATCH_KEYS:
                yield packed(values)
                held = 0
        if held:
            yield packed(values)

    def repeated(part: pa.Table) -> pa.Table:
        key, total = np.unique(pc.list_flatten(part["keys"]).to_numpy().view(np.uint32), return_counts=True)
        value = np.uint64(part["part"][0].as_py() << 64 - PART_BITS) | key[total > 1].astype(np.uint64) << np.uint64(low)
        return pa.table({"gram": value.view(np.int64)})

    return grams.select("gram").mapInArrow(pack, "part int, keys array<int>").groupBy("part").applyInArrow(repeated, "gram long")


def _alike_texts(n: int, percent: int):
    """A function from pairs of texts to whether their sets of n-grams are similar enough."""

    @F.arrow_udf(T.BooleanType())
    def alike(x: pa.Array, y: pa.Array) -> pa.Array:
        out, start = [], 0
        for part in slices(x):
            other = y.slice(start, len(part)).cast(pa.large_string()).fill_null("")
            sets = [distinct(*shingles(words(texts, NOT_SPACE), n)) for texts in (part, other)]
            union = np.bincount(distinct(*map(np.concatenate, zip(*sets)))[0], minlength=len(part))
            both = np.bincount(np.concatenate([row for row, _ in sets]), minlength=len(part)) - union
            out.append((100 * both >= percent * union) & (union > 0))
            start += len(part)
        return pa.array(np.concatenate(out) if out else [], pa.bool_())

    return alike.asNondeterministic()  # so that a filter on the result does not compute it twice


def _signatures(n: int, percent: int, levels: np.ndarray):
    """A function from texts to the size, two checksums, part sizes and rare-first prefix of their sets."""
    fields = [("n", T.LongType(), pa.int64()), ("sum", T.LongType(), pa.int64()), ("check", T.LongType(), pa.int64()),
              ("parts", T.ArrayType(T.ByteType()), pa.list_(pa.int8())), ("prefix", _LONGS, pa.list_(pa.int64()))]

    @F.arrow_udf(T.StructType([T.StructField(name, kind) for name, kind, _ in fields]))
    def signatures(text: pa.Array) -> pa.Array:
        out = []
        for part in slices(text):
            rows = len(part)
            row, value = distinct(*shingles(words(part, NOT_SPACE), n))
            size = np.bincount(row, minlength=rows)
            first = np.append(0, np.cumsum(size))
            sums = []
            for values in (mix(value), mix(value ^ np.uint64(0x5851F42D4C957F2D))):
                total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
                sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
            cell = row * PIVOTS + (value >> np.uint64(64 - PIVOTS.bit_length() + 1)).astype(np.int64)
            parts = np.minimum(np.bincount(cell, minlength=rows * PIVOTS), MOST_IN_PART).astype(np.int8)
            order = np.lexsort((value, levels[(value >> np.uint64(64 - RARITY_BITS)).astype(np.int64)], row))
            prefix = size + (-percent * size) // 100 + (size > 0)  # size - ceil(percent * size / 100) + 1
            taken = np.arange(len(row)) - first[row] < prefix[row]
            out.append(pa.StructArray.from_arrays(
                [pa.array(size.astype(np.int64)), *sums,
                 pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * PIVOTS), pa.array(parts)),
                 lists(row[taken], rows, pa.array(value[order][taken].view(np.int64)))], [name for name, _, _ in fields]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([(name, kind) for name, _, kind in fields]))

    return signatures


def _needed(x: Column, y: Column, percent: int) -> Column:
    """The n-grams that two sets of these sizes must share."""
    return F.ceil(percent * (x + y) / F.lit(100 + percent))


def _fits(x: Column, y: Column, i: Column, j: Column, percent: int) -> Column:
    """The length and the positional filter for sets of sizes ``x`` and ``y`` that share the n-gram at places ``i`` and ``j``."""
    return ((100 * F.least(x, y) >= percent * F.greatest(x, y))
            & (1 + F.least(x - i - 1, y - j - 1) >= _needed(x, y, percent)))


def _alike(percent: int) -> Column:
    """The suffix filter: each difference between the part sizes of two sets is an n-gram that only one of them has."""
    apart = F.aggregate(F.zip_with("x_parts", "y_parts", lambda a, b: F.abs(a - b)), F.lit(0), lambda total, d: total + d)
    x, y = F.col("x_n"), F.col("y_n")
    return apart <= x + y - 2 * _needed(x, y, percent)


def near_duplicate_groups(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are linked if ``100 * |intersection| >= percent * |union|`` of their sets
    of ``n``-word shingles (A-Z in lower case); a shorter text has its whole word sequence as the one
    shingle. ``component_id`` is the smallest ``doc_id`` reachable by links. Null, empty and blank
    texts have no shingles and no links. Rows with the same ``doc_id`` count as one
    document with all their links; a null ``doc_id`` is linked with nothing and has no component.
    """
    levels = frequent_ngrams(docs, n)
    signed = stored(docs.select("doc_id", _signatures(n, percent, levels)("text").alias("s")).select("doc_id", "s.*"), "ngram_prefixes")

    # Equal sets form a class, which its smallest document represents. They have the same parts and prefix.
    # Only sets that may have an equal are sent anywhere; the others are classes of their own.
    same = ["n", "sum", "check"]
    filled = signed.where("n > 0 and doc_id is not null").withColumn("set", F.xxhash64(*same))
    repeated = passing(membership_filter(filled.groupBy("set").count().where("count > 1"), "set"))
    marked = filled.withColumn("repeated", repeated("set"))
    copied = marked.where("repeated")
    classes = stored(copied.groupBy(same).agg(F.min("doc_id").alias("node"), F.any_value("parts").alias("parts"), F.any_value("prefix").alias("prefix")), "ngram_classes")
    members = copied.select("doc_id", *same).join(classes.select("node", *same), same).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    nodes = marked.where("not repeated").select(F.col("doc_id").alias("node"), "n", "parts", "prefix").union(classes.select("node", "n", "parts", "prefix"))

    # N-grams that stand in the prefixes of several classes, and who has them. The n-grams are first
    # aggregated, so that a very common one is no burden to a single task, and only then joined.
    # Sets that fit have a size class in common: each is in the class of its own size and of the largest that fits it.
    size_classes = F.sequence(*[F.floor(F.log2(F.col("n") * 100 / divisor)) for divisor in (100, percent)])
    prefixes = (nodes.select("node", "n", "prefix", F.explode(size_classes).alias("class"))
                .select("node", "n", "class", F.posexplode("prefix").alias("at", "gram"))
                .select("node", "n", "at", F.xxhash64("gram", "class").bitwiseAND(F.lit(-1 << 64 - PART_BITS - KEY_BITS)).alias("gram")))
    common = stored(_repeated(prefixes), "common_ngrams")
    shared = passing(membership_filter(common, "gram", SHARED_BITS))
    postings = stored(prefixes.where(shared("gram")).join(common, "gram"), "ngram_postings")
    known = stored(nodes.select("node", "n", "parts").join(postings.select("node").distinct(), "node", "left_semi"), "ngram_nodes")

    links = _links(docs, postings, known, n, percent)
    groups = components(members.union(links))
    return (signed.select("doc_id", F.col("n").alias("n_shingles"))
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Store the texts of the documents in ``pairs``, the only ones that are sent anywhere."""
    nodes = stored(pairs.select(F.col("x").alias("node")).union(pairs.select("y")).distinct(), "paired_nodes")
    paired = passing(membership_filter(nodes.select(F.xxhash64("node").alias("key")), "key"))
    texts = docs.select(F.col("doc_id").alias("node"), "text").where(paired(F.xxhash64("doc_id")))
    return stored(texts.join(nodes, "node", "left_semi"), "paired_texts")


def _compared(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The links among ``pairs`` (``x``, ``y``), by their texts."""
    texts = _texts_of(docs, pairs)
    xs, ys = (texts.toDF(side, f"{side}_text").join(pairs.select(side), side, "left_semi") for side in "xy")
    checked = (pairs.join(xs, "x").join(ys, "y")
               .select(F.col("x").alias("a"), F.col("y").alias("b"), _alike_texts(n, percent)("x_text", "y_text").alias("linked")))
    return stored(checked, "checked_pairs").where("linked").select("a", "b")


def _linked(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that connect all linked ``pairs``, directly or not.

    A text is sent for every pair, and a group of near copies has many. So each text is first compared
    with one other, and then only with those that are still in another group.
    """
    first = stored(pairs.groupBy("y").agg(F.min("x").alias("x")).select("x", "y"), "first_pairs")
    links = _compared(docs, first, n, percent)
    groups = components(links)
    apart = F.coalesce("x_group", "x") != F.coalesce("y_group", "y")
    rest = (pairs.join(first, ["x", "y"], "left_anti").join(groups.toDF("x", "x_group"), "x", "left")
            .join(groups.toDF("y", "y_group"), "y", "left").where(apart).select("x", "y"))
    return links.union(_compared(docs, stored(rest, "open_pairs"), n, percent))


def _links(docs: DataFrame, postings: DataFrame, known: DataFrame, n: int, percent: int) -> DataFrame:
    """Verified links that connect every pair of linked nodes, directly or not."""
    spark = postings.sparkSession
    links = spark.createDataFrame([], "a long, b long")
    tried = links
    x, y = (known.select(*[F.col(c).alias(f"{side}_{c}" if c != "node" else side) for c in known.columns]) for side in "xy")
    posted = postings.withColumn("group", F.col("node"))
    room, before = 4 * postings.count(), float("inf")
    for turn in range(MOST_ROUNDS + 1):
        # Pairs of nodes in different groups that share an n-gram.
        if turn:
            groups = posted.groupBy("gram", "group").agg(F.count("*").alias("n"))
            open_grams = groups.groupBy("gram").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("same")).where("all * all > same")
            open_grams = stored(open_grams, "open_ngrams")
        else:  # every node is a group of its own, so every n-gram is open
            open_grams = posted.groupBy("gram").agg(F.count("*").alias("all"), F.count("*").alias("same"))
        left = open_grams.agg(F.sum((F.col("all").cast("double") ** 2 - F.col("same")) / 2)).first()[0]
        if not left:
            break
        if turn:
            posted = stored(posted.join(open_grams.select("gram"), "gram", "left_semi"), "ngram_postings")
        last = left <= room or turn == MOST_ROUNDS or left > before / 2
        before = left
        other = posted.select("gram", F.col("node").alias("y"), F.col("n").alias("y_n"), F.col("at").alias("j"), F.col("group").alias("y_group"))
        hubs = posted.select("gram", F.col("node").alias("x"), F.col("n").alias("x_n"), F.col("at").alias("i"), F.col("group").alias("x_group"))
        fits = F.col("x_group") != F.col("y_group")
        if last:
            # A pair whose first shared n-gram fails has no later one that passes.
            fits &= (F.col("x") < F.col("y")) & _fits(F.col("x_n"), F.col("y_n"), F.col("i"), F.col("j"), percent)
        else:
            # A hub need not stand at the first n-gram that a pair shares, so places tell nothing here.
            order = F.struct((F.xxhash64("x", F.lit(turn)) if turn else F.col("x")).alias("rank"), "x", "x_n", "x_group")
            hubs = hubs.groupBy("gram").agg(F.min(order).alias("hub")).select("gram", "hub.x", "hub.x_n", "hub.x_group")
            fits &= _fits(F.col("x_n"), F.col("y_n"), F.lit(0), F.lit(0), percent)
        pairs = (hubs.join(other, (hubs["gram"] == other["gram"]) & fits).select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
                 .join(tried, (F.col("x") == tried["a"]) & (F.col("y") == tried["b"]), "left_anti"))
        pairs = stored(pairs.join(x, "x").join(y, "y").where(_alike(percent)).select("x", "y").distinct(), "candidate_pairs")
        links = links.union(_linked(docs, pairs, n, percent))
        if last:
            break
        tried = tried.union(pairs)
        merged = components(links)
        posted = stored(posted.drop("group").join(merged, "node", "left")
                        .select("gram", "node", "n", "at", F.coalesce("component", "node").alias("group")), "ngram_postings")
    return links


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the row with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` stay as they are with it.
    """
    groups = near_duplicate_groups(docs, n, percent)
    dropped = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "near_duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
