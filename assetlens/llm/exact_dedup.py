"""Groups of equal texts, found by splitting them by their bytes.

This is a radix partitioning from the first byte on: texts of one length form a
group, and each round splits every group by the next bytes of its texts. A group that
is down to one text has no equal, and one whose texts have ended holds equal texts
only, so equality rests on the bytes themselves and on no digest.

Each round looks at more bytes than the one before, so even very long copies take few
rounds, and only texts that still have company take part in it. Groups are counted
before they are joined, so a text with very many copies is a single row in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.llm.storage import membership_filter, passing, stored

HEAD = 32  # bytes looked at to find texts that may have an equal
FIRST_STEP = 1 << 12  # bytes of the first round
GROWTH = 16
LARGEST_STEP = 1 << 20
LARGEST = (1 << 31) - 1  # bytes that a value can have


def equal_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal if all their bytes are; null counts as empty. Of equal texts the
    row with the largest ``doc_id`` stays. Rows that repeat both ``doc_id`` and text count
    each, and one of them stays; a null ``doc_id`` stays only where no other row has the text.
    """
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    head = F.xxhash64(F.octet_length("text"), F.substring("text", 1, HEAD))
    repeated = whole.select(head.alias("head")).groupBy("head").count().where("count > 1")
    company = passing(membership_filter(repeated, "head"))
    rows = stored(
        whole.select("doc_id", F.octet_length("text").alias("size"), F.sha2("text", 256).alias("text_sha256"),
                     F.monotonically_increasing_id().alias("row"), company(head).alias("company"), "text")
        .withColumn("text", F.when(F.col("company"), F.col("text"))), "texts_in_company")

    result = ["doc_id", "keep_id", "keep_row", "group_size", "row", "text_sha256"]
    done = rows.where("not company").withColumns({"keep_id": F.col("doc_id"), "keep_row": F.col("row"), "group_size": F.lit(1).cast("long")}).select(*result)
    left = rows.where("company").withColumn("group", F.col("size").cast("long"))
    ended, step = 0, FIRST_STEP
    while not left.isEmpty():
        ended += step
        keyed = left.withColumns({"digit": F.substring("text", 1, step), "text": F.substring("text", step + 1, LARGEST)})
        groups = keyed.groupBy("group", "digit").agg(
            F.min("row").alias("next"), F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
            F.coalesce(F.max_by("row", "doc_id"), F.min("row")).alias("keep_row"))
        split = stored(keyed.join(groups, ["group", "digit"]).withColumn("group", F.col("next")).drop("digit", "next"), "split_texts")
        settled = (F.col("group_size") == 1) | (F.col("size") <= ended)
        done = done.union(split.where(settled).select(*result))
        left = split.where(~settled).select(*left.columns)
        step = min(step * GROWTH, LARGEST_STEP)
    return done.select("doc_id", "keep_id", "group_size", (F.col("keep_row") == F.col("row")).alias("kept"), "text_sha256")
