"""From raw documents to packed training windows, stage by stage.

``run`` applies the stages of ``STAGES`` to the ``documents`` of a folder of
tables. Null and empty texts fail the quality rules and go with the first stage. Rows that
repeat a ``doc_id`` are judged by their own texts there and treated as one document later:
they stay or go together. Further columns are carried along. Each stage's result is written to the shared checkpoint folder and read
back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.decontamination import without_benchmark
from assetlens.llm.line_dedup import without_repeats
from assetlens.llm.ngram_join import one_of_each_group
from assetlens.llm.packing import pack_documents
from assetlens.llm.quality_rules import good_documents
from assetlens.llm.storage import stored
from assetlens.session import send_small_batches
from assetlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    send_small_batches(spark)
    return good_documents(docs, read_table(spark, tables, "labels"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing else is left go."""
    send_small_batches(spark)
    cut = without_repeats(docs).where(F.col("removed").isNull() | F.col("text").rlike(r"[^ \t-\r]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    send_small_batches(spark)
    return one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    send_small_batches(spark)
    return without_benchmark(docs, read_table(spark, tables, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into training windows; a row per piece with its token ids."""
    send_small_batches(spark)
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables)
