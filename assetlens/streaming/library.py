"""Library files from landed PDF to searchable passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators import chunks as C
from assetlens.operators.parsing import parse_documents
from assetlens.operators.prepare import prepare_search
from assetlens.operators.word_vectors import embed_words
from assetlens.sources.sinks import write_batch
from assetlens.streaming import ingest


def index_library(spark: SparkSession, files: DataFrame, root: str, prefix: str, words: DataFrame) -> None:
    """Bring the tables below ``root`` level with the library PDFs in the stream ``files``.

    New files go to ``bronze``, and from there through ``parsed`` and ``chunks`` to ``index``, which holds a vector for
    each passage. Only new files are read, so only new passages are embedded and a run without any adds nothing. Files that fail
    to parse stay in ``parsed`` with their error. A batch that failed halfway replaces what it had stored.
    The vectors of ``words`` must stay those of one model for as long as ``root`` is used.
    """
    ingest.drain(ingest.ingest_library(files, f"{root}/bronze", f"{root}/_checkpoints/bronze", prefix))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = write_batch(parse_documents(batch, "content", "path").drop("content"), f"{root}/parsed", batch_id)
        chunks = C.expect_or_drop(C.chunk_candidates(prepare_search(parsed)), C.CHUNK_RULES)
        chunks = write_batch(chunks, f"{root}/chunks", batch_id)
        write_batch(embed_words(chunks, words, "chunk_id", "chunk_to_embed"), f"{root}/index", batch_id)

    bronze = spark.readStream.schema(spark.read.parquet(f"{root}/bronze").schema).parquet(f"{root}/bronze")
    landed = bronze.select("path", "modificationTime", "length", "content")
    ingest.drain(landed.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoints/index")
                 .trigger(availableNow=True).start())


def citations(spark: SparkSession, root: str) -> DataFrame:
    """``chunk_id``, ``source_uri`` and ``pages`` of every passage below ``root``."""
    return spark.read.parquet(f"{root}/chunks").select("chunk_id", "source_uri", F.from_json("chunk_pages", "array<int>").alias("pages"))
