"""The chunk stream: prepared documents to the chunk table, with quality counts and a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.operators import chunks as C
from assetlens.sources.sinks import write_batch


def write_chunks(prepared_stream: DataFrame, target: str, checkpoint: str, quality: str, changes: str):
    """Stream prepared documents into the chunk table, with per-rule counts and a change feed.

    Each micro-batch stores its kept chunks partitioned by ``_ingest_date``,
    its per-rule pass/fail counts in ``quality`` and its inserted chunk ids in
    ``changes``. A restarted run resumes after the last committed batch, and one
    that failed halfway replaces what it had stored.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        candidates = C.chunk_candidates(batch)
        write_batch(C.quality_report(candidates).withColumn("batch_id", F.lit(batch_id).cast("long")), quality, batch_id)
        kept = C.expect_or_drop(candidates, C.CHUNK_RULES).select(
            *C.CHUNK_COLUMNS[:7], F.current_timestamp().alias("_processed_at"), F.current_date().alias("_ingest_date"))
        stored = write_batch(kept, target, batch_id, partition_by=["_ingest_date"])
        write_batch(stored.select(
            "chunk_id", F.lit("insert").alias("_change_type"), F.lit(batch_id).cast("long").alias("_commit_version"),
            F.current_timestamp().alias("_commit_timestamp")), changes, batch_id)

    return (prepared_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
