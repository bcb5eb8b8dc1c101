"""Incremental ingest of landed files into bronze tables.

Every ingest is a Structured Streaming query with a declared schema and a
checkpoint, triggered with ``availableNow``: a run drains whatever is new and
stops, a rerun with nothing new adds nothing, and a stopped run resumes from
its checkpoint. Parquet tables are appended with two lineage columns. Document
ingest writes through ``foreachBatch`` so each batch can keep the first version
of a file rewritten in place and skip paths already in the table, which makes
a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from assetlens.sources.sinks import write_batch
from assetlens.sources.tables import FILE_LISTING, watched

BRONZE_DOC_COLUMNS = ("file_path", "file_content", "file_size_bytes", "file_modified_at", "_ingested_at", "_source_file")


def landed_files(spark: SparkSession, folder: str, glob: str = "*", recursive: bool = True,
                 max_files_per_batch: int | None = 1000) -> DataFrame:
    """Stream newly landed files of a folder tree as ``path, modificationTime, length, content``.

    Spark's file source already skips hidden names (``_`` and ``.``) and files
    it has seen before, so a file rewritten in place is not read again. Each
    micro-batch takes at most ``max_files_per_batch`` files, so a backlog of
    documents is drained in bounded batches even with an ``availableNow`` trigger.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_LISTING)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(folder)


def listed_files(spark: SparkSession, folder: str, glob: str = "*.parquet",
                 max_files_per_batch: int | None = None) -> DataFrame:
    """Stream a recorded file listing (Parquet rows shaped like a binary file source).

    ``glob`` names files of ``folder``, or folders of part files in it.
    """
    reader = spark.readStream.schema(FILE_LISTING)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(watched(folder, glob))


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ``_ingested_at`` (run time) and ``_source_file`` (the file each row came from)."""
    return df.select("*", F.current_timestamp().alias("_ingested_at"), F.col("_metadata.file_path").alias("_source_file"))


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def document_filter(prefix: str, suffix: str | None = None, recursive: bool = True, empty: bool = False) -> Column:
    """Files under ``prefix`` whose name ends with ``suffix`` (case-sensitive), not hidden, and not empty unless ``empty``."""
    path, name = F.col("path"), file_name(F.col("path"))
    keep = path.startswith(prefix) & ~name.startswith("_") & ~name.startswith(".")
    if not empty:
        keep = keep & (F.col("length") > 0)
    if suffix:
        keep = keep & name.endswith(suffix)
    if not recursive:
        keep = keep & ~F.substring(path, len(prefix) + 1, 1 << 30).contains("/")
    return keep


def first_versions(files: DataFrame) -> DataFrame:
    """One row per path: its earliest ``modificationTime`` (later rewrites are ignored).

    The earliest time per path is found on the small key columns only; the
    rows are then kept with a semi-join on ``(path, modificationTime)``, which
    the planner can broadcast, so file contents are never shuffled. A listing
    holds each (path, modificationTime) once.
    """
    earliest = files.groupBy("path").agg(F.min("modificationTime").alias("modificationTime"))
    return files.join(earliest, ["path", "modificationTime"], "left_semi")


def existing_keys(spark: SparkSession, target: str, key: str) -> DataFrame | None:
    """Keys already stored in ``target``; None before its first write."""
    try:
        return spark.read.parquet(target).select(key)
    except AnalysisException:
        return None


def _append_new_paths(batch: DataFrame, target: str, key: str, partition_by: list[str] | None = None,
                      sort_by: list[str] | None = None, changes: str | None = None, batch_id: int | None = None) -> None:
    spark = batch.sparkSession
    seen = existing_keys(spark, target, key)
    if seen is not None:
        # Cut the stored keys to this batch's keys first (the batch side can be
        # broadcast), so a small batch never shuffles every key in the table.
        known = seen.join(batch.select(key), key, "left_semi").distinct()
        batch = batch.join(known, key, "left_anti")
    if sort_by:
        batch = batch.sortWithinPartitions(*sort_by)
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if changes is not None:
        feed = spark.read.parquet(target).where(F.col("_batch_id") == F.lit(batch_id)).select(
            key, F.lit("insert").alias("_change_type"), F.col("_batch_id").alias("_commit_version"),
            F.current_timestamp().alias("_commit_timestamp"))
        write_batch(feed, changes, batch_id)


def ingest_documents(files: DataFrame, target: str, checkpoint: str, prefix: str, suffix: str = ".pdf",
                     recursive: bool = True) -> StreamingQuery:
    """Stream certification reports into a bronze table of raw bytes with file metadata.

    ``files`` is a stream of ``path, modificationTime, length, content``
    (:func:`landed_files` or :func:`listed_files`). Rows are laid out by
    ``_ingested_at`` within each written file.
    """
    kept = files.where(document_filter(prefix, suffix, recursive))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = with_run_time(first_versions(batch)).select(
            F.col("path").alias("file_path"), F.col("content").alias("file_content"),
            F.col("length").alias("file_size_bytes"), F.col("modificationTime").alias("file_modified_at"),
            "_ingested_at", F.col("_source_file"),
        )
        _append_new_paths(rows, target, "file_path", sort_by=["_ingested_at"])

    staged = kept.select("*", F.col("_metadata.file_path").alias("_source_file"))
    return staged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def with_run_time(df: DataFrame) -> DataFrame:
    return df.withColumn("_ingested_at", F.current_timestamp())


def ingest_library(files: DataFrame, target: str, checkpoint: str, root: str, suffix: str = ".pdf",
                   changes: str | None = None) -> StreamingQuery:
    """Stream library PDFs (any depth below ``root``) into bronze, partitioned by ``_ingest_date``.

    Keeps the four raw columns and adds ``_ingested_at`` and ``_ingest_date``.
    With ``changes``, each batch's inserted paths are appended to a change
    feed (``path, _change_type, _commit_version, _commit_timestamp``).
    """
    kept = files.where(document_filter(root, suffix, recursive=True))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = with_run_time(first_versions(batch.select("path", "modificationTime", "length", "content")))
        rows = rows.withColumns({"_ingest_date": F.to_date("_ingested_at"), "_batch_id": F.lit(batch_id).cast("long")})
        _append_new_paths(rows, target, "path", partition_by=["_ingest_date"], changes=changes, batch_id=batch_id)

    return kept.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def ingest_table(rows: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append a stream of Parquet rows to a bronze table with lineage; nothing is deduplicated."""
    return (
        with_lineage(rows).writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(target)
    )


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_bronze(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(target)
