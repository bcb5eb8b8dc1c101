"""Writing results: appended stream tables, refreshed views and clustered layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_table(stream: DataFrame, name: str, checkpoint: str, partition_by: Sequence[str] = (),
                 available_now: bool = True) -> StreamingQuery:
    """Persist a stream as a named catalog table, appending each new micro-batch.

    With ``available_now`` the query drains what has landed and stops (a
    triggered run); otherwise it keeps running.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.toTable(name)


def write_batch(df: DataFrame, target: str, batch_id: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store one micro-batch of a stream in its own folder of ``target`` and read it back.

    A batch that failed between two writes runs again under the same number and
    replaces what it wrote before, so no row is stored twice. Readers of ``target``
    see the number as ``_batch_id``.
    """
    folder = f"{target}/_batch_id={batch_id}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def refresh_view(df: DataFrame, name: str) -> None:
    """Store a batch result as a named table, replacing the previous result."""
    df.write.mode("overwrite").saveAsTable(name)


def clustered(df: DataFrame, by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Lay rows out by ``by``: range-partitioned and sorted within partitions.

    Nearby keys land in the same files, so Parquet min/max statistics let
    later filters on ``by`` skip most files. Results are unchanged.
    """
    ordered = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    return ordered.sortWithinPartitions(*by)


def write_clustered(df: DataFrame, path: str, by: Sequence[str], date_partition: str | None = None,
                    mode: str = "append", partitions: int | None = None) -> None:
    """Write ``df`` to ``path`` laid out by ``by`` (and partitioned by a date column if given).

    Without ``partitions``, adaptive execution chooses the number of files by their size.

    Streams cannot sort, so a stream applies this per micro-batch through
    ``foreachBatch``.
    """
    out = clustered(df, by, partitions).write.mode(mode)
    if date_partition:
        out = out.partitionBy(date_partition)
    out.parquet(path)
