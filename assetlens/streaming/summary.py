"""The per-asset work-order summary, kept up to date by a streaming aggregation.

Work orders are the largest table, so a refresh should not re-aggregate the
whole history. The summary operator runs unchanged on a stream of work
orders: Spark's state store keeps each asset's partial aggregates (counts,
exact decimal sums, minima and maxima) in the checkpoint, so each trigger
reads only newly landed orders. Every trigger writes the complete summary,
one row per asset, which is far smaller than the orders. For large estates,
use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assetlens.operators.maintenance import work_order_summary


def summary_stream(work_orders: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain ``target`` as the work-order summary of everything ``work_orders`` has delivered."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        work_order_summary(work_orders).writeStream.outputMode("complete")
        .foreachBatch(write).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
