"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins at run
# time (size-checked broadcasts, skew splitting, partition coalescing); UTC keeps
# dates derived from timestamps stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Documents can be large: keep each Arrow batch sent to a Python UDF small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def send_small_batches(spark: SparkSession) -> None:
    """Bound the rows sent to Python at a time, for jobs whose rows hold whole documents."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints and job output.

    Streaming checkpoints, bronze/silver tables and index versions live below
    it, so it must be storage every executor can reach. The first setting
    present wins: ``spark.checkpoint.dir``, the context's checkpoint folder,
    ``spark.sql.streaming.checkpointLocation``, then the table warehouse
    ``spark.sql.warehouse.dir``. The library never picks a folder of its own.
    """
    for key in ("spark.checkpoint.dir",):
        root = spark.conf.get(key, None)
        if root:
            return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    for key in ("spark.sql.streaming.checkpointLocation", "spark.sql.warehouse.dir"):
        root = spark.conf.get(key, None)
        if root:
            return root.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/assetlens/{job}/{uuid.uuid4().hex}"
