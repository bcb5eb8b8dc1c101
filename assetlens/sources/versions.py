"""Tables kept as whole versions in plain Parquet, with a pointer to the version in service.

A version is a folder that is written once. Its pointer row is added after that, so
readers see a version whole or not at all, and nothing that a job may still read is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

POINTER = "version long, folder string, details string"


def in_service(spark: SparkSession, root: str) -> Row | None:
    """``version``, ``folder`` and ``details`` of the newest version below ``root``; None before the first."""
    try:
        pointers = spark.read.schema(POINTER).parquet(f"{root}/pointers")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return pointers.orderBy(F.desc("version")).first()


def new_folder(root: str) -> str:
    """A folder for the tables of a version; nobody reads it before ``publish`` points there."""
    return f"{root}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, folder: str | None, details: str = "") -> int:
    """Put ``folder`` into service and return its version number. One job at a time may publish below a ``root``."""
    last = in_service(spark, root)
    version = last.version + 1 if last else 0
    spark.createDataFrame([(version, folder, details)], POINTER).coalesce(1).write.mode("append").parquet(f"{root}/pointers")
    return version


def stored_in(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
