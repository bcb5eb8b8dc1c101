"""Intermediate tables in the shared folder, and fixed-size filters built from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.session import run_folder

FILTER_BITS = 23


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran, and
    several readers share one computation. The folder stays until the cluster
    clears its checkpoint folder, because the returned rows are read from it.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def membership_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit for each of ``2**bits`` cells, set if some 64-bit hash in ``column`` falls there; eight to a byte.

    The size is fixed (1 MB by default), so it can be sent to every task
    whatever the number of keys. It only saves work: hashes that pass must
    still be joined with the keys.
    """
    cell = F.shiftrightunsigned(F.col(column), 64 - bits) + 1  # bucket n >= 1 holds 32768 numbers from (n - 1) * 32768 + 1
    blocks = (keys.where(F.col(column).isNotNull())
              .groupBy(F.bitmap_bucket_number(cell).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")))
    out = np.zeros(1 << bits - 3, dtype=np.uint8)
    for block, packed in blocks.collect():
        part = np.frombuffer(packed, np.uint8)
        first = (block - 1) * len(part)
        out[first:first + len(part)] = part[:len(out) - first]
    return out


def passes(filter_cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash falls into a set cell."""
    bits = len(filter_cells).bit_length() + 2
    cell = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return (filter_cells[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)


def passing(filter_cells: np.ndarray):
    """A column function from 64-bit hashes to whether they fall into a set cell."""

    @F.arrow_udf(T.BooleanType())
    def inside(key: pa.Array) -> pa.Array:
        return pa.array(passes(filter_cells, key.to_numpy(zero_copy_only=False).view(np.uint64)))

    return inside.asNondeterministic()  # so that it is computed once, ahead of what follows
