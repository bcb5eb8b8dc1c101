"""One name for every manufacturer across tables that spell it differently.

Spellings that agree after trimming spaces and ignoring case name one
manufacturer. All counting is done per spelling, which is a small table however
many rows carry the names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spelling_counts(**tables: DataFrame) -> DataFrame:
    """Per exact spelling: ``<name>_rows`` for each given table with a ``manufacturer`` column; blank names are left out."""
    counts = [t.groupBy("manufacturer").agg(F.count("*").alias("n")).select(
        F.col("manufacturer").alias("spelling"), *[(F.col("n") if other == name else F.lit(0)).cast("long").alias(f"{other}_rows") for other in tables])
        for name, t in tables.items()]
    return (reduce(DataFrame.unionByName, counts).where(F.trim("spelling") != "")
            .groupBy("spelling").agg(*[F.sum(f"{name}_rows").alias(f"{name}_rows") for name in tables]))


def spelling_map(counts: DataFrame) -> DataFrame:
    """Add ``manufacturer`` to each spelling: the one with most rows of all that name the same, the first of several."""
    rows = reduce(lambda a, b: a + b, [F.col(c) for c in counts.columns if c.endswith("_rows")])
    keyed = counts.withColumn("_name", F.lower(F.trim("spelling")))
    chosen = keyed.groupBy("_name").agg(F.min(F.struct((-rows).alias("rank"), "spelling")).alias("first"))
    return keyed.join(chosen, "_name").withColumn("manufacturer", F.col("first.spelling")).drop("_name", "first")


def manufacturer_master(spellings: DataFrame) -> DataFrame:
    """Per manufacturer: spellings, rows by table, and inventory rows that an exact join on the name would lose.

    ``spellings`` is the result of :func:`spelling_map` for tables named
    ``inventory``, ``contract`` and ``catalog``.
    """
    lost = lambda table: F.when(F.sum(f"{table}_rows") > 0, F.sum(F.when(F.col(f"{table}_rows") == 0, F.col("inventory_rows")).otherwise(0))).otherwise(0)
    return spellings.groupBy("manufacturer").agg(
        F.count("*").alias("spellings"), *[F.sum(f"{t}_rows").alias(f"{t}_rows") for t in ("inventory", "contract", "catalog")],
        lost("contract").alias("lost_contract_rows"), lost("catalog").alias("lost_catalog_rows"))
