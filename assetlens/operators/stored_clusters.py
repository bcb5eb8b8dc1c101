"""Approximate passage search over vectors that are stored by cluster.

``store_clusters`` fits k-means once, on a bounded sample, and stores every
vector in the folder of its nearest centre. ``add_vectors`` puts later vectors
beside them without fitting again, and ``search_clusters`` opens only the
folders of clusters that lie near some question.

A root holds three tables: ``centers`` (one row per cluster), ``vectors``
(partitioned by batch and cluster) and ``sizes`` (rows per batch and cluster).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.vectors import usable
from assetlens.operators.retrieval import CANDIDATES, INDEX_BLOCK_ROWS, QUESTION_BLOCK_ROWS, block_top_k, rank_candidates
from assetlens.sources.sinks import write_batch

MOST_CLUSTERS = 16_384  # centres travel with every task that assigns or probes
TRAINING_ROWS = 256  # vectors per cluster that k-means sees; all vectors are stored
PROBES = 16
CANDIDATES_PER_RESULT = 50  # stored vectors that a question meets at least, for each passage it asks for

CENTERS = "cell int, center array<double>"
VECTORS = "chunk_id string, embedding array<float>, _batch_id int, cell int"
SIZES = "cell int, n long, _batch_id int"


def store_clusters(vectors: DataFrame, root: str, clusters: int | None = None, seed: int = 7) -> None:
    """Fit clusters to ``vectors`` (``chunk_id``, ``embedding``) and store them below ``root`` as batch 0.

    There are about as many clusters as vectors in each, but at most
    ``MOST_CLUSTERS`` unless ``clusters`` says otherwise.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = vectors.sparkSession
    known = vectors.where(usable(F.col("embedding")))
    n = known.count()
    centers = []
    if n:
        wanted = clusters or min(MOST_CLUSTERS, max(1, round(math.sqrt(n))))
        norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v * v))
        scaled = known.sample(min(1.0, TRAINING_ROWS * wanted / n), seed).withColumn("norm", norm)
        # k-means reads its input once per iteration.
        sample = scaled.select(array_to_vector(F.transform("embedding", lambda v: v / F.col("norm"))).alias("features")).persist(
            StorageLevel.MEMORY_AND_DISK)
        if not sample.isEmpty():
            fitted = KMeans(k=wanted, seed=seed, maxIter=10, initMode="random").fit(sample)
            centers = [(i, c.tolist()) for i, c in enumerate(fitted.clusterCenters())]
        sample.unpersist()
    spark.createDataFrame(centers, CENTERS).coalesce(1).write.mode("overwrite").parquet(f"{root}/centers")
    add_vectors(vectors, root, 0)


def add_vectors(vectors: DataFrame, root: str, batch_id: int) -> None:
    """Store the vectors whose ``chunk_id`` no earlier batch has, each with its nearest cluster.

    Batches are numbered upward from 1; one that runs again replaces its own rows.
    Null and zero vectors and rows without an id are left out, and an id that repeats counts
    once. Stored ids keep their vectors: after a change of the embedding model, store all anew.
    """
    spark = vectors.sparkSession
    closeness = _closeness(spark, root)

    @F.pandas_udf("int")
    def nearest(embedding: pd.Series) -> pd.Series:
        return pd.Series(closeness(embedding).argmax(axis=1) if len(embedding) else [], dtype="int32")

    new = (vectors.where(usable(F.col("embedding")) & F.col("chunk_id").isNotNull())
           .groupBy("chunk_id").agg(F.min(F.col("embedding").cast("array<float>")).alias("embedding")))
    if batch_id:
        earlier = spark.read.schema(VECTORS).parquet(f"{root}/vectors").where(F.col("_batch_id") < batch_id)
        new = new.join(earlier.select("chunk_id"), "chunk_id", "left_anti")
    # Rebalancing gives a small cluster one file and splits a large one.
    placed = new.withColumn("cell", nearest("embedding")).hint("rebalance", "cell")
    added = write_batch(placed, f"{root}/vectors", batch_id, ["cell"])
    write_batch(added.groupBy("cell").agg(F.count("*").alias("n")).coalesce(1), f"{root}/sizes", batch_id)


def _closeness(spark: SparkSession, root: str):
    """A function from a series of vectors to their cosine similarity with each centre."""
    rows = spark.read.schema(CENTERS).parquet(f"{root}/centers").orderBy("cell").collect()
    centers = np.array([r.center for r in rows], dtype=np.float32)
    if rows:
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)

    def closeness(embedding: pd.Series) -> np.ndarray:
        if not len(centers):
            return np.zeros((len(embedding), 1), np.float32)  # without centres, all vectors share one cluster
        return np.stack([np.asarray(v, dtype=np.float32) for v in embedding]) @ centers.T

    return closeness


def search_clusters(questions: DataFrame, root: str, k: int = 10, probes: int = PROBES, min_candidates: int | None = None,
                    index_block_rows: int = INDEX_BLOCK_ROWS, question_block_rows: int = QUESTION_BLOCK_ROWS) -> DataFrame:
    """The ``k`` best stored vectors per question (``question_id``, ``embedding``) among its nearest clusters.

    A question probes ``probes`` clusters, and more until they hold
    ``min_candidates`` vectors, so each gets ``k`` passages if so many are stored.
    Scores are exact cosines. Questions with a null or zero embedding give no rows.
    """
    spark = questions.sparkSession
    closeness = _closeness(spark, root)
    sizes = {r.cell: r.n for r in spark.read.schema(SIZES).parquet(f"{root}/sizes").groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    floor = max(k, CANDIDATES_PER_RESULT * k if min_candidates is None else min_candidates)

    @F.pandas_udf("array<int>")
    def nearest(embedding: pd.Series) -> pd.Series:
        out = []
        for order in np.argsort(-closeness(embedding), axis=1, kind="stable") if len(embedding) else []:
            filled = np.array([c for c in order.tolist() if c in sizes], dtype=np.int32)
            held = np.cumsum([sizes[c] for c in filled.tolist()])
            out.append(filled[:max(probes, int(np.searchsorted(held, floor)) + 1)])
        return pd.Series(out, dtype=object)

    asked = questions.where(usable(F.col("embedding"))).select("question_id", "embedding", F.explode(nearest("embedding")).alias("cell"))
    # One row per probed cluster: how many blocks its vectors and its questions are cut into.
    probed = asked.groupBy("cell").agg(F.count("*").alias("n")).collect()
    blocks = [(r.cell, math.ceil(sizes[r.cell] / index_block_rows), math.ceil(r.n / question_block_rows)) for r in probed]
    grid = F.broadcast(spark.createDataFrame(blocks, "cell int, x_blocks int, q_blocks int"))

    def block(key: str, count: str):
        return F.pmod(F.xxhash64(key), F.col(count)).cast("int")

    def each(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    stored = spark.read.schema(VECTORS).parquet(f"{root}/vectors").where(F.col("cell").isin([r.cell for r in probed]))
    x = stored.join(grid, "cell").select("chunk_id", "embedding", "cell", block("chunk_id", "x_blocks").alias("xb"), each("q_blocks").alias("qb"))
    q = asked.join(grid, "cell").select("question_id", "embedding", "cell", block("question_id", "q_blocks").alias("qb"), each("x_blocks").alias("xb"))
    keys = ["cell", "xb", "qb"]
    return rank_candidates(x.groupBy(*keys).cogroup(q.groupBy(*keys)).applyInPandas(block_top_k(k), CANDIDATES), k)
