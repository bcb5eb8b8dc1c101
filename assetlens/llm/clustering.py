"""K-means over integer vectors, with Ptolemy's inequality to skip distances.

A few fixed pivots are chosen among the starting centroids, and each vector's
distances to them are computed once and stored. For a vector ``v``, a centroid ``c``
and two pivots ``p`` and ``q``, Ptolemy's inequality gives

    d(v, c) >= |d(v, p) * d(c, q) - d(v, q) * d(c, p)| / d(p, q)

so most centroids are ruled out without looking at their components. The bound is
rounded down by more than floating point can err, and what it leaves is compared
by exact integer distances, so the clusters are those of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.llm.storage import stored

SCALE = 256  # a component x becomes floor(SCALE * x)
LARGEST = 1 << 27  # components beyond it are cut to it, so that squared distances fit 64 bits
PIVOTS = 6
SLACK = 1e-12  # relative; the bound's own rounding errors are below 1e-14
BATCH = 4096  # vectors compared at a time


@dataclass
class Pivots:
    """Fixed reference points and their distances from each other."""

    points: np.ndarray
    pairs: list[tuple[int, int, float]]

    @classmethod
    def among(cls, candidates: np.ndarray, count: int = PIVOTS) -> Pivots:
        """Choose candidates that lie far from each other; equal ones count once."""
        chosen = [0] if len(candidates) else []
        nearest = distances(candidates, candidates[:1])[:, 0] if chosen else np.zeros(0)
        while chosen and len(chosen) < count and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(candidates, candidates[chosen[-1:]])[:, 0])
        points = candidates[chosen]
        apart = distances(points, points)
        return cls(points, [(p, q, apart[p, q]) for p, q in combinations(range(len(points)), 2)])


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors from one point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances between all vectors and a few points."""
    return np.sqrt(np.stack([squared(vectors, p) for p in points], axis=1).astype(np.float64)) if len(points) else np.zeros((len(vectors), 0))


def lower_bounds(to_pivots: np.ndarray, centroids_to_pivots: np.ndarray, pivots: Pivots) -> np.ndarray:
    """For each vector and centroid, a distance that they have at least."""
    bounds = np.zeros((len(to_pivots), len(centroids_to_pivots)))
    for p, q, apart in pivots.pairs:
        one = np.outer(to_pivots[:, p], centroids_to_pivots[:, q])
        other = np.outer(to_pivots[:, q], centroids_to_pivots[:, p])
        np.maximum(bounds, (np.abs(one - other) - SLACK * (one + other)) / apart, out=bounds)
    return bounds * (1 - SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and the exact squared distance; the smaller number wins a tie."""
    bounds = lower_bounds(to_pivots, distances(centroids, pivots.points), pivots)
    found = np.full(bounds.shape, np.iinfo(np.int64).max)
    guess = bounds.argmin(axis=1)
    rows = np.arange(len(vectors))
    apart = vectors - centroids[guess]
    best = found[rows, guess] = np.einsum("ij,ij->i", apart, apart)
    for i, centroid in enumerate(centroids):
        at = np.flatnonzero((bounds[:, i] ** 2 <= best) & (guess != i))
        found[at, i] = squared(vectors[at], centroid)
        best[at] = np.minimum(best[at], found[at, i])
    cluster = found.argmin(axis=1)
    return cluster, found[rows, cluster]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(kind) if len(column) else np.zeros((0, 0), kind)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            yield batch.slice(start, BATCH)


def integer_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Rows of ``vec_id`` and ``v``, the scaled components, for vectors of ``width`` finite components."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    scaled = F.transform(x, lambda c: F.greatest(F.least(F.floor(c.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return vectors.where((F.size(x) == width) & finite).select("vec_id", scaled.alias("v"))


def starting_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose identifiers have the smallest SHA-256 together with ``seed``; null identifiers come last."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(rank.asc_nulls_last(), "v").limit(k).select("v").collect()
    return np.array([r.v for r in rows], dtype=np.int64)


def _with_pivot_distances(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            apart = distances(_matrix(batch["v"], np.int64), pivots.points)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(apart.ravel()), apart.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], lists], names=["vec_id", "v", "to_pivots"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(add, f"vec_id {kind}, v array<int>, to_pivots array<double>")


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: Pivots) -> np.ndarray:
    """Centroids after one round: the floored mean of each cluster, added up within every task first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in _pieces(batches):
            v = _matrix(batch["v"], np.int64)
            cluster, _ = nearest(v, _matrix(batch["to_pivots"], np.float64), centroids, pivots)
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            sums[present] += np.add.reduceat(v[order], first, axis=0)
            sizes += np.bincount(cluster, minlength=len(centroids))
        cluster, place = np.divmod(np.arange(sums.size), sums.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums.ravel()), pa.array(sizes[cluster])],
                                         names=["cluster", "place", "total", "size"])

    # As many rows as the centroids have components, whatever the number of vectors.
    totals = (vectors.select("v", "to_pivots").mapInArrow(add_up, "cluster long, place long, total long, size long")
              .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).where("size > 0"))
    moved = centroids.copy()
    for cluster, place, total, size in totals.collect():
        moved[cluster, place] = total // size
    return moved


def _assigned(vectors: DataFrame, centroids: np.ndarray, pivots: Pivots) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            cluster, apart = nearest(_matrix(batch["v"], np.int64), _matrix(batch["to_pivots"], np.float64), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(apart)],
                                             names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) and return their clusters and the centroids.

    The first result has ``vec_id``, ``cluster`` and ``distance`` (squared, in scaled
    units) per vector, the second ``cluster`` and ``centroid`` for each of the ``k``
    centroids. Vectors that are null, of another width, or hold nulls or values that are not finite
    are left out. Repeated rows count each time; fewer than ``k`` vectors give as many
    clusters, and no vectors give empty results. Clusters without vectors stay where they are.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors, width)
    centroids = starting_centroids(whole, k, seed)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), spark.createDataFrame([], "cluster int, centroid array<long>")
    pivots = Pivots.among(centroids)
    ready = stored(_with_pivot_distances(whole, pivots), "pivot_distances")
    for _ in range(rounds):
        centroids = _moved(ready, centroids, pivots)
    table = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    return stored(_assigned(ready, centroids, pivots), "vector_clusters"), table
