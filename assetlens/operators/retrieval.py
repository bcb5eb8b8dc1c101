"""Top-k passage retrieval by cosine similarity.

Exact search compares every question with every index vector, but never
materialises pairs as rows. Questions and index rows are hashed into blocks;
each (question block, index block) cell is one cogrouped task that scores its
block with one matrix product in NumPy and emits only its k best candidates
per question. A final window keeps the k best per question over all index
blocks. Blocks are scored for a few questions at a time, so a task holds a fixed
number of scores, hashing keeps blocks even, and no side is collected to the driver.

Approximate search (IVF) clusters the index with Spark ML k-means, scores a
question only against the index rows of its nearest clusters, and splits any
large cluster into index blocks the same way, so a dominant cluster never
lands in one task.

Ranking: scores are compared after rounding to ``SCORE_DECIMALS`` places, so
scores that agree to 1e-9 count as tied and are ordered by ``chunk_id``;
the reported score is the unrounded cosine in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.functions.vectors import usable

SCORE_DECIMALS = 9
INDEX_BLOCK_ROWS = 20_000
QUESTION_BLOCK_ROWS = 2_000
SCORES_AT_ONCE = 2_000_000  # 16 MB of doubles

CANDIDATES = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("chunk_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("_key", T.DoubleType()),
])


def _matrix(vectors: pd.Series) -> np.ndarray:
    if vectors.empty:
        return np.zeros((0, 0))
    m = np.stack(vectors.to_numpy()).astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", m, m))[:, None]
    m /= np.where(norms == 0, 1.0, norms)
    return m


def block_top_k(k: int):
    """Cogroup function: the k best index rows of one block for each question of one block."""

    def score(index: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        if index.empty or questions.empty:
            return pd.DataFrame({"question_id": pd.Series([], dtype="int64"), "chunk_id": pd.Series([], dtype=object),
                                 "score": pd.Series([], dtype="float64"), "_key": pd.Series([], dtype="float64")})
        x = _matrix(index["embedding"])
        q = _matrix(questions["embedding"])
        ids = index["chunk_id"].to_numpy()
        take = min(k, x.shape[0])
        out_q, out_c, out_s, out_k = [], [], [], []
        qids = questions["question_id"].to_numpy()
        step = max(1, SCORES_AT_ONCE // x.shape[0])
        for first in range(0, q.shape[0], step):
            sims = q[first:first + step] @ x.T
            keys = np.round(sims, SCORE_DECIMALS)
            for row, kr in enumerate(keys):
                if take < x.shape[0]:
                    # Everything scoring at least the take-th best key competes (ties included).
                    cut = np.partition(kr, x.shape[0] - take)[x.shape[0] - take]
                    cand = np.nonzero(kr >= cut)[0]
                else:
                    cand = np.arange(x.shape[0])
                order = np.lexsort((ids[cand], -kr[cand]))[:take]
                best = cand[order]
                out_q.extend([qids[first + row]] * len(best))
                out_c.extend(ids[best].tolist())
                out_s.extend(sims[row, best].tolist())
                out_k.extend(kr[best].tolist())
        return pd.DataFrame({"question_id": np.asarray(out_q, dtype="int64"), "chunk_id": out_c,
                             "score": np.asarray(out_s, dtype="float64"), "_key": np.asarray(out_k, dtype="float64")})

    return score


def _blocks(rows: int, per_block: int) -> int:
    return max(1, math.ceil(rows / per_block))


def _block(column: str, blocks: Column) -> Column:
    """The block of a row, an int like the numbers it meets: cogrouped keys of two types go to different tasks."""
    return F.pmod(F.xxhash64(column), blocks).cast("int")


def rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the k best candidates per question: score (rounded) descending, then ``chunk_id``.

    The rounded score is the ``_key`` the scoring tasks computed, so the final
    ranking orders ties exactly as the per-block selection did.
    """
    w = Window.partitionBy("question_id").orderBy(F.col("_key").desc(), F.col("chunk_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("question_id", F.col("rank").cast("int"), "chunk_id", "score")
    )


def _score_grid(questions: DataFrame, index: DataFrame, k: int, q_blocks: int, x_blocks: int) -> DataFrame:
    """Cogroup question blocks with index blocks and emit per-block top-k candidates."""
    x = index.select("chunk_id", "embedding").withColumns({
        "_xb": _block("chunk_id", F.lit(x_blocks)),
        "_qb": F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))),
    })
    q = questions.select("question_id", "embedding").withColumns({
        "_qb": _block("question_id", F.lit(q_blocks)),
        "_xb": F.explode(F.sequence(F.lit(0), F.lit(x_blocks - 1))),
    })
    keys = ["_qb", "_xb"]
    return x.groupBy(*keys).cogroup(q.groupBy(*keys)).applyInPandas(block_top_k(k), CANDIDATES)


def _scan_with_questions(questions: DataFrame, index: DataFrame, k: int, index_block_rows: int) -> DataFrame:
    """Score every index partition in place against one broadcast block of questions.

    The question block is at most ``question_block_rows`` vectors (checked by
    the caller), so the broadcast has a fixed bound. Each partition scores its
    rows in sub-blocks of ``index_block_rows``, holds only the k best per
    question so far and emits them at its end: index rows are never shuffled.
    """
    rows = questions.select("question_id", "embedding").collect()
    block = pd.DataFrame({"question_id": [r.question_id for r in rows], "embedding": [r.embedding for r in rows]})
    shared = index.sparkSession.sparkContext.broadcast(block)
    score = block_top_k(k)

    def scan(batches):
        q = shared.value
        best, pending, held = None, [], 0

        def merged():
            found = pd.concat([best, score(pd.concat(pending, ignore_index=True), q)], ignore_index=True)
            found = found.sort_values(["question_id", "_key", "chunk_id"], ascending=[True, False, True])
            return found.groupby("question_id", sort=False).head(k)

        for pdf in batches:
            pending.append(pdf)
            held += len(pdf)
            if held >= index_block_rows:
                best = merged()
                pending, held = [], 0
        if pending:
            best = merged()
        if best is not None:
            yield best

    return index.select("chunk_id", "embedding").mapInPandas(scan, CANDIDATES)


def exact_top_k(questions: DataFrame, index: DataFrame, k: int = 10,
                index_block_rows: int = INDEX_BLOCK_ROWS, question_block_rows: int = QUESTION_BLOCK_ROWS) -> DataFrame:
    """Exact top-k index rows per question by cosine similarity.

    ``questions`` has ``question_id, embedding``; ``index`` has ``chunk_id,
    embedding``. Questions with a NULL or zero embedding give no rows; zero
    index vectors are never returned. When the questions fit in one block they
    are broadcast into a scan of the index; otherwise question blocks and index
    blocks meet in cogrouped tasks. Block counts come from row counts.
    """
    q = questions.where(usable(F.col("embedding")))
    x = index.where(usable(F.col("embedding")))
    n_questions = q.count()
    if n_questions <= question_block_rows:
        return rank_candidates(_scan_with_questions(q, x, k, index_block_rows), k)
    q_blocks = _blocks(n_questions, question_block_rows)
    x_blocks = _blocks(x.count(), index_block_rows)
    return rank_candidates(_score_grid(q, x, k, q_blocks, x_blocks), k)


def retrieve(index: DataFrame, questions: DataFrame, k: int = 10, citations: DataFrame | None = None) -> DataFrame:
    """Exact top-k passages per question, with ``source_uri`` and ``chunk_pages`` when ``citations`` is given."""
    top = exact_top_k(questions, index, k)
    return with_citations(top, citations) if citations is not None else top


def with_citations(top: DataFrame, citations: DataFrame) -> DataFrame:
    """Attach ``source_uri`` and ``chunk_pages`` per chunk (NULL when the chunk left the source)."""
    return top.join(citations, "chunk_id", "left").select(
        "question_id", "rank", "chunk_id", "score", "source_uri", "chunk_pages"
    )


def approximate_top_k(questions: DataFrame, index: DataFrame, k: int = 10, clusters: int | None = None,
                      probes: int | None = None, index_block_rows: int = INDEX_BLOCK_ROWS,
                      question_block_rows: int = QUESTION_BLOCK_ROWS, seed: int = 7,
                      min_candidates: int | None = None, max_clusters: int = 16_384) -> DataFrame:
    """Approximate top-k by an inverted-file search over k-means clusters of the index.

    ``clusters`` defaults to about the square root of the index size (at most
    ``max_clusters``) and
    ``probes`` to a quarter of the clusters. A question probes its nearest
    clusters, and keeps probing until they hold at least ``min_candidates``
    index rows (default 50 k), so small indexes are searched nearly in full
    and every question returns ``min(k, usable index rows)`` passages.
    Returned scores are exact cosines of the returned pairs.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    q = questions.where(usable(F.col("embedding")))
    x = index.where(usable(F.col("embedding")))
    n = x.count()
    if n == 0:
        return exact_top_k(q, x, k, index_block_rows, question_block_rows)
    # Centroids travel with every probing task, so their number is capped.
    c = min(clusters or max(1, int(round(math.sqrt(n)))), max_clusters)
    p = probes or max(1, math.ceil(c / 4))
    floor = max(k, min_candidates if min_candidates is not None else 50 * k)
    x = x.withColumn("_norm", F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, y: a + y * y)))
    unit = F.transform("embedding", lambda v: v / F.col("_norm"))
    # k-means reads its input once per iteration: keep the unit vectors in memory or on local disk for the fit.
    train = x.select(array_to_vector(unit).alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    km = KMeans(k=c, seed=seed, maxIter=10, initMode="random", featuresCol="features", predictionCol="cell").fit(train)
    train.unpersist()
    centers = np.stack([np.asarray(v, dtype=np.float64) for v in km.clusterCenters()])
    cells = km.transform(x.select("chunk_id", "embedding", array_to_vector(unit).alias("features")))
    cells = cells.select("chunk_id", "embedding", F.col("cell").cast("int").alias("cell"))
    # Per-cell sizes: one small row per cluster, bounded by the cluster count.
    per_cell = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "blocks", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(index_block_rows))).cast("long"))
    per_cell = per_cell.collect()
    sizes = {r.cell: r.n for r in per_cell}
    blocks_of = {r.cell: r.blocks for r in per_cell}
    size_arr = np.array([sizes.get(i, 0) for i in range(len(centers))])
    block_arr = np.array([blocks_of.get(i, 0) for i in range(len(centers))])
    cell_block = T.ArrayType(T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("block", T.LongType())]))
    norms = np.linalg.norm(centers, axis=1)
    unit_centers = centers / np.where(norms == 0, 1.0, norms)[:, None]

    @F.pandas_udf(cell_block)
    def probe(vectors: pd.Series) -> pd.Series:
        m = _matrix(vectors)
        sims = m @ unit_centers.T
        out = []
        for row in sims:
            order = np.argsort(-row, kind="stable")
            chosen, held = [], 0
            for i, cell in enumerate(order):
                if i >= p and held >= floor:
                    break
                if size_arr[cell] == 0:
                    continue
                chosen.append(int(cell))
                held += int(size_arr[cell])
            out.append([{"cell": cl, "block": b} for cl in chosen for b in range(int(block_arr[cl]))])
        return pd.Series(out)

    # A large cluster is split into several index blocks; the per-cluster block
    # counts are a table of at most ``max_clusters`` rows, joined by broadcast.
    block_counts = cells.sparkSession.createDataFrame(
        [(int(c), int(b)) for c, b in blocks_of.items()], "cell int, blocks long")
    cells = cells.join(F.broadcast(block_counts), "cell").withColumn(
        "_xb", _block("chunk_id", F.col("blocks"))).drop("blocks")
    qp = q.select("question_id", "embedding", probe(F.col("embedding")).alias("_probes"))
    q_blocks = _blocks(q.count(), question_block_rows)
    xq = cells.withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
    qq = qp.withColumn("_qb", _block("question_id", F.lit(q_blocks))).select(
        "question_id", "embedding", "_qb", F.explode("_probes").alias("_p")
    ).select("question_id", "embedding", "_qb", F.col("_p.cell").alias("cell"), F.col("_p.block").cast("int").alias("_xb"))
    keys = ["_qb", "cell", "_xb"]
    candidates = xq.groupBy(*keys).cogroup(qq.groupBy(*keys)).applyInPandas(block_top_k(k), CANDIDATES)
    return rank_candidates(candidates, k)
