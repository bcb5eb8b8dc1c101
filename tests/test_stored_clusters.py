"""Search over vectors stored by cluster, against exact search; all vectors are made up for the test."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from assetlens.operators import retrieval
from assetlens.operators.stored_clusters import add_vectors, search_clusters, store_clusters
from assetlens.plans import search

VECTOR = "chunk_id string, embedding array<float>"
QUESTION = "question_id long, embedding array<float>"


def around(axes, seed: int, spread: float = 0.05) -> np.ndarray:
    """A vector near each of the given coordinate axes."""
    return np.eye(8)[list(axes)] + np.random.default_rng(seed).normal(0, spread, (len(axes), 8))


def rows(prefix: str, vectors: np.ndarray) -> list:
    return [(f"{prefix}{i:04d}", v.tolist()) for i, v in enumerate(vectors)]


def triples(found) -> set:
    return {(r.question_id, r.rank, r.chunk_id) for r in found.collect()}


def test_only_probed_clusters_are_read_and_nothing_is_fitted(spark, tmp_path, monkeypatch):
    vectors = spark.createDataFrame(rows("c", around([i % 8 for i in range(400)], 1)), VECTOR)
    questions = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(around([2, 2, 2], 2))] + [(8, None), (9, [0.0] * 8)], QUESTION)
    store_clusters(vectors, f"{tmp_path}/i")
    monkeypatch.setattr(KMeans, "fit", lambda *_: pytest.fail("a search must not fit clusters"))
    want = triples(retrieval.exact_top_k(questions, vectors, 5))
    assert triples(search_clusters(questions, f"{tmp_path}/i", 5, probes=20)) == want
    # Clusters of other axes are made unreadable: a search that probes the ten nearest vectors never opens them.
    opened = {r.cell for r in spark.read.parquet(f"{tmp_path}/i/vectors").where("embedding[2] > 0.5").select("cell").distinct().collect()}
    spoiled = [p for p in Path(tmp_path, "i/vectors").rglob("*.parquet") if int(p.parent.name.split("=")[1]) not in opened]
    for file in spoiled:
        file.write_bytes(b"unreadable")
    assert spoiled and triples(search_clusters(questions, f"{tmp_path}/i", 5, probes=len(opened), min_candidates=10)) == want


def test_later_batches_join_their_clusters_once(spark, tmp_path):
    first, later = rows("a", around([i % 4 for i in range(90)], 3)), rows("b", around([i % 8 for i in range(60)], 4))
    store_clusters(spark.createDataFrame(first + first[:5] + [("z", None), ("y", [0.0] * 8), (None, [1.0] * 8)], VECTOR), f"{tmp_path}/i")
    batch = spark.createDataFrame(later + first[:20], VECTOR)
    for _ in range(2):
        add_vectors(batch, f"{tmp_path}/i", 1)
    everything = spark.createDataFrame(first + later, VECTOR)
    questions = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(around(range(8), 5))], QUESTION)
    found = search_clusters(questions, f"{tmp_path}/i", 7, probes=99, index_block_rows=6, question_block_rows=3)
    assert triples(found) == triples(retrieval.exact_top_k(questions, everything, 7))
    assert search_clusters(questions, f"{tmp_path}/i", 500, probes=1).count() == 8 * 150


def test_empty_index_takes_vectors_later(spark, tmp_path):
    questions = spark.createDataFrame([(1, [1.0, 0.0])], QUESTION)
    store_clusters(spark.createDataFrame([], VECTOR), f"{tmp_path}/i")
    assert search_clusters(questions, f"{tmp_path}/i").count() == 0
    add_vectors(spark.createDataFrame([("a", [1.0, 1.0])], VECTOR), f"{tmp_path}/i", 1)
    assert triples(search_clusters(questions, f"{tmp_path}/i")) == {(1, 1, "a")}
    assert search_clusters(questions.where("false"), f"{tmp_path}/i").count() == 0


def test_recall_on_the_library(spark, sf_dir):
    want, got = triples(search.retrieve_passages(spark, sf_dir)), triples(search.retrieve_from_clusters(spark, sf_dir))
    assert len(got) == len(want)
    assert len({(q, c) for q, _, c in got} & {(q, c) for q, _, c in want}) >= 0.9 * len(want)
