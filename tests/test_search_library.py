"""Landed library files become searchable, and only new passages are embedded."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from assetlens.operators.embedding import DEFAULT_MODEL, EmbeddingModel
from assetlens.operators.word_vectors import embed_words
from assetlens.plans.search import WORD_MODEL, search_library
from assetlens.session import checkpoint_root
from assetlens.sources.tables import read_table
from assetlens.sources.vector_index import VectorIndex
from assetlens.streaming import index_sync


def test_text_vectors_are_the_mean_of_their_known_words(spark):
    words = spark.createDataFrame([("red", [1.0, 0.0]), ("pump", [0.0, 3.0])], "word string, vector array<float>")
    texts = spark.createDataFrame([(1, "Red, red PUMP-x"), (2, "unknown"), (3, None), (4, "")], "id long, text string")
    got = {r.id: r.embedding for r in embed_words(texts, words, "id", "text").collect()}
    assert set(got) == {1} and np.allclose(got[1], [2 / 3, 1])


def test_best_passages_and_reruns(spark, sf_dir):
    root = f"{checkpoint_root(spark)}/tests/library/{uuid.uuid4().hex}"
    rows = search_library(spark, sf_dir, root).collect()
    vectors = {r.word: np.array(r.vector) for r in read_table(spark, sf_dir, "word_vectors").where(F.col("model") == WORD_MODEL).collect()}

    def embedded(text):
        known = [vectors[w] for w in re.findall(r"[^\W_]+", text.lower()) if w in vectors]
        mean = np.mean(known, axis=0) if known else np.zeros(64)
        return mean / (np.linalg.norm(mean) or 1)

    index = {r.chunk_id: embedded(r.chunk_to_embed) for r in spark.read.parquet(f"{root}/chunks").collect()}
    ids, matrix = list(index), np.stack(list(index.values()))
    found = defaultdict(dict)
    for r in rows:
        found[r.question_id][r.rank] = r
        assert r.source_uri and r.pages
    for q in read_table(spark, sf_dir, "search_questions").collect():
        vector = embedded(q.question)
        scores = sorted(matrix @ vector, reverse=True)[:10] if vector.any() else []
        assert np.allclose([found[q.question_id][i + 1].score for i in range(len(scores))], scores, atol=1e-5)
        assert all(abs(index[r.chunk_id] @ vector - r.score) < 1e-5 for r in found[q.question_id].values())
    batches = spark.read.parquet(f"{root}/index").select("_batch_id").distinct().count()
    assert sorted(map(str, search_library(spark, sf_dir, root).collect())) == sorted(map(str, rows))
    assert spark.read.parquet(f"{root}/index").select("_batch_id").distinct().count() == batches and len(ids) == len(set(ids))


def test_an_index_takes_vectors_of_its_own_model_only(spark):
    index = VectorIndex(spark, f"{checkpoint_root(spark)}/tests/models/{uuid.uuid4().hex}")
    chunks = spark.createDataFrame([("a", "one pump")], "chunk_id string, chunk_to_embed string")
    index_sync.get_or_create_index(index, chunks, "passages")
    other = EmbeddingModel("other", column=lambda text: F.array(F.length(text).cast("float")))
    with pytest.raises(ValueError, match="other"):
        index_sync.sync_index(index, chunks, other)
    assert [r.embedding_model for r in index_sync.sync_index(index, chunks).collect()] == [DEFAULT_MODEL.name]
