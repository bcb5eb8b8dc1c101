"""Edited files, several embedding models and model calls that fail; all files, replies and models are made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from assetlens.operators import extraction
from assetlens.operators.embedding import EmbeddingModel, embed_text
from assetlens.plans.search import choose_embedding_model, index_revisions
from assetlens.sources import versions
from assetlens.sources.vector_index import VectorIndex


def page(*words: str) -> bytearray:
    return bytearray(("<html><body><h1>Pumps</h1><p>" + " ".join(words) + "</p></body></html>").encode())


def test_revisions_replace_passages_and_failures_leave_them(spark, tmp_path):
    long = [f"w{i}" for i in range(500)]
    files = [("/l/edited.html", 1, page(*long)), ("/l/edited.html", 2, page(*long[:450], *(["new"] * 50))), ("/l/edited.html", 3, bytearray()),
             ("/l/same.html", 1, page("a", "b")), ("/l/same.html", 2, page("a", "b")), ("/l/shorter.html", 1, page(*long)),
             ("/l/shorter.html", 2, page(*long[:50])), ("/l/broken.pdf", 1, bytearray(b"%PDF-1.7 scan"))]
    rows = [(path, dt.datetime(2026, 1, day), len(content), content) for path, day, content in files]
    table = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
    got = {r.path: tuple(r[1:]) for r in index_revisions(table, str(tmp_path)).collect()}
    assert got["/l/same.html"] == (2, 0, 1, 0, 0, 0) and got["/l/broken.pdf"] == (1, 1, 0, 0, 0, 0)
    assert got["/l/edited.html"][:2] == (3, 1) and got["/l/edited.html"][3:5] == (0, 0) and 0 < got["/l/edited.html"][5] < got["/l/edited.html"][2]
    assert got["/l/shorter.html"][2:4] == (1, 0) and got["/l/shorter.html"][4] > 0
    index = VectorIndex(spark, f"{tmp_path}/index")
    assert index.current().count() == sum(r[2] for r in got.values())
    version = index.version()
    assert {r.path: tuple(r[1:]) for r in index_revisions(table, str(tmp_path)).collect()} == got and index.version() == version


def test_best_model_goes_into_service_whole(spark, sf_dir, tmp_path):
    rows = choose_embedding_model(spark, sf_dir, str(tmp_path)).collect()
    best = [r for r in rows if r.chosen]
    assert len(rows) == 2 and len(best) == 1 and best[0].mean_ndcg == max(r.mean_ndcg for r in rows)
    service = versions.in_service(spark, f"{tmp_path}/in_service")
    index = VectorIndex(spark, service.folder)
    assert {r.embedding_model for r in index.current().select("embedding_model").distinct().collect()} == {best[0].embedding_model}
    version = index.version()
    again = choose_embedding_model(spark, sf_dir, str(tmp_path)).collect()
    assert [(r.embedding_model, r.passages, r.chosen) for r in again] == [(r.embedding_model, r.passages, r.chosen) for r in rows]
    assert index.version() == version and versions.in_service(spark, f"{tmp_path}/in_service") == service


def test_word_vector_model_gives_every_text_a_vector(spark):
    words = spark.createDataFrame([("red", [1.0, 0.0]), ("pump", [0.0, 3.0])], "word string, vector array<float>")
    texts = spark.createDataFrame([("Red pump",), ("Red pump",), ("none",), (None,)], "t string")
    got = embed_text(texts, "t", EmbeddingModel("words", words=words), "v").collect()
    assert len(got) == 4 and all(np.allclose(r.v, [0.5, 1.5] if r.t == "Red pump" else [0, 0]) for r in got)


GOOD = '{"equipment_name": "Pump"}'
PROMPTS = "file_path string, prompt string"


def test_files_are_asked_until_a_reply_is_usable(spark, tmp_path):
    prompts = spark.createDataFrame([(f, "?") for f in "abcd"], PROMPTS)
    replies = [("a", 1, GOOD), ("a", 2, "later"), ("b", 3, None), ("b", 4, "[]"), ("b", 5, GOOD), ("c", 6, None), ("x", 7, GOOD)]
    log = spark.createDataFrame([(f, i, "equipment", i, r) for f, i, r in replies], "file_path string, reply_id long, field_set string, replied_at int, reply string")
    runs = 0
    while extraction.ask_unanswered(prompts, extraction.recorded_model(log), str(tmp_path)):
        runs += 1
    got = {r.file_path: tuple(r[1:]) for r in extraction.usable_replies(prompts, str(tmp_path)).collect()}
    assert runs == 3 and got == {"a": (1, 1, GOOD), "b": (3, 5, GOOD), "c": (1, None, None), "d": (0, None, None)}


def test_an_outage_only_delays_the_reply(spark, tmp_path):
    prompts = spark.createDataFrame([("a", "first"), ("b", "second")], PROMPTS)

    def down_for_one(texts):
        if "second" in texts:
            raise ConnectionError
        return [GOOD for _ in texts]

    log = str(tmp_path)
    assert extraction.ask_unanswered(prompts, extraction.live_model(down_for_one), log)
    assert extraction.usable_replies(prompts, log).where(F.col("reply").isNotNull()).count() == 1
    assert extraction.ask_unanswered(prompts, extraction.live_model(lambda texts: [GOOD for _ in texts]), log)
    assert {r.file_path: r.calls for r in extraction.usable_replies(prompts, log).where(F.col("reply").isNotNull()).collect()} == {"a": 1, "b": 2}
