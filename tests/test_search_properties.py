"""Index lifecycle, sync, streams, retrieval, parsing and chunking: properties on real and built rows."""

from __future__ import annotations

import json
import tracemalloc
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assetlens.operators import chunks as C
from assetlens.operators import retrieval as R
from assetlens.operators.parsing import parse_bytes, parse_documents
from assetlens.operators.prepare import prepare_search
from assetlens.plans import search as S
from assetlens.session import checkpoint_root
from assetlens.sources.tables import read_table
from assetlens.sources.vector_index import IndexDefinition, VectorIndex
from assetlens.streaming import index_sync


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_sync_reembeds_exactly_the_changes_and_rerun_does_nothing(spark, sf_dir):
    changes = {r.chunk_id: r.change_type for r in S.index_changes(spark, sf_dir).collect()}
    index = VectorIndex(spark, fresh(spark, "sync"))
    index_sync.adopt_index(index, read_table(spark, sf_dir, "index_vectors"), IndexDefinition("i"))
    before = {r.chunk_id: r for r in index.current().collect()}
    chunks = S.chunk_rows(spark, sf_dir)
    after = {r.chunk_id: r for r in index_sync.sync_index(index, chunks).collect()}
    source_ids = {r.chunk_id for r in chunks.select("chunk_id").distinct().collect()}
    assert set(after) == source_ids
    assert {c for c, r in after.items() if r.reembedded} == {c for c, t in changes.items() if t in ("insert", "update")}
    for c, r in after.items():
        if not r.reembedded:
            assert list(r.embedding) == list(before[c].embedding)
    version = index.version()
    again = index_sync.sync_index(index, chunks)
    assert index.version() == version
    assert again.count() == len(after)


def test_continuous_sync_equals_on_demand_sync(spark, sf_dir):
    on_demand = {r.chunk_id: (r.chunk_to_embed, r.reembedded) for r in S.sync_search_index(spark, sf_dir).collect()}
    streamed = {r.chunk_id: (r.chunk_to_embed, r.reembedded) for r in S.continuous_index_sync(spark, sf_dir).collect()}
    assert streamed == on_demand


def test_replayed_batch_changes_nothing(spark, sf_dir):
    index = VectorIndex(spark, fresh(spark, "replay"))
    index_sync.adopt_index(index, read_table(spark, sf_dir, "index_vectors"), IndexDefinition("i"))
    chunks = index.current().select("chunk_id", F.concat("chunk_to_embed", F.lit(" (revised)")).alias("chunk_to_embed"))
    chunks.write.parquet(f"{index.root}/landing")
    start, seen = index.version(), []
    for checkpoint in "ab":  # a new checkpoint applies every batch again
        stream = spark.readStream.schema(chunks.schema).parquet(f"{index.root}/landing")
        index_sync.continuous_sync(index, stream, f"{index.root}/{checkpoint}").awaitTermination()
        seen.append((index.version(), sorted(map(str, index.current().collect()))))
    assert seen[0] == seen[1] and seen[0][0] > start


def test_index_lifecycle(spark, sf_dir):
    index = VectorIndex(spark, fresh(spark, "life"))
    with pytest.raises(LookupError):
        index.describe()
    index.drop()  # dropping an absent index succeeds
    chunks = S.chunk_rows(spark, sf_dir)
    with pytest.raises(ValueError):
        index_sync.get_or_create_index(index, chunks, "idx", mode="sometimes")
    index_sync.get_or_create_index(index, chunks, "idx", mode="continuous")
    index_sync.get_or_create_index(index, chunks, "other", mode="sometimes")  # existing index wins
    d = index.describe().first()
    assert (d.name, d.mode, d.key) == ("idx", "CONTINUOUS", "chunk_id")
    index.drop()
    with pytest.raises(LookupError):
        index.describe()


def test_exact_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(60, 8)).astype("float32")
    vecs[5] = vecs[4]  # identical vectors tie; the lower chunk id ranks first
    vecs[7] = 0.0  # zero vectors are never returned
    index = spark.createDataFrame([(f"c{i:03d}", v.tolist()) for i, v in enumerate(vecs)], "chunk_id string, embedding array<float>")
    qs = rng.normal(size=(7, 8)).astype("float32")
    questions = spark.createDataFrame([(i, q.tolist()) for i, q in enumerate(qs)] + [(99, None), (98, [0.0] * 8)],
                                      "question_id long, embedding array<float>")
    got = R.exact_top_k(questions, index, k=5, index_block_rows=13, question_block_rows=3).collect()
    scanned = R.exact_top_k(questions, index.repartition(4), k=5, index_block_rows=13, question_block_rows=100).collect()
    norms = np.linalg.norm(vecs, axis=1, keepdims=True)
    unit = vecs / np.where(norms == 0, 1.0, norms)
    want = set()
    for qi, q in enumerate(qs):
        s = unit @ (q / np.linalg.norm(q))
        order = sorted((i for i in range(60) if i != 7), key=lambda i: (-round(float(s[i]), 9), f"c{i:03d}"))[:5]
        want |= {(qi, rank + 1, f"c{i:03d}") for rank, i in enumerate(order)}
    assert {(r.question_id, r.rank, r.chunk_id) for r in got} == want
    assert {(r.question_id, r.rank, r.chunk_id) for r in scanned} == want


def test_blocks_of_questions_and_index_meet_in_every_task(spark):
    rng = np.random.default_rng(5)
    rows = lambda n: rng.normal(size=(n, 4)).astype("float32").tolist()
    index = spark.createDataFrame([(f"c{i:03d}", v) for i, v in enumerate(rows(80))], "chunk_id string, embedding array<float>")
    questions = spark.createDataFrame(list(enumerate(rows(20))), "question_id long, embedding array<float>")
    triples = lambda df: {(r.question_id, r.rank, r.chunk_id) for r in df.collect()}
    want = triples(R.exact_top_k(questions, index, k=3))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # as with tables too large for one task
    try:
        assert triples(R.exact_top_k(questions, index, k=3, index_block_rows=20, question_block_rows=5)) == want
        assert triples(R.approximate_top_k(questions, index, k=3, clusters=2, probes=2, index_block_rows=20, question_block_rows=5)) == want
    finally:
        spark.conf.set(coalesce, before)


def test_scores_held_at_once_do_not_grow_with_the_blocks():
    rng = np.random.default_rng(6)
    rows = lambda n: list(rng.normal(size=(n, 4)).astype("float32"))
    index = pd.DataFrame({"chunk_id": [f"c{i:05d}" for i in range(20_000)], "embedding": rows(20_000)})
    questions = pd.DataFrame({"question_id": range(500), "embedding": rows(500)})
    tracemalloc.start()
    try:
        found = R.block_top_k(3)(index, questions)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 1500
    assert peak < 80_000_000  # all scores at once take 80 MB, and as much again when rounded


def test_approximate_retrieval_recall_and_counts(spark, sf_dir):
    exact = S.retrieve_passages(spark, sf_dir).collect()
    approx = S.approximate_retrieval(spark, sf_dir).collect()
    e, a = {}, {}
    for r in exact:
        e.setdefault(r.question_id, set()).add(r.chunk_id)
    for r in approx:
        a.setdefault(r.question_id, set()).add(r.chunk_id)
    assert set(a) == set(e)
    assert np.mean([len(e[q] & a[q]) / len(e[q]) for q in e]) >= 0.9
    assert all(len(a[q]) == len(e[q]) for q in e)


def _pdf(lines_per_page):
    # A minimal text PDF made up for the test.
    parts = [b"%PDF-1.4\n1 0 obj << /Type /Catalog /Pages 2 0 R >> endobj\n"]
    for n, lines in enumerate(lines_per_page):
        body = b"BT /F1 10 Tf 50 780 Td 12 TL " + b" ".join(
            b"(" + ln.encode("utf-8").replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)") + b") Tj T*"
            for ln in lines) + b" ET"
        parts.append(b"%d 0 obj << /Length %d >> stream\n" % (n + 3, len(body)) + body + b"\nendstream endobj\n")
    parts.append(b"trailer << /Root 1 0 R >>\n%%EOF\n")
    return b"".join(parts)


def test_parser_round_trip_and_failures():
    pages = [["Certification Report (draft)", "Weight: 12.5 kg ± 0.1"], ["Operating range −20°C to 60°C"]]
    doc = parse_bytes(_pdf(pages), "/x/report.pdf")
    assert doc["error_status"] is None and len(doc["document"]["pages"]) == 2
    assert [e["content"] for e in doc["document"]["elements"]] == [ln for page in pages for ln in page]
    assert parse_bytes(b"", "/x/empty.pdf")["error_status"]["error_code"] == "EMPTY_FILE"
    assert parse_bytes(b"%PDF-1.7\n\x8f\x11garbage", "/x/scan.pdf")["error_status"] is not None
    assert parse_bytes(b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1rest", "/x/old.doc")["error_status"] is not None
    html = b"<html><body><h1>T</h1><p>Hello</p><table><tr><th>A</th></tr><tr><td>1</td></tr></table><img alt='Wiring'></body></html>"
    kinds = [e["type"] for e in parse_bytes(html, "/x/a.html")["document"]["elements"]]
    assert kinds == ["section_header", "text", "table", "figure"]


def test_all_text_of_a_page_reaches_its_passages(spark):
    page = ("<!-- " + "note " * 200 + "--><html><body>Loose <b>te</b>xt<div>in a box, 1 < 2</div><script>no()</script><p>One<br>two</p>"
            "<table><tr><td>Weight</td><td>5&nbsp;kg</td></tr></table>tail &amp; end</body></html>").encode()
    elements = parse_bytes(page, "/x/a.html")["document"]["elements"]
    assert [e["content"] for e in elements if e["type"] == "text"] == ["Loose text", "in a box, 1 < 2", "One two", "tail & end"]
    files = spark.createDataFrame([("/x/a.html", bytearray(page))], "path string, content binary")
    prepared = json.loads(prepare_search(parse_documents(files), "parsed_doc", "path").first().prepared)
    passages = [c["chunk_to_retrieve"] for c in prepared["document"]["contents"]]
    assert passages == ["Loose text in a box, 1 < 2 One two Weight 5 kg tail & end"]


def test_prepared_chunks_cover_each_page_with_stable_ids(spark):
    words = [f"w{i}" for i in range(450)]
    pdf = _pdf([[" ".join(words[:300])], [" ".join(words[300:])]])
    files = spark.createDataFrame([("/lib/a.pdf", bytearray(pdf)), ("/lib/b.pdf", bytearray(pdf))], "path string, content binary")
    files = files.withColumns({"modificationTime": F.current_timestamp(), "length": F.length("content").cast("long")})
    prepared = prepare_search(parse_documents(files, "content", "path"), "parsed_doc", "path")
    cands = C.chunk_candidates(prepared).collect()
    by_doc = {}
    for r in cands:
        by_doc.setdefault(r.source_uri, []).append(r)
    assert len({r.chunk_id for r in cands}) == len(cands)  # same text, different sources, distinct ids
    for rows in by_doc.values():
        rows.sort(key=lambda r: r.chunk_position)
        assert [r.chunk_position for r in rows] == list(range(len(rows)))
        seen = set()
        for r in rows:
            passage = r.chunk_to_retrieve.split()
            assert len(passage) <= 200 and json.loads(r.chunk_pages)[0] in (0, 1)
            seen |= set(passage)
        assert seen == set(words)
    again = C.chunk_candidates(prepare_search(parse_documents(files, "content", "path"), "parsed_doc", "path"))
    assert {r.chunk_id for r in again.collect()} == {r.chunk_id for r in cands}


def test_sync_embeds_only_the_change_and_publishes_nothing_without_one(spark, sf_dir):
    index = VectorIndex(spark, fresh(spark, "delta"))
    chunks = S.chunk_rows(spark, sf_dir)
    index_sync.get_or_create_index(index, chunks, "idx")
    some = [r.chunk_id for r in chunks.select("chunk_id").distinct().orderBy("chunk_id").limit(2).collect()]
    edited = chunks.withColumn(
        "chunk_to_embed", F.when(F.col("chunk_id") == some[0], F.concat("chunk_to_embed", F.lit(" (revised)"))).otherwise(F.col("chunk_to_embed"))
    ).where(F.col("chunk_id") != some[1])
    after = index_sync.sync_index(index, edited)
    assert {r.chunk_id for r in after.where("reembedded").collect()} == {some[0]}
    assert some[1] not in {r.chunk_id for r in after.collect()}
    assert after.count() == chunks.select("chunk_id").distinct().count() - 1
    version = index.version()
    assert index_sync.sync_index(index, edited).where("reembedded").isEmpty() and index.version() == version


def test_continuous_sync_over_many_batches(spark, sf_dir):
    root = fresh(spark, "many")
    prepared = read_table(spark, sf_dir, "prepared_search")
    for part, rows in enumerate(prepared.randomSplit([1.0] * 6, seed=11)):
        rows.write.parquet(f"{root}/landing/part-{part}")
    stream = C.search_chunks(
        spark.readStream.schema(prepared.schema).option("maxFilesPerTrigger", 2)
        .option("recursiveFileLookup", "true").parquet(f"{root}/landing"))
    index = VectorIndex(spark, f"{root}/index")
    index_sync.adopt_index(index, read_table(spark, sf_dir, "index_vectors"), IndexDefinition("i"))
    start = index.version()
    from assetlens.streaming import ingest
    ingest.drain(index_sync.continuous_sync(index, stream, f"{root}/ck"))
    assert index.version() > start + 1  # several batches brought changes
    final = index_sync.with_reembedded(index_sync.remove_deleted(index, S.chunk_rows(spark, sf_dir)), start)
    streamed = {r.chunk_id: (r.chunk_to_embed, r.reembedded) for r in final.collect()}
    on_demand = {r.chunk_id: (r.chunk_to_embed, r.reembedded) for r in S.sync_search_index(spark, sf_dir).collect()}
    assert streamed == on_demand
