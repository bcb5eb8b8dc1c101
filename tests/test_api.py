"""Library building blocks on rows the tests build: model calls, YAML models, sinks, empty documents."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import functions as F

from assetlens.operators import extraction, parsed
from assetlens.operators.embedding import EmbeddingModel, embed_text
from assetlens.plans.metrics import from_yaml, query_metrics
from assetlens.session import checkpoint_root
from assetlens.sources import sinks
from assetlens.sources.tables import PARSED_REPORTS


def test_empty_document_still_reaches_the_model_and_counts_are_null(spark):
    rows = [("/a.pdf", 1, None, json.dumps({"error_status": None, "document": {"pages": [{"id": 0}]}})),
            ("/b.pdf", 1, None, json.dumps({"document": {"elements": []}})),
            ("/c.pdf", 1, None, json.dumps({"error_status": [], "document": {"elements": []}})),
            ("/d.pdf", 1, None, json.dumps({"error_status": "", "document": {}}))]
    df = spark.createDataFrame(rows, PARSED_REPORTS)
    silver = {r.file_path: r for r in parsed.parsed_equipment(df).collect()}
    assert set(silver) == {"/a.pdf", "/b.pdf"}
    a, b = silver["/a.pdf"], silver["/b.pdf"]
    assert a.document_text == "" and a.num_tables is None and a.table_contents is None and a.num_pages == 1
    assert b.document_text == "" and b.num_tables == 0 and b.table_contents == [] and b.num_pages is None
    calls = []

    def stub(prompts):
        # A stand-in model made up for the test: echoes how many characters it received.
        calls.append(len(prompts))
        return [json.dumps({"model_number": str(len(p))}) for p in prompts]

    replies = extraction.ask_model(parsed.parsed_equipment(df), stub).collect()
    assert {r.file_path for r in replies} == {"/a.pdf", "/b.pdf"}
    assert all(json.loads(r.reply)["model_number"] for r in replies)


def test_prompt_caps_text_in_characters(spark):
    text = "é" * 9000
    silver = spark.createDataFrame([("/x.pdf", text), ("/y.pdf", "")], "file_path string, document_text string")
    got = {r.file_path: r for r in extraction.extraction_prompts(silver).collect()}
    assert got["/x.pdf"].document_chars == 8000 and got["/x.pdf"].prompt.endswith("é" * 8000)
    assert got["/y.pdf"].document_chars == 0
    for f in extraction.EQUIPMENT_FIELDS.fieldNames():
        assert f in got["/x.pdf"].prompt


def test_metric_model_from_yaml(spark):
    source = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "k string, v double")
    side = spark.createDataFrame([("a", "hot")], "k string, label string")
    text = """
source: rows
joins:
  - name: extra
    source: labels
    on: k
dimensions:
  - name: Key
    expr: k
  - name: Label
    expr: extra.label
measures:
  - name: Rows
    expr: COUNT(*)
  - name: Total Value
    expr: SUM(v)
"""
    model = from_yaml(text, {"rows": lambda: source, "labels": lambda: side})
    got = {r.key: (r.rows, r.total_value) for r in query_metrics(model, ["Key"], ["Rows", "Total Value"]).collect()}
    assert got == {"a": (2, 3.0), "b": (1, None)}
    labelled = {r.label: r.rows for r in query_metrics(model, ["label"], ["rows"]).collect()}
    assert labelled == {"hot": 2, None: 1}


def test_sinks_append_refresh_and_cluster(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    root = f"{checkpoint_root(spark)}/tests/sinks/{uuid.uuid4().hex}"
    spark.range(20).withColumn("g", F.col("id") % 3).write.parquet(f"{root}/in")
    stream = spark.readStream.schema("id long, g long").parquet(f"{root}/in")
    sinks.append_table(stream, name, f"{root}/ck").awaitTermination()
    sinks.append_table(spark.readStream.schema("id long, g long").parquet(f"{root}/in"), name, f"{root}/ck").awaitTermination()
    assert spark.table(name).count() == 20
    sinks.refresh_view(spark.table(name).groupBy("g").count(), f"{name}_v")
    sinks.refresh_view(spark.table(name).groupBy("g").count(), f"{name}_v")
    assert spark.table(f"{name}_v").count() == 3
    sinks.write_clustered(spark.table(name), f"{root}/out", ["g", "id"])
    assert sorted(r.id for r in spark.read.parquet(f"{root}/out").collect()) == list(range(20))


def test_embedding_model_batch_callable(spark):
    model = EmbeddingModel("len-2", batch=lambda texts: [[float(len(t)), 1.0] for t in texts])
    df = spark.createDataFrame([("ab",), ("abcd",)], "chunk_to_embed string")
    got = sorted((r.embedding[0], r.embedding_model) for r in embed_text(df, model=model).collect())
    assert got == [(2.0, "len-2"), (4.0, "len-2")]


def test_model_retries_then_falls_back_to_null_per_prompt():
    attempts = {"n": 0}

    def flaky(prompts):
        # A stand-in model made up for the test: fails twice, then chokes on one prompt only.
        attempts["n"] += 1
        if attempts["n"] <= 2:
            raise RuntimeError("endpoint busy")
        if any("bad" in p for p in prompts):
            raise ValueError("cannot read this one")
        return [p.upper() for p in prompts]

    assert extraction.call_with_retries(flaky, ["a", "b"]) == ["A", "B"]
    attempts["n"] = 2
    assert extraction.call_with_retries(flaky, ["a", "bad", "c"], retries=2) == ["A", None, "C"]


def test_fields_late_in_a_long_report_are_extracted(spark):
    text = "x" * 20_000 + "<tr><td>Model Number</td><td>VFD-1</td></tr>"
    silver = spark.createDataFrame([("/x.pdf", text)], "file_path string, document_text string")
    assert json.loads(extraction.extract_with_rules(silver).first().reply)["model_number"] == "VFD-1"
    assert extraction.ask_model(silver, lambda prompts: [p[-30:] for p in prompts]).first().reply == text[-30:]


def test_parser_options_version_and_described_types():
    from assetlens.operators.parsing import parse_bytes
    page = b"<html><body><p>x</p><img alt='Wiring diagram'></body></html>"
    doc = parse_bytes(page, "/a.html", {"version": "2.0", "descriptionElementTypes": "*"})
    assert doc["metadata"]["version"] == "2.0"
    assert [e.get("description") for e in doc["document"]["elements"] if e["type"] == "figure"] == ["Wiring diagram"]
    none = parse_bytes(page, "/a.html", {"version": "1.0", "descriptionElementTypes": "table"})
    assert none["metadata"]["version"] == "1.0"
    assert [e.get("description") for e in none["document"]["elements"] if e["type"] == "figure"] == [None]


def test_assets_at_facility_narrowed(spark, sf_dir):
    from assetlens.plans import questions as Q
    site = {r.certification_status: r.total_assets for r in Q.assets_at_facility(spark, sf_dir).collect()}
    one = Q.assets_at_facility(spark, sf_dir, manufacturer="no such maker").collect()
    assert sum(site.values()) > 0 and one == []


def test_command_line_lists_and_runs_jobs(spark, sf_dir, tmp_path, capsys):
    from assetlens.__main__ import jobs, main
    names = jobs()
    assert {"maintenance_insights", "etl_cost", "retrieve_passages", "refresh_equipment"} <= set(names)
    assert main(["list"]) == 0 and "work_order_summary" in capsys.readouterr().out
    out = tmp_path / "summary"
    assert main(["run", "work_order_summary", sf_dir, str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == names["work_order_summary"](spark, sf_dir).count()
    assert main(["run", "no_such_job", sf_dir, "-"]) == 2


def test_batch_embedder_sees_each_distinct_text_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def embed(texts):
        # A stand-in embedder made up for the test.
        seen.add(len(texts))
        return [[float(len(t)), 0.5] for t in texts]

    model = EmbeddingModel("count", batch=embed)
    df = spark.createDataFrame([(f"c{i}", "same text" if i % 3 else f"text {i}") for i in range(30)],
                               "chunk_id string, chunk_to_embed string")
    out = embed_text(df, model=model).collect()
    assert len(out) == 30 and seen.value == 1 + 10
    assert all(r.embedding[0] == float(len(r.chunk_to_embed)) for r in out)


def test_named_entry_points(spark, sf_dir):
    from assetlens.functions.documents import has_items
    from assetlens.operators.retrieval import retrieve
    from assetlens.plans import search as S
    from assetlens.sources.tables import read_table
    from assetlens.sources.vector_index import VectorIndex, describe_index, drop_index

    arrays = spark.createDataFrame([([1],), ([],), (None,)], "a array<int>")
    assert [r.h for r in arrays.select(has_items(F.col("a")).alias("h")).collect()] == [True, False, False]

    # A stand-in model made up for the test.
    prompts = spark.createDataFrame([("p1",), ("p2",)], "prompt string")
    got = extraction.model_query(prompts, "prompt", lambda ps: [p + "!" for p in ps]).collect()
    assert sorted(r.reply for r in got) == ["p1!", "p2!"]

    questions = read_table(spark, sf_dir, "search_questions")
    top = retrieve(read_table(spark, sf_dir, "index_vectors"), questions, 3).collect()
    assert {r.rank for r in top} == {1, 2, 3}

    index = VectorIndex(spark, f"{checkpoint_root(spark)}/tests/named/{uuid.uuid4().hex}")
    drop_index(index)
    from assetlens.streaming.index_sync import get_or_create_index
    get_or_create_index(index, S.chunk_rows(spark, sf_dir), "named")
    assert describe_index(index).first().name == "named"
