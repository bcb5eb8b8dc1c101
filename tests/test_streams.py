"""Streams: reruns add nothing, new files add only their rows, rewrites keep the first version."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from assetlens.plans import equipment as E
from assetlens.plans import ingest as I
from assetlens.plans import search as S
from assetlens.session import checkpoint_root
from assetlens.sources.tables import FILE_LISTING, SCHEMAS, read_table
from assetlens.streaming import ingest, refresh


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_table_stream_is_incremental_and_restartable(spark, sf_dir):
    root = fresh(spark, "wo")
    landing, target, ck = f"{root}/landing", f"{root}/bronze", f"{root}/ck"
    rows = read_table(spark, sf_dir, "work_orders")
    first, second = rows.where(F.col("created_at") < "2022-01-01"), rows.where(F.col("created_at") >= "2022-01-01")
    first.write.parquet(f"{landing}/part-a")
    stream = lambda: spark.readStream.schema(SCHEMAS["work_orders"]).option("recursiveFileLookup", "true").parquet(landing)
    ingest.drain(ingest.ingest_table(stream(), target, ck))
    n1 = spark.read.parquet(target).count()
    assert n1 == first.count()
    ingest.drain(ingest.ingest_table(stream(), target, ck))  # rerun, nothing new
    assert spark.read.parquet(target).count() == n1
    second.write.parquet(f"{landing}/part-b")
    ingest.drain(ingest.ingest_table(stream(), target, ck))  # resumes from the checkpoint
    assert spark.read.parquet(target).count() == rows.count()


def test_document_stream_keeps_first_version_of_rewritten_files(spark):
    root = fresh(spark, "docs")
    landing, target, ck = f"{root}/landing", f"{root}/bronze", f"{root}/ck"
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Listings made up for the test: one report rewritten in place, plus files every rule skips.
    batch1 = [("/landing/equipment_docs/a.pdf", t0, 3, b"v1a"), ("/landing/equipment_docs/a.pdf", t0 + dt.timedelta(days=2), 3, b"v2a"),
              ("/landing/equipment_docs/B.PDF", t0, 3, b"xxx"), ("/landing/equipment_docs/_tmp.pdf", t0, 3, b"xxx"),
              ("/landing/equipment_docs/empty.pdf", t0, 0, b""), ("/landing/library/c.pdf", t0, 3, b"xxx"),
              ("/landing/equipment_docs/d.docx", t0, 3, b"xxx")]
    spark.createDataFrame(batch1, FILE_LISTING).write.parquet(f"{landing}/1")
    files = lambda: spark.readStream.schema(FILE_LISTING).option("recursiveFileLookup", "true").parquet(landing)
    ingest.drain(ingest.ingest_documents(files(), target, ck, "/landing/equipment_docs/"))
    got = spark.read.parquet(target).collect()
    assert [(r.file_path, bytes(r.file_content)) for r in got] == [("/landing/equipment_docs/a.pdf", b"v1a")]
    later = [("/landing/equipment_docs/a.pdf", t0 + dt.timedelta(days=5), 3, b"v3a"), ("/landing/equipment_docs/e.pdf", t0, 3, b"new")]
    spark.createDataFrame(later, FILE_LISTING).write.parquet(f"{landing}/2")
    ingest.drain(ingest.ingest_documents(files(), target, ck, "/landing/equipment_docs/"))
    got = {r.file_path: bytes(r.file_content) for r in spark.read.parquet(target).collect()}
    assert got == {"/landing/equipment_docs/a.pdf": b"v1a", "/landing/equipment_docs/e.pdf": b"new"}


def test_refresh_counts_match_the_jobs_and_a_rerun_adds_nothing(spark, sf_dir):
    root = fresh(spark, "refresh")
    first = {r.dataset: r.row_count for r in refresh.refresh_equipment(spark, sf_dir, root, E.AS_OF).collect()}
    again = {r.dataset: r.row_count for r in refresh.refresh_equipment(spark, sf_dir, root, E.AS_OF).collect()}
    assert first == again
    expected = {
        "bronze_equipment_docs": I.ingest_equipment_docs(spark, sf_dir).count(),
        "bronze_facilities": read_table(spark, sf_dir, "facilities").count(),
        "bronze_equipment_inventory": read_table(spark, sf_dir, "equipment_inventory").count(),
        "bronze_work_orders": read_table(spark, sf_dir, "work_orders").count(),
        "bronze_manufacturer_contracts": read_table(spark, sf_dir, "manufacturer_contracts").count(),
        "silver_parsed_equipment": E.shaped_reports(spark, sf_dir).count(),
        "gold_equipment_catalog": E.equipment_catalog(spark, sf_dir).count(),
        "gold_table_specifications": E.table_specifications(spark, sf_dir).count(),
        "gold_figure_descriptions": E.figure_descriptions(spark, sf_dir).count(),
        "gold_equipment_360": E.equipment_360(spark, sf_dir).count(),
        "gold_maintenance_insights": E.maintenance_insights(spark, sf_dir).count(),
    }
    assert first == expected


def test_search_refresh_counts_and_rerun(spark, sf_dir):
    root = fresh(spark, "search")
    first = {r.dataset: r.row_count for r in refresh.refresh_search(spark, sf_dir, root).collect()}
    again = {r.dataset: r.row_count for r in refresh.refresh_search(spark, sf_dir, root).collect()}
    assert first == again
    bronze = I.ingest_library_files(spark, sf_dir).count()
    assert first == {"library_bronze": bronze, "library_parsed": bronze, "search_chunks": S.chunk_rows(spark, sf_dir).count()}


def test_refresh_with_a_model_calls_it_once_per_new_file(spark, sf_dir):
    root = fresh(spark, "model")
    calls = spark.sparkContext.accumulator(0)

    def model(prompts):
        # A stand-in model made up for the test: every report is a PASS from one maker.
        calls.add(len(prompts))
        return ['{"manufacturer": "Test Works", "certification_status": "PASS"}'] * len(prompts)

    first = {r.dataset: r.row_count for r in refresh.refresh_equipment(spark, sf_dir, root, E.AS_OF, model=model).collect()}
    files = E.shaped_reports(spark, sf_dir).select("file_path").distinct().count()
    assert calls.value == files
    again = {r.dataset: r.row_count for r in refresh.refresh_equipment(spark, sf_dir, root, E.AS_OF, model=model).collect()}
    assert calls.value == files and again == first
    catalog = spark.read.parquet(f"{root}/gold_equipment_catalog")
    assert catalog.where(F.col("manufacturer") == "Test Works").count() == catalog.count()


def test_binary_file_stream_over_a_real_folder(spark, tmp_path):
    # Files made up for the test: two reports, one in a subfolder, plus files every rule skips.
    land = tmp_path / "landing" / "equipment_docs"
    (land / "archive").mkdir(parents=True)
    (land / "r1.pdf").write_bytes(b"%PDF-1.4 one")
    (land / "archive" / "r2.pdf").write_bytes(b"%PDF-1.4 two")
    (land / "R3.PDF").write_bytes(b"%PDF-1.4 upper")
    (land / "_partial.pdf").write_bytes(b"%PDF-1.4 hidden")
    (land / "empty.pdf").write_bytes(b"")
    root = fresh(spark, "binary")
    prefix = f"file:{tmp_path}/landing/equipment_docs/"
    stream = lambda: ingest.landed_files(spark, str(tmp_path / "landing"), max_files_per_batch=2)
    ingest.drain(ingest.ingest_documents(stream(), f"{root}/bronze", f"{root}/ck", prefix))
    got = {r.file_path.rsplit("/", 1)[-1] for r in spark.read.parquet(f"{root}/bronze").collect()}
    assert got == {"r1.pdf", "r2.pdf"}
    (land / "r4.pdf").write_bytes(b"%PDF-1.4 four")
    ingest.drain(ingest.ingest_documents(stream(), f"{root}/bronze", f"{root}/ck", prefix))
    rows = spark.read.parquet(f"{root}/bronze").collect()
    assert sorted(r.file_path.rsplit("/", 1)[-1] for r in rows) == ["r1.pdf", "r2.pdf", "r4.pdf"]
    assert all(r._source_file.endswith(r.file_path.rsplit("/", 1)[-1]) for r in rows)


def test_refresh_parses_landed_reports_with_a_parser(spark, sf_dir):
    from assetlens.operators.parsing import parse_bytes
    root = fresh(spark, "parser")
    counts = {r.dataset: r.row_count for r in refresh.refresh_equipment(spark, sf_dir, root, E.AS_OF, parser=parse_bytes).collect()}
    bronze = spark.read.parquet(f"{root}/bronze_equipment_docs").count()
    errors = spark.read.parquet(f"{root}/parse_errors").count() if counts["silver_parsed_equipment"] < bronze else 0
    assert counts["silver_parsed_equipment"] + errors == bronze and counts["silver_parsed_equipment"] > 0
    silver = spark.read.parquet(f"{root}/silver_parsed_equipment")
    assert silver.where(F.length("document_text") > 0).count() == counts["silver_parsed_equipment"]
    again = {r.dataset: r.row_count for r in refresh.refresh_equipment(spark, sf_dir, root, E.AS_OF, parser=parse_bytes).collect()}
    assert again == counts


def test_streaming_summary_equals_batch_summary_across_runs(spark, sf_dir):
    from assetlens.operators.maintenance import work_order_summary
    from assetlens.streaming.summary import summary_stream

    root = fresh(spark, "summary")
    rows = read_table(spark, sf_dir, "work_orders")
    rows.where(F.col("created_at") < "2022-01-01").write.parquet(f"{root}/landing/a")
    stream = lambda: spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(f"{root}/landing")
    ingest.drain(summary_stream(stream(), f"{root}/summary", f"{root}/ck"))
    rows.where(F.col("created_at") >= "2022-01-01").write.parquet(f"{root}/landing/b")
    ingest.drain(summary_stream(stream(), f"{root}/summary", f"{root}/ck"))
    got = {tuple(r) for r in spark.read.parquet(f"{root}/summary").select(*work_order_summary(rows).columns).collect()}
    assert got == {tuple(r) for r in work_order_summary(rows).collect()}
