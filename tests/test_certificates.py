"""Certification reports from PDF to catalog; the reports are made up for the test."""

from __future__ import annotations

import datetime as dt
import re
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from assetlens.operators.parsing import parse_bytes
from assetlens.plans.ingest import catalog_certificate_files
from assetlens.session import checkpoint_root
from assetlens.sources.sinks import write_batch
from assetlens.sources.tables import FILE_LISTING, read_table
from assetlens.streaming import certificates, ingest


def pdf(pages, damage=False):
    """A PDF with compressed pages, each a list of lines, each a list of cells set side by side."""
    parts = [b"%PDF-1.4\n1 0 obj\n<< /Type /Font /Encoding /WinAnsiEncoding >>\nendobj\n"]
    for i, page in enumerate(pages):
        ops = [f"1 0 0 1 {54 + 100 * x} {700 - 14 * y} Tm ({cell}) Tj" for y, line in enumerate(page) for x, cell in enumerate(line)]
        body = zlib.compress("\n".join(["BT", *ops, "ET"]).encode("cp1252"))
        body = b"x" * len(body) if damage and i else body
        parts.append(b"%d 0 obj\n<< /Length %d /Filter /FlateDecode >>\nstream\n%s\nendstream\nendobj\n" % (i + 2, len(body), body))
    return b"".join(parts)


REPORT = [
    [["Report"], ["Field", "Value"], ["WEIGHT", "12.5 kg"], ["Manufacturer", "A & B <x>"], ["Operating Temp Range", "-20°C to 55.5°C"]],
    [],
    [["Tests"], ["Test Name", "Measured Value", "Threshold", "Result"], ["Drop", "1", "2", "FAIL"], ["Heat", "1", "2", "PASS"]],
    [["Cold", "1", "2", "FAIL"], ["End"]],
]


def test_tables_set_side_by_side_are_rebuilt():
    elements = parse_bytes(pdf(REPORT))["document"]["elements"]
    assert [(e["type"], e["page_id"]) for e in elements] == [("text", 0), ("table", 0), ("text", 2), ("table", 2), ("text", 3)]
    assert re.findall("<t[hd]>(.*?)</t[hd]>", elements[3]["content"])[-4:] == ["Cold", "1", "2", "FAIL"]
    assert parse_bytes(pdf(REPORT, damage=True))["error_status"]["error_code"] == "DAMAGED_PAGE"
    assert parse_bytes(pdf([[], []]))["error_status"]["error_code"] == "NO_TEXT_LAYER"


def test_reports_reach_the_catalog_once(spark):
    root = f"{checkpoint_root(spark)}/tests/certificates/{uuid.uuid4().hex}"
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def land(**files):
        rows = [(f"/landing/{name}.pdf", at, len(content), content) for name, content in files.items()]
        spark.createDataFrame(rows, FILE_LISTING).write.mode("append").parquet(f"{root}/files.parquet")
        run()

    def run():
        ingest.drain(certificates.catalog_certificates(ingest.listed_files(spark, root, "files.parquet"), f"{root}/out"))

    land(a=pdf(REPORT), broken=pdf(REPORT, damage=True), empty=b"")
    land(b=pdf([[["No tables here"]]]))
    run()
    rows = {r.file_path[9:-4]: r for r in spark.read.parquet(f"{root}/out/catalog").collect()}
    a, b = rows["a"], rows["b"]
    assert set(rows) == {"a", "b"} and b.tests_run == 0 and b.failed_tests == [] and b.manufacturer is None
    assert (a.weight_kg, a.manufacturer, a.operating_temp_min_c, a.operating_temp_max_c, a.ip_rating) == (12.5, "A & B <x>", -20.0, 55.5, None)
    assert (a.tests_run, a.failed_tests) == (3, ["Drop", "Cold"])
    assert {r.file_path for r in spark.read.parquet(f"{root}/out/quarantine").collect()} == {"/landing/broken.pdf", "/landing/empty.pdf"}
    assert spark.read.parquet(f"{root}/out/parsed").count() == 4


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_every_readable_certificate_has_a_row(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    readable = {r.path for r in read_table(spark, tables, "certificate_files").collect() if not parse_bytes(r.content)["error_status"]}
    rows = catalog_certificate_files(spark, tables).collect()
    assert len(rows) == len(readable) and {r.path for r in rows} == readable and all(r.tests_run for r in rows)


def test_a_batch_that_runs_again_replaces_its_rows(spark):
    target = f"{checkpoint_root(spark)}/tests/batches/{uuid.uuid4().hex}"
    for batch_id, n in ((0, 3), (1, 2), (1, 2)):
        write_batch(spark.range(n), target, batch_id)
    write_batch(spark.range(0), target, 2)
    assert spark.read.parquet(target).groupBy("_batch_id").agg(F.count("*")).count() == 2 and spark.read.parquet(target).count() == 5
