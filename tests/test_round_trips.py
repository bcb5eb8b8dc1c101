"""Round trips and properties: known fields survive render -> parse -> extract -> decode,
HTML tables split back into their cells, and results do not depend on partitioning."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assetlens.functions.json import decode_fields
from assetlens.operators import extraction, parsed, specs
from assetlens.operators.maintenance import work_order_summary
from assetlens.operators.parsing import parse_documents
from assetlens.sources.tables import read_table

# Field values of a made-up certification report, keyed by the labels a report prints.
KNOWN = {
    "Equipment": "VFD Series 7", "Model Number": "VFD-1234-A1", "Manufacturer": "Example Works",
    "Equipment Type": "Variable Frequency Drive", "Certification ID": "CERT-2025-00000042",
    "Certification Status": "CONDITIONAL", "Safety Standard": "ESA-1120 Class I",
    "Material (Primary)": "Cast aluminium", "Weight": "12.5 kg", "Voltage Rating": "480V AC",
    "IP Rating": "IP65", "Operating Temp Range": "-20°C to 60°C", "Compliance Standards": "GRS 4410:2019, NPX-77",
}


def _report_html() -> bytes:
    rows = "".join(f"<tr><td>{k}</td><td>{v}</td></tr>" for k, v in KNOWN.items())
    tests = ("<tr><th>Test Name</th><th>Measured Value</th><th>Threshold</th><th>Result</th></tr>"
             "<tr><td>Dielectric</td><td>2.1 kV</td><td>≥ 2.0 kV</td><td>PASS</td></tr>"
             "<tr><td>Temperature Rise</td><td>71 °C</td><td>≤ 65 °C</td><td>FAIL</td></tr>")
    return (f"<html><body><h1>Certification Report</h1><p>Summary of tests.</p>"
            f"<table><tr><th>Field</th><th>Value</th></tr>{rows}</table>"
            f"<table>{tests}</table><img alt='Wiring diagram'></body></html>").encode("utf-8")


def test_known_fields_survive_render_parse_extract_decode(spark):
    files = spark.createDataFrame([("/docs/r1.html", bytearray(_report_html()), 1)], "path string, content binary, size long")
    docs = parse_documents(files, "content", "path").select(
        F.col("path").alias("file_path"), F.col("size").alias("file_size_bytes"),
        F.current_timestamp().alias("ingested_at"), "parsed_doc")
    silver = parsed.parsed_equipment(docs)
    row = silver.first()
    assert (row.num_tables, row.num_figures) == (2, 1) and row.figure_descriptions == ["Wiring diagram"]
    replies = extraction.extract_with_rules(silver)
    fields = replies.select(*decode_fields(F.col("reply"), extraction.EQUIPMENT_FIELDS)).first()
    assert fields.manufacturer == "Example Works" and fields.model_number == "VFD-1234-A1"
    assert fields.certification_status == "CONDITIONAL" and fields.ip_rating == "IP65"
    assert (fields.weight_kg, fields.operating_temp_min_c, fields.operating_temp_max_c) == (12.5, -20.0, 60.0)
    assert fields.compliance_standards == "GRS 4410:2019, NPX-77"
    summary = specs.test_summary(specs.report_tests(silver)).first()
    assert (summary.tests_run, summary.tests_passed, summary.tests_failed, summary.pass_rate) == (2, 1, 1, 50.0)
    catalog = extraction.equipment_catalog(silver, replies)
    failed = specs.conditional_failures(catalog, specs.report_tests(silver)).collect()
    assert [(r.test_name, r.threshold) for r in failed] == [("Temperature Rise", "≤ 65 °C")]


cell_text = st.text(alphabet=st.characters(blacklist_characters="<>&", blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(headers=st.lists(cell_text, min_size=1, max_size=4),
       body=st.lists(st.lists(cell_text, min_size=0, max_size=5), min_size=0, max_size=4))
def test_tables_split_back_into_their_cells(spark, headers, body):
    table = "<table><tr>" + "".join(f"<th>{h}</th>" for h in headers) + "</tr>" + "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in body) + "</table>"
    silver = spark.createDataFrame([("/t.pdf", [table])], "file_path string, table_contents array<string>")
    got = sorted((r.row_index, r.column_index, r.header, r.value) for r in specs.specification_cells(silver).collect())
    want = sorted((i, j, headers[j] if j < len(headers) else None, c) for i, row in enumerate(body) for j, c in enumerate(row))
    assert got == want


def test_summary_does_not_depend_on_partitioning(spark, sf_dir):
    wo = read_table(spark, sf_dir, "work_orders")
    one = {tuple(r) for r in work_order_summary(wo.coalesce(1)).collect()}
    many = {tuple(r) for r in work_order_summary(wo.repartition(13, "work_order_id")).collect()}
    assert one == many


def test_parsed_document_is_valid_json_with_the_read_paths(spark):
    files = spark.createDataFrame([("/docs/r1.html", bytearray(_report_html()))], "path string, content binary")
    doc = json.loads(parse_documents(files).first().parsed_doc)
    assert doc["error_status"] is None and doc["metadata"]["file_metadata"]["file_name"] == "r1.html"
    assert {e["type"] for e in doc["document"]["elements"]} >= {"section_header", "text", "table", "figure"}


json_value = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)
    | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=6,
)
reply_object = st.dictionaries(
    st.sampled_from(["manufacturer", "Manufacturer", "weight_kg", "model_number", "extra"]), json_value, max_size=5)


def _expected(obj: dict) -> tuple:
    """The decoding rules, stated in plain Python: strings as they are, other JSON as compact text,
    numbers only (never strings or booleans) for doubles, missing keys and nulls as NULL."""
    def text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    w = obj.get("weight_kg")
    weight = float(w) if isinstance(w, (int, float)) and not isinstance(w, bool) else None
    return text(obj.get("manufacturer")), weight


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(obj=reply_object, noise=st.sampled_from(["", " ", "\n", "```", "Sure: "]))
def test_reply_decoding_follows_the_rules(spark, obj, noise):
    reply = noise + json.dumps(obj) + (noise if noise.strip() else "")
    got = spark.createDataFrame([(reply,)], "reply string").select(
        *decode_fields(F.col("reply"), extraction.EQUIPMENT_FIELDS)).first()
    want = _expected(obj) if not noise.strip() else (None, None)
    assert got.manufacturer == want[0] or (want[0] is not None and json.loads(got.manufacturer) == json.loads(want[0]))
    assert (got.weight_kg is None and want[1] is None) or abs(got.weight_kg - want[1]) <= 1e-9 * max(1.0, abs(want[1]))


def _iso_or_none(text):
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


date_text = st.one_of(
    st.none(), st.just(""),
    st.dates().map(lambda d: d.isoformat()),
    st.dates().map(lambda d: d.strftime("%Y/%m/%d")),
    st.tuples(st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)).map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(date_text, min_size=1, max_size=20))
def test_contract_dates_and_status_follow_the_rules(spark, texts):
    import datetime as dt

    from assetlens.functions.status import contract_status, inspection_status, warranty_status
    from assetlens.sources.loaders import iso_date

    as_of = dt.date(2026, 2, 17)
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", iso_date(F.col("t")).alias("d")).select(
        "t", "d", contract_status(F.col("d"), as_of).alias("c"), warranty_status(F.col("d"), as_of).alias("w"),
        inspection_status(F.col("d"), as_of).alias("i"))
    for r in df.collect():
        d = _iso_or_none(r.t)
        assert r.d == d
        days = None if d is None else (d - as_of).days
        assert r.c == ("Active" if days is None else "Expired" if days < 0 else "Expiring Soon" if days < 90 else "Active")
        assert r.w == r.c  # warranty uses the same 90-day window on the same day
        assert r.i == ("Current" if days is None else "Overdue" if days < 0 else "Due Soon" if days < 30 else "Current")
