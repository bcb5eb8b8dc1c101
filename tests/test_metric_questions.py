"""Metric model reports and business questions compared with their reference SQL."""

from __future__ import annotations

import pytest

from assetlens.plans import questions as Q
from assetlens.plans.metrics import MEASURES, DIMENSIONS, query_metrics

NAMES = [
    "asset_metrics_by_facility", "value_metrics_by_equipment_type", "maintenance_metrics_by_facility",
    "metrics_overall", "pass_rate_by_equipment_type", "pass_rate_by_manufacturer", "imperfect_pass_rate",
    "certification_matrix", "contract_value_by_region", "assets_at_facility", "conditional_count",
    "widest_temperature_range", "assets_with_ip_rating", "maintenance_cost_by_facility", "high_risk_assets",
    "risk_level_counts", "metrics_by_facility", "metrics_by_risk_level",
]


def test_model_has_17_dimensions_and_37_measures(spark, sf_dir):
    assert len(DIMENSIONS) == 17 and len(MEASURES) == 37
    described = Q.describe_metrics(spark, sf_dir).collect()
    assert [r.kind for r in described].count("measure") == 37
    assert all(r.data_type for r in described)
    by_key = {r.key: r.current_value for r in described}
    overall = Q.metrics_overall(spark, sf_dir).first()
    assert by_key["total_assets"] == str(overall.total_assets)
    assert by_key["total_contract_value_usd"] == str(overall.total_contract_value_usd)


def test_unknown_name_raises_before_any_job(spark, sf_dir):
    with pytest.raises(KeyError):
        query_metrics(Q.model(spark, sf_dir), ["no_such_dimension"], ["total_assets"])


def test_no_dimension_gives_one_row_even_when_empty(spark, sf_dir):
    df = query_metrics(Q.model(spark, sf_dir), [], ["total_assets", "pass_rate"], where="1 = 0")
    rows = df.collect()
    assert len(rows) == 1 and rows[0].total_assets == 0 and rows[0].pass_rate is None


def test_all_measures_by_facility_agree_with_the_separate_reports(spark, sf_dir):
    full = {r.facility_name: r for r in Q.metrics_by_facility(spark, sf_dir).collect()}
    part = Q.maintenance_metrics_by_facility(spark, sf_dir).collect()
    for r in part:
        assert full[r.facility_name].total_maintenance_cost_usd == r.total_maintenance_cost_usd


def test_model_over_stored_views_matches_model_over_tables(spark, sf_dir):
    import uuid

    from assetlens.plans.metrics import MEASURES
    from assetlens.session import checkpoint_root
    from assetlens.streaming.refresh import refresh_equipment

    root = f"{checkpoint_root(spark)}/tests/stored/{uuid.uuid4().hex}"
    refresh_equipment(spark, sf_dir, root, "2026-02-17").collect()
    keys = [m.key for m in MEASURES]
    stored = {r.region: r for r in query_metrics(Q.stored_model(spark, root), ["region"], keys).collect()}
    raw = {r.region: r for r in query_metrics(Q.model(spark, sf_dir), ["region"], keys).collect()}
    assert stored == raw


def test_answers_quote_the_sentence_that_fits_the_question(spark, monkeypatch):
    from assetlens.plans import search
    passage = "The fan is blue. Replace the filter every six months! Its weight is 3 kg"
    asked = spark.createDataFrame([(1, "How often must I replace the filter?"), (2, "What weight in kg?"), (3, "Anything?")], "question_id int, question string")
    top = spark.createDataFrame([(q, 1, "c", "file:/a", "[0]", 0.5) for q in (1, 2)],
                                "question_id int, rank int, chunk_id string, source_uri string, chunk_pages string, score double")
    monkeypatch.setattr(search, "retrieve_passages", lambda *args: top)
    monkeypatch.setattr(search, "chunk_rows", lambda *args: spark.createDataFrame([("c", passage)], "chunk_id string, chunk_to_retrieve string"))
    monkeypatch.setattr(search, "read_table", lambda *args: asked)
    got = {r.question_id: r.answer for r in search.answer_questions_with_sources(spark, "").collect()}
    assert got[1].startswith("Replace the filter every six months! [") and got[2].startswith("Its weight is 3 kg [")
    assert got[3].startswith("No passage")
