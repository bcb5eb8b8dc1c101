"""Status rules, exact decimal rounding, strict reply decoding and fan-out semantics on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assetlens.functions import status
from assetlens.functions.json import decode_fields
from assetlens.operators import assets, maintenance
from assetlens.operators.extraction import EQUIPMENT_FIELDS
from assetlens.plans.metrics import Measure, MetricModel, MEASURES, DIMENSIONS, query_metrics, unified_metrics
from assetlens.sources.loaders import load_contracts

AS_OF = dt.date(2026, 2, 17)


def days(n):
    return AS_OF + dt.timedelta(days=n)


def test_warranty_and_inspection_bounds_are_strict(spark):
    rows = [(days(-1),), (days(0),), (days(29),), (days(30),), (days(89),), (days(90),), (None,)]
    df = spark.createDataFrame(rows, "d date").select(
        status.warranty_status("d", AS_OF).alias("w"), status.inspection_status("d", AS_OF).alias("i"))
    got = [(r.w, r.i) for r in df.collect()]
    assert got == [
        ("Expired", "Overdue"), ("Expiring Soon", "Due Soon"), ("Expiring Soon", "Due Soon"),
        ("Expiring Soon", "Current"), ("Expiring Soon", "Current"), ("Active", "Current"), ("Active", "Current"),
    ]


def test_contract_dates_and_status(spark):
    raw = spark.createDataFrame(
        [("C1", "M", "T", "2024-01-01", "2026-02-16", 1.0, 4, "p", "e"),
         ("C2", "M", "T", "2024/01/01", "2026-02-17", 1.0, 4, "p", "e"),
         ("C3", "M", "T", "", "2026-05-17", 1.0, 4, "p", "e"),
         ("C4", "M", "T", None, "2026-05-18", 1.0, 4, "p", "e"),
         ("C5", "M ", "T", "2026-02-30", "2026-02-30", 1.0, 4, "p", "e")],
        "contract_id string, manufacturer string, contract_type string, start_date string, end_date string, "
        "annual_value_usd double, sla_response_hours int, primary_contact string, contact_email string")
    got = {r.contract_id: r for r in load_contracts(raw, AS_OF).collect()}
    assert got["C1"].contract_status == "Expired" and got["C1"].start_date == dt.date(2024, 1, 1)
    assert got["C2"].start_date is None and got["C2"].contract_status == "Expiring Soon"
    assert got["C3"].contract_status == "Expiring Soon"  # 89 days left
    assert got["C4"].contract_status == "Active"  # 90 days left
    assert got["C5"].end_date is None and got["C5"].contract_status == "Active" and got["C5"].manufacturer == "M "


def test_staged_rounding_and_half_up(spark):
    wo = spark.createDataFrame(
        [("A", "Completed", "Corrective Repair", "High", 1.25, 10.0, 0.05),
         ("B", "Completed", "Corrective Repair", "High", 1.05, 0.005, None),
         ("B", "Completed", "Corrective Repair", "High", 1.0, 0.0, None),
         ("C", "Open", "Inspection", "Low", None, None, None)],
        "asset_id string, status string, work_order_type string, priority string, labor_hours double, "
        "parts_cost_usd double, downtime_hours double",
    ).withColumns({"scheduled_date": F.lit(AS_OF), "completed_date": F.lit(AS_OF)})
    got = {r.asset_id: r for r in maintenance.work_order_summary(wo).collect()}
    assert got["A"].total_labor_hours == 1.3 and got["A"].total_downtime_hours == 0.1
    assert got["B"].total_parts_cost_usd == 0.01 and got["B"].avg_labor_hours_per_wo == 1.0  # 1.025 -> 1.0
    assert got["C"].total_labor_hours == 0.0 and got["C"].avg_labor_hours_per_wo == 0.0
    cost = spark.range(1).select(status.maintenance_cost(F.lit(1.3), F.lit(10.0)).alias("c")).first().c
    assert cost == 120.5


def test_labels_compare_exactly(spark):
    wo = spark.createDataFrame(
        [("A", "completed", "Emergency Repair", "Critical"), ("A", "Open ", "Emergency Repair", "Critical"),
         (None, "Open", "Inspection", "Low")],
        "asset_id string, status string, work_order_type string, priority string",
    ).withColumns({"scheduled_date": F.lit(AS_OF), "completed_date": F.lit(None).cast("date"),
                   "labor_hours": F.lit(None).cast("double"), "parts_cost_usd": F.lit(None).cast("double"),
                   "downtime_hours": F.lit(None).cast("double")})
    got = {r.asset_id: r for r in maintenance.work_order_summary(wo).collect()}
    assert got["A"].completed_work_orders == 0 and got["A"].open_work_orders == 0 and got["A"].emergency_repairs == 2
    assert got[None].total_work_orders == 1 and got[None].next_scheduled_wo == AS_OF


# Replies below are made up for the test: fenced, prefixed, truncated, arrays and wrong-case keys.
REPLIES = [
    ('{"manufacturer": "ACME", "weight_kg": 12.5, "operating_temp_min_c": -20}', "ACME", 12.5, -20.0),
    ('{"manufacturer": "ACME", "weight_kg": "12.5 kg"}', "ACME", None, None),
    ('{"manufacturer": "ACME", "weight_kg": "12.5"}', "ACME", None, None),
    ('```json\n{"manufacturer": "ACME"}\n```', None, None, None),
    ('Here you go: {"manufacturer": "ACME"}', None, None, None),
    ('[{"manufacturer": "ACME"}]', None, None, None),
    ('{"manufacturer": "ACME"', None, None, None),
    ('{"manufacturer": "ACME"} trailing words', None, None, None),
    ('{"Manufacturer": "ACME"}', None, None, None),
    ('{"manufacturer": ["A", "B"]}', '["A","B"]', None, None),
    (None, None, None, None),
]


@pytest.mark.parametrize("reply,manufacturer,weight,tmin", REPLIES)
def test_reply_decoding_is_strict(spark, reply, manufacturer, weight, tmin):
    df = spark.createDataFrame([(reply,)], "reply string").select(*decode_fields(F.col("reply"), EQUIPMENT_FIELDS))
    r = df.first()
    assert (r.manufacturer, r.weight_kg, r.operating_temp_min_c) == (manufacturer, weight, tmin)


def _asset_tables(spark):
    inventory = spark.createDataFrame(
        [("A1", "M1", "Drive", "F1"), ("A2", "m1 ", "Drive", "F1"), ("A3", "M2", "Drive", "F9"), ("A4", "M2", "Drive", None)],
        "asset_id string, manufacturer string, equipment_type string, facility_id string",
    )
    for c, t in [("model_number", "string"), ("equipment_type_code", "string"), ("serial_number", "string"),
                 ("purchase_date", "date"), ("purchase_price_usd", "double"), ("warranty_expiration", "date"),
                 ("operational_status", "string"), ("voltage_rating", "string"), ("ip_rating", "string"),
                 ("last_inspection_date", "date"), ("next_inspection_due", "date"), ("install_location", "string"),
                 ("exported_at", "timestamp")]:
        inventory = inventory.withColumn(c, F.lit(None).cast(t))
    facilities = spark.createDataFrame([("F1", "Site", "C", "S", "X", "EMEA", "Plant")],
                                       "facility_id string, facility_name string, city string, state_province string, "
                                       "country string, region string, facility_type string")
    catalog = spark.createDataFrame(
        [("M1", "Drive", "CERT-1", "CONDITIONAL", "a.pdf"), ("M1", "Drive", "CERT-2", "PASS", "b.pdf")],
        "manufacturer string, equipment_type string, certification_id string, certification_status string, file_name string")
    for c, t in [("safety_rating", "string"), ("ip_rating", "string"), ("material_type", "string"), ("weight_kg", "double"),
                 ("operating_temp_min_c", "double"), ("operating_temp_max_c", "double"), ("compliance_standards", "string"),
                 ("model_number", "string")]:
        catalog = catalog.withColumn(c, F.lit(None).cast(t))
    contracts = spark.createDataFrame(
        [("K1", "M1", "Service", "Active", 4, 50000.0), ("K2", "M1", "Parts", "Active", 8, 50000.0)],
        "contract_id string, manufacturer string, contract_type string, contract_status string, "
        "sla_response_hours int, annual_value_usd double")
    return inventory, facilities, catalog, contracts


def test_fan_out_exact_matching_and_one_per_asset(spark):
    inventory, facilities, catalog, contracts = _asset_tables(spark)
    view = assets.equipment_360(inventory, facilities, catalog, contracts, AS_OF)
    rows = view.collect()
    # A1 matches two certificates and two contracts; 'm1 ' matches nothing; unknown and NULL facilities vanish.
    assert sorted(r.asset_id for r in rows) == ["A1"] * 4 + ["A2"]
    assert all(r.certification_id is None and r.has_certification is False for r in rows if r.asset_id == "A2")
    one = assets.equipment_360(inventory, facilities, catalog, contracts, AS_OF, one_per_asset=True).collect()
    assert sorted((r.asset_id, r.certification_id, r.contract_id) for r in one) == [("A1", "CERT-2", "K2"), ("A2", None, None)]
    orphans = assets.orphan_assets(inventory, facilities).collect()
    assert sorted(r.asset_id for r in orphans) == ["A3", "A4"]


def test_distinct_amount_contract_value_and_pass_rate(spark):
    inventory, facilities, catalog, contracts = _asset_tables(spark)
    view = lambda: assets.equipment_360(inventory, facilities, catalog, contracts, AS_OF)
    model = MetricModel(source=view, dimensions=DIMENSIONS[:16], measures=MEASURES[:20])
    r = query_metrics(model, [], ["total_assets", "total_contract_value_usd", "pass_rate", "certified_assets"]).first()
    assert r.total_assets == 5 and r.total_contract_value_usd == 50000.0
    assert r.certified_assets == 4 and r.pass_rate == 50.0
    none = query_metrics(model, ["facility_name"], ["pass_rate"], where="has_certification = false").first()
    assert none.pass_rate is None


def test_maintenance_join_never_multiplies_base_rows(spark):
    inventory, facilities, catalog, contracts = _asset_tables(spark)
    wo = spark.createDataFrame([("A1", "Open", "Emergency Repair", "High", 4.0)],
                               "asset_id string, status string, work_order_type string, priority string, labor_hours double")
    wo = wo.withColumns({"scheduled_date": F.lit(AS_OF), "completed_date": F.lit(None).cast("date"),
                         "parts_cost_usd": F.lit(None).cast("double"), "downtime_hours": F.lit(None).cast("double")})
    model = unified_metrics(
        lambda: assets.equipment_360(inventory, facilities, catalog, contracts, AS_OF),
        lambda: assets.maintenance_insights(wo, inventory, facilities, catalog, contracts, AS_OF),
    )
    r = query_metrics(model, [], ["total_assets", "total_work_orders", "avg_labor_hours_per_work_order",
                                  Measure("n", "n", "COUNT(DISTINCT asset_id)")]).first()
    # Five base rows (A1 four times, A2 once); A1's single order counts once per base row.
    assert r.total_assets == 5 and r.total_work_orders == 4 and r.n == 2
    assert r.avg_labor_hours_per_work_order == 3.2  # (4 * 4.0 + 0.0) / 5
    risk = {x.asset_id: x.risk_level for x in assets.maintenance_insights(
        wo, inventory, facilities, catalog, contracts, AS_OF).collect() if x.certification_status == "CONDITIONAL"}
    assert risk == {"A1": status.RISK_HIGH}


def test_backlog_age_ignores_the_session_time_zone(spark, sf_dir):
    from assetlens.plans import equipment as E
    zone = spark.conf.get("spark.sql.session.timeZone")
    utc = sorted((tuple(r) for r in E.open_work_order_backlog(spark, sf_dir).collect()), key=repr)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = sorted((tuple(r) for r in E.open_work_order_backlog(spark, sf_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[:3] + r[4:] for r in shifted] == [r[:3] + r[4:] for r in utc]


def test_pass_rate_can_exceed_100_when_a_pass_has_no_certificate_id(spark):
    rows = spark.createDataFrame([("PASS", False), ("PASS", True)], "certification_status string, has_certification boolean")
    model = MetricModel(source=lambda: rows, dimensions=DIMENSIONS[:16], measures=MEASURES[:20])
    assert query_metrics(model, [], ["pass_rate"]).first().pass_rate == 200.0
