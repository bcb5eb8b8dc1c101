"""Business questions and metric reports over the asset and maintenance views.

Each job takes ``(spark, tables_dir)``. Questions asked of the metric model go
through :func:`query_metrics`; questions about maintenance-view rows (cost per
site, risk labels) aggregate those rows directly, fan-out included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.functions.exact import exact_sum
from assetlens.plans import equipment as E
from assetlens.plans.metrics import (
    MEASURES,
    MetricModel,
    Measure,
    describe_metrics as describe_model,
    query_metrics,
    unified_metrics,
)

DISTINCT_ASSETS = Measure("distinct_assets", "Distinct Assets", "COUNT(DISTINCT asset_id)", "Distinct asset ids")
CONTRACTS = Measure("contracts", "Contracts", "COUNT(DISTINCT contract_id)", "Distinct contracts")
CONDITIONAL_CERTIFICATES = Measure(
    "conditional_certificates", "Conditional Certificates",
    "COUNT(DISTINCT CASE WHEN certification_status = 'CONDITIONAL' THEN certification_id END)",
    "Distinct conditional certificate ids",
)
CONDITIONAL_ASSET_ROWS = Measure(
    "conditional_asset_rows", "Conditional Asset Rows", "COUNT_IF(certification_status = 'CONDITIONAL')",
    "Asset rows with a conditional certificate",
)


def model(spark: SparkSession, tables_dir: str, as_of=E.AS_OF) -> MetricModel:
    """The unified metric model over the tables in ``tables_dir``."""
    return unified_metrics(
        lambda: E.asset_view(spark, tables_dir, as_of),
        lambda: E.maintenance_view(spark, tables_dir, as_of),
    )


def stored_model(spark: SparkSession, views_root: str) -> MetricModel:
    """The unified metric model over views a refresh run stored below ``views_root``.

    This is the production path: the asset and maintenance views are computed
    once per refresh, and every metric question reads them instead of
    recomputing them from the raw tables.
    """
    return unified_metrics(
        lambda: spark.read.parquet(f"{views_root}/gold_equipment_360"),
        lambda: spark.read.parquet(f"{views_root}/gold_maintenance_insights"),
    )


def describe_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified model's 17 dimensions and 37 measures with kind, expression and resolved type."""
    return describe_model(model(spark, tables_dir))


def metrics_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 37 measures at facility grain, joined maintenance measures included."""
    return query_metrics(model(spark, tables_dir), ["facility_name"], [m.key for m in MEASURES])


def metrics_by_risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset counts and maintenance totals by the joined risk level."""
    return query_metrics(
        model(spark, tables_dir),
        ["risk_level"],
        ["total_assets", "certified_assets", "total_work_orders", "open_work_orders", "emergency_repairs",
         "total_maintenance_cost_usd", "total_labor_hours", "total_downtime_hours"],
    )


def asset_metrics_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset, certification, warranty and inspection counts by facility name."""
    return query_metrics(
        model(spark, tables_dir),
        ["facility_name"],
        ["total_assets", "active_assets", "under_maintenance_assets", "decommissioned_assets", "certified_assets",
         "uncertified_assets", "pass_count", "conditional_count", "expired_warranties", "warranties_expiring_soon",
         "overdue_inspections", "inspections_due_soon"],
    )


def value_metrics_by_equipment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate, values, weight, temperature range and distinct counts by equipment type."""
    return query_metrics(
        model(spark, tables_dir),
        ["equipment_type"],
        ["pass_rate", "total_purchase_value_usd", "avg_purchase_price_usd", "total_contract_value_usd",
         "average_weight_kg", "avg_operating_temp_range_c", "distinct_facilities", "distinct_manufacturers"],
    )


def maintenance_metrics_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work order, cost, labor and downtime measures of the joined maintenance view, by facility."""
    return query_metrics(
        model(spark, tables_dir),
        ["facility_name"],
        ["total_work_orders", "open_work_orders", "completed_work_orders", "emergency_repairs", "corrective_repairs",
         "preventive_maintenance_count", "total_maintenance_cost_usd", "avg_maintenance_cost_per_asset_usd",
         "total_parts_cost_usd", "total_labor_hours", "avg_labor_hours_per_work_order", "total_downtime_hours",
         "critical_priority_work_orders", "high_priority_work_orders"],
    )


def metrics_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures for the whole estate: exactly one row."""
    return query_metrics(
        model(spark, tables_dir),
        [],
        ["total_assets", "certified_assets", "pass_rate", "total_contract_value_usd", "distinct_facilities",
         "distinct_manufacturers", "total_maintenance_cost_usd"],
    )


def pass_rate_by(spark: SparkSession, tables_dir: str, dimension: str, where: str | None = None) -> DataFrame:
    """Certified rows, PASS rows and pass rate grouped by any dimension of the model."""
    return query_metrics(model(spark, tables_dir), [dimension], ["certified_assets", "pass_count", "pass_rate"], where)



def pass_rate_by_equipment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certification pass rate by equipment type."""
    return pass_rate_by(spark, tables_dir, "equipment_type")


def pass_rate_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certification pass rate by manufacturer (exact spelling)."""
    return pass_rate_by(spark, tables_dir, "manufacturer")


def imperfect_pass_rate(spark: SparkSession, tables_dir: str, equipment_type: str = "Motor Control Center") -> DataFrame:
    """Manufacturers whose pass rate is below 100% for one equipment type."""
    quoted = equipment_type.replace("'", "''")
    rates = pass_rate_by(spark, tables_dir, "manufacturer", where=f"equipment_type = '{quoted}'")
    return rates.where(F.col("pass_rate") < 100)


def certification_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate for every equipment type and manufacturer pair, for a heat map."""
    return query_metrics(
        model(spark, tables_dir),
        ["equipment_type", "manufacturer"],
        ["total_assets", "certified_assets", "pass_count", "pass_rate"],
    )


def contract_value_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct-amount contract value, asset rows and distinct contracts per region."""
    return query_metrics(model(spark, tables_dir), ["region"], ["total_contract_value_usd", "total_assets", CONTRACTS])


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def assets_at_facility(spark: SparkSession, tables_dir: str, facility_name: str = "Tarrin Vale Works",
                       manufacturer: str | None = None, equipment_type: str | None = None) -> DataFrame:
    """Asset rows and distinct assets at one site, by certification status.

    ``manufacturer`` and ``equipment_type`` narrow the count further (exact match).
    """
    where = [f"facility_name = {_quote(facility_name)}"]
    if manufacturer is not None:
        where.append(f"manufacturer = {_quote(manufacturer)}")
    if equipment_type is not None:
        where.append(f"equipment_type = {_quote(equipment_type)}")
    return query_metrics(
        model(spark, tables_dir), ["certification_status"], ["total_assets", DISTINCT_ASSETS],
        where=" AND ".join(where),
    )


def conditional_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditional asset rows (the model's measure) and distinct conditional certificates."""
    return query_metrics(model(spark, tables_dir), [], [CONDITIONAL_ASSET_ROWS, CONDITIONAL_CERTIFICATES])


def widest_temperature_range(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` equipment types with the widest mean certified operating range."""
    ranges = query_metrics(model(spark, tables_dir), ["equipment_type"], ["avg_operating_temp_range_c"])
    order = [F.col("avg_operating_temp_range_c").desc(), F.col("equipment_type").asc_nulls_first()]
    top = ranges.where(F.col("avg_operating_temp_range_c").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "equipment_type", "avg_operating_temp_range_c",
    )


def assets_with_ip_rating(spark: SparkSession, tables_dir: str, rating: str = "IP65") -> DataFrame:
    """Equipment whose certificate carries a given IP rating."""
    return (
        E.asset_view(spark, tables_dir)
        .where(F.col("certified_ip_rating") == rating)
        .select("asset_id", "manufacturer", "equipment_type", "facility_name", "certification_id")
        .distinct()
    )


def maintenance_cost_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total maintenance cost per facility over maintenance-view rows, fan-out included."""
    return E.maintenance_view(spark, tables_dir).groupBy("facility_name").agg(
        exact_sum(F.col("total_maintenance_cost_usd"), 2).alias("total_maintenance_cost_usd")
    )


def high_risk_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets holding a conditional certificate with open work orders."""
    return (
        E.maintenance_view(spark, tables_dir)
        .where(F.col("risk_level").startswith("HIGH RISK"))
        .select("asset_id", "facility_name", "manufacturer", "equipment_type", "certification_id", "open_work_orders")
        .distinct()
    )


def risk_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance-view rows and distinct assets per risk level."""
    return E.maintenance_view(spark, tables_dir).groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("view_rows"), F.count_distinct("asset_id").alias("distinct_assets")
    )

