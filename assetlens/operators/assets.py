"""Asset views: inventory joined with facilities, certificates and contracts.

All joins are equi-joins, so NULL keys never match, and matching is exact
(case and trailing spaces matter). An asset matching k certificates yields k
rows; ``one_per_asset=True`` keeps the greatest certificate and contract per
join key instead.

Join strategy is left to the optimizer: facilities and contracts are fixed-size
dimension tables that fall under the broadcast threshold, while the catalog
grows with the document archive and is broadcast only when its measured size
allows. Adaptive execution splits skewed partitions when a manufacturer and
type pair dominates the inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions import status
from assetlens.operators.maintenance import SUMMARY_AMOUNTS, SUMMARY_COUNTS, work_order_summary

FACILITY_COLUMNS = ("facility_id", "facility_name", "city", "state_province", "country", "region", "facility_type")

EQUIPMENT_360_COLUMNS = (
    "asset_id", "serial_number", "inventory_model_number", "equipment_type", "equipment_type_code",
    "manufacturer", "facility_id", "facility_name", "city", "state_province", "country", "region",
    "facility_type", "operational_status", "install_location", "voltage_rating", "inventory_ip_rating",
    "purchase_date", "purchase_price_usd", "warranty_expiration", "last_inspection_date",
    "next_inspection_due", "warranty_status", "inspection_status", "certification_id",
    "certification_status", "safety_rating", "certified_ip_rating", "material_type", "weight_kg",
    "operating_temp_min_c", "operating_temp_max_c", "compliance_standards", "certified_model_number",
    "certification_document", "has_certification", "contract_id", "contract_type", "contract_status",
    "sla_response_hours", "contract_annual_value_usd",
)

MAINTENANCE_COLUMNS = (
    "asset_id", "model_number", "equipment_type", "manufacturer", "serial_number", "operational_status",
    "facility_name", "city", "region", "total_work_orders", "completed_work_orders", "open_work_orders",
    "emergency_repairs", "corrective_repairs", "preventive_maintenance_count", "total_labor_hours",
    "total_parts_cost_usd", "total_downtime_hours", "avg_labor_hours_per_wo", "last_completed_wo",
    "next_scheduled_wo", "critical_priority_count", "high_priority_count", "total_maintenance_cost_usd",
    "certification_id", "certification_status", "safety_rating", "compliance_standards", "risk_level",
    "last_inspection_date", "next_inspection_due", "inspection_status", "contract_status",
    "sla_response_hours",
)


def certificates_to_join(catalog: DataFrame) -> DataFrame:
    """The certificate columns of the asset views, under their names there."""
    return catalog.select(
        "manufacturer", "equipment_type", "certification_id", "certification_status", "safety_rating",
        F.col("ip_rating").alias("certified_ip_rating"), "material_type", "weight_kg",
        "operating_temp_min_c", "operating_temp_max_c", "compliance_standards",
        F.col("model_number").alias("certified_model_number"),
        F.col("file_name").alias("certification_document"),
    )


def contracts_to_join(contracts: DataFrame) -> DataFrame:
    """The contract columns of the asset views, under their names there."""
    return contracts.select(
        "manufacturer", "contract_id", "contract_type", "contract_status", "sla_response_hours",
        F.col("annual_value_usd").alias("contract_annual_value_usd"),
    )


def greatest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the one whose ``order`` columns are greatest (NULL lowest).

    A single aggregate with partial aggregation, so a hot key is reduced before
    the shuffle instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def with_facility(assets: DataFrame, facilities: DataFrame) -> DataFrame:
    """Inner join to facilities; assets with a missing or unknown facility are dropped."""
    return assets.join(facilities.select(*FACILITY_COLUMNS), "facility_id", "inner")


def with_certification(assets: DataFrame, certificates: DataFrame) -> DataFrame:
    """Left join to every certificate of the same manufacturer and equipment type (exact match)."""
    return assets.join(certificates, ["manufacturer", "equipment_type"], "left")


def with_contract(assets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Left join to every contract of the same manufacturer, whatever its status or dates."""
    return assets.join(contracts, "manufacturer", "left")


def equipment_360(inventory: DataFrame, facilities: DataFrame, catalog: DataFrame, contracts: DataFrame,
                  as_of=None, one_per_asset: bool = False) -> DataFrame:
    """The 41-column asset view with warranty and inspection status as of ``as_of``."""
    certs = certificates_to_join(catalog)
    deals = contracts_to_join(contracts)
    if one_per_asset:
        certs = greatest_per_key(certs, ["manufacturer", "equipment_type"], ["certification_id", "certification_document"])
        deals = greatest_per_key(deals, ["manufacturer"], ["contract_id"])
    assets = inventory.select(
        "asset_id", "serial_number", F.col("model_number").alias("inventory_model_number"), "equipment_type",
        "equipment_type_code", "manufacturer", "facility_id", "operational_status", "install_location",
        "voltage_rating", F.col("ip_rating").alias("inventory_ip_rating"), "purchase_date",
        "purchase_price_usd", "warranty_expiration", "last_inspection_date", "next_inspection_due",
    )
    joined = with_contract(with_certification(with_facility(assets, facilities), certs), deals)
    return joined.select(
        *[c for c in EQUIPMENT_360_COLUMNS if c not in ("warranty_status", "inspection_status", "has_certification")],
        status.warranty_status("warranty_expiration", as_of).alias("warranty_status"),
        status.inspection_status("next_inspection_due", as_of).alias("inspection_status"),
        status.has_certification("certification_id").alias("has_certification"),
    ).select(*EQUIPMENT_360_COLUMNS)


def with_work_orders(assets: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join to the per-asset summary; counts and sums default to 0, dates stay NULL."""
    joined = assets.join(summary, "asset_id", "left")
    zeroed = {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in SUMMARY_COUNTS}
    zeroed.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in SUMMARY_AMOUNTS})
    return joined.withColumns(zeroed)


def maintenance_insights(work_orders: DataFrame, inventory: DataFrame, facilities: DataFrame,
                         catalog: DataFrame, contracts: DataFrame, as_of=None,
                         summary: DataFrame | None = None) -> DataFrame:
    """Per-asset maintenance view with cost, certification and contract context, and risk.

    Work orders are aggregated to one row per asset before any join, so the
    largest table is shuffled once, already reduced.
    """
    summary = work_order_summary(work_orders) if summary is None else summary
    certs = certificates_to_join(catalog).select(
        "manufacturer", "equipment_type", "certification_id", "certification_status", "safety_rating",
        "compliance_standards",
    )
    deals = contracts_to_join(contracts).select("manufacturer", "contract_status", "sla_response_hours")
    assets = inventory.select(
        "asset_id", "model_number", "equipment_type", "manufacturer", "serial_number", "operational_status",
        "facility_id", "last_inspection_date", "next_inspection_due",
    )
    joined = with_contract(with_certification(with_work_orders(with_facility(assets, facilities), summary), certs), deals)
    derived = {
        "total_maintenance_cost_usd": status.maintenance_cost("total_labor_hours", "total_parts_cost_usd"),
        "risk_level": status.risk_level(
            "certification_status", "open_work_orders", "next_inspection_due", "emergency_repairs", as_of
        ),
        "inspection_status": status.inspection_status("next_inspection_due", as_of),
    }
    return joined.withColumns(derived).select(*MAINTENANCE_COLUMNS)


def orphan_assets(inventory: DataFrame, facilities: DataFrame) -> DataFrame:
    """Inventory rows every asset view drops: facility missing or unknown (repeats kept)."""
    known = facilities.select("facility_id")
    return inventory.join(known, "facility_id", "left_anti").select(
        "asset_id", "facility_id", "manufacturer", "equipment_type", "exported_at"
    )


def latest_asset_state(inventory: DataFrame) -> DataFrame:
    """One row per asset: its most recently exported inventory row."""
    rest = [c for c in inventory.columns if c != "asset_id"]
    return inventory.groupBy("asset_id").agg(F.max_by(F.struct(*rest), F.col("exported_at")).alias("_s")).select(
        "asset_id", "_s.*")


def warranty_contract_gaps(inventory: DataFrame, facilities: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Assets whose warranty has expired or expires soon while no live contract covers their manufacturer.

    Each asset counts with its latest inventory row, so a renewed warranty is no gap.
    A manufacturer is covered when any of its contracts is not ``Expired``
    (matching is exact). Contracts are reduced to one row per manufacturer
    before the join, so contract fan-out never multiplies asset rows.
    """
    cover = contracts.groupBy("manufacturer").agg(
        F.count_if(F.col("contract_status") != "Expired").alias("live_contracts"),
        F.count(F.lit(1)).alias("contracts"),
    )
    rows = with_facility(latest_asset_state(inventory).select("asset_id", "manufacturer", "equipment_type", "facility_id",
                                          "warranty_expiration"), facilities)
    rows = rows.join(cover, "manufacturer", "left").withColumn(
        "warranty_status", status.warranty_status("warranty_expiration", as_of))
    gaps = rows.where(F.col("warranty_status").isin("Expired", "Expiring Soon")
                      & (F.coalesce(F.col("live_contracts"), F.lit(0)) == 0))
    return gaps.select(
        "asset_id", "facility_name", "manufacturer", "equipment_type", "warranty_expiration", "warranty_status",
        F.coalesce(F.col("contracts"), F.lit(0)).cast("bigint").alias("contracts"),
    ).distinct()


def open_work_order_backlog(work_orders: DataFrame, inventory: DataFrame, facilities: DataFrame, as_of=None) -> DataFrame:
    """Open and in-progress work orders per facility and priority, with their age as of ``as_of``.

    An order that was delivered again counts once. Each order takes the facility of its asset's latest inventory row; orders
    of unknown assets form the NULL facility group. The per-asset lookup is one
    row per asset, so the join never multiplies orders, and the aggregate is
    partial before its shuffle, so a hot asset is reduced first.
    """
    sites = with_facility(latest_asset_state(inventory).select("asset_id", "facility_id"), facilities).select(
        "asset_id", "facility_name")
    open_orders = work_orders.where(F.col("status").isin("Open", "In Progress")).select(
        "work_order_id", "asset_id", "priority", "created_at").distinct()
    # The UTC calendar day of each order, whatever the session time zone.
    created_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("created_at")) / 86400).cast("int"))
    aged = open_orders.join(sites, "asset_id", "left").withColumn("_age", F.datediff(status.day(as_of), created_day))
    return aged.groupBy("facility_name", "priority").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.min("created_at").alias("oldest_created_at"),
        F.round(F.avg(F.col("_age").cast("decimal(20,0)")), 1).cast("double").alias("avg_age_days"),
    )
