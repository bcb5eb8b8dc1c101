"""Metric model: named dimensions and measures over the asset views.

A :class:`MetricModel` has a source DataFrame, optional named joins, and named
dimension and measure definitions written as Spark SQL expressions.
:func:`query_metrics` evaluates any set of measures at any set of dimensions
from base rows: dimensions become ``groupBy`` columns, measures ``agg``
expressions, so Catalyst plans one partial/final aggregation per query. A join
is added only when a requested field reads it, and only the requested measures
are evaluated (distinct aggregates multiply rows, so unused ones cost).

Money, hours and rates are computed in exact decimals and rounded half up, so a
figure does not depend on how rows were partitioned.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimension:
    key: str
    name: str
    expr: str
    comment: str = ""


@dataclass(frozen=True)
class Measure:
    key: str
    name: str
    expr: str
    comment: str = ""


@dataclass(frozen=True)
class Join:
    """A side table read as ``<name>.<column>``, joined left on ``key``.

    ``side`` must hold at most one row per key; the model's builder is
    responsible for reducing it, so a join never multiplies base rows.
    """

    name: str
    side: Callable[[], DataFrame]
    key: str


@dataclass
class MetricModel:
    source: Callable[[], DataFrame]
    dimensions: Sequence[Dimension]
    measures: Sequence[Measure]
    joins: Sequence[Join] = field(default_factory=tuple)
    comment: str = ""

    def dimension(self, key: str) -> Dimension:
        for d in self.dimensions:
            if key in (d.key, d.name):
                return d
        raise KeyError(f"unknown dimension {key!r}")

    def measure(self, key: str) -> Measure:
        for m in self.measures:
            if key in (m.key, m.name):
                return m
        raise KeyError(f"unknown measure {key!r}")


def _reads(expr: str, join: Join) -> bool:
    return re.search(rf"\b{re.escape(join.name)}\.", expr) is not None


def query_metrics(model: MetricModel, dimensions: Sequence[str | Dimension] = (),
                  measures: Sequence[str | Measure] = (), where: str | None = None) -> DataFrame:
    """Evaluate ``measures`` grouped by ``dimensions``; no dimension gives exactly one row.

    Names are resolved before any data is read, so an unknown name raises
    ``KeyError`` without starting a job. NULL is a group of its own.
    """
    dims = [d if isinstance(d, Dimension) else model.dimension(d) for d in dimensions]
    meas = [m if isinstance(m, Measure) else model.measure(m) for m in measures]
    if not meas and not dims:
        raise ValueError("ask for at least one dimension or measure")
    exprs = [d.expr for d in dims] + [m.expr for m in meas] + ([where] if where else [])
    df = model.source()
    for j in model.joins:
        if any(_reads(e, j) for e in exprs):
            side = j.side()
            packed = side.select(F.col(j.key).alias(f"_{j.name}_key"), F.struct(*side.columns).alias(j.name))
            df = df.join(packed, df[j.key] == packed[f"_{j.name}_key"], "left").drop(f"_{j.name}_key")
    if where:
        df = df.where(F.expr(where))
    grouped = df.groupBy(*[F.expr(d.expr).alias(d.key) for d in dims])
    if not meas:
        return grouped.agg(F.count(F.lit(1)).alias("_rows")).drop("_rows")
    return grouped.agg(*[F.expr(m.expr).alias(m.key) for m in meas])


def describe_metrics(model: MetricModel, with_values: bool = True) -> DataFrame:
    """The model's fields with kind, expression, comment and the data type each resolves to.

    Types are found by analysing each definition against the model's source, so
    a definition that no longer fits its tables shows up here. With
    ``with_values``, each field also shows its current value over the whole
    estate: a measure's overall figure, or a dimension's number of distinct
    values. One aggregate computes them all, and ``stack`` turns its single
    row into one row per field, so nothing but the definitions passes through
    the driver.
    """
    spark = model.source().sparkSession
    probe = query_metrics(model, model.dimensions, model.measures)
    types = {f.name: f.dataType.simpleString() for f in probe.schema.fields}
    rows = [(i + 1, d.key, d.name, "dimension", d.expr, d.comment, types[d.key]) for i, d in enumerate(model.dimensions)]
    base = len(rows)
    rows += [(base + i + 1, m.key, m.name, "measure", m.expr, m.comment, types[m.key]) for i, m in enumerate(model.measures)]
    definitions = spark.createDataFrame(
        rows, "position int, key string, name string, kind string, expression string, comment string, data_type string"
    )
    if not with_values:
        return definitions
    counts = [Measure(f"_d_{d.key}", d.name, f"CAST(COUNT(DISTINCT {d.expr}) AS STRING)") for d in model.dimensions]
    overall = [Measure(f"_m_{m.key}", m.name, f"CAST({m.expr} AS STRING)") for m in model.measures]
    values = query_metrics(model, [], counts + overall)
    pairs = ", ".join(f"'{f.key[3:]}', `{f.key}`" for f in counts + overall)
    stacked = values.selectExpr(f"stack({len(counts) + len(overall)}, {pairs}) AS (key, current_value)")
    return definitions.join(stacked, "key", "left").select(*definitions.columns, "current_value").orderBy("position")


def _money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38,10))"


def _rounded(agg: str, places: int) -> str:
    return f"CAST(ROUND({agg}, {places}) AS DOUBLE)"


PASS_RATE = (
    "CAST(ROUND(COUNT_IF(certification_status = 'PASS') * 100.0 / "
    "NULLIF(COUNT_IF(has_certification = true), 0), 1) AS DOUBLE)"
)

# Dimensions of the unified model: key, display name, expression, comment.
DIMENSIONS = (
    Dimension("equipment_type", "Equipment Type", "equipment_type", "Kind of equipment"),
    Dimension("manufacturer", "Manufacturer", "manufacturer", "Manufacturer as recorded in the inventory"),
    Dimension("voltage_rating", "Voltage Rating", "voltage_rating", "Rated voltage from the inventory"),
    Dimension("certification_status", "Certification Status", "certification_status",
              "PASS or CONDITIONAL; NULL for uncertified assets"),
    Dimension("certified_ip_rating", "Certified IP Rating", "certified_ip_rating", "IP rating on the certificate"),
    Dimension("safety_rating", "Safety Rating", "safety_rating", "Safety standard on the certificate"),
    Dimension("material_type", "Material Type", "material_type", "Primary material on the certificate"),
    Dimension("compliance_standards", "Compliance Standards", "compliance_standards", "Standards the certificate lists"),
    Dimension("facility_name", "Facility Name", "facility_name", "Site name"),
    Dimension("city", "City", "city", "Site city"),
    Dimension("region", "Region", "region", "Site region"),
    Dimension("facility_type", "Facility Type", "facility_type", "Plant, distribution centre or laboratory"),
    Dimension("operational_status", "Operational Status", "operational_status", "Active, Under Maintenance, Standby or Decommissioned"),
    Dimension("warranty_status", "Warranty Status", "warranty_status", "Expired, Expiring Soon or Active"),
    Dimension("inspection_status", "Inspection Status", "inspection_status", "Overdue, Due Soon or Current"),
    Dimension("contract_status", "Contract Status", "contract_status", "Status of the manufacturer contract"),
    Dimension("risk_level", "Risk Level", "maintenance.risk_level", "Maintenance risk classification"),
)

# Measures of the unified model: key, display name, expression, comment.
MEASURES = (
    Measure("total_assets", "Total Assets", "COUNT(*)", "Asset rows, fan-out included"),
    Measure("active_assets", "Active Assets", "COUNT_IF(operational_status = 'Active')", "Assets in service"),
    Measure("under_maintenance_assets", "Assets Under Maintenance", "COUNT_IF(operational_status = 'Under Maintenance')", "Assets being serviced"),
    Measure("decommissioned_assets", "Decommissioned Assets", "COUNT_IF(operational_status = 'Decommissioned')", "Retired assets"),
    Measure("certified_assets", "Certified Assets", "COUNT_IF(has_certification = true)", "Rows with a matching certificate"),
    Measure("uncertified_assets", "Uncertified Assets", "COUNT_IF(has_certification = false)", "Rows without a certificate"),
    Measure("pass_count", "Certification Pass Count", "COUNT_IF(certification_status = 'PASS')", "Rows certified PASS"),
    Measure("conditional_count", "Conditional Certification Count", "COUNT_IF(certification_status = 'CONDITIONAL')",
            "Rows certified CONDITIONAL (asset rows, not certificates)"),
    Measure("pass_rate", "Certification Pass Rate", PASS_RATE, "PASS rows per certified row, in percent; NULL without certified rows"),
    Measure("total_purchase_value_usd", "Total Purchase Value (USD)", _rounded(f"SUM({_money('purchase_price_usd')})", 2), "Sum of purchase prices"),
    Measure("avg_purchase_price_usd", "Avg Purchase Price (USD)", _rounded(f"AVG({_money('purchase_price_usd')})", 2), "Mean purchase price"),
    Measure("total_contract_value_usd", "Total Contract Value (USD)",
            _rounded(f"SUM(DISTINCT {_money('contract_annual_value_usd')})", 2),
            "Sum of distinct annual contract amounts; equal amounts count once"),
    Measure("expired_warranties", "Expired Warranties", "COUNT_IF(warranty_status = 'Expired')", "Warranty already over"),
    Measure("warranties_expiring_soon", "Warranties Expiring Soon", "COUNT_IF(warranty_status = 'Expiring Soon')", "Warranty ends within 90 days"),
    Measure("overdue_inspections", "Overdue Inspections", "COUNT_IF(inspection_status = 'Overdue')", "Inspection date passed"),
    Measure("inspections_due_soon", "Inspections Due Soon", "COUNT_IF(inspection_status = 'Due Soon')", "Inspection due within 30 days"),
    Measure("average_weight_kg", "Average Weight (kg)", _rounded(f"AVG({_money('weight_kg')})", 1), "Mean certified weight"),
    Measure("avg_operating_temp_range_c", "Avg Operating Temp Range (C)",
            _rounded(f"AVG({_money('operating_temp_max_c')} - {_money('operating_temp_min_c')})", 1),
            "Mean certified operating range, where both bounds are known"),
    Measure("distinct_facilities", "Distinct Facilities", "COUNT(DISTINCT facility_name)", "Distinct site names"),
    Measure("distinct_manufacturers", "Distinct Manufacturers", "COUNT(DISTINCT manufacturer)", "Distinct manufacturers"),
    Measure("total_work_orders", "Total Work Orders", "SUM(maintenance.total_work_orders)", "All work orders"),
    Measure("open_work_orders", "Open Work Orders", "SUM(maintenance.open_work_orders)", "Open or in progress"),
    Measure("completed_work_orders", "Completed Work Orders", "SUM(maintenance.completed_work_orders)", "Completed orders"),
    Measure("emergency_repairs", "Emergency Repairs", "SUM(maintenance.emergency_repairs)", "Emergency repair orders"),
    Measure("corrective_repairs", "Corrective Repairs", "SUM(maintenance.corrective_repairs)", "Corrective repair orders"),
    Measure("preventive_maintenance_count", "Preventive Maintenance Count", "SUM(maintenance.preventive_maintenance_count)", "Preventive orders"),
    Measure("total_maintenance_cost_usd", "Total Maintenance Cost (USD)",
            _rounded(f"SUM({_money('maintenance.total_maintenance_cost_usd')})", 2), "Labor at the hourly rate plus parts"),
    Measure("avg_maintenance_cost_per_asset_usd", "Avg Maintenance Cost Per Asset (USD)",
            _rounded(f"AVG({_money('maintenance.total_maintenance_cost_usd')})", 2), "Mean maintenance cost per asset row"),
    Measure("total_parts_cost_usd", "Total Parts Cost (USD)", _rounded(f"SUM({_money('maintenance.total_parts_cost_usd')})", 2), "Parts spend"),
    Measure("total_labor_hours", "Total Labor Hours", _rounded(f"SUM({_money('maintenance.total_labor_hours')})", 1), "Labor hours"),
    Measure("avg_labor_hours_per_work_order", "Avg Labor Hours Per Work Order",
            _rounded(f"AVG({_money('maintenance.avg_labor_hours_per_wo')})", 1),
            "Mean of per-asset averages; assets without orders count as 0"),
    Measure("total_downtime_hours", "Total Downtime Hours", _rounded(f"SUM({_money('maintenance.total_downtime_hours')})", 1), "Downtime hours"),
    Measure("high_risk_assets", "High Risk Assets", "COUNT_IF(maintenance.risk_level LIKE 'HIGH RISK%')", "Conditional with open orders"),
    Measure("medium_risk_assets", "Medium Risk Assets", "COUNT_IF(maintenance.risk_level LIKE 'MEDIUM RISK%')", "Conditional or overdue"),
    Measure("elevated_risk_assets", "Elevated Risk Assets", "COUNT_IF(maintenance.risk_level LIKE 'ELEVATED%')", "Frequent emergencies"),
    Measure("critical_priority_work_orders", "Critical Priority Work Orders", "SUM(maintenance.critical_priority_count)", "Critical orders"),
    Measure("high_priority_work_orders", "High Priority Work Orders", "SUM(maintenance.high_priority_count)", "High priority orders"),
)

ASSET_MEASURES = tuple(m.key for m in MEASURES[:20])
MAINTENANCE_MEASURES = tuple(m.key for m in MEASURES[20:])


def one_row_per_asset(maintenance: DataFrame) -> DataFrame:
    """Cut the maintenance view to one row per asset (greatest certificate id, then risk label).

    All of an asset's rows share its work-order figures, so which row is kept
    only matters for the risk label. One aggregate, partial before the shuffle.
    """
    rest = [c for c in maintenance.columns if c != "asset_id"]
    best = F.max_by(F.struct(*rest), F.struct("certification_id", "risk_level")).alias("_best")
    return maintenance.groupBy("asset_id").agg(best).select("asset_id", "_best.*")


def unified_metrics(view_360: Callable[[], DataFrame], maintenance: Callable[[], DataFrame]) -> MetricModel:
    """The unified model: asset view rows as base, maintenance view joined on ``asset_id``."""
    return MetricModel(
        source=view_360,
        dimensions=DIMENSIONS,
        measures=MEASURES,
        joins=(Join("maintenance", lambda: one_row_per_asset(maintenance()), "asset_id"),),
        comment="Certification, asset value and maintenance measures over the asset view",
    )


def equipment_metrics(view_360: Callable[[], DataFrame]) -> MetricModel:
    """Single-source model: asset dimensions and measures only, no join."""
    return MetricModel(source=view_360, dimensions=DIMENSIONS[:16], measures=MEASURES[:20])


def from_yaml(text: str, sources: dict[str, Callable[[], DataFrame]]) -> MetricModel:
    """Build a model from YAML with ``source``, ``joins``, ``dimensions`` and ``measures``.

    ``source`` and each join's ``source`` name entries of ``sources``. Each
    dimension and measure has ``name`` and ``expr`` (optional ``key`` and
    ``comment``). A join's ``on`` key may arrive as the boolean ``True`` when
    YAML 1.1 reads the bare word ``on``; both spellings are accepted.
    """
    import yaml

    spec = yaml.safe_load(text)

    def key_of(entry):
        return entry.get("key") or re.sub(r"[^a-z0-9]+", "_", entry["name"].lower()).strip("_")

    joins = []
    for j in spec.get("joins", []) or []:
        on = j.get("on", j.get(True))
        joins.append(Join(j["name"], sources[j["source"]], on))
    return MetricModel(
        source=sources[spec["source"]],
        dimensions=tuple(Dimension(key_of(d), d["name"], d["expr"], d.get("comment", "")) for d in spec.get("dimensions", [])),
        measures=tuple(Measure(key_of(m), m["name"], m["expr"], m.get("comment", "")) for m in spec.get("measures", [])),
        joins=tuple(joins),
        comment=spec.get("comment", ""),
    )
