"""Status, cost and risk rules as Column expressions.

All rules take the day they are judged on (``as_of``) as a parameter; ``None``
means the session's current date. Bounds are strict: a warranty expiring in
exactly ``soon_days`` days is still ``Active``, an inspection due today is not
overdue. NULL dates fall through to the healthy label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from assetlens.functions.exact import exact, half_up

# Labels of the five-way maintenance risk classification (the dash is U+2014).
RISK_HIGH = "HIGH RISK — Conditional cert with open work orders"
RISK_CONDITIONAL = "MEDIUM RISK — Conditional certification"
RISK_OVERDUE = "MEDIUM RISK — Overdue inspection"
RISK_ELEVATED = "ELEVATED — Frequent emergency repairs"
RISK_NORMAL = "NORMAL"
RISK_LEVELS = (RISK_HIGH, RISK_CONDITIONAL, RISK_OVERDUE, RISK_ELEVATED, RISK_NORMAL)

WARRANTY_SOON_DAYS = 90
INSPECTION_SOON_DAYS = 30
CONTRACT_SOON_DAYS = 90
LABOR_RATE_USD = 85.0
FREQUENT_EMERGENCIES = 3


def day(as_of: str | dt.date | Column | None) -> Column:
    """The judging day as a date column; ``None`` is today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def warranty_status(expiry, as_of=None, soon_days: int = WARRANTY_SOON_DAYS) -> Column:
    d, e = day(as_of), _col(expiry)
    return (
        F.when(e < d, "Expired")
        .when(e < F.date_add(d, soon_days), "Expiring Soon")
        .otherwise("Active")
    )


def inspection_status(due, as_of=None, soon_days: int = INSPECTION_SOON_DAYS) -> Column:
    d, n = day(as_of), _col(due)
    return (
        F.when(n < d, "Overdue")
        .when(n < F.date_add(d, soon_days), "Due Soon")
        .otherwise("Current")
    )


def contract_status(end, as_of=None, soon_days: int = CONTRACT_SOON_DAYS) -> Column:
    d, e = day(as_of), _col(end)
    return (
        F.when(e < d, "Expired")
        .when(F.datediff(e, d) < soon_days, "Expiring Soon")
        .otherwise("Active")
    )


def has_certification(certification_id) -> Column:
    """True when a certificate was joined; never NULL."""
    return _col(certification_id).isNotNull()


def maintenance_cost(labor_hours, parts_cost, rate: float = LABOR_RATE_USD) -> Column:
    """``round(hours * rate + parts, 2)`` in exact decimals, NULL inputs as 0."""
    hours = F.coalesce(exact(_col(labor_hours)), F.lit(0).cast("decimal(38,10)"))
    parts = F.coalesce(exact(_col(parts_cost)), F.lit(0).cast("decimal(38,10)"))
    return half_up(hours * F.lit(rate).cast("decimal(20,6)") + parts, 2)


def risk_level(
    certification_status,
    open_work_orders,
    next_inspection_due,
    emergency_repairs,
    as_of=None,
    frequent_emergencies: int = FREQUENT_EMERGENCIES,
) -> Column:
    """Five-way risk label; the first matching rule wins."""
    status = _col(certification_status)
    return (
        F.when((status == "CONDITIONAL") & (_col(open_work_orders) > 0), RISK_HIGH)
        .when(status == "CONDITIONAL", RISK_CONDITIONAL)
        .when(_col(next_inspection_due) < day(as_of), RISK_OVERDUE)
        .when(_col(emergency_repairs) >= frequent_emergencies, RISK_ELEVATED)
        .otherwise(RISK_NORMAL)
    )
