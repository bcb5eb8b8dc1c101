"""Work-order history reduced to one row of maintenance aggregates per asset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions.exact import exact, half_up

SUMMARY_COUNTS = (
    "total_work_orders",
    "completed_work_orders",
    "open_work_orders",
    "emergency_repairs",
    "corrective_repairs",
    "preventive_maintenance_count",
    "critical_priority_count",
    "high_priority_count",
)
SUMMARY_AMOUNTS = ("total_labor_hours", "total_parts_cost_usd", "total_downtime_hours", "avg_labor_hours_per_wo")
SUMMARY_DATES = ("last_completed_wo", "next_scheduled_wo")


def work_order_summary(work_orders: DataFrame) -> DataFrame:
    """Fourteen aggregates per ``asset_id``; every row counts, cancelled ones included.

    Labels compare exactly (``'completed'`` is not ``'Completed'``). Hours and
    costs are summed as exact decimals and rounded half up. The aggregation is
    partial before the shuffle, so an asset holding a large share of all work
    orders collapses to one row per input partition before it moves.
    """
    status, kind, prio = F.col("status"), F.col("work_order_type"), F.col("priority")
    zero = F.lit(0).cast("decimal(38,10)")

    def rounded_sum(c: str, places: int):
        return half_up(F.coalesce(F.sum(exact(F.col(c))), zero), places)

    return work_orders.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("total_work_orders"),
        F.count_if(status == "Completed").alias("completed_work_orders"),
        F.count_if(status.isin("Open", "In Progress")).alias("open_work_orders"),
        F.count_if(kind == "Emergency Repair").alias("emergency_repairs"),
        F.count_if(kind == "Corrective Repair").alias("corrective_repairs"),
        F.count_if(kind == "Preventive Maintenance").alias("preventive_maintenance_count"),
        rounded_sum("labor_hours", 1).alias("total_labor_hours"),
        rounded_sum("parts_cost_usd", 2).alias("total_parts_cost_usd"),
        rounded_sum("downtime_hours", 1).alias("total_downtime_hours"),
        half_up(F.coalesce(F.avg(exact(F.col("labor_hours"))), zero), 1).alias("avg_labor_hours_per_wo"),
        F.max(F.when(status == "Completed", F.col("completed_date"))).alias("last_completed_wo"),
        F.min(F.when(status == "Open", F.col("scheduled_date"))).alias("next_scheduled_wo"),
        F.count_if(prio == "Critical").alias("critical_priority_count"),
        F.count_if(prio == "High").alias("high_priority_count"),
    )
