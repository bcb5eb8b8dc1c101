"""How often equipment breaks down again, from the work-order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPAIRS = ("Corrective Repair", "Emergency Repair")
REPEAT_DAYS = 30


def breakdown_days(work_orders: DataFrame) -> DataFrame:
    """One row per ``asset_id`` and ``day`` on which a repair that was not cancelled was ordered."""
    repairs = work_orders.where(F.col("work_order_type").isin(*REPAIRS) & (F.col("status") != "Cancelled") & F.col("asset_id").isNotNull())
    return repairs.select("asset_id", F.to_date("created_at").alias("day")).distinct()


def breakdowns_per_asset(days: DataFrame, repeat_days: int = REPEAT_DAYS) -> DataFrame:
    """Per asset: breakdowns, those soon after the one before, and number and sum of the gaps between neighbours.

    An asset has at most one row per day here, so even one that holds a large
    share of all work orders is a short sequence.
    """
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("asset_id").orderBy("day")))
    return days.withColumn("gap", gap).groupBy("asset_id").agg(
        F.count("*").alias("breakdowns"), F.count_if(F.col("gap") <= repeat_days).alias("repeats"),
        F.count("gap").alias("gaps"), F.sum("gap").alias("gap_days"))


def latest_makes(inventory: DataFrame) -> DataFrame:
    """``equipment_type`` and ``manufacturer`` of each asset by its latest export."""
    latest = F.max(F.struct("exported_at", "equipment_type", "manufacturer")).alias("latest")
    return inventory.where("asset_id is not null").groupBy("asset_id").agg(latest).select("asset_id", "latest.equipment_type", "latest.manufacturer")


def repair_recurrence(work_orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Breakdowns, repeats and mean days between breakdowns per equipment type and manufacturer."""
    per_asset = latest_makes(inventory).join(breakdowns_per_asset(breakdown_days(work_orders)), "asset_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return per_asset.groupBy("equipment_type", "manufacturer").agg(
        F.count("*").alias("assets"), total("breakdowns").alias("breakdowns"), total("repeats").alias("repeats"),
        F.try_divide(F.sum("gap_days"), F.sum("gaps")).alias("mean_days_between"))
