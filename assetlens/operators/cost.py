"""Platform usage priced at current list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions.status import day

COST_WINDOW_DAYS = 90


def current_prices(prices: DataFrame) -> DataFrame:
    """Open price rows (no end time) as ``sku_name, cloud, unit_price``.

    A SKU with two open prices keeps both, so its usage is counted twice,
    exactly as a join on today's price list does.
    """
    return prices.where(F.col("price_end_time").isNull()).select(
        "sku_name", "cloud", F.col("pricing.default").alias("unit_price")
    )


def with_current_price(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join usage to open prices of the same SKU and cloud; ``unit_price`` is NULL when unpriced."""
    return usage.join(current_prices(prices), ["sku_name", "cloud"], "left")


def priced_usage(usage: DataFrame, prices: DataFrame, pipeline_id: str | None = None, as_of=None,
                 days: int = COST_WINDOW_DAYS) -> DataFrame:
    """Usage rows of the last ``days`` days (no upper bound) with their open list price (NULL when unpriced).

    With ``pipeline_id`` only that pipeline's rows are kept; otherwise every
    row with a pipeline. The date and nested pipeline filters reach the
    Parquet scan, and the price list is a small dimension joined by broadcast.
    """
    pid = F.col("usage_metadata.dlt_pipeline_id")
    rows = usage.where(F.col("usage_date") >= F.date_sub(day(as_of), days))
    rows = rows.where(pid == pipeline_id) if pipeline_id is not None else rows.where(pid.isNotNull())
    rows = rows.select(
        pid.alias("pipeline_id"), "usage_date", "sku_name", "cloud", "billing_origin_product", "usage_unit",
        "usage_quantity",
    )
    return with_current_price(rows, prices)


def _cost_aggregates():
    zero = F.lit(0).cast("decimal(18,4)")
    return [
        F.round(F.sum("usage_quantity"), 4).cast("decimal(38,4)").alias("total_dbus"),
        F.round(F.sum(F.col("usage_quantity") * F.coalesce(F.col("unit_price"), zero)), 2)
        .cast("decimal(38,2)").alias("estimated_cost_usd"),
    ]


def pipeline_cost(usage: DataFrame, prices: DataFrame, pipeline_id: str | None = None, as_of=None,
                  days: int = COST_WINDOW_DAYS) -> DataFrame:
    """Daily usage and list-price cost per SKU, product and unit for the last ``days`` days.

    With ``pipeline_id`` the report covers one pipeline, newest day first;
    without it, every pipeline at once, with ``pipeline_id`` as the first
    grouping column. Usage after ``as_of`` is kept (the window has no upper
    bound). Arithmetic is exact decimal. The aggregate is partial before its
    shuffle, so a pipeline holding a large share of all usage is reduced per
    partition first.
    """
    keys = ["usage_date", "sku_name", "billing_origin_product", "usage_unit"]
    if pipeline_id is None:
        keys = ["pipeline_id"] + keys
    report = priced_usage(usage, prices, pipeline_id, as_of, days).groupBy(*keys).agg(*_cost_aggregates())
    return report.orderBy(F.col("usage_date").desc()) if pipeline_id is not None else report


def weekly_pipeline_cost(usage: DataFrame, prices: DataFrame, as_of=None, days: int = COST_WINDOW_DAYS) -> DataFrame:
    """Weekly usage and list-price cost per pipeline, set against the pipeline's previous week with usage.

    Weeks start on Monday, and the report begins with the first whole week of
    the window, so no change is measured against a part of a week. Costs are summed from the priced usage rows and
    rounded once per week. Rows are aggregated to weeks before the window that
    looks back one week, so it sees a handful of rows per pipeline, even for a
    pipeline holding a large share of all usage.
    """
    from pyspark.sql import Window

    week = F.date_trunc("week", "usage_date").cast("date").alias("week_start")
    first_monday = F.date_trunc("week", F.date_add(F.date_sub(day(as_of), days), 6)).cast("date")
    weekly = priced_usage(usage.where(F.col("usage_date") >= first_monday), prices, None, as_of, days).groupBy("pipeline_id", week).agg(*_cost_aggregates())
    w = Window.partitionBy("pipeline_id").orderBy("week_start")
    return weekly.select(
        "pipeline_id", "week_start", "total_dbus", "estimated_cost_usd",
        F.lag("week_start").over(w).alias("previous_week_start"),
        F.lag("estimated_cost_usd").over(w).alias("previous_cost_usd"),
    ).withColumn("cost_change_usd", (F.col("estimated_cost_usd") - F.col("previous_cost_usd")).cast("decimal(38,2)"))


LATE_GRACE_DAYS = 3


def late_usage_restatements(usage: DataFrame, grace_days: int = LATE_GRACE_DAYS) -> DataFrame:
    """Days whose usage grew after the fact: usage records ingested more than ``grace_days`` late.

    One row per pipeline (NULL for usage outside pipelines) and usage day that
    received late records: how many, their quantity, the latest ingestion day
    and the largest delay. Repeats and retractions count as landed; days on which
    late retractions outweigh late usage are left out.
    """
    late = usage.withColumn("_days_late", F.datediff("ingestion_date", "usage_date")).where(
        F.col("_days_late") > grace_days)
    return late.groupBy(F.col("usage_metadata.dlt_pipeline_id").alias("pipeline_id"), "usage_date").agg(
        F.count(F.lit(1)).alias("late_records"),
        F.sum("usage_quantity").cast("decimal(38,4)").alias("late_dbus"),
        F.max("ingestion_date").alias("last_ingestion_date"),
        F.max("_days_late").cast("int").alias("max_days_late"),
    ).where("late_dbus > 0")
