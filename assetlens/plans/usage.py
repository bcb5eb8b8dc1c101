"""Platform cost reports over billing usage and list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetlens.operators.cost import pipeline_cost
from assetlens.sources.tables import read_table

AS_OF = "2026-02-17"
# The pipeline whose cost the single-pipeline report follows.
PIPELINE_ID = "5e1f9c2a-7b44-4d0e-9a63-1c8d2f0b7e15"


def etl_cost(spark: SparkSession, tables_dir: str, pipeline_id: str = PIPELINE_ID, as_of=AS_OF) -> DataFrame:
    """Daily usage and estimated list-price cost of one pipeline over the last 90 days."""
    return pipeline_cost(
        read_table(spark, tables_dir, "billing_usage"), read_table(spark, tables_dir, "list_prices"), pipeline_id, as_of
    )


def etl_cost_all(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The same 90-day cost report for every pipeline at once, for chargeback."""
    return pipeline_cost(
        read_table(spark, tables_dir, "billing_usage"), read_table(spark, tables_dir, "list_prices"), None, as_of
    )


def weekly_pipeline_cost(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Weekly cost per pipeline over the last 90 days, with the change from its previous active week."""
    from assetlens.operators.cost import weekly_pipeline_cost as weekly

    return weekly(read_table(spark, tables_dir, "billing_usage"), read_table(spark, tables_dir, "list_prices"), as_of)


def late_usage_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipeline days whose usage grew after the fact because records arrived more than three days late."""
    from assetlens.operators.cost import late_usage_restatements as late

    return late(read_table(spark, tables_dir, "billing_usage"))
