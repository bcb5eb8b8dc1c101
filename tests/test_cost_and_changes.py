"""Cost reports and asset-master changes compared with their reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import Row

from assetlens.operators.changes import history_changes, table_changes
from assetlens.plans import equipment as E
from assetlens.plans import usage as U
from assetlens.plans.reference_sql import standalone
from conftest import assert_same_rows, duck

CASES = [("inventory_changes", E.inventory_changes),
         ("late_usage_restatements", U.late_usage_restatements)]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, name, job, which):
    tables = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, tables), duck(tables), standalone(name))


def test_cost_report_is_newest_first(spark, sf_dir):
    dates = [r.usage_date for r in U.etl_cost(spark, sf_dir).collect()]
    assert dates == sorted(dates, reverse=True)


def test_unpriced_sku_costs_nothing_and_window_bounds(spark):
    usage = spark.createDataFrame(
        [
            (dt.date(2026, 2, 17) - dt.timedelta(days=90), "A", "aws", "JOBS", "DBU", "1.0000", "p"),
            (dt.date(2026, 2, 17) - dt.timedelta(days=91), "A", "aws", "JOBS", "DBU", "5.0000", "p"),
            (dt.date(2026, 2, 20), "UNPRICED", "aws", "JOBS", "DBU", "2.0000", "p"),
        ],
        "usage_date date, sku_name string, cloud string, billing_origin_product string, usage_unit string, q string, pid string",
    ).selectExpr("*", "cast(q as decimal(18,4)) as usage_quantity", "named_struct('dlt_pipeline_id', pid, 'job_id', cast(null as string)) as usage_metadata")
    prices = spark.createDataFrame(
        [("A", "aws", None, "0.5000")], "sku_name string, cloud string, price_end_time timestamp, p string"
    ).selectExpr("*", "named_struct('default', cast(p as decimal(18,4))) as pricing")
    from assetlens.operators.cost import pipeline_cost
    got = {r.sku_name: r for r in pipeline_cost(usage, prices, "p", "2026-02-17").collect()}
    assert set(got) == {"A", "UNPRICED"}
    assert float(got["A"].total_dbus) == 1.0 and float(got["A"].estimated_cost_usd) == 0.5
    assert float(got["UNPRICED"].estimated_cost_usd) == 0.0


def test_weekly_cost_is_set_against_the_last_week_with_usage(spark):
    # 2026-01-05 and the days 14 and 21 after it are Mondays; 2025-11-16 lies before the first whole week.
    used = [("2026-01-05", "A", "2.0"), ("2026-01-11", "A", "1.0"), ("2026-01-11", "B", "9.0"), ("2026-01-20", "A", "1.0"), ("2025-11-16", "A", "5.0")]
    usage = spark.createDataFrame(used, "d string, sku_name string, q string").selectExpr(
        "cast(d as date) as usage_date", "sku_name", "'aws' as cloud", "'JOBS' as billing_origin_product", "'DBU' as usage_unit",
        "cast(q as decimal(18,4)) as usage_quantity", "named_struct('dlt_pipeline_id', 'p', 'job_id', cast(null as string)) as usage_metadata")
    prices = spark.sql("select 'A' as sku_name, 'aws' as cloud, cast(null as timestamp) as price_end_time, named_struct('default', cast(0.5 as decimal(18,4))) as pricing")
    from assetlens.operators.cost import weekly_pipeline_cost
    got = [tuple(r)[1:] for r in weekly_pipeline_cost(usage, prices, "2026-02-17").orderBy("week_start").collect()]
    number = lambda v: float(v) if isinstance(v, decimal.Decimal) else v
    first, second = dt.date(2026, 1, 5), dt.date(2026, 1, 19)
    assert [tuple(map(number, r)) for r in got] == [(first, 12.0, 1.5, None, None, None), (second, 1.0, 0.5, first, 1.5, -1.0)]


def test_table_changes_null_safe(spark):
    old = spark.createDataFrame([Row(k=1, v=None), Row(k=2, v="a"), Row(k=3, v="x")], "k int, v string")
    new = spark.createDataFrame([Row(k=1, v=None), Row(k=2, v="b"), Row(k=4, v="y")], "k int, v string")
    got = {(r.k, r.change_type, r.v) for r in table_changes(old, new, "k").collect()}
    assert got == {(2, "update", "b"), (3, "delete", None), (4, "insert", "y")}


def test_history_changes_picks_latest_state_per_version(spark):
    t = lambda d: dt.datetime(2026, 2, d, tzinfo=dt.timezone.utc)
    hist = spark.createDataFrame(
        [("a", "Active", t(1)), ("a", "Standby", t(20)), ("b", "Active", t(1)), ("b", "Active", t(20)), ("c", "New", t(21))],
        "k string, s string, at timestamp",
    )
    from pyspark.sql import functions as F
    got = {(r.k, r.change_type) for r in history_changes(hist, "k", "at", F.lit(t(18))).collect()}
    assert got == {("a", "update"), ("c", "insert")}


def test_two_open_prices_double_the_usage(spark):
    from assetlens.operators.cost import pipeline_cost
    usage = spark.createDataFrame([(dt.date(2026, 2, 10), "A", "aws", "JOBS", "DBU", "2.0000", "p")],
                                  "usage_date date, sku_name string, cloud string, billing_origin_product string, "
                                  "usage_unit string, q string, pid string").selectExpr(
        "*", "cast(q as decimal(18,4)) as usage_quantity", "named_struct('dlt_pipeline_id', pid) as usage_metadata")
    prices = spark.createDataFrame([("A", "aws", None, "0.5000"), ("A", "aws", None, "0.2500"),
                                    ("A", "aws", dt.datetime(2025, 1, 1), "9.0000")],
                                   "sku_name string, cloud string, price_end_time timestamp, p string").selectExpr(
        "*", "named_struct('default', cast(p as decimal(18,4))) as pricing")
    r = pipeline_cost(usage, prices, "p", "2026-02-17").first()
    assert float(r.total_dbus) == 4.0 and float(r.estimated_cost_usd) == 1.5  # closed price ignored
