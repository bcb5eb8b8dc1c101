"""Asset views refreshed from changes against views computed in full, and the layout of stored views; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assetlens.operators import assets, view_refresh
from assetlens.plans import equipment
from assetlens.sources import sinks, versions

DAY, NEXT = dt.date(2026, 1, 10), dt.date(2026, 2, 10)


def with_row(df, **values):
    """``df`` with one more row that has the given values and else nulls."""
    row = df.sparkSession.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in df.schema])
    return df.unionByName(row)


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    """The column types of the real tables, with eight assets at two sites."""
    empty = view_refresh.AssetTables(*(t.where("false") for t in equipment.asset_tables(spark, sf_dir)))
    inventory = spark.range(8).select(
        F.when(F.col("id") < 7, F.concat(F.lit("a"), "id")).alias("asset_id"), F.concat(F.lit("m"), F.col("id") % 3).alias("manufacturer"),
        F.lit("Lamp").alias("equipment_type"), F.concat(F.lit("f"), F.col("id") % 2).alias("facility_id"),
        F.date_add(F.lit(DAY), F.col("id").cast("int") * 10).alias("warranty_expiration"),
        F.date_add(F.lit(DAY), F.col("id").cast("int") * 5).alias("next_inspection_due"))
    sites = with_row(with_row(empty.facilities, facility_id="f0", facility_name="North"), facility_id="f1", facility_name="South")
    return view_refresh.AssetTables(
        empty.inventory.unionByName(inventory, allowMissingColumns=True), sites,
        with_row(empty.catalog, manufacturer="m1", equipment_type="Lamp", certification_id="c1", certification_status="CONDITIONAL"),
        with_row(empty.contracts, manufacturer="m0", contract_id="k0"), with_row(empty.summary, asset_id="a1", open_work_orders=2))


CHANGES = {
    "nothing": (lambda t: t, set()),
    "new and repeated assets": (lambda t: t._replace(inventory=with_row(t.inventory, asset_id="a9", facility_id="f0").union(
        t.inventory.where("asset_id = 'a3'"))), {"a9", "a3"}),
    "lost assets": (lambda t: t._replace(inventory=t.inventory.where("asset_id != 'a2'")), {"a2", None}),
    "a lost site": (lambda t: t._replace(facilities=t.facilities.where("facility_id = 'f0'")), {"a1", "a3", "a5", None}),
    "a new certificate": (lambda t: t._replace(catalog=with_row(t.catalog, manufacturer="m2", equipment_type="Lamp", certification_id="c2")),
                          {"a2", "a5"}),
    "a changed contract": (lambda t: t._replace(contracts=t.contracts.withColumn("contract_status", F.lit("Expired"))), {"a0", "a3", "a6"}),
    "new work orders": (lambda t: t._replace(summary=with_row(t.summary, asset_id="a4", emergency_repairs=5)), {"a4"}),
}


@pytest.mark.parametrize("change", CHANGES)
def test_refreshed_views_equal_full_ones(tables, change):
    alter, reached = CHANGES[change]
    after = alter(tables)
    assert {r.asset_id for r in view_refresh.affected_assets(tables, after, with_summary=True).collect()} == reached

    def full(t, day):
        return (assets.equipment_360(t.inventory, t.facilities, t.catalog, t.contracts, day),
                assets.maintenance_insights(None, t.inventory, t.facilities, t.catalog, t.contracts, day, summary=t.summary))

    refresh = (view_refresh.refreshed_equipment_360, view_refresh.refreshed_maintenance_insights)
    for refreshed, old, new in zip(refresh, full(tables, DAY), full(after, NEXT)):
        assert Counter(map(str, refreshed(old, tables, after, NEXT).select(*new.columns).collect())) == Counter(map(str, new.collect()))


def test_stored_view_changes_only_with_its_tables(spark, tables, tmp_path):
    root, day = str(tmp_path / "view"), str(DAY)
    first = view_refresh.stored_maintenance_view(tables, root, day)
    again = view_refresh.stored_maintenance_view(tables, root, day)
    assert versions.in_service(spark, root).version == 0 and view_refresh.asset_changes(first, again).isEmpty()
    after = CHANGES["new work orders"][0](CHANGES["new and repeated assets"][0](tables))
    second = view_refresh.stored_maintenance_view(after, root, day)
    full = assets.maintenance_insights(None, after.inventory, after.facilities, after.catalog, after.contracts, day, summary=after.summary)
    assert versions.in_service(spark, root).version == 1
    assert Counter(map(str, second.select(*full.columns).collect())) == Counter(map(str, full.collect()))

    rows = [defaultdict(list), defaultdict(list)]
    for side, view in zip(rows, (first, second)):
        for r in view.collect():
            side[r.asset_id].append(r)
    old, new = rows
    expected = {a: ("update" if old[a] else "insert", len(old[a]), len(new[a]), sorted({r.risk_level for r in old[a]}), sorted({r.risk_level for r in new[a]}))
                for a in {*old, *new} if Counter(map(str, old[a])) != Counter(map(str, new[a]))}
    assert {r[0]: tuple(r[1:]) for r in view_refresh.asset_changes(first, second).collect()} == expected and set(expected) == {"a3", "a4", "a9"}


def test_clustered_files_let_a_filter_skip_most(spark, tmp_path):
    rows = spark.range(4000).select((F.col("id") * 7919 % 4000).alias("key"), "id").repartition(8)
    rows.write.parquet(f"{tmp_path}/plain")
    sinks.write_clustered(rows, f"{tmp_path}/clustered", ["key"], partitions=8)

    def files_that_may_hold(folder: str, key: int) -> int:
        ranges = [pq.ParquetFile(p).metadata.row_group(0).column(0).statistics for p in Path(tmp_path, folder).glob("*.parquet")]
        return sum(r.min <= key <= r.max for r in ranges)

    assert files_that_may_hold("plain", 1234) == 8 and files_that_may_hold("clustered", 1234) == 1
    assert spark.read.parquet(f"{tmp_path}/clustered").where("key = 1234").count() == 1
