"""Asset views brought up to date from what changed in the tables behind them.

A change in any table is traced to the assets whose rows it can reach: their own
inventory rows and work orders, their facility, the certificates of their
manufacturer and type, and their manufacturer's contracts. Only those assets
are joined again; all other rows are taken over from the stored view, with the
labels that depend on the judging day set anew. The result equals a view
computed in full, so it can be written as the next version of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions import status
from assetlens.operators import assets
from assetlens.session import run_folder
from assetlens.sources import versions


class AssetTables(NamedTuple):
    """One version of the tables behind the asset views; ``summary`` has the work orders of each asset in one row."""

    inventory: DataFrame
    facilities: DataFrame
    catalog: DataFrame
    contracts: DataFrame
    summary: DataFrame


def changed_keys(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct ``keys`` of rows that one version has more often than the other."""
    sides = before.select("*", F.lit(-1).alias("_more")).unionByName(after.select("*", F.lit(1).alias("_more")))
    return sides.groupBy(*after.columns).agg(F.sum("_more").alias("_more")).where("_more != 0").select(*keys).distinct()


def affected_assets(before: AssetTables, after: AssetTables, with_summary: bool) -> DataFrame:
    """Store and return each ``asset_id`` whose view rows may differ between two versions of the tables."""
    own = changed_keys(before.inventory, after.inventory, ["asset_id"])
    if with_summary:
        own = own.union(changed_keys(before.summary, after.summary, ["asset_id"]))
    reached = [
        (["facility_id"], *(t.facilities.select(*assets.FACILITY_COLUMNS) for t in (before, after))),
        (["manufacturer", "equipment_type"], *(assets.certificates_to_join(t.catalog) for t in (before, after))),
        (["manufacturer"], *(assets.contracts_to_join(t.contracts) for t in (before, after))),
    ]
    for keys, old, new in reached:
        own = own.union(after.inventory.join(changed_keys(old, new, keys), keys, "left_semi").select("asset_id"))
    folder = run_folder(after.inventory.sparkSession, "affected_assets")
    own.distinct().write.parquet(folder)
    return after.inventory.sparkSession.read.schema(own.schema).parquet(folder)


def _of(df: DataFrame, affected: DataFrame, how: str) -> DataFrame:
    return df.join(affected, df["asset_id"].eqNullSafe(affected["asset_id"]), how)


def refreshed_equipment_360(view: DataFrame, before: AssetTables, after: AssetTables, as_of=None) -> DataFrame:
    """The equipment view of ``after`` as of ``as_of``, from the stored ``view`` of ``before``."""
    affected = affected_assets(before, after, with_summary=False)
    new = assets.equipment_360(_of(after.inventory, affected, "left_semi"), after.facilities, after.catalog, after.contracts, as_of)
    kept = _of(view, affected, "left_anti").withColumns({
        "warranty_status": status.warranty_status("warranty_expiration", as_of),
        "inspection_status": status.inspection_status("next_inspection_due", as_of),
    })
    return kept.unionByName(new)


def refreshed_maintenance_insights(view: DataFrame, before: AssetTables, after: AssetTables, as_of=None,
                                   affected: DataFrame | None = None) -> DataFrame:
    """The maintenance view of ``after`` as of ``as_of``, from the stored ``view`` of ``before``; ``affected`` if already known."""
    affected = affected_assets(before, after, with_summary=True) if affected is None else affected
    new = assets.maintenance_insights(None, _of(after.inventory, affected, "left_semi"), after.facilities, after.catalog,
                                      after.contracts, as_of, summary=after.summary)
    kept = _of(view, affected, "left_anti").withColumns({
        "inspection_status": status.inspection_status("next_inspection_due", as_of),
        "risk_level": status.risk_level("certification_status", "open_work_orders", "next_inspection_due", "emergency_repairs", as_of),
    })
    return kept.unionByName(new)


def asset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each asset whose rows differ between two maintenance views, with the number of its rows and its risk levels in both.

    Repeated rows count, their order does not. Assets that only one of the views has are inserts or deletes.
    """
    changed = changed_keys(before, after, ["asset_id"])
    sides = before.select("asset_id", "risk_level", F.lit(True).alias("old")).unionByName(
        after.select("asset_id", "risk_level", F.lit(False).alias("old")))
    risks = lambda side: F.array_sort(F.collect_set(F.when(side, F.col("risk_level"))))
    counted = _of(sides, changed, "left_semi").groupBy("asset_id").agg(
        F.count_if("old").alias("rows_before"), F.count_if(~F.col("old")).alias("rows_after"),
        risks(F.col("old")).alias("risks_before"), risks(~F.col("old")).alias("risks_after"))
    kind = F.when(F.col("rows_before") == 0, "insert").when(F.col("rows_after") == 0, "delete").otherwise("update")
    return counted.select("asset_id", kind.alias("change_type"), "rows_before", "rows_after", "risks_before", "risks_after")


def stored_maintenance_view(tables: AssetTables, root: str, as_of: str) -> DataFrame:
    """Bring the maintenance view stored below ``root`` level with ``tables`` and return it.

    Each version keeps the tables it was made from, with work orders summed up per asset. The next run compares them with the new ones
    and joins only affected assets again; if there are none on the same day, the version stays.
    """
    spark = tables.inventory.sparkSession
    last, folder = versions.in_service(spark, root), versions.new_folder(root)
    after = AssetTables(*(versions.stored_in(table, f"{folder}/{name}") for name, table in tables._asdict().items()))
    if last is None:
        view = assets.maintenance_insights(None, after.inventory, after.facilities, after.catalog, after.contracts, as_of, summary=after.summary)
    else:
        view = spark.read.parquet(f"{last.folder}/view")
        before = AssetTables(*(spark.read.schema(table.schema).parquet(f"{last.folder}/{name}") for name, table in after._asdict().items()))
        affected = affected_assets(before, after, with_summary=True)
        if last.details == str(as_of) and affected.isEmpty():
            return view
        view = refreshed_maintenance_insights(view, before, after, as_of, affected)
    view = versions.stored_in(view, f"{folder}/view")
    versions.publish(spark, root, folder, str(as_of))
    return view
