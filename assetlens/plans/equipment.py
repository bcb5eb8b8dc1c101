"""Equipment certification and maintenance jobs over a folder of raw tables.

Each job takes ``(spark, tables_dir)``, reads the raw tables it needs and
returns a DataFrame. Model calls are replayed from the recorded reply log, so
results are repeatable. The judging day defaults to the reporting day of the
data set and can be overridden per call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators import assets, changes, extraction, maintenance, manufacturers, parsed, reliability, specs, view_refresh
from assetlens.session import run_folder
from assetlens.sources.loaders import load_contracts
from assetlens.sources.sinks import write_clustered
from assetlens.sources.tables import read_table
from assetlens.sources.versions import stored_in

# Reporting day the status rules are judged on.
AS_OF = "2026-02-17"


def silver_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the recorded parser output (batch)."""
    return parsed.parsed_equipment(read_table(spark, tables_dir, "parsed_reports"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equipment catalog from silver rows and the recorded model replies."""
    return extraction.equipment_catalog(silver_reports(spark, tables_dir), read_table(spark, tables_dir, "model_replies"))


def typed_contracts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Contracts with typed dates and status as of ``as_of`` (not written)."""
    return load_contracts(read_table(spark, tables_dir, "manufacturer_contracts"), as_of)


def work_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen maintenance aggregates per asset."""
    return maintenance.work_order_summary(read_table(spark, tables_dir, "work_orders"))


def asset_view(spark: SparkSession, tables_dir: str, as_of=AS_OF, one_per_asset: bool = False) -> DataFrame:
    """The asset view as of ``as_of``, optionally without join fan-out."""
    return assets.equipment_360(
        read_table(spark, tables_dir, "equipment_inventory"),
        read_table(spark, tables_dir, "facilities"),
        catalog(spark, tables_dir),
        typed_contracts(spark, tables_dir, as_of),
        as_of,
        one_per_asset=one_per_asset,
    )


def equipment_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset view with facility, certificates, contracts, warranty and inspection status."""
    return asset_view(spark, tables_dir)


def equipment_360_one_per_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset view without join fan-out: at most one certificate and one contract per row."""
    return asset_view(spark, tables_dir, one_per_asset=True)


def maintenance_view(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The maintenance view as of ``as_of``."""
    return assets.maintenance_insights(
        read_table(spark, tables_dir, "work_orders"),
        read_table(spark, tables_dir, "equipment_inventory"),
        read_table(spark, tables_dir, "facilities"),
        catalog(spark, tables_dir),
        typed_contracts(spark, tables_dir, as_of),
        as_of,
    )


def maintenance_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-asset maintenance view with cost, certification, contract and risk level."""
    return maintenance_view(spark, tables_dir)


# The day of the stored views that the refreshes from changes start from.
LAST_REFRESH = dt.date(2026, 1, 17)


def asset_tables(spark: SparkSession, tables_dir: str, as_of=AS_OF, until: dt.date | None = None) -> view_refresh.AssetTables:
    """The tables behind the asset views; with ``until``, as they were at the end of that day."""
    inventory, orders = read_table(spark, tables_dir, "equipment_inventory"), read_table(spark, tables_dir, "work_orders")
    if until is not None:
        end = F.lit(dt.datetime.combine(until, dt.time(), dt.timezone.utc) + dt.timedelta(days=1))
        inventory, orders = inventory.where(F.col("exported_at") < end), orders.where(F.col("created_at") < end)
    return view_refresh.AssetTables(inventory, read_table(spark, tables_dir, "facilities"), catalog(spark, tables_dir),
                                    typed_contracts(spark, tables_dir, as_of), maintenance.work_order_summary(orders))


def equipment_360_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equipment view brought from its last refresh to the reporting day; only affected assets are joined again."""
    before, after = asset_tables(spark, tables_dir, LAST_REFRESH, LAST_REFRESH), asset_tables(spark, tables_dir)
    folder = run_folder(spark, "equipment_360_from_changes")
    view = assets.equipment_360(before.inventory, before.facilities, before.catalog, before.contracts, LAST_REFRESH)
    write_clustered(view, folder, ["facility_name", "asset_id"])
    return view_refresh.refreshed_equipment_360(spark.read.schema(view.schema).parquet(folder), before, after, AS_OF)


def maintenance_insights_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maintenance view brought from its last refresh to the reporting day; only affected assets are joined again."""
    before, after = asset_tables(spark, tables_dir, LAST_REFRESH, LAST_REFRESH), asset_tables(spark, tables_dir)
    folder = run_folder(spark, "maintenance_insights_from_changes")
    view = assets.maintenance_insights(None, before.inventory, before.facilities, before.catalog, before.contracts, LAST_REFRESH,
                                       summary=before.summary)
    write_clustered(view, folder, ["facility_name", "asset_id"])
    return view_refresh.refreshed_maintenance_insights(spark.read.schema(view.schema).parquet(folder), before, after, AS_OF)


def orphan_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows dropped by every asset view because their facility is missing or unknown."""
    return assets.orphan_assets(
        read_table(spark, tables_dir, "equipment_inventory"), read_table(spark, tables_dir, "facilities")
    )


def shaped_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of parsed certification reports (batch form of the silver stream)."""
    return silver_reports(spark, tables_dir)


def parse_error_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parser outputs that carry an error status."""
    return parsed.parse_errors(read_table(spark, tables_dir, "parsed_reports"))


def extraction_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extraction request per parsed report: instruction, field list and capped text."""
    return extraction.extraction_prompts(silver_reports(spark, tables_dir))


def extract_fields_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reply per parsed report from the offline rule-based model stand-in."""
    return extraction.extract_with_rules(silver_reports(spark, tables_dir))


def complete_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first usable model reply of every parsed report, however many calls it took.

    The recorded replies stand for the model. Runs go on until no call is answered any more.
    """
    root = run_folder(spark, "complete_extractions")
    prompts = stored_in(extraction.file_prompts(silver_reports(spark, tables_dir)), f"{root}/prompts")
    model = extraction.recorded_model(read_table(spark, tables_dir, "model_replies"))
    while extraction.ask_unanswered(prompts, model, f"{root}/calls"):
        pass
    return extraction.usable_replies(prompts, f"{root}/calls")


def decode_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded equipment reply decoded into the fourteen typed fields."""
    return extraction.decode_replies(read_table(spark, tables_dir, "model_replies"))


def reply_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equipment replies that decode to nothing."""
    return extraction.reply_decode_failures(read_table(spark, tables_dir, "model_replies"))


def equipment_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold catalog: parsed reports with the fourteen extracted fields."""
    return catalog(spark, tables_dir)


def component_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant catalog with model number, rated voltage, rated watts and components."""
    return extraction.component_catalog(silver_reports(spark, tables_dir), read_table(spark, tables_dir, "model_replies"))


def table_specifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per table of a parsed report, with catalog names."""
    return extraction.table_specifications(silver_reports(spark, tables_dir), catalog(spark, tables_dir))


def figure_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per figure of a parsed report, with catalog names."""
    return extraction.figure_descriptions(silver_reports(spark, tables_dir), catalog(spark, tables_dir))


def specification_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and value cells of every extracted report table."""
    return specs.specification_cells(silver_reports(spark, tables_dir))


def test_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tests run, passed and failed, and the pass rate, per certification report."""
    return specs.test_summary(specs.report_tests(silver_reports(spark, tables_dir)))


def conditional_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manufacturers with conditional certificates, and the failed tests in those reports."""
    return specs.conditional_failures(catalog(spark, tables_dir), specs.report_tests(silver_reports(spark, tables_dir)))


# Exports up to the end of the reporting day form the reference version of the asset master.
INVENTORY_CUTOFF = dt.datetime(2026, 2, 18, tzinfo=dt.timezone.utc)


def inventory_changes(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = INVENTORY_CUTOFF) -> DataFrame:
    """Row-level changes in the asset master between the reporting-day export and the latest exports."""
    inventory = read_table(spark, tables_dir, "equipment_inventory")
    diff = changes.history_changes(inventory, "asset_id", "exported_at", F.lit(cutoff))
    return diff.select("asset_id", "change_type", "operational_status", "next_inspection_due", "exported_at")


def warranty_contract_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets out of (or nearly out of) warranty whose manufacturer has no live contract."""
    return assets.warranty_contract_gaps(
        read_table(spark, tables_dir, "equipment_inventory"), read_table(spark, tables_dir, "facilities"),
        typed_contracts(spark, tables_dir), AS_OF,
    )


def open_work_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open work orders per facility and priority with their age on the reporting day."""
    return assets.open_work_order_backlog(
        read_table(spark, tables_dir, "work_orders"), read_table(spark, tables_dir, "equipment_inventory"),
        read_table(spark, tables_dir, "facilities"), AS_OF,
    )


def repair_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often equipment of each type and manufacturer breaks down again, and how soon."""
    return reliability.repair_recurrence(read_table(spark, tables_dir, "work_orders"), read_table(spark, tables_dir, "equipment_inventory"))


def manufacturer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manufacturers with all spellings united, and what exact joins on the name lose.

    The mapping from every spelling to its manufacturer is written as a table of its own.
    """
    counts = manufacturers.spelling_counts(
        inventory=read_table(spark, tables_dir, "equipment_inventory"), contract=read_table(spark, tables_dir, "manufacturer_contracts"),
        catalog=catalog(spark, tables_dir))
    folder = f"{run_folder(spark, 'manufacturer_master')}/manufacturer_spellings"
    manufacturers.spelling_map(counts).write.parquet(folder)
    return manufacturers.manufacturer_master(spark.read.parquet(folder))
