"""Triggered end-to-end runs of the equipment and library pipelines.

A run drains every input stream (bronze, then silver) with ``availableNow``
triggers, and only then recomputes the batch views from the stored tables, so
a view never sees a half-written silver table. Each stream keeps its
checkpoint under the run root: rerunning against the same root with no new
input adds no rows, and a run after new files adds only their rows to the
streamed datasets. Views are overwritten on every run. Parser and model
output can be replayed from recorded tables, or produced by callables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators import assets, extraction, parsed
from assetlens.operators.parsing import parse_documents
from assetlens.sources.loaders import load_contracts
from assetlens.sources.sinks import write_batch
from assetlens.sources.tables import CONTRACTS, PARSED_REPORTS, read_table, stream_table
from assetlens.streaming import chunk_stream, ingest, summary

EQUIPMENT_DATASETS = (
    "bronze_equipment_docs", "bronze_facilities", "bronze_equipment_inventory", "bronze_work_orders",
    "bronze_manufacturer_contracts", "silver_parsed_equipment", "gold_equipment_catalog",
    "gold_table_specifications", "gold_figure_descriptions", "gold_equipment_360", "gold_maintenance_insights",
)
SEARCH_DATASETS = ("library_bronze", "library_parsed", "search_chunks")


def silver_stream(parsed_reports: DataFrame, target: str, checkpoint: str, quarantine: str | None = None):
    """Stream parser output into the silver table, laid out by ``file_name``.

    Failed parses go to ``quarantine`` instead of vanishing, and never fail
    the run. A batch that runs again replaces its rows in both tables.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # a parser may stand behind it
        write_batch(parsed.parsed_equipment(batch).sortWithinPartitions("file_name"), target, batch_id)
        if quarantine is not None:
            write_batch(parsed.parse_errors(batch), quarantine, batch_id)
        batch.unpersist()

    return (parsed_reports.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def counts(spark: SparkSession, root: str, datasets) -> DataFrame:
    """``dataset, row_count`` for each stored dataset below ``root``."""
    parts = [
        spark.read.parquet(f"{root}/{d}").groupBy().count().select(F.lit(d).alias("dataset"), F.col("count").alias("row_count"))
        for d in datasets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPORT_PARSE_OPTIONS = {"version": "2.0", "descriptionElementTypes": "*"}


def refresh_equipment(spark: SparkSession, landing: str, root: str, as_of=None, model_replies: DataFrame | None = None,
                      model=None, parser=None) -> DataFrame:
    """Drain new files through bronze and silver, then refresh the five views; returns row counts.

    ``landing`` holds the raw inputs (``doc_files``, ``facilities``,
    ``equipment_inventory``, ``work_orders``, ``parsed_reports`` and
    ``model_replies``). New contract exports are typed into ``<root>/landing`` and
    streamed from there, so each lands once. With a ``model``
    callable (prompts to replies), only reports without a reply in
    ``<root>/model_replies`` are sent to it; otherwise recorded replies are
    replayed. With a ``parser`` callable, silver is parsed from the bronze
    documents as they land (a second stream over the bronze table); otherwise
    the recorded parser output ``parsed_reports`` is streamed.
    """
    ck = f"{root}/_checkpoints"
    streams = [
        ingest.ingest_documents(ingest.listed_files(spark, landing, "doc_files.parquet"),
                                f"{root}/bronze_equipment_docs", f"{ck}/bronze_equipment_docs", "/landing/equipment_docs/"),
    ]
    for name in ("facilities", "equipment_inventory", "work_orders"):
        streams.append(ingest.ingest_table(stream_table(spark, landing, name), f"{root}/bronze_{name}", f"{ck}/bronze_{name}"))
    contracts_landing = f"{root}/landing/manufacturer_contracts"
    typed = load_contracts(stream_table(spark, landing, "manufacturer_contracts"), as_of)
    ingest.drain(typed.writeStream.format("parquet").option("checkpointLocation", f"{ck}/typed_contracts")
                 .trigger(availableNow=True).start(contracts_landing))
    streams.append(ingest.ingest_table(spark.readStream.schema(CONTRACTS).parquet(contracts_landing),
                                       f"{root}/bronze_manufacturer_contracts", f"{ck}/bronze_manufacturer_contracts"))
    if parser is None:
        streams.append(silver_stream(stream_table(spark, landing, "parsed_reports", PARSED_REPORTS),
                                     f"{root}/silver_parsed_equipment", f"{ck}/silver", f"{root}/parse_errors"))
    for q in streams:
        ingest.drain(q)
    if parser is not None:
        # Bronze is complete for this run; parse what it gained since the last run.
        bronze = spark.readStream.schema(spark.read.parquet(f"{root}/bronze_equipment_docs").schema).parquet(
            f"{root}/bronze_equipment_docs")
        docs = parse_documents(bronze, "file_content", "file_path", parser, options=REPORT_PARSE_OPTIONS)
        ingest.drain(silver_stream(docs.drop("file_content"), f"{root}/silver_parsed_equipment", f"{ck}/silver",
                                   f"{root}/parse_errors"))

    # The work-order summary folds in only the orders that landed since the last run.
    bronze_orders = spark.read.parquet(f"{root}/bronze_work_orders")
    ingest.drain(summary.summary_stream(spark.readStream.schema(bronze_orders.schema).parquet(f"{root}/bronze_work_orders"),
                                        f"{root}/work_order_summary", f"{ck}/work_order_summary"))

    # Views: computed from the stored tables, each overwritten and read back once.
    silver = spark.read.parquet(f"{root}/silver_parsed_equipment")
    if model is not None:
        replies = extraction.extract_new_files(silver, f"{root}/model_replies", model)
    else:
        replies = model_replies if model_replies is not None else read_table(spark, landing, "model_replies")
    extraction.equipment_catalog(silver, replies).write.mode("overwrite").parquet(f"{root}/gold_equipment_catalog")
    catalog = spark.read.parquet(f"{root}/gold_equipment_catalog")
    extraction.table_specifications(silver, catalog).write.mode("overwrite").parquet(f"{root}/gold_table_specifications")
    extraction.figure_descriptions(silver, catalog).write.mode("overwrite").parquet(f"{root}/gold_figure_descriptions")
    inventory = spark.read.parquet(f"{root}/bronze_equipment_inventory")
    facilities = spark.read.parquet(f"{root}/bronze_facilities")
    contracts = spark.read.parquet(f"{root}/bronze_manufacturer_contracts")
    work_orders = spark.read.parquet(f"{root}/bronze_work_orders")
    assets.equipment_360(inventory, facilities, catalog, contracts, as_of).write.mode("overwrite").parquet(
        f"{root}/gold_equipment_360")
    orders_summary = spark.read.parquet(f"{root}/work_order_summary")
    assets.maintenance_insights(work_orders, inventory, facilities, catalog, contracts, as_of,
                                summary=orders_summary).write.mode("overwrite").parquet(f"{root}/gold_maintenance_insights")
    return counts(spark, root, EQUIPMENT_DATASETS)


def refresh_search(spark: SparkSession, landing: str, root: str, prepared: bool = True) -> DataFrame:
    """Drain new library files into bronze, parse them, and explode prepared documents into chunks.

    Parsing uses the default parser and keeps failures (this path has no
    error filter). Chunks come from the recorded preparation output
    ``prepared_search`` in ``landing``.
    """
    ck = f"{root}/_checkpoints"
    ingest.drain(ingest.ingest_library(ingest.listed_files(spark, landing, "doc_files.parquet"), f"{root}/library_bronze",
                                       f"{ck}/library_bronze", "/landing/library/", changes=f"{root}/library_bronze_changes"))
    bronze_schema = spark.read.parquet(f"{root}/library_bronze").schema
    bronze = spark.readStream.schema(bronze_schema).parquet(f"{root}/library_bronze")
    parsed_stream = parse_documents(bronze.drop("_batch_id"), "content", "path", out_col="parsed_content")
    ingest.drain(parsed_stream.writeStream.format("parquet").option("checkpointLocation", f"{ck}/library_parsed")
                 .trigger(availableNow=True).start(f"{root}/library_parsed"))
    if prepared:
        ingest.drain(chunk_stream.write_chunks(stream_table(spark, landing, "prepared_search"), f"{root}/search_chunks",
                                  f"{ck}/search_chunks", f"{root}/search_chunks_quality", f"{root}/search_chunks_changes"))
    return counts(spark, root, SEARCH_DATASETS if prepared else SEARCH_DATASETS[:2])
