"""Bronze ingest jobs, loaders and audits over a folder of raw tables.

Streaming jobs write below a fresh run folder under ``spark.checkpoint.dir``
(table data and checkpoints side by side), drain their input with an
``availableNow`` trigger, and return the bronze table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators.certificates import CATALOG_COLUMNS
from assetlens.operators.parsed import SILVER_COLUMNS
from assetlens.plans import equipment as E
from assetlens.plans.metrics import equipment_metrics, query_metrics
from assetlens.session import run_folder
from assetlens.sources.tables import CONTRACTS, PARSED_REPORTS, read_table, stream_table, table_path
from assetlens.streaming import certificates, ingest, refresh

EQUIPMENT_DOCS = "/landing/equipment_docs/"
LIBRARY = "/landing/library/"
OPERATIONAL_TABLES = ("facilities", "equipment_inventory", "work_orders", "manufacturer_contracts")


def _documents(spark: SparkSession, tables_dir: str, suffix: str, job: str) -> DataFrame:
    run = run_folder(spark, job)
    files = ingest.listed_files(spark, tables_dir, "doc_files.parquet")
    ingest.drain(ingest.ingest_documents(files, f"{run}/bronze", f"{run}/_checkpoint", EQUIPMENT_DOCS, suffix))
    return spark.read.parquet(f"{run}/bronze").select(*ingest.BRONZE_DOC_COLUMNS)


def ingest_equipment_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream newly landed certification PDFs ('.pdf' exactly) into the bronze document table."""
    return _documents(spark, tables_dir, ".pdf", "bronze_equipment_docs")


def ingest_component_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream legacy Word '.doc' component reports into the same bronze shape."""
    return _documents(spark, tables_dir, ".doc", "bronze_component_docs")


def ingest_library_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream library PDFs at any depth into bronze, partitioned by ingest date, with a change feed."""
    run = run_folder(spark, "library_bronze")
    files = ingest.listed_files(spark, tables_dir, "doc_files.parquet")
    ingest.drain(ingest.ingest_library(files, f"{run}/bronze", f"{run}/_checkpoint", LIBRARY, changes=f"{run}/_changes"))
    return spark.read.parquet(f"{run}/bronze").select("path", "modificationTime", "length", "content", "_ingested_at", "_ingest_date")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    run = run_folder(spark, f"bronze_{name}")
    ingest.drain(ingest.ingest_table(stream_table(spark, tables_dir, name), f"{run}/bronze", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/bronze")


def ingest_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream facility rows into bronze with ``_ingested_at`` and ``_source_file``."""
    return _table(spark, tables_dir, "facilities")


def ingest_equipment_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream asset inventory rows into bronze with lineage; repeats kept."""
    return _table(spark, tables_dir, "equipment_inventory")


def ingest_work_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream work-order rows into bronze with lineage; repeats and late rows kept."""
    return _table(spark, tables_dir, "work_orders")


def write_typed_contracts(spark: SparkSession, tables_dir: str, folder: str, as_of=E.AS_OF) -> str:
    """Type the contract export and overwrite ``folder`` with it; returns the folder."""
    E.typed_contracts(spark, tables_dir, as_of).write.mode("overwrite").parquet(folder)
    return folder


def load_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed contracts with status as of the reporting day, written to their landing folder."""
    folder = write_typed_contracts(spark, tables_dir, f"{run_folder(spark, 'typed_contracts')}/manufacturer_contracts")
    return spark.read.parquet(folder)


def ingest_manufacturer_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load typed contracts, then stream them into bronze with lineage."""
    run = run_folder(spark, "bronze_manufacturer_contracts")
    landing = write_typed_contracts(spark, tables_dir, f"{run}/landing")
    rows = spark.readStream.schema(CONTRACTS).parquet(landing)
    ingest.drain(ingest.ingest_table(rows, f"{run}/bronze", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/bronze")


def audit_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each operational table as written, repeats and nulls included."""
    counts = [
        read_table(spark, tables_dir, name).groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        for name in OPERATIONAL_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def audit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed certification documents with name and size; file contents are never read."""
    files = spark.read.parquet(table_path(tables_dir, "doc_files")).select("path", "length", "modificationTime")
    return files.where(F.col("path").startswith(EQUIPMENT_DOCS)).select(
        F.col("path").alias("file_path"), ingest.file_name(F.col("path")).alias("file_name"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"),
    )


def shape_parsed_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream parser output into the silver table of parsed reports (errors set aside)."""
    run = run_folder(spark, "silver_parsed_equipment")
    stream = stream_table(spark, tables_dir, "parsed_reports", PARSED_REPORTS)
    ingest.drain(refresh.silver_stream(stream, f"{run}/silver", f"{run}/_checkpoint", f"{run}/quarantine"))
    return spark.read.parquet(f"{run}/silver").select(*SILVER_COLUMNS)


def parse_error_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parser outputs with an error status, written to their own quarantine table."""
    run = run_folder(spark, "parse_error_quarantine")
    stream = stream_table(spark, tables_dir, "parsed_reports", PARSED_REPORTS)
    ingest.drain(refresh.silver_stream(stream, f"{run}/silver", f"{run}/_checkpoint", f"{run}/quarantine"))
    return spark.read.schema(PARSED_REPORTS).parquet(f"{run}/quarantine")


def refresh_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triggered equipment run over the tables: bronze and silver streams, then the five views."""
    return refresh.refresh_equipment(spark, tables_dir, run_folder(spark, "refresh_equipment"), E.AS_OF)


def refresh_with_metrics(spark: SparkSession, landing: str, root: str, as_of=E.AS_OF) -> DataFrame:
    """One more equipment run on the tables below ``root``, and facility metrics from the views it has stored.

    Call it again and again with the same ``root`` as new data lands: each run adds
    only what is new. Returns the row count of every dataset.
    """
    counts = refresh.refresh_equipment(spark, landing, root, as_of)
    stored = equipment_metrics(lambda: spark.read.parquet(f"{root}/gold_equipment_360"))
    metrics = query_metrics(stored, ["facility_name"], ["total_assets", "certified_assets", "overdue_inspections"])
    metrics.write.mode("overwrite").parquet(f"{root}/metrics_by_facility")
    return counts


def refresh_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triggered library run: bronze, parsed documents and search chunks."""
    return refresh.refresh_search(spark, tables_dir, run_folder(spark, "refresh_search"))


def catalog_certificate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed certification PDFs taken to the typed equipment catalog; files that fail to parse are set aside."""
    root = run_folder(spark, "certificates")
    ingest.drain(certificates.catalog_certificates(ingest.listed_files(spark, tables_dir, "certificate_files.parquet"), root))
    return spark.read.parquet(f"{root}/catalog").select(F.col("file_path").alias("path"), *CATALOG_COLUMNS[1:])
