"""Silver table of parsed certification reports, and its quarantine.

Both are stateless projections and filters, so they run unchanged on a batch
DataFrame or on a stream of newly parsed documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions import documents as doc

SILVER_COLUMNS = (
    "file_path", "file_size_bytes", "_ingested_at", "file_name", "document_text", "parse_version",
    "num_pages", "num_tables", "num_figures", "num_text_blocks", "table_contents",
    "figure_descriptions", "parsed_doc", "_parsed_at",
)


def _with_ingest_time(parsed: DataFrame) -> DataFrame:
    if "_ingested_at" not in parsed.columns and "ingested_at" in parsed.columns:
        return parsed.withColumnRenamed("ingested_at", "_ingested_at")
    return parsed


def parsed_equipment(parsed: DataFrame, doc_col: str = "parsed_doc") -> DataFrame:
    """Keep successfully parsed documents and derive text, counts and element values.

    ``parsed`` holds ``file_path``, ``file_size_bytes``, ``ingested_at`` (or
    ``_ingested_at``) and the parser's JSON text in ``doc_col``. A row is kept
    only when ``error_status`` is absent or JSON null; repeated rows stay.
    """
    src = _with_ingest_time(parsed)
    v = doc.parsed(F.col(doc_col))
    shaped = (
        src.select("file_path", "file_size_bytes", "_ingested_at", F.col(doc_col).alias("parsed_doc"), v.alias("_doc"))
        .where(doc.parse_succeeded(F.col("_doc")))
        .select("*", doc.elements(F.col("_doc")).alias("_elements"))
    )
    e = F.col("_elements")
    return shaped.select(
        "file_path",
        "file_size_bytes",
        "_ingested_at",
        doc.file_name(F.col("_doc")).alias("file_name"),
        doc.document_text(e).alias("document_text"),
        doc.parse_version(F.col("_doc")).alias("parse_version"),
        doc.page_count(F.col("_doc")).alias("num_pages"),
        doc.count_of_type(e, "table").alias("num_tables"),
        doc.count_of_type(e, "figure").alias("num_figures"),
        doc.count_of_type(e, "text").alias("num_text_blocks"),
        doc.element_values(e, "table", "content").alias("table_contents"),
        doc.element_values(e, "figure", "description").alias("figure_descriptions"),
        "parsed_doc",
        F.current_timestamp().alias("_parsed_at"),
    )


def drop_parse_errors(parsed: DataFrame, doc_col: str = "parsed_doc") -> DataFrame:
    """Keep rows whose parser output has no error status (absent or JSON null)."""
    return parsed.where(doc.parse_succeeded(doc.parsed(F.col(doc_col))))


def document_profile(doc_json) -> list:
    """``file_name, parse_version, num_pages, num_tables, num_figures, num_text_blocks`` of a parsed document."""
    v = doc.parsed(doc_json)
    e = doc.elements(v)
    return [
        doc.file_name(v).alias("file_name"), doc.parse_version(v).alias("parse_version"),
        doc.page_count(v).alias("num_pages"), doc.count_of_type(e, "table").alias("num_tables"),
        doc.count_of_type(e, "figure").alias("num_figures"), doc.count_of_type(e, "text").alias("num_text_blocks"),
    ]


def parse_errors(parsed: DataFrame, doc_col: str = "parsed_doc") -> DataFrame:
    """Rows whose parser output carries an error status: exactly the rows the silver table drops."""
    return parsed.where(~doc.parse_succeeded(doc.parsed(F.col(doc_col))))
