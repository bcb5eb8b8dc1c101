"""Certification reports from landed file to typed catalog, in one stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assetlens.operators import parsed, specs
from assetlens.operators.certificates import certificate_catalog
from assetlens.operators.parsing import parse_documents
from assetlens.sources.sinks import write_batch


def catalog_certificates(files: DataFrame, root: str) -> StreamingQuery:
    """Parse new ``files`` (``path, modificationTime, length, content``) and store what they hold below ``root``.

    Each file is parsed once. ``parsed`` keeps every outcome, ``quarantine`` the files that failed,
    ``report_tables`` the rows of all report tables and ``catalog`` the typed fields. All four are
    stored batch by batch: a run without new files adds nothing, and a batch that
    failed halfway replaces what it had stored.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        reports = parse_documents(batch, "content", "path").select(
            F.col("path").alias("file_path"), F.col("length").alias("file_size_bytes"), F.current_timestamp().alias("ingested_at"), "parsed_doc")
        reports = write_batch(reports, f"{root}/parsed", batch_id)
        write_batch(parsed.parse_errors(reports), f"{root}/quarantine", batch_id)
        silver = parsed.parsed_equipment(reports)
        write_batch(specs.table_rows(silver), f"{root}/report_tables", batch_id)
        write_batch(certificate_catalog(silver), f"{root}/catalog", batch_id)

    return (files.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
