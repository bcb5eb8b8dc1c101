"""Cells of report tables, test results and their summaries.

Extracted tables are HTML. Rows are ``<tr>`` elements; the header row is the
first one holding ``<th>`` cells and the rows after it are data rows. Each
``<td>`` gives one cell, its text taken verbatim (no trimming or entity
decoding). Splitting is done with built-in regular expressions and generators,
so it stays inside the JVM and scales with the number of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions.exact import rate_pct

TR = r"(?s)<tr(?:\s[^>]*)?>(.*?)</tr>"
TH = r"(?s)<th(?:\s[^>]*)?>(.*?)</th>"
TD = r"(?s)<td(?:\s[^>]*)?>(.*?)</td>"
HAS_TH = r"<th(?:\s|>)"

TEST_NAME, RESULT, MEASURED, THRESHOLD = "Test Name", "Result", "Measured Value", "Threshold"


def table_rows(silver: DataFrame) -> DataFrame:
    """One row per data row of every report table: ``headers`` and ``cells`` arrays.

    ``row_index`` counts data rows from 0; a table without a header row has
    NULL ``headers`` and every ``<tr>`` is a data row.
    """
    tables = silver.select(
        "file_path", F.posexplode("table_contents").alias("table_index", "html")
    ).where(F.col("html").isNotNull())
    rows = F.regexp_extract_all("html", F.lit(TR), 1)
    with_rows = tables.select("file_path", "table_index", rows.alias("rows")).select(
        "*", F.array_position(F.transform("rows", lambda r: r.rlike(HAS_TH)), True).alias("hdr")
    )
    hdr, all_rows = F.col("hdr"), F.col("rows")
    headers = F.when(hdr > 0, F.regexp_extract_all(F.element_at(all_rows, hdr.cast("int")), F.lit(TH), 1))
    data = F.when(hdr > 0, F.slice(all_rows, (hdr + 1).cast("int"), (F.size(all_rows) - hdr).cast("int"))).otherwise(all_rows)
    return with_rows.select(
        "file_path", F.col("table_index").cast("int").alias("table_index"), headers.alias("headers"),
        F.posexplode(data).alias("row_index", "row_html"),
    ).select(
        "file_path", "table_index", F.col("row_index").cast("int").alias("row_index"), "headers",
        F.regexp_extract_all("row_html", F.lit(TD), 1).alias("cells"),
    )


def specification_cells(silver: DataFrame) -> DataFrame:
    """``(file_path, table_index, row_index, column_index, header, value)`` per table cell."""
    rows = table_rows(silver)
    return rows.select(
        "file_path", "table_index", "row_index", "headers", F.posexplode("cells").alias("column_index", "value")
    ).select(
        "file_path", "table_index", "row_index", F.col("column_index").cast("int").alias("column_index"),
        F.try_element_at("headers", (F.col("column_index") + 1).cast("int")).alias("header"),
        "value",
    )


def _cell_under(header: str):
    pos = F.array_position(F.col("headers"), header)
    return F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))


def report_tests(silver: DataFrame) -> DataFrame:
    """Data rows of test tables (headers include 'Test Name' and 'Result'), one per silver row copy."""
    rows = table_rows(silver).where(
        F.array_contains("headers", TEST_NAME) & F.array_contains("headers", RESULT)
    )
    return rows.select(
        "file_path", "table_index", "row_index",
        _cell_under(TEST_NAME).alias("test_name"),
        _cell_under(RESULT).alias("result"),
        _cell_under(MEASURED).alias("measured_value"),
        _cell_under(THRESHOLD).alias("threshold"),
    )


def test_summary(tests: DataFrame) -> DataFrame:
    """Per report: tests run, passed ('PASS'), failed ('FAIL') and the pass rate to 1 place.

    Copies of one file that agree count once: tests are distinct
    ``(table_index, row_index, test_name, result)`` per file.
    """
    distinct = tests.select("file_path", "table_index", "row_index", "test_name", "result").distinct()
    summary = distinct.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("tests_run"),
        F.count_if(F.col("result") == "PASS").alias("tests_passed"),
        F.count_if(F.col("result") == "FAIL").alias("tests_failed"),
    )
    return summary.withColumn("pass_rate", rate_pct(F.col("tests_passed"), F.col("tests_run")))


def conditional_failures(catalog: DataFrame, tests: DataFrame) -> DataFrame:
    """Conditional certificates with the tests that failed in their reports (distinct rows)."""
    conditional = (
        catalog.where(F.col("certification_status") == "CONDITIONAL")
        .select("manufacturer", "certification_id", "file_path")
        .distinct()
    )
    failed = (
        tests.where(F.col("result") == "FAIL")
        .select("file_path", "test_name", "measured_value", "threshold")
        .distinct()
    )
    return conditional.join(failed, "file_path", "inner").select(
        "manufacturer", "certification_id", "file_path", "test_name", "measured_value", "threshold"
    ).distinct()
