"""Typed catalog rows from the tables of certification reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.operators.specs import table_rows

# Catalog column and the label that reports print beside its value.
LABELS = {
    "equipment_name": "Equipment Name", "model_number": "Model Number", "manufacturer": "Manufacturer", "equipment_type": "Equipment Type",
    "certification_id": "Certification ID", "certification_status": "Certification Status", "safety_rating": "Safety Standard",
    "material_type": "Material (Primary)", "weight": "Weight", "voltage_rating": "Voltage Rating", "ip_rating": "IP Rating",
    "temperatures": "Operating Temp Range", "compliance_standards": "Compliance Standards",
}
CATALOG_COLUMNS = (
    "file_path", "equipment_name", "model_number", "manufacturer", "equipment_type", "certification_id", "certification_status",
    "safety_rating", "material_type", "weight_kg", "voltage_rating", "ip_rating", "operating_temp_min_c", "operating_temp_max_c",
    "compliance_standards", "tests_run", "failed_tests",
)


def _printed(cell: Column) -> Column:
    """The text of an HTML cell as printed."""
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        cell = F.replace(cell, F.lit(entity), F.lit(char))
    return cell


def _number(text: Column, place: int) -> Column:
    return F.try_element_at(F.regexp_extract_all(text, F.lit(r"-?[0-9]+(?:\.[0-9]+)?"), 0), F.lit(place)).cast("double")


def certificate_catalog(silver: DataFrame) -> DataFrame:
    """One row per parsed report: the values beside its labels, tests run and the names of failed tests in order.

    Fields come from the table headed 'Field' and 'Value', whatever its row order and the case of its labels; a
    missing label gives NULL. Tests are the rows of the table whose header starts with 'Test Name'.
    """
    rows = table_rows(silver).select("file_path", "table_index", "row_index", "headers", F.transform("cells", _printed).alias("cells"))
    header = F.transform("headers", F.lower)
    is_field = (F.try_element_at(header, F.lit(1)) == "field") & (F.try_element_at(header, F.lit(2)) == "value")
    is_test = F.try_element_at(header, F.lit(1)) == "test name"
    cell = lambda i: F.try_element_at("cells", F.lit(i))
    place = F.struct("table_index", "row_index")
    value = lambda label: F.min_by(F.when(is_field & (F.lower(F.trim(cell(1))) == label.lower()), cell(2)),
                                   F.when(is_field & (F.lower(F.trim(cell(1))) == label.lower()), place))
    result = F.try_element_at("cells", F.array_position(header, "result").cast("int"))
    failed = F.array_sort(F.collect_list(F.when(is_test & F.array_contains(header, "result") & (result == "FAIL"), F.struct(place.alias("place"), cell(1).alias("name")))))
    found = rows.groupBy("file_path").agg(
        *[value(label).alias(column) for column, label in LABELS.items()], F.count_if(is_test).cast("int").alias("tests_run"),
        F.transform(failed, lambda t: t["name"]).alias("failed_tests"))
    typed = found.withColumns({
        "weight_kg": _number(F.col("weight"), 1), "operating_temp_min_c": _number(F.col("temperatures"), 1), "operating_temp_max_c": _number(F.col("temperatures"), 2)})
    return silver.select("file_path").distinct().join(typed, "file_path", "left").withColumns({
        "tests_run": F.coalesce("tests_run", F.lit(0)), "failed_tests": F.coalesce("failed_tests", F.array().cast("array<string>"))}).select(*CATALOG_COLUMNS)
