"""Columns derived from a parsed document.

A parsed document is JSON text with this shape (only these paths are read)::

    error_status                       NULL or absent on success
    metadata.version
    metadata.file_metadata.file_name
    document.pages[]                   only counted
    document.elements[]                type, content, description, page_id

The text is parsed once into a variant; the element array is extracted once and
every derived column reads that array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parsed(doc_json: Column) -> Column:
    """Variant of a parsed document's JSON text (NULL when it is not JSON)."""
    return F.try_parse_json(doc_json)


def error_status(doc: Column) -> Column:
    """The error status as text; NULL when absent or JSON null.

    Any other value, including ``[]``, ``{}`` and ``""``, is a failure.
    """
    return F.try_variant_get(doc, "$.error_status", "string")


def parse_succeeded(doc: Column) -> Column:
    return error_status(doc).isNull()


def elements(doc: Column) -> Column:
    """``document.elements`` as an array of variants; NULL when absent or not an array."""
    return F.try_variant_get(doc, "$.document.elements", "array<variant>")


def pages(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.document.pages", "array<variant>")


def _element_type(e: Column) -> Column:
    return F.try_variant_get(e, "$.type", "string")


def _element_text(e: Column, key: str) -> Column:
    return F.try_variant_get(e, f"$.{key}", "string")


def document_text(elems: Column) -> Column:
    """Every non-null element content, in order, joined by a blank line; '' when none."""
    return F.concat_ws("\n\n", F.transform(elems, lambda e: _element_text(e, "content")))


def count_of_type(elems: Column, element_type: str) -> Column:
    """Number of elements whose type equals ``element_type`` exactly; NULL without elements."""
    return F.when(
        elems.isNotNull(),
        F.size(F.filter(elems, lambda e: _element_type(e) == element_type)),
    )


def values_of_type(elems: Column, element_type: str, key: str) -> Column:
    """Ordered ``key`` values of elements of one type, nulls kept; NULL without elements."""
    return F.transform(
        F.filter(elems, lambda e: _element_type(e) == element_type),
        lambda e: _element_text(e, key),
    )


def element_values(elems: Column, element_type: str, field: str) -> Column:
    """Ordered ``field`` values of the elements of one type (``table``/``content``,
    ``figure``/``description``); NULL without an element array."""
    return values_of_type(elems, element_type, field)


def has_items(array: Column) -> Column:
    """True for an array with at least one entry; NULL and empty arrays are False."""
    return F.coalesce(F.size(array) > 0, F.lit(False))


def file_name(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.metadata.file_metadata.file_name", "string")


def parse_version(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.metadata.version", "string")


def page_count(doc: Column) -> Column:
    p = pages(doc)
    return F.when(p.isNotNull(), F.size(p))
