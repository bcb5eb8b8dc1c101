"""Cut parsed documents into positioned search passages.

Every element with content counts, tables by the text of their cells. Each page's text is split into words once, then cut into windows of
``window`` words overlapping by ``overlap`` words; windows never cross a page.
Positions count from 0 over the whole document, and ``chunk_id`` is
``sha2(source_uri || ':' || position, 256)``, so copies of one text under
different sources get different ids while re-preparing one source is stable.
``chunk_to_embed`` prefixes the document title (first heading, else the file
name) to the passage.

Everything is a projection with higher-order functions: no shuffle, and it
runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 200
OVERLAP_WORDS = 40
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"\s+"), lambda w: F.length(w) > 0)


def _table_text(markup: Column) -> Column:
    text = F.regexp_replace(markup, "</?[a-zA-Z!][^>]*>", " ")
    for entity, char in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def prepared_contents(doc: Column, source_uri: Column, title: Column,
                      window: int = WINDOW_WORDS, overlap: int = OVERLAP_WORDS) -> Column:
    """The ``contents`` array of a prepared document, as an array of structs."""
    if not 0 <= overlap < window:
        raise ValueError("overlap must be at least 0 and smaller than the window")
    step = window - overlap
    elems = F.coalesce(F.try_variant_get(doc, "$.document.elements", "array<variant>"), F.array())
    typed = F.transform(elems, lambda e: F.struct(
        F.coalesce(F.try_variant_get(e, "$.page_id", "int"), F.lit(0)).alias("page"),
        F.try_variant_get(e, "$.type", "string").alias("type"),
        F.try_variant_get(e, "$.content", "string").alias("content"),
    ))
    texts = F.transform(F.filter(typed, lambda e: e["content"].isNotNull()), lambda e: F.struct(
        e["page"].alias("page"), F.when(e["type"] == "table", _table_text(e["content"])).otherwise(e["content"]).alias("content")))
    pages = F.array_sort(F.array_distinct(F.transform(texts, lambda e: e["page"])))

    def page_windows(p: Column) -> Column:
        words = _words(F.concat_ws(" ", F.transform(F.filter(texts, lambda e: e["page"] == p), lambda e: e["content"])))
        n = F.size(words)
        starts = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(step)),
                          lambda s: (s == 0) | (s + overlap < n))
        return F.transform(F.filter(starts, lambda s: n > 0), lambda s: F.struct(
            p.alias("page"), F.array_join(F.slice(words, s + 1, window), " ").alias("passage")))

    windows = F.flatten(F.transform(pages, page_windows))
    return F.transform(windows, lambda w, i: F.struct(
        F.sha2(F.concat(source_uri, F.lit(":"), i.cast("string")), 256).alias("chunk_id"),
        i.alias("chunk_position"),
        w["passage"].alias("chunk_to_retrieve"),
        F.when(title.isNotNull() & (title != ""), F.concat(title, F.lit("\n"), w["passage"]))
        .otherwise(w["passage"]).alias("chunk_to_embed"),
        F.array(w["page"]).alias("pages"),
    ))


def document_title(doc: Column, path: Column) -> Column:
    elems = F.coalesce(F.try_variant_get(doc, "$.document.elements", "array<variant>"), F.array())
    heads = F.filter(elems, lambda e: F.try_variant_get(e, "$.type", "string") == "section_header")
    first = F.try_variant_get(F.get(heads, 0), "$.content", "string")
    return F.coalesce(first, F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1))


def prepare_search(parsed: DataFrame, doc_col: str = "parsed_doc", path_col: str = "path",
                   window: int = WINDOW_WORDS, overlap: int = OVERLAP_WORDS) -> DataFrame:
    """Add ``prepared``: the prepared search document (JSON text) of each parsed row.

    ``source_uri`` is ``file:`` plus the path. The raw file columns are kept
    beside it, so the result has the shape search chunks are exploded from.
    """
    doc = F.try_parse_json(F.col(doc_col))
    uri = F.concat(F.lit("file:"), F.col(path_col))
    contents = prepared_contents(doc, uri, document_title(doc, F.col(path_col)), window, overlap)
    prepared = F.to_json(F.struct(F.struct(uri.alias("source_uri"), contents.alias("contents")).alias("document")))
    keep = [c for c in parsed.columns if c not in ("content", doc_col)]
    return parsed.select(*keep, prepared.alias("prepared"))
