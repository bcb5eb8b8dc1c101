"""Document bytes to a parsed document of pages and typed layout elements.

The default parser understands three formats, detected from the bytes:

* the text layer of simple PDFs: one page per content stream, one text element
  per ``Tj``/``'`` line group, Flate-compressed streams included. Texts set side by
  side on following lines become a table, which may go on on the next page;
* HTML: headings, paragraphs and all other text as text, ``<table>`` as table
  elements (content is the table HTML), ``<img alt>`` and ``<figcaption>`` as figures;
* plain UTF-8 text: paragraphs separated by blank lines, else lines.

Anything else (scans without a text layer, broken files, binary Word files)
yields an ``error_status`` object instead of failing the job. A different
parser can be supplied as a callable of ``(bytes, path[, options]) -> dict``.

Parsing runs in an Arrow-batched iterator UDF: a Python worker handles whole
batches of files, and Spark spreads the files over partitions.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSER_VERSION = "2.0"

_STREAM = re.compile(rb"<<((?:(?!endobj).)*?)>>\s*stream\r?\n", re.S)
_LENGTH = re.compile(rb"/Length\s+(\d+)(?!\s+\d+\s+R)")
_TEXT_OP = re.compile(rb"\((?P<s>(?:[^()\\]|\\.)*)\)\s*(?:Tj|')|\[(?P<a>(?:[^\]\\]|\\.)*)\]\s*TJ", re.S)
_ARRAY_STR = re.compile(rb"\(((?:[^()\\]|\\.)*)\)", re.S)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"(": b"(", b")": b")", b"\\": b"\\"}


# Texts with the place that they are set at, and single-byte encodings by the name that a font declares.
_PLACED = re.compile(rb"(?P<x>-?[\d.]+)\s+(?P<y>-?[\d.]+)\s+Tm\s*\((?P<s>(?:[^()\\]|\\.)*)\)\s*Tj", re.S)
_ENCODINGS = {b"/WinAnsiEncoding": "cp1252", b"/MacRomanEncoding": "mac_roman"}


def _unescape(raw: bytes, encoding: str | None = None) -> str:
    out, i = bytearray(), 0
    while i < len(raw):
        ch = raw[i:i + 1]
        if ch == b"\\" and i + 1 < len(raw):
            nxt = raw[i + 1:i + 2]
            octal = re.match(rb"[0-7]{1,3}", raw[i + 1:i + 4])
            if octal:
                out.append(int(octal.group(0), 8) & 0xFF)
                i += 1 + len(octal.group(0))
                continue
            if nxt in (b"\n", b"\r"):
                i += 2
                continue
            out += _ESCAPES.get(nxt, nxt)
            i += 2
            continue
        out += ch
        i += 1
    if encoding:
        return out.decode(encoding, "replace")
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return out.decode("latin-1")


def _error(code: str, message: str, file_name: str | None, version: str = PARSER_VERSION) -> dict:
    return {
        "error_status": {"error_code": code, "error_message": message},
        "metadata": {"version": version, "file_metadata": {"file_name": file_name}},
        "document": {"pages": [], "elements": []},
    }


def _document(pages: list[list[dict]], file_name: str | None, version: str = PARSER_VERSION,
              described: str = "*") -> dict:
    elements = []
    for page_id, page in enumerate(pages):
        for e in page:
            if "description" in e and described != "*" and e["type"] not in described.split(","):
                e = {**e, "description": None}
            elements.append({**e, "page_id": page_id})
    return {
        "error_status": None,
        "metadata": {"version": version, "file_metadata": {"file_name": file_name}},
        "document": {"pages": [{"id": i, "image_uri": None} for i in range(len(pages))], "elements": elements},
    }


def _streams(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header and body of every stream; bodies are binary and may end with line breaks of their own, so the stated length counts."""
    at = 0
    while m := _STREAM.search(content, at):
        header = m[1].rsplit(b" obj", 1)[-1]
        length = _LENGTH.search(header)
        end = m.end() + int(length[1]) if length else -1
        if not length or not content[end:end + 12].lstrip().startswith(b"endstream"):
            end = content.find(b"endstream", m.end())
            end = len(content) if end < 0 else end
        yield header, content[m.end():end]
        at = end


def _table(rows: list[list[str]]) -> str:
    """HTML of a table whose first row is its header."""
    lines = [[f"<{tag}>{html.escape(cell, quote=False)}</{tag}>" for cell in row] for tag, row in zip(["th"] + ["td"] * len(rows), rows)]
    return "<table>" + "".join(f"<tr>{''.join(cells)}</tr>" for cells in lines) + "</table>"


def _placed_lines(body: bytes, encoding: str | None) -> list[dict[float, str]]:
    """The lines of a page from top to bottom as they are drawn, each as texts by where they start."""
    lines, at = [], None
    for m in _PLACED.finditer(body):
        if m["y"] != at:
            lines.append({})
            at = m["y"]
        lines[-1][float(m["x"])] = _unescape(m["s"], encoding)
    return lines


def _laid_out(pages: list[list[dict[float, str]]]) -> list[list[dict]]:
    """Elements of each page; lines of several texts are rows of a table, with a column where its header has one."""
    out, columns, rows = [], [], []
    for page in pages:
        elements = []
        for line in page:
            if len(line) > 1 and rows and set(line) <= set(columns):
                rows.append([line.get(x, "") for x in columns])
            elif len(line) > 1:
                columns = sorted(line)
                rows = [[line[x] for x in columns]]
                elements.append({"type": "table", "content": rows})
            else:
                rows = []
                elements += [{"type": "text", "content": text} for text in line.values() if text.strip()]
        out.append(elements)
    return [[{**e, "content": _table(e["content"])} if e["type"] == "table" else e for e in page] for page in out]


def _pdf_pages(content: bytes) -> list[list[dict]]:
    """Elements of every page, also of pages without text; raises ``zlib.error`` if a page is damaged."""
    encoding = next((name for key, name in _ENCODINGS.items() if key in content), None)
    bodies = []
    for header, body in _streams(content):
        if b"/Type" in header or b"/Subtype" in header or b"/Length1" in header:
            continue  # images, fonts and other parts that are no pages
        bodies.append(zlib.decompress(body) if b"FlateDecode" in header else body)
    if any(_PLACED.search(body) for body in bodies):
        return _laid_out([_placed_lines(body, encoding) for body in bodies])
    pages = []
    for body in bodies:
        lines = []
        for m in _TEXT_OP.finditer(body if b"BT" in body else b""):
            if m.group("s") is not None:
                lines.append(_unescape(m.group("s"), encoding))
            else:
                lines.append("".join(_unescape(s, encoding) for s in _ARRAY_STR.findall(m.group("a"))))
        pages.append([{"type": "text", "content": ln} for ln in lines if ln.strip()])
    return pages


_HTML_BLOCK = re.compile(
    r"(?is)<table\b.*?</table>|<img\b[^>]*>|<figcaption\b[^>]*>.*?</figcaption>|<(h[1-6]|p|li|title)\b[^>]*>(.*?)</\1>"
)
_HTML = re.compile(r"(?i)<!doctype html|<html\b|<table\b")
_NO_TEXT = re.compile(r"(?is)<!--.*?-->|<(script|style)\b[^>]*>.*?</\1\s*>")
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
# Any tag but those that can stand inside a word or sentence.
_BREAK = re.compile(r"(?i)</?(?!(?:a|abbr|b|bdi|bdo|cite|code|data|del|dfn|em|font|i|ins|kbd|mark|q|s|samp|small|span|strong|sub|sup|time|tt|u|var|wbr)\b)[a-z!?][^>]*>")


def _plain(markup: str) -> str:
    return html.unescape(_TAG.sub("", _BREAK.sub(" ", markup))).strip()


def _loose_text(markup: str) -> list[dict]:
    return [{"type": "text", "content": body} for part in _BREAK.split(markup) if (body := _plain(part))]


def _html_pages(text: str) -> list[list[dict]]:
    elements, at = [], 0
    text = _NO_TEXT.sub("", text)
    for m in _HTML_BLOCK.finditer(text):
        elements += _loose_text(text[at:m.start()])
        at = m.end()
        block = m.group(0)
        low = block[:12].lower()
        if low.startswith("<table"):
            elements.append({"type": "table", "content": block})
        elif low.startswith("<img"):
            alt = re.search(r"(?i)\balt\s*=\s*(\"[^\"]*\"|'[^']*')", block)
            elements.append({"type": "figure", "content": None, "description": html.unescape(alt.group(1)[1:-1]) if alt else None})
        elif low.startswith("<figcaption"):
            elements.append({"type": "caption", "content": _plain(block)})
        else:
            kind = "section_header" if m.group(1).lower().startswith("h") or m.group(1).lower() == "title" else "text"
            body = _plain(m.group(2))
            if body:
                elements.append({"type": kind, "content": body})
    elements += _loose_text(text[at:])
    return [elements] if elements else []


def _text_pages(text: str) -> list[list[dict]]:
    parts = [p.strip() for p in re.split(r"\n\s*\n", text)] if "\n\n" in text else [ln.strip() for ln in text.splitlines()]
    elements = [{"type": "text", "content": p} for p in parts if p]
    return [elements] if elements else []


def parse_bytes(content: bytes | None, path: str | None = None, options: dict | None = None) -> dict:
    """Parse one document; never raises, reports failures in ``error_status``.

    ``options``: ``version`` (recorded in ``metadata.version``) and
    ``descriptionElementTypes`` (``*`` or a comma list of element types that
    keep a description, such as ``figure``).
    """
    options = options or {}
    version = str(options.get("version", PARSER_VERSION))
    described = str(options.get("descriptionElementTypes", "*"))
    file_name = path.rsplit("/", 1)[-1] if path else None
    if not content:
        return _error("EMPTY_FILE", "file has no content", file_name, version)
    try:
        if content.startswith(b"%PDF-"):
            try:
                pages = _pdf_pages(content)
            except zlib.error as exc:
                return _error("DAMAGED_PAGE", f"a page cannot be read: {exc}", file_name, version)
            if not any(pages):
                return _error("NO_TEXT_LAYER", "no readable text layer (scanned or broken PDF)", file_name, version)
            return _document(pages, file_name, version, described)
        if content.startswith(b"\xd0\xcf\x11\xe0") or content.startswith(b"PK\x03\x04"):
            return _error("UNSUPPORTED_FORMAT", "binary office document", file_name, version)
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            return _error("UNSUPPORTED_FORMAT", "not a PDF, HTML or UTF-8 text document", file_name, version)
        pages = _html_pages(text) if _HTML.search(text) else _text_pages(text)
        return _document(pages, file_name, version, described)
    except Exception as exc:
        return _error("PARSE_FAILED", f"{type(exc).__name__}: {exc}", file_name, version)


Parser = Callable[..., dict]


def parser_udf(parser: Parser = parse_bytes, options: dict | None = None):
    """An iterator UDF of ``(content, path) -> parsed JSON text`` around a parser callable.

    ``options`` are passed to the parser as its third argument when given.
    """

    @F.pandas_udf(T.StringType())
    def _parse(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for contents, paths in batches:
            docs = []
            for content, path in zip(contents.tolist(), paths.tolist()):
                try:
                    doc = parser(content, path, options) if options is not None else parser(content, path)
                except Exception as exc:
                    doc = _error("PARSE_FAILED", f"{type(exc).__name__}: {exc}", None)
                docs.append(json.dumps(doc, ensure_ascii=False))
            yield pd.Series(docs, dtype=object)

    return _parse


def parse_documents(df: DataFrame, content: str = "content", path: str = "path",
                    parser: Parser = parse_bytes, out_col: str = "parsed_doc", options: dict | None = None) -> DataFrame:
    """Add the parsed document (JSON text) of each row's bytes; all input columns are kept.

    Works on batch and streaming DataFrames. Failures never fail the job:
    they appear in the document's ``error_status``. Certification reports are
    parsed with ``{"version": "2.0", "descriptionElementTypes": "*"}``.
    """
    return df.withColumn(out_col, parser_udf(parser, options)(F.col(content), F.col(path)))
