"""WARC archives of web pages: written as one gzip stream each, then normalised for random access.

Many archives arrive as a single gzip stream, in which no record can be read
without inflating all before it. The normaliser inflates such a file once, writes
every record as a gzip member of its own and lists the members' offsets in a
sidecar file. After that, any record can be read by itself.

Archives lie in storage that Spark and pyarrow both reach.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.storage import stored

BREAK = "\r\n\r\n"
INDEX_SCHEMA = "archive string, offset long, length long"
RECORD_SCHEMA = "record_id string, record_type string, refers_to string, uri string, payload_digest string, payload_bytes long, payload binary"
READ_BYTES = 1 << 20
ROWS = 256  # records per batch that is passed on


def base32(hexadecimal: Column) -> Column:
    """Upper-case base32 of a SHA-1 in hexadecimal, five bytes at a time."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in values become spaces."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the smallest ``page_id`` is
    written in full; the others become revisits that refer to it. A null ``html`` is an empty payload.
    Rows that repeat this ``page_id`` and payload, or have no ``page_id``, are written in full.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), base32(F.sha1(html.cast("binary"))).alias("digest"))
    seen = pages.where(F.octet_length("html") >= least).select("page_id", "digest")
    first = seen.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    again = stored(seen.join(first, "digest").where("page_id > refers_to").distinct(), "revisited_pages")
    size = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(BREAK))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "html")).otherwise(http)
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(BREAK), block)
    # Two line breaks end a record, so the text writer's compressed output is a WARC file in one gzip stream.
    (pages.join(again, ["page_id", "digest"], "left").select(record.alias("value"))
     .write.option("compression", "gzip").option("lineSep", BREAK).text(folder))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file:///") else uri)


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece."""
    inflate = zlib.decompressobj(31)
    while data := stream.read(READ_BYTES):
        while data:
            yield inflate.decompress(data, READ_BYTES)
            data = inflate.unconsumed_tail or inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)


def headers(head: bytes) -> dict[str, str]:
    """Header fields by their names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from the content of an archive; only the current one is held in memory."""
    held = bytearray()
    needed = None
    for piece in pieces:
        held += piece
        while True:
            if needed is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                needed = end + 4 + int(headers(bytes(held[:end]))["content-length"]) + 4
            if len(held) < needed:
                break
            yield bytes(held[:needed])
            del held[:needed]
            needed = None
    if held.strip():
        raise ValueError(f"the archive ends within a record, {len(held)} bytes after its start")


def normalise_archive(source: str, target: str) -> int:
    """Rewrite one archive with a gzip member per record and write ``target`` + ``.idx`` beside it; returns the number of records.

    Both files appear under their names only when complete, and a repeated run replaces them.
    """
    from_fs, from_path = _open(source)
    to_fs, to_path = _open(target)
    lines = []
    with from_fs.open_input_stream(from_path, compression=None) as read, to_fs.open_output_stream(to_path + ".part", compression=None) as write:
        offset = 0
        for record in records(inflated(read)):
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = packer.compress(record) + packer.flush()
            write.write(member)
            lines.append(json.dumps({"archive": target, "offset": offset, "length": len(member)}))
            offset += len(member)
    with to_fs.open_output_stream(to_path + ".idx.part", compression=None) as write:
        write.write("".join(line + "\n" for line in lines).encode())
    to_fs.move(to_path + ".part", to_path)
    to_fs.move(to_path + ".idx.part", to_path + ".idx")
    return len(lines)


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Normalise every ``.gz`` archive in ``source`` into the folder ``target`` and return the offset index.

    An archive is one task's work, since a gzip stream can only be read from its start.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    total = files.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                to_fs, folder = _open(target)
                to_fs.create_dir(folder, recursive=True)
                name = path.rsplit("/", 1)[1].split(".")[0]
                count = normalise_archive(path, f"{target}/{name}.warc.gz")
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], names=["path", "records"])

    done = files.repartition(max(1, total)).mapInArrow(run, "path string, records long")
    if not done.agg(F.sum("records")).first()[0]:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).option("pathGlobFilter", "*.idx").json(target)


def parsed(record: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA`` of one record; a revisit has no payload, but the size and digest of the one it refers to."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    whole = fields["warc-type"] != "revisit"
    size = len(payload) if whole else int(headers(http)["content-length"])
    return (fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            fields["warc-payload-digest"].removeprefix("sha1:"), size, payload if whole else None)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` (``archive``, ``offset``, ``length``) lists, each from its own place."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stream = None, None
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = []
                for archive, offset, length in zip(*(c.to_pylist() for c in batch.slice(start, ROWS).columns)):
                    if archive != current:
                        system, path = _open(archive)
                        current, stream = archive, system.open_input_file(path)
                    rows.append(parsed(zlib.decompress(stream.read_at(length, offset), 31)))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return index.select("archive", "offset", "length").mapInArrow(read, RECORD_SCHEMA)
