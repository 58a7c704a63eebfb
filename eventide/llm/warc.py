"""WARC archives: a data source that reads them and a job that writes pages as records.

``spark.read.format("warc").schema(...).load(folder)`` plans one partition for each group
of files.  Conditions on header columns are pushed down: a record's headers are parsed
first, and its payload is neither read nor decoded when the record is unwanted or no
payload column is asked for.

Records are written by Spark's own text writer, so failed and repeated tasks leave no
trace.  A page whose payload another record already has becomes a ``revisit``.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    IsNull, StringStartsWith)
from pyspark.sql.types import StructType

from eventide.llm.common import Workspace
from eventide.sources.tables import read_table

#: Columns of the source with the header field that each comes from.
FIELDS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
    "page_id": "page-id", "refers_to_page": "refers-to-page-id",
}
SCHEMA = ", ".join(f"{c} string" for c in FIELDS) + ", payload_length long, payload binary"
#: Bytes of archives that one partition reads, unless a single file is larger.
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
#: Revisits whose ids are sent to all executors (about 100 MB); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class Record(NamedTuple):
    headers: dict[str, str]
    payload_length: int
    payload: bytes | None


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    found: dict[str, str] = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream: io.BufferedIOBase, wanted=lambda headers: True, with_payload: bool = True) -> Iterator[Record]:
    """Records whose headers are ``wanted``; other payloads are skipped unread."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"a WARC record should begin here, not {line[:40]!r}")
            continue
        headers = _fields(stream)
        end = stream.tell() + int(headers.get("content-length", 0))
        if wanted(headers):
            http = {}
            if headers.get("content-type", "").startswith("application/http"):
                stream.readline()
                http = _fields(stream)
            rest = end - stream.tell()
            length = int(http.get("content-length", rest))
            yield Record(headers, length, stream.read(rest) if with_payload and rest else None)
        stream.seek(end)


def _condition(condition: Filter):
    """``condition`` as a test of headers, or None if headers don't decide it."""
    column = getattr(condition, "attribute", ("",))
    field = FIELDS.get(column[0]) if len(column) == 1 else None
    if field is None:
        return None
    if isinstance(condition, EqualTo):
        return lambda h: h.get(field) == condition.value
    if isinstance(condition, In):
        return lambda h: h.get(field) in condition.value
    if isinstance(condition, StringStartsWith):
        return lambda h: h.get(field, "").startswith(condition.value) and field in h
    if isinstance(condition, IsNotNull):
        return lambda h: field in h
    if isinstance(condition, IsNull):
        return lambda h: field not in h
    return None


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path in it; Hadoop's names of S3 mean the same store as Arrow's."""
    path = re.sub("^s3[an]:", "s3:", path)
    return pafs.FileSystem.from_uri(path) if ":/" in path else (pafs.LocalFileSystem(), path)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.tests = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            test = _condition(condition)
            if test is None:
                yield condition
            else:
                self.tests.append(test)

    def partitions(self) -> list[InputPartition]:
        system, root = _open(self.path)
        listed = system.get_file_info(pafs.FileSelector(root, recursive=True)) \
            if system.get_file_info(root).type == pafs.FileType.Directory else [system.get_file_info(root)]
        groups, size = [[]], 0
        for file in sorted(listed, key=lambda f: f.path):
            if file.type != pafs.FileType.File or file.base_name[0] in "._" or not file.size:
                continue
            if groups[-1] and size + file.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        names = self.schema.names
        kinds = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        system, _ = _open(self.path)
        rows: list[dict[str, Any]] = []
        held = 0
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                stream = io.BufferedReader(raw, 1 << 18)
                stream = gzip.open(stream) if path.endswith(".gz") else stream
                for record in read_records(stream, lambda h: all(t(h) for t in self.tests), "payload" in names):
                    values = {"payload": record.payload, "payload_length": record.payload_length}
                    rows.append({n: values[n] if n in values else record.headers.get(FIELDS[n]) for n in names})
                    held += 500 + len(record.payload or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """The ``warc`` format; pass a schema with some of the columns of ``SCHEMA`` to read less."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of all archives in ``path``; without ``payload`` in ``columns``, headers only."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    schema = ", ".join(c for c in SCHEMA.split(", ") if columns is None or c.split()[0] in columns)
    return spark.read.format("warc").schema(schema).load(path)


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1: each 5 hexadecimal digits are 4 base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, revisit_bytes: int = 0, date: str = "2024-03-01T00:00:00Z") -> None:
    """Write each row of ``pages(page_id, url, html)`` as a WARC record below ``path``.

    The payload is ``html`` in UTF-8, empty if null.  Of rows with equal payloads of at
    least ``revisit_bytes``, the one with the smallest ``page_id`` is a ``response`` and
    the others are ``revisit`` records without payload.  Rows without an id come last, and
    exactly repeated rows each get the same record.  Line breaks in ``url`` become spaces.
    Other columns are ignored; an empty table gives archives without records.

    Which rows are revisits is settled on ids and digests alone.  Only the records of
    responses are made from the html, in the pass that reads it.
    """
    work = Workspace(pages.sparkSession, "warc")
    rows = pages.select(F.col("page_id").cast("long"), F.regexp_replace("url", r"[\r\n]+", " ").alias("url"),
                        F.coalesce("html", F.lit("")).alias("body"))
    rows = rows.withColumn("same", F.sha2("body", 256)).withColumn("uuid", F.regexp_replace(
        F.md5(F.concat_ws("|", "page_id", "url", "same")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))
    place = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "uuid")
    known = work.store(rows.select("page_id", "url", "same", "uuid", base32_sha1(F.col("body")).alias("digest"),
                                   F.octet_length("body").alias("bytes")))
    first = known.where(F.col("bytes") >= revisit_bytes).groupBy("same").agg(
        F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("same").alias("of"), "first")
    revisits = work.store(known.join(first, F.col("same") == F.col("of")).where(F.col("first") != place)
                          .select("page_id", "url", "uuid", "digest", "bytes", "first"))
    again = revisits.select(F.col("uuid").alias("again")).distinct()
    if revisits.count() <= BROADCAST_ROWS:
        again = F.broadcast(again)
    responses = rows.join(again, F.col("uuid") == F.col("again"), "left_anti")

    def line(name: str, value) -> Column:
        return F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit(""))

    def urn(uuid) -> Column:
        return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))

    def record(kind: str, digest: Column, size: Column, extra: Column, body: Column) -> Column:
        block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                         size, F.lit("\r\n\r\n"), body)
        return F.concat(
            F.lit("WARC/1.1\r\n"), line("WARC-Type", F.lit(kind)), line("WARC-Record-ID", urn(F.col("uuid"))),
            line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")),
            line("Page-ID", F.col("page_id").cast("string")), extra,
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
            line("Content-Type", F.lit("application/http; msgtype=response")),
            line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block).alias("value")

    refers = F.concat(
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", urn(F.col("first.uuid"))),
        line("Refers-To-Page-ID", F.col("first.page_id").cast("string")))
    responses.select(record("response", base32_sha1(F.col("body")), F.octet_length("body"), F.lit(""), F.col("body"))) \
        .union(revisits.select(record("revisit", F.col("digest"), F.col("bytes"), refers, F.lit("")))) \
        .write.option("lineSep", "\r\n\r\n").text(path)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, then list what the archives hold.

    Length and digest of responses are those of the payloads read back; revisits have no
    payload, so theirs stand in the headers.
    """
    path = f"{Workspace(spark, 'warc').folder}/archives"
    write_pages(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), path)
    page = F.col("page_id").cast("long").alias("page_id")
    responses = read_warc(spark, path, ["page_id", "record_type", "payload"]).where("record_type = 'response'")
    headers = ["page_id", "record_type", "payload_digest", "refers_to_page", "payload_length"]
    revisits = read_warc(spark, path, headers).where("record_type = 'revisit'")
    payload = F.coalesce("payload", F.lit(b""))
    return responses.select(
        page, F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"),
        "record_type", F.lit(None).cast("long").alias("refers_to")).union(revisits.select(
            page, "payload_length", F.substring_index("payload_digest", ":", -1), "record_type",
            F.col("refers_to_page").cast("long")))
