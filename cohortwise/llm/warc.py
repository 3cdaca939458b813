"""Web archives (WARC 1.1) as a Spark data source, and an archive of pages without repeated payloads.

After :func:`register`, ``spark.read.format("warc").load(folder)`` plans one partition per archive file.  Filters on the record
type and on header columns are applied while headers are parsed; the payload of a record that fails
them, or that isn't needed, is skipped by its length and never decompressed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from cohortwise.llm.tables import WorkTables

#: Columns of the source and the header each comes from.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "WARC-Payload-Length",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = "record_type string, record_id string, target_uri string, payload_digest string, payload_length long, refers_to string, payload binary"
#: What a revisit record says about its payload: that it is the same as that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Lists the files of all tasks that ended well; others are leftovers of failed attempts.
COMMITTED = "_committed"
#: An archive file is ended once it is this long, which bounds the partitions of later reads.
FILE_BYTES = 128 * 2**20
ROWS_PER_BATCH = 256


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    files: list[str] = field(default_factory=list)


def _skip(file: BinaryIO, length: int) -> None:
    if file.seekable():
        file.seek(length, 1)
        return
    while length and (part := file.read(min(length, 2**20))):
        length -= len(part)


def _digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def records(file: BinaryIO, wanted: dict[str, set], with_payload: bool, measured: bool = False) -> Iterator[tuple]:
    """Records as tuples of :data:`SCHEMA` whose header columns have one of the ``wanted`` values.

    If ``measured``, length and digest of a response are those of its stored payload, whatever its headers say.
    """
    names = {header.lower(): column for column, header in HEADERS.items()}
    while line := file.readline():
        if not line.strip():
            continue
        row, length = dict.fromkeys(HEADERS), 0
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            if column := names.get(name.strip().lower()):
                row[column] = value.strip()
            elif name.strip().lower() == "content-length":
                length = int(value)
        if row["payload_length"] is not None:
            row["payload_length"] = int(row["payload_length"])
        if any(row[column] not in values for column, values in wanted.items()):
            _skip(file, length)
            continue
        payload = None
        measure = measured and row["record_type"] == "response"
        if measure or with_payload and row["record_type"] != "revisit":
            http, _, payload = file.read(length).partition(b"\r\n\r\n")
            if b"content-encoding: gzip" in http.lower():
                payload = gzip.decompress(payload)
            if measure:
                row["payload_length"], row["payload_digest"] = len(payload), _digest(hashlib.sha1(payload).digest())
        else:
            _skip(file, length)
        yield (*row.values(), payload if with_payload else None)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool, measured: bool):
        self.path, self.with_payload, self.measured = path, with_payload, measured
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, EqualNullSafe, In)) else None
            if column not in HEADERS or self.measured and column in ("payload_length", "payload_digest"):
                yield f
                continue
            values = set(f.value) if isinstance(f, In) else {f.value}
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[InputPartition]:
        files, root = fs.FileSystem.from_uri(self.path)
        if files.get_file_info(root).is_file:
            return [ArchiveFile(root)]
        listing = f"{root}/{COMMITTED}"
        if files.get_file_info(listing).is_file:
            with files.open_input_stream(listing) as file:
                return [ArchiveFile(f"{root}/{name}") for name in file.read().decode().split()]
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchiveFile(x.path) for x in found if x.is_file and x.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without files
            return
        files, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([(name, pa.int64() if name == "payload_length" else pa.string()) for name in HEADERS] + [("payload", pa.binary())])
        with files.open_input_file(partition.path) as raw:
            file = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw, 2**16)
            rows: list[tuple] = []
            for row in records(file, self.wanted, self.with_payload, self.measured):
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)


class WarcWriter(DataSourceArrowWriter):
    """Writes plain archives whose payloads are compressed each on their own, so that they can be skipped.

    Takes the columns of the source; ``payload_digest`` is a SHA-1 in hexadecimal and is written in base 32.
    """

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        written, out, now = Written(), None, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            columns = dict(zip(self.columns, batch.columns))
            for row in range(len(batch)):
                if out is None:
                    written.files.append(f"{uuid.uuid4().hex}.warc")
                    out = files.open_output_stream(f"{root}/{written.files[-1]}")
                head = ["WARC/1.1", f"WARC-Date: {now}"]
                if columns["record_type"][row].as_py() == "revisit":
                    head.append(f"WARC-Profile: {SAME_PAYLOAD}")
                for name, header in HEADERS.items():
                    value = columns[name][row].as_py() if name in columns else None
                    if name == "payload_digest" and value is not None:
                        value = _digest(bytes.fromhex(value))
                    if value is not None:
                        head.append(f"{header}: {' '.join(str(value).split())}")
                payload = columns["payload"][row].as_py()
                body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
                if payload is not None:
                    body = body[:-2] + b"Content-Encoding: gzip\r\n\r\n" + gzip.compress(payload, 1, mtime=0)
                head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
                out.write("\r\n".join(head).encode() + body + b"\r\n\r\n")
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return written

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{COMMITTED}") as file:
            file.write("\n".join(name for m in messages if m for name in m.files).encode())


class WarcDataSource(DataSource):
    """Options: ``path``, a file or folder by URI; ``payload``, false to leave payloads out; ``measured``,
    true to take length and digest of responses from their stored payloads and not from headers.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(_uri(self.options["path"]), self.options.get("payload", "true").lower() != "false", self.options.get("measured", "false").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(_uri(self.options["path"]), schema.names)


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let it take filters over."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def _uri(path: str) -> str:
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path.removeprefix("file:")
    # Hadoop's name for S3; the file systems here know it as s3.
    return f"s3{path[3:]}" if path.startswith("s3a:") else path


def archive_pages(pages: DataFrame, path: str, min_payload_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page to a new archive folder.

    Of the pages with equal payloads of at least ``min_payload_bytes``, the one of smallest id is a
    ``response``; the others are ``revisit`` records that refer to it and hold no payload.  A null html
    is an empty payload.  Rows that repeat a response's id are responses too.  A page with a null id
    is never referred to.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    firsts = rows.select("id", "sha1").groupBy("sha1").agg(F.min("id").alias("first"))
    rows = rows.join(firsts, "sha1")
    revisits = F.coalesce((F.length("payload") >= min_payload_bytes) & ~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    rows.select(
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        record_id("id").alias("record_id"),
        "target_uri",
        F.col("sha1").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_length"),
        F.when(revisits, record_id("first")).alias("refers_to"),
        F.when(~revisits, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def archived_pages(pages: DataFrame, min_payload_bytes: int = 0, id_col: str = "page_id") -> DataFrame:
    """Archive pages in the shared folder and list the records as read back.

    Returns per page the id, ``payload_bytes``, ``payload_digest`` (SHA-1 in base 32), ``record_type``
    and ``refers_to``, the id of the response that a revisit stands for.  Length and digest of a response
    are computed from the payload in the archive; a revisit holds none and has them in its headers.
    """
    folder = WorkTables(pages.sparkSession, "warc").folder
    archive_pages(pages, folder, min_payload_bytes, id_col)
    found = pages.sparkSession.read.format("warc").option("payload", "false").option("measured", "true").load(folder)
    number = lambda c: F.regexp_extract(c, "<urn:page:(.*)>", 1).cast(pages.schema[id_col].dataType)
    return found.select(number("record_id").alias(id_col), F.col("payload_length").alias("payload_bytes"), F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
