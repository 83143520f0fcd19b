"""WARC archives: written by Spark's text writer, read through a Python data source.

The reader plans one partition per archive file, takes filters on the record headers, parses a
record's headers before anything else, and never decodes payloads that aren't asked for.
"""

from __future__ import annotations

import gzip
import io
import posixpath
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull
from pyspark.sql.types import StructType

from cadenza.llm.storage import stored, table
from cadenza.session import checkpoint_root, run_folder

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Column of the reader, and the record header that it holds. ``http_length`` and ``payload`` come from the block.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
#: Rows, and payload bytes, that the reader hands over at a time.
ROWS, BYTES = 1000, 16 << 20


def base32_sha1(payload: F.Column) -> F.Column:
    """The SHA-1 of a binary column in base 32, as WARC digests are written."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(payload), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> None:
    """Write one record per page below ``path``, as gzip-compressed WARC files.

    Pages with the same payload of at least ``least`` bytes are stored once, by the page with the
    smallest key; the others become revisit records that refer to it and hold no payload. Rows
    that repeat that smallest key are stored in full as well. A null page is an empty payload.
    """
    raw = F.coalesce(pages[html], F.lit(""))
    rows = pages.select(pages[key].alias("key"), F.regexp_replace(pages[url], r"\s", "%20").alias("url"), raw.alias("html"), base32_sha1(raw.cast("binary")).alias("digest"))
    # Only digests that occur more than once are joined back to the pages.
    shared = stored(
        rows.where(F.octet_length("html") >= least).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first"))
    rows = rows.join(shared, "digest", "left")
    revisit = F.expr(f"first IS NOT NULL AND octet_length(html) >= {least} AND NOT key <=> first")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(HTTP), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name("key")), F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name("first"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    rows.select(F.concat(head, F.lit("\r\n\r\n"), block)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


class _File(InputPartition):
    def __init__(self, path: str) -> None:
        self.path = path


class _Reader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]) -> None:
        self.path, self.columns, self.wanted = path, columns, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality filters on header columns; leave the rest to Spark."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if column in HEADERS and isinstance(f, (EqualTo, In)):
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            elif not (column in self.wanted and isinstance(f, IsNotNull)):
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = _store(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        return [_File(x.path) for x in found if x.is_file and x.size and posixpath.basename(x.path)[0] not in "._"] or [_File("")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for record in self._records(partition.path) if partition.path else ():
            rows.append(record)
            size += len(record.get("payload") or b"")
            if len(rows) >= ROWS or size >= BYTES:
                yield self._batch(rows)
                rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"http_length": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in self.columns], names=self.columns)

    def _records(self, path: str) -> Iterator[dict]:
        store, _ = _store(self.path)
        with store.open_input_stream(path, compression=None) as raw:
            file = io.BufferedReader(raw, 1 << 20)
            stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue
                head = _headers(stream)
                left = int(head.get("content-length", 0))
                record = {column: head.get(name) for column, name in HEADERS.items()}
                if all(record[c] in values for c, values in self.wanted.items()) and {"http_length", "payload"} & {*self.columns}:
                    start = stream.readline(left)
                    http, used = {}, len(start)
                    if start.startswith(b"HTTP/"):
                        http = _headers(stream)
                        used += http.pop("", 0)
                        start = b""
                    left -= used
                    record["http_length"] = int(http["content-length"]) if "content-length" in http else None
                    if "payload" in self.columns:
                        record["payload"] = start + stream.read(left)
                        left = 0
                while left > 0 and (skipped := len(stream.read(min(left, 1 << 20)))):
                    left -= skipped
                if all(record[c] in values for c, values in self.wanted.items()):
                    yield record


def _headers(stream: io.BufferedIOBase) -> dict:
    """Header lines up to the blank one by lower-case name; under "" how many bytes they took."""
    found: dict = {"": 0}
    while line := stream.readline():
        found[""] += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; name only the needed columns in ``schema``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADERS) + ", http_length bigint, payload binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema.fieldNames())


def read_archives(spark: SparkSession, path: str, columns: str | None = None) -> DataFrame:
    """The records below ``path``. ``columns``, a schema such as ``record_type string``, avoids the rest."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc")
    return (reader.schema(columns) if columns else reader).load(path)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages, repeated payloads once, and list the records that were written."""
    path = run_folder(checkpoint_root(spark), "page-archive")
    write_archives(table(spark, folder, "pages"), path)
    columns = "record_type string, record_id string, refers_to string, payload_digest string, http_length bigint"
    page = lambda c: F.regexp_extract(c, "<urn:page:([^>]+)>", 1).try_cast("bigint")
    return read_archives(spark, path, columns).where("record_type IN ('response', 'revisit')").select(
        page("record_id").alias("page_id"), F.col("http_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
