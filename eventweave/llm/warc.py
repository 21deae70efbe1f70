"""Web archives (WARC 1.1): writing captures and assembling them again.

A capture is a transaction of three records: the response (or a revisit, when
the same payload is already archived), its request, and metadata.  Request and
metadata name the response's record in ``WARC-Concurrent-To``; reading joins the
records through it and gives one nested row per capture.

Archives are gzip files in any location Spark can write, with a member for each
record, so that a record can be read alone from its member's offset.  Spark's text
writer makes them: a row holds many members and a file holds as many rows as its size
allows.  The writer ends each row with a separator.  A member ends with its
length, whose last byte is zero below 16 MB, so that byte is left to the writer.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.scratch import Scratch
from eventweave.sources.tables import read_table

LINE = "\r\n"
ROW_BYTES = 16 << 20
RECORDS = (
    "file string, warc_type string, record_id string, concurrent_to string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes bigint, payload binary, offset bigint"
)


def _record_id(kind: str) -> Column:
    """A stable identifier for one record of the row's capture."""
    digest = F.md5(F.concat_ws("/", F.lit(kind), "capture", "run"))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(headers: list[tuple[str, Column | str]], block: Column) -> Column:
    lines = [F.lit("WARC/1.1" + LINE)]
    for name, value in [*headers, ("Content-Length", F.octet_length(block).cast("string"))]:
        value = F.lit(value) if isinstance(value, str) else value
        # A null value leaves its header out.
        lines.append(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit("")))
    return F.concat(*lines, F.lit(LINE), block)


def member(record: bytes) -> bytes:
    """A gzip member that ends with a zero byte, followed by an empty one if the record is too long for that."""
    packed = gzip.compress(record, 6, mtime=0)
    return packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0)


def _members(row_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records as gzip members, many in a row, without the last byte of each row."""
    held, size = [], 0
    for batch in batches:
        for record in batch["value"]:
            held.append(member(record.as_buffer().to_pybytes() + b"\r\n\r\n"))
            size += len(held[-1])
            if size >= row_bytes:
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)[:-1]], pa.binary())], ["value"])
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)[:-1]], pa.binary())], ["value"])


def write_archives(
    pages: DataFrame, path: str, scratch: Scratch, smallest: int = 100, file_bytes: int = 64 << 20
) -> None:
    """Write each row of ``page_id, url, html`` as a capture below ``path``.

    Of equal payloads with at least ``smallest`` bytes the one with the least
    ``page_id`` is a response and the others revisit it; if that id repeats, the
    first of its rows is the response.  Null html is an empty payload, a null
    url becomes ``about:blank``, other columns are ignored.  A file has about
    ``file_bytes`` at most, or a single capture above that.
    """
    html = F.coalesce(pages["html"], F.lit(""))
    captures = scratch.keep(
        pages.select(
            pages["page_id"].cast("bigint").alias("page_id"),
            F.regexp_replace(F.coalesce(pages["url"], F.lit("about:blank")), r"\s", "%20").alias("url"),
            html.alias("html"),
            F.octet_length(html).alias("bytes"),
            F.sha2(F.encode(html, "utf-8"), 256).alias("digest"),
        ).withColumn("capture", F.monotonically_increasing_id())
    )
    firsts = scratch.keep(
        captures.where(F.col("bytes") >= smallest)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("page_id", "capture")).alias("first"))
        .where("copies > 1")
        .select("digest", F.col("first.capture").alias("original"))
    )
    run = F.lit(path.rsplit("/", 1)[-1])
    rows = captures.join(firsts, "digest", "left").withColumn("run", run)
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("capture"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    common = [("WARC-Date", date), ("WARC-Target-URI", F.col("url"))]
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(LINE * 2),
    )
    original_id = F.regexp_replace(
        F.md5(F.concat_ws("/", F.lit("response"), "original", "run")),
        "^(.{8})(.{4})(.{4})(.{4})(.{12})$",
        "<urn:uuid:$1-$2-$3-$4-$5>",
    )
    answer = _record(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", _record_id("response")),
            *common,
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            ("WARC-Refers-To", F.when(revisit, original_id)),
            (
                "WARC-Profile",
                F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ),
            ("Content-Type", "application/http;msgtype=response"),
        ],
        F.concat(http, F.when(revisit, "").otherwise(F.col("html"))),
    )
    host = F.regexp_extract("url", "^[^:]+://([^/?#]*)", 1)
    request = _record(
        [
            ("WARC-Type", "request"),
            ("WARC-Record-ID", _record_id("request")),
            *common,
            ("WARC-Concurrent-To", _record_id("response")),
            ("Content-Type", "application/http;msgtype=request"),
        ],
        F.concat(F.lit("GET "), "url", F.lit(f" HTTP/1.1{LINE}Host: "), host, F.lit(LINE * 2)),
    )
    metadata = _record(
        [
            ("WARC-Type", "metadata"),
            ("WARC-Record-ID", _record_id("metadata")),
            *common,
            ("WARC-Concurrent-To", _record_id("response")),
            ("Content-Type", "application/warc-fields"),
        ],
        F.coalesce(F.concat(F.lit("page_id: "), F.col("page_id").cast("string"), F.lit(LINE)), F.lit("")),
    )
    row_bytes = min(ROW_BYTES, file_bytes)
    (
        rows.select(F.explode(F.array(answer, request, metadata)).alias("value"))
        .mapInArrow(partial(_members, row_bytes), "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", file_bytes // row_bytes)
        .text(path)
    )


class Members(io.RawIOBase):
    """The content of a gzip file; a read never goes past the end of a member."""

    def __init__(self, archive: bytes):
        self.archive, self.at, self.start, self.open = memoryview(archive), 0, 0, None

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while self.at < len(self.archive) or self.open:
            if not self.open:
                self.open, self.start = zlib.decompressobj(31), self.at
            some = self.open.unconsumed_tail or self.archive[self.at : self.at + (64 << 10)]
            if not some:
                raise EOFError("the archive ends within a record")
            if not self.open.unconsumed_tail:
                self.at += len(some)
            data = self.open.decompress(some, len(target))
            if self.open.eof:
                self.at -= len(self.open.unused_data)
                self.open = None
            if data:
                target[: len(data)] = data
                return len(data)
        return 0


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, gzip or plain, in order.

    ``offset`` is where a record starts, or the gzip member that it is in.
    """
    members = Members(archive) if archive[:2] == b"\x1f\x8b" else None
    stream = io.BufferedReader(members) if members else io.BytesIO(archive)
    while True:
        offset = stream.tell() if members is None else None
        if not (line := stream.readline()):
            return
        if not line.startswith(b"WARC/"):
            continue  # the empty lines after a record
        offset = members.start if members else offset
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        kind = headers.get("warc-type")
        if kind in ("response", "request", "revisit"):
            block = block.partition(b"\r\n\r\n")[2]
        digest = hashlib.sha256(block).hexdigest()
        if kind == "revisit":
            digest = headers.get("warc-payload-digest", "").rpartition(":")[2].lower()
        yield {
            "warc_type": kind,
            "record_id": headers.get("warc-record-id"),
            "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"),
            "payload_digest": digest,
            "payload_bytes": len(block),
            "payload": block,
            "offset": offset,
        }


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            (name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
            for name, kind in (column.split() for column in RECORDS.split(", "))
        ]
    )
    for batch in batches:
        for file, archive in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            held = []
            for record in parse_records(archive.as_py()):
                held.append({"file": file} | record)
                if len(held) == 1000:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held = []
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path`` with its file; an archive is one task's work."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(_records, RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response, request, metadata``.

    Records meet through ``concurrent_to``, which names the response or revisit.
    A capture without request or metadata has null there; requests and metadata
    that name no response are left out.  Of several records of one kind the one
    with the least identifier is taken.
    """
    fields = F.struct("record_id", *[c for c in records.columns if c != "record_id"])

    def of(*kinds: str) -> Column:
        return F.min_by(F.when(F.col("warc_type").isin(*kinds), fields), F.when(F.col("warc_type").isin(*kinds), F.col("record_id")))

    return (
        records.where(F.col("warc_type").isin("response", "revisit", "request", "metadata"))
        .groupBy(F.coalesce("concurrent_to", "record_id").alias("transaction"))
        .agg(
            of("response", "revisit").alias("response"),
            of("request").alias("request"),
            of("metadata").alias("metadata"),
        )
        .where("response IS NOT NULL")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and describe each capture."""
    scratch = Scratch(spark, "warc")
    path = scratch.path()
    write_archives(read_table(spark, data_dir, "pages"), path, scratch)
    records = read_records(spark, path)
    # Page ids are in the metadata's text; other payloads are not needed past their digests.
    note = F.when(F.col("warc_type") == "metadata", F.col("payload").cast("string"))
    captures = scratch.keep(
        assemble(records.withColumn("note", note).drop("payload", "target_uri", "file", "offset")).select(
            F.regexp_extract("metadata.note", "page_id: (-?[0-9]+)", 1).alias("page"),
            "response.*",
        )
    ).withColumn("page_id", F.expr("try_cast(page AS bigint)"))
    originals = captures.where("warc_type = 'response'").select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original_page"),
        F.col("payload_bytes").alias("original_bytes"),
    )
    return captures.join(originals, "refers_to", "left").select(
        "page_id",
        F.coalesce("original_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        F.col("warc_type").alias("record_type"),
        F.col("original_page").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, octet_length(encode(html)) AS payload_bytes, sha256(html) AS payload_digest,
       CASE WHEN again THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN again THEN first_page END AS refers_to
FROM (SELECT *, octet_length(encode(html)) >= 100 AND page_id > first_page AS again
      FROM (SELECT page_id, coalesce(html, '') AS html,
                   min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
            FROM pages))
"""
