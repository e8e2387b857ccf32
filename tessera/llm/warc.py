"""Web archives written and read as tables of payload chunks.

A payload is cut into chunks, one archive record each: a ``response`` and then
``continuation`` records, the segmentation that the WARC format defines.  No step
holds a whole payload beyond the column value it came from: chunks are written as
rows and digests advance chunk by chunk when an archive is read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import Scratch, with_group_value
from tessera.tasks import ship_by_value

CHUNK = 1 << 16
RECORDS_PER_FILE = 2048
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PART_SCHEMA = ("record_id string, chunk_no int, record_type string, record_key string, refers_to string, "
               "payload_bytes long, payload_digest string, stated_digest string, chunk binary")
ship_by_value(__name__)


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1: 5 hex digits at a time make 4 base32 digits."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key_column: str, url_column: str, payload_column: str,
                   least_bytes: int = 0, chunk_bytes: int = CHUNK,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write every row of ``pages`` as a WARC record to gzip files in a new folder ``path``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    largest key is a response and the others are revisits of it, stored without
    payload; rows that share this largest key are all responses.  A NULL payload is
    an empty one.  A NULL key is smaller than any other.  A file holds at most
    ``records_per_file`` chunks, so its size is bounded.
    """
    rows = pages.select(F.col(key_column).cast("long").alias("key"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(payload_column).cast("binary"), F.lit("").cast("binary")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload")))
    rows = with_group_value(rows, "digest", F.max("key"), "newest", F.coalesce("key", F.hash("url")))
    size = F.octet_length("payload")
    revisit = (size >= least_bytes) & F.col("newest").isNotNull() & ~F.col("key").eqNullSafe(F.col("newest"))
    rows = rows.withColumns({"revisit": revisit, "size": size, "id": F.expr("uuid()")})
    last = F.when(F.col("revisit"), 0).otherwise(F.greatest(F.lit(0), F.floor((F.col("size") - 1) / chunk_bytes)))
    chunks = rows.withColumn("n", F.explode(F.sequence(F.lit(0), last.cast("int"))))
    body = F.when(F.col("revisit"), F.lit(HTTP_HEAD)).otherwise(F.concat(
        F.when(F.col("n") == 0, F.lit(HTTP_HEAD)).otherwise(""),
        F.substring("payload", F.col("n") * chunk_bytes + 1, F.lit(chunk_bytes)).cast("string")))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    unbroken = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    first = F.col("n") == 0
    record = chunks.withColumn("body", body).select(F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.when(first, F.concat(F.lit("<urn:uuid:"), "id", F.lit(">"))).otherwise(F.expr("concat('<urn:uuid:', uuid(), '>')"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", unbroken),
        field("WARC-Segment-Number", F.when(last > 0, F.col("n") + 1)),
        field("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:uuid:"), "id", F.lit(">")))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Profile", F.when(F.col("revisit"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        field("Payload-Length", F.col("size")),
        field("Record-Key", F.col("key")),
        field("Refers-To-Key", F.when(F.col("revisit"), F.col("newest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length("body")),
        F.lit("\r\n"), "body").alias("value"))
    (record.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _records(content: pa.Buffer) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and payload chunk of each record of one gzip archive."""
    with gzip.GzipFile(fileobj=pa.BufferReader(content)) as stream:
        while line := stream.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"not an archive record: {line[:40]!r}")
            fields = {}
            while (line := stream.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields["content-length"]))
            if len(block) < int(fields["content-length"]) or stream.read(4) != b"\r\n\r\n":
                raise ValueError("archive record is cut short")
            if fields["warc-type"] != "continuation":
                block = block[block.index(b"\r\n\r\n") + 4:]
            yield fields, block


def _row(fields: dict[str, str], digest: str | None, chunk: bytes | None) -> tuple:
    number = lambda name: int(fields[name]) if name in fields else None
    return (fields.get("warc-segment-origin-id") or fields["warc-record-id"], number("warc-segment-number") or 1,
            fields["warc-type"], fields.get("record-key"), fields.get("refers-to-key"), number("payload-length"),
            digest, fields["warc-payload-digest"].removeprefix("sha1:"), chunk)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record that its file holds whole; chunk rows of those that span files."""
    def rows(content: pa.Buffer) -> Iterator[tuple]:
        head, digest, size = None, None, 0
        for fields, chunk in _records(content):
            if fields["warc-type"] == "revisit":
                yield _row(fields, fields["warc-payload-digest"].removeprefix("sha1:"), None)
                continue
            if fields["warc-type"] == "response":
                head, digest, size = fields, hashlib.sha1(), 0
            if head is None:
                yield _row(fields, None, chunk)
                continue
            digest.update(chunk)
            size += len(chunk)
            if size == int(head["payload-length"]):
                yield _row(head, base64.b32encode(digest.digest()).decode(), None)
                head = None
        if head is not None:
            for fields, chunk in _records(content):
                if head["warc-record-id"] in (fields["warc-record-id"], fields.get("warc-segment-origin-id")):
                    yield _row(fields, None, chunk)

    for batch in batches:
        for value in batch.column("content"):
            yield from _batches(rows(value.as_buffer()))


def _batches(rows: Iterator[tuple], limit: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in PART_SCHEMA.split(", ")]
    kinds = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[-1] or b"")
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry one running digest over the sorted chunks of records that span files."""
    def rows() -> Iterator[tuple]:
        current, digest, size = None, None, 0
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:-1]]
            for row, chunk in zip(zip(*columns), batch.column("chunk")):
                if not chunk.is_valid:
                    yield (*row, None)
                    continue
                if row[0] != current:
                    current, digest, size, head = row[0], hashlib.sha1(), 0, row
                digest.update(chunk.as_buffer())
                size += len(chunk.as_buffer())
                if size == row[5]:
                    yield (*head[:6], base64.b32encode(digest.digest()).decode(), head[7], None)
    yield from _batches(rows())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record: key, type, payload size and recomputed digest.

    Only chunks of records that span files are shuffled with their bytes.  A
    digest that differs from the stated one fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    parts = files.mapInArrow(_parts, PART_SCHEMA)
    whole = parts.repartition("record_id").sortWithinPartitions("record_id", "chunk_no").mapInArrow(_finished, PART_SCHEMA)
    checked = F.when(F.col("payload_digest") == F.col("stated_digest"), F.col("payload_digest")).otherwise(
        F.raise_error(F.lit("an archived payload differs from its digest")))
    return whole.select(F.col("record_key").cast("long").alias("record_key"), "payload_bytes",
                        checked.alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def run_web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    path = f"{Scratch(spark).root}/archives"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path, "page_id", "url", "html")
    return read_archives(spark, path).withColumnRenamed("record_key", "page_id")
