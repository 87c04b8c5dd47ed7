"""A content-addressed archive of WARC records (ISO 28500).

An archive is a folder with two tables. `payloads` stores the deduplicated payloads, keyed by SHA-256 digest.
`headers` stores, for each record, the exact bytes that precede its payload (the WARC header and any HTTP
header) and the payload's digest. Joining the tables reconstructs the original records byte for byte.

Digests are verified on write and on read: writing fails on a hash collision, and reading fails if a payload
is missing or no longer matches its digest.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import files
from tillbook.errors import DataQualityError, MalformedInputError
from tillbook.llm.arrays import python_values
from tillbook.llm.frames import shuffle_cleanup, materialize, text_or_empty
from tillbook.plans.joins import skew_join

MIN_REVISIT_BYTES = 100

# Defined by the WARC 1.1 standard: the record terminator and the revisit profile for an identical payload.
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADERS_SCHEMA = "header binary, digest string, holds_payload boolean"
_PAYLOADS_SCHEMA = "digest string, payload binary"
_BATCH_BYTES = 8 << 20


def archive_pages(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a new archive with one record per page, timestamped `captured_at` (default: now).

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads of at least
    `min_revisit_bytes`, the page with the smallest id is a `response` and the others are `revisit` records that
    reference it; shorter payloads are always responses. Ids are stored in the `Page-ID` and `Refers-To-Page-ID`
    fields. A null id is left blank and is never referenced. A null URL is written as `about:blank`, and
    whitespace in URLs is percent-encoded. Rows with the same id and payload get the same record type. Empty
    input produces an empty archive.
    """
    payload = text_or_empty(html_column).cast("binary")
    captures = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        _target_uri(F.col(url_column)).alias("uri"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
    )
    captures = materialize(captures, "warc-captures")
    originals = (
        captures.filter(
            F.col("page_id").isNotNull() & (F.col("size") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(F.min(F.struct("page_id", "uri")).alias("original"))
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    headers = skew_join(captures, originals, ["digest"], "left").select(
        _build_page_header(is_revisit, date).alias("header"),
        "digest",
        (~is_revisit).alias("holds_payload"),
    )
    _write_archive(headers, pages.select(payload.alias("payload")), folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Write existing records, given as `header` and `payload` bytes, to a new archive. Nulls are treated as empty."""
    header, payload = (
        F.coalesce(name, F.lit(b"")).alias(name) for name in ("header", "payload")
    )
    headers = records.select(
        header, F.sha2(payload, 256).alias("digest"), F.lit(True).alias("holds_payload")
    )
    _write_archive(headers, records.select(payload), folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record in an archive, returning the complete `record`, its `header` and its `payload`.

    For a revisit written by `archive_pages`, `payload` is the referenced content, which `record` omits.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(
        files.escape_glob(files.join(folder, "headers"))
    )
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(
        files.escape_glob(files.join(folder, "payloads"))
    )
    valid_payloads = payloads.filter(F.sha2("payload", 256) == F.col("digest"))
    payload_error = F.raise_error(
        F.concat(F.lit("The archive has no intact payload for "), F.col("digest"))
    )
    joined = skew_join(headers, valid_payloads, ["digest"], "left").withColumn(
        "payload", F.coalesce("payload", payload_error)
    )
    body = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
    return joined.select(
        F.concat("header", body, F.lit(RECORD_END.encode())).alias("record"),
        "header",
        "payload",
    )


def header_field(name: str, header: str = "header") -> Column:
    """Extract the WARC field `name` from the `header` column, returning null if it is missing or blank."""
    warc_header = F.substring_index(F.col(header).cast("string"), RECORD_END, 1)
    value = F.regexp_extract(
        warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def write_warc_files(
    records: DataFrame, folder: str, records_per_file: int = 10_000
) -> None:
    """Write the `record` column as gzipped WARC files in a new folder, for tools that expect standard WARC."""
    # The text writer passes bytes through unchanged, and its line separator restores the record terminator.
    unterminated = F.substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    writer = records.select(unterminated).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder, compression="gzip", lineSep=RECORD_END)


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `header` and `payload` of every record in a folder of plain or gzipped WARC files.

    Tasks load each file whole, as stored, so files are limited to 2 GB. A malformed record fails the job.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in python_values(batch["content"]):
                stream = io.BytesIO(content)
                yield from _read_record_batches(
                    gzip.GzipFile(fileobj=stream)
                    if content[:2] == b"\x1f\x8b"
                    else stream
                )

    contents = (
        spark.read.format("binaryFile")
        .load(files.escape_glob(folder))
        .select("content")
    )
    return contents.mapInArrow(parse_partition, "header binary, payload binary")


def _write_archive(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write the deduplicated payloads, then the headers, so an archive that has headers is complete."""
    spark = headers.sparkSession
    payload_folder = files.join(folder, "payloads")
    with shuffle_cleanup(spark):
        unique_payloads = payloads.distinct().select(
            F.sha2("payload", 256).alias("digest"), "payload"
        )
        unique_payloads.write.parquet(payload_folder, compression="zstd")
        stored_payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(
            files.escape_glob(payload_folder)
        )
        if not stored_payloads.groupBy("digest").count().filter("count > 1").isEmpty():
            raise DataQualityError("Two different payloads have the same SHA-256")
        headers.write.parquet(files.join(folder, "headers"), compression="zstd")


def _target_uri(url: Column) -> Column:
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _record_id(page: Column, date: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive its response's id and retries write the same id."""
    name_hash = F.md5(
        F.concat_ws(" ", page["page_id"], page["uri"], F.col("digest"), F.lit(date))
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block from `first_line`, the non-null fields and a trailing blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _build_page_header(is_revisit: Column, date: str) -> Column:
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    revisit_fields = {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(F.col("original"), date),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.lit(date),
        "Refers-To-Page-ID": F.col("original.page_id"),
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.struct("page_id", "uri"), date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "Page-ID": text_or_empty("page_id"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_build_header_block("WARC/1.1", fields), http_header).cast("binary")


def _read_record_batches(stream: BinaryIO) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    while first_line := stream.readline():
        header, payload = _read_record(first_line, stream)
        records.append({"header": header, "payload": payload})
        batch_bytes += len(header) + len(payload)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records)
            records, batch_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _read_record(first_line: bytes, stream: BinaryIO) -> tuple[bytes, bytes]:
    blank_line = RECORD_END.encode()
    header = first_line
    while not header.endswith(blank_line) and (line := stream.readline()):
        header += line
    length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
    if not header.startswith(b"WARC/") or length_match is None:
        raise MalformedInputError(f"Not a WARC header: {header[:80]!r}")
    block = stream.read(int(length_match[1]))
    if stream.read(len(blank_line)) != blank_line:
        raise MalformedInputError(
            f"A WARC record does not end where its header says: {header[:200]!r}"
        )
    if re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
        http_header, separator, payload = block.partition(blank_line)
        return header + http_header + separator, payload
    return header, block
