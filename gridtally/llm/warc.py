"""Web archives (WARC 1.1): writing captures, reading records, and assembling them into transactions.

One fetch produces several records, which need not be adjacent or even in the same file: the request, the
response or a revisit of an earlier response, and metadata. They are linked by ``WARC-Concurrent-To`` fields.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.scratch import SHUFFLE_CLEANUP_SETTING, drop_materialized, materialize
from gridtally.session import job_settings
from gridtally.sources import folders

CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"
CAPTURE_TYPES = ("response", "revisit", "resource")
BATCH_BYTES = 4 << 20
CONTENT_LENGTH_PATTERN = re.compile(rb"\n(?i:Content-Length):[ \t]*(\d{1,18})\s")
HTTP_CONTENT_TYPE_PATTERN = re.compile(r"\n(?i:Content-Type:\s*application/http)")
FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    captures_per_file: int = 100_000,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files in a new directory, one gzip member per record.

    Each page becomes a request, a response and a metadata record containing its ``page-id``. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the greatest id, then URL, is written as the
    response and the others as revisits of it. Null html becomes an empty payload, a null URL becomes
    ``about:blank``, and a null id sorts lowest and is not recorded. Line breaks in a URL are percent-encoded.
    Duplicate rows are written again with the same record ids, and other columns are ignored. Spark commits the
    files, so task retries do not duplicate output.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.regexp_replace(
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "\r", "%0D"),
        "\n",
        "%0A",
    )
    # Deduplicate on SHA-256, since SHA-1 is vulnerable to collision attacks.
    content_hash = F.sha2(payload, 256)
    captures = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        content_hash.alias("content"),
    )
    originals = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    @F.arrow_udf("binary")
    def compress_records(
        request: pa.Array, response: pa.Array, metadata: pa.Array
    ) -> pa.Array:
        rows = zip(request.to_pylist(), response.to_pylist(), metadata.to_pylist())
        return pa.array([_gzip_members(records) for records in rows], pa.binary())

    # The text writer appends its line separator to each row, which restores the zero byte that _gzip_members drops.
    archive = captures.join(originals, "content", "left").select(
        compress_records(*_build_capture_records(date)).cast("string")
    )
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
        SHUFFLE_CLEANUP_SETTING: "true",
    }
    with job_settings(spark, settings):
        archive.write.option("maxRecordsPerFile", captures_per_file).text(
            path, lineSep="\0"
        )
    drop_materialized(originals)
    for name in folders.list_child_names(spark, path):
        if name.endswith(".txt"):
            folders.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def _gzip_members(records: Iterable[bytes]) -> bytes:
    """Compress each record as a gzip member, concatenate the members and drop the final byte.

    That byte is the most significant byte of the last record's size, which is zero because the record is small.
    """
    return b"".join(zlib.compress(record, level=1, wbits=31) for record in records)[:-1]


def _build_capture_records(date: str) -> tuple[Column, Column, Column]:
    """Build the request, response or revisit, and metadata records of a capture."""
    page = F.struct("page_id", "url")
    original = F.col("original")
    is_revisit = original.isNotNull() & (original != page)

    def build_record_id(record_type: str, page_key: Column) -> Column:
        digest = F.md5(
            F.concat_ws(
                "\n",
                F.lit(record_type),
                page_key["page_id"].cast("string"),
                page_key["url"],
                F.col("content"),
            )
        )
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def build_record(
        record_type: str,
        content_type: str,
        block: Column,
        extra_fields: dict[str, Column],
    ) -> Column:
        block = block.cast("binary")
        fields = {
            "WARC-Type": F.lit(record_type),
            "WARC-Record-ID": build_record_id(record_type, page),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("url"),
            **extra_fields,
            "Content-Type": F.lit(content_type),
            "Content-Length": F.length(block).cast("string"),
        }
        lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
        header = F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines).cast("binary")
        return F.concat(header, F.lit(BLANK_LINE), block, F.lit(BLANK_LINE))

    host, target = (
        F.regexp_extract("url", "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = F.concat(
        F.lit("GET /"), target, F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF * 2)
    )
    head_prefix = F.lit(
        f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "
    )
    http_head = F.concat(
        head_prefix, F.length("payload").cast("string"), F.lit(CRLF * 2)
    ).cast("binary")
    response = F.when(is_revisit, http_head).otherwise(F.concat(http_head, "payload"))
    metadata = F.coalesce(
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(CRLF)),
        F.lit(""),
    )
    revisit_fields = {
        "WARC-Profile": F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "WARC-Refers-To": build_record_id("response", original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": F.lit(date),
    }
    response_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
    }
    link_fields = {"WARC-Concurrent-To": build_record_id("response", page)}
    return (
        build_record(
            "request", "application/http; msgtype=request", request, link_fields
        ),
        build_record(
            "response", "application/http; msgtype=response", response, response_fields
        ),
        build_record("metadata", "application/warc-fields", metadata, link_fields),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of ``.warc.gz`` files into one row per record, with its main fields, HTTP head and payload.

    Files are streamed, so only a record has to fit in memory. ``offset`` counts uncompressed bytes. The payload is
    returned as transferred, and ``payload_bytes`` and ``payload_sha1`` are computed from it, not copied from the
    header. Unparseable bytes and truncated records produce rows of type ``damaged``.
    """
    # Gzip files are not splittable, so one task gets all the chunks of a file in order and can reassemble them.
    chunks = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    chunks = chunks.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary")
    )
    schema = "file string, offset long, header string, http_head string, payload binary"

    def get_header_values(name: str) -> Column:
        return F.regexp_extract_all("header", F.lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*)"))

    def get_header_field(name: str) -> Column:
        return F.get(get_header_values(name), 0)

    return chunks.mapInArrow(_split_files, schema).select(
        get_header_field("WARC-Record-ID").alias("record_id"),
        F.coalesce(F.lower(get_header_field("WARC-Type")), F.lit("damaged")).alias(
            "type"
        ),
        get_header_field("WARC-Target-URI").alias("url"),
        get_header_field("WARC-Date").try_cast("timestamp").alias("date"),
        get_header_values("WARC-Concurrent-To").alias("concurrent_to"),
        get_header_field("WARC-Refers-To").alias("refers_to"),
        "*",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_sha1"),
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_type = pa.string()
    long_type = pa.int64()
    binary_type = pa.binary()
    schema = pa.struct(
        {
            "file": string_type,
            "offset": long_type,
            "header": string_type,
            "http_head": string_type,
            "payload": binary_type,
        }
    )
    chunks = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["value"].to_pylist())
    )
    rows, buffered_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for offset, header, block in split_records(
            chunk + BLANK_LINE for _, chunk in file_chunks
        ):
            http_head = None
            if HTTP_CONTENT_TYPE_PATTERN.search(header):
                head, _, block = block.partition(BLANK_LINE)
                http_head = head.decode(errors="replace")
            rows.append((file, offset, header, http_head, block))
            if (
                buffered_bytes := buffered_bytes + len(header) + len(block)
            ) >= BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[int, str, bytes]]:
    """Yield the offset, header and block of each record in a stream of chunks that each end with a blank line.

    Blocks are delimited by ``Content-Length``, so they may contain arbitrary bytes, including other records.
    Malformed data is yielded with an empty header.
    """
    bytes_read, remainder = 0, b""
    for chunk in chunks:
        bytes_read += len(chunk)
        head = (remainder + chunk).lstrip(b"\r\n")
        remainder = b""
        if (start := head.find(b"WARC/1.")) > 0:
            yield bytes_read - len(head), "", head[:start]
            head = head[start:]
        length_match = CONTENT_LENGTH_PATTERN.search(head) if start >= 0 else None
        offset, body = bytes_read - len(head), bytearray()
        while (
            length_match
            and len(body) < int(length_match[1])
            and (next_chunk := next(chunks, None))
        ):
            body += next_chunk
        bytes_read += len(body)
        if length_match and len(body) >= int(length_match[1]):
            header = FOLDED_LINE_PATTERN.sub(
                " ", head.rstrip(b"\r\n").decode(errors="replace")
            )
            remainder = bytes(body[int(length_match[1]) :])
            yield offset, header, bytes(body[: int(length_match[1])])
        elif head:
            yield offset, "", head + body
    if remainder.strip(b"\r\n"):
        yield bytes_read - len(remainder), "", remainder


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource, nesting ``response``, ``requests``, ``metadata``, ``original``.

    A request or metadata record belongs to a capture if either references the other as concurrent, or if it
    references one of the capture's requests. Both lists are sorted by date and may be empty; orphan records are
    dropped. ``original`` holds the ``response`` and ``metadata`` that a revisit refers to, and is null if they are
    missing from the archive. Duplicate records are attached once. The join keys are record ids, and response
    payloads pass through the joins only if the caller selects them.
    """
    records = materialize(records)
    is_capture = F.col("type").isin(*CAPTURE_TYPES)
    references = records.select(
        "record_id",
        is_capture.alias("is_capture"),
        F.explode("concurrent_to").alias("other"),
    )
    links = references.select(
        F.when(F.col("is_capture"), F.col("other"))
        .otherwise(F.col("record_id"))
        .alias("record_id"),
        F.when(F.col("is_capture"), F.col("record_id"))
        .otherwise(F.col("other"))
        .alias("capture_id"),
    )
    indirect_links = (
        links.toDF("record_id", "between")
        .join(links.toDF("between", "capture_id"), "between")
        .drop("between")
    )
    linked_records = records.where(F.col("type").isin("request", "metadata")).join(
        links.union(indirect_links), "record_id"
    )

    def collect_records(record_type: str, *columns: Column | str) -> Column:
        collected = F.collect_list(
            F.when(
                F.col("type") == record_type, F.struct("date", "record_id", *columns)
            )
        )
        return F.sort_array(F.array_distinct(collected))

    records_by_capture = materialize(
        linked_records.groupBy("capture_id").agg(
            collect_records("request", "http_head", "payload").alias("requests"),
            collect_records(
                "metadata", F.col("payload").cast("string").alias("fields")
            ).alias("metadata"),
        )
    )
    captures = (
        records.where(is_capture)
        .withColumn("capture_id", F.col("record_id"))
        .join(records_by_capture, "capture_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
        )
    )

    # Join only revisits to their originals, to avoid skew from the many captures with a null join key.
    has_reference = F.col("refers_to").isNotNull()
    referenced_ids = (
        records.where(is_capture & has_reference)
        .select(F.col("refers_to").alias("capture_id"))
        .distinct()
    )
    response = F.struct(*records.columns).alias("response")
    originals = materialize(
        captures.where(F.col("type") != "revisit")
        .join(referenced_ids, "capture_id", "semi")
        .dropDuplicates(["capture_id"])
        .select(
            F.col("capture_id").alias("refers_to"),
            F.struct(
                response.dropFields("payload").alias("response"), "metadata"
            ).alias("original"),
        )
    )
    resolved = captures.where(has_reference).join(originals, "refers_to", "left")
    all_captures = resolved.unionByName(
        captures.where(~has_reference), allowMissingColumns=True
    )
    return all_captures.select(
        "capture_id", "url", response, "requests", "metadata", "original"
    )


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of a field in a capture's metadata records, or null if it is absent."""
    lines = F.array_join(metadata["fields"], "\n")
    return F.get(
        F.regexp_extract_all(lines, F.lit(rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)")), 0
    )
