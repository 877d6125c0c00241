"""Read vendor reports as numbered records, from files or from an archive table.

Every reader returns a *records* DataFrame with the file key columns (at least ``file_path``), a 1-based
``record_number`` and ``record_text``. Blank lines count as records. A file may also appear in a row with
a null record number, so that empty files are still represented.

Decoding is the same regardless of file size. Lines end in LF or CRLF, a lone CR is kept as text, a leading
byte-order mark is stripped, and files are never decompressed, regardless of their extension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.scratch import materialize
from gridtally.session import job_settings
from gridtally.sources import folders

RECORD_COLUMNS = ("record_number", "record_text")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Vendor file names include the report date, e.g. WW_DALMP_ISO_20260317.csv.
REPORT_PREFIX = "WW_DALMP_ISO_"

# Files up to this size are read and numbered in a single task. Larger files are split across tasks.
WHOLE_FILE_BYTES = 8 * 1024 * 1024
# Spark's text reader would decompress files with these extensions rather than split them, so always read them whole.
COMPRESSED_FILE_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
BYTE_ORDER_MARK = "\ufeff"
NAMES_PER_TASK = 5000


def format_report_name(day: dt.date) -> str:
    """Return the report file name for ``day``."""
    return f"{REPORT_PREFIX}{day:%Y%m%d}.csv"


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def report_date(path: Column) -> Column:
    """Parse the date from a report's file name; null if the name does not match the pattern or the date is invalid."""
    digits = F.regexp_extract(
        base_name(path), rf"\A{REPORT_PREFIX}((?!0000)\d{{8}})\.csv\z", 1
    )
    return F.try_to_date(digits, "yyyyMMdd")


def percent_decode_path(path: Column) -> Column:
    """Percent-decode a path. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def get_file_key_columns(records: DataFrame) -> list[str]:
    """Return the columns of a records DataFrame that identify the source file."""
    return [column for column in records.columns if column not in RECORD_COLUMNS]


def split_records(
    files: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Split the report in each row's ``content`` column into records, treating null as empty.

    Lines from large reports are rebalanced across tasks before parsing.
    """
    is_large = F.coalesce(F.octet_length("content"), F.lit(0)) > whole_file_bytes
    return _explode_lines(files.where(~is_large)).unionByName(
        _explode_lines(files.where(is_large)).hint("rebalance")
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    key_columns = [column for column in files.columns if column != "content"]
    lines = F.col("lines")
    has_empty_last_line = (F.element_at(lines, -1) == "").cast("int")
    content = F.col("content")
    content = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return (
        files.select(
            *key_columns,
            F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n").alias(
                "lines"
            ),
        )
        .select(
            *key_columns,
            F.posexplode_outer(
                F.slice(lines, 1, F.array_size(lines) - has_empty_last_line)
            ),
        )
        .select(
            *key_columns,
            (F.col("pos") + 1).cast("bigint").alias("record_number"),
            F.col("col").alias("record_text"),
        )
    )


def read_reports(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    dates: Iterable[dt.date] | None = None,
    naming: Callable[[Column], Column] = lambda qualified_path: qualified_path,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read records from the report files at or under ``paths``. A path listed twice is read twice.

    If ``dates`` is given, only files named for those report dates are opened. ``naming`` maps a file's
    fully qualified path to its ``file_path``. With multiple paths, ``input_position`` holds the 1-based index
    of the input path that each file came from.
    """
    if not paths:
        raise ValueError("at least one input path is needed")
    options = {"recursiveFileLookup": "true"}
    if dates is not None:
        options["pathGlobFilter"] = (
            "{" + ",".join(format_report_name(day) for day in dates) + "}"
        )

    scans = [_scan(spark, [path], options, naming, whole_file_bytes) for path in paths]
    if len(scans) == 1:
        return scans[0]
    indexed_scans = [
        scan.select(F.lit(position).alias("input_position"), "*")
        for position, scan in enumerate(scans, 1)
    ]
    return reduce(DataFrame.unionByName, indexed_scans)


@dataclass(frozen=True)
class ReportFolder:
    """A folder of reports, each identified by its relative path.

    Set ``escaped_names`` if the file names on disk are percent-encoded, as in an extracted archive.
    """

    spark: SparkSession
    path: str
    escaped_names: bool = False

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the records of all reports, optionally filtered by report date."""
        return read_reports(
            self.spark, [self.path], dates=dates, naming=self._file_path
        )

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read records from the files at the given fully qualified paths."""
        return _scan(
            self.spark,
            [*map(folders.literal_glob, paths)],
            {},
            self._file_path,
            WHOLE_FILE_BYTES,
        )

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Stream the fully qualified ``path`` of every existing and newly added file in the folder."""
        # By default, a stream ignores files over a week older than its newest file, which could skip backfills.
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": "36500d",
        }
        return self.spark.readStream.load(
            self.path, "binaryFile", BINARY_FILE_SCHEMA, **options
        ).select("path")

    def empty_files(self) -> DataFrame:
        """Return the ``file_path`` of every zero-byte file."""
        files = _scan_files(self.spark, [self.path], {"recursiveFileLookup": "true"})
        all_paths = _list_file_uris(files).select(
            _normalize_file_uri(F.col("uri")).alias("path")
        )
        return all_paths.join(files, "path", "left_anti").select(
            self._file_path(F.col("path")).alias("file_path")
        )

    def _file_path(self, qualified_path: Column) -> Column:
        root = folders.qualify_path(self.spark, self.path).rstrip("/") + "/"
        relative_path = F.substr(qualified_path, F.lit(len(root) + 1))
        return (
            percent_decode_path(relative_path) if self.escaped_names else relative_path
        )


def _normalize_file_uri(uri: Column) -> Column:
    """Decode a file URI and normalize the local scheme, which listings and scans format differently."""
    return percent_decode_path(F.regexp_replace(uri, r"\Afile:///", "file:/"))


def _scan_files(
    spark: SparkSession,
    paths: list[str],
    options: dict[str, str],
    file_format: str = "binaryFile",
) -> DataFrame:
    with job_settings(spark):
        return spark.read.load(paths, file_format, **options)


def _list_file_uris(files: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including the zero-byte files that the scan skips.

    The URIs are parallelized directly from the scan's file index. They are neither transferred to Python nor
    embedded in the query plan, and a query that only needs records never reads them.
    """
    spark = files.sparkSession
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uri_rdd = spark._jsc.sc().parallelize(
        uris, 1 + uris.size() // NAMES_PER_TASK, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(uri_rdd, encoder).toDF(), spark
    ).toDF("uri")


def _scan(
    spark: SparkSession,
    paths: list[str],
    options: dict[str, str],
    naming: Callable[[Column], Column],
    whole_file_bytes: int,
) -> DataFrame:
    uri = F.col("_metadata.file_path").alias("uri")
    file_path = naming(_normalize_file_uri(F.col("uri"))).alias("file_path")
    is_large = (F.col("_metadata.file_size") > whole_file_bytes) & ~F.col(
        "_metadata.file_name"
    ).rlike(COMPRESSED_FILE_PATTERN)
    files = _scan_files(spark, paths, options)

    small_files = files.where(~is_large).select(uri, F.col("content").cast("string"))
    records = _explode_lines(small_files.select(file_path, "content"))
    if not files.where(is_large).isEmpty():
        lines = _scan_files(spark, paths, {**options, "lineSep": "\n"}, "text").where(
            is_large
        )
        lines_with_metadata = lines.select(
            uri, "_metadata.file_size", "_metadata.file_block_start", "value"
        )
        records = records.unionByName(
            _number_lines_across_splits(lines_with_metadata).select(
                file_path, *RECORD_COLUMNS
            )
        )
    return records.unionByName(
        _list_file_uris(files).select(file_path), allowMissingColumns=True
    )


def _number_lines_across_splits(lines: DataFrame) -> DataFrame:
    """Number each line by its position in its input split plus the line count of the file's preceding splits."""
    split_keys = ["uri", "file_size", "file_block_start"]
    value = F.col("value")
    lines = materialize(lines.withColumn("line_id", F.monotonically_increasing_id()))
    file_window = Window.partitionBy("uri")
    line_offset = F.sum("lines").over(file_window.orderBy("file_block_start")) - F.col(
        "last_id"
    )
    # The text reader strips line feeds, so detect a trailing one by comparing the byte count with the file size.
    has_trailing_newline = (F.col("file_size") - F.sum("bytes").over(file_window)).isin(
        0, len(BYTE_ORDER_MARK.encode())
    )
    unterminated_line_number = F.when(has_trailing_newline, 0).otherwise(
        F.sum("lines").over(file_window)
    )
    split_bytes = F.sum(F.octet_length(value) + 1).alias("bytes")
    split_offsets = materialize(
        lines.groupBy(*split_keys)
        .agg(
            F.count("*").alias("lines"), F.max("line_id").alias("last_id"), split_bytes
        )
        .select(
            *split_keys,
            line_offset.alias("shift"),
            unterminated_line_number.alias("unended"),
        )
    )
    line_number = F.col("line_id") + F.col("shift")
    value_without_cr = (
        value.cast("binary").substr(F.lit(1), F.octet_length(value) - 1).cast("string")
    )
    text = F.when(
        value.endswith("\r") & (line_number != F.col("unended")), value_without_cr
    ).otherwise(value)
    return lines.join(split_offsets, split_keys).select(
        "uri", line_number.alias("record_number"), text.alias("record_text")
    )
