"""Parse and validate the vendor's report layout.

Records 1 to 4 are comments, record 5 is the header and record 6 lists field types. From record 7 on,
those tagged ``D`` hold prices. The functions take the records DataFrames produced by ``sources.reports``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.fences import with_pushdown_barrier
from gridtally.schemas import REPORT_VALUE_COLUMNS, VENDOR_COLUMNS, build_string_schema
from gridtally.scratch import materialize
from gridtally.sources.reports import get_file_key_columns

HEADER_RECORD = 5
FRAMING_RECORDS = 6

# Matches a comma and the field that follows it. Commas inside quotes are part of the field.
NEXT_FIELD_PATTERN = r',(?:"[^"]*+"?)*+[^,]*+'
VALID_WIDTH_PATTERN = (
    rf"\A[^,]*+(?:{NEXT_FIELD_PATTERN}){{{len(REPORT_VALUE_COLUMNS)}}}\z"
)
VALID_HEADER_PATTERN = (
    r"\A" + ",".join(f'(?:{name}|"{name}")' for name in ("H", *VENDOR_COLUMNS)) + r"\z"
)


def _has_tag(tag: str) -> Column:
    return F.substring_index("record_text", ",", 1).isin(tag, f'"{tag}"')


def _is_data_record() -> Column:
    return (F.col("record_number") > FRAMING_RECORDS) & _has_tag("D")


def _has_bad_width() -> Column:
    return _is_data_record() & ~F.col("record_text").rlike(VALID_WIDTH_PATTERN)


def parse_data_records(records: DataFrame) -> DataFrame:
    """Parse each data record into its nine values, unquoted but otherwise unchanged.

    No validation is applied: values are read by position, missing ones become ``''`` and extra ones are ignored.
    """
    key_cols = [*get_file_key_columns(records), "record_number"]
    fields = F.from_csv(
        "record_text",
        build_string_schema("tag", *REPORT_VALUE_COLUMNS),
        {"escape": '"'},
    )
    value_cols = [
        F.coalesce(f"fields.{name}", F.lit("")).alias(name)
        for name in REPORT_VALUE_COLUMNS
    ]
    return (
        records.where(_is_data_record())
        .withColumn("fields", with_pushdown_barrier(fields))
        .select(*key_cols, *value_cols)
    )


def find_bad_width_records(records: DataFrame) -> DataFrame:
    """Return the data records that do not have exactly nine values, with the actual count in ``value_count``."""
    return records.where(_has_bad_width()).withColumn(
        "value_count", F.regexp_count("record_text", F.lit(NEXT_FIELD_PATTERN))
    )


def check_report_layouts(records: DataFrame) -> DataFrame:
    """Return one row per file with its record counts, validation ``status`` and failing ``fault_record``.

    The status is the first error among ``too_short``, ``missing_header``, ``wrong_columns`` and
    ``wrong_width``, or ``ok`` if there is none. Records are counted map-side; only totals are shuffled.
    """
    record_number = F.col("record_number")
    file_stats = (
        records.withColumn("bad_width", _has_bad_width())
        .groupBy(*get_file_key_columns(records))
        .agg(
            F.coalesce(F.max(record_number), F.lit(0)).alias("record_count"),
            F.count_if(_is_data_record()).alias("data_records"),
            F.count_if("bad_width").alias("bad_width_records"),
            F.min(F.when(F.col("bad_width"), record_number)).alias("first_bad_width"),
            F.bool_or((record_number == HEADER_RECORD) & _has_tag("H")).alias(
                "has_header"
            ),
            F.bool_or(
                (record_number == HEADER_RECORD)
                & F.col("record_text").rlike(VALID_HEADER_PATTERN)
            ).alias("has_columns"),
        )
    )

    def build_result(status: str, fault_record: Column) -> Column:
        return F.struct(
            F.lit(status).alias("status"),
            fault_record.cast("bigint").alias("fault_record"),
        )

    validation_result = (
        F.when(
            F.col("record_count") < FRAMING_RECORDS,
            build_result("too_short", F.col("record_count") + 1),
        )
        .when(
            ~F.col("has_header"), build_result("missing_header", F.lit(HEADER_RECORD))
        )
        .when(
            ~F.col("has_columns"), build_result("wrong_columns", F.lit(HEADER_RECORD))
        )
        .when(
            F.col("bad_width_records") > 0,
            build_result("wrong_width", F.col("first_bad_width")),
        )
        .otherwise(build_result("ok", F.lit(None)))
    )
    return file_stats.withColumn("verdict", validation_result).select(
        *get_file_key_columns(records),
        "verdict.*",
        "record_count",
        "data_records",
        "bad_width_records",
    )


@dataclass(frozen=True)
class ValidatedReports:
    """The data records of the valid reports, and one row per invalid report with its reason and record number."""

    accepted: DataFrame
    rejected: DataFrame


def validate_reports(records: DataFrame) -> ValidatedReports:
    """Eagerly validate every file and split the reports into accepted and rejected.

    The list of rejected files is materialized first so that Spark knows its size. As long as it is small,
    the anti join can broadcast it and avoid shuffling the records.
    """
    file_keys = get_file_key_columns(records)
    invalid_files = check_report_layouts(records).where(F.col("status") != "ok")
    rejected = materialize(
        invalid_files.select(
            *file_keys,
            F.col("status").alias("reason"),
            F.col("fault_record").alias("record_number"),
        )
    )
    return ValidatedReports(
        parse_data_records(records.join(rejected, file_keys, "left_anti")), rejected
    )
