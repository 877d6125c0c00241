"""Load validated reports into a raw table as strings, with lineage to the source file and record."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.operators.report_layout import validate_reports
from gridtally.schemas import LANDED_COLUMNS, REPORT_VALUE_COLUMNS
from gridtally.sources.database import Database, DatabaseTable
from gridtally.sources.reports import base_name
from gridtally.sources.tables import Table

DISPOSITIONS = ("replace", "append")


class InvalidReportError(ValueError):
    """Raised in strict mode when a report does not match the vendor layout."""


@dataclass(frozen=True)
class Load:
    """The outcome of a load. ``rejected`` lists each skipped report with its reason and record number."""

    load_id: str
    landed_rows: int
    rejected: DataFrame


def generate_load_id() -> str:
    """Return the current Unix time with seven decimal places, so that load ids sort chronologically."""
    seconds, nanoseconds = divmod(time.time_ns(), 10**9)
    return f"{seconds}.{nanoseconds // 100:07d}"


def parse_load_timestamp(load_id: Column) -> Column:
    """Parse a load id into a whole-second timestamp; null unless the id has the form ``<10 digits>.<digits>``."""
    return F.timestamp_seconds(
        F.regexp_extract(load_id, r"\A(\d{10})\.\d+\z", 1).try_cast("bigint")
    )


def build_raw_rows(records: DataFrame, load_id: str) -> DataFrame:
    """Add lineage columns to data records to match the raw table schema.

    ``row_id`` combines the load id, the position of the file's input path and a sequence number, so within a
    load the ids sort in input path order.
    """
    position = (
        F.col("input_position") if "input_position" in records.columns else F.lit(1)
    )
    row_id_parts = (
        F.lit(load_id),
        F.lpad(position.cast("string"), 6, "0"),
        F.hex(F.monotonically_increasing_id()),
    )
    return records.select(
        "file_path",
        *REPORT_VALUE_COLUMNS,
        base_name(F.col("file_path")).alias("source_file"),
        F.col("record_number").cast("string").alias("source_row_number"),
        F.lit(load_id).alias("load_id"),
        F.concat_ws("-", *row_id_parts).alias("row_id"),
    )


def get_raw_database_table(database: Database, table_name: str) -> DatabaseTable:
    """Return the raw database table, with parallel reads partitioned by hash ranges of ``row_id``."""
    return DatabaseTable(database, table_name, spread_by="row_id")


def land_reports(
    records: DataFrame, table: Table, disposition: str = "replace", strict: bool = False
) -> Load:
    """Validate all reports first, then overwrite or append to ``table`` with the rows of the valid ones.

    An invalid report is skipped entirely. With ``strict`` it fails the load instead, leaving the table
    unchanged. Rows are not deduplicated.
    """
    if disposition not in DISPOSITIONS:
        raise ValueError(
            f"the write disposition must be one of {DISPOSITIONS}, not {disposition!r}"
        )
    reports = validate_reports(records)
    if strict and (rejection := reports.rejected.orderBy("file_path").first()):
        raise InvalidReportError(
            f"{rejection.file_path}: {rejection.reason} at record {rejection.record_number}"
        )

    load_id = generate_load_id()
    write = table.replace if disposition == "replace" else table.append
    return Load(
        load_id, write(build_raw_rows(reports.accepted, load_id)), reports.rejected
    )


def bootstrap_raw_table(landed: DataFrame, table: Table) -> int:
    """Initialize ``table`` from rows ingested elsewhere. ``file_path`` is null because their full paths are unknown."""
    return table.replace(
        landed.select(F.lit(None).cast("string").alias("file_path"), *LANDED_COLUMNS)
    )
