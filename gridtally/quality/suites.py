"""Data quality suites for each layer: the 32 warehouse checks and the pre-publish event checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions import wire
from gridtally.functions.market_time import hour_start
from gridtally.functions.parsing import parse_date, parse_integer
from gridtally.operators.marts import DAILY_KEY, HOURLY_KEY
from gridtally.operators.staging import stage_prices
from gridtally.quality.checks import (
    Check,
    UniqueKeyCheck,
    RowCheck,
    accepted_values,
    in_range,
    list_failures,
    not_null,
    run_suite,
)
from gridtally.schemas import DAILY_SCHEMA, HOURLY_SCHEMA, LOCATION_COLUMNS, MARKET_TYPE
from gridtally.sources.tables import get_column_names

# All staging columns except the three price components, which are optional in reports.
REQUIRED_STAGING_COLUMNS = (
    "market_date",
    "hour_ending",
    "market_timestamp_utc",
    "market_type",
    *LOCATION_COLUMNS,
    "lmp_total",
    "source_file",
    "source_row_number",
    "load_id",
    "row_id",
)

HOURLY_UNIQUE_KEY_CHECK = UniqueKeyCheck(HOURLY_KEY, "window_start")
DAILY_UNIQUE_KEY_CHECK = UniqueKeyCheck(DAILY_KEY, "market_date")


def positive_row_count() -> RowCheck:
    """Build a check that each hourly row aggregates at least one raw row."""
    return in_range("row_count", 1)


def hour_count_in_range() -> RowCheck:
    """Build a check that each daily row covers between 1 and 24 hours."""
    return in_range("hours_included", 1, 24)


def staging_checks() -> list[RowCheck]:
    """Return the 14 checks for the staging view."""
    not_null_checks = [not_null(column) for column in REQUIRED_STAGING_COLUMNS]
    return [
        *not_null_checks,
        accepted_values("market_type", MARKET_TYPE),
        in_range("hour_ending", 1, 24),
    ]


def hourly_checks() -> list[Check]:
    """Return the 8 checks for the hourly mart."""
    return [
        *map(not_null, get_column_names(HOURLY_SCHEMA)),
        positive_row_count(),
        HOURLY_UNIQUE_KEY_CHECK,
    ]


def daily_checks() -> list[Check]:
    """Return the 10 checks for the daily mart."""
    return [
        *map(not_null, get_column_names(DAILY_SCHEMA)),
        hour_count_in_range(),
        DAILY_UNIQUE_KEY_CHECK,
    ]


def check_warehouse(
    staged_df: DataFrame, hourly_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Return the results of all 32 warehouse checks."""
    return run_suite(
        {
            "staging": (staged_df, staging_checks()),
            "hourly": (hourly_df, hourly_checks()),
            "daily": (daily_df, daily_checks()),
        }
    )


def list_staging_failures(raw_df: DataFrame) -> DataFrame:
    """List the raw rows that fail each staging check, with their original lineage values."""
    staged_df = stage_prices(
        raw_df, F.col("source_row_number").alias("landed_row_number")
    )
    return list_failures(staged_df, staging_checks()).select(
        "row_id",
        "test_name",
        "column_name",
        "load_id",
        "source_file",
        F.col("landed_row_number").alias("source_row_number"),
    )


def list_event_failures(events_df: DataFrame) -> DataFrame:
    """List the serialized events that fail a pre-publish check, with the invalid value.

    The timestamp must be the start of the hour formatted in UTC, because consumers ignore the offset.
    """
    hour_ending = parse_integer(F.col("hour_ending"))
    expected_time = wire.format_timestamp(
        hour_start(parse_date(F.col("market_date")), hour_ending)
    )
    checks = [
        accepted_values("market_type", MARKET_TYPE),
        RowCheck(
            "range", "hour_ending", ~F.coalesce(hour_ending, F.lit(0)).between(1, 24)
        ),
        RowCheck(
            "hour_start",
            "market_timestamp_utc",
            F.coalesce("market_timestamp_utc", F.lit("")) != expected_time,
        ),
    ]
    actual_values = [
        F.when(F.col("column_name") == check.column_name, F.col(check.column_name))
        for check in checks
    ]
    return list_failures(events_df, checks).select(
        "row_seq",
        F.col("column_name").alias("check_name"),
        F.coalesce(*actual_values).alias("found_value"),
    )
