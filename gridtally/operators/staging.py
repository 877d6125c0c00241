"""Parse raw report strings into typed warehouse staging rows and streaming events."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import wire
from gridtally.functions.fences import filter_after_parsing
from gridtally.functions.market_time import hour_start
from gridtally.functions.parsing import parse_date, parse_integer, parse_number
from gridtally.schemas import (
    COMPONENTS,
    EVENT_FIELDS,
    LOCATION_COLUMNS,
    MARKET_TYPE,
    PRICE_TYPE,
)
from gridtally.sources.reports import base_name

PRICE_FIELDS = ("lmp_total", *COMPONENTS)

# The staging columns that sort rows in ingestion order.
LANDING_ORDER = ("load_id", "source_row_number", "row_id")


def _parse_price_columns() -> list[Column]:
    source_cols = ("locational_marginal_price", *COMPONENTS)
    return [
        parse_number(F.col(source)).alias(target)
        for source, target in zip(source_cols, PRICE_FIELDS)
    ]


def parse_report_values(raw: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Parse the nine report values into typed columns, add the UTC hour start and append ``passthrough_cols``."""
    parsed = raw.withColumns(
        {
            "market_date": parse_date(F.col("market_date")),
            "hour_ending": parse_integer(F.col("hour_ending")),
        }
    )
    return parsed.select(
        "market_date",
        "hour_ending",
        hour_start(F.col("market_date"), F.col("hour_ending")).alias(
            "market_timestamp_utc"
        ),
        F.lit(MARKET_TYPE).alias("market_type"),
        *LOCATION_COLUMNS,
        *_parse_price_columns(),
        *passthrough_cols,
    )


def stage_prices(raw: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Convert raw rows to typed rows with lineage columns. Unparseable values become null; no row is dropped."""
    row_number = parse_integer(F.col("source_row_number")).alias("source_row_number")
    return parse_report_values(
        raw, "source_file", row_number, "load_id", "row_id", *passthrough_cols
    )


def filter_non_null(staged: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows in which all of the given parsed columns are non-null."""
    return filter_after_parsing(
        staged, reduce(operator.and_, [F.col(column).isNotNull() for column in columns])
    )


def filter_valid_location_hours(staged: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows that have a location name, a valid hour and no nulls in ``columns``."""
    return filter_non_null(
        staged.where(F.col("location_name").isNotNull()),
        "market_timestamp_utc",
        *columns,
    )


def normalize_records(records: DataFrame, run_id: str) -> DataFrame:
    """Convert data records to price events. The date keeps its original string; empty values become null."""
    parsed_date = parse_date(F.col("market_date"))
    events = records.withColumn(
        "hour_ending", parse_integer(F.col("hour_ending"))
    ).select(
        *[
            F.nullif(name, F.lit("")).alias(name)
            for name in ("market_date", *LOCATION_COLUMNS)
        ],
        "hour_ending",
        *_parse_price_columns(),
        hour_start(parsed_date, F.col("hour_ending")).alias("market_timestamp_utc"),
        F.lit(MARKET_TYPE).alias("market_type"),
        base_name(F.col("file_path")).alias("source_file"),
        F.lit(run_id).alias("ingest_run_id"),
    )
    return events.select(*EVENT_FIELDS)


def serialize_events(events: DataFrame) -> DataFrame:
    """Serialize typed event fields to the strings used in the intermediate CSV and in message payloads."""
    return events.withColumns(
        {
            "hour_ending": F.col("hour_ending").cast("string"),
            "market_timestamp_utc": wire.format_timestamp(
                F.col("market_timestamp_utc")
            ),
            **{name: wire.format_price(F.col(name)) for name in PRICE_FIELDS},
        }
    )


def deserialize_events(serialized: DataFrame) -> DataFrame:
    """Parse string fields back into typed events. This is the inverse of ``serialize_events``."""
    return serialized.select(
        [F.nullif(name, F.lit("")).alias(name) for name in EVENT_FIELDS]
    ).withColumns(
        {
            "hour_ending": F.col("hour_ending").try_cast("bigint"),
            "market_timestamp_utc": wire.parse_timestamp(F.col("market_timestamp_utc")),
            **{name: F.col(name).try_cast(PRICE_TYPE) for name in PRICE_FIELDS},
        }
    )
