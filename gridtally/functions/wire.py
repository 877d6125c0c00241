"""Serialization and parsing of values in the CSV handoff files and JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.fences import with_pushdown_barrier
from gridtally.schemas import build_string_schema

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"
UTC_OFFSET = "+00:00"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

UNQUOTED_NUMBER_PATTERN = r'"\s*+:\s*+-?\d'
# Group 1 spans from the previous match to the next unquoted number after a colon, consuming string literals whole.
# Group 2 captures that number.
NEXT_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?\d))*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
)


def format_timestamp(timestamp: Column) -> Column:
    """An instant written like ``2026-03-17 04:00:00+00:00``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = epoch + F.unix_seconds(timestamp).cast("interval second")
    return F.concat(utc_timestamp.cast("string"), F.lit(UTC_OFFSET))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp with its UTC offset. Return null if ``text`` does not match ``TIMESTAMP_FORMAT``."""
    return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))


def parse_event_time(text: Column) -> Column:
    """Parse a message's event time as consumers do: read the first 19 characters as UTC and ignore the rest."""
    return parse_timestamp(F.concat(F.substring(text, 1, 19), F.lit(UTC_OFFSET)))


def format_price(price: Column) -> Column:
    """Format a price without trailing zeros in its fractional part."""
    return F.rtrim(F.rtrim(price.try_cast("string"), F.lit("0")), F.lit("."))


def encode_json(fields: Sequence[str]) -> Column:
    """Serialize the given string columns as a flat JSON object, writing nulls as empty strings."""
    return F.to_json(
        F.struct(*[F.coalesce(field, F.lit("")).alias(field) for field in fields])
    )


def with_json_body(messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``fields`` from ``payload`` into a ``body`` struct of strings.

    ``body`` is null unless the payload is exactly one complete JSON object.

    ``from_json`` would convert unquoted numbers through a double, so they are quoted first to preserve their
    original text. It also ignores trailing content after the first value. To detect that, the payload is parsed
    as the first of two array elements. The second is a sentinel holding the payload's hash, which the payload
    cannot forge.
    """
    payload = F.col("payload")
    quoted = F.when(
        payload.rlike(UNQUOTED_NUMBER_PATTERN),
        F.regexp_replace(payload, NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"'),
    )
    checksum = F.xxhash64(payload).cast("string")
    wrapped = F.concat(
        F.lit("["),
        quoted.otherwise(payload),
        F.lit(',{"_seal":"'),
        checksum,
        F.lit('"}]'),
    )
    values = F.from_json(
        wrapped,
        f"array<struct<{build_string_schema(*fields, '_seal')}>>",
        STRICT_JSON_OPTIONS,
    )
    body = F.when(
        F.get("_values", 1)["_seal"] == checksum,
        F.get("_values", 0).dropFields("_seal"),
    )
    parsed_df = messages_df.withColumn("_values", with_pushdown_barrier(values))
    return parsed_df.withColumn("body", with_pushdown_barrier(body)).drop("_values")
