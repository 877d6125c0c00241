"""Parsers for vendor string fields. Malformed values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.schemas import PRICE_TYPE

# These patterns are stricter than Spark's casts, which also accept tabs, non-ASCII digits and signed years.
# Exponents are limited to four digits because rescaling a number like 1e-99999999 stalls a task.
INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
NUMBER_PATTERN = r"\A *+[+-]?[\d.]++(?:[eE][+-]?0*\d{1,4})? *+\z"
# Zero values the cast does not handle: zero with a large exponent, and any number with a huge negative exponent.
ZERO_PATTERN = (
    r"\A *+[+-]?(?=\.?\d)(?:0*+\.?0*+[eE][+-]?\d++|\d*+\.?\d*+[eE]-0*+\d{5,}+) *+\z"
)
DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a price to nine decimal places, rounding half away from zero and ignoring surrounding spaces."""
    zero_fallback = F.when(text.rlike(ZERO_PATTERN), F.lit(0).cast(PRICE_TYPE))
    return F.coalesce(
        F.when(text.rlike(NUMBER_PATTERN), text.try_cast(PRICE_TYPE)), zero_fallback
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in month/day/year format, with or without zero padding."""
    # Fast path: nearly all dates are zero-padded, and casting their ISO form costs half as much as the date parser.
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    parsed = F.when(F.octet_length(text) == 10, iso_date.try_cast("date")).otherwise(
        F.try_to_date(text, "M/d/yyyy")
    )
    return F.when(text.rlike(DATE_PATTERN), parsed)
