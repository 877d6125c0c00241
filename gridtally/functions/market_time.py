"""Conversions between market dates, hour-ending labels and timestamps.

They use epoch seconds and explicit time zones, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.schemas import MARKET_ZONE

HOUR = 3600
DAY = 24 * HOUR


def add_seconds(instant: Column, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``instant``, regardless of daylight saving time (DST) transitions."""
    return F.timestamp_seconds(F.unix_seconds(instant) + seconds)


def epoch_hour(instant: Column) -> Column:
    """Return whole hours since the Unix epoch; consecutive hours have consecutive numbers."""
    return F.floor(F.unix_seconds(instant) / HOUR)


def floor_to_hour(instant: Column) -> Column:
    """Truncate ``instant`` to the start of its UTC hour."""
    return F.timestamp_seconds(epoch_hour(instant) * HOUR)


def market_time_to_utc(day: Column, hour: Column | int) -> Column:
    """Convert ``hour`` on ``day`` from market local time to a UTC timestamp.

    At DST transitions, the skipped spring hour maps to the next hour and the ambiguous autumn hour to the earlier one.
    """
    local_seconds = F.unix_date(day).cast("bigint") * DAY + hour * HOUR
    return F.to_utc_timestamp(F.timestamp_seconds(local_seconds), MARKET_ZONE)


def hour_start(day: Column, hour_ending: Column) -> Column:
    """Return the start of the delivery hour labelled ``hour_ending``, or null if the label is outside 1 to 24."""
    return market_time_to_utc(day, F.when(hour_ending.between(1, 24), hour_ending - 1))


def utc_date(instant: Column) -> Column:
    """Return the date of ``instant`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY).cast("int"))


def market_date(instant: Column) -> Column:
    """Return the date of ``instant`` in market local time."""
    return utc_date(F.from_utc_timestamp(instant, MARKET_ZONE))


def market_month(instant: Column) -> Column:
    """Return the first day of the month of ``instant`` in market local time."""
    return F.trunc(market_date(instant), "month")


def clock_hour(instant: Column) -> Column:
    """Return the hour of day (0 to 23) of ``instant`` in market local time."""
    return F.pmod(
        epoch_hour(F.from_utc_timestamp(instant, MARKET_ZONE)), F.lit(24)
    ).cast("int")


def hours_in_day(day: Column) -> Column:
    """Return the number of hours in a market day: 24, or 23 or 25 on DST transition days."""
    return (
        epoch_hour(market_time_to_utc(day, 24)) - epoch_hour(market_time_to_utc(day, 0))
    ).cast("int")


def is_weekend(day: Column) -> Column:
    """Return whether ``day`` is a Saturday or a Sunday."""
    return F.weekday(day) >= 5
