"""Hourly and daily price marts.

Locations are keyed by ``location_name``; ids that share a name are merged. Every step uses partial
aggregation, so a skewed name is reduced to one row per hour before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import money
from gridtally.functions.market_time import HOUR, add_seconds, epoch_hour, market_date
from gridtally.operators.staging import filter_valid_location_hours, filter_non_null

HOURLY_KEY = ("location_name", "window_start")
DAILY_KEY = ("market_date", "location_name")


def build_hourly_mart(staged: DataFrame) -> DataFrame:
    """Compute the mean price, maximum price and row count per location and UTC hour.

    Rows with a null price are counted, and rows with a null name or hour form their own groups, so
    the counts add up to the number of staged rows.
    """
    grouped = staged.groupBy(
        "location_name", F.col("market_timestamp_utc").alias("window_start")
    )
    return grouped.agg(
        money.mean(F.col("lmp_total")).alias("avg_lmp_total"),
        F.max("lmp_total").alias("max_lmp_total"),
        F.count("*").alias("row_count"),
    ).select(
        *HOURLY_KEY,
        add_seconds(F.col("window_start"), HOUR).alias("window_end"),
        "avg_lmp_total",
        "max_lmp_total",
        "row_count",
    )


def build_daily_mart(hourly: DataFrame) -> DataFrame:
    """Compute the weighted mean, peak price and peak hour per market date and location from the hourly mart.

    Each hour is weighted by its row count; an hour with a null price contributes only to the denominator.
    """
    weighted_sum = F.try_sum(money.multiply(F.col("avg_lmp_total"), F.col("row_count")))
    return summarize_days(hourly, money.divide(weighted_sum, F.sum("row_count")))


def summarize_days(hourly: DataFrame, mean_expr: Column) -> DataFrame:
    """Roll hourly rows up to market days, using the aggregate expression ``mean_expr`` for the mean price.

    The peak price and its hour (the earliest on a tie) are computed in the same aggregation as the totals.
    """
    window_start = F.col("window_start")
    peak = F.max(
        F.struct(
            F.col("max_lmp_total").alias("price"),
            (-F.unix_seconds(window_start)).alias("earliness"),
        )
    )
    daily = (
        filter_non_null(hourly, *HOURLY_KEY)
        .groupBy(market_date(window_start).alias("market_date"), "location_name")
        .agg(
            mean_expr.alias("avg_lmp_total_day"),
            peak.alias("peak"),
            F.count("*").alias("hours_included"),
            F.sum("row_count").alias("source_rows_included"),
        )
    )
    peak_start = F.timestamp_seconds(-F.col("peak.earliness"))
    return daily.select(
        *DAILY_KEY,
        "avg_lmp_total_day",
        F.col("peak.price").alias("peak_hourly_lmp_total"),
        peak_start.alias("peak_window_start"),
        add_seconds(peak_start, HOUR).alias("peak_window_end"),
        "hours_included",
        "source_rows_included",
    )


def compute_hourly_prices(staged: DataFrame, measure: str = "lmp_total") -> DataFrame:
    """Compute ``price``, the mean ``measure`` per location and hour, as the input series for the analyses.

    Hours without a value are excluded. A location has at most one row per hour, so the length of its
    series is bounded by the calendar (8,784 rows a year), regardless of its raw row count.
    """
    return (
        filter_valid_location_hours(staged, measure)
        .groupBy("location_name", F.col("market_timestamp_utc").alias("window_start"))
        .agg(money.mean(F.col(measure)).alias("price"))
    )


def build_daily_curves(prices: DataFrame) -> DataFrame:
    """Collect the hourly prices (at most 25) per location and market date into a time-ordered ``curve`` array."""
    sorted_hours = F.sort_array(F.collect_list(F.struct("window_start", "price")))
    grouped = prices.groupBy(
        "location_name", market_date(F.col("window_start")).alias("market_date")
    )
    return grouped.agg(sorted_hours["price"].alias("curve"))


def build_complete_daily_curves(prices: DataFrame) -> DataFrame:
    """Return the daily curves that have exactly 24 hourly prices."""
    return build_daily_curves(prices).where(F.size("curve") == 24)


def build_location_series(prices: DataFrame) -> DataFrame:
    """Collect each location's full series into the time-ordered arrays ``hours`` (since the epoch) and ``values``."""
    point = F.struct(
        epoch_hour(F.col("window_start")).alias("hour"),
        F.col("price").cast("double").alias("value"),
    )
    series = prices.groupBy("location_name").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return series.select(
        "location_name",
        F.col("points.hour").alias("hours"),
        F.col("points.value").alias("values"),
    )
