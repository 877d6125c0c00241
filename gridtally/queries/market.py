"""Queries on how prices vary across locations and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.analytics import hedging, profiles, series, spreads
from gridtally.queries import inputs


def hourly_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spread across locations for each hour."""
    return spreads.compute_hourly_spread(inputs.hourly_prices(spark, data_dir))


def hub_basis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily price basis relative to the hub."""
    return spreads.compute_daily_basis(inputs.hourly_prices(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices that are outliers relative to the rest of the market in the same hour."""
    return spreads.detect_outliers(inputs.hourly_prices(spark, data_dir))


def price_coupled_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the locations that clear at identical prices."""
    return spreads.find_coupled_groups(inputs.hourly_prices(spark, data_dir))


def best_zone_hedge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone whose prices most closely track each location's prices."""
    return hedging.find_best_hedges(inputs.read_staged_prices(spark, data_dir))


def peak_offpeak_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's monthly on-peak, off-peak and around-the-clock mean price."""
    return profiles.compute_monthly_block_prices(inputs.hourly_prices(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's hour-of-day price profile for weekdays and weekends."""
    return profiles.compute_hourly_profile(inputs.hourly_prices(spark, data_dir))


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of all hourly prices for each month."""
    return profiles.compute_duration_curve(inputs.hourly_prices(spark, data_dir))


def component_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down mean prices into energy, congestion and loss components by month and location type."""
    return profiles.compute_component_breakdown(
        inputs.read_staged_prices(spark, data_dir)
    )


def congestion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 25 most congested locations in each month."""
    return profiles.get_most_congested_locations(
        inputs.read_staged_prices(spark, data_dir)
    )


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to six hours in each price series by linear interpolation."""
    return series.interpolate_short_gaps(inputs.hourly_prices(spark, data_dir))


def extreme_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with very high or negative prices at each location."""
    return series.find_extreme_episodes(inputs.hourly_prices(spark, data_dir))


def rolling_daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily price change and seven-day rolling mean and standard deviation."""
    return series.compute_rolling_volatility(inputs.compute_daily_mart(spark, data_dir))


def smoothed_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average over each location's full price history."""
    return series.compute_ewma(inputs.hourly_prices(spark, data_dir))


def storage_arbitrage_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arbitrage profit of an optimally scheduled four-hour battery per location and day."""
    return series.compute_battery_profit(inputs.hourly_prices(spark, data_dir))
