"""Queries for the price dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import dashboard
from gridtally.operators.staging import filter_valid_location_hours
from gridtally.queries import inputs
from gridtally.sources.datasets import read_table


def market_dates_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available market dates, ranked latest first."""
    # Valid staged rows have the same dates as the daily mart, so the aggregation by location can be skipped.
    return dashboard.get_available_dates(
        filter_valid_location_hours(inputs.read_staged_prices(spark, data_dir))
    )


def daily_summary_slice(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Read one market date (default: latest) from the stored daily mart, ranked by peak price."""
    return dashboard.rank_by_peak(
        inputs.build_warehouse_marts(spark, data_dir).daily_slice(day)
    )


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the location count, mean price and highest peak for each market date."""
    return dashboard.compute_daily_kpis(inputs.compute_daily_mart(spark, data_dir))


def top_locations_by_average(
    spark: SparkSession, data_dir: str, n: int = dashboard.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` locations by daily mean price for each market date."""
    return dashboard.get_top_by_average(
        inputs.compute_daily_mart(spark, data_dir), n
    ).select(
        "market_date",
        "average_rank",
        "location_name",
        "avg_lmp_total_day",
        "source_rows_included",
        "hours_included",
    )


def top_locations_by_peak(
    spark: SparkSession, data_dir: str, n: int = dashboard.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` locations by peak price for each market date, with the peak hour."""
    return dashboard.top_by_peak(inputs.compute_daily_mart(spark, data_dir), n).select(
        "market_date",
        "peak_rank",
        "location_name",
        "peak_hourly_lmp_total",
        "peak_window_start",
        "peak_window_end",
        "hours_included",
    )


def location_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations for each market date by name and flag the default selection."""
    return dashboard.list_locations(inputs.compute_daily_mart(spark, data_dir))


def default_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's default series: hourly prices for the latest date's highest-peak location."""
    return inputs.build_warehouse_marts(spark, data_dir).hourly_series()


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and top locations for each dashboard request, using the stored marts."""
    return inputs.build_warehouse_marts(spark, data_dir).answer_pages(
        read_table(spark, data_dir, "dashboard_requests")
    )


def hourly_series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly price series for each dashboard request, using the stored marts."""
    return inputs.build_warehouse_marts(spark, data_dir).answer_series(
        read_table(spark, data_dir, "dashboard_requests")
    )
