"""Price profiles by month, time of day and component. ``prices_df`` comes from ``marts.compute_hourly_prices``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import money
from gridtally.functions.market_time import (
    clock_hour,
    is_weekend,
    market_date,
    market_month,
)
from gridtally.operators.marts import compute_hourly_prices
from gridtally.operators.ordering import compute_exact_percentiles, get_top_n_per_group
from gridtally.operators.staging import filter_non_null
from gridtally.scratch import materialize

# Inclusive range of on-peak start hours in market local time, Monday to Friday.
ON_PEAK_HOURS = (7, 22)

COMPONENT_MEANS = {
    "lmp_total": "avg_price",
    "energy_component": "avg_energy",
    "congestion_component": "avg_congestion",
    "marginal_loss_component": "avg_loss",
}


def compute_monthly_block_prices(prices_df: DataFrame) -> DataFrame:
    """Compute mean prices per location and month for the traded blocks: on-peak, off-peak and round-the-clock."""
    start = F.col("window_start")
    price = F.col("price")
    on_peak = F.col("on_peak")
    return (
        prices_df.withColumn(
            "on_peak",
            ~is_weekend(market_date(start)) & clock_hour(start).between(*ON_PEAK_HOURS),
        )
        .groupBy("location_name", market_month(start).alias("month_start"))
        .agg(
            F.count_if(on_peak).alias("on_peak_hours"),
            F.count_if(~on_peak).alias("off_peak_hours"),
            money.float_mean(F.when(on_peak, price)).alias("on_peak_avg"),
            money.float_mean(F.when(~on_peak, price)).alias("off_peak_avg"),
            money.float_mean(price).alias("all_hours_avg"),
        )
    )


def compute_hourly_profile(prices_df: DataFrame) -> DataFrame:
    """Aggregate prices by location, weekend flag and local hour, counting how often each hour was the daily peak."""
    start = F.col("window_start")
    price = F.col("price")
    price_rank_window = Window.partitionBy("location_name", "market_date").orderBy(
        price.desc(), start
    )
    return (
        prices_df.withColumn("market_date", market_date(start))
        .repartition(
            "location_name"
        )  # One shuffle serves both the window and the aggregation.
        .withColumn("is_dearest", F.row_number().over(price_rank_window) == 1)
        .groupBy(
            "location_name",
            is_weekend(F.col("market_date")).alias("is_weekend"),
            clock_hour(start).alias("clock_hour"),
        )
        .agg(
            F.count("*").alias("hours_seen"),
            money.float_mean(price).alias("avg_price"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.count_if("is_dearest").alias("days_dearest"),
        )
    )


def compute_duration_curve(prices_df: DataFrame) -> DataFrame:
    """Compute the exact percentiles 0 to 100 of each month's hourly prices across all locations."""
    monthly_df = materialize(
        prices_df.select(
            market_month(F.col("window_start")).alias("month_start"), "price"
        )
    )
    percentiles_df = compute_exact_percentiles(
        monthly_df, ["month_start"], "price", range(101)
    )
    return percentiles_df.withColumnRenamed("value_count", "price_count")


def compute_component_breakdown(staged_df: DataFrame) -> DataFrame:
    """Compute the mean price and components by month and location type, with subtotals labelled in ``grain``.

    The cube runs on totals pre-aggregated at the finest grain, so raw rows are not expanded into four grouping sets.
    """
    totals_df = (
        filter_non_null(staged_df, "market_timestamp_utc", *COMPONENT_MEANS)
        .groupBy(F.trunc("market_date", "month").alias("month_start"), "location_type")
        .agg(
            F.count("*").alias("rows"),
            *[F.try_sum(name).alias(name) for name in COMPONENT_MEANS],
        )
    )
    grain = F.lit(["month_type", "month", "type", "all"])[F.grouping_id().cast("int")]
    means = [
        (F.try_sum(name).cast("double") / F.sum("rows")).alias(alias)
        for name, alias in COMPONENT_MEANS.items()
    ]
    return (
        totals_df.cube("month_start", "location_type")
        .agg(grain.alias("grain"), F.sum("rows").alias("row_count"), *means)
        .select(
            "grain",
            "month_start",
            "location_type",
            "row_count",
            *COMPONENT_MEANS.values(),
        )
    )


def get_most_congested_locations(staged_df: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` locations per month by total absolute hourly congestion."""
    congestion = F.col("price")
    monthly_df = (
        compute_hourly_prices(staged_df, "congestion_component")
        .groupBy(
            market_month(F.col("window_start")).alias("month_start"), "location_name"
        )
        .agg(
            F.try_sum(F.abs(congestion)).alias("total_abs_congestion"),
            F.count("*").alias("hours_seen"),
            F.count_if(congestion > 0).alias("hours_positive"),
            F.count_if(congestion < 0).alias("hours_negative"),
        )
    )
    order_by = [F.desc("total_abs_congestion"), F.asc("location_name")]
    top_df = get_top_n_per_group(
        monthly_df, ["month_start"], order_by, n, "congestion_rank"
    )
    return top_df.select(
        "month_start", "congestion_rank", *monthly_df.drop("month_start").columns
    )
