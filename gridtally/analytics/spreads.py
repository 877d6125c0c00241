"""Price spreads between locations. ``prices_df`` comes from ``marts.compute_hourly_prices``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions import money
from gridtally.functions.market_time import market_date
from gridtally.operators.connected import find_linked_groups
from gridtally.operators.marts import HOURLY_KEY, build_daily_curves
from gridtally.operators.ordering import compute_exact_percentiles
from gridtally.operators.skew import salted_join
from gridtally.schemas import HUB_NAME
from gridtally.scratch import materialize


def compute_hourly_spread(prices_df: DataFrame) -> DataFrame:
    """Compute each hour's price mean, standard deviation and range, with the lowest- and highest-priced locations."""
    price = F.col("price")
    return prices_df.groupBy("window_start").agg(
        F.count("*").alias("location_count"),
        money.float_mean(price).alias("mean_price"),
        F.stddev_pop(price).alias("stddev_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        money.subtract(F.max(price), F.min(price)).alias("spread"),
        F.min(F.struct(price, "location_name"))["location_name"].alias(
            "cheapest_location"
        ),
        F.min(F.struct(-price, "location_name"))["location_name"].alias(
            "dearest_location"
        ),
    )


def compute_hourly_basis(prices_df: DataFrame, hub: str = HUB_NAME) -> DataFrame:
    """Compute each non-hub location's price minus the hub price, for hours in which both have a price.

    The raw rows are skewed towards the hub, but here it is already aggregated to one row per hour.
    """
    is_hub = F.col("location_name") == hub
    hub_df = prices_df.where(is_hub).select(
        F.col("window_start").alias("hub_hour"), F.col("price").alias("hub_price")
    )
    # The join key is never null. Plain equality would add a not-null filter that re-parses every raw timestamp.
    return (
        prices_df.where(~is_hub)
        .join(hub_df, F.col("window_start").eqNullSafe(F.col("hub_hour")))
        .select(
            *HOURLY_KEY,
            F.col("price").alias("location_price"),
            "hub_price",
            money.subtract(F.col("price"), F.col("hub_price")).alias("basis"),
        )
    )


def compute_daily_basis(prices_df: DataFrame, hub: str = HUB_NAME) -> DataFrame:
    """Aggregate the hourly basis against the hub by market date and location."""
    basis = F.col("basis")
    grouped = compute_hourly_basis(prices_df, hub).groupBy(
        market_date(F.col("window_start")).alias("market_date"), "location_name"
    )
    return grouped.agg(
        F.count("*").alias("hours_compared"),
        F.count_if(basis > 0).alias("hours_above"),
        money.float_mean(basis).alias("avg_basis"),
        F.min(basis).alias("min_basis"),
        F.max(basis).alias("max_basis"),
    )


def detect_outliers(
    prices_df: DataFrame, min_distance: int = 100, min_score: int = 10
) -> DataFrame:
    """Find prices far from the hourly median, both in absolute terms and in median absolute deviations (MAD).

    Unlike the mean and standard deviation, the median and MAD are robust to outliers.
    """

    def compute_hourly_median(
        df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        medians_df = compute_exact_percentiles(df, ["window_start"], value_col, [50])
        return materialize(
            medians_df.select("window_start", F.col(value_col).alias(output_col))
        )

    prices_df = materialize(prices_df)
    residual = money.subtract(F.col("price"), F.col("median_price"))
    mad = F.col("median_deviation")
    deviations_df = prices_df.join(
        compute_hourly_median(prices_df, "price", "median_price"), "window_start"
    )
    deviations_df = deviations_df.withColumn("distance", F.abs(residual))
    return (
        deviations_df.where(F.col("distance") > min_distance)
        .join(
            compute_hourly_median(deviations_df, "distance", "median_deviation"),
            "window_start",
        )
        .where((mad > 0) & (F.col("distance") > money.multiply(mad, F.lit(min_score))))
        .select(
            *HOURLY_KEY,
            "price",
            "median_price",
            mad,
            (residual.cast("double") / mad).alias("score"),
        )
    )


def find_coupled_groups(prices_df: DataFrame) -> DataFrame:
    """Find connected components of locations linked by days on which all 24 hourly prices were identical.

    Matching days are found by grouping on a hash of the date and price curve, which avoids pairwise comparisons.
    """
    serialized_curve = F.concat_ws(
        ",", "market_date", F.col("curve").cast("array<string>")
    )
    digest = F.when(F.size("curve") == 24, F.unhex(F.sha2(serialized_curve, 256)))
    digests_df = materialize(
        build_daily_curves(prices_df).select("location_name", digest.alias("digest"))
    )

    duplicate_digests_df = (
        digests_df.groupBy("digest").count().where(F.col("count") > 1)
    )
    edges_df = materialize(
        salted_join(digests_df, duplicate_digests_df, "digest", "left_semi")
    )
    members_df = materialize(
        edges_df.groupBy("location_name")
        .agg(F.count("*").alias("linked_days"))
        .join(
            find_linked_groups(edges_df, member="location_name", shared="digest"),
            "location_name",
            "left",
        )
        .withColumn("group_name", F.coalesce("group_name", "location_name"))
    )
    group_sizes_df = members_df.groupBy("group_name").agg(
        F.count("*").alias("group_size")
    )
    return (
        digests_df.select("location_name")
        .distinct()
        .join(
            salted_join(members_df, group_sizes_df, "group_name"),
            "location_name",
            "left",
        )
        .select(
            "location_name",
            F.coalesce("group_name", "location_name").alias("group_name"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("linked_days", F.lit(0)).alias("linked_days"),
        )
    )
