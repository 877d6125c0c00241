"""Least-squares estimates of each location's loss factor and price premium."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import money
from gridtally.operators.staging import filter_non_null
from gridtally.scratch import materialize


def fit_loss_factors(staged: DataFrame, min_rows: int = 24) -> DataFrame:
    """Fit a linear regression of the loss component on the energy component for each location."""
    energy, loss = F.col("energy"), F.col("loss")
    pairs = filter_non_null(
        staged.dropna(subset="location_name"),
        "energy_component",
        "marginal_loss_component",
    ).select(
        "location_name",
        F.col("energy_component").cast("double").alias("energy"),
        F.col("marginal_loss_component").cast("double").alias("loss"),
    )
    fits = pairs.groupBy("location_name").agg(
        F.count(energy).alias("rows_used"),
        F.regr_slope(loss, energy).alias("loss_factor"),
        F.regr_intercept(loss, energy).alias("intercept"),
        F.when(F.min(loss) < F.max(loss), F.regr_r2(loss, energy)).alias("r_squared"),
        (F.min(energy) < F.max(energy)).alias("energy_varies"),
    )
    return fits.where((F.col("rows_used") >= min_rows) & F.col("energy_varies")).drop(
        "energy_varies"
    )


def fit_location_premiums(daily: DataFrame, num_passes: int = 10) -> DataFrame:
    """Decompose daily means into a level per date and a premium per location (two-way fixed effects).

    A simple mean would be biased upwards for a location that was listed only on high-price days. Starting from
    premiums of zero, each pass fits the levels given the premiums, and then the premiums given the levels.

    The rows stay partitioned by location throughout, so a pass shuffles only partial sums per date. The
    levels, one value per calendar day, are the only state carried between passes.
    """
    if num_passes < 1:
        raise ValueError(f"at least one pass is needed, not {num_passes}")
    spark = daily.sparkSession
    price = F.col("avg_lmp_total_day")
    prices = materialize(
        daily.where(price.isNotNull()).select("location_name", "market_date", price)
    )
    # Cached partitions are not coalesced, so use the file count, which already reflects the data size.
    num_partitions = len(prices.inputFiles())
    by_location = (
        prices.withColumn("y", price.cast("double"))
        .repartition(num_partitions, "location_name")
        .persist()
    )

    def fit_levels(df: DataFrame) -> DataFrame:
        levels = df.groupBy("market_date").agg(
            F.avg(F.col("y") - F.col("premium")).alias("level")
        )
        return spark.createDataFrame(levels.toArrow())

    try:
        levels = fit_levels(by_location.withColumn("premium", F.lit(0.0)))
        premium = F.avg(F.col("y") - F.col("level")).over(
            Window.partitionBy("location_name")
        )
        for _ in range(num_passes - 1):
            levels = fit_levels(
                by_location.join(levels, "market_date").withColumn("premium", premium)
            )
    finally:
        by_location.unpersist()
    return (
        prices.join(levels, "market_date")
        .groupBy("location_name")
        .agg(
            F.count("*").alias("days_used"),
            money.float_mean(price).alias("mean_price"),
            F.avg(price.cast("double") - F.col("level")).alias("premium"),
        )
    )
