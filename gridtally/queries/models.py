"""Queries that fit a model to the prices."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.models import bottlenecks, curves, forecasts, regressions
from gridtally.queries import inputs


def _create_model_folder(spark: SparkSession, name: str) -> str:
    """Return a new model path under the session's warehouse directory, which persists after the application exits."""
    folder = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/models/{name}/{time.time_ns()}"
    )
    logging.getLogger(__name__).info("the model goes to %s", folder)
    return folder


def loss_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each location's loss component on the energy component."""
    return regressions.fit_loss_factors(inputs.read_staged_prices(spark, data_dir))


def location_premium_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's persistent premium, controlling for the daily market price level."""
    return regressions.fit_location_premiums(inputs.compute_daily_mart(spark, data_dir))


def next_day_price_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a next-day hourly price model, and return its predictions for the last week."""
    forecast = forecasts.forecast_prices(inputs.hourly_prices(spark, data_dir))
    forecast.save(model_path or _create_model_folder(spark, "price-forecast"))
    return forecast.predictions


def next_day_spike_risk(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save a next-day price spike probability model, and return its predictions for the last week."""
    forecast = forecasts.forecast_spikes(inputs.compute_daily_mart(spark, data_dir))
    forecast.save(model_path or _create_model_folder(spark, "spike-forecast"))
    return forecast.predictions


def daily_shape_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster location-days into four typical price shapes, save the shapes, and return the cluster assignments."""
    clusters = curves.cluster_shapes(inputs.hourly_prices(spark, data_dir))
    clusters.shapes.write.parquet(
        f"{model_path or _create_model_folder(spark, 'shape-clusters')}/shapes"
    )
    return clusters.members


def daily_curve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three factors that explain the most variance in daily price curves."""
    return curves.compute_curve_factors(inputs.hourly_prices(spark, data_dir))


def congestion_pattern_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer grid bottlenecks and return their binding hours, location responses and goodness of fit per location."""
    result = bottlenecks.infer_bottlenecks(inputs.read_staged_prices(spark, data_dir))
    combined_df = result.binding_hours.select(
        F.lit("binding_hour").alias("row_kind"), "*"
    )
    for row_kind, df in (
        ("location_response", result.responses),
        ("location_fit", result.locations),
    ):
        combined_df = combined_df.unionByName(
            df.withColumn("row_kind", F.lit(row_kind)), allowMissingColumns=True
        )
    return combined_df
