"""Clustering and PCA of daily price curves. ``prices`` is the output of ``marts.compute_hourly_prices``."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import money
from gridtally.operators.marts import build_complete_daily_curves
from gridtally.scratch import materialize
from gridtally.sources.tables import create_empty_df, create_local_df

SHAPE_SCHEMA = "cluster_id int, shape array<double>"
FACTOR_SCHEMA = "factor_no int, clock_hour int, loading double, variance_share double, hour_mean double"


@dataclass(frozen=True)
class ShapeClusters:
    """The cluster assignment of every complete location-day, and the centroid shape of each cluster."""

    members: DataFrame
    shapes: DataFrame


def cluster_shapes(
    prices: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> ShapeClusters:
    """Cluster days by shape (the 24 mean-centred prices), using the best of ``num_runs`` k-means runs."""
    # Exact differences from the first hour make equal shapes bitwise identical, regardless of price level.
    deltas = F.transform(
        "curve", lambda price: money.subtract(price, F.col("curve")[0]).cast("double")
    )
    mean_delta = F.aggregate("rises", F.lit(0.0), lambda acc, x: acc + x) / 24
    daily_shapes = materialize(
        build_complete_daily_curves(prices)
        .withColumn("rises", deltas)
        .withColumn("mean_rise", mean_delta)
        .select(
            "location_name",
            "market_date",
            (F.col("curve")[0] + F.col("mean_rise")).alias("day_mean"),
            F.transform("rises", lambda delta: delta - F.col("mean_rise")).alias(
                "shape"
            ),
        )
    ).withColumn("features", array_to_vector("shape"))
    if daily_shapes.isEmpty():
        members = daily_shapes.drop("features", "shape").withColumn(
            "cluster_id", F.lit(0)
        )
        return ShapeClusters(
            members, create_empty_df(daily_shapes.sparkSession, SHAPE_SCHEMA)
        )

    kmeans = KMeans(k=num_clusters, maxIter=40, tol=0.05, predictionCol="cluster_id")
    models = [kmeans.setSeed(seed).fit(daily_shapes) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = _seed_missing_clusters(
        daily_shapes, [c.tolist() for c in best_model.clusterCenters()], num_clusters
    )
    members = daily_shapes.withColumn(
        "cluster_id", _nearest_centroid(centroids)["cluster_id"]
    ).drop("features", "shape")
    return ShapeClusters(
        members,
        create_local_df(daily_shapes.sparkSession, enumerate(centroids), SHAPE_SCHEMA),
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the squared ``distance`` from ``shape`` to the nearest centroid and its ``cluster_id``."""

    def compute_distance(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = F.zip_with("shape", centroid, lambda x, y: (x - y) * (x - y))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), cluster_id.alias("cluster_id"))

    return F.array_min(F.transform(F.lit(centroids), compute_distance))


def _seed_missing_clusters(
    daily_shapes: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Seed each missing cluster with the shape farthest from all centroids, since k-means may miss rare shapes."""
    while True:
        by_cluster = daily_shapes.select(
            "shape", _nearest_centroid(centroids).alias("nearest")
        ).groupBy("nearest.cluster_id")
        farthest = dict(
            by_cluster.agg(F.max(F.struct("nearest.distance", "shape"))).collect()
        )
        centroids, (distance, shape) = [centroids[i] for i in sorted(farthest)], max(
            farthest.values()
        )
        if len(centroids) == num_clusters or distance == 0:
            return centroids
        centroids.append(shape)


def compute_curve_factors(prices: DataFrame, num_factors: int = 3) -> DataFrame:
    """Return the leading principal components of all complete daily curves, one row per factor and clock hour.

    The executors reduce the curves to a 24 x 24 covariance matrix. Each component is signed so that its
    largest-magnitude loading is positive. The result is empty unless there are more curves than factors.
    """
    vector = array_to_vector(F.col("curve").cast("array<double>"))
    curves = materialize(
        build_complete_daily_curves(prices).select(vector.alias("curve"))
    )
    if curves.count() <= num_factors:
        return create_empty_df(prices.sparkSession, FACTOR_SCHEMA)
    means = curves.agg(Summarizer.mean(F.col("curve"))).first()[0]
    model = PCA(k=num_factors, inputCol="curve", outputCol="scores").fit(curves)

    rows = []
    for factor_no, (component, share) in enumerate(
        zip(model.pc.toArray().T, model.explainedVariance), start=1
    ):
        loadings = component * np.sign(component[np.abs(component).round(12).argmax()])
        rows += [
            (factor_no, hour, loading, share, means[hour])
            for hour, loading in enumerate(loadings)
        ]
    return create_local_df(prices.sparkSession, rows, FACTOR_SCHEMA)
