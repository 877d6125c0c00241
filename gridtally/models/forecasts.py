"""Next-day forecasts, trained on all but the last week and evaluated on that week.

Feature windows end on the market date before the target date.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.market_time import (
    DAY,
    add_seconds,
    epoch_hour,
    is_weekend,
    market_date,
)
from gridtally.operators.marts import HOURLY_KEY
from gridtally.schemas import SPIKE_PRICE
from gridtally.scratch import materialize
from gridtally.sources.tables import create_local_df

TEST_DAYS = 7
HISTORY_DAYS = 14

# With this many training days, the price correction is shrunk to about half of its least-squares size.
SHRINKAGE_PRIOR_DAYS = 7
PRICE_FEATURES = ("level_gap", "shape_gap", "weekend_step")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """A fitted model with its predictions and evaluation metrics for the test week."""

    model: Model
    predictions: DataFrame
    quality: Mapping[str, float | None]

    def save(self, path: str) -> None:
        """Save the model to ``<path>/model`` and its test metrics to ``<path>/quality``, and log the metrics."""
        self.model.write().save(f"{path}/model")
        metrics = create_local_df(
            self.predictions.sparkSession,
            self.quality.items(),
            "measure string, value double",
        )
        metrics.write.json(f"{path}/quality")
        log.info("saved the model in %s; test quality: %s", path, dict(self.quality))


def _split_train_test(
    examples: DataFrame, is_valid: Column, priors: Sequence[tuple[list[float], float]]
) -> list[DataFrame]:
    """Split the valid examples into training and test sets, converting ``inputs`` to a feature vector.

    ``priors`` are a few synthetic examples. They are added only if the training set cannot fit a model,
    because it is empty or has only one distinct label.
    """
    examples = materialize(examples)
    latest_date = examples.agg(F.max("market_date")).first()[0]
    is_test = F.col("market_date") > F.date_sub(
        F.lit(latest_date).cast("date"), TEST_DAYS
    )
    training, test = examples.where(is_valid & ~is_test), examples.where(
        is_valid & is_test
    )
    if not training.agg(F.min("label") < F.max("label")).first()[0]:
        log.warning(
            "the history has too few outcomes to learn from; assumed examples stand in"
        )
        synthetic = create_local_df(
            examples.sparkSession, priors, "inputs array<double>, label double"
        )
        training = training.unionByName(synthetic, allowMissingColumns=True)
    return [
        df.withColumn("features", array_to_vector("inputs")) for df in (training, test)
    ]


def _build_price_examples(prices: DataFrame) -> DataFrame:
    """Build one example per price, with the 24-hour lagged price as ``anchor`` and the change from it as ``label``."""
    start = F.col("window_start")
    day = F.col("market_date")
    price = F.col("price").cast("double")
    same_hour = Window.partitionBy(
        "location_name", F.pmod("hour_no", F.lit(24))
    ).orderBy("hour_no")
    history = (
        prices.repartition("location_name")  # Both windows reuse this shuffle.
        .withColumns({"market_date": market_date(start), "hour_no": epoch_hour(start)})
        .withColumns(
            {
                "previous_price": F.max("price").over(same_hour.rangeBetween(-24, -24)),
                "usual_price": F.avg(price).over(
                    same_hour.rangeBetween(-24 * (HISTORY_DAYS + 1), -48)
                ),
            }
        )
    )
    # Avoid leakage: on the 25-hour DST day, the last hour's 24-hour lag falls on the same market date.
    lagged_price = F.when(
        market_date(add_seconds(start, -DAY)) < day,
        F.col("previous_price").cast("double"),
    )
    anchor = F.col("anchor")
    rolling_avg = F.coalesce("usual_price", "anchor")
    day_gap = F.col("day_gap")
    weekend_step = is_weekend(day).cast("int") - is_weekend(day - 1).cast("int")
    return (
        history.withColumn(
            "anchor", F.coalesce(lagged_price, "usual_price", F.lit(0.0))
        )
        .withColumn(
            "day_gap",
            F.avg(rolling_avg - anchor).over(Window.partitionBy("location_name", day)),
        )
        .withColumn(
            "inputs",
            F.array(
                day_gap, rolling_avg - anchor - day_gap, rolling_avg * weekend_step
            ),
        )
        .withColumn("label", price - anchor)
        .select(*HOURLY_KEY, day, "price", "previous_price", anchor, "inputs", "label")
    )


def select_features(training: DataFrame, num_features: int) -> list[int]:
    """Return the ``inputs`` indices whose ridge fit has the lowest leave-one-date-out cross-validation error.

    A single aggregation computes the sums of products, so only one row per ``market_date`` is collected. Ties go
    to the larger subset, and with fewer than two dates all ``num_features`` features are kept.
    """
    columns = [*(F.col("inputs")[i] for i in range(num_features)), F.col("label")]
    products = F.array(*(F.sum(left * right) for left in columns for right in columns))
    by_date = training.groupBy("market_date").agg(products).collect()
    if len(by_date) < 2:
        return list(range(num_features))
    grams = np.array([sums for _, sums in by_date]).reshape(
        -1, num_features + 1, num_features + 1
    )
    train_grams = (grams.sum(axis=0) - grams) * (
        1 + np.eye(num_features + 1) * SHRINKAGE_PRIOR_DAYS / (len(grams) - 1)
    )

    def compute_cv_error(indices: list[int]) -> float:
        weights = np.zeros((len(grams), num_features + 1, 1))
        weights[:, indices] = (
            np.linalg.pinv(train_grams[:, indices][:, :, indices])
            @ train_grams[:, indices, num_features:]
        )
        weights[:, num_features] = -1
        return (weights.transpose(0, 2, 1) @ grams @ weights).sum()

    subsets = (
        list(indices)
        for k in range(num_features, 0, -1)
        for indices in combinations(range(num_features), k)
    )
    return min(subsets, key=compute_cv_error)


def forecast_prices(prices: DataFrame) -> Forecast:
    """Predict hourly prices as the price 24 hours earlier plus a learned correction.

    The correction can revert the previous day's level and shape towards the location's rolling average, and
    adjust for transitions into and out of a weekend. These ``PRICE_FEATURES`` are selected on the training dates
    only; unselected features get zero weight. ``prices`` is the output of ``marts.compute_hourly_prices``.
    """
    priors = [([1.0, 0.0, 0.0], 0.2), ([0.0, 1.0, 0.0], 0.6), ([0.0, 0.0, 1.0], -0.1)]
    training, test = _split_train_test(
        _build_price_examples(prices), F.col("previous_price").isNotNull(), priors
    )
    selected = select_features(training, len(PRICE_FEATURES))
    log.info(
        "the price correction uses %s", ", ".join(PRICE_FEATURES[i] for i in selected)
    )
    masked_inputs = F.transform(
        "inputs", lambda value, i: F.when(i.isin(selected), value).otherwise(0.0)
    )
    training = training.withColumn("features", array_to_vector(masked_inputs))

    # Prices within a day are correlated, so sample size is counted in days: fewer days mean a higher ridge penalty.
    num_days, label_stddev = training.agg(
        F.count_distinct("market_date"), F.stddev_pop("label")
    ).first()
    penalty = label_stddev * SHRINKAGE_PRIOR_DAYS / max(num_days, 1)
    model = LinearRegression(solver="normal", fitIntercept=False, regParam=penalty).fit(
        training
    )
    predicted = (F.col("anchor") + F.col("prediction")).alias("predicted_price")
    actual = F.col("price").alias("actual_price")
    predictions = model.transform(test).select(
        *HOURLY_KEY, actual, "previous_price", predicted
    )

    rmse_exprs = [
        F.sqrt(
            F.avg((F.col(prediction_col).cast("double") - F.col("actual_price")) ** 2)
        ).alias(name)
        for name, prediction_col in (
            ("model_rmse", "predicted_price"),
            ("baseline_rmse", "previous_price"),
        )
    ]
    return Forecast(model, predictions, predictions.agg(*rmse_exprs).first().asDict())


def forecast_spikes(daily: DataFrame, spike_price: int = SPIKE_PRICE) -> Forecast:
    """Predict the probability that a location's peak reaches ``spike_price``, based on its recent peaks."""
    peak = F.col("peak_hourly_lmp_total")
    scaled_peak = F.col("height")
    label = F.col("label")
    daily_peaks = daily.where(peak.isNotNull()).select(
        "location_name",
        "market_date",
        F.unix_date("market_date").alias("day_no"),
        F.asinh(peak.cast("double") / spike_price).alias(
            "height"
        ),  # Compress outliers of either sign.
        (peak >= spike_price).cast("double").alias("label"),
    )
    window = Window.partitionBy("location_name").orderBy("day_no")
    previous_day = window.rangeBetween(-1, -1)
    lookback = window.rangeBetween(-HISTORY_DAYS, -1)
    rolling_stats = [
        agg.over(lookback)
        for agg in (F.avg(scaled_peak), F.max(scaled_peak), F.avg(label))
    ]
    inputs = F.array(F.max(scaled_peak).over(previous_day), *rolling_stats)
    priors = [([0.5, 0.5, 0.6, 0.0], 0.0), ([1.0, 1.0, 1.2, 1.0], 1.0)]
    training, test = _split_train_test(
        daily_peaks.withColumn("inputs", inputs), F.col("inputs")[0].isNotNull(), priors
    )

    model = LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4).fit(training)
    scored = model.transform(test)
    num_rows, num_spikes = scored.agg(F.count("*"), F.count_if(label == 1)).first()
    auc = (
        BinaryClassificationEvaluator().evaluate(scored)
        if 0 < num_spikes < num_rows
        else None
    )
    predictions = scored.select(
        "location_name",
        "market_date",
        (label == 1).alias("had_spike"),
        vector_to_array("probability")[1].alias("spike_probability"),
    )
    return Forecast(
        model,
        predictions,
        {"area_under_roc": auc, "test_rows": num_rows, "test_spikes": num_spikes},
    )
