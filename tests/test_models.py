"""Test the models for holdout accuracy, recovery of synthetic structure and absence of look-ahead bias."""

import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from gridtally.models import bottlenecks, curves, forecasts, regressions
from gridtally.operators.marts import (
    build_daily_mart,
    build_complete_daily_curves,
    build_hourly_mart,
)
from gridtally.queries import inputs, models
from gridtally.schemas import PRICE_TYPE
from gridtally.scratch import materialize
from gridtally.sources.tables import create_local_df
from tests.builders import (
    column,
    make_hourly_prices_df,
    make_landed_row,
    make_landed_series,
    rows,
    make_staged_df,
    utc,
)


def read_saved_metrics(output_dir) -> dict:
    lines = [
        line
        for file in (output_dir / "quality").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    return {metric["measure"]: metric["value"] for metric in map(json.loads, lines)}


def test_price_forecast_beats_previous_day_baseline_on_test_week(
    spark, data_dir, tmp_path
):
    forecast_df = models.next_day_price_forecast(spark, data_dir, str(tmp_path))
    actual, previous, predicted = np.array(
        rows(forecast_df, "actual_price", "previous_price", "predicted_price"), float
    ).T
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((estimate - actual) ** 2)) for estimate in (predicted, previous)
    )
    assert model_rmse < baseline_rmse
    assert read_saved_metrics(tmp_path) == pytest.approx(
        {"model_rmse": model_rmse, "baseline_rmse": baseline_rmse}
    )
    assert LinearRegressionModel.load(f"{tmp_path}/model").numFeatures == 3


def test_feature_selection_drops_feature_that_does_not_generalize_across_dates(spark):
    rng = np.random.default_rng(2)
    examples = [
        (
            day,
            [stable_feature, unstable_feature],
            stable_feature + unstable_feature * (8 if day == 0 else -1),
        )
        for day in range(6)
        for stable_feature, unstable_feature in rng.normal(size=(500, 2)).tolist()
    ]
    train_df = create_local_df(
        spark, examples, "market_date int, inputs array<double>, label double"
    )
    assert forecasts.select_features(train_df, 2) == [0]
    assert forecasts.select_features(train_df.where("market_date > 0"), 2) == [0, 1]
    assert forecasts.select_features(train_df.where("market_date = 0"), 2) == [0, 1]


def test_price_forecast_has_no_same_day_leakage_on_25_hour_day(spark):
    history = np.random.default_rng(1).normal(50, 10, 20 * 24).tolist()

    def predict_prices(last_day_prices):
        prices_df = make_hourly_prices_df(
            spark, {"A": history + last_day_prices}, start="2025-10-13 04:00"
        )
        return rows(
            forecasts.forecast_prices(prices_df).predictions,
            "window_start",
            "predicted_price",
        )

    baseline = predict_prices([50] * 25)
    perturbed = predict_prices([9000] * 25)
    assert len(baseline) == 6 * 24 + 25
    assert dict(perturbed) == pytest.approx(dict(baseline))


def test_spike_model_meets_auc_threshold_on_test_week(spark, data_dir, tmp_path):
    predictions = rows(
        models.next_day_spike_risk(spark, data_dir, str(tmp_path)),
        "had_spike",
        "spike_probability",
    )
    positive_scores, negative_scores = (
        np.array(
            [
                probability
                for had_spike, probability in predictions
                if had_spike == label
            ]
        )
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.8 and all(0 <= probability <= 1 for _, probability in predictions)
    assert read_saved_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )
    assert LogisticRegressionModel.load(f"{tmp_path}/model").numClasses == 2


def test_spike_risk_requires_previous_day_and_has_no_same_day_leakage(spark):
    def predict_spike_risk(last_peak):
        peaks = {day: 60 + 70 * (day % 3 == 0) for day in range(1, 20) if day != 16} | {
            18: "?",
            20: last_peak,
        }
        input_rows = [
            make_landed_row("A", peak, date=f"1/{day}/2026")
            for day, peak in peaks.items()
        ]
        daily_df = build_daily_mart(
            build_hourly_mart(make_staged_df(spark, input_rows))
        )
        return dict(
            rows(
                forecasts.forecast_spikes(daily_df).predictions,
                F.day("market_date"),
                "spike_probability",
            )
        )

    baseline = predict_spike_risk(10)
    assert list(baseline) == [14, 15, 20]
    assert predict_spike_risk(5000) == pytest.approx(baseline)


def test_forecasts_handle_empty_training_set(spark):
    predicted = column(
        forecasts.forecast_prices(
            make_hourly_prices_df(spark, {"A": [7] * 25})
        ).predictions,
        "predicted_price",
    )
    assert predicted == [pytest.approx(7, abs=1)]
    daily_df = build_daily_mart(
        build_hourly_mart(make_staged_df(spark, make_landed_series("A", [7] * 25)))
    )
    assert (
        0
        < column(forecasts.forecast_spikes(daily_df).predictions, "spike_probability")[
            0
        ]
        < 0.5
    )


def test_clustering_recovers_synthetic_shapes_at_any_price_level(spark):
    curve_params = {
        f"{peak_hour} at {level}": (peak_hour, level)
        for peak_hour in (3, 9, 15, 21)
        for level in (-20.1, 0, 33.3, 900)
    }
    daily_curves = {
        name: [level + 50 * (hour == peak_hour) for hour in range(24)]
        for name, (peak_hour, level) in curve_params.items()
    }
    result = curves.cluster_shapes(
        make_hourly_prices_df(spark, daily_curves | {"incomplete": [1] * 23})
    )
    members = rows(result.members, "location_name", "day_mean", "cluster_id")
    assert {name: mean for name, mean, _ in members} == pytest.approx(
        {name: np.mean(curve) for name, curve in daily_curves.items()}
    )
    assert sorted(
        cluster
        for _, cluster in {
            (curve_params[name][0], cluster) for name, _, cluster in members
        }
    ) == [0, 1, 2, 3]
    assert sorted(np.argmax(shape) for shape in column(result.shapes, "shape")) == [
        3,
        9,
        15,
        21,
    ]
    assert curves.cluster_shapes(
        make_hourly_prices_df(spark, {"incomplete": [1]})
    ).members.isEmpty()


def test_rare_shapes_are_assigned_to_otherwise_empty_clusters(spark):
    rare_curves = {
        str(amplitude): [amplitude * (hour == 7) for hour in range(24)]
        for amplitude in (5000, 50, 0.5)
    }
    result = curves.cluster_shapes(
        make_hourly_prices_df(
            spark, rare_curves | {f"flat {n}": [3] * 24 for n in range(200)}
        )
    )
    assert sorted(
        count for _, count in rows(result.members.groupBy("cluster_id").count())
    ) == [1, 1, 1, 200]
    assert column(result.shapes, "cluster_id") == [0, 1, 2, 3]


def test_clusters_are_compact_on_real_data(spark, data_dir, tmp_path):
    members_df = models.daily_shape_clusters(spark, data_dir, str(tmp_path))
    clustered_curves_df = build_complete_daily_curves(
        inputs.hourly_prices(spark, data_dir)
    ).join(members_df, ["location_name", "market_date"], "full")
    labels, prices = map(
        np.array,
        zip(
            *rows(
                clustered_curves_df, "cluster_id", F.col("curve").cast("array<double>")
            )
        ),
    )
    shapes = prices - prices.mean(axis=1, keepdims=True)
    centroids = np.array(
        [shapes[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((shapes - centroids[labels]) ** 2).sum() <= 0.65 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()
    assert spark.read.parquet(f"{tmp_path}/shapes").count() == 4


def test_curve_factors_match_numpy_svd(spark):
    rng = np.random.default_rng(2)
    daily_curves = (
        rng.normal(size=(40, 5)) * [30, 10, 5, 2, 1] @ rng.normal(size=(5, 24)) + 50
    ).round(2)
    prices_df = make_hourly_prices_df(
        spark,
        {
            "A": daily_curves[:25].ravel(),
            "": daily_curves[25:].ravel(),
            "incomplete": [1e6] * 23,
        },
    )
    factors = np.array(rows(curves.compute_curve_factors(prices_df))).reshape(3, 24, 5)

    _, singular_values, components = np.linalg.svd(
        daily_curves - daily_curves.mean(axis=0)
    )
    for factor, component, singular_value in zip(factors, components, singular_values):
        np.testing.assert_allclose(
            factor[:, 2], component * np.sign(max(component, key=abs)), atol=1e-9
        )
        np.testing.assert_allclose(
            factor[:, 3], singular_value**2 / (singular_values**2).sum()
        )
        np.testing.assert_allclose(factor[:, 4], daily_curves.mean(axis=0))
    assert curves.compute_curve_factors(
        make_hourly_prices_df(spark, {"A": daily_curves[:3].ravel()})
    ).isEmpty()


def make_congestion_df(spark, congestion):
    """Build a typed DataFrame from a location-by-hour congestion matrix, omitting NaN entries."""
    locations, hours = np.nonzero(np.isfinite(congestion))
    entries_df = spark.createDataFrame(
        pa.table(
            {"place": locations, "hour": hours, "value": congestion[locations, hours]}
        )
    )
    return materialize(entries_df).select(
        F.col("place").cast("string").alias("location_name"),
        F.timestamp_seconds(
            utc("2026-01-01 05:00").timestamp() + 3600 * F.col("hour")
        ).alias("market_timestamp_utc"),
        F.col("value").cast(PRICE_TYPE).alias("congestion_component"),
    )


def test_recovers_synthetic_bottlenecks_despite_missing_values_and_outlier(spark):
    rng = np.random.default_rng(3)
    shadow_prices = rng.uniform(10, 60, (480, 3)) * (rng.random((480, 3)) < 0.15)
    shift_factors = rng.uniform(0.3, 1, (30, 3)) * rng.choice([-1, 0, 0, 1], (30, 3))
    shadow_prices[100], shift_factors[1] = (50_000, 0, 0), (0.5, -0.6, 0.7)
    congestion = (shift_factors @ shadow_prices.T).round(2)
    congestion[rng.random(congestion.shape) < 0.02] = np.nan
    congestion[0, :240] = congestion[1] = np.nan
    congestion[1, :24] = shadow_prices[:24] @ shift_factors[1]
    result = bottlenecks.infer_bottlenecks(make_congestion_df(spark, congestion))

    inferred_prices = np.zeros((480, 3))
    inferred_factors = np.zeros((30, 3))
    for bottleneck_no, start, price in rows(
        result.binding_hours.where("bottleneck_no <= 3")
    ):
        inferred_prices[
            int((start - utc("2026-01-01 05:00")).total_seconds() // 3600),
            bottleneck_no - 1,
        ] = price
    for bottleneck_no, name, factor, explained_share in rows(
        result.responses.where("bottleneck_no <= 3")
    ):
        inferred_factors[int(name), bottleneck_no - 1] = factor
        assert explained_share > 0.97
    correlations = np.corrcoef(
        np.delete(shadow_prices, 100, 0).T, np.delete(inferred_prices, 100, 0).T
    )[:3, 3:]
    assert (
        sorted(correlations.argmax(axis=1)) == [0, 1, 2]
        and correlations.max(axis=1).min() > 0.98
    )
    np.testing.assert_allclose(
        inferred_factors[:, correlations.argmax(axis=1)],
        shift_factors / np.abs(shift_factors).max(axis=0),
        atol=0.1,
    )
    assert set(column(result.responses, "bottleneck_no")) == {1, 2, 3}
    assert (
        inferred_prices[:, correlations.argmax(axis=1)][shadow_prices > 0] > 0
    ).all() and inferred_prices[100].max() > 40_000
    hours_used = dict(rows(result.locations, "location_name", "hours_used"))
    assert len(hours_used) == 30 and hours_used["1"] == 24


def test_bottleneck_count_is_not_capped(spark):
    rng = np.random.default_rng(4)
    shadow_prices = rng.uniform(10, 60, (720, 150)) * (rng.random((720, 150)) < 0.04)
    shift_factors = np.repeat(np.eye(150), 3, axis=0) * rng.uniform(0.4, 1, (450, 1))
    result = bottlenecks.infer_bottlenecks(
        make_congestion_df(spark, (shift_factors @ shadow_prices.T).round(2))
    )
    dominant_df = result.responses.groupBy("location_name").agg(
        F.max_by("bottleneck_no", F.abs("shift_factor"))
    )
    true_inferred_pairs = {
        (int(name) // 3, bottleneck_no) for name, bottleneck_no in rows(dominant_df)
    }
    assert (
        dominant_df.count() == 450
        and len(true_inferred_pairs)
        == len({bottleneck_no for _, bottleneck_no in true_inferred_pairs})
        == 150
    )
    assert min(column(result.locations, "explained_share")) > 0.95


def test_uncongested_grid_has_no_bottlenecks(spark):
    result = bottlenecks.infer_bottlenecks(
        make_staged_df(spark, make_landed_series("A", [0] * 60, "congestion_component"))
    )
    assert result.binding_hours.isEmpty() and result.responses.isEmpty()


def test_bottlenecks_explain_most_real_congestion(spark, data_dir):
    responses_df = models.congestion_pattern_discovery(spark, data_dir).where(
        "row_kind = 'location_response'"
    )
    assert (
        np.median(
            list(dict(rows(responses_df, "location_name", "explained_share")).values())
        )
        > 0.9
    )


def test_location_premiums_control_for_uneven_date_coverage(spark):
    base_prices = {day: 10 * day for day in range(1, 7)}
    location_specs = {
        "always": (0, range(1, 7)),
        "early": (5, range(1, 5)),
        "late": (-5, range(3, 7)),
    }
    input_rows = [
        make_landed_row(name, base_prices[day] + premium, date=f"1/{day}/2026")
        for name, (premium, days) in location_specs.items()
        for day in days
    ]
    premiums_df = regressions.fit_location_premiums(
        build_daily_mart(build_hourly_mart(make_staged_df(spark, input_rows)))
    )
    premiums = dict(rows(premiums_df, "location_name", "premium"))
    assert [
        premiums[name] - premiums["always"] for name in ("early", "late")
    ] == pytest.approx([5, -5], abs=1e-3)


def test_loss_factors_require_enough_rows_and_varying_energy(spark):
    point_fns = {
        "line": lambda x: (x, 2 + x / 4),
        "constant loss": lambda x: (x, 0.1),
        "constant energy": lambda x: (0.1, x),
    }
    points = [
        (name, *point_fn(x)) for name, point_fn in point_fns.items() for x in range(24)
    ] + [("few", x, x) for x in range(23)]
    input_rows = [
        make_landed_row(name, "", energy_component=x, marginal_loss_component=y)
        for name, x, y in [*points, ("few", 1, "")]
    ]
    actual = rows(regressions.fit_loss_factors(make_staged_df(spark, input_rows)))
    assert actual == [
        pytest.approx(("constant loss", 24, 0, 0.1, None)),
        pytest.approx(("line", 24, 0.25, 2, 1)),
    ]
