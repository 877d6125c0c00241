"""Test market analytics on small series against worked examples and brute-force results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.analytics import hedging, profiles, series, spreads
from tests.builders import (
    make_hourly_prices_df,
    make_landed_series,
    rows,
    make_staged_df,
    utc,
)


def test_interpolates_only_gaps_up_to_six_hours(spark):
    prices_df = make_hourly_prices_df(
        spark, {"A": [None, 0, *[None] * 6, 7, *[None] * 7, 1, None]}
    )
    filled = [
        row[1:]
        for row in rows(
            series.interpolate_short_gaps(prices_df),
            "window_start",
            "price",
            "is_filled",
        )
    ]
    assert filled == [
        (0, False),
        *[(price, True) for price in range(1, 7)],
        (7, False),
        (1, False),
    ]


def test_episodes_span_dst_change_but_split_on_missing_hour(spark):
    prices_df = make_hourly_prices_df(
        spark,
        {"A": [100, 300, 200, None, 100, -1, -5, 0, 99.99]},
        start="2025-11-02 05:00",
    )
    actual = rows(
        series.find_extreme_episodes(prices_df).drop("location_name", "episode_end")
    )
    assert actual == [
        (utc("2025-11-02 05:00"), "spike", 3, 200.0, 300),
        (utc("2025-11-02 09:00"), "spike", 1, 100.0, 100),
        (utc("2025-11-02 10:00"), "negative", 2, -3.0, -5),
    ]


@pytest.mark.parametrize("weight", [0.1, 0.9])
def test_ewma_matches_recurrence_on_multi_year_series_with_gaps(spark, weight):
    rng = random.Random(1)
    prices = [
        None if rng.random() < 0.1 else round(rng.gauss(40, 300), 2)
        for _ in range(20_000)
    ]
    non_null_prices = [price for price in prices if price is not None]
    expected = itertools.accumulate(
        non_null_prices, lambda ewma, price: weight * price + (1 - weight) * ewma
    )
    actual = rows(
        series.compute_ewma(make_hourly_prices_df(spark, {"A": prices}), weight),
        "step_no",
        "smoothed",
    )
    np.testing.assert_allclose(
        actual, list(enumerate(expected, start=1)), rtol=1e-10, atol=1e-9
    )


@pytest.mark.parametrize("capacity", [1, 4])
def test_battery_profit_matches_brute_force_optimum(spark, capacity):
    rng = random.Random(2)
    prices_by_location = {
        f"N{i}": [rng.randrange(-50, 100) for _ in range(9)] for i in range(6)
    }
    prices_by_location |= {
        "one hour": [-10],
        "falling": [9, 5, 1],
        "negative": [-10, -10, -10],
        "long": [1] * 5 + [50] * 5,
    }

    def compute_max_profit(prices):
        profits = []
        for schedule in itertools.product((-1, 0, 1), repeat=len(prices)):
            if sum(schedule) == 0 and all(
                0 <= charge <= capacity for charge in itertools.accumulate(schedule)
            ):
                profits.append(
                    sum(
                        {1: -price, 0: 0, -1: 0.85 * price}[action]
                        for action, price in zip(schedule, prices)
                    )
                )
        return max(profits)

    actual = rows(
        series.compute_battery_profit(
            make_hourly_prices_df(spark, prices_by_location), capacity
        ),
        "location_name",
        "best_profit",
    )
    assert dict(actual) == pytest.approx(
        {
            name: compute_max_profit(prices)
            for name, prices in prices_by_location.items()
        }
    )


def test_week_has_eighty_on_peak_hours(spark):
    prices_df = make_hourly_prices_df(spark, {"A": [hour % 24 for hour in range(168)]})
    assert rows(
        profiles.compute_monthly_block_prices(prices_df),
        "on_peak_hours",
        "off_peak_hours",
        "on_peak_avg",
    ) == [(80, 88, 14.5)]


def test_outliers_use_lower_median_and_skip_hours_with_zero_mad(spark):
    prices_by_location = {
        "A": [10, 5, 0],
        "B": [12, 5, 20],
        "C": [14, 5, 40],
        "D": [500, 900, 200],
    }
    outliers_df = spreads.detect_outliers(
        make_hourly_prices_df(spark, prices_by_location)
    )
    assert rows(outliers_df.drop("window_start")) == [("D", 500, 12, 2, 244.0)]


def test_coupling_is_transitive_across_days_and_requires_all_24_hours(spark):
    low_curve, mid_curve, high_curve = (
        [level + hour for hour in range(24)] for level in (0, 100, 200)
    )
    incomplete_curve = [None, *low_curve[1:]]
    prices_df = make_hourly_prices_df(
        spark,
        {
            "C": low_curve + mid_curve,
            "B": low_curve + high_curve,
            "A": mid_curve + high_curve,
            "D": high_curve,
            "E": incomplete_curve,
            "F": incomplete_curve,
        },
    )
    singletons = [(name, name, 1, 0) for name in "DEF"]
    assert rows(spreads.find_coupled_groups(prices_df)) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        *singletons,
    ]


@pytest.mark.parametrize("series_per_tile", [2, 100])
def test_best_hedges_match_brute_force_pairwise_comparison(spark, series_per_tile):
    rng = np.random.default_rng(3)
    zones = {f"Z{i}": rng.normal(50, 10, 100).round(2) for i in range(4)}
    zones |= {
        "Z0 twin": zones["Z0"] * 2,
        "flat": np.r_[np.full(70, 33.3), rng.normal(50, 10, 30).round(2)],
    }
    nodes = {
        f"N{i}": (zones[f"Z{i % 4}"] * 0.7 + rng.normal(0, 3, 100)).round(2)
        for i in range(7)
    }
    nodes |= {
        "constant": np.full(100, 0.1),
        "47 hours": zones["Z1"][:47],
        "48 hours": -zones["Z1"][:48],
    }
    nodes["N1"][::3], zones["Z2"][:45] = np.nan, np.nan

    expected = {}
    for name, node_prices in nodes.items():
        candidates = []
        for zone, zone_prices in zones.items():
            overlap_mask = ~np.isnan(node_prices + zone_prices[: len(node_prices)])
            x = node_prices[overlap_mask]
            y = zone_prices[: len(node_prices)][overlap_mask]
            if len(x) >= 48 and np.ptp(x) and np.ptp(y):
                candidates.append(
                    (zone, len(x), np.corrcoef(x, y)[0, 1], np.polyfit(y, x, 1)[0])
                )
        if candidates:
            expected[name] = pytest.approx(
                min(
                    candidates,
                    key=lambda candidate: (-round(candidate[2], 9), candidate[0]),
                )
            )

    input_rows = [
        row
        for location_type, prices_by_location in (("ZONE", zones), ("NODE", nodes))
        for name, prices in prices_by_location.items()
        for row in make_landed_series(name, prices, location_type=location_type)
    ]
    hedges_df = hedging.find_best_hedges(
        make_staged_df(spark, input_rows), series_per_tile=series_per_tile
    )
    assert {row[0]: row[1:] for row in rows(hedges_df)} == expected
    assert hedging.find_best_hedges(
        make_staged_df(spark, input_rows).where(F.col("location_type") == "NODE")
    ).isEmpty()
