"""Find the best hedge for each location: the zone with the highest hourly price correlation.

Joining locations to zones on the hour would shuffle locations x zones x hours rows. Instead, whole series
are partitioned into tiles of bounded size. Each task compares the series of one tile in memory and emits only
the best zone for each location.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.marts import compute_hourly_prices, build_location_series
from gridtally.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_OVERLAP_HOURS = 48
# Limits for each side of a tile: the number of series, and of prices after aligning them on a common time index.
SERIES_PER_TILE = 1024
CELLS_PER_TILE = 4_000_000

# Correlations are compared at this many decimal places. Ties are broken by ascending zone name.
COMPARISON_DECIMALS = 9

HEDGE_COLUMNS = [
    "location_name",
    "zone_name",
    "shared_hours",
    "correlation",
    "hedge_ratio",
]
HEDGE_SCHEMA = "location_name string, zone_name string, shared_hours bigint, correlation double, hedge_ratio double"


def find_best_hedges(
    staged_df: DataFrame,
    min_shared_hours: int = MIN_OVERLAP_HOURS,
    series_per_tile: int = SERIES_PER_TILE,
    cells_per_tile: int = CELLS_PER_TILE,
) -> DataFrame:
    """Return the best zone, correlation and hedge ratio for each non-zone location.

    A pair needs at least ``min_shared_hours`` overlapping hours, over which neither series is constant.
    The hedge ratio is the zone position that minimizes the variance of one unit of the location.
    """
    zones_df = (
        staged_df.where(F.col("location_type") == "ZONE")
        .select("location_name")
        .distinct()
    )
    series_df = materialize(
        build_location_series(compute_hourly_prices(staged_df))
        .where(F.size("hours") >= min_shared_hours)
        .join(zones_df.withColumn("is_zone", F.lit(True)), "location_name", "left")
        .fillna({"is_zone": False})
    )
    is_zone = F.col("is_zone")
    series_counts = series_df.agg(F.count_if(~is_zone), F.count_if(is_zone)).first()
    num_hours = series_df.select(F.explode("hours")).distinct().count()
    tile_size = max(1, min(series_per_tile, cells_per_tile // max(num_hours, 1)))
    num_rows, num_cols = (
        max(1, math.ceil(count / tile_size)) for count in series_counts
    )

    # Replicate each location to every tile in its grid row, and each zone to every tile in its grid column.
    row_idx, col_idx = (
        F.pmod(F.hash("location_name"), F.lit(size)) for size in (num_rows, num_cols)
    )
    row_tile_ids = F.sequence(row_idx * num_cols, (row_idx + 1) * num_cols - 1)
    col_tile_ids = F.sequence(col_idx, F.lit(num_rows * num_cols - 1), F.lit(num_cols))
    tile_ids = F.when(is_zone, col_tile_ids).otherwise(row_tile_ids)
    num_partitions = min(
        num_rows * num_cols, 4 * staged_df.sparkSession.sparkContext.defaultParallelism
    )
    candidates_df = (
        series_df.withColumn("tile", F.explode(tile_ids))
        .repartition(
            num_partitions, "tile"
        )  # Tiles are small but compute-heavy, so they must not be coalesced.
        .groupBy("tile")
        .applyInPandas(
            lambda tile_pdf: _find_best_hedges_in_tile(tile_pdf, min_shared_hours),
            HEDGE_SCHEMA,
        )
    )
    best_hedge = F.min(
        F.struct(-F.round("correlation", COMPARISON_DECIMALS), *HEDGE_COLUMNS[1:])
    )
    return candidates_df.groupBy("location_name").agg(
        *[best_hedge[name].alias(name) for name in HEDGE_COLUMNS[1:]]
    )


def _find_best_hedges_in_tile(
    tile_pdf: pd.DataFrame, min_shared_hours: int
) -> pd.DataFrame:
    tile_pdf = tile_pdf.sort_values("location_name")
    time_index = np.unique(np.concatenate(tile_pdf["hours"].to_list()))
    prices = np.full((len(tile_pdf), len(time_index)), np.nan)
    for row, hours, values in zip(prices, tile_pdf["hours"], tile_pdf["values"]):
        row[np.searchsorted(time_index, hours)] = values
    names = tile_pdf["location_name"].to_numpy()
    is_zone = tile_pdf["is_zone"].to_numpy()
    locations = prices[~is_zone]
    zones = prices[is_zone]
    zone_names = names[is_zone]

    hedges = []
    for name, series, mask in zip(
        names[~is_zone],
        locations,
        _find_candidate_zones(locations, zones, min_shared_hours),
    ):
        shared_hours, correlation, ratio = _compute_hedge_stats(series, zones[mask])
        if not np.isnan(correlation).all():
            best = np.nanargmax(correlation.round(COMPARISON_DECIMALS))
            hedges.append(
                (
                    name,
                    zone_names[mask][best],
                    shared_hours[best],
                    correlation[best],
                    ratio[best],
                )
            )
    return pd.DataFrame(hedges, columns=HEDGE_COLUMNS)


def _find_candidate_zones(
    locations: np.ndarray, zones: np.ndarray, min_shared_hours: int
) -> np.ndarray:
    """Return a boolean mask of the candidate zones for each location's best hedge.

    Matrix products compute all correlations at once, but lose precision when a series is nearly constant over
    the shared hours. Such pairs are always kept as candidates, as is every pair close to the best estimate.
    """
    x, y = (
        np.nan_to_num(prices - np.nanmean(prices, axis=1, keepdims=True))
        for prices in (locations, zones)
    )
    has_x, has_y = (np.isfinite(prices).astype(float) for prices in (locations, zones))
    shared_hours = has_x @ has_y.T
    x_sum = x @ has_y.T
    y_sum = has_x @ y.T
    x_sum_sq = (x * x) @ has_y.T
    y_sum_sq = has_x @ (y * y).T
    with np.errstate(invalid="ignore", divide="ignore"):
        xx = x_sum_sq - x_sum**2 / shared_hours
        yy = y_sum_sq - y_sum**2 / shared_hours
        approx_corr = (x @ y.T - x_sum * y_sum / shared_hours) / np.sqrt(xx * yy)
    has_min_overlap = shared_hours >= min_shared_hours
    is_reliable = has_min_overlap & (xx > 1e-4 * x_sum_sq) & (yy > 1e-4 * y_sum_sq)
    max_corr = approx_corr.max(axis=1, keepdims=True, where=is_reliable, initial=-1)
    return has_min_overlap & (~is_reliable | (approx_corr >= max_corr - 1e-6))


def _compute_hedge_stats(
    series: np.ndarray, zones: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shared hour count, correlation and hedge ratio of ``series`` against each row of ``zones``.

    Each series is shifted by its price in the first shared hour. A constant series then becomes exactly zero,
    so its correlation is NaN rather than floating-point noise.
    """
    overlap_mask = ~np.isnan(series + zones)
    shared_hours = overlap_mask.sum(axis=1)
    first_idx = overlap_mask.argmax(axis=1, keepdims=True)
    x = np.where(overlap_mask, series - series[first_idx], 0.0)
    y = np.where(
        overlap_mask, zones - np.take_along_axis(zones, first_idx, axis=1), 0.0
    )
    x_sum, y_sum = x.sum(axis=1), y.sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        xy = np.einsum("zh,zh->z", x, y) - x_sum * y_sum / shared_hours
        xx = np.einsum("zh,zh->z", x, x) - x_sum**2 / shared_hours
        yy = np.einsum("zh,zh->z", y, y) - y_sum**2 / shared_hours
        return shared_hours, xy / np.sqrt(xx * yy), xy / yy
