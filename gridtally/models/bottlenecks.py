"""Infer the transmission bottlenecks that cause congestion prices.

When a transmission limit binds it has a positive shadow price, and each location's congestion component
moves by that price times the location's shift factor for the limit:

    congestion[hour, location] = sum over bottlenecks of shadow[hour, b] * shift[location, b]

Neither factor is published, so both are estimated by alternating least squares (ALS). The shadow prices are a
table with one row per hour. Locations are hash-partitioned into bands; each task fits the shift factors of one
band against that table and returns partial sums that are used to update it. Only bottleneck-by-bottleneck
matrices are collected to the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.market_time import HOUR
from gridtally.operators.marts import compute_hourly_prices, build_location_series
from gridtally.scratch import drop_materialized, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Size limits per band: the number of locations, and the number of cells (locations x hours).
LOCATIONS_PER_BAND = 256
CELLS_PER_BAND = 4_000_000

# The search starts at this rank and triples it while nearly all components exceed the strength threshold.
INITIAL_RANK = 32

# Ridge penalty for each search pass. It starts high so that missing values are imputed from the strong
# components before a weak component can overfit the gaps.
SEARCH_RIDGE_PENALTIES = (100, 0.09, 0.02, 0.01)
REFINING_PASSES = 3

# After the search, the penalty only regularizes bottlenecks that never bound in a location's observed hours.
FINAL_RIDGE_PENALTY = 1e-3

FACTORS_SCHEMA = "factors array<double>"


@dataclass(frozen=True)
class Bottlenecks:
    """Inferred bottlenecks, numbered from 1 in descending order of price impact in typical hours.

    ``binding_hours`` has the ``shadow_price`` for each hour in which a bottleneck binds, expressed as the price
    impact at its most exposed location. ``responses`` has the ``shift_factor``, from -1 to 1, of each affected
    location. ``locations`` has every location, with its ``hours_used`` and the ``explained_share`` of its congestion.
    """

    binding_hours: DataFrame
    responses: DataFrame
    locations: DataFrame


class Band(NamedTuple):
    """A bucket of locations: weighted hourly ``congestion`` (NaN if missing) and ``shifts`` fitted to ``shadow``."""

    names: pa.Array
    hours: np.ndarray
    shadow: np.ndarray
    congestion: np.ndarray
    shifts: np.ndarray


def infer_bottlenecks(
    staged: DataFrame, min_strength: float = 0.04, significance: float = 3.0
) -> Bottlenecks:
    """Find all bottlenecks at least ``min_strength`` times as strong as the strongest, with no limit on the count.

    The search passes find the subspace spanned by the congestion series. Its basis is then rotated so that each
    component is sparse in both hours and locations, and refined with non-negative shadow prices. An hour or a
    response is reported if it moves some price by more than ``significance`` times the residual RMSE.
    """
    grid = _Grid.of(
        materialize(
            build_location_series(compute_hourly_prices(staged, "congestion_component"))
        )
    )
    shadow = materialize(_estimate_shadow_prices(grid, min_strength))

    def summarize_fit(band: Band) -> pa.Table:
        residuals = band.congestion - band.shifts @ band.shadow.T
        return pa.table(
            {
                "location_name": band.names,
                "shifts": _matrix_to_list_array(band.shifts),
                "hours_used": np.isfinite(residuals).sum(axis=1),
                "unexplained": np.nansum(residuals**2, axis=1),
                "energy": np.nansum(band.congestion**2, axis=1),
            }
        )

    schema = "location_name string, shifts array<double>, hours_used bigint, unexplained double, energy double"
    fits = materialize(
        grid.each_band(shadow, FINAL_RIDGE_PENALTY, summarize_fit, schema)
    )
    fits = fits.withColumn("explained_share", 1 - F.try_divide("unexplained", "energy"))
    (rmse,) = (
        fits.where("energy > 0")
        .agg(F.sqrt(F.sum("unexplained") / F.sum("hours_used")))
        .first()
    )

    # Only the product of the two factors is identifiable, so scale each bottleneck's largest shift factor to 1.
    index, value = F.col("index"), F.col("value")
    shifts = fits.select(
        "location_name",
        "explained_share",
        F.posexplode("shifts").alias("index", "value"),
    )
    prices = shadow.select(
        "hour", "weight", F.posexplode("factors").alias("index", "value")
    )
    max_shift, max_price = (
        F.lit(
            [
                max_abs
                for _, max_abs in sorted(
                    df.groupBy(index).agg(F.max(F.abs(value))).collect()
                )
            ]
            or [0.0]
        )[index]
        for df in (shifts, prices)
    )
    bottleneck_no = (index + 1).alias("bottleneck_no")
    threshold = significance * (rmse or 0.0)
    return Bottlenecks(
        prices.where(value * max_shift > threshold).select(
            bottleneck_no,
            F.timestamp_seconds(F.col("hour") * HOUR).alias("window_start"),
            (value * max_shift / F.col("weight")).alias("shadow_price"),
        ),
        shifts.where(F.abs(value) * max_price > threshold).select(
            bottleneck_no,
            "location_name",
            (value / max_shift).alias("shift_factor"),
            "explained_share",
        ),
        fits.select("location_name", "hours_used", "explained_share"),
    )


@dataclass(frozen=True)
class _Grid:
    """Per-location ``series`` partitioned into ``bands``, and a ``calendar`` of their hours with weights."""

    series: DataFrame
    bands: int
    calendar: DataFrame
    hours: int

    @classmethod
    def of(cls, series: DataFrame) -> _Grid:
        """Build the grid, giving each hour a ``weight`` so that the most congested hours do not dominate the fit."""
        cells = series.select(F.inline(F.arrays_zip("hours", "values"))).toDF(
            "hour", "value"
        )
        hourly_rms = materialize(
            cells.groupBy("hour").agg(F.sqrt(F.avg(F.col("value") ** 2)).alias("size"))
        )
        num_hours, p90_rms = hourly_rms.agg(
            F.count("*"), F.percentile(F.nullif("size", F.lit(0.0)), 0.9)
        ).first()
        weight = F.least(
            F.lit(1.0), F.try_divide(F.lit(2 * (p90_rms or 0.0)), "size")
        ).alias("weight")
        num_bands = max(
            1,
            math.ceil(
                series.count() * max(1 / LOCATIONS_PER_BAND, num_hours / CELLS_PER_BAND)
            ),
        )
        banded = materialize(
            series.withColumn(
                "band", F.pmod(F.hash("location_name"), F.lit(num_bands))
            ),
            "band",
        )
        drop_materialized(series)
        return cls(banded, num_bands, hourly_rms.select("hour", weight), num_hours)

    def each_band(
        self,
        shadow: DataFrame,
        penalty: float,
        func: Callable[[Band], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Ridge-regress each location on the shadow prices of its observed hours, then apply ``func`` per band."""

        def fit_band(series: pa.Table, prices: pa.Table) -> pa.Table:
            prices = prices.sort_by("hour")
            hours = prices["hour"].to_numpy()
            factors = _list_array_to_matrix(prices["factors"])
            congestion = np.full((len(series), len(hours)), np.nan)
            for row, observed_hours, values in zip(
                congestion, series["hours"], series["values"]
            ):
                row[np.searchsorted(hours, observed_hours.values)] = values.values
            congestion *= prices["weight"].to_numpy()
            shifts = np.nan_to_num(congestion) @ factors
            full_gram = factors.T @ factors + penalty * np.eye(factors.shape[1])
            for shift, row in zip(shifts, congestion):
                unobserved = factors[np.isnan(row)]
                shift[:] = np.linalg.solve(full_gram - unobserved.T @ unobserved, shift)
            return func(
                Band(series["location_name"], hours, factors, congestion, shifts)
            )

        replicated = shadow.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(self.bands - 1)))
        )
        return (
            self.series.groupBy("band")
            .cogroup(replicated.groupBy("band"))
            .applyInArrow(fit_band, schema)
        )

    def sums(self, shadow: DataFrame, penalty: float) -> tuple[DataFrame, np.ndarray]:
        """Return congestion x shift summed over locations as each hour's ``factors``, and the shifts' Gram matrix."""

        def compute_partial_sums(band: Band) -> pa.Table:
            imputed = np.where(
                np.isnan(band.congestion), band.shifts @ band.shadow.T, band.congestion
            )
            sums = np.hstack([imputed, band.shifts]).T @ band.shifts
            keys = np.append(band.hours, np.arange(sums.shape[1]))
            return pa.table(
                {
                    "is_hour": np.arange(len(keys)) < len(band.hours),
                    "hour": keys,
                    "parts": _matrix_to_list_array(sums),
                }
            )

        totals = materialize(
            self.each_band(
                shadow,
                penalty,
                compute_partial_sums,
                "is_hour boolean, hour bigint, parts array<double>",
            )
            .select("is_hour", "hour", F.posexplode("parts"))
            .groupBy("is_hour", "hour", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy("is_hour", "hour")
            .agg(
                F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                    "factors"
                )
            )
        )
        gram = _list_array_to_matrix(
            totals.where("NOT is_hour").toArrow().sort_by("hour")["factors"]
        )
        return self.calendar.join(totals.where("is_hour").drop("is_hour"), "hour"), gram


def _estimate_shadow_prices(grid: _Grid, min_strength: float) -> DataFrame:
    """Return the calendar with ``factors``, one per bottleneck, each with unit L2 norm over all hours."""
    rank = INITIAL_RANK
    while True:
        noise = F.transform(
            F.sequence(F.lit(1), F.lit(rank)),
            lambda seed: F.xxhash64("hour", seed) / 2.0**63,
        )
        initial = grid.calendar.withColumn(
            "factors", F.transform(noise, lambda x: x * (3 / max(grid.hours, 1)) ** 0.5)
        )
        shadow, strengths = _compute_principal_directions(
            *grid.sums(initial, SEARCH_RIDGE_PENALTIES[0]), min_strength
        )
        if len(strengths) <= 0.85 * rank:
            break
        rank *= 3
    if not len(strengths):
        return shadow
    for penalty in SEARCH_RIDGE_PENALTIES[1:]:
        shadow, strengths = _compute_principal_directions(
            *grid.sums(shadow, penalty), min_strength
        )
    shadow = _apply_quartimax_rotation(
        grid, _map_factors(shadow, lambda rows: rows / strengths)
    )
    for _ in range(REFINING_PASSES):
        shadow = _fit_nnls(shadow, *grid.sums(shadow, FINAL_RIDGE_PENALTY))
    return shadow


def _compute_principal_directions(
    products: DataFrame, gram: np.ndarray, min_strength: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the temporal principal directions, scaled by strength relative to the first, and those strengths."""
    if not gram.any():
        return _map_factors(products, lambda rows: rows[:, :0]), np.zeros(0)
    variances, axes = np.linalg.eigh(gram)
    nonzero = variances > 1e-12 * variances[-1]
    whitening = axes[:, nonzero] / np.sqrt(variances[nonzero])
    eigvals, eigvecs = np.linalg.eigh(
        _sum_over_batches(
            products, lambda rows: (rows @ whitening).T @ (rows @ whitening)
        )
    )
    selected = np.flatnonzero(eigvals > min_strength**2 * eigvals[-1])[::-1]
    projection = whitening @ eigvecs[:, selected] / np.sqrt(eigvals[-1])
    return _map_factors(products, lambda rows: rows @ projection), np.sqrt(
        eigvals[selected] / eigvals[-1]
    )


def _apply_quartimax_rotation(
    grid: _Grid, basis: DataFrame, max_iter: int = 60
) -> DataFrame:
    """Rotate the basis to maximize both factors' sum of fourth powers, then clip each column to its dominant sign."""
    basis = materialize(basis)
    shifts = materialize(
        grid.each_band(
            basis,
            SEARCH_RIDGE_PENALTIES[1],
            lambda band: pa.table({"factors": _matrix_to_list_array(band.shifts)}),
            FACTORS_SCHEMA,
        )
    )
    # Scale the shifts so that hours and locations contribute by their kurtosis, regardless of their row counts.
    norms = np.sqrt(
        _sum_over_batches(shifts, lambda rows: (rows**2).sum(axis=0, keepdims=True))[0]
    )
    norms *= (grid.hours / shifts.count()) ** 0.25
    scaled = F.zip_with(
        "factors", F.lit(norms.tolist()), lambda shift, norm: shift / norm
    )
    stacked = materialize(
        basis.select("factors").union(shifts.select(scaled)).hint("rebalance")
    )
    rotation, objective = np.eye(len(norms)), 0.0
    for _ in range(max_iter):
        u, s, vt = np.linalg.svd(
            _sum_over_batches(
                stacked, lambda rows, rot=rotation: rows.T @ _cube(rows @ rot)
            )
        )
        rotation, objective, prev_objective = u @ vt, s.sum(), objective
        if objective < 1.001 * prev_objective:
            break
    signed = rotation * np.sign(
        _sum_over_batches(
            basis, lambda rows: _cube(rows @ rotation).sum(axis=0, keepdims=True)
        )
    )
    return _map_factors(basis, lambda rows: np.maximum(rows @ signed, 0))


def _cube(values: np.ndarray) -> np.ndarray:
    return values * values * values


def _fit_nnls(
    shadow: DataFrame, products: DataFrame, gram: np.ndarray, num_passes: int = 10
) -> DataFrame:
    """Solve non-negative least squares by coordinate descent. Return unit-norm columns, most influential first."""

    def run_coordinate_descent(rows: np.ndarray) -> np.ndarray:
        prices, targets = np.split(rows.copy(), 2, axis=1)
        for column in np.tile(np.flatnonzero(gram.diagonal()), num_passes):
            step = (targets[:, column] - prices @ gram[:, column]) / gram[
                column, column
            ]
            prices[:, column] = np.maximum(prices[:, column] + step, 0)
        return prices

    joined = shadow.join(
        products.select("hour", F.col("factors").alias("wanted")), "hour"
    )
    fitted = materialize(
        _map_factors(
            joined.withColumn("factors", F.concat("factors", "wanted")),
            run_coordinate_descent,
        )
    )
    (squared_norms,) = _sum_over_batches(
        fitted, lambda rows: (rows**2).sum(axis=0, keepdims=True)
    )
    influence = squared_norms * gram.diagonal()
    order = np.argsort(-influence)[: np.count_nonzero(influence)]
    return _map_factors(
        fitted, lambda rows: rows[:, order] / np.sqrt(squared_norms[order])
    )


def _list_array_to_matrix(lists: pa.Array) -> np.ndarray:
    return (
        pc.list_flatten(lists)
        .to_numpy()
        .reshape(len(lists), len(lists[0]) if len(lists) else 0)
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _map_factors(df: DataFrame, func: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Transform the ``factors`` column with ``func``, passing each Arrow batch as a matrix."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.set_column(
                2,
                "factors",
                _matrix_to_list_array(func(_list_array_to_matrix(batch["factors"]))),
            )
            for batch in batches
        )

    return df.select("hour", "weight", "factors").mapInArrow(
        map_batches, f"hour bigint, weight double, {FACTORS_SCHEMA}"
    )


def _sum_over_batches(
    df: DataFrame, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the small matrices that ``func`` returns for each batch of ``factors``, pre-aggregating per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if np.ndim(
            total := sum(
                func(_list_array_to_matrix(batch["factors"])) for batch in batches
            )
        ):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "cells": _matrix_to_list_array(total)}
            )

    partial_sums = (
        df.select("factors")
        .mapInArrow(sum_partition, "row bigint, cells array<double>")
        .toArrow()
    )
    cells = _list_array_to_matrix(partial_sums["cells"])
    return cells.reshape(
        -1, pc.max(partial_sums["row"]).as_py() + 1, cells.shape[1]
    ).sum(axis=0)
