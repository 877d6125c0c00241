"""Low-cost profiling of a very large raw table: approximate statistics and sampling for spot checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.staging import filter_valid_location_hours, filter_non_null
from gridtally.scratch import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2^16 registers per sketch give a standard error of 0.4%.
HLL_LG_CONFIG_K = 16

# Each stratum's hashes are counted in 2^10 equal-width buckets.
SAMPLE_HASH_RANGE_BITS = 10


def estimate_price_quantiles(staged_df: DataFrame) -> DataFrame:
    """Estimate price quantiles per market date and location type using mergeable summaries."""
    quantiles = F.percentile_approx(
        F.col("lmp_total").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_non_null(staged_df, "market_timestamp_utc", "lmp_total")
        .groupBy("market_date", "location_type")
        .agg(
            F.count("*").alias("price_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def build_coverage_sketches(staged_df: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of locations and location-hours per market date."""
    # Hash names first because sketches ignore the empty string, which is a valid name here.
    return (
        filter_valid_location_hours(staged_df)
        .groupBy("market_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("location_name"), HLL_LG_CONFIG_K).alias(
                "locations"
            ),
            F.hll_sketch_agg(
                F.xxhash64("location_name", "market_timestamp_utc"), HLL_LG_CONFIG_K
            ).alias("location_hours"),
        )
    )


def estimate_coverage_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates per day, per month and overall, without reading raw rows."""
    day = F.col("market_date")
    period_starts = {
        "day": day,
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches_df.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("locations")).alias(
                "approx_locations"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("location_hours")).alias(
                "approx_location_hours"
            ),
        )
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    sample_divisor: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n / ``sample_divisor``) rows from each stratum of n rows, adding n as ``stratum_rows``.

    Rows with the lowest hashes of the unique ``key`` are selected, so the sample is deterministic. Counting
    rows per hash bucket first identifies the buckets that contribute to the sample. Only those are ranked,
    each on its own, which avoids sorting an entire stratum.
    """
    if sample_divisor < 1:
        raise ValueError(f"one_in must be positive, not {sample_divisor}")
    bucket_keys = ["_stratum", "_range"]
    hashed_df = df.withColumns(
        {"_stratum": F.struct(*strata), "_draw": F.xxhash64(F.lit(seed), key)}
    )
    hashed_df = hashed_df.withColumn(
        "_range", F.shiftright("_draw", 64 - SAMPLE_HASH_RANGE_BITS)
    )

    stratum_window = Window.partitionBy("_stratum")
    preceding_count = F.sum("count").over(stratum_window.orderBy("_range")) - F.col(
        "count"
    )
    quotas_df = materialize(
        hashed_df.groupBy(*bucket_keys)
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .select(
            *bucket_keys,
            "stratum_rows",
            (F.ceil(F.col("stratum_rows") / sample_divisor) - preceding_count).alias(
                "_places_left"
            ),
        )
        .where(F.col("_places_left") > 0)
    )
    return (
        hashed_df.join(quotas_df, bucket_keys)
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("_draw", key)),
        )
        .where(F.col("_place") <= F.col("_places_left"))
        .select(*df.columns, "stratum_rows")
    )
