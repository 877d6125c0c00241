"""Time series analysis of each location's prices.

The inputs are pre-aggregated: ``prices_df`` has at most one row per location and hour, ``daily_df`` one
per location and date. Window partition size is therefore bounded by the time range, not the raw row count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import money
from gridtally.functions.market_time import HOUR, add_seconds, epoch_hour
from gridtally.operators.marts import HOURLY_KEY, build_daily_curves
from gridtally.schemas import SPIKE_PRICE
from gridtally.sizing import repartition_by_size

# Smoothing weights are rescaled at this threshold to stay well within the range of a double.
MIN_WEIGHT = 1e-100


def interpolate_short_gaps(prices_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return all prices, plus linearly interpolated rows for gaps of up to ``max_gap_hours`` between them."""
    start = F.col("window_start")
    price = F.col("price").cast("double")
    step = F.col("step")
    location_window = Window.partitionBy("location_name").orderBy(start)
    deltas_df = prices_df.withColumns(
        {
            "rise": F.lead(price).over(location_window) - price,
            "run": epoch_hour(F.lead(start).over(location_window)) - epoch_hour(start),
        }
    )
    gap_hours = F.col("run") - 1
    steps = F.sequence(
        F.lit(0), F.when(gap_hours <= max_gap_hours, gap_hours).otherwise(0)
    )
    return deltas_df.withColumn("step", F.explode(steps)).select(
        "location_name",
        add_seconds(start, step * HOUR).alias("window_start"),
        F.when(step == 0, price)
        .otherwise(price + F.col("rise") * step / F.col("run"))
        .alias("price"),
        (step > 0).alias("is_filled"),
    )


def find_extreme_episodes(
    prices_df: DataFrame, spike_price: int = SPIKE_PRICE
) -> DataFrame:
    """Find runs of consecutive hours in which a location's price is at least ``spike_price``, or negative."""
    start = F.col("window_start")
    price = F.col("price")
    kind = F.col("episode_kind")
    tagged_df = prices_df.withColumn(
        "episode_kind",
        F.when(price >= spike_price, "spike").when(price < 0, "negative"),
    )
    # Gaps and islands: the hour minus the row number is constant within a run, so it identifies the run.
    island_id = epoch_hour(start) - F.row_number().over(
        Window.partitionBy("location_name", kind).orderBy(start)
    )
    return (
        tagged_df.where(kind.isNotNull())
        .withColumn("run", island_id)
        .groupBy("location_name", kind, "run")
        .agg(
            F.min(start).alias("episode_start"),
            add_seconds(F.max(start), HOUR).alias("episode_end"),
            F.count("*").alias("episode_hours"),
            money.float_mean(price).alias("avg_price"),
            F.when(kind == "spike", F.max(price))
            .otherwise(F.min(price))
            .alias("extreme_price"),
        )
        .select(
            "location_name",
            "episode_start",
            "episode_end",
            kind,
            "episode_hours",
            "avg_price",
            "extreme_price",
        )
    )


def compute_rolling_volatility(daily_df: DataFrame) -> DataFrame:
    """Return each daily mean with its day-over-day change and rolling 7-calendar-day mean and standard deviation."""
    daily_avg = F.col("avg_lmp_total_day")
    location_window = Window.partitionBy("location_name").orderBy("day_no")
    window_7d = location_window.rangeBetween(-6, 0)
    non_null_df = daily_df.where(daily_avg.isNotNull()).withColumn(
        "day_no", F.unix_date("market_date")
    )
    return non_null_df.select(
        "location_name",
        "market_date",
        daily_avg,
        money.subtract(
            daily_avg, F.max(daily_avg).over(location_window.rangeBetween(-1, -1))
        ).alias("day_change"),
        F.count(daily_avg).over(window_7d).alias("days_in_window"),
        F.avg(daily_avg.cast("double")).over(window_7d).alias("avg_7d"),
        F.stddev_samp(daily_avg).over(window_7d).alias("stddev_7d"),
    )


def compute_ewma(prices_df: DataFrame, weight: float = 0.1) -> DataFrame:
    """Add ``smoothed``, the exponentially weighted moving average ``weight * price + (1 - weight) * previous``.

    The recurrence unrolls into a cumulative sum of prices with growing weights, which a window can compute.
    To avoid overflowing the weights, the sum restarts in blocks. Each block carries over the final level
    of the previous one; older contributions have decayed below double precision.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the weight must lie between 0 and 1, not {weight}")
    decay = 1 - weight
    block_size = math.ceil(math.log(MIN_WEIGHT, decay))

    step = F.col("step_no")
    location_window = Window.partitionBy("location_name").orderBy("window_start")
    block_window = Window.partitionBy(
        "location_name", F.floor((step - 1) / block_size)
    ).orderBy(step)
    block_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    decay_factor = F.pow(F.lit(decay), (step - 1) % block_size + 1)
    weighted_price = F.col("price").cast("double") * F.when(step == 1, 1.0).otherwise(
        weight
    )
    # Each of the four window operators buffers its own copy of a task's rows.
    return (
        repartition_by_size(prices_df, "location_name")
        .withColumn("step_no", F.row_number().over(location_window).cast("bigint"))
        .withColumn(
            "own_level",
            F.sum(weighted_price / decay_factor).over(block_window) * decay_factor,
        )
        .withColumn(
            "level_before", F.lag("own_level", default=0.0).over(location_window)
        )
        .withColumn(
            "smoothed",
            F.col("own_level")
            + F.first("level_before").over(block_window) * decay_factor,
        )
        .select(*HOURLY_KEY, step, "price", "smoothed")
    )


def compute_battery_profit(
    prices_df: DataFrame, capacity: int = 4, efficiency: float = 0.85
) -> DataFrame:
    """Compute the maximum arbitrage profit per location and day for a battery that starts and ends the day empty.

    Each hour it may buy one unit, or sell one for ``efficiency`` times the price. Dynamic programming over the
    day's prices tracks the maximum cash balance for every state of charge.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, not {capacity}")

    def update_balances(balances: Column, price: Column) -> Column:
        next_balances = []
        for charge_level in range(capacity + 1):
            charge = [balances[charge_level - 1] - price] if charge_level > 0 else []
            discharge = (
                [balances[charge_level + 1] + price * efficiency]
                if charge_level < capacity
                else []
            )
            next_balances.append(
                F.greatest(balances[charge_level], *charge, *discharge)
            )
        return F.array(*next_balances)

    initial_balances = F.lit([0.0] + [-math.inf] * capacity)
    return build_daily_curves(prices_df).select(
        "location_name",
        "market_date",
        F.size("curve").cast("bigint").alias("priced_hours"),
        F.aggregate(
            F.col("curve").cast("array<double>"), initial_balances, update_balances
        )[0].alias("best_profit"),
    )
