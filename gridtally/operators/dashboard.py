"""Price dashboard queries over the marts. Each returns a DataFrame, which may be empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import money
from gridtally.functions.market_time import market_time_to_utc, market_date
from gridtally.operators.marts import DAILY_KEY
from gridtally.operators.ordering import get_top_n_per_group, with_row_number
from gridtally.operators.skew import salted_join
from gridtally.scratch import materialize

# Top-N list size: the default, and the range that a requested size is clamped to.
DEFAULT_TOP_N = 25
MIN_TOP_N = 10
MAX_TOP_N = 100

PEAK_COLUMN = "peak_hourly_lmp_total"
AVERAGE_COLUMN = "avg_lmp_total_day"


def _descending_order(metric_col: str) -> list[Column]:
    return [F.desc_nulls_last(metric_col), F.asc("location_name")]


def _peak_location() -> Column:
    """Return an aggregate expression for the location that sorts first by ``_descending_order(PEAK_COLUMN)``."""
    return F.min(
        F.struct(F.col(PEAK_COLUMN).isNull(), -F.col(PEAK_COLUMN), "location_name")
    )["location_name"]


def get_available_dates(daily: DataFrame) -> DataFrame:
    """Return the market dates with data, ranked newest first. The latest date is the default."""
    dates_desc = F.sort_array(F.collect_set("market_date"), asc=False)
    return (
        daily.agg(dates_desc.alias("dates"))
        .select(F.posexplode("dates").alias("index", "market_date"))
        .select(
            "market_date",
            (F.col("index") + 1).alias("date_rank"),
            (F.col("index") == 0).alias("is_default"),
        )
    )


def rank_by_peak(daily: DataFrame) -> DataFrame:
    """Add ``peak_rank``, each daily row's rank by descending peak price within its date."""
    return with_row_number(
        daily, ["market_date"], _descending_order(PEAK_COLUMN), "peak_rank"
    )


def top_by_peak(daily: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` daily rows with the highest peak on each date, with ``peak_rank``."""
    return get_top_n_per_group(
        daily, ["market_date"], _descending_order(PEAK_COLUMN), n, "peak_rank"
    )


def get_top_by_average(daily: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` daily rows with the highest mean on each date, with ``average_rank``."""
    return get_top_n_per_group(
        daily, ["market_date"], _descending_order(AVERAGE_COLUMN), n, "average_rank"
    )


def compute_daily_kpis(daily: DataFrame) -> DataFrame:
    """Compute the location count, the unweighted mean of location means, and the highest peak for each date."""
    return daily.groupBy("market_date").agg(
        F.count("*").alias("location_count"),
        money.float_mean(F.col(AVERAGE_COLUMN)).alias("mean_daily_lmp"),
        F.max(PEAK_COLUMN).alias("highest_peak"),
        _peak_location().alias("highest_peak_location"),
    )


def list_locations(daily: DataFrame) -> DataFrame:
    """List each date's locations, numbered in name order. The location with the highest peak is the default."""
    ranked = with_row_number(
        daily.select(*DAILY_KEY, PEAK_COLUMN),
        ["market_date"],
        [F.asc("location_name")],
        "list_position",
    )
    defaults = ranked.groupBy("market_date").agg(_peak_location().alias("default_name"))
    return ranked.join(defaults, "market_date").select(
        *DAILY_KEY,
        "list_position",
        (F.col("location_name") == F.col("default_name")).alias("is_default"),
    )


def hourly_series(hourly: DataFrame, day: dt.date, location_name: str) -> DataFrame:
    """Return the hourly rows for one location and market day, in time order. Both filters are pushed down."""
    start = F.col("window_start")
    within_day = (start >= market_time_to_utc(F.lit(day), 0)) & (
        start < market_time_to_utc(F.lit(day), 24)
    )
    return hourly.where(within_day & (F.col("location_name") == location_name)).orderBy(
        start
    )


def _resolve_requests(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Fill in each request's default date and location, and join the KPIs for its date.

    Requests are skewed towards a few dates and locations, so all joins on requests are salted.
    """
    latest_date = daily.agg(F.max("market_date")).scalar()
    with_date = requests.withColumn(
        "market_date", F.coalesce("market_date", latest_date)
    )
    with_kpis = salted_join(with_date, compute_daily_kpis(daily), "market_date", "left")
    return materialize(
        with_kpis.withColumn(
            "location_name", F.coalesce("location_name", "highest_peak_location")
        )
    )


def _collect_top_names(daily: DataFrame, metric_col: str, output_col: str) -> DataFrame:
    """Collect each date's top ``MAX_TOP_N`` location names into an array, in rank order."""
    top = get_top_n_per_group(
        daily, ["market_date"], _descending_order(metric_col), MAX_TOP_N, "place"
    )
    names = F.sort_array(F.collect_list(F.struct("place", "location_name")))[
        "location_name"
    ]
    return top.groupBy("market_date").agg(names.alias(output_col))


def answer_pages(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one dashboard page per request: KPIs, both top-N lists and the location for the hourly chart.

    Each date in ``daily`` is aggregated once, regardless of how many requests select it.
    """
    top_lists = _collect_top_names(daily, PEAK_COLUMN, "top_by_peak").join(
        _collect_top_names(daily, AVERAGE_COLUMN, "top_by_average"), "market_date"
    )
    top_n = F.least(
        F.greatest(F.coalesce("top_n", F.lit(DEFAULT_TOP_N)), F.lit(MIN_TOP_N)),
        F.lit(MAX_TOP_N),
    )
    empty_array = F.array().cast("array<string>")
    selections = salted_join(
        _resolve_requests(requests, daily),
        daily.select(*DAILY_KEY, "hours_included"),
        DAILY_KEY,
        "left",
    )
    return salted_join(
        materialize(selections), top_lists, "market_date", "left"
    ).select(
        "request_id",
        "market_date",
        F.coalesce("location_count", F.lit(0)).alias("location_count"),
        "mean_daily_lmp",
        "highest_peak",
        F.coalesce(F.slice("top_by_peak", 1, top_n), empty_array).alias("top_by_peak"),
        F.coalesce(F.slice("top_by_average", 1, top_n), empty_array).alias(
            "top_by_average"
        ),
        F.col("location_name").alias("selected_location"),
        F.coalesce("hours_included", F.lit(0)).alias("series_hours"),
    )


def answer_series(
    requests: DataFrame, daily: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Return the hourly rows for the location and market day that each request selects."""
    selections = _resolve_requests(requests, daily).select("request_id", *DAILY_KEY)
    hourly_with_date = hourly.withColumn(
        "market_date", market_date(F.col("window_start"))
    )
    return salted_join(selections, hourly_with_date, DAILY_KEY).select(
        "request_id",
        *DAILY_KEY,
        "window_start",
        "window_end",
        "avg_lmp_total",
        "max_lmp_total",
        "row_count",
    )
