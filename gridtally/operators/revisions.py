"""Derive current prices, price history and location history from duplicate and restated loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtally.functions import money
from gridtally.operators.connected import find_linked_groups
from gridtally.operators.skew import salted_join
from gridtally.operators.staging import LANDING_ORDER, filter_non_null
from gridtally.schemas import LOCATION_COLUMNS
from gridtally.scratch import materialize

PRICE_KEY = ("market_date", "hour_ending", "location_id")

RECORDS_PER_BLOCK = 65_536


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``value_cols`` from each key's latest row by ``order_by``. Duplicates are reduced before the shuffle."""
    latest = F.max(F.struct(*order_by, *value_cols)).alias("last")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*keys, *[F.col("last")[name].alias(name) for name in value_cols])
    )


def _filter_valid_price_keys(df: DataFrame) -> DataFrame:
    return filter_non_null(df.where(F.col("location_id") != ""), "market_timestamp_utc")


def _filter_changed_rows(df: DataFrame, window: WindowSpec, *columns: str) -> DataFrame:
    """Keep each window partition's first row and any row whose ``columns`` differ from the previous one (null-safe)."""
    state = F.struct(*columns)
    return (
        df.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(window)))
        .where("_changed")
        .drop("_changed")
    )


def get_current_prices(
    parsed: DataFrame, order_by: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """Return the latest name and price by ``order_by`` for each location id and delivery hour."""
    # This is a sort-based aggregation, which is fastest with the highest-cardinality key first.
    return get_latest_per_key(
        _filter_valid_price_keys(parsed),
        PRICE_KEY[::-1],
        order_by,
        ["location_name", "lmp_total"],
    )


def merge_prices(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``current``, recording the outcome for each key in ``merge_action``."""
    row = F.struct("location_name", "lmp_total")
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old["lmp_total"].eqNullSafe(new["lmp_total"]), "confirmed")
        .otherwise("updated")
    )
    return (
        current.select(*PRICE_KEY, row.alias("old"))
        .join(incoming.select(*PRICE_KEY, row.alias("new")), list(PRICE_KEY), "full")
        .select(
            *PRICE_KEY,
            F.coalesce(new, old).alias("winner"),
            action.alias("merge_action"),
        )
        .select(*PRICE_KEY, "winner.*", "merge_action")
    )


def build_price_history(
    staged: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Return every version of each revised price, with the range of loads it was valid for.

    Consecutive duplicates are first removed within blocks of each load, so a heavily duplicated record
    enters the per-key window once per block rather than once per copy.
    """
    prices = _filter_valid_price_keys(staged).select(
        *PRICE_KEY, *LANDING_ORDER, "lmp_total"
    )
    block_id = F.floor(F.col("source_row_number") / records_per_block)
    block_window = Window.partitionBy(*PRICE_KEY, "load_id", block_id).orderBy(
        *LANDING_ORDER
    )
    key_window = Window.partitionBy(*PRICE_KEY).orderBy(*LANDING_ORDER)
    return (
        _filter_changed_rows(
            _filter_changed_rows(prices, block_window, "lmp_total"),
            key_window,
            "lmp_total",
        )
        .select(
            *PRICE_KEY,
            F.row_number().over(key_window).alias("version_no"),
            "lmp_total",
            money.subtract(
                F.col("lmp_total"), F.lag("lmp_total").over(key_window)
            ).alias("price_change"),
            F.col("load_id").alias("from_load"),
            F.lead("load_id").over(key_window).alias("to_load"),
        )
        .where((F.col("version_no") > 1) | F.col("to_load").isNotNull())
    )


def build_location_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location id's name and type. Gaps in the data do not close a period."""
    valid_rows = filter_non_null(staged, "market_date")
    for column in LOCATION_COLUMNS:
        valid_rows = valid_rows.where(F.col(column) != "")
    tracked_cols = ["location_name", "location_type"]
    daily = get_latest_per_key(
        valid_rows, ["location_id", "market_date"], LANDING_ORDER, tracked_cols
    )

    id_window = Window.partitionBy("location_id")
    date_window = id_window.orderBy("market_date")
    numbered = daily.withColumns(
        {
            "day_no": F.row_number().over(date_window),
            "days": F.count("*").over(id_window),
        }
    )
    next_period_day = F.coalesce(F.lead("day_no").over(date_window), F.col("days") + 1)
    return _filter_changed_rows(numbered, date_window, *tracked_cols).select(
        "location_id",
        F.col("market_date").alias("valid_from"),
        F.lead("market_date").over(date_window).alias("valid_to"),
        *tracked_cols,
        (next_period_day - F.col("day_no")).alias("days_seen"),
    )


def resolve_location_identities(df: DataFrame) -> DataFrame:
    """Assign each (id, name) pair to its connected component, linked by renames, id changes and shared names."""
    pairs = materialize(
        df.where((F.col("location_id") != "") & (F.col("location_name") != ""))
        .select("location_id", "location_name")
        .distinct()
    )
    groups = find_linked_groups(pairs, member="location_name", shared="location_id")
    grouped = salted_join(pairs, groups, "location_name", "left")
    grouped = materialize(
        grouped.select(
            *pairs.columns,
            F.coalesce("group_name", "location_name").alias("group_name"),
        )
    )
    group_sizes = grouped.groupBy("group_name").agg(
        F.count_distinct("location_id").alias("group_ids"),
        F.count_distinct("location_name").alias("group_names"),
    )
    return salted_join(grouped, group_sizes, "group_name").select(
        *grouped.columns, "group_ids", "group_names"
    )
