"""Event-time windows over decoded messages.

Every message with an event time can advance the watermark, especially flush records. Spark would push a plain
filter on the message type below the watermark operator, which would then never see them. They are therefore
filtered behind a predicate pushdown barrier, after advancing the watermark but before they can open a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.fences import filter_after_parsing
from gridtally.operators.messages import is_price_event
from gridtally.schemas import SPIKE_PRICE, WINDOW_MINUTES

SESSION_GAP_MINUTES = 90


def apply_watermark(decoded_df: DataFrame, delay: str) -> DataFrame:
    """Apply a watermark with ``delay`` to all messages that have an event time, then keep only price events."""
    watermarked_df = filter_after_parsing(
        decoded_df, F.col("event_time").isNotNull()
    ).withWatermark("event_time", delay)
    return filter_after_parsing(watermarked_df, is_price_event())


def build_time_window(
    window_minutes: int = WINDOW_MINUTES, slide_minutes: int | None = None
) -> Column:
    """Build an epoch-aligned event-time window: tumbling by default, sliding if ``slide_minutes`` is given."""
    if window_minutes <= 0 or (slide_minutes is not None and slide_minutes <= 0):
        raise ValueError("window size and slide must be positive numbers of minutes")
    return F.window(
        "event_time",
        f"{window_minutes} minutes",
        f"{slide_minutes or window_minutes} minutes",
    )


def build_price_aggregates() -> list[Column]:
    """Build price aggregates that are mergeable and independent of event order."""
    return [
        F.try_sum("lmp_total").alias("price_sum"),
        F.count("lmp_total").alias("priced_rows"),
        F.max("lmp_total").alias("max_lmp_total"),
        F.count("location_name").alias("row_count"),
    ]


def aggregate_by_window(
    events: DataFrame, window: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute ``build_price_aggregates`` and any ``extra_aggs`` per location and window."""
    return (
        events.groupBy("location_name", window.alias("window"))
        .agg(*build_price_aggregates(), *extra_aggs)
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )


def to_window_sink_rows(totals_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Project aggregated totals onto the window sink schema, appending any ``extra_cols``."""
    return totals_df.select(
        "location_name",
        "window_start",
        "window_end",
        F.try_divide(F.col("price_sum").cast("double"), "priced_rows").alias(
            "avg_lmp_total"
        ),
        F.col("max_lmp_total").cast("double"),
        "row_count",
        *extra_cols,
    )


def deduplicate_events(events: DataFrame, window: Column) -> DataFrame:
    """Deduplicate events within each ``window`` by event time, location and numeric price.

    The window replaces the event time as the watermarked column, so an event is accepted and kept in
    state for exactly as long as its window is open. Unlike ``dropDuplicates``, the aggregation combines
    duplicates map-side before the shuffle, so a heavily duplicated message does not cause skew.
    """
    event_second = F.unix_seconds("event_time").alias("event_second")
    return events.groupBy(
        window.alias("window"),
        event_second,
        "location_id",
        "location_name",
        "lmp_total",
    ).count()


def spike_sessions(
    events: DataFrame,
    threshold: int = SPIKE_PRICE,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Aggregate prices at or above ``threshold`` into session windows per location, with a gap of ``gap_minutes``."""
    if gap_minutes <= 0:
        raise ValueError(f"the session gap must be positive, not {gap_minutes}")
    return (
        filter_after_parsing(events, F.col("lmp_total") >= threshold)
        .groupBy(
            "location_name", F.session_window("event_time", f"{gap_minutes} minutes")
        )
        .agg(
            F.min("event_time").alias("first_spike"),
            F.max("event_time").alias("last_spike"),
            F.count("*").alias("spike_events"),
            F.max("lmp_total").cast("double").alias("max_lmp_total"),
        )
        .drop("session_window")
    )
