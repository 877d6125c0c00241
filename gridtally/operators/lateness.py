"""Detect late messages: those that arrived after their topic partition's watermark closed their hourly window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.market_time import HOUR, add_seconds, floor_to_hour
from gridtally.operators.messages import is_price_event
from gridtally.schemas import WATERMARK_DELAY_SECONDS
from gridtally.scratch import materialize

OFFSETS_PER_BLOCK = 65_536

LATENESS_COLUMNS = (
    "message_id",
    "topic_partition",
    "message_offset",
    "message_kind",
    "event_time",
    "location_name",
    "lmp_total",
)


def with_arrival_watermark(
    decoded: DataFrame,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    prior_max_times: DataFrame | None = None,
    offsets_per_block: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Add ``watermark_at_arrival``: the maximum event time at any lower offset in the partition, minus the delay.

    A partition may hold a large share of the topic, so it is split into blocks of offsets. Each block
    computes its own running maximum, seeded with the maximum of the preceding blocks. ``prior_max_times``
    gives the maximum ``event_time`` per ``topic_partition`` among previously read messages.
    """
    decoded = materialize(decoded.select(*LATENESS_COLUMNS))
    block_key = ["topic_partition", "_block"]
    offset = F.col("message_offset")
    with_block = decoded.withColumn(
        "_block", offset - F.pmod(offset, F.lit(offsets_per_block))
    )

    times = (
        with_block
        if prior_max_times is None
        else with_block.unionByName(prior_max_times, allowMissingColumns=True)
    )
    preceding_blocks = (
        Window.partitionBy("topic_partition")
        .orderBy(F.asc_nulls_first("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = (
        times.groupBy(*block_key)
        .agg(F.max("event_time").alias("latest"))
        .select(*block_key, F.max("latest").over(preceding_blocks).alias("_carried"))
    )

    preceding_offsets = (
        Window.partitionBy(*block_key)
        .orderBy(offset)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    max_event_time = F.greatest(F.max("event_time").over(preceding_offsets), "_carried")
    watermark = add_seconds(max_event_time, -delay_seconds).alias(
        "watermark_at_arrival"
    )
    return with_block.join(preceding_max, block_key).select(*decoded.columns, watermark)


def hour_end() -> Column:
    """Return the end of the UTC hour that contains a message's event time."""
    return add_seconds(floor_to_hour(F.col("event_time")), HOUR)


def is_late() -> Column:
    """Return whether a message is a price event whose hourly window ended at or before ``watermark_at_arrival``."""
    return is_price_event() & F.coalesce(
        hour_end() <= F.col("watermark_at_arrival"), F.lit(False)
    )


def find_late_events(
    decoded: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Return late price events. Increasing the delay by more than an event's ``seconds_late`` would keep it."""
    return (
        with_arrival_watermark(decoded, delay_seconds)
        .where(is_late())
        .select(
            "message_id",
            "topic_partition",
            "location_name",
            "event_time",
            hour_end().alias("window_end"),
            "watermark_at_arrival",
            (F.unix_seconds("watermark_at_arrival") - F.unix_seconds(hour_end())).alias(
                "seconds_late"
            ),
        )
    )


def count_late_events_by_delay(decoded: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Count the price events that a consumer would drop as late, for each watermark delay in seconds."""
    lateness = F.unix_seconds("watermark_at_arrival") - F.unix_seconds(hour_end())
    events = (
        with_arrival_watermark(decoded, delay_seconds=0)
        .where(is_price_event())
        .select(lateness.alias("overdue"))
    )
    dropped_counts = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count_if(F.col("overdue") >= delay).alias("dropped_events"),
        )
        for delay in delays
    ]
    return (
        events.agg(
            F.array(*dropped_counts).alias("losses"), F.count("*").alias("price_events")
        )
        .select(F.inline("losses"), "price_events")
        .withColumn("dropped_share", F.try_divide("dropped_events", "price_events"))
    )
