"""Streaming jobs that upsert previously written rows.

No watermark ever finalizes these aggregates, so a state store would have to retain every hour indefinitely.
Instead, each micro-batch merges its events into persisted hourly totals and recomputes the affected days from
them. Retries are idempotent: a replayed batch starts from the same totals and produces the same output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.market_time import (
    HOUR,
    add_seconds,
    floor_to_hour,
    market_date,
    utc_date,
)
from gridtally.operators.lateness import is_late, with_arrival_watermark
from gridtally.operators.marts import HOURLY_KEY, summarize_days
from gridtally.operators.messages import (
    decode_messages,
    is_price_event,
    extract_price_events,
)
from gridtally.operators.staging import filter_non_null
from gridtally.schemas import (
    DAILY_SCHEMA,
    PRICE_TYPE,
    WATERMARK_DELAY_SECONDS,
    WINDOW_SCHEMA,
)
from gridtally.scratch import materialize
from gridtally.sources.tables import (
    MicroBatchTable,
    DayPartitionedTable,
    KeyedTable,
    collect_distinct_days,
)
from gridtally.streaming.runner import StreamJob, build_foreach_batch_writer, start_job
from gridtally.streaming.windows import build_price_aggregates, to_window_sink_rows

TOTALS_SCHEMA = (
    f"day date, location_name string, window_start timestamp, price_sum {PRICE_TYPE}, priced_rows bigint, "
    f"max_lmp_total {PRICE_TYPE}, row_count bigint, batch_id bigint, slot int"
)
PARTITION_PROGRESS_SCHEMA = (
    "topic_partition bigint, event_time timestamp, dropped_events bigint"
)
LATEST_PRICE_SCHEMA = "location_name string, event_time timestamp, lmp_total double, message_id bigint, priced_events bigint"


@dataclass(frozen=True)
class RunningTotals:
    """Cumulative totals per location and hour, partitioned by the date that ``day_of`` derives from the hour.

    Each day is double-buffered in two slots. A batch reads the slot last written by an earlier batch and overwrites
    the other, so its cost does not grow with the number of earlier batches, and its input state survives a crash.
    """

    spark: SparkSession
    path: str
    day_of: Callable[[Column], Column]

    @property
    def table(self) -> DayPartitionedTable:
        """The backing table, containing both slots for each day."""
        return DayPartitionedTable(
            self.spark, self.path, TOTALS_SCHEMA, "day", subfolders=("slot",)
        )

    def add(self, events: DataFrame, batch_id: int) -> set[str]:
        """Merge a batch of price events into the totals and return the affected days."""
        window_start = floor_to_hour(F.col("event_time")).alias("window_start")
        batch_totals_df = events.groupBy("location_name", window_start).agg(
            *build_price_aggregates()
        )
        batch_totals_df = materialize(
            batch_totals_df.withColumn("day", self.day_of(F.col("window_start")))
        )
        if affected_days := collect_distinct_days(batch_totals_df, F.col("day")):
            previous_df, in_slot_zero = self._as_of(affected_days, batch_id - 1)
            merged_df = (
                batch_totals_df.unionByName(previous_df.select(batch_totals_df.columns))
                .groupBy("day", *HOURLY_KEY)
                .agg(
                    F.try_sum("price_sum").alias("price_sum"),
                    F.sum("priced_rows").alias("priced_rows"),
                    F.max("max_lmp_total").alias("max_lmp_total"),
                    F.sum("row_count").alias("row_count"),
                    F.lit(batch_id).cast("bigint").alias("batch_id"),
                )
            )
            self.table.replace_days(
                materialize(merged_df.withColumn("slot", in_slot_zero.cast("int")))
            )
        return affected_days

    def hours(self, days: set[str], batch_id: int) -> DataFrame:
        """Return the hourly windows for ``days`` as of ``batch_id``."""
        totals_df, _ = self._as_of(days, batch_id)
        return to_window_sink_rows(
            totals_df.withColumn("window_end", add_seconds(F.col("window_start"), HOUR))
        )

    def _as_of(self, days: set[str], batch_id: int) -> tuple[DataFrame, Column]:
        """Return the totals for ``days`` as of ``batch_id`` and a predicate for days whose active slot is 0."""
        stored_df = self.table.read_days(days).where(F.col("batch_id") <= batch_id)
        day_col = F.col("day").cast("string")
        active_slots = (
            stored_df.groupBy(day_col).agg(F.max_by("slot", "batch_id")).collect()
        )
        in_slot_zero = day_col.isin([day for day, slot in active_slots if slot == 0])
        return stored_df.where((F.col("slot") == 0) == in_slot_zero), in_slot_zero


@dataclass(frozen=True)
class LiveDailySummary:
    """A daily summary updated incrementally from the stream, including the current day and all late events."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> DayPartitionedTable:
        """The summary table, which uses the daily mart schema with prices as doubles."""
        return DayPartitionedTable(
            self.spark,
            f"{self.path}/rows",
            DAILY_SCHEMA.replace(PRICE_TYPE, "double"),
            "market_date",
        )

    def start(self, messages: DataFrame, every: str | None = None) -> StreamJob:
        """Consume a stream of topic messages."""
        writer = build_foreach_batch_writer(messages, self.add_batch)
        return start_job(
            self.spark, writer, f"{self.path}/checkpoint", self.table.read, every
        )

    def add_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert the summary row for each location and day affected by the batch."""
        totals = RunningTotals(self.spark, f"{self.path}/totals", market_date)
        if affected_days := totals.add(extract_price_events(messages), batch_id):
            weighted_avg = F.sum(F.col("avg_lmp_total") * F.col("row_count")) / F.sum(
                "row_count"
            )
            self.table.replace_days(
                summarize_days(totals.hours(affected_days, batch_id), weighted_avg)
            )


@dataclass(frozen=True)
class OnTimeWindowAggregator:
    """Aggregate hourly windows, dropping events that reached their topic partition after their window closed.

    Spark's built-in watermark advances between batches and is shared by all partitions, so what it drops
    depends on batch boundaries. Here, lateness is determined by the preceding messages in the event's own
    partition. A lagging partition can therefore still update a closed window, whose row is then rewritten.
    """

    spark: SparkSession
    path: str
    delay_seconds: int = WATERMARK_DELAY_SECONDS

    @property
    def table(self) -> DayPartitionedTable:
        """The output table of closed windows."""
        return DayPartitionedTable(
            self.spark, f"{self.path}/rows", WINDOW_SCHEMA, "window_start"
        )

    @property
    def progress(self) -> MicroBatchTable:
        """Per-batch snapshots of each topic partition's maximum event time and cumulative dropped event count."""
        return MicroBatchTable(
            self.spark, f"{self.path}/progress", PARTITION_PROGRESS_SCHEMA
        )

    @property
    def _totals(self) -> RunningTotals:
        return RunningTotals(self.spark, f"{self.path}/totals", utc_date)

    def start(self, messages: DataFrame, every: str | None = None) -> StreamJob:
        """Consume a stream that delivers each topic partition in offset order."""
        writer = build_foreach_batch_writer(messages, self.add_batch)
        return start_job(
            self.spark, writer, f"{self.path}/checkpoint", self.table.read, every
        )

    def dropped_events(self) -> int:
        """Return the number of late events dropped across all runs."""
        per_partition_df = (
            self.progress.read()
            .groupBy("topic_partition")
            .agg(F.max("dropped_events").alias("dropped"))
        )
        return per_partition_df.agg(F.sum("dropped")).first()[0] or 0

    def add_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Drop late events from a batch and write the windows that it closes or updates."""
        previous_progress_df = self.progress.read(batch_id - 1)
        max_event_times_df = previous_progress_df.select(
            "topic_partition", "event_time"
        )
        flagged_df = with_arrival_watermark(
            decode_messages(messages), self.delay_seconds, max_event_times_df
        )
        flagged_df = materialize(flagged_df.withColumn("is_late", is_late()))
        affected_days = self._totals.add(
            flagged_df.where(is_price_event() & ~F.col("is_late")), batch_id
        )

        updates_df = flagged_df.select(
            "topic_partition",
            "event_time",
            F.col("is_late").cast("bigint").alias("dropped_events"),
        )
        aggs = [
            F.max("event_time").alias("event_time"),
            F.sum("dropped_events").alias("dropped_events"),
        ]
        self.progress.write(
            previous_progress_df.unionByName(updates_df)
            .groupBy("topic_partition")
            .agg(*aggs),
            batch_id,
        )
        self._write_closed(affected_days, batch_id)

    def _write_closed(self, days: set[str], batch_id: int) -> None:
        """Rewrite the closed windows for ``days`` and for any day that had open windows before the batch."""
        previous_watermark = self._watermark(batch_id - 1)
        watermark = self._watermark(batch_id)
        if watermark is None:
            return
        if previous_watermark is not None:
            first_open_day = str(
                dt.date(1970, 1, 1) + dt.timedelta(seconds=max(previous_watermark, 0))
            )
            days = days | {
                day for day in self._totals.table.days() if day >= first_open_day
            }
        hourly_df = self._totals.hours(days, batch_id)
        self.table.replace_days(
            hourly_df.where(F.unix_seconds("window_end") <= watermark)
        )

    def _watermark(self, batch_id: int) -> int | None:
        return (
            self.progress.read(batch_id)
            .agg(F.unix_seconds(F.max("event_time")) - self.delay_seconds)
            .first()[0]
        )


def upsert_latest_prices(
    messages: DataFrame, path: str, *, every: str | None = None
) -> StreamJob:
    """Maintain a table of the latest price per location, regardless of arrival order.

    The state is only one row per location, so it is kept in the state store. Each batch emits complete
    rows for the locations it changed, which makes the upsert idempotent.
    """
    target_table = KeyedTable(
        messages.sparkSession, f"{path}/rows", LATEST_PRICE_SCHEMA, "location_name"
    )
    price = F.col("lmp_total").cast("double").alias("lmp_total")
    latest_event = F.max(F.struct("event_time", "published_at", "message_id", price))
    latest_df = (
        filter_non_null(extract_price_events(messages), "lmp_total")
        .groupBy("location_name")
        .agg(latest_event.alias("newest"), F.count("*").alias("priced_events"))
        .select(
            "location_name",
            "newest.event_time",
            "newest.lmp_total",
            "newest.message_id",
            "priced_events",
        )
    )
    writer = build_foreach_batch_writer(
        latest_df, lambda batch_df, _: target_table.upsert(batch_df)
    ).outputMode("update")
    return start_job(
        messages.sparkSession, writer, f"{path}/checkpoint", target_table.read, every
    )
