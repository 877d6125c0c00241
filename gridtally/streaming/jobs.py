"""Streaming jobs that append to a table as messages arrive.

Each job takes a stream of topic messages, starts a query and returns it. ``every`` selects between running
indefinitely and processing only the backlog; see ``runner.start_job``. Backlog messages are never treated as
late, regardless of micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.analytics.spreads import compute_hourly_basis
from gridtally.functions import money
from gridtally.operators.marts import HOURLY_KEY
from gridtally.operators.messages import (
    decode_messages,
    is_price_event,
    extract_price_events,
)
from gridtally.operators.ordering import compute_exact_percentiles
from gridtally.operators.skew import salted_join
from gridtally.schemas import (
    HUB_NAME,
    PRICE_TYPE,
    WATERMARK_DELAY_SECONDS,
    WINDOW_MINUTES,
)
from gridtally.scratch import materialize
from gridtally.sources.tables import MicroBatchTable
from gridtally.streaming.backlog import start_windowed
from gridtally.streaming.monitor import counting_events
from gridtally.streaming.runner import StreamJob, build_foreach_batch_writer, start_job
from gridtally.streaming.sinks import FolderSink, Sink
from gridtally.streaming.windows import (
    deduplicate_events,
    spike_sessions,
    build_time_window,
    apply_watermark,
    to_window_sink_rows,
    aggregate_by_window,
)

BASIS_SCHEMA = f"location_name string, window_start timestamp, location_price {PRICE_TYPE}, hub_price {PRICE_TYPE}, basis {PRICE_TYPE}"
ALERT_SCHEMA = (
    f"message_id bigint, location_name string, event_time timestamp, lmp_total {PRICE_TYPE}, low_limit {PRICE_TYPE}, "
    f"high_limit {PRICE_TYPE}, direction string"
)

# A location's normal range spans its 1st to 99th percentile and requires at least MIN_HISTORY prices.
NORMAL_RANGE_PERCENTILES = (1, 99)
MIN_HISTORY = 100


def _append_closed_windows(
    messages: DataFrame,
    sink: Sink,
    aggregate: Callable[[DataFrame], DataFrame],
    every: str | None,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    extra_fields: tuple[str, ...] = (),
) -> StreamJob:
    """Apply ``aggregate`` to the watermarked price events and append the result to ``sink``."""

    def start_query(source: DataFrame, watermark_delay: str) -> StreamJob:
        return sink.start(
            aggregate(
                apply_watermark(decode_messages(source, *extra_fields), watermark_delay)
            ),
            every,
        )

    return start_windowed(
        messages,
        f"{sink.checkpoint()}-backlog",
        start_query,
        delay_seconds,
        live=every is not None,
    )


def aggregate_windows(
    messages: DataFrame,
    sink: Sink,
    window_minutes: int = WINDOW_MINUTES,
    *,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    every: str | None = None,
    monitored: bool = False,
) -> StreamJob:
    """Append the mean, maximum and count per location for each window closed by the watermark.

    Messages that cannot be decoded are skipped; unparseable prices are counted but not averaged. If ``monitored``
    is set, the job also records the counts that ``monitor.follow`` uses to report dropped events.
    """
    window = build_time_window(window_minutes)

    def aggregate(events: DataFrame) -> DataFrame:
        return to_window_sink_rows(
            aggregate_by_window(
                counting_events(events, window_minutes) if monitored else events, window
            )
        )

    return _append_closed_windows(messages, sink, aggregate, every, delay_seconds)


def aggregate_distinct(
    messages: DataFrame,
    sink: Sink,
    window_minutes: int = WINDOW_MINUTES,
    *,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    every: str | None = None,
    monitored: bool = False,
) -> StreamJob:
    """Aggregate like ``aggregate_windows``, but first deduplicate events from retries and repeated replays."""
    window = build_time_window(window_minutes)

    def aggregate(events: DataFrame) -> DataFrame:
        deduplicated = deduplicate_events(
            counting_events(events, window_minutes) if monitored else events, window
        )
        return to_window_sink_rows(aggregate_by_window(deduplicated, F.col("window")))

    return _append_closed_windows(
        messages, sink, aggregate, every, delay_seconds, ("location_id",)
    )


def aggregate_sliding_windows(
    messages: DataFrame,
    path: str,
    window_hours: int = 24,
    slide_hours: int = 6,
    *,
    every: str | None = None,
) -> StreamJob:
    """Append per-location aggregates over a window of ``window_hours`` that slides every ``slide_hours``."""
    window = build_time_window(window_hours * 60, slide_hours * 60)
    min_price = F.min("lmp_total").cast("double").alias("min_lmp_total")

    def aggregate(events: DataFrame) -> DataFrame:
        return to_window_sink_rows(
            aggregate_by_window(events, window, min_price), "min_lmp_total"
        )

    return _append_closed_windows(messages, FolderSink(path), aggregate, every)


def route_messages(
    messages: DataFrame, path: str, *, every: str | None = None
) -> StreamJob:
    """Decode messages and write each to one of three ``route`` partitions in a single commit.

    Price events go to ``events`` and flush records to ``control``. All other messages go to ``quarantine``
    with their payload and the reason in ``message_kind``.
    """
    route = (
        F.when(is_price_event(), "events")
        .when(F.col("message_kind") == "flush", "control")
        .otherwise("quarantine")
    )
    routed = decode_messages(messages).withColumn("route", route)
    rows = routed.withColumn(
        "payload", F.when(F.col("route") == "quarantine", F.col("payload"))
    )
    return FolderSink(path, partition_by=("route",)).start(rows, every)


def alert_on_spikes(
    messages: DataFrame, path: str, *, every: str | None = None
) -> StreamJob:
    """Append one alert per session of high prices at a location, once the session closes."""
    return _append_closed_windows(messages, FolderSink(path), spike_sessions, every)


def compute_alert_thresholds(staged: DataFrame) -> DataFrame:
    """Compute ``low_limit`` and ``high_limit`` for each location with enough history in the warehouse."""
    history = materialize(
        staged.dropna(subset="location_name").select("location_name", "lmp_total")
    )
    return (
        compute_exact_percentiles(
            history, ["location_name"], "lmp_total", NORMAL_RANGE_PERCENTILES
        )
        .where(F.col("value_count") >= MIN_HISTORY)
        .groupBy("location_name")
        .agg(
            F.min("lmp_total").alias("low_limit"),
            F.max("lmp_total").alias("high_limit"),
        )
    )


def alert_on_price_anomalies(
    messages: DataFrame, staged: DataFrame, path: str, *, every: str | None = None
) -> StreamJob:
    """Append an alert for each price outside its location's normal range. Thresholds are computed once at startup."""
    price = F.col("lmp_total")
    direction = F.when(price < F.col("low_limit"), "low").when(
        price > F.col("high_limit"), "high"
    )
    thresholds = materialize(compute_alert_thresholds(staged))
    table = MicroBatchTable(messages.sparkSession, f"{path}/rows", ALERT_SCHEMA)

    def write_batch(events: DataFrame, batch_id: int) -> None:
        classified = salted_join(
            materialize(events), thresholds, "location_name"
        ).withColumn("direction", direction)
        table.write(classified.where(F.col("direction").isNotNull()), batch_id)

    events = extract_price_events(messages).select(
        "message_id", "location_name", "event_time", price
    )
    return start_job(
        table.spark,
        build_foreach_batch_writer(events, write_batch),
        f"{path}/checkpoint",
        table.read,
        every,
    )


def track_hub_basis(
    messages: DataFrame, path: str, hub: str = HUB_NAME, *, every: str | None = None
) -> StreamJob:
    """Append each location's hourly price with the hub price and basis when the hourly window closes.

    A single watermark closes an hour for all locations in the same micro-batch. Both sides can therefore be
    joined within that batch regardless of arrival order, so the join is stateless.
    """
    table = MicroBatchTable(messages.sparkSession, f"{path}/rows", BASIS_SCHEMA)
    avg_price = money.divide(F.col("price_sum"), F.col("priced_rows")).alias("price")

    def write_batch(hourly_prices: DataFrame, batch_id: int) -> None:
        table.write(compute_hourly_basis(materialize(hourly_prices), hub), batch_id)

    def start_query(source: DataFrame, watermark_delay: str) -> StreamJob:
        totals = aggregate_by_window(
            apply_watermark(decode_messages(source), watermark_delay),
            build_time_window(),
        )
        prices = totals.where(F.col("priced_rows") > 0).select(*HOURLY_KEY, avg_price)
        return start_job(
            table.spark,
            build_foreach_batch_writer(prices, write_batch),
            f"{path}/checkpoint",
            table.read,
            every,
        )

    return start_windowed(
        messages,
        f"{path}/checkpoint-backlog",
        start_query,
        WATERMARK_DELAY_SECONDS,
        every is not None,
    )
