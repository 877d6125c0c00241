"""Queries that publish to the price topic and consume it as a stream."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.parsing import parse_number
from gridtally.functions.wire import with_json_body
from gridtally.operators.lateness import find_late_events, count_late_events_by_delay
from gridtally.operators.messages import decode_messages
from gridtally.plans.paths import StreamingPipeline, run_streaming_pipeline
from gridtally.plans.replay import publish_events
from gridtally.quality.reconcile import window_profile
from gridtally.queries import inputs
from gridtally.schemas import CONTROL_FIELD, EVENT_FIELDS
from gridtally.scratch import materialize, create_scratch_folder
from gridtally.sources.archive import unpack_archive
from gridtally.sources.database import session_database
from gridtally.sources.datasets import read_table, stream_messages_by_offset
from gridtally.sources.normalized_csv import read_events_csv, write_events_csv
from gridtally.sources.tables import create_local_df
from gridtally.sources.topics import FolderTopic
from gridtally.streaming import jobs, monitor, upserts
from gridtally.streaming.report_watch import ReportWatch
from gridtally.streaming.sinks import DatabaseSink, FolderSink

# Watermark delays to evaluate, in seconds: from the default up to one day.
CANDIDATE_DELAYS = (5, 3600, 7200, 10_800, 21_600, 43_200, 86_400)
DEFAULT_SECOND_RUN = dt.datetime(2026, 3, 19, tzinfo=dt.UTC)


def normalized_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized events as CSV files and read them back as string columns."""
    path = f"{create_scratch_folder(spark, 'normalized')}/events"
    write_events_csv(read_table(spark, data_dir, "normalized_prices"), path)
    return read_events_csv(spark, path)


def replay_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the normalized events in order with a final flush record, and return the messages read back."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    publish_events(read_table(spark, data_dir, "normalized_prices"), topic)
    messages_df = with_json_body(
        topic.read_with_positions(), (*EVENT_FIELDS, CONTROL_FIELD)
    )
    return messages_df.select("publish_position", "body.*")


def reports_to_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline from the report files, through CSV and the topic, to the hourly sink."""
    return run_streaming_pipeline(
        inputs.extract_report_files(spark, data_dir).read(),
        create_scratch_folder(spark, "stream-path"),
    )


def incremental_stream_path(
    spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_SECOND_RUN
) -> DataFrame:
    """Run the streaming pipeline on reports fetched before ``cut``, then on all reports, and return the sink rows."""
    archive_df = read_table(spark, data_dir, "report_files")
    download_dir = create_scratch_folder(spark, "reports")
    pipeline = StreamingPipeline(spark, create_scratch_folder(spark, "stream-path"))
    before_cutoff = F.col("fetched_at") < F.lit(cut)
    pipeline.run(unpack_archive(archive_df.where(before_cutoff), download_dir).read())
    return pipeline.with_run_numbers(
        pipeline.run(
            unpack_archive(archive_df.where(~before_cutoff), download_dir).read()
        )
    )


def stream_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic into mean, maximum and count per location for each closed hourly window."""
    sink = FolderSink(create_scratch_folder(spark, "hourly"))
    return jobs.aggregate_windows(
        inputs.read_message_stream(spark, data_dir), sink
    ).result()


def stream_sized_windows(
    spark: SparkSession, data_dir: str, window_minutes: int = 180
) -> DataFrame:
    """Aggregate the topic into closed windows of ``window_minutes`` (three hours by default)."""
    sink = FolderSink(create_scratch_folder(spark, "windows"))
    return jobs.aggregate_windows(
        inputs.read_message_stream(spark, data_dir), sink, window_minutes
    ).result()


def stream_hourly_to_database(
    spark: SparkSession, data_dir: str, table_name: str = "hourly_windows"
) -> DataFrame:
    """Reset a database sink, stream closed hourly windows into it, and profile its rows per window."""
    with session_database(spark) as database:
        sink = DatabaseSink(
            database, table_name, create_scratch_folder(spark, "checkpoints")
        )
        sink.reset()
        windows_df = jobs.aggregate_windows(
            inputs.read_message_stream(spark, data_dir), sink
        ).result()
        return materialize(window_profile(windows_df))


def stream_dedup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's events and aggregate them by hour."""
    sink = FolderSink(create_scratch_folder(spark, "distinct"))
    return jobs.aggregate_distinct(
        inputs.read_message_stream(spark, data_dir), sink
    ).result()


def stream_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic by hour, dropping late events that arrived after their window closed."""
    aggregator = upserts.OnTimeWindowAggregator(
        spark, create_scratch_folder(spark, "on-time")
    )
    for messages_df in stream_messages_by_offset(spark, data_dir):
        aggregator.start(messages_df).result()
    logging.getLogger(__name__).info(
        "dropped %d late events", aggregator.dropped_events()
    )
    return aggregator.table.read()


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that arrived after their hourly window closed, and how late they were."""
    return find_late_events(
        decode_messages(read_table(spark, data_dir, "price_messages"))
    )


def watermark_delay_tradeoff(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the events each watermark delay would drop, to show the trade-off between completeness and latency."""
    return count_late_events_by_delay(
        decode_messages(read_table(spark, data_dir, "price_messages")), delays
    )


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each location's prices over 24-hour windows that slide every six hours."""
    return jobs.aggregate_sliding_windows(
        inputs.read_message_stream(spark, data_dir),
        create_scratch_folder(spark, "trailing"),
    ).result()


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into typed events, and quarantine invalid messages with a reason."""
    messages_df = jobs.route_messages(
        inputs.read_message_stream(spark, data_dir),
        create_scratch_folder(spark, "decoded"),
    ).result()
    return messages_df.select(
        "message_id",
        "message_kind",
        "event_time",
        "location_name",
        F.col("lmp_total").cast("double"),
        CONTROL_FIELD,
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily summary from the topic, including the current partial day."""
    summary = upserts.LiveDailySummary(spark, create_scratch_folder(spark, "daily"))
    return summary.start(inputs.read_message_stream(spark, data_dir)).result()


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest price for each location from the topic."""
    return upserts.upsert_latest_prices(
        inputs.read_message_stream(spark, data_dir),
        create_scratch_folder(spark, "board"),
    ).result()


def stream_hub_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's hourly price basis relative to the hub from the stream."""
    return jobs.track_hub_basis(
        inputs.read_message_stream(spark, data_dir),
        create_scratch_folder(spark, "basis"),
    ).result()


def stream_spike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per completed price spike session at each location."""
    return jobs.alert_on_spikes(
        inputs.read_message_stream(spark, data_dir),
        create_scratch_folder(spark, "spikes"),
    ).result()


def stream_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on streamed prices outside their location's normal range, based on warehouse history."""
    messages_df = inputs.read_message_stream(spark, data_dir)
    history_df = inputs.read_staged_prices(spark, data_dir)
    return jobs.alert_on_price_anomalies(
        messages_df, history_df, create_scratch_folder(spark, "alerts")
    ).result()


def stream_land_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the download folder, ingest each valid report once, and summarize the raw rows per file."""
    raw_df = (
        ReportWatch(
            inputs.extract_report_files(spark, data_dir),
            create_scratch_folder(spark, "watch"),
        )
        .start()
        .result()
    )
    source_row_number = F.col("source_row_number").cast("bigint")
    return raw_df.groupBy("file_path").agg(
        F.count("*").alias("landed_rows"),
        F.min(source_row_number).alias("first_row"),
        F.max(source_row_number).alias("last_row"),
        F.try_sum(parse_number(F.col("locational_marginal_price"))).alias("price_sum"),
    )


def stream_backlog_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic's backlog with the hourly job, and report health metrics after each micro-batch."""
    sink = FolderSink(create_scratch_folder(spark, "monitored"))
    job = jobs.aggregate_windows(
        inputs.read_message_stream(spark, data_dir), sink, monitored=True
    )
    health_metrics = monitor.follow(
        job, published=read_table(spark, data_dir, "price_messages").count
    )
    return create_local_df(spark, health_metrics, monitor.HEALTH_SCHEMA)
