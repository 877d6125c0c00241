"""Producer side of the streaming pipeline: normalize reports, export them as CSV and publish them in order."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.messages import build_ordered_payloads, build_replay_manifest
from gridtally.operators.report_layout import parse_data_records
from gridtally.operators.staging import serialize_events, normalize_records
from gridtally.schemas import WATERMARK_DELAY_SECONDS, WINDOW_MINUTES
from gridtally.scratch import materialize
from gridtally.sources.normalized_csv import write_events_csv
from gridtally.sources.tables import create_local_df
from gridtally.sources.topics import Topic


def compute_flush_offset(
    window_minutes: int = WINDOW_MINUTES, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> int:
    """Return the offset in seconds from the last event that a flush record needs to close that event's window."""
    return window_minutes * 60 + delay_seconds


FLUSH_OFFSET_SECONDS = compute_flush_offset()


class DeliveryError(RuntimeError):
    """Raised when the topic's message count for a replay differs from the number sent."""


@dataclass(frozen=True)
class ReplayResult:
    """The run ID, input row count and delivered message count of a replay."""

    run_id: int
    input_rows: int
    delivered: int


def normalize_to_csv(records_df: DataFrame, output_path: str) -> str:
    """Write the data records of all reports, valid or not, as normalized events and return the run ID."""
    run_id = str(uuid.uuid4())
    write_events_csv(
        serialize_events(normalize_records(parse_data_records(records_df), run_id)),
        output_path,
    )
    return run_id


def publish_events(
    events_df: DataFrame,
    topic: Topic,
    *,
    flush: bool = True,
    flush_offset_seconds: int = FLUSH_OFFSET_SECONDS,
) -> ReplayResult:
    """Publish serialized events in replay order and verify the message count in the topic.

    Ties are broken by ``row_seq``, or by input order if that column is missing. The flush record is
    sent only after all events are published; it lets consumers close their final windows.
    """
    if flush_offset_seconds <= 0:
        raise ValueError(
            f"the flush offset must be positive, not {flush_offset_seconds}"
        )
    if "row_seq" not in events_df.columns:
        # Materialize to avoid reparsing text files for the manifest, the sort's sampling pass and the sort itself.
        events_df = materialize(
            events_df.withColumn("row_seq", F.monotonically_increasing_id())
        )
    input_count, flush_payload = build_replay_manifest(
        events_df, flush_offset_seconds
    ).first()
    if flush and flush_payload is None:
        raise ValueError(
            "a flush record needs at least one event with a readable timestamp"
        )

    run_id = time.time_ns()
    topic.publish(build_ordered_payloads(events_df), run_id)
    if flush:
        topic.publish(
            create_local_df(
                events_df.sparkSession, [(flush_payload,)], "payload string"
            ),
            run_id,
        )

    delivered_count = topic.read().where(F.col("run_id") == run_id).count()
    if delivered_count != input_count + flush:
        raise DeliveryError(
            f"replay {run_id} sent {input_count + flush} messages, but the topic holds {delivered_count}"
        )
    return ReplayResult(run_id, input_count, delivered_count)
