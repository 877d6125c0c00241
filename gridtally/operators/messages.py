"""Encode events as ordered JSON payloads, and decode topic messages into typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import wire
from gridtally.functions.fences import filter_after_parsing
from gridtally.functions.market_time import add_seconds
from gridtally.functions.parsing import parse_number
from gridtally.schemas import CONTROL_FIELD, EVENT_FIELDS, FLUSH_MARKER

REPLAY_ORDER = ("market_timestamp_utc", "location_id", "location_name")
CONSUMED_FIELDS = ("market_timestamp_utc", "location_name", "lmp_total", CONTROL_FIELD)


def build_ordered_payloads(events: DataFrame) -> DataFrame:
    """Encode each event as a ``payload``, sorted by time, location id and name (as strings), then by ``row_seq``.

    Each row includes the ``event_time`` that consumers will assign to it. Encoding runs after the sort to
    avoid shuffling the JSON keys.
    """
    sort_keys = [F.coalesce(field, F.lit("")) for field in REPLAY_ORDER]
    event_time = wire.parse_event_time(F.col("market_timestamp_utc")).alias(
        "event_time"
    )
    return events.orderBy(*sort_keys, "row_seq").select(
        wire.encode_json(EVENT_FIELDS).alias("payload"), event_time
    )


def build_replay_manifest(events: DataFrame, flush_offset_seconds: int) -> DataFrame:
    """Return a single row with ``input_rows`` and the ``payload`` of the flush record that ends the replay.

    The flush record is timestamped ``flush_offset_seconds`` after the latest event with a parseable
    timestamp. If there is no such event, the payload is null.
    """
    raw_timestamp = F.col("market_timestamp_utc")
    totals = (
        events.groupBy(raw_timestamp)
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("input_rows"),
            F.max(
                F.when(wire.parse_timestamp(raw_timestamp).isNotNull(), raw_timestamp)
            ).alias("last_time"),
        )
    )
    flush_time = add_seconds(
        wire.parse_timestamp(F.col("last_time")), flush_offset_seconds
    )
    fields = dict.fromkeys(EVENT_FIELDS, F.lit(""))
    fields |= {
        "market_timestamp_utc": wire.format_timestamp(flush_time),
        CONTROL_FIELD: F.lit(FLUSH_MARKER),
    }
    payload = F.when(F.col("last_time").isNotNull(), wire.encode_json(list(fields)))
    return totals.withColumns(fields).select("input_rows", payload.alias("payload"))


def decode_messages(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Add ``event_time``, ``location_name``, ``lmp_total``, the control marker and ``message_kind``.

    The kind is the first match among ``malformed``, ``no_time``, ``flush``, ``no_name`` and ``price``.
    Supports both streaming and batch reads of a topic.
    """
    decoded = wire.with_json_body(
        messages, (*CONSUMED_FIELDS, *extra_fields)
    ).withColumns(
        {
            "event_time": wire.parse_event_time(F.col("body.market_timestamp_utc")),
            "lmp_total": parse_number(F.col("body.lmp_total")),
            **{
                field: F.col("body")[field]
                for field in ("location_name", CONTROL_FIELD, *extra_fields)
            },
        }
    )
    message_kind = (
        F.when(F.col("body").isNull(), "malformed")
        .when(F.col("event_time").isNull(), "no_time")
        .when(F.col(CONTROL_FIELD) == FLUSH_MARKER, "flush")
        .when(F.col("location_name").isNull(), "no_name")
        .otherwise("price")
    )
    return decoded.withColumn("message_kind", message_kind).drop("body")


def is_price_event() -> Column:
    """Return a predicate that matches decoded price events, including those with an unparseable price."""
    return F.col("message_kind") == "price"


def extract_price_events(messages: DataFrame) -> DataFrame:
    """Decode ``messages`` and keep only the price events. Intended for jobs without a watermark."""
    return filter_after_parsing(decode_messages(messages), is_price_event())
