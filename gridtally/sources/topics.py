"""Message topics backed by Kafka or by a folder that emulates it. Both return rows with ``MESSAGE_SCHEMA``."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.ordering import (
    PARTITION_ID_SHIFT,
    with_row_number_from_sequence,
)
from gridtally.schemas import MESSAGE_SCHEMA
from gridtally.scratch import short_lived, create_scratch_folder
from gridtally.sources.tables import FolderTable


class Topic(Protocol):
    """Interface for publishing payloads in order and reading them from the earliest offset."""

    def publish(self, payloads: DataFrame, run_id: int) -> None: ...

    def read(self) -> DataFrame: ...

    def read_stream(self) -> DataFrame: ...


@dataclass(frozen=True)
class FolderTopic:
    """A single-partition topic stored as Parquet files that are written and read in parallel.

    Offsets increase in publish order but are not contiguous. Each publish is atomic, so a consumer
    never sees its later hours before its earlier ones.
    """

    spark: SparkSession
    path: str

    @property
    def _table(self) -> FolderTable:
        return FolderTable(self.spark, self.path, MESSAGE_SCHEMA)

    def publish(self, payloads: DataFrame, run_id: int) -> None:
        """Append the ``payload`` column of a sorted DataFrame, preserving its order."""
        # Appends are named by their first offset, so only the latest one needs scanning, unless it is empty.
        latest_messages = self._table.last_append()
        max_offset = (
            (self.read() if latest_messages.isEmpty() else latest_messages)
            .agg(F.max("message_offset"))
            .first()[0]
        )
        start_offset = (
            0
            if max_offset is None
            else ((max_offset >> PARTITION_ID_SHIFT) + 1) << PARTITION_ID_SHIFT
        )
        messages = payloads.withColumn(
            "message_offset", F.monotonically_increasing_id() + start_offset
        ).withColumns(
            {
                "message_id": F.col("message_offset"),
                "topic_partition": F.lit(0).cast("bigint"),
                "published_at": F.current_timestamp(),
                "run_id": F.lit(run_id).cast("bigint"),
            }
        )
        self._table.append(messages, f"{start_offset:020}-{time.time_ns()}")

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._table.read()

    def read_stream(self) -> DataFrame:
        """Read existing and new messages as a stream."""
        return self._table.read_stream()

    def read_with_positions(self) -> DataFrame:
        """Read all messages and add ``publish_position``, the 1-based position within each run."""
        return with_row_number_from_sequence(
            self.read(), ["run_id"], "message_offset", "publish_position"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of unkeyed messages. ``options`` are passed to Spark's Kafka connector, which must be installed."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"
    messages_per_task: int = 50_000

    def publish(self, payloads: DataFrame, run_id: int) -> None:
        """Send the ``payload`` column, waiting for all replicas to acknowledge.

        Payloads with the same ``event_time`` are sent in parallel. Event times are sent in ascending order, because
        sending a later hour too early would advance the consumers' watermarks and close the earlier windows.
        """
        if "event_time" not in payloads.columns:
            self._send(payloads, run_id)
            return
        event_second = F.coalesce(
            F.unix_seconds("event_time"), F.lit(-(2**62))
        ).alias("second")
        with short_lived():
            staging_path = f"{create_scratch_folder(self.spark, 'outbox')}/slices"
            payloads.select("payload", event_second).write.partitionBy(
                "second"
            ).parquet(staging_path)
            reader = self.spark.read.schema("payload string, second bigint")
            # Collects one row per distinct event time, so the result is bounded by the time range.
            for epoch_second, count in sorted(
                reader.parquet(staging_path).groupBy("second").count().collect()
            ):
                num_partitions = math.ceil(count / self.messages_per_task)
                self._send(
                    reader.parquet(f"{staging_path}/second={epoch_second}").repartition(
                        num_partitions
                    ),
                    run_id,
                )

    def _send(self, payloads: DataFrame, run_id: int) -> None:
        options = {**self._connection, "topic": self.name, "kafka.acks": "all"}
        to_kafka_records(payloads, run_id).write.save(
            format=self.connector, mode="append", **options
        )

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka_records(
            self.spark.read.format(self.connector).options(**self._subscription).load()
        )

    def read_stream(self) -> DataFrame:
        """Read existing and new messages as a stream."""
        return from_kafka_records(
            self.spark.readStream.format(self.connector)
            .options(**self._subscription)
            .load()
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    @property
    def _subscription(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self._connection,
        }


def to_kafka_records(payloads: DataFrame, run_id: int) -> DataFrame:
    """Convert payloads to the Kafka sink schema, with the run ID as a header."""
    header = F.struct(
        F.lit("run_id").alias("key"), F.lit(str(run_id)).cast("binary").alias("value")
    )
    return payloads.select(
        F.col("payload").cast("binary").alias("value"), F.array(header).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. The message ID packs the partition above a 48-bit offset."""
    run_header = F.get(F.filter("headers", lambda header: header["key"] == "run_id"), 0)
    partition = F.col("partition").cast("bigint")
    return records.select(
        (F.shiftleft(partition, 48) + F.col("offset")).alias("message_id"),
        partition.alias("topic_partition"),
        F.col("offset").alias("message_offset"),
        F.col("timestamp").alias("published_at"),
        run_header["value"].cast("string").try_cast("bigint").alias("run_id"),
        F.col("value").cast("string").alias("payload"),
    )
