"""Helpers for starting streaming queries and reading their output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridtally.scratch import short_lived
from gridtally.session import is_local, job_settings

# Applied unless the session overrides them. A query keeps the settings it was started with.
STREAM_DEFAULTS = {
    # A backlog opens all of its windows at once, so state belongs on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows within each partition before the shuffle to reduce skew from busy locations.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query with a ``read`` callback that returns its output so far.

    The optional ``sequel`` callback starts follow-up queries after the first one terminates.
    """

    spark: SparkSession
    query: StreamingQuery
    read: Callable[[], DataFrame]
    sequel: Callable[[], Iterator[StreamingQuery]] | None = None

    def queries(self) -> Iterator[StreamingQuery]:
        """Yield each query as it starts, awaiting its termination before starting the next."""
        yield self.query
        with job_settings(
            self.spark
        ):  # File sources list files with the caller's session, not the query's.
            self.query.awaitTermination()
        if self.sequel:
            yield from self.sequel()

    def result(self) -> DataFrame:
        """Wait for the job to complete and return its output. If it was stopped manually, use ``read`` instead."""
        list(self.queries())
        return self.read()


def start_job(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    read_output: Callable[[], DataFrame],
    every: str | None,
) -> StreamJob:
    """Start a streaming query, or resume it from ``checkpoint_path``.

    If ``every`` is a trigger interval such as ``"10 seconds"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = dict(STREAM_DEFAULTS)
    if is_local(spark):
        # Stateful queries cannot coalesce partitions, and 200 state stores overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with job_settings(spark, defaults):
        return StreamJob(
            spark,
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start(),
            read_output,
        )


def build_foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch and its ID, then frees its scratch data."""
    return df.writeStream.foreachBatch(short_lived()(process_batch))
