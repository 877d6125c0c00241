"""End-to-end streaming and batch pipelines from report files to hourly prices."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.wire import parse_event_time
from gridtally.plans.landing import land_reports
from gridtally.plans.replay import (
    compute_flush_offset,
    normalize_to_csv,
    publish_events,
)
from gridtally.plans.warehouse import Warehouse
from gridtally.quality.reconcile import agreement_by_date, compare_hours
from gridtally.schemas import WINDOW_MINUTES
from gridtally.scratch import materialize
from gridtally.sources.normalized_csv import read_events_csv
from gridtally.sources.tables import FolderTable, create_local_df
from gridtally.sources.topics import FolderTopic, Topic
from gridtally.streaming.jobs import aggregate_windows
from gridtally.streaming.sinks import FolderSink

RECEIPT_SCHEMA = "file_path string, run_no int, run_id bigint, closed_until bigint, late_records bigint"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamingPipeline:
    """Incrementally normalizes, publishes and aggregates reports, storing its state under ``path``.

    ``topic`` is the destination topic, with its own publisher options. It defaults to a folder under ``path``.
    """

    spark: SparkSession
    path: str
    window_minutes: int = WINDOW_MINUTES
    topic: Topic | None = None

    def run(self, records: DataFrame) -> DataFrame:
        """Publish new files (identified by ``file_path``), resume the stream and return the sink contents.

        A replay is committed once its delivery is verified and recorded; messages from uncommitted attempts are
        never consumed. A run can therefore be interrupted and retried at any point. Records for windows that an
        earlier run closed are late: they are dropped, counted in ``runs`` and logged.
        """
        if previous_runs := self.runs().collect():
            # An earlier run may have stopped before its stream ended. Its windows must close before new ones open.
            windows = self._consume()
            records = records.join(
                self._receipts.read().select("file_path"), "file_path", "anti"
            )
            if records.isEmpty():
                return windows
        closed_until = max(
            (run.closed_until for run in previous_runs if run.closed_until),
            default=None,
        )
        self._publish(records, len(previous_runs) + 1, closed_until)
        return self._consume()

    def runs(self) -> DataFrame:
        """Return each run's number, replay id, last closed window end (Unix seconds) and late record count."""
        return self._receipts.read().drop("file_path").distinct()

    def with_run_numbers(self, windows: DataFrame) -> DataFrame:
        """Add ``run_no``, the run that wrote each sink row, which is the first run that closed its window."""
        run_cutoffs = (
            self.runs()
            .agg(F.sort_array(F.collect_list(F.struct("run_no", "closed_until"))))
            .scalar()
        )
        closing_runs = F.filter(
            "run_no", lambda run: run["closed_until"] >= F.unix_seconds("window_end")
        )
        return windows.withColumn("run_no", run_cutoffs).withColumn(
            "run_no", F.get(closing_runs, 0)["run_no"]
        )

    @property
    def _receipts(self) -> FolderTable:
        return FolderTable(self.spark, f"{self.path}/published_files", RECEIPT_SCHEMA)

    @property
    def _topic(self) -> Topic:
        return self.topic or FolderTopic(self.spark, f"{self.path}/topic")

    def _publish(
        self, records: DataFrame, run_no: int, closed_until: int | None
    ) -> None:
        csv_path = f"{self.path}/normalized/run-{run_no}"
        window_secs = 60 * self.window_minutes
        normalize_to_csv(records, csv_path)
        events = read_events_csv(self.spark, csv_path)
        events = materialize(
            events.withColumn("row_seq", F.monotonically_increasing_id())
        )
        window_end = (
            F.floor(
                F.unix_seconds(parse_event_time(F.col("market_timestamp_utc")))
                / window_secs
            )
            + 1
        ) * window_secs
        max_window_end, late_count = events.agg(
            F.max(window_end), F.count_if(window_end <= F.lit(closed_until))
        ).first()
        flush_offset = compute_flush_offset(self.window_minutes)
        replay = publish_events(
            events,
            self._topic,
            flush=max_window_end is not None,
            flush_offset_seconds=flush_offset,
        )

        run_metadata = {
            "run_id": replay.run_id,
            "closed_until": max_window_end,
            "late_records": late_count,
        }
        metadata_cols = (
            F.lit(value).cast("bigint").alias(name)
            for name, value in run_metadata.items()
        )
        # Add a row with a null path so that a first run with no input files is still recorded.
        files = (
            records.select("file_path")
            .union(create_local_df(self.spark, [(None,)], "file_path string"))
            .distinct()
        )
        self._receipts.append(
            files.select("file_path", F.lit(run_no).alias("run_no"), *metadata_cols)
        )
        log.log(
            logging.WARNING if late_count else logging.INFO,
            "run %d: %d records were late and dropped",
            run_no,
            late_count,
        )

    def _consume(self) -> DataFrame:
        committed_run_ids = [run.run_id for run in self.runs().collect()]
        messages = self._topic.read_stream().where(
            F.col("run_id").isin(committed_run_ids)
        )
        return aggregate_windows(
            messages, FolderSink(f"{self.path}/windows"), self.window_minutes
        ).result()


def run_streaming_pipeline(
    records: DataFrame, path: str, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Run the ``StreamingPipeline`` under ``path`` once."""
    return StreamingPipeline(records.sparkSession, path, window_minutes).run(records)


def compare_stream_and_batch(records: DataFrame, path: str) -> DataFrame:
    """Run the streaming and batch pipelines on the same reports and reconcile their stored results by market date."""
    stream_result = run_streaming_pipeline(records, f"{path}/stream")
    warehouse = Warehouse(records.sparkSession, f"{path}/warehouse")
    land_reports(records, warehouse.raw)
    warehouse.build_hourly(warehouse.staging())
    return agreement_by_date(compare_hours(stream_result, warehouse.hourly.read()))
