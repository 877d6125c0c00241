"""Ingest reports exactly once as they arrive in the download folder, and keep the marts up to date."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtally.operators.report_layout import validate_reports
from gridtally.plans.landing import generate_load_id, build_raw_rows
from gridtally.plans.warehouse import Warehouse
from gridtally.schemas import REJECTION_SCHEMA
from gridtally.scratch import materialize
from gridtally.sizing import small_tasks
from gridtally.sources import folders
from gridtally.sources.reports import ReportFolder
from gridtally.sources.tables import MicroBatchTable, FolderTable, create_empty_df
from gridtally.streaming.runner import StreamJob, build_foreach_batch_writer, start_job

FILES_PER_BATCH = 10_000

# A refresh reads all raw rows of the affected days, so refreshing after every backlog batch would have quadratic cost.
# Until the backlog is cleared, refresh the marts only when the number of pending loads reaches one of these values.
BACKLOG_REFRESHES = frozenset(8**power for power in range(1, 11))


@dataclass(frozen=True)
class ReportWatch:
    """Watch ``folder``, append valid reports to the raw table of the warehouse at ``path`` and quarantine the rest.

    With ``refresh_marts``, the mart day partitions affected by a batch are also rewritten. Full batches indicate a
    backlog, so their refreshes are combined, with a final refresh as soon as the backlog is ingested. The checkpoint
    tracks processed paths. Downloads must be moved into the folder with an atomic rename.
    """

    folder: ReportFolder
    path: str
    files_per_batch: int = FILES_PER_BATCH
    refresh_marts: bool = False

    @property
    def warehouse(self) -> Warehouse:
        """The target warehouse for the reports."""
        return Warehouse(self.folder.spark, self.path)

    @property
    def raw(self) -> FolderTable:
        """The raw table that valid reports are appended to, including any previously loaded rows."""
        return self.warehouse.raw

    @property
    def quarantine(self) -> MicroBatchTable:
        """The table of invalid reports, with the rejection reason and record number."""
        return MicroBatchTable(
            self.folder.spark, f"{self.path}/quarantine", REJECTION_SCHEMA
        )

    def start(self, every: str | None = None) -> StreamJob:
        """Start watching the folder, or resume from the checkpoint."""
        spark = self.folder.spark
        # Zero-byte files do not trigger a batch, so a heartbeat adds a null-path row that triggers a check for them.
        heartbeat = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        file_stream = self.folder.arrivals(self.files_per_batch).union(
            heartbeat.select(F.lit(None).cast("string"))
        )
        job = start_job(
            spark,
            build_foreach_batch_writer(file_stream, self.land_batch),
            f"{self.path}/checkpoint",
            self.raw.read,
            every,
        )

        def run_final_refresh() -> Iterator[StreamingQuery]:
            self._catch_up(set())
            yield from ()

        return replace(job, sequel=run_final_refresh) if self.refresh_marts else job

    def land_batch(self, new_files: DataFrame, batch_id: int) -> None:
        """Validate and ingest the files of a micro-batch as a single load. Every step is safe to retry."""
        # The stream contains only paths (at most ``files_per_batch``), so large files can be split across tasks.
        batch_paths = [row.path for row in new_files.collect()]
        rejected = create_empty_df(self.folder.spark, REJECTION_SCHEMA)
        load_ids = set()
        if file_paths := sorted(filter(None, batch_paths)):
            records = self.folder.read_files(file_paths)
            # Spark packs the largest files together, so with one task per core the first task would be a straggler.
            with small_tasks(records):
                reports = validate_reports(records)
                rejected, append_name = (
                    reports.rejected,
                    hashlib.sha256(repr(file_paths).encode()).hexdigest()[:32],
                )
                if (
                    self.raw.append(
                        build_raw_rows(reports.accepted, generate_load_id()),
                        append_name,
                    )
                    and self.refresh_marts
                ):
                    load_ids.add(self.raw.read_append(append_name).first().load_id)
        # Zero-byte files count toward the batch limit but produce no rows, so treat more than half the limit as full.
        if len(file_paths) > self.files_per_batch / 2:
            self._extend_backlog(load_ids)
        elif self.refresh_marts:
            self._catch_up(load_ids)
        if None in batch_paths:
            rejected = materialize(
                rejected.unionByName(self._new_empty_files(batch_id))
            )
        if not rejected.isEmpty():
            self.quarantine.write(rejected, batch_id)

    def _extend_backlog(self, load_ids: set[str]) -> None:
        """Persist a marker for a full batch's load so that its pending refresh survives a restart."""
        self._mark("landed", load_ids)
        if load_ids and len(backlog := self._backlog()) in BACKLOG_REFRESHES:
            self.warehouse.refresh_marts(backlog)

    def _catch_up(self, load_ids: set[str]) -> None:
        """Refresh the marts for ``load_ids`` and for any loads still in the backlog."""
        backlog = self._backlog()
        if pending_load_ids := backlog | load_ids:
            self.warehouse.refresh_marts(pending_load_ids)
        self._mark("refreshed", backlog)

    def _backlog(self) -> set[str]:
        return self._marked("landed") - self._marked("refreshed")

    def _marked(self, state: str) -> set[str]:
        return set(
            folders.list_child_names(self.folder.spark, f"{self.path}/backlog/{state}")
        )

    def _mark(self, state: str, load_ids: set[str]) -> None:
        for load_id in load_ids:
            folders.create_folder(
                self.folder.spark, f"{self.path}/backlog/{state}/{load_id}"
            )

    def _new_empty_files(self, batch_id: int) -> DataFrame:
        new_empty_files = self.folder.empty_files().join(
            self.quarantine.read_others(batch_id), "file_path", "anti"
        )
        return new_empty_files.withColumns(
            {"reason": F.lit("too_short"), "record_number": F.lit(1).cast("bigint")}
        )
