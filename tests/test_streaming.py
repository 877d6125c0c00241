"""Tests for the streaming jobs, using real queries that are stopped and restarted between input batches."""

import json
import os
import random
import time
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridtally.operators.lateness import with_arrival_watermark
from gridtally.operators.marts import build_daily_mart, build_hourly_mart
from gridtally.operators.messages import decode_messages
from gridtally.plans.warehouse import Warehouse
from gridtally.queries.definitions import load_query_sql
from gridtally.queries.streams import stream_backlog_progress, stream_drop_late
from gridtally.sources import tables
from gridtally.sources.datasets import read_table
from gridtally.sources.reports import ReportFolder
from gridtally.sources.tables import (
    MicroBatchTable,
    FolderTable,
    KeyedTable,
    create_local_df,
)
from gridtally.streaming import jobs
from gridtally.streaming.report_watch import ReportWatch
from gridtally.streaming.upserts import (
    LiveDailySummary,
    OnTimeWindowAggregator,
    upsert_latest_prices,
)
from tests.builders import (
    SAMPLE_DAY,
    MessageFeed,
    event,
    flush,
    make_landed_row,
    make_record,
    make_report,
    rows,
    make_staged_df,
    utc,
    write_files,
)
from tests.comparison import run_sql

COUNT_COLUMNS = ("location_name", "window_start", "row_count")


@pytest.fixture
def feed(spark, tmp_path):
    return MessageFeed(spark, tmp_path / "feed")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


def crash_after(monkeypatch, target, method_name, run_job):
    """Run a job and inject a failure after ``method_name`` writes, but before Spark commits the micro-batch."""
    original_method = getattr(target, method_name)

    def write_and_crash(*args):
        original_method(*args)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(target, method_name, write_and_crash)
        run_job()


def test_event_falls_in_four_sliding_windows_each_emitted_once(feed, path):
    def run_job(*payloads):
        windows_df = jobs.aggregate_sliding_windows(
            feed.send(*payloads).stream(), path
        ).result()
        return rows(windows_df, "window_end", "min_lmp_total", "row_count")

    first_window = (utc("06:00"), 10.0, 1)
    assert run_job(event("05:59:59"), event("06:00:05", price=-3)) == [first_window]
    shared_windows = [
        (utc(end), -3.0, 2) for end in ("12:00", "18:00", "2026-03-18 00:00")
    ]
    assert run_job(flush("2026-03-18 06:00:05")) == [
        first_window,
        *shared_windows,
        (utc("2026-03-18 06:00"), -3.0, 1),
    ]


def test_messages_are_classified_and_routed_exactly_once(feed, path):
    jobs.route_messages(feed.send(event("04:00"), "{", "{}").stream(), path).result()
    routed_df = jobs.route_messages(
        feed.send(flush("05:00"), event("01:00", None)).stream(), path
    ).result()
    assert rows(routed_df, "message_id", "route", "message_kind", "payload") == [
        (0, "events", "price", None),
        (1, "quarantine", "malformed", "{"),
        (2, "quarantine", "no_time", "{}"),
        (3, "control", "flush", None),
        (4, "quarantine", "no_name", event("01:00", None)),
    ]


def test_spike_sessions_use_ninety_minute_gap_and_survive_restart(feed, path):
    def run_job(*payloads):
        return rows(jobs.alert_on_spikes(feed.send(*payloads).stream(), path).result())

    first_session = ("A", utc("01:00"), utc("04:00"), 3, 150.0)
    assert (
        run_job(
            event("02:30", price=150),
            event("01:00", price=100),
            event("02:00", price="99.999999999"),
        )
        == []
    )
    assert run_job(
        event("04:00", price=120), event("05:30:01", price=101), flush("07:00:05")
    ) == [first_session]
    assert run_job(event("07:00:06", "B")) == [
        first_session,
        ("A", utc("05:30:01"), utc("05:30:01"), 1, 101.0),
    ]


def test_hub_basis_handles_hub_price_arriving_after_location_price(
    feed, path, monkeypatch
):
    def run_job():
        return rows(jobs.track_hub_basis(feed.stream(), path, hub="HUB").result())

    feed.send(
        event("03:00"),
        event("04:00", price=1),
        event("04:10", price="1.000000001"),
        event("04:00", "B", ""),
    )
    assert run_job() == []
    feed.send(event("04:05", "HUB", 3), flush("06:00"))
    crash_after(monkeypatch, MicroBatchTable, "write", run_job)
    assert run_job() == [
        ("A", utc("04:00"), Decimal("1.000000001"), 3, Decimal("-1.999999999"))
    ]


def test_anomaly_alerts_require_100_historical_prices(spark, feed, path):
    history_df = make_staged_df(
        spark,
        [
            make_landed_row(name, price)
            for name, n in (("A", 200), ("B", 99))
            for price in range(1, n + 1)
        ],
    )
    feed.send(event("04:00", price=1), event("04:00", price=2))
    jobs.alert_on_price_anomalies(feed.stream(), history_df, path).result()
    feed.send(
        event("01:00", price=198),
        event("01:00", price=199),
        event("01:00", "B", 999),
        event("01:00", price=""),
    )
    alerts_df = jobs.alert_on_price_anomalies(feed.stream(), history_df, path).result()
    assert rows(alerts_df, "lmp_total", "low_limit", "high_limit", "direction") == [
        (1, 2, 198, "low"),
        (199, 2, 198, "high"),
    ]


def test_upsert_keeps_latest_price_after_crash(feed, path, monkeypatch):
    def run_job():
        return rows(upsert_latest_prices(feed.stream(), path).result())

    feed.send(event("05:00", price=1), event("05:00", "B", 2), event("05:00", "C", 3))
    run_job()
    feed.send(
        event("04:00", price=4), event("06:00", price="?"), event("05:00", "B", 5)
    )
    crash_after(monkeypatch, KeyedTable, "upsert", run_job)
    assert run_job() == [
        ("A", utc("05:00"), 1.0, 0, 2),
        ("B", utc("05:00"), 5.0, 5, 2),
        ("C", utc("05:00"), 3.0, 2, 1),
    ]


def test_daily_summary_accepts_late_events_and_counts_retried_batch_once(
    spark, feed, path, monkeypatch
):
    def run_job():
        return rows(LiveDailySummary(spark, path).start(feed.stream()).result())

    feed.send(
        event("05:00", price=30),
        event("2026-03-18 03:00", price=""),
        event("2026-03-18 04:00"),
    )
    assert run_job()[0] == (
        SAMPLE_DAY,
        "A",
        15.0,
        30.0,
        utc("05:00"),
        utc("06:00"),
        2,
        2,
    )
    feed.send(
        event("04:00", price=30), event("05:10", price="?"), flush("2026-03-20 00:00")
    )
    crash_after(monkeypatch, LiveDailySummary, "add_batch", run_job)
    first_day, second_day = run_job()
    assert first_day == (SAMPLE_DAY, "A", 22.5, 30.0, utc("04:00"), utc("05:00"), 3, 4)
    assert second_day[2:4] == (10.0, 10.0)
    feed.send(event("06:00", price=30))
    assert run_job()[0][-2:] == (4, 5)
    assert len(list(Path(path, "totals", "day=2026-03-17").glob("slot=*"))) == 2


def test_year_one_placeholder_timestamp_does_not_fail_jobs(spark, feed, tmp_path):
    placeholder_payload = json.dumps(
        {"market_timestamp_utc": "0001-01-01 00:00:00", "location_name": "B"}
    )
    feed.send(placeholder_payload, event("04:00"), flush("06:00"))
    for job in (
        LiveDailySummary(spark, str(tmp_path / "daily")),
        OnTimeWindowAggregator(spark, str(tmp_path / "hourly")),
    ):
        assert rows(job.start(feed.stream()).result(), "location_name") == [
            ("A",),
            ("B",),
        ]


def test_late_event_detection_is_independent_of_micro_batch_boundaries(
    spark, feed, tmp_path, monkeypatch
):
    rng = random.Random(4)
    times_by_partition = {
        partition: [
            f"2026-03-{17 + hour // 24} {hour % 24:02}:00:{rng.choice((0, 4, 5)):02}"
            for hour in hours
        ]
        for partition, hours in enumerate(
            [base_hour + rng.randrange(4) for base_hour in range(12, 52)]
            for _ in range(2)
        )
    }
    on_time_counts, late_count = defaultdict(int), 0
    for event_times in times_by_partition.values():
        epoch_seconds = [utc(event_time).timestamp() for event_time in event_times]
        for index, epoch_second in enumerate(epoch_seconds):
            is_late = (
                max(epoch_seconds[:index], default=0) - 5
                >= epoch_second // 3600 * 3600 + 3600
            )
            late_count += is_late
            on_time_counts[utc(event_times[index][:16])] += not is_late
    expected = sorted(
        ("A", hour, count) for hour, count in on_time_counts.items() if count
    )

    incremental_job, single_run_job = (
        OnTimeWindowAggregator(spark, str(tmp_path / name))
        for name in ("piecemeal", "at once")
    )
    incremental_job.start(
        feed.send(*map(event, times_by_partition[0][:25])).stream()
    ).result()
    feed.send(*map(event, times_by_partition[0][25:])).send(
        *map(event, times_by_partition[1]), partition=1
    )
    crash_after(
        monkeypatch,
        OnTimeWindowAggregator,
        "add_batch",
        lambda: incremental_job.start(feed.stream()).result(),
    )
    feed.send(flush("2026-03-25 00:00"), partition=2)
    for job in (incremental_job, single_run_job):
        assert rows(job.start(feed.stream()).result(), *COUNT_COLUMNS) == expected
        assert job.dropped_events() == late_count > 0


def test_large_topic_lateness_depends_on_offsets_not_file_modification_times(
    spark, feed, monkeypatch
):
    for hour in range(4, 7):
        for partition in range(2):
            feed.send(
                *[event(f"{hour:02}:30")] * 20,
                event(f"{hour - 1:02}:30"),
                partition=partition,
            )
    feed.send(flush("09:00"))
    files = list((feed.folder / "price_messages.parquet").iterdir())
    for file in files:
        os.utime(file, (time.time() - 60 * int(file.stem),) * 2)
    single_batch_df = stream_drop_late(spark, str(feed.folder))
    assert rows(single_batch_df, *COUNT_COLUMNS) == [
        ("A", utc(f"{hour:02}:00"), 40) for hour in range(4, 7)
    ]

    batch_sizes = []
    original_add_batch = OnTimeWindowAggregator.add_batch

    def count_and_add_batch(job, messages_df, batch_id):
        batch_sizes.append(messages_df.count())
        original_add_batch(job, messages_df, batch_id)

    batch_bytes_per_core = (
        sum(file.stat().st_size for file in files)
        // (3 * spark.sparkContext.defaultParallelism)
        + 1
    )
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", batch_bytes_per_core)
    monkeypatch.setattr(OnTimeWindowAggregator, "add_batch", count_and_add_batch)
    assert rows(stream_drop_late(spark, str(feed.folder))) == rows(single_batch_df)
    assert sum(batch_sizes) == feed.sent and len(batch_sizes) > 1


def test_arrival_watermark_propagates_across_offset_blocks(spark):
    rng = random.Random(5)
    messages = [
        (
            message_id,
            rng.randrange(2),
            rng.randrange(-50, 150),
            rng.choice([None, f"{rng.randrange(24):02}:00:05"]),
        )
        for message_id in range(200)
    ]
    message_rows = [
        (*metadata, event_time and event(event_time))
        for *metadata, event_time in messages
    ]
    topic_df = create_local_df(
        spark,
        message_rows,
        "message_id bigint, topic_partition bigint, message_offset bigint, payload string",
    )
    watermarked_df = with_arrival_watermark(
        decode_messages(topic_df), offsets_per_block=7
    )

    def compute_expected_watermark(partition, offset):
        prior_times = [
            ts
            for _, msg_partition, msg_offset, ts in messages
            if ts and msg_partition == partition and msg_offset < offset
        ]
        return utc(max(prior_times)[:5]) if prior_times else None

    expected = [
        (message_id, compute_expected_watermark(partition, offset))
        for message_id, partition, offset, _ in messages
    ]
    assert rows(watermarked_df, "message_id", "watermark_at_arrival") == expected


def test_watcher_ingests_each_report_exactly_once(spark, tmp_path, path, monkeypatch):
    content = make_report(make_record("A", 1))
    download_dir = tmp_path / "downloads"
    watcher = ReportWatch(
        ReportFolder(spark, str(download_dir)), path, files_per_batch=2
    )
    write_files(
        download_dir,
        {
            "east/a.csv": content,
            "east/[b] 1%.csv": content,
            "empty.csv": "",
            "bad.csv": make_report("D"),
        },
    )
    watcher.start().result()

    write_files(download_dir, {"west/a.csv": content})
    crash_after(
        monkeypatch, ReportWatch, "land_batch", lambda: watcher.start().result()
    )
    raw_df = watcher.start().result()
    assert rows(raw_df, "file_path", "source_row_number") == [
        ("east/[b] 1%.csv", "7"),
        ("east/a.csv", "7"),
        ("west/a.csv", "7"),
    ]
    assert rows(watcher.quarantine.read()) == [
        ("bad.csv", "wrong_width", 7),
        ("empty.csv", "too_short", 1),
    ]


def test_empty_file_arriving_while_watcher_runs_is_quarantined(spark, tmp_path, path):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    watcher = ReportWatch(ReportFolder(spark, str(download_dir)), path)
    query = watcher.start(every="100 milliseconds").query
    try:
        wait_until(lambda: query.lastProgress)
        write_files(download_dir, {"empty.csv": ""})
        arrival_batch_id = query.lastProgress.batchId
        wait_until(lambda: query.lastProgress.batchId > arrival_batch_id + 2)
    finally:
        query.stop()
    assert rows(watcher.quarantine.read()) == [("empty.csv", "too_short", 1)]


def test_marts_recover_from_watcher_crash_between_ingestion_and_refresh(
    spark, tmp_path, path, monkeypatch
):
    download_dir = write_files(
        tmp_path / "downloads",
        {"a.csv": make_report(make_record("A", 1), make_record("A", 1, "?"))},
    )
    watcher = ReportWatch(ReportFolder(spark, download_dir), path, refresh_marts=True)
    crash_after(monkeypatch, FolderTable, "append", lambda: watcher.start().result())
    watcher.start().result()
    assert rows(watcher.warehouse.hourly.read(), *COUNT_COLUMNS) == [
        ("A", None, 1),
        ("A", utc("04:00"), 1),
    ]
    assert rows(
        watcher.warehouse.daily.read(), "market_date", "source_rows_included"
    ) == [(SAMPLE_DAY, 1)]


def test_mart_refreshes_are_batched_during_report_backlog(
    spark, tmp_path, path, monkeypatch
):
    loads_per_refresh = []
    download_dir = tmp_path / "downloads"
    monkeypatch.setattr(
        Warehouse,
        "refresh_marts",
        lambda _, load_ids: loads_per_refresh.append(len(load_ids)),
    )
    write_files(
        download_dir,
        {f"{index}.csv": make_report(make_record("A", index)) for index in range(24)},
    )
    write_files(download_dir, {"empty.csv": ""})
    os.utime(download_dir / "empty.csv", (time.time() - 60,) * 2)
    watcher = ReportWatch(
        ReportFolder(spark, str(download_dir)),
        path,
        files_per_batch=3,
        refresh_marts=True,
    )
    watcher.start().result()
    assert loads_per_refresh == [8, 9]

    write_files(download_dir, {"later.csv": make_report(make_record("A", 1))})
    assert watcher.start().result().count() == 25
    assert loads_per_refresh == [8, 9, 1]


def test_marts_catch_up_after_interrupted_backlog_ending_in_full_batch(
    spark, tmp_path, path, monkeypatch
):
    contents = {
        f"{day}.csv": make_report(
            make_record("A", day, date=f"03/{day}/2026"), make_record("A", 1, "?")
        )
        for day in (11, 15)
    }
    download_dir = write_files(tmp_path / "downloads", contents)
    watcher = ReportWatch(
        ReportFolder(spark, download_dir), path, files_per_batch=1, refresh_marts=True
    )
    crash_after(
        monkeypatch, ReportWatch, "land_batch", lambda: watcher.start().result()
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Warehouse, "hours_of", None)
        watcher.start().result()

    assert watcher.start().result().count() == 4
    expected_hourly_df = build_hourly_mart(watcher.warehouse.staging())
    assert rows(watcher.warehouse.hourly.read()) == rows(expected_hourly_df)
    assert rows(watcher.warehouse.daily.read()) == rows(
        build_daily_mart(expected_hourly_df)
    )


def test_progress_query_drains_backlog(spark, data_dir):
    progress_df = stream_backlog_progress(spark, data_dir)
    _, input_counts, backlog_sizes, closed_window_counts = zip(
        *rows(
            progress_df,
            "batch_id",
            "input_messages",
            "backlog_messages",
            "closed_windows",
        )
    )
    assert (
        sum(input_counts) == read_table(spark, data_dir, "price_messages").count()
        and backlog_sizes[-1] == 0
    )
    assert (
        sum(closed_window_counts)
        == run_sql(load_query_sql("stream_hourly_prices"), data_dir).num_rows
    )
