"""Tests for event normalization, the intermediate CSV files and publishing."""

import json

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.plans.paths import StreamingPipeline, run_streaming_pipeline
from gridtally.plans.replay import DeliveryError, normalize_to_csv, publish_events
from gridtally.schemas import EVENT_FIELDS, build_string_schema
from gridtally.sources.normalized_csv import read_events_csv, write_events_csv
from gridtally.sources.tables import create_local_df
from gridtally.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.builders import (
    SAMPLE_REPORT,
    column,
    make_record,
    make_records_df,
    make_report,
    rows,
    settings,
    utc,
    write_files,
)
from tests.fake_kafka import FakeKafka, FakeKafkaWriter


def make_events_df(spark, *event_tuples):
    """Build an events DataFrame from (timestamp, location id, name, price) tuples."""
    event_dicts = [
        dict(
            zip(
                ("market_timestamp_utc", "location_id", "location_name", "lmp_total"),
                values,
            )
        )
        for values in event_tuples
    ]
    return create_local_df(
        spark,
        [[row.get(name) for name in EVENT_FIELDS] for row in event_dicts],
        build_string_schema(*EVENT_FIELDS),
    )


def read_published_payloads(topic) -> list[dict]:
    messages = rows(topic.read_with_positions(), "publish_position", "payload")
    assert [position for position, _ in messages] == list(range(1, len(messages) + 1))
    return [json.loads(payload) for _, payload in messages]


def test_normalized_csv_has_header_and_utc_timestamps_and_overwrites_previous_output(
    spark, tmp_path
):
    normalize_to_csv(make_records_df(spark, {"old.csv": SAMPLE_REPORT}), str(tmp_path))
    lines = [
        'D,3/17/2026,24,007," A, ""B""",NODE,100.00,1e-9,0.00,-0.50,extra',
        "D,03/17/2026,25",
    ]
    run_id = normalize_to_csv(
        make_records_df(spark, {"area/new.csv": "\n" * 6 + "\n".join(lines)}),
        str(tmp_path),
    )
    assert [
        line
        for file in tmp_path.glob("*.csv")
        for line in file.read_text().splitlines()
    ] == [
        ",".join(EVENT_FIELDS),
        '3/17/2026,24,007," A, ""B""",NODE,100,0.000000001,0,-0.5,'
        f"2026-03-18 03:00:00+00:00,day-ahead,new.csv,{run_id}",
        f"03/17/2026,25,,,,,,,,,day-ahead,new.csv,{run_id}",
    ]


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    folder = write_files(tmp_path, {"report.csv": make_report()})
    for path in (folder, f"{folder}/report.csv"):
        with pytest.raises(FileExistsError):
            write_events_csv(make_events_df(spark), path)
    with pytest.raises(ValueError, match="lacks the columns"):
        read_events_csv(spark, folder)


value = st.none() | st.text(" ,\"\\#'\t\n\ra1é水😀", max_size=5)


@given(st.lists(st.tuples(*[value] * 13), min_size=40, max_size=60))
@example([(None,) * 13, EVENT_FIELDS])
@example(
    [
        (
            "#",
            "NaN",
            "4001.0",
            " ",
            '""',
            "\\",
            "a\r\nb",
            "\r",
            "\n",
            "null",
            "\\N",
            '"',
            "\r",
        )
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, events):
    path = str(tmp_path_factory.mktemp("events"))
    write_events_csv(
        create_local_df(spark, events, build_string_schema(*EVENT_FIELDS)), path
    )
    assert rows(read_events_csv(spark, path)) == sorted(
        tuple(text or "" for text in row) for row in events
    )


def test_events_are_published_in_lexicographic_order_with_flush_record_last(
    spark, tmp_path
):
    earlier_ts = "2026-03-17 04:00:00+00:00"
    later_ts = "2026-03-17 05:00:00-04:00"
    ordered_events = [
        (None, "1", "A", "0"),
        (earlier_ts, "10", "B", "1"),
        (earlier_ts, "9", "", "2"),
        (earlier_ts, "9", None, "3"),
        (later_ts, "1", "A", "4"),
        ("not a time", "1", "A", "5"),
    ]
    topic = FolderTopic(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        replay = publish_events(
            make_events_df(
                spark, *[ordered_events[index] for index in (5, 2, 4, 3, 1, 0)]
            ),
            topic,
        )

    *data_messages, flush_message = read_published_payloads(topic)
    assert (replay.input_rows, replay.delivered) == (6, 7)
    assert [message["lmp_total"] for message in data_messages] == list("012345")
    assert all(
        tuple(message) == EVENT_FIELDS and None not in message.values()
        for message in data_messages
    )
    flush_fields = {
        "market_timestamp_utc": "2026-03-17 10:00:05+00:00",
        "replay_control": "watermark_flush",
    }
    assert flush_message == dict.fromkeys(EVENT_FIELDS, "") | flush_fields


def test_later_replays_get_higher_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    run_ids = [
        publish_events(
            make_events_df(spark, ("", "1"), ("", "2")), topic, flush=False
        ).run_id
        for _ in range(2)
    ]
    assert [
        run_id for _, run_id in rows(topic.read(), "message_offset", "run_id")
    ] == sorted(run_ids * 2)
    assert len(set(column(topic.read(), "message_id"))) == 4


def test_nothing_is_published_without_valid_flush_record(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for events_df in (
        make_events_df(spark),
        make_events_df(spark, ("2026-03-17 04:00:00",)),
    ):
        with pytest.raises(ValueError, match="readable timestamp"):
            publish_events(events_df, topic)
    with pytest.raises(ValueError, match="positive"):
        publish_events(
            make_events_df(spark, ("2026-03-17 04:00:00+00:00",)),
            topic,
            flush_offset_seconds=0,
        )
    assert topic.read().isEmpty()


def test_streaming_pipeline_resumes_after_failed_delivery_without_duplicates(
    spark, tmp_path, monkeypatch
):
    records_df = make_records_df(spark, {"a.csv": SAMPLE_REPORT})
    original_publish = FolderTopic.publish
    with monkeypatch.context() as patch:
        patch.setattr(
            FolderTopic,
            "publish",
            lambda topic, payloads_df, run_id: original_publish(
                topic, payloads_df.limit(3), run_id
            ),
        )
        with pytest.raises(
            DeliveryError, match="sent 9 messages, but the topic holds 4"
        ):
            run_streaming_pipeline(records_df, str(tmp_path))

    for _ in range(2):
        windows = rows(run_streaming_pipeline(records_df, str(tmp_path)))
        assert windows[0] == ("ALPHA", utc("04:00"), utc("05:00"), 20.0, 30.0, 2)
        assert [window[-1] for window in windows] == [2, 1, 1, 1, 1, 1, 1]


def test_incremental_run_adds_new_reports_and_counts_late_records(spark, tmp_path):
    pipeline = StreamingPipeline(spark, str(tmp_path))
    files = {"a.csv": make_report(make_record("A", 1, 1), make_record("A", 2, 2))}
    initial_windows = rows(pipeline.run(make_records_df(spark, files)))
    files["b.csv"] = make_report(
        make_record("B", 3, 2), make_record("B", 4, 3), make_record("B", 5, "?")
    )
    for _ in range(2):
        windows = rows(
            pipeline.with_run_numbers(pipeline.run(make_records_df(spark, files)))
        )
        assert windows == [
            *[(*row, 1) for row in initial_windows],
            ("B", utc("06:00"), utc("07:00"), 4.0, 4.0, 1, 2),
        ]
    assert len(initial_windows) == 2 and rows(
        pipeline.runs(), "run_no", "late_records"
    ) == [(1, 0), (2, 1)]


def test_empty_first_run_still_increments_run_number(spark, tmp_path):
    pipeline = StreamingPipeline(spark, str(tmp_path))
    assert pipeline.run(make_records_df(spark, {})).isEmpty()
    assert column(
        pipeline.with_run_numbers(
            pipeline.run(
                make_records_df(spark, {"a": make_report(make_record("A", 1))})
            )
        ),
        "run_no",
    ) == [2]


def test_kafka_records_preserve_payload_and_run_id(spark):
    sent_df = to_kafka_records(
        create_local_df(spark, [('{"é": 1}',)], "payload string"), run_id=42
    )
    # Simulate the metadata columns that a broker would add.
    received_df = sent_df.withColumns(
        {"partition": F.lit(2), "offset": F.lit(7), "timestamp": F.lit(utc("04:00"))}
    )
    assert rows(from_kafka_records(received_df)) == [
        (2 * 2**48 + 7, 2, 7, utc("04:00"), 42, '{"é": 1}')
    ]


def test_kafka_publish_splits_each_hour_across_tasks_and_preserves_hour_order(
    spark, tmp_path
):
    session = spark.newSession()
    session.dataSource.register(FakeKafka)
    topic = KafkaTopic(
        session,
        str(tmp_path),
        "prices",
        connector=FakeKafka.name(),
        messages_per_task=10,
    )
    timestamps = [
        f"2026-03-17 {hour:02}:00:00+00:00" for hour in range(3) for _ in range(30)
    ]

    assert (
        publish_events(
            make_events_df(session, *[(ts,) for ts in reversed(timestamps)]), topic
        ).delivered
        == 91
    )
    received = [
        json.loads(payload)
        for _, payload in rows(topic.read(), "message_offset", "payload")
    ]
    assert [message["market_timestamp_utc"] for message in received] == [
        *timestamps,
        "2026-03-17 03:00:05+00:00",
    ]
    assert [len(batch) for batch in FakeKafkaWriter(tmp_path / "prices").writes()] == [
        10
    ] * 9 + [1]
