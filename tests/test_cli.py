"""End-to-end tests of the CLI commands, chained as an operator would run them."""

import re

import pytest

from gridtally.cli import (
    EXIT_CHECK_FAILED,
    EXIT_JOB_FAILED,
    build_parser,
    build_kafka_options,
    main,
)
from gridtally.sources.database import session_database
from tests.builders import make_record, make_report, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def reports(tmp_path):
    daily_reports = {
        f"WW_DALMP_ISO_202603{day}.csv": make_report(
            *[make_record(name, day, 1, f"03/{day}/2026") for name in ("ALPHA", "BETA")]
        )
        for day in (17, 18)
    }
    return write_files(tmp_path / "reports", daily_reports | {"broken.csv": ""})


def test_batch_and_streaming_pipelines_step_by_step(run, reports, tmp_path):
    warehouse, events, topic, sink = (
        tmp_path / name for name in ("warehouse", "events", "topic", "sink")
    )
    land_args = ("land", "--input", reports, "--destination", warehouse)
    assert "too_short" in run("check", "--input", reports, exit_code=EXIT_CHECK_FAILED)
    assert "broken.csv: too_short" in run(
        *land_args, "--strict", exit_code=EXIT_JOB_FAILED
    )
    assert "2 rows landed" in run(*land_args, "--report-date", "20260317")
    assert "0 of 32 data tests failed" in run("build", "--warehouse", warehouse)

    run("normalize", "--input", reports, "--output", events)
    assert "4 input rows, 5 messages delivered" in run(
        "replay", "--input", events, "--topic", topic
    )
    assert "the sink holds 4 rows" in run("stream", "--topic", topic, "--sink", sink)
    run(
        "reconcile",
        "--warehouse",
        warehouse,
        "--sink",
        sink,
        exit_code=EXIT_CHECK_FAILED,
    )

    append_output = run(
        *land_args, "--report-date", "20260318", "--write-disposition", "append"
    )
    assert "2026-03-18" in run(
        "refresh",
        "--warehouse",
        warehouse,
        "--load-id",
        re.search(r"load (\S+):", append_output)[1],
    )
    run("reconcile", "--warehouse", warehouse, "--sink", sink)
    assert "2026-03-18" in run(
        "dashboard", "--warehouse", warehouse, "--location", "BETA"
    )
    assert "no data" in run(
        "dashboard", "--warehouse", warehouse, "--date", "2020-01-01"
    )
    assert "window_start" in run("layout", "--warehouse", warehouse)


def test_full_pipeline_commands_and_database_destinations(
    spark, run, reports, tmp_path
):
    assert "ALPHA" in run(
        "run-warehouse", "--input", reports, "--warehouse", tmp_path / "warehouse"
    )
    assert "the sink holds 4 rows" in run(
        "run-stream", "--input", reports, "--output", tmp_path / "stream"
    )
    with session_database(spark) as database:
        assert "4 rows landed, 1 reports rejected" in run(
            "land", "--input", reports, "--destination", database.url
        )
        stream_args = (
            "stream",
            "--topic",
            tmp_path / "stream/topic",
            "--sink",
            database.url,
        )
        assert "needs --checkpoint" in run(*stream_args, exit_code=EXIT_JOB_FAILED)
        assert "the sink holds 4 rows" in run(
            *stream_args, "--checkpoint", tmp_path / "checkpoint", "--reset"
        )

        database_source_args = (
            "--warehouse",
            tmp_path / "from database",
            "--raw-source",
            database.url,
        )
        assert "0 of 32 data tests failed" in run("build", *database_source_args)
        reconcile_args = (
            "reconcile",
            *database_source_args[:2],
            "--sink",
            database.url,
        )
        run(*reconcile_args)
        database.transact("INSERT INTO hourly_windows SELECT * FROM hourly_windows")
        assert "copies" in run(*reconcile_args, exit_code=EXIT_CHECK_FAILED)
        append_output = run(
            "land",
            "--input",
            reports,
            "--destination",
            database.url,
            "--write-disposition",
            "append",
        )
        load_id = re.search(r"load (\S+):", append_output)[1]
        assert "refreshed 2 market dates" in run(
            "refresh", *database_source_args, "--load-id", load_id
        )


def test_builds_marts_from_catalog_table(run, reports, tmp_path):
    run(
        "land",
        "--input",
        reports,
        "--destination",
        "catalog",
        "--table",
        "landing.prices",
    )
    build_args = (
        "build",
        "--warehouse",
        tmp_path / "warehouse",
        "--raw-table",
        "landing.prices",
    )
    assert "0 of 32 data tests failed" in run(*build_args)
    assert "0 of 32 data tests failed" in run(*build_args, "--tests-only")
    assert "ALPHA" in run("dashboard", "--warehouse", tmp_path / "warehouse")
    assert "2026-03-18" in run(
        "publish", "--dataset", "models", "--raw-table", "landing.prices"
    )


def test_watch_is_idempotent(run, reports, tmp_path):
    for _ in range(2):
        assert "holds 4 rows" in run(
            "watch", "--folder", reports, "--output", tmp_path / "landed"
        )
    assert "0 of 32" in run(
        "build", "--warehouse", tmp_path / "marts", "--raw-source", tmp_path / "landed"
    )
    assert "4 location-days" in run(
        "rollback", "--warehouse", tmp_path / "landed", "--since", "2020-01-01"
    )


def test_kafka_arguments_map_to_connector_options():
    command = "replay --input i --topic t --brokers b --group-id g --ack-timeout-seconds 8 --kafka-option kafka.a=b=c"
    assert build_kafka_options(build_parser().parse_args(command.split())) == {
        "kafka.group.id": "g",
        "kafka.delivery.timeout.ms": "8000",
        "kafka.request.timeout.ms": "4000",
        "kafka.a": "b=c",
    }


def test_missing_input_path_fails_without_creating_warehouse(run, tmp_path):
    warehouse = tmp_path / "warehouse"
    assert "does not exist" in run(
        "land",
        "--input",
        tmp_path / "nowhere",
        "--destination",
        warehouse,
        exit_code=EXIT_JOB_FAILED,
    )
    assert "no rows" in run(
        "build", "--warehouse", warehouse, exit_code=EXIT_JOB_FAILED
    )
    assert not warehouse.exists()


def test_named_query_writes_parquet_output(spark, run, data_dir, tmp_path):
    run(
        "query",
        "market_dates_available",
        "--data-dir",
        data_dir,
        "--output",
        tmp_path / "dates",
    )
    assert spark.read.parquet(str(tmp_path / "dates")).where("is_default").count() == 1


def test_rejects_zero_window_size(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "--topic", "t", "--sink", "s", "--window-minutes", "0"])
    assert "must be positive" in capsys.readouterr().err
