"""Land, model, replay and stream day-ahead electricity prices."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import dashboard as pages
from gridtally.operators.report_layout import check_report_layouts
from gridtally.plans import landing, paths
from gridtally.plans.publishing import CatalogModels
from gridtally.plans.replay import (
    FLUSH_OFFSET_SECONDS,
    normalize_to_csv,
    publish_events,
)
from gridtally.plans.warehouse import Warehouse
from gridtally.quality.reconcile import agreement_by_window, repeated_hours
from gridtally.queries.catalog import discover_queries
from gridtally.schemas import RAW_SCHEMA, WATERMARK_DELAY_SECONDS, WINDOW_MINUTES
from gridtally.scratch import materialize
from gridtally.session import build_session
from gridtally.sources.database import Database
from gridtally.sources.normalized_csv import read_events_csv
from gridtally.sources.reports import ReportFolder, read_reports
from gridtally.sources.tables import CatalogTable, FolderTable, Table
from gridtally.sources.topics import FolderTopic, KafkaTopic, Topic
from gridtally.streaming import jobs, monitor
from gridtally.streaming.report_watch import ReportWatch
from gridtally.streaming.sinks import DatabaseSink, FolderSink, Sink, window_table

# Exit codes: the data failed a check, or the job could not do what was asked.
EXIT_CHECK_FAILED = 1
EXIT_JOB_FAILED = 2

Arguments = argparse.Namespace


def check(spark: SparkSession, args: Arguments) -> int:
    """List the reports that break the vendor layout."""
    faults = check_report_layouts(_read_input_reports(spark, args)).where(
        "status != 'ok'"
    )
    _show(faults.orderBy("file_path"), args)
    return 0 if faults.isEmpty() else EXIT_CHECK_FAILED


def land(spark: SparkSession, args: Arguments) -> None:
    """Validate reports and land their records as text in a raw table."""
    table = _build_raw_table(spark, args.destination, args.table, args)
    _report_load(
        landing.land_reports(
            _read_input_reports(spark, args), table, args.write_disposition, args.strict
        ),
        args,
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Land each report that appears in a folder exactly once, in the raw table of a warehouse folder."""
    job = ReportWatch(
        ReportFolder(spark, args.folder), args.output, refresh_marts=args.refresh
    ).start(args.every)
    print(f"the raw table holds {job.result().count()} rows")


def build(spark: SparkSession, args: Arguments) -> int:
    """Rebuild both marts and the location table from the raw table, and run the data tests."""
    warehouse = _build_warehouse_with_raw_table(spark, args)
    staged = warehouse.staging()
    if staged.isEmpty():
        raise ValueError("the raw table has no rows; land reports first")
    if not args.tests_only:
        warehouse.build_marts(staged)
        warehouse.build_locations(staged)
    return _report_tests(warehouse.run_tests(staged), args)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Rewrite only the mart days that appended loads touch."""
    days = _build_warehouse_with_raw_table(spark, args).refresh_marts(args.load_id)
    print(f"refreshed {len(days)} market dates: {' '.join(map(str, days))}")


def rollback(spark: SparkSession, args: Arguments) -> None:
    """Withdraw all loads made since a given time from the raw table and both marts."""
    withdrawn = _build_warehouse_with_raw_table(spark, args).roll_back(args.since)
    print(f"{withdrawn.count()} location-days lost rows")


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish staging and both marts in the catalog, and show on which dates the marts lag behind."""
    models = CatalogModels(spark, args.dataset)
    if args.raw_table:
        models.publish(args.raw_table)
    _show(models.freshness().orderBy("market_date"), args)


def layout(spark: SparkSession, args: Arguments) -> None:
    """Show how the marts are partitioned and clustered."""
    _show(
        Warehouse(spark, args.warehouse)
        .layout()
        .orderBy("model_name", "partition_date"),
        args,
    )


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Show a market date's headline figures, both top lists and one location's hourly prices."""
    warehouse = Warehouse(spark, args.warehouse)
    daily = warehouse.daily_slice(args.date)
    if daily.isEmpty():
        print("there is no data for this date")
        return
    pages.compute_daily_kpis(daily).show(truncate=False)
    pages.top_by_peak(daily, args.top).orderBy("peak_rank").show(
        args.top, truncate=False
    )
    pages.get_top_by_average(daily, args.top).orderBy("average_rank").show(
        args.top, truncate=False
    )
    _show(warehouse.hourly_series(args.date, args.location), args)


def normalize(spark: SparkSession, args: Arguments) -> None:
    """Write reports as normalized CSV events with UTC timestamps."""
    print(
        f"run {normalize_to_csv(_read_input_reports(spark, args), args.output)} wrote {args.output}"
    )


def replay(spark: SparkSession, args: Arguments) -> None:
    """Publish normalized events in time order, and verify their delivery."""
    events = read_events_csv(spark, args.input)
    topic = _topic(spark, args)
    sent = publish_events(
        events, topic, flush=args.flush, flush_offset_seconds=args.flush_offset_seconds
    )
    print(
        f"replay {sent.run_id}: {sent.input_rows} input rows, {sent.delivered} messages delivered"
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Aggregate a topic into closed windows per location, reporting the job's health after each batch."""
    aggregate = jobs.aggregate_distinct if args.distinct else jobs.aggregate_windows
    messages = _topic(spark, args).read_stream()
    sink = _build_sink(spark, args)
    timing = {"delay_seconds": args.delay_seconds, "every": args.every}
    job = aggregate(messages, sink, args.window_minutes, **timing, monitored=True)
    for health in monitor.follow(job):
        print(json.dumps(health._asdict(), default=str))
    print(f"the sink holds {job.read().count()} rows")


def reconcile(spark: SparkSession, args: Arguments) -> int:
    """Compare a stream's sink with the hourly mart, per window, and list the hours that it holds twice."""
    if args.sink.startswith("jdbc:"):
        streamed = materialize(
            window_table(
                _build_database(spark, args.sink, args), args.sink_table
            ).read()
        )
    else:
        streamed = FolderSink(args.sink).read(spark)
    code = _report_reconciliation(
        agreement_by_window(streamed, Warehouse(spark, args.warehouse).hourly.read()),
        args,
    )
    if (repeated := repeated_hours(streamed)).isEmpty():
        return code
    _show(repeated.orderBy("window_start", "location_name"), args)
    return EXIT_CHECK_FAILED


def run_warehouse(spark: SparkSession, args: Arguments) -> int:
    """Run the whole warehouse path: land, stage, build both marts and test them."""
    warehouse = Warehouse(spark, args.warehouse)
    _report_load(warehouse.rebuild_from_reports(_read_input_reports(spark, args)), args)
    _show(pages.top_by_peak(warehouse.daily_slice()).orderBy("peak_rank"), args)
    return _report_tests(warehouse.test_results.read(), args)


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Send the reports that no earlier run published down the streaming path: normalize, publish and aggregate."""
    path = paths.StreamingPipeline(
        spark,
        args.output,
        args.window_minutes,
        _topic(spark, args) if args.topic else None,
    )
    windows = path.run(_read_input_reports(spark, args))
    _show(path.runs().orderBy("run_no"), args)
    print(f"the sink holds {windows.count()} rows")


def run_both(spark: SparkSession, args: Arguments) -> int:
    """Run both paths on the same reports and compare them per market date."""
    return _report_reconciliation(
        paths.compare_stream_and_batch(_read_input_reports(spark, args), args.output),
        args,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on the input tables of a data folder."""
    run = discover_queries()[args.name]
    options = {"model_path": args.model_path} if args.model_path else {}
    if not options.keys() <= inspect.signature(run).parameters.keys():
        raise ValueError(f"{args.name} saves no model")
    result = run(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def _read_input_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_reports(spark, args.input, dates=args.report_date)


def _build_database(spark: SparkSession, url: str, args: Arguments) -> Database:
    return Database(
        spark,
        url,
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {},
    )


def _build_raw_table(
    spark: SparkSession, place: str, name: str, args: Arguments
) -> Table:
    if place.startswith("jdbc:"):
        return landing.get_raw_database_table(_build_database(spark, place, args), name)
    return (
        CatalogTable(spark, name)
        if place == "catalog"
        else FolderTable(spark, f"{place}/{name}", RAW_SCHEMA)
    )


def _build_warehouse_with_raw_table(spark: SparkSession, args: Arguments) -> Warehouse:
    place = args.raw_source or ("catalog" if args.raw_table else args.warehouse)
    return Warehouse(
        spark,
        args.warehouse,
        _build_raw_table(spark, place, args.raw_table or "raw_prices", args),
    )


def _topic(spark: SparkSession, args: Arguments) -> Topic:
    if not args.brokers:
        return FolderTopic(spark, args.topic)
    return KafkaTopic(spark, args.brokers, args.topic, build_kafka_options(args))


def build_kafka_options(args: Arguments) -> dict[str, str]:
    """The connector options that a command's Kafka arguments stand for."""
    options = {}
    if args.group_id:
        options["kafka.group.id"] = args.group_id
    if args.ack_timeout_seconds:
        # A producer refuses to start unless one request fits into the time allowed for the whole delivery.
        options["kafka.delivery.timeout.ms"] = str(1000 * args.ack_timeout_seconds)
        options["kafka.request.timeout.ms"] = str(500 * args.ack_timeout_seconds)
    return options | dict(option.split("=", 1) for option in args.kafka_option)


def _build_sink(spark: SparkSession, args: Arguments) -> Sink:
    if not args.sink.startswith("jdbc:"):
        if args.reset:
            raise ValueError(
                "a folder sink is not reset; give a new folder to start afresh"
            )
        return FolderSink(args.sink)
    if not args.checkpoint:
        raise ValueError("a database sink needs --checkpoint")
    sink = DatabaseSink(
        _build_database(spark, args.sink, args), args.sink_table, args.checkpoint
    )
    if args.reset:
        sink.reset()
    return sink


def _show(rows: DataFrame, args: Arguments) -> None:
    rows.show(args.show, truncate=False)


def _report_load(load: landing.Load, args: Arguments) -> None:
    rejected = load.rejected.count()
    print(
        f"load {load.load_id}: {load.landed_rows} rows landed, {rejected} reports rejected"
    )
    if rejected:
        _show(load.rejected.orderBy("file_path"), args)


def _report_tests(results: DataFrame, args: Arguments) -> int:
    failed = results.where("NOT passed")
    print(f"{failed.count()} of {results.count()} data tests failed")
    if failed.isEmpty():
        return 0
    _show(failed.orderBy("model_name", "test_name", "column_name"), args)
    return EXIT_CHECK_FAILED


def _report_reconciliation(periods: DataFrame, args: Arguments) -> int:
    periods = materialize(periods)
    _show(periods.orderBy("agrees", periods.columns[0]), args)
    return 0 if periods.where("NOT agrees").isEmpty() else EXIT_CHECK_FAILED


def _positive(text: str) -> int:
    if int(text) <= 0:
        raise argparse.ArgumentTypeError("must be positive")
    return int(text)


def _instant(text: str) -> dt.datetime:
    instant = dt.datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=dt.UTC)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="gridtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *shared: argparse.ArgumentParser) -> Callable:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(
            name, parents=list(shared), help=run.__doc__, description=run.__doc__
        )
        options.add_argument(
            "--show", type=_positive, default=100, help="most rows of a table to print"
        )
        options.set_defaults(run=run)
        return options.add_argument

    groups = (argparse.ArgumentParser(add_help=False) for _ in range(10))
    reports, warehouse, raw, topic, kafka, sink, jdbc, windows, live, output = groups
    reports.add_argument(
        "--input",
        action="append",
        required=True,
        help="a report file or folder; repeatable",
    )
    reports.add_argument(
        "--report-date",
        action="append",
        type=dt.date.fromisoformat,
        help="read only this YYYYMMDD; repeatable",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse tables"
    )
    topic.add_argument(
        "--topic",
        required=True,
        help="a folder, or with --brokers the name of a Kafka topic",
    )
    raw.add_argument(
        "--raw-source",
        help='where the rows were landed: a folder, a JDBC URL or "catalog"',
    )
    raw.add_argument(
        "--raw-table",
        help="the name of the raw table; without --raw-source, a catalog table",
    )
    kafka.add_argument("--brokers", help="Kafka bootstrap servers")
    kafka.add_argument("--group-id", help="the Kafka consumer group")
    kafka.add_argument(
        "--ack-timeout-seconds",
        type=_positive,
        help="how long a message may wait for acknowledgement",
    )
    kafka.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="repeatable",
    )
    sink.add_argument("--sink", required=True, help="a folder or a JDBC URL")
    sink.add_argument(
        "--sink-table", default="hourly_windows", help="the table of a database sink"
    )
    jdbc.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file with user, password and other JDBC options",
    )
    windows.add_argument("--window-minutes", type=_positive, default=WINDOW_MINUTES)
    live.add_argument(
        "--every",
        help='keep running at an interval like "10 seconds" instead of ending',
    )
    output.add_argument("--output", required=True, help="the folder to write to")

    command(check, reports)
    option = command(land, reports, jdbc)
    option(
        "--destination",
        required=True,
        help='a warehouse folder, a JDBC URL, or "catalog"',
    )
    option("--table", default="raw_prices", help="the table name, or dataset.table")
    option("--write-disposition", choices=landing.DISPOSITIONS, default="replace")
    option(
        "--strict",
        action="store_true",
        help="fail the whole load if any report is invalid",
    )
    option = command(watch, output, live)
    option("--folder", required=True, help="the download folder")
    option(
        "--refresh",
        action="store_true",
        help="also rewrite the mart days that the arriving reports touch",
    )
    option = command(build, warehouse, raw, jdbc)
    option(
        "--tests-only",
        action="store_true",
        help="test the stored marts without rebuilding them",
    )
    option = command(refresh, warehouse, raw, jdbc)
    option(
        "--load-id",
        action="append",
        required=True,
        help="as printed by land; repeatable",
    )
    command(rollback, warehouse, raw, jdbc)(
        "--since", type=_instant, required=True, help="an ISO time; UTC by default"
    )
    option = command(publish)
    option("--dataset", required=True, help="the catalog schema that holds the models")
    option(
        "--raw-table",
        help="the catalog table to publish from; without it, only show which dates lag",
    )
    command(layout, warehouse)
    option = command(dashboard, warehouse)
    option(
        "--date",
        type=dt.date.fromisoformat,
        help="the market date; by default the latest",
    )
    option(
        "--location",
        help="the location of the hourly prices; by default the one with the highest peak",
    )
    option("--top", type=_positive, default=pages.DEFAULT_TOP_N)
    command(normalize, reports, output)
    option = command(replay, topic, kafka)
    option("--input", required=True, help="a normalized CSV file or folder")
    option(
        "--flush",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="end with a flush record",
    )
    option("--flush-offset-seconds", type=_positive, default=FLUSH_OFFSET_SECONDS)
    option = command(stream, topic, kafka, sink, jdbc, windows, live)
    option("--checkpoint", help="the folder for the checkpoints of a database sink")
    option(
        "--reset",
        action="store_true",
        help="recreate a database sink and read from the earliest message",
    )
    option(
        "--delay-seconds",
        type=int,
        default=WATERMARK_DELAY_SECONDS,
        help="how far the watermark trails",
    )
    option("--distinct", action="store_true", help="count copies of an event once")
    command(reconcile, warehouse, sink, jdbc)
    command(run_warehouse, reports, warehouse)
    command(run_stream, reports, output, windows, kafka)(
        "--topic", help="by default a folder below the output"
    )
    command(run_both, reports, output)
    option = command(query)
    option(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    option("--data-dir", required=True, help="the folder of the input tables")
    option("--output", help="write the result as Parquet instead of printing it")
    option("--model-path", help="where a model query saves its model")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (ValueError, OSError, RuntimeError, PySparkException) as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_JOB_FAILED
