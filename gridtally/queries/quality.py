"""Queries for data quality tests, audits and stream/batch reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.parsing import parse_date
from gridtally.operators.marts import build_daily_mart, build_hourly_mart
from gridtally.operators.messages import extract_price_events
from gridtally.plans.paths import compare_stream_and_batch
from gridtally.quality import audits, profiling, reconcile, suites
from gridtally.queries import inputs
from gridtally.queries.streams import stream_hourly_prices
from gridtally.scratch import materialize, create_scratch_folder
from gridtally.sources.database import session_database
from gridtally.sources.datasets import read_table
from gridtally.streaming.jobs import aggregate_windows
from gridtally.streaming.sinks import DatabaseSink


def warehouse_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and both marts, and count the failures of each of the 32 data tests."""
    return inputs.build_warehouse_marts(spark, data_dir).run_tests(
        inputs.read_staged_prices(spark, data_dir)
    )


def staging_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed rows that fail a staging test, with their source file and record number."""
    return suites.list_staging_failures(read_table(spark, data_dir, "landed_prices"))


def normalized_rows_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized events with an unexpected market type, an invalid hour or an incorrect timestamp."""
    return suites.list_event_failures(read_table(spark, data_dir, "normalized_prices"))


def component_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed prices that differ from the sum of their energy, congestion and loss components."""
    return audits.find_component_mismatches(inputs.read_staged_prices(spark, data_dir))


def incomplete_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location-days with missing hourly prices, accounting for DST transitions."""
    return audits.find_incomplete_days(inputs.read_staged_prices(spark, data_dir))


def load_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingested rows, data quality and late arrival per load and source file."""
    return audits.summarize_load_lineage(inputs.read_staged_prices(spark, data_dir))


def repeated_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of duplicate and superseded raw rows on daily mean and peak prices."""
    return audits.measure_duplicate_impact(inputs.read_staged_prices(spark, data_dir))


def layer_count_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer and the source rows they represent."""
    staged_df = inputs.read_staged_prices(spark, data_dir)
    hourly_df = build_hourly_mart(staged_df)
    return reconcile.layer_counts(
        {
            "raw": (read_table(spark, data_dir, "landed_prices"), None),
            "staging": (staged_df, None),
            "hourly": (hourly_df, "row_count"),
            "daily": (build_daily_mart(hourly_df), "source_rows_included"),
            "stream": (stream_hourly_prices(spark, data_dir), "row_count"),
        }
    )


def replay_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the topic contains each replay run's input rows and flush record."""
    runs_df = read_table(spark, data_dir, "replay_runs")
    return reconcile.delivery_by_run(
        runs_df, read_table(spark, data_dir, "price_messages")
    )


def reconcile_stream_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly stream and reconcile its sink with the hourly mart per location."""
    batch_df = build_hourly_mart(inputs.read_staged_prices(spark, data_dir))
    return reconcile.compare_hours(stream_hourly_prices(spark, data_dir), batch_df)


def reconcile_database_sink(
    spark: SparkSession, data_dir: str, table_name: str = "hourly_windows"
) -> DataFrame:
    """Stream closed hourly windows to a database table, and reconcile each window with the stored hourly mart."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.build_hourly(inputs.read_staged_prices(spark, data_dir))
    with session_database(spark) as database:
        sink = DatabaseSink(
            database, table_name, create_scratch_folder(spark, "checkpoints")
        )
        sink.reset()
        windows_df = materialize(
            aggregate_windows(
                inputs.read_message_stream(spark, data_dir), sink
            ).result()
        )
    if duplicate_count := reconcile.repeated_hours(windows_df).count():
        logging.getLogger(__name__).warning(
            "%s holds %d location-hours more than once", table_name, duplicate_count
        )
    return reconcile.agreement_by_window(windows_df, warehouse.hourly.read())


def stream_batch_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain stream/batch mismatches by listing prices that are missing, duplicated or restated on one side."""
    events_df = extract_price_events(read_table(spark, data_dir, "price_messages"))
    return reconcile.record_differences(
        events_df, inputs.read_staged_prices(spark, data_dir)
    )


def two_path_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report files through the streaming and batch pipelines, and compare the results per date."""
    return compare_stream_and_batch(
        inputs.extract_report_files(spark, data_dir).read(),
        create_scratch_folder(spark, "paths"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per market date and location type."""
    return profiling.estimate_price_quantiles(
        inputs.read_staged_prices(spark, data_dir)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches, and estimate distinct locations and location-hours from the sketches alone."""
    sketches_df = materialize(
        profiling.build_coverage_sketches(inputs.read_staged_prices(spark, data_dir))
    )
    return profiling.estimate_coverage_by_period(sketches_df)


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample of the landed rows, stratified by market date and location type."""
    market_date = parse_date(F.col("market_date")).alias("market_date")
    landed_df = read_table(spark, data_dir, "landed_prices")
    population_df = landed_df.select(
        "row_id", market_date, "location_type", "source_file", "source_row_number"
    )
    return profiling.stratified_sample(
        population_df, ["market_date", "location_type"], key="row_id"
    )
