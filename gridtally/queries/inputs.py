"""Shared input readers and warehouse setup for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import marts
from gridtally.operators.staging import stage_prices
from gridtally.plans.landing import bootstrap_raw_table
from gridtally.plans.warehouse import Warehouse
from gridtally.scratch import create_scratch_folder
from gridtally.sources.archive import unpack_archive
from gridtally.sources.datasets import read_table, stream_table
from gridtally.sources.reports import ReportFolder, split_records


def read_archive_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the records of the downloaded reports directly from the archive table."""
    archive_df = read_table(spark, data_dir, "report_files")
    return split_records(
        archive_df.select("file_id", "file_path", *extra_columns, "content")
    )


def extract_report_files(spark: SparkSession, data_dir: str) -> ReportFolder:
    """Extract the downloaded reports into a new scratch directory."""
    return unpack_archive(
        read_table(spark, data_dir, "report_files"),
        create_scratch_folder(spark, "reports"),
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price topic as a stream, starting from the earliest message."""
    return stream_table(spark, data_dir, "price_messages")


def read_staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed prices and parse them into typed staging rows."""
    return stage_prices(read_table(spark, data_dir, "landed_prices"))


def hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per location and hour."""
    return marts.compute_hourly_prices(read_staged_prices(spark, data_dir))


def compute_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mart without writing it to storage."""
    return marts.build_daily_mart(
        marts.build_hourly_mart(read_staged_prices(spark, data_dir))
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def build_warehouse_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and build both marts from the landed rows."""
    warehouse = create_empty_warehouse(spark)
    warehouse.build_marts(read_staged_prices(spark, data_dir))
    return warehouse


def build_full_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse, build both marts and copy the landed rows into its raw table."""
    warehouse = build_warehouse_marts(spark, data_dir)
    bootstrap_raw_table(read_table(spark, data_dir, "landed_prices"), warehouse.raw)
    return warehouse
