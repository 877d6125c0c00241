"""Readers for the input tables in a data folder, each stored as ``<name>.parquet`` (a single file or a folder)."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.schemas import (
    EVENT_FIELDS,
    LANDED_COLUMNS,
    MESSAGE_SCHEMA,
    build_string_schema,
)
from gridtally.scratch import create_scratch_folder
from gridtally.session import job_settings
from gridtally.sources import folders
from gridtally.sources.tables import estimate_batch_count, get_batch_limit_options

TABLE_SCHEMAS = {
    "landed_prices": build_string_schema(*LANDED_COLUMNS),
    "report_files": "file_id bigint, file_path string, fetched_at timestamp, content string",
    "load_requests": (
        "request_id bigint, requested_at timestamp, dataset_name string, write_disposition string, "
        "input_paths array<string>"
    ),
    "normalized_prices": f"row_seq bigint, {build_string_schema(*EVENT_FIELDS)}",
    "price_messages": MESSAGE_SCHEMA,
    "replay_runs": (
        "run_id bigint, started_at timestamp, input_path string, input_rows bigint, emit_flush boolean"
    ),
    "dashboard_requests": (
        "request_id bigint, requested_at timestamp, market_date date, location_name string, top_n int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, starting from the beginning."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **get_batch_limit_options(spark, f"{data_dir}/{name}.parquet")
    )
    # A file stream source requires a folder or a glob pattern; this glob also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_messages_by_offset(
    spark: SparkSession, data_dir: str
) -> Iterator[DataFrame]:
    """Add the stored topic to one stream source in bounded offset ranges, yielding the stream after each range.

    A consumer that catches up after each yield reads every topic partition in offset order. Spark batches files by
    modification time, which is unrelated to offsets, so a multi-batch topic is first copied into offset ranges.
    """
    num_batches = estimate_batch_count(spark, f"{data_dir}/price_messages.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    if num_batches <= 1:
        yield stream_table(spark, data_dir, "price_messages")
        return
    folder = create_scratch_folder(spark, "offset-ranges")
    messages_df = read_table(spark, data_dir, "price_messages")
    partitioned_df = messages_df.repartitionByRange(
        num_batches * num_cores, "message_offset", "topic_partition"
    )
    batched_df = partitioned_df.withColumn(
        "batch", F.floor(F.spark_partition_id() / num_cores)
    )
    with job_settings(spark):
        batched_df.write.partitionBy("batch").parquet(f"{folder}/waiting")
    for batch_id in range(num_batches):
        if folders.exists(spark, pending_path := f"{folder}/waiting/batch={batch_id}"):
            folders.rename(spark, pending_path, f"{folder}/released/{batch_id}")
            yield spark.readStream.schema(MESSAGE_SCHEMA).parquet(
                f"{folder}/released", recursiveFileLookup=True
            )
