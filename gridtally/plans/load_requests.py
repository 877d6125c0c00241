"""Rebuild raw datasets from a log of load requests.

A request replaces or appends to one dataset with a list of reports, and succeeds or fails atomically.
Running requests sequentially would write a lot of data that a later replace overwrites. The final state
depends only on the log: each dataset's last successful replace, plus the successful appends after it.
All requests are therefore validated together, and only these effective requests are loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.report_layout import parse_data_records, check_report_layouts
from gridtally.operators.skew import salted_join
from gridtally.plans.landing import DISPOSITIONS
from gridtally.schemas import REPORT_VALUE_COLUMNS, build_string_schema
from gridtally.scratch import materialize
from gridtally.session import job_settings
from gridtally.sources.reports import base_name
from gridtally.sources.tables import FolderTable

ROW_SCHEMA = (
    "dataset_name string, request_id bigint, input_position int, "
    + build_string_schema("source_file", "source_row_number", *REPORT_VALUE_COLUMNS)
)
FAILURE_SCHEMA = (
    "request_id bigint, reason string, input_position int, file_path string"
)


def _explode_input_paths(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per input path. A request with no paths produces one row with a null position."""
    exploded = requests.select(
        *columns, F.posexplode_outer("input_paths").alias("index", "file_path")
    )
    return exploded.select(
        *columns, (F.col("index") + 1).alias("input_position"), "file_path"
    )


def find_failed_requests(requests: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the requests that fail validation, each with its first failure ``reason`` and the failing input."""
    reason = (
        F.when(~F.col("write_disposition").isin(*DISPOSITIONS), "unknown_disposition")
        .when(F.col("input_position").isNull(), "no_input")
        .when(F.col("status").isNull(), "unknown_path")
        .otherwise(F.col("status"))
    )
    input_files = _explode_input_paths(requests, "request_id", "write_disposition")
    return (
        salted_join(
            input_files,
            file_statuses.select("file_path", "status"),
            "file_path",
            "left",
        )
        .withColumn("reason", reason)
        .where(F.col("reason") != "ok")
        .groupBy("request_id")
        .agg(F.min(F.struct("input_position", "file_path", "reason")).alias("first"))
        .select("request_id", "first.reason", "first.input_position", "first.file_path")
    )


def get_effective_requests(successful: DataFrame) -> DataFrame:
    """Return the successful requests not superseded by a later replace. A null disposition defaults to replace."""
    sort_key = F.struct("requested_at", "request_id")
    is_replace = ~F.col("write_disposition").eqNullSafe("append")
    last_replace = (
        successful.where(is_replace)
        .groupBy("dataset_name")
        .agg(F.max(sort_key).alias("last_replace"))
    )
    return (
        salted_join(successful, last_replace, "dataset_name", "left")
        .where(F.col("last_replace").isNull() | (sort_key >= F.col("last_replace")))
        .drop("last_replace")
    )


def _encode_dataset_folder_name(dataset_name: Column) -> Column:
    """Hash the dataset name, since it can be any string and may not be a valid directory name."""
    return F.md5(dataset_name)


@dataclass(frozen=True)
class DatasetStore:
    """Storage for raw rows partitioned by dataset, plus a table of failed requests."""

    spark: SparkSession
    path: str

    @property
    def failures(self) -> FolderTable:
        """The failed requests of the last rebuild."""
        return FolderTable(self.spark, f"{self.path}/failed_requests", FAILURE_SCHEMA)

    def rebuild(self, requests: DataFrame, records: DataFrame) -> None:
        """Write the final state that results from applying the requests in order to empty datasets."""
        self.failures.replace(
            find_failed_requests(requests, check_report_layouts(records))
        )
        effective_requests = get_effective_requests(
            requests.join(self.failures.read(), "request_id", "left_anti")
        )
        input_files = materialize(
            _explode_input_paths(effective_requests, "dataset_name", "request_id")
        )
        joined = input_files.join(
            parse_data_records(records.join(input_files, "file_path", "left_semi")),
            "file_path",
        )
        output = joined.select(
            "dataset_name",
            "request_id",
            "input_position",
            base_name(F.col("file_path")).alias("source_file"),
            F.col("record_number").cast("string").alias("source_row_number"),
            *REPORT_VALUE_COLUMNS,
            _encode_dataset_folder_name(F.col("dataset_name")).alias("dataset"),
        )
        # Rebalance to avoid small files and to split any dataset that is too large for one task.
        writer = output.hint("rebalance", "dataset").write.option(
            "partitionOverwriteMode", "static"
        )
        with job_settings(self.spark):
            writer.parquet(f"{self.path}/rows", mode="overwrite", partitionBy="dataset")

    def read(self, dataset_name: str | None = None) -> DataFrame:
        """Read one dataset, or all datasets if ``dataset_name`` is None."""
        df = self.spark.read.schema(f"{ROW_SCHEMA}, dataset string").parquet(
            f"{self.path}/rows"
        )
        if dataset_name is not None:
            df = df.where(
                F.col("dataset") == _encode_dataset_folder_name(F.lit(dataset_name))
            )
        return df.drop("dataset")
