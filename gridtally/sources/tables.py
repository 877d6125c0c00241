"""Table abstractions backed by Parquet folders or the Spark catalog."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from gridtally.functions.market_time import utc_date
from gridtally.scratch import materialize
from gridtally.session import job_settings
from gridtally.sizing import get_small_row_group_options, small_tasks
from gridtally.sources import folders

# Per-file overhead dominates when writing many small day partitions, so use all cores even for small writes.
SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Maximum stored bytes that a stream reads per core in one micro-batch.
BATCH_BYTES_PER_CORE = 256 << 20

# Spark's folder name for a null partition value.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table(Protocol):
    """The target table of a load. Both write methods return the number of rows written."""

    def read(self) -> DataFrame: ...

    def replace(self, rows: DataFrame) -> int: ...

    def append(self, rows: DataFrame) -> int: ...


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, such as model parameters, without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema."""
    return StructType.fromDDL(schema).fieldNames()


def collect_distinct_days(rows: DataFrame, day: Column) -> set[str]:
    """Collect the distinct ``day`` values as ISO strings. The result scales with the date range, not the row count."""
    return set(rows.agg(F.collect_set(day).cast("array<string>")).first()[0])


def estimate_batch_count(spark: SparkSession, path: str) -> int:
    """Estimate how many size-limited micro-batches are needed to read the files at ``path``."""
    return math.ceil(folders.get_total_bytes(spark, path) / _get_max_batch_bytes(spark))


def get_batch_limit_options(spark: SparkSession, path: str) -> dict[str, int]:
    """Return reader options that cap the micro-batch size if the files at ``path`` exceed one batch."""
    return (
        {"maxBytesPerTrigger": _get_max_batch_bytes(spark)}
        if estimate_batch_count(spark, path) > 1
        else {}
    )


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class FolderTable:
    """A Parquet table with atomic writes.

    Each write is staged in a hidden folder and committed with a single rename, so an interrupted job
    leaves the existing rows unchanged.
    """

    spark: SparkSession
    path: str
    schema: str

    @property
    def _content(self) -> str:
        return f"{self.path}/content=current"

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has never been written."""
        return self._scan(self._content)

    def read_stream(self) -> DataFrame:
        """Read existing and newly appended rows as a stream."""
        folders.create_folder(self.spark, self._content)
        reader = self.spark.readStream.schema(self.schema).options(
            **get_batch_limit_options(self.spark, self._content)
        )
        return reader.parquet(self._content, recursiveFileLookup=True)

    def last_append(self) -> DataFrame:
        """Read the rows of the append whose name sorts last. Only valid for append-only tables."""
        append_names = folders.list_child_names(self.spark, self._content)
        return (
            self._scan(f"{self._content}/{append_names[-1]}")
            if append_names
            else create_empty_df(self.spark, self.schema)
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``."""
        # A static overwrite deletes before writing. A dynamic overwrite replaces partitions at commit, but
        # only those that receive rows, so an empty input falls back to a static overwrite.
        rows = rows.select(get_column_names(self.schema))
        previous_names = folders.list_child_names(self.spark, self._content)
        writer = (
            rows.withColumn("content", F.lit("current"))
            .write.options(**get_small_row_group_options())
            .partitionBy("content")
        )
        with job_settings(rows.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )
        if previous_names and previous_names == folders.list_child_names(
            self.spark, self._content
        ):
            rows.limit(0).write.parquet(self._content, mode="overwrite")
        return self.read().count()

    def append(self, rows: DataFrame, name: str | None = None) -> int:
        """Append ``rows`` without modifying existing files. Passing a ``name`` makes the append idempotent."""
        staging_path = f"{self.path}/_incoming/{uuid.uuid4().hex}"
        target_path = f"{self._content}/{name or uuid.uuid4().hex}"
        if not folders.exists(self.spark, target_path):
            with job_settings(rows.sparkSession):
                rows.select(get_column_names(self.schema)).write.options(
                    **get_small_row_group_options()
                ).parquet(staging_path)
            folders.rename(self.spark, staging_path, target_path)
        return self._scan(target_path).count()

    def read_append(self, name: str) -> DataFrame:
        """Read the rows written by the named append."""
        return self._scan(f"{self._content}/{name}")

    def _scan(self, path: str) -> DataFrame:
        if not folders.exists(self.spark, path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session catalog, named ``table`` or ``dataset.table``.

    Write atomicity depends on the catalog's default table format.
    """

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``."""
        self._save(rows, "overwrite")
        return self.read().count()

    def append(self, rows: DataFrame) -> int:
        """Append ``rows``, creating the table if needed."""
        previous_count = (
            self.read().count() if self.spark.catalog.tableExists(self.name) else 0
        )
        self._save(rows, "append")
        return self.read().count() - previous_count

    def _save(self, rows: DataFrame, mode: str) -> None:
        if dataset := self.name.rpartition(".")[0]:
            self.spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:dataset)",
                args={"dataset": dataset},
            )
        rows.write.saveAsTable(self.name, mode=mode)


def _get_partition_column(schema: StructType, day_field: str) -> str:
    return day_field if schema[day_field].dataType == DateType() else f"{day_field}_day"


def build_day_partitioned_writer(
    rows: DataFrame,
    day_field: str,
    cluster_field: str = "location_name",
    subfolders: tuple[str, ...] = (),
) -> DataFrameWriter:
    """Build a writer that partitions and clusters ``rows`` in the ``DayPartitionedTable`` layout."""
    day_column = _get_partition_column(rows.schema, day_field)
    if day_column != day_field:
        rows = rows.withColumn(day_column, utc_date(F.col(day_field)))
    # Store the layout in the Parquet footers so that the table is self-describing.
    rows = rows.withMetadata(
        cluster_field, {"partition_field": day_field, "cluster_field": cluster_field}
    )
    sort_columns = [day_column, *subfolders, cluster_field]
    clustered = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return clustered.write.format("parquet").partitionBy(day_column, *subfolders)


@dataclass(frozen=True)
class DayPartitionedTable:
    """A Parquet table partitioned by day and clustered by one column.

    ``day_field`` is a date, or a timestamp whose UTC date is used. The files in a partition hold disjoint,
    sorted ranges of ``cluster_field``, so a point lookup skips all but one of them. ``subfolders`` lists
    additional partition columns below the day.
    """

    spark: SparkSession
    path: str
    schema: str
    day_field: str
    cluster_field: str = "location_name"
    subfolders: tuple[str, ...] = ()

    @property
    def day_column(self) -> str:
        """The name of the day partition column."""
        return _get_partition_column(StructType.fromDDL(self.schema), self.day_field)

    def days(self) -> list[str]:
        """List the day partitions as sorted ISO date strings, with the null partition last."""
        prefix = f"{self.day_column}="
        names = folders.list_child_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has never been written."""
        return self._scan([self.path] if folders.exists(self.spark, self.path) else [])

    def read_days(self, days: Iterable[dt.date | str]) -> DataFrame:
        """Read the given day partitions without listing the files in other partitions."""
        prefix = f"{self.path}/{self.day_column}="
        requested_days = set(map(str, days))
        return self._scan(
            [prefix + day for day in self.days() if day in requested_days]
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._overwrite(rows, "static")

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        self._overwrite(rows, "dynamic")

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with job_settings(self.spark):
            return reader.parquet(*paths).select(get_column_names(self.schema))

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        writer = build_day_partitioned_writer(
            rows.select(get_column_names(self.schema)),
            self.day_field,
            self.cluster_field,
            self.subfolders,
        )
        with job_settings(rows.sparkSession, SMALL_WRITE_SETTINGS), small_tasks(rows):
            writer.option("partitionOverwriteMode", mode).save(
                self.path, mode="overwrite"
            )


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one row per ``key``, partitioned by the key's hash bucket."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    buckets: int = 32

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has never been written."""
        return self._scan().drop("bucket")

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by key, reading and rewriting only the affected buckets."""
        bucket = F.pmod(F.hash(self.key), F.lit(self.buckets)).alias("bucket")
        rows = materialize(rows.select(*get_column_names(self.schema), bucket))
        affected_buckets = [
            row.bucket for row in rows.select("bucket").distinct().collect()
        ]
        unchanged_rows = (
            self._scan()
            .where(F.col("bucket").isin(affected_buckets))
            .join(rows, self.key, "anti")
        )
        writer = (
            rows.unionByName(unchanged_rows)
            .hint("rebalance", "bucket")
            .write.partitionBy("bucket")
        )
        with job_settings(rows.sparkSession, SMALL_WRITE_SETTINGS):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )

    def _scan(self) -> DataFrame:
        schema = f"{self.schema}, bucket int"
        if not folders.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)


@dataclass(frozen=True)
class MicroBatchTable:
    """A Parquet table partitioned by micro-batch ID. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id`` with ``rows``."""
        rows.select(get_column_names(self.schema)).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all batches, or only ``batch_id`` if given."""
        path = self.path if batch_id is None else self._folder(batch_id)
        if not folders.exists(self.spark, path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(path)
            .select(get_column_names(self.schema))
        )

    def read_others(self, batch_id: int) -> DataFrame:
        """Read all batches except ``batch_id``."""
        if not folders.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        rows = self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            self.path
        )
        return rows.where(F.col("batch_id") != batch_id).drop("batch_id")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"
