"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from gridtally.session import is_local, job_settings
from gridtally.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed after materialization. Without this setting, they remain until garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridtally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage, deleted when the application or enclosing ``short_lived`` exits."""
    return _create_folder_with_cleanup(spark, prefix)[0]


def _create_folder_with_cleanup(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], None]]:
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    delete_folder = folders.create_temp_folder(spark, path)
    if stack := _cleanup_stack.get():
        stack.callback(delete_folder)
    return path, delete_folder


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context so they do not accumulate in long-running jobs."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(
    df: DataFrame, bucket_by: str | None = None, num_buckets: int | None = None
) -> DataFrame:
    """Write ``df`` to a Parquet table in shared storage and read it back.

    This truncates the lineage and freezes non-deterministic values. It also gives the planner the actual data
    size, so a later join broadcasts the result exactly when it fits under Spark's broadcast threshold. With
    ``bucket_by``, later joins and aggregations on that column read the table without a shuffle. ``num_buckets``
    defaults to the number of shuffle partitions.
    """
    spark = df.sparkSession
    folder, delete_folder = _create_folder_with_cleanup(spark, "step")
    path = f"{folder}/rows"
    writer = df.write.format("parquet").option("compression", "zstd")
    with job_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        if bucket_by is None:
            writer.save(path)
            materialized_df = spark.read.schema(df.schema).parquet(path)
        else:
            # Bucketing requires a catalog table. The catalog entry can be dropped once the scan is resolved.
            table_name = f"step_{uuid.uuid4().hex}"
            num_buckets = num_buckets or int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            writer.bucketBy(num_buckets, bucket_by).saveAsTable(table_name, path=path)
            materialized_df = spark.table(table_name)
            spark.sql(f"DROP TABLE {table_name}")
    _cleanup_callbacks[materialized_df] = delete_folder
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read again."""
    for df in dfs:
        _cleanup_callbacks.pop(df)()
