"""Partition sizing for memory-intensive stages.

Spark sizes tasks by compressed bytes: up to 128 MB for file scans, or 64 MB for shuffles. Price rows expand to 10-30
times their stored size in a hash table or sort. These helpers scale the task count with the input, not the task size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from gridtally.session import job_settings

TASK_BYTES = 8 << 20


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate how many ``TASK_BYTES`` tasks the source tables of ``rows`` need, ignoring tables of unknown size."""
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return math.ceil(sum(size for size in sizes if size < unknown_size) / TASK_BYTES)


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` for a window or aggregation, targeting ``TASK_BYTES`` per partition.

    This shuffle replaces the downstream operation's own. Input needing at most one task per core is returned as is.
    """
    num_tasks = estimate_task_count(rows)
    return (
        rows.repartition(num_tasks, *keys)
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap the target size of scan and shuffle partitions at ``TASK_BYTES`` while writing ``rows``."""
    spark = rows.sparkSession
    num_tasks = estimate_task_count(rows)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for key in (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        ):
            if (original_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            elif parse_bytes(original_value) > TASK_BYTES:
                stack.callback(spark.conf.set, key, original_value)
            else:
                continue
            spark.conf.set(key, str(TASK_BYTES))
        # AQE coalesces small shuffle partitions, but does not split large ones.
        if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
            initial_partition_conf = {
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                    num_tasks
                )
            }
            stack.enter_context(job_settings(spark, initial_partition_conf))
        yield


def get_small_row_group_options() -> dict[str, int]:
    """Return Parquet writer options for ``TASK_BYTES`` row groups, since a row group cannot be split across tasks."""
    return {"parquet.block.size": TASK_BYTES}
