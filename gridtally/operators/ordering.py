"""Row numbers and order statistics within groups that may be too large for one task.

A window partitioned only by the group key sorts the whole group in one task. These operators split each
group into ordered blocks, process the blocks in parallel, and combine the results using a summary
with one row per block. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.scratch import materialize

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
PARTITION_ID_SHIFT = 33

# Histogram buckets per natural log unit. A bucket is about 1.6% wide, and a group has fewer than 9,000 of them.
BUCKETS_PER_LOG_UNIT = 64


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number within each group, sorted by ``order_by``."""
    sorted_df = df.orderBy(*keys, *order_by).withColumn(
        "_sequence", F.monotonically_increasing_id()
    )
    return with_row_number_from_sequence(
        materialize(sorted_df), keys, "_sequence", output_col
    ).drop("_sequence")


def with_row_number_from_sequence(
    df: DataFrame, keys: Sequence[str], sequence_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the row number within each group, from a materialized ``monotonically_increasing_id``.

    A group's rows must have been contiguous within each partition when the ids were assigned, as they are
    after sorting by the keys.
    """
    block_keys = [*keys, "_task"]
    blocks = df.withColumn("_task", F.shiftright(sequence_col, PARTITION_ID_SHIFT))
    group_window = Window.partitionBy(*keys).orderBy("_task")
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(F.count("*").alias("rows"), F.max(sequence_col).alias("last"))
        .select(
            *block_keys,
            (F.sum("rows").over(group_window) - F.col("last")).alias("_shift"),
        )
    )
    row_number = F.col(sequence_col) + F.col("_shift")
    return blocks.join(materialize(offsets), block_keys).select(
        *df.columns, row_number.alias(output_col)
    )


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col``, returning one row per group and ``pct``.

    Each percentile is the value at ascending rank max(1, ceil(pct * n / 100)), where n is ``value_count``,
    the number of non-null values. A histogram first locates the bucket containing each target rank; only
    the distinct values in those buckets then go through a distributed sort. ``df`` is scanned twice.
    """
    value = F.col(value_col).cast("double")
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.select(
        *keys,
        value_col,
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT).alias(
            "_bucket"
        ),
    )

    def filter_in_rank_range(pct_array: Column) -> Column:
        """Keep the percentiles whose target rank falls in the interval ``(through - count, through]``."""

        def is_in_rank_range(pct: Column) -> Column:
            scaled_rank = F.greatest(pct * F.col("value_count"), F.lit(1))
            return (scaled_rank > (F.col("through") - F.col("count")) * 100) & (
                scaled_rank <= F.col("through") * 100
            )

        return F.filter(pct_array, is_in_rank_range)

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.count(value_col).alias("count"))
        .withColumn("through", F.sum("count").over(group_window.orderBy("_bucket")))
        .withColumn("value_count", F.sum("count").over(group_window))
        .withColumn("percents", filter_in_rank_range(F.lit(list(percentiles))))
        .where(F.size("percents") > 0)
        .select(
            *bucket_keys,
            "percents",
            "value_count",
            (F.col("through") - F.col("count")).alias("before"),
        )
    )
    candidates = (
        bucketed.groupBy(*bucket_keys, value_col)
        .count()
        .join(target_buckets, bucket_keys)
    )
    sorted_df = materialize(
        candidates.orderBy(*bucket_keys, value_col).withColumn(
            "_task", F.spark_partition_id()
        )
    )
    block_keys = [*bucket_keys, "_task"]
    block_size = F.sum("count")
    block_offset = (
        F.sum(block_size).over(Window.partitionBy(*bucket_keys).orderBy("_task"))
        - block_size
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*block_keys).orderBy(value_col)
    )
    return (
        sorted_df.join(
            sorted_df.groupBy(*block_keys).agg(block_offset.alias("earlier")),
            block_keys,
        )
        .withColumn("through", F.col("before") + F.col("earlier") + running_count)
        .select(
            *keys,
            F.explode(filter_in_rank_range(F.col("percents"))).alias("pct"),
            value_col,
            "value_count",
        )
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with their row number in ``rank_col``.

    Spark applies the limit within each partition before the shuffle, so large groups are reduced early.
    """
    if n < 1:
        raise ValueError(f"the length of a top list must be positive, not {n}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
