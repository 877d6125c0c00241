"""Test that task count scales with input size while task size stays bounded."""

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridtally import sizing
from gridtally.analytics.series import compute_ewma
from gridtally.sources.tables import DayPartitionedTable, FolderTable
from tests.builders import SAMPLE_DAY, column, make_hourly_prices_df, rows, settings


def test_dataframe_of_unknown_size_is_not_repartitioned(spark):
    locations_df = spark.sparkContext.parallelize([("A",)]).toDF("location_name string")
    assert sizing.repartition_by_size(locations_df, "location_name") is locations_df


def test_ewma_partition_count_scales_with_locations_without_changing_results(
    spark, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    small_df, large_df = (
        make_hourly_prices_df(
            spark, {f"N{index}": range(50) for index in range(n * num_cores)}
        )
        for n in (2, 8)
    )
    expected = rows(compute_ewma(large_df))
    monkeypatch.setattr(sizing, "TASK_BYTES", 2000)
    assert (
        compute_ewma(large_df).rdd.getNumPartitions()
        > 3 * compute_ewma(small_df).rdd.getNumPartitions()
    )
    assert rows(compute_ewma(large_df)) == expected


def test_day_partition_overwrite_splits_large_load_into_small_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 64 << 10)
    locations_df = spark.range(20_000, numPartitions=1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("location_name")
    )
    raw_table = FolderTable(spark, f"{tmp_path}/raw", "location_name string")
    raw_table.replace(locations_df)
    raw_table.append(locations_df)

    target_table = DayPartitionedTable(
        spark,
        f"{tmp_path}/days",
        "day date, location_name string, scan_task int",
        "day",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1g"}):
        original_conf = spark.conf.getAll
        target_table.replace_days(
            raw_table.read().withColumns(
                {"day": F.lit(SAMPLE_DAY), "scan_task": F.spark_partition_id()}
            )
        )
        assert spark.conf.getAll == original_conf
    rows_per_task = column(target_table.read().groupBy("scan_task").count(), "count")
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in Path(target_table.path).rglob("*.parquet")
    ]
    assert sum(rows_per_task) == sum(rows_per_file) == 40_000
    assert max(rows_per_task) < 2500 and max(rows_per_file) < 2500
