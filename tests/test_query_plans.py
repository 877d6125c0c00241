"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from types import SimpleNamespace

import pytest

from gridtally import scratch
from gridtally.functions.parsing import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    ZERO_PATTERN,
)
from gridtally.operators.report_layout import validate_reports
from gridtally.queries import inputs
from gridtally.queries.catalog import discover_queries
from gridtally.sources import folders
from gridtally.sources.database import session_database
from tests.builders import SAMPLE_DAY


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("staging_failed_rows", 0),
        ("component_sum_check", 0),
        ("incomplete_market_days", 1),
        ("loss_factor_fit", 1),
        ("hourly_price_spread", 2),
        ("hour_of_day_profile", 2),
        ("smoothed_hourly_trend", 2),
        ("extreme_price_episodes", 2),
        ("storage_arbitrage_value", 2),
        ("top_locations_by_peak", 3),
        ("repeated_load_impact", 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, data_dir, plan_of, name, shuffles
):
    plan = plan_of(discover_queries()[name](spark, data_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("SinglePartition|Python|Join", plan)


def test_normal_sized_reports_are_ingested_without_shuffle(spark, data_dir, plan_of):
    plan = plan_of(
        validate_reports(inputs.extract_report_files(spark, data_dir).read()).accepted
    )
    assert not re.search(r"^\(\d+\) Exchange", plan, re.MULTILINE)
    assert plan.count("from_csv") == 1


def test_daily_mart_reads_four_columns_and_parses_each_once(spark, data_dir, plan_of):
    plan = plan_of(inputs.compute_daily_mart(spark, data_dir))
    scanned_columns = re.findall(
        r"(\w+):string", re.search("ReadSchema: (.*)", plan)[1]
    )
    assert scanned_columns == [
        "market_date",
        "hour_ending",
        "location_name",
        "locational_marginal_price",
    ]
    assert [
        plan.count(pattern)
        for pattern in (DATE_PATTERN, INTEGER_PATTERN, NUMBER_PATTERN, ZERO_PATTERN)
    ] == [1] * 4


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert "25, Partial" in plan_of(
        discover_queries()["top_locations_by_average"](spark, data_dir)
    )


def test_hourly_series_reads_two_day_partitions_with_filter_pushdown(
    spark, data_dir, plan_of
):
    series_df = inputs.build_warehouse_marts(spark, data_dir).hourly_series(
        SAMPLE_DAY, "HUB.CENTRAL"
    )
    pushed_filters = re.search("PushedFilters: (.*)", plan_of(series_df))[1]
    assert (
        "EqualTo(location_name,HUB.CENTRAL)" in pushed_filters
        and "GreaterThanOrEqual(window_start" in pushed_filters
    )
    assert {path.split("/")[-2][-10:] for path in series_df.inputFiles()} == {
        "2026-03-17",
        "2026-03-18",
    }


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file


def test_bucketed_result_is_grouped_without_shuffle_and_can_be_dropped(spark, plan_of):
    bucketed_df = scratch.materialize(spark.range(9), bucket_by="id")
    assert (
        "Exchange" not in plan_of(bucketed_df.groupBy("id").count())
        and bucketed_df.count() == 9
    )
    files = bucketed_df.inputFiles()
    scratch.drop_materialized(bucketed_df)
    assert not any(folders.exists(spark, file) for file in files)


def test_short_lived_context_deletes_only_its_own_scratch_folders(spark):
    path_before = scratch.create_scratch_folder(spark, "test")
    with scratch.short_lived():
        path_inside = scratch.create_scratch_folder(spark, "test")
        assert folders.exists(spark, path_inside)
    path_after = scratch.create_scratch_folder(spark, "test")
    assert [
        folders.exists(spark, path) for path in (path_before, path_inside, path_after)
    ] == [True, False, True]


def test_local_scratch_and_embedded_database_are_rejected_on_cluster():
    spark_context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="embedded database"), session_database(
        cluster_session
    ):
        pass
