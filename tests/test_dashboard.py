"""Test dashboard queries with ties, missing prices and edge-case requests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtally.operators import dashboard
from gridtally.plans.warehouse import Warehouse
from gridtally.sources.tables import create_local_df
from tests.builders import (
    SAMPLE_DAY,
    make_landed_row,
    rows,
    settings,
    make_staged_df,
    utc,
)

REQUEST_SCHEMA = "request_id bigint, market_date date, location_name string, top_n int"
BUSY_DAY = dt.date(2026, 3, 1)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    latest_day_rows = [
        make_landed_row("b", 50),
        make_landed_row("Z", 50, 24),
        make_landed_row("Z", 0),
        make_landed_row("A", ""),
        make_landed_row("É", -3),
    ]
    busy_day_rows = [
        make_landed_row(f"N{i:03}", i, date="03/01/2026") for i in range(120)
    ]
    sample_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    sample_warehouse.build_marts(make_staged_df(spark, latest_day_rows + busy_day_rows))
    return sample_warehouse


def test_ranking_breaks_ties_by_code_point_and_sorts_nulls_last(warehouse):
    daily_df = warehouse.daily_slice()
    assert rows(dashboard.rank_by_peak(daily_df), "peak_rank", "location_name") == [
        (1, "Z"),
        (2, "b"),
        (3, "É"),
        (4, "A"),
    ]
    assert rows(
        dashboard.top_by_peak(daily_df, 1), "location_name", "peak_window_start"
    ) == [("Z", utc("2026-03-18 03:00"))]
    assert rows(
        dashboard.get_top_by_average(daily_df, 2), "average_rank", "location_name"
    ) == [(1, "b"), (2, "Z")]
    assert rows(dashboard.compute_daily_kpis(daily_df)) == [
        (SAMPLE_DAY, 4, 24.0, 50, "Z")
    ]
    locations = rows(
        dashboard.list_locations(daily_df),
        "list_position",
        "location_name",
        "is_default",
    )
    assert locations == [
        (1, "A", False),
        (2, "Z", True),
        (3, "b", False),
        (4, "É", False),
    ]


def test_defaults_to_latest_date_and_reads_only_its_partition(warehouse):
    assert rows(dashboard.get_available_dates(warehouse.daily.read())) == [
        (BUSY_DAY, 2, False),
        (SAMPLE_DAY, 1, True),
    ]
    assert all(
        "market_date=2026-03-17" in path
        for path in warehouse.daily_slice().inputFiles()
    )
    assert warehouse.daily_slice(dt.date(2020, 1, 1)).isEmpty()


def test_pages_apply_defaults_and_clamp_top_n(spark, warehouse):
    missing_date = dt.date(2020, 1, 1)
    requests = [
        (1, None, None, None),
        (2, BUSY_DAY, "n001", -5),
        (3, BUSY_DAY, None, None),
        (4, BUSY_DAY, "N001", 999),
    ]
    pages_df = dashboard.answer_pages(
        create_local_df(
            spark, [*requests, (5, missing_date, None, 10)], REQUEST_SCHEMA
        ),
        warehouse.daily.read(),
    )
    columns = [
        "request_id",
        "market_date",
        "location_count",
        F.size("top_by_peak"),
        "selected_location",
        "series_hours",
    ]
    assert rows(pages_df, *columns) == [
        (1, SAMPLE_DAY, 4, 4, "Z", 2),
        (2, BUSY_DAY, 120, 10, "n001", 0),
        (3, BUSY_DAY, 120, 25, "N119", 1),
        (4, BUSY_DAY, 120, 100, "N001", 1),
        (5, missing_date, 0, 0, None, 0),
    ]


def test_prunes_partitions_to_requested_dates(spark, warehouse):
    for day, expected_partitions in (
        (BUSY_DAY, {"2026-03-01"}),
        (None, {"2026-03-17", "2026-03-18"}),
    ):
        series_df = warehouse.answer_series(
            create_local_df(spark, [(1, day, None, None)], REQUEST_SCHEMA)
        )
        assert {
            path.split("/")[-2][-10:]
            for path in series_df.inputFiles()
            if "_prices/" in path
        } == expected_partitions
    pages_df = warehouse.answer_pages(
        create_local_df(spark, [(1, BUSY_DAY, None, None)], REQUEST_SCHEMA)
    )
    assert {
        path.split("/")[-2] for path in pages_df.inputFiles() if "_prices/" in path
    } == {"market_date=2026-03-01"}


def test_requests_for_same_date_and_location_do_not_skew_partitions(spark, warehouse):
    requests_df = create_local_df(
        spark,
        [(request_id, None, None, None) for request_id in range(800)],
        REQUEST_SCHEMA,
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        for result_df in (
            warehouse.answer_pages(requests_df),
            warehouse.answer_series(requests_df),
        ):
            partition_sizes = result_df.rdd.glom().map(len).collect()
            assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * min(
                partition_sizes
            )


def test_empty_warehouse_returns_empty_results(spark, tmp_path):
    empty_warehouse = Warehouse(spark, str(tmp_path))
    empty_warehouse.build_marts(make_staged_df(spark, []))
    requests_df = create_local_df(spark, [(1, None, None, None)], REQUEST_SCHEMA)
    daily_df = empty_warehouse.daily.read()
    assert rows(dashboard.answer_pages(requests_df, daily_df)) == [
        (1, None, 0, None, None, [], [], None, 0)
    ]
    assert dashboard.answer_series(
        requests_df, daily_df, empty_warehouse.hourly.read()
    ).isEmpty()
    assert dashboard.get_available_dates(daily_df).isEmpty()
    assert dashboard.rank_by_peak(empty_warehouse.daily_slice()).isEmpty()
    assert empty_warehouse.hourly_series().isEmpty()
    assert empty_warehouse.layout().isEmpty()
