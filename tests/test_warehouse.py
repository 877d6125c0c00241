"""Tests for staging, mart builds and incremental warehouse updates."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridtally.operators import revisions
from gridtally.operators.marts import build_daily_mart, build_hourly_mart
from gridtally.plans.current_prices import CurrentPricesTable
from gridtally.plans.landing import bootstrap_raw_table, land_reports
from gridtally.plans.paths import compare_stream_and_batch
from gridtally.plans.warehouse import STAGING_VIEW, Warehouse
from gridtally.sources.datasets import TABLE_SCHEMAS
from gridtally.sources.reports import split_records
from gridtally.sources.tables import create_local_df
from tests.builders import (
    SAMPLE_DAY,
    SAMPLE_REPORT,
    column,
    make_landed_df,
    make_landed_row,
    make_record,
    make_records_df,
    make_report,
    rows,
    make_staged_df,
    utc,
)


def list_files_by_day(table) -> dict[str, set[str]]:
    partition_dirs = Path(table.path).glob("*=*")
    return {
        path.name.partition("=")[2]: {file.name for file in path.glob("*.parquet")}
        for path in partition_dirs
    }


def find_rewritten_partitions(files_before: dict, table) -> list[str]:
    return sorted(
        day
        for day, files in list_files_by_day(table).items()
        if files != files_before.get(day)
    )


def test_rebuild_from_sample_report_overwrites_marts_with_expected_rows(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.rebuild_from_reports(
        make_records_df(
            spark, {"old": make_report(make_record("OLD", 1, date="01/01/2026"))}
        )
    )
    warehouse.rebuild_from_reports(make_records_df(spark, {"a": SAMPLE_REPORT}))

    assert spark.table(STAGING_VIEW).count() == 8
    hourly_rows = rows(warehouse.hourly.read())
    assert len(hourly_rows) == 7
    assert hourly_rows[0] == ("ALPHA", utc("04:00"), utc("05:00"), 20, 30, 2)
    assert rows(warehouse.daily.read()) == [
        (SAMPLE_DAY, "ALPHA", 35, 50, utc("05:00"), utc("06:00"), 3, 4),
        (
            SAMPLE_DAY,
            "BETA, EAST",
            Decimal("22.5"),
            50,
            utc("05:00"),
            utc("06:00"),
            2,
            2,
        ),
        (SAMPLE_DAY, "GAMMA", 20, 40, utc("04:00"), utc("05:00"), 2, 2),
    ]
    assert rows(
        warehouse.test_results.read().where("NOT passed"),
        "model_name",
        "column_name",
        "failures",
    ) == [
        ("hourly", "avg_lmp_total", 1),
        ("hourly", "max_lmp_total", 1),
        ("staging", "lmp_total", 1),
    ]
    assert rows(warehouse.layout()) == [
        ("daily", SAMPLE_DAY, "market_date", "location_name", 3, "ALPHA", "GAMMA"),
        ("hourly", SAMPLE_DAY, "window_start", "location_name", 6, "ALPHA", "GAMMA"),
        (
            "hourly",
            dt.date(2026, 3, 18),
            "window_start",
            "location_name",
            1,
            "ALPHA",
            "ALPHA",
        ),
    ]
    window_starts = column(warehouse.hourly_series(SAMPLE_DAY, "ALPHA"), "window_start")
    assert window_starts == [utc("04:00"), utc("05:00"), utc("2026-03-18 03:00")]


def test_null_keys_are_kept_in_hourly_mart_and_excluded_from_daily_mart(spark):
    hourly_df = build_hourly_mart(
        make_staged_df(
            spark,
            [
                make_landed_row(None, 1),
                make_landed_row("A", 2, "02X"),
                make_landed_row("A", 4, 25),
            ],
        )
    )
    assert rows(hourly_df) == [
        (None, utc("04:00"), utc("05:00"), 1, 1, 1),
        ("A", None, None, 3, 4, 2),
    ]
    assert build_daily_mart(hourly_df).isEmpty()


def test_daily_peak_is_earliest_hour_when_all_prices_are_null(spark):
    daily_df = build_daily_mart(
        build_hourly_mart(
            make_staged_df(
                spark, [make_landed_row("", "", 5), make_landed_row("", "N/A", 3)]
            )
        )
    )
    assert rows(daily_df) == [
        (SAMPLE_DAY, "", None, None, utc("06:00"), utc("07:00"), 2, 2)
    ]


def test_files_in_partition_have_disjoint_location_name_ranges(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build_hourly(
        make_staged_df(
            spark, [make_landed_row(f"N{i * 37 % 1000}", i) for i in range(1000)]
        )
    )
    grouped_by_file = spark.read.parquet(warehouse.hourly.path).groupBy(
        "_metadata.file_name"
    )
    ranges = rows(
        grouped_by_file.agg(
            F.min("location_name").alias("low"), F.max("location_name").alias("high")
        ),
        "low",
        "high",
    )
    assert len(ranges) > 1
    assert all(
        prev_range[1] < next_range[0]
        for prev_range, next_range in zip(ranges, ranges[1:])
    )


def test_incremental_refresh_rewrites_only_affected_partitions_and_matches_full_rebuild(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    dates = ["03/01/2026", "3/4/2026", "03/5/2026", "03/06/2026"]
    bootstrap_raw_table(
        make_landed_df(
            spark,
            [
                make_landed_row("A", hour, hour, date)
                for date in dates
                for hour in (1, 24, 99)
            ],
        ),
        warehouse.raw,
    )
    warehouse.build_marts(warehouse.staging())
    hourly_files_before = list_files_by_day(warehouse.hourly)
    daily_files_before = list_files_by_day(warehouse.daily)

    new_report = make_report(
        make_record("A", 7, 1, "03/05/2026"),
        make_record("B", 8, 24, "03/20/2026"),
        make_record("A", 9, "02X"),
    )
    load = land_reports(
        make_records_df(spark, {"new": new_report}), warehouse.raw, "append"
    )
    for _ in range(2):
        assert warehouse.refresh_marts([load.load_id]) == [
            dt.date(2026, 3, 5),
            dt.date(2026, 3, 20),
        ]
        assert rows(warehouse.hourly.read()) == rows(
            build_hourly_mart(warehouse.staging())
        )
        assert rows(warehouse.daily.read()) == rows(
            build_daily_mart(build_hourly_mart(warehouse.staging()))
        )
    assert find_rewritten_partitions(hourly_files_before, warehouse.hourly) == [
        "2026-03-05",
        "2026-03-21",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert find_rewritten_partitions(daily_files_before, warehouse.daily) == [
        "2026-03-05",
        "2026-03-20",
    ]
    assert warehouse.refresh_marts([]) == []

    invalid_hour_load = land_reports(
        make_records_df(spark, {"bad": make_report(make_record("C", 1, 0))}),
        warehouse.raw,
        "append",
    )
    assert warehouse.refresh_marts([invalid_hour_load.load_id]) == []
    assert rows(warehouse.hourly.read()) == rows(build_hourly_mart(warehouse.staging()))


def test_merge_reports_upserts_prices_idempotently(spark, tmp_path):
    current_prices = CurrentPricesTable(spark, str(tmp_path / "prices"))
    first_load_rows = [make_landed_row("A", 1, hour) for hour in (1, 2, 3)] + [
        make_landed_row("A", 1, date="03/01/2026")
    ]
    current_prices.start_from(
        make_staged_df(
            spark,
            [
                make_landed_row("A", 5, 3, load_id="2"),
                *first_load_rows,
                make_landed_row("A", 1, location_id=""),
            ],
        )
    )
    files_before = list_files_by_day(current_prices.table)

    report_files = [
        (
            1,
            "newer",
            utc("02:00"),
            make_report(
                make_record("B", 8, 2),
                make_record("B", "oops", 2),
                make_record("B", 4, 4),
            ),
        ),
        (
            2,
            "older",
            utc("01:00"),
            make_report(make_record("A", 1, 1), make_record("A", 9, 2)),
        ),
        (3, "invalid", utc("03:00"), make_report(make_record("C", 0, 1), "D")),
    ]
    records_df = split_records(
        create_local_df(spark, report_files, TABLE_SCHEMAS["report_files"])
    )
    assert column(current_prices.merge_reports(records_df), "file_path") == ["invalid"]
    expected_rows = [
        (1, "A", 1, "confirmed"),
        (2, "B", None, "updated"),
        (3, "A", 5, "kept"),
        (4, "B", 4, "inserted"),
    ]
    columns = ["hour_ending", "location_name", "lmp_total", "merge_action"]
    assert rows(current_prices.table.read_days([SAMPLE_DAY]), *columns) == expected_rows
    assert find_rewritten_partitions(files_before, current_prices.table) == [
        "2026-03-17"
    ]

    current_prices.merge_reports(records_df)
    assert rows(current_prices.table.read_days([SAMPLE_DAY]), *columns[:3]) == [
        row[:3] for row in expected_rows
    ]


@pytest.mark.parametrize("records_per_block", [2, 1000])
def test_price_history_starts_new_version_on_price_change(spark, records_per_block):
    prices_by_load = {
        "1": [5, 5, 5],
        "2": [5, "5.000000001"],
        "3": ["", "N/A", ""],
        "4": [5, 5],
    }
    revised_rows = [
        make_landed_row("A", price, load_id=load_id)
        for load_id, prices in prices_by_load.items()
        for price in prices
    ]
    unchanged_rows = [
        make_landed_row("A", 7, 2, load_id=load_id) for load_id in prices_by_load
    ]
    versions_df = revisions.build_price_history(
        make_staged_df(spark, revised_rows + unchanged_rows), records_per_block
    )
    assert rows(
        versions_df, "version_no", "lmp_total", "price_change", "from_load", "to_load"
    ) == [
        (1, 5, None, "1", "2"),
        (2, Decimal("5.000000001"), Decimal("1e-9"), "2", "3"),
        (3, None, None, "3", "4"),
        (4, 5, None, "4", None),
    ]


def test_location_history_starts_new_period_when_name_reverts(spark):
    day_name_pairs = [
        (1, "A"),
        (2, "TYPO"),
        (2, "A"),
        (2, ""),
        (9, "A"),
        (10, "B"),
        (11, None),
        (12, "A"),
    ]
    periods_df = revisions.build_location_history(
        make_staged_df(
            spark,
            [
                make_landed_row(name, 1, date=f"3/{day}/2026")
                for day, name in day_name_pairs
            ],
        )
    )
    actual_rows = rows(
        periods_df, F.day("valid_from"), F.day("valid_to"), "location_name", "days_seen"
    )
    assert actual_rows == [(1, 10, "A", 3), (10, 12, "B", 1), (12, None, "A", 1)]
