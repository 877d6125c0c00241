"""Test rolling back loads and publishing models to the catalog."""

import datetime as dt

import pytest

from gridtally.operators.marts import build_daily_mart, build_hourly_mart
from gridtally.operators.staging import stage_prices
from gridtally.plans.landing import bootstrap_raw_table, land_reports
from gridtally.plans.publishing import CatalogModels
from gridtally.plans.warehouse import Warehouse
from gridtally.quality.audits import find_component_mismatches
from gridtally.sources.datasets import read_table
from gridtally.sources.tables import CatalogTable, FolderTable
from tests.builders import (
    SAMPLE_DAY,
    make_landed_df,
    make_landed_row,
    make_record,
    make_records_df,
    make_report,
    rows,
    make_staged_df,
    utc,
)
from tests.odd_market import write_edge_case_dataset


def test_interrupted_rollback_can_be_retried_and_clears_emptied_dates(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_rows = [
        make_landed_row("A", 1, load_id="1600000000.1"),
        make_landed_row("B", 2, load_id="99999999999.1"),
    ]
    bootstrap_raw_table(make_landed_df(spark, original_rows), warehouse.raw)
    new_records_df = make_records_df(
        spark,
        {
            "a.csv": make_report(
                make_record("A", 9),
                make_record("A", 9, date="03/20/2026"),
                make_record("A", 9, "?"),
            )
        },
    )
    land_reports(new_records_df, warehouse.raw, "append")
    warehouse.build_marts(warehouse.staging())

    with monkeypatch.context() as patcher, pytest.raises(TypeError):
        patcher.setattr(FolderTable, "replace", None)
        warehouse.roll_back(utc("2021-01-01 00:00"))
    assert rows(warehouse.roll_back(utc("2021-01-01 00:00"))) == [
        (SAMPLE_DAY, "A", 1),
        (dt.date(2026, 3, 20), "A", 1),
    ]
    assert warehouse.roll_back(utc("2021-01-01 00:00")).isEmpty()
    assert warehouse.raw.read().count() == 2
    assert rows(warehouse.hourly.read()) == rows(
        build_hourly_mart(make_staged_df(spark, original_rows))
    )
    assert rows(warehouse.daily.read()) == rows(
        build_daily_mart(build_hourly_mart(make_staged_df(spark, original_rows)))
    )
    assert warehouse.latest_date() == SAMPLE_DAY


def test_rolling_back_correction_does_not_rewrite_other_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    original_rows = [
        make_landed_row("A", 1),
        make_landed_row("A", 2, date="03/01/2026"),
    ]
    bootstrap_raw_table(
        make_landed_df(
            spark, [*original_rows, make_landed_row("A", 9, load_id="1700000000.0")]
        ),
        warehouse.raw,
    )
    warehouse.build_marts(warehouse.staging())
    files_before = warehouse.daily_slice(dt.date(2026, 3, 1)).inputFiles()
    assert rows(
        warehouse.roll_back(dt.datetime.fromtimestamp(1_700_000_000, dt.UTC))
    ) == [(SAMPLE_DAY, "A", 1)]
    assert rows(warehouse.daily.read()) == rows(
        build_daily_mart(build_hourly_mart(make_staged_df(spark, original_rows)))
    )
    assert warehouse.daily_slice(dt.date(2026, 3, 1)).inputFiles() == files_before


def test_published_view_matches_staged_prices_in_new_session(spark, tmp_path):
    extreme_prices_df = make_landed_df(
        spark, [make_landed_row("A", price) for price in ("0e50", "1e-10000", "1e29")]
    )
    raw_table = CatalogTable(spark, "vendor.raw_prices")
    bootstrap_raw_table(
        read_table(
            spark, write_edge_case_dataset(spark, tmp_path), "landed_prices"
        ).union(extreme_prices_df),
        raw_table,
    )
    for _ in range(2):
        CatalogModels(spark, "published").publish(raw_table.name)
    new_session = spark.newSession()
    view_df = new_session.table("published.staged_prices")
    expected_df = stage_prices(raw_table.read())
    assert view_df.dtypes == expected_df.dtypes and rows(view_df) == rows(expected_df)
    partition_columns = [
        field.name
        for field in new_session.catalog.listColumns("published.daily_prices")
        if field.isPartition
    ]
    assert partition_columns == ["market_date"]


def test_component_check_flags_mismatches_in_extreme_prices(spark):
    input_rows = [
        make_landed_row(
            name,
            price,
            energy_component=energy,
            congestion_component=0,
            marginal_loss_component=0,
        )
        for name, price, energy in (
            ("exact", "1e28", 1),
            ("overflow", "9e28", "-9e28"),
            ("right", "9e28", "9e28"),
        )
    ]
    mismatches = rows(
        find_component_mismatches(make_staged_df(spark, input_rows)),
        "location_name",
        "residual",
        "fault",
    )
    assert mismatches == [
        ("exact", 10**28 - 1, "wrong_sum"),
        ("overflow", None, "wrong_sum"),
    ]
