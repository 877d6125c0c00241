"""Test that quality checks and audits detect injected faults and that sketches stay within their error bounds."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from gridtally.operators.marts import build_daily_mart, build_hourly_mart
from gridtally.quality import audits, profiling, suites
from gridtally.quality.checks import count_failures
from gridtally.queries import quality
from gridtally.queries.definitions import prepend_shared_ctes
from gridtally.sources.tables import create_local_df
from tests.builders import column, flush, make_landed_row, rows, make_staged_df, utc
from tests.comparison import run_sql


def test_clean_data_passes_all_32_checks(spark):
    staging_df = make_staged_df(
        spark,
        [make_landed_row(name, 5, hour) for name in "AB" for hour in range(1, 25)],
    )
    results_df = suites.check_warehouse(
        staging_df,
        build_hourly_mart(staging_df),
        build_daily_mart(build_hourly_mart(staging_df)),
    )
    assert rows(results_df, "failures", "passed") == [(0, True)] * 32


def test_each_of_the_32_checks_detects_its_injected_fault(spark):
    staging_df = make_staged_df(spark, [make_landed_row("A", 5)])
    hourly_df = build_hourly_mart(staging_df)
    layers = [
        (
            staging_df,
            suites.staging_checks(),
            [{"market_type": "real-time"}, {"hour_ending": 25}],
        ),
        (hourly_df, suites.hourly_checks(), [{"row_count": 0}]),
        (build_daily_mart(hourly_df), suites.daily_checks(), [{"hours_included": 25}]),
    ]
    for layer_df, checks, faults in layers:
        (valid_row,) = layer_df.toArrow().to_pylist()
        faults += [{name: None} for name in valid_row]
        faulty_rows = [valid_row, valid_row] + [
            valid_row | {"location_name": str(index)} | fault
            for index, fault in enumerate(faults)
        ]
        schema = ", ".join(f"{name} {dtype}" for name, dtype in layer_df.dtypes)
        faulty_df = create_local_df(
            spark, [tuple(row.values()) for row in faulty_rows], schema
        )
        assert rows(count_failures(faulty_df, checks)) == sorted(
            (check.test_name, check.column_name, 1) for check in checks
        )


def test_component_audit_tolerates_one_cent_rounding_residual(spark):
    components = {
        "energy_component": 8,
        "congestion_component": 1,
        "marginal_loss_component": 1,
    }
    price_rows = [
        make_landed_row("A", price, **components)
        for price in ("10.01", "9.99", "10.010000001", "?")
    ]
    mismatches_df = audits.find_component_mismatches(
        make_staged_df(
            spark, [*price_rows, make_landed_row("A", 10, energy_component=10)]
        )
    )
    assert rows(mismatches_df, "residual", "fault") == [
        (None, "missing_component"),
        (Decimal("0.010000001"), "wrong_sum"),
    ]


def test_incomplete_days_account_for_dst_transitions(spark):
    full_day_rows = [
        make_landed_row("A", 1, hour, date)
        for date in ("11/02/2025", "03/08/2026", "03/17/2026")
        for hour in range(1, 25)
    ]
    partial_day_rows = [
        make_landed_row("B", 1, 1),
        make_landed_row("B", 1, 1),
        make_landed_row("B", "", 2),
        make_landed_row("C", 1, 0),
    ]
    assert rows(
        audits.find_incomplete_days(
            make_staged_df(spark, full_day_rows + partial_day_rows)
        ).drop("market_date")
    ) == [
        ("A", 25, 24, 24, utc("2025-11-02 06:00")),
        ("B", 24, 2, 1, utc("05:00")),
    ]


def test_archive_gaps_include_leading_and_trailing_gaps(spark):
    files = [
        ("east", 1, "too_short"),
        ("east", 3, "ok"),
        ("east", 3, "too_short"),
        ("east", 4, "ok"),
        ("east", 7, "ok"),
    ]
    files += [("west", 9, "wrong_width"), ("west", 9, "too_short"), ("north", 99, "ok")]
    status_rows = [
        (f"{area}/x/WW_DALMP_ISO_202603{day:02}.csv", status)
        for area, day, status in files
    ]
    status_df = create_local_df(
        spark,
        [*status_rows, ("WW_DALMP_ISO_20260330.csv", "ok")],
        "file_path string, status string",
    )
    gaps = rows(
        audits.find_archive_gaps(status_df),
        "area",
        F.day("gap_start"),
        F.day("gap_end"),
        "missing_days",
        "invalid_files",
    )
    assert gaps == [
        ("east", 1, 2, 2, 1),
        ("east", 5, 6, 2, 0),
        ("east", 8, 9, 2, 0),
        ("west", 1, 9, 9, 2),
    ]


def run_reference_query(sql, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(prepend_shared_ctes(sql), data_dir).to_pylist()
    ]


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    sql = """SELECT market_date, location_type, list(lmp_total::VARCHAR::DOUBLE) FROM staged
        WHERE market_timestamp_utc IS NOT NULL AND lmp_total IS NOT NULL GROUP BY ALL"""
    prices_by_group = {
        (day, location_type): np.array(prices)
        for day, location_type, prices in run_reference_query(sql, data_dir)
    }
    quantile_rows = rows(quality.approx_price_quantiles(spark, data_dir))
    assert len(quantile_rows) == len(prices_by_group)
    for day, location_type, count, *estimates in quantile_rows:
        prices = prices_by_group[day, location_type]
        assert count == len(prices) and estimates == sorted(estimates)
        for probability, estimate in zip(profiling.QUANTILES.values(), estimates):
            assert (prices < estimate).sum() <= (probability + 0.01) * count + 1
            assert (prices <= estimate).sum() >= (probability - 0.01) * count - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT ['day', 'month', 'all'][level], [market_date, date_trunc('month', market_date)::DATE, NULL][level],
            count(*), count(DISTINCT location_name), count(DISTINCT (location_name, market_timestamp_utc))
        FROM (SELECT *, unnest([1, 2, 3]) AS level FROM staged)
        WHERE market_timestamp_utc IS NOT NULL AND location_name IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    approx_rows = rows(quality.approx_distinct_counts(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows, run_reference_query(sql, data_dir), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx_row[3:], exact_row[3:])
        )


def test_sketches_count_empty_names_and_ignore_duplicates(spark):
    edge_cases_df = make_staged_df(
        spark,
        [make_landed_row("", 1)] * 3
        + [
            make_landed_row("A", ""),
            make_landed_row(None, 1),
            make_landed_row("B", 1, 25),
        ],
    )
    estimates_df = profiling.estimate_coverage_by_period(
        profiling.build_coverage_sketches(edge_cases_df)
    )
    assert rows(estimates_df.drop("period_start")) == [
        (grain, 4, 2, 2) for grain in ("all", "day", "month")
    ]
    assert rows(
        profiling.estimate_price_quantiles(edge_cases_df), "price_count", "p05", "p99"
    ) == [(4, 1.0, 1.0)]


def test_stratified_sample_selects_lowest_hashes_regardless_of_row_order(spark):
    stratum_sizes = {
        (None, None): 101,
        (None, "NODE"): 100,
        (dt.date(2026, 3, 1), ""): 1,
        (dt.date(2026, 3, 1), "HUB"): 20_050,
    }
    keyed_strata = enumerate(Counter(stratum_sizes).elements())
    population_df = create_local_df(
        spark,
        [(str(key), *stratum) for key, stratum in keyed_strata],
        "key string, day date, kind string",
    )

    expected, seen_counts = [], Counter()
    for _, key, *stratum in rows(population_df, F.xxhash64(F.lit(0), "key"), "*"):
        seen_counts[*stratum] += 1
        if seen_counts[*stratum] <= math.ceil(stratum_sizes[*stratum] / 100):
            expected.append((key, *stratum, stratum_sizes[*stratum]))
    for input_df in (population_df, population_df.repartition(5)):
        assert rows(
            profiling.stratified_sample(input_df, ["day", "kind"], "key")
        ) == sorted(expected)


def test_audit_sample_has_expected_stratum_sizes_and_no_hour_bias(spark, data_dir):
    population = run_reference_query(
        "SELECT row_id, market_date, location_type, hour_ending BETWEEN 1 AND 12 FROM staged",
        data_dir,
    )
    sample_df = quality.stratified_audit_sample(spark, data_dir)
    stratum_sizes = Counter(
        (day, location_type) for _, day, location_type, _ in population
    )
    sample_sizes = Counter(
        rows(sample_df, "market_date", "location_type", "stratum_rows")
    )
    assert sample_sizes == {
        (*stratum, size): math.ceil(size / 100)
        for stratum, size in stratum_sizes.items()
    }

    is_morning = {row_id: bool(morning) for row_id, _, _, morning in population}
    sample_is_morning = [is_morning[row_id] for row_id in column(sample_df, "row_id")]
    assert abs(
        np.mean(sample_is_morning) - np.mean(list(is_morning.values()))
    ) <= 2.5 / math.sqrt(len(sample_is_morning))
