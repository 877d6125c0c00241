"""Build and maintain the warehouse: the raw table, staging view, two marts and data test results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.fences import filter_after_parsing
from gridtally.functions.market_time import market_date, utc_date
from gridtally.operators import dashboard
from gridtally.operators.marts import DAILY_KEY, build_daily_mart, build_hourly_mart
from gridtally.operators.revisions import build_location_history
from gridtally.operators.staging import filter_valid_location_hours, stage_prices
from gridtally.plans.landing import Load, land_reports, parse_load_timestamp
from gridtally.quality.audits import describe_partition_layout
from gridtally.quality.suites import check_warehouse
from gridtally.schemas import DAILY_SCHEMA, HOURLY_SCHEMA, PRICE_TYPE, RAW_SCHEMA
from gridtally.scratch import materialize
from gridtally.sources.database import DatabaseTable
from gridtally.sources.tables import (
    DayPartitionedTable,
    FolderTable,
    Table,
    collect_distinct_days,
)

STAGING_VIEW = "staged_prices"
LOCATION_SCHEMA = "location_id string, valid_from date, valid_to date, location_name string, location_type string, days_seen bigint"
TEST_RESULT_SCHEMA = "model_name string, test_name string, column_name string, failures bigint, passed boolean"
NULL_TIMESTAMP_ROWS_SCHEMA = (
    f"load_id string, location_name string, lmp_total {PRICE_TYPE}"
)

ONE_DAY = dt.timedelta(days=1)


def publish_staging(
    spark: SparkSession, raw_table: str, view_name: str = STAGING_VIEW
) -> DataFrame:
    """Stage the table or view ``raw_table``, register the result as temp view ``view_name`` and return it."""
    staged_df = stage_prices(spark.table(raw_table))
    staged_df.createOrReplaceTempView(view_name)
    return staged_df


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root directory and the jobs that maintain them.

    Set ``landed_in`` to use an external raw table in a database, the catalog or another directory.
    """

    spark: SparkSession
    path: str
    landed_in: Table | None = None

    @property
    def raw(self) -> Table:
        """The raw table of report rows, landed as strings."""
        return self.landed_in or FolderTable(
            self.spark, f"{self.path}/raw_prices", RAW_SCHEMA
        )

    @property
    def hourly(self) -> DayPartitionedTable:
        """The hourly mart, partitioned by UTC date."""
        return DayPartitionedTable(
            self.spark, f"{self.path}/hourly_prices", HOURLY_SCHEMA, "window_start"
        )

    @property
    def daily(self) -> DayPartitionedTable:
        """The daily mart, partitioned by market date."""
        return DayPartitionedTable(
            self.spark, f"{self.path}/daily_prices", DAILY_SCHEMA, "market_date"
        )

    @property
    def locations(self) -> FolderTable:
        """The name and type history of each location ID, with validity periods."""
        return FolderTable(self.spark, f"{self.path}/locations", LOCATION_SCHEMA)

    @property
    def test_results(self) -> FolderTable:
        """The results of the latest data test run."""
        return FolderTable(self.spark, f"{self.path}/test_results", TEST_RESULT_SCHEMA)

    def staging(self) -> DataFrame:
        """Stage the raw table, register the result as the staging view and return it."""
        staged_df = stage_prices(self._raw_rows())
        staged_df.createOrReplaceTempView(STAGING_VIEW)
        return staged_df

    def _raw_rows(self) -> DataFrame:
        """Read the raw table, materializing database sources because jobs scan them several times."""
        return (
            materialize(self.raw.read())
            if isinstance(self.raw, DatabaseTable)
            else self.raw.read()
        )

    def build_hourly(self, staged_df: DataFrame) -> None:
        """Rebuild the hourly mart."""
        self.hourly.replace(build_hourly_mart(staged_df))

    def build_marts(self, staged_df: DataFrame) -> None:
        """Rebuild the hourly mart, then rebuild the daily mart from the stored hourly rows."""
        self.build_hourly(staged_df)
        self.daily.replace(build_daily_mart(self.hourly.read()))

    def build_locations(self, staged_df: DataFrame) -> None:
        """Rebuild the location table."""
        self.locations.replace(build_location_history(staged_df))

    def run_tests(self, staged_df: DataFrame) -> DataFrame:
        """Run the data tests on the staged rows and stored marts, then save and return the results."""
        self.test_results.replace(
            check_warehouse(staged_df, self.hourly.read(), self.daily.read())
        )
        return self.test_results.read()

    def rebuild_from_reports(self, records_df: DataFrame) -> Load:
        """Land reports, then build and test the marts. Each step overwrites its table, so reruns are safe."""
        load_result = land_reports(records_df, self.raw)
        self.build()
        return load_result

    def build(self) -> DataFrame:
        """Rebuild both marts from the raw table, run the data tests and return the results."""
        staged_df = self.staging()
        self.build_marts(staged_df)
        return self.run_tests(staged_df)

    def refresh_marts(self, load_ids: Collection[str]) -> list[dt.date]:
        """Overwrite the mart partitions affected by the given loads and return their market dates.

        Partitions are recomputed from the raw rows rather than appended to, so a refresh is idempotent
        and safe to retry after a partial failure.
        """
        raw_df = self._raw_rows()
        is_new = F.col("load_id").isin(list(load_ids))
        return self._recompute_days(
            _collect_date_pairs(stage_prices(raw_df.where(is_new))), raw_df, is_new
        )

    def roll_back(self, since: dt.datetime) -> DataFrame:
        """Roll back all loads made at or after ``since`` and return ``withdrawn_rows`` per location and date.

        The marts are updated first and the raw table is overwritten last, so retrying an incomplete rollback
        finds the same rows. Only affected partitions are recomputed, unless one could become empty, in which
        case the marts are fully rebuilt. Loads whose ID has no parseable timestamp are kept.
        """
        raw_df = self._raw_rows()
        should_remove = F.coalesce(
            parse_load_timestamp(F.col("load_id")) >= F.lit(since), F.lit(False)
        )
        removed_df = materialize(
            stage_prices(raw_df.where(should_remove)).select(
                *DAILY_KEY, "market_timestamp_utc"
            )
        )
        if affected_dates := _collect_date_pairs(removed_df):
            remaining_df = raw_df.where(~should_remove)
            if affected_dates <= _collect_date_pairs(
                stage_prices(
                    remaining_df.where(
                        _build_raw_date_filter(day for _, day in affected_dates if day)
                    )
                )
            ):
                self._recompute_days(affected_dates, remaining_df, should_remove)
            else:
                self.build_marts(stage_prices(remaining_df))
            self.raw.replace(
                remaining_df
                if isinstance(self.raw, FolderTable)
                else materialize(remaining_df)
            )
        return (
            filter_valid_location_hours(removed_df)
            .groupBy(*DAILY_KEY)
            .agg(F.count("*").alias("withdrawn_rows"))
        )

    def _recompute_days(
        self, affected_dates: set[Row], raw_df: DataFrame, is_changed: Column
    ) -> list[dt.date]:
        """Recompute the mart partitions for ``affected_dates``. ``is_changed`` matches the changed loads."""
        hour_start = F.col("market_timestamp_utc")
        if not affected_dates:
            return []
        utc_days = {utc_day for utc_day, _ in affected_dates if utc_day}
        market_days = sorted(
            {market_day for _, market_day in affected_dates if market_day}
        )

        # A UTC day overlaps two market dates: the same date and the previous one.
        candidates_df = raw_df.where(
            _build_raw_date_filter(utc_days | {day - ONE_DAY for day in utc_days})
        )
        staged_df = filter_after_parsing(
            stage_prices(candidates_df), utc_date(hour_start).isin(utc_days)
        )
        if (None, None) in affected_dates:
            staged_df = staged_df.unionByName(
                self._untimed_rows(raw_df, is_changed), allowMissingColumns=True
            )
        self.hourly.replace_days(build_hourly_mart(staged_df))
        self.daily.replace_days(build_daily_mart(self.hours_of(market_days)))
        return market_days

    def _untimed_rows(self, raw_df: DataFrame, is_new: Column) -> DataFrame:
        """Return all staged rows with a null timestamp, which share one partition of the hourly mart.

        They can occur anywhere in the raw table, so the first refresh does a full scan and later ones add only
        rows from their own loads. They are cached in a hidden subdirectory that is dropped when the mart is rebuilt.
        """
        cache_table = FolderTable(
            self.spark, f"{self.hourly.path}/_untimed", NULL_TIMESTAMP_ROWS_SCHEMA
        )
        unprocessed_df = (
            raw_df if cache_table.read().isEmpty() else raw_df.where(is_new)
        )
        null_timestamp_df = filter_after_parsing(
            stage_prices(unprocessed_df), F.col("market_timestamp_utc").isNull()
        )
        cache_table.replace(
            cache_table.read()
            .where(~is_new)
            .unionByName(null_timestamp_df, allowMissingColumns=True)
        )
        return cache_table.read()

    def hours_of(self, market_days: Collection[dt.date]) -> DataFrame:
        """Read the hourly rows for the given market dates from the two UTC partitions that each date spans."""
        hourly_df = self.hourly.read_days(
            {*market_days, *(day + ONE_DAY for day in market_days)}
        )
        return hourly_df.where(
            market_date(F.col("window_start")).isin(list(market_days))
        )

    def latest_date(self) -> dt.date | None:
        """Return the latest market date in the daily mart, based on its partition directory names."""
        return max(map(dt.date.fromisoformat, self.daily.days()), default=None)

    def daily_slice(self, day: dt.date | None = None) -> DataFrame:
        """Read the daily rows for one market date, defaulting to the latest."""
        return self.daily.read_days([day] if day else self.daily.days()[-1:])

    def hourly_series(
        self, day: dt.date | None = None, location_name: str | None = None
    ) -> DataFrame:
        """Return hourly prices for a market date (default: latest) and location (default: highest peak)."""
        day = day or self.latest_date()
        if location_name is None and (
            kpis := dashboard.compute_daily_kpis(self.daily_slice(day)).first()
        ):
            location_name = kpis.highest_peak_location
        if day is None or location_name is None:
            return self.hourly.read_days([])
        return dashboard.hourly_series(self.hours_of([day]), day, location_name)

    def answer_pages(self, requests_df: DataFrame) -> DataFrame:
        """Return one dashboard page per request, reading only the partitions for the requested dates."""
        return dashboard.answer_pages(
            requests_df, self.daily.read_days(self._requested_days(requests_df))
        )

    def answer_series(self, requests_df: DataFrame) -> DataFrame:
        """Return the hourly series for each request, reading only the partitions for the requested dates."""
        days = self._requested_days(requests_df)
        return dashboard.answer_series(
            requests_df, self.daily.read_days(days), self.hours_of(days)
        )

    def _requested_days(self, requests_df: DataFrame) -> list[dt.date]:
        stored_days = self.daily.days()
        latest_day = F.lit(max(stored_days, default=None)).cast("date")
        requested_days = collect_distinct_days(
            requests_df, F.coalesce("market_date", latest_day)
        )
        return [
            dt.date.fromisoformat(day) for day in stored_days if day in requested_days
        ]

    def layout(self) -> DataFrame:
        """Describe the partitioning, clustering and per-partition statistics of both marts."""
        hourly_layout_df = describe_partition_layout(self.hourly).select(
            F.lit("hourly").alias("model_name"), "*"
        )
        return hourly_layout_df.unionByName(
            describe_partition_layout(self.daily).withColumn(
                "model_name", F.lit("daily")
            )
        )


def _collect_date_pairs(staged_df: DataFrame) -> set[Row]:
    """Collect the distinct (UTC date, market date) pairs: at most two per calendar day, regardless of row count."""
    hour_start = F.col("market_timestamp_utc")
    return set(
        staged_df.select(utc_date(hour_start), market_date(hour_start))
        .distinct()
        .collect()
    )


def _build_raw_date_filter(days: Iterable[dt.date]) -> Column:
    """Match raw date strings with or without zero padding. Unlike a parsed-date filter, this can be pushed down."""
    date_strings = {
        f"{day.month:0{month_width}}/{day.day:0{day_width}}/{day.year:04}"
        for day in days
        for month_width in (1, 2)
        for day_width in (1, 2)
    }
    return F.col("market_date").isin(sorted(date_strings))
