"""Audit downloaded, landed and stored data for invalid, missing and duplicate records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import money
from gridtally.functions.market_time import (
    HOUR,
    add_seconds,
    market_time_to_utc,
    epoch_hour,
    hours_in_day,
    market_date,
)
from gridtally.operators.marts import DAILY_KEY, HOURLY_KEY
from gridtally.operators.staging import (
    LANDING_ORDER,
    filter_valid_location_hours,
    filter_non_null,
)
from gridtally.schemas import COMPONENTS
from gridtally.scratch import materialize
from gridtally.sources.reports import report_date
from gridtally.sources.tables import DayPartitionedTable, create_empty_df

# The vendor rounds the price and each component to cents.
ROUNDING_TOLERANCE = Decimal("0.01")

LAYOUT_SCHEMA = (
    "partition_date date, partition_field string, cluster_field string, row_count bigint, "
    "first_location string, last_location string"
)


def find_component_mismatches(
    staged_df: DataFrame, tolerance: Decimal = ROUNDING_TOLERANCE
) -> DataFrame:
    """Find prices that lack a component or differ from the sum of their components by more than ``tolerance``.

    A ``residual`` that overflows the price type is null and is reported as ``wrong_sum``.
    """
    components = [F.col(component) for component in COMPONENTS]
    residual = money.subtract_all(F.col("lmp_total"), *components)
    has_null_component = F.greatest(*(component.isNull() for component in components))
    exceeds_tolerance = F.coalesce(F.abs("residual") > tolerance, F.lit(True))
    failure_reason = F.when(has_null_component, "missing_component").when(
        exceeds_tolerance, "wrong_sum"
    )
    checked_df = staged_df.withColumn("residual", residual).select(
        "row_id",
        "location_name",
        "source_file",
        "lmp_total",
        "residual",
        failure_reason.alias("fault"),
    )
    return filter_non_null(checked_df, "lmp_total", "fault")


def summarize_load_lineage(staged_df: DataFrame) -> DataFrame:
    """Count total and invalid rows per load and source file, and flag late arrivals."""
    file_stats_df = staged_df.groupBy("load_id", "source_file").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count("market_timestamp_utc")).alias("bad_time_rows"),
        (F.count("*") - F.count("lmp_total")).alias("bad_price_rows"),
        F.min("source_row_number").alias("first_row"),
        F.max("source_row_number").alias("last_row"),
        F.min("market_timestamp_utc").alias("first_hour"),
    )
    load_epoch_seconds = F.regexp_extract("load_id", r"\A(\d{10})\.\d+\z", 1).try_cast(
        "bigint"
    )
    lineage_df = file_stats_df.withColumn(
        "loaded_at", F.timestamp_seconds(load_epoch_seconds)
    )
    return lineage_df.withColumn("is_late", F.col("loaded_at") > F.col("first_hour"))


def measure_duplicate_impact(staged_df: DataFrame) -> DataFrame:
    """Compare mean and peak prices over all rows vs. only the latest records, for location-days with duplicates.

    Both variants are computed in the same chain of aggregations, so the raw table is scanned once.
    """
    price = F.col("lmp_total")
    records_df = (
        filter_valid_location_hours(staged_df)
        .groupBy(
            F.col("market_timestamp_utc").alias("window_start"),
            "location_id",
            "location_name",
            "hour_ending",
        )
        .agg(
            F.count("*").alias("copies"),
            F.count(price).alias("priced_copies"),
            F.try_sum(price).alias("price_sum"),
            F.max(price).alias("highest"),
            F.max(F.struct(*LANDING_ORDER, price))["lmp_total"].alias("latest"),
        )
    )
    hourly_df = records_df.groupBy(*HOURLY_KEY).agg(
        F.sum("copies").alias("rows_all"),
        money.divide(F.try_sum("price_sum"), F.sum("priced_copies")).alias("avg_all"),
        F.max("highest").alias("peak_all"),
        F.count("*").alias("rows_latest"),
        money.mean(F.col("latest")).alias("avg_latest"),
        F.max("latest").alias("peak_latest"),
    )

    def weighted_daily_mean(variant: str) -> Column:
        row_count = F.col(f"rows_{variant}")
        weighted_sum = F.try_sum(money.multiply(F.col(f"avg_{variant}"), row_count))
        return money.divide(weighted_sum, F.sum(row_count)).alias(f"avg_{variant}")

    daily_df = hourly_df.groupBy(
        market_date(F.col("window_start")).alias("market_date"), "location_name"
    ).agg(
        F.sum(F.col("rows_all") - F.col("rows_latest")).alias("surplus_rows"),
        weighted_daily_mean("all"),
        weighted_daily_mean("latest"),
        F.max("peak_all").alias("peak_all"),
        F.max("peak_latest").alias("peak_latest"),
    )
    return daily_df.where(F.col("surplus_rows") > 0)


def find_incomplete_days(staged_df: DataFrame) -> DataFrame:
    """Find location-days with fewer priced hours than expected, along with the first missing hour.

    Each day's hours are encoded as a bitmask, so a single aggregation both deduplicates them and
    detects gaps.
    """
    day, one = F.col("market_date"), F.lit(1)
    hour_index = (
        epoch_hour(F.col("market_timestamp_utc"))
        - epoch_hour(market_time_to_utc(day, 0))
    ).cast("int")
    hour_masks_df = (
        filter_valid_location_hours(staged_df)
        .withColumn("hour_bit", F.call_function("shiftleft", one, hour_index))
        .groupBy(*DAILY_KEY)
        .agg(
            F.bit_or("hour_bit").alias("seen"),
            F.bit_or(
                F.col("hour_bit") * F.col("lmp_total").isNotNull().cast("int")
            ).alias("priced"),
        )
    )
    priced_mask = F.col("priced")
    leading_priced_hours = F.bit_count(priced_mask.bitwiseXOR(priced_mask + 1)) - 1
    return hour_masks_df.select(
        *DAILY_KEY,
        hours_in_day(day).alias("expected_hours"),
        F.bit_count("seen").cast("bigint").alias("hours_included"),
        F.bit_count(priced_mask).cast("bigint").alias("priced_hours"),
        add_seconds(market_time_to_utc(day, 0), leading_priced_hours * HOUR).alias(
            "first_unpriced_hour"
        ),
    ).where(F.col("priced_hours") < F.col("expected_hours"))


def find_archive_gaps(file_status_df: DataFrame) -> DataFrame:
    """Find each area's ranges of report dates with no valid download, within the archive's overall date range.

    The area is the top-level directory of the file path. Gaps are derived from consecutive valid dates,
    which avoids cross joining the areas with a date spine.
    """
    path = F.col("file_path")
    day = F.col("report_date")
    area_days_df = materialize(
        file_status_df.where(path.contains("/") & report_date(path).isNotNull())
        .groupBy(
            F.substring_index(path, "/", 1).alias("area"),
            report_date(path).alias("report_date"),
        )
        .agg(
            F.bool_or(F.col("status") == "ok").alias("is_valid"),
            F.count("*").alias("files"),
        )
    )
    first_day = area_days_df.agg(F.min(day)).scalar()
    last_day = area_days_df.agg(F.max(day)).scalar()

    # Add a valid sentinel date just after the archive's range to close each area's trailing gap.
    sentinels_df = area_days_df.select("area").distinct()
    sentinels_df = sentinels_df.withColumns(
        {"report_date": last_day + 1, "is_valid": F.lit(True), "files": F.lit(0)}
    )
    valid_day = F.when(F.col("is_valid"), day)
    preceding_window = (
        Window.partitionBy("area")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        area_days_df.unionByName(sentinels_df)
        .withColumn("after_valid", F.max(valid_day).over(preceding_window) + 1)
        .groupBy("area", "after_valid")
        .agg(
            (F.max(valid_day) - 1).alias("gap_end"),
            F.sum(F.when(F.col("is_valid"), 0).otherwise(F.col("files"))).alias(
                "invalid_files"
            ),
        )
        .withColumn("gap_start", F.coalesce("after_valid", first_day))
        .withColumn(
            "missing_days", F.date_diff("gap_end", "gap_start").cast("bigint") + 1
        )
        .where(F.col("missing_days") > 0)
        .select("area", "gap_start", "gap_end", "missing_days", "invalid_files")
    )


def describe_partition_layout(table: DayPartitionedTable) -> DataFrame:
    """Return one row per date partition, with its statistics and the layout recorded in the schema metadata."""
    if not table.days():
        return create_empty_df(table.spark, LAYOUT_SCHEMA)
    table_df = table.spark.read.parquet(table.path)
    layout = next(
        field.metadata for field in table_df.schema if "cluster_field" in field.metadata
    )
    return table_df.groupBy(
        F.col(table.day_column).cast("date").alias("partition_date")
    ).agg(
        F.lit(layout["partition_field"]).alias("partition_field"),
        F.lit(layout["cluster_field"]).alias("cluster_field"),
        F.count("*").alias("row_count"),
        F.min(layout["cluster_field"]).alias("first_location"),
        F.max(layout["cluster_field"]).alias("last_location"),
    )
