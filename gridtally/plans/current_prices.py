"""A table with one current price per location id and hour, maintained by upserting reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.report_layout import validate_reports
from gridtally.operators.revisions import get_current_prices, merge_prices
from gridtally.operators.staging import parse_report_values
from gridtally.schemas import PRICE_TYPE
from gridtally.scratch import materialize
from gridtally.sources.tables import DayPartitionedTable, collect_distinct_days

SCHEMA = (
    "market_date date, hour_ending bigint, location_id string, location_name string, "
    f"lmp_total {PRICE_TYPE}, merge_action string"
)

# Deduplication order for archive records: keep the latest download, then the last record within it.
DOWNLOAD_ORDER = ("fetched_at", "file_id", "record_number")


@dataclass(frozen=True)
class CurrentPricesTable:
    """Current prices under ``path``. ``merge_action`` is each row's outcome in the last merge into its market date."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> DayPartitionedTable:
        """The underlying table, partitioned by market date and clustered by location id."""
        return DayPartitionedTable(
            self.spark,
            f"{self.path}/current_prices",
            SCHEMA,
            "market_date",
            cluster_field="location_id",
        )

    def start_from(self, staged: DataFrame) -> None:
        """Initialize the table with the most recently ingested row for each key."""
        self.table.replace(
            get_current_prices(staged).withColumn("merge_action", F.lit("kept"))
        )

    def merge_reports(self, records: DataFrame) -> DataFrame:
        """Upsert the valid reports from the archive ``records`` and return the rejected ones.

        Only the affected date partitions are read and overwritten.
        """
        reports = validate_reports(records)
        incoming = materialize(
            get_current_prices(
                parse_report_values(reports.accepted, *DOWNLOAD_ORDER), DOWNLOAD_ORDER
            )
        )
        existing = self.table.read_days(
            collect_distinct_days(incoming, F.col("market_date"))
        )
        self.table.replace_days(materialize(merge_prices(existing, incoming)))
        return reports.rejected
