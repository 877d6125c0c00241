"""Publish the staging view and both marts to the catalog, for use by other sessions and SQL tools."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.market_time import DAY, HOUR, market_date
from gridtally.functions.parsing import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    ZERO_PATTERN,
)
from gridtally.operators.marts import build_daily_mart, build_hourly_mart
from gridtally.schemas import (
    COMPONENTS,
    LOCATION_COLUMNS,
    MARKET_TYPE,
    MARKET_ZONE,
    PRICE_TYPE,
)
from gridtally.session import job_settings
from gridtally.sizing import small_tasks
from gridtally.sources.tables import SMALL_WRITE_SETTINGS, build_day_partitioned_writer


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def build_staging_sql(raw_table: str) -> str:
    """Return ``operators.staging.stage_prices`` as Spark SQL, since persistent views are stored as SQL text."""

    def integer_expr(column: str) -> str:
        return f"if({column} RLIKE r'{INTEGER_PATTERN}', try_cast({column} AS bigint), NULL) AS {column}"

    def decimal_expr(column: str, alias: str) -> str:
        value = f"if({column} RLIKE r'{NUMBER_PATTERN}', try_cast({column} AS {PRICE_TYPE}), NULL)"
        return f"coalesce({value}, if({column} RLIKE r'{ZERO_PATTERN}', cast(0 AS {PRICE_TYPE}), NULL)) AS {alias}"

    price_exprs = [
        decimal_expr("locational_marginal_price", "lmp_total"),
        *(decimal_expr(name, name) for name in COMPONENTS),
    ]
    local_seconds = f"unix_date(market_date) * {DAY}L + if(hour_ending BETWEEN 1 AND 24, hour_ending - 1, NULL) * {HOUR}"
    return f"""
        SELECT market_date, hour_ending,
            to_utc_timestamp(timestamp_seconds({local_seconds}), '{MARKET_ZONE}') AS market_timestamp_utc,
            '{MARKET_TYPE}' AS market_type, {", ".join([*LOCATION_COLUMNS, *price_exprs])},
            source_file, {integer_expr("source_row_number")}, load_id, row_id
        FROM (
            SELECT * EXCEPT (market_date, hour_ending), {integer_expr("hour_ending")},
                if(market_date RLIKE r'{DATE_PATTERN}', try_to_date(market_date, 'M/d/yyyy'), NULL) AS market_date
            FROM {_quote_identifier(raw_table)}
        )"""


@dataclass(frozen=True)
class CatalogModels:
    """The ``staged_prices`` view and the ``hourly_prices`` and ``daily_prices`` tables in one catalog schema."""

    spark: SparkSession
    dataset: str

    def read(self, model: str) -> DataFrame:
        """Read one of the three models by its unqualified name."""
        return self.spark.table(self._name(model))

    def publish(self, raw_table: str) -> None:
        """Create or replace the models built on the catalog table ``raw_table``.

        The view always reflects the raw table. The marts are snapshots and only change when republished.
        """
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.dataset)}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name('staged_prices')} AS {build_staging_sql(raw_table)}"
        )
        self._store(
            "hourly_prices",
            build_hourly_mart(self.read("staged_prices")),
            "window_start",
        )
        self._store(
            "daily_prices", build_daily_mart(self.read("hourly_prices")), "market_date"
        )

    def freshness(self) -> DataFrame:
        """Return each model's row count per staged market date, flagging dates where the marts are stale."""
        layer_dfs = [
            self.read("staged_prices").select(
                market_date(F.col("market_timestamp_utc")).alias("market_date"),
                F.lit(1).alias("staging_rows"),
            ),
            self.read("hourly_prices").select(
                market_date(F.col("window_start")).alias("market_date"),
                F.lit(1).alias("hourly_rows"),
                F.col("row_count").alias("hourly_source_rows"),
            ),
            self.read("daily_prices").select(
                "market_date", F.lit(1).alias("daily_rows")
            ),
        ]
        count_columns = (
            "staging_rows",
            "hourly_rows",
            "daily_rows",
            "hourly_source_rows",
        )
        return (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_dfs
            )
            .groupBy("market_date")
            .agg(
                *(
                    F.coalesce(F.sum(column), F.lit(0)).alias(column)
                    for column in count_columns
                )
            )
            .where(F.col("staging_rows") > 0)
            .withColumn("is_stale", F.col("staging_rows") > F.col("hourly_source_rows"))
        )

    def _name(self, model: str) -> str:
        return _quote_identifier(f"{self.dataset}.{model}")

    def _store(self, model: str, df: DataFrame, partition_field: str) -> None:
        with job_settings(self.spark, SMALL_WRITE_SETTINGS), small_tasks(df):
            build_day_partitioned_writer(df, partition_field).saveAsTable(
                self._name(model), mode="overwrite"
            )
