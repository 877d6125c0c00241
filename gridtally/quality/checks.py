"""Data quality checks. Each check can list its failing rows, and a suite counts failures across many checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. A row fails when ``fails`` is true and passes when it is false or null."""

    test_name: str
    column_name: str
    fails: Column

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail this check."""
        return df.where(self.fails)


@dataclass(frozen=True)
class UniqueKeyCheck:
    """A key uniqueness check that treats nulls as equal. Results are reported under ``column_name``."""

    keys: tuple[str, ...]
    column_name: str
    test_name: str = "unique_grain"

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the duplicate keys with their ``record_count``."""
        return (
            df.groupBy(*self.keys)
            .agg(F.count("*").alias("record_count"))
            .where(F.col("record_count") > 1)
        )


Check = RowCheck | UniqueKeyCheck


def not_null(column: str) -> RowCheck:
    """Build a check that ``column`` is not null."""
    return RowCheck("not_null", column, F.col(column).isNull())


def accepted_values(column: str, *values: str) -> RowCheck:
    """Build a check that ``column`` is one of ``values``."""
    return RowCheck("accepted_values", column, ~F.col(column).isin(*values))


def in_range(column: str, low: int, high: int | None = None) -> RowCheck:
    """Build a check that ``column`` is at least ``low`` and, if given, at most ``high``."""
    return RowCheck(
        "range",
        column,
        F.col(column) < low if high is None else ~F.col(column).between(low, high),
    )


def _build_label_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.test_name).alias("test_name"),
        F.lit(check.column_name).alias("column_name"),
    ]


def list_failures(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, labeled with ``test_name`` and ``column_name``, in a single scan."""
    failure_labels = [
        F.when(check.fails, F.array(F.struct(*_build_label_columns(check)))).otherwise(
            F.array()
        )
        for check in checks
    ]
    return df.select("*", F.inline(F.concat(*failure_labels)))


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count. All row-level checks share a single scan."""
    result_dfs = [
        check.offenders(df).agg(
            *_build_label_columns(check), F.count("*").alias("failures")
        )
        for check in checks
        if isinstance(check, UniqueKeyCheck)
    ]
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        counts = [
            F.struct(
                *_build_label_columns(check), F.count_if(check.fails).alias("failures")
            )
            for check in row_checks
        ]
        result_dfs.append(
            df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
        )
    return reduce(DataFrame.unionByName, result_dfs)


def run_suite(models: Mapping[str, tuple[DataFrame, Sequence[Check]]]) -> DataFrame:
    """Return the result of every check for each model. Failures are counted, never raised."""
    result_dfs = [
        count_failures(df, checks).select(F.lit(name).alias("model_name"), "*")
        for name, (df, checks) in models.items()
    ]
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "passed", F.col("failures") == 0
    )
