"""Predicate pushdown barriers that prevent Spark from parsing the same text repeatedly.

Catalyst pushes a filter below a projection by inlining the projection's expressions. This helps with
stored columns, whose filters reach the scan. For a parsed column it only repeats the parsing,
once per reference. A generator acts as a barrier because filters on its output cannot be pushed below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so downstream filters reuse its result instead of recomputing it. Use once per ``select``."""
    return F.explode(F.array(expr))


def filter_after_parsing(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, without pushing the predicate below the parsing step."""
    return df.select(
        "*", F.explode(F.when(condition, F.array(F.lit(0)))).alias("_kept")
    ).drop("_kept")
