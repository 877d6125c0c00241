"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.sources.datasets import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and make all fields nullable so both engines' schemas are comparable."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sort_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [repr(row[index]) for index in non_float_indices]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match in any row order: floats within 1e-9, other values exactly."""
    actual_table = _normalize_table(actual_df.toArrow())
    expected_table = _normalize_table(expected)
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sort_rows(actual_table), _sort_rows(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
