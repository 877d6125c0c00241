"""Test loading reports into folder, catalog and database tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridtally.plans.landing import (
    InvalidReportError,
    land_reports,
    generate_load_id,
    get_raw_database_table,
)
from gridtally.plans.load_requests import DatasetStore
from gridtally.schemas import RAW_SCHEMA
from gridtally.sources.database import Database, DatabaseTable, session_database
from gridtally.sources.datasets import TABLE_SCHEMAS
from gridtally.sources.tables import CatalogTable, FolderTable, create_local_df
from tests.builders import column, make_record, make_records_df, make_report, rows, utc


@pytest.fixture
def database(spark):
    with session_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture(params=["folder", "catalog", "database"])
def table(request, spark, tmp_path):
    if request.param == "database":
        return get_raw_database_table(
            request.getfixturevalue("database"), "market.raw_prices"
        )
    if request.param == "catalog":
        return CatalogTable(spark, f"market.{tmp_path.name}")
    return FolderTable(spark, str(tmp_path), RAW_SCHEMA)


def make_location_records_df(spark, *names):
    return make_records_df(
        spark, {"area/a.csv": make_report(*[make_record(name, "") for name in names])}
    )


def test_append_keeps_duplicates_and_replace_overwrites(spark, table):
    names = ["A", "A ", "a", "水😀" * 200]
    loads = [
        land_reports(make_location_records_df(spark, *names), table, "append")
        for _ in range(2)
    ]
    assert [load.landed_rows for load in loads] == [4, 4]
    stored_rows = rows(
        table.read(),
        "load_id",
        "source_row_number",
        "location_name",
        "energy_component",
        "source_file",
    )
    assert stored_rows == sorted(
        (load.load_id, str(row_number), name, "", "a.csv")
        for load in loads
        for row_number, name in enumerate(names, start=7)
    )
    assert len(set(column(table.read(), "row_id"))) == 8

    assert land_reports(make_location_records_df(spark, "B"), table).landed_rows == 1
    assert column(table.read(), "location_name") == ["B"]
    assert land_reports(make_location_records_df(spark), table).landed_rows == 0
    assert table.read().isEmpty()


@pytest.mark.parametrize("table", ["folder", "database"], indirect=True)
def test_mid_write_failure_leaves_table_unchanged(spark, table):
    land_reports(make_location_records_df(spark, "A"), table)
    failing_expr = F.when(
        F.col("id") == 999, F.raise_error("made-up failure")
    ).otherwise("new")
    failing_df = spark.range(1000, numPartitions=16).select(
        [failing_expr.alias(name) for name in table.read().columns]
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
        assert column(table.read(), "location_name") == ["A"]


def test_strict_load_reports_error_and_leaves_table_unchanged(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), RAW_SCHEMA)
    land_reports(make_location_records_df(spark, "A"), table)
    records_df = make_records_df(
        spark,
        {
            "good.csv": make_report(make_record("B", 1)),
            "bad.csv": make_report("", "D,1"),
        },
    )
    with pytest.raises(InvalidReportError, match="bad.csv: wrong_width at record 8"):
        land_reports(records_df, table, strict=True)
    with pytest.raises(ValueError, match="disposition"):
        land_reports(records_df, table, "merge")
    assert column(table.read(), "location_name") == ["A"]


def test_duplicate_rows_from_task_retry_are_not_published(spark, database, monkeypatch):
    original_write, attempts = Database.write, []

    def write_duplicates_on_first_attempt(self, df, *args):
        attempts.append(args)
        original_write(self, df.union(df) if len(attempts) == 1 else df, *args)

    monkeypatch.setattr(Database, "write", write_duplicates_on_first_attempt)
    table = DatabaseTable(database, "numbers", "id")
    assert table.replace(spark.range(3)) == 3
    assert len(attempts) == 2
    assert column(table.read(), "id") == [0, 1, 2]
    assert not database.has_table(attempts[0][0])


def test_database_read_is_partitioned_across_connections(spark, database):
    table = get_raw_database_table(
        Database(spark, database.url, connections=3), "raw_prices"
    )
    land_reports(make_location_records_df(spark, *"ABCDEFGHI"), table)
    assert table.read().rdd.getNumPartitions() == 3
    assert column(table.read(), "location_name") == list("ABCDEFGHI")


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseTable(database, "prices; DROP TABLE other", "id")


def test_load_ids_sort_chronologically():
    first_id = generate_load_id()
    second_id = generate_load_id()
    assert first_id <= second_id
    assert [len(part) for part in first_id.split(".")] == [10, 7]


def test_rebuild_matches_applying_load_requests_sequentially(spark, tmp_path):
    locations_by_path = {"a": ["A1", "A2"], "b": ["B"], "no_data": []}
    reports_by_path = {
        path: make_report(*[make_record(name, 1) for name in names])
        for path, names in locations_by_path.items()
    } | {"bad": "x"}
    rng = random.Random(3)
    requests = [
        (
            request_id,
            utc("00:00") + dt.timedelta(hours=rng.randrange(4)),
            rng.choice(["", "raw", "RAW", "a/b=c", *"0123456789"]),
            rng.choice(["append"] * 5 + ["replace", None, "Append"]),
            rng.choice(
                [None, []]
                + [
                    rng.choices([*locations_by_path] * 6 + ["bad", "gone", None], k=k)
                    for k in (1, 1, 2, 4)
                ]
            ),
        )
        for request_id in range(150)
    ]

    expected_datasets, failed_ids = {}, []
    for request_id, _, dataset, disposition, paths in sorted(
        requests, key=lambda request: (request[1], request[0])
    ):
        if (
            disposition == "Append"
            or not paths
            or not set(paths) <= set(locations_by_path)
        ):
            failed_ids.append(request_id)
            continue
        new_rows = [
            (dataset, request_id, position, name)
            for position, path in enumerate(paths, 1)
            for name in locations_by_path[path]
        ]
        expected_datasets[dataset] = (
            expected_datasets.get(dataset, []) if disposition == "append" else []
        ) + new_rows

    store = DatasetStore(spark, str(tmp_path))
    store.rebuild(
        create_local_df(spark, requests, TABLE_SCHEMAS["load_requests"]),
        make_records_df(spark, reports_by_path),
    )
    columns = ("dataset_name", "request_id", "input_position", "location_name")
    assert rows(store.read(), *columns) == sorted(
        row for dataset_rows in expected_datasets.values() for row in dataset_rows
    )
    assert rows(store.read("raw"), *columns) == sorted(expected_datasets["raw"])
    assert column(store.failures.read(), "request_id") == sorted(failed_ids)
    assert set(column(store.failures.read(), "reason")) == {
        "unknown_disposition",
        "no_input",
        "unknown_path",
        "too_short",
    }
