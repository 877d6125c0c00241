"""Tests for report file reading, record numbering and validation."""

import csv
import datetime as dt
import gzip
import io

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.operators.report_layout import (
    find_bad_width_records,
    parse_data_records,
    check_report_layouts,
    validate_reports,
)
from gridtally.plans.landing import build_raw_rows
from gridtally.schemas import REPORT_VALUE_COLUMNS
from gridtally.sources.reports import (
    ReportFolder,
    base_name,
    read_reports,
    split_records,
)
from gridtally.sources.tables import create_local_df
from tests.builders import (
    REPORT_HEADER_LINES,
    HEADER,
    SAMPLE_REPORT,
    column,
    make_record,
    make_records_df,
    make_report,
    rows,
    settings,
    write_files,
)

# Synthetic malformed and edge-case reports, each with its expected status and faulty record number.
VALIDATION_CASES = {
    "empty": ("", "too_short", 1),
    "one_blank_line": ("\n", "too_short", 2),
    "cut": ("\n".join(REPORT_HEADER_LINES[:5]) + "\n", "too_short", 6),
    "shifted": ("\n" + make_report(make_record("A", 1)), "missing_header", 5),
    "lower_case_tag": (
        make_report().replace(HEADER, "h" + HEADER[1:]),
        "missing_header",
        5,
    ),
    "renamed": (
        make_report("D,1").replace("Location ID", "Location Id"),
        "wrong_columns",
        5,
    ),
    "extra_column": (make_report().replace(HEADER, HEADER + ","), "wrong_columns", 5),
    "short_record": (
        make_report(make_record("A", 1), "", "D,1,2", "D"),
        "wrong_width",
        9,
    ),
    "long_record": (make_report(make_record("A", 1) + ","), "wrong_width", 7),
    "framing_only": ("\n".join(REPORT_HEADER_LINES), "ok", None),
    "quoted_header": (
        make_report().replace(HEADER, '"' + HEADER.replace(",", '","') + '"'),
        "ok",
        None,
    ),
    "other_tags": (make_report("d,1", "T,2", " D,3", "DD,4"), "ok", None),
    "windows_line_ends": (SAMPLE_REPORT.replace("\n", "\r\n"), "ok", None),
}
REPORT_CONTENTS = {name: content for name, (content, _, _) in VALIDATION_CASES.items()}


@pytest.mark.parametrize("source", ["table", "folder"])
@pytest.mark.parametrize("limit", [0, 10_000], ids=["split", "whole"])
def test_layout_check_reports_first_fault_per_file(spark, tmp_path, source, limit):
    if source == "table":
        records_df = split_records(
            create_local_df(
                spark, REPORT_CONTENTS.items(), "file_path string, content string"
            ),
            limit,
        )
    else:
        records_df = read_reports(
            spark,
            [write_files(tmp_path, REPORT_CONTENTS)],
            naming=base_name,
            whole_file_bytes=limit,
        )
    expected = sorted(
        (name, status, fault_record)
        for name, (_, status, fault_record) in VALIDATION_CASES.items()
    )
    assert (
        rows(check_report_layouts(records_df), "file_path", "status", "fault_record")
        == expected
    )


def test_null_content_is_treated_as_empty_file(spark):
    assert rows(check_report_layouts(make_records_df(spark, {"a": None}))) == [
        ("a", "too_short", 1, 0, 0, 0)
    ]


def test_record_numbering_counts_blank_and_skipped_records(spark):
    parsed_df = parse_data_records(make_records_df(spark, {"a": SAMPLE_REPORT}))
    assert column(parsed_df, "record_number") == [7, 8, 9, 10, 12, 13, 14, 15]


def test_records_with_wrong_field_count_are_listed_with_source_line(spark):
    lines = [
        "D",
        'D,"a,b",',
        make_record('"x,y"', 1),
        make_record("A", 1) + ",",
        'D,1,"cut, inside',
    ]
    malformed_df = find_bad_width_records(
        make_records_df(spark, {"a": make_report(*lines).replace("\n", "\r\n")})
    )
    expected = [
        (7, 0, lines[0]),
        (8, 2, lines[1]),
        (10, 10, lines[3]),
        (11, 2, lines[4]),
    ]
    assert rows(malformed_df, "record_number", "value_count", "record_text") == expected


def test_invalid_report_is_rejected_entirely(spark):
    reports = validate_reports(
        make_records_df(
            spark,
            {
                "good": make_report(make_record("A", 1)),
                "bad": make_report(make_record("B", 1), "D,1"),
            },
        )
    )
    assert rows(reports.accepted, "file_path", "location_name") == [("good", "A")]
    assert rows(reports.rejected) == [("bad", "wrong_width", 8)]


field_strategy = st.text(" ,\"\\#'\ta1é水😀", max_size=5)


@given(
    st.lists(st.lists(field_strategy, min_size=9, max_size=9), min_size=50, max_size=80)
)
@example([["", '"', '""', "\\", 'a\\"', ' "a" ', ",", "NULL", "x" * 5000]])
def test_values_are_unquoted_but_otherwise_unchanged(spark, values):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(["D", *row] for row in values)
    reports = validate_reports(
        make_records_df(spark, {"a": make_report() + buffer.getvalue()})
    )
    assert [
        list(row[1:])
        for row in rows(reports.accepted, "record_number", *REPORT_VALUE_COLUMNS)
    ] == values * 2


def test_record_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [
        "" if index % 7 == 0 else make_record(f"N{index}", index)
        for index in range(3000)
    ]
    folder = write_files(tmp_path, {"large": "\r\n".join(lines), "small": "x\n"})
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        records_df = read_reports(
            spark, [folder], naming=base_name, whole_file_bytes=1000
        ).dropna()
        assert records_df.rdd.getNumPartitions() > 8
        assert rows(records_df) == [
            *[("large", *line) for line in enumerate(lines, start=1)],
            ("small", 1, "x"),
        ]


def test_split_and_whole_file_reads_decode_identically(spark, tmp_path):
    cases = {
        "bare return": ("a\r\nb\rc\r", ["a", "b\rc\r"]),
        "crlf": ("a\r\r\nb\r\n", ["a\r", "b"]),
        "mark": ("\ufeffé\r\n\ufeffb\r\n", ["é", "\ufeffb"]),
        "mark and return": ("\ufeffa\r", ["a\r"]),
        "mark only": ("\ufeff", []),
        "plain.gz": ("a\n", ["a"]),
    }
    folder = write_files(
        tmp_path, {name: content for name, (content, _) in cases.items()}
    )
    (tmp_path / "packed.gz").write_bytes(gzip.compress(SAMPLE_REPORT.encode()))
    split_df, whole_file_df = (
        read_reports(spark, [folder], naming=base_name, whole_file_bytes=limit)
        for limit in (0, 10_000)
    )
    columns = "file_path", "record_number", F.col("record_text").cast("binary")
    assert rows(split_df.dropna(), *columns) == rows(whole_file_df.dropna(), *columns)
    expected = [
        (name, *line)
        for name, (_, expected_lines) in cases.items()
        for line in enumerate(expected_lines, start=1)
    ]
    assert rows(split_df.dropna().where("file_path != 'packed.gz'")) == expected
    assert validate_reports(split_df).accepted.isEmpty()


def test_raw_rows_preserve_input_path_order(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            name: make_report(make_record(name * size, 1))
            for name, size in zip("abc", (9, 1, 5))
        },
    )
    records_df = read_reports(spark, [f"{folder}/{name}" for name in "bcab"])
    raw_rows = rows(
        build_raw_rows(validate_reports(records_df).accepted, "1.0"),
        "row_id",
        "source_file",
    )
    assert "".join(name for _, name in raw_rows) == "bcab"


def test_path_listed_twice_is_read_twice(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "a.csv": make_report(make_record("A", 1)),
            "b.csv": make_report(make_record("B", 1)),
        },
    )
    records_df = read_reports(
        spark, [f"{folder}/a.csv", f"{folder}/b.csv", f"{folder}/a.csv"]
    )
    assert rows(
        validate_reports(records_df).accepted, "location_name", "record_number"
    ) == [("A", 7), ("A", 7), ("B", 7)]


def test_report_dates_select_files_by_name(spark, tmp_path):
    matching_paths = [
        "east/WW_DALMP_ISO_20260317.csv",
        "west/old/WW_DALMP_ISO_20260317.csv",
    ]
    excluded_paths = [
        "east/WW_DALMP_ISO_20260316.csv",
        "east/WW_DALMP_ISO_20260317_copy.csv",
    ]
    folder = ReportFolder(
        spark,
        write_files(
            tmp_path, dict.fromkeys(matching_paths + excluded_paths, SAMPLE_REPORT)
        ),
    )
    assert (
        column(
            check_report_layouts(
                folder.read([dt.date(2026, 3, 17), dt.date(2026, 3, 18)])
            ),
            "file_path",
        )
        == matching_paths
    )
    assert validate_reports(folder.read([dt.date(2020, 1, 1)])).accepted.isEmpty()
