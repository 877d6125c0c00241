"""Test WARC round trips and capture assembly from hand-built records. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.warc import (
    assemble_captures,
    get_metadata_field,
    read_records,
    split_records,
    write_archives,
)
from gridtally.sources.tables import create_local_df
from tests.builders import rows, utc
from tests.comparison import assert_same_table
from tests.llm.corpus import run_corpus_sql, get_query_plan

PAGE_SCHEMA = "page_id long, url string, html string"
DOUBLE_CRLF = b"\r\n\r\n"


def make_warc_record(record_type, record_id, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + DOUBLE_CRLF + block + DOUBLE_CRLF


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [b"\r", b"\n", DOUBLE_CRLF, b"\xff", make_warc_record("x", "y")]
            ),
            max_size=6,
        ).map(b"".join)
    )
)
def test_split_records_handles_arbitrary_block_content(blocks):
    records = [make_warc_record("resource", "r", block=block) for block in blocks]
    parsed = list(
        split_records(
            chunk + DOUBLE_CRLF for chunk in b"".join(records).split(DOUBLE_CRLF)
        )
    )
    assert [block for _, _, block in parsed] == blocks
    assert [offset for offset, _, _ in parsed] == [
        sum(map(len, records[:count])) for count in range(len(records))
    ]


def test_round_trips_pages_and_stores_large_duplicates_as_revisits(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    nested = make_warc_record("response", "<inner>", block=b"a").decode()
    payloads = [
        large,
        large,
        small,
        small,
        None,
        "",
        nested,
        "\r\n",
        "long " * 400_000,
        large,
    ]
    pages = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(payloads)
    ]
    pages += [
        pages[0],
        (None, None, large),
        (20, "http://b.test/\r\nWARC-Type: x", "b"),
    ]
    path = tmp_path / "archives"
    pages_df = (
        create_local_df(spark, pages, PAGE_SCHEMA)
        .coalesce(2)
        .withColumns({"payload": F.lit(1), "original": F.lit(1)})
    )
    write_archives(pages_df, str(path), utc("04:00"), captures_per_file=4)

    captures_df = assemble_captures(read_records(spark, str(path)))
    page_id_col, original_id_col = (
        get_metadata_field(F.col(name), "page-id").cast("long")
        for name in ("metadata", "original.metadata")
    )
    actual = rows(
        captures_df,
        page_id_col,
        "response.type",
        "response.payload",
        original_id_col,
        "original.response.payload_sha1",
    )
    revisit = ("revisit", b"", 9, hashlib.sha1(large.encode()).hexdigest())
    responses = [
        (page_id, "response", (html or "").encode(), None, None)
        for page_id, _, html in (*pages[2:10], pages[-1])
    ]
    assert actual == [(page_id, *revisit) for page_id in (None, 0, 0, 1)] + responses
    assert set(
        rows(captures_df, F.size("requests"), F.size("metadata"), "response.date")
    ) == {(1, 1, utc("04:00"))}
    assert rows(captures_df.where(page_id_col == 2), "requests.http_head") == [
        (["GET /2 HTTP/1.1\r\nHost: a.test"],)
    ]

    member_count = 0
    for data in (file.read_bytes() for file in path.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            header, _, rest = decompressor.decompress(data).partition(DOUBLE_CRLF)
            assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
                b"Content-Length: %d" % (len(rest) - 4)
            )
            data = decompressor.unused_data
            member_count = member_count + decompressor.eof
    assert member_count == 3 * len(pages)


def test_resolves_record_links_in_both_directions_and_across_files(spark, tmp_path):
    first_archive = [
        make_warc_record("warcinfo", "<info>"),
        make_warc_record("request", "<q1>"),
        make_warc_record("metadata", "<m2>", "WARC-Concurrent-To:\r\n <q2>"),
        b"junk between records" + DOUBLE_CRLF,
        make_warc_record("response", "<r2>"),
        make_warc_record("revisit", "<r3>", "WARC-Refers-To: <elsewhere>"),
    ]
    second_archive = [
        make_warc_record(
            "response", "<r1>", "WARC-Concurrent-To: <q1>", "WARC-Concurrent-To: <m1>"
        ),
        *[make_warc_record("metadata", "<m1>", "WARC-Concurrent-To: <r1>")] * 2,
        make_warc_record("request", "<q2>", "WARC-Concurrent-To: <r2>"),
        make_warc_record("request", "<orphan>", "WARC-Concurrent-To: <lost>"),
        make_warc_record("response", "<cut>", block=b"x" * 50)[:-30],
    ]
    for name, content in (("a", first_archive), ("b", second_archive)):
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(content)))
    records_df = read_records(spark, str(tmp_path))
    assert records_df.where("type = 'damaged'").count() == 2
    assert rows(
        assemble_captures(records_df),
        "capture_id",
        "requests.record_id",
        "metadata.record_id",
        "original",
    ) == [
        ("<r1>", ["<q1>"], ["<m1>"], None),
        ("<r2>", ["<q2>"], ["<m2>"], None),
        ("<r3>", [], [], None),
    ]


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_archives(create_local_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/archives")
    assert assemble_captures(read_records(spark, f"{tmp_path}/archives")).isEmpty()


def test_query_matches_reference_sql_without_joining_payloads(spark, data_dir, capsys):
    pages_df = queries.archived_pages(spark, data_dir)
    assert not re.search(r"\bpayload#", get_query_plan(pages_df, capsys))
    assert_same_table(
        pages_df, run_corpus_sql(queries.get_reference_sql("archived_pages"), data_dir)
    )
