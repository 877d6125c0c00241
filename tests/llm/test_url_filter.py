"""Test the Bloom filter cascade and the URL rule matching built on it. All hosts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.bloom import build_cascade
from gridtally.llm.url_filter import classify_urls
from gridtally.sources.tables import create_local_df
from tests.builders import rows
from tests.comparison import assert_same_table
from tests.llm.corpus import run_corpus_sql, get_query_plan

# Each case is a URL followed by its expected host, path, rule, blocked site and verdict.
CASES = [
    (None, "", "", None, None, "allow"),
    ("", "", "", None, None, "allow"),
    ("example.org/es/", "", "", None, None, "allow"),
    ("://", "", "", None, None, "allow"),
    ("http://a.org", "a.org", "", None, None, "allow"),
    ("http://ORG/", "org", "/", "org/", None, "allow"),
    ("http://borg/", "borg", "/", None, None, "allow"),
    (
        "https://WWW.Example.org/es/1?x=/y#z",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        None,
        "block",
    ),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", None, "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", None, "allow"),
    (
        "https://example.org/en/17",
        "example.org",
        "/en/17",
        "example.org/en/1",
        None,
        "block",
    ),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, None, "allow"),
    ("x://É.com/de/\n?u=http://b.org/", "É.com", "/de/\n", "com/de/", None, "block"),
    ("http://m.bad.com#/fr/", "m.bad.com", "", None, "bad.com", "block"),
    ("http://m.bad.com/fr/", "m.bad.com", "/fr/", "com/fr/", None, "allow"),
    ("http://tie.net/a", "tie.net", "/a", "tie.net", None, "block"),
    (
        "http://" + "a." * 50_000 + "com/de/",
        "a." * 50_000 + "com",
        "/de/",
        "com/de/",
        None,
        "block",
    ),
]
EDGE_CASE_RULES = [
    ("allow", "TIE.net", None),
    ("block", "tie.net", ""),
    ("block", None, ""),
    ("ban", "borg", ""),
]
EDGE_CASE_RULES += [(None, None, None)]


def lists(spark, rules, blocked_sites):
    return (
        create_local_df(spark, rules, "verdict string, host string, path string"),
        create_local_df(spark, [(site,) for site in blocked_sites], "host string"),
    )


@pytest.mark.parametrize("limit", [1 << 20, 0], ids=["cascade", "join"])
def test_applies_longest_matching_rule_with_blocklist_fallback(spark, limit):
    pages_df = create_local_df(
        spark, [(i, case[0]) for i, case in enumerate(CASES)] * 2, "id int, url string"
    )
    pages_df = pages_df.withColumns(dict.fromkeys(("rule", "host", "key"), F.lit(7)))
    classified_df = classify_urls(
        pages_df,
        *lists(
            spark, [*queries.URL_RULES * 2, *EDGE_CASE_RULES], ["bad.com", None, ""]
        ),
        limit,
    )
    actual = rows(
        classified_df,
        "id",
        "key",
        "url",
        "host",
        "path",
        "rule",
        "blocked_site",
        "verdict",
    )
    assert actual == [(i, 7, *case) for i, case in enumerate(CASES) for _ in range(2)]


def test_empty_lists_allow_all_urls_and_empty_input_returns_no_rows(spark):
    pages_df = create_local_df(spark, [("http://a.com/de/",)], "url string")
    assert rows(classify_urls(pages_df, *lists(spark, [], [])), "verdict") == [
        ("allow",)
    ]
    assert classify_urls(
        pages_df.limit(0), *lists(spark, queries.URL_RULES, [])
    ).isEmpty()


def test_cascade_is_exact_over_universe_and_uses_under_three_bytes_per_key(spark):
    member_keys = set(random.Random(1).sample(range(120_000), 6000))
    universe_df = spark.range(100_000, numPartitions=2).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = build_cascade(
        create_local_df(spark, [(str(key),) for key in member_keys], "key string"),
        universe_df,
    )
    matched_df = universe_df.where(cascade.lists(F.array("key"))[0])
    assert {key for (key,) in rows(matched_df, "id")} == {
        key for key in member_keys if key < 100_000
    }
    assert len(cascade.levels) >= 3
    assert sum(level.bits.value.nbytes for level in cascade.levels) < 3 * len(
        member_keys
    )


def test_query_matches_reference_sql_without_join_or_shuffle(spark, data_dir, capsys):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    plan = get_query_plan(verdicts_df, capsys)
    assert "Join" not in plan and "Exchange" not in plan and "html" not in plan
    assert_same_table(
        verdicts_df, run_corpus_sql(queries.get_reference_sql("url_verdicts"), data_dir)
    )
