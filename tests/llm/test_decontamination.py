"""Test greedy string tiling against a naive reference that marks one longest match at a time. All texts are synthetic."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.decontamination import (
    find_contamination,
    greedy_string_tiling,
    remove_contaminated_documents,
)
from tests.builders import column, rows
from tests.llm.corpus import make_documents_df, generate_words, generate_text


def reference_greedy_tiling(item, text, min_match_length):
    item, text, tiles = list(item), list(text), []
    while True:
        match_lengths = {}
        for item_start in reversed(range(len(item))):
            for text_start, token in enumerate(text):
                if token is not None and token == item[item_start]:
                    match_lengths[item_start, text_start] = 1 + match_lengths.get(
                        (item_start + 1, text_start + 1), 0
                    )
        if max(match_lengths.values(), default=0) < min_match_length:
            return tiles
        (item_start, text_start), length = min(
            match_lengths.items(), key=lambda match: (-match[1], match[0])
        )
        tiles.append((item_start, text_start, length))
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


tokens = st.lists(
    st.sampled_from([[0], [1], [-2], [0, 1] * 9, [0] * 7]), max_size=12
).map(lambda runs: sum(runs, []))


@settings(max_examples=150)
@given(tokens, tokens, st.integers(1, 5))
def test_rolling_hash_tiling_matches_reference(item, text, min_match_length):
    assert greedy_string_tiling(
        item, text, min_match_length
    ) == reference_greedy_tiling(item, text, min_match_length)


def test_prefilter_and_seed_join_have_no_false_negatives(spark):
    rng = random.Random(1)
    items, texts = (
        [rng.choices("abcde", k=size) for _ in range(count)]
        for size, count in ((12, 6), (90, 60))
    )
    expected = [
        (doc_id, item_id, covered_tokens / 12, tiles)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (tiles := reference_greedy_tiling(item, text, 4))
        and (covered_tokens := sum(tile[2] for tile in tiles)) >= 6
    ]
    actual_df = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert (
        [
            (*row[:3], [tuple(tile.values()) for tile in row[3]])
            for row in rows(actual_df)
        ]
        == expected
        != []
    )


def test_detects_reordered_and_reformatted_passages_and_keeps_clean_documents(spark):
    item = generate_words("item", 24)
    segments = [" ".join(item[start : start + 6]) for start in range(0, 24, 6)]
    contaminated_docs = {
        1: f"{generate_text(1, 100_000)} {' '.join(item)}",
        2: f" {generate_text(2, 9)}. ".join(reversed(segments)),
        3: "“" + "!! ".join(item).upper() + "”",
        4: f"{segments[3]} {generate_text(4, 5)} {segments[0]}",
        None: " ".join(item),
    }
    clean_docs = {
        5: " ".join([segments[0]] * 9),
        6: " ".join(reversed(item)),
        7: "",
        8: None,
        9: "too short",
    }
    input_df = make_documents_df(
        spark,
        [*contaminated_docs.items(), *clean_docs.items(), (4, contaminated_docs[4])],
    ).withColumn("row", F.lit("x"))
    benchmark_df = make_benchmark_df(
        spark, [(10, " ".join(item)), (11, None), (None, "too short")]
    ).withColumn("seeds", F.lit(1))
    assert rows(find_contamination(input_df, benchmark_df), "doc_id", "coverage") == [
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0.5),
        (4, 0.5),
    ]
    assert rows(remove_contaminated_documents(input_df, benchmark_df)) == [
        (*row, "x") for row in clean_docs.items()
    ]


def test_empty_inputs_return_no_matches(spark):
    texts = [(1, generate_text(1, 9))]
    assert find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, [])
    ).isEmpty()
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, texts)
    ).isEmpty()


def test_benchmark_contamination_flags_documents_quoting_an_item(spark, data_dir):
    def extract_four_grams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(words, words[1:], words[2:], words[3:]))

    benchmark_ngrams = [
        extract_four_grams(text)
        for text in column(queries.read_table(spark, data_dir, "benchmark"), "text")
    ]
    documents = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    ngrams_by_doc = {doc_id: extract_four_grams(text) for doc_id, text in documents}
    expected = [
        (
            doc_id,
            any(len(item & doc_ngrams) >= len(item) / 2 for item in benchmark_ngrams),
        )
        for doc_id, doc_ngrams in ngrams_by_doc.items()
    ]
    assert (
        rows(queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)
