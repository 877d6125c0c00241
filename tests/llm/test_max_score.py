"""Test MaxScore top-k retrieval against brute-force scoring."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.max_score import ShardIndex, quantize_vectors, top_k
from gridtally.sources.tables import create_local_df
from tests.builders import rows
from tests.comparison import assert_same_table
from tests.llm.corpus import run_corpus_sql

VECTOR_SCHEMA = "id long, terms array<int>, weights array<long>"


def generate_sparse_vectors(seed, count, lowest=-4):
    rng = random.Random(seed)
    term_lists = [rng.sample(range(12), rng.randrange(7)) for _ in range(count)]
    return [
        (i, terms, [rng.randint(lowest, 4) * (1 + term) for term in terms])
        for i, terms in enumerate(term_lists)
    ]


def reference_top_k(query, corpus, k):
    query_weights = dict(zip(query[1], query[2]))
    scores = [
        (
            vector_id,
            sum(
                query_weights.get(term, 0) * weight
                for term, weight in zip(terms, weights)
            ),
        )
        for vector_id, terms, weights in corpus
        if vector_id != query[0]
    ]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]


def make_shard_index(corpus):
    ids, terms, weights = zip(*corpus)
    list_type = pa.list_(pa.int64())
    return ShardIndex(
        pa.table(
            {
                "id": ids,
                "terms": pa.array(terms, list_type),
                "weights": pa.array(weights, list_type),
            }
        )
    )


@pytest.mark.parametrize("seed", range(12))
def test_shard_search_returns_exact_top_k(seed):
    corpus = generate_sparse_vectors(seed, 1 + 3 * seed**2, lowest=-4 * (seed % 2))
    index = make_shard_index(corpus[::-1])
    for query in generate_sparse_vectors(-seed, 40):
        for k in (1, 5):
            assert list(
                zip(*index.search(query[1], query[2], k, query[0]))
            ) == reference_top_k(query, corpus, k)


def test_frequent_low_weight_term_avoids_full_postings_scan():
    corpus = [
        (n, [0, 1], [1, 100 + n]) if n % 250 == 0 else (n, [0], [n % 3])
        for n in range(5000)
    ]
    index = make_shard_index(corpus)
    query = (None, [0, 1], [1, 1])
    assert list(zip(*index.search(*query[1:], 3, None))) == reference_top_k(
        query, corpus, 3
    )
    assert index.postings_read < 100


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        make_shard_index([(1, [0], [2**40])]).search([0], [2**40], 1, None)


def test_merges_shard_and_block_results_into_exact_top_k(spark):
    corpus = (
        generate_sparse_vectors(1, 200)
        + [(i, [1], [9]) for i in range(200, 300)]
        + [(7, [1], [9])] * 2
    )
    query_rows = corpus[::20]
    invalid_rows = [
        (None, [1], [99]),
        (900, None, None),
        (901, [1, None], [99, 1]),
        (902, [1, 2], [99]),
    ]
    dfs = (
        create_local_df(spark, data + invalid_rows, VECTOR_SCHEMA).withColumn(
            "shard", F.lit("x")
        )
        for data in (query_rows * 2, corpus)
    )
    assert rows(top_k(*dfs, k=4, task_postings=50)) == [
        (query[0], rank, *hit)
        for query in sorted(query_rows)
        for rank, hit in enumerate(reference_top_k(query, corpus, 4), start=1)
    ]


def test_excludes_null_and_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.0001],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [],
        [-1.0],
    ]
    quantized_df = quantize_vectors(
        create_local_df(spark, enumerate(vectors), "n int, v array<float>"), "n", "v"
    )
    assert rows(quantized_df, "id", "weights") == [
        (0, [512, -1]),
        (5, []),
        (6, [-1024]),
    ]
    assert rows(top_k(quantized_df.where("id = 0"), quantized_df)) == [
        (0, 1, 5, 0),
        (0, 2, 6, -512 * 1024),
    ]
    assert (
        top_k(quantized_df, quantized_df.limit(0)).isEmpty()
        and top_k(quantized_df.limit(0), quantized_df).isEmpty()
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(queries.get_reference_sql("nearest_vectors"), data_dir)
    assert_same_table(queries.nearest_vectors(spark, data_dir), expected)
