"""Test near-duplicate detection against brute-force pairwise comparison. All texts are synthetic."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridtally.llm import near_dedup, queries
from gridtally.llm.near_dedup import (
    Settings,
    compute_half_keys,
    near_duplicate_groups,
    compute_shingle_sets,
    remove_near_duplicates,
)
from tests.builders import rows, settings
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    run_corpus_sql,
    make_documents_df,
    generate_words,
    generate_text,
    words_of,
)


def reference_duplicate_groups(texts, shingle_size):
    shingles = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["", "typo", f"new{rng.random()}"])
    return words


def test_groups_of_edited_documents_match_reference(spark):
    rng = random.Random(1)
    versions = [generate_words(seed, 90) for seed in range(4)]
    for _ in range(250):
        versions.append(apply_random_edits(rng, rng.choice(versions), rng.randrange(5)))
    texts = [" ".join(words) for words in versions] + [
        f"{generate_text(9, 60)} {generate_text(-n, n)}" for n in range(4, 40)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\ttwo ",
        "one two three",
        "É",
        "é",
        *[generate_text(8, 30_000)] * 2,
    ]
    rng.shuffle(texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert rows(
            near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
        ) == reference_duplicate_groups(texts, 5)


def test_chain_at_exact_similarity_threshold_is_connected_across_tasks(spark):
    words = list(dict.fromkeys(generate_words(1, 80)))
    texts = [" ".join(words[start : start + 9]) for start in (*range(12), 13, 15)][::-1]
    actual = rows(
        near_duplicate_groups(
            make_documents_df(spark, enumerate(texts)),
            Settings(shingle_words=1, task_links=6),
        )
    )
    assert (
        actual == reference_duplicate_groups(texts, 1)
        and [row[2] for row in actual] == [0, 1] + [2] * 12
    )


def test_large_groups_and_shared_passages_avoid_candidate_pair_explosion(
    spark, monkeypatch
):
    rng = random.Random(2)
    base = generate_words(1, 200)
    pair_counts = []
    near_duplicates = [" ".join(apply_random_edits(rng, base, 1)) for _ in range(600)]
    shared_prefix_texts = [
        f"{generate_text(2, 100)} {generate_text(-seed, 20)}" for seed in range(10, 410)
    ]
    original = near_dedup.pairs_within_reach

    def record_pair_count(*args):
        pairs_df = original(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(near_dedup, "pairs_within_reach", record_pair_count)
    result_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(near_duplicates + shared_prefix_texts))
    )
    assert rows(result_df, "doc_id", "component_id") == [
        (doc_id, doc_id * (doc_id >= 600)) for doc_id in range(1000)
    ]
    assert pair_counts[0] < 1000


def test_candidate_pairs_for_skewed_leader_are_spread_across_partitions(
    spark, monkeypatch
):
    compared_df = spark.range(1, 1501).selectExpr(
        "id",
        "0L AS leader",
        "100L AS size",
        "100L AS other_size",
        "sequence(1L, 30L) AS outside",
        "70L AS common",
    )
    empty_components_df = spark.range(0).selectExpr("id", "id AS component")
    candidate_dfs = []
    original_join = type(compared_df).join

    def spy_join(left, right, *args):
        if "id" in left.columns and "other_component" in left.columns:
            candidate_dfs.append(left)
        return original_join(left, right, *args)

    monkeypatch.setattr(type(compared_df), "join", spy_join)
    no_coalesce_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, no_coalesce_conf):
        pair_count = near_dedup.pairs_within_reach(
            compared_df, empty_components_df, Settings()
        ).count()
        partition_sizes = [
            count
            for _, count in rows(
                candidate_dfs[0].select(F.spark_partition_id()).groupBy(1).count()
            )
        ]
    assert pair_count == sum(partition_sizes) == 1500 * 1499 // 2
    assert len(partition_sizes) >= 3 and max(partition_sizes) < 0.6 * pair_count


def test_splitting_components_into_blocks_preserves_connectivity(spark):
    rng = random.Random(3)
    base = generate_words(4, 90)
    variants = [apply_random_edits(rng, base, 3) for _ in range(40)]
    texts = [
        " ".join(words)
        for words in (
            base,
            *variants,
            *(apply_random_edits(rng, words, 1) for words in variants),
        )
    ]
    result_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), Settings(block_components=2)
    )
    assert rows(result_df) == reference_duplicate_groups(texts, 5)


@pytest.mark.parametrize("common", [50, 80])
def test_half_key_collision_rate_matches_three_minhashes(common):
    num_unique = (100 - common) // 2
    text_arrays = [
        pa.array(
            [
                " ".join(
                    f"{pair}-{word}"
                    for word in range(start, start + common + num_unique)
                )
                for pair in range(500)
            ]
        )
        for start in (0, num_unique)
    ]
    left, right = (
        compute_half_keys(compute_shingle_sets(texts, 1), Settings()).values.reshape(
            500, 2, -1
        )
        for texts in text_arrays
    )
    assert (left == right).mean() == pytest.approx((common / 100) ** 3, abs=0.015)
    assert common < 80 or (left == right).any(axis=2).all()


def test_handles_edge_cases_and_column_name_collisions(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    docs_df = make_documents_df(
        spark,
        [
            (None, text_a),
            (5, text_a),
            (5, text_a),
            (6, text_a + " x"),
            (6, text_b),
            (7, text_b),
            (8, None),
        ],
    )
    docs_df = docs_df.withColumns(dict.fromkeys(("kept", "id", "size"), F.lit(False)))
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (5,), (5,), (8,)]
    assert near_duplicate_groups(docs_df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(
        queries.get_reference_sql("near_duplicate_groups"), data_dir
    )
    assert_same_table(queries.near_duplicate_groups(spark, data_dir), expected)
