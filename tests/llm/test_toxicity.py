"""Test the subsequence kernel and the toxicity model. All toxic and clean sentences are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.llm import queries, subsequences, toxicity
from gridtally.sources.tables import create_local_df
from tests.builders import column, rows
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    get_query_plan,
    generate_text,
)

INSULTS = ["idiot", "moron", "stupid", "worthless", "dummkopf"]
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_kernel(left_word, right_word):
    def extract_features(word):
        features, word = Counter(), f" {word} "
        for length in subsequences.SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(word)), length):
                if (
                    skipped := indices[-1] - indices[0] + 1 - length
                ) <= subsequences.MAX_SKIPPED:
                    features["".join(word[i] for i in indices)] += (
                        subsequences.DECAY**skipped
                    )
        return features

    left = extract_features(left_word)
    right = extract_features(right_word)
    return (
        sum(left[key] * right[key] for key in left)
        / math.hypot(*left.values())
        / math.hypot(*right.values())
    )


def test_kernel_and_classifier_margins_match_brute_force():
    rng = random.Random(1)
    words = ["".join(rng.choices("aabé水", k=rng.randint(1, 9))) for _ in range(40)] + [
        "xaxbxax"
    ]
    landmarks = words[:12]
    coefficients = np.array([rng.uniform(-2, 3) for _ in range(12)])
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    np.testing.assert_allclose(
        subsequences.compute_kernel(words, landmarks), expected, atol=1e-12
    )
    margins = subsequences.WordClassifier.of(landmarks, coefficients, -1.0).margins(
        [*words, ""], -0.5
    )
    np.testing.assert_allclose(
        margins, [*np.maximum(expected @ coefficients - 1, -0.5), -0.5], atol=1e-12
    )


@pytest.fixture(scope="module")
def score(spark):
    rng, sentences = random.Random(2), []
    for doc_id in range(400):
        keywords = (
            INSULTS if doc_id % 4 == 0 else ["idiom", "morning", "student", "worth"]
        )
        sentences.append(
            (
                doc_id,
                " ".join(
                    rng.sample([*generate_words(doc_id, 9), rng.choice(keywords)], 10)
                )
                + ".",
            )
        )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    train_df = make_documents_df(
        spark, [*sentences, (None, "a"), (3, None)]
    ).withColumns({"toxic": F.lit(1), "row": F.lit(1)})
    model = toxicity.fit(
        train_df,
        create_local_df(spark, labels, LABEL_SCHEMA).withColumn("text", F.lit("idiot")),
    )

    def score_texts(*texts):
        return [
            value
            for _, value in rows(
                make_documents_df(spark, enumerate(texts)),
                "doc_id",
                model.score(F.col("text")),
            )
        ]

    return score_texts


def test_detects_obfuscated_insults(score):
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "st*u*pid",
        "stuupid",
        "worthxless",
        "dummmkopf",
        "you,moron",
    ]
    scores = score(
        *(
            f"{generate_text(-1, 4)} {word} {generate_text(-2, 4)}"
            for word in obfuscated
        )
    )
    assert {
        word for word, value in zip(obfuscated, scores) if value < toxicity.THRESHOLD
    } == set()


def test_similar_words_and_edge_case_texts_are_not_toxic(score):
    scores = score(
        None,
        "",
        " \n",
        "?!",
        "x" * 100_000,
        generate_text(-3, 20),
        "A student idiom is worth a morning.",
    )
    assert len(set(scores[:5])) == 1 and 0 <= min(scores) and max(scores) < 0.3
    assert score() == []


def test_detects_toxicity_at_end_of_long_text(score):
    clean_score, toxic_score = score(
        generate_text(-4, 100_000),
        f"{generate_text(-4, 100_000)} stupid worthless idiot",
    )
    assert clean_score < 0.3 and toxic_score >= toxicity.THRESHOLD


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["none", "clean"])
def test_scores_are_low_when_trained_without_positive_labels(spark, labels):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "idiot")])
    model = toxicity.fit(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    assert max(column(docs_df, model.score(F.col("text")))) < 0.3


def test_query_classifies_holdout_set_accurately_without_shuffle(
    spark, data_dir, capsys
):
    scored_df = queries.toxicity_scores(spark, data_dir)
    plan = get_query_plan(scored_df, capsys)
    assert plan.count("toxicity(") == 1 and "Exchange" not in plan
    actual = rows(scored_df)
    labels = dict(
        rows(queries.read_table(spark, data_dir, "labels"), "doc_id", "toxic")
    )
    assert all(
        is_holdout == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_holdout, _, _ in actual
    )
    assert all(
        0 <= value <= 1 and predicted == (value >= 0.7)
        for _, _, value, predicted in actual
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, is_holdout, _, predicted in actual
        if is_holdout and doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )
