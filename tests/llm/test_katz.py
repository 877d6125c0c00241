"""Test the Katz backoff model against the textbook formulas implemented in pure Python. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridtally.llm import katz, queries
from tests.builders import rows
from tests.llm.corpus import make_documents_df, words_of

END_TOKEN = " "
WORDS = [f"w{index}" for index in range(300)]


def generate_zipf_texts(seed, num_texts):
    rng = random.Random(seed)
    weights = [rank**-1.3 for rank in range(1, len(WORDS) + 1)]
    return [
        " ".join(rng.choices(WORDS, weights, k=rng.randrange(30)))
        for _ in range(num_texts)
    ]


def extract_ngrams(text, order):
    tokens = [END_TOKEN, *words_of(text), END_TOKEN]
    return [
        (tuple(tokens[max(0, index - order + 1) : index]), tokens[index])
        for index in range(1, len(tokens))
    ]


def fit_reference_model(texts, order):
    counts_by_context = defaultdict(Counter)
    for context, token in (
        ngram for text in texts for ngram in extract_ngrams(text, order)
    ):
        for start in range(len(context) + 1):
            counts_by_context[context[start:]][token] += 1
    count_of_counts = Counter(
        (len(context), count)
        for context, counts in counts_by_context.items()
        for count in counts.values()
    )

    def discount_count(context_length, count):
        if (
            count > 5
            or not count_of_counts[context_length, 1]
            or (
                correction := 6
                * count_of_counts[context_length, 6]
                / count_of_counts[context_length, 1]
            )
            >= 1
        ):
            return count
        ratio = (
            (count + 1)
            * count_of_counts[context_length, count + 1]
            / count_of_counts[context_length, count]
            / count
            - correction
        ) / (1 - correction)
        return count * ratio if 0 < ratio < 1 else count

    probs_by_context = {}
    for context, counts in counts_by_context.items():
        discounted_counts = {
            token: discount_count(len(context), count)
            for token, count in counts.items()
        }
        probs_by_context[context] = {
            token: mass / (counts.total() + (discounted_counts == dict(counts)))
            for token, mass in discounted_counts.items()
        }

    def compute_probability(context, token):
        seen_probs = probs_by_context.get(context, {})
        if token in seen_probs or not context:
            return seen_probs.get(token, 1 - sum(seen_probs.values()))
        backoff_weight = (1 - sum(seen_probs.values())) / (
            1
            - sum(
                probs_by_context[context[1:]][seen_token] for seen_token in seen_probs
            )
        )
        return backoff_weight * compute_probability(context[1:], token)

    return lambda text: sum(
        math.log10(compute_probability(*ngram)) for ngram in extract_ngrams(text, order)
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_across_chunks_and_shards(spark, order):
    train_texts = [*generate_zipf_texts(1, 200), None, *["rare pair"] * 9]
    texts = [
        *train_texts[:20],
        *generate_zipf_texts(2, 40),
        "",
        None,
        "W0\tunknown w0 w0",
        "rare w1",
        "w0 w1 " * 1000,
    ]
    model = katz.fit(
        make_documents_df(spark, enumerate(train_texts)),
        order,
        chunk_bytes=2000,
        shard_tokens=700,
    )
    assert model.shards > 3 and all(
        any(discounts.units) for discounts in model.discounts[:3]
    )
    reference_scorer = fit_reference_model(train_texts, order)
    actual = rows(
        model.score(make_documents_df(spark, enumerate(texts))), "doc_id", "score"
    )
    assert dict(actual) == pytest.approx(
        {doc_id: reference_scorer(text) for doc_id, text in enumerate(texts)}, rel=1e-4
    )


def test_probabilities_sum_to_one_after_save_and_load(spark, tmp_path):
    train_texts = [*generate_zipf_texts(3, 100), *["rare pair"] * 9]
    katz.fit(make_documents_df(spark, enumerate(train_texts)), shard_tokens=700).save(
        str(tmp_path)
    )
    model = katz.KatzModel.load(spark, str(tmp_path))
    tokens = [*{word for text in train_texts for word in text.split()}, "?"]
    contexts = ["", "w0", "w0 w0", "w1 w0", "w0 w40", "rare", "rare pair", "w0 ?"]
    texts = [
        text
        for context in contexts
        for text in (context, *(f"{context} {token}" for token in tokens))
    ]
    scores_df = model.score(make_documents_df(spark, enumerate(texts)), per_token=True)
    scores_by_text = {
        texts[doc_id]: token_scores
        for doc_id, token_scores in rows(scores_df, "doc_id", "token_scores")
    }
    for context in contexts:
        position = len(context.split())
        probs = [
            10 ** scores_by_text[text][position]
            for text in (context, *(f"{context} {token}" for token in tokens))
        ]
        assert sum(probs) == pytest.approx(1, abs=1e-12) and min(probs) > 0


def test_held_out_rows_do_not_leak_into_model(spark):
    texts = [*generate_zipf_texts(4, 240), None, "", "w0 novel words w1", "novel words"]
    input_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "training", F.lit("clash")
    )
    is_training = F.when(F.col("doc_id") < 240, F.col("doc_id") % 3 > 0)
    model, scores_df = katz.fit_and_score(
        input_df, is_training, chunk_bytes=2000, shard_tokens=700
    )
    train_texts = [text for doc_id, text in enumerate(texts[:240]) if doc_id % 3]
    reference_scorer = fit_reference_model(train_texts, 3)
    assert dict(rows(scores_df, "doc_id", "score")) == pytest.approx(
        dict(enumerate(map(reference_scorer, texts))), rel=1e-4
    )
    assert model.train_words == len({END_TOKEN, *" ".join(train_texts).split()})


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    input_df = make_documents_df(
        spark, [(None, "a b"), (1, None), (1, None)]
    ).withColumns({"part": F.lit(0), "data": F.lit(0)})
    model = katz.fit(input_df.limit(0), order=2)
    assert rows(model.score(input_df)) == [
        (None, 3, 0, 0, 0, 1),
        (1, 1, 0, 0, 0, 1),
        (1, 1, 0, 0, 0, 1),
    ]
    assert model.score(input_df.limit(0)).isEmpty()
    _, untrained_scores_df = katz.fit_and_score(input_df, F.lit(False), order=2)
    assert rows(untrained_scores_df) == [
        (None, 3, 0, 0, 0, 1),
        (1, 1, 0, 0, 0, 1),
        (1, 1, 0, 0, 0, 1),
    ]


def test_language_model_scores_fits_on_train_split_and_scores_all_documents(
    spark, data_dir
):
    texts = dict(
        rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts
    }
    tokens_by_doc = {
        doc_id: [*words_of(text), END_TOKEN] for doc_id, text in texts.items()
    }
    train_counts = Counter(
        token
        for doc_id in texts
        if not is_held_out[doc_id]
        for token in tokens_by_doc[doc_id]
    )
    num_train_tokens = train_counts.total()
    actual = rows(queries.language_model_scores(spark, data_dir))
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            is_held_out[doc_id],
            len(tokens),
            sum(token in train_counts for token in tokens),
            num_train_tokens,
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]
    smoothed_total = num_train_tokens + 0.5 * (len(train_counts) + 1)
    unigram_scores = [
        sum(
            math.log10((train_counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        for tokens in tokens_by_doc.values()
    ]
    assert [row[5] for row in actual] == pytest.approx(unigram_scores, rel=1e-12)
    assert (
        sum(row[5] for row in actual if row[1])
        < sum(row[6] for row in actual if row[1])
        < 0
    )
