"""Toxicity scoring with a subsequence-kernel SVM trained on labelled sentences.

A word or two can make a text of any length toxic, so this is a multiple-instance learning problem (Andrews et
al., 2002). Labelled texts are split into sentences. Words from clean sentences are the negative examples, while
a toxic text is represented by its toxic candidates: the words most associated with toxic sentences. The SVM
separates the two by their subsequences, which generalizes to other suffixes, inserted characters and spaced-out
letters. Logistic regression then pools the highest margins in a text into a toxicity probability.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm import subsequences
from gridtally.llm.subsequences import WordClassifier
from gridtally.llm.words import (
    lengths_to_bounds,
    positions_within_rows,
    iter_batch_slices,
)
from gridtally.scratch import materialize, short_lived

THRESHOLD = 0.7
SENTENCE_END_PATTERN = r"[.!?](?<=\pL\pL.)\s|\n"
# A word's score rises linearly from 0 at this margin to 1 at a margin of 1.
MARGIN_FLOOR = -0.5
TOP_K_WORDS = 3
WORDS_PER_TOXIC_WORD = 100
TOXIC_CANDIDATES_PER_TEXT = 3
STEM_LENGTHS = (4, 5, 6, 7)
MAX_TRAINING_WORD_LENGTH = 40
MINING_PASSES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic regression weights that pool its output into a text-level score."""

    machine: WordClassifier
    pooling: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full text. Null and empty texts score as having no toxic words.

        Rows are scored independently, so there is no shuffle and identical texts get identical scores.
        """

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for features in _extract_text_features(batches, self.machine):
                yield pa.array(_sigmoid((features * self.pooling).sum(axis=1)))

        # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for every expression that uses the score.
        return toxicity.asNondeterministic()(_sanitize_text(text))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 2000,
    max_words: int = 1500,
    num_landmarks: int = 600,
) -> ToxicityModel:
    """Train on the ``text`` of the documents, or single sentences, whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_rows`` labels per class are sampled by id hash. The texts are not collected to the driver; the
    SVM is fitted on at most ``max_words`` words of each kind per pass, with up to ``num_landmarks`` landmarks.
    Null ids and labels are ignored, an id with both labels counts as toxic, and texts are deduplicated. Without
    toxic examples all scores are low. No other column is read.
    """
    labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    with short_lived():
        labels = materialize(labels.join(documents.select("doc_id"), "doc_id", "semi"))
        toxic_labels, clean_labels = (
            labels.where(condition).orderBy(F.xxhash64("doc_id")).limit(max_rows)
            for condition in ("toxic", "not toxic")
        )
        sample = documents.select("doc_id", "text").join(
            F.broadcast(toxic_labels.union(clean_labels)), "doc_id"
        )
        sample = sample.select(
            _sanitize_text(F.col("text")).alias("text"), "toxic"
        ).distinct()
        sample = materialize(sample.withColumn("row", F.xxhash64("text")))
        classifier = _fit_word_classifier(
            materialize(_extract_sentence_words(sample)), max_words, num_landmarks
        )

        @F.arrow_udf("array<double>")
        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(features.tolist())
                for features in _extract_text_features(batches, classifier)
            )

        examples = sorted(sample.select("toxic", extract_features("text")).collect())
        return ToxicityModel(
            classifier,
            _fit_pooling(examples, dict(labels.groupBy("toxic").count().collect())),
        )


def _sanitize_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the tokens with their row indices.

    Runs of four or more single ASCII characters are merged into one token.
    """
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten()
    rows = pc.list_parent_indices(token_lists).to_numpy()
    lengths = pc.binary_length(tokens).to_numpy()
    single_idx = np.flatnonzero(lengths == 1)
    run_starts = single_idx[:-3][
        (single_idx[3:] - single_idx[:-3] == 3)
        & (rows[single_idx[3:]] == rows[single_idx[:-3]])
    ]
    is_start = np.ones(len(tokens), bool)
    is_start[run_starts[:, None] + np.arange(1, 4)] = False
    offsets = lengths_to_bounds(lengths)[np.append(is_start, True)].astype(np.int32)
    return (
        pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), tokens.buffers()[2]
        ),
        rows[is_start],
    )


def _extract_letter_runs(tokens: pa.Array) -> pa.Array:
    """Lowercase each token and split it into runs of letters."""
    return pc.split_pattern_regex(
        pc.ascii_trim(pc.utf8_lower(tokens), string.punctuation), r"\PL+"
    )


def _extract_sentence_words(sample: DataFrame) -> DataFrame:
    """Return the distinct ``words`` of each ``row``, after deduplicating sentences across rows with the same label."""

    @F.arrow_udf("array<string>")
    def extract_words(sentences: pa.Array) -> pa.Array:
        tokens, rows = _tokens(sentences)
        tokens = tokens.dictionary_encode()
        words = pc.binary_join(_extract_letter_runs(tokens.dictionary), "").take(
            tokens.indices
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(sentences) + 1)).astype(np.int32), words
        )

    sentences = sample.select(
        "toxic",
        "row",
        F.explode(F.split("text", SENTENCE_END_PATTERN)).alias("sentence"),
    )
    sentences = sentences.groupBy("toxic", "sentence").agg(F.min("row").alias("row"))
    sentences_by_row = sentences.groupBy("toxic", "row").agg(
        F.concat_ws(" .. ", F.collect_list("sentence")).alias("sentences")
    )
    return sentences_by_row.select(
        "toxic", "row", F.array_distinct(extract_words("sentences")).alias("words")
    )


def _fit_word_classifier(
    labelled_words: DataFrame, max_words: int, num_landmarks: int
) -> WordClassifier:
    """Train on the toxic candidates and frequent clean words, then refit with hard negative mining."""
    occurrences = labelled_words.select(
        "toxic", "row", F.explode("words").alias("word")
    )
    occurrences = occurrences.where(
        F.length("word").between(2, MAX_TRAINING_WORD_LENGTH)
    )
    class_counts = F.count_if("toxic").alias("toxic"), F.count_if(
        ~F.col("toxic")
    ).alias("clean")
    vocabulary = materialize(occurrences.groupBy("word").agg(*class_counts))
    toxic_words = _collect_top_words(
        _select_toxic_candidates(occurrences, vocabulary), F.col("count"), max_words
    )
    clean_vocabulary = vocabulary.where(
        (4 * F.col("clean") > F.col("toxic")) & ~F.col("word").isin(toxic_words)
    )
    positives = toxic_words + _augment_with_insertions(toxic_words)[:max_words]
    common_negatives = _collect_top_words(clean_vocabulary, F.col("clean"), max_words)
    hard_negatives = []
    classifier = subsequences.train(
        positives, common_negatives, toxic_words[: num_landmarks // 2]
    )
    for _ in range(MINING_PASSES if toxic_words else 0):
        false_positives = clean_vocabulary.withColumn(
            "margin", _margin(classifier, F.col("word"))
        ).where(F.col("margin") > MARGIN_FLOOR)
        hard_negatives = list(
            dict.fromkeys(
                _collect_top_words(
                    false_positives, F.col("margin") + F.log("clean") / 4, max_words
                )
                + hard_negatives
            )
        )
        landmarks = (
            toxic_words[: num_landmarks // 2] + hard_negatives + common_negatives
        )[:num_landmarks]
        classifier = subsequences.train(
            positives, list(dict.fromkeys(hard_negatives + common_negatives)), landmarks
        )
    return classifier


def _collect_top_words(words: DataFrame, priority: Column, limit: int) -> list[str]:
    return [
        row["word"]
        for row in words.orderBy(priority.desc(), "word")
        .limit(limit)
        .select("word")
        .collect()
    ]


def _margin(classifier: WordClassifier, word: Column) -> Column:
    @F.arrow_udf("double")
    def compute_margins(words: pa.Array) -> pa.Array:
        return pa.array(
            classifier.margins(words.to_numpy(zero_copy_only=False), MARGIN_FLOOR)
        )

    return compute_margins.asNondeterministic()(word)


def _select_toxic_candidates(
    occurrences: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the top-scoring words of each toxic text, with the ``count`` of texts each was selected for.

    A word or stem is scored by the log-likelihood ratio of its occurrences being almost all toxic versus following
    the base rate. A word takes the best score among itself and its stems, provided its own ratio is positive.
    A candidate must exceed both a significance threshold and one third of the highest score in its text.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    base_rate, vocabulary_size = vocabulary.agg(
        (F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2), F.count("*")
    ).first()
    log_ratio = toxic * np.log(0.98 / (base_rate or 0.5)) + clean * np.log(
        0.02 / (1 - (base_rate or 0.5))
    )
    word_forms = F.array(
        F.concat("word", F.lit(" ")),
        *(F.left("word", F.lit(length)) for length in STEM_LENGTHS),
    )
    stems = vocabulary.withColumn("stem", F.explode(F.array_distinct(word_forms)))
    significant_stems = (
        stems.groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .select("stem", log_ratio.alias("suspicion"))
        .where(F.col("suspicion") > np.log(vocabulary_size + 1) / 2)
    )
    word_scores = (
        stems.where(log_ratio > 0)
        .join(significant_stems, "stem")
        .groupBy("word")
        .agg(F.max("suspicion").alias("score"))
    )
    text_window = Window.partitionBy("row").orderBy(F.desc("score"), "word")
    is_candidate = (F.row_number().over(text_window) <= TOXIC_CANDIDATES_PER_TEXT) & (
        3 * F.col("score") > F.max("score").over(text_window)
    )
    return (
        occurrences.where(toxic)
        .join(word_scores, "word")
        .withColumn("leads", is_candidate)
        .where("leads")
        .groupBy("word")
        .count()
    )


def _augment_with_insertions(words: list[str]) -> list[str]:
    """Generate extra positives by inserting a random letter at each interior position of words longer than 3."""
    rng = random.Random(0)
    return [
        word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]
        for word in words
        for pos in range(1, len(word) if len(word) > 3 else 0)
    ]


def _extract_text_features(
    batches: Iterator[pa.Array], classifier: WordClassifier
) -> Iterator[np.ndarray]:
    """Yield feature matrices with one row per text: its top-k word scores in [0, 1], their density and an intercept."""
    for texts in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch, 6 << 20)
    ):
        tokens, rows = _tokens(texts)
        tokens = tokens.dictionary_encode()
        scores = _score_tokens(tokens.dictionary, classifier)[tokens.indices.to_numpy()]
        hits = np.flatnonzero(scores)
        hits = hits[np.lexsort((-scores[hits], rows[hits]))]
        ranks = positions_within_rows(np.bincount(rows[hits], minlength=len(texts)))
        is_top_k = ranks < TOP_K_WORDS
        features = np.zeros((len(texts), TOP_K_WORDS + 2))
        features[rows[hits[is_top_k]], ranks[is_top_k]] = scores[hits[is_top_k]]
        # One toxic word saturates the density of a short text, and TOP_K_WORDS saturate it at any length.
        required_hits = np.clip(
            np.bincount(rows, minlength=len(texts)) / WORDS_PER_TOXIC_WORD,
            1,
            TOP_K_WORDS,
        )
        features[:, -2], features[:, -1] = (
            np.minimum((features**2).sum(axis=1) / required_hits, 1),
            1,
        )
        yield features


def _score_tokens(tokens: pa.Array, classifier: WordClassifier) -> np.ndarray:
    """Score each token in [0, 1], taking the maximum over its individual letter runs and their concatenation."""
    runs = _extract_letter_runs(tokens)
    multi_run_idx = np.flatnonzero(runs.value_lengths().to_numpy() > 1)
    parts = runs.take(multi_run_idx)
    variants = pa.concat_arrays(
        [pc.binary_join(runs, ""), parts.flatten()]
    ).dictionary_encode()
    margins = classifier.margins(
        variants.dictionary.to_numpy(zero_copy_only=False), MARGIN_FLOOR
    )
    token_margins, part_margins = np.split(
        margins[variants.indices.to_numpy()], [len(tokens)]
    )
    np.maximum.at(
        token_margins,
        multi_run_idx[pc.list_parent_indices(parts).to_numpy()],
        part_margins,
    )
    return (np.minimum(token_margins, 1) - MARGIN_FLOOR) / (1 - MARGIN_FLOOR)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _fit_pooling(
    examples: list[tuple[bool, list[float]]], class_sizes: dict[bool, int]
) -> np.ndarray:
    """Fit an L2-regularized logistic regression, reweighting each class to its proportion of all labels."""
    weights = prior = np.append(np.zeros(TOP_K_WORDS + 1), -2.0)
    if not examples:
        return weights
    is_toxic, features = map(np.array, zip(*examples))
    sample_weights = np.array(
        [class_sizes[label] for label in is_toxic.tolist()]
    ) / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    sample_weights = sample_weights / sample_weights.mean()
    ridge = 0.1 * np.eye(len(weights))
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - is_toxic)) + ridge @ (
            weights - prior
        )
        step = np.linalg.solve(
            (features.T * (sample_weights * probs * (1 - probs))) @ features + ridge,
            gradient,
        )
        weights = weights - step / max(1, np.abs(step).max())
    return weights
