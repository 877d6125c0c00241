"""An n-gram language model with Katz backoff (Katz, 1987), stored in partitioned tables.

Good-Turing discounting reserves part of every small count. Given a context, a seen token gets its discounted
probability; an unseen token gets a share of the reserved mass proportional to its lower-order probability::

    P(w | h) = discounted(h w) / total(h)    if h w was seen
             = alpha(h) * P(w | h')          otherwise, where h' is h without its first token
    alpha(h) = (reserved(h) / total(h)) / (1 - covered(h) / total(h'))

``covered(h)`` is the sum of ``discounted(h' w)`` over the tokens seen after ``h``. All masses are fixed-point
integers in units of 1/65536 of a count, so sums are exact and each distribution sums to one. No n-gram is pruned.

The corpus is split into chunks of bounded size. Each chunk's distinct n-grams are shuffled to the shards of a
table for counting or lookup. The vocabulary and n-gram tables are never broadcast or collected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.sharded import (
    BLOCK_SCHEMA,
    Columns,
    Sharding,
    bucket_count,
    distinct,
    flat_map_blocks,
    concat_blocks,
    look_up,
    pack,
    encode_row_keys,
    sum_segments,
    store,
    sum_by_key,
    unpack,
)
from gridtally.llm.words import lengths_to_bounds, iter_batch_slices, hash_words
from gridtally.scratch import drop_materialized, materialize

FIXED_POINT_SCALE = 1 << 16
# Hash value of the boundary token, which serves as both the context of a text's first word and its end token.
BOUNDARY_TOKEN = 0
CHUNK_BYTES = 4 << 20
SHARD_TOKENS = 1 << 20


class NGrams(NamedTuple):
    """The distinct n-grams of one order in a chunk.

    ``which`` maps each token position to the index of the n-gram ending there, or -1 if too few tokens precede it.
    ``contexts`` maps each n-gram to the index of its prefix among the (n-1)-grams.
    """

    keys: Columns
    which: np.ndarray
    contexts: np.ndarray | None


@dataclass(frozen=True)
class Discounts:
    """Fixed-point discounts indexed by count. The last entry is zero and applies to all larger counts."""

    units: tuple[int, ...]

    @classmethod
    def good_turing(cls, count_freqs: list[int]) -> Discounts:
        """Estimate Good-Turing discounts from counts of counts.

        ``count_freqs[c]`` is the number of n-grams with count ``c``, up to one above the largest discounted count.
        A count is left undiscounted if its estimate is invalid, as happens on small or very repetitive corpora.
        """
        max_count = len(count_freqs) - 2
        units = [0] * len(count_freqs)
        tail = (
            (max_count + 1) * count_freqs[max_count + 1] / count_freqs[1]
            if count_freqs[1]
            else 1
        )
        for count in range(1, max_count + 1):
            if count_freqs[count] and tail < 1:
                ratio = (
                    (count + 1) * count_freqs[count + 1] / (count * count_freqs[count])
                    - tail
                ) / (1 - tail)
                units[count] = (
                    math.floor((1 - ratio) * count * FIXED_POINT_SCALE)
                    if 0 < ratio < 1
                    else 0
                )
        return cls(tuple(units))

    def withheld(self, counts: np.ndarray) -> np.ndarray:
        """Return the mass reserved from each count for unseen tokens."""
        return np.array(self.units)[np.minimum(counts, len(self.units) - 1)]

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts in fixed-point units."""
        return counts * FIXED_POINT_SCALE - self.withheld(counts)


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    ``vocabulary`` maps word hashes to ids; out-of-vocabulary words get id 0. ``tables[n - 1]`` maps an n-gram to
    its count and, below the highest order, to its reserved and covered mass as a context. A word without a count
    is treated as unknown regardless of its id.
    """

    vocabulary: DataFrame
    tables: list[DataFrame]
    discounts: list[Discounts]
    train_tokens: int
    train_words: int
    unknown_mass: int
    shards: int
    shard_tokens: int
    chunk_bytes: int

    def save(self, path: str) -> None:
        """Save the model to a new directory. Unsaved tables last only as long as the Spark application."""
        for i, table in enumerate([self.vocabulary, *self.tables]):
            table.write.parquet(f"{path}/table-{i}")
        metadata = {
            name: value for name, value in vars(self).items() if isinstance(value, int)
        }
        payload = json.dumps(
            metadata | {"discounts": [discounts.units for discounts in self.discounts]}
        )
        self.vocabulary.sparkSession.range(1, numPartitions=1).select(
            F.lit(payload)
        ).write.text(f"{path}/figures")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a saved model and partition its tables for this session."""
        metadata = json.loads(spark.read.text(f"{path}/figures").first()[0])
        discounts = [Discounts(tuple(units)) for units in metadata.pop("discounts")]
        saved_tables = (
            spark.read.parquet(f"{path}/table-{i}") for i in range(len(discounts) + 1)
        )
        vocabulary, *tables = map(store, saved_tables)
        return cls(vocabulary, tables, discounts, **metadata)

    def score(
        self, documents: DataFrame, per_token: bool = False, passes: int = 2
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the words of ``text`` plus the end token. All unknown words map to one
        token, which gets the mass reserved from the unigrams. ``base_score`` is the same measure under a unigram
        model with add-0.5 smoothing. A null or empty text is scored as the end token alone. Rows are scored
        independently, even if their ids are null or duplicated, and other columns are ignored. ``per_token`` adds
        the array column ``token_scores``.

        Chunks are split across ``passes`` sequential passes, so only one pass's lookups are on disk at a time. A
        corpus many times larger than the training set gets more passes, so that one shard's lookups fit in a task.
        """
        hashed = _build_chunks(documents, F.lit(False), self.chunk_bytes)
        passes = max(
            passes,
            math.ceil(_count_tokens(hashed)[0] / (4 * self.shards * self.shard_tokens)),
        )
        return self._score_chunks(
            _encoded(hashed, self.vocabulary, self.shards), per_token, passes
        )

    def _score_chunks(
        self, chunks: DataFrame, per_token: bool, passes: int
    ) -> DataFrame:
        """Score materialized chunks of word ids, then drop the chunks."""
        discounts = self.discounts
        root_context = (self.train_tokens, self.unknown_mass)
        base_total = self.train_tokens + 0.5 * (self.train_words + 1)
        shardings = [
            Sharding(self.shards, order) for order in range(1, len(self.tables) + 1)
        ]
        widths = [3] * (len(shardings) - 1) + [1]

        def look_up_ngrams(subset: DataFrame, sharding: Sharding) -> DataFrame:
            order = sharding.key_width
            requests = flat_map_blocks(
                subset,
                lambda chunk, data: sharding.deal(
                    chunk, _extract_ngrams(data, order)[-1].keys
                ),
            )
            return look_up(
                self.tables[order - 1], requests, widths[order - 1]
            ).withColumn("order", F.lit(order))

        def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            data = concat_blocks(chunk)
            ngrams = _extract_ngrams(data, len(shardings))
            entries = [
                sharding.answers(
                    level.keys,
                    responses.filter(pc.equal(responses["order"], sharding.key_width)),
                    width,
                )
                for sharding, level, width in zip(shardings, ngrams, widths)
            ]
            prediction_mask = _build_prediction_mask(data[0])
            bounds = lengths_to_bounds(data[0] - 1)
            counts = entries[0][0][ngrams[0].which[prediction_mask]]
            log_probs = np.log10(
                _compute_probabilities(ngrams, entries, discounts, root_context)[0][
                    prediction_mask
                ]
            )

            def sum_by_document(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(values, bounds[:-1])

            result = {
                "doc_id": chunk["ids"][0].values,
                "n_tokens": np.diff(bounds),
                "n_known": sum_by_document(np.minimum(counts, 1)),
                "base_score": sum_by_document(np.log10((counts + 0.5) / base_total)),
                "score": sum_by_document(log_probs),
            }
            if per_token:
                result["token_scores"] = pa.ListArray.from_arrays(
                    bounds.astype(np.int32), log_probs
                )
            return pa.table(result)

        id_type = chunks.schema["ids"].dataType.elementType.simpleString()
        schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
        schema += ", token_scores array<double>" if per_token else ""
        scores = []
        for subset in (
            chunks.where(F.pmod(F.xxhash64("part"), F.lit(passes)) == i)
            for i in range(passes)
        ):
            lookups = _union_all(
                [look_up_ngrams(subset, sharding) for sharding in shardings]
            ).groupBy("part")
            scores.append(
                store(
                    subset.groupBy("part")
                    .cogroup(lookups)
                    .applyInArrow(score_chunk, schema),
                    None,
                )
            )
        drop_materialized(chunks)
        return _union_all(scores).withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def fit(
    documents: DataFrame,
    order: int = 3,
    max_discounted: int = 5,
    chunk_bytes: int = CHUNK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> KatzModel:
    """Count all n-grams of ``text`` up to ``order``, and derive their discounts and backoff masses.

    Text is tokenized on ASCII whitespace, A-Z is lowercased, and words are identified by 64-bit hashes. Counts up
    to ``max_discounted`` are discounted. A context with no reserved mass gets a pseudocount of one for unseen
    tokens, so no token has probability zero. On an empty corpus, every token has probability one. A task holds
    one chunk of ``chunk_bytes`` of text, or one shard with the n-grams of ``shard_tokens`` tokens.
    """
    model, chunks = _fit(
        documents, F.lit(True), order, max_discounted, chunk_bytes, shard_tokens
    )
    drop_materialized(chunks)
    return model


def fit_and_score(
    documents: DataFrame,
    is_train: Column,
    order: int = 3,
    max_discounted: int = 5,
    chunk_bytes: int = CHUNK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    passes: int = 2,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where ``is_train`` is true (null counts as false), then score all rows.

    Equivalent to ``fit`` followed by ``score``, but the texts are read, tokenized and encoded only once.
    """
    model, chunks = _fit(
        documents, is_train, order, max_discounted, chunk_bytes, shard_tokens
    )
    return model, model._score_chunks(chunks, False, passes)


def _fit(
    documents: DataFrame,
    is_train: Column,
    order: int,
    max_discounted: int,
    chunk_bytes: int,
    shard_tokens: int,
) -> tuple[KatzModel, DataFrame]:
    """Return the model fitted on the training rows, and the encoded chunks of all rows."""
    hashed = _build_chunks(documents, is_train, chunk_bytes)
    total_tokens, train_tokens = _count_tokens(hashed)
    shards = max(1, math.ceil(total_tokens / shard_tokens))
    vocab = _vocabulary(hashed, shards)
    chunks = _encoded(hashed, vocab, shards)
    tables = [_count_ngrams(chunks, Sharding(shards, n)) for n in range(1, order + 1)]

    count_freqs = [
        _compute_counts_of_counts(table, max_discounted + 2) for table in tables
    ]
    discounts = [Discounts.good_turing(freqs[:-1]) for freqs in count_freqs]
    for level, counts in enumerate(tables[:-1]):
        sharding = Sharding(shards, level + 1)
        tables[level] = _add_backoff_masses(
            counts, tables[level + 1], sharding, discounts[level], discounts[level + 1]
        )
        drop_materialized(counts)
    unknown_mass = sum(
        units * freq for units, freq in zip(discounts[0].units, count_freqs[0])
    )
    n_words = sum(count_freqs[0])
    model = KatzModel(
        vocab,
        tables,
        discounts,
        train_tokens,
        n_words,
        unknown_mass,
        shards,
        shard_tokens,
        chunk_bytes,
    )
    return model, chunks


def _count_tokens(chunks: DataFrame) -> list[int]:
    """Return the total and training token counts."""
    return [
        count or 0
        for count in chunks.agg(F.sum("tokens"), F.sum("train_tokens")).first()
    ]


def _build_chunks(
    documents: DataFrame, is_train: Column, chunk_bytes: int
) -> DataFrame:
    """Tokenize the documents and pack each chunk of texts into one block.

    A block holds the text lengths, distinct word hashes, tokens as indices into those hashes, and training flags.
    Each text is padded with a boundary token at both ends. Hashes are sorted by descending frequency, because
    small indices compress well.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"], chunk_bytes)
        ):
            words = hash_words(rows["text"])
            tokens = np.insert(
                words.values.view(np.int64),
                np.repeat(words.bounds, 2)[1:-1],
                BOUNDARY_TOKEN,
            )
            encoded = pa.array(tokens).dictionary_encode()
            hashes = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            by_count = np.argsort(-np.bincount(indices), kind="stable")
            train_flags = (
                rows["training"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "tokens": [len(tokens) - len(rows)],
                    "train_tokens": [(words.lengths + 1)[train_flags].sum()],
                    "data": [
                        pack(
                            [
                                words.lengths + 2,
                                hashes[by_count],
                                np.argsort(by_count)[indices],
                                train_flags,
                            ]
                        )
                    ],
                }
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(
        "doc_id", F.col("text").cast("binary"), is_train.alias("training")
    )
    chunks = texts.mapInArrow(
        tokenize_batches,
        f"ids array<{id_type}>, tokens long, train_tokens long, data binary",
    )
    return materialize(
        chunks.withColumn("part", F.monotonically_increasing_id()),
        "part",
        bucket_count(chunks),
    )


def _vocabulary(hashed: DataFrame, shards: int) -> DataFrame:
    """Assign word ids by descending frequency within each shard, strided so they are unique across shards."""
    sharding = Sharding(shards, 1)

    def assign_ids(shard: int, columns: Columns) -> Columns:
        hashes, counts = columns
        return [
            hashes,
            np.argsort(np.argsort(-counts, kind="stable")) * shards + shard + 1,
        ]

    word_counts = flat_map_blocks(
        hashed,
        lambda chunk, data: sharding.deal(chunk, [data[1], np.bincount(data[2])]),
    )
    return sum_by_key(word_counts, 1, assign_ids)


def _encoded(hashed: DataFrame, vocabulary: DataFrame, shards: int) -> DataFrame:
    """Replace each chunk's word hashes with sorted word ids, then drop the materialized input chunks."""
    sharding = Sharding(shards, 1)
    lookups = look_up(
        vocabulary,
        flat_map_blocks(hashed, lambda chunk, data: sharding.deal(chunk, data[1:2])),
        1,
    )

    def encode(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        lengths, hashes, indices, train_flags = concat_blocks(chunk)
        ids, inverse = distinct(sharding.answers([hashes], responses, 1)[0])
        data = pack([lengths, ids, inverse[indices], train_flags])
        return pa.table({"part": chunk["part"], "ids": chunk["ids"], "data": [data]})

    schema = hashed.select("part", "ids", "data").schema
    chunks = store(
        hashed.groupBy("part")
        .cogroup(lookups.groupBy("part"))
        .applyInArrow(encode, schema)
    )
    drop_materialized(hashed)
    return chunks


def _extract_ngrams(chunk: Columns, order: int) -> list[NGrams]:
    """Extract an encoded chunk's n-grams for each n up to ``order``, without crossing document boundaries."""
    lengths, ids, tokens, _ = chunk
    levels = [NGrams([ids], tokens, None)]
    doc_starts = lengths_to_bounds(lengths)[:-1]
    bits = len(ids).bit_length()
    for _ in range(1, order):
        prefixes = np.roll(levels[-1].which, 1)
        prefixes[doc_starts] = -1
        # All tokens without a full context share the code 0, which sorts first and is then dropped.
        codes, inverse = distinct(((prefixes + 1) << bits | tokens) * (prefixes >= 0))
        contexts, last = (codes[1:] >> bits) - 1, codes[1:] & ((1 << bits) - 1)
        levels.append(
            NGrams(
                [*(column[contexts] for column in levels[-1].keys), ids[last]],
                inverse - 1,
                contexts,
            )
        )
    return levels


def _build_prediction_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask selecting every token in a chunk except each text's leading boundary token."""
    mask = np.ones(lengths.sum(), bool)
    mask[lengths_to_bounds(lengths)[:-1]] = False
    return mask


def _count_ngrams(chunks: DataFrame, sharding: Sharding) -> DataFrame:
    def count_chunk(chunk: int, data: Columns) -> pa.Table:
        keys, idx, _ = _extract_ngrams(data, sharding.key_width)[-1]
        lengths, _, _, train_flags = data
        counts = np.bincount(
            idx[
                _build_prediction_mask(lengths)
                & np.repeat(train_flags > 0, lengths)
                & (idx >= 0)
            ]
        )
        seen = np.flatnonzero(counts)
        return sharding.deal(chunk, [column[seen] for column in (*keys, counts)])

    return sum_by_key(flat_map_blocks(chunks, count_chunk), sharding.key_width)


def _compute_counts_of_counts(counts: DataFrame, max_count: int) -> list[int]:
    """Return a histogram of n-gram counts from 0 to ``max_count``; the last bin includes all larger counts."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["data"]):
            count_freqs = np.bincount(np.minimum(unpack(block.as_py())[-1], max_count))
            yield pa.record_batch(
                {"count": np.arange(len(count_freqs)), "grams": count_freqs}
            )

    histograms = counts.select("data").mapInArrow(
        compute_histograms, "count long, grams long"
    )
    count_freqs = dict(histograms.groupBy("count").sum("grams").collect())
    return [count_freqs.get(count, 0) for count in range(max_count + 1)]


def _add_backoff_masses(
    counts: DataFrame,
    higher: DataFrame,
    sharding: Sharding,
    discounts: Discounts,
    higher_discounts: Discounts,
) -> DataFrame:
    """Add each n-gram's reserved and covered mass, summed over the (n+1)-grams in ``higher`` that start with it."""
    suffix_counts = look_up(
        counts,
        flat_map_blocks(
            higher, lambda shard, data: sharding.deal(shard, _extract_suffixes(data)[0])
        ),
        1,
    )

    def sum_masses(shard: pa.Table, responses: pa.Table) -> pa.Table:
        *keys, ngram_counts = data = concat_blocks(shard)
        suffixes, inverse = _extract_suffixes(data)
        covered = discounts.kept(sharding.answers(suffixes, responses, 1)[0])[inverse]
        # Shards are sorted by key, so n-grams with the same context are contiguous and can be pre-aggregated here.
        starts = np.flatnonzero(
            np.append(True, np.any([np.diff(column) for column in keys[:-1]], axis=0))
        )
        sums = [
            sum_segments(mass, starts)
            for mass in (higher_discounts.withheld(ngram_counts), covered)
        ]
        contexts = [column[starts] for column in keys[:-1]]
        return sharding.deal(
            shard["part"][0].as_py(), [*contexts, np.zeros_like(starts), *sums]
        )

    masses = (
        higher.groupBy("part")
        .cogroup(suffix_counts.groupBy("part"))
        .applyInArrow(sum_masses, BLOCK_SCHEMA)
    )
    padded = flat_map_blocks(
        counts,
        lambda shard, data: sharding.deal(
            shard, [*data, *np.zeros((2, len(data[0])), np.int64)]
        ),
    )
    return sum_by_key(padded.union(masses), sharding.key_width)


def _extract_suffixes(ngram_counts: Columns) -> tuple[Columns, np.ndarray]:
    """Return the distinct suffixes (first token dropped) of a shard's n-grams, and each n-gram's suffix index."""
    codes, inverse = distinct(encode_row_keys(ngram_counts[1:-1]))
    rows = np.zeros(len(codes), np.int64)
    rows[inverse] = np.arange(len(inverse))
    return [column[rows] for column in ngram_counts[1:-1]], inverse


def _compute_probabilities(
    ngrams: list[NGrams],
    entries: list[Columns],
    discounts: list[Discounts],
    root_context: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's probability at the highest order in ``ngrams``, and the total mass of the context used.

    ``root_context`` holds the count and reserved mass of the empty context.
    """
    order, level = len(ngrams), ngrams[-1]
    discounted = discounts[order - 1].kept(entries[order - 1][0])
    if order == 1:
        total, reserved = _compute_context_masses(*root_context)
        return (np.where(discounted > 0, discounted, reserved) / total)[
            level.which
        ], np.full(len(level.which), total)

    lower_probs, lower_totals = _compute_probabilities(
        ngrams[:-1], entries, discounts, root_context
    )
    count, reserved, covered = entries[order - 2]
    total, reserved = _compute_context_masses(count, reserved)
    # Tokens with no n-gram of this order have index -1, which selects the appended zero.
    discounted, totals = (
        np.append(x, 0)[level.which]
        for x in (discounted, (total * (count > 0))[level.contexts])
    )
    probs = np.divide(discounted, totals, out=lower_probs, where=discounted > 0)
    unseen = np.flatnonzero((discounted == 0) & (totals > 0))
    contexts = level.contexts[level.which[unseen]]
    backoff_totals = lower_totals[unseen]
    probs[unseen] *= (
        reserved[contexts]
        / totals[unseen]
        * (backoff_totals / (backoff_totals - covered[contexts]))
    )
    return probs, np.where(totals > 0, totals, lower_totals)


def _compute_context_masses(
    count: np.ndarray | int, reserved: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total and reserved mass, adding a pseudocount of one where nothing was reserved."""
    pseudocount = np.where(reserved == 0, FIXED_POINT_SCALE, 0)
    return count * FIXED_POINT_SCALE + pseudocount, reserved + pseudocount
