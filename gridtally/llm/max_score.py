"""Exact top-k inner-product search using MaxScore (Turtle and Flood, 1995).

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task builds an
inverted index for one shard and runs one query block against it; the top hits of all shards are then merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_SCORE = 2.0**62


def quantize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Quantize dense vectors for search: each dimension becomes a term with weight ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.where(is_finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda _, dimension: dimension).alias("terms"),
        F.transform(vector, lambda x: F.floor(scale * x)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    task_postings: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` rows of ``corpus`` by inner product, as (query_id, rank, id, score).

    Both inputs have a long ``id`` and two integer arrays: ``terms`` (distinct within a row) and ``weights``
    (possibly negative). A row that shares no term with the query scores 0. Ties are broken by ascending id.
    Rows with a null id, array or array element are dropped. Duplicate corpus rows are separate candidates, queries
    are deduplicated, and other columns are ignored. Weights that could overflow 64-bit scores raise an error.
    Each shard and each query block holds about ``task_postings`` weights.
    """
    queries, corpus = _filter_valid_vectors(queries).distinct(), _filter_valid_vectors(
        corpus
    )
    blocks, shards = (
        _compute_num_partitions(df, task_postings) for df in (queries, corpus)
    )
    # Split small inputs into extra query blocks to keep all cores busy.
    blocks = max(blocks, corpus.sparkSession.sparkContext.defaultParallelism // shards)

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.empty((0, 4), np.int64)]
        if query_block.num_rows and shard.num_rows:
            index = ShardIndex(shard)
            for query in query_block.select(
                ["id", "version", "terms", "weights"]
            ).to_pylist():
                ids, scores = index.search(
                    query["terms"],
                    query["weights"],
                    k,
                    query["id"] if skip_own_id else None,
                )
                results.append(
                    np.column_stack(
                        np.broadcast_arrays(query["id"], query["version"], ids, scores)
                    )
                )
        return pa.table(
            list(np.concatenate(results).T), ["query_id", "version", "id", "score"]
        )

    query_blocks = queries.withColumns(
        {"block": _hash_partition_id(blocks), "version": F.xxhash64("terms", "weights")}
    )
    query_blocks = query_blocks.withColumn(
        "shard", _explode_partition_ids(shards)
    ).groupBy("block", "shard")
    corpus_shards = (
        corpus.withColumn("shard", _hash_partition_id(shards))
        .withColumn("block", _explode_partition_ids(blocks))
        .groupBy("block", "shard")
    )
    hits = query_blocks.cogroup(corpus_shards).applyInArrow(
        search, "query_id long, version long, id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    pair_is_valid = F.zip_with(
        "terms", "weights", lambda term, weight: term.isNotNull() & weight.isNotNull()
    )
    columns = (F.col(name).alias(name) for name in ("id", "terms", "weights"))
    return vectors.where(
        F.col("id").isNotNull() & ~F.array_contains(pair_is_valid, False)
    ).select(*columns)


def _compute_num_partitions(vectors: DataFrame, postings_per_partition: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(F.size("terms") + 1)).first()[0] or 1)
        / postings_per_partition
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id", "weights"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


class ShardIndex:
    """Inverted index of one shard, mapping each term to a posting list of rows and weights sorted by id."""

    def __init__(self, shard: pa.Table) -> None:
        shard = shard.sort_by("id").combine_chunks()
        terms = pc.list_flatten(shard["terms"]).to_numpy()
        by_term = np.argsort(terms, kind="stable")
        self.ids = shard["id"].to_numpy()
        self.rows = pc.list_parent_indices(shard["terms"]).to_numpy()[by_term]
        self.weights = (
            pc.list_flatten(shard["weights"]).to_numpy().astype(np.int64)[by_term]
        )
        self.terms, starts, lengths = np.unique(
            terms[by_term], return_index=True, return_counts=True
        )
        self.lists = [
            slice(start, start + length)
            for start, length in zip(starts.tolist(), lengths.tolist())
        ]
        self.heaviest = np.array(
            [span.start + self.weights[span].argmax() for span in self.lists], np.int64
        )
        self.lightest = np.array(
            [span.start + self.weights[span].argmin() for span in self.lists], np.int64
        )
        self.keys = (
            np.repeat(np.arange(len(starts)), lengths) * len(self.ids) + self.rows
        )
        self.largest_weight = np.abs(self.weights.astype(float)).max(initial=0)
        self.postings_read = 0

    def search(
        self, terms: list[int], weights: list[int], k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the top ``k`` rows."""
        list_ids, weights, top_rows, bounds = self._ranked_terms(
            np.array(terms, np.int64), np.array(weights, np.int64)
        )
        is_eligible = self.ids != exclude_id
        # suffix_bounds[i] is an upper bound on the combined score contribution of terms i and later.
        suffix_bounds = np.append(np.cumsum(bounds[::-1])[::-1], 0)

        def kth_score(rows: np.ndarray) -> float:
            scores = weights @ self._probe(list_ids[:, None], rows[is_eligible[rows]])
            return np.sort(scores)[-k] if len(scores) >= k else -math.inf

        # Terms that together cannot reach the threshold are non-essential: their posting lists are never traversed.
        first_postings = (
            self.rows[self.lists[list_ids[0]]][: k + 1] if len(list_ids) else top_rows
        )
        threshold = kth_score(np.union1d(top_rows, first_postings))
        num_essential = int(np.count_nonzero(suffix_bounds[:-1] >= threshold))
        scores = np.zeros(len(self.ids), np.int64)
        for postings, weight in zip(
            (self.lists[list_id] for list_id in list_ids[:num_essential]), weights
        ):
            np.add.at(scores, self.rows[postings], weight * self.weights[postings])
            self.postings_read += postings.stop - postings.start

        rows = np.flatnonzero(
            is_eligible & (scores + suffix_bounds[num_essential] >= threshold)
        )
        scores = scores[rows]
        if len(rows) > k:
            threshold = max(
                threshold, kth_score(rows[np.argpartition(scores, -k)[-k:]])
            )
        for i in range(num_essential, len(list_ids)):
            is_competitive = scores + suffix_bounds[i] >= threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive] + weights[i] * self._probe(
                list_ids[i], rows
            )
        top_indices = np.lexsort((rows, -scores))[:k]
        return self.ids[rows[top_indices]], scores[top_indices]

    def _ranked_terms(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query's posting list ids, weights, top row per list and score bounds, by descending bound."""
        list_ids = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, side="right") > list_ids
        list_ids = list_ids[is_indexed]
        weights = weights[is_indexed]
        if np.abs(weights.astype(float)).sum() * self.largest_weight >= MAX_SCORE:
            raise OverflowError("these weights are too large for 64-bit scores")
        top_postings = np.where(
            weights > 0, self.heaviest[list_ids], self.lightest[list_ids]
        )
        bounds = np.maximum(weights * self.weights[top_postings], 0)
        order = np.argsort(-bounds, kind="stable")
        return (
            list_ids[order],
            weights[order],
            self.rows[top_postings][order],
            bounds[order],
        )

    def _probe(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of ``rows`` in the given posting lists by binary search, returning 0 if absent."""
        lookup_keys = list_ids * len(self.ids) + rows
        positions = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        self.postings_read += lookup_keys.size
        return np.where(self.keys[positions] == lookup_keys, self.weights[positions], 0)
