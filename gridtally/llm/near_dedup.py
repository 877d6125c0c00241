"""Near-duplicate document clustering using MinHash LSH with tensored banding.

Standard banding needs ``tables * rows`` minhashes. Here two collections of ``halves`` half-keys are computed, and
each pair of a left and a right half-key is an LSH table key (Andoni and Indyk, 2006). So 324 tables of six rows
need 108 minhashes instead of 1,944, with a false negative rate of five in a million at similarity 0.8.

Candidates are verified on their full shingle sets, without enumerating all pairs in a bucket. Identical sets are
deduplicated first. Each bucket member is then compared with the bucket's leader. That comparison also gives an
upper bound on the overlap of two members with the same leader, so only the unconnected pairs that could still
meet the similarity threshold are compared as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.bloom import build_bloom_filter
from gridtally.llm.words import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_bounds,
    mix64,
    iter_batch_slices,
    hash_windows,
    hash_words,
)
from gridtally.operators.connected import connected_components
from gridtally.scratch import drop_materialized, materialize

CANDIDATE_FILTER_FPP = 0.002


@dataclass(frozen=True)
class Settings:
    """Configuration for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-grams have a Jaccard similarity of at least ``percent``.
    Each collection has ``halves`` half-keys of ``half_rows`` minhashes. ``task_links`` is the target number of
    edges per connected components task. A leader's members are checked against its components in blocks of
    about ``block_components``.
    """

    shingle_words: int = 5
    percent: int = 80
    halves: int = 18
    half_rows: int = 3
    task_links: int = 1 << 20
    block_components: int = 256

    def linked(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets of these sizes with ``overlap`` shared elements meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def near_duplicate_groups(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are stored as 64-bit hashes. A text with
    too few words yields one shingle. A null or wordless text has no shingles and matches nothing. A row with a
    null id also matches nothing, and is kept. Rows that share an id are treated as one document with the matches
    of all its texts. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    signatures = materialize(_compute_signatures(texts, settings))
    distinct_sets = materialize(
        signatures.where(F.col("doc_id").isNotNull() & (F.col("size") > 0))
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), F.first("halves").alias("halves"))
    )
    leader_pairs = _find_bucket_leaders(distinct_sets)
    sets = _materialize_shingle_sets(texts, leader_pairs, settings)
    compared = materialize(_compute_pair_overlap(leader_pairs, sets, "leader"))
    is_match = settings.linked(F.col("common"), F.col("size"), F.col("other_size"))
    star_edges = _find_components(
        compared.where(is_match).select("id", "leader"), settings
    )
    new_edges = _compute_pair_overlap(
        pairs_within_reach(compared, star_edges, settings), sets, "other"
    ).where(is_match)
    components = _find_components(
        materialize(new_edges.select("id", "other")).union(star_edges), settings
    )

    component = F.coalesce("component", "id").alias("component")
    set_components = materialize(
        distinct_sets.join(components, "id", "left").select("fingerprint", component)
    )
    drop_materialized(
        distinct_sets, leader_pairs, sets, compared, star_edges, components
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")
    )
    return signatures.join(set_components, "fingerprint", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def remove_near_duplicates(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Deduplicate ``documents``, keeping the minimum id in each group of near duplicates."""
    duplicates = materialize(
        near_duplicate_groups(documents, settings)
        .where(~F.col("kept"))
        .select("doc_id")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "anti"
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = hash_words(texts)
    windows, is_shingle = hash_windows(words, shingle_words)
    is_shingle[words.bounds[:-1][words.lengths > 0]] = True
    shingles = windows.where(is_shingle)
    for row in shingles.rows():
        row.sort()
    is_new = np.append(True, shingles.values[1:] != shingles.values[:-1])[
        : len(shingles.values)
    ]
    is_new[shingles.bounds[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_new)


def compute_half_keys(sets: RaggedArray, settings: Settings) -> RaggedArray:
    """Compute the LSH half-keys of each non-empty set. Left half-keys are even and right half-keys are odd."""
    non_empty = sets.lengths > 0
    num_keys = 2 * settings.halves
    values = sets.values.astype(np.uint32)
    starts = sets.bounds[:-1][non_empty]
    # The shingle hashes are already random, so an odd multiplier is enough to get a new permutation.
    multipliers = mix64(
        np.arange(1, num_keys * settings.half_rows + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    keys = np.tile(np.arange(num_keys, dtype=np.uint64), (len(starts), 1))
    for row in multipliers.reshape(settings.half_rows, num_keys):
        keys = mix64(
            keys * GOLDEN_GAMMA
            + np.column_stack(
                [np.minimum.reduceat(values * factor, starts) for factor in row]
            )
        )
    keys = (keys << np.uint64(1)) | (np.arange(num_keys) >= settings.halves)
    return RaggedArray(keys.ravel(), lengths_to_bounds(non_empty * num_keys))


def _compute_signatures(texts: DataFrame, settings: Settings) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            sets = compute_shingle_sets(rows["text"], settings.shingle_words)
            fingerprints = [xxhash.xxh3_128_digest(row) for row in sets.rows()]
            columns = [
                rows["doc_id"],
                sets.lengths,
                fingerprints,
                compute_half_keys(sets, settings).to_arrow(),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "fingerprint", "halves"])

    return texts.mapInArrow(
        hash_batches, "doc_id long, size long, fingerprint binary, halves array<long>"
    )


def _find_bucket_leaders(distinct_sets: DataFrame) -> DataFrame:
    """Return the distinct pairs of an ``id`` and the ``leader`` of an LSH bucket that contains it.

    A half-key unique to one set cannot be part of a shared table key, so most sets are pruned before bucketing.
    The leader is the member with the most frequent half-keys, which is the one closest to its cluster's center.
    """
    half_keys = distinct_sets.select("id", F.explode("halves").alias("half"))
    shared_keys = materialize(half_keys.groupBy("half").count().where("count > 1"))
    is_right = F.col("half").bitwiseAND(1) == 1
    candidates = materialize(
        half_keys.join(shared_keys, "half")
        .groupBy("id")
        .agg(
            F.collect_set(F.when(~is_right, F.col("half"))).alias("left"),
            F.collect_set(F.when(is_right, F.col("half"))).alias("right"),
            F.sum("count").alias("spread"),
        )
    )
    members = candidates.withColumn("left", F.explode("left")).withColumn(
        "right", F.explode("right")
    )
    members = members.select(
        F.xxhash64("left", "right").alias("bucket"), "id", "spread"
    )
    leader = F.min(F.struct(-F.col("spread"), "id"))["id"].alias("leader")
    buckets = materialize(
        members.groupBy("bucket")
        .agg(leader, F.count("*").alias("members"))
        .where("members > 1")
    )
    leader_pairs = materialize(
        members.join(buckets, "bucket")
        .where("id != leader")
        .select("id", "leader")
        .distinct()
    )
    drop_materialized(shared_keys, candidates, buckets)
    return leader_pairs


def _materialize_shingle_sets(
    texts: DataFrame, pairs: DataFrame, settings: Settings
) -> DataFrame:
    """Materialize the full shingle sets of the documents in ``pairs``.

    A Bloom filter selects them without a shuffle, so the result may include a few false positives.
    """
    ids = pairs.select(F.explode(F.array(*pairs.columns)))
    candidate_filter = build_bloom_filter(ids, ids.count(), CANDIDATE_FILTER_FPP)

    def shingle_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(candidate_filter.admits(batch["doc_id"].to_numpy()))
            for rows in (
                batch[row_slice] for row_slice in iter_batch_slices(batch["text"])
            ):
                shingles = compute_shingle_sets(
                    rows["text"], settings.shingle_words
                ).to_arrow()
                yield pa.record_batch({"id": rows["doc_id"], "shingles": shingles})

    sets = texts.where(F.col("doc_id").isNotNull()).mapInArrow(
        shingle_candidates, "id long, shingles array<long>"
    )
    return materialize(sets.where(F.size("shingles") > 0))


def _compute_pair_overlap(
    pairs: DataFrame, sets: DataFrame, other_col: str
) -> DataFrame:
    """Compute each pair's set sizes, intersection size (``common``) and shingles only in ``id`` (``outside``)."""
    joined = pairs.join(sets, "id").join(
        sets.toDF(other_col, "other_shingles"), other_col
    )
    pair_stats = joined.select(
        "id",
        other_col,
        F.size("shingles").cast("long").alias("size"),
        F.size("other_shingles").cast("long").alias("other_size"),
        F.array_except("shingles", "other_shingles").alias("outside"),
    )
    return pair_stats.withColumn("common", F.col("size") - F.size("outside"))


def pairs_within_reach(
    compared: DataFrame, components: DataFrame, settings: Settings
) -> DataFrame:
    """Return unconnected pairs of members with the same leader whose overlap upper bound meets the threshold.

    Two members share at most the smaller ``common`` of the leader's shingles. Outside the leader's set, they share
    at most the smaller ``extra``: the number of a member's outside shingles that also occur in another member. The
    bound is checked against a whole component before its members, so pruning a large group takes one comparison.
    """
    outside_shingles = compared.select(
        "leader", "id", F.explode("outside").alias("shingle")
    )
    id_ranges = outside_shingles.groupBy("leader", "shingle").agg(
        F.min("id").alias("id"), F.max("id").alias("last")
    )
    unshared_counts = (
        id_ranges.where("id = last")
        .groupBy("leader", "id")
        .agg(F.count("*").alias("private"))
    )
    members = materialize(
        compared.groupBy("leader", "id")
        .agg(
            F.min("size").alias("size"),
            F.max("common").alias("common"),
            F.expr("sum(size - common) AS extra"),
        )
        .join(unshared_counts, ["leader", "id"], "left")
        .withColumn("extra", F.col("extra") - F.coalesce("private", F.lit(0)))
        .where(
            100 * (F.col("common") + F.col("extra")) >= settings.percent * F.col("size")
        )
        .join(components, "id", "left")
        .select(
            "leader",
            F.coalesce("component", "id").alias("component"),
            "id",
            "size",
            "common",
            "extra",
        )
    )
    bounds = members.groupBy("leader", "component").agg(
        F.min("size"), F.max("common"), F.max("extra")
    )
    other_bounds = materialize(
        bounds.toDF(
            "leader", "other_component", "other_size", "other_common", "other_extra"
        )
    )
    other_members = members.toDF(
        "leader",
        "other_component",
        "other",
        "other_size",
        "other_common",
        "other_extra",
    )
    candidate_components = _find_candidate_components(members, other_bounds, settings)
    pairs = candidate_components.join(other_members, ["leader", "other_component"])
    return pairs.where(_may_meet_threshold(settings)).select("id", "other").distinct()


def _find_candidate_components(
    members: DataFrame, bounds: DataFrame, settings: Settings
) -> DataFrame:
    """Pair each member with every lower-id ``other_component`` of its leader that could meet the threshold.

    The join is salted to handle skew: a leader's components are hashed into blocks and its members are replicated
    to each block, spreading a leader with many components over many tasks. A leader with few components has one
    block and needs no replication.
    """
    block_count = F.ceil(F.count("*") / settings.block_components).alias("blocks")
    skewed_keys = materialize(
        bounds.groupBy("leader").agg(block_count).where("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    salted = bounds.join(skewed_keys, "leader", "left").withColumn(
        "block", F.pmod(F.xxhash64("other_component"), num_blocks)
    )
    repartitioned = members.join(skewed_keys, "leader", "left").repartition("id")
    replicated = repartitioned.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    # A broadcast join would process all of a leader's blocks in the few tasks that read its members.
    joined = replicated.drop("blocks").join(
        salted.drop("blocks").hint("shuffle_hash"), ["leader", "block"]
    )
    candidates = joined.where(
        (F.col("component") > F.col("other_component")) & _may_meet_threshold(settings)
    )
    return candidates.select(*members.columns, "other_component")


def _may_meet_threshold(settings: Settings) -> Column:
    max_overlap = F.least("common", "other_common") + F.least("extra", "other_extra")
    return settings.linked(max_overlap, F.col("size"), F.col("other_size"))


def _find_components(edges: DataFrame, settings: Settings) -> DataFrame:
    """Map each ``id`` to the minimum id of its connected ``component``, omitting the minimum id itself.

    Each task contracts a bounded partition of the edges, then star contraction merges components across partitions.
    """
    edges = edges.toDF("high", "low")
    num_partitions = max(1, math.ceil(edges.count() / settings.task_links))

    def contract_edges(partition: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([partition["high"], partition["low"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return pa.table({"high": nodes, "low": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    partitioned = edges.withColumn(
        "share", F.pmod(F.xxhash64("high", "low"), F.lit(num_partitions))
    )
    stars = partitioned.groupBy("share").applyInArrow(
        contract_edges, "high long, low long"
    )
    return materialize(
        (stars if num_partitions == 1 else connected_components(stars)).toDF(
            "id", "component"
        )
    )
