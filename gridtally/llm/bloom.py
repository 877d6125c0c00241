"""Distributed Bloom filter construction, and filter cascades for exact membership tests."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.words import GOLDEN_GAMMA, lengths_to_bounds, mix64
from gridtally.scratch import materialize, short_lived

MAX_FILTER_BYTES = 64 << 20
DEEP_LEVEL_FPP = 1 / 32


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit keys, backed by a broadcast bit array."""

    bits: Broadcast
    probes: int

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask for ``keys``. False positives are possible, but false negatives are not."""
        words = self.bits.value
        candidates = np.arange(len(keys))
        for probe in range(self.probes):
            word_indices, bit_masks = _locate_bits(keys[candidates], probe, len(words))
            candidates = candidates[words[word_indices] & bit_masks != 0]
        might_contain = np.zeros(len(keys), bool)
        might_contain[candidates] = True
        return might_contain


def _locate_bits(
    keys: np.ndarray, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys.view(np.uint64) * GOLDEN_GAMMA + np.uint64(probe))
    return ((hashes >> np.uint64(6)) % np.uint64(num_words)).view(np.int64), np.uint64(
        1
    ) << (hashes & np.uint64(63))


def optimal_filter_bytes(num_keys: int, fpp: float) -> int:
    """Return the filter size in bytes for ``num_keys`` keys at false positive probability ``fpp``."""
    return 8 * max(1, math.ceil(-num_keys * math.log(fpp) / math.log(2) ** 2 / 64))


def build_bloom_filter(
    keys_df: DataFrame, num_keys: int, fpp: float, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter from the single long column of ``keys_df``, sized for about ``num_keys`` keys.

    The size is capped at ``max_bytes``. If the keys need more space, the false positive rate exceeds ``fpp``.
    """
    num_words = min(optimal_filter_bytes(num_keys, fpp), max_bytes) // 8
    num_probes = max(
        1, round(min(-math.log2(fpp), 64 * num_words / max(num_keys, 1) * math.log(2)))
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(num_words, np.uint64)
        for batch in batches:
            for probe in range(num_probes):
                np.bitwise_or.at(
                    words,
                    *_locate_bits(
                        batch.column(0).drop_null().to_numpy(), probe, num_words
                    ),
                )
        nonzero_indices = np.flatnonzero(words)
        yield pa.record_batch(
            {"word": nonzero_indices, "bits": words[nonzero_indices].view(np.int64)}
        )

    partial_filters_df = keys_df.mapInArrow(set_bits, "word long, bits long")
    merged = (
        partial_filters_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bits = np.zeros(num_words, np.uint64)
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return BloomFilter(keys_df.sparkSession.sparkContext.broadcast(bits), num_probes)


@dataclass(frozen=True)
class BloomFilterCascade:
    """An exact membership test for keys from a known universe (Larisch et al., "CRLite", 2017).

    Level 0 holds the member keys, level 1 the false positives of level 0, level 2 the members that are false
    positives of level 1, and so on until a level has no false positives. A key is a member if it passes an odd
    number of consecutive levels, starting at level 0.
    """

    levels: tuple[BloomFilter, ...]

    def lists(self, keys: Column) -> Column:
        """Map an array of string keys from the universe to an array of membership flags."""

        @F.arrow_udf("array<boolean>")
        def is_member(hash1: pa.Array, hash2: pa.Array) -> pa.Array:
            depths = self.depths(hash1.flatten().to_numpy(), hash2.flatten().to_numpy())
            offsets = lengths_to_bounds(hash1.value_lengths().fill_null(0).to_numpy())
            return pa.ListArray.from_arrays(offsets.astype(np.int32), depths % 2 == 1)

        return is_member(
            F.transform(keys, _first_hash), F.transform(keys, _second_hash)
        )

    def depths(self, hash1: np.ndarray, hash2: np.ndarray) -> np.ndarray:
        """Count the consecutive levels that each key passes, given its two hashes."""
        depths = np.zeros(len(hash1), np.int64)
        candidates = np.arange(len(hash1))
        for depth, level in enumerate(self.levels):
            candidates = candidates[
                level.admits(
                    _hash_for_level(hash1[candidates], hash2[candidates], depth)
                )
            ]
            depths[candidates] += 1
        return depths


def _first_hash(key: Column) -> Column:
    return F.xxhash64(F.lit(1), key)


def _second_hash(key: Column) -> Column:
    return F.xxhash64(F.lit(2), key)


def _hash_for_level(hash1: np.ndarray, hash2: np.ndarray, depth: int) -> np.ndarray:
    """Rehash the 128-bit keys with a per-level salt so that false positives are independent across levels."""
    return (
        mix64(hash1.view(np.uint64) + np.uint64(depth)) ^ hash2.view(np.uint64)
    ).view(np.int64)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilterCascade | None:
    """Build a cascade from the string column ``key`` of ``members_df`` that is exact for keys in ``universe_df``.

    Return None if it would exceed ``max_bytes``. The universe is scanned without a full shuffle: only its
    distinct keys that pass level 0 are shuffled, and there are about as many of those as there are members.
    """
    hash_cols = _first_hash(F.col("key")).alias("first"), _second_hash(
        F.col("key")
    ).alias("second")
    cascade = BloomFilterCascade(())
    with short_lived():
        include_df = materialize(members_df.select(*hash_cols).distinct())
        exclude_df, num_keys = universe_df.select(*hash_cols), include_df.count()
        universe_size = exclude_df.agg(F.approx_count_distinct("first")).first()[0]
        fpp = min(0.5, math.sqrt(2) * num_keys / max(universe_size, 1))
        while num_keys:
            level_bytes = optimal_filter_bytes(num_keys, fpp)
            if (max_bytes := max_bytes - level_bytes) < 0:
                return None
            level = build_bloom_filter(
                _to_level_keys(include_df, len(cascade.levels)),
                num_keys,
                fpp,
                level_bytes,
            )
            cascade = BloomFilterCascade((*cascade.levels, level))
            include_df, exclude_df = (
                materialize(
                    _filter_by_cascade(exclude_df, cascade)
                    .distinct()
                    .subtract(include_df)
                ),
                include_df,
            )
            num_keys, fpp = include_df.count(), DEEP_LEVEL_FPP
    return cascade


def _to_level_keys(hashes_df: DataFrame, depth: int) -> DataFrame:
    @F.arrow_udf("long")
    def compute_level_key(hash1: pa.Array, hash2: pa.Array) -> pa.Array:
        return pa.array(_hash_for_level(hash1.to_numpy(), hash2.to_numpy(), depth))

    return hashes_df.select(compute_level_key("first", "second").alias("key"))


def _filter_by_cascade(hashes_df: DataFrame, cascade: BloomFilterCascade) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depths = cascade.depths(
                batch["first"].to_numpy(), batch["second"].to_numpy()
            )
            yield batch.filter(depths == len(cascade.levels))

    return hashes_df.mapInArrow(filter_batches, hashes_df.schema)
