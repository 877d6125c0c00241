"""Executor-side helpers for representing texts as arrays of 64-bit word hashes."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = string.whitespace.encode()
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation.encode()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        ]

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to Arrow lists of signed longs, which is how Spark stores hashes."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def lengths_to_bounds(lengths: Iterable[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its row, as a flat array."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def iter_batch_slices(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``target_bytes`` each, to bound working memory."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(ends // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return (slice(start, stop) for start, stop in pairwise(bounds) if stop > start)


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> RaggedArray:
    """Tokenize each text and hash its ASCII-lowercased words. A null text produces an empty row."""
    translation_table = bytes(
        32 if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *raw_texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != 32
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_bounds[0::2]
    lengths = word_bounds[1::2] - word_bounds[0::2]

    # A word's hash is the sum of the hashes of its 8-byte chunks, each salted with the remaining byte count.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * (8 - np.minimum(remaining_bytes, 8))).view(np.uint64)
        return mix64(
            (uint64_view[offsets] << excess_bits)
            + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    if len(long_word_idx := np.flatnonzero(lengths > 8)):
        extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        chunk_offsets = 8 * (positions_within_rows(extra_chunk_counts) + 1)
        extra_hashes = hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_word_idx] += np.add.reduceat(
            extra_hashes, lengths_to_bounds(extra_chunk_counts)[:-1]
        )
    return RaggedArray(
        hashes,
        np.searchsorted(
            starts, lengths_to_bounds([len(text) + 1 for text in raw_texts])
        ),
    )


def hash_windows(
    words: RaggedArray, window_size: int
) -> tuple[RaggedArray, np.ndarray]:
    """Hash the sliding window of ``window_size`` words starting at each word, truncated at the end of its row.

    Return the hashes and a mask of the full-length windows.
    """
    num_words = len(words.values)
    remaining_words = np.repeat(words.bounds[1:], words.lengths) - np.arange(num_words)
    padded = np.concatenate([words.values, np.zeros(window_size, np.uint64)])
    hashes = words.values
    for offset in range(1, window_size):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + num_words] * (
            remaining_words > offset
        )
    return RaggedArray(mix64(hashes), words.bounds), remaining_words >= window_size
