"""Test word hashing, batch slicing, and the packing and key lookup of integer tables."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm.sharded import build_row_lookup, pack, encode_row_keys, unpack
from gridtally.llm.words import iter_batch_slices, hash_words
from tests.llm.corpus import words_of


@settings(max_examples=200)
@given(
    st.lists(
        st.none() | st.text("aAbÉé\0 \t\n\x0b\x1c\xa0" + "a" * 12, max_size=60),
        max_size=8,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in words_of(text)]
    assert hashed.lengths.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, hashed.values)))
        == len(set(words))
        == len(set(hashed.values))
    )


def test_long_words_with_swapped_halves_hash_differently():
    first, second = "a" * 8, "b" * 8
    assert (
        len(
            set(
                hash_words(
                    pa.array([f"{first}{second} {second}{first} {first}{second}\0"])
                ).values
            )
        )
        == 3
    )


def test_batch_slices_cover_every_row_exactly_once():
    texts = pa.array(["a" * size for size in (3, 0, 50, 4, 4, 4, 1)] + [None])
    slices = list(iter_batch_slices(texts, 10))
    assert len(slices) > 2 and [
        row for row_slice in slices for row in range(row_slice.start, row_slice.stop)
    ] == list(range(8))
    assert not list(iter_batch_slices(texts[:0]))


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 70_000), max_size=9),
        max_size=4,
    )
)
def test_pack_unpack_round_trips_columns(columns):
    assert [column.tolist() for column in unpack(pack(columns))] == columns


def test_key_encoding_preserves_order_and_uniqueness_beyond_64_bits():
    keys = list(np.random.default_rng(0).choice([0, 1, 2**40, 2**40 + 1], (3, 200)))
    sorted_by_code = [
        row for _, row in sorted(set(zip(encode_row_keys(keys), zip(*keys))))
    ]
    assert sorted_by_code == sorted(set(zip(*keys))) and len(sorted_by_code) == len(
        set(encode_row_keys(keys))
    )


@settings(max_examples=100)
@given(st.sets(st.tuples(*[st.sampled_from([0, 1, 5, 2**40])] * 3)))
def test_row_lookup_is_exact_for_any_key_width(keys):
    stored_keys = sorted(keys)
    lookup_keys = list(product([0, 1, 2, 5, 2**40, 2**41], repeat=3))
    lookup_rows = build_row_lookup(
        list(np.array(stored_keys, np.int64).reshape(-1, 3).T)
    )
    assert lookup_rows(list(np.array(lookup_keys).T)).tolist() == [
        stored_keys.index(key) if key in keys else -1 for key in lookup_keys
    ]
