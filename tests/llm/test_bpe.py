"""Tests for the BPE transducer, using tiktoken as the reference, and for streaming decoding."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.bpe import SPLIT_PATTERN, Tokenizer, Transducer, Utf8StreamDecoder
from gridtally.sources.tables import create_local_df
from tests.builders import rows
from tests.llm.corpus import make_documents_df, get_query_plan

BYTES = [bytes([byte]) for byte in range(256)]


def make_tiktoken_encoding(tokens, pattern=SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.fixture(scope="module")
def tokens():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return [base64.b64decode(line.split()[0]) for line in lines]


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_for_random_ranks_with_arc_eviction(seed):
    rng = random.Random(seed)
    tokens = BYTES + list(
        dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
        )
    )
    transducer = Transducer(tokens, max_arcs=40)
    reference = make_tiktoken_encoding(tokens, ".+")
    for text in ("".join(rng.choices("aab", k=rng.randint(1, 60))) for _ in range(60)):
        assert transducer.encode(text.encode()) == pack_token_ids(
            reference.encode_ordinary(text)
        )


@pytest.mark.parametrize(
    "piece",
    [b"-" * 3000, b"a" * 3000, b"internationalization" * 150],
    ids=["-", "a", "word"],
)
def test_transducer_emits_tokens_with_bounded_lookahead(tokens, piece):
    bytes_emitted = 0
    max_token_length = max(map(len, tokens))
    for bytes_read, output in enumerate(Transducer(tokens).outputs(piece), start=1):
        bytes_emitted += sum(
            len(tokens[rank]) for (rank,) in struct.iter_unpack("<I", output)
        )
        assert bytes_read - bytes_emitted <= 2 * max_token_length
    assert bytes_emitted == len(piece)


@settings(max_examples=500)
@given(
    st.lists(st.binary(max_size=3) | st.text(max_size=2).map(str.encode)).map(b"".join),
    st.integers(1, 4),
)
def test_stream_decoder_matches_full_decode_for_any_chunk_size(data, chunk_size):
    decoder = Utf8StreamDecoder()
    decoded_chunks = [
        decoder.feed(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    ]
    assert "".join(decoded_chunks) + decoder.finish() == data.decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokens):
    rng = random.Random(2)
    alphabet = [
        *" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000\ufeff\0'sté水😀١²_-́",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    texts = [
        None,
        "",
        " ",
        "x" * 20_000,
        "é😀 " * 9000,
        *("".join(rng.choices(alphabet, k=80)) for _ in range(200)),
    ]
    input_df = make_documents_df(
        spark, [(None, "twice"), (None, "twice"), *enumerate(texts)]
    )
    tokenizer = queries.load_tokenizer(spark)
    reference = make_tiktoken_encoding(tokens)
    encoded_df = input_df.withColumn("ids", tokenizer.encode(F.col("text")))
    actual = rows(encoded_df, "doc_id", "ids", tokenizer.decode(F.col("ids")))
    assert actual == [
        (doc_id, reference.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows(input_df)
    ]
    assert input_df.limit(0).select(tokenizer.encode(F.col("text"))).isEmpty()


def test_decode_replaces_unknown_ids_and_truncated_utf8(spark, tokens):
    input_rows = [
        (0, None),
        (1, [tokens.index(b"a"), -1, None, 10**6]),
        (2, [tokens.index(b"\xc3")]),
    ]
    decoded = queries.load_tokenizer(spark).decode(F.col("ids"))
    assert rows(
        create_local_df(spark, input_rows, "n int, ids array<int>"), "n", decoded
    ) == [(0, ""), (1, "a���"), (2, "�")]


def test_rejects_vocabulary_with_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer.from_rank_file(spark, str(tmp_path / "ranks"))


def test_token_digests_hashes_all_documents_in_one_pass(
    spark, data_dir, tokens, capsys
):
    reference = make_tiktoken_encoding(tokens)
    expected = []
    for doc_id, text in rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        token_ids = reference.encode_ordinary(text)
        hashes = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *hashes))
    digests_df = queries.token_digests(spark, data_dir)
    plan = get_query_plan(digests_df, capsys)
    assert plan.count("encode_and_decode(") == 1 and "Exchange" not in plan
    assert rows(digests_df) == expected
