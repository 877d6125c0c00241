"""Byte-level byte-pair encoding (BPE) using a finite-state transducer, with streaming decoding.

The bytes on either side of a token boundary are encoded independently. Regardless of later input, the final
token sequence therefore starts with the encoding of some prefix of the bytes read so far, where the remaining
suffix could still be extended into a token. These prefixes give the candidate tokenizations. The transducer
emits the tokens common to all candidates and keeps the remaining bytes as its state. For a fixed vocabulary
this lookahead is bounded (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The full automaton
would be huge, so each arc is determinised lazily on first use.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.words import lengths_to_bounds, iter_batch_slices

# Pre-tokenization regex of the public 50k byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 << 20
DECODE_STEP_TOKENS = 4096
MAX_CACHED_MERGES = 50_000
NO_MERGE = 1 << 32
END_OF_PIECE = 256
REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Transducer:
    """A lazily built deterministic transducer from bytes to token ids, packed as little-endian 32-bit integers.

    The arc cache is reset once it reaches about ``max_arcs`` entries.
    """

    def __init__(self, tokens: list[bytes | None], max_arcs: int = 400_000) -> None:
        self._tokens, self._max_arcs = tokens, max_arcs
        self._ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self._openings = {
            token[:length] for token in self._ranks for length in range(len(token))
        }
        self._forget()

    def _forget(self) -> None:
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._states, self._pending = {b"": 0}, {0: b""}
        self._encodings: dict[bytes, tuple[int, ...]] = {}

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece as packed token ids. A piece found in the vocabulary maps directly to that token."""
        if piece in self._ranks:
            return struct.pack("<I", self._ranks[piece])
        return b"".join(self.outputs(piece))

    def outputs(self, piece: bytes) -> Iterator[bytes]:
        """Yield the packed token ids emitted after each byte of ``piece`` and at its end."""
        state = 0
        for symbol in (*piece, END_OF_PIECE):
            state, output = self._arcs.get(state + symbol) or self._new_arc(
                state, symbol
            )
            yield output

    def _new_arc(self, state: int, symbol: int) -> tuple[int, bytes]:
        pending = self._pending[state]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._state(pending)
        if symbol == END_OF_PIECE:
            output_ids = self._merged(pending)
        else:
            pending += bytes((symbol,))
            split_points = [
                pos
                for pos in range(len(pending) + 1)
                if pending[pos:] in self._openings
            ]
            output_ids = commonprefix(
                [self._merged(pending[:pos]) for pos in split_points]
            )
        consumed = sum(len(self._tokens[rank]) for rank in output_ids)
        arc = self._arcs[state + symbol] = self._state(pending[consumed:]), struct.pack(
            f"<{len(output_ids)}I", *output_ids
        )
        return arc

    def _state(self, pending: bytes) -> int:
        """Get or create a state id. Ids are multiples of the alphabet size, so state + symbol is a unique arc key."""
        state = self._states.setdefault(pending, len(self._states) * (END_OF_PIECE + 1))
        self._pending.setdefault(state, pending)
        return state

    def _merged(self, data: bytes) -> tuple[int, ...]:
        """Apply BPE merges to a short byte string, lowest rank first and leftmost first on ties."""
        if data not in self._encodings:
            if len(self._encodings) >= MAX_CACHED_MERGES:
                self._encodings.clear()
            parts = [data[pos : pos + 1] for pos in range(len(data))]
            while ranks := [
                self._ranks.get(left + right, NO_MERGE)
                for left, right in pairwise(parts)
            ]:
                if (min_rank := min(ranks)) == NO_MERGE:
                    break
                pos = ranks.index(min_rank)
                parts[pos : pos + 2] = [self._tokens[min_rank]]
            self._encodings[data] = tuple(self._ranks[part] for part in parts)
        return self._encodings[data]


class _PieceCache(dict):
    """A cache of the transducer's output for recent pieces, since most words in a corpus repeat."""

    def __init__(self, transducer: Transducer, capacity: int = 200_000) -> None:
        self._transducer = transducer
        self._capacity = capacity

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._capacity:
            self.clear()
        ids = self[piece] = self._transducer.encode(piece.encode())
        return ids


class Utf8StreamDecoder:
    """An incremental UTF-8 decoder that handles tokens ending in the middle of a character.

    The bytes of an incomplete character are buffered between calls. Invalid sequences become U+FFFD.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the complete characters, buffering any incomplete trailing sequence."""
        data = self._held + data
        num_pending = 0
        num_missing = 0
        # Every lead byte resets the decoder, so the last three bytes determine its state.
        for byte in data[-3:]:
            if 0xC2 <= byte <= 0xF4:
                num_pending = 1
                num_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and num_missing > 1:
                num_pending = num_pending + 1
                num_missing = num_missing - 1
            else:
                num_pending, num_missing = 0, 0
        complete, self._held = (
            data[: len(data) - num_pending],
            data[len(data) - num_pending :],
        )
        return complete.decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at end of stream, returning U+FFFD for a truncated character or else an empty string."""
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")


@dataclass(frozen=True)
class Tokenizer:
    """BPE encoding and decoding as column expressions. Both work row by row and require no shuffle."""

    tokens: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a tokenizer from a local file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            content = file.read(MAX_VOCABULARY_BYTES + 1)
        if len(content) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        lines = (line.split() for line in content.splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if len({token for token in tokens.values() if len(token) == 1}) < 256:
            raise ValueError(f"{path} does not have a token for every byte")
        return cls(
            spark.sparkContext.broadcast(
                [tokens.get(rank) for rank in range(max(tokens) + 1)]
            ),
            pattern,
        )

    def encode(self, text: Column) -> Column:
        """Encode text of any length as token ids, processing each match of the split pattern independently.

        There are no special tokens. Null or empty text gives an empty array; invalid UTF-8 is treated as U+FFFD.
        """

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in every expression that uses its result.
        return encode.asNondeterministic()(_sanitize_text(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. A null array gives ``''``; unknown ids and truncated characters give U+FFFD."""

        @F.arrow_udf("string")
        def decode(rows: pa.Array) -> pa.Array:
            return _decode_batch(rows, self._vocabulary())

        return decode(F.coalesce(ids, F.array().cast("array<int>")))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in a single Python worker, returning a struct of ``ids`` and ``decoded``."""

        @F.arrow_udf("struct<ids array<int>, decoded string>")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = self._vocabulary()
            for ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [ids, _decode_batch(ids, vocabulary)], ["ids", "decoded"]
                )

        return encode_and_decode.asNondeterministic()(_sanitize_text(text))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Attach the cache to the broadcast to reuse arcs: a worker retains it for as long as its tasks use it.
        if not hasattr(self.tokens, "recent_pieces"):
            self.tokens.recent_pieces = _PieceCache(Transducer(self.tokens.value))
        split = regex.compile(self.pattern).findall
        encode_piece = self.tokens.recent_pieces.__getitem__
        for texts in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch)
        ):
            packed_ids = [
                b"".join(map(encode_piece, split(text, concurrent=False)))
                for text in texts.to_pylist()
            ]
            offsets = lengths_to_bounds([len(ids) // 4 for ids in packed_ids]).astype(
                np.int32
            )
            yield pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed_ids), "<i4")
            )

    def _vocabulary(self) -> pa.Array:
        return pa.array(
            [token or REPLACEMENT_CHAR_BYTES for token in (*self.tokens.value, None)],
            pa.binary(),
        )


def _sanitize_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _decode_batch(rows: pa.Array, vocabulary: pa.Array) -> pa.Array:
    return pa.array(
        ("".join(stream_text(row.values, vocabulary)) for row in rows),
        pa.string(),
        size=len(rows),
    )


def stream_text(
    ids: pa.Array, vocabulary: pa.Array, chunk_size: int = DECODE_STEP_TOKENS
) -> Iterator[str]:
    """Yield decoded text, ``chunk_size`` ids at a time. Unknown ids map to the last entry of ``vocabulary``."""
    indices = (ids.fill_null(-1) if ids.null_count else ids).to_numpy()
    indices = np.minimum(indices.astype(np.uint64), len(vocabulary) - 1)
    decoder = Utf8StreamDecoder()
    for start in range(0, len(indices), chunk_size):
        tokens = vocabulary.take(indices[start : start + chunk_size])
        yield decoder.feed(
            tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
        )
    yield decoder.finish()
