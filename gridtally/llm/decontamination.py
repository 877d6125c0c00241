"""Detect benchmark items in a corpus using greedy string tiling, even when their parts are reordered.

Tiling (Wise, 1993) marks the longest run of tokens shared by an item and a document, then repeats on the
unmarked tokens. Coverage is the fraction of the item's tokens in these tiles. Every tile consists of seeds,
which are shared n-grams of ``min_tile`` tokens. Documents are therefore first reduced to the spans covered by
candidate seeds, and a join selects the pairs that share enough seeds to be tiled. Raw text is never shuffled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.bloom import BloomFilter, build_bloom_filter
from gridtally.llm.words import (
    WHITE_SPACE_AND_PUNCTUATION,
    RaggedArray,
    positions_within_rows,
    iter_batch_slices,
    hash_windows,
    hash_words,
)
from gridtally.scratch import drop_materialized, materialize

SEED_FILTER_FPP = 1e-5
INITIAL_SEARCH_LENGTH = 32
# The Karp-Rabin hash is a polynomial in this base, modulo a Mersenne prime.
BASE, MODULUS = 1_000_003, 2**61 - 1
# No-break space, angle quotes, inverted marks, and Unicode's general and CJK punctuation blocks.
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}«»¡¿\x{2000}-\x{206F}\x{3000}-\x{303F}]"

Tile = tuple[int, int, int]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose tiles cover at least ``min_coverage`` of the item's tokens.

    Each pair includes its ``coverage`` and ``tiles``. A tile holds its zero-based start positions in the item and
    the document, and its length. Tokens are the lowercased words of ``text`` without punctuation. Ties between
    equally long matches are broken by earliest position in the item, then in the document. Texts that are null
    or shorter than ``min_tile`` tokens never match. Rows are evaluated independently, even with null or
    duplicate ids, and other columns are ignored.
    """
    item_tokens_df = _materialize_seed_tokens(benchmark, "item_id", min_tile)
    items_df = item_tokens_df.select(
        "item_id",
        F.col("tokens").alias("item"),
        "seeds",
        F.col("row").alias("item_row"),
    )
    item_seeds_df = items_df.select(
        "item_row", F.size("item").alias("length"), F.explode("seeds").alias("seed")
    )
    seed_filter = build_bloom_filter(
        item_seeds_df.select("seed"), item_seeds_df.count(), SEED_FILTER_FPP
    )
    excerpts_df = _materialize_seed_tokens(documents, "doc_id", min_tile, seed_filter)

    # Prune by an upper bound on coverage: each item seed found in the document covers at most min_tile tokens.
    candidates_df = (
        excerpts_df.select("row", F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(item_seeds_df, "seed")
        .groupBy("row", "item_row", "length")
        .count()
        .where(F.col("count") * min_tile / F.col("length") >= min_coverage)
    )
    tile_fields = ("item_start", "doc_start", "length")

    @F.arrow_udf("array<struct<item_start long, doc_start long, length long>>")
    def compute_tiles(
        item: pa.Array, tokens: pa.Array, positions: pa.Array
    ) -> pa.Array:
        tiles = [
            _tile_excerpt(*(value.as_py() for value in row), min_tile)
            for row in zip(item, tokens, positions)
        ]
        return pa.array(
            tiles, pa.list_(pa.struct([(name, pa.int64()) for name in tile_fields]))
        )

    pairs_df = candidates_df.join(excerpts_df.drop("seeds"), "row").join(
        items_df.drop("seeds"), "item_row"
    )
    tiled_df = materialize(
        pairs_df.select(
            "doc_id",
            "item_id",
            "length",
            compute_tiles("item", "tokens", "places").alias("tiles"),
        )
    )
    drop_materialized(item_tokens_df, excerpts_df)
    num_covered = F.aggregate(
        "tiles", F.lit(0).cast("long"), lambda acc, tile: acc + tile["length"]
    )
    scored_df = tiled_df.select(
        "doc_id", "item_id", (num_covered / F.col("length")).alias("coverage"), "tiles"
    )
    return scored_df.where(F.col("coverage") >= min_coverage)


def remove_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents whose ids are reported by ``find_contamination``, using a null-safe anti join."""
    contaminated_df = materialize(
        find_contamination(documents, benchmark, **options).select("doc_id").distinct()
    )
    return documents.join(
        contaminated_df,
        documents["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "anti",
    )


def _materialize_seed_tokens(
    df: DataFrame, id_column: str, min_tile: int, seed_filter: BloomFilter | None = None
) -> DataFrame:
    """Materialize each text's seeds, the tokens they cover and those tokens' positions.

    If ``seed_filter`` is given, only seeds that pass it are kept. Rows with no seeds are dropped.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(rows["text"]), UNICODE_PUNCTUATION_PATTERN, " "
            )
            words = hash_words(normalized, WHITE_SPACE_AND_PUNCTUATION)
            seeds, is_seed = hash_windows(words, min_tile)
            if seed_filter:
                is_seed &= seed_filter.admits(seeds.values)
            in_seed = np.zeros(len(is_seed), bool)
            in_seed[np.flatnonzero(is_seed)[:, None] + np.arange(min_tile)] = True
            positions = RaggedArray(positions_within_rows(words.lengths), words.bounds)
            cols = {
                "tokens": words.where(in_seed),
                "places": positions.where(in_seed),
                "seeds": seeds.where(is_seed),
            }
            result = pa.record_batch(
                {id_column: rows[id_column]}
                | {name: cols[name].to_arrow() for name in cols}
            )
            yield result.filter(cols["seeds"].lengths > 0)

    id_type = df.schema[id_column].dataType.simpleString()
    schema = f"{id_column} {id_type}, tokens array<long>, places array<long>, seeds array<long>"
    tokens_df = df.select(
        id_column, F.make_valid_utf8("text").alias("text")
    ).mapInArrow(tokenize, schema)
    return materialize(tokens_df.withColumn("row", F.monotonically_increasing_id()))


def _tile_excerpt(
    item: list[int], tokens: list[int], positions: list[int], min_tile: int
) -> list[Tile]:
    """Tile an item against document spans, separating the spans with a sentinel token that never matches."""
    doc, doc_positions = [], []
    for token, pos in zip(tokens, positions):
        if doc_positions and pos > doc_positions[-1] + 1:
            doc.append(1 << 64)
            doc_positions.append(pos - 1)
        doc.append(token)
        doc_positions.append(pos)
    return [
        (item_start, doc_positions[idx], length)
        for item_start, idx, length in greedy_string_tiling(item, doc, min_tile)
    ]


def greedy_string_tiling(
    item: Sequence[int], doc: Sequence[int], min_tile: int
) -> list[Tile]:
    """Return the tiles of two token sequences as ``(item_start, doc_start, length)`` tuples, longest first.

    Each pass uses rolling Karp-Rabin hashes to find unmarked matches of at least the search length, and marks
    them in descending order of length. The search length is halved on each pass.
    """
    item, doc, tiles = list(item), list(doc), []
    search_length = 2 * max(INITIAL_SEARCH_LENGTH, min_tile)
    while search_length > min_tile:
        search_length = max(search_length // 2, min_tile)
        heap = sorted(
            (-length, item_start, doc_start)
            for item_start, doc_start, length in _find_maximal_matches(
                item, doc, search_length
            )
        )
        while heap:
            neg_length, item_start, doc_start = heapq.heappop(heap)
            unmarked = [
                item[item_start + i] is not None and doc[doc_start + i] is not None
                for i in range(-neg_length)
            ]
            if all(unmarked):
                tiles.append((item_start, doc_start, len(unmarked)))
                item[item_start : item_start + len(unmarked)] = doc[
                    doc_start : doc_start + len(unmarked)
                ] = [None] * len(unmarked)
                continue
            # This match overlaps an earlier tile. Requeue any unmarked runs that are still long enough.
            for is_unmarked, offsets in groupby(
                range(len(unmarked)), unmarked.__getitem__
            ):
                first, *rest = offsets
                if is_unmarked and 1 + len(rest) >= search_length:
                    heapq.heappush(
                        heap, (-1 - len(rest), item_start + first, doc_start + first)
                    )
    return tiles


def _find_maximal_matches(
    item: list[int | None], doc: list[int | None], search_length: int
) -> Iterator[Tile]:
    """Yield matches of at least ``search_length`` tokens that cannot be extended. Marked tokens are None."""
    starts_by_hash = defaultdict(list)
    for item_start, window_hash in _iter_rolling_hashes(item, search_length):
        starts_by_hash[window_hash].append(item_start)

    def tokens_match(item_pos: int, doc_pos: int) -> bool:
        in_bounds = 0 <= item_pos < len(item) and 0 <= doc_pos < len(doc)
        return (
            in_bounds and item[item_pos] is not None and item[item_pos] == doc[doc_pos]
        )

    for doc_start, window_hash in (
        _iter_rolling_hashes(doc, search_length) if starts_by_hash else ()
    ):
        for item_start in starts_by_hash.get(window_hash, ()):
            if not tokens_match(item_start - 1, doc_start - 1):
                length = 0
                while tokens_match(item_start + length, doc_start + length):
                    length += 1
                if length >= search_length:
                    yield item_start, doc_start, length


def _iter_rolling_hashes(
    tokens: list[int | None], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin hash of every window of ``width`` unmarked tokens."""
    base_power = pow(BASE, width, MODULUS)
    window_hash = 0
    run_length = 0
    for pos, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * BASE
            + token
            - (tokens[pos - width] * base_power if run_length > width else 0)
        ) % MODULUS
        if run_length >= width:
            yield pos - width + 1, window_hash
