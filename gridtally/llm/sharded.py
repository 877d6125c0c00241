"""Sharded integer tables with vectorized aggregation and lookup by key.

One Spark row per n-gram would take several times the size of the n-gram itself. Instead, each sender packs its
rows for a shard into one compressed block, and Spark partitions, shuffles and stores the blocks. Rows are
hash-partitioned on the full key, and senders emit each key only once, so frequent keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.llm.words import GOLDEN_GAMMA
from gridtally.scratch import materialize
from gridtally.session import job_settings

BLOCK_SCHEMA = "part long, sender long, data binary"
Columns = list[np.ndarray]

# Stored blocks are megabytes each, so Spark's default batches of thousands of rows would hold a whole bucket in memory.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize integer arrays into one compressed block.

    To improve compression, sorted arrays are delta-encoded and bytes are grouped by significance (byte shuffling).
    """
    header, byte_planes = [len(columns)], []
    for column in columns:
        column = np.asarray(column, np.int64).view(np.uint64)
        if is_sorted := (column[1:] >= column[:-1]).all():
            column = np.concatenate([column[:1], column[1:] - column[:-1]])
        column = column.astype(
            np.min_scalar_type(column.max(initial=0)).newbyteorder("<")
        )
        header += [len(column), column.itemsize, is_sorted]
        byte_planes.append(column.view(np.uint8).reshape(-1, column.itemsize).T.copy())
    return np.array(header, "<u4").tobytes() + pa.compress(
        b"".join(byte_planes), "zstd", asbytes=True
    )


def unpack(block: bytes) -> Columns:
    """Deserialize a block into arrays of 64-bit integers."""
    num_columns = int.from_bytes(block[:4], "little")
    header = np.frombuffer(block, "<u4", 3 * num_columns, 4).reshape(-1, 3).tolist()
    size = sum(length * width for length, width, _ in header)
    data = np.frombuffer(
        pa.decompress(block[4 + 12 * num_columns :], size, "zstd"), np.uint8
    )
    columns = []
    for length, width, is_sorted in header:
        values = np.empty((length, width), np.uint8)
        for byte_index in range(width):
            values[:, byte_index], data = data[:length], data[length:]
        column = values.view(f"<u{width}").ravel().astype(np.int64)
        columns.append(column.cumsum() if is_sorted else column)
    return columns


def build_block_table(
    partition_ids: Sequence[int], sender: int, data: Sequence[bytes]
) -> pa.Table:
    """Build an Arrow table of blocks with the schema ``BLOCK_SCHEMA``."""
    senders = np.full(len(data), sender, np.int64)
    return pa.table(
        {
            "part": np.asarray(partition_ids, np.int64),
            "sender": senders,
            "data": pa.array(data, pa.binary()),
        }
    )


def concat_blocks(table: pa.Table) -> Columns:
    """Unpack all blocks in a table and concatenate them column by column."""
    return [
        np.concatenate(chunks)
        for chunks in zip(*(unpack(block.as_py()) for block in table["data"]))
    ]


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique codes and inverse indices, like ``np.unique`` with ``return_inverse=True``.

    When a code and its index fit into one integer, a single sort produces both results.
    """
    index_bits = len(codes).bit_length()
    if not len(codes) or codes.min() < 0 or int(codes.max()) >> (63 - index_bits):
        return np.unique(codes, return_inverse=True)
    packed = codes << index_bits
    inverse = np.arange(len(codes))
    packed |= inverse
    packed.sort()
    sorted_codes = packed >> index_bits
    packed &= (1 << index_bits) - 1
    is_new = _mark_run_starts(sorted_codes)
    inverse[packed] = is_new.cumsum()
    inverse -= 1
    return sorted_codes[np.flatnonzero(is_new)], inverse


def sum_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the integer segments that begin at ``starts``. Faster than ``np.add.reduceat`` for short segments."""
    return np.diff(values.cumsum()[np.append(starts[1:], len(values)) - 1], prepend=0)


def encode_row_keys(keys: Columns) -> np.ndarray:
    """Encode each row's key as one integer, preserving order and equality. Composite keys must be non-negative."""
    codes = keys[0]
    for column in keys[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * base >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * base + column
    return codes


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning of a table into ``shards`` shards, keyed on its first ``key_width`` columns."""

    shards: int
    key_width: int

    def deal(self, sender: int, columns: Columns) -> pa.Table:
        """Partition the rows by key and return one block per non-empty shard."""
        order, shards = self._route(columns)
        starts, columns = np.flatnonzero(np.diff(shards, prepend=-1)), [
            column[order] for column in columns
        ]
        data = [
            pack([column[start:stop] for column in columns])
            for start, stop in pairwise([*starts, len(order)])
        ]
        return build_block_table(shards[starts], sender, data)

    def answers(self, keys: Columns, responses: pa.Table, num_values: int) -> Columns:
        """Return the lookup results for ``keys`` partitioned by ``deal``, in the original key order."""
        results = list(np.zeros((num_values, len(keys[0])), np.int64))
        order = self._route(keys)[0]
        for column, values in zip(results, concat_blocks(responses.sort_by("sender"))):
            column[order] = values
        return results

    def _route(self, columns: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort the rows by shard, and the shard ids in that order."""
        hashes = np.zeros(len(columns[0]), np.uint64)
        for column in columns[: self.key_width]:
            hashes += column.view(np.uint64)
            hashes *= GOLDEN_GAMMA
        shards = ((hashes >> 32) * self.shards >> 32).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shards, kind="stable")
        return order, shards[order]


def store(rows: DataFrame, bucket_by: str | None = "part") -> DataFrame:
    """Materialize rows computed from blocks, bucketed by ``part`` by default."""
    with job_settings(rows.sparkSession, SMALL_BATCH_CONF):
        return materialize(rows, bucket_by, bucket_count(rows))


def bucket_count(rows: DataFrame) -> int:
    """Return the number of buckets for a table of blocks.

    Blocks are several times denser than rows, so a quarter of the shuffle partitions is enough, provided that
    it keeps all cores busy.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        partitions // 4, min(partitions, 2 * spark.sparkContext.defaultParallelism)
    )


def flat_map_blocks(
    rows: DataFrame, func: Callable[[int, Columns], pa.Table]
) -> DataFrame:
    """Apply ``func`` to the partition id and columns of each block in ``rows``, and return the resulting blocks."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, block in zip(batch["part"], batch["data"]):
                yield from func(
                    partition_id.as_py(), unpack(block.as_py())
                ).to_batches()

    return rows.select("part", "data").mapInArrow(map_batches, BLOCK_SCHEMA)


def sum_by_key(
    blocks: DataFrame,
    key_width: int,
    finalize: Callable[[int, Columns], Columns] | None = None,
) -> DataFrame:
    """Sum sharded rows by key and materialize one block per shard, sorted by key.

    If given, ``finalize`` post-processes each shard's values.
    """

    def sum_shard(shard_blocks: pa.Table) -> pa.Table:
        shard = shard_blocks["part"][0].as_py()
        columns = concat_blocks(shard_blocks)
        codes = encode_row_keys(columns[:key_width])
        order = np.argsort(codes)
        starts = np.flatnonzero(_mark_run_starts(codes[order]))
        key_indices = order[starts]
        sums = [column[key_indices] for column in columns[:key_width]]
        sums += [sum_segments(column[order], starts) for column in columns[key_width:]]
        return build_block_table(
            [shard], shard, [pack(finalize(shard, sums) if finalize else sums)]
        )

    return store(
        blocks.repartition(bucket_count(blocks), "part")
        .groupBy("part")
        .applyInArrow(sum_shard, BLOCK_SCHEMA)
    )


def look_up(table: DataFrame, key_blocks: DataFrame, num_values: int) -> DataFrame:
    """Look up sharded keys in a stored table, returning its first ``num_values`` value columns, or zeros if missing.

    Responses are routed back to the senders, which read them with ``Sharding.answers``. The table is not shuffled.
    """

    def look_up_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        if not requests.num_rows:
            return build_block_table([], 0, [])
        request_keys = [unpack(block.as_py()) for block in requests["data"]]
        key_width = len(request_keys[0])
        stored = concat_blocks(shard) or [np.zeros(0, np.int64)] * (
            key_width + num_values
        )
        find_rows = build_row_lookup(stored[:key_width])
        columns = [np.append(column, 0) for column in stored[key_width:][:num_values]]
        data = [
            pack([column[rows] for column in columns])
            for rows in map(find_rows, request_keys)
        ]
        return build_block_table(requests["sender"], requests["part"][0].as_py(), data)

    return (
        key_blocks.groupBy("part")
        .cogroup(table.groupBy("part"))
        .applyInArrow(look_up_shard, BLOCK_SCHEMA)
    )


def build_row_lookup(sorted_keys: Columns) -> Callable[[Columns], np.ndarray]:
    """Build a function that returns each key's row index in the distinct ``sorted_keys``, or -1 if missing.

    Key columns are combined into one integer as long as it fits. Otherwise the first is replaced by its dense rank.
    """
    first, *rest = sorted_keys
    if not len(first):
        return lambda keys: np.full(len(keys[0]), -1)
    if not rest:

        def search(keys: Columns) -> np.ndarray:
            indices = np.searchsorted(first[:-1], keys[0])
            return np.where(first[indices] == keys[0], indices, -1)

        return search

    base = int(rest[0].max()) + 2
    upper_bound = int(first[-1]) + 1
    if (upper_bound + 1) * base < 1 << 63:
        find_rows = build_row_lookup([first * base + rest[0], *rest[1:]])
        return lambda keys: find_rows(
            [
                np.minimum(keys[0], upper_bound) * base + np.minimum(keys[1], base - 1),
                *keys[2:],
            ]
        )
    is_new = _mark_run_starts(first)
    find_ranks, find_rows = build_row_lookup([first[is_new]]), build_row_lookup(
        [is_new.cumsum() - 1, *rest]
    )
    return lambda keys: find_rows([find_ranks(keys[:1]), *keys[1:]])


def _mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])
