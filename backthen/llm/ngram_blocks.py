"""N-grams as columns of word ids, grouped by sorting and shuffled as compressed blocks.

N-grams are stored last word first and padded with `PADDING_ID`. They are sharded by their last two
words, which co-locates each with its lower-order n-grams (Brants et al., "Large Language Models in
Machine Translation", 2007). A block holds the distinct n-grams from one mapper for one shard, so
frequent n-grams do not skew the shuffle.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import SparkSession

from backthen.session import shuffle_partitions

PADDING_ID = 0
BLOCK_SCHEMA = "shard long, block binary"

_ENTRIES_PER_SHARD = 1 << 20
# Fibonacci hashing constant: 2 ** 64 divided by the golden ratio (odd, with well-mixed bits).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Groups(NamedTuple):
    """Rows grouped by key: each row's group id (`codes`) and each group's first row (`firsts`)."""

    codes: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, *columns: np.ndarray) -> "Groups":
        """Group by columns of non-negative integers."""
        groups = cls._by_key(columns[0].astype(np.int64))
        for values in columns[1:]:
            groups = cls.within(groups.codes, values)
        return groups

    @classmethod
    def within(cls, codes: np.ndarray, values: np.ndarray) -> "Groups":
        """Split densely numbered groups by an additional key column."""
        return cls._by_key(
            codes.astype(np.int64) * (int(values.max(initial=0)) + 1) + values
        )

    @classmethod
    def _by_key(cls, keys: np.ndarray) -> "Groups":
        row_bits = len(keys).bit_length()
        if int(keys.max(initial=0)).bit_length() + row_bits < 64:
            # Sorting keys with the row index in the low bits is several times faster than argsort.
            keys = np.sort(keys << row_bits | np.arange(len(keys)))
            order = keys & ((1 << row_bits) - 1)
            keys = keys >> row_bits
        else:
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
        is_group_start = np.diff(keys, prepend=-1) > 0
        codes = np.empty(len(keys), np.int32)
        codes[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
        return cls(codes, order[is_group_start])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the values in each group."""
        return np.bincount(self.codes, values).astype(values.dtype)


def choose_shard_count(spark: SparkSession, n_entries: int) -> int:
    """Choose enough shards for each to fit in task memory, at least one per shuffle partition."""
    return max(n_entries // _ENTRIES_PER_SHARD + 1, shuffle_partitions(spark))


def assign_shards(ngrams: Sequence[np.ndarray], n_shards: int) -> np.ndarray:
    """Return the shard id of each n-gram, based on a hash of its last two words."""
    hashes = (
        ngrams[0].view(np.uint64) * _HASH_MULTIPLIER ^ ngrams[1].view(np.uint64)
    ) * _HASH_MULTIPLIER
    return ((hashes >> 32) * n_shards >> 32).astype(np.min_scalar_type(n_shards))


def rows_by_shard(shard_ids: np.ndarray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct shard ids and each shard's row indices, both in ascending order."""
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
    return pa.array(shard_ids[order[starts]], pa.int64()), np.split(order, starts)[1:]


def blocks_by_shard(columns: Sequence[np.ndarray], n_shards: int) -> pa.RecordBatch:
    """Pack the n-gram columns and any trailing columns into one `BLOCK_SCHEMA` row per shard."""
    shard_ids, shard_rows = rows_by_shard(assign_shards(columns, n_shards))
    blocks = [pack([values[rows] for values in columns]) for rows in shard_rows]
    return pa.record_batch({"shard": shard_ids, "block": pa.array(blocks, pa.binary())})


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns of non-negative integers, one byte plane at a time."""
    widths = [(int(values.max(initial=1)).bit_length() + 7) // 8 for values in columns]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * len(columns[0])
    )
    chunks = [bytes([len(widths), *widths])]
    for values, width in zip(columns, widths):
        for plane in (
            np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
        ):
            chunks.append(stream.compress(plane.tobytes()))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join(chunks) + stream.flush()


def unpack(block: pa.Scalar) -> list[np.ndarray]:
    """Decompress a block created by `pack` into its original columns."""
    packed = block.as_py()
    widths = list(packed[1 : 1 + packed[0]])
    payload = np.frombuffer(zstandard.decompress(packed[1 + len(widths) :]), np.uint8)
    planes = iter(payload.reshape(sum(widths), -1))
    columns = []
    for width in widths:
        column_bytes = np.zeros((len(payload) // sum(widths), 8), np.uint8)
        for byte_index in range(width):
            column_bytes[:, byte_index] = next(planes)
        columns.append(column_bytes.view("<i8").ravel())
    return columns


def unpack_all(blocks: Iterable[pa.Scalar]) -> list[np.ndarray]:
    """Unpack multiple blocks and concatenate their columns."""
    return [np.concatenate(chunks) for chunks in zip(*map(unpack, blocks))]
