"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). A sequence never contains two pieces from the same source or duplicate cluster.
Pieces are hash-partitioned into shards of bounded size, which spreads hot sources and clusters
evenly, and each shard is packed independently.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from backthen.functions.columns import column
from backthen.llm.runtime import prepare_workers, clean_text
from backthen.llm.words import WORD, to_numpy
from backthen.stores.scratch import materialize

_COPIES_PER_ROW = 1 << 16
_CONFLICT_WEIGHT = 4


@dataclass(slots=True)
class Bin:
    """A sequence being filled, with bitmasks of the sources and clusters it contains."""

    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


class OpenBins:
    """Open bins indexed by residual capacity, with a bitmap of the residuals in use."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._by_residual: dict[int, dict[int, Bin]] = defaultdict(dict)
        self._residuals = 0
        self._opened = 0

    def place(self, size: int, source_mask: int, cluster_mask: int) -> tuple[int, int]:
        """Add a piece to the best-fitting bin without conflicts, opening a new bin if needed.

        Returns the bin number and the piece's offset within the bin.
        """
        for target_bin in self._successors(size):
            if not (
                target_bin.sources & source_mask or target_bin.clusters & cluster_mask
            ):
                self._unlist(target_bin)
                break
        else:
            target_bin = Bin(self._opened, self._capacity)
            self._opened += 1
        offset = self._capacity - target_bin.residual
        target_bin.residual -= size
        target_bin.sources |= source_mask
        target_bin.clusters |= cluster_mask
        if target_bin.residual:
            self._by_residual[target_bin.residual][target_bin.number] = target_bin
            self._residuals |= 1 << target_bin.residual
        return target_bin.number, offset

    def _successors(self, residual: int) -> Iterator[Bin]:
        """Yield the bins with at least `residual` capacity left, smallest residual first."""
        while bitmap := self._residuals >> residual:
            residual += (bitmap & -bitmap).bit_length()
            yield from self._by_residual[residual - 1].values()

    def _unlist(self, target_bin: Bin) -> None:
        bucket = self._by_residual[target_bin.residual]
        del bucket[target_bin.number]
        if not bucket:
            self._residuals ^= 1 << target_bin.residual


def pack(items: DataFrame, capacity: int, shard_size: int = 4096) -> DataFrame:
    """Pack `(doc_id, n_tokens, source, cluster)` rows into bins of `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `bin_id`, `bin_offset`, `doc_offset`,
    `n_tokens`, `source` and `cluster`. Shards hold about `shard_size` pieces and are packed by
    best fit, starting with long pieces and those with many conflicts. Ties are broken by id, so
    the result is deterministic.

    A null source or cluster never conflicts. A document with a null or non-positive length uses no
    capacity and gets one row with a null `bin_id`. Null ids and duplicate rows are packed normally,
    extra columns are ignored, and empty input produces an empty result.
    """
    if capacity < 1 or shard_size < 1:
        raise ValueError("capacity and shard_size must be positive")
    prepare_workers(items.sparkSession)
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    counts_df = materialize(
        items.groupBy("doc_id", length, "source", "cluster").count(), "items"
    )
    n_pieces = greatest(ceil(col("length") / capacity), lit(1))
    total_pieces = counts_df.agg(F.sum(n_pieces * col("count"))).first()[0] or 0
    n_shards = total_pieces // shard_size + 1

    doc_offset = col("piece") * capacity
    exploded_df = _explode_copies(counts_df).withColumn(
        "piece", explode(sequence(lit(0), n_pieces - 1))
    )
    pieces_df = exploded_df.select(
        "doc_id",
        "piece",
        pmod(xxhash64(*exploded_df.columns), lit(n_shards)).alias("bin_id"),
        lit(0).cast("long").alias("bin_offset"),
        doc_offset.alias("doc_offset"),
        least(col("length") - doc_offset, lit(capacity)).alias("n_tokens"),
        "source",
        "cluster",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, n_shards)

    # Before packing, `bin_id` holds the shard id, which is also the id of the shard's first bin.
    return pieces_df.groupBy("bin_id").applyInArrow(
        pack_shard, pieces_df.schema.toNullable()
    )


def pack_documents(
    docs: DataFrame,
    capacity: int,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    cluster: Column | None = None,
) -> DataFrame:
    """Run `pack` on text documents, counting words as tokens. Null text has no tokens.

    `cluster` may be a class from `jaccard.jaccard_join`. By default identical texts form a cluster.
    """
    items = docs.select(
        column(id).alias("doc_id"),
        regexp_count(clean_text(text), lit(WORD)).alias("n_tokens"),
        column(source).alias("source"),
        (xxhash64(clean_text(text)) if cluster is None else cluster).alias("cluster"),
    )
    return pack(items, capacity)


def assemble_sequences(
    placements: DataFrame, docs: DataFrame, tokens: str = "ids"
) -> DataFrame:
    """Build the sequences `(bin_id, tokens, doc_ids, bin_offsets)`, each within the bin capacity.

    `docs` must have one row per `doc_id`, with the token array whose length was passed to `pack`.
    """
    spans = collect_list(struct("bin_id", "bin_offset", "doc_offset", "n_tokens"))
    spans_df = (
        placements.filter("bin_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(spans.alias("spans"))
    )
    joined_df = docs.select("doc_id", column(tokens).alias("whole")).join(
        spans_df, "doc_id"
    )

    def extract_piece(span: Column) -> Column:
        token_slice = F.slice(
            "whole", (span.doc_offset + 1).cast("int"), span.n_tokens.cast("int")
        )
        piece = struct(
            span.bin_offset.alias("bin_offset"), "doc_id", token_slice.alias("tokens")
        )
        return struct(span.bin_id.alias("bin_id"), piece.alias("piece"))

    pieces_df = joined_df.select(inline(transform("spans", extract_piece)))
    bins_df = pieces_df.groupBy("bin_id").agg(
        sort_array(collect_list("piece")).alias("pieces")
    )
    return bins_df.select(
        "bin_id",
        flatten("pieces.tokens").alias("tokens"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.bin_offset").alias("bin_offsets"),
    )


def _explode_copies(counts_df: DataFrame) -> DataFrame:
    """Explode each row into `count` numbered copies, in two steps to keep array sizes bounded."""
    last, first = col("count") - 1, col("copy")
    chunks_df = counts_df.withColumn(
        "copy", explode(sequence(lit(0), last, lit(_COPIES_PER_ROW)))
    )
    copy_indices = sequence(first, least(first + _COPIES_PER_ROW - 1, last))
    return chunks_df.withColumn("copy", explode(copy_indices))


def _pack_shard(shard: pa.Table, capacity: int, n_shards: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
    ]
    shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
    shard = shard.take(np.argsort(-_packing_priority(shard, capacity), kind="stable"))
    first_bin_id = shard["bin_id"][0].as_py()
    bins = OpenBins(capacity)
    pieces = zip(
        shard["n_tokens"].to_pylist(),
        _to_bitmasks(shard["source"]),
        _to_bitmasks(shard["cluster"]),
    )
    placements = [bins.place(*piece) if piece[0] else None for piece in pieces]
    bin_columns = {
        "bin_id": [
            placement and first_bin_id + placement[0] * n_shards
            for placement in placements
        ],
        "bin_offset": [placement and placement[1] for placement in placements],
    }
    for name, values in bin_columns.items():
        shard = shard.set_column(
            shard.column_names.index(name), name, pa.array(values, pa.int64())
        )
    return shard


def _packing_priority(shard: pa.Table, capacity: int) -> np.ndarray:
    """Score each piece by its relative size and the fraction of bins its conflicts will block.

    Sorted by length alone, the short pieces of a hot source would come last and each open a bin.
    """
    relative_sizes = to_numpy(shard["n_tokens"]) / capacity
    n_conflicts = np.zeros(len(shard))
    for codes in (
        _dictionary_encode(shard["source"]),
        _dictionary_encode(shard["cluster"]),
    ):
        n_conflicts = np.maximum(n_conflicts, np.bincount(codes)[codes] * (codes > 0))
    return relative_sizes + _CONFLICT_WEIGHT * np.square(
        n_conflicts / max(relative_sizes.sum(), 1)
    )


def _to_bitmasks(values: pa.ChunkedArray) -> Sequence[int]:
    """Encode the values as one-hot bitmasks, with 0 for null."""
    return [1 << code >> 1 for code in _dictionary_encode(values).tolist()]


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    return (
        to_numpy(values.combine_chunks().dictionary_encode().indices.fill_null(-1)) + 1
    )
