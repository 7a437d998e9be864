"""Approximate nearest neighbours by inner product: an IVF index with an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated
and split into segments of bounded size, so a skewed list spans several segments. Each task scans
one segment against one bounded block of the queries that probe it (see `adaptive_scan`). Only the
centroids, the rotation and a bounded sample of queries are broadcast.

Rows with a null id are excluded, as are vectors that are null, empty, zero or contain a null or
non-finite component. Vectors shorter than the longest indexed vector are zero-padded. Extra columns
are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    exists,
    floor,
    forall,
    get,
    hypot,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from backthen.functions.columns import column
from backthen.llm.adaptive_scan import Geometry, Scan
from backthen.llm.runtime import bounded_sample, prepare_workers, workspace
from backthen.llm.words import run_offsets, to_numpy
from backthen.session import shuffle_partitions
from backthen.stores.scratch import materialize

_CELL_SCHEMA = (
    "segment long, list long, ids array<long>, blocks array<binary>, vectors binary"
)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CELL_ROWS = 256
_QUERIES_PER_BLOCK = 1024
_ROUTE_BATCH_SIZE = 1 << 15
_SAMPLE_ROWS_PER_LIST = 8


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index stored as cells of up to 256 vectors of one list; `starts` has list offsets."""

    geometry: Broadcast
    cells: DataFrame
    starts: np.ndarray
    segment_rows: int


def select_valid_vectors(
    df: DataFrame, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Select `(id, vector)` from the valid rows, casting vectors to double precision."""
    vectors_df = df.select(
        column(id).cast("long").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda v: v != 0)
    )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Index the candidates, tune the number of probes for the target recall, and run `search`.

    Both inputs must come from `select_valid_vectors`. The result is empty if either input is.
    """
    if queries.isEmpty() or candidates.isEmpty():
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    index = build_index(candidates)
    n_probes = int(np.searchsorted(recall_by_probes(index, queries, k), recall)) + 1
    return search(index, queries, k, n_probes)


def build_index(
    candidates: DataFrame,
    sample_size: int = 16384,
    block_dims: int = 16,
    segment_rows: int = 16384,
) -> VectorIndex:
    """Index the output of `select_valid_vectors`, fitting centroids on up to `sample_size` rows."""
    spark = candidates.sparkSession
    prepare_workers(spark)
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    stats_df = candidates.agg(count("*"), F.max(F.size("vector")), F.max(norm))
    n_rows, dims, max_norm = stats_df.first()
    if not n_rows:
        raise ValueError("there is no vector to index")
    sample = _to_matrix(_sample(candidates, sample_size, n_rows)["vector"], dims)
    n_lists = max(min(2 * math.isqrt(n_rows), len(sample) // _SAMPLE_ROWS_PER_LIST), 1)
    geometry = spark.sparkContext.broadcast(
        Geometry.fit(sample, max_norm, n_lists, block_dims)
    )

    def assign_lists(vectors: pa.Array) -> pa.Array:
        points = geometry.value.place_candidates(_to_matrix(vectors, dims))
        return pa.array(geometry.value.list_of(points))

    def pack_segment(segment: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_build_cells(segment, geometry.value)))

    with workspace(spark) as scratch:
        assigned_df = candidates.withColumns(
            {
                "list": arrow_udf(assign_lists, "long")("vector"),
                "row": monotonically_increasing_id(),
            }
        )
        assigned_df = scratch.table(assigned_df, "listed")
        sizes = np.zeros(len(geometry.value.centres), np.int64)
        for list_id, size in assigned_df.groupBy("list").count().collect():
            sizes[list_id] = size
        starts = run_offsets(sizes)
        start, size = (
            get(lit(arr), col("list").cast("int")) for arr in (starts, sizes)
        )
        segment = floor((start + pmod(xxhash64("row"), size)) / segment_rows)
        cells_df = (
            assigned_df.withColumn("segment", segment)
            .groupBy("segment")
            .applyInArrow(pack_segment, _CELL_SCHEMA)
        )
        return VectorIndex(
            geometry, materialize(cells_df, "cells"), starts, segment_rows
        )


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int = 256
) -> np.ndarray:
    """Estimate recall@k when probing each query's first 1, 2, ... lists.

    Ground truth is computed by brute force over all candidates for up to `sample_size` queries.
    """
    geometry = index.geometry.value
    sample = _sample(queries, sample_size, queries.count())
    vectors = _to_matrix(sample["vector"], geometry.dims)
    sample_bc = queries.sparkSession.sparkContext.broadcast(
        (to_numpy(sample["id"]), vectors)
    )

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _exact_top_k_lists(batches, *sample_bc.value, k)

    cells_df = index.cells.drop("blocks")
    scores_df = cells_df.mapInArrow(search_exact, "query long, list long, score double")
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "list"))
    ground_truth = (
        scores_df.withColumn("place", rank).filter(col("place") <= k).toArrow()
    )
    list_ranks = np.argsort(geometry.probe_order(vectors), axis=1)
    depths = list_ranks[to_numpy(ground_truth["query"]), to_numpy(ground_truth["list"])]
    return np.cumsum(np.bincount(depths, minlength=list_ranks.shape[1])) / max(
        len(depths), 1
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    significance: float = 0.001,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)`: each query's top `k` in its first `n_probes` lists.

    Scores are exact inner products of the original vectors, with ties broken by ascending id.
    Candidates with the query's id are skipped. Queries are deduplicated; candidates are not. Each
    pruning test drops a true neighbour with probability at most `significance`. A query probes
    additional lists until they contain more than `2 * k` rows in total.
    """
    geometry = index.geometry
    starts = index.starts
    segment_rows = index.segment_rows
    critical_shares = geometry.value.critical_shares(significance)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _route_queries(
                batch, geometry.value, starts, segment_rows, n_probes, 2 * k
            )

    def scan_segment(query_block: pa.Table, cells: pa.Table) -> pa.Table:
        return _scan_tile(query_block, cells, geometry.value, critical_shares, k)

    n_blocks = queries.count() // _QUERIES_PER_BLOCK + 1
    keyed_df = queries.distinct().withColumn("key", xxhash64("id", "vector"))
    routed_df = keyed_df.mapInArrow(
        route_batches, keyed_df.schema.toDDL() + ", segment long, lists array<long>"
    )
    routed_df = materialize(
        routed_df.withColumn("block", pmod("key", lit(n_blocks))), "routes"
    )
    tiles_df = routed_df.select(
        col("segment"), col("block").alias("visitor")
    ).distinct()
    n_partitions = shuffle_partitions(queries.sparkSession)
    query_groups = routed_df.repartition(n_partitions, "segment", "block").groupBy(
        "segment", "block"
    )
    cells_df = index.cells.join(tiles_df, "segment").repartition(
        n_partitions, "segment", "visitor"
    )
    scores_df = query_groups.cogroup(
        cells_df.groupBy("segment", "visitor")
    ).applyInArrow(scan_segment, "query_id long, key long, vec_id long, score double")
    window = Window.partitionBy("query_id", "key").orderBy(desc("score"), "vec_id")
    top_k_df = scores_df.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _sample(df: DataFrame, size: int, n_rows: int) -> pa.Table:
    """Collect a bounded sample, falling back to distinct rows if duplicates leave it empty."""
    sample = bounded_sample(df, size, n_rows, struct("id", "vector")).toArrow()
    return sample if len(sample) else df.distinct().limit(size).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to `dims` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = to_numpy(pc.list_value_length(vectors))
    has_value = np.arange(lengths.max(initial=dims)) < lengths[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = to_numpy(pc.list_flatten(vectors))
    return matrix[:, :dims]


def _build_cells(segment: pa.Table, geometry: Geometry) -> Iterator[dict]:
    list_ids = to_numpy(segment["list"])
    ids = to_numpy(segment["id"])
    vectors = segment["vector"].combine_chunks()
    for list_id in np.unique(list_ids).tolist():
        list_rows = np.flatnonzero(list_ids == list_id)
        for rows in np.array_split(list_rows, math.ceil(len(list_rows) / _CELL_ROWS)):
            raw_vectors = _to_matrix(vectors.take(rows), geometry.dims)
            blocks = geometry.column_blocks(geometry.place_candidates(raw_vectors))
            yield {
                "segment": segment["segment"][0].as_py(),
                "list": list_id,
                "ids": ids[rows],
                "blocks": [block.tobytes() for block in blocks],
                "vectors": raw_vectors.tobytes(),
            }


def _unpack_matrix(packed: pa.Scalar, dtype: type, n_rows: int) -> np.ndarray:
    return np.frombuffer(packed.as_py(), dtype).reshape(n_rows, -1)


def _exact_top_k_lists(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the scores and list ids of each query's exact top `k` across the given cells."""
    scores = np.full((len(queries), k), -np.inf)
    list_ids = np.zeros((len(queries), k), np.int64)
    for batch in batches:
        for list_id, ids, vectors in zip(batch["list"], batch["ids"], batch["vectors"]):
            cell_scores = queries @ _unpack_matrix(vectors, np.float64, len(ids)).T
            cell_scores[query_ids[:, None] == to_numpy(ids.values)] = -np.inf
            scores = np.hstack((scores, cell_scores))
            list_ids = np.hstack(
                (list_ids, np.full(cell_scores.shape, list_id.as_py()))
            )
            top_k = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            scores = np.take_along_axis(scores, top_k, 1)
            list_ids = np.take_along_axis(list_ids, top_k, 1)
    is_valid = scores > -np.inf
    query_rows = is_valid.nonzero()[0]
    return pa.record_batch(
        {"query": query_rows, "list": list_ids[is_valid], "score": scores[is_valid]}
    )


def _route_queries(
    batch: pa.RecordBatch,
    geometry: Geometry,
    starts: np.ndarray,
    segment_rows: int,
    n_probes: int,
    min_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed segment, with the lists to probe in that segment."""
    first_segments = starts[:-1] // segment_rows
    last_segments = (starts[1:] - 1) // segment_rows
    sizes = np.diff(starts)
    n_segments = np.where(sizes > 0, last_segments - first_segments + 1, 0)
    list_ids = np.repeat(np.arange(len(n_segments)), n_segments)
    segments = (
        first_segments[list_ids]
        + np.arange(len(list_ids))
        - run_offsets(n_segments)[list_ids]
    )
    chunk_size = max(_ROUTE_BATCH_SIZE // len(list_ids), 1)
    for start in range(0, len(batch), chunk_size):
        chunk = batch.slice(start, chunk_size)
        order = geometry.probe_order(_to_matrix(chunk["vector"], geometry.dims))
        needs_more_rows = np.cumsum(sizes[order], axis=1) <= min_rows
        depths = np.maximum(needs_more_rows.sum(axis=1, keepdims=True) + 1, n_probes)
        rows, cols = np.nonzero(np.argsort(order, axis=1)[:, list_ids] < depths)
        offsets = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(segments[cols], prepend=-1)
        )
        probe_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(rows)).astype(np.int32), list_ids[cols]
        )
        routed = chunk.take(rows[offsets]).append_column(
            "segment", pa.array(segments[cols[offsets]])
        )
        yield routed.append_column("lists", probe_lists)


def _scan_tile(
    queries: pa.Table,
    cells: pa.Table,
    geometry: Geometry,
    critical_shares: list[float],
    k: int,
) -> pa.Table:
    query_ids = to_numpy(queries["id"])
    scan = Scan(
        geometry,
        critical_shares,
        query_ids,
        _to_matrix(queries["vector"], geometry.dims),
        k,
    )
    probe_lists = queries["lists"].combine_chunks()
    query_rows = to_numpy(probe_lists.value_parent_indices())
    list_ids = to_numpy(probe_lists.flatten())
    cells = cells.sort_by("list").select(["list", "ids", "blocks", "vectors"])
    for list_id, ids, blocks, vectors in zip(*cells.columns):
        scan.visit(
            query_rows[list_ids == list_id.as_py()],
            to_numpy(ids.values),
            [_unpack_matrix(block, np.float32, len(ids)) for block in blocks],
            _unpack_matrix(vectors, np.float64, len(ids)),
        )
    is_valid = scan.scores > -np.inf
    rows = is_valid.nonzero()[0]
    return pa.table(
        {
            "query_id": query_ids[rows],
            "key": to_numpy(queries["key"])[rows],
            "vec_id": scan.ids[is_valid],
            "score": scan.scores[is_valid],
        }
    )
