"""Tests for nearest-neighbour vector search against a brute-force baseline."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from backthen.llm import neighbours, queries
from backthen.llm.adaptive_scan import Geometry, Scan
from tests.llm.corpus import write_tables
from tests.support import as_multiset


def brute_force_neighbours(
    query_rows: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-np.cumsum(np.multiply(query, v))[-1], n) for n, v in rows if n != query_id
        ]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_exhaustive_search_is_exact_with_ties_and_skewed_lists(table):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((900, 40)) * rng.uniform(0.1, 3, (900, 1))
    vectors[::3] = vectors[0]
    rows = [*enumerate(vectors.tolist()), (7, vectors[7].tolist())]
    query_rows = [rows[0], *rows[::50]]
    candidates_df, queries_df = (
        neighbours.select_valid_vectors(
            table("vec_id long, embedding array<double>", input_rows)
        )
        for input_rows in (rows, query_rows)
    )
    index = neighbours.build_index(candidates_df, sample_size=200, segment_rows=100)
    sizes = index.cells.groupBy("segment").agg(F.sum(F.size("ids"))).collect()
    assert (
        sum(size for _, size in sizes) == len(rows)
        and max(size for _, size in sizes) < 150
    )
    actual_df = neighbours.search(
        index, queries_df, 10, n_probes=len(index.starts), significance=0
    )
    assert as_multiset(actual_df) == as_multiset(
        brute_force_neighbours(query_rows[1:], rows, 10)
    )
    assert neighbours.search(index, queries_df, 60, n_probes=1).count() == 60 * len(
        query_rows[1:]
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    input_dir = f"{data_dir}/sf0.1"
    rows = (
        queries.read_table(spark, input_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    exact = {
        (q, n): s
        for q, _, n, s in brute_force_neighbours(
            [r for r in rows if r[0] % 20 == 0], rows, 20
        )
    }
    actual = {
        (q, n): s
        for q, _, n, s in queries.nearest_embeddings(spark, input_dir).collect()
    }
    assert len(actual) == len(exact)
    assert len(actual.items() & exact.items()) >= 0.93 * len(exact)


def test_critical_shares_match_significance_level():
    points = np.square(np.random.default_rng(2).standard_normal((200_000, 33)))
    geometry = Geometry.fit(np.ones((1, 32)), 6, n_lists=1, block_dims=8)
    for end, share in zip(geometry.block_ends[:-1], geometry.critical_shares(0.01)):
        exceeded = points[:, :end].sum(axis=1) > share * points.sum(axis=1)
        assert exceeded.mean() == pytest.approx(0.01, rel=0.15)


def test_scan_skips_most_dimensions_with_high_recall():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((4000, 6)) @ rng.standard_normal((6, 128))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    geometry = Geometry.fit(vectors[:10], 1, n_lists=1, block_dims=16)
    ids = np.arange(4000)
    scan = Scan(geometry, geometry.critical_shares(0.001), ids[:50], vectors[:50], 10)
    for batch_ids in np.split(ids, 40):
        blocks = geometry.column_blocks(geometry.place_candidates(vectors[batch_ids]))
        scan.visit(ids[:50], batch_ids, blocks, vectors[batch_ids])
    exact = np.argsort(-vectors[:50] @ vectors.T)[:, 1:11]
    assert np.mean([np.isin(a, b) for a, b in zip(exact, scan.ids)]) > 0.98
    assert scan.dimensions_read < 0.25 * 50 * vectors.size


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [1.0, 1.0])
    ]
    rows += [(0, [1.0, 2.0]), (3, [-1.0, 0.0]), (2, [0.0, 1.0]), (1, [2.0])]
    actual_df = queries.nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert as_multiset(actual_df) == as_multiset(
        [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    )


def test_single_vector_has_no_neighbours(spark, tmp_path):
    input_dir = write_tables(tmp_path, embeddings=[(0, [1.0])])
    assert queries.nearest_embeddings(spark, input_dir).isEmpty()
