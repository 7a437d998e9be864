"""Cluster entities by their state sequences."""

import json
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    from_json,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from backthen.history import select_versions
from backthen.operators.lookup import cutoff
from backthen.operators.skew import salted_join
from backthen.stores.scratch import materialize

# The state of an entity whose current value is null or none of the listed states.
UNKNOWN = "unknown"

# Additive smoothing, so states unseen in a cluster have non-zero probability.
_SMOOTHING = 0.01
_MAX_ITERATIONS = 30


def build_term_paths(
    history: DataFrame,
    states: Sequence[str],
    min_date: date,
    max_date: date,
    term_days: int,
) -> DataFrame:
    """Return `(id, path)` with each entity's state per term, from its start date to `max_date`.

    Dates before `min_date` are placeholders: their values apply, but the path starts at the first
    real date, or at `max_date` if there is none. A null or unlisted value supersedes older ones
    and maps to `UNKNOWN`. Ties are resolved in favour of the state listed last in `states`.
    """
    rank = coalesce(array_position(lit(list(states)), col("value")), lit(0)).cast("int")
    days = (
        select_versions(cutoff(history, max_date))
        .groupBy("id", "t")
        .agg(F.max(rank).alias("rank"))
    )
    entities = days.groupBy("id").agg(
        coalesce(F.min(when(col("t") >= min_date, col("t"))), lit(max_date)).alias(
            "start"
        ),
        collect_list(struct("t", "rank")).alias("days"),
    )

    def get_term_state(term: Column) -> Column:
        known_days = F.filter(
            "days", lambda day: day.t <= date_add("start", term * term_days)
        )
        return get(lit([UNKNOWN, *states]), array_max(known_days).rank)

    terms = sequence(
        lit(0), floor(datediff(lit(max_date), "start") / term_days).cast("int")
    )
    return entities.select("id", transform(terms, get_term_state).alias("path"))


def cluster_paths(paths: DataFrame, states: Sequence[str], k: int) -> DataFrame:
    """Cluster `(id, path)` rows, adding `cluster`, its `typical_path` and the path's `fit` score.

    Each cluster is a distribution over states per term. Paths are assigned to their most likely
    cluster and the distributions are updated until convergence. A path is scored on, and
    contributes to, only the terms it covers, so all entities are used and incomplete paths aren't
    clustered by length. There are at most `k` clusters, numbered from 0 by descending size.

    `fit` is the fraction of the cluster in the same state as the path, averaged over terms. Only
    counts by cluster, term and state are collected to the driver.
    """
    labels = [*states, UNKNOWN]

    def encode_cell(state: Column, term: Column) -> Column:
        return (term * len(labels) + array_position(lit(labels), state) - 1).cast("int")

    paths = materialize(paths, "paths")
    path_counts = (
        paths.groupBy("path")
        .count()
        .withColumn("cells", transform("path", encode_cell))
    )
    path_counts = materialize(path_counts, "kinds")
    counts = _fit_clusters(path_counts, len(labels), k)

    typical_paths = [
        [labels[term.argmax()] for term in matrix if term.any()] for matrix in counts
    ]
    cluster = col("cluster")
    assignments = path_counts.withColumn(
        "cluster", _most_likely_cluster(counts)
    ).select(
        "path",
        "cluster",
        _matrix_literal(typical_paths, "string")[cluster].alias("typical_path"),
        (
            _sum_over_cells(_matrix_literal(_shares(counts).tolist())[cluster])
            / size("path")
        ).alias("fit"),
    )
    return salted_join(paths, assignments, "path", spread_by="id").select(
        "id", "path", "cluster", "typical_path", "fit"
    )


def _fit_clusters(path_counts: DataFrame, n_states: int, k: int) -> np.ndarray:
    """Fit the clusters and return entity counts by cluster, term and state."""
    n_terms = path_counts.agg(F.max(size("path"))).first()[0]
    if not n_terms:
        return np.ones((1, 1, n_states))
    counts = _to_count_array(_init_clusters(path_counts, k), n_terms, n_states)
    for _ in range(_MAX_ITERATIONS):
        cells = path_counts.select(
            _most_likely_cluster(counts).alias("cluster"), "cells", "count"
        )
        cells = cells.select("cluster", explode("cells").alias("cell"), "count")
        count_rows = cells.groupBy("cluster", "cell").sum("count").collect()
        previous_counts = counts
        counts = _to_count_array(count_rows, n_terms, n_states)
        if np.array_equal(previous_counts, counts):
            break
    return counts


def _init_clusters(path_counts: DataFrame, k: int) -> list[tuple[int, int, int]]:
    """Seed each cluster with the path farthest from existing seeds, weighted by entity count."""
    seeds: list[list[int]] = []
    while len(seeds) < k:
        distances = transform(
            _matrix_literal([[], *seeds], "int"),
            lambda seed: size(array_except("cells", seed)),
        )
        farthest = F.max(struct(array_min(distances) * col("count"), "cells"))
        weighted_distance, cells = path_counts.agg(farthest).first()[0]
        if not weighted_distance:
            break
        seeds.append(cells)
    return [
        (cluster_id, cell, 1)
        for cluster_id, cells in enumerate(seeds)
        for cell in cells
    ]


def _to_count_array(
    rows: Sequence[tuple[int, int, int]], n_terms: int, n_states: int
) -> np.ndarray:
    """Convert `(cluster, cell, count)` rows to an array ordered by descending cluster size."""
    clusters = {
        cluster_id: np.zeros((n_terms, n_states)) for cluster_id, _, _ in sorted(rows)
    }
    for cluster_id, cell, count in rows:
        clusters[cluster_id].flat[cell] = count
    return np.array(sorted(clusters.values(), key=lambda matrix: -matrix[0].sum()))


def _shares(counts: np.ndarray) -> np.ndarray:
    """Return state proportions by cluster and cell. Empty terms use the global proportions."""
    filled = np.where(counts.any(axis=2, keepdims=True), counts, counts.sum(axis=0))
    return (filled / np.maximum(filled.sum(axis=2, keepdims=True), 1)).reshape(
        len(counts), -1
    )


def _most_likely_cluster(counts: np.ndarray) -> Column:
    log_probs = np.log(_shares(counts) + _SMOOTHING)
    # Add the cluster-size prior to the first term's cells, since every path has exactly one.
    log_probs[:, : counts.shape[2]] += np.log(counts[:, 0].sum(axis=1, keepdims=True))
    costs = transform(_matrix_literal((-log_probs).tolist()), _sum_over_cells)
    return array_min(transform(costs, lambda cost, n: struct(cost, n.alias("n")))).n


def _sum_over_cells(by_cell: Column) -> Column:
    return aggregate("cells", lit(0.0), lambda acc, cell: acc + by_cell[cell])


def _matrix_literal(rows: list[list], element_type: str = "double") -> Column:
    return from_json(lit(json.dumps(rows)), f"array<array<{element_type}>>")
