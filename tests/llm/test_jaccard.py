"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from backthen.llm import jaccard
from backthen.llm.minhash import SimilarityConfig, least_matches
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import as_multiset


def shingles_of(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def similarity_of(a: set, b: set) -> float:
    return len(a & b) / max(len(a | b), 1)


def brute_force_pairs(rows: list[tuple]) -> tuple[list[tuple], set[frozenset]]:
    """Return the expected join rows and the row indices of each near-duplicate cluster."""
    texts = [row[1] or "" for row in rows]
    shingles = list(map(shingles_of, texts))
    indices = range(len(rows))

    def is_near_duplicate(i: int, j: int) -> bool:
        similar_size = 2 * min(len(shingles[i]), len(shingles[j])) > max(
            len(shingles[i]), len(shingles[j])
        )
        return (
            texts[i] == texts[j]
            or similar_size
            and similarity_of(shingles[i], shingles[j]) >= 0.8
        )

    adjacency = [[j for j in indices if is_near_duplicate(i, j)] for i in indices]
    clusters = [frozenset([i]) for i in indices]
    for neighbours in adjacency:
        merged = frozenset().union(*(clusters[j] for j in neighbours))
        clusters = [
            merged if i in merged else cluster for i, cluster in enumerate(clusters)
        ]
    min_ids = [
        min({rows[j][0] for j in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    text_counts = Counter(texts)
    joined = [
        (rows[i][0], min_ids[i], len(adjacency[i]) - 1, text_counts[texts[i]])
        for i in indices
    ]
    return joined, set(clusters)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base_text = prose(rng, 120)
    shared_prefix = prose(rng, 60)
    long_text = prose(rng, 40_000)
    texts = [replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(120)]
    texts += [f"{shared_prefix} {prose(rng, rng.randrange(2, 40))}" for _ in range(40)]
    chain = [prose(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts += (
        chain
        + [prose(rng, 50) for _ in range(20)]
        + [long_text, replace_random_words(rng, long_text, 300)]
    )
    texts += EDGE_CASE_TEXTS * 2 + [
        "One",
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, "nameless"),
        (0, "an id given twice"),
    ]
    return [(*row, "mine") for row in rows + rows[:5]]


def test_clusters_and_link_counts_match_brute_force(table, rows):
    docs_df = table(f"{DOCS}, digest string", rows)
    assert as_multiset(
        jaccard.jaccard_join(docs_df, block_bytes=200_000)
    ) == as_multiset(brute_force_pairs(rows)[0])


def test_deduplication_keeps_lowest_id_row_per_cluster(table, rows):
    def id_nulls_last(row: tuple) -> float:
        return math.inf if row[0] is None else row[0]

    expected = [
        min((rows[i] for i in cluster), key=id_nulls_last)
        for cluster in brute_force_pairs(rows)[1]
    ]
    assert as_multiset(
        jaccard.drop_near_duplicates(table(f"{DOCS}, row string", rows))
    ) == as_multiset(expected)


@pytest.mark.parametrize("compared", [32, 96, 160])
def test_pruning_threshold_is_where_posterior_crosses_tolerance(compared):
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = least_matches(compared, 0.8, 1e-4)
    assert posterior(min_matches - 1) < 1e-4 <= posterior(min_matches)


def test_signatures_estimate_similarity_and_pruning_keeps_only_similar_pairs():
    rng, config = random.Random(2), SimilarityConfig()
    originals = [prose(rng, 200) for _ in range(300)]
    texts = originals + [
        replace_random_words(rng, text, n % 30) for n, text in enumerate(originals)
    ]
    signature_bytes = b"".join(map(config.signature, config.shingles(pa.array(texts))))
    signatures = np.frombuffer(signature_bytes, "<u2").reshape(600, -1)
    shingles = list(map(shingles_of, texts))
    exact = np.array(list(map(similarity_of, shingles[:300], shingles[300:])))
    errors = (signatures[:300] == signatures[300:]).mean(axis=1) - exact
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045

    candidates, _ = config.prune(signatures, np.arange(300), np.arange(300, 600))
    assert (
        set(np.flatnonzero(exact >= 0.8)) <= set(candidates)
        and exact[candidates].min() > 0.45
    )
