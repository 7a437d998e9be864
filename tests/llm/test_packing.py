"""Tests that bin packing is best-fit, respects conflict constraints and preserves all tokens."""

import random
from collections import Counter, defaultdict

import pytest

from backthen.llm import packing
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.support import as_multiset

ITEMS = "doc_id long, n_tokens int, source string, cluster long"


def assert_valid(placements: list, capacity: int) -> None:
    bins = defaultdict(list)
    for row in placements:
        assert (row.bin_id is None) == (row.n_tokens == 0)
        if row.n_tokens:
            bins[row.bin_id].append(row)
    for chunks in bins.values():
        offset = 0
        for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
            assert chunk.bin_offset == offset
            offset += chunk.n_tokens
        assert offset <= capacity
        for column in ("source", "cluster"):
            non_null_values = [
                chunk[column] for chunk in chunks if chunk[column] is not None
            ]
            assert len(non_null_values) == len(set(non_null_values))


def test_places_each_chunk_in_fullest_compatible_bin():
    rng = random.Random(1)
    bins = packing.OpenBins(50)
    chunks_by_bin = defaultdict(list)
    for _ in range(1500):
        size, source, cluster = (
            rng.randint(1, 50),
            1 << rng.randrange(5),
            1 << rng.randrange(30),
        )
        compatible_bins = {
            bin_id: used
            for bin_id, chunks in chunks_by_bin.items()
            if (used := sum(chunk[0] for chunk in chunks)) + size <= 50
            and all(
                source != other_source and cluster != other_cluster
                for _, other_source, other_cluster in chunks
            )
        }
        bin_id, offset = bins.place(size, source, cluster)
        assert offset == max(compatible_bins.values(), default=0)
        assert (
            compatible_bins[bin_id] == offset
            if compatible_bins
            else bin_id not in chunks_by_bin
        )
        chunks_by_bin[bin_id].append((size, source, cluster))


def test_skewed_source_and_cluster_pack_densely_without_conflicts(table):
    rng = random.Random(2)
    rows = [
        (n, int(rng.expovariate(1 / 70)) + 1, f"s{n % 3 and n % 20}", n * (n % 3 != 1))
        for n in range(4000)
    ]
    items_df = table(ITEMS, rows)
    placements = packing.pack(items_df, 128, shard_size=1000).collect()
    assert_valid(placements, 128)
    chunks = [
        (n, offset, min(128, size - offset))
        for n, size, *_ in rows
        for offset in range(0, size, 128)
    ]
    assert as_multiset(
        (r.doc_id, r.doc_offset, r.n_tokens) for r in placements
    ) == as_multiset(chunks)
    assert sum(row[1] for row in rows) > 0.95 * 128 * len(
        {row.bin_id for row in placements}
    )
    assert as_multiset(
        packing.pack(items_df.repartition(3), 128, shard_size=1000)
    ) == as_multiset(placements)


def test_preserves_edge_case_and_duplicate_documents(table):
    rows = [
        (n, text, None, "mine")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "word " * 100_000])
    ]
    rows += [(None, "a b", "s", "mine")] * 3 + [(20, "a b", None, None)]
    docs_df = table("doc_id long, text string, source string, n_tokens string", rows)
    placements = packing.pack_documents(docs_df, 64).collect()
    assert_valid(placements, 64)
    actual, expected = Counter(), Counter()
    for row in placements:
        actual[row.doc_id] += row.n_tokens
    for doc_id, text, *_ in rows:
        expected[doc_id] += len(split_words(text))
    assert dict(actual) == dict(expected)


def test_assembled_sequences_contain_each_token_once_with_correct_offsets(table):
    rng = random.Random(3)
    rows = [(n, [1000 * n + i for i in range(rng.randrange(40))]) for n in range(60)]
    docs_df = table("doc_id long, ids array<int>", rows)
    items_df = docs_df.selectExpr(
        "*", "size(ids) AS n_tokens", "doc_id % 9 AS source", "doc_id cluster"
    )
    sequences = packing.assemble_sequences(
        packing.pack(items_df, 16), docs_df
    ).collect()
    assert sorted(t for row in sequences for t in row.tokens) == [
        t for _, ids in rows for t in ids
    ]
    for row in sequences:
        assert len(row.tokens) <= 16
        assert [row.tokens[offset] // 1000 for offset in row.bin_offsets] == row.doc_ids


def test_capacity_must_be_positive(table):
    with pytest.raises(ValueError, match="positive"):
        packing.pack(table(ITEMS, []), 0)
