"""Tests for hierarchies, connected components and entity resolution."""

import random
from collections import Counter

import pytest

from backthen import Calendar
from backthen.operators import components, hierarchy, identity
from tests.support import as_multiset, day


def shortest_paths(edges: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    distances, frontier, length = {}, set(edges), 1
    while frontier:
        distances |= dict.fromkeys(frontier, length)
        frontier = {
            (a, c) for a, b in frontier for via, c in edges if via == b
        } - distances.keys()
        length += 1
    return distances


@pytest.fixture
def passes(monkeypatch) -> Counter:
    """Count, by label, the `materialize` calls that truncate lineage in iterative operators."""
    counts = Counter()

    def materialize_spy(df, label, original=hierarchy.materialize):
        counts[label] += 1
        return original(df, label)

    for module in (hierarchy, components):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return counts


def test_transitive_closure_finds_shortest_paths_in_few_iterations(table, passes):
    rng = random.Random(1)
    random_edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(40)]
    cycle_edges = [(100 + n, 100 + (n + 1) % 50) for n in range(50)]
    edges = [*random_edges, *cycle_edges, (200, 200), (200, 200)]
    closure_df = hierarchy.transitive_closure(
        table("id bigint, ancestor bigint", edges)
    )
    assert as_multiset(closure_df) == as_multiset(
        (*pair, n) for pair, n in shortest_paths(edges).items()
    )
    assert passes["paths"] <= 7


def test_unknown_parents_are_roots_and_null_parent_supersedes_older_edges(history):
    tree_df = history(
        [(1, 0, 2), (2, 0, 3), (2, 1, None), (4, 0, 9), (5, 0, 5)], kind="bigint"
    )
    assert as_multiset(hierarchy.ancestors(tree_df, day(1))) == as_multiset(
        [(1, 2, 1, True), (4, 9, 1, True), (5, 5, 1, False)]
    )


def test_subtree_headcounts_deduplicate_members_across_paths(spark, history):
    diamond_with_cycle = [
        (10, 0, 20),
        (10, 0, 21),
        (11, 0, 20),
        (20, 0, 21),
        (21, 0, 20),
    ]
    members = [(1, 0, 10), (1, 0, 11), (2, 0, 10), (2, 0, 10), (3, 0, 20), (3, 0, 10)]
    counts_df = hierarchy.subtree_headcounts(
        history(members, kind="bigint"),
        history(diamond_with_cycle, kind="bigint"),
        Calendar(spark, [day(0)]),
    )
    assert as_multiset(counts_df.drop("as_of")) == as_multiset(
        [(10, 3, 3), (11, 1, 1), (20, 1, 3), (21, 0, 3)]
    )


def test_connected_components_converge_quickly_on_chain_star_and_random_graphs(
    table, passes
):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *((n, n + 1) for n in range(100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((n, 2050) for n in range(2000, 2100)),
        *((rng.randrange(3000, 3080), rng.randrange(3000, 3080)) for _ in range(50)),
        (-5, -5),
    ]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    components_df = components.connected_components(table("a bigint, b bigint", edges))
    assert as_multiset(components_df) == as_multiset(
        (node, min(group)) for node, group in groups.items()
    )
    assert passes["links"] <= 9


def test_merged_snapshot_combines_linked_ids_until_link_is_revoked(history):
    aliases_df = history([(2, 0, 1), (3, 0, 2), (4, 0, 1), (4, 1, None)], kind="bigint")
    surnames_df = history([(2, 0, "old"), (3, 2, "new"), (4, 3, "apart")], "fam")
    heights_df = history([(2, 1, 170), (3, 1, None), (4, 0, 150)], "rost", "int")
    assert as_multiset(
        identity.merged_snapshot([surnames_df, heights_df], aliases_df, day(5))
    ) == as_multiset(
        [(1, "new", day(2), 170, day(1)), (4, "apart", day(3), 150, day(0))]
    )
