"""Tests for as-of joins."""

from itertools import product

import pytest
from hypothesis import given

from backthen import asof_join
from backthen.operators.counts import reverse_lookup
from backthen.operators.requests import (
    asof_join_max_age,
    asof_join_nearest,
    chained_lookup,
    interpolate,
)
from tests import brute_force
from tests.support import as_multiset, day


@pytest.fixture(scope="module")
def requests(table):
    return lambda request_rows: table(
        "id bigint, as_of date", [(entity, day(d)) for entity, d in request_rows]
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@given(x=brute_force.histories(), y=brute_force.histories())
def test_asof_join_matches_brute_force_per_request(history, requests, how, x, y):
    request_rows = [*product([*brute_force.IDS, 99], [-1, 3, 3, 8, 50, None])]
    no_match_rows = [(None, None, None)] if how == "left" else []
    expected = [
        (entity, day(d), a[2], day(a[1]), b[2], day(b[1]))
        for entity, d in request_rows
        for a, b in product(
            *(brute_force.current(rows, entity, d) or no_match_rows for rows in (x, y))
        )
    ]
    assert as_multiset(
        asof_join(requests(request_rows), [history(x, "x"), history(y, "y")], how)
    ) == as_multiset(expected)


def test_asof_join_rejects_column_collision_and_unsupported_join_type(
    history, table, requests
):
    with pytest.raises(ValueError, match="already have"):
        asof_join(table("id bigint, as_of date, V int", []), [history([])])
    with pytest.raises(ValueError, match="how"):
        asof_join(requests([]), [history([])], "full")


def test_max_age_is_inclusive_and_preserves_nulls(history, requests):
    history_df = history(
        [(1, 0, 5), (1, 0, 7), (1, 0, None), (1, 20, None)], kind="int"
    )
    result_df = asof_join_max_age(
        requests([(1, 10), (1, 11), (1, 20)]), history_df, max_days=10
    )
    assert as_multiset(result_df.drop("id")) == as_multiset(
        [
            (day(10), day(0), 3, 5, 7),
            (day(11), None, 0, None, None),
            (day(20), day(20), 1, None, None),
        ]
    )


def test_nearest_join_breaks_ties_by_earlier_date(history, requests):
    history_df = history([(1, 0, "early"), (1, 10, "late")])
    result_df = asof_join_nearest(
        requests((1, d) for d in (-2, 5, 6, 10, 13, None)), history_df
    )
    assert {r.as_of: (r.dist, r.v) for r in result_df.collect()} == {
        day(-2): (2, "early"),
        day(5): (5, "early"),
        day(6): (4, "late"),
        day(10): (0, "late"),
        day(13): (3, "late"),
        None: (None, None),
    }


def test_interpolation_averages_ties_skips_nulls_and_never_extrapolates(
    history, requests
):
    history_df = history(
        [(1, 0, 90), (1, 0, 110), (1, 2, None), (1, 10, 120)], kind="int"
    )
    result_df = interpolate(
        requests((1, d) for d in (-1, 0, 2, 10, 11)), history_df
    ).orderBy("as_of")
    assert [r.est_v for r in result_df.collect()] == [None, 100, 104, 120, None]


def test_chained_lookup_resolves_each_step_as_of_request_date(history, requests):
    chain = [
        history([(1, 0, 10), (1, 8, None)], "unit", "bigint"),
        history([(10, 2, 20), (10, 5, 21)], "parent", "bigint"),
        history([(20, 0, "north"), (21, 0, "south")], "region"),
    ]
    result_df = chained_lookup(requests((1, d) for d in (1, 3, 6, 9)), chain)
    assert as_multiset(result_df.select("id", "as_of", "region")) == as_multiset(
        [(1, day(3), "north"), (1, day(6), "south")]
    )


@given(brute_force.histories(values=(*"abcdefghijklmnop", None)))
def test_reverse_lookup_returns_id_only_for_unique_match(history, table, rows):
    request_rows = [*product([*"abcz", None], [-1, 0, 5, 11, None])]
    expected = []
    for value, d in request_rows:
        ids = [
            e
            for e in brute_force.IDS
            if value and value in brute_force.values(rows, e, d)
        ]
        expected.append((value, day(d), len(ids), ids[0] if len(ids) == 1 else None))
    requests_df = table(
        "v string, as_of date", [(value, day(d)) for value, d in request_rows]
    )
    assert as_multiset(reverse_lookup(requests_df, history(rows))) == as_multiset(
        expected
    )
