"""Tests for snapshot series and comparisons across calendar dates."""

from collections import Counter
from datetime import date
from itertools import pairwise, product

import pytest
from hypothesis import given

from backthen import Calendar, snapshot_series
from backthen.operators.audit import mirror_leaks, tie_conflicts
from backthen.operators.series import count_transitions, snapshot_diff
from tests import brute_force
from tests.support import as_multiset, day

DAYS = [-3, 2, 3, 7, 8, 40]


@pytest.fixture(scope="module")
def calendar(spark):
    return Calendar(spark, map(day, DAYS))


@pytest.mark.parametrize("mirror", [False, True])
@given(x=brute_force.histories(), y=brute_force.histories())
def test_series_returns_one_snapshot_per_distinct_date(history, table, mirror, x, y):
    dates_df = table("as_of date", [(day(d),) for d in (*DAYS, 7, None)])
    expected = [
        (day(d), *row) for d in DAYS for row in brute_force.snapshot([x, y], d, mirror)
    ]
    series_df = snapshot_series(
        [history(x, "x"), history(y, "y")], dates_df, mirror=mirror
    )
    assert as_multiset(series_df) == as_multiset(expected)


def test_series_carries_forward_latest_version_before_calendar_start(spark, history):
    history_df = history([(1, -40000, "older"), (1, -30000, "old"), (1, 6, "late")])
    assert as_multiset(
        snapshot_series([history_df], Calendar(spark, [day(5)]))
    ) == as_multiset([(day(5), 1, "old")])


def test_series_supports_ten_year_daily_calendar(spark, history):
    series_df = snapshot_series(
        [history([(1, 10, "a"), (1, 1000, "b")])],
        Calendar(spark, map(day, range(3653))),
    )
    assert dict(series_df.groupBy("v").count().collect()) == {"a": 990, "b": 2653}


def test_series_supports_full_date_range(spark, history):
    series_df = snapshot_series(
        [history([(1, 0, "a")])], Calendar(spark, [date.min, date.max])
    )
    assert as_multiset(series_df) == as_multiset([(date.max, 1, "a")])


def test_calendar_rejects_non_date_column(table):
    with pytest.raises(TypeError):
        Calendar.read(table("as_of timestamp_ntz", []))


@given(brute_force.histories())
def test_transitions_count_entities_between_consecutive_calendar_dates(
    history, calendar, rows
):
    expected = Counter(
        (day(a), day(b), *pair)
        for (a, b), entity in product(pairwise(DAYS), brute_force.IDS)
        for pair in product(
            *(set(brute_force.values(rows, entity, d)) - {None} for d in (a, b))
        )
    )
    assert {
        row[:4]: row.n_entities
        for row in count_transitions(history(rows), calendar).collect()
    } == expected


def test_snapshot_diff_ignores_duplicates_and_reverted_changes(history):
    history_df = history(
        [
            *[(1, 0, "a"), (1, 3, "b"), (1, 4, "a"), (1, 4, "a")],
            *[(2, 0, "a"), (2, 4, "a"), (2, 4, None)],
            *[(3, 4, None), (4, 9, "a")],
        ]
    )
    diff_df = snapshot_diff([history_df], day(1), day(5))
    assert as_multiset(diff_df) == as_multiset(
        [(2, "changed", True), (3, "added", True)]
    )
    with pytest.raises(ValueError):
        snapshot_diff([history_df], day(5), day(1))


@given(brute_force.histories())
def test_mirror_leaks_counts_extra_rows_returned_by_mirror_mode(
    history, calendar, rows
):
    def count_snapshot_rows(mirror):
        return Counter(
            (day(d), entity)
            for d in DAYS
            for entity, _ in brute_force.snapshot([rows], d, mirror)
        )

    leaks = mirror_leaks(history(rows), calendar).collect()
    assert {(r.as_of, r.id): r.n_leaked for r in leaks} == count_snapshot_rows(
        True
    ) - count_snapshot_rows(False)


@given(brute_force.histories(), brute_force.histories())
def test_tie_conflicts_match_snapshot_row_counts(history, calendar, x, y):
    row_counts = Counter(
        (day(d), row[0]) for d in DAYS for row in brute_force.snapshot([x, y], d)
    )
    conflicts = tie_conflicts([history(x, "x"), history(y, "y")], calendar).collect()
    assert {(r.as_of, r.id): r.n_rows for r in conflicts} == {
        k: n for k, n in row_counts.items() if n > 1
    }
