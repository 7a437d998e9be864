"""Tests for intervals, periods and compaction against a day-by-day brute-force reference."""

from collections import Counter, defaultdict
from itertools import combinations, groupby, product

import pytest
from hypothesis import given

from backthen import timeline, validity_intervals
from backthen.operators.compaction import change_log, compact
from backthen.operators.consistency import stale_periods
from backthen.operators.counts import headcount_daily
from backthen.operators.intervals import periods, time_weighted_mean, valid_on
from backthen.operators.overlap import overlaps
from tests import brute_force
from tests.support import as_multiset, day

ALL_DAYS = range(-1, 14)


def runs(days: list[int]) -> list[tuple[int, int]]:
    """Return the first and last day of each run of consecutive days in a sorted list."""
    groups = [
        list(run) for _, run in groupby(enumerate(days), lambda pair: pair[1] - pair[0])
    ]
    return [(run[0][1], run[-1][1]) for run in groups]


@given(brute_force.histories())
def test_interval_filter_matches_asof_lookup(history, rows):
    valid_df = valid_on(validity_intervals(history(rows)), day(5))
    assert as_multiset(valid_df.select("id", "v")) == as_multiset(
        brute_force.snapshot([rows], 5)
    )


@given(brute_force.histories(), brute_force.histories())
def test_timeline_matches_daily_snapshots(history, x, y):
    rows = timeline([history(x, "x"), history(y, "y")]).collect()
    for d in ALL_DAYS:
        valid_rows = [
            r for r in rows if r.valid_from <= day(d) < (r.valid_to or day(999))
        ]
        assert as_multiset((r.id, r.x, r.y) for r in valid_rows) == as_multiset(
            brute_force.snapshot([x, y], d)
        )


@given(brute_force.histories())
def test_periods_are_contiguous_runs_of_each_value(history, rows):
    def get_valid_days(entity, value):
        return [d for d in ALL_DAYS if value in brute_force.values(rows, entity, d)]

    expected = [
        (entity, value, day(first), None if last == ALL_DAYS[-1] else day(last + 1))
        for entity, value in product(brute_force.IDS, "abc")
        for first, last in runs(get_valid_days(entity, value))
    ]
    assert as_multiset(periods(history(rows))) == as_multiset(expected)


@given(brute_force.histories())
def test_daily_headcounts(history, rows):
    expected = Counter(
        (day(d), value)
        for d in range(3, 10)
        for _, value in set(brute_force.snapshot([rows], d))
    )
    counts_df = headcount_daily(history(rows), day(3), day(9))
    assert as_multiset(counts_df) == as_multiset(
        (*key, n) for key, n in expected.items() if key[1] is not None
    )


@pytest.mark.parametrize("tile_size", [4, 1000])
@given(rows=brute_force.histories())
def test_overlaps_count_each_shared_day_once(history, tile_size, rows):
    shared_days = defaultdict(list)
    for d, value in product(range(2, 11), "abc"):
        entity_ids = sorted(
            {e for e, v in brute_force.snapshot([rows], d) if v == value}
        )
        for pair in combinations(entity_ids, 2):
            shared_days[value, *pair].append(day(d))
    expected = [
        (*key, len(days), days[0], days[-1]) for key, days in shared_days.items()
    ]
    assert as_multiset(
        overlaps(history(rows), day(2), day(10), tile_size)
    ) == as_multiset(expected)


@given(brute_force.histories((True, True, False, None)), brute_force.histories())
def test_stale_periods_cover_active_days_without_recent_measurement(
    history, states, measurements
):
    def is_stale(entity, d):
        recent_values = [
            v for e, t, v in measurements if e == entity and t in (d - 1, d)
        ]
        return any(brute_force.values(states, entity, d)) and not any(recent_values)

    expected = [
        (entity, day(first), day(last), last - first + 1)
        for entity in brute_force.IDS
        for first, last in runs([d for d in range(2, 11) if is_stale(entity, d)])
    ]
    stale_df = stale_periods(
        history(states, kind="boolean"), history(measurements), 2, day(2), day(10)
    )
    assert as_multiset(stale_df) == as_multiset(expected)


@given(brute_force.histories(("a", "b", None)))
def test_compaction_keeps_only_dates_with_value_changes(history, rows):
    def get_values(entity, d):
        return set(brute_force.values(rows, entity, d))

    expected = [
        (entity, day(d), value)
        for entity, d in product(brute_force.IDS, ALL_DAYS)
        if get_values(entity, d) != get_values(entity, d - 1)
        for value in get_values(entity, d)
    ]
    assert as_multiset(compact(history(rows))) == as_multiset(expected)


def test_compaction_detects_change_when_min_and_max_are_unchanged(history):
    rows = [
        (1, d, v)
        for d, values in enumerate(["abd", "acd", "acd", "abd"])
        for v in values
    ]
    assert {r.t for r in compact(history(rows)).collect()} == {day(0), day(1), day(3)}


def test_change_log_reports_previous_date_even_for_redundant_version(history):
    df = history(
        [(1, 0, "b"), (1, 1, "b"), (1, 1, None), (1, 2, "b"), (1, 2, "a"), (1, 3, None)]
    )
    assert as_multiset(change_log([df])) == as_multiset(
        [
            ("v", 1, day(2), day(1), ["b"], ["a", "b"]),
            ("v", 1, day(3), day(2), ["a", "b"], []),
        ]
    )


def test_time_weighted_mean_splits_by_year_and_skips_null_days(history):
    df = history([(1, -10, 100), (1, 100, None), (1, 266, 130)], kind="int")
    assert as_multiset(time_weighted_mean(df, 2019, 2021)) == as_multiset(
        [(1, 2019, 10, 100.0), (1, 2020, 200, 115.0), (1, 2021, 365, 130.0)]
    )
