"""Tests for point-in-time lookups and snapshots."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given

from backthen import asof, current, min_distance, snapshot, with_distance
from backthen.operators.lookup import with_retention_tier
from backthen.operators.ranking import latest_rows
from backthen.operators.snapshots import snapshot_one_row, snapshot_outer
from tests import brute_force
from tests.support import as_multiset, day, session_settings

# Each entity exercises one snapshot rule as of day 100.
SURNAMES = [
    *[(1, 0, "Ash"), (1, 60, "Birch"), (1, 300, "Cedar")],
    *[(2, 100, "Dale")],
    *[(3, 90, "Elm"), (3, 110, "Fir")],
    *[(4, 30, "Gale"), (4, 30, "Hale")],
    *[(5, 101, "Ivy")],
    *[(6, 0, "Jay")],
    *[(7, 0, "Kay"), (7, 50, None)],
    *[(8, None, "Lee"), (None, 0, "May")],
    *[(9, 0, "Dale")],
]
HEIGHTS = [
    *[(1, 0, 170), (1, 50, 172), (2, 0, 165), (3, 0, 180), (4, 60, 160), (4, 60, 161)],
    *[(5, 0, 175), (7, 0, 168), (8, 0, 190), (None, 0, 150), (9, 0, 165)],
]


@pytest.fixture(scope="module")
def students(history):
    return [history(SURNAMES, "fam"), history(HEIGHTS, "rost", "int")]


@pytest.fixture(scope="module")
def rows(students):
    return snapshot(students, day(100)).collect()


@pytest.mark.parametrize(
    "entity, expected",
    [
        pytest.param(
            1, [("Birch", 172)], id="the latest version not after the day wins"
        ),
        pytest.param(2, [("Dale", 165)], id="a version of the day itself counts"),
        pytest.param(3, [("Elm", 180)], id="later versions are invisible"),
        pytest.param(
            4,
            [(f, r) for f in ("Gale", "Hale") for r in (160, 161)],
            id="ties multiply",
        ),
        pytest.param(5, [], id="only future versions drop the entity"),
        pytest.param(6, [], id="a missing history drops the entity"),
        pytest.param(7, [(None, 168)], id="a null hides older values"),
        pytest.param(8, [], id="a null date never matches"),
        pytest.param(None, [], id="a null id never matches"),
    ],
)
def test_snapshot_rule(rows, entity, expected):
    assert as_multiset(row[1:] for row in rows if row.id == entity) == as_multiset(
        expected
    )


def test_mirror_mode_includes_equidistant_future_version(students, rows):
    mirrored = snapshot(students, day(100), mirror=True, keep_dates=True).collect()
    assert as_multiset((r.id, r.fam, r.rost) for r in mirrored) == as_multiset(
        [*rows, (3, "Fir", 180)]
    )
    assert {r.fam: r.fam_t for r in mirrored if r.id == 3} == {
        "Elm": day(90),
        "Fir": day(110),
    }


def test_snapshot_without_id_preserves_duplicate_rows(students, rows):
    rows_without_id = as_multiset(snapshot(students, day(100), keep_id=False))
    assert rows_without_id == as_multiset(row[1:] for row in rows)
    assert rows_without_id["Dale", 165] == 2


@pytest.mark.parametrize("d", [None, day(-1)])
@pytest.mark.parametrize("mirror", [False, True])
def test_snapshot_is_empty_when_date_is_null_or_before_first_version(
    students, d, mirror
):
    assert snapshot(students, d, mirror=mirror).isEmpty()


def test_history_order_only_affects_column_order(students, rows):
    swapped_df = snapshot(students[::-1], day(100).isoformat())
    assert swapped_df.columns == ["id", "rost", "fam"]
    assert as_multiset(swapped_df.select("id", "fam", "rost")) == as_multiset(rows)


@given(brute_force.histories(), brute_force.histories(), brute_force.histories())
def test_all_query_plans_match_brute_force(history, x, y, z):
    histories = [history(x, "x"), history(y, "y"), history(z, "z")]
    for mirror in (False, True):
        expected = brute_force.snapshot([x, y, z], 6, mirror)
        assert as_multiset(snapshot(histories, day(6), mirror=mirror)) == as_multiset(
            expected
        )
        expected = brute_force.snapshot([x], 6, mirror)
        assert as_multiset(asof(histories[0], day(6), mirror=mirror)) == as_multiset(
            expected
        )
    assert as_multiset(snapshot(histories[:1], day(6))) == as_multiset(
        brute_force.snapshot([x], 6)
    )
    skewed_ids = sorted({row[0] for row in x + y} - {None})[::2]
    for mirror in (False, True):
        expected = brute_force.snapshot([x, y, z], 6, mirror)
        assert as_multiset(
            snapshot(histories, day(6), mirror=mirror, heavy=skewed_ids)
        ) == as_multiset(expected)


def test_mirror_mode_keeps_only_equidistant_future_rows_for_skewed_ids(history):
    future_rows = [(1, 8, "ahead"), (1, 9, "too far"), (2, 8, "no past")] * 9000
    x = history([*future_rows, (1, 4, "now"), (1, 3, "old"), (3, 6, "plain")], "x")
    expected = [(1, "ahead")] * 9000 + [(1, "now"), (3, "plain")]
    assert as_multiset(asof(x, day(6), mirror=True)) == as_multiset(expected)


def test_skew_handling_neither_adds_nor_drops_rows(history):
    x = history(
        [(1, 5, "a")] * 9000 + [(1, 2, "old"), (2, 1, "b"), (2, 1, "c"), (4, 1, "d")],
        "x",
    )
    y = history(
        [(2, 3, "p")] * 9000 + [(3, 3, "q")] * 9000 + [(1, 0, "r"), (1, 9, "new")], "y"
    )
    matched_rows = [(1, "a", "r"), (2, "b", "p"), (2, "c", "p")] * 9000
    assert as_multiset(snapshot([x, y], day(6))) == as_multiset(matched_rows)
    outer_df = snapshot_outer([x, y], day(6)).select("id", "x", "y")
    assert as_multiset(outer_df) == as_multiset(
        matched_rows + [(3, None, "q")] * 9000 + [(4, "d", None)]
    )
    latest = latest_rows([x, y])
    assert sorted(latest.heavy) == [1, 2, 3]
    assert [df.count() for df in latest.as_histories()] == [9003, 18001]


def test_outer_snapshot_distinguishes_missing_from_null(students, rows):
    outer_rows = as_multiset(snapshot_outer(students, day(100)))
    unmatched_rows = [
        (5, None, 175, False, True),
        (6, "Jay", None, True, False),
        (8, None, 190, False, True),
    ]
    assert outer_rows == as_multiset(
        [*((*row, True, True) for row in rows), *unmatched_rows]
    )


def test_snapshot_one_row_breaks_ties_and_counts_distinct_values(history):
    tied_df = history(
        [(1, 0, "z"), (1, 1, "a"), (1, 1, "b"), (1, 1, "b"), (1, 1, None), (2, 0, None)]
    )
    assert as_multiset(snapshot_one_row([tied_df], day(5))) == as_multiset(
        [(1, "b", 3), (2, None, 1)]
    )


@pytest.mark.parametrize(
    "kind, value",
    [
        ("map<string,int>", {"a": 1}),
        ("array<string>", ["b", None, "a"]),
        ("struct<a:int,b:array<int>>", (None, [])),
        ("binary", b"\x00\xff"),
    ],
)
def test_snapshot_supports_arbitrary_value_types_and_column_names(history, kind, value):
    history_df = history([(1, 0, None), (1, 1, value), (1, 1, value)], "a.`b` c", kind)
    snapshot_df = snapshot([history_df, history([(1, 0, "x")])], day(1))
    assert snapshot_df.columns == ["id", "a.`b` c", "v"]
    assert as_multiset(snapshot_df) == as_multiset([(1, value, "x")] * 2)


@pytest.mark.parametrize(
    "axis, number", [("int", int), ("double", float), ("decimal(6,1)", Decimal)]
)
def test_lookups_support_numeric_time_columns(table, axis, number):
    years_df = table(
        f"id string, t {axis}, v int", [("a", number(y), y) for y in (2010, 2018, 2022)]
    )
    assert as_multiset(asof(years_df, 2020)) == as_multiset([("a", 2018)])
    assert as_multiset(asof(years_df, 2020, mirror=True)) == as_multiset(
        [("a", 2018), ("a", 2022)]
    )
    assert as_multiset(min_distance(years_df, 2020)) == as_multiset([("a", 2)])


def test_distance_does_not_overflow_at_time_type_bounds(table):
    min_int_df = table("id int, t int, v int", [(1, -(2**31), 0)])
    assert with_distance(min_int_df, 2**31 - 1).first().dist == 2**32 - 1
    min_date_df = table("id int, t date, v int", [(1, date.min, 0)])
    assert (
        with_distance(min_date_df, date.max).first().dist == (date.max - date.min).days
    )


def test_timestamps_compare_at_microsecond_precision_in_any_time_zone(spark, table):
    # This local time doesn't exist in the session time zone: it falls in the DST gap.
    timestamps = [datetime(2020, 3, 8, 2, 30, 0, micros) for micros in (0, 1, 2)]
    history_df = table(
        "id int, t timestamp_ntz, v int", [(1, t, t.microsecond) for t in timestamps]
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert [row.v for row in current(history_df, timestamps[1]).collect()] == [1]


@given(brute_force.histories())
def test_live_tier_preserves_snapshots_from_retention_horizon_onward(history, rows):
    tiered_rows = with_retention_tier(history(rows), day(5)).collect()
    live_rows = [
        (r.id, (r.t - day(0)).days, r.v) for r in tiered_rows if r.tier == "live"
    ]
    assert len(tiered_rows) == len(rows) > len(live_rows)
    for d in range(5, 13):
        assert as_multiset(brute_force.snapshot([live_rows], d)) == as_multiset(
            brute_force.snapshot([rows], d)
        )
