"""Tests for column role binding and validation of attribute names and time types."""

from datetime import UTC, date, datetime

import pytest

from backthen import (
    asof,
    bind_roles,
    min_distance,
    snapshot,
    validity_intervals,
    with_distance,
)
from backthen.history import stack, unstack
from tests.support import as_multiset, day


@pytest.fixture
def wide(table):
    return table(
        "note string, `on` date, `a.b` int, key bigint", [("x", day(0), 5, 1)] * 2
    )


def test_binding_by_position_matches_binding_by_name(wide):
    by_position = bind_roles(wide, -1, 1, 2)
    by_name = bind_roles(wide, "KEY", "on", "a.b")
    assert by_position.columns == by_name.columns == ["id", "t", "a.b"]
    assert (
        as_multiset(by_position)
        == as_multiset(by_name)
        == as_multiset([(1, day(0), 5)] * 2)
    )


@pytest.mark.parametrize("role", [4, -5, "missing"])
def test_bind_roles_rejects_missing_column(wide, role):
    with pytest.raises(ValueError, match="no column"):
        bind_roles(wide, attribute=role)


@pytest.mark.parametrize("name", ["id", "T", "as_of", "valid_to", "_slot"])
def test_reserved_attribute_names_require_alias(table, name):
    df = table(f"key int, since date, {name} int", [])
    with pytest.raises(ValueError, match="alias="):
        bind_roles(df)
    assert bind_roles(df, alias="other").columns == ["id", "t", "other"]


@pytest.mark.parametrize("other", ["fam", "FAM", "fam_t"])
def test_snapshot_rejects_conflicting_attribute_names(history, other):
    with pytest.raises(ValueError, match="alias="):
        snapshot([history([], "fam"), history([], other)], day(0))


def test_snapshot_requires_bound_histories(wide):
    with pytest.raises(ValueError, match="at least one"):
        snapshot([], day(0))
    with pytest.raises(ValueError, match="a history has columns"):
        snapshot([wide], day(0))


@pytest.mark.parametrize(
    "axis, d",
    [
        ("date", datetime(2020, 1, 1, 12)),
        ("date", 2020),
        ("int", date(2020, 1, 1)),
        ("timestamp_ntz", datetime(2020, 1, 1, tzinfo=UTC)),
        ("string", "2020-01-01"),
    ],
)
def test_asof_rejects_incompatible_time_types(table, axis, d):
    with pytest.raises(TypeError):
        asof(table(f"id int, t {axis}, v int", []), d)


@pytest.mark.parametrize(
    "axis, text",
    [("date", "2020-02-30"), ("date", "2020-01-01 12:00"), ("double", "soon")],
)
def test_asof_rejects_strings_invalid_for_time_type(table, axis, text):
    with pytest.raises(ValueError):
        asof(table(f"id int, t {axis}, v int", []), text)


def test_timestamps_are_not_truncated_to_dates(table):
    timestamp_df = table("id int, t timestamp_ntz, v int", [])
    for operator in (
        with_distance,
        min_distance,
        lambda df, d: asof(df, d, mirror=True),
    ):
        with pytest.raises(TypeError):
            operator(timestamp_df, day(0))
    with pytest.raises(TypeError):
        validity_intervals(timestamp_df)


def test_stack_unstack_round_trip(history):
    histories = [
        history([(1, 0, None), (None, None, "a")], "x"),
        history([(1, 0, 7)], "y.z", "int"),
    ]
    restored = unstack(stack(histories))
    assert [(df.dtypes, as_multiset(df)) for df in restored] == [
        (df.dtypes, as_multiset(df)) for df in histories
    ]
