"""Tests that operators handle attribute names that need quoting or match internal column names."""

import random

import pytest

from backthen import Calendar
from backthen.operators import (
    audit,
    compaction,
    consistency,
    counts,
    identity,
    intervals,
    lookup,
    requests,
    series,
    snapshots,
)
from tests.brute_force import random_rows
from tests.support import as_multiset, day


def calendar(history_df):
    return Calendar(history_df.sparkSession, [day(3), day(8)])


def as_roster(history_df):
    return history_df.withColumnRenamed("t", "as_of")


def as_requests(history_df):
    return as_roster(history_df).select("id", "as_of")


OPERATIONS = {
    "mirror": lambda df: lookup.asof(df, day(5), mirror=True),
    "outer": lambda df: snapshots.snapshot_outer([df], day(5)),
    "one row": lambda df: snapshots.snapshot_one_row([df], day(5)),
    "rollup": lambda df: snapshots.snapshot_rollup(
        [df], df.toDF("id", "t", "size"), day(5)
    ),
    "series": lambda df: series.snapshot_series([df], calendar(df), mirror=True),
    "diff": lambda df: series.snapshot_diff([df], day(3), day(8)),
    "flows": lambda df: series.count_transitions(df, calendar(df)),
    "as-of join": lambda df: requests.asof_join(as_requests(df), [df]),
    "interpolation": lambda df: requests.interpolate(as_requests(df), df),
    "reverse lookup": lambda df: counts.reverse_lookup(as_roster(df), df),
    "timeline": lambda df: intervals.timeline([df]),
    "periods": intervals.periods,
    "compaction": compaction.compact,
    "ties": lambda df: audit.tie_conflicts([df], calendar(df)),
    "reconciliation": lambda df: consistency.reconcile(as_roster(df), [df]),
    "persons": lambda df: identity.merged_snapshot([df], df.limit(0), day(5)),
}


@pytest.mark.parametrize("use", OPERATIONS)
def test_result_is_independent_of_attribute_name(history, use):
    rows = random_rows(random.Random(8), values=(1, 2, 3, None))
    quoted_result, plain_result = (
        as_multiset(OPERATIONS[use](history(rows, name, "bigint")))
        for name in ("a.`b", "value")
    )
    assert quoted_result and quoted_result == plain_result
