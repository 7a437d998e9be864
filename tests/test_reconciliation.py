"""Tests for reconciling wide roster tables against histories."""

import random
import re

import pytest

from backthen.operators import skew
from backthen.operators.consistency import reconcile
from tests import brute_force
from tests.support import as_multiset, day, physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def verdict(rows: list[tuple], entity, as_of, value) -> str:
    current_values = brute_force.values(rows, entity, as_of)
    return (
        "no_version"
        if not current_values
        else "match" if value in current_values else "differs"
    )


@pytest.mark.parametrize("heavy", [[], [1, 4], list(range(25))])
def test_reconciles_each_row_once_regardless_of_hot_keys(
    table, history, monkeypatch, heavy
):
    monkeypatch.setattr(skew.Workload, "of", lambda *_, **__: skew.Workload(3, heavy))
    rng = random.Random(2)
    strings = ("a", "A", "a ", "", None)
    numbers = (0, 1, None)
    x = brute_force.random_rows(rng, strings) * 2
    y = brute_force.random_rows(rng, numbers, n=60)
    rows = [
        (*row, rng.choice(numbers))
        for row in brute_force.random_rows(rng, strings, n=400)
    ] * 2
    roster_df = table(
        "id bigint, as_of date, x string, y int",
        [(i, day(d), a, b) for i, d, a, b in rows],
    )
    assert as_multiset(
        reconcile(roster_df, [history(x, "x"), history(y, "y", "int")])
    ) == as_multiset(
        (i, day(d), a, b, verdict(x, i, d, a), verdict(y, i, d, b))
        for i, d, a, b in rows
    )


def test_handles_empty_history_and_empty_roster(table, history):
    roster_df = table("id bigint, as_of date, v string", [(1, day(0), None)])
    assert as_multiset(reconcile(roster_df, [history([])])) == as_multiset(
        [(1, day(0), None, "no_version")]
    )
    assert reconcile(roster_df.limit(0), [history([(1, 0, "a")])]).isEmpty()


def test_preserves_roster_columns_and_types(table, history):
    roster_df = table("school string, id int, as_of date, v int", [("s", 1, day(1), 0)])
    result_df = reconcile(
        roster_df, [history([(1, 0, -0.0), (1, 0, 2.5)], kind="double")]
    )
    assert result_df.dtypes == [*roster_df.dtypes, ("v_check", "string")]
    assert as_multiset(result_df) == as_multiset([("s", 1, day(1), 0, "match")])


def test_non_skewed_ids_are_shuffled_once_for_any_number_of_histories(spark):
    df = spark.range(3000).selectExpr(
        "id & 127 AS id", "DATE '2020-01-01' + hash(id) % 90 AS t"
    )
    roster_df = df.selectExpr("id", "t AS as_of", "1 AS x", "2 AS y", "3 AS z")
    plan = physical_plan(
        reconcile(
            roster_df, [df.selectExpr("*", f"day(t) AS {name}") for name in "xyz"]
        )
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_task_count_scales_with_number_of_sorts(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10_000)
    dfs = [spark.range(200_000)]
    assert skew.Workload.of(dfs, sorts=4).tasks > 3 * skew.Workload.of(dfs).tasks
