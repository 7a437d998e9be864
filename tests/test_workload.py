"""Tests that per-entity operations shuffle rows once, into partitions of bounded size."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from backthen.models import anomalies, forecast, risk
from backthen.operators import audit, skew
from backthen.operators.calendar import Calendar
from backthen.operators.compaction import compact
from backthen.operators.intervals import timeline
from backthen.operators.sketches import quantiles
from backthen.stores.scratch import materialize
from tests.support import as_multiset, day, physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def shuffles(df: DataFrame) -> list[str]:
    """Return the keys and partition count of each hash shuffle in the physical plan."""
    partitionings = re.findall(
        r"Arguments: hashpartitioning\((.*?)\), [A-Z]", physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", spec) for spec in partitionings]


def capture_materialized(module, monkeypatch) -> list[DataFrame]:
    """Patch the module's ``materialize`` and return a list that records its input DataFrames."""
    captured_dfs = []

    def record_and_materialize(rows: DataFrame, label: str) -> DataFrame:
        captured_dfs.append(rows)
        return materialize(rows, label)

    monkeypatch.setattr(module, "materialize", record_and_materialize)
    return captured_dfs


@pytest.fixture(scope="module")
def even(spark):
    """Return a history of 100 entities with 30 versions each, spanning five years."""
    return spark.range(3000).selectExpr(
        "id % 100 AS id",
        "DATE '2020-01-01' + int(id / 100) * 60 AS t",
        "int(120 + id / 100) AS v",
    )


@pytest.fixture(scope="module")
def untidy(spark):
    """Return a history of six entities with ties, duplicates and nulls in every column."""
    return spark.range(400).selectExpr(
        "nullif(pmod(hash(id, 1), 7), 6) AS id",
        "DATE '2020-01-01' + nullif(pmod(hash(id, 2), 25), 24) AS t",
        "nullif(pmod(hash(id, 3), 3), 2) AS v",
    )


def assert_skew_handling_preserves_results(compute, monkeypatch):
    results = []
    for skewed_ids in ([], [1, 4], list(range(6))):
        monkeypatch.setattr(
            skew.Workload, "of", lambda _, ids=skewed_ids: skew.Workload(3, ids)
        )
        results.append(as_multiset(compute()))
    assert results[0] and results[0] == results[1] == results[2]


@pytest.mark.parametrize("n_rows", [200_000, 800_000])
def test_partition_size_stays_bounded_as_table_grows(spark, monkeypatch, n_rows):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10_000)
    df = spark.range(n_rows).selectExpr(
        "CASE id % 10 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END"
    )
    df = df.toDF("id")
    workload = skew.Workload.of([df])
    partition_sizes = dict(
        workload.gathered(df).groupBy(spark_partition_id()).count().collect()
    ).values()
    assert max(partition_sizes) < 12_000 and sum(partition_sizes) == 0.8 * n_rows
    assert workload.heavy == [0] and workload.set_apart(df).count() == 0.1 * n_rows


def test_profile_partition_count_scales_with_history_size(spark):
    history_df = spark.range(10_000_000).selectExpr(
        "id DIV 20 AS id", "id % 20 AS t", "id AS v"
    )
    assert (
        max(int(spec.split()[-1]) for spec in shuffles(audit.profile(history_df))) >= 19
    )


def test_skew_handling_preserves_profile(untidy, monkeypatch):
    assert_skew_handling_preserves_results(lambda: audit.profile(untidy), monkeypatch)


def test_tie_conflicts_and_quantiles_shuffle_versions_once(spark, even):
    calendar = Calendar(spark, [day(100), day(900)])
    conflicts_df = audit.tie_conflicts([even, even.toDF("id", "t", "w")], calendar)
    assert shuffles(conflicts_df) == ["id, 8"]
    assert shuffles(quantiles(even, calendar, {"median": 0.5})) == ["id, 8", "as_of, 8"]


def test_skew_handling_preserves_tie_conflicts(spark, untidy, monkeypatch):
    histories = [untidy, untidy.selectExpr("id", "t + 2 AS t", "string(v) AS count")]
    calendar = Calendar(spark, map(day, (1, 5, 6, 30)))
    assert_skew_handling_preserves_results(
        lambda: audit.tie_conflicts(histories, calendar), monkeypatch
    )


def test_versions_are_replicated_per_cutoff_only_after_shuffle(even, monkeypatch):
    forecast_dfs = capture_materialized(forecast, monkeypatch)
    risk_dfs = capture_materialized(risk, monkeypatch)
    forecast.forecast(even, day(1400))
    status_df = even.selectExpr("id", "t", "IF(v > 130 + id, 'out', 'in') AS v")
    risk.predict_state_risk(status_df, day(1400), ["in"], "out")
    assert [shuffles(examples_df) for examples_df in forecast_dfs + risk_dfs] == [
        ["id, 8"]
    ] * 2


def test_compaction_shuffles_once(even):
    assert shuffles(compact(even)) == ["id, 8"]


def test_skew_handling_preserves_compaction_results(untidy, monkeypatch):
    assert_skew_handling_preserves_results(lambda: compact(untidy), monkeypatch)


def test_timeline_shuffles_once_for_all_histories(even):
    assert shuffles(timeline([even.toDF("id", "t", name) for name in "xyz"])) == [
        "id, 8"
    ]


def test_skew_handling_preserves_timeline_for_any_value_type(untidy, monkeypatch):
    map_history_df = untidy.filter("v = 1").selectExpr(
        "id", "t + 2 AS t", "map('on', t) AS w"
    )
    assert_skew_handling_preserves_results(
        lambda: timeline([untidy, map_history_df]), monkeypatch
    )


def test_anomaly_expectations_shuffle_once_and_stay_within_jit_limit(
    even, monkeypatch, capsys
):
    materialized_dfs = capture_materialized(anomalies, monkeypatch)
    anomalies.score_anomalies(even, (50, 250))
    daily_df, expectations_df = materialized_dfs
    assert shuffles(daily_df) == ["id, 8"]
    assert "lambdafunction" not in physical_plan(expectations_df)
    expectations_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets methods larger than 8,000 bytes instead of JIT-compiling them.
    assert method_sizes and max(map(int, method_sizes)) < 8000
