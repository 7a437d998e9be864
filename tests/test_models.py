"""Tests that models outperform baselines on held-out data without leaking future data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from backthen.models.anomalies import score_anomalies
from backthen.models.forecast import forecast, forecast_errors
from backthen.models.paths import cluster_paths, build_term_paths
from backthen.models.risk import predict_state_risk
from backthen.register import plain_sql as sql
from backthen.register import predictions
from backthen.register.tables import YEAR_END_2022, Register
from tests.sql_support import assert_matches_sql
from tests.support import as_multiset, day


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def area_under_curve(scores, labels) -> float:
    scores = np.array(scores, float)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_forecast_beats_last_value_baseline_without_leakage(spark, folder, caplog):
    caplog.set_level("INFO", "backthen")
    result_df = predictions.height_forecast(spark, folder)
    expected_sql = f"""
        SELECT id AS id_stud, arg_max(height, dat) FILTER (dat <= DATE '2022-06-15') AS last_rost,
            max(dat) AS target_dat, arg_max(height, dat) AS actual_rost
        FROM {sql.DAILY_HEIGHTS} WHERE dat <= DATE '2022-06-15' + 365
        GROUP BY id HAVING last_rost IS NOT NULL AND target_dat > DATE '2022-06-15'"""
    assert_matches_sql(result_df.drop("predicted_rost").toArrow(), expected_sql, folder)
    rows = result_df.collect()
    model_error = sum(abs(r.predicted_rost - r.actual_rost) for r in rows)
    assert model_error < 0.5 * sum(abs(r.last_rost - r.actual_rost) for r in rows)
    assert "last_value" in caplog.text

    is_future = (col("t") > YEAR_END_2022).cast("int")
    heights_df = Register(spark, folder).plausible_heights()
    perturbed_df = heights_df.withColumn("rost", col("rost") + 9 * is_future)
    perturbed_forecast = dict(
        forecast(perturbed_df, YEAR_END_2022).select("id", "predicted").collect()
    )
    assert perturbed_forecast == pytest.approx(
        {r.id_stud: r.predicted_rost for r in rows}
    )


def test_forecast_learns_linear_growth_despite_dirty_data(history):
    rng = random.Random(6)
    rows = [
        (None, 0, 150),
        (1, None, 150),
        (1, 5, None),
        (2, -40000, 150),
        (3, 30000, 150),
    ]
    for entity in range(300):
        start, rate = rng.uniform(110, 150), rng.choice([0, 6])
        days = range(rng.randrange(90), 1800, 90)
        rows += [(entity, d, int(start + rate * d / 365)) for d in days] * rng.choice(
            [1, 2]
        )
    errors = forecast_errors(forecast(history(rows, kind="int"), day(1400)))
    assert errors["model"] < 0.6 and errors["last_value"] > 2.5


def test_forecast_training_includes_earliest_years(history):
    rows = [
        (entity, d, 100 + entity + d // 50)
        for entity in range(40)
        for d in (0, 300, 600)
    ]
    rows += [(99, 3350, 120), (99, 3650, 126), (99, 3950, 132)]
    (row,) = forecast(history(rows, kind="int"), day(3650)).collect()
    assert row.predicted == pytest.approx(132)


def test_forecast_falls_back_to_last_value_without_training_data(history):
    df = history([(1, 0, 150), (1, 100, 152)], kind="int")
    assert as_multiset(forecast(df, day(10))) == as_multiset(
        [(1, 150.0, day(100), 152.0, 150.0)]
    )


def test_risk_model_beats_warning_state_baseline_without_leakage(spark, folder, caplog):
    caplog.set_level("INFO", "backthen")
    result_df = predictions.withdrawal_risk(spark, folder)
    expected_sql = f"""
        SELECT DISTINCT id AS id_stud, id IN (
            SELECT id FROM {sql.versions("stud_status")}
            WHERE status = 'withdrawn' AND dat - DATE '2022-06-15' BETWEEN 1 AND 365) AS withdrew
        FROM {sql.current("stud_status", "2022-06-15")}
        WHERE status IN ('enrolled', 'probation', 'leave')"""
    assert_matches_sql(result_df.drop("risk").toArrow(), expected_sql, folder)

    past_df = (
        Register(spark, folder).history("stud_status").filter(col("t") <= YEAR_END_2022)
    )
    past_only_rows = sorted(
        predict_state_risk(
            past_df, YEAR_END_2022, predictions.STUDYING, "withdrawn"
        ).collect()
    )
    _, labels, risks = zip(*sorted(result_df.collect()))
    assert [r.risk for r in past_only_rows] == pytest.approx(risks, abs=1e-6)
    assert 0 < min(risks) and max(risks) < 1
    baseline_auc = area_under_curve(
        [r.states != ["enrolled"] for r in past_only_rows], labels
    )
    assert area_under_curve(risks, labels) > baseline_auc
    assert f"'simple': {baseline_auc:.6f}"[:-1] in caplog.text


def test_risk_model_recovers_simulated_rates_despite_dirty_data(history):
    rng = random.Random(7)
    rates = {"fine": 0.1, "warned": 0.6}
    rows = [(None, 0, "fine"), (-1, None, "fine"), (-2, 0, None), (-3, -40000, "fine")]
    for entity in range(3000):
        start = rng.choice([300, 665, 1030])
        state = rng.choice(list(rates))
        final_state = "left" if rng.random() < rates[state] else "done"
        rows += [(entity, start, state)] * rng.choice([1, 2]) + [
            (entity, start + 200, final_state)
        ]
    risks_df = predict_state_risk(history(rows), day(1095), list(rates), "left")
    assert [row.id for row in risks_df.filter("id < 0 OR id IS NULL").collect()] == [-3]
    mean_risk_df = risks_df.groupBy(col("states")[0]).avg("risk")
    assert dict(mean_risk_df.collect()) == pytest.approx(rates, abs=0.05)


def test_detects_injected_anomalies_without_false_positives(history):
    rng = random.Random(4)
    heights = {
        (entity, d): round(start + 6 * d / 365 + rng.gauss(0, 0.8))
        for entity, start in enumerate(rng.uniform(110, 150) for _ in range(200))
        for d in range(rng.randrange(50), 1500, 120)
    }
    # Inject synthetic data entry errors, at most one per entity, at a random point in its history.
    corruptions = [
        ("wrong_unit", lambda height: height * 10),
        ("wrong_unit", lambda height: height // 100),
        ("placeholder", lambda height: -1),
        ("outlier", lambda height: height + 20),
        ("missing", lambda height: None),
    ]
    injected = {}
    for entity, (verdict, corrupt) in enumerate(corruptions * 12):
        key = rng.choice([key for key in heights if key[0] == entity])
        injected[entity, day(key[1])], heights[key] = verdict, corrupt(heights[key])

    isolated_rows = [(999, -40000, 140)] * 2
    invalid_rows = [(None, 0, 1), (1, None, 1)]
    catch_all_rows = [
        (998, rng.randrange(200), rng.randrange(120, 180)) for _ in range(100)
    ]
    rows = (
        [(*key, height) for key, height in heights.items()]
        + isolated_rows
        + catch_all_rows
        + invalid_rows
    )
    scored_rows = score_anomalies(history(rows, kind="int"), (50, 250)).collect()
    assert len(scored_rows) == len(rows) - len(invalid_rows)
    assert {
        (r.id, r.t): r.verdict for r in scored_rows if r.verdict != "normal"
    } == injected
    labeled_scores = [
        (r.score, (r.id, r.t) in injected) for r in scored_rows if r.v is not None
    ]
    assert area_under_curve(*zip(*labeled_scores)) == 1


def test_anomaly_scores_vary_smoothly_with_history_length(history):
    rows = [(entity, 7 * n, 150) for entity in range(100, 200) for n in range(40)]
    rows += [
        (n_dates, 7 * n, 150 + 10 * (n % 2))
        for n_dates in range(15, 27)
        for n in range(n_dates)
    ]
    scored_df = score_anomalies(history(rows, kind="int"), (50, 250)).filter("id < 100")
    scores = np.array([r.score for r in sorted(scored_df.collect()) if r.t == day(35)])
    assert len(scores) == 12 and np.all(np.diff(scores) < 0)
    assert np.all(scores[1:] > 0.95 * scores[:-1])


def test_term_paths_cover_each_term_from_effective_start_to_end_date(history):
    rows = [
        (1, 165, "in"),
        (1, 175, "out"),
        (1, 175, "in"),
        (1, 176, "junk"),
        (1, 186, "in"),
    ]
    rows += [
        (2, -999, "in"),
        (2, 190, "out"),
        (3, 185, "in"),
        (3, 185, "in"),
        (3, 186, None),
    ]
    rows += [(4, 201, "in"), (5, -999, "in"), (6, 0, "in"), (6, 150, "out")]
    rows += [(None, 0, "in"), (1, None, "out")]
    paths_df = build_term_paths(
        history(rows), ["in", "out"], day(0), day(200), term_days=10
    )
    assert dict(paths_df.collect()) == {
        1: ["in", "out", "unknown", "in"],
        2: ["out", "out"],
        3: ["in", "unknown"],
        5: ["in"],
        6: ["in"] * 15 + ["out"] * 6,
    }


def test_pattern_unique_to_recent_entities_forms_own_cluster(table):
    patterns = ["aaaaaacccc"] * 150 + ["aabbbbbbbb"] * 100 + ["aaa"] * 80 + ["cbc"] * 30
    df = table("id int, path array<string>", enumerate(map(list, patterns)))
    clustered_rows = cluster_paths(df, "abc", k=3).collect()
    typical_paths = {"".join(r.path): "".join(r.typical_path) for r in clustered_rows}
    assert typical_paths == {pattern: pattern for pattern in patterns} | {
        "aaa": "aaaaaacccc"
    }


def test_clustering_recovers_synthetic_patterns_and_assigns_short_paths(table):
    rng = random.Random(5)
    patterns = ["aaaaaacccc"] * 150 + ["aabbbbbbbb"] * 100 + ["cccaaaaaaa"] * 50
    paths = [list(pattern) for pattern in patterns]
    for path in paths[::3]:
        path[rng.randrange(10)] = rng.choice("abc")
    df = table("id int, path array<string>", enumerate([*paths, list("aabb")]))
    clustered_rows = cluster_paths(df, "abc", k=3).orderBy("id").collect()
    assert ["".join(r.typical_path) for r in clustered_rows] == [
        *patterns,
        "aabbbbbbbb",
    ]
    assert [r.cluster for r in clustered_rows] == [0] * 150 + [1] * 100 + [2] * 50 + [1]


def test_clustering_handles_fewer_distinct_paths_than_clusters(table):
    df = table("id int, path array<string>", enumerate(map(list, ["ab", "ab", "bb"])))
    assert [
        r.cluster for r in cluster_paths(df, "ab", k=5).orderBy("id").collect()
    ] == [0, 0, 1]
