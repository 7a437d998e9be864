"""Tests that approximate aggregates and samples stay within their error bounds."""

import pytest

from backthen import snapshot
from backthen.operators.sampling import sample_entities
from backthen.operators.sketches import find_heavy_hitters
from backthen.register import estimates
from backthen.register import plain_sql as sql
from backthen.register.tables import YEAR_END_2020, Register
from tests.crowded_register import generate_edge_case_rows, write_register
from tests.sql_support import connect_duckdb
from tests.support import as_multiset


@pytest.fixture(scope="module", params=["crowded", "sample"])
def folder(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{data_dir}/sf0.01"
    return write_register(
        tmp_path_factory.mktemp("crowded"), generate_edge_case_rows(seed=2)
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT as_of, count(DISTINCT id), count(DISTINCT fam) FROM {sql.REPORT_DAYS}
        LEFT JOIN {sql.on_report_days(sql.versions("stud_fam"))} USING (as_of)
        GROUP BY ALL ORDER BY as_of""")
    estimated = sorted(estimates.approx_distinct_surnames(spark, folder).collect())
    for estimate, expected in zip(estimated, exact.fetchall(), strict=True):
        assert estimate[0] == expected[0] and estimate[1:] == pytest.approx(
            expected[1:], rel=0.05
        )


def test_height_quantiles_are_within_rank_error(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT as_of, list(height) FROM (
            SELECT as_of, max(rost) AS height FROM {sql.on_report_days(sql.versions("stud_rost"))}
            GROUP BY as_of, id HAVING height IS NOT NULL)
        GROUP BY ALL ORDER BY as_of""")
    estimated = sorted(estimates.approx_height_quantiles(spark, folder).collect())
    for row, (as_of, heights) in zip(estimated, exact.fetchall(), strict=True):
        assert (row.as_of, row.n_students) == (as_of, len(heights))
        for probability, quantile in zip((0.05, 0.5, 0.95), row[2:], strict=True):
            assert quantile in heights
            assert (
                sum(h < quantile for h in heights) / len(heights) <= probability + 0.01
            )
            assert (
                sum(h <= quantile for h in heights) / len(heights) >= probability - 0.01
            )


def test_approx_hot_entities_detects_catch_all_id(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    top_id_sql = (
        "SELECT id_stud, count(*) FROM stud_rost GROUP BY 1 ORDER BY 2 DESC LIMIT 1"
    )
    ((catch_all_id, n_rows),) = connect_duckdb(folder).sql(top_id_sql).fetchall()
    hot_ids_df = estimates.approx_hot_entities(spark, folder).filter(
        "table_name = 'stud_rost'"
    )
    assert {r.id_stud: r.est_rows for r in hot_ids_df.collect()} == {
        catch_all_id: pytest.approx(n_rows, rel=0.02)
    }


def test_find_heavy_hitters_respects_threshold(spark):
    # Of 400,000 rows with an id, one id has exactly 1%, one just under 0.5%, the rest one row each.
    df = spark.range(0, 500_000, numPartitions=16).selectExpr(
        """CASE WHEN id >= 400000 THEN NULL WHEN id % 100 = 0 THEN -1
            WHEN id % 200 = 1 AND id > 1 THEN -2 ELSE id END AS id"""
    )
    assert dict(find_heavy_hitters(df, 0.01).collect()) == {
        -1: pytest.approx(4000, abs=1000)
    }


def test_sample_has_expected_size_and_no_id_bias(spark):
    ids_df = spark.range(0, 100_000, 10)
    sampled_ids = [row.id for row in sample_entities(ids_df, 0.1).collect()]
    assert len(sampled_ids) == pytest.approx(1000, abs=150)
    assert sum(entity < 50_000 for entity in sampled_ids) == pytest.approx(
        len(sampled_ids) / 2, abs=80
    )
    assert as_multiset(
        sample_entities(ids_df.selectExpr("int(id) AS id"), 0.1)
    ) == as_multiset(zip(sampled_ids))
    assert as_multiset(sample_entities(ids_df, 0.1, seed=1)) != as_multiset(
        zip(sampled_ids)
    )


def test_sampling_commutes_with_snapshot(spark, folder):
    sample_df = estimates.history_sample_entities(spark, folder)
    sampled_histories = [
        sample_df.filter(sample_df.attr == name).selectExpr(
            "id_stud AS id", "dat AS t", name
        )
        for name in ("fam", "rost")
    ]
    sampled_ids = {row.id_stud for row in sample_df.collect()}
    full_df = snapshot(
        Register(spark, folder).histories("stud_fam", "stud_rost"), YEAR_END_2020
    )
    expected = [row for row in full_df.collect() if row.id in sampled_ids]
    assert expected and as_multiset(
        snapshot(sampled_histories, YEAR_END_2020)
    ) == as_multiset(expected)
