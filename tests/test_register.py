"""Tests that each register job with an exact result matches its reference SQL query."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from backthen.register.directory import JOBS
from tests.crowded_register import generate_edge_case_rows, write_register
from tests.sql_support import assert_matches_sql

STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["crowded", "empty", "sample"])
def folder(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{data_dir}/sf0.001"
    rows = generate_edge_case_rows(seed=1) if request.param == "crowded" else {}
    return write_register(tmp_path_factory.mktemp(request.param), rows)


@pytest.fixture(scope="module")
def results(request, spark, folder) -> Iterator[dict[str, Future]]:
    """Yield a future per selected job. Jobs run concurrently since each leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if test.parent is request.node
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
            for name in dict.fromkeys(
                test.callspec.params["name"] for test in selected_tests
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results, folder, name):
    assert_matches_sql(results[name].result(), STATEMENTS[name], folder)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - STATEMENTS.keys()))
def test_approximate_job_returns_rows_unless_input_is_empty(
    spark, results, folder, name
):
    is_input_empty = spark.read.parquet(f"{folder}/stud_fam.parquet").isEmpty()
    assert (results[name].result().num_rows == 0) == is_input_empty
