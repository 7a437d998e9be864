"""Helpers for validating results against reference SQL in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet file in `input_dir`."""
    connection = duckdb.connect()
    for file in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(result: pa.Table, query: str, input_dir: str) -> None:
    """Assert that `result` has the query's schema and rows, comparing doubles to six decimals."""
    with connect_duckdb(input_dir) as connection:
        connection.register("actual", result)
        connection.execute(f"CREATE TABLE expected AS {query}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        projection = ", ".join(
            f"({name} + 1e-9)::DECIMAL(30, 6)" if str(dtype) == "DOUBLE" else name
            for name, dtype in zip(expected.columns, expected.types)
        )
        for left, right in (("actual", "expected"), ("expected", "actual")):
            diff_sql = f"SELECT {projection} FROM {left} EXCEPT ALL SELECT {projection} FROM {right}"
            assert (
                connection.sql(diff_sql).limit(5).fetchall() == []
            ), f"rows that only {left} has"
