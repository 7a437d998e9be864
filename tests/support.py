"""Test helpers for building inputs, comparing rows, inspecting plans and injecting job failures."""

import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from backthen.functions.columns import quote


def day(number: int | None) -> date | None:
    """Return the date `number` days after 2020-01-01, or None if `number` is None."""
    return None if number is None else date(2020, 1, 1) + timedelta(days=number)


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


@dataclass
class TableFactory:
    spark: SparkSession

    def __call__(self, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        return self.spark.createDataFrame(arrow_table(rows, schema), schema)


@dataclass
class HistoryFactory:
    """Build a history DataFrame from `(id, day offset, value)` rows."""

    table: TableFactory

    def __call__(
        self, rows: Iterable[tuple], name: str = "v", kind: str = "string"
    ) -> DataFrame:
        dated_rows = [
            (entity_id, day(day_offset), value) for entity_id, day_offset, value in rows
        ]
        return self.table(f"id bigint, t date, {quote(name)} {kind}", dated_rows)


@dataclass
class ChangeFeedFactory:
    """Build a change feed for `v` from `(hour, op, id, day offset, value)` rows recorded on day 10."""

    table: TableFactory

    def __call__(self, *changes: tuple) -> DataFrame:
        rows = [
            (
                hour,
                datetime(2020, 1, 11, hour),
                "v",
                op,
                entity_id,
                day(day_offset),
                value,
            )
            for hour, op, entity_id, day_offset, value in changes
        ]
        metadata_ddl = (
            "change_id int, recorded_at timestamp_ntz, attr string, op string"
        )
        return self.table(f"{metadata_ddl}, id bigint, t date, v string", rows)


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, converting lists and maps to hashable tuples."""

    def to_hashable(value):
        if isinstance(value, dict):
            return to_hashable(sorted(value.items()))
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames written to Parquet or collected within the block."""
    df_class, plans = type(spark.range(0)), []
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def capture_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def capture_collect(rows):
        plans.append(physical_plan(rows))
        return original_collect(rows)

    with (
        patch.object(DataFrameWriter, "parquet", capture_write),
        patch.object(df_class, "collect", capture_collect),
    ):
        yield plans


def count_scans(path_fragment: str, plans: Iterable[str]) -> int:
    """Count the scans in `plans` whose location contains `path_fragment`."""
    lines = (line for plan in plans for line in plan.splitlines())
    return sum(line.startswith("Location:") and path_fragment in line for line in lines)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise `Stop` instead of running on invocation number `call` (1-based)."""
    original_method = getattr(owner, method)
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) == call:
            raise Stop
        return original_method(*args, **kwargs)

    setattr(owner, method, wrapper)
    try:
        yield
    finally:
        setattr(owner, method, original_method)
