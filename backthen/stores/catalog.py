"""Publish named tables to the session catalog.

Data files are written to a caller-supplied path or the session's warehouse directory, so they
persist after the job ends.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from backthen.functions.time import TimeValue
from backthen.history import get_attribute_names
from backthen.operators.skew import find_skewed_ids
from backthen.operators.snapshots import snapshot
from backthen.stores.location import Location
from backthen.stores.parquet import replacing_output

_SKEWED_SUFFIX = "_heavy"


def publish(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Create or replace a catalog table from `df` and return that table."""
    _save_as_table(df, df.write, name, path)
    return df.sparkSession.table(name)


def publish_bucketed(
    histories: Mapping[str, DataFrame], num_buckets: int, folder: str | None = None
) -> None:
    """Publish histories together, bucketed by id, for `bucketed_snapshot`.

    A bucket cannot be split across tasks, so rows whose id is null or skewed in any of the
    histories are written to a separate, unbucketed table, `<name>_heavy`.
    """
    get_attribute_names(list(histories.values()))
    is_skewed = col("id").isNull() | col("id").isin(
        find_skewed_ids(list(histories.values()))
    )
    for name, history in histories.items():
        non_skewed_df = history.filter(~is_skewed).repartition(num_buckets, "id")
        writer = non_skewed_df.write.bucketBy(num_buckets, "id").sortBy("id", "t")
        _save_as_table(non_skewed_df, writer, name, folder and f"{folder}/{name}")
        publish(
            history.filter(is_skewed),
            name + _SKEWED_SUFFIX,
            folder and f"{folder}/{name}{_SKEWED_SUFFIX}",
        )


def bucketed_snapshot(
    spark: SparkSession, names: Sequence[str], d: TimeValue
) -> DataFrame:
    """Snapshot histories published together, with effective dates. Only skewed ids are shuffled."""
    non_skewed_df = snapshot(
        [spark.table(name) for name in names], d, keep_dates=True, heavy=[]
    )
    skewed_df = snapshot(
        [spark.table(name + _SKEWED_SUFFIX) for name in names], d, keep_dates=True
    )
    return non_skewed_df.union(skewed_df)


def _save_as_table(
    df: DataFrame, writer: DataFrameWriter, name: str, path: str | None
) -> None:
    path = (
        path
        or f"{df.sparkSession.conf.get('spark.sql.warehouse.dir')}/published/{name}"
    )
    with replacing_output(df, path):
        qualified_path = Location(df.sparkSession, path).qualified()
        writer.format("parquet").mode("overwrite").option(
            "path", qualified_path
        ).saveAsTable(name)
