"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from backthen.stores.location import ManagedFolder

# Scratch root for each Spark application run by this process, keyed by application id.
_roots: dict[str, ManagedFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local mode falls back to a temporary directory. On a cluster this raises
    an error instead, because node-local data would be lost if any node failed.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="backthen-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return _new_scratch_folder(spark, label).path


def clear_scratch(spark: SparkSession) -> None:
    """Delete the application's scratch directory, invalidating DataFrames that read from it."""
    root = _roots.pop(spark.sparkContext.applicationId, None)
    if root:
        root.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage once and return a DataFrame that reads the copy.

    This truncates lineage in a way that survives executor loss, and lets Spark plan downstream
    joins from the actual data size rather than an estimate.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_copy(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy on exit. If given, `spark` is used to read it."""
    spark = spark or rows.sparkSession
    folder = _new_scratch_folder(spark, label)
    try:
        rows.write.parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


def _new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _roots:
        _roots.setdefault(
            app_id, ManagedFolder(spark, shared_folder(spark), "backthen")
        )
    return ManagedFolder(spark, _roots[app_id].path, label)
