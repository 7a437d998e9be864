"""Spark utilities for the corpus operators: worker setup, intermediate tables and sampling."""

import io
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, lit, make_valid_utf8, pmod, xxhash64

from backthen.functions.columns import column
from backthen.stores.location import Location, ManagedFolder
from backthen.stores.scratch import shared_folder, temporary_copy

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_RANGE = 1 << 62

# Ids of the Spark applications that the package has already been shipped to.
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Configure the Arrow batch size and ship the package to the session's Python workers.

    Each worker holds several copies of a batch outside the JVM heap, so the batch size is set below
    Spark's default unless the session already configures it.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on the workers, once per application.

    Skipped if the library was imported from an archive, since `--py-files` already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = ManagedFolder(spark, shared_folder(spark), "code")
    path = f"{folder.path}/{folder.name}.zip"
    Location(spark, path).write_bytes(buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


class Workspace:
    """Manages one operator's intermediate tables in the cluster's shared folder."""

    def __init__(self, cleanup: ExitStack):
        self._cleanup = cleanup

    def table(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df` and return a temporary copy that is valid until the workspace closes."""
        return self._cleanup.enter_context(temporary_copy(df, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a `Workspace` that is cleaned up on exit. Final results must be written elsewhere.

    A materialized table no longer needs its upstream shuffle files, so within this context Spark
    deletes them after each write.
    """
    with ExitStack() as cleanup:
        cleanup.callback(
            spark.conf.set, _SHUFFLE_CLEANUP_CONF, spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        yield Workspace(cleanup)


def clean_text(col_name: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def assign_fold(col_name: str, n_folds: int = 5) -> Column:
    """Return a deterministic fold: the id string's CRC-32 modulo `n_folds`. Null for a null id."""
    return crc32(column(col_name).cast("string").cast("binary")) % n_folds


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int, key: Column
) -> DataFrame:
    """Sample at most `max_rows` of `total_rows` by hashing `key`, independent of partitioning.

    Each partition is filtered first, so only about twice `max_rows` rows reach the sort and limit.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    candidates = df.filter(
        key_hash < min(_HASH_RANGE, _HASH_RANGE * 2 * max_rows // max(total_rows, 1))
    )
    return candidates.orderBy(key_hash).limit(max_rows)
