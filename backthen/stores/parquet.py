"""Write Parquet directories with a full or per-partition overwrite.

Spark's overwrite mode deletes a directory's contents even if the path was mistyped. To prevent
data loss, the library adds a marker file to its outputs and refuses to overwrite data that is
unmarked or is being read.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from backthen.stores.location import Location

_OUTPUT_MARK = "_BACKTHEN_OUTPUT"
_PARTITIONED_MARK = "_BACKTHEN_PARTITIONS"


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows in place of any earlier output, and return them as read from there."""
    with replacing_output(rows, path):
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def replacing_output(rows: DataFrame, path: str) -> Iterator[None]:
    """Guard a block that overwrites `path` with `rows`. Raises `FileExistsError` if unsafe.

    The marker file stays in the parent directory during the write so an interrupted job can rerun.
    """
    spark = rows.sparkSession
    require_no_input_overlap(spark, path, map(unquote, rows.inputFiles()))
    parent, _, name = Location(spark, path).qualified().rpartition("/")
    pending_marker = Location(spark, f"{parent}/.{name}{_OUTPUT_MARK}")
    if not pending_marker.exists():
        _require_marker(spark, path, _OUTPUT_MARK)
        pending_marker.write_bytes(b"")
    yield
    pending_marker.move_to(f"{path}/{_OUTPUT_MARK}")


def require_no_input_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise `FileExistsError` if any input, given as a qualified URI, is at or under `output`."""

    def normalize_uri(uri: str) -> str:
        scheme, authority, path, *_ = urlsplit(quote(uri, safe=":/@"))
        return f"{scheme}://{authority}{path.rstrip('/')}/"

    output_prefix = normalize_uri(Location(spark, output).qualified())
    if any(normalize_uri(uri).startswith(output_prefix) for uri in inputs):
        raise FileExistsError(f"{output} holds an input of this job")


def partition_path(path: str, column: str, value: object) -> str:
    """Return a partition's directory, URL-encoding the value to prevent path traversal."""
    return f"{path}/{column}={quote(str(value), safe='')}"


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: Iterable[object]
) -> None:
    """Overwrite the partitions for the given `values` of `column`, leaving others unchanged.

    Every row must belong to one of these partitions. Output is staged before it is committed, so
    `rows` may be read from the same path, and a failure while computing them changes nothing.
    """
    spark = rows.sparkSession
    ensure_partitioned_output(spark, path)
    partition_dirs = [partition_path(path, column, value) for value in values]
    files_before = {
        directory: Location(spark, directory).names() for directory in partition_dirs
    }
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)
    for directory in partition_dirs:
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        if Location(spark, directory).names() == files_before[directory]:
            rows.drop(column).filter(lit(False)).write.mode("overwrite").parquet(
                directory
            )


def ensure_partitioned_output(spark: SparkSession, path: str) -> None:
    """Mark a new directory for `replace_partitions`, or verify that an existing one is marked."""
    _require_marker(spark, path, _PARTITIONED_MARK)
    Location(spark, f"{path}/{_PARTITIONED_MARK}").write_bytes(b"")


def _require_marker(spark: SparkSession, path: str, marker: str) -> None:
    names = Location(spark, path).names()
    if names and marker not in names:
        raise FileExistsError(f"{path} holds {names[-1]!r}, which isn't earlier output")
