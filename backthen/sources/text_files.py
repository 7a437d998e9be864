"""Lossless table import and export in CSV and JSON Lines formats.

Readers take an explicit schema and fail on the first record that does not match it. They eagerly
parse every field once: otherwise Spark would skip records and fields that a query does not need,
and corrupt data in them would go undetected.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    concat,
    from_json,
    json_object_keys,
    lit,
    raise_error,
    size,
    trim,
    when,
)
from pyspark.sql.types import StructType

from backthen.stores.parquet import replacing_output
from backthen.stores.scratch import materialize

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(table: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Overwrite a CSV directory, writing nulls as empty fields and empty strings as `""`.

    Multiline CSV files are not splittable, so files are kept small.
    """
    writer = table.write.mode("overwrite").options(**_CSV_DIALECT)
    with replacing_output(table, path):
        writer.options(maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_csv`. The header must match the schema."""
    # Spark reads the null marker as null even when quoted, so it must not collide with real data.
    null_marker = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    strict_reader = reader.options(
        mode="FAILFAST", enforceSchema=False, nullValue=null_marker
    )
    return materialize(strict_reader.csv(path, multiLine=True), "csv")


def write_json(table: DataFrame, path: str) -> None:
    """Overwrite a directory of JSON Lines files."""
    with replacing_output(table, path):
        table.write.mode("overwrite").json(path, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines files. Missing fields are null; fields not in the schema raise an error."""
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    extra_fields = array_except(json_object_keys("value"), lit(record_schema.names))
    error_message = concat(
        lit("undeclared JSON fields: "), array_join(extra_fields, ", ")
    )
    record = when(size(extra_fields) > 0, raise_error(error_message)).otherwise(
        from_json("value", record_schema, {"mode": "FAILFAST"})
    )
    lines = spark.read.text(path).filter(trim("value") != "")
    return materialize(lines.select(record.alias("record")).select("record.*"), "json")
