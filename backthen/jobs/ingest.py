"""Ingestion of external data into typed histories. Invalid records are quarantined."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from backthen.functions.columns import column
from backthen.history import filter_invalid_rows
from backthen.operators.compaction import compact
from backthen.sources.dump import DumpedTable, parse_dump
from backthen.stores.parquet import partition_path, write_parquet
from backthen.stores.scratch import temporary_copy


@dataclass(frozen=True)
class IngestResult:
    """Ingestion output read back from storage: one table per attribute and the quarantined rows."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame


def load_dump(
    lines_df: DataFrame, tables: Sequence[DumpedTable], output_path: str, dump: str
) -> IngestResult:
    """Load the lines `(line_id, source_table, raw_line)` of the named dump.

    Valid lines are written to `<output_path>/<table>` as `(id, t, attribute, line_id)`, and invalid
    ones to `<output_path>/quarantine` with the rejection reason in `verdict`. Each dump has its own
    partition, so reloading it is idempotent.
    """

    def write_partition(df: DataFrame, subdir: str) -> DataFrame:
        return write_parquet(
            df, partition_path(f"{output_path}/{subdir}", "dump", dump)
        )

    invalid_line = when(col("verdict") != "ok", col("raw_line"))
    with temporary_copy(
        parse_dump(lines_df, tables).withColumn("raw_line", invalid_line), "dump"
    ) as parsed_df:
        loaded_tables = {}
        for table in tables:
            valid_df = parsed_df.filter(
                (col("verdict") == "ok") & (col("source_table") == table.name)
            )
            typed_df = valid_df.select("id", "t", column(table.attribute), "line_id")
            loaded_tables[table.attribute] = write_partition(typed_df, table.name)
        invalid_df = parsed_df.filter("verdict != 'ok'").select(
            "line_id", "source_table", "raw_line", "verdict"
        )
        return IngestResult(loaded_tables, write_partition(invalid_df, "quarantine"))


def split_into_histories(snapshots_df: DataFrame, output_path: str) -> IngestResult:
    """Split periodic wide snapshots `(id, t, a1..an)` into one history per attribute.

    A version is written to `<output_path>/attr=<attribute>` only when the values change. Rows with
    a null id or date are written to `<output_path>/quarantine`.
    """
    histories = {}
    for name in snapshots_df.drop("id", "t").columns:
        changes_df = compact(snapshots_df.select("id", "t", column(name)))
        histories[name] = write_parquet(
            changes_df, partition_path(output_path, "attr", name)
        )
    return IngestResult(
        histories,
        write_parquet(filter_invalid_rows(snapshots_df), f"{output_path}/quarantine"),
    )
