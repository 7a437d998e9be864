"""Maintenance jobs for stored histories: merging changes, compacting and archiving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from backthen.functions.time import TimeValue
from backthen.history import get_attribute_names, filter_invalid_rows
from backthen.operators.changes import invalid_changes, upsert_rows, latest_changes
from backthen.operators.compaction import compact
from backthen.operators.lookup import with_retention_tier
from backthen.stores.parquet import partition_path, replace_partitions, write_parquet
from backthen.stores.stored_table import StoredTable


def upsert_changes(history_table: StoredTable, latest_changes_df: DataFrame) -> None:
    """Upsert the latest changes into a stored history. The cost scales only with the changes."""
    history_table.upsert(
        latest_changes_df.select("id", "t"), upsert_rows(latest_changes_df)
    )


def merge_changes(
    history_tables: Sequence[StoredTable],
    changes_df: DataFrame,
    quarantine_table: StoredTable,
) -> None:
    """Merge a change feed into stored histories; deduplicate and quarantine invalid changes."""
    attributes = get_attribute_names([table.read() for table in history_tables])
    invalid_df = invalid_changes(changes_df, attributes).dropDuplicates(["change_id"])
    quarantine_table.upsert(invalid_df.select("change_id"), invalid_df)
    for name, table in zip(attributes, history_tables):
        upsert_changes(table, latest_changes(changes_df, name))


def compact_stored_history(history_table: StoredTable, quarantine_path: str) -> None:
    """Replace a stored history with its compacted form.

    Rows with a null id or date are first written to `quarantine_path`, partitioned by source
    revision. A retry overwrites the same partition, and a later run adds a new one.
    """
    history_df = history_table.read()
    write_parquet(
        filter_invalid_rows(history_df),
        partition_path(quarantine_path, "revision", history_table.revision()),
    )
    history_table.replace(compact(history_df))


def archive(
    history_df: DataFrame, retention_cutoff: TimeValue, output_path: str
) -> DataFrame:
    """Write a history partitioned by retention tier, `<output_path>/tier=...`, and read it back.

    To change the retention cutoff, pass all rows in `output_path` as the history.
    """
    tiered_df = with_retention_tier(history_df, retention_cutoff)
    replace_partitions(tiered_df, output_path, "tier", ("live", "archive", "unusable"))
    return history_df.sparkSession.read.schema(tiered_df.schema).parquet(output_path)
