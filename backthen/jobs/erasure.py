"""Erasure of entities from all stored histories."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from backthen.functions.columns import column, union_all
from backthen.functions.time import TimeValue
from backthen.history import select_versions
from backthen.operators.lookup import cutoff
from backthen.operators.skew import filter_by_ids
from backthen.stores.stored_table import StoredTable

log = logging.getLogger(__name__)


def find_expired_entities(
    history_df: DataFrame, terminal_values: Collection[object], cutoff_time: TimeValue
) -> DataFrame:
    """Return each `id` whose latest versions are all terminal and no later than `cutoff_time`."""
    is_terminal = col("value").isin(*terminal_values).eqNullSafe(True)
    latest_times_df = (
        select_versions(history_df)
        .groupBy("id")
        .agg(
            F.max("t").alias("t"),
            F.max(when(~is_terminal, col("t"))).alias("last_open"),
        )
    )
    return (
        cutoff(latest_times_df, cutoff_time)
        .filter("last_open IS DISTINCT FROM t")
        .select("id")
    )


def erase_entities(
    tables: Mapping[str, StoredTable], expired_df: DataFrame, journal: StoredTable
) -> DataFrame:
    """Rewrite the tables without the rows whose first column matches an `id` in `expired_df`.

    The ids are written to `journal` first. If it contains an unfinished erasure, those ids are
    erased instead, since they may already have been deleted from the source of `expired_df`.
    Returns an audit report `(table_name, n_before, n_after, n_entities)`.

    Tables with no rows to erase are not rewritten. Superseded directories written by this process
    are deleted. Those from earlier processes still contain erased rows, because the library only
    deletes what it created. Every run logs a warning for them and lists them under `to_remove` in
    the journal metadata until their owner removes them.
    """
    if not journal.facts().get("unfinished"):
        journal.replace(expired_df.select("id").distinct(), unfinished=True)
    ids_df = journal.read()
    erasure_id = f"{journal.path}@{journal.revision()}"

    audit_dfs = []
    for name, table in tables.items():
        if table.facts().get("erasure") != erasure_id:
            _delete_ids(table, ids_df, erasure_id)
        metadata = table.facts()
        audit_df = table.read().agg(
            lit(name).alias("table_name"),
            lit(metadata["n_before"]).cast("long").alias("n_before"),
            count("*").alias("n_after"),
            lit(metadata["n_erased"]).cast("long").alias("n_entities"),
        )
        audit_dfs.append(audit_df)

    journal.replace(ids_df.filter(lit(False)), unfinished=False)
    to_remove = [
        path
        for table in (*tables.values(), journal)
        for path in table.drop_superseded()
    ]
    journal.record(to_remove=to_remove)
    for path in to_remove:
        log.warning("Remove %s to complete the erasure", path)
    return union_all(audit_dfs)


def _delete_ids(table: StoredTable, ids_df: DataFrame, erasure_id: str) -> None:
    """Delete the ids and, in the same commit, record counts that can't be recomputed later."""
    stored_df = table.read()
    keyed_df = stored_df.select(
        column(stored_df.columns[0]).alias("id"), struct("*").alias("row")
    )
    counts_df = (
        keyed_df.groupBy("id")
        .count()
        .join(ids_df.withColumn("due", lit(True)), "id", "left")
    )
    n_before, n_erased = counts_df.agg(F.sum("count"), count("due")).first()
    metadata = {"erasure": erasure_id, "n_before": n_before or 0, "n_erased": n_erased}
    # A patched table's files may still contain logically deleted rows for these ids.
    if n_erased or (table.is_patched() and not ids_df.isEmpty()):
        table.replace(
            filter_by_ids(keyed_df, ids_df, "left_anti").select("row.*"), **metadata
        )
    else:
        table.record(**metadata)
