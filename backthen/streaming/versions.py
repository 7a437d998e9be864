"""Streaming jobs that consume new versions, which may arrive out of order."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import DataStreamWriter

from backthen.functions.columns import union_all
from backthen.functions.time import TimeValue
from backthen.history import stack, unstack, filter_valid_rows
from backthen.operators.intervals import as_intervals, validity_intervals
from backthen.operators.lookup import cutoff
from backthen.operators.ranking import latest_rows
from backthen.operators.skew import find_skewed_ids
from backthen.operators.snapshots import snapshot
from backthen.stores.scratch import temporary_copy
from backthen.stores.stored_table import StoredTable
from backthen.streaming.batches import (
    for_each_batch,
    is_batch_committed,
    materialize_batch_ids,
)


def maintain_snapshot(
    histories: Sequence[DataFrame], as_of: TimeValue, table: StoredTable
) -> DataStreamWriter:
    """Maintain a stored snapshot of streaming histories at `as_of`, including effective dates.

    A separate state table holds each history's current rows, even for entities that are still
    missing another attribute. Each batch reads only the partitions for its ids and rewrites only
    those entities.
    """
    state = StoredTable(
        table.spark, f"{table.path}/_current", table.max_patches, table.partitions
    )
    version_stream = stack(
        [filter_valid_rows(cutoff(history, as_of)) for history in histories]
    )

    def update_snapshot(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(state, batch_id):
            return
        with materialize_batch_ids(
            batch, counted=True
        ) as counts, ExitStack() as exit_stack:
            ids, existing_df = counts.select("id"), batch.limit(0)
            if state.exists():
                # Materialize the state to avoid repeating its merge-on-read joins on every use.
                existing_df = exit_stack.enter_context(
                    temporary_copy(state.read_ids(ids), "stored")
                )
            latest = latest_rows(
                unstack(batch.unionByName(existing_df)),
                find_skewed_ids([existing_df], counts),
            )
            with temporary_copy(stack(latest.as_histories()), "rows") as current_df:
                # Commit the state last so that a batch that fails earlier retries both upserts.
                snapshot_df = snapshot(
                    unstack(current_df), as_of, keep_dates=True, heavy=latest.heavy
                )
                table.upsert(ids, snapshot_df)
                state.upsert(ids, current_df, batch=batch_id)
        table.drop_superseded()
        state.drop_superseded()

    return for_each_batch(version_stream, update_snapshot, table.path)


def maintain_intervals(history: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Maintain the validity intervals of a streaming history in a stored table.

    Each batch reads only the partitions for its ids. It rewrites only the intervals that gain rows
    or are shortened, rather than each entity's full history.
    """

    def update_intervals(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            return
        if not table.exists():
            table.replace(validity_intervals(batch), batch=batch_id)
            return
        with materialize_batch_ids(batch) as ids:
            existing_df = table.read_ids(ids).withColumnRenamed("valid_from", "t")
            rows = batch.unionByName(existing_df.drop("valid_to")).withColumnRenamed(
                "t", "valid_from"
            )
            with temporary_copy(
                _changed_intervals(batch, existing_df), "spans"
            ) as intervals:
                key_cols = ["id", "valid_from"]
                table.upsert(
                    intervals.select(*key_cols),
                    rows.join(intervals, key_cols),
                    batch=batch_id,
                )
        table.drop_superseded()

    return for_each_batch(filter_valid_rows(history), update_intervals, table.path)


def _changed_intervals(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return `(id, valid_from, valid_to)` for intervals with new rows or a changed end date."""
    dates = union_all(
        [
            incoming_df.select("id", "t", lit(True).alias("has_new_rows")),
            existing_df.select("id", "t", col("valid_to").alias("old_end")),
        ]
    )
    distinct_dates = dates.groupBy("id", "t").agg(
        bool_or("has_new_rows").alias("has_new_rows"), F.max("old_end").alias("old_end")
    )
    changed_df = as_intervals(distinct_dates).filter(
        "has_new_rows OR valid_to IS DISTINCT FROM old_end"
    )
    return changed_df.select("id", "valid_from", "valid_to")
