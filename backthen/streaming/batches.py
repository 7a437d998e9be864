"""Helpers for processing micro-batches with `foreachBatch`."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from backthen.stores.scratch import temporary_copy
from backthen.stores.stored_table import StoredTable


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], output_path: str
) -> DataStreamWriter:
    """Return a writer that materializes each micro-batch once so `handler` can reuse it.

    After a failure, Spark replays the batch with the same batch id, so `handler` must be
    idempotent. The checkpoint is stored in `<output_path>/_progress`.

    The batch is passed in the caller's session because Spark disables adaptive query execution in
    the session it creates for a stateful stream.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_copy(batch, "batch", stream.sparkSession) as materialized_df:
            handler(materialized_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_path}/_progress"
    )


def materialize_batch_ids(
    batch: DataFrame, *, counted: bool = False
) -> AbstractContextManager[DataFrame]:
    """Materialize the batch's distinct ids for use with `StoredTable.read_ids`.

    If `counted` is true, compute a `count` column with the row count per id in the same pass.
    """
    ids = batch.groupBy("id").count() if counted else batch.select("id").distinct()
    return temporary_copy(ids, "ids")


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table's commit metadata records this batch or a later one."""
    return table.facts().get("batch", -1) >= batch_id
