"""Streaming point-in-time lookups against stored history tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from backthen.functions.columns import all_of, column
from backthen.history import get_attribute_names, date_column_name, stack, unstack
from backthen.operators.requests import with_current_dates
from backthen.operators.versions import fetch
from backthen.stores.parquet import write_parquet
from backthen.stores.scratch import temporary_copy
from backthen.stores.stored_table import StoredTable
from backthen.streaming.batches import for_each_batch, materialize_batch_ids


def answer_requests(
    requests: DataFrame, histories: Sequence[StoredTable], output_path: str
) -> DataStreamWriter:
    """Look up each request's as-of values and write the results to `<output_path>/answers`.

    Requests missing a match in at least one history go to `<output_path>/unanswered`. Both outputs
    are partitioned by batch, and a replayed batch overwrites its partition to avoid duplicates.
    Each batch reads each history once, scanning only the partitions for its ids.
    """
    attributes = get_attribute_names([history.read() for history in histories])
    all_matched = all_of(
        column(date_column_name(name)).isNotNull() for name in attributes
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            materialize_batch_ids(batch) as ids,
            temporary_copy(
                stack([history.read_ids(ids) for history in histories]), "rows"
            ) as rows,
        ):
            batch_histories = unstack(rows)
            with temporary_copy(
                with_current_dates(batch, batch_histories), "requests"
            ) as dated_df:
                matched_df = fetch(dated_df, batch_histories).select(
                    *map(column, batch.columns + attributes)
                )
                unmatched_df = dated_df.filter(~all_matched).select(
                    *map(column, batch.columns)
                )
                write_parquet(matched_df, f"{output_path}/answers/batch={batch_id}")
                write_parquet(
                    unmatched_df, f"{output_path}/unanswered/batch={batch_id}"
                )

    return for_each_batch(requests, process_batch, output_path)
