"""Streaming jobs that consume a change feed. See `operators.changes` for the feed format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date
from pyspark.sql.streaming import DataStreamWriter

from backthen.history import get_attribute_name
from backthen.jobs.upkeep import upsert_changes
from backthen.operators.changes import invalid_changes, valid_changes, latest_changes
from backthen.stores.stored_table import StoredTable
from backthen.streaming.batches import for_each_batch


def merge_stream(changes: DataFrame, history: StoredTable) -> DataStreamWriter:
    """Merge a change stream into a stored history table.

    The state store keeps the latest change for each version, including deletes, so stale changes
    that arrive out of order are ignored. Each batch writes only its own keys and reads a history
    partition only when it needs compaction.
    """

    def merge_batch(latest_df: DataFrame, _: int) -> None:
        upsert_changes(history, latest_df)
        history.drop_superseded()

    latest_df = latest_changes(changes, get_attribute_name(history.read()))
    return for_each_batch(latest_df, merge_batch, history.path).outputMode("update")


def quarantine_stream(
    changes: DataFrame, attribute: str, output_path: str
) -> DataStreamWriter:
    """Append invalid changes for `attribute`, including duplicates, to a Parquet folder."""
    invalid_df = invalid_changes(changes.filter(col("attr") == attribute), [attribute])
    writer = invalid_df.writeStream.format("parquet").option("path", output_path)
    return writer.option("checkpointLocation", f"{output_path}/_progress")


def monitor_backdating(
    changes: DataFrame,
    attributes: Sequence[str],
    metrics_table: StoredTable,
    tolerance_days: int,
) -> DataStreamWriter:
    """Maintain backdating metrics for valid changes, grouped by recording date and attribute.

    Lag is the recording date minus the effective date, in days. The table has `recorded_on`,
    `attr`, `n_changes`, `n_backdated` (lag above `tolerance_days`), `n_future` and `max_lag`.
    """
    recorded_on = to_date("recorded_at").alias("recorded_on")
    daily_metrics = (
        valid_changes(changes, attributes)
        .select(
            "change_id", recorded_on, "attr", datediff(recorded_on, "t").alias("lag")
        )
        .dropDuplicates(["change_id"])
        .groupBy("recorded_on", "attr")
        .agg(
            count("*").alias("n_changes"),
            count_if(col("lag") > tolerance_days).alias("n_backdated"),
            count_if(col("lag") < 0).alias("n_future"),
            F.max("lag").cast("long").alias("max_lag"),
        )
    )

    def upsert_metrics(batch: DataFrame, _: int) -> None:
        metrics_table.upsert(batch.select("recorded_on", "attr"), batch)
        metrics_table.drop_superseded()

    return for_each_batch(daily_metrics, upsert_metrics, metrics_table.path).outputMode(
        "update"
    )
