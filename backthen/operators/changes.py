"""Change data capture (CDC) feeds: inserts, updates and deletes of versions.

A feed has the columns `change_id`, `recorded_at`, `attr`, `op`, `id` and `t`, and one value column
per attribute. `attr` identifies the target history. 'put' upserts, leaving exactly one row for its
id and date, and 'del' deletes all rows for that key. Changes may arrive twice or out of order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from backthen.functions.columns import column
from backthen.functions.time import TimeValue, time_literal
from backthen.history import get_attribute_name, get_attribute_names
from backthen.operators.lookup import cutoff
from backthen.operators.skew import Crowds, find_skewed_ids
from backthen.operators.snapshots import snapshot
from backthen.stores.scratch import materialize


def valid_changes(changes: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the upserts and deletes for the given attributes that have a non-null id and date."""
    return changes.filter(
        col("attr").isin(*attributes) & _validation_error(attributes).isNull()
    )


def invalid_changes(changes: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the changes that fail validation for the attributes, with the reason in `fault`."""
    return changes.withColumn("fault", _validation_error(attributes)).filter(
        "fault IS NOT NULL"
    )


def latest_changes(changes: DataFrame, attribute: str) -> DataFrame:
    """Return each version's latest valid change as `(id, t, op, attribute)`. Supports streaming."""
    return _deduplicate_changes(changes, [attribute]).drop("attr")


def upsert_rows(latest_df: DataFrame) -> DataFrame:
    """Return the history rows to upsert from a deduplicated feed."""
    return latest_df.filter("op = 'put'").drop("op")


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into a history. Rows with no matching valid change are left as is."""
    latest_df = latest_changes(changes, get_attribute_name(history))
    return _merge_latest_changes(history, latest_df, Crowds.of([history]))


def snapshot_as_known(
    histories: Sequence[DataFrame],
    changes: DataFrame,
    as_of: TimeValue,
    known_at: TimeValue,
) -> DataFrame:
    """Return the bitemporal snapshot at `as_of`, ignoring changes recorded after `known_at`.

    The feed is deduplicated once for all histories and materialized. Spark then knows its actual
    size and, if it is small enough to broadcast, applies it without shuffling the histories.
    """
    attributes = get_attribute_names(histories)
    max_recorded_at = time_literal(known_at, changes.schema["recorded_at"].dataType)
    known_changes = cutoff(changes, as_of).filter(col("recorded_at") <= max_recorded_at)
    latest_df = materialize(_deduplicate_changes(known_changes, attributes), "winners")
    filtered_histories = [cutoff(history, as_of) for history in histories]
    skewed_ids = find_skewed_ids(filtered_histories)
    hot_keys = Crowds.of(filtered_histories) if skewed_ids else Crowds()
    merged_histories = [
        _merge_latest_changes(history, latest_df.filter(col("attr") == name), hot_keys)
        for name, history in zip(attributes, filtered_histories)
    ]
    return snapshot(merged_histories, as_of, heavy=skewed_ids)


def _deduplicate_changes(changes: DataFrame, attributes: Sequence[str]) -> DataFrame:
    payload = struct("op", *map(column, attributes))
    # Grouping by id and t alone would let a later join on those keys reuse the partitioning, and
    # Spark's skew join optimization only applies when both sides have their own shuffle.
    return (
        valid_changes(changes, attributes)
        .groupBy("attr", "id", "t")
        .agg(max_by(payload, struct("recorded_at", "change_id")).alias("_winner"))
        .select("attr", "id", "t", "_winner.*")
    )


def _merge_latest_changes(
    history: DataFrame, latest_df: DataFrame, hot_keys: Crowds
) -> DataFrame:
    upserts = upsert_rows(latest_df).select(*map(column, history.columns))
    return hot_keys.join(history, latest_df, "left_anti").unionByName(upserts)


def _validation_error(attributes: Sequence[str]) -> Column:
    return (
        when(~col("attr").isin(*attributes).eqNullSafe(True), "bad_attr")
        .when(~col("op").isin("put", "del").eqNullSafe(True), "bad_op")
        .when(col("id").isNull(), "no_id")
        .when(col("t").isNull(), "no_date")
    )
