"""Jobs that write, backfill, restate and incrementally update stored snapshots."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_distinct, lit, xxhash64

from backthen.functions.columns import column, union_all
from backthen.functions.time import TimeValue
from backthen.history import (
    get_attribute_name,
    get_attribute_names,
    date_column_name,
    stack,
    unstack,
)
from backthen.operators.calendar import Calendar
from backthen.operators.changes import apply_changes, valid_changes
from backthen.operators.lookup import current
from backthen.operators.requests import with_current_dates
from backthen.operators.series import snapshot_series
from backthen.operators.skew import filter_by_ids
from backthen.operators.snapshots import snapshot
from backthen.operators.versions import fetch
from backthen.plans.settings import Settings
from backthen.stores.location import Location
from backthen.stores.parquet import partition_path, write_parquet
from backthen.stores.scratch import materialize, temporary_copy
from backthen.stores.snapshot_store import SnapshotStore
from backthen.stores.stored_table import StoredTable

log = logging.getLogger(__name__)


def run_snapshot(
    spark: SparkSession,
    settings: Settings,
    as_of: TimeValue,
    output_path: str,
    *,
    mirror: bool = False,
    keep_id: bool = True,
) -> DataFrame:
    """Write the snapshot that the settings describe in place of any earlier output.

    Missing tables and bad roles are found before the output is touched.
    """
    histories = settings.histories(spark, until=None if mirror else as_of)
    return write_parquet(
        snapshot(histories, as_of, mirror=mirror, keep_id=keep_id), output_path
    )


def backfill(
    histories: Sequence[DataFrame],
    calendar: Calendar,
    store: SnapshotStore,
    days_per_batch: int = 32,
    max_days: int | None = None,
) -> list[date]:
    """Write a snapshot for each calendar day not yet completed, and return the days written.

    Each batch of days scans the histories once and stays committed if the job is interrupted later.
    `max_days` limits the run, for example to fit a maintenance window.
    """
    completed_days = set(store.finished_days())
    pending_days = [day for day in calendar.days if day not in completed_days]
    written_days: list[date] = []
    for batch in batched(pending_days[:max_days], days_per_batch):
        store.write_days(
            snapshot_series(histories, Calendar(calendar.spark, batch)), batch
        )
        written_days += batch
        log.info(
            "Backfilled %d of %d pending days", len(written_days), len(pending_days)
        )
    return written_days


def get_snapshot_counts(store: SnapshotStore) -> DataFrame:
    """Return `(as_of, n_rows, n_entities)` for each completed day, including empty snapshots."""
    calendar = Calendar(store.spark, store.finished_days())
    days_df = calendar.frame().withColumn("id", lit(None))
    combined_df = (
        days_df.unionByName(store.read().select("as_of", "id"))
        if calendar.days
        else days_df
    )
    return combined_df.groupBy("as_of").agg(
        count("id").alias("n_rows"), count_distinct("id").alias("n_entities")
    )


def restate(
    histories: Sequence[DataFrame],
    changes_df: DataFrame,
    calendar: Calendar,
    store: SnapshotStore,
) -> DataFrame:
    """Restate the calendar's stored snapshots to match the histories with a change feed applied.

    Returns `(as_of, id, a1..an, delta)`, where `delta` is the net change in row count. Only entities
    in the feed are recomputed, and only changed days are rewritten. Days missing from the store are
    first backfilled without the changes.

    The deltas are committed to a journal in the store before any day is rewritten. After an
    interruption, rerunning with the same feed completes the rewrite and returns all deltas; a
    different feed raises `ValueError`.
    """
    valid_df = valid_changes(changes_df, get_attribute_names(histories))
    feed_fingerprint = list(
        valid_df.agg(count("*"), bit_xor(xxhash64("change_id"))).first()
    )
    journal = StoredTable(store.spark, f"{store.path}/_restatement")
    if journal.facts().get("unfinished"):
        if journal.facts()["feed"] != feed_fingerprint:
            raise ValueError(
                f"finish the stopped restatement of {store.path} with its own feed"
            )
        changed_calendar = Calendar.read(journal.read())
        updated_histories = [
            apply_changes(history_df, changes_df) for history_df in histories
        ]
        restated_df = snapshot_series(updated_histories, changed_calendar)
    else:
        store.require_columns(snapshot_series(histories, calendar))
        backfill(histories, calendar, store)
        deltas_df, restated_df = _compute_restatement(
            histories, valid_df, calendar, store
        )
        journal.replace(deltas_df, unfinished=True, feed=feed_fingerprint)
        changed_calendar = Calendar.read(journal.read())
    if changed_calendar.days:
        store.write_days(changed_calendar.restrict(restated_df), changed_calendar.days)
    journal.record(unfinished=False)
    return journal.read()


def add_attribute(store: SnapshotStore, history_df: DataFrame) -> DataFrame:
    """Add an attribute to every stored snapshot, reading only the store and `history_df`.

    Rows with no current version in the history are dropped. Returns `(as_of, n_dropped)` for every
    day. The update is atomic across all days and idempotent, so an interrupted run can be retried.
    """
    name = get_attribute_name(history_df)
    snapshots_df = store.read()
    report_path = partition_path(f"{store.path}/_dropped", "attr", name)
    if name not in snapshots_df.columns:
        calendar = Calendar(store.spark, store.finished_days())
        new_histories = [calendar.visible(history_df)]
        with temporary_copy(
            with_current_dates(snapshots_df, new_histories, calendar=calendar), "dated"
        ) as dated_df:
            unmatched_df = dated_df.filter(column(date_column_name(name)).isNull())
            counts_df = unmatched_df.groupBy("as_of").agg(count("*").alias("n_dropped"))
            write_parquet(
                calendar.frame().join(counts_df, "as_of", "left").fillna(0), report_path
            )
            store.replace_all(
                fetch(dated_df, new_histories).select(
                    *map(column, [*snapshots_df.columns, name])
                )
            )
    elif not Location(store.spark, report_path).exists():
        raise ValueError(f"the store was built with an attribute {name!r}")
    return store.spark.read.parquet(report_path)


def roll_forward(
    state: StoredTable, histories: Sequence[DataFrame], target_date: date
) -> None:
    """Incrementally advance the histories' stored current rows to `target_date`.

    Only versions dated after the state's date are read, so a late-arriving, backdated version
    requires rebuilding the state. Histories are tracked separately, since an entity's other
    attributes may arrive later.
    """
    if state_date := get_state_date(state):
        if target_date < state_date:
            raise ValueError(
                f"the state is at {state_date} and can't go back to {target_date}"
            )
        if target_date == state_date:
            return
        histories = [
            stored_df.unionByName(history_df.filter(col("t") > state_date))
            for stored_df, history_df in zip(
                unstack(state.read()), histories, strict=True
            )
        ]
    state.replace(
        stack([current(history_df, target_date) for history_df in histories]),
        day=target_date.isoformat(),
    )


def get_state_date(state: StoredTable) -> date | None:
    """Return the last date processed by `roll_forward`, or None if it has never run."""
    return date.fromisoformat(state.facts()["day"]) if state.exists() else None


def read_state_snapshot(state: StoredTable) -> DataFrame:
    """Return the snapshot, with effective dates, as of the last date processed by `roll_forward`."""
    return snapshot(unstack(state.read()), get_state_date(state), keep_dates=True)


def _compute_restatement(
    histories: Sequence[DataFrame],
    changes_df: DataFrame,
    calendar: Calendar,
    store: SnapshotStore,
) -> tuple[DataFrame, DataFrame]:
    """Return the deltas from applying valid changes, and the calendar's full restated snapshots."""
    affected_ids_df = materialize(changes_df.select("id").distinct(), "affected")
    updated_histories = [
        apply_changes(filter_by_ids(history_df, affected_ids_df), changes_df)
        for history_df in histories
    ]
    restated_df = materialize(snapshot_series(updated_histories, calendar), "restated")
    stored_df = calendar.restrict(store.read()) if calendar.days else restated_df
    unaffected_df = filter_by_ids(stored_df, affected_ids_df, "left_anti")
    return _compute_deltas(
        filter_by_ids(stored_df, affected_ids_df), restated_df
    ), restated_df.unionByName(unaffected_df)


def _compute_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    signed_dfs = [
        after_df.withColumn("_sign", lit(1)),
        before_df.withColumn("_sign", lit(-1)),
    ]
    grouped = union_all(signed_dfs).groupBy(*map(column, after_df.columns))
    return grouped.agg(F.sum("_sign").alias("delta")).filter("delta != 0")
