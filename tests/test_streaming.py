"""Tests for streaming jobs with out-of-order data, redelivery and batch replay after failure."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from backthen import StoredTable, snapshot, validity_intervals
from backthen.operators.skew import find_skewed_ids
from backthen.stores.location import Location, ManagedFolder
from backthen.streaming.batches import materialize_batch_ids
from backthen.streaming.changes import (
    merge_stream,
    quarantine_stream,
    monitor_backdating,
)
from backthen.streaming.replay import run_available_now
from backthen.streaming.requests import answer_requests
from backthen.streaming.versions import maintain_intervals, maintain_snapshot
from tests import brute_force
from tests.support import as_multiset, day, executed_plans, count_scans, stopping_at


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to a directory and returns a stream reading from it."""

    def append_batch(df, source_dir="inbox"):
        df.write.mode("append").parquet(f"{tmp_path}/{source_dir}")
        return spark.readStream.schema(df.schema).parquet(f"{tmp_path}/{source_dir}")

    return append_batch


def run_with_failure_and_restart(writer, owner=ManagedFolder, method="remove", call=1):
    """Fail a micro-batch (by default after its output is written), then restart to replay it."""
    with stopping_at(owner, method, call), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        run_available_now(writer)
    run_available_now(writer)


def test_older_put_does_not_undo_newer_delete(spark, history, feed, deliver, tmp_path):
    history_table = StoredTable.create(
        history([(1, 0, "a"), (1, 0, "b"), (2, 0, "c")]), f"{tmp_path}/h"
    )
    for changes in (
        [(5, "del", 1, 0, None), (3, "put", 3, 0, "old"), (7, "upsert", 2, 0, "x")],
        [(4, "put", 1, 0, "late"), (6, "put", 3, 0, "new"), (3, "put", 3, 0, "old")],
    ):
        stream = deliver(feed(*changes))
        run_with_failure_and_restart(merge_stream(stream, history_table))
        run_available_now(quarantine_stream(stream, "v", f"{tmp_path}/quarantine"))
    assert as_multiset(history_table.read()) == as_multiset(
        [(2, day(0), "c"), (3, day(0), "new")]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "change_id", "fault"
    )
    assert as_multiset(quarantined_df) == as_multiset([(7, "bad_op")])


def test_backdating_metrics_deduplicate_redelivered_changes(
    spark, feed, deliver, tmp_path
):
    metrics_table = StoredTable(spark, f"{tmp_path}/figures")
    for changes in (
        [(1, "put", 1, 4, "a"), (1, "put", 1, 4, "a"), (2, "put", 1, 5, "a")],
        [(1, "put", 1, 4, "a"), (3, "del", 1, 11, None), (4, "put", None, 0, "a")],
    ):
        stream = deliver(feed(*changes))
        run_with_failure_and_restart(
            monitor_backdating(stream, ["v"], metrics_table, tolerance_days=5)
        )
    assert as_multiset(metrics_table.read()) == as_multiset(
        [(day(10), "v", 3, 1, 1, 6)]
    )


def test_streaming_snapshot_accumulates_ties_and_ignores_stale_versions(
    spark, history, deliver, tmp_path
):
    snapshot_table = StoredTable(spark, f"{tmp_path}/snapshot", partitions=3)
    x_batches = [
        [(1, 5, "a"), (2, 1, "b"), (3, 1, "c")],
        [(1, 5, "a"), (1, 2, "late"), (2, 20, "future")],
    ]
    y_batches = [[(1, 1, "p"), (3, 1, "q")], [(2, 1, "r"), (3, 2, None)]]
    for x, y in zip(x_batches, y_batches):
        streams = [deliver(history(x, "x"), "x"), deliver(history(y, "y"), "y")]
        # Inject the failure between the batch's two table commits.
        run_with_failure_and_restart(
            maintain_snapshot(streams, day(10), snapshot_table),
            Location,
            "move_to",
            call=2,
        )
    full_histories = [
        history(sum(x_batches, []), "x"),
        history(sum(y_batches, []), "y"),
    ]
    assert as_multiset(snapshot_table.read()) == as_multiset(
        snapshot(full_histories, day(10), keep_dates=True)
    )
    assert snapshot_table.read().count() == 4


def test_batch_reads_state_once_without_extra_skew_detection_scan(
    spark, history, deliver, tmp_path
):
    snapshot_table = StoredTable(spark, f"{tmp_path}/snapshot")
    for batch_index in range(2):
        streams = [
            deliver(history([(1, batch_index, "a")], name), name) for name in "xy"
        ]
        with executed_plans(spark) as plans:
            run_available_now(maintain_snapshot(streams, day(10), snapshot_table))
    assert count_scans("/_current/", plans) == 1
    # The batch is scanned once for its IDs and once per history.
    assert count_scans("/batch-", plans) == 3


def test_streaming_snapshot_handles_nulls_duplicates_skew_and_empty_batch(
    spark, history, deliver, tmp_path
):
    snapshot_table = StoredTable(spark, f"{tmp_path}/snapshot", partitions=3)
    rng = random.Random(4)
    x_batches = [
        brute_force.random_rows(rng) + [(1, 10, "a")] * 5000,
        [],
        brute_force.random_rows(rng),
    ]
    y_batches = [
        brute_force.random_rows(rng),
        [(None, None, None)],
        brute_force.random_rows(rng) * 2,
    ]
    for x, y in zip(x_batches, y_batches):
        streams = [deliver(history(x, "x"), "x"), deliver(history(y, "y"), "y")]
        run_available_now(maintain_snapshot(streams, day(10), snapshot_table))
    expected = brute_force.snapshot([sum(x_batches, []), sum(y_batches, [])], 10)
    assert as_multiset(snapshot_table.read().select("id", "x", "y")) == as_multiset(
        expected
    )


def test_find_skewed_ids_combines_batch_counts_and_stored_rows(spark):
    batch_df = spark.range(40_000).selectExpr(
        "IF(id < 20000, -1, IF(id < 26000, -2, id)) AS id"
    )
    stored_df = spark.range(40_000).selectExpr("IF(id < 30000, -3, id) AS id")
    with materialize_batch_ids(batch_df, counted=True) as counts:
        assert find_skewed_ids([stored_df.limit(0)], counts) == [-1, -2]
        assert find_skewed_ids([stored_df], counts) == [-3, -1]


def test_late_arriving_version_splits_existing_interval(
    spark, history, deliver, tmp_path
):
    intervals_table = StoredTable(spark, f"{tmp_path}/intervals", partitions=3)
    batches = [
        [(1, 0, "a"), (1, 9, "c"), (2, 5, "x")],
        [(1, 4, "b"), (1, 9, "c"), (2, 1, None)],
    ]
    for batch in batches:
        run_with_failure_and_restart(
            maintain_intervals(deliver(history(batch)), intervals_table)
        )
    assert as_multiset(intervals_table.read()) == as_multiset(
        validity_intervals(history(sum(batches, [])))
    )


def test_requests_are_processed_exactly_once(spark, table, history, deliver, tmp_path):
    versions = {"x": [(1, 0, "a"), (2, 0, "b")], "y": [(1, 1, None)]}
    histories = [
        StoredTable.create(history(rows, name), f"{tmp_path}/{name}", partitions=3)
        for name, rows in versions.items()
    ]
    for request_rows in (
        [(1, 1, day(1)), (2, 1, day(0))],
        [(3, 2, day(1)), (4, None, None), (5, 1, day(1))],
    ):
        stream = deliver(table("request_id int, id bigint, as_of date", request_rows))
        run_with_failure_and_restart(
            answer_requests(stream, histories, f"{tmp_path}/out")
        )
    answers_df = spark.read.parquet(f"{tmp_path}/out/answers").select(
        "request_id", "x", "y"
    )
    assert as_multiset(answers_df) == as_multiset([(1, "a", None), (5, "a", None)])
    unanswered_df = spark.read.parquet(f"{tmp_path}/out/unanswered").select(
        "request_id"
    )
    assert as_multiset(unanswered_df) == as_multiset([(2,), (3,), (4,)])
