"""Streaming jobs that replay a full table in batches, restarting after each batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from backthen.register import plain_sql as sql
from backthen.register.tables import (
    LAST_DAY,
    STREAM_PARTITIONS,
    Register,
    to_register_columns,
)
from backthen.stores.scratch import scratch_path
from backthen.stores.stored_table import StoredTable
from backthen.streaming.changes import (
    merge_stream,
    quarantine_stream,
    monitor_backdating,
)
from backthen.streaming.replay import replay
from backthen.streaming.requests import answer_requests
from backthen.streaming.versions import maintain_intervals, maintain_snapshot


def stream_change_merge(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Merge the change stream into a stored surname history."""
    register = Register(spark, folder)
    root = store or scratch_path(spark, "histories")
    surname_table = _create_stored_table(register, "stud_fam", root)
    replay(
        [register.changes()],
        lambda changes: merge_stream(changes, surname_table),
        lambda changes: quarantine_stream(changes, "fam", f"{root}/quarantine"),
        folder=f"{root}/deliveries",
    )
    return to_register_columns(surname_table.read())


STREAM_CHANGE_MERGE_SQL = (
    f"SELECT id AS id_stud, dat, fam FROM {sql.after_changes('fam')}"
)


def stream_snapshot(
    spark: SparkSession, folder: str, d: date = LAST_DAY, store: str | None = None
) -> DataFrame:
    """Incrementally update a stored snapshot from the surname and height streams."""
    histories = Register(spark, folder).histories("stud_fam", "stud_rost")
    root = store or scratch_path(spark, "snapshot")
    table = StoredTable(spark, f"{root}/snapshot", partitions=STREAM_PARTITIONS)
    replay(
        histories,
        lambda *streams: maintain_snapshot(streams, d, table),
        folder=f"{root}/deliveries",
    )
    return to_register_columns(table.read())


STREAM_SNAPSHOT_SQL = sql.dated_surnames_and_heights("2024-12-31")


def stream_asof_requests(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Look up surname and group for a stream of as-of requests, with exactly-once semantics."""
    register = Register(spark, folder)
    root = store or scratch_path(spark, "requests")
    histories = [
        _create_stored_table(register, name, root)
        for name in ("stud_fam", "stud_group")
    ]
    replay(
        [register.requests()],
        lambda requests: answer_requests(requests, histories, root),
        folder=f"{root}/deliveries",
    )
    return spark.read.parquet(f"{root}/answers").select("request_id", "fam", "id_unit")


STREAM_ASOF_REQUESTS_SQL = f"""
SELECT request_id, fam, id_unit
FROM asof_requests
JOIN {sql.version_intervals("stud_fam")} f ON f.id = id_stud AND {sql.is_current_on("f", "as_of")}
JOIN {sql.version_intervals("stud_group")} g ON g.id = id_stud AND {sql.is_current_on("g", "as_of")}"""


def stream_validity_intervals(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Maintain status validity intervals, truncating them when late versions arrive."""
    statuses = Register(spark, folder).history("stud_status")
    root = store or scratch_path(spark, "intervals")
    table = StoredTable(spark, f"{root}/intervals", partitions=STREAM_PARTITIONS)
    replay(
        [statuses],
        lambda df: maintain_intervals(df, table),
        folder=f"{root}/deliveries",
    )
    return to_register_columns(table.read())


STREAM_VALIDITY_INTERVALS_SQL = f"""
SELECT id AS id_stud, status, dat AS valid_from, next_dat AS valid_to
FROM {sql.version_intervals("stud_status")}"""


def stream_backdating_windows(
    spark: SparkSession, folder: str, tolerance_days: int = 30, store: str | None = None
) -> DataFrame:
    """Compute daily counts of changes backdated far enough to affect published snapshots."""
    root = store or scratch_path(spark, "backdating")
    metrics_table = StoredTable(spark, f"{root}/figures")
    replay(
        [Register(spark, folder).changes()],
        lambda changes: monitor_backdating(
            changes, ("fam", "rost"), metrics_table, tolerance_days
        ),
        folder=f"{root}/deliveries",
    )
    return metrics_table.read()


STREAM_BACKDATING_WINDOWS_SQL = """
SELECT recorded_on, attr, count(*) AS n_changes, count(*) FILTER (lag > 30) AS n_backdated,
    count(*) FILTER (lag < 0) AS n_future, max(lag) AS max_lag
FROM (
    SELECT DISTINCT change_id, recorded_at::DATE AS recorded_on, attr, recorded_on - dat AS lag
    FROM stud_changes
    WHERE attr IN ('fam', 'rost') AND op IN ('put', 'del')
        AND id_stud IS NOT NULL AND dat IS NOT NULL)
GROUP BY ALL"""


def _create_stored_table(register: Register, name: str, root: str) -> StoredTable:
    return StoredTable.create(
        register.history(name), f"{root}/{name}", STREAM_PARTITIONS
    )
