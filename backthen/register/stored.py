"""Jobs that build snapshots from files or maintain persisted snapshots."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from backthen.history import bind_roles
from backthen.jobs.snapshots import (
    add_attribute,
    backfill,
    get_state_date,
    restate,
    roll_forward,
    read_state_snapshot,
    get_snapshot_counts,
)
from backthen.operators.intervals import timeline, valid_on
from backthen.operators.series import snapshot_series
from backthen.operators.snapshots import snapshot
from backthen.register import plain_sql as sql
from backthen.register.tables import (
    LAST_DAY,
    NEW_YEAR_2022,
    YEAR_END_2020,
    YEAR_END_2021,
    Register,
    to_register_columns,
)
from backthen.session import shuffle_partitions
from backthen.sources.text_files import read_csv, read_json, write_csv, write_json
from backthen.stores.catalog import bucketed_snapshot, publish_bucketed
from backthen.stores.parquet import write_parquet
from backthen.stores.scratch import scratch_path
from backthen.stores.snapshot_store import SnapshotStore
from backthen.stores.stored_table import StoredTable

log = logging.getLogger(__name__)


def snapshot_from_files(
    spark: SparkSession, folder: str, d: date = LAST_DAY, store: str | None = None
) -> DataFrame:
    """Export surnames as CSV and heights as JSON Lines, then build a snapshot from those files."""
    register = Register(spark, folder)
    export_dir = store or scratch_path(spark, "exchange")
    write_csv(register.table("stud_fam"), f"{export_dir}/stud_fam")
    write_json(register.table("stud_rost"), f"{export_dir}/stud_rost")
    surnames = read_csv(
        spark, f"{export_dir}/stud_fam", "id_stud bigint, dat date, fam string"
    )
    heights = read_json(
        spark, f"{export_dir}/stud_rost", "id_stud bigint, dat date, rost int"
    )
    return to_register_columns(snapshot([bind_roles(surnames), bind_roles(heights)], d))


SNAPSHOT_FROM_FILES_SQL = f"""
SELECT id_stud, fam, rost FROM ({sql.dated_surnames_and_heights("2024-12-31")})"""


def snapshot_write(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write snapshots for two dates, overwrite the first, and read the store back."""
    histories = Register(spark, folder).histories("stud_fam", "stud_rost")
    snapshot_store = _snapshot_store(spark, store)
    for day in (YEAR_END_2020, NEW_YEAR_2022, YEAR_END_2020):
        snapshot_store.write_day(snapshot(histories, day), day)
    return to_register_columns(snapshot_store.read())


SNAPSHOT_WRITE_SQL = f"""
SELECT id_stud, fam, rost, DATE '2020-06-15' AS as_of
FROM ({sql.dated_surnames_and_heights("2020-06-15")})
UNION ALL
SELECT id_stud, fam, rost, DATE '2022-01-01'
FROM ({sql.dated_surnames_and_heights("2022-01-01")})"""


def snapshot_backfill_resume(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Run a partial backfill, resume it to completion, and return counts per reporting date."""
    register = Register(spark, folder)
    histories = register.histories("stud_fam", "stud_status", "stud_group")
    calendar = register.calendar()
    snapshot_store = _snapshot_store(spark, store)
    backfill(histories, calendar, snapshot_store, max_days=len(calendar.days) // 2)
    backfill(histories, calendar, snapshot_store)
    return to_register_columns(get_snapshot_counts(snapshot_store))


SNAPSHOT_BACKFILL_RESUME_SQL = f"""
SELECT as_of, count(id) AS n_rows, count(DISTINCT id) AS n_students
FROM {sql.REPORT_DAYS} LEFT JOIN (
    SELECT as_of, id FROM {sql.on_report_days(sql.versions("stud_fam"))}
    JOIN {sql.on_report_days(sql.versions("stud_status"))} USING (as_of, id)
    JOIN {sql.on_report_days(sql.versions("stud_group"))} USING (as_of, id)) USING (as_of)
GROUP BY as_of"""


def snapshot_add_attribute(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Backfill surnames and heights for all reporting dates, then add status to the store."""
    register = Register(spark, folder)
    *base_histories, statuses = register.histories(
        "stud_fam", "stud_rost", "stud_status"
    )
    calendar = register.calendar()
    snapshot_store = _snapshot_store(spark, store)
    if not calendar.days:
        return to_register_columns(
            snapshot_series([*base_histories, statuses], calendar)
        )
    backfill(base_histories, calendar, snapshot_store)
    for day, n_dropped in (
        add_attribute(snapshot_store, statuses).orderBy("as_of").collect()
    ):
        log.info("%d stored rows of %s had no status and were dropped", n_dropped, day)
    return to_register_columns(
        snapshot_store.read(), "as_of", "id_stud", "fam", "rost", "status"
    )


SNAPSHOT_ADD_ATTRIBUTE_SQL = f"""
SELECT as_of, id AS id_stud, fam, rost, status
FROM {sql.on_report_days(sql.versions("stud_fam"))}
JOIN {sql.on_report_days(sql.versions("stud_rost"))} USING (as_of, id)
JOIN {sql.on_report_days(sql.versions("stud_status"))} USING (as_of, id)"""


def snapshot_roll_forward(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Persist the year-end state and roll it forward to the next year end in two increments."""
    histories = Register(spark, folder).histories("stud_fam", "stud_rost")
    state = StoredTable(spark, store or scratch_path(spark, "state"))
    for day in (YEAR_END_2020, date(2020, 9, 1), YEAR_END_2021):
        roll_forward(state, histories, max(day, get_state_date(state) or day))
    return to_register_columns(read_state_snapshot(state))


SNAPSHOT_ROLL_FORWARD_SQL = sql.dated_surnames_and_heights("2021-06-15")


def snapshot_restate(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Backfill surname snapshots, restate them from the change feed, and return the deltas."""
    register = Register(spark, folder)
    histories = register.histories("stud_fam")
    calendar = register.calendar()
    snapshot_store = _snapshot_store(spark, store)
    backfill(histories, calendar, snapshot_store)
    return to_register_columns(
        restate(histories, register.changes(), calendar, snapshot_store)
    )


SNAPSHOT_RESTATE_SQL = f"""
SELECT as_of, id AS id_stud, fam, sum(sign)::BIGINT AS delta FROM (
    SELECT *, 1 AS sign FROM {sql.on_report_days(sql.after_changes("fam"))}
    UNION ALL SELECT *, -1 FROM {sql.on_report_days(sql.versions("stud_fam"))})
GROUP BY ALL HAVING sum(sign) <> 0"""


def snapshot_bucketed(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020, store: str | None = None
) -> DataFrame:
    """Publish surnames and heights as bucketed catalog tables and build a snapshot from them.

    Useful for frequently queried histories: subsequent snapshots shuffle only the skewed ids.
    """
    register = Register(spark, folder)
    histories = {
        f"{name}_bucketed": register.history(name) for name in ("stud_fam", "stud_rost")
    }
    publish_bucketed(histories, shuffle_partitions(spark), store)
    return to_register_columns(bucketed_snapshot(spark, list(histories), d))


SNAPSHOT_BUCKETED_SQL = sql.dated_surnames_and_heights("2020-06-15")


def snapshot_from_timeline(
    spark: SparkSession, folder: str, d: date = NEW_YEAR_2022, store: str | None = None
) -> DataFrame:
    """Materialize the surname, status and group timeline, then filter it to rows valid on `d`.

    Useful for repeated point-in-time queries, which then need no join or shuffle.
    """
    histories = Register(spark, folder).histories(
        "stud_fam", "stud_status", "stud_group"
    )
    timeline_df = write_parquet(
        timeline(histories), store or scratch_path(spark, "timeline")
    )
    return to_register_columns(
        valid_on(timeline_df, d), "id_stud", "fam", "status", "id_unit"
    )


SNAPSHOT_FROM_TIMELINE_SQL = f"""
SELECT id AS id_stud, fam, status, id_unit
FROM {sql.current("stud_fam", "2022-01-01")}
JOIN {sql.current("stud_status", "2022-01-01")} USING (id)
JOIN {sql.current("stud_group", "2022-01-01")} USING (id)"""


def _snapshot_store(spark: SparkSession, store: str | None) -> SnapshotStore:
    return SnapshotStore(
        spark, store or scratch_path(spark, "snapshots"), id_name="id_stud"
    )
