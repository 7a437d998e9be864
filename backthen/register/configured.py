"""Config-driven snapshots, defined by a list of tables and the positions of their role columns."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from backthen.functions.columns import union_all
from backthen.jobs.snapshots import run_snapshot
from backthen.plans.saved_query import run_query, save_query
from backthen.plans.settings import Settings
from backthen.register import plain_sql as sql
from backthen.register.tables import (
    NEW_YEAR_2022,
    STUDENT_HISTORIES,
    YEAR_END_2020,
    to_register_columns,
)
from backthen.sources.tables import ParquetFolder, scan_tables
from backthen.stores.scratch import scratch_path


def snapshot_exact(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Write a surname and height snapshot from a settings file, in mirror mode and without ids.

    Equivalent to `python -m backthen snapshot SETTINGS DATE OUTPUT --mirror --no-id`.
    """
    settings = _load_packaged_settings(spark, "surname_and_height.ini", folder)
    output_path = scratch_path(spark, "snapshot")
    return run_snapshot(spark, settings, d, output_path, mirror=True, keep_id=False)


SNAPSHOT_EXACT_SQL = f"""
SELECT fam, rost
FROM {sql.mirrored_versions("stud_fam", "2020-06-15")}
JOIN {sql.mirrored_versions("stud_rost", "2020-06-15")} USING (id)"""


def snapshot_renamed_attributes(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Write a snapshot with both register and school surnames, aliased in the settings."""
    settings = _load_packaged_settings(spark, "two_surnames.ini", folder)
    return to_register_columns(
        run_snapshot(spark, settings, d, scratch_path(spark, "snapshot"))
    )


SNAPSHOT_RENAMED_ATTRIBUTES_SQL = f"""
SELECT id AS id_stud, fam AS register_fam, school_fam, rost
FROM {sql.current("stud_fam", "2020-06-15")}
JOIN {sql.current("stud_rost", "2020-06-15")} USING (id)
JOIN (
    SELECT id_stud AS id, fam AS school_fam FROM stud_roster WHERE taken_on <= DATE '2020-06-15'
    QUALIFY taken_on = max(taken_on) OVER (PARTITION BY id_stud)) USING (id)"""


def snapshot_saved_query(
    spark: SparkSession,
    folder: str,
    days: Sequence[date | None] = (YEAR_END_2020, NEW_YEAR_2022, None),
) -> DataFrame:
    """Save a mirror-mode snapshot as SQL with a date parameter, then run it for each date.

    A null date returns no rows.
    """
    query_path = scratch_path(spark, "query") + "/snapshot.sql"
    settings = Settings(ParquetFolder(folder), "stud_fam, stud_status, stud_rost")
    save_query(spark, settings, query_path, mirror=True, keep_id=False)
    return union_all(
        run_query(spark, query_path, d).select(lit(d).cast("date").alias("as_of"), "*")
        for d in days
    )


SNAPSHOT_SAVED_QUERY_SQL = f"""
SELECT DATE '2020-06-15' AS as_of, fam, status, rost
FROM {sql.mirrored_versions("stud_fam", "2020-06-15")}
JOIN {sql.mirrored_versions("stud_status", "2020-06-15")} USING (id)
JOIN {sql.mirrored_versions("stud_rost", "2020-06-15")} USING (id)
UNION ALL
SELECT DATE '2022-01-01', fam, status, rost
FROM {sql.mirrored_versions("stud_fam", "2022-01-01")}
JOIN {sql.mirrored_versions("stud_status", "2022-01-01")} USING (id)
JOIN {sql.mirrored_versions("stud_rost", "2022-01-01")} USING (id)"""


def snapshot_join_nway(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Write the snapshot of four histories whose key and date columns have different names."""
    settings = Settings(ParquetFolder(folder), STUDENT_HISTORIES)
    return to_register_columns(
        run_snapshot(spark, settings, d, scratch_path(spark, "snapshot"))
    )


SNAPSHOT_JOIN_NWAY_SQL = f"""
SELECT id AS id_stud, fam, rost, status, id_unit
FROM {sql.current("stud_fam", "2020-06-15")}
JOIN {sql.current("stud_rost", "2020-06-15")} USING (id)
JOIN {sql.current("stud_status", "2020-06-15")} USING (id)
JOIN {sql.current("stud_group", "2020-06-15")} USING (id)"""


def snapshot_skip_missing(
    spark: SparkSession,
    folder: str,
    tables: str = "stud_fam,, stud_absent, stud_status,stud_group,",
    d: date = YEAR_END_2020,
) -> DataFrame:
    """Write a snapshot, ignoring blank table names and skipping missing tables with a warning."""
    settings = Settings(ParquetFolder(folder), tables, on_missing="skip")
    return to_register_columns(
        run_snapshot(spark, settings, d, scratch_path(spark, "snapshot"))
    )


SNAPSHOT_SKIP_MISSING_SQL = f"""
SELECT id AS id_stud, fam, status, id_unit
FROM {sql.current("stud_fam", "2020-06-15")}
JOIN {sql.current("stud_status", "2020-06-15")} USING (id)
JOIN {sql.current("stud_group", "2020-06-15")} USING (id)"""


def history_scan(
    spark: SparkSession,
    folder: str,
    tables: str = "stud_fam, stud_rost,, stud_absent, stud_status, stud_group",
) -> DataFrame:
    """Profile the listed tables before a run: existence, role columns and date ranges."""
    return scan_tables(spark, ParquetFolder(folder), tables)


HISTORY_SCAN_SQL = f"""
WITH listed(table_name, list_pos, is_found, id_column, date_column, attribute_column) AS (VALUES
    ('stud_fam', 1, true, 'id_stud', 'dat', 'fam'),
    ('stud_rost', 2, true, 'id_stud', 'dat', 'rost'),
    ('stud_absent', 3, false, NULL, NULL, NULL),
    ('stud_status', 4, true, 'student_no', 'since', 'status'),
    ('stud_group', 5, true, 'id_stud', 'dat', 'id_unit'))
SELECT listed.*,
    if(is_found, count(r.table_name), NULL) AS n_rows,
    if(is_found, count(dat) FILTER (id IS NOT NULL), NULL) AS n_usable,
    min(dat) FILTER (id IS NOT NULL) AS first_date, max(dat) FILTER (id IS NOT NULL) AS last_date
FROM listed LEFT JOIN {sql.STUDENT_ROWS} r ON r.table_name = listed.table_name
GROUP BY 1, 2, 3, 4, 5, 6"""


def _load_packaged_settings(spark: SparkSession, name: str, folder: str) -> Settings:
    with resources.as_file(resources.files(__package__) / name) as path:
        return replace(
            Settings.read(spark, f"file:{path}"), source=ParquetFolder(folder)
        )
