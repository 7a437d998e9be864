"""Point-in-time snapshots across multiple history tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from backthen.operators import changes, series, snapshots
from backthen.register import plain_sql as sql
from backthen.register.tables import (
    LAST_DAY,
    NEW_YEAR_2022,
    YEAR_END_2020,
    YEAR_END_2021,
    Register,
    to_register_columns,
)
from backthen.stores.catalog import publish


def snapshot_join(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Return each student's surname and height as of `d`, with each value's effective date."""
    histories = Register(spark, folder).histories("stud_fam", "stud_rost")
    return to_register_columns(snapshots.snapshot(histories, d, keep_dates=True))


SNAPSHOT_JOIN_SQL = sql.dated_surnames_and_heights("2020-06-15")


def snapshot_attributes(
    spark: SparkSession, folder: str, d: date = NEW_YEAR_2022
) -> DataFrame:
    """Return statuses and heights as of `d` without ids, preserving duplicate rows."""
    histories = Register(spark, folder).histories("stud_status", "stud_rost")
    return snapshots.snapshot(histories, d, keep_id=False)


SNAPSHOT_ATTRIBUTES_SQL = f"""
SELECT status, rost
FROM {sql.current("stud_status", "2022-01-01")}
JOIN {sql.current("stud_rost", "2022-01-01")} USING (id)"""


def snapshot_outer(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Build a snapshot using a full outer join, with a presence flag for each history."""
    histories = Register(spark, folder).histories(
        "stud_fam", "stud_rost", "stud_status"
    )
    return to_register_columns(snapshots.snapshot_outer(histories, d))


SNAPSHOT_OUTER_SQL = f"""
SELECT id AS id_stud, fam, rost, status,
    f.dat IS NOT NULL AS has_fam, r.dat IS NOT NULL AS has_rost, s.dat IS NOT NULL AS has_status
FROM {sql.current("stud_fam", "2020-06-15")} f
FULL JOIN {sql.current("stud_rost", "2020-06-15")} r USING (id)
FULL JOIN {sql.current("stud_status", "2020-06-15")} s USING (id)"""


def snapshot_one_row(
    spark: SparkSession,
    folder: str,
    d: date = LAST_DAY,
    table: str = "student_snapshot",
    store: str | None = None,
) -> DataFrame:
    """Publish a table with exactly one row per student and distinct counts of tied values.

    Files are written to `store`, which defaults to the session's warehouse directory.
    """
    histories = Register(spark, folder).histories("stud_fam", "stud_rost")
    snapshot_df = to_register_columns(snapshots.snapshot_one_row(histories, d))
    return publish(snapshot_df, table, store)


SNAPSHOT_ONE_ROW_SQL = f"""
SELECT id AS id_stud, max(fam) AS fam, max(rost) AS rost,
    count(DISTINCT [fam]) AS n_fam, count(DISTINCT [rost]) AS n_rost
FROM {sql.current("stud_fam", "2024-12-31")}
JOIN {sql.current("stud_rost", "2024-12-31")} USING (id)
GROUP BY id"""


def snapshot_filtered(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Return students who are enrolled and at least 180 cm tall as of `d`."""
    histories = Register(spark, folder).histories(
        "stud_rost", "stud_status", "stud_fam"
    )
    filtered_df = snapshots.snapshot(histories, d).filter(
        "status = 'enrolled' AND rost >= 180"
    )
    return to_register_columns(filtered_df, "id_stud", "fam", "rost")


SNAPSHOT_FILTERED_SQL = f"""
SELECT id AS id_stud, fam, rost
FROM {sql.current("stud_fam", "2020-06-15")}
JOIN {sql.current("stud_rost", "2020-06-15")} USING (id)
JOIN {sql.current("stud_status", "2020-06-15")} USING (id)
WHERE status = 'enrolled' AND rost >= 180"""


def snapshot_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute surname and height snapshots for all reporting dates in a single job."""
    register = Register(spark, folder)
    histories = register.histories("stud_fam", "stud_rost")
    return to_register_columns(series.snapshot_series(histories, register.calendar()))


SNAPSHOT_SERIES_SQL = f"""
SELECT as_of, id AS id_stud, fam, rost
FROM {sql.on_report_days(sql.versions("stud_fam"))}
JOIN {sql.on_report_days(sql.versions("stud_rost"))} USING (as_of, id)"""


def snapshot_series_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Reproduce the mirror-mode reports for all reporting dates in a single job."""
    register = Register(spark, folder)
    histories = register.histories("stud_fam", "stud_rost")
    return to_register_columns(
        series.snapshot_series(histories, register.calendar(), mirror=True)
    )


SNAPSHOT_SERIES_MIRROR_SQL = f"""
SELECT as_of, id AS id_stud, fam, rost
FROM {sql.mirrored_on_report_days("stud_fam")}
JOIN {sql.mirrored_on_report_days("stud_rost")} USING (as_of, id)"""


def snapshot_diff(
    spark: SparkSession,
    folder: str,
    earlier: date = YEAR_END_2020,
    later: date = YEAR_END_2021,
) -> DataFrame:
    """Return students added or changed between two dates, with a change flag per attribute."""
    histories = Register(spark, folder).histories(
        "stud_fam", "stud_rost", "stud_status"
    )
    return to_register_columns(series.snapshot_diff(histories, earlier, later))


SNAPSHOT_DIFF_SQL = f"""
WITH sets AS (
    SELECT as_of, table_name, id, list_sort(list(DISTINCT val)) AS vals FROM (
        FROM {sql.STUDENT_ROWS}
        JOIN (VALUES (DATE '2020-06-15'), (DATE '2021-06-15')) days(as_of) ON dat <= as_of
        WHERE id IS NOT NULL AND table_name <> 'stud_group'
        QUALIFY dat = max(dat) OVER (PARTITION BY as_of, table_name, id))
    GROUP BY ALL),
compared AS (
    SELECT id, table_name, a.vals IS NOT NULL AS had, a.vals IS DISTINCT FROM b.vals AS differs
    FROM (FROM sets WHERE as_of = DATE '2021-06-15') b
    LEFT JOIN (FROM sets WHERE as_of = DATE '2020-06-15') a USING (table_name, id))
SELECT id AS id_stud, if(bool_and(had), 'changed', 'added') AS kind,
    bool_or(differs AND table_name = 'stud_fam') AS fam_changed,
    bool_or(differs AND table_name = 'stud_rost') AS rost_changed,
    bool_or(differs AND table_name = 'stud_status') AS status_changed
FROM compared GROUP BY id HAVING count(*) = 3 AND bool_or(differs)"""


def snapshot_rollup(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Roll up student count and mean plausible height at group, status and grand total levels."""
    register = Register(spark, folder)
    dimensions = register.histories("stud_status", "stud_group")
    rollup_df = snapshots.snapshot_rollup(dimensions, register.plausible_heights(), d)
    grain = lit(["total", "status", "group"])[col("depth")]
    return to_register_columns(
        rollup_df.select(grain.alias("grain"), "*").drop("depth")
    )


SNAPSHOT_ROLLUP_SQL = f"""
SELECT CASE grouping(status, id_unit) WHEN 0 THEN 'group' WHEN 1 THEN 'status' ELSE 'total' END
        AS grain,
    status, id_unit, count(DISTINCT id) AS n_students, count(*) AS n_rows,
    avg(rost) FILTER (rost BETWEEN 50 AND 250) AS mean_rost
FROM {sql.current("stud_status", "2020-06-15")}
JOIN {sql.current("stud_group", "2020-06-15")} USING (id)
JOIN {sql.current("stud_rost", "2020-06-15")} USING (id)
WHERE status IS NOT NULL AND id_unit IS NOT NULL
GROUP BY ROLLUP (status, id_unit) HAVING count(*) > 0"""


def snapshot_as_known(
    spark: SparkSession,
    folder: str,
    d: date = date(2025, 1, 31),
    known_by: datetime = datetime(2025, 2, 15),
) -> DataFrame:
    """Return surnames and heights as of `d`, ignoring corrections recorded after `known_by`."""
    register = Register(spark, folder)
    histories = register.histories("stud_fam", "stud_rost")
    return to_register_columns(
        changes.snapshot_as_known(histories, register.changes(), d, known_by)
    )


SNAPSHOT_AS_KNOWN_SQL = f"""
SELECT id AS id_stud, fam, rost
FROM {sql.current_rows_sql(sql.after_changes("fam", "2025-02-15"), "2025-01-31")}
JOIN {sql.current_rows_sql(sql.after_changes("rost", "2025-02-15"), "2025-01-31")} USING (id)"""
