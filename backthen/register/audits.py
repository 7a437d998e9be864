"""Data quality checks for the register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from backthen.functions.columns import union_all
from backthen.operators import audit, consistency
from backthen.register import plain_sql as sql
from backthen.register.tables import (
    FIRST_DAY,
    LAST_DAY,
    STUDENT_HISTORIES,
    YEAR_END_2020,
    Register,
    to_register_columns,
    named,
)


def history_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each history: nulls, duplicates, version conflicts and maximum rows per student."""
    register = Register(spark, folder)
    return union_all(
        named(name, audit.profile(register.history(name))) for name in STUDENT_HISTORIES
    )


HISTORY_PROFILE_SQL = f"""
WITH everything AS {sql.STUDENT_ROWS},
usable AS (FROM everything WHERE id IS NOT NULL AND dat IS NOT NULL)
SELECT table_name, coalesce(COLUMNS(* EXCLUDE table_name), 0) AS "\\0"
FROM {sql.STUDENT_TABLES}
LEFT JOIN (
    SELECT table_name, count(*) AS n_rows, count(*) - count(id) AS n_null_id,
        count(*) - count(dat) AS n_null_date, count(*) - count(val) AS n_null_value
    FROM everything GROUP BY ALL) USING (table_name)
LEFT JOIN (
    SELECT table_name, count(DISTINCT id) AS n_entities,
        count(*) - count(DISTINCT (id, dat, val)) AS n_repeats
    FROM usable GROUP BY ALL) USING (table_name)
LEFT JOIN (
    SELECT table_name, count(*) AS n_conflicts FROM (
        SELECT table_name FROM usable GROUP BY table_name, id, dat HAVING count(DISTINCT [val]) > 1)
    GROUP BY ALL) USING (table_name)
LEFT JOIN (
    SELECT table_name, max(n) AS max_rows
    FROM (SELECT table_name, count(*) AS n FROM usable GROUP BY table_name, id)
    GROUP BY ALL) USING (table_name)"""


def tie_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find students whose tied versions produce multiple snapshot rows on a reporting date."""
    register = Register(spark, folder)
    histories = register.histories("stud_fam", "stud_rost", "stud_status")
    return to_register_columns(audit.tie_conflicts(histories, register.calendar()))


TIE_CONFLICTS_SQL = f"""
WITH tallies AS (
    SELECT as_of, id, table_name, count(*) AS n, count(DISTINCT [val]) AS k FROM (
        FROM {sql.REPORT_DAYS} JOIN {sql.STUDENT_ROWS} ON dat <= as_of
        QUALIFY dat = max(dat) OVER (PARTITION BY as_of, table_name, id))
    GROUP BY ALL)
SELECT as_of, id AS id_stud, f.n AS n_fam, r.n AS n_rost, s.n AS n_status,
    f.n * r.n * s.n AS n_rows, f.k * r.k * s.k AS n_distinct
FROM (FROM tallies WHERE table_name = 'stud_fam') f
JOIN (FROM tallies WHERE table_name = 'stud_rost') r USING (as_of, id)
JOIN (FROM tallies WHERE table_name = 'stud_status') s USING (as_of, id)
WHERE f.n * r.n * s.n > 1"""


def mirror_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find versions dated after the reporting date that leak into mirror-mode reports."""
    register = Register(spark, folder)
    calendar = register.calendar()
    leaks = (
        named(name, audit.mirror_leaks(register.history(name), calendar))
        for name in ("stud_fam", "stud_rost")
    )
    return to_register_columns(union_all(leaks))


MIRROR_LEAK_AUDIT_SQL = f"""
WITH audited AS (FROM {sql.STUDENT_ROWS} WHERE table_name IN ('stud_fam', 'stud_rost'))
SELECT table_name, as_of, id AS id_stud, last_dat, dat AS leaked_dat, count(*) AS n_leaked
FROM (
    SELECT table_name, as_of, id, max(dat) AS last_dat
    FROM {sql.REPORT_DAYS} JOIN audited ON dat <= as_of GROUP BY ALL)
JOIN audited USING (table_name, id)
WHERE dat > as_of AND dat - as_of = as_of - last_dat GROUP BY ALL"""


def snapshot_dropped(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Find students dropped from a snapshot of the four histories, and which history caused it."""
    register = Register(spark, folder)
    histories = {name: register.history(name) for name in STUDENT_HISTORIES}
    return to_register_columns(audit.dropped_entities(histories, d))


SNAPSHOT_DROPPED_SQL = f"""
WITH everything AS {sql.STUDENT_ROWS}
SELECT id AS id_stud, table_name,
    CASE WHEN n IS NULL THEN 'absent' WHEN first_date IS NULL THEN 'undated' ELSE 'only_future' END
        AS reason,
    first_date
FROM (
    SELECT id, unnest(['stud_fam', 'stud_rost', 'stud_status', 'stud_group']) AS table_name
    FROM everything WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN (
    SELECT id, table_name, count(*) AS n, min(dat) AS first_date FROM everything GROUP BY ALL)
    USING (id, table_name)
WHERE first_date IS NULL OR first_date > DATE '2020-06-15'"""


def roster_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each school roster row against the histories as of the roster's date."""
    register = Register(spark, folder)
    rosters = register.table("stud_roster").withColumnsRenamed(
        {"id_stud": "id", "taken_on": "as_of"}
    )
    histories = register.histories("stud_fam", "stud_rost", "stud_status")
    return consistency.reconcile(rosters, histories).selectExpr(
        "id AS id_stud", "as_of AS taken_on", "fam_check", "rost_check", "status_check"
    )


ROSTER_RECONCILE_SQL = f"""
SELECT id_stud, taken_on, {sql.roster_check("stud_fam")} AS fam_check,
    {sql.roster_check("stud_rost")} AS rost_check, {sql.roster_check("stud_status")} AS status_check
FROM stud_roster"""


def dangling_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a student belongs to a unit that is unknown or doesn't exist yet."""
    gaps = consistency.dangling_periods(
        *Register(spark, folder).histories("stud_group", "unit_parent")
    )
    reason = when(col("is_known"), "not_yet").otherwise("unknown_unit")
    return to_register_columns(gaps.withColumn("reason", reason).drop("is_known"))


DANGLING_PERIODS_SQL = f"""
SELECT DISTINCT id AS id_stud, id_unit, dat AS gap_from, least(next_dat, founded) AS gap_to,
    if(founded IS NULL, 'unknown_unit', 'not_yet') AS reason
FROM {sql.version_intervals("stud_group")}
LEFT JOIN (SELECT id_unit, min(dat) AS founded FROM unit_parent GROUP BY ALL) USING (id_unit)
WHERE id_unit IS NOT NULL AND (founded IS NULL OR dat < founded)"""


def stale_periods(spark: SparkSession, folder: str, fresh_days: int = 365) -> DataFrame:
    """Find periods when an enrolled student's height was missing or at least `fresh_days` old."""
    statuses, heights = Register(spark, folder).histories("stud_status", "stud_rost")
    enrolled = statuses.withColumn("status", col("status") == "enrolled")
    stale = consistency.stale_periods(
        enrolled, heights, fresh_days, FIRST_DAY, LAST_DAY
    )
    return to_register_columns(stale)


STALE_PERIODS_SQL = f"""
WITH days AS (
    SELECT id, DATE '2015-01-01' + unnest(range(
        greatest(dat - DATE '2015-01-01', 0),
        least(next_dat, DATE '2025-01-01') - DATE '2015-01-01'))::INT AS as_of, NULL AS measured
    FROM (SELECT DISTINCT * FROM {sql.version_intervals("stud_status")} WHERE status = 'enrolled')
    UNION ALL SELECT id, dat, dat FROM {sql.versions("stud_rost")} WHERE rost IS NOT NULL),
stale AS (
    SELECT id, as_of FROM days
    QUALIFY measured IS NULL
        AND coalesce(as_of - max(measured) OVER (PARTITION BY id ORDER BY as_of), 365) > 364)
SELECT id AS id_stud, min(as_of) AS first_day, max(as_of) AS last_day, count(*) AS n_days
FROM (SELECT *, as_of - row_number() OVER (PARTITION BY id ORDER BY as_of)::INT AS run FROM stale)
GROUP BY id, run"""
