"""Jobs based on the validity intervals of history records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from backthen.operators import compaction, intervals
from backthen.operators.overlap import overlaps
from backthen.register import plain_sql as sql
from backthen.register.tables import (
    FIRST_DAY,
    LAST_DAY,
    SCHOOL_YEAR_2019,
    Register,
    to_register_columns,
)
from backthen.stores.parquet import write_parquet
from backthen.stores.scratch import scratch_path


def validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Write heights with validity intervals (SCD Type 2), so an as-of lookup is a range filter."""
    height_intervals = intervals.validity_intervals(
        Register(spark, folder).history("stud_rost")
    )
    return write_parquet(
        to_register_columns(height_intervals), scratch_path(spark, "intervals")
    )


VALIDITY_INTERVALS_SQL = f"""
SELECT id AS id_stud, rost, dat AS valid_from, next_dat AS valid_to FROM {sql.version_intervals("stud_rost")}"""


def history_between(
    spark: SparkSession, folder: str, period: tuple[date, date] = SCHOOL_YEAR_2019
) -> DataFrame:
    """Return the surname versions whose validity intervals overlap `period`."""
    surnames = Register(spark, folder).history("stud_fam")
    return to_register_columns(intervals.history_between(surnames, *period))


HISTORY_BETWEEN_SQL = f"""
SELECT id AS id_stud, dat, fam, greatest(dat, DATE '2019-09-01') AS first_day,
    least(next_dat - 1, DATE '2020-08-31') AS last_day
FROM {sql.version_intervals("stud_fam")}
WHERE dat <= DATE '2020-08-31' AND (next_dat IS NULL OR next_dat > DATE '2019-09-01')"""


def timeline_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Write surname, height and status as one wide table that can be queried as of any date."""
    histories = Register(spark, folder).histories(
        "stud_fam", "stud_rost", "stud_status"
    )
    timeline = to_register_columns(intervals.timeline(histories))
    return write_parquet(timeline, scratch_path(spark, "timeline"))


TIMELINE_WIDE_SQL = f"""
WITH boundaries AS (
    SELECT id AS id_stud, dat AS valid_from,
        lead(dat) OVER (PARTITION BY id ORDER BY dat) AS valid_to
    FROM (SELECT DISTINCT id, dat FROM {sql.STUDENT_ROWS}
        WHERE table_name <> 'stud_group' AND dat IS NOT NULL))
SELECT id_stud, valid_from, valid_to, fam, rost, status
FROM boundaries
JOIN {sql.version_intervals("stud_fam")} f ON f.id = id_stud AND {sql.is_current_on("f", "valid_from")}
JOIN {sql.version_intervals("stud_status")} s ON s.id = id_stud AND {sql.is_current_on("s", "valid_from")}
JOIN {sql.version_intervals("stud_rost")} r ON r.id = id_stud AND {sql.is_current_on("r", "valid_from")}"""


def status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's contiguous periods of enrolment, leave or any other status."""
    return to_register_columns(
        intervals.periods(Register(spark, folder).history("stud_status"))
    )


STATUS_PERIODS_SQL = f"""
WITH held AS (SELECT DISTINCT * FROM {sql.version_intervals("stud_status")} WHERE status IS NOT NULL),
starts AS (
    FROM held a ANTI JOIN held b ON a.id = b.id AND a.status = b.status AND b.next_dat = a.dat),
ends AS (
    FROM held a ANTI JOIN held b ON a.id = b.id AND a.status = b.status AND a.next_dat = b.dat)
SELECT id AS id_stud, status, starts.dat AS valid_from, min(ends.next_dat) AS valid_to
FROM starts JOIN ends USING (id, status) WHERE ends.dat >= starts.dat GROUP BY ALL"""


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit trail of surname and status changes, with dates and old and new values."""
    histories = Register(spark, folder).histories("stud_fam", "stud_status")
    return to_register_columns(compaction.change_log(histories))


CHANGE_LOG_SQL = f"""
SELECT attr, id AS id_stud, dat, lag(dat) OVER w AS prev_dat,
    lag(vals) OVER w AS old_values, vals AS new_values
FROM (
    SELECT table_name[6:] AS attr, id, dat, list_sort(list_distinct(list(val))) AS vals
    FROM {sql.STUDENT_ROWS}
    WHERE table_name IN ('stud_fam', 'stud_status') AND id IS NOT NULL AND dat IS NOT NULL
    GROUP BY ALL)
WINDOW w AS (PARTITION BY attr, id ORDER BY dat)
QUALIFY old_values <> new_values"""


def time_weighted_height(spark: SparkSession, folder: str) -> DataFrame:
    """Average each student's plausible heights per year, weighted by the days each was valid."""
    heights = Register(spark, folder).plausible_heights()
    return to_register_columns(
        intervals.time_weighted_mean(heights, FIRST_DAY.year, LAST_DAY.year)
    )


TIME_WEIGHTED_HEIGHT_SQL = f"""
WITH pieces AS (
    SELECT id, cal_year, avg(rost) AS height,
        least(next_dat, make_date(cal_year + 1, 1, 1)) - greatest(dat, make_date(cal_year, 1, 1))
            AS days
    FROM {sql.version_intervals("stud_rost")} JOIN range(2015, 2025) years(cal_year) ON year(dat) <= cal_year
    WHERE rost BETWEEN 50 AND 250 GROUP BY id, cal_year, dat, next_dat)
SELECT id AS id_stud, cal_year::INT AS cal_year, sum(days)::BIGINT AS n_days,
    sum(days * height) / sum(days) AS mean_rost
FROM pieces WHERE days > 0 GROUP BY ALL"""


def classmate_overlap(
    spark: SparkSession, folder: str, period: tuple[date, date] = SCHOOL_YEAR_2019
) -> DataFrame:
    """Find pairs of students who were in the same group at the same time during `period`."""
    return overlaps(Register(spark, folder).history("stud_group"), *period)


CLASSMATE_OVERLAP_SQL = f"""
WITH stays AS (
    SELECT DISTINCT id, id_unit, greatest(dat, DATE '2019-09-01') AS lo,
        least(next_dat - 1, DATE '2020-08-31') AS hi
    FROM {sql.version_intervals("stud_group")})
SELECT id_unit, a.id AS id_a, b.id AS id_b,
    sum(least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1)::BIGINT AS n_days,
    min(greatest(a.lo, b.lo)) AS first_day, max(least(a.hi, b.hi)) AS last_day
FROM stays a JOIN stays b USING (id_unit)
WHERE a.id < b.id AND greatest(a.lo, b.lo) <= least(a.hi, b.hi) GROUP BY ALL"""
