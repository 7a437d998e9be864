"""Aggregate reports on the student population over time."""

from pyspark.sql import DataFrame, SparkSession

from backthen.operators import counts
from backthen.operators.series import count_transitions
from backthen.register import plain_sql as sql
from backthen.register.tables import FIRST_DAY, LAST_DAY, Register, to_register_columns


def headcount_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count students by status for each day of the ten-year reporting period."""
    statuses = Register(spark, folder).history("stud_status")
    return to_register_columns(counts.headcount_daily(statuses, FIRST_DAY, LAST_DAY))


HEADCOUNT_DAILY_SQL = f"""
SELECT as_of, status, count(*) AS n_students
FROM {sql.days_between("2015-01-01", "2024-12-31")}
JOIN (SELECT DISTINCT * FROM {sql.version_intervals("stud_status")}) s ON {sql.is_current_on("s", "as_of")}
WHERE status IS NOT NULL GROUP BY ALL"""


def status_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count student status transitions between consecutive reporting dates."""
    register = Register(spark, folder)
    return to_register_columns(
        count_transitions(register.history("stud_status"), register.calendar())
    )


STATUS_FLOWS_SQL = f"""
WITH held AS (FROM {sql.on_report_days(sql.versions("stud_status"))} WHERE status IS NOT NULL)
SELECT from_date, to_date, a.status AS from_status, b.status AS to_status,
    count(DISTINCT a.id) AS n_students
FROM (SELECT as_of AS from_date, lead(as_of) OVER (ORDER BY as_of) AS to_date
    FROM {sql.REPORT_DAYS})
JOIN held a ON a.as_of = from_date JOIN held b ON b.as_of = to_date AND b.id = a.id
GROUP BY ALL"""


def cohort_status(spark: SparkSession, folder: str, years: int = 5) -> DataFrame:
    """Count students by entry cohort and status, 1 to `years` years after first enrolment."""
    statuses = Register(spark, folder).history("stud_status")
    return to_register_columns(
        counts.cohort_counts(statuses, "enrolled", years, LAST_DAY)
    )


COHORT_STATUS_SQL = f"""
WITH asked AS (
    SELECT *, start + 365 * years_after AS as_of FROM (
        SELECT id, min(dat) AS start, unnest([1, 2, 3, 4, 5]) AS years_after
        FROM {sql.versions("stud_status")} WHERE status = 'enrolled' GROUP BY id))
SELECT year(start)::INT AS cohort_year, years_after, status, count(DISTINCT s.id) AS n_students
FROM asked JOIN {sql.version_intervals("stud_status")} s ON s.id = asked.id AND {sql.is_current_on("s", "as_of")}
WHERE as_of <= DATE '2024-12-31' AND status IS NOT NULL GROUP BY ALL"""
