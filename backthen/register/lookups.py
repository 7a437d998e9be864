"""Point-in-time lookups on a single history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from backthen.history import bind_roles
from backthen.operators import lookup
from backthen.register import plain_sql as sql
from backthen.register.tables import YEAR_END_2020, Register, to_register_columns


def history_bind_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Project the wide grant table to a history of amounts by holder and school year."""
    return bind_roles(
        Register(spark, folder).table("stud_grant"), id=4, time=-1, attribute=1
    )


HISTORY_BIND_ROLES_SQL = (
    "SELECT holder_id AS id, acad_year AS t, amount FROM stud_grant"
)


def history_cutoff(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Filter the height history to rows dated on or before `d`."""
    return to_register_columns(
        lookup.cutoff(Register(spark, folder).history("stud_rost"), d)
    )


HISTORY_CUTOFF_SQL = (
    "SELECT id_stud, dat, rost FROM stud_rost WHERE dat <= DATE '2020-06-15'"
)


def time_distance(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Return each surname row with its absolute distance in days from `d`."""
    return to_register_columns(
        lookup.with_distance(Register(spark, folder).history("stud_fam"), d)
    )


TIME_DISTANCE_SQL = (
    "SELECT id_stud, dat, fam, abs(dat - DATE '2020-06-15') AS dist FROM stud_fam"
)


def min_distance(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Return the age in days of each student's latest height measurement as of `d`."""
    return to_register_columns(
        lookup.min_distance(Register(spark, folder).history("stud_rost"), d)
    )


MIN_DISTANCE_SQL = f"""
SELECT DISTINCT id AS id_stud, DATE '2020-06-15' - dat AS min_dist
FROM {sql.current("stud_rost", "2020-06-15")}"""


def asof_lookup(spark: SparkSession, folder: str, d: date = YEAR_END_2020) -> DataFrame:
    """Return each student's height as of `d`, including ties."""
    return to_register_columns(
        lookup.asof(Register(spark, folder).history("stud_rost"), d)
    )


ASOF_LOOKUP_SQL = (
    f"SELECT id AS id_stud, rost FROM {sql.current('stud_rost', '2020-06-15')}"
)


def asof_lookup_mirror(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Return each student's height as of `d`, plus any heights dated equally far after `d`."""
    heights = Register(spark, folder).history("stud_rost")
    return to_register_columns(lookup.asof(heights, d, mirror=True))


ASOF_LOOKUP_MIRROR_SQL = f"""
SELECT id AS id_stud, rost FROM {sql.mirrored_versions("stud_rost", "2020-06-15")}"""


def asof_lookup_numeric(
    spark: SparkSession, folder: str, school_year: int = 2020
) -> DataFrame:
    """Return each holder's grant amount as of `school_year`, using a numeric time column."""
    grants = Register(spark, folder).table("stud_grant")
    amounts = bind_roles(grants, "holder_id", "acad_year", "amount")
    return lookup.asof(amounts, school_year).toDF("holder_id", "amount")


ASOF_LOOKUP_NUMERIC_SQL = """
SELECT holder_id, amount FROM stud_grant WHERE holder_id IS NOT NULL AND acad_year <= 2020
QUALIFY acad_year = max(acad_year) OVER (PARTITION BY holder_id)"""


def asof_lookup_timestamp(
    spark: SparkSession, folder: str, instant: datetime = datetime(2020, 6, 15, 12)
) -> DataFrame:
    """Return each holder's grant terms (a struct column) as of the given timestamp."""
    grants = Register(spark, folder).table("stud_grant")
    terms = bind_roles(grants, "holder_id", "booked_at", "terms")
    return lookup.current(terms, instant).toDF("holder_id", "booked_at", "terms")


ASOF_LOOKUP_TIMESTAMP_SQL = """
SELECT holder_id, booked_at, terms FROM stud_grant
WHERE holder_id IS NOT NULL AND booked_at <= TIMESTAMP '2020-06-15 12:00:00'
QUALIFY booked_at = max(booked_at) OVER (PARTITION BY holder_id)"""
