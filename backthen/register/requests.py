"""As-of joins for lookup requests, each with its own student and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backthen.functions.text import normalize_name
from backthen.operators import requests
from backthen.operators.counts import reverse_lookup
from backthen.register import plain_sql as sql
from backthen.register.tables import Register, to_register_columns


def asof_join_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surname, status and their effective dates per request, or null if unmatched."""
    register = Register(spark, folder)
    results = requests.asof_join(
        register.requests(), register.histories("stud_fam", "stud_status")
    )
    return to_register_columns(
        results, "request_id", "fam", "fam_dat", "status", "status_dat"
    )


ASOF_JOIN_REQUESTS_SQL = f"""
SELECT request_id, fam, f.dat AS fam_dat, status, s.dat AS status_dat
FROM asof_requests
LEFT JOIN {sql.version_intervals("stud_fam")} f ON f.id = id_stud AND {sql.is_current_on("f", "as_of")}
LEFT JOIN {sql.version_intervals("stud_status")} s ON s.id = id_stud AND {sql.is_current_on("s", "as_of")}"""


def asof_join_max_age(
    spark: SparkSession, folder: str, max_days: int = 180
) -> DataFrame:
    """Return the min and max current height per request, ignoring any older than `max_days`."""
    register = Register(spark, folder)
    heights = register.history("stud_rost")
    results = requests.asof_join_max_age(register.requests(), heights, max_days)
    return to_register_columns(
        results, "request_id", "rost_dat", "n_rows", "min_rost", "max_rost"
    )


ASOF_JOIN_MAX_AGE_SQL = f"""
SELECT request_id, dat AS rost_dat, coalesce(n, 0) AS n_rows, min_rost, max_rost
FROM asof_requests LEFT JOIN (
    SELECT id, dat, count(*) AS n, min(rost) AS min_rost, max(rost) AS max_rost
    FROM {sql.versions("stud_rost")} GROUP BY ALL) ON id = id_stud AND as_of - dat BETWEEN 0 AND 180
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY dat DESC) = 1"""


def asof_join_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Find the previous, next and nearest measurement for each request."""
    register = Register(spark, folder)
    results = requests.asof_join_nearest(
        register.requests(), register.history("stud_rost")
    )
    columns = "request_id", "prev_dat", "next_dat", "nearest_dat", "dist", "rost"
    return to_register_columns(results, *columns)


ASOF_JOIN_NEAREST_SQL = f"""
SELECT request_id,
    max(dat) FILTER (dat <= as_of) OVER request AS prev_dat,
    min(dat) FILTER (dat >= as_of) OVER request AS next_dat,
    dat AS nearest_dat, abs(dat - as_of) AS dist, rost
FROM asof_requests
LEFT JOIN (SELECT id, dat, max(rost) AS rost FROM {sql.versions("stud_rost")} GROUP BY ALL)
    ON id = if(as_of IS NULL, NULL, id_stud)
WINDOW request AS (PARTITION BY request_id)
QUALIFY row_number() OVER (request ORDER BY abs(dat - as_of), dat) = 1"""


def asof_interpolate(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate a height for each request between the adjacent plausible measurements."""
    register = Register(spark, folder)
    results = requests.interpolate(register.requests(), register.plausible_heights())
    return results.select("request_id", "est_rost")


ASOF_INTERPOLATE_SQL = f"""
WITH sides AS (
    SELECT request_id, as_of,
        max(dat) FILTER (dat <= as_of) AS d0, arg_max(height, dat) FILTER (dat <= as_of) AS h0,
        min(dat) FILTER (dat >= as_of) AS d1, arg_min(height, dat) FILTER (dat >= as_of) AS h1
    FROM asof_requests LEFT JOIN {sql.DAILY_HEIGHTS} ON id = id_stud GROUP BY ALL)
SELECT request_id, if(d0 = d1, h0, h0 + (h1 - h0) * (as_of - d0) / (d1 - d0)) AS est_rost
FROM sides"""


def asof_reverse_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Count students with the requested surname as of the request date; return the id if unique.

    Matching ignores case and leading or trailing spaces.
    """
    register = Register(spark, folder)
    normalized_requests = register.requests().withColumn(
        "fam", normalize_name(col("asked_fam"))
    )
    surnames = register.history("stud_fam").withColumn(
        "fam", normalize_name(col("fam"))
    )
    results = reverse_lookup(
        normalized_requests.select("request_id", "fam", "as_of"), surnames
    )
    return to_register_columns(results, "request_id", "n_students", "only_id")


ASOF_REVERSE_LOOKUP_SQL = f"""
SELECT request_id, count(DISTINCT id) AS n_students,
    if(count(DISTINCT id) = 1, min(id), NULL) AS only_id
FROM asof_requests LEFT JOIN {sql.version_intervals("stud_fam")} f
    ON lower(trim(fam, ' ')) = nullif(lower(trim(asked_fam, ' ')), '') AND {sql.is_current_on("f", "as_of")}
GROUP BY request_id"""


def asof_chained_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the student's group and that group's parent unit, both as of the request date."""
    register = Register(spark, folder)
    chain = register.histories("stud_group", "unit_parent")
    results = requests.chained_lookup(register.requests(), chain)
    return results.select("request_id", "id_unit", "id_parent")


ASOF_CHAINED_LOOKUP_SQL = f"""
SELECT request_id, id_unit, id_parent
FROM asof_requests
JOIN {sql.version_intervals("stud_group")} g ON g.id = id_stud AND {sql.is_current_on("g", "as_of")}
JOIN {sql.version_intervals("unit_parent")} u ON u.id = id_unit AND {sql.is_current_on("u", "as_of")}"""
