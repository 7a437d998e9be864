"""Subqueries shared by the DuckDB reference queries that define the jobs' expected results.

They are written to be easy to verify, not to scale, and deliberately use a different approach
from the Spark plans they validate.
"""

# The id, date and value columns of each history.
_COLUMNS = {
    "stud_fam": ("id_stud", "dat", "fam"),
    "stud_rost": ("id_stud", "dat", "rost"),
    "stud_status": ("student_no", "since", "status"),
    "stud_group": ("id_stud", "dat", "id_unit"),
    "stud_alias": ("id_stud", "dat", "id_main"),
    "unit_parent": ("id_unit", "dat", "id_parent"),
}

REPORT_DAYS = "(SELECT DISTINCT as_of FROM report_dates WHERE as_of IS NOT NULL)"

# The mean plausible height per student and date.
DAILY_HEIGHTS = """(
    SELECT id_stud AS id, dat, avg(rost) AS height FROM stud_rost
    WHERE id_stud IS NOT NULL AND dat IS NOT NULL AND rost BETWEEN 50 AND 250 GROUP BY ALL)"""

STUDENT_TABLES = """(
    SELECT unnest(['stud_fam', 'stud_rost', 'stud_status', 'stud_group']) AS table_name)"""

# All rows of the four student histories, as `(table_name, id, dat, val)`.
STUDENT_ROWS = """(
    SELECT 'stud_fam' AS table_name, id_stud AS id, dat, fam AS val FROM stud_fam
    UNION ALL SELECT 'stud_rost', id_stud, dat, rost::VARCHAR FROM stud_rost
    UNION ALL SELECT 'stud_status', student_no, since, status FROM stud_status
    UNION ALL SELECT 'stud_group', id_stud, dat, id_unit::VARCHAR FROM stud_group)"""


def all_rows(table: str) -> str:
    """Select every row of the table as `(id, dat, <value>)`."""
    id_col, date_col, value_col = _COLUMNS[table]
    return f"(SELECT {id_col} AS id, {date_col} AS dat, {value_col} FROM {table})"


def versions(table: str) -> str:
    """Select the rows with a non-null id and date."""
    return f"(FROM {all_rows(table)} WHERE id IS NOT NULL AND dat IS NOT NULL)"


def current(table: str, as_of: str) -> str:
    """Select each entity's latest versions on or before `as_of`."""
    return current_rows_sql(versions(table), as_of)


def current_rows_sql(relation: str, as_of: str) -> str:
    """Select each entity's latest rows in `relation` on or before `as_of`."""
    return f"""(FROM {relation} WHERE id IS NOT NULL AND dat <= DATE '{as_of}'
        QUALIFY dat = max(dat) OVER (PARTITION BY id))"""


def dated_surnames_and_heights(as_of: str) -> str:
    """Build the query for the `(id_stud, fam, fam_dat, rost, rost_dat)` snapshot on `as_of`."""
    return f"""SELECT id AS id_stud, fam, f.dat AS fam_dat, rost, r.dat AS rost_dat
        FROM {current("stud_fam", as_of)} f JOIN {current("stud_rost", as_of)} r USING (id)"""


def mirrored_versions(table: str, as_of: str) -> str:
    """Select the versions current on `as_of`, plus those dated equally far after it."""
    return f"""(FROM {versions(table)} QUALIFY abs(dat - DATE '{as_of}') =
        DATE '{as_of}' - max(dat) FILTER (dat <= DATE '{as_of}') OVER (PARTITION BY id))"""


def version_intervals(table: str) -> str:
    """Select each version with the entity's next distinct date as `next_dat`."""
    return f"""(SELECT *, min(dat) OVER (PARTITION BY id ORDER BY dat
        GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS next_dat FROM {versions(table)})"""


def is_current_on(alias: str, as_of: str) -> str:
    """Build a predicate testing if the aliased `version_intervals` row is current on `as_of`."""
    return f"{alias}.dat <= {as_of} AND {as_of} < coalesce({alias}.next_dat, DATE 'infinity')"


def on_report_days(relation: str) -> str:
    """Join each row of `relation` to every reporting date `as_of` on which it is current."""
    return f"""(FROM {REPORT_DAYS} JOIN {relation} ON dat <= as_of WHERE id IS NOT NULL
        QUALIFY dat = max(dat) OVER (PARTITION BY as_of, id))"""


def mirrored_on_report_days(table: str) -> str:
    """Select the versions current on each reporting date, plus those equally far after it."""
    return f"""(FROM {versions(table)} JOIN (
            SELECT DISTINCT as_of, id, as_of - dat AS age FROM {on_report_days(versions(table))})
        USING (id) WHERE abs(dat - as_of) = age)"""


def after_changes(attribute: str, recorded_until: str = "infinity") -> str:
    """Select the surname or height history after applying changes up to `recorded_until`."""
    return f"""(
        WITH winners AS (
            SELECT id_stud AS id, dat, op, {attribute} FROM stud_changes
            WHERE attr = '{attribute}' AND op IN ('put', 'del') AND id_stud IS NOT NULL
                AND dat IS NOT NULL AND recorded_at <= TIMESTAMP '{recorded_until}'
            QUALIFY row_number() OVER (
                PARTITION BY id_stud, dat ORDER BY recorded_at DESC, change_id DESC) = 1)
        FROM {all_rows("stud_" + attribute)} ANTI JOIN winners USING (id, dat)
        UNION ALL SELECT id, dat, {attribute} FROM winners WHERE op = 'put')"""


def changed_values(relation: str, value_col: str) -> str:
    """Select `(id, dat, val)` for dates whose set of values differs from the previous date's."""
    return f"""(SELECT id, dat, unnest(vals) AS val FROM (
        FROM (SELECT id, dat, list_sort(list(DISTINCT {value_col})) AS vals FROM {relation} GROUP BY ALL)
        QUALIFY vals IS DISTINCT FROM lag(vals) OVER (PARTITION BY id ORDER BY dat)))"""


def days_between(start: str, end: str) -> str:
    """Generate one `as_of` row per day from `start` to `end`, inclusive."""
    return f"""(SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))::DATE
        AS as_of)"""


def roster_check(table: str) -> str:
    """Build a correlated subquery comparing a `stud_roster` row with the history on its date."""
    value_col = _COLUMNS[table][2]
    return f"""(SELECT CASE WHEN count(*) = 0 THEN 'no_version'
            WHEN bool_or(h.{value_col} IS NOT DISTINCT FROM stud_roster.{value_col}) THEN 'match'
            ELSE 'differs' END
        FROM {version_intervals(table)} h WHERE h.id = stud_roster.id_stud AND {is_current_on("h", "taken_on")})"""
