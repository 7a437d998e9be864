"""Organisation hierarchy and entity resolution, using histories that reference other entities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from backthen.operators import hierarchy, identity
from backthen.register import plain_sql as sql
from backthen.register.tables import (
    LAST_DAY,
    YEAR_END_2020,
    Register,
    to_register_columns,
)


def unit_ancestors_asof(
    spark: SparkSession, folder: str, d: date = YEAR_END_2020
) -> DataFrame:
    """Return all ancestors of each unit in the organisation hierarchy as of `d`."""
    ancestors = hierarchy.ancestors(Register(spark, folder).history("unit_parent"), d)
    return ancestors.withColumnsRenamed({"id": "id_unit", "ancestor": "id_ancestor"})


UNIT_ANCESTORS_ASOF_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT id, id_parent FROM {sql.current("unit_parent", "2020-06-15")}
    WHERE id_parent IS NOT NULL),
walks(id, id_ancestor, visited) AS (
    SELECT id, id_parent, [id_parent] FROM links
    UNION ALL
    SELECT walks.id, id_parent, list_append(visited, id_parent)
    FROM walks JOIN links ON links.id = id_ancestor WHERE NOT list_contains(visited, id_parent))
SELECT id AS id_unit, id_ancestor, min(len(visited))::INT AS n_links,
    id_ancestor NOT IN (SELECT id FROM links) AS is_root
FROM walks GROUP BY id, id_ancestor"""


def unit_headcount_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Count students in each unit and its subtree, using the hierarchy of each reporting date."""
    register = Register(spark, folder)
    groups, parents = register.histories("stud_group", "unit_parent")
    return to_register_columns(
        hierarchy.subtree_headcounts(groups, parents, register.calendar())
    )


UNIT_HEADCOUNT_ASOF_SQL = f"""
WITH RECURSIVE links AS (
    FROM {sql.on_report_days(sql.versions("unit_parent"))} WHERE id_parent IS NOT NULL),
under(as_of, student, id_unit, direct) AS (
    SELECT as_of, id, id_unit, true FROM {sql.on_report_days(sql.versions("stud_group"))}
    WHERE id_unit IS NOT NULL
    UNION
    SELECT under.as_of, student, id_parent, false
    FROM under JOIN links ON links.as_of = under.as_of AND links.id = id_unit)
SELECT as_of, id_unit, count(DISTINCT student) FILTER (direct) AS n_direct,
    count(DISTINCT student) AS n_students
FROM under GROUP BY ALL"""


def top_unit_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's periods under each root unit, across transfers and reorganisations."""
    groups, parents = Register(spark, folder).histories("stud_group", "unit_parent")
    root_periods = hierarchy.root_periods(groups, parents)
    return to_register_columns(root_periods.withColumnRenamed("root", "id_top"))


TOP_UNIT_PERIODS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT id, id_parent, dat, coalesce(next_dat, DATE 'infinity') AS next_dat
    FROM {sql.version_intervals("unit_parent")} WHERE id_parent IS NOT NULL),
under(student, unit, a, b) AS (
    SELECT id, id_unit, dat, coalesce(next_dat, DATE 'infinity') FROM {sql.version_intervals("stud_group")}
    WHERE id_unit IS NOT NULL
    UNION
    SELECT student, id_parent, greatest(a, dat), least(b, next_dat)
    FROM under JOIN links ON id = unit AND dat < b AND a < next_dat),
turns AS (
    SELECT DISTINCT student, unit, unnest([a, b, dat, next_dat]) AS day
    FROM under LEFT JOIN links ON id = unit),
states AS (
    SELECT *, EXISTS (
            FROM under u WHERE u.student = t.student AND u.unit = t.unit AND a <= day AND day < b)
        AND NOT EXISTS (FROM links WHERE id = t.unit AND dat <= day AND day < next_dat) AS is_top
    FROM turns t WHERE day IS NOT NULL),
flips AS (
    FROM states
    QUALIFY is_top IS DISTINCT FROM lag(is_top) OVER (PARTITION BY student, unit ORDER BY day))
SELECT student AS id_stud, unit AS id_top, day AS valid_from,
    nullif(lead(day) OVER (PARTITION BY student, unit ORDER BY day), DATE 'infinity') AS valid_to
FROM flips QUALIFY is_top"""


def alias_resolve_asof(
    spark: SparkSession, folder: str, d: date = LAST_DAY
) -> DataFrame:
    """Resolve chains of duplicate-record links as of `d` to one canonical id per person."""
    aliases = Register(spark, folder).history("stud_alias")
    return to_register_columns(identity.resolve_aliases(aliases, d))


ALIAS_RESOLVE_ASOF_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([id, id_main]) AS a, unnest([id_main, id]) AS b
    FROM {sql.current("stud_alias", "2024-12-31")} WHERE id_main IS NOT NULL),
reached(id, other) AS (
    SELECT a, a FROM links UNION SELECT id, b FROM reached JOIN links ON a = other)
SELECT id AS id_stud, min(other) AS person_id, count(*) AS n_ids FROM reached GROUP BY id"""


def snapshot_merged_identities(
    spark: SparkSession, folder: str, d: date = LAST_DAY
) -> DataFrame:
    """Return each person's surname and height, merging records across their alias ids."""
    register = Register(spark, folder)
    histories = register.histories("stud_fam", "stud_rost")
    return to_register_columns(
        identity.merged_snapshot(histories, register.history("stud_alias"), d)
    )


SNAPSHOT_MERGED_IDENTITIES_SQL = f"""
WITH persons AS ({ALIAS_RESOLVE_ASOF_SQL}),
surnames AS (
    SELECT coalesce(person_id, id_stud) AS id, dat, fam
    FROM stud_fam LEFT JOIN persons USING (id_stud)),
heights AS (
    SELECT coalesce(person_id, id_stud) AS id, dat, rost
    FROM stud_rost LEFT JOIN persons USING (id_stud))
SELECT id AS person_id, max(fam) AS fam, f.dat AS fam_dat, max(rost) AS rost, r.dat AS rost_dat
FROM {sql.current_rows_sql("surnames", "2024-12-31")} f
JOIN {sql.current_rows_sql("heights", "2024-12-31")} r USING (id)
GROUP BY id, f.dat, r.dat"""
