"""Ingestion and maintenance jobs for history tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, month, to_date, when, year

from backthen.functions.columns import all_of, union_all
from backthen.functions.text import parse_int, parse_text
from backthen.history import bind_roles, stack
from backthen.jobs.erasure import erase_entities, find_expired_entities
from backthen.jobs.ingest import split_into_histories, load_dump
from backthen.jobs.upkeep import archive, compact_stored_history, merge_changes
from backthen.operators.intervals import running_totals
from backthen.register import plain_sql as sql
from backthen.register.tables import (
    STUDENT_HISTORIES,
    YEAR_END_2020,
    Register,
    to_register_columns,
)
from backthen.sources.dump import DumpedTable
from backthen.stores.parquet import write_parquet
from backthen.stores.scratch import scratch_path
from backthen.stores.stored_table import StoredTable

DUMPED_TABLES = (
    DumpedTable("stud_fam", "fam", parse_text),
    DumpedTable("stud_rost", "rost", parse_int),
)


def history_load_dump(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Load another register's text dump into typed histories and return each line's status."""
    lines = Register(spark, folder).table("dump_lines")
    output_path = store or scratch_path(spark, "loaded")
    result = load_dump(lines, DUMPED_TABLES, output_path, dump="dump_lines")
    valid_rows = union_all(result.tables.values()).withColumn("verdict", lit("ok"))
    all_rows = union_all([valid_rows, result.quarantine])
    return to_register_columns(
        all_rows, "line_id", "verdict", "id_stud", "dat", "fam", "rost"
    )


HISTORY_LOAD_DUMP_SQL = r"""
WITH fields AS (
    SELECT line_id, source_table, string_split(raw_line, chr(9)) AS parts,
        nullif(parts[1], '\N') AS id, nullif(parts[2], '\N') AS day, nullif(parts[3], '\N') AS val
    FROM dump_lines),
judged AS (
    SELECT *, CASE
        WHEN coalesce(source_table, '') NOT IN ('stud_fam', 'stud_rost') THEN 'bad_table'
        WHEN coalesce(len(parts), 0) <> 3 THEN 'bad_fields'
        WHEN NOT regexp_full_match(id, '[0-9]{1,18}') THEN 'bad_id'
        WHEN day IS NOT NULL AND NOT (regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND day >= '0001' AND try_cast(day AS DATE) IS NOT NULL) THEN 'bad_date'
        WHEN source_table = 'stud_rost' AND NOT regexp_full_match(val, '-?[0-9]{1,9}')
            THEN 'bad_value'
        ELSE 'ok' END AS verdict
    FROM fields)
SELECT line_id, verdict,
    if(verdict = 'ok', id, NULL)::BIGINT AS id_stud, if(verdict = 'ok', day, NULL)::DATE AS dat,
    if(verdict = 'ok' AND source_table = 'stud_fam', val, NULL) AS fam,
    if(verdict = 'ok' AND source_table = 'stud_rost', val, NULL)::INT AS rost
FROM judged"""


def roster_decompose(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Split the schools' wide yearly rosters into histories that record only changes."""
    roster = Register(spark, folder).table("stud_roster")
    snapshots = roster.withColumnsRenamed({"id_stud": "id", "taken_on": "t"})
    histories = split_into_histories(
        snapshots, store or scratch_path(spark, "histories")
    ).tables
    string_histories = (
        df.select(
            lit(name).alias("attr"), "id", "t", col(name).cast("string").alias("val")
        )
        for name, df in histories.items()
    )
    return to_register_columns(union_all(string_histories))


ROSTER_DECOMPOSE_SQL = f"""
WITH lists AS (
    SELECT id_stud AS id, taken_on AS dat, fam, rost, status FROM stud_roster
    WHERE id_stud IS NOT NULL AND taken_on IS NOT NULL)
SELECT 'fam' AS attr, id AS id_stud, dat, val FROM {sql.changed_values("lists", "fam")}
UNION ALL SELECT 'rost', id, dat, val::VARCHAR FROM {sql.changed_values("lists", "rost")}
UNION ALL SELECT 'status', id, dat, val FROM {sql.changed_values("lists", "status")}"""


def history_from_intervals(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Convert overlapping fixed-term grants into a history of each holder's total monthly amount.

    A grant is open-ended if its term is null or ends after `date.max`. Grants with a null holder,
    booking timestamp or amount, or with a non-positive term, are quarantined.
    """
    grants = Register(spark, folder).table("stud_grant")
    root = store or scratch_path(spark, "totals")
    months = col("terms.n_months")
    start = to_date("booked_at")
    is_complete = all_of(
        col(name).isNotNull() for name in ("holder_id", "booked_at", "amount")
    )
    is_valid = is_complete & (months.isNull() | (months > 0))
    write_parquet(grants.filter(~is_valid), f"{root}/quarantine")
    max_months = (date.max.year - year(start)) * 12 + 12 - month(start)
    intervals = grants.filter(is_valid).select(
        col("holder_id").alias("id"),
        start.alias("valid_from"),
        when(months <= max_months, add_months(start, months)).alias("valid_to"),
        "amount",
    )
    total = col("amount").cast("decimal(20,2)").alias("total_amount")
    totals = running_totals(intervals, "amount").select("id", "t", total)
    return to_register_columns(write_parquet(totals, f"{root}/totals"))


HISTORY_FROM_INTERVALS_SQL = """
WITH grants AS (
    SELECT holder_id, amount, booked_at::DATE AS first_day,
        (first_day + to_months(least(terms.n_months, 200000)))::DATE AS end_day
    FROM stud_grant
    WHERE holder_id IS NOT NULL AND booked_at IS NOT NULL AND amount IS NOT NULL
        AND coalesce(terms.n_months, 1) > 0),
days AS (SELECT holder_id, first_day AS dat FROM grants UNION SELECT holder_id, end_day FROM grants)
SELECT holder_id AS id_stud, dat,
    sum(if(first_day <= dat AND dat < end_day, amount, 0))::DECIMAL(20, 2) AS total_amount
FROM days JOIN grants USING (holder_id)
WHERE dat <= DATE '9999-12-31'
GROUP BY ALL HAVING total_amount <> sum(if(first_day < dat AND dat <= end_day, amount, 0))"""


def history_merge_changes(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Merge the change feed into stored surname and height histories, and read them back."""
    register = Register(spark, folder)
    root = store or scratch_path(spark, "histories")
    tables = [
        _create_stored_table(register, name, root) for name in ("stud_fam", "stud_rost")
    ]
    merge_changes(tables, register.changes(), StoredTable(spark, f"{root}/quarantine"))
    return to_register_columns(stack([table.read() for table in tables]))


HISTORY_MERGE_CHANGES_SQL = f"""
SELECT 'fam' AS attr, id AS id_stud, dat, fam, NULL::INT AS rost FROM {sql.after_changes("fam")}
UNION ALL SELECT 'rost', id, dat, NULL, rost FROM {sql.after_changes("rost")}"""


def history_compact(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Compact a stored height history by dropping versions that don't change the value."""
    root = store or scratch_path(spark, "histories")
    heights = _create_stored_table(Register(spark, folder), "stud_rost", root)
    compact_stored_history(heights, f"{root}/quarantine")
    return to_register_columns(heights.read())


HISTORY_COMPACT_SQL = f"""
SELECT id AS id_stud, dat, val AS rost
FROM {sql.changed_values(sql.versions("stud_rost"), "rost")}"""


def history_retention(
    spark: SparkSession,
    folder: str,
    horizon: date = YEAR_END_2020,
    store: str | None = None,
) -> DataFrame:
    """Archive the height versions that no snapshot on or after `horizon` needs."""
    heights = Register(spark, folder).history("stud_rost")
    return to_register_columns(
        archive(heights, horizon, store or scratch_path(spark, "tiers"))
    )


HISTORY_RETENTION_SQL = """
SELECT id_stud, dat, rost, CASE
    WHEN id_stud IS NULL OR dat IS NULL THEN 'unusable'
    WHEN dat < max(dat) FILTER (dat <= DATE '2020-06-15') OVER (PARTITION BY id_stud) THEN 'archive'
    ELSE 'live' END AS tier
FROM stud_rost"""


def history_purge_leavers(
    spark: SparkSession,
    folder: str,
    left_by: date = date(2019, 12, 31),
    store: str | None = None,
) -> DataFrame:
    """Purge students who graduated or withdrew by `left_by` from the four stored histories."""
    register = Register(spark, folder)
    root = store or scratch_path(spark, "histories")
    tables = {
        name: StoredTable.create(register.table(name), f"{root}/{name}")
        for name in STUDENT_HISTORIES
    }
    expired_ids = find_expired_entities(
        bind_roles(tables["stud_status"].read()), ("graduated", "withdrawn"), left_by
    )
    return to_register_columns(
        erase_entities(tables, expired_ids, StoredTable(spark, f"{root}/journal"))
    )


HISTORY_PURGE_LEAVERS_SQL = f"""
WITH due AS (
    SELECT id AS due_id FROM {sql.current("stud_status", "infinity")}
    GROUP BY id
    HAVING max(dat) <= DATE '2019-12-31'
        AND bool_and(coalesce(status, '') IN ('graduated', 'withdrawn')))
SELECT table_name, count(r.table_name) AS n_before, count(r.table_name) - count(due_id) AS n_after,
    count(DISTINCT due_id) AS n_students
FROM {sql.STUDENT_TABLES} LEFT JOIN {sql.STUDENT_ROWS} r USING (table_name)
LEFT JOIN due ON id = due_id
GROUP BY table_name"""


def _create_stored_table(register: Register, name: str, root: str) -> StoredTable:
    return StoredTable.create(register.history(name), f"{root}/{name}")
