"""Temporal consistency checks: reconciliation, referential integrity and freshness."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    greatest,
    least,
    lit,
    when,
)

from backthen.functions.columns import column, union_all
from backthen.history import (
    get_attribute_name,
    get_attribute_names,
    date_column_name,
    select_versions,
)
from backthen.operators.intervals import (
    as_intervals,
    clip_intervals,
    date_spans,
    merge_adjacent,
)
from backthen.operators.lookup import cutoff
from backthen.operators.requests import with_current_dates, with_neighbours
from backthen.operators.skew import Workload
from backthen.operators.versions import entity_window, forward_fill


def reconcile(records: DataFrame, histories: Sequence[DataFrame]) -> DataFrame:
    """Compare each row of a wide table `(id, as_of, a1..an)` with the histories as of its date.

    Adds `<attribute>_check`: 'no_version', 'match' if any current row has the record's value (using
    null-safe equality), else 'differs'. All input rows are preserved; ties never duplicate them.

    Unskewed ids are shuffled once and compared with window functions. Skewed and null ids, which
    could overload a single task, are compared with joins.
    """
    output_cols = records.columns + [
        f"{name}_check" for name in get_attribute_names(histories)
    ]
    workload = Workload.of([records, *histories], sorts=len(histories) + 1)
    skewed = _compare_by_joins(
        records.filter(col("id").isNull() | col("id").isin(workload.heavy)),
        [workload.set_apart(history) for history in histories],
    )
    unskewed = _compare_by_window(records, histories, workload)
    return unskewed.select(*map(column, output_cols)).union(
        skewed.select(*map(column, output_cols))
    )


def dangling_periods(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the periods in which a history's value references an entity not yet in `targets`.

    Returns `(id, attribute, gap_from, gap_to, is_known)`. A target exists from its first date on;
    `is_known` indicates whether it ever exists. `gap_to` is exclusive, or null for an open gap.
    """
    requests = (
        select_versions(links)
        .distinct()
        .toDF("source", "as_of", "id")
        .filter("id IS NOT NULL")
    )
    dangling_refs = (
        with_neighbours(requests, targets)
        .filter("_before IS NULL")
        .selectExpr(
            "source AS id", "id AS value", "as_of AS valid_from", "_after.t AS founded"
        )
    )
    return (
        date_spans(links)
        .join(dangling_refs, ["id", "valid_from"])
        .select(
            "id",
            col("value").alias(get_attribute_name(links)),
            col("valid_from").alias("gap_from"),
            least("valid_to", "founded").alias("gap_to"),
            col("founded").isNotNull().alias("is_known"),
        )
    )


def stale_periods(
    active: DataFrame,
    measurements: DataFrame,
    ttl_days: int,
    first_date: date,
    last_date: date,
) -> DataFrame:
    """Return `(id, first_day, last_day, n_days)` for active periods without a fresh measurement.

    `active` is a history of booleans, and an entity is active while any current row is true. A
    non-null measurement stays fresh for `ttl_days` days, including the measurement date.
    """
    states = select_versions(active).selectExpr(
        "id", "t", "t AS state_t", "IF(value, t, NULL) AS active_t"
    )
    valid_measurements = select_versions(measurements).filter("value IS NOT NULL")
    expiries = valid_measurements.select(
        "id", "t", date_add("t", ttl_days).alias("expires")
    )
    stale = (
        as_intervals(forward_fill(cutoff(union_all([states, expiries]), last_date)))
        .filter("active_t = state_t AND (expires >= valid_to) IS NOT TRUE")
        .withColumn("valid_from", greatest("valid_from", "expires"))
    )
    n_days = (datediff("last_day", "first_day") + 1).cast("long")
    return clip_intervals(merge_adjacent(stale, "id"), first_date, last_date).select(
        "id", "first_day", "last_day", n_days.alias("n_days")
    )


def _compare_by_window(
    records: DataFrame, histories: Sequence[DataFrame], workload: Workload
) -> DataFrame:
    """Check whether each record's value last appeared on the history's latest date up to `as_of`."""
    value_cols = {
        name: f"_value{i}" for i, name in enumerate(get_attribute_names(histories))
    }
    # The union may widen types, so keep the original id and values alongside the compared columns.
    requests = records.select(
        "*",
        col("id").alias("_id"),
        *(column(name).alias(value_cols[name]) for name in value_cols),
    )
    versions = (
        select_versions(history)
        .toDF("id", "as_of", value_col)
        .withColumn("_history", lit(i))
        for i, (value_col, history) in enumerate(zip(value_cols.values(), histories))
    )
    dates = [when(col("_history") == i, col("as_of")) for i in range(len(value_cols))]
    df = workload.gathered(union_all([requests, *versions])).withColumns(
        {
            date_column_name(name): F.max(date_expr).over(entity_window("as_of"))
            for name, date_expr in zip(value_cols, dates)
        }
    )
    for i, (name, value_col) in enumerate(value_cols.items()):
        last_seen = F.max(dates[i]).over(
            Window.partitionBy("id", value_col).orderBy("as_of")
        )
        df = _with_check_result(df, name, last_seen == column(date_column_name(name)))
        df = df.filter(~col("_history").eqNullSafe(i))
    return df.withColumn("id", col("_id"))


def _compare_by_joins(records: DataFrame, histories: Sequence[DataFrame]) -> DataFrame:
    checked = with_current_dates(records, histories)
    for name, history in zip(get_attribute_names(histories), histories):
        version_date = column(date_column_name(name))
        versions = select_versions(history).distinct().toDF("_id", "_t", "_value")
        join_condition = [
            expr("id = _id"),
            version_date == col("_t"),
            column(name).eqNullSafe(col("_value")),
        ]
        checked = _with_check_result(
            checked.join(versions, join_condition, "left"), name, col("_id").isNotNull()
        )
        checked = checked.drop(*versions.columns)
    return checked


def _with_check_result(df: DataFrame, name: str, is_match: Column) -> DataFrame:
    status = (
        when(column(date_column_name(name)).isNull(), "no_version")
        .when(is_match, "match")
        .otherwise("differs")
    )
    return df.withColumn(f"{name}_check", status)
