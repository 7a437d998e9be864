"""Data quality checks for histories: constraint violations and their effect on snapshots."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from backthen.functions.columns import column, union_all
from backthen.functions.time import TimeValue, reflect_date, time_literal
from backthen.history import (
    get_attribute_names,
    stack,
    get_time_type,
    filter_valid_rows,
    select_versions,
)
from backthen.operators.calendar import Calendar
from backthen.operators.skew import Workload
from backthen.operators.versions import stack_version_dates


def profile(history: DataFrame) -> DataFrame:
    """Return a single row of data quality metrics for a history.

    `n_rows`, `n_null_id`, `n_null_date` and `n_null_value` cover all rows. The rest cover only
    valid rows: `n_entities`; `n_repeats`, the duplicate rows; `n_conflicts`, the (id, date) pairs
    with multiple distinct values; and `max_rows`, the row count of the largest entity.
    """

    def sum_where(name: str, condition: str = "true") -> Column:
        return coalesce(F.sum(when(expr(condition), col(name))), lit(0))

    def compute_entity_stats(df: DataFrame) -> DataFrame:
        value_counts = df.groupBy("id", "t", "value").count()
        daily_stats = value_counts.groupBy("id", "t").agg(
            sum_where("count").alias("rows"),
            sum_where("count", "value IS NULL").alias("nulls"),
            F.count("*").alias("variants"),
        )
        return daily_stats.groupBy("id").agg(
            sum_where("rows").alias("rows"),
            sum_where("nulls").alias("nulls"),
            sum_where("rows", "t IS NOT NULL").alias("dated"),
            sum_where("variants", "t IS NOT NULL").alias("variants"),
            count_if(expr("t IS NOT NULL AND variants > 1")).alias("conflicts"),
        )

    history = history.toDF("id", "t", "value")
    null_id_stats = compute_entity_stats(history.filter("id IS NULL"))
    stats = (
        Workload.of([history])
        .per_entity(history, compute_entity_stats)
        .union(null_id_stats)
    )
    has_id = "id IS NOT NULL"
    return stats.agg(
        sum_where("rows").alias("n_rows"),
        sum_where("rows", "id IS NULL").alias("n_null_id"),
        (sum_where("rows") - sum_where("dated")).alias("n_null_date"),
        sum_where("nulls").alias("n_null_value"),
        count_if(expr(f"{has_id} AND dated > 0")).alias("n_entities"),
        (sum_where("dated", has_id) - sum_where("variants", has_id)).alias("n_repeats"),
        sum_where("conflicts", has_id).alias("n_conflicts"),
        coalesce(F.max(when(expr(has_id), col("dated"))), lit(0)).alias("max_rows"),
    )


def tie_conflicts(histories: Sequence[DataFrame], calendar: Calendar) -> DataFrame:
    """Find the dates and entities for which ties produce more than one snapshot row.

    `n_<attribute>` counts each attribute's current rows, and `n_rows` is the product of those
    counts. `n_distinct` is the product of the distinct value counts, so 1 means exact duplicates.
    The snapshot rows are counted without being generated.
    """
    attributes = get_attribute_names(histories)

    def aggregate_counts(name: str) -> Column:
        copies = when(col("attr") == name, col("_copies"))
        counts = struct(
            "t", F.sum(copies).alias("rows"), F.count(copies).alias("variants")
        )
        return when(F.count(copies) > 0, counts).alias(name)

    def build_count_runs(df: DataFrame) -> DataFrame:
        value_counts = df.groupBy(*map(column, df.columns)).agg(
            F.count("*").alias("_copies")
        )
        return calendar.runs(
            value_counts.groupBy("id", "t").agg(*map(aggregate_counts, attributes))
        )

    runs = Workload.of(histories).per_entity(
        filter_valid_rows(stack(histories)), build_count_runs
    )
    row_counts = {f"n_{name}": column(name)["rows"] for name in attributes}
    n_rows = math.prod(row_counts.values())
    n_distinct = math.prod(column(name)["variants"] for name in attributes)
    return calendar.expand(runs.filter(n_rows > 1)).select(
        "as_of",
        "id",
        *(count.alias(name) for name, count in row_counts.items()),
        n_rows.alias("n_rows"),
        n_distinct.alias("n_distinct"),
    )


def mirror_leaks(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return `(as_of, id, last_t, leaked_t, n_leaked)` for future rows leaked by mirror mode."""
    versions = select_versions(history)
    counts = versions.groupBy("id", col("t").alias("leaked_t")).agg(
        F.count("*").alias("n_leaked")
    )
    return (
        calendar.expand(calendar.runs(stack_version_dates([versions])))
        .withColumnRenamed("value_t", "last_t")
        .filter("last_t < as_of")
        .withColumn("leaked_t", reflect_date("last_t", "as_of"))
        .join(counts, ["id", "leaked_t"])
        .select("as_of", "id", "last_t", "leaked_t", "n_leaked")
    )


def dropped_entities(histories: Mapping[str, DataFrame], as_of: TimeValue) -> DataFrame:
    """Find the entities excluded from the snapshot at `as_of`.

    Returns `(id, table_name, reason, first_date)` for each history that excludes an entity.
    The reason is 'absent' (no row at all), 'undated' or 'only_future'.
    """
    combined = union_all(
        history.select("id", "t", lit(name).alias("table_name"))
        for name, history in histories.items()
    ).filter("id IS NOT NULL")

    def get_table_status(name: str) -> Column:
        in_table = col("table_name") == name
        first_date = F.min(when(in_table, col("t")))
        reason = (
            when(first_date.isNotNull(), "only_future")
            .when(bool_or(in_table), "undated")
            .otherwise("absent")
        )
        return struct(
            lit(name).alias("table_name"),
            reason.alias("reason"),
            first_date.alias("first_date"),
        )

    is_future = col("first_date") > time_literal(as_of, get_time_type(combined))
    return (
        combined.groupBy("id")
        .agg(array(*map(get_table_status, histories)).alias("tables"))
        .select("id", inline("tables"))
        .filter(col("first_date").isNull() | is_future)
    )
