"""History compaction and change detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from backthen.functions.columns import union_all
from backthen.history import (
    get_attribute_name,
    get_attribute_names,
    require_dates,
    select_versions,
)
from backthen.operators.skew import Workload
from backthen.operators.versions import entity_window


def compact(history: DataFrame) -> DataFrame:
    """Return the smallest history that has the same distinct current values on every day."""
    require_dates(history)
    versions = select_versions(history)
    workload = Workload.of([versions])
    compacted = _compact_unskewed(workload.gathered(versions).distinct())
    if workload.heavy:
        compacted = compacted.unionByName(
            _compact_skewed(workload.set_apart(versions).distinct())
        )
    return compacted.withColumnRenamed("value", get_attribute_name(history))


def _compact_unskewed(versions: DataFrame) -> DataFrame:
    """Compact deduplicated rows of unskewed ids by comparing consecutive dates' value arrays."""
    sorted_values = sort_array(collect_list(struct("value")))
    values_by_date = versions.groupBy("id", "t").agg(sorted_values.alias("values"))
    is_unchanged = col("values").eqNullSafe(lag("values").over(entity_window()))
    changes = values_by_date.withColumn("repeats", is_unchanged).filter("NOT repeats")
    return changes.select("id", "t", inline("values"))


def _compact_skewed(versions: DataFrame) -> DataFrame:
    """Compact deduplicated rows of skewed ids.

    A date is dropped if it has as many distinct values as the entity's previous date and all of
    them appear on that date too. This tests set equality without collecting either set in one task.
    """
    last_seen = lag("t").over(Window.partitionBy("id", "value").orderBy("t"))
    date_stats = (
        versions.withColumn("last_seen", last_seen)
        .groupBy("id", "t")
        .agg(
            count("*").alias("n_values"),
            when(count("last_seen") == count("*"), F.min("last_seen")).alias(
                "all_seen"
            ),
        )
    )
    same_size = col("n_values") == lag("n_values").over(entity_window())
    same_values = col("all_seen") == lag("t").over(entity_window())
    unchanged_dates = date_stats.withColumn("repeats", same_size & same_values).filter(
        "repeats"
    )
    return versions.join(unchanged_dates, ["id", "t"], "left_anti")


def change_log(histories: Sequence[DataFrame]) -> DataFrame:
    """Return `(attr, id, t, prev_t, old_values, new_values)` for each date the values changed.

    The arrays contain a date's distinct non-null values in ascending order, so the attributes need
    a common type. An entity's first date does not count as a change.
    """
    require_dates(*histories)
    return union_all(
        _detect_value_changes(history).select(lit(name).alias("attr"), "*")
        for name, history in zip(get_attribute_names(histories), histories)
    )


def _detect_value_changes(history: DataFrame) -> DataFrame:
    values_by_date = (
        select_versions(history)
        .groupBy("id", "t")
        .agg(sort_array(collect_set("value")).alias("new_values"))
    )
    # Apply the window to dates only, so a skewed id's value arrays stay partitioned by date.
    date_pairs = values_by_date.select(
        "id", "t", lag("t").over(entity_window()).alias("prev_t")
    )
    return (
        date_pairs.join(
            values_by_date.toDF("id", "prev_t", "old_values"), ["id", "prev_t"]
        )
        .join(values_by_date, ["id", "t"])
        .filter("old_values != new_values")
        .select("id", "t", "prev_t", "old_values", "new_values")
    )
