"""Histories as validity intervals `[valid_from, valid_to)`, open-ended if `valid_to` is null."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    make_date,
    max_by,
    sequence,
    size,
    struct,
    when,
    year,
)

from backthen.functions.columns import column
from backthen.history import (
    get_attribute_name,
    get_attribute_names,
    require_dates,
    stack,
    filter_valid_rows,
    select_versions,
)
from backthen.operators.lookup import cutoff
from backthen.operators.skew import Crowds, Workload
from backthen.operators.versions import (
    entity_window,
    forward_fill,
    stack_version_dates,
    fetch,
)


def as_intervals(df: DataFrame) -> DataFrame:
    """Convert `t` to `valid_from` and `valid_to`. Expects one row per entity and date."""
    require_dates(df)
    with_valid_to = df.withColumn("valid_to", lead("t").over(entity_window()))
    return with_valid_to.withColumnRenamed("t", "valid_from")


def date_spans(history: DataFrame) -> DataFrame:
    """Return `(id, valid_from, valid_to)` for each distinct entity and version date."""
    return as_intervals(filter_valid_rows(history).select("id", "t").distinct())


def validity_intervals(history: DataFrame, crowds: Crowds | None = None) -> DataFrame:
    """Return `(id, attribute, valid_from, valid_to)` per valid row; tied rows share an interval.

    See `versions.fetch` for `crowds`.
    """
    name = get_attribute_name(history)
    intervals = date_spans(history).withColumnRenamed("valid_from", "t")
    joined = (crowds or Crowds.of([history])).join(history, intervals, "inner")
    return joined.select("id", column(name), col("t").alias("valid_from"), "valid_to")


def value_intervals(history: DataFrame) -> DataFrame:
    """Return `(id, value, valid_from, valid_to)` for each distinct version with a non-null value."""
    return validity_intervals(select_versions(history).distinct(), Crowds()).filter(
        "value IS NOT NULL"
    )


def valid_on(intervals: DataFrame, day: date) -> DataFrame:
    """Return the rows whose interval contains `day`: a point-in-time lookup using only a filter."""
    not_expired = col("valid_to").isNull() | (col("valid_to") > day)
    return intervals.filter((col("valid_from") <= day) & not_expired)


def clip_intervals(
    intervals: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Keep intervals that overlap an inclusive range, adding clipped `first_day` and `last_day`."""
    clipped_bounds = {
        "first_day": greatest("valid_from", lit(first_date)),
        "last_day": least(date_sub("valid_to", 1), lit(last_date)),
    }
    return intervals.withColumns(clipped_bounds).filter("first_day <= last_day")


def history_between(history: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Return the rows in effect during an inclusive range, with their intervals clipped to it."""
    clipped = clip_intervals(
        validity_intervals(select_versions(cutoff(history, last_date))),
        first_date,
        last_date,
    )
    value = col("value").alias(get_attribute_name(history))
    return clipped.select(
        "id", col("valid_from").alias("t"), value, "first_day", "last_day"
    )


def timeline(histories: Sequence[DataFrame]) -> DataFrame:
    """Combine histories into one wide SCD Type 2 table: `(id, valid_from, valid_to, a1..an)`.

    A new interval starts whenever any of the entity's histories has a version.
    """
    attributes = get_attribute_names(histories)
    output_cols = ["id", "valid_from", "valid_to", *map(column, attributes)]
    workload = Workload.of(histories)
    unskewed = _timeline_unskewed(
        workload.gathered(filter_valid_rows(stack(histories))), attributes
    )
    if not workload.heavy:
        return unskewed.select(output_cols)
    skewed = _timeline_skewed(
        [workload.set_apart(filter_valid_rows(history)) for history in histories]
    )
    return unskewed.select(output_cols).union(skewed.select(output_cols))


def _timeline_unskewed(stacked: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Build the timeline of unskewed ids without joins, by forward-filling arrays of values."""

    def collect_values(name: str) -> Column:
        values = collect_list(
            when(col("attr") == name, struct(column(name).alias("value")))
        )
        return when(size(values) > 0, values).alias(name)

    window = entity_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_cols = {
        name: last(column(name), ignorenulls=True).over(window) for name in attributes
    }
    values_by_date = stacked.groupBy("id", "t").agg(*map(collect_values, attributes))
    intervals = as_intervals(values_by_date.withColumns(filled_cols))
    for name in attributes:
        intervals = intervals.withColumn(name, inline(column(name)))
    return intervals


def _timeline_skewed(histories: Sequence[DataFrame]) -> DataFrame:
    """Build the timeline of skewed ids, joining the largest history last so it is shuffled once."""
    intervals = as_intervals(forward_fill(stack_version_dates(histories)))
    return fetch(intervals, sorted(histories, key=lambda history: history.count()))


def merge_adjacent(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge contiguous intervals for each key. A key's input intervals must not overlap."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    is_contiguous = lag("valid_to").over(window).eqNullSafe(col("valid_from"))
    return (
        intervals.withColumn("_starts", ~is_contiguous)
        .withColumn("_period", count_if("_starts").over(window))
        .groupBy(*keys, "_period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .drop("_period")
    )


def merge_overlapping(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or contiguous `[start, end)` intervals for each key."""
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("_gap", prev_max_end < col("start"))
        .withColumn("_run", count_if("_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("_run")
    )


def running_totals(intervals: DataFrame, amount_col: str) -> DataFrame:
    """Return the history of `amount_col` summed over each `id`'s possibly overlapping intervals.

    A version is emitted only on days when the sum changes. Start and end deltas are aggregated by
    day first, so an entity's window has at most one row per date.
    """
    start_event = struct(
        col("valid_from").alias("t"), column(amount_col).alias("_step")
    )
    end_event = struct(col("valid_to").alias("t"), (-column(amount_col)).alias("_step"))
    deltas = intervals.select("id", inline(array(start_event, end_event)))
    daily_deltas = (
        filter_valid_rows(deltas)
        .groupBy("id", "t")
        .agg(F.sum("_step").alias("_step"))
        .filter("_step != 0")
    )
    return daily_deltas.select(
        "id", "t", F.sum("_step").over(entity_window()).alias(amount_col)
    )


def periods(history: DataFrame) -> DataFrame:
    """Return `(id, attribute, valid_from, valid_to)` per continuous period of a non-null value."""
    merged = merge_adjacent(value_intervals(history), "id", "value")
    return merged.withColumnRenamed("value", get_attribute_name(history))


def time_weighted_mean(
    history: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return `(id, cal_year, n_days, mean_<attribute>)`, weighting versions by days in effect.

    Tied rows are averaged first. Days whose current values are all null are not counted.
    """
    first_date = date(first_year, 1, 1)
    last_date = date(last_year, 12, 31)
    daily_means = (
        select_versions(cutoff(history, last_date))
        .groupBy("id", "t")
        .agg(avg("value").alias("level"))
    )
    intervals = clip_intervals(
        as_intervals(daily_means).filter("level IS NOT NULL"), first_date, last_date
    )

    year_start = make_date("cal_year", lit(1), lit(1))
    year_end = make_date("cal_year", lit(12), lit(31))
    n_days = (
        datediff(least("last_day", year_end), greatest("first_day", year_start)) + 1
    )
    mean = F.sum(n_days * col("level")) / F.sum(n_days)
    return (
        intervals.withColumn(
            "cal_year", explode(sequence(year("first_day"), year("last_day")))
        )
        .groupBy("id", "cal_year")
        .agg(
            F.sum(n_days).alias("n_days"),
            mean.alias(f"mean_{get_attribute_name(history)}"),
        )
    )
