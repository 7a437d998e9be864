"""As-of joins: each *request* specifies an entity and a date in the columns `id` and `as_of`.

The distinct request keys are unioned with each entity's distinct version dates and resolved in one
ordered pass, so the cost is proportional to requests plus versions, never to their product. Other
request columns are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    last,
    least,
    lit,
    struct,
    when,
)

from backthen.functions.columns import column, union_all
from backthen.history import (
    get_attribute_name,
    get_attribute_names,
    date_column_name,
    require_dates,
    filter_valid_rows,
    select_versions,
)
from backthen.operators.calendar import Calendar
from backthen.operators.versions import (
    entity_window,
    forward_fill,
    stack_version_dates,
    fetch,
    fetch_or_null,
)


def with_current_dates(
    requests: DataFrame,
    histories: Sequence[DataFrame],
    *,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Add each history's current version date, or null, to the requests as `<attribute>_t`.

    Returns one row per request. If given, `calendar` must contain every request date. The version
    dates are then computed from the histories alone, and the requests are scanned only once.
    """
    require_dates(*histories)
    request_keys = _request_keys(requests).withColumn("as_of", col("t"))
    version_dates = stack_version_dates(histories)
    if calendar:
        return calendar.join_runs(requests, calendar.runs(version_dates))
    filled = forward_fill(union_all([request_keys, version_dates]))
    return requests.join(filled.filter("as_of = t").drop("t"), ["id", "as_of"], "left")


def asof_join(
    requests: DataFrame, histories: Sequence[DataFrame], how: str = "left"
) -> DataFrame:
    """Join each request to every combination of its current rows, adding `a1, a1_t .. an, an_t`.

    If a history has no current row, `how='left'` returns a null value and a null date, while
    `how='inner'` drops the request.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    added_columns = [
        col_name
        for name in get_attribute_names(histories)
        for col_name in (name, date_column_name(name))
    ]
    collisions = {name.lower() for name in requests.columns} & {
        name.lower() for name in added_columns
    }
    if collisions:
        raise ValueError(f"the requests already have columns {sorted(collisions)}")
    add_values = fetch if how == "inner" else fetch_or_null
    joined = add_values(with_current_dates(requests, histories), histories)
    return joined.select(*map(column, requests.columns + added_columns))


def chained_lookup(requests: DataFrame, histories: Sequence[DataFrame]) -> DataFrame:
    """Chain as-of joins, using each history's value as the id to look up in the next one.

    Every join uses the request's `as_of` date. Requests with no match at any step are dropped.
    """
    joined = requests.withColumn("_asked_id", col("id"))
    for name, history in zip(get_attribute_names(histories), histories):
        joined = asof_join(joined, [history], "inner").withColumn("id", column(name))
    return joined.withColumn("id", col("_asked_id")).drop("_asked_id")


def with_neighbours(
    requests: DataFrame, history: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add the entity's nearest version dates before and after each request date, inclusive.

    Returns one row per request. `_before` and `_after` are null or structs of the date `t` and
    `aggregates`, which are aliased aggregate expressions over the `value` of that date's rows.
    """
    require_dates(history)
    daily_stats = (
        select_versions(history)
        .groupBy("id", "t")
        .agg(struct("t", *aggregates).alias("day"))
    )
    merged = union_all([daily_stats, _request_keys(requests).distinct()])
    descending_window = Window.partitionBy("id").orderBy(desc("t"))
    neighbours = merged.select(
        "id",
        col("t").alias("as_of"),
        "day",
        last("day", ignorenulls=True).over(entity_window()).alias("_before"),
        last("day", ignorenulls=True).over(descending_window).alias("_after"),
    )
    return requests.join(
        neighbours.filter("day IS NULL").drop("day"), ["id", "as_of"], "left"
    )


def asof_join_max_age(
    requests: DataFrame, history: DataFrame, max_days: int
) -> DataFrame:
    """Aggregate each request's current rows, ignoring those more than `max_days` old.

    Adds `<attribute>_t`, `n_rows`, `min_<attribute>` and `max_<attribute>`.
    """
    name = get_attribute_name(history)
    aggregates = (
        count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    fresh_stats = when(datediff("as_of", "_before.t") <= max_days, col("_before"))
    return with_neighbours(requests, history, *aggregates).select(
        *map(column, requests.columns),
        fresh_stats["t"].alias(date_column_name(name)),
        coalesce(fresh_stats["n"], lit(0)).alias("n_rows"),
        fresh_stats["low"].alias(f"min_{name}"),
        fresh_stats["high"].alias(f"max_{name}"),
    )


def asof_join_nearest(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Find each request's previous, next and nearest version date, preferring the earlier on ties.

    Adds `prev_t`, `next_t`, `nearest_t`, `dist` and the maximum value on the nearest date.
    """
    days_before = datediff("as_of", "_before.t")
    days_after = datediff("_after.t", "as_of")
    nearest = when(days_after < days_before, col("_after")).otherwise(
        coalesce("_before", "_after")
    )
    return with_neighbours(requests, history, F.max("value").alias("high")).select(
        *map(column, requests.columns),
        col("_before.t").alias("prev_t"),
        col("_after.t").alias("next_t"),
        nearest["t"].alias("nearest_t"),
        least(days_before, days_after).cast("long").alias("dist"),
        nearest["high"].alias(get_attribute_name(history)),
    )


def interpolate(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Add `est_<attribute>`, linearly interpolated between the measurements around `as_of`.

    Null values are ignored, values on the same date are averaged, and nothing is extrapolated.
    """
    name = get_attribute_name(history)
    measurements = history.filter(column(name).isNotNull())
    span_days = greatest(datediff("_after.t", "_before.t"), lit(1))
    value_delta = col("_after.level") - col("_before.level")
    estimate = (
        col("_before.level") + value_delta * datediff("as_of", "_before.t") / span_days
    )
    return with_neighbours(requests, measurements, avg("value").alias("level")).select(
        *map(column, requests.columns), estimate.alias(f"est_{name}")
    )


def _request_keys(requests: DataFrame) -> DataFrame:
    require_dates(requests, name="as_of")
    return filter_valid_rows(requests.select("id", col("as_of").alias("t")))
