"""Point-in-time snapshots across multiple histories."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    try_divide,
)

from backthen.functions.columns import column, join_all
from backthen.functions.time import TimeValue
from backthen.history import get_attribute_names, date_column_name, select_versions
from backthen.operators.lookup import current, cutoff
from backthen.operators.ranking import latest_rows, mirrored_rows


def snapshot(
    histories: Sequence[DataFrame],
    d: TimeValue,
    *,
    mirror: bool = False,
    keep_id: bool = True,
    keep_dates: bool = False,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Return `(id, a1..an)` with every combination of each entity's current rows as of `d`.

    Ties and duplicates multiply the output rows, and an entity missing a current row in any
    history is dropped. `keep_dates` adds each value's version date after it, as `<attribute>_t`.
    See `lookup.current` for `mirror`.

    Each history is shuffled once; see `ranking`. Pass known skewed ids as `heavy` to skip the
    skew detection scan.
    """
    attributes = get_attribute_names(histories)
    if mirror:
        latest = mirrored_rows(histories, d, heavy)
    else:
        latest = latest_rows([cutoff(history, d) for history in histories], heavy)

    output_columns = ["id"] if keep_id else []
    for name in attributes:
        output_columns += [name, date_column_name(name)] if keep_dates else [name]
    return latest.side_by_side("inner").select(*map(column, output_columns))


def snapshot_outer(histories: Sequence[DataFrame], d: TimeValue) -> DataFrame:
    """Return a snapshot that includes entities present in only some of the histories.

    `has_<attribute>` distinguishes a missing value from a null one.
    """
    attributes = get_attribute_names(histories)
    visible_histories = [cutoff(history, d) for history in histories]
    presence_flags = (
        column(date_column_name(name)).isNotNull().alias(f"has_{name}")
        for name in attributes
    )
    rows = latest_rows(visible_histories).side_by_side("full")
    return rows.select("id", *map(column, attributes), *presence_flags)


def snapshot_one_row(histories: Sequence[DataFrame], d: TimeValue) -> DataFrame:
    """Return a snapshot with exactly one row per entity.

    Ties resolve to the maximum non-null value. `n_<attribute>` counts the distinct tied values,
    including null, so a count above 1 indicates a conflict.
    """
    attributes = get_attribute_names(histories)
    deduplicated = (
        current(select_versions(history), d)
        .dropDuplicates(["id", "value"])
        .groupBy("id")
        .agg(F.max("value").alias(name), count("*").alias(f"n_{name}"))
        for name, history in zip(attributes, histories)
    )
    output_columns = attributes + [f"n_{name}" for name in attributes]
    return join_all(deduplicated, "id").select("id", *map(column, output_columns))


def snapshot_rollup(
    dimensions: Sequence[DataFrame], measure: DataFrame, d: TimeValue
) -> DataFrame:
    """Roll up a snapshot by `dimensions`, computing counts and the mean of `measure`.

    `depth` is the number of dimensions a row is grouped by, 0 for the grand total. Snapshot rows
    with a null dimension are excluded. Ties are applied as weights to avoid join fan-out.
    """
    *dimension_names, measure_name = get_attribute_names([*dimensions, measure])
    dimension_counts = [
        current(history, d)
        .filter(column(name).isNotNull())
        .groupBy("id", column(name))
        .agg(count("*").alias(f"_copies_{name}"))
        for name, history in zip(dimension_names, dimensions)
    ]
    measure_stats = (
        current(select_versions(measure), d)
        .groupBy("id")
        .agg(
            count("*").alias("_rows"),
            count("value").alias("_filled"),
            F.sum(col("value").cast("double")).alias("_sum"),
        )
    )
    weight = math.prod(column(f"_copies_{name}") for name in dimension_names)
    return (
        join_all([measure_stats, *dimension_counts], "id")
        .rollup(*map(column, dimension_names))
        .agg(
            (len(dimension_names) - bit_count(grouping_id())).alias("depth"),
            count_distinct("id").alias("n_entities"),
            F.sum(weight * col("_rows")).alias("n_rows"),
            try_divide(
                F.sum(weight * col("_sum")), F.sum(weight * col("_filled"))
            ).alias(f"mean_{measure_name}"),
        )
    )
