"""Approximate aggregations using fixed-size, mergeable sketches."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from backthen.history import select_versions
from backthen.operators.calendar import Calendar
from backthen.operators.series import snapshot_series
from backthen.operators.skew import Workload
from backthen.operators.versions import stack_version_values


def distinct_counts(
    history: DataFrame, calendar: Calendar, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct entities and non-null current values per calendar date.

    Returns `(as_of, est_entities, est_values)`. The relative standard error is about
    `1.04 / sqrt(2 ** precision)`, 0.8% by default.
    """

    def estimate_distinct(name: str) -> Column:
        # Hash first to support any data type and to count empty strings, which the sketch skips.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, precision))

    estimates = (
        snapshot_series([select_versions(history)], calendar)
        .groupBy("as_of")
        .agg(
            estimate_distinct("id").alias("est_entities"),
            estimate_distinct("value").alias("est_values"),
        )
    )
    return calendar.frame().join(estimates, "as_of", "left").fillna(0)


def quantiles(
    history: DataFrame,
    calendar: Calendar,
    probabilities: Mapping[str, float],
    accuracy: int = 2000,
) -> DataFrame:
    """Return `(as_of, n_entities, ...)` with an approximate quantile per entry in `probabilities`.

    Each entity contributes its maximum non-null current value. Each quantile is an actual value
    for that date, with a relative rank error of at most `1 / accuracy`.
    """
    versions = select_versions(calendar.visible(history))
    workload = Workload.of([versions])
    runs = workload.per_entity(
        versions, lambda rows: calendar.runs(stack_version_values([rows]))
    )
    values = runs.select("_slot", "_end", col("value.value").alias("level"))
    percentiles = percentile_approx("level", list(probabilities.values()), accuracy)
    return (
        calendar.expand(values.filter("level IS NOT NULL"))
        .groupBy("as_of")
        .agg(
            count("*").alias("n_entities"),
            *(percentiles[i].alias(name) for i, name in enumerate(probabilities))
        )
    )


def find_heavy_hitters(table: DataFrame, support: float = 0.01) -> DataFrame:
    """Return `(id, est_rows)` for the most frequent ids, ignoring rows with a null id.

    Reports every id whose fraction of the rows is at least `support`, and none below half of that.
    A frequent-items sketch is built in a single scan, so only the sketches are shuffled.
    """
    # The sketch's error is at most 3.5 / max_tracked of the rows, under a quarter of `support`.
    max_tracked = math.ceil(20 / support)
    num_candidates = math.ceil(2 / support)
    top_k = call_function(
        "approx_top_k", col("id"), lit(num_candidates), lit(max_tracked)
    )
    return (
        table.filter("id IS NOT NULL")
        .agg(top_k.alias("top"), count("*").alias("n_rows"))
        .select(inline("top"), "n_rows")
        .filter(col("count") >= col("n_rows") * (0.75 * support))
        .select(col("item").alias("id"), col("count").alias("est_rows"))
    )
