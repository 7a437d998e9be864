"""Expand a history across multiple cutoff dates to generate training examples."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    date_sub,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
    transform,
)


def expand_by_cutoffs(
    df: DataFrame, cut: date, horizon_days: int, max_prior_cutoffs: int | None = None
) -> DataFrame:
    """Repeat each row per cutoff whose past or horizon contains it, adding `cut` and `ahead` (days).

    Prior cutoffs are spaced one horizon apart, back to the oldest row unless `max_prior_cutoffs`
    limits them. Their horizons end by `cut`, so no later data leaks into their examples.
    """
    max_step = floor(datediff(lit(cut), "t") / horizon_days).cast("int") + 1
    steps = sequence(lit(0), least(max_step, lit(max_prior_cutoffs)))
    cutoffs = transform(steps, lambda step: date_sub(lit(cut), step * horizon_days))
    expanded = df.filter(max_step >= 0).withColumn("cut", explode(cutoffs))
    return expanded.withColumn("ahead", datediff("t", "cut"))
