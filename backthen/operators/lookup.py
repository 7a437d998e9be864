"""Point-in-time lookups on a single history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from backthen.functions.time import TimeValue, time_distance, time_literal
from backthen.history import get_time_type, filter_valid_rows
from backthen.operators.ranking import latest_rows, mirrored_rows
from backthen.operators.skew import Crowds


def cutoff(history: DataFrame, d: TimeValue) -> DataFrame:
    """Return the rows dated on or before `d`. The predicate is pushed down to the scan."""
    return history.filter(col("t") <= time_literal(d, get_time_type(history)))


def with_distance(history: DataFrame, d: TimeValue, name: str = "dist") -> DataFrame:
    """Add a column with each row's absolute time distance from `d`."""
    return history.select(
        "*", time_distance(col("t"), d, get_time_type(history)).alias(name)
    )


def min_distance(history: DataFrame, d: TimeValue) -> DataFrame:
    """Return `(id, min_dist)`, the age of each entity's current value as of `d`."""
    distances = with_distance(filter_valid_rows(cutoff(history, d)), d, "_dist")
    return distances.groupBy("id").agg(F.min("_dist").alias("min_dist"))


def current_dates(history: DataFrame, d: TimeValue) -> DataFrame:
    """Return `(id, t)` with each entity's latest date on or before `d`."""
    return (
        filter_valid_rows(cutoff(history, d)).groupBy("id").agg(F.max("t").alias("t"))
    )


def current(history: DataFrame, d: TimeValue, *, mirror: bool = False) -> DataFrame:
    """Return the rows that are current at `d`, as a history.

    With `mirror`, rows are matched by their distance from `d`, as hand-written point-in-time SQL
    often does: if the current rows are k days before `d`, the rows exactly k days after `d` are
    returned too. This option exists to reproduce reports built that way.
    """
    latest = (
        mirrored_rows([history], d) if mirror else latest_rows([cutoff(history, d)])
    )
    return latest.as_histories()[0]


def asof(history: DataFrame, d: TimeValue, *, mirror: bool = False) -> DataFrame:
    """Return `(id, attribute)` with each entity's value as of `d`, ties included. See `current`."""
    return current(history, d, mirror=mirror).drop("t")


def with_retention_tier(history: DataFrame, horizon: TimeValue) -> DataFrame:
    """Add a `tier` column indicating whether lookups from `horizon` onward may need each row.

    The tiers are 'live', 'archive' (superseded as of `horizon`) and 'unusable' (null id or time).
    """
    current_keys = current_dates(history, horizon).withColumn("_current", lit(True))
    tier = (
        when(col("id").isNull() | col("t").isNull(), "unusable")
        .when(
            col("_current")
            | (col("t") > time_literal(horizon, get_time_type(history))),
            "live",
        )
        .otherwise("archive")
    )
    flagged = Crowds.of([history]).join(history, current_keys, "left")
    return flagged.select("*", tier.alias("tier")).drop("_current")
