"""Interval overlap joins that pair entities with the same value at the same time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from backthen.history import get_attribute_name, select_versions
from backthen.operators.intervals import clip_intervals, periods
from backthen.operators.lookup import cutoff
from backthen.operators.skew import salted_join
from backthen.session import shuffle_partitions
from backthen.stores.scratch import materialize


def overlaps(
    history: DataFrame, first_date: date, last_date: date, tile_size: int = 1024
) -> DataFrame:
    """Return `(attribute, id_a, id_b, n_days, first_day, last_day)` for pairs that shared a value.

    Two intervals overlap if and only if one is active on the day the other starts. That day is part
    of the join key, so disjoint intervals are never paired. A value with many intervals is split
    into tiles of about `tile_size` by `tile_size` intervals that are joined independently.

    The output grows quadratically with the number of entities that share a value at once. If that
    number is large, use `counts.headcount_daily` or `intervals.periods` instead.
    """
    clipped = clip_intervals(
        periods(select_versions(cutoff(history, last_date))), first_date, last_date
    )
    # The window is bounded: an entity has at most one interval per value and day in the range.
    is_recurring = (count("*").over(Window.partitionBy("id", "value")) > 1).alias(
        "returns"
    )
    intervals = materialize(
        clipped.select("value", "id", "first_day", "last_day", is_recurring), "spells"
    )
    # The set of start days per value is bounded by the number of days in the range.
    tile_layout = intervals.groupBy("value").agg(
        collect_set("first_day").alias("start_days"),
        ceil(count("*") / tile_size).alias("n_tiles"),
    )
    tiled = materialize(
        salted_join(intervals, tile_layout, "value", spread_by="id"), "tiled"
    )
    non_recurring = tiled.filter("NOT returns")
    recurring = tiled.filter("returns")

    # Two entities with one interval each overlap at most once, so they skip the aggregation shuffle.
    recurring_pairs = _join_overlapping(recurring, tiled).union(
        _join_overlapping(non_recurring, recurring)
    )
    aggregated = recurring_pairs.groupBy("value", "id_a", "id_b").agg(
        F.sum("n_days"), F.min("first_day"), F.max("last_day")
    )
    return (
        _join_overlapping(non_recurring, non_recurring)
        .union(aggregated)
        .withColumnRenamed("value", get_attribute_name(history))
    )


def _join_overlapping(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Pair each `later` interval with the same-value `earlier` intervals active on its start day."""
    tile_index = pmod(xxhash64("id"), "n_tiles")
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
    covered_starts = F.filter(
        "start_days", lambda d: d.between(col("first_day"), col("last_day"))
    )
    interval = struct("first_day", "id", "last_day")
    active = earlier.withColumn("day", explode(covered_starts)).select(
        "value",
        "day",
        tile_index.alias("row"),
        all_tiles.alias("col"),
        interval.alias("old"),
    )
    starting = later.withColumn("day", col("first_day")).select(
        "value",
        "day",
        all_tiles.alias("row"),
        tile_index.alias("col"),
        interval.alias("new"),
    )

    # Small tiles produce many pairs, so fix the partition count to stop AQE from coalescing them.
    join_keys = ["value", "day", "row", "col"]
    active = active.repartition(shuffle_partitions(earlier.sparkSession), *join_keys)
    # Drop self-matches and the duplicate pairs produced by intervals that start on the same day.
    pairs = active.join(starting, join_keys).filter("old < new")
    overlap_end = least("old.last_day", "new.last_day")
    return pairs.select(
        "value",
        least("old.id", "new.id").alias("id_a"),
        greatest("old.id", "new.id").alias("id_b"),
        (datediff(overlap_end, "day") + 1).cast("long").alias("n_days"),
        col("day").alias("first_day"),
        overlap_end.alias("last_day"),
    )
