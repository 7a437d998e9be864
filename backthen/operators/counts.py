"""Who holds a value when: headcounts, reverse lookups and cohorts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
    year,
)
from pyspark.sql.types import IntegralType

from backthen.functions.columns import column
from backthen.functions.time import DAYS_PER_YEAR
from backthen.history import get_attribute_name, select_versions
from backthen.operators.intervals import as_intervals, clip_intervals, value_intervals
from backthen.operators.lookup import cutoff
from backthen.operators.requests import with_current_dates, with_neighbours
from backthen.operators.skew import Crowds
from backthen.operators.versions import entity_window, fetch


def headcount_daily(history: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Return `(as_of, attribute, n_entities)` for each day and each non-null value current on it.

    Only the running totals are exploded into daily rows, not the individual entities.
    """
    deltas = (
        _entity_count_deltas(cutoff(history, last_date))
        .groupBy("id", "t")
        .agg(F.sum("step").alias("step"))
    )
    totals = deltas.withColumn("n_entities", F.sum("step").over(entity_window()))
    return clip_intervals(
        as_intervals(totals).filter("n_entities > 0"), first_date, last_date
    ).select(
        explode(sequence("first_day", "last_day")).alias("as_of"),
        col("id").alias(get_attribute_name(history)),
        "n_entities",
    )


def reverse_lookup(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Count the entities that had a requested value on a requested day.

    `requests` needs `as_of` and a column named after the attribute. Adds `n_entities` and
    `only_id`, the entity's id if exactly one matches. A frequent value is never joined to its many
    entities: when only one remains, the running XOR of the added and removed ids equals its id.
    """
    name = get_attribute_name(history)
    if not isinstance(history.schema["id"].dataType, IntegralType):
        raise TypeError("a reverse lookup needs whole numbers as ids")
    deltas = (
        _entity_count_deltas(history)
        .groupBy("id", "t")
        .agg(F.sum("step").alias("step"), bit_xor("holder").alias("holder"))
    )
    window = entity_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_stats = struct(
        F.sum("step").over(window).alias("n"),
        bit_xor("holder").over(window).alias("xor"),
    )
    keyed_requests = requests.select(
        struct("*").alias("request"), column(name).alias("id"), "as_of"
    )
    totals = deltas.select("id", "t", running_stats.alias("value"))
    results = with_neighbours(keyed_requests, totals, F.max("value").alias("holders"))
    count = coalesce("_before.holders.n", lit(0))
    only_id = when(count == 1, col("_before.holders.xor"))
    return results.select(
        "request.*", count.alias("n_entities"), only_id.alias("only_id")
    )


def cohort_counts(
    history: DataFrame, entry_value: object, years: int, last_date: date
) -> DataFrame:
    """Count entities by value on each anniversary of the day they first had `entry_value`.

    Returns `(cohort_year, years_after, attribute, n_entities)` for up to `years` years. A year is
    365 days, and anniversaries after `last_date` are excluded.
    """
    versions = select_versions(cutoff(history, last_date))
    anniversaries = (
        versions.filter(col("value") == entry_value)
        .groupBy("id")
        .agg(F.min("t").alias("start"))
        .withColumn("years_after", explode(sequence(lit(1), lit(years), lit(1))))
        .withColumn("as_of", date_add("start", col("years_after") * DAYS_PER_YEAR))
        .filter(col("as_of") <= last_date)
    )
    values = versions.filter("value IS NOT NULL").distinct()
    return (
        fetch(with_current_dates(anniversaries, [versions]), [values], Crowds())
        .groupBy(year("start").alias("cohort_year"), "years_after", "value")
        .agg(F.count("*").alias("n_entities"))
        .withColumnRenamed("value", get_attribute_name(history))
    )


def _entity_count_deltas(history: DataFrame) -> DataFrame:
    """Return `(id, t, step, holder)` with the value as `id`: +1 at interval start, -1 at its end."""
    start_event = struct(col("valid_from").alias("t"), lit(1).alias("step"))
    end_event = struct(col("valid_to").alias("t"), lit(-1).alias("step"))
    deltas = value_intervals(history).select(
        col("value").alias("id"),
        inline(array(start_event, end_event)),
        col("id").alias("holder"),
    )
    return deltas.filter("t IS NOT NULL")
