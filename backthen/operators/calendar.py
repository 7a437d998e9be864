"""A reporting calendar for evaluating histories on all reporting dates at once."""

import math
from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    greatest,
    lead,
    sequence,
    unix_date,
)

from backthen.functions.time import date_literal
from backthen.history import require_dates
from backthen.operators.lookup import cutoff
from backthen.operators.versions import entity_window, forward_fill


class Calendar:
    """Sorted, distinct reporting dates; a date's index is its *slot*.

    To avoid a cross join, each version is assigned to the first reporting date on or after it.
    An entity's state is stored as *runs*: half-open slot intervals `[_slot, _end)`. The cost of
    processing a run is independent of its length; `expand` converts runs to one row per date.

    Collected and broadcast data has at most one row per day between the first and last reporting
    dates. That is under 3.7 million rows for the years 1 to 9999, regardless of input size.
    """

    def __init__(self, spark: SparkSession, days: Iterable[date | None]):
        self.spark = spark
        self.days = sorted({day for day in days if day is not None})
        slots = {
            "_slot": pa.array(range(len(self.days)), pa.int32()),
            "previous": pa.array([None, *self.days][:-1], pa.date32()),
            "as_of": pa.array(self.days, pa.date32()),
        }
        self._slots = spark.createDataFrame(pa.table(slots))

    @classmethod
    def read(cls, dates: DataFrame) -> "Calendar":
        """Build a calendar from the `as_of` column, ignoring nulls and duplicates."""
        require_dates(dates, name="as_of")
        days = dates.select("as_of").distinct().collect()
        return cls(dates.sparkSession, (row.as_of for row in days))

    def frame(self) -> DataFrame:
        """Return one row per reporting date, in the `as_of` column."""
        return self._slots.select("as_of")

    def steps(self) -> DataFrame:
        """Return `(from_date, to_date)` for each pair of consecutive reporting dates."""
        pairs = self._slots.selectExpr("previous AS from_date", "as_of AS to_date")
        return broadcast(pairs.filter("from_date IS NOT NULL"))

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `as_of` is a reporting date. Supports partition pruning."""
        return df.filter(col("as_of").isin([date_literal(day) for day in self.days]))

    def visible(self, history: DataFrame) -> DataFrame:
        """Filter to rows dated on or before the last reporting date."""
        require_dates(history)
        return cutoff(history, max(self.days, default=None))

    def runs(self, markers: DataFrame) -> DataFrame:
        """Return one row per entity and run of dates with the same version markers in effect."""
        first_day = date_literal(min(self.days, default=None))
        slot_start_date = coalesce(date_add("previous", 1), "as_of")
        date_to_slot = self._slots.select(
            explode(sequence(unix_date(slot_start_date), unix_date("as_of"))).alias(
                "_day"
            ),
            "_slot",
        )
        markers_with_slots = (
            self.visible(markers)
            .withColumn("_day", unix_date(greatest("t", first_day)))
            .join(broadcast(date_to_slot), "_day")
            .drop("_day")
        )
        end_slot = lead("_slot", default=len(self.days)).over(entity_window("_slot"))
        return forward_fill(markers_with_slots, "_slot").withColumn("_end", end_slot)

    def expand(self, runs: DataFrame) -> DataFrame:
        """Explode each run into one row per reporting date (`as_of`), without a shuffle."""
        slots = runs.withColumn("_slot", explode(sequence("_slot", col("_end") - 1)))
        days = broadcast(self._slots.select("_slot", "as_of"))
        return slots.join(days, "_slot").drop("_slot", "_end")

    def join_runs(self, df: DataFrame, runs: DataFrame) -> DataFrame:
        """Left join each row to the single run, if any, in effect for its `id` on `as_of`.

        This is a binned range join keyed on id and block of dates. It avoids exploding runs per
        date or comparing a row with all of its entity's runs, and spreads hot keys across blocks.
        """
        size = max(math.isqrt(len(self.days)), 1)
        blocks = explode(expr(f"sequence(_slot DIV {size}, (_end - 1) DIV {size})"))
        binned_runs = runs.withColumn("_block", blocks).withColumnRenamed("id", "_id")
        days = broadcast(self._slots.selectExpr("as_of", "_slot AS _asked"))
        condition = f"id = _id AND _asked DIV {size} = _block AND _slot <= _asked AND _asked < _end"
        joined = df.join(days, "as_of", "left").join(
            binned_runs, expr(condition), "left"
        )
        return joined.drop("_id", "_block", "_asked", "_slot", "_end")
