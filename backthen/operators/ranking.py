"""Skew-aware selection of each entity's latest rows, using one shuffle per history.

Ranking by id lets Spark drop older rows before the shuffle, and the co-partitioned histories can
then be joined without another one. The few skewed ids are preprocessed so that no task receives all
of an id's rows: their latest dates are broadcast, so only their current rows are shuffled. In the
history where such an id has the most current rows, they are salted by input partition id, which
distributes even exact duplicates on one date. Its rows from the other histories are replicated to
every salt bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from backthen.functions.columns import any_of, column, union_all
from backthen.functions.time import TimeValue, time_distance, time_literal
from backthen.history import (
    get_attribute_name,
    date_column_name,
    get_time_type,
    filter_valid_rows,
)
from backthen.operators.skew import find_skewed_ids
from backthen.session import shuffle_partitions


@dataclass(frozen=True)
class LatestRows:
    """The latest rows of each of the `histories`, co-partitioned by the `key` columns."""

    histories: Sequence[DataFrame]
    heavy: Sequence
    tables: list[DataFrame]
    key: list[str]

    def as_histories(self) -> list[DataFrame]:
        """Return each history's latest rows, excluding the extra replicas for the salted join."""
        is_original = expr("_own OR _part = 0") if self.heavy else lit(True)
        pairs = zip(self.histories, self.tables)
        return [
            table.filter(is_original).select(*map(column, history.columns))
            for history, table in pairs
        ]

    def side_by_side(self, how: Literal["inner", "full"]) -> DataFrame:
        """Join every combination of an entity's rows, with each value's date in `<attribute>_t`."""
        tables = [
            table.withColumnsRenamed(
                {"t": date_column_name(get_attribute_name(history)), "_own": f"_own{i}"}
            )
            for i, (history, table) in enumerate(zip(self.histories, self.tables))
        ]
        joined = reduce(lambda left, right: left.join(right, self.key, how), tables)
        if how == "inner":
            return joined
        # Drop outer join rows that consist only of replicas with no matching salted row.
        return joined.filter(any_of(col(f"_own{i}") for i in range(len(tables))))


def latest_rows(
    histories: Sequence[DataFrame], skewed_ids: Sequence | None = None
) -> LatestRows:
    """Return all valid rows on each entity's latest date.

    `skewed_ids` defaults to the result of `skew.find_skewed_ids`.
    """
    tables = [filter_valid_rows(history) for history in histories]
    skewed_ids = find_skewed_ids(tables) if skewed_ids is None else skewed_ids
    if skewed_ids:
        partition_cols = ["id", "_part"]
        skew_stats = _skewed_id_stats(tables, skewed_ids)
        tables = [
            _salt_and_replicate(
                table, i, skew_stats, col("t") == col("_dates")[i]
            ).drop("_heavy")
            for i, table in enumerate(tables)
        ]
    else:
        partition_cols, tables = ["id"], [
            table.withColumn("_own", lit(True)) for table in tables
        ]
    rank = F.rank().over(Window.partitionBy(*partition_cols).orderBy(desc("t")))
    ranked = (table.withColumn("_place", rank).filter("_place = 1") for table in tables)
    return LatestRows(
        histories,
        skewed_ids,
        [table.drop("_place") for table in ranked],
        partition_cols,
    )


def mirrored_rows(
    histories: Sequence[DataFrame], d: TimeValue, skewed_ids: Sequence | None = None
) -> LatestRows:
    """Return each entity's latest rows as of `d`, plus any rows the same distance after `d`."""
    tables = [filter_valid_rows(history) for history in histories]
    skewed_ids = find_skewed_ids(tables) if skewed_ids is None else skewed_ids
    partition_cols = ["id", "_part"] if skewed_ids else ["id"]
    # Null out future dates so that a skewed id with only future rows is dropped before the shuffle.
    past_dates = [
        when(col("t") <= time_literal(d, get_time_type(table)), col("t"))
        for table in tables
    ]
    masked_tables = [table.withColumn("t", t) for table, t in zip(tables, past_dates)]
    skew_stats = _skewed_id_stats(masked_tables, skewed_ids) if skewed_ids else None

    def filter_matching_rows(table_index: int, table: DataFrame) -> DataFrame:
        def is_equidistant(latest: Column) -> Column:
            time_type = get_time_type(table)
            return time_distance(col("t"), d, time_type) == time_distance(
                latest.cast(time_type), d, time_type
            )

        latest = F.max(past_dates[table_index]).over(
            Window.partitionBy(*partition_cols)
        )
        is_match = is_equidistant(col("_latest"))
        if skewed_ids:
            table = _salt_and_replicate(
                table,
                table_index,
                skew_stats,
                is_equidistant(col("_dates")[table_index]),
            )
            is_match |= col("_heavy").isNotNull()
        else:
            table = table.withColumn("_own", lit(True))
        return (
            table.withColumn("_latest", latest)
            .filter(is_match)
            .drop("_latest", "_heavy")
        )

    return LatestRows(
        histories,
        skewed_ids,
        [filter_matching_rows(*args) for args in enumerate(tables)],
        partition_cols,
    )


def _skewed_id_stats(tables: Sequence[DataFrame], skewed_ids: Sequence) -> DataFrame:
    """Return each skewed id's latest date per table and the table with the most latest rows."""
    combined = union_all(
        table.select("id", "t", lit(i).alias("number"))
        for i, table in enumerate(tables)
    )
    date_counts = (
        combined.filter(col("id").isin(*skewed_ids))
        .groupBy("id", "t", "number")
        .count()
    )
    latest = [
        F.max(when(col("number") == i, struct("t", "count")))
        for i in range(len(tables))
    ]
    stats = date_counts.groupBy(col("id").alias("_heavy")).agg(
        array(*latest).alias("_latest")
    )
    counts = col("_latest")["count"]
    return stats.select(
        "_heavy",
        col("_latest")["t"].alias("_dates"),
        (array_position(counts, array_max(counts)) - 1).alias("_lead"),
        least(array_max(counts), lit(shuffle_partitions(stats.sparkSession))).alias(
            "_parts"
        ),
    )


def _salt_and_replicate(
    table: DataFrame, table_index: int, skew_stats: DataFrame, predicate: Column
) -> DataFrame:
    """Add the salt bucket `_part` used for ranking and an `_own` flag that is false for replicas.

    For skewed ids, only rows matching `predicate` are kept, and `_heavy` is set to the id.
    """
    is_unskewed = col("_heavy").isNull()
    is_largest_table = col("_lead") == table_index
    salts = (
        when(is_unskewed, array(lit(0).cast("long")))
        .when(is_largest_table, array(spark_partition_id() % col("_parts")))
        .otherwise(sequence(lit(0), col("_parts") - 1))
    )
    return (
        table.join(broadcast(skew_stats), col("id") == col("_heavy"), "left")
        .filter(is_unskewed | predicate)
        .select(
            "*", (is_unskewed | is_largest_table).alias("_own"), salts.alias("_part")
        )
        .withColumn("_part", explode("_part"))
        .drop("_dates", "_lead", "_parts")
    )
