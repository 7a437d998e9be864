"""Skewed key detection, and skew-aware grouping and joins."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from backthen.functions.columns import column, union_all
from backthen.session import shuffle_partitions

SALTS = 4096
MAX_HEAVY_IDS = 512
MAX_BROADCAST_IDS = 1_000_000
ROWS_PER_TASK = 500_000

_SAMPLED_SHARE = 1 / 256
# About 2,000 rows before sampling; a single task easily handles fewer.
_HEAVY_HITS = 8
_FEWEST_TASKS = 8


def find_skewed_ids(
    tables: Sequence[DataFrame], counts: DataFrame | None = None
) -> list:
    """Return ids with thousands of rows and more than one task's share, most frequent first.

    The list only affects partitioning, never results, so it is estimated from a sample of the id
    column. Pass `counts` as `(id, count)` to include additional rows without scanning them.
    """
    ids = union_all(table.select("id") for table in tables).filter("id IS NOT NULL")
    return (
        _find_skewed_keys(ids, col("id"))
        if counts is None
        else _find_skewed_ids_from_counts(ids, counts)
    )


@dataclass(frozen=True)
class Workload:
    """A partitioning plan that keeps task memory bounded for per-entity operations.

    Grouping by id and date barely reduces the row count but holds a task's entire input in memory,
    and Spark sizes that input by compressed bytes. So `gathered` first repartitions non-skewed ids
    into `tasks` partitions, a number that scales with the row count. Aggregations and windows by
    id then need no further shuffle. `set_apart` isolates the skewed ids in `heavy`, each of which
    is too large for one such task.
    """

    tasks: int
    heavy: Sequence = ()

    @classmethod
    def of(cls, tables: Sequence[DataFrame], sorts: int = 1) -> "Workload":
        """Estimate a plan from sampled ids. As with `find_skewed_ids`, it never affects results.

        `sorts` is the number of sorts per task. Each buffers its own copy of the rows, so more
        sorts require smaller tasks.
        """
        ids = union_all(table.select("id") for table in tables).filter("id IS NOT NULL")
        sample_size, key_counts = _sample_keys(ids, col("id"))
        required_tasks = math.ceil(sample_size * sorts / _SAMPLED_SHARE / ROWS_PER_TASK)
        num_tasks = max(required_tasks, shuffle_partitions(ids.sparkSession))
        return cls(num_tasks, _keys_above_threshold(sample_size, key_counts, num_tasks))

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Return the rows with non-null, non-skewed ids, repartitioned by id."""
        return rows.filter(col("id").isNotNull() & ~self._is_heavy()).repartition(
            self.tasks, "id"
        )

    def set_apart(self, rows: DataFrame) -> DataFrame:
        """Return the rows with skewed ids, without repartitioning."""
        return rows.filter(self._is_heavy())

    def per_entity(
        self, rows: DataFrame, step: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `step` to rows with an id. It must process ids independently and tolerate skew."""
        non_skewed = step(self.gathered(rows))
        return (
            non_skewed.union(step(self.set_apart(rows))) if self.heavy else non_skewed
        )

    def _is_heavy(self) -> Column:
        return col("id").isin(list(self.heavy))


@dataclass(frozen=True)
class Crowds:
    """Skewed `(id, t)` keys, each holding more than one task's share of the histories' rows.

    Adaptive query execution (AQE) measures skew in compressed bytes, so it rarely splits exact
    duplicates. To join on id and time, salt the history with `dealt`, replicate the other side
    with `copied`, and add `key` to the join keys. All three are no-ops without skewed keys.
    """

    ids: Sequence = ()
    times: Sequence[Column] = ()

    @classmethod
    def of(cls, histories: Sequence[DataFrame]) -> "Crowds":
        """Detect skewed keys by sampling. As with `find_skewed_ids`, this never affects results."""
        keys = union_all(history.select("id", "t") for history in histories).dropna()
        skewed_keys = _find_skewed_keys(keys, struct("id", col("t").cast("string")))
        time_type = keys.schema["t"].dataType
        return cls(
            [entity_id for entity_id, _ in skewed_keys],
            [lit(t).cast(time_type) for _, t in skewed_keys],
        )

    @property
    def key(self) -> list[str]:
        """The salt columns added by `dealt` and `copied`."""
        return ["_share"] if self.ids else []

    def dealt(self, history: DataFrame) -> DataFrame:
        """Salt rows with skewed keys by input partition id. All other rows get salt 0."""
        if not self.ids:
            return history
        salt = spark_partition_id() % shuffle_partitions(history.sparkSession)
        return history.withColumn("_share", when(self._holds("t"), salt).otherwise(0))

    def copied(self, rows: DataFrame, time: str = "t") -> DataFrame:
        """Replicate rows with skewed keys once per salt value. All other rows get salt 0."""
        if not self.ids:
            return rows
        max_salt = when(
            self._holds(time), shuffle_partitions(rows.sparkSession) - 1
        ).otherwise(0)
        return rows.withColumn("_share", explode(sequence(lit(0), max_salt)))

    def join(
        self,
        history: DataFrame,
        facts: DataFrame,
        how: Literal["inner", "left", "left_anti"],
    ) -> DataFrame:
        """Join a history to `facts` on `(id, t)`, salting the skewed keys."""
        joined = self.dealt(history).join(
            self.copied(facts), ["id", "t", *self.key], how
        )
        return joined.drop(*self.key)

    def _holds(self, time: str) -> Column:
        return col("id").isin(*self.ids) & column(time).isin(*self.times)


def salted_join(
    rows: DataFrame, facts: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to `facts`, which has one row per non-null key.

    The salt is a hash of the `spread_by` column, so it is deterministic across task retries. Each
    row of `facts` is replicated only for the salts that occur with its key, so there are never
    more copies than matching rows.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALTS)))
    replicated_facts = salted.select(key, "_salt").distinct().join(facts, key)
    return salted.join(replicated_facts, [key, "_salt"], how).drop("_salt")


def filter_by_ids(
    rows: DataFrame,
    ids: DataFrame,
    how: Literal["left_semi", "left_anti"] = "left_semi",
) -> DataFrame:
    """Return the rows whose `id` is in `ids`, or is not in `ids` with `left_anti`.

    `ids` must be materialised and distinct. Small id sets are broadcast. Otherwise the rows are
    shuffled by id, except for those with skewed ids, which use a broadcast join on just those ids.
    """
    if ids.count() <= MAX_BROADCAST_IDS:
        return rows.join(broadcast(ids), "id", how).select(*map(column, rows.columns))
    is_skewed = col("id").isNull() | col("id").isin(find_skewed_ids([rows]))
    broadcast_joined = rows.filter(is_skewed).join(
        broadcast(ids.filter(is_skewed)), "id", how
    )
    shuffle_joined = rows.filter(~is_skewed).join(ids, "id", how)
    return shuffle_joined.union(broadcast_joined).select(*map(column, rows.columns))


def _find_skewed_keys(rows: DataFrame, key: Column) -> list:
    return _keys_above_threshold(
        *_sample_keys(rows, key), shuffle_partitions(rows.sparkSession)
    )


def _find_skewed_ids_from_counts(ids: DataFrame, counts: DataFrame) -> list:
    sampled = ids.sample(_SAMPLED_SHARE, seed=0).withColumn("hits", lit(1.0))
    expected_hits = col("count") * _SAMPLED_SHARE
    # Infrequent ids only affect the total, so collapse them into a null key before the shuffle.
    scaled_counts = counts.select(when(expected_hits >= 1, col("id")), expected_hits)
    combined_counts = (
        sampled.union(scaled_counts).rollup("id").agg(F.sum("hits").alias("hits"))
    )
    key_counts = (
        combined_counts.orderBy(desc("hits")).limit(MAX_HEAVY_IDS + 1).collect()
    )
    sample_size = max((row.hits for row in key_counts), default=0)
    return _keys_above_threshold(
        sample_size, key_counts, shuffle_partitions(ids.sparkSession)
    )


def _sample_keys(rows: DataFrame, key: Column) -> tuple[int, list]:
    """Sample the rows and return the sample size and the most frequent keys with their counts."""
    counts = (
        rows.sample(_SAMPLED_SHARE, seed=0)
        .select(key.alias("key"))
        .rollup("key")
        .count()
    )
    key_counts = counts.orderBy(desc("count")).limit(MAX_HEAVY_IDS + 1).collect()
    return max((count for _, count in key_counts), default=0), key_counts


def _keys_above_threshold(total: int, key_counts: list, num_tasks: int) -> list:
    threshold = max(total / max(num_tasks, _FEWEST_TASKS), _HEAVY_HITS)
    return [key for key, count in key_counts if key is not None and count >= threshold]
