"""The two steps shared by multi-date operators: resolve version dates, then fetch values.

Ranking an entity's rows in a window would send all of them to one task, and a catch-all id can
account for a large fraction of a history. So the first step uses only ids and dates. These are
pre-aggregated before the shuffle, and a window sees at most one row per entity and day. The second
step joins the values back on `(id, date)`, which distributes a skewed id across its dates; a single
skewed date is salted by `skew.Crowds`. Values are only passed through, so they can be of any type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from backthen.functions.columns import column, union_all
from backthen.history import (
    get_attribute_name,
    get_attribute_names,
    date_column_name,
    filter_valid_rows,
)
from backthen.operators.skew import Crowds

_BLANKS = 4096


def entity_window(order_by: str = "t") -> WindowSpec:
    """Return a time-ordered window per entity, for data already reduced to one row per day."""
    return Window.partitionBy("id").orderBy(order_by)


def stack_version_dates(histories: Sequence[DataFrame]) -> DataFrame:
    """Union the histories into `(id, t, a1_t..an_t)`, with one row per version.

    Each version's date is repeated in the column for its source history.
    """
    return union_all(
        filter_valid_rows(history).select(
            "id", "t", col("t").alias(date_column_name(name))
        )
        for name, history in zip(get_attribute_names(histories), histories)
    )


def stack_version_values(histories: Sequence[DataFrame]) -> DataFrame:
    """Union the histories into `(id, t, a1..an)`, with one row per version.

    Each row has a `(t, value)` struct in the column for its source history. The maximum struct
    holds the latest date and its maximum value, so callers that need only those can skip `fetch`.
    """
    return union_all(
        filter_valid_rows(history).select(
            "id", "t", struct("t", column(name).alias("value")).alias(name)
        )
        for name, history in zip(get_attribute_names(histories), histories)
    )


def latest_per_entity(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version in each column, grouped by entity and any additional `keys`."""
    version_columns = [
        name for name in versions.columns if name not in ("id", "t", *keys)
    ]
    return versions.groupBy("id", *keys).agg(
        *(F.max(column(name)).alias(name) for name in version_columns)
    )


def forward_fill(versions: DataFrame, order_by: str = "t") -> DataFrame:
    """Forward-fill each column's latest version, with one row per entity and `order_by` value."""
    aggregated = latest_per_entity(versions, order_by)
    running_window = entity_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_columns = (
        F.max(column(name)).over(running_window).alias(name)
        for name in aggregated.columns[2:]
    )
    return aggregated.select("id", order_by, *filled_columns)


def fetch(
    dates: DataFrame, histories: Sequence[DataFrame], crowds: Crowds | None = None
) -> DataFrame:
    """Join each history's attribute to `dates` on `id` and `<attribute>_t`.

    A row is repeated for tied versions, and dropped if any of its dates is null. Pass known skewed
    keys as `crowds` to skip the skew detection scan. Deduplicated histories need no salting, as
    adaptive query execution measures their size accurately.
    """
    crowds = crowds or Crowds.of(histories)
    for history in histories:
        date_col_name = date_column_name(get_attribute_name(history))
        salted = crowds.dealt(history).withColumnRenamed("t", date_col_name)
        dates = (
            crowds.copied(dates, date_col_name)
            .join(salted, ["id", date_col_name, *crowds.key])
            .drop(*crowds.key)
        )
    return dates


def fetch_or_null(dates: DataFrame, histories: Sequence[DataFrame]) -> DataFrame:
    """Like `fetch`, but return a null value for a null date instead of dropping the row.

    Spark can't split a skewed date on the history's side of an outer join. This uses an inner join
    instead, distributing rows with a null date across placeholder rows appended to the history.
    """
    placeholders = dates.sparkSession.range(_BLANKS, numPartitions=1).toDF("_blank")
    skewed_keys = Crowds.of(histories)
    for history in histories:
        date_col_name = date_column_name(get_attribute_name(history))
        date_col = column(date_col_name)
        salted = skewed_keys.dealt(
            union_all([filter_valid_rows(history), placeholders])
        )
        salted = salted.withColumnsRenamed(
            {name: f"_{name}" for name in ("id", "t", *skewed_keys.key)}
        )
        join_keys = {
            "_id": when(date_col.isNotNull(), col("id")),
            "_t": date_col,
            "_blank": when(date_col.isNull(), pmod(xxhash64("id"), lit(_BLANKS))),
        } | {f"_{name}": col(name) for name in skewed_keys.key}
        join_conditions = [key.eqNullSafe(col(name)) for name, key in join_keys.items()]
        dates = (
            skewed_keys.copied(dates, date_col_name)
            .join(salted, join_conditions)
            .drop(*join_keys, *skewed_keys.key)
        )
    return dates
