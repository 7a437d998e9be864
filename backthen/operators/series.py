"""Snapshots for multiple dates in one job, and comparisons between dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    inline,
    lead,
    struct,
    when,
)

from backthen.functions.columns import all_of, any_of, column, join_all
from backthen.functions.time import reflect_date
from backthen.history import (
    get_attribute_name,
    get_attribute_names,
    date_column_name,
    select_versions,
)
from backthen.operators.calendar import Calendar
from backthen.operators.skew import Crowds
from backthen.operators.versions import entity_window, stack_version_dates, fetch


def snapshot_runs(histories: Sequence[DataFrame], calendar: Calendar) -> DataFrame:
    """Return each snapshot row once per run of consecutive calendar dates that share it."""
    visible_histories = [calendar.visible(history) for history in histories]
    return fetch(
        calendar.runs(stack_version_dates(visible_histories)), visible_histories
    )


def snapshot_series(
    histories: Sequence[DataFrame], dates: Calendar | DataFrame, *, mirror: bool = False
) -> DataFrame:
    """Return `(as_of, id, a1..an)` snapshots for each date in a calendar or an `as_of` column.

    The number of scans and shuffles is independent of the number of dates. See `lookup.current`
    for `mirror`, which is more expensive because values must be fetched for each date.
    """
    attributes = get_attribute_names(histories)
    calendar = dates if isinstance(dates, Calendar) else Calendar.read(dates)
    if mirror:
        rows = _fetch_mirrored(
            calendar.expand(calendar.runs(stack_version_dates(histories))), histories
        )
    else:
        rows = calendar.expand(snapshot_runs(histories, calendar))
    return rows.select("as_of", "id", *map(column, attributes))


def snapshot_diff(
    histories: Sequence[DataFrame], earlier: date, later: date
) -> DataFrame:
    """Return the entities in the later snapshot whose values differ from the earlier date's.

    `<attribute>_changed` compares the sets of distinct current values. `kind` is 'changed' if the
    entity is also in the earlier snapshot, and 'added' otherwise.
    """
    attributes = get_attribute_names(histories)
    if earlier >= later:
        raise ValueError(f"{earlier} is not before {later}")
    calendar = Calendar(histories[0].sparkSession, [earlier, later])

    def diff_attribute(name: str, history: DataFrame) -> DataFrame:
        values = (
            snapshot_runs([select_versions(history)], calendar)
            .groupBy("id", "value")
            .agg(
                (F.min("_slot") == 0).alias("before"),
                (F.max("_end") == 2).alias("after"),
            )
        )
        return values.groupBy("id").agg(
            bool_or("before").alias(f"_had_{name}"),
            bool_or(col("before") != col("after")).alias(f"{name}_changed"),
        )

    change_flags = [column(f"{name}_changed") for name in attributes]
    in_earlier_snapshot = all_of(column(f"_had_{name}") for name in attributes)
    return (
        join_all(map(diff_attribute, attributes, histories), "id")
        .filter(any_of(change_flags))
        .select(
            "id",
            when(in_earlier_snapshot, "changed").otherwise("added").alias("kind"),
            *change_flags,
        )
    )


def count_transitions(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Count entities per value transition between consecutive calendar dates.

    Returns `from_date`, `to_date`, `from_<attribute>`, `to_<attribute>` and `n_entities`.
    Unchanged values are included and nulls are excluded. An entity with tied values is counted
    once per combination.
    """
    name = get_attribute_name(history)
    versions = calendar.visible(select_versions(history))
    runs = calendar.runs(stack_version_dates([versions]))

    # Every date in a run except the last transitions to the same version.
    last_slot = col("_end") - 1
    within_run = struct("_slot", last_slot.alias("_end"), col("value_t").alias("to_t"))
    to_next_run = struct(last_slot.alias("_slot"), "_end", col("next_t").alias("to_t"))
    transitions = (
        runs.withColumn("next_t", lead("value_t").over(entity_window("_slot")))
        .select(
            "id", col("value_t").alias("from_t"), inline(array(within_run, to_next_run))
        )
        .filter("_slot < _end")
    )
    values = versions.filter("value IS NOT NULL").distinct()
    endpoint_values = [
        values.withColumnRenamed("value", endpoint) for endpoint in ("from", "to")
    ]
    counts = (
        fetch(transitions, endpoint_values, Crowds())
        .groupBy("from", "to", "_slot", "_end")
        .count()
    )
    return (
        calendar.expand(counts)
        .withColumnRenamed("as_of", "from_date")
        .join(calendar.steps(), "from_date")
        .groupBy("from_date", "to_date", "from", "to")
        .agg(F.sum("count").alias("n_entities"))
        .withColumnsRenamed({"from": f"from_{name}", "to": f"to_{name}"})
    )


def _fetch_mirrored(dates: DataFrame, histories: Sequence[DataFrame]) -> DataFrame:
    """Like `fetch`, but match both each version date and its reflection across `as_of`."""
    skewed_keys = Crowds.of(histories)
    for history in histories:
        date_col_name = date_column_name(get_attribute_name(history))
        candidate_dates = array_distinct(
            array(column(date_col_name), reflect_date(column(date_col_name), "as_of"))
        )
        non_null_dates = dates.filter(column(date_col_name).isNotNull())
        dates = fetch(
            non_null_dates.withColumn(date_col_name, explode(candidate_dates)),
            [history],
            skewed_keys,
        )
    return dates
