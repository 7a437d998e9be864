"""Identity resolution from an alias history, whose value is another id of the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from backthen.functions.columns import all_of, column
from backthen.functions.time import TimeValue
from backthen.history import get_attribute_names, date_column_name
from backthen.operators.components import connected_components
from backthen.operators.lookup import asof, cutoff
from backthen.operators.skew import salted_join
from backthen.operators.versions import latest_per_entity, stack_version_values


def resolve_aliases(aliases: DataFrame, d: TimeValue) -> DataFrame:
    """Return `(id, person_id, n_ids)` for every id in an alias pair that is current at `d`."""
    id_mapping = _resolve_person_ids(aliases, d)
    id_counts = id_mapping.groupBy("person_id").agg(count("*").alias("n_ids"))
    return salted_join(id_mapping, id_counts, "person_id", "id").select(
        "id", "person_id", "n_ids"
    )


def merged_snapshot(
    histories: Sequence[DataFrame], aliases: DataFrame, d: TimeValue
) -> DataFrame:
    """Merge the versions of each person's ids into one row: `(person_id, a1, a1_t .. an, an_t)`.

    Each attribute takes the greatest non-null value on its latest date. Every id is aggregated to
    one row before the join to its person id.
    """
    attributes = get_attribute_names(histories)
    latest_records = latest_per_entity(
        stack_version_values([cutoff(history, d) for history in histories])
    )
    resolved = latest_records.join(
        _resolve_person_ids(aliases, d), "id", "left"
    ).select(coalesce("person_id", "id").alias("id"), *map(column, attributes))
    complete = latest_per_entity(resolved).filter(
        all_of(column(name).isNotNull() for name in attributes)
    )
    output_cols = [col("id").alias("person_id")]
    for name in attributes:
        output_cols += [
            column(name)["value"].alias(name),
            column(name)["t"].alias(date_column_name(name)),
        ]
    return complete.select(*output_cols)


def _resolve_person_ids(aliases: DataFrame, d: TimeValue) -> DataFrame:
    edges = asof(aliases, d).toDF("id", "other").filter("other IS NOT NULL")
    return connected_components(edges).toDF("id", "person_id")
