"""Snapshots as a single Spark SQL statement, parameterised by the date `:d`.

The SQL has no dependency on this library, so it can be edited, kept under version control and
run by any tool that supports Spark SQL.
"""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, NumericType

from backthen.functions.columns import quote
from backthen.functions.time import TimeValue, parse_time_value
from backthen.history import get_attribute_names
from backthen.plans.settings import Settings
from backthen.sources.tables import DiscoveredTable
from backthen.stores.location import Location

_PARAMETER_TYPE_PATTERN = re.compile(
    r"^-- The parameter d is of type (\S+)\.$", re.MULTILINE
)
_SNAPSHOT_SQL_TEMPLATE = """\
-- The parameter d is of type {axis}.
WITH latest AS (
  SELECT id, {latest_dates}
  FROM (
    {known_dates}
  )
  GROUP BY id
)
SELECT {selected}
FROM latest
{joins}
"""


def snapshot_sql(
    spark: SparkSession,
    settings: Settings,
    *,
    mirror: bool = False,
    keep_id: bool = True,
) -> str:
    """Build a SQL statement that returns the same rows as `snapshots.snapshot` for any `:d`."""
    tables = settings.find(spark)
    names = get_attribute_names([table.bind(table.rows) for table in tables])

    known_dates, latest_dates, joins = [], [], []
    select_list = ["latest.id"] if keep_id else []
    for n, (table, name) in enumerate(zip(tables, names), start=1):
        table_name = settings.source.sql_name(table)
        id_col, time_col, attribute_col = map(quote, table.role_columns)
        key_template = _distance_sql(table) if mirror else "{}"
        known_dates.append(
            f"SELECT {id_col} AS id, {time_col} AS t, {n} AS n FROM {table_name} WHERE {time_col} <= :d"
        )
        latest_dates.append(f"max(t) FILTER (WHERE n = {n}) AS t{n}")
        joins.append(
            f"JOIN {table_name} AS h{n}\n  ON h{n}.{id_col} = latest.id"
            f" AND {key_template.format(f'h{n}.{time_col}')} = {key_template.format(f'latest.t{n}')}"
        )
        select_list.append(f"h{n}.{attribute_col} AS {quote(name)}")
    return _SNAPSHOT_SQL_TEMPLATE.format(
        axis=tables[0].axis.simpleString(),
        latest_dates=", ".join(latest_dates),
        known_dates="\n    UNION ALL\n    ".join(known_dates),
        selected=", ".join(select_list),
        joins="\n".join(joins),
    )


def save_query(
    spark: SparkSession,
    settings: Settings,
    path: str,
    *,
    mirror: bool = False,
    keep_id: bool = True,
) -> None:
    """Write the output of `snapshot_sql` to `path`, overwriting any existing file."""
    Location(spark, path).write_text(
        snapshot_sql(spark, settings, mirror=mirror, keep_id=keep_id)
    )


def run_query(spark: SparkSession, path: str, d: TimeValue) -> DataFrame:
    """Run a saved query for one date. The date is bound as a parameter, never interpolated.

    `d` is validated as strictly as in `snapshot`, against the type declared in the query's SQL
    comment. Without that comment, it must be a date.
    """
    query = Location(spark, path).read_text()
    type_match = _PARAMETER_TYPE_PATTERN.search(query)
    d = parse_time_value(d, DataType.fromDDL(type_match[1] if type_match else "date"))
    # Bind dates and timestamps as strings so Spark casts them to the time column's type,
    # regardless of Python's time zone.
    return spark.sql(query, args={"d": d.isoformat() if isinstance(d, date) else d})


def _distance_sql(table: DiscoveredTable) -> str:
    """Return a SQL template for the distance from `:d`, with `{}` in place of the time column."""
    time_type = table.axis
    if isinstance(time_type, DateType):
        return "abs(datediff({}, :d))"
    if isinstance(time_type, NumericType):
        return "abs({} - :d)"
    raise TypeError(
        f"mirror mode needs a date or numeric time axis, not {time_type.simpleString()}"
    )
