"""Parse raw text dumps with one version per line: tab-separated id, date and value."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, lit, nullif, split, when

from backthen.functions.columns import any_of
from backthen.functions.text import parse_date, parse_id

# Null marker used by the dump format.
NULL_FIELD = "\\N"


@dataclass(frozen=True)
class DumpedTable:
    """A history table in a dump. `parse` converts raw values, returning null for invalid ones."""

    name: str
    attribute: str
    parse: Callable[[Column], Column]


def parse_dump(lines: DataFrame, tables: Sequence[DumpedTable]) -> DataFrame:
    """Parse `source_table, raw_line` rows, adding `verdict`, `id`, `t` and a column per attribute.

    `verdict` is the first failed check ('bad_table', 'bad_fields', 'bad_id', 'bad_date',
    'bad_value'), or 'ok' if all pass. Invalid lines get null typed fields instead of raising.
    """
    raw_id, raw_date, raw_value = (
        nullif(get("_fields", position), lit(NULL_FIELD)) for position in range(3)
    )
    is_table = {table: col("source_table").eqNullSafe(table.name) for table in tables}

    def is_malformed(parse: Callable[[Column], Column], raw: Column) -> Column:
        return raw.isNotNull() & parse(raw).isNull()

    parse_status = (
        when(~any_of(is_table.values()), "bad_table")
        .when(~array_size("_fields").eqNullSafe(3), "bad_fields")
        .when(is_malformed(parse_id, raw_id), "bad_id")
        .when(is_malformed(parse_date, raw_date), "bad_date")
        .when(
            any_of(is_table[t] & is_malformed(t.parse, raw_value) for t in tables),
            "bad_value",
        )
        .otherwise("ok")
    )
    is_valid = col("verdict") == "ok"
    parsed = {
        "id": when(is_valid, parse_id(raw_id)),
        "t": when(is_valid, parse_date(raw_date)),
    }
    parsed |= {
        t.attribute: when(is_valid & is_table[t], t.parse(raw_value)) for t in tables
    }
    split_df = lines.withColumn("_fields", split("raw_line", "\t", -1))
    return (
        split_df.withColumn("verdict", parse_status).withColumns(parsed).drop("_fields")
    )
