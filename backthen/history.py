"""The history schema shared by all operators.

A *history* is a plain DataFrame with three columns: `id`, `t` and one named attribute. Each row is
a *version*, valid from `t` until the entity's next greater `t`. There are no uniqueness or
not-null constraints:

- Rows with a null id or time never match a point-in-time query.
- All rows on an entity's latest date are *current*, so ties and duplicates are all returned.
- A null value is a regular version and supersedes older ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DateType

from backthen.functions.columns import column, union_all

# Column names reserved for operator output. Internal columns are prefixed with "_".
RESERVED_NAMES = frozenset({"id", "t", "as_of", "attr", "valid_from", "valid_to"})

_RENAME_HINT = "rename it with alias= or in the settings' [Rename] section"


@dataclass(frozen=True)
class Roles:
    """Mapping of the id, time and attribute roles to a table's columns.

    Each is a column name or a zero-based position; a negative position counts from the end.
    """

    id: int | str = 0
    time: int | str = 1
    attribute: int | str = 2

    def columns(self, df: DataFrame) -> list[str]:
        """Resolve the three roles to column names in `df`."""
        return [
            _find_role_column(df.columns, role)
            for role in (self.id, self.time, self.attribute)
        ]

    def bind(self, df: DataFrame, alias: str | None = None) -> DataFrame:
        """Project `df` to the history schema. `alias` renames the attribute."""
        id_col, time_col, attribute_col = self.columns(df)
        name = alias or attribute_col
        _reject_reserved(name)
        return df.select(
            column(id_col).alias("id"),
            column(time_col).alias("t"),
            column(attribute_col).alias(name),
        )


def bind_roles(
    df: DataFrame,
    id: int | str = 0,
    time: int | str = 1,
    attribute: int | str = 2,
    alias: str | None = None,
) -> DataFrame:
    """Project a table of any width to the history schema, preserving rows, values and types."""
    return Roles(id, time, attribute).bind(df, alias)


def get_attribute_name(history_df: DataFrame) -> str:
    """Return the attribute name. Raises `ValueError` if the DataFrame is not a history."""
    names = history_df.columns
    if len(names) != 3 or names[:2] != ["id", "t"]:
        raise ValueError(f"a history has columns id, t and one attribute, not {names}")
    _reject_reserved(names[2])
    return names[2]


def get_attribute_names(histories: Sequence[DataFrame]) -> list[str]:
    """Return the histories' attribute names, checking that they won't collide when combined."""
    if not histories:
        raise ValueError("at least one history is needed")
    attributes = [get_attribute_name(history_df) for history_df in histories]
    output_names = [
        name.lower()
        for name in attributes + [date_column_name(name) for name in attributes]
    ]
    for name in attributes:
        if output_names.count(name.lower()) > 1:
            raise ValueError(f"attribute name {name!r} clashes; {_RENAME_HINT}")
    return attributes


def date_column_name(attribute: str) -> str:
    """Return the name of an attribute's effective date column."""
    return f"{attribute}_t"


def get_time_type(history_df: DataFrame) -> DataType:
    """Return the data type of a history's time column."""
    return history_df.schema["t"].dataType


def require_dates(*dfs: DataFrame, name: str = "t") -> None:
    """Raise `TypeError` unless the named column has `DateType` in every DataFrame.

    Used by operators that iterate over an entity's distinct times. With dates, the iteration is
    bounded by the number of calendar days, regardless of the entity's row count.
    """
    for df in dfs:
        time_type = df.schema[name].dataType
        if not isinstance(time_type, DateType):
            raise TypeError(
                f"column {name} must hold dates, not {time_type.simpleString()}"
            )


def filter_valid_rows(history_df: DataFrame) -> DataFrame:
    """Return the rows where both id and time are non-null."""
    return history_df.filter("id IS NOT NULL AND t IS NOT NULL")


def filter_invalid_rows(history_df: DataFrame) -> DataFrame:
    """Return the rows with a null id or time."""
    return history_df.filter("id IS NULL OR t IS NULL")


def select_versions(history_df: DataFrame) -> DataFrame:
    """Select the valid rows as `(id, t, value)`, for logic independent of the attribute name."""
    return filter_valid_rows(history_df).select(
        "id", "t", column(get_attribute_name(history_df)).alias("value")
    )


def stack(histories: Sequence[DataFrame]) -> DataFrame:
    """Union histories into `(attr, id, t, a1..an)`, where `attr` names the populated column."""
    return union_all(
        history_df.select(lit(name).alias("attr"), "*")
        for name, history_df in zip(get_attribute_names(histories), histories)
    )


def unstack(stacked_df: DataFrame) -> list[DataFrame]:
    """Split the output of `stack` back into one history per attribute."""
    return [
        stacked_df.filter(col("attr") == name).select("id", "t", column(name))
        for name in stacked_df.columns
        if name not in RESERVED_NAMES
    ]


def _find_role_column(names: list[str], role: int | str) -> str:
    if isinstance(role, int):
        if not -len(names) <= role < len(names):
            raise ValueError(f"no column at position {role} among {names}")
        return names[role]
    for name in names:
        if name.lower() == role.lower():
            return name
    raise ValueError(f"no column named {role!r} among {names}")


def _reject_reserved(name: str) -> None:
    if name.lower() in RESERVED_NAMES or name.startswith("_"):
        raise ValueError(f"attribute name {name!r} is reserved; {_RENAME_HINT}")
