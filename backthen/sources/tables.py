"""Discover tables in a data source and read them as histories."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when
from pyspark.sql.types import DataType

from backthen.functions.columns import column, quote, union_all
from backthen.functions.time import TimeValue
from backthen.history import Roles, bind_roles
from backthen.operators.lookup import cutoff
from backthen.stores.location import Location

log = logging.getLogger(__name__)

OnMissing = Literal["error", "skip"]
TableNames = str | Iterable[str]


class MissingTableError(LookupError):
    """Raised when a requested table does not exist in the source."""


@dataclass(frozen=True)
class DiscoveredTable:
    """A table whose schema is resolved but whose data has not been read yet."""

    name: str
    rows: DataFrame
    role_columns: list[str]
    alias: str | None = None

    @property
    def axis(self) -> DataType:
        """The data type of the time column."""
        return self.rows.schema[self.role_columns[1]].dataType

    def bind(self, df: DataFrame) -> DataFrame:
        """Convert this table's rows to a history, renaming the attribute to `alias` if set."""
        return bind_roles(df, *self.role_columns, alias=self.alias)


class Source(ABC):
    """Base class for data sources that look up tables by name."""

    @abstractmethod
    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return a lazy DataFrame. Raises `MissingTableError` only if the table does not exist."""

    def load(self, table: DiscoveredTable, until: TimeValue = None) -> DataFrame:
        """Load at least the table's role columns in a form suited to repeated, parallel scans.

        If `until` is given, rows that aren't dated on or before it may be omitted.
        """
        return table.rows

    def history(self, table: DiscoveredTable, until: TimeValue = None) -> DataFrame:
        """Read the table as a history, filtered to rows dated on or before `until` if given."""
        history = table.bind(self.load(table, until))
        return history if until is None else cutoff(history, until)

    def extent(self, table: DiscoveredTable) -> DataFrame:
        """Return one row with the total row count and the count and time range of valid rows."""
        id_col, time_col, _ = map(column, table.role_columns)
        valid_time = when(id_col.isNotNull(), time_col)
        return table.rows.agg(
            count("*"), count(valid_time), F.min(valid_time), F.max(valid_time)
        )

    def sql_name(self, table: DiscoveredTable) -> str:
        """Return the table's quoted Spark SQL identifier."""
        return ".".join(map(quote, table.name.split(".")))

    def attach(self, table: DiscoveredTable) -> None:
        """Make `sql_name` resolvable in the table's session. This is a no-op for most sources."""


@dataclass(frozen=True)
class Catalog(Source):
    """Source for tables and views in the session catalog."""

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        if not spark.catalog.tableExists(name):
            raise MissingTableError(f"table {name!r} is not in the catalog")
        return spark.table(name)


@dataclass(frozen=True)
class ParquetFolder(Source):
    """Source for Parquet files or directories under `path`, named `<name>.parquet` or `<name>`."""

    path: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self._locate(spark, name))

    def sql_name(self, table: DiscoveredTable) -> str:
        return "parquet." + quote(self._locate(table.rows.sparkSession, table.name))

    def _locate(self, spark: SparkSession, name: str) -> str:
        for path in (f"{self.path}/{name}.parquet", f"{self.path}/{name}"):
            if Location(spark, path).exists():
                return path
        raise MissingTableError(f"table {name!r} is not in {self.path}")


def table_names(names: TableNames) -> list[str]:
    """Return the trimmed, non-empty names from an iterable or a comma-separated string."""
    parts = names.split(",") if isinstance(names, str) else names
    return [name.strip() for name in parts if name.strip()]


def find_tables(
    spark: SparkSession,
    source: Source,
    names: TableNames,
    roles: Roles = Roles(),
    on_missing: OnMissing = "error",
    aliases: Mapping[str, str] | None = None,
) -> list[DiscoveredTable]:
    """Discover the requested tables and their role columns, preserving input order.

    With `on_missing='skip'`, missing tables are skipped with a warning. All other errors
    propagate. `aliases` maps table names to new names for their attribute columns.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError(f"on_missing must be 'error' or 'skip', not {on_missing!r}")
    tables = []
    for name in table_names(names):
        try:
            df = source.table(spark, name)
        except MissingTableError as exc:
            if on_missing == "error":
                raise
            log.warning("Skipping a history: %s", exc)
        else:
            tables.append(
                DiscoveredTable(name, df, roles.columns(df), (aliases or {}).get(name))
            )
    return tables


def read_histories(
    spark: SparkSession,
    source: Source,
    names: TableNames,
    roles: Roles = Roles(),
    on_missing: OnMissing = "error",
    aliases: Mapping[str, str] | None = None,
    until: TimeValue = None,
) -> list[DataFrame]:
    """Read the tables as histories, skipping rows dated after `until`. See `find_tables`."""
    tables = find_tables(spark, source, names, roles, on_missing, aliases)
    return [source.history(table, until) for table in tables]


def scan_tables(
    spark: SparkSession, source: Source, names: TableNames, roles: Roles = Roles()
) -> DataFrame:
    """Return one row per requested table: existence flag, role columns, counts and date range."""
    requested = table_names(names)
    if not requested:
        raise ValueError("at least one table is needed")
    tables = {
        table.name: table
        for table in find_tables(spark, source, requested, roles, "skip")
    }
    null_count = lit(None).cast("long")
    null_date = lit(None).cast("void" if tables else "date")
    null_stats_df = spark.range(1, numPartitions=1).select(
        null_count, null_count, null_date, null_date
    )

    def profile_table(position: int, name: str) -> DataFrame:
        table = tables.get(name)
        role_columns = table.role_columns if table else [None] * 3
        stats_df = source.extent(table) if table else null_stats_df
        return stats_df.toDF("n_rows", "n_usable", "first_date", "last_date").select(
            lit(name).alias("table_name"),
            lit(position).alias("list_pos"),
            lit(table is not None).alias("is_found"),
            *(
                lit(column_name).cast("string").alias(f"{role}_column")
                for role, column_name in zip(("id", "date", "attribute"), role_columns)
            ),
            "*",
        )

    return union_all(
        profile_table(position, name)
        for position, name in enumerate(requested, start=1)
    )
