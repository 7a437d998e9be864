"""Read register tables and map column names between the register and library schemas."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from backthen.history import bind_roles
from backthen.operators.calendar import Calendar
from backthen.sources.tables import ParquetFolder

YEAR_END_2020 = date(2020, 6, 15)
YEAR_END_2021 = date(2021, 6, 15)
YEAR_END_2022 = date(2022, 6, 15)
NEW_YEAR_2022 = date(2022, 1, 1)
SCHOOL_YEAR_2019 = (date(2019, 9, 1), date(2020, 8, 31))
FIRST_DAY = date(2015, 1, 1)
LAST_DAY = date(2024, 12, 31)

# Heights outside this range (cm) use a different unit or are sentinel values for "unknown".
PLAUSIBLE_HEIGHT = (50, 250)

STUDENT_HISTORIES = ("stud_fam", "stud_rost", "stud_status", "stud_group")

# Partition count for tables updated by streaming jobs. Increase it for a larger register.
STREAM_PARTITIONS = 8


class Register:
    """Reader for a directory of register tables.

    The histories are `stud_fam` (surname), `stud_rost` (height), `stud_status`, `stud_group`,
    `stud_alias` (duplicate records), `unit_parent` (org hierarchy) and the wider `stud_grant`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._source = ParquetFolder(folder)

    def table(self, name: str) -> DataFrame:
        """Read a table with its source schema."""
        return self._source.table(self._spark, name)

    def history(self, name: str) -> DataFrame:
        """Read a table as a history, using its first three columns as id, date and attribute."""
        return bind_roles(self.table(name))

    def histories(self, *names: str) -> list[DataFrame]:
        """Read multiple histories in the order given."""
        return [self.history(name) for name in names]

    def plausible_heights(self) -> DataFrame:
        """Return the height history with out-of-range values replaced by null."""
        height = col("rost")
        valid_height = when(height.between(*PLAUSIBLE_HEIGHT), height)
        return self.history("stud_rost").withColumn("rost", valid_height)

    def calendar(self) -> Calendar:
        """Read the reporting calendar."""
        return Calendar.read(self.table("report_dates"))

    def requests(self) -> DataFrame:
        """Read the as-of lookup requests, each for one student and date."""
        return self.table("asof_requests").withColumnRenamed("id_stud", "id")

    def changes(self) -> DataFrame:
        """Read the feed of pending surname and height changes."""
        return self.table("stud_changes").withColumnsRenamed(
            {"id_stud": "id", "dat": "t"}
        )


def to_register_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Rename generic library columns to register names, selecting only `columns` if given."""
    column_mapping = {"id": "id_stud", "t": "dat", "n_entities": "n_students"}
    column_mapping |= {
        name: f"{name[:-2]}_dat" for name in df.columns if name.endswith("_t")
    }
    renamed_df = df.withColumnsRenamed(column_mapping)
    return renamed_df.select(*columns) if columns else renamed_df


def named(table_name: str, df: DataFrame) -> DataFrame:
    """Prepend a `table_name` column identifying the source table."""
    return df.select(lit(table_name).alias("table_name"), "*")
