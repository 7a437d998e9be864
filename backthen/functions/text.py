"""Strict parsing and normalization of string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim, when


def normalize_name(text: Column) -> Column:
    """Trim and lowercase a user-entered name for matching; return null if it is empty."""
    return nullif(lower(trim(text)), lit(""))


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a `bigint`; return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Parse an optional minus sign and 1 to 9 ASCII digits as an `int`; otherwise return null."""
    return when(text.rlike(r"\A-?[0-9]{1,9}\z"), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format (years 1 to 9999); otherwise return null."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_text(text: Column) -> Column:
    """Return the text unchanged."""
    return text
