"""Literals and distance expressions for date, timestamp and numeric time columns."""

from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

TimeValue = date | datetime | int | float | Decimal | str | None

DAYS_PER_YEAR = 365


def time_literal(value: TimeValue, time_type: DataType) -> Column:
    """Convert `value` to a literal that compares correctly with a column of type `time_type`.

    Strings are parsed according to `time_type`, using ISO format for dates and timestamps, and
    raise `ValueError` if invalid. A value that needs a lossy conversion, such as a datetime for a
    date column, raises `TypeError`.
    """
    value = parse_time_value(value, time_type)
    if isinstance(value, date):
        # Cast from a string so that Python's local time zone doesn't affect the value.
        return lit(value.isoformat()).cast(time_type)
    return lit(None).cast(time_type) if value is None else lit(value)


def parse_time_value(value: TimeValue, time_type: DataType) -> TimeValue:
    """Parse and validate `value` as described in `time_literal`, returning a Python value."""
    if isinstance(value, str):
        value = _parse_time_string(value, time_type)
    if not _matches_time_type(value, time_type):
        raise TypeError(
            f"{value!r} is not a point on a time axis of type {time_type.simpleString()}"
        )
    return value


def date_literal(day: date | None) -> Column:
    """Create a date literal. Unlike `F.lit`, this also supports years before 1000."""
    return time_literal(day, DateType())


def time_distance(time_col: Column, value: TimeValue, time_type: DataType) -> Column:
    """Return the absolute difference between `time_col` and `value`, in whole days for dates."""
    if isinstance(time_type, DateType):
        return F.abs(datediff(time_col, time_literal(value, time_type))).cast("long")
    if isinstance(time_type, IntegralType):
        return F.abs(time_col.cast("long") - time_literal(value, time_type))
    if isinstance(time_type, NumericType):
        return F.abs(time_col - time_literal(value, time_type))
    raise TypeError(
        f"distances need a date or numeric time axis, not {time_type.simpleString()}"
    )


def reflect_date(date_col: Column | str, pivot_date: Column | str) -> Column:
    """Return the date as many days after `pivot_date` as `date_col` is before it."""
    return date_add(pivot_date, datediff(pivot_date, date_col))


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional years from `start` to `end`, negative if `end` is earlier."""
    return datediff(end, start) / DAYS_PER_YEAR


def _parse_time_string(text: str, time_type: DataType) -> date | int | Decimal:
    if isinstance(time_type, IntegralType):
        return int(text)
    if isinstance(time_type, NumericType):
        try:
            return Decimal(text)
        except InvalidOperation:
            raise ValueError(f"{text!r} is not a number") from None
    return (date if isinstance(time_type, DateType) else datetime).fromisoformat(text)


def _matches_time_type(value: TimeValue, time_type: DataType) -> bool:
    is_ltz = isinstance(time_type, TimestampType)
    is_ntz = isinstance(time_type, TimestampNTZType)
    is_temporal = is_ltz or is_ntz or isinstance(time_type, DateType)
    is_numeric = isinstance(time_type, NumericType)
    if value is None:
        return is_temporal or is_numeric
    if isinstance(value, datetime):
        return is_ltz or (is_ntz and value.tzinfo is None)
    return is_temporal if isinstance(value, date) else is_numeric
