"""Date expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    lit,
    month,
    sequence,
    trunc,
    year,
)

from sportello.clock import add_months


def in_trailing_months(date_col: str, as_of: date, months: int = 12) -> Column:
    """Match dates on or after `as_of` minus `months`. Dates after `as_of` also match."""
    return col(date_col) >= add_months(as_of, -months)


def year_boundaries(end: Column | str, start: Column | str) -> Column:
    """Count the year boundaries between two dates; 31 December to 1 January counts as one."""
    return (year(end) - year(start)).cast("long")


def month_boundaries(end: Column | str, start: Column | str) -> Column:
    """Count the month boundaries between two dates, ignoring the day of month."""
    return 12 * year_boundaries(end, start) + month(end) - month(start)


def days_between(end: Column | str, start: Column | str) -> Column:
    return datediff(end, start).cast("long")


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def timestamp_to_date(timestamp_col: str) -> Column:
    """Cast a ``timestamp_ntz`` column to a date."""
    return col(timestamp_col).cast("date")


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row per month from `start` through `end`. `end` must not precede `start`."""
    return explode(sequence(start, end, expr("INTERVAL 1 MONTH")))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, matching the timestamp type of the raw tables."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
