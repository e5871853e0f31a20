"""Date arithmetic for job parameters. Jobs never read the system clock."""

from calendar import monthrange
from datetime import date, datetime, time, timedelta

# Date of the current raw extract (taken at end of day), and the default as-of date for every job.
EXTRACT_DATE = date(2024, 8, 30)


def add_months(day: date, months: int) -> date:
    """Shift a date by whole months, clamping to the last day if the target month is too short."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def month_start(day: date, months: int = 0) -> date:
    """Return the first day of the month containing `day`, offset by `months`."""
    return add_months(day.replace(day=1), months)


def month_end(day: date, months: int = 0) -> date:
    """Return the last day of the month containing `day`, offset by `months`."""
    return month_start(day, months + 1) - timedelta(days=1)


def last_month_end(as_of: date) -> date:
    """Return the latest month-end date on or before `as_of`."""
    return month_end(as_of + timedelta(days=1), -1)


def start_of_next_day(day: date) -> datetime:
    """Return midnight at the start of the next day, the exclusive upper bound for `day`."""
    return datetime.combine(day + timedelta(days=1), time.min)
