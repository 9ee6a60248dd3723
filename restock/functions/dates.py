"""Date arithmetic for lookback windows and run schedules. All values are timezone-naive."""

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc


def subtract_months(dt: datetime, months: int) -> datetime:
    """Subtract ``months`` from ``dt``, clamping the day to the end of the target month."""
    year, month_index = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    target_month_end = month_end(dt.replace(year=year, month=month_index + 1, day=1))
    return target_month_end.replace(day=min(dt.day, target_month_end.day))


def day_start(dt: datetime) -> datetime:
    """Truncate ``dt`` to the start of the day."""
    return datetime(dt.year, dt.month, dt.day)


def month_start(dt: datetime) -> datetime:
    """Truncate ``dt`` to midnight on the first day of the month."""
    return datetime(dt.year, dt.month, 1)


def month_end(dt: datetime) -> datetime:
    """Return the last day of the month, preserving the time of day."""
    return dt.replace(day=calendar.monthrange(dt.year, dt.month)[1])


def get_month_end_run_times(until: datetime, count: int) -> list[datetime]:
    """Return the last ``count`` month ends on or before ``until``, at its time of day, oldest first."""
    offset = 0 if month_end(until) == until else 1
    return [
        month_end(subtract_months(until, months_back + offset))
        for months_back in reversed(range(count))
    ]


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would interpret ``dt`` in the local time zone."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def day(dt: datetime) -> Column:
    """Build a date literal from ``dt``."""
    return lit(dt.date().isoformat()).cast("date")


def posting_month() -> Column:
    """Truncate a sales line's ``posting_date`` to the first day of the month."""
    return trunc(col("posting_date").cast("date"), "month")
