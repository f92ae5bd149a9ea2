"""Helpers for string partition dates and timezone-naive timestamp arithmetic.

Spark's epoch and truncation functions first convert ``timestamp_ntz`` to the session time zone,
which shifts timestamps around DST transitions. These helpers do not depend on that time zone.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day``, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(date(year, month_index + 1, 1))
    return last_day.replace(day=min(day.day, last_day.day))


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def partition_date() -> Column:
    """Parse ``dt``, returning null unless it is a valid date in exact ``yyyy-MM-dd`` format."""
    dt = F.col("dt")
    return F.when(dt.rlike(rf"\A{DAY_PATTERN}\z"), dt.try_cast("date"))


def partition_date_between(
    first: date | None = None, last: date | None = None
) -> Column:
    """Return whether ``dt`` is a valid date within the optional, inclusive bounds.

    Bounds are compared as strings so they are pushed down to the scan to prune files and partitions.
    """
    condition = partition_date().isNotNull()
    if last is not None:
        condition = (F.col("dt") <= last.isoformat()) & condition
    if first is not None:
        condition = (F.col("dt") >= first.isoformat()) & condition
    return condition


def is_recent(as_of: date, lookback_months: int) -> Column:
    """Return whether ``dt`` is at most ``lookback_months`` before ``as_of`` (no upper bound)."""
    return partition_date_between(first=add_months(as_of, -lookback_months))


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in microseconds."""
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def hours_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in fractional hours."""
    return micros_between(start, end) / (HOUR / MICROSECOND)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing ``timestamp``."""
    micros = micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)
    width_micros = F.lit(width // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, width_micros), width_micros)


def date_range(day: Column, first_offset: int, last_offset: int) -> Column:
    """Return an array of dates from ``day + first_offset`` to ``day + last_offset``, inclusive."""
    offsets = F.sequence(F.lit(first_offset), F.lit(last_offset))
    return F.transform(offsets, lambda offset: F.date_add(day, offset))
