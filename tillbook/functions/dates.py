"""Column expressions for dates and day-of-month bitmasks."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def truncate_to_week(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def explode_months(months: Iterable[date]) -> Column:
    """Generate one row with the start date of each distinct month in `months`."""
    month_starts = sorted({month.replace(day=1) for month in months})
    return F.explode(F.lit(month_starts).cast("array<date>"))


def day_bitmask(day: Column | str) -> Column:
    """Return a bitmask with only this day of the month set. Merge masks with `bit_or`; count days with `bit_count`."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(day) - 1)


def day_range_bitmask(start_date: Column, end_date: Column) -> Column:
    """Return the bitmask for an inclusive date range. Assumes a single month and `start_date <= end_date`."""
    return day_bitmask(end_date) * 2 - day_bitmask(start_date)


def has_day(mask: Column | str, day_of_month: Column | int) -> Column:
    """Return whether the bit for `day_of_month` (1-based) is set in `mask`."""
    return F.bit_get(mask, F.lit(day_of_month - 1)) == 1
