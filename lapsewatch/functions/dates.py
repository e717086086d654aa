"""Calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The recent listening window starts this many days before the latest log date, so it spans 16 days inclusive.
TREND_DAYS = 15


def trend_cutoff(latest_date: Column | str) -> Column:
    """Return the start date of the recent listening window."""
    return F.date_sub(latest_date, TREND_DAYS)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of the month."""
    return F.trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Truncate a date to the start of the week (Monday)."""
    return F.trunc(date, "week")


def month_diff(end_month: Column | str, start_month: Column | str) -> Column:
    """Return the number of calendar months between two month start dates."""
    return F.months_between(end_month, start_month).cast("int")
