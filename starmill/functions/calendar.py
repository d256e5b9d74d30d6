"""Date part expressions that are independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, month, weekday

# English labels for the calendar reports, in calendar order.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


def weekday_number(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def weekday_name(date_col: Column | str) -> Column:
    return get(lit(WEEKDAYS), weekday(date_col))


def month_name(date_col: Column | str) -> Column:
    return get(lit(MONTHS), month(date_col) - 1)
