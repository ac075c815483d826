"""Calendar periods and strict date parsing, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    lit,
    month,
    quarter,
    trunc,
    try_element_at,
    when,
    year,
)

from tillbook.functions import ColumnOrName, as_column

# Default as-of date for recency and tenure. Jobs use an as-of date instead of the system clock.
DEFAULT_AS_OF = date(2024, 1, 1)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    return date_format(day, "yyyy-MM")


def month_name(day: ColumnOrName) -> Column:
    return date_format(day, "MMMM")


def quarter_label(day: ColumnOrName) -> Column:
    return concat(lit("Q"), quarter(day).cast("string"))


def calendar_months_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def days_before(as_of: date, day: ColumnOrName) -> Column:
    """Return the number of days from ``day`` to ``as_of``; negative if ``day`` is later."""
    return datediff(lit(as_of), day)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def weekday_name(weekday: ColumnOrName) -> Column:
    return try_element_at(lit(list(WEEKDAYS)), as_column(weekday))


def week_ending(day: ColumnOrName) -> Column:
    """Return the Sunday on or after ``day``."""
    return date_add(day, 7 - iso_weekday(day))


def date_key(day: ColumnOrName) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_strict_utc_timestamp(text: ColumnOrName) -> Column:
    """Text of exactly the form 2024-01-15T09:30:00Z as an instant; null for anything else."""
    text = as_column(text)
    return when(
        text.rlike(_ISO_DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}Z\z"),
        text.try_cast("timestamp_ltz"),
    )
