"""UTC calendar arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, month, trunc, year

HOUR = 3_600
DAY = 24 * HOUR
YEAR = 365 * DAY


def epoch_day(epoch_seconds: Column) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return floor(epoch_seconds / DAY)


def date_of_day(day: Column) -> Column:
    return date_from_unix_date(day.try_cast("int"))


def utc_date(epoch_seconds: Column) -> Column:
    return date_of_day(epoch_day(epoch_seconds))


def utc_month(epoch_seconds: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(epoch_seconds), "month")


def month_number(date: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date) * 12 + month(date)
