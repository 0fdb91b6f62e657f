"""Date and time arithmetic. All timestamps in the library are ``timestamp_ntz`` values in UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, month, trunc, unix_micros, year

from storelake.functions.columns import ColumnOrName, as_column

HOUR = timedelta(hours=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + lit(timedelta(microseconds=1)) * unix_micros(timestamp)


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def start_of_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to midnight on the first day of its month."""
    return start_of_day(trunc(day_of(timestamp), "month"))


def month_number(timestamp: ColumnOrName) -> Column:
    """Return a month index that increases by one each calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def since_epoch(timestamp: ColumnOrName) -> Column:
    """Return the interval from the Unix epoch to a timestamp."""
    return as_column(timestamp) - expr(_EPOCH)


def time_bucket(timestamp: ColumnOrName, width: timedelta = HOUR) -> Column:
    """Return a timestamp's fixed-width bucket index, which is non-decreasing over time."""
    return floor(since_epoch(timestamp).cast("bigint") / width.total_seconds())


def interval_seconds(interval: ColumnOrName) -> Column:
    """Return the exact duration of an interval in seconds, including fractional seconds."""
    return as_column(interval).cast("decimal(18,6)")
