"""Timestamp arithmetic in exchange wall-clock time.

All timestamps are ``TIMESTAMP_NTZ``. Built-ins such as ``date_trunc`` and ``unix_timestamp`` first
convert to the session time zone, which shifts timestamps around daylight-saving transitions. The
functions here avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics.settings import MARKET_CLOSE, MARKET_OPEN

MINUTES_PER_DAY = 24 * 60
SECONDS_PER_DAY = MINUTES_PER_DAY * 60


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a datetime as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(dt.isoformat(" ")).cast("timestamp_ntz")


def day_start(day: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return day.cast("date").cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """Truncate a date or timestamp to midnight on the first day of its month."""
    return day_start(F.trunc(ts.cast("date"), "month"))


def time_of_day(ts: Column) -> Column:
    """Return the interval since midnight."""
    return ts - day_start(ts)


def in_regular_hours(ts: Column) -> Column:
    """Check whether the time is between 09:30:00 and 16:00:00 inclusive, regardless of the date."""
    return time_of_day(ts).between(MARKET_OPEN, MARKET_CLOSE)


def to_seconds(ts: Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01."""
    return (ts - timestamp_ntz_literal(datetime.min)).cast("long")


def from_seconds(seconds: Column) -> Column:
    return timestamp_ntz_literal(datetime.min) + F.lit(timedelta(seconds=1)) * seconds


def to_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return F.call_function(
        "div",
        ts - timestamp_ntz_literal(datetime.min),
        F.lit(timedelta(microseconds=1)),
    )


def from_micros(micros: Column) -> Column:
    return (
        timestamp_ntz_literal(datetime.min) + F.lit(timedelta(microseconds=1)) * micros
    )


def floor_seconds(seconds: Column, minutes: int | Column) -> Column:
    """Floor a :func:`to_seconds` value to its bucket; much cheaper than :func:`bucket_start`."""
    bucket_seconds = F.lit(minutes) * 60
    return (
        seconds
        - seconds % F.greatest(bucket_seconds, F.lit(SECONDS_PER_DAY)) % bucket_seconds
    )


def validate_bucket_minutes(minutes: int) -> int:
    if minutes < 1 or minutes > MINUTES_PER_DAY and minutes % MINUTES_PER_DAY:
        raise ValueError(
            f"a bucket is part of a day or whole days, not {minutes} minutes wide"
        )
    return minutes


def bucket_start(ts: Column, minutes: int) -> Column:
    """Return the start of the bucket containing ``ts``, with buckets aligned to midnight."""
    return from_seconds(floor_seconds(to_seconds(ts), validate_bucket_minutes(minutes)))
