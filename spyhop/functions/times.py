"""Date and timestamp arithmetic in UTC."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the `seconds`-long bucket that contains `timestamp`, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round `timestamp` down to the start of its `seconds`-long bucket."""
    return F.timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str, unit: str = "day") -> Column:
    """Return the UTC date of `timestamp`, truncated to the day, month or year."""
    date_col = F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))
    return date_col if unit == "day" else F.trunc(date_col, unit)


def is_on_dates(date_col: Column, dates: Collection[str]) -> Column:
    """Check whether `date_col` is one of `dates`, given as ISO strings."""
    return date_col.cast("string").isin(*dates)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to `timestamp`. Adding an interval would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds as an exact decimal, negative if `end` is before `start`."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros.cast("decimal(19,0)") * F.expr("0.000001")
