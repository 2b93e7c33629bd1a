"""UTC date and timestamp helpers, independent of the Spark session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    to_unix_timestamp,
    unix_micros,
    unix_seconds,
)

from shoptrail.functions.text import cast_if_matches

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is malformed or invalid."""
    return cast_if_matches(text, rf"\A{_DATE}\z", "date")


def parse_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC; null if malformed or invalid."""
    timestamp_ntz = cast_if_matches(text, rf"\A{_DATE} {_TIME}\z", "timestamp_ntz")
    return timestamp_seconds(to_unix_timestamp(timestamp_ntz))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned, fixed-width bucket that contains a timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR_SECONDS), lit(24)).cast("int")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)
