"""Date and time helpers for UTC timestamps stored as ``timestamp_ntz``.

Several Spark datetime functions convert these values through the session time zone, which shifts them
around daylight-saving transitions. These helpers do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000."""
    return F.lit(value.isoformat()).cast("date")


def parse_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``1950-02-03``, or return null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a timestamp formatted exactly like ``2024-03-09T17:05:00.250Z``, or return null if invalid."""
    without_zone = F.substring_index(text, "Z", 1)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"),
        without_zone.try_cast("timestamp_ntz"),
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, such as ``2024-03-09T17:05:00.250Z``."""
    return F.to_csv(
        F.struct(timestamp), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    day = timestamp.cast("date")
    since_midnight = timestamp - day.cast("timestamp_ntz")
    return F.unix_date(day) * MICROS_PER_DAY + (
        since_midnight * MICROS_PER_SECOND
    ).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional 24-hour days from ``start`` to ``end``."""
    return seconds_between(start, end) / 86_400


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return F.trunc(timestamp.cast("date"), "week")


def to_zoned(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_zoned(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return moment(datetime(1970, 1, 1)) + F.lit(MICROSECOND) * F.unix_micros(timestamp)
