"""Date and time expressions. All use UTC, regardless of the session or system time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MIN_TIMESTAMP_MICROS = -(2**62)

# Date and time with up to six fractional digits, then an optional offset, then an optional Z.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)([+-]\d\d(?::?\d\d)?)?Z?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is malformed or out of range.

    Assumes UTC if there is no offset. Some publishers add a ``Z`` after an offset; it is ignored.
    """
    with_zone = F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1UTC$2")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_zone.try_cast("timestamp_ltz")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / to_whole_seconds(DAY))
    return F.date_from_unix_date(epoch_days.cast("int"))


def window_start(timestamp: Column | str, duration: timedelta = HOUR) -> Column:
    """Return the start of the timestamp's tumbling window, aligned to the Unix epoch."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds, F.lit(to_whole_seconds(duration)))
    )


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by elapsed time. Unlike adding an interval, this is unaffected by DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(delta))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_whole_seconds(duration: timedelta) -> int:
    """Convert a window duration to seconds, requiring a positive whole number."""
    seconds, remainder = divmod(duration, timedelta(seconds=1))
    if remainder or seconds <= 0:
        raise ValueError(
            f"a window must last a positive whole number of seconds, not {duration}"
        )
    return seconds


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's ``window`` and ``withWatermark``."""
    return f"{to_whole_seconds(duration)} seconds"
