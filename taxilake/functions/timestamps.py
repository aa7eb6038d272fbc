"""Time column functions: strict parsing of delivered trip times, epoch seconds, durations.

All functions return Columns built from Spark's own expressions, so they stay
inside whole-stage code generation and never raise on malformed input.
Times in this data are UTC wall-clock; sessions running the jobs use UTC as
``spark.sql.session.timeZone`` (see ``taxilake.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: optional surrounding white space, a date whose year is not 0000,
# a space or 'T', a time with an optional fraction of up to six digits.
TRIP_TIME_PATTERN = r"^\s*(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\s*$"


def parse_trip_time(col: Column | str) -> Column:
    """Parse delivered trip time text into a timestamp, or null when it is not a real time.

    Text must match ``TRIP_TIME_PATTERN`` and name an existing calendar date and
    clock time; year 0000, day 32, February 29 of a common year, hour 25,
    'N/A', empty text and null all give null. The pattern is checked once; the
    text is then read as UTC by Spark's string-to-timestamp cast, which trims
    the white space, accepts either separator and yields null for a date or
    time that does not exist. The explicit offset keeps the result independent
    of the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TRIP_TIME_PATTERN), F.concat(c, F.lit("+00:00")).try_cast("timestamp"))


def as_trip_time(col: str, data_type: str) -> Column:
    """Normalise a pickup or drop-off column of any accepted type to a timestamp."""
    if data_type == "string":
        return parse_trip_time(col)
    return F.col(col).cast("timestamp")


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC, dropping any fraction (floor)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(c)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes between two timestamps, from their whole seconds, unrounded.

    12:00:00.9 to 12:00:01.1 is one second (1/60 minute); 09:00:00.1 to
    09:00:00.9 is zero. Null when either end is null; negative when the end
    comes first.
    """
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60)
