"""UTC timestamp and date helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?"
)
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_SECONDS_PER_DAY = 86_400


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Returns null for invalid input."""
    text_with_offset = F.when(
        text.rlike(_LOCAL_TIME + r"\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(_LOCAL_TIME + _ZONE + r"\z"), text)
    return text_with_offset.try_cast("timestamp_ltz")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
