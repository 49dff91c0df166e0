"""Epoch-based helpers for timestamps, UTC dates and fixed-length periods."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ISO_8601 = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?\z"
)


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Create a timestamp literal, defaulting to now. Naive datetimes are treated as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_8601), text_with_zone.try_cast("timestamp"))


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``time``, counted from the epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    """Truncate ``time`` to the start of its period."""
    return F.timestamp_seconds(period_index(time, seconds) * seconds)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds. Unlike a calendar interval, this is unaffected by daylight saving."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(time: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def days_since(time: Column | str, as_of: datetime) -> Column:
    """Count the full 24-hour days from ``time`` to ``as_of``.

    The result is floored, so a ``time`` one hour after ``as_of`` returns -1.
    """
    elapsed_micros = micros_between(time, timestamp_literal(as_of))
    micros_per_day = DAY * MICROS_PER_SECOND
    return (
        (elapsed_micros - F.pmod(elapsed_micros, F.lit(micros_per_day)))
        / micros_per_day
    ).cast("long")
