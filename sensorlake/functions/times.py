"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from sensorlake.functions.expressions import ColumnOrName
from sensorlake.functions.values import clamp

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3600
DAY_SECONDS = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def epoch_micros(dt: datetime) -> int:
    return (as_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-like timestamp, defaulting to UTC if it has no offset. Return null for any other text.

    A plain cast is too lenient: it would accept ``2025`` or ``12:30`` as timestamps.
    """
    has_zone = text.endswith("Z") | text.substr(-6, 1).isin("+", "-")
    text_with_zone = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp_ltz")
    )


def format_event_time(time: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def round_event_time(time: ColumnOrName) -> Column:
    """Round a timestamp to the nearest second using half-even rounding."""
    return timestamp_micros(bround(unix_micros(time), -6))


def period_number(time: ColumnOrName, seconds: Column | int) -> Column:
    """Return the number of complete periods of the given length between the epoch and the timestamp."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: ColumnOrName, seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing the timestamp."""
    return timestamp_seconds(period_number(time, seconds) * seconds)


def plus_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date, clamped to years 1-9999 so that bad timestamps still yield valid Python partition dates."""
    min_day, max_day = ((bound - _EPOCH.date()).days for bound in (date.min, date.max))
    return date_from_unix_date(
        clamp(period_number(time, DAY_SECONDS), min_day, max_day).cast("int")
    )


def utc_hour(time: ColumnOrName) -> Column:
    return pmod(period_number(time, HOUR_SECONDS), 24).cast("int")


def is_weekend(time: ColumnOrName) -> Column:
    return weekday(utc_date(time)) >= 5
