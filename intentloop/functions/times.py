"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS

_DATETIME_MINUTES_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are assumed to be in UTC."""
    return F.lit(as_utc(dt))


def _floor_micros(time: Column | str, interval_micros: int) -> Column:
    micros = F.unix_micros(time)
    return micros - F.pmod(micros, F.lit(interval_micros))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (_floor_micros(time, _DAY_MICROS) / _DAY_MICROS).cast("int")
    )


def week_start(time: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(time), "week")


def floor_hours(time: Column | str, hours: int = 1) -> Column:
    """Floor a timestamp to a multiple of `hours` since the Unix epoch (midnight UTC)."""
    return F.timestamp_micros(_floor_micros(time, hours * _HOUR_MICROS))


def add_hours(time: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + F.lit(_HOUR_MICROS) * hours)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours, negative if `end` precedes `start`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _HOUR_MICROS


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input yields null.

    The format is validated first because a cast also accepts bare years, bare times and keywords.
    """
    well_formed = text.rlike(
        rf"\A{_DATETIME_MINUTES_PATTERN}(?::\d\d(?:\.\d+)?)?{_UTC_OFFSET_PATTERN}?\z"
    )
    with_offset = F.when(text.rlike(rf"{_UTC_OFFSET_PATTERN}\z"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    with_seconds = F.regexp_replace(
        with_offset, rf"\A({_DATETIME_MINUTES_PATTERN})(?!:)", "$1:00"
    )
    return F.when(well_formed, with_seconds.try_cast("timestamp"))
