"""Time expressions. All of them work in UTC or a named zone, never in the session's zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    make_timestamp,
    month,
    pmod,
    replace,
    rint,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    year,
)

# Lengths of time in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The first and last millisecond of the years 1 to 9999.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999

_ISO_DATE_TIME = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def epoch_ms_to_timestamp(millis: Column) -> Column:
    """The instant of a whole number of epoch milliseconds in the years 1 to 9999, else null."""
    readable = millis.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS) & (rint(millis) == millis)
    return when(readable, timestamp_millis(millis.cast("bigint")))


def parse_iso_timestamp(text: Column) -> Column:
    """The instant of an ISO-8601 date and time, UTC unless it states an offset; else null."""
    lacks_offset = text.rlike(rf"{_ISO_DATE_TIME}\z")
    has_offset = text.rlike(rf"{_ISO_DATE_TIME}{_ISO_OFFSET}\z")
    as_utc = concat(text, lit("Z")).try_cast("timestamp")
    as_stated = text.try_cast("timestamp")
    in_calendar = unix_millis(as_stated).between(_MIN_EPOCH_MS, _MAX_EPOCH_MS)
    return when(lacks_offset, as_utc).when(has_offset & in_calendar, as_stated)


def format_iso_timestamp(instant: Column | str) -> Column:
    """An instant as ISO-8601 text in UTC, without an offset."""
    return replace(to_local_timestamp(instant).cast("string"), lit(" "), lit("T"))


def time_bucket(instant: Column | str, length: int) -> Column:
    """The start of the UTC ``HOUR``, ``DAY`` or other span that an instant falls in."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(length)))


def offset_time(instant: Column | str, micros: Column | int) -> Column:
    """An instant moved by a number of microseconds."""
    return timestamp_micros(unix_micros(instant) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """The microseconds from one instant to another."""
    return unix_micros(end) - unix_micros(start)


def epoch_hour(instant: Column | str) -> Column:
    """The number of the UTC hour that an instant falls in, counted from 1970."""
    return (unix_seconds(time_bucket(instant, HOUR)) / (HOUR // SECOND)).cast("bigint")


def hour_of_day(instant: Column | str) -> Column:
    """An instant's UTC hour, from 0 to 23."""
    return floor(pmod(unix_micros(instant), lit(DAY)) / HOUR).cast("int")


def utc_date(instant: Column | str) -> Column:
    """An instant's date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / (DAY // SECOND)).cast("int")
    )


def date_literal(day: date | None) -> Column:
    """A date as a constant. It travels as text, which keeps dates before 1582 intact."""
    return lit(day and day.isoformat()).cast("date")


def utc_midnight(day: date) -> Column:
    """The instant at which a UTC date starts."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def to_local_timestamp(instant: Column | str, zone: str = "UTC") -> Column:
    """What a clock in the zone shows at an instant, as a timestamp without a zone."""
    in_utc = timestamp_add("MICROSECOND", unix_micros(instant), _epoch_ntz())
    return convert_timezone(lit("UTC"), lit(zone), in_utc)


def local_midnight(day: Column | str, zone: str) -> Column:
    """The instant at which a date starts in the zone."""
    zero = lit(0)
    return make_timestamp(
        year(day), month(day), F.day(day), zero, zero, zero, lit(zone)
    )


def _epoch_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
